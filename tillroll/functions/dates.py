"""Parse mixed-format date strings and derive the calendar labels that reports group by.

Sale timestamps are timezone-naive, and nothing here depends on the session's time zone or locale.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    find_in_set,
    floor,
    format_string,
    initcap,
    lit,
    monthname,
    quarter,
    regexp_replace,
    substring_index,
    to_date,
    when,
)

from tillroll.functions.columns import ColumnOrName, apply_rule, as_column
from tillroll.functions.text import SPACE

# Accepted formats in priority order. Day-first takes precedence; month-first is the final fallback.
DATE_FORMATS = (
    "d/M/yyyy",
    "d-M-yyyy",
    "yyyy-M-d",
    "yyyy-M-d H:m:s",
    "d MMM yyyy",
    "M/d/yyyy",
)

MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# Regex for each supported format field.
_FIELD_PATTERNS = {
    "yyyy": "[1-9][0-9]{3}",
    "MMM": f"(?i:{'|'.join(MONTH_NAMES)})",
    "M": "1[0-2]|0?[1-9]",
    "d": "[12][0-9]|3[01]|0?[1-9]",
    "H": "2[0-3]|[01]?[0-9]",
    "m": "[0-5]?[0-9]",
    "s": "[0-5]?[0-9]",
}


def parse_date(text: ColumnOrName, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a string as ``timestamp_ntz`` using the first format that fully matches and yields a valid date.

    Surrounding whitespace is ignored, and unparseable values return null. A format consists of the fields
    ``yyyy``, ``MMM``, ``M``, ``d``, ``H``, ``m`` and ``s`` plus literal separators. Strings are validated with a
    regex and rewritten to ISO order, because ``try_to_timestamp`` incurs exception overhead on every failed parse.
    """
    return apply_rule(
        text,
        lambda value: coalesce(
            *[_parse_with_format(value, date_format) for date_format in formats]
        ),
    )


def _parse_with_format(text: Column, date_format: str) -> Column:
    pattern, group_refs = _format_to_regex(date_format)
    year, day = group_refs["yyyy"], group_refs["d"]
    time = ":".join(group_refs.get(field, "0") for field in "Hms")
    if "M" in group_refs:
        iso_replacement = lit(f"{year}-{group_refs['M']}-{day} {time}")
    else:
        month = find_in_set(
            initcap(regexp_replace(text, pattern, group_refs["MMM"])),
            lit(",".join(MONTH_NAMES)),
        )
        iso_replacement = concat(lit(f"{year}-"), month, lit(f"-{day} {time}"))
    return when(
        text.rlike(pattern), regexp_replace(text, pattern, iso_replacement)
    ).try_cast("timestamp_ntz")


def _format_to_regex(date_format: str) -> tuple[str, dict[str, str]]:
    """Return a regex for the format and a mapping of fields to capture group references, such as ``$2``."""
    tokens = re.split(f"({'|'.join(_FIELD_PATTERNS)})", date_format)
    fields = tokens[1::2]
    group_refs = {field: f"${index}" for index, field in enumerate(fields, start=1)}
    if len(group_refs) < len(fields) or not (
        "yyyy" in group_refs and "d" in group_refs and {"M", "MMM"} & set(group_refs)
    ):
        raise ValueError(
            f"Date format {date_format!r} needs yyyy, M or MMM, and d, and no field twice"
        )
    pattern = "".join(
        f"({_FIELD_PATTERNS[token]})" if token in group_refs else re.escape(token)
        for token in tokens
    )
    return rf"^{SPACE}*+{pattern}{SPACE}*+\z", group_refs


def year_month(timestamp: ColumnOrName) -> Column:
    """Return a year-month label such as ``2024-03``, which sorts chronologically."""
    return substring_index(to_date(timestamp).cast("string"), "-", 2)


def quarter_label(timestamp: ColumnOrName) -> Column:
    """Return the calendar quarter label, ``Q1`` to ``Q4``."""
    return concat(lit("Q"), quarter(timestamp))


def calendar_columns(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return the fact table's calendar columns by name, with values such as ``2024-03``, 2024, 3, ``Mar``, ``Q1``."""
    timestamp = as_column(timestamp)
    return {
        "year_month": year_month(timestamp),
        "year": F.year(timestamp),
        "month": F.month(timestamp),
        "month_name": monthname(timestamp),
        "quarter": quarter_label(timestamp),
    }


def month_number(label: ColumnOrName) -> Column:
    """Convert a label such as ``2024-03`` to months since January of year 0, for month arithmetic."""
    year = substring_index(label, "-", 1)
    month = substring_index(label, "-", -1)
    return year.cast("int") * 12 + month.cast("int") - 1


def month_label(month_index: ColumnOrName) -> Column:
    """Convert a month index to a year-month label. This is the inverse of `month_number`."""
    month_index = as_column(month_index)
    return format_string("%04d-%02d", floor(month_index / 12), month_index % 12 + 1)
