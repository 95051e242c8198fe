"""Column functions for parsing a CSV line into fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from tillroll.functions.columns import ColumnOrName, as_column

# An RFC 4180 field: either quoted with inner quotes doubled, or unquoted with no quotes or commas.
_FIELD_PATTERN = '(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def split_record(line: ColumnOrName) -> Column:
    """Split a CSV line into unquoted fields. Return null if the record is malformed.

    ``from_csv`` is unsuitable here: it requires one schema for all files and silently repairs malformed quoting.
    """
    line = as_column(line)
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    content = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )
