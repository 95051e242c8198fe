"""Row-level cleaning transformations. None of them requires a shuffle."""

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from tillroll import schemas
from tillroll.functions.columns import ColumnOrName, any_of, first_matching_label
from tillroll.functions.contacts import EMAIL_MASK, PHONE_MASK
from tillroll.functions.dates import DATE_FORMATS, calendar_columns, parse_date
from tillroll.functions.text import lower_case, title_case

Built = TypeVar("Built")

# Conditions that make a row invalid, in evaluation order. The date must already be parsed.
# A null quantity is valid because it is filled with a default.
FAULT_CONDITIONS = {
    "missing_key": "transaction_id IS NULL OR customer_id IS NULL OR product_id IS NULL",
    "invalid_date": "transaction_date IS NULL",
    "invalid_quantity": "quantity IS NOT NULL AND quantity <= 0",
}


@dataclass(frozen=True)
class CleaningRules:
    """Configurable business rules for data cleaning.

    Attributes:
        date_formats: Accepted date formats, tried in order.
        default_quantity: Fill value for a missing quantity.
        default_discount: Fill value for a missing discount.
        prefer_catalog: Override a sale's name and category with catalog values instead of only filling nulls.
        null_text: Placeholder for missing text. Values set to it are not filled from the catalog.
    """

    date_formats: Sequence[str] = DATE_FORMATS
    default_quantity: float = 1.0
    default_discount: float = 0.0
    prefer_catalog: bool = False
    null_text: str | None = None

    def __post_init__(self) -> None:
        if not self.default_quantity > 0:
            raise ValueError("default_quantity must be positive")
        if isinstance(self.date_formats, str) or not self.date_formats:
            raise ValueError("date_formats must be a list of at least one format")


DEFAULT_RULES = CleaningRules()


def parse_dates(rows: DataFrame, formats: Sequence[str] = DATE_FORMATS) -> DataFrame:
    """Turn the text in ``transaction_date`` into a timestamp, or null if no format fits."""
    parsed = _build_cached_rule(
        rows.sparkSession.sparkContext, parse_date, "transaction_date", tuple(formats)
    )
    return rows.withColumn("transaction_date", parsed)


def add_calendar(rows: DataFrame) -> DataFrame:
    """Derive the calendar columns from the parsed ``transaction_date``."""
    return rows.withColumns(
        _build_cached_rule(
            rows.sparkSession.sparkContext, calendar_columns, "transaction_date"
        )
    )


def has_fault(fault: str) -> Column:
    """Return the named predicate from `FAULT_CONDITIONS`. It never evaluates to null."""
    return expr(FAULT_CONDITIONS[fault])


def label_faults(rows: DataFrame) -> DataFrame:
    """Add ``fault``: the name of the first match in `FAULT_CONDITIONS`, or null for a valid row."""
    return rows.withColumn(
        "fault",
        first_matching_label({fault: has_fault(fault) for fault in FAULT_CONDITIONS}),
    )


def drop_invalid_rows(rows: DataFrame) -> DataFrame:
    """Drop rows that match any of the `FAULT_CONDITIONS`."""
    return rows.filter(~any_of(has_fault(fault) for fault in FAULT_CONDITIONS))


def drop_missing_keys(rows: DataFrame) -> DataFrame:
    """Drop rows without a transaction, customer or product id."""
    return rows.filter(~has_fault("missing_key"))


def drop_invalid_dates(rows: DataFrame) -> DataFrame:
    """Drop rows whose date `parse_dates` could not parse."""
    return rows.filter(~has_fault("invalid_date"))


def keep_positive_quantity(rows: DataFrame) -> DataFrame:
    """Drop rows with a zero or negative quantity."""
    return rows.filter(~has_fault("invalid_quantity"))


def fill_discount(
    rows: DataFrame, default: float = DEFAULT_RULES.default_discount
) -> DataFrame:
    """Fill missing discounts. Existing values are unchanged, even outside the range 0 to 1."""
    return rows.fillna({"discount": float(default)})


def fill_quantity(
    rows: DataFrame, default: float = DEFAULT_RULES.default_quantity
) -> DataFrame:
    """Fill missing quantities."""
    return rows.fillna({"quantity": float(default)})


def standard_text(name: str, text: ColumnOrName) -> Column:
    """Normalise text for the named column: lower case for ``purchase_location``, title case otherwise."""
    return lower_case(text) if name == "purchase_location" else title_case(text)


def standardize_text(
    rows: DataFrame,
    columns: Sequence[str] = schemas.LABEL_COLUMNS,
    null_text: str | None = None,
) -> DataFrame:
    """Apply `standard_text` to the named columns, skipping any that are not in the DataFrame.

    Null and blank values become null, or ``null_text`` if it is set.
    """
    context = rows.sparkSession.sparkContext
    cleaned = {
        name: _build_cached_rule(context, standard_text, name, name)
        for name in rows.columns
        if name in columns
    }
    if null_text is not None:
        cleaned = {
            name: coalesce(text, standard_text(name, lit(null_text)))
            for name, text in cleaned.items()
        }
    return rows.withColumns(cleaned)


def mask_contacts(rows: DataFrame) -> DataFrame:
    """Replace the ``email`` and ``phone`` columns, if present, with ``email_masked`` and ``phone_masked``."""
    masks = {
        name: mask
        for name, mask in (("email", EMAIL_MASK), ("phone", PHONE_MASK))
        if name in rows.columns
    }
    return rows.withColumns(
        {f"{name}_masked": lit(mask) for name, mask in masks.items()}
    ).drop(*masks)


def select_curated(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the fact table columns in schema order, skipping missing ones, followed by ``extra_cols``."""
    available_cols = set(rows.columns)
    return rows.select(
        *[name for name in schemas.FACT_SCHEMA.names if name in available_cols],
        *extra_cols,
    )


@lru_cache
def _build_cached_rule(
    _context: SparkContext, rule: Callable[..., Built], *arguments: Hashable
) -> Built:
    """Return ``rule(*arguments)``, cached per Spark application.

    Building a complex expression takes hundreds of JVM calls, and every load or batch reuses it.
    """
    return rule(*arguments)
