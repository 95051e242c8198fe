"""Build the curated fact table from raw rows. Full rows are shuffled once, on the transaction id.

Raw rows must have the schema produced by `tillroll.sources.readers.conform_to_schema`.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from tillroll.functions.numbers import line_revenue
from tillroll.operators import cleaning
from tillroll.operators.catalog import (
    CATALOG_COLUMN_MAP,
    current_catalog,
    enrich_products,
    fill_price,
    join_catalog,
    needs_catalog_lookup,
)
from tillroll.operators.cleaning import DEFAULT_RULES, CleaningRules
from tillroll.operators.dedup import dedup_keep_first, dedup_keep_last
from tillroll.operators.feeds import ARRIVAL_ORDER, FEED_ORDER, union_feeds
from tillroll.sizing import fits_broadcast
from tillroll.sources.scratch import materialize

# Selects at most one row per transaction from raw rows with parsed dates. The product id is the final
# tie-breaker, so the selected product is deterministic even if a source has duplicate row positions.
RowSelector = Callable[[DataFrame], DataFrame]

# Flag columns marking which values were null in the raw row and therefore depend on the catalog.
LACKED = {name: f"lacked_{name}" for name in CATALOG_COLUMN_MAP}


def curate(
    feeds: Mapping[str, DataFrame],
    products: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the fact table, with one deduplicated, cleaned, masked and priced row per sale."""
    return curate_rows(union_feeds(feeds), current_catalog(products), rules=rules)


def curate_rows(
    rows: DataFrame,
    catalog: DataFrame,
    order: Sequence[str] = FEED_ORDER,
    rules: CleaningRules = DEFAULT_RULES,
    *,
    with_entries: bool = False,
) -> DataFrame:
    """Build the fact table from unioned raw rows, keeping each transaction's first row by ``order``.

    If ``with_entries`` is set, each sale also includes the catalog columns added by `join_catalog`.
    """
    sales = complete_sales(
        rows,
        partial(first_rows, order=order),
        catalog,
        rules,
        with_entries=with_entries,
    )
    catalog_columns = (
        ["in_catalog", *CATALOG_COLUMN_MAP.values()] if with_entries else []
    )
    return cleaning.select_curated(cleaning.drop_invalid_rows(sales), *catalog_columns)


def curate_deliveries(
    deliveries: DataFrame,
    pick: RowSelector,
    catalog: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the fact table from the deliveries selected by ``pick``, including arrival time and delivery id."""
    sales = complete_sales(
        deliveries.withColumnRenamed("feed_name", "source"), pick, catalog, rules
    )
    return cleaning.select_curated(cleaning.drop_invalid_rows(sales), *ARRIVAL_ORDER)


def first_rows(rows: DataFrame, order: Sequence[str] = FEED_ORDER) -> DataFrame:
    """Return each transaction's first row. If it is invalid, the sale is later dropped despite any valid duplicate."""
    return dedup_keep_first(
        rows.filter("transaction_id IS NOT NULL"),
        "transaction_id",
        [*order, "product_id"],
    )


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return each transaction's earliest delivery, whether or not it is valid."""
    return first_rows(deliveries, ARRIVAL_ORDER)


def latest_sound_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return each transaction's latest valid delivery. Dates must already be parsed."""
    return dedup_keep_last(
        cleaning.drop_invalid_rows(deliveries),
        "transaction_id",
        [*ARRIVAL_ORDER, "product_id"],
    )


def complete_sales(
    rows: DataFrame,
    pick: RowSelector,
    catalog: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    *,
    with_entries: bool = False,
) -> DataFrame:
    """Clean, fill, mask and price the raw row that ``pick`` selects for each transaction, valid or not.

    The result has the fact columns, the remaining input columns and the `LACKED` flags.
    """
    parsed = cleaning.parse_dates(rows, rules.date_formats)
    if with_entries or rules.prefer_catalog or fits_broadcast(catalog):
        sales = join_catalog(pick(parsed), catalog, key_source=rows)
    else:
        sales = pick(parsed).join(
            _lookup_catalog_fill_values(parsed, pick, catalog), "transaction_id", "left"
        )
    return (
        sales.transform(cleaning.standardize_text, null_text=rules.null_text)
        .withColumns({flag: isnull(name) for name, flag in LACKED.items()})
        .transform(fill_price)
        .transform(enrich_products, rules.prefer_catalog)
        .transform(cleaning.fill_discount, rules.default_discount)
        .transform(cleaning.fill_quantity, rules.default_quantity)
        .transform(cleaning.mask_contacts)
        .transform(cleaning.add_calendar)
        .withColumn("revenue", line_revenue())
    )


def _lookup_catalog_fill_values(
    rows: DataFrame, pick: RowSelector, catalog: DataFrame
) -> DataFrame:
    """Return catalog values keyed by transaction id, for the few transactions that have an incomplete row.

    When the catalog is too large to broadcast, this avoids shuffling the sales again by product, because the
    join reuses their existing partitioning. If a transaction's selected row is incomplete, it is also the one
    selected among its incomplete rows. Otherwise the values are unused.
    """
    lookup_keys = materialize(
        pick(rows.filter(needs_catalog_lookup())).select("transaction_id", "product_id")
    )
    entries = join_catalog(lookup_keys, catalog)
    # The ids are already unique. dropDuplicates lets Spark prune this lookup for reports that use none of its values.
    return entries.select(
        "transaction_id", *CATALOG_COLUMN_MAP.values()
    ).dropDuplicates(["transaction_id"])
