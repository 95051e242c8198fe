"""Maintain the fact table incrementally between full refreshes, as sales and corrections arrive."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from tillroll.functions.columns import any_of, is_distinct_from
from tillroll.functions.numbers import line_revenue
from tillroll.operators import cleaning
from tillroll.operators.catalog import CATALOG_COLUMN_MAP, join_catalog
from tillroll.operators.cleaning import DEFAULT_RULES, CleaningRules
from tillroll.operators.feeds import ARRIVAL_ORDER, union_feeds
from tillroll.plans import curation
from tillroll.plans.curation import LACKED, RowSelector
from tillroll.sizing import fits_broadcast
from tillroll.sources.keyed_tables import KeepStrategy, KeyedTable
from tillroll.sources.scratch import materialize

LEDGER_TABLE = "sales_ledger"


class SalesLedger:
    """Table with one row per transaction id ever seen, holding the fact columns and lineage metadata.

    A transaction whose first row was invalid is retained with its ``fault``, so that a redelivery cannot add
    the sale later. Duplicates are resolved by arrival order, never by load order, so loads are idempotent and
    may be split arbitrarily and applied in any order. Unmasked contact details are never stored.

    Use either `add_new_sales` or `apply_corrections` on a given ledger, since each overwrites the other's rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        name: str = LEDGER_TABLE,
        rules: CleaningRules = DEFAULT_RULES,
    ):
        self.table = KeyedTable(spark, output_dir, name, "transaction_id")
        self.rules = rules

    def sales(self, *extra_columns: str) -> DataFrame:
        """Return the current fact table, plus any ``extra_columns`` from the ledger such as ``received_at``."""
        return cleaning.select_curated(
            filter_accepted_sales(self.table.read()), *extra_columns
        )

    def start(self, feeds: Mapping[str, DataFrame], catalog: DataFrame) -> None:
        """Initialize the ledger with the curated extracts, unless it already exists."""
        if self.table.current() is None:
            null_arrival = {
                "received_at": lit(None).cast("timestamp_ntz"),
                "delivery_id": lit(None).cast("bigint"),
            }
            sales = curation.complete_sales(
                union_feeds(feeds), curation.first_rows, catalog, self.rules
            )
            self.table.replace(_to_ledger_entries(sales.withColumns(null_arrival)))

    def add_new_sales(
        self, deliveries: DataFrame, catalog: DataFrame, load_id: str | None = None
    ) -> None:
        """Upsert a batch, keeping each transaction's first row as a full recomputation would."""
        self._merge(deliveries, curation.first_deliveries, "first", catalog, load_id)

    def apply_corrections(
        self, deliveries: DataFrame, catalog: DataFrame, load_id: str | None = None
    ) -> None:
        """Upsert a batch, keeping each transaction's latest valid delivery. Invalid deliveries are ignored."""
        self._merge(
            deliveries, curation.latest_sound_deliveries, "last", catalog, load_id
        )

    def restate(self, catalog: DataFrame) -> DataFrame:
        """Backfill originally missing values from an updated catalog and return the sales that changed.

        Only sales that had a missing value are joined, and only those that changed are written.
        """
        if self.rules.prefer_catalog:
            raise ValueError(
                "Names overruled by the catalog are not kept, so restating needs a full refresh"
            )
        tracked_columns = (*CATALOG_COLUMN_MAP, "revenue")
        candidates = filter_accepted_sales(self.table.read()).filter(
            any_of(map(F.col, LACKED.values()))
        )
        backfill_exprs = {
            sale_column: when(
                F.col(LACKED[sale_column]), F.col(catalog_column)
            ).otherwise(F.col(sale_column))
            for sale_column, catalog_column in CATALOG_COLUMN_MAP.items()
        }
        changed_sales = materialize(
            join_catalog(candidates, catalog)
            .withColumns({f"old_{name}": F.col(name) for name in tracked_columns})
            .withColumns(backfill_exprs)
            .withColumn("revenue", line_revenue())
            .filter(
                any_of(
                    is_distinct_from(name, f"old_{name}") for name in CATALOG_COLUMN_MAP
                )
            )
        )
        self.table.upsert(changed_sales, keep="last")
        diff_columns = [
            col
            for name in tracked_columns
            for col in (f"old_{name}", F.col(name).alias(f"new_{name}"))
        ]
        return changed_sales.select(
            "transaction_id", "product_id", "year_month", *diff_columns
        )

    def _merge(
        self,
        deliveries: DataFrame,
        pick: RowSelector,
        keep: KeepStrategy,
        catalog: DataFrame,
        load_id: str | None,
    ) -> None:
        if not fits_broadcast(catalog) and fits_broadcast(
            product_ids := deliveries.select("product_id").distinct()
        ):
            # A semi join with a small batch filters the large catalog during the scan, avoiding a full shuffle.
            catalog = catalog.join(product_ids, "product_id", "left_semi")
        sales = curation.complete_sales(
            deliveries.withColumnRenamed("feed_name", "source"),
            pick,
            catalog,
            self.rules,
        )
        self.table.upsert(
            _to_ledger_entries(sales),
            keep=keep,
            order=ARRIVAL_ORDER,
            load_id=load_id,
            key_source=deliveries,
        )


def filter_accepted_sales(entries: DataFrame) -> DataFrame:
    """Return the ledger rows that are valid sales."""
    return entries.filter("fault IS NULL")


def _to_ledger_entries(sales: DataFrame) -> DataFrame:
    return cleaning.select_curated(
        cleaning.label_faults(sales), *ARRIVAL_ORDER, "fault", *LACKED.values()
    )
