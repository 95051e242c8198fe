"""Maintain the product catalog incrementally from its change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_distinct, asc, desc, explode, lit

from tillroll.operators.catalog import PRODUCT_LABELS, UPDATE_ORDER, current_catalog
from tillroll.operators.cleaning import standardize_text
from tillroll.operators.dedup import dedup_keep_last
from tillroll.operators.ranking import top_n_per_group
from tillroll.operators.running import running_aggregate
from tillroll.sources.keyed_tables import KeyedTable

CATALOG_TABLE = "product_catalog"


class CatalogStore:
    """Persisted catalog with one row per product, reflecting its latest update.

    Deleted products are kept as tombstones so that a late-arriving older update cannot restore them.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = KeyedTable(spark, output_dir, CATALOG_TABLE, "product_id")

    def products(self) -> DataFrame:
        """Return the current catalog, including the metadata of each entry's latest update, if any."""
        return _drop_deleted(self.table.read())

    def start(self, products: DataFrame) -> None:
        """Initialize the catalog from the manually maintained list's current entries, unless it already exists."""
        if self.table.current() is None:
            self.table.replace(_build_initial_entries(products))

    def apply_updates(self, updates: DataFrame, load_id: str | None = None) -> None:
        """Upsert a batch of updates. Loads are idempotent and may be applied in any order."""
        latest_updates = _get_latest_updates(updates)
        self.table.upsert(
            latest_updates,
            keep="last",
            order=UPDATE_ORDER,
            load_id=load_id,
            key_source=updates,
        )


def apply_catalog_updates(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the catalog a `CatalogStore` would hold after these updates, in one batch and without persisting it."""
    entries = _build_initial_entries(products).unionByName(_get_latest_updates(updates))
    return _drop_deleted(dedup_keep_last(entries, "product_id", UPDATE_ORDER))


def build_catalog_history(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 product history, with ``valid_from`` inclusive and ``valid_to`` exclusive.

    Initial entries have a null ``valid_from`` and current entries a null ``valid_to``. A deletion only closes
    the previous version. Updates superseded by another with the same timestamp are ignored.
    """
    effective = top_n_per_group(
        updates, ["product_id", "changed_at"], [desc("update_id")], 1
    ).drop("place")
    versions = _build_initial_entries(products).unionByName(
        standardize_text(effective, PRODUCT_LABELS)
    )
    # In descending time order, valid_to is the running minimum change time. A version's own change sorts after it.
    timeline = versions.withColumn(
        "change", explode(array_distinct(array(lit(None), "changed_at")))
    )
    latest_first = [desc("changed_at"), asc("change")]
    with_valid_to = running_aggregate(
        timeline, "min", ["change"], order_by=latest_first, group_by=["product_id"]
    )
    return (
        _drop_deleted(with_valid_to.filter("change IS NULL"))
        .withColumnsRenamed({"changed_at": "valid_from", "running_change": "valid_to"})
        .select(
            "product_id",
            "valid_from",
            "valid_to",
            *PRODUCT_LABELS,
            "price",
            "update_id"
        )
    )


def _build_initial_entries(products: DataFrame) -> DataFrame:
    update_defaults = {
        "update_id": lit(None).cast("bigint"),
        "changed_at": lit(None).cast("timestamp_ntz"),
        "is_deleted": lit(False),
    }
    return current_catalog(products).withColumns(update_defaults)


def _get_latest_updates(updates: DataFrame) -> DataFrame:
    return standardize_text(
        dedup_keep_last(updates, "product_id", UPDATE_ORDER), PRODUCT_LABELS
    )


def _drop_deleted(entries: DataFrame) -> DataFrame:
    return entries.filter("NOT is_deleted").drop("is_deleted")
