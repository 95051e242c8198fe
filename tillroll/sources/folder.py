"""Access to a directory of source tables stored under their default names."""

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas
from tillroll.sources.readers import CATALOG_NAME, Sources, load_sources, read_table

FEED_NAMES = ("retail_data1", "retail_data2")


class DataFolder:
    """Reads ``<path>/<table>.parquet``, which may be a single file or a directory of files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.feed_paths = {name: self._table_path(name) for name in FEED_NAMES}
        self.catalog_path = self._table_path(CATALOG_NAME)
        self.deliveries_path = self._table_path("feed_deliveries")

    def _table_path(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def sources(self) -> Sources:
        return load_sources(self.spark, self.feed_paths, self.catalog_path)

    def feeds(self) -> dict[str, DataFrame]:
        return {
            name: read_table(self.spark, path, schemas.FEED_SCHEMA)
            for name, path in self.feed_paths.items()
        }

    def products(self) -> DataFrame:
        return read_table(self.spark, self.catalog_path, schemas.CATALOG_SCHEMA)

    def product_updates(self) -> DataFrame:
        return read_table(
            self.spark,
            self._table_path("product_updates"),
            schemas.CATALOG_UPDATES_SCHEMA,
        )

    def deliveries(self) -> DataFrame:
        return read_table(self.spark, self.deliveries_path, schemas.DELIVERIES_SCHEMA)

    def city_regions(self) -> DataFrame:
        return read_table(
            self.spark, self._table_path("city_regions"), schemas.CITY_REGIONS_SCHEMA
        )

    def export_lines(self) -> DataFrame:
        return read_table(
            self.spark, self._table_path("export_lines"), schemas.EXPORT_LINES_SCHEMA
        )
