"""Materialized summaries maintained incrementally from a `KeyedTable`'s changes.

Each summary commit records the source version it reflects. Every change is therefore applied exactly once, even
if a refresh is repeated or the job is interrupted between the source's commit and the summary's.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    date_add,
    date_sub,
    explode,
    lit,
    when,
)

from tillroll.functions.columns import alias_columns
from tillroll.functions.numbers import exact, excess, combine_sums, total
from tillroll.operators.ranking import top_n_per_group
from tillroll.reports.totals import (
    AggregatedSales,
    revenue_rank_order,
    aggregate_measures,
)
from tillroll.sources.keyed_tables import KeyedTable
from tillroll.sources.manifests import Commit
from tillroll.sources.scratch import materialize
from tillroll.sources.skipping import build_range_predicate
from tillroll.sources.tables import StoredTable


class IncrementalSummary(ABC):
    """Base class for a summary stored under ``name``, in the same directory as its source table."""

    name: str

    @abstractmethod
    def build(self, snapshot: DataFrame) -> DataFrame:
        """Compute the summary from a full snapshot of the source."""

    @abstractmethod
    def update(
        self, summary: DataFrame, changes: DataFrame, snapshot: DataFrame
    ) -> DataFrame:
        """Apply `KeyedTable.changes` to the summary. ``snapshot`` is the source after those changes."""

    def refresh(self, source: KeyedTable) -> None:
        """Update the stored summary to the source's current version."""
        table = self._table(source)
        last_commit = _get_commit_for_source(table, source)
        source_commit = source.require_current()
        if last_commit and last_commit.source_version == source_commit.version:
            return
        changes = (
            source.changes(last_commit.source_version, source_commit)
            if last_commit
            else None
        )
        snapshot = source.read(source_commit)
        summary = (
            self.build(snapshot)
            if changes is None
            else self.update(table.read(last_commit), changes, snapshot)
        )
        table.commit(
            replace(
                table.stage(summary),
                source=source.name,
                source_version=source_commit.version,
            )
        )

    def read(self, source: KeyedTable) -> DataFrame:
        """Read the summary as of its last refresh."""
        return self._table(source).read()

    def _table(self, source: KeyedTable) -> StoredTable:
        return StoredTable(source.spark, source.output_dir, self.name, live=True)


@dataclass(frozen=True)
class IncrementalTotals(IncrementalSummary):
    """Per-group sums, maintained by adding inserted rows and subtracting removed rows.

    Attributes:
        groups: SQL expression for each grouping column, keyed by name.
        measures: SQL expression for a row's contribution to each sum, keyed by name.
        counter: The measure that counts rows. A group is dropped when it reaches 0.
        condition: SQL predicate selecting the source rows to include.
        places: Decimal scale for each double measure. Storing these as decimals prevents rounding errors from
            accumulating across updates. Values that would overflow the decimal are summed in a separate column.
    """

    name: str
    groups: Mapping[str, str]
    measures: Mapping[str, str]
    counter: str
    condition: str = "true"
    places: Mapping[str, int] = field(default_factory=dict)

    def read(self, source: KeyedTable) -> DataFrame:
        combined_sums = {
            name: combine_sums(name, f"{name}_excess") for name in self.places
        }
        return (
            super()
            .read(source)
            .withColumns(combined_sums)
            .select(*self.groups, *self.measures)
        )

    def build(self, snapshot: DataFrame) -> DataFrame:
        return self._sum(self._terms(snapshot.withColumn("added", lit(True))))

    def update(
        self, summary: DataFrame, changes: DataFrame, snapshot: DataFrame
    ) -> DataFrame:
        return self._sum(summary.unionByName(self._terms(changes))).filter(
            col(self.counter) > 0
        )

    def refresh_groups(self, table: KeyedTable, source: KeyedTable) -> None:
        """Like `refresh`, but read and upsert only the changed groups. Use for summaries too large to rewrite."""
        last_commit = _get_commit_for_source(table, source)
        source_commit = source.require_current()
        if last_commit and last_commit.source_version == source_commit.version:
            return
        key = concat_ws("/", *self.groups)
        changes = (
            source.changes(last_commit.source_version, source_commit)
            if last_commit
            else None
        )
        if changes is None:
            staged = table.stage(
                self.build(source.read(source_commit)).withColumn(table.key, key)
            )
            table.commit(
                replace(
                    staged, source=source.name, source_version=source_commit.version
                )
            )
            return
        deltas = materialize(self._sum(self._terms(changes)).withColumn(table.key, key))
        new_totals = self._sum(
            table.rows_for(deltas).unionByName(deltas).drop(table.key)
        ).withColumn(table.key, key)
        table.upsert(
            new_totals,
            keep="last",
            key_source=deltas,
            reflects=(source.name, source_commit.version),
        )

    def _terms(self, changes: DataFrame) -> DataFrame:
        def apply_sign(value: Column) -> Column:
            return when(col("added"), value).otherwise(-value)

        deltas = {
            name: apply_sign(F.expr(expr)) for name, expr in self.measures.items()
        }
        for name, scale in self.places.items():
            deltas |= {
                name: exact(deltas[name], scale),
                f"{name}_excess": excess(deltas[name], scale),
            }
        group_columns = {name: F.expr(expr) for name, expr in self.groups.items()}
        return changes.filter(self.condition).select(
            *alias_columns(group_columns | deltas)
        )

    def _sum(self, df: DataFrame) -> DataFrame:
        sums = [
            total(name).alias(name) for name in df.columns if name not in self.groups
        ]
        return df.groupBy(*self.groups).agg(*sums)


def make_sales_totals(name: str, **groups: str) -> IncrementalTotals:
    """Create a summary of a `SalesLedger`'s revenue, orders and units per group."""
    measures = {"revenue": "revenue", "orders": "1", "units_sold": "quantity"}
    return IncrementalTotals(
        name,
        groups,
        measures,
        "orders",
        "fault IS NULL",
        places={"revenue": 2, "units_sold": 12},
    )


@dataclass(frozen=True)
class IncrementalTopProducts(IncrementalSummary):
    """A `SalesLedger`'s top products by revenue, in windows of ``days`` days that slide by one day.

    Rankings cannot be updated from deltas, so affected windows are recomputed and the rest are left unchanged.
    They are computed from stored daily product totals, sorted by day, rather than from the ledger.
    """

    name: str
    count: int = 5
    days: int = 7

    def refresh(self, source: KeyedTable) -> None:
        daily = make_sales_totals(
            f"{self.name}_days",
            sale_date="date(transaction_date)",
            product_id="product_id",
        )
        table = KeyedTable(
            source.spark,
            source.output_dir,
            daily.name,
            "day_and_product",
            sort_by="sale_date",
        )
        daily.refresh_groups(table, source)
        super().refresh(table)

    def build(self, snapshot: DataFrame) -> DataFrame:
        return self._rank(self._windowed(snapshot))

    def update(
        self, summary: DataFrame, changes: DataFrame, snapshot: DataFrame
    ) -> DataFrame:
        # One row per distinct date, so this stays small enough to broadcast.
        affected = materialize(changes.select(self._window_starts()).distinct())
        daily_totals = snapshot.filter(
            build_range_predicate(affected.select(self._window_days()), "sale_date")
        )
        ranked = self._rank(
            self._windowed(daily_totals).join(
                broadcast(affected), "window_start", "left_semi"
            )
        )
        return summary.join(
            broadcast(affected), "window_start", "left_anti"
        ).unionByName(ranked)

    def _window_starts(self) -> Column:
        return explode(
            array(*[date_sub("sale_date", days) for days in range(self.days)])
        ).alias("window_start")

    def _window_days(self) -> Column:
        return explode(
            array(*[date_add("window_start", days) for days in range(self.days)])
        ).alias("sale_date")

    def _windowed(self, daily_totals: DataFrame) -> DataFrame:
        """Explode each daily product total that has orders into one row per window containing its date."""
        return daily_totals.filter("orders > 0").select(
            "product_id",
            combine_sums("revenue", "revenue_excess").alias("revenue"),
            "orders",
            self._window_starts(),
        )

    def _rank(self, windowed: DataFrame) -> DataFrame:
        totals = aggregate_measures(
            AggregatedSales(windowed),
            "window_start",
            "product_id",
            measures=["revenue", "orders"],
        )
        top_products = top_n_per_group(
            totals, ["window_start"], revenue_rank_order("product_id"), self.count
        )
        return top_products.select(
            "window_start", "place", "product_id", "revenue", "orders"
        )


def _get_commit_for_source(table: StoredTable, source: KeyedTable) -> Commit | None:
    """Return the table's current commit, if any. Raise `ValueError` if it was built from a different source."""
    commit = table.current()
    if commit and commit.source != source.name:
        raise ValueError(
            f"{table.name} follows {commit.source}; a summary of {source.name} needs its own name"
        )
    return commit


MARKET_REVENUE = make_sales_totals(
    "market_revenue", year_month="year_month", category="category", city="city"
)
DAILY_REVENUE = make_sales_totals(
    "daily_revenue",
    sale_date="date(transaction_date)",
    purchase_location="purchase_location",
)
WEEKLY_TOP_PRODUCTS = IncrementalTopProducts("weekly_top_products")
