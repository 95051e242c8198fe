"""Aggregate cube over every combination of dashboard filters."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, lag

from tillroll.functions.columns import any_of, is_distinct_from
from tillroll.reports.totals import (
    MAIN_MEASURES,
    build_rollup_aggregates,
    aggregate_measures,
)
from tillroll.sizing import estimate_source_bytes

DASHBOARD_FILTERS = ("year_month", "category", "city", "purchase_location")

# Each task buffers its customers' rows once per rollup chain. Spark sizes partitions by shuffle bytes alone, which
# would make these far too large, so the partition count is derived from the size of the source files instead.
BYTES_PER_TASK = 8 << 20

GroupingSet = tuple[str, ...]


def build_dashboard_cube(
    sales: DataFrame, dimensions: Sequence[str] = DASHBOARD_FILTERS
) -> DataFrame:
    """Compute revenue, orders, units and exact distinct customers for every grouping set of ``dimensions``.

    ``rolled_up`` is the grouping ID: one bit per dimension, most significant first, set when that column is
    not in the grouping set. It distinguishes subtotal nulls from nulls in the data.

    ``cube`` with a distinct count would shuffle every sale once per grouping set. Instead, each customer is
    flagged once per cell in which they have a sale. The flags are additive, so the cube runs only on the
    finest-grain cells. A customer's window has at most one row per such cell, regardless of their number of sales.
    """
    customer_totals = aggregate_measures(sales, "customer_id", *dimensions)
    num_partitions = max(
        estimate_source_bytes(customer_totals) // BYTES_PER_TASK + 1,
        sales.sparkSession.sparkContext.defaultParallelism,
    )
    customer_totals = customer_totals.repartition(num_partitions, "customer_id")
    for chain in _build_rollup_chains(dimensions):
        customer_totals = _flag_first_customer_rows(customer_totals, chain, dimensions)

    flag_columns = [
        _get_flag_column_name(grouping_id)
        for grouping_id in range(2 ** len(dimensions))
    ]
    base_cells = customer_totals.groupBy(*dimensions).agg(
        *build_rollup_aggregates(*MAIN_MEASURES),
        *[count_if(name).alias(name) for name in flag_columns],
    )
    cube = base_cells.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *build_rollup_aggregates(*MAIN_MEASURES),
        array(*map(F.sum, flag_columns))[F.grouping_id()].alias("customers"),
    )
    return cube.select("rolled_up", *dimensions, *MAIN_MEASURES, "customers")


def _build_rollup_chains(dimensions: Sequence[str]) -> list[list[GroupingSet]]:
    """Split all grouping sets into chains where each set contains the previous one (six for four dimensions)."""
    chains: list[list[GroupingSet]] = []
    for size in range(len(dimensions) + 1):
        for grouping_set in combinations(dimensions, size):
            matching_chain = next(
                (chain for chain in chains if set(chain[-1]) < set(grouping_set)), None
            )
            if matching_chain is None:
                chains.append([grouping_set])
            else:
                matching_chain.append(grouping_set)
    return chains


def _flag_first_customer_rows(
    customer_totals: DataFrame, chain: Sequence[GroupingSet], dimensions: Sequence[str]
) -> DataFrame:
    """Flag each customer's first row per cell for every grouping set in the chain, using a single sort."""
    sort_columns = list(
        dict.fromkeys(name for grouping_set in chain for name in grouping_set)
    )
    customer_window = Window.partitionBy("customer_id").orderBy(*sort_columns)
    has_changed = {
        name: is_distinct_from(name, lag(name).over(customer_window))
        for name in ("customer_id", *sort_columns)
    }
    flags = {}
    for grouping_set in chain:
        grouping_id = sum(
            2**bit
            for bit, name in enumerate(reversed(dimensions))
            if name not in grouping_set
        )
        flags[_get_flag_column_name(grouping_id)] = any_of(
            has_changed[name] for name in ("customer_id", *grouping_set)
        )
    return customer_totals.withColumns(flags)


def _get_flag_column_name(grouping_id: int) -> str:
    return f"first_visit_{grouping_id}"
