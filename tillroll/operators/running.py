"""Running aggregates, exact quantiles and as-of joins over groups of any size.

A plain window sorts a whole group in one task. Here the rows are evenly range-partitioned, so a large
group spans many tasks, and only one subtotal per partition is carried over to later partitions.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    isnull,
    least,
    lit,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
)

from tillroll.functions.columns import ColumnOrName, alias_columns
from tillroll.sources.scratch import materialize


def _null_safe_add(one: Column, other: Column) -> Column:
    return coalesce(one + other, one, other)


# Each aggregate function, paired with a function that merges two partial results, either of which may be null.
_AGGREGATES = {
    "sum": (F.sum, _null_safe_add),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


def running_aggregate(
    rows: DataFrame,
    function: Literal["sum", "min", "max"],
    columns: Sequence[str],
    *,
    order_by: Sequence[ColumnOrName],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add each group's cumulative aggregate as ``running_<column>`` and its overall one as ``total_<column>``.

    Rows that tie in ``order_by`` are processed in arbitrary order.
    """
    aggregate, combine = _AGGREGATES[function]
    keyed = rows.withColumn("_group", struct(*group_by) if group_by else lit(0))
    # Materialise because the result is read twice, and Spark would sample different range boundaries each time.
    partitioned = materialize(
        keyed.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )

    group_window = Window.partitionBy("_group")
    preceding_frame = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Only a partition's first and last groups can span partitions, so at most two rows per partition remain.
    subtotals = (
        partitioned.groupBy("_group", "_slice")
        .agg(*[aggregate(name).alias(name) for name in columns])
        .select(
            "_group",
            "_slice",
            count("*").over(group_window).alias("_slices"),
            *[
                aggregate(name).over(preceding_frame).alias(f"_before_{name}")
                for name in columns
            ],
            *[
                aggregate(name).over(group_window).alias(f"_in_group_{name}")
                for name in columns
            ],
        )
        .filter("_slices > 1")
    )

    partition_window = Window.partitionBy("_group", "_slice").orderBy(*order_by)
    running_frame = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_aggregates = partitioned.select(
        "*",
        *[
            aggregate(name).over(running_frame).alias(f"_so_far_{name}")
            for name in columns
        ],
        *[
            aggregate(name).over(full_frame).alias(f"_in_slice_{name}")
            for name in columns
        ],
    )
    return local_aggregates.join(
        broadcast(subtotals), ["_group", "_slice"], "left"
    ).select(
        *rows.columns,
        *[
            combine(col(f"_before_{name}"), col(f"_so_far_{name}")).alias(
                f"running_{name}"
            )
            for name in columns
        ],
        *[
            coalesce(f"_in_group_{name}", f"_in_slice_{name}").alias(f"total_{name}")
            for name in columns
        ],
    )


def exact_quantiles(
    frequencies: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles and summary statistics per group.

    The statistics are ``value_count``, ``mean``, sample ``std``, ``min_value`` and ``max_value``.
    ``frequencies`` is the result of ``groupBy(*group_by, value_col).count()`` over non-null values. Unlike
    Spark's ``percentile``, this never holds a group's values in one task's memory.
    """
    weighted = frequencies.withColumn("sum", col("count") * col(value_col))
    cumulative = running_aggregate(
        weighted, "sum", ["count", "sum"], order_by=[value_col], group_by=group_by
    )

    def value_at(index: Column) -> Column:
        return F.min(when(col("running_count") > index, col(value_col)))

    def interpolate_quantile(fraction: float) -> Column:
        position = (col("total_count") - 1) * fraction
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        weight = F.max(position % 1)
        return when(lower == upper, lower).otherwise(
            lower * (1 - weight) + upper * weight
        )

    mean = col("total_sum") / col("total_count")
    sum_of_squares = F.sum(col("count") * (col(value_col) - mean) ** 2)
    aggregations = {
        "value_count": F.sum("count"),
        "mean": F.max(mean),
        "std": sqrt(try_divide(sum_of_squares, F.sum("count") - 1)),
        "min_value": F.min(value_col),
        **{
            name: interpolate_quantile(float(fraction))
            for name, fraction in quantiles.items()
        },
        "max_value": F.max(value_col),
    }
    return cumulative.groupBy(*group_by).agg(*alias_columns(aggregations))


def as_of_join(
    events: DataFrame,
    changes: DataFrame,
    key: str,
    event_time: str,
    order: Sequence[str],
) -> DataFrame:
    """Join each event to its key's latest change at or before the event time, added as the struct ``in_force``.

    ``order`` lists the change timestamp column followed by its tie-breakers. ``in_force`` is null if no change
    matches. Both sides are unioned into one sorted timeline, avoiding a many-to-many join on the key.
    """
    change = struct(
        *order, *[name for name in changes.columns if name not in (key, *order)]
    )
    distinct_changes = changes.distinct().select(
        key, col(order[0]).alias(event_time), change.alias("change")
    )
    timeline = distinct_changes.unionByName(events, allowMissingColumns=True)
    # Append a row hash to the sort key so that rows with the same key and timestamp can span partitions.
    timeline = timeline.withColumns(
        {"_is_event": isnull("change"), "_spread": F.hash(*timeline.columns)}
    )
    forward_filled = running_aggregate(
        timeline,
        "max",
        ["change"],
        order_by=[event_time, "_is_event", "_spread"],
        group_by=[key],
    )
    return forward_filled.filter("_is_event").select(
        *events.columns, col("running_change").alias("in_force")
    )
