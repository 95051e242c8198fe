"""Sketch-based profiling of very large feeds in bounded memory, without shuffling the input rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    get,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
)

from tillroll import schemas
from tillroll.functions.columns import explode_records
from tillroll.operators.feeds import summarize_per_feed

PERCENTILES = (1, 25, 50, 75, 99)

# Each partition produces one sketch and a single task merges them all, so cap the number of partitions.
MAX_SKETCHES = 20_000


def approx_numeric_summary(
    feeds: Mapping[str, DataFrame],
    percentiles: Sequence[int] = PERCENTILES,
    relative_error: float = 0.002,
) -> DataFrame:
    """Compute approximate percentiles of price, quantity and discount per feed.

    Each estimate is an actual column value with a rank error of at most ``relative_error`` times the value count.
    """
    quantiles = [pct / 100 for pct in percentiles]
    accuracy = round(1 / relative_error)
    sketch_expr = explode_records(
        {
            "column_name": name,
            "value_count": count(name),
            "estimates": percentile_approx(name, quantiles, accuracy),
        }
        for name in schemas.NUMERIC_COLUMNS
    )
    return (
        summarize_per_feed(
            feeds, lambda feed_df: feed_df.coalesce(MAX_SKETCHES).agg(sketch_expr)
        )
        .select("*", posexplode(lit(list(percentiles))).alias("position", "pct"))
        .select(
            "source",
            "column_name",
            "pct",
            "value_count",
            get("estimates", "position").alias("estimate"),
        )
    )


def find_frequent_keys(
    df: DataFrame,
    columns: Sequence[str] = schemas.ID_COLUMNS,
    inverse_support: int = 200,
) -> DataFrame:
    """Return the keys that make up at least ``1 / inverse_support`` of a column's non-null values, with exact counts.

    The first scan builds a Misra-Gries summary with ``2 * inverse_support`` counters per column, which has no
    false negatives. The second scan counts each candidate and groups all other values of a column together.
    """
    summaries_df = (
        df.coalesce(MAX_SKETCHES)
        .freqItems(list(columns), support=1 / (2 * inverse_support))
        .toDF(*columns)
    )
    candidates_df = (
        summaries_df.unpivot([], list(columns), "column_name", "items")
        .select("column_name", explode("items").alias("value"))
        .withColumn("key_value", col("value"))
    )
    return (
        df.unpivot([], list(columns), "column_name", "value")
        .filter("value IS NOT NULL")
        .join(broadcast(candidates_df), ["column_name", "value"], "left")
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("estimated_rows"))
        .withColumn(
            "total_rows",
            F.sum("estimated_rows").over(Window.partitionBy("column_name")),
        )
        .filter(
            isnotnull("key_value")
            & (col("estimated_rows") * inverse_support >= col("total_rows"))
        )
    )
