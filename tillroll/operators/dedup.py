"""Row deduplication. "First" is always defined by explicit sort columns, never by physical row order.

Every function here reduces rows map-side before the shuffle, so a duplicated key or row shuffles at most
one row per task, however often it occurs. All comparisons are null-safe.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, min_by, struct, xxhash64

from tillroll.functions.columns import null_bitmask
from tillroll.operators.ranking import top_n_per_group


def dedup_rows(rows: DataFrame, position_col: str = "row_no") -> DataFrame:
    """Deduplicate identical rows, keeping their lowest position and adding their count as ``copies``."""
    compare_cols = [name for name in rows.columns if name != position_col]
    return rows.groupBy(compare_cols).agg(
        F.min(position_col).alias(position_col), count("*").alias("copies")
    )


def count_duplicates(
    rows: DataFrame, compare_cols: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``compare_cols`` as in `dedup_rows`, for callers that need only the ``keep`` columns.

    Shuffles a 128-bit fingerprint instead of the compared columns, which greatly reduces the shuffle size.
    """
    values = [col(name) for name in compare_cols]
    # Spark's hash functions skip nulls, so include a null bitmask in the hash.
    null_mask = null_bitmask(values)
    fingerprint = {
        "_high": xxhash64(null_mask, *values),
        "_low": xxhash64(*values, null_mask),
    }
    return dedup_rows(
        rows.withColumns(fingerprint).select("row_no", *keep, *fingerprint)
    ).drop(*fingerprint)


def dedup_keep_first(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the first row per key. Only the columns used downstream are shuffled."""
    return top_n_per_group(rows, [key], order, 1, place="_place").drop("_place")


def dedup_keep_last(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the last row per key."""
    return top_n_per_group(
        rows, [key], [desc(name) for name in order], 1, place="_place"
    ).drop("_place")


def dedup_and_count(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the first row per key, with the key's row count as ``copies``."""
    payload = struct(*[name for name in rows.columns if name != key])
    first = min_by(payload, struct(*order))
    return (
        rows.groupBy(key)
        .agg(first.alias("_first"), count("*").alias("copies"))
        .select(key, "_first.*", "copies")
    )
