"""A many-to-one join that salts hot keys to handle data skew."""

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillroll.sizing import fits_broadcast

SAMPLE_FRACTION = 0.01

# Maximum number of keys to salt. Any other key accounts for under 0.01% of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    *,
    spread_by: str,
    how: str = "left",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join rows to a lookup table that has one row per join key.

    Never forces a broadcast. If either side is within the session's broadcast threshold, this is a plain
    join and Spark chooses the strategy. Otherwise, sampling detects hot keys that would overload a shuffle
    partition. Their rows are salted and the matching lookup row is replicated once per salt.
    Sampling affects only the partitioning, never the result.

    Args:
        spread_by: A column of ``rows`` that varies within each key. The salt is derived from its hash rather
            than a random number, so a retried task sends each row to the same partition.
        how: ``left`` or ``inner``.
        key_source: A DataFrame with roughly the same key distribution as ``rows`` that is cheaper to sample.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A lookup is a left or an inner join, not {how!r}")
    key_source = rows if key_source is None else key_source
    num_salts = (
        None
        if fits_broadcast(table) or fits_broadcast(key_source)
        else _salts_per_key(key_source, key)
    )
    if num_salts is None:
        return rows.join(table, key, how)

    salted = rows.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
    replicated = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    if how == "left":
        # Drops no rows, but tells Spark the join keys are unique so it can eliminate a join whose columns are unused.
        replicated = replicated.dropDuplicates([key, "_salt"])
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def _salts_per_key(rows: DataFrame, key: str) -> Column | None:
    """Return an expression for each key's salt count, or None if no key exceeds half a shuffle partition.

    The count is a power of two that limits each salt to at most an eighth of a partition.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = xxhash64(key)
    sampled = rows.select(key_hash.alias("key_hash")).sample(SAMPLE_FRACTION, seed=0)
    counts = dict(
        sampled.rollup("key_hash").count().orderBy(desc("count")).take(MAX_HOT_KEYS + 1)
    )
    sample_size = counts.pop(None, 0)

    hot_keys = defaultdict(list)
    for hash_value, count in counts.items():
        partitions_filled = count / sample_size * num_partitions
        if partitions_filled > 0.5:
            hot_keys[2 ** math.ceil(math.log2(8 * partitions_filled))].append(
                hash_value
            )
    if not hot_keys:
        return None
    return coalesce(
        *[
            when(key_hash.isin(hashes), num_salts)
            for num_salts, hashes in hot_keys.items()
        ],
        lit(1),
    )
