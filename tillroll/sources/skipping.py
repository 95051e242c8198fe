"""Range predicates built from a load's keys, for Parquet data skipping on tables sorted by those keys."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, shiftright, unix_date

MOST_RANGES = 100

# Integer keys are bucketed into blocks of 2**BLOCK_BITS values. Blocks widen by that factor if there are too many.
BLOCK_BITS = 8
MOST_BLOCKS = 100_000


def build_range_predicate(keys_df: DataFrame, column: str) -> Column:
    """Build a predicate matching all non-null values of the column. It is selective if they form a few clusters.

    Integers and dates use up to `MOST_RANGES` ranges, split at the largest gaps between values. Other
    types use a single min/max range.
    """
    key = col(column)
    data_type = dict(keys_df.dtypes)[column]
    if data_type not in ("int", "bigint", "date"):
        return key.between(*keys_df.agg(F.min(key), F.max(key)).first())

    numeric_key, bits = (
        (unix_date(key), 0) if data_type == "date" else (key, BLOCK_BITS)
    )
    while (
        len(
            blocks := _collect_blocks(
                keys_df, shiftright(numeric_key.cast("bigint"), bits)
            )
        )
        > MOST_BLOCKS
    ):
        bits += BLOCK_BITS
    if not len(blocks):
        return lit(False)

    gaps = np.diff(blocks)
    largest_gap_indices = np.argsort(-gaps, kind="stable")[: MOST_RANGES - 1]
    clusters = np.split(
        blocks, np.sort(largest_gap_indices[gaps[largest_gap_indices] > 1]) + 1
    )
    literal_template = "date_from_unix_date({})" if data_type == "date" else "{}L"
    range_template = (
        f"`{column}` >= {literal_template} AND `{column}` <= {literal_template}"
    )
    return expr(
        " OR ".join(
            range_template.format(int(c[0]) << bits, (int(c[-1]) + 1 << bits) - 1)
            for c in clusters
        )
    )


def _collect_blocks(keys_df: DataFrame, block: Column) -> np.ndarray:
    block_rows = (
        keys_df.select(block.alias("block"))
        .dropna()
        .distinct()
        .limit(MOST_BLOCKS + 1)
        .collect()
    )
    return np.sort([row.block for row in block_rows])
