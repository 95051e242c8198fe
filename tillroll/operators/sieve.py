"""Bloom filtering to reduce a DataFrame before a join, without shuffling it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

# Maximum number of 64-bit cells to broadcast, regardless of the number of keys.
CELLS = 1 << 20


def bloom_filter_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Keep all rows whose key is in ``keys``, including null, plus all rows of any false-positive keys.

    Each key sets two bits in one cell of the Bloom filter. Callers must follow this with an exact match, so
    that a saturated filter affects only performance, not correctness.
    """
    key_hash = xxhash64(col(key).cast(keys.schema[key].dataType))
    cell_index = shiftright(key_hash, 12).bitwiseAND(CELLS - 1)
    bit_positions = [
        shiftright(key_hash, offset).bitwiseAND(63).cast("int") for offset in (0, 6)
    ]
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in bit_positions
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_filter = keys.groupBy(cell_index.alias("_cell")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (cell_index == col("_cell")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")
