"""Split a message backlog into incremental loads."""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from tillroll.functions.columns import null_bitmask
from tillroll.functions.numbers import total


def split_backlog(
    backlog: DataFrame, time_col: str, num_loads: int
) -> dict[str, DataFrame]:
    """Split a backlog into equal time intervals, oldest first, keyed by a load id for `KeyedTable.upsert`.

    Load ids are deterministic, so a restarted job skips completed loads. They include a checksum of all
    values, so a different backlog gets new ids and none of its rows are skipped.
    """
    if num_loads < 1:
        raise ValueError("A backlog needs at least one load")
    timestamp = col(time_col)
    row_hash = xxhash64(null_bitmask(backlog.columns), *backlog.columns).cast(
        "decimal(38, 0)"
    )
    aggregations = (
        F.min(timestamp),
        F.max(timestamp),
        count("*"),
        count(timestamp),
        total(row_hash),
    )
    min_ts, max_ts, row_count, non_null_count, checksum = backlog.agg(
        *aggregations
    ).first()
    if non_null_count < row_count:
        raise ValueError(
            f"{row_count - non_null_count} rows have no {time_col} and would be in no load"
        )
    if row_count == 0:
        min_ts = max_ts = datetime(1970, 1, 1)

    # Pass the timestamps to Spark as strings to avoid time zone conversion.
    bounds = [
        lit(str(min_ts + (max_ts - min_ts) * i // num_loads)).cast("timestamp_ntz")
        for i in range(num_loads + 1)
    ]
    return {
        f"{load_no}/{num_loads} of {row_count} rows with hash {int(checksum) % 2**64:016x}": backlog.filter(
            (timestamp >= start)
            & (timestamp <= end if load_no == num_loads else timestamp < end)
        )
        for load_no, (start, end) in enumerate(pairwise(bounds), start=1)
    }
