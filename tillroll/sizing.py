"""DataFrame size estimates from Spark's optimizer statistics, used to choose between equivalent query plans."""

from pyspark.sql import DataFrame


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from input file sizes. Does not trigger a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def estimate_source_bytes(df: DataFrame) -> int:
    """Return the total size of the plan's inputs, ignoring unknown sizes. Joins do not inflate this estimate."""
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        leaf_nodes.apply(i).stats().sizeInBytes() for i in range(leaf_nodes.size())
    )
    return sum(size for size in sizes if size < default_size)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark would broadcast the table by itself, under ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold
