"""Scratch space on shared storage, for intermediate results that must survive executor loss."""

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.files import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode may fall back to the temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    return Location(spark, get_shared_dir(spark)).new_temporary_folder("tillroll").path


def materialize(df: DataFrame, split_by: str | None = None) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and read it back, so that it is computed only once.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, the table supports
    column pruning and gives Spark accurate size statistics for join planning. ``split_by`` partitions it by
    a low-cardinality column, enabling partition pruning for filters on that column.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    df.write.parquet(path, partitionBy=split_by)
    return spark.read.schema(df.schema).parquet(path)
