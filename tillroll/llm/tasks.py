"""Run NumPy code over the ``text`` column in Spark tasks, one size-bounded slice at a time."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline_outer,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.functions.columns import quote_identifier
from tillroll.llm.arrays import run_offsets

# A slice holds at most this many bytes plus one whole text, so its intermediate arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19

# Spark defaults to 64 MB per batch, and several copies are held off-heap, in the JVM and in each Python worker.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"

Columns = Mapping[str, np.ndarray | pa.Array | list]


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def add_text_columns(
    docs: DataFrame, func: Callable[[pa.Array], Columns], columns_ddl: str
) -> DataFrame:
    """Add or replace the columns in ``columns_ddl``. ``func`` must return one value per text for each column.

    Only the text is sent to Python, so Spark can still prune columns that the caller does not select.
    """
    schema = StructType.fromDDL(columns_ddl)
    arrow_schema = to_arrow_schema(schema)
    _set_default_batch_size(docs)

    @arrow_udf(schema)
    def text_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in text_slices(texts):
                yield _to_record_batch(
                    func(texts[text_slice]), arrow_schema
                ).to_struct_array()
        _release_memory()

    # Inside a generator expression the UDF is evaluated once, even if its columns are filtered on and then selected.
    passthrough_columns = [
        quote_identifier(name)
        for name in docs.columns
        if name.lower() not in schema.names
    ]
    return docs.select(
        *passthrough_columns, inline_outer(array(text_columns(sanitized_text())))
    )


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of slices. It may yield any number of rows."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    arrow_schema = to_arrow_schema(schema)
    _set_default_batch_size(df)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            batch[text_slice]
            for batch in batches
            for text_slice in text_slices(batch["text"])
        ):
            yield _to_record_batch(columns, arrow_schema)
        _release_memory()

    return df.withColumn("text", sanitized_text()).mapInArrow(process_partition, schema)


def build_output_schema(
    df: DataFrame, passthrough_column: str, columns_ddl: str
) -> StructType:
    """Build a schema of the input's ``passthrough_column`` followed by the columns in ``columns_ddl``."""
    return StructType([df.schema[passthrough_column], *StructType.fromDDL(columns_ddl)])


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of about `SLICE_BYTES`. A fixed overhead per text also bounds the rows per slice."""
    sizes = pc.binary_length(texts).to_numpy() + 64
    offsets = run_offsets(np.cumsum(sizes) // SLICE_BYTES).tolist()
    return map(slice, offsets, offsets[1:])


def _set_default_batch_size(df: DataFrame) -> None:
    """Set an Arrow batch size suited to long texts, unless the session already has one configured."""
    if df.sparkSession.conf.get(BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)


def _release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(
        values: np.ndarray | pa.Array | list, data_type: pa.DataType
    ) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema], schema
    )
