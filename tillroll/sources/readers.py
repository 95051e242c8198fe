"""Source table readers that resolve columns by name, regardless of column order, case or type."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    rint,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from tillroll import schemas
from tillroll.functions.columns import quote_identifier, sum_of
from tillroll.functions.numbers import finite, parse_id, parse_number
from tillroll.functions.text import BYTE_ORDER_MARK, WHITE_SPACE
from tillroll.session import run_concurrently
from tillroll.sources.scratch import materialize

SOURCE_FORMATS = ("parquet", "csv")
CATALOG_NAME = "product_details"


@dataclass(frozen=True)
class Sources:
    """The sales feeds, keyed by name in order of precedence, and the product catalog."""

    feeds: dict[str, DataFrame]
    products: DataFrame

    @property
    def tables(self) -> dict[str, DataFrame]:
        return self.feeds | {CATALOG_NAME: self.products}


def load_sources(
    spark: SparkSession,
    feed_paths: Mapping[str, str],
    catalog_path: str,
    source_format: str = "parquet",
    *,
    text_ids: bool = False,
    options: Mapping[str, str] | None = None,
) -> Sources:
    """Read one or more feeds and the product catalog. Where feeds overlap, the first listed takes precedence.

    ``text_ids`` reads IDs as strings. ``options``, such as a CSV delimiter, are passed to Spark's reader.
    """
    if not feed_paths or CATALOG_NAME in feed_paths:
        raise ValueError(f"Name at least one feed, and none of them {CATALOG_NAME!r}")

    def read_source(path: str, schema: StructType) -> DataFrame:
        return read_table(
            spark,
            path,
            schemas.with_string_ids(schema) if text_ids else schema,
            source_format,
            options,
        )

    feed_readers = {
        name: partial(read_source, path, schemas.FEED_SCHEMA)
        for name, path in feed_paths.items()
    }
    tables = run_concurrently(
        spark,
        feed_readers
        | {CATALOG_NAME: partial(read_source, catalog_path, schemas.CATALOG_SCHEMA)},
    )
    products_df = tables.pop(CATALOG_NAME)
    return Sources(tables, products_df)


def read_table(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    source_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a file or directory and apply `conform_to_schema`.

    The schema is not passed to Spark's reader, which would bind CSV columns by position and return nulls for a
    Parquet column whose name is spelled differently. If the schema has ``row_no`` and the source does not, rows
    are numbered by file name and then by position within the file.

    Column name spelling may vary between Parquet files. CSV files must share one header. A record with too few
    or too many fields raises an error, as does a quoted line break unless the ``multiLine`` option is set.
    """
    if source_format not in SOURCE_FORMATS:
        raise ValueError(
            f"Source format must be one of {SOURCE_FORMATS}, not {source_format!r}"
        )
    if source_format == "csv":
        df = _read_csv(spark, path, options or {})
    else:
        df = _read_parquet(spark, path, schema, options or {})
    if "row_no" in schema.names and "row_no" not in normalize_column_names(df.columns):
        df = (
            add_text_row_numbers(df, "row_no")
            if source_format == "csv"
            else _add_parquet_row_numbers(df)
        )
    return conform_to_schema(df, schema)


def _read_csv(
    spark: SparkSession, path: str | list[str], options: Mapping[str, str]
) -> DataFrame:
    reader = spark.read.options(**{"escape": '"', **options})
    # Spark automatically renames duplicate columns, so check the raw header for duplicates.
    header = reader.csv(path, header=False).first() or ()
    normalize_column_names([name for name in header if name])
    # Disable column pruning so that Spark detects truncated records.
    return reader.option("columnPruning", False).csv(
        path, header=True, enforceSchema=False, mode="FAILFAST"
    )


def _read_parquet(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    options: Mapping[str, str],
) -> DataFrame:
    """Read Parquet with schema merging, and coalesce the name variants of each expected column."""
    df = spark.read.load(path, "parquet", **{"mergeSchema": "true", **options})
    variants_by_name = defaultdict(dict)
    for name, data_type in df.dtypes:
        variants_by_name[_normalize_column_name(name)][name] = data_type
    for field in schema:
        if len(variants := variants_by_name[field.name]) > 1:
            values = [
                _cast_column(
                    quote_identifier(name), source_type, field.dataType.simpleString()
                )
                for name, source_type in variants.items()
            ]
            has_conflict = (
                sum_of(
                    isnotnull(quote_identifier(name)).cast("int") for name in variants
                )
                > 1
            )
            error_message = concat(
                lit(f"Columns {list(variants)} all mean {field.name!r} in "),
                "_metadata.file_path",
            )
            merged = when(has_conflict, raise_error(error_message)).otherwise(
                coalesce(*values)
            )
            df = (
                df.withColumn("_merged", merged)
                .drop(*variants)
                .withColumnRenamed("_merged", field.name)
            )
    return df


def _normalize_column_name(name: str) -> str:
    return (
        name.removeprefix(BYTE_ORDER_MARK).strip(WHITE_SPACE).lower().replace(" ", "_")
    )


def normalize_column_names(names: Sequence[str]) -> list[str]:
    """Trim and lowercase column names and replace spaces with underscores. Raises ``ValueError`` on a collision."""
    original_names: dict[str, str] = {}
    for name in names:
        normalized = _normalize_column_name(name)
        if normalized in original_names:
            raise ValueError(
                f"Columns {original_names[normalized]!r} and {name!r} both mean {normalized!r}"
            )
        original_names[normalized] = name
    return list(original_names)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename the columns using `normalize_column_names`."""
    names = normalize_column_names(df.columns)
    return df if names == df.columns else df.toDF(*names)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to fit the schema, matching them by normalized name.

    Unparseable values, NaN and infinity become null, so downstream steps handle only one kind of missing value.
    Extra columns are dropped, missing optional columns are null, and missing required columns raise ``ValueError``.
    """
    df = normalize_headers(df)
    source_types = dict(df.dtypes)
    missing_columns = [
        name
        for name in schema.names
        if name not in source_types and name not in schemas.OPTIONAL_COLUMNS
    ]
    if missing_columns:
        raise ValueError(
            f"The source lacks the columns {missing_columns}; it has {list(source_types)}"
        )
    target_types = {field.name: field.dataType.simpleString() for field in schema}
    cast_exprs = {
        name: _cast_column(name, source_types.get(name), data_type)
        for name, data_type in target_types.items()
        if data_type != source_types.get(name) or data_type == "double"
    }
    return df.withColumns(cast_exprs).to(schema)


def _cast_column(name: str, source_type: str | None, target_type: str) -> Column:
    match source_type, target_type:
        case None, _:
            return lit(None).cast(target_type)
        case "string", "bigint":
            # Spreadsheets and pandas write IDs as floats, such as 7.0, when the column has missing values.
            return parse_id(regexp_replace(name, r"\.0++\z", ""))
        case "double" | "float", "bigint":
            return when(col(name) == rint(name), col(name).try_cast(target_type))
        case "string", "double":
            return parse_number(name)
        case "double", "double":
            return finite(name)
        case _, "double":
            return finite(col(name).cast("double"))
        case "timestamp" | "timestamp_ntz", "string":
            return substring_index(col(name).cast("string"), ".", 1)
        case _:
            return col(name).try_cast(target_type)


def add_text_row_numbers(
    scan_df: DataFrame, output_column: str, *, per_file: bool = False
) -> DataFrame:
    """Add 1-based row numbers to a text or CSV scan in file order, keeping large files split across tasks.

    Generated IDs are consecutive within each file block that a task reads. They are materialized immediately,
    because another scan could assign blocks to tasks differently.
    """
    indexed_df = _add_position_columns(
        scan_df, col("_metadata.file_block_start"), monotonically_increasing_id()
    )
    return _add_row_numbers_by_block(materialize(indexed_df), output_column, per_file)


def _add_parquet_row_numbers(scan_df: DataFrame) -> DataFrame:
    return _add_row_numbers_by_block(
        _add_position_columns(scan_df, lit(0), col("_metadata.row_index")),
        "row_no",
        per_file=False,
    )


def _add_position_columns(
    scan_df: DataFrame, block_start: Column, row_index: Column
) -> DataFrame:
    return scan_df.withColumns(
        {
            "_file": col("_metadata.file_path"),
            "_block": block_start,
            "_index": row_index,
        }
    )


def _add_row_numbers_by_block(
    indexed_df: DataFrame, output_column: str, per_file: bool
) -> DataFrame:
    """Offset each row's position in its block by the row count of earlier blocks, windowing over one row per block."""
    blocks_df = indexed_df.groupBy("_file", "_block").agg(
        count("*").alias("size"), F.max("_index").alias("last")
    )
    cumulative_window = Window.partitionBy(["_file"] if per_file else []).orderBy(
        "_file", "_block"
    )
    offsets_df = blocks_df.select(
        "_file",
        "_block",
        (F.sum("size").over(cumulative_window) - col("last")).alias("_shift"),
    )
    return (
        indexed_df.join(materialize(offsets_df), ["_file", "_block"])
        .withColumn(output_column, col("_index") + col("_shift"))
        .drop("_file", "_block", "_index", "_shift")
    )
