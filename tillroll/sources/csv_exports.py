"""Parsing of sales CSV exports whose headers vary between files.

Files are loaded as a DataFrame of lines, so a large file can be split across many tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_size,
    array_union,
    coalesce,
    col,
    explode,
    get,
    isnull,
    lit,
    lower,
    nullif,
    nullifzero,
    regexp_replace,
    replace,
    size,
    transform,
    translate,
    url_decode,
    when,
)

from tillroll import schemas
from tillroll.functions.columns import first_matching_label, alias_columns
from tillroll.functions.numbers import parse_id, parse_number
from tillroll.functions.records import split_record
from tillroll.functions.text import BYTE_ORDER_MARK, is_blank, trim
from tillroll.operators.dedup import dedup_keep_first
from tillroll.operators.lookup import lookup
from tillroll.sources.readers import add_text_row_numbers
from tillroll.sources.scratch import materialize


def read_export_folder(
    spark: SparkSession, path: str, pattern: str = "*.[cC][sS][vV]"
) -> DataFrame:
    """Read a directory's CSV files, non-recursively, as ``file_name``, ``line_no`` and ``line_text``."""
    raw_df = spark.read.text(path, pathGlobFilter=pattern).select(
        "_metadata.file_name", "value"
    )
    # Spark returns URL-encoded file names and strips the byte order mark (BOM) from the first line only.
    # Strip it from every line so that repeated headers can be detected.
    return add_text_row_numbers(raw_df, "line_no", per_file=True).select(
        url_decode(replace("file_name", lit("+"), lit("%2B"))).alias("file_name"),
        "line_no",
        _strip_byte_order_mark("value").alias("line_text"),
    )


def parse_file_headers(lines_df: DataFrame) -> DataFrame:
    """Parse each file's first line into raw (``written``) and normalized (``names``) column names.

    Both are null if the line is not a valid CSV record.
    """
    return (
        dedup_keep_first(lines_df, "file_name", ["line_no"])
        .withColumn("written", split_record(_strip_byte_order_mark("line_text")))
        .withColumn(
            "names",
            transform("written", lambda name: translate(lower(trim(name)), " ", "_")),
        )
        .withColumnsRenamed({"line_no": "header_no", "line_text": "header_text"})
    )


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line after the header into a ``status``, a ``reason`` and, if 'ok', the typed sale columns.

    Columns are matched by name. Missing columns, empty fields and unparseable numbers become null.
    """
    checks_by_status = _build_checks_by_status()
    reason = first_matching_label(
        {
            reason: condition
            for checks in checks_by_status.values()
            for reason, condition in checks.items()
        }
    )
    status = first_matching_label(
        {
            status: col("reason").isin(*checks)
            for status, checks in checks_by_status.items()
        },
        "ok",
    )
    # Wrapping the fields in explode() blocks predicate pushdown, so later filters do not split each line again.
    validated_df = (
        lookup(
            lines_df,
            materialize(_resolve_column_positions(lines_df)),
            "file_name",
            spread_by="line_no",
            how="inner",
        )
        .filter("line_no <> header_no")
        .withColumn("fields", explode(array(split_record("line_text"))))
        .withColumn("reason", reason)
    )
    is_valid = isnull("reason")
    positions = col("positions")
    raw_columns = {
        name: when(is_valid, get("fields", positions[i]))
        for i, name in enumerate(schemas.SALE_SCHEMA.names)
    }
    raw_df = validated_df.select(
        "file_name",
        "line_no",
        status.alias("status"),
        "reason",
        "line_text",
        *alias_columns(raw_columns),
    )
    return raw_df.withColumns({name: _parse_column(name) for name in raw_columns})


def detect_schema_drift(lines_df: DataFrame) -> DataFrame:
    """Report the occurrences, first position, raw header and drift status of each expected or actual column per file."""
    column_name = col("column_name")
    position = nullifzero(array_position("names", column_name)).cast("int")
    drift_checks = {
        "missing": col("occurrences") == 0,
        "collision": col("occurrences") > 1,
        "extra": ~column_name.isin(schemas.SALE_SCHEMA.names),
        "respelled": col("raw_header") != column_name,
    }
    return (
        parse_file_headers(lines_df)
        .withColumn("names", coalesce("names", array()))
        .withColumn(
            "column_name", explode(array_union(lit(schemas.SALE_SCHEMA.names), "names"))
        )
        .select(
            "file_name",
            "column_name",
            size(F.filter("names", lambda name: name == column_name)).alias(
                "occurrences"
            ),
            position.alias("first_position"),
            get("written", position - 1).alias("raw_header"),
        )
        .withColumn("status", first_matching_label(drift_checks, otherwise="exact"))
    )


def _resolve_column_positions(lines_df: DataFrame) -> DataFrame:
    """Return each file's header and the zero-based ``positions`` of the sale columns in it (-1 if missing)."""
    positions = transform(
        lit(schemas.SALE_SCHEMA.names),
        lambda name: array_position("names", name).cast("int") - 1,
    )
    return parse_file_headers(lines_df).select(
        "file_name",
        "header_no",
        "header_text",
        array_size("names").alias("field_count"),
        (array_size(array_distinct("names")) < array_size("names")).alias(
            "has_collision"
        ),
        positions.alias("positions"),
    )


def _build_checks_by_status() -> dict[str, dict[str, Column]]:
    """Return the conditions for rejecting or skipping a line, keyed by status and reason, in evaluation order."""
    return {
        "bad_header": {
            "the header is no valid record": isnull("field_count"),
            "the header names a column twice": col("has_collision"),
        },
        "skipped": {
            "the line is blank": is_blank("line_text"),
            "the line repeats the header": col("line_text") == col("header_text"),
        },
        "malformed": {
            "the line has broken quotes": isnull("fields"),
            "the line has too few fields": array_size("fields") < col("field_count"),
            "the line has too many fields": array_size("fields") > col("field_count"),
        },
    }


def _parse_column(name: str) -> Column:
    if name in schemas.ID_COLUMNS:
        return parse_id(name)
    if name in schemas.NUMERIC_COLUMNS:
        return parse_number(name)
    return nullif(name, lit(""))


def _strip_byte_order_mark(column: str) -> Column:
    return regexp_replace(column, f"^{BYTE_ORDER_MARK}", "")
