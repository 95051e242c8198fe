"""Jobs for CSV sales exports. Each accepts a DataFrame of lines or the path to a directory of CSV files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when

from tillroll import schemas
from tillroll.operators.catalog import current_catalog
from tillroll.operators.cleaning import DEFAULT_RULES, CleaningRules
from tillroll.operators.feeds import stack
from tillroll.plans.curation import curate_rows
from tillroll.plans.refresh import fact_table
from tillroll.sources.csv_exports import parse_export_lines, read_export_folder
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import commit_tables, publish_tables, stage_tables

RAW_TABLE = "export_sales"
QUARANTINE_TABLE = "export_quarantine"
FILE_REPORT_TABLE = "export_file_report"

_LINE_KEY = ("file_name", "line_no")


@dataclass(frozen=True)
class ParsedExports:
    """Raw export ``lines`` and their materialized ``parsed`` form, shared across jobs to avoid reparsing."""

    lines: DataFrame
    parsed: DataFrame


Exports = ParsedExports | DataFrame | str


def parse_exports(spark: SparkSession, exports: Exports) -> ParsedExports:
    """Read and parse the exports, unless already parsed. Raw text is kept only for lines that are not 'ok'."""
    if isinstance(exports, ParsedExports):
        return exports
    lines = (
        exports
        if isinstance(exports, DataFrame)
        else read_export_folder(spark, str(exports))
    )
    parsed = parse_export_lines(lines).withColumn(
        "line_text", when(isnotnull("reason"), col("line_text"))
    )
    return ParsedExports(lines, materialize(parsed, split_by="status"))


def ingest_exports(
    spark: SparkSession, exports: Exports, output_dir: str
) -> dict[str, DataFrame]:
    """Publish parseable lines as typed raw sales, and quarantine the rest with their text and rejection reason.

    Together the two tables account for every line after a header. Both contain unmasked contact details.
    """
    parsed = parse_exports(spark, exports).parsed
    tables = {
        RAW_TABLE: parsed.filter("status = 'ok'").select(
            *_LINE_KEY, *schemas.SALE_SCHEMA.names
        ),
        QUARANTINE_TABLE: parsed.filter("status <> 'ok'").select(
            *_LINE_KEY, "status", "reason", "line_text"
        ),
    }
    return publish_tables(spark, tables, output_dir)


def curate_exports(
    spark: SparkSession,
    exports: Exports,
    products: DataFrame,
    output_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> dict[str, DataFrame]:
    """Publish the fact table for any number of files, along with a per-file report of line outcomes.

    Each file is treated as one feed, and files take precedence in file name order.
    """
    exports = parse_exports(spark, exports)
    raw_sales = exports.parsed.filter("status = 'ok'").withColumn(
        "source", col("file_name")
    )
    fact = fact_table(spark, output_dir)
    staged = fact.stage(
        curate_rows(raw_sales, current_catalog(products), _LINE_KEY, rules)
    )
    report = _build_file_report(exports.lines, exports.parsed, fact.read(staged))
    return commit_tables(
        {fact: staged} | stage_tables(spark, {FILE_REPORT_TABLE: report}, output_dir)
    )


def _build_file_report(
    lines: DataFrame, parsed: DataFrame, fact: DataFrame
) -> DataFrame:
    """Count the lines after each file's header by outcome: skipped, unreadable, dropped by cleaning, or kept."""
    outcomes = [
        lines.select("file_name"),
        parsed.select("file_name", "status"),
        fact.select(col("source").alias("file_name"), lit(True).alias("kept")),
    ]
    status = col("status")
    return (
        stack(outcomes)
        .groupBy("file_name")
        .agg(
            count(status).alias("lines_read"),
            count_if(status == "skipped").alias("skipped"),
            count_if(status.isin("bad_header", "malformed")).alias("unreadable"),
            (count_if(status == "ok") - count("kept")).alias("dropped"),
            count("kept").alias("kept"),
        )
    )
