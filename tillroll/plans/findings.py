"""Small data quality reports logged during a job, and the run report stored with its output tables."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc

from tillroll.functions.columns import literal_table
from tillroll.operators.catalog import current_catalog
from tillroll.operators.cleaning import DEFAULT_RULES, CleaningRules
from tillroll.operators.feeds import stack
from tillroll.operators.ranking import top_n_per_group
from tillroll.quality import profiling
from tillroll.quality.feed_census import FeedProfile
from tillroll.quality.validation import RANGE_METRICS
from tillroll.session import run_concurrently
from tillroll.sources.readers import CATALOG_NAME, Sources
from tillroll.sources.scratch import materialize

log = logging.getLogger("tillroll")

# Rows of each logged report, keyed by report title.
Findings = dict[str, list[Row]]

MAX_LOGGED_VALUES = 25


def log_report(title: str, report: DataFrame) -> Findings:
    """Collect, log and return a report. It must have only a few rows per table or column, regardless of data size."""
    return _log_rows(title, report.collect())


def describe_sources(sources: Sources) -> Findings:
    """Log each table's schema and a preview of each feed with contact details masked."""
    for name, table in sources.tables.items():
        log.info(
            "columns of %s\n  %s",
            name,
            _format_log_line(profiling.schema_report(table)),
        )
    preview_tasks = {
        name: partial(log_report, f"first rows of {name}", profiling.preview(feed))
        for name, feed in sources.feeds.items()
    }
    return _merged(run_concurrently(sources.products.sparkSession, preview_tasks))


def audit_sources(
    sources: Sources, rules: CleaningRules = DEFAULT_RULES
) -> tuple[Findings, DataFrame]:
    """Log and return a profile of the raw sources, including what cleaning removes and fills.

    Also returns the full `FeedProfile.value_sets`, of which only the most frequent values are logged.
    """

    def profile_feeds() -> tuple[FeedProfile, DataFrame, Findings]:
        profile = FeedProfile(sources.feeds, current_catalog(sources.products), rules)
        value_sets = materialize(profile.value_sets())
        top_values = top_n_per_group(
            value_sets, ["column_name"], [desc("row_count")], MAX_LOGGED_VALUES
        )
        return profile, value_sets, log_report("commonest labels", top_values)

    audits = {
        "rows": profile_feeds,
        "catalog": lambda: profiling.audit_tables(
            {CATALOG_NAME: sources.products}
        ).collect(),
        "previews": lambda: describe_sources(sources),
        "numbers": lambda: log_report(
            "numeric statistics", profiling.numeric_summary(sources.feeds)
        ),
    }
    feed_stats, catalog_shape, previews, numeric_stats = run_concurrently(
        sources.products.sparkSession, audits
    ).values()
    profile, value_sets, top_labels = feed_stats
    counts = (
        _log_rows("shapes and repeats", profile.shapes() + catalog_shape)
        | _log_rows("missing values", profile.missing_values())
        | _log_rows("rows removed", profile.funnel())
        | _log_rows("transactions lost", profile.losses())
        | _log_rows("values filled", profile.fills())
    )
    return previews | numeric_stats | counts | top_labels, value_sets


def build_run_report(
    spark: SparkSession, findings: Findings, value_sets: DataFrame | None = None
) -> DataFrame:
    """Return a run's main metrics by ``section`` and ``item``. Runs that read no feeds have only fact table metrics."""
    [fact_stats], [unmatched] = findings["validation"], findings["unknown products"]
    metrics = [
        *[
            ("rows_read", row.table_name, row.row_count)
            for row in findings.get("shapes and repeats", [])
        ],
        *[
            ("rows_removed", row.step, row.rows_removed)
            for row in findings.get("rows removed", [])
        ],
        *[
            ("values_filled", row.column_name, row.filled_count)
            for row in findings.get("values filled", [])
        ],
        *[("fact", name, fact_stats[name]) for name in RANGE_METRICS],
        ("fact", "unmatched_sales", unmatched.orders),
    ]

    def build_record(section: str, item: str, value: object) -> dict[str, object]:
        number, text = (
            (None, value and str(value))
            if section == "fact" and item.endswith("_date")
            else (value, None)
        )
        return {
            "section": section,
            "item": item,
            "value_num": number,
            "value_text": text,
        }

    casts = {
        "value_num": col("value_num").cast("double"),
        "value_text": col("value_text").cast("string"),
    }
    parts = [
        literal_table(spark, (build_record(*metric) for metric in metrics)).withColumns(
            casts
        )
    ]
    if value_sets is not None:
        parts.append(
            value_sets.select("column_name", "clean_value", "row_count").toDF(
                "section", "item", "value_num"
            )
        )
    return stack(parts)


def _log_rows(title: str, rows: list[Row]) -> Findings:
    log.info(
        "%s%s", title, "".join(f"\n  {_format_log_line(row.asDict())}" for row in rows)
    )
    return {title: rows}


def _merged(task_findings: Mapping[str, Findings]) -> Findings:
    return {
        title: rows
        for findings in task_findings.values()
        for title, rows in findings.items()
    }


def _format_log_line(values: Mapping[str, object]) -> str:
    return ", ".join(f"{name}={value!r}" for name, value in values.items())
