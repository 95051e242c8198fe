"""Full refresh job: audit and curate the sources, then publish the fact table and its summaries."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from tillroll.operators.cleaning import DEFAULT_RULES, FAULT_CONDITIONS, CleaningRules
from tillroll.plans.curation import curate
from tillroll.plans.findings import (
    Findings,
    audit_sources,
    log_report,
    build_run_report,
)
from tillroll.plans.ledger import LEDGER_TABLE, SalesLedger
from tillroll.plans.reporting import SUMMARIES, build_reports, aggregate_for_reports
from tillroll.quality.products import count_orphan_products
from tillroll.quality.validation import (
    CHECK_METRICS,
    RANGE_METRICS,
    ValidationError,
    describe_fact,
)
from tillroll.reports.totals import PRODUCT_COLUMNS
from tillroll.session import run_concurrently
from tillroll.sources.readers import load_sources
from tillroll.sources.tables import (
    StagedCommits,
    StoredTable,
    commit_tables,
    stage_tables,
)

FACT_TABLE = "curated_transactions"
PRODUCT_TABLE = "product_dim"
REPORT_TABLE = "refresh_report"
DASHBOARD_TABLES = (PRODUCT_TABLE, FACT_TABLE, *SUMMARIES)


@dataclass(frozen=True)
class RefreshResult:
    """The ten published tables and the run report, as read back from storage, plus the logged findings."""

    tables: dict[str, DataFrame]
    report: DataFrame
    findings: Findings


def fact_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the published fact table, partitioned by month so that reports on a period can prune partitions."""
    return StoredTable(spark, output_dir, FACT_TABLE, partition_by=["year_month"])


def read_stored_sales(
    spark: SparkSession, output_dir: str, name: str | None = None
) -> DataFrame:
    """Read sales from the named ledger or fact table. By default, prefer the ledger if it exists."""
    ledger = SalesLedger(spark, output_dir, name or LEDGER_TABLE)
    if ledger.table.current():
        return ledger.sales()
    return StoredTable(spark, output_dir, name or FACT_TABLE).read()


def full_refresh(
    spark: SparkSession,
    feed_paths: Mapping[str, str],
    catalog_path: str,
    output_dir: str,
    source_format: str = "parquet",
    *,
    rules: CleaningRules = DEFAULT_RULES,
    text_ids: bool = False,
    options: Mapping[str, str] | None = None,
    max_faulty_pct: float = 100.0,
    allow_lost_feeds: bool = False,
) -> RefreshResult:
    """Run the full pipeline and replace the ten published tables. See `load_sources` for the source arguments.

    All tables are staged, and the fact table is read back and validated, before they are committed atomically.
    A run that is interrupted or fails validation leaves the previous tables in place and is safe to retry.

    If a source changes its date or id format, cleaning drops its sales. The run therefore fails if more than
    ``max_faulty_pct`` percent of any feed's transactions are invalid or, unless ``allow_lost_feeds`` is set,
    if a non-empty feed has no valid rows.
    """
    sources = load_sources(
        spark,
        feed_paths,
        catalog_path,
        source_format,
        text_ids=text_ids,
        options=options,
    )

    def curate_and_stage() -> tuple[StagedCommits, Findings]:
        return _stage_and_validate(
            curate(sources.feeds, sources.products, rules), sources.products, output_dir
        )

    results = run_concurrently(
        spark,
        {"tables": curate_and_stage, "audit": lambda: audit_sources(sources, rules)},
    )
    (staged, checks), (audit, value_sets) = results["tables"], results["audit"]
    _check_data_loss(
        audit["transactions lost"],
        checks["validation"][0].orders,
        max_faulty_pct,
        allow_lost_feeds,
    )
    return _publish(
        staged,
        build_run_report(spark, audit | checks, value_sets),
        audit | checks,
        output_dir,
    )


def republish(fact: DataFrame, products: DataFrame, output_dir: str) -> RefreshResult:
    """Rebuild and replace the ten tables from a stored fact table, such as a ledger's, without rereading the feeds."""
    staged, checks = _stage_and_validate(fact, products, output_dir)
    return _publish(
        staged, build_run_report(fact.sparkSession, checks), checks, output_dir
    )


def _stage_and_validate(
    sales: DataFrame, products: DataFrame, output_dir: str
) -> tuple[StagedCommits, Findings]:
    spark = sales.sparkSession
    fact = fact_table(spark, output_dir)
    staged_fact = fact.stage(sales)
    fact_df = fact.read(staged_fact)

    def stage_summaries() -> tuple[StagedCommits, Findings]:
        aggregates = aggregate_for_reports(fact_df)
        orphan_counts = count_orphan_products(aggregates[PRODUCT_COLUMNS], products)
        tasks = {
            "summaries": lambda: stage_tables(
                spark, build_reports(aggregates), output_dir
            ),
            "unknown": lambda: log_report("unknown products", orphan_counts),
        }
        return tuple(run_concurrently(spark, tasks).values())

    results = run_concurrently(
        spark,
        {
            "summaries": stage_summaries,
            "products": lambda: stage_tables(
                spark, {PRODUCT_TABLE: products.drop("row_no")}, output_dir
            ),
            "checks": lambda: log_report(
                "validation",
                describe_fact(fact_df).select(
                    *dict.fromkeys(CHECK_METRICS + RANGE_METRICS)
                ),
            ),
        },
    )
    (summaries, orphan_findings), [validation] = (
        results["summaries"],
        results["checks"]["validation"],
    )
    if not validation.passed:
        raise ValidationError(f"The curated fact failed its checks: {validation}")
    return (
        results["products"] | {fact: staged_fact} | summaries,
        results["checks"] | orphan_findings,
    )


def _publish(
    staged: StagedCommits, report: DataFrame, findings: Findings, output_dir: str
) -> RefreshResult:
    tables = commit_tables(
        staged | stage_tables(report.sparkSession, {REPORT_TABLE: report}, output_dir)
    )
    return RefreshResult(
        {name: tables[name] for name in DASHBOARD_TABLES},
        tables[REPORT_TABLE],
        findings,
    )


def _check_data_loss(
    feed_stats: Sequence[Row],
    orders: int,
    max_faulty_pct: float,
    allow_lost_feeds: bool,
) -> None:
    for feed in feed_stats:
        fault_counts = {fault: feed[fault] for fault in FAULT_CONDITIONS}
        if 100 * sum(fault_counts.values()) > max_faulty_pct * feed.transactions:
            raise ValidationError(
                f"Over {max_faulty_pct}% of {feed.source}'s transactions are faulty: {fault_counts}"
            )
        if feed.transactions and not (feed.sound_rows and orders or allow_lost_feeds):
            raise ValidationError(f"No sale of {feed.source} is usable: {fault_counts}")
