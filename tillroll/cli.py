"""Command-line interface. Run ``python -m tillroll --help`` for usage."""

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillroll import queries, schemas
from tillroll.functions.dates import DATE_FORMATS
from tillroll.operators.catalog import current_catalog
from tillroll.operators.cleaning import CleaningRules
from tillroll.plans import dashboard_pages, exports, refresh, reporting, star_schema
from tillroll.plans.catalog_store import CATALOG_TABLE, CatalogStore
from tillroll.plans.ledger import LEDGER_TABLE, SalesLedger
from tillroll.plans.live_summaries import (
    DAILY_REVENUE,
    MARKET_REVENUE,
    WEEKLY_TOP_PRODUCTS,
)
from tillroll.quality.restatements import (
    compare_facts,
    compare_refreshes,
    restated_months,
)
from tillroll.quality.validation import ValidationError, validate_curated
from tillroll.session import build_session
from tillroll.sources.readers import SOURCE_FORMATS, read_table
from tillroll.sources.tables import StoredTable, reload_table, reload_tables
from tillroll.sources.writers import EXPORT_FORMATS, export_table
from tillroll.streaming import deliveries

# Summaries refreshed by every command that modifies the ledger.
LEDGER_SUMMARIES = (MARKET_REVENUE, DAILY_REVENUE, WEEKLY_TOP_PRODUCTS)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    try:
        return arguments.run(arguments) or 0
    except (ValidationError, ValueError, FileNotFoundError, AnalysisException) as error:
        print(f"tillroll: {error}", file=sys.stderr)
        return 1


def _cmd_refresh(arguments: Namespace) -> None:
    """Audit and curate the feeds, then publish the fact table and its summaries."""
    result = refresh.full_refresh(
        build_session(),
        _get_feed_paths(arguments),
        arguments.catalog,
        arguments.output,
        arguments.format,
        rules=_build_cleaning_rules(arguments),
        text_ids=arguments.text_ids,
        options=dict(arguments.option),
        max_faulty_pct=arguments.max_faulty_pct,
        allow_lost_feeds=arguments.allow_lost_feeds,
    )
    reporting.compute_control_totals(result.tables).show(truncate=False)


def _cmd_reports(arguments: Namespace) -> None:
    """Republish the summaries from the published fact table."""
    published_tables = reporting.publish_reports(
        _read_published_table(arguments, refresh.FACT_TABLE), arguments.output
    )
    reporting.compute_control_totals(published_tables).show(truncate=False)


def _cmd_republish(arguments: Namespace) -> None:
    """Rebuild the ten dashboard tables from the ledger so the KPIs and summaries include merged deliveries."""
    result = refresh.republish(
        _read_stored_sales(arguments), _read_products(arguments), arguments.output
    )
    reporting.compute_control_totals(result.tables).show(truncate=False)


def _cmd_pages(arguments: Namespace) -> None:
    """Publish the tables for the four dashboard pages from stored sales."""
    city_regions_df = _read_source(
        arguments, arguments.regions, schemas.CITY_REGIONS_SCHEMA
    )
    dashboard_pages.publish_pages(
        _read_stored_sales(arguments), city_regions_df, arguments.output
    )


def _cmd_star(arguments: Namespace) -> None:
    """Publish stored sales with date, product, customer and city dimensions to the 'star' subdirectory."""
    lookup_dfs = _read_products(arguments), _read_source(
        arguments, arguments.regions, schemas.CITY_REGIONS_SCHEMA
    )
    star_schema.publish_star_schema(
        _read_stored_sales(arguments), *lookup_dfs, f"{arguments.output}/star"
    )


def _cmd_validate(arguments: Namespace) -> int:
    """Validate a published fact table and exit with status 1 on failure."""
    report = validate_curated(_read_published_table(arguments, arguments.table)).first()
    for name, value in report.asDict().items():
        print(f"{name}: {value}")
    return 0 if report.passed else 1


def _cmd_compare(arguments: Namespace) -> None:
    """Compare the published fact table with an earlier version, by month or by sale."""
    table = refresh.fact_table(build_session(), arguments.output)
    current_snapshot = table.require_current()
    earlier_snapshot = table.version(arguments.version or current_snapshot.version - 1)
    old_df = table.read(earlier_snapshot)
    new_df = table.read(current_snapshot)
    monthly_diff_df = restated_months(compare_facts(old_df, new_df)).orderBy(
        "year_month"
    )
    _show_or_export(
        compare_refreshes(old_df, new_df) if arguments.sales else monthly_diff_df,
        arguments,
    )


def _cmd_exports(arguments: Namespace) -> None:
    """Ingest a directory of CSV files with differing headers and publish the curated fact table."""
    spark = build_session()
    parsed_exports = exports.parse_exports(spark, arguments.folder)
    exports.ingest_exports(spark, parsed_exports, arguments.output)
    published_tables = exports.curate_exports(
        spark,
        parsed_exports,
        _read_products(arguments),
        arguments.output,
        _build_cleaning_rules(arguments),
    )
    published_tables[exports.FILE_REPORT_TABLE].orderBy(
        "unreadable", ascending=False
    ).show(truncate=False)


def _cmd_load(arguments: Namespace) -> None:
    """Merge a batch of deliveries into the sales ledger and refresh its summaries."""
    ledger = _open_ledger(arguments)
    catalog_df = _read_current_catalog(arguments)
    if arguments.feed:
        feeds = {
            name: _read_source(arguments, path, schemas.FEED_SCHEMA)
            for name, path in _get_feed_paths(arguments).items()
        }
        ledger.start(feeds, catalog_df)
    merge = ledger.apply_corrections if arguments.corrections else ledger.add_new_sales
    merge(
        _read_source(arguments, arguments.deliveries, schemas.DELIVERIES_SCHEMA),
        catalog_df,
        arguments.load_id,
    )
    for summary in LEDGER_SUMMARIES:
        summary.refresh(ledger.table)


def _cmd_catalog(arguments: Namespace) -> None:
    """Apply a change log batch to the stored catalog and restate the affected sales in the ledger."""
    store = CatalogStore(build_session(), arguments.output)
    store.start(_read_products(arguments))
    store.apply_updates(
        _read_source(arguments, arguments.updates, schemas.CATALOG_UPDATES_SCHEMA),
        arguments.load_id,
    )
    ledger = _open_ledger(arguments)
    if ledger.table.current():
        print(f"restated sales: {ledger.restate(store.products()).count()}")
        for summary in LEDGER_SUMMARIES:
            summary.refresh(ledger.table)


def _cmd_stream(arguments: Namespace) -> None:
    """Curate a directory of deliveries as a stream, keeping the sales ledger and its summaries up to date."""
    stream_df = deliveries.read_delivery_stream(build_session(), arguments.folder)
    catalog_df = _read_current_catalog(arguments)
    ledger = _open_ledger(arguments)
    deliveries.start_curation_stream(
        stream_df, catalog_df, ledger, LEDGER_SUMMARIES, arguments.interval
    ).awaitTermination()


def _cmd_monitor(arguments: Namespace) -> None:
    """Monitor a directory as a stream, counting invalid and late deliveries per source and day."""
    spark = build_session()
    stream_df = deliveries.read_delivery_stream(spark, arguments.folder)
    checked_table = deliveries.checked_deliveries(spark, arguments.output)
    deliveries.start_quality_monitor_stream(
        stream_df, checked_table, interval=arguments.interval
    ).awaitTermination()


def _cmd_show(arguments: Namespace) -> None:
    """Print or export a published table."""
    _show_or_export(_read_published_table(arguments, arguments.table), arguments)


def _cmd_handover(arguments: Namespace) -> None:
    """Export the ten dashboard tables to unversioned directories for a BI tool to load."""
    for name, df in reload_tables(
        build_session(), arguments.output, refresh.DASHBOARD_TABLES
    ).items():
        export_table(df, f"{arguments.folder}/{name}", arguments.save_format)


def _cmd_folders(arguments: Namespace) -> None:
    """Print the Parquet directories for a table's current version."""
    table = StoredTable(build_session(), arguments.output, arguments.table)
    for folder in (
        table.unused_folders() if arguments.unused else table.current_folders()
    ):
        print(folder)


def _cmd_list(_arguments: Namespace) -> None:
    """List the named queries."""
    for name, query in queries.get_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")


def _cmd_query(arguments: Namespace) -> None:
    """Run a named query on a directory of source tables."""
    query = queries.get_queries()[arguments.name]
    stores_tables = "output_dir" in inspect.signature(query).parameters
    if arguments.output and not stores_tables:
        raise SystemExit(
            f"{arguments.name} stores no tables; use --save to keep its result"
        )
    _show_or_export(
        query(
            build_session(),
            arguments.data,
            *([arguments.output] if stores_tables else []),
        ),
        arguments,
    )


def _show_or_export(df: DataFrame, arguments: Namespace) -> None:
    if arguments.save is None:
        df.show(arguments.rows, truncate=60)
    else:
        export_table(df, arguments.save, arguments.save_format)


def _read_published_table(arguments: Namespace, name: str) -> DataFrame:
    """Read a table from the output directory, excluding any internal metadata."""
    spark = build_session()
    if name == LEDGER_TABLE:
        return SalesLedger(spark, arguments.output).sales()
    if name == CATALOG_TABLE:
        return CatalogStore(spark, arguments.output).products()
    for summary in LEDGER_SUMMARIES:
        if name == summary.name:
            return summary.read(SalesLedger(spark, arguments.output).table)
    return reload_table(spark, arguments.output, name)


def _read_stored_sales(arguments: Namespace) -> DataFrame:
    return refresh.read_stored_sales(build_session(), arguments.output, arguments.table)


def _read_source(arguments: Namespace, path: str, schema: StructType) -> DataFrame:
    return read_table(
        build_session(), path, schema, arguments.format, dict(arguments.option)
    )


def _read_products(arguments: Namespace) -> DataFrame:
    return _read_source(arguments, arguments.catalog, schemas.CATALOG_SCHEMA)


def _read_current_catalog(arguments: Namespace) -> DataFrame:
    """Read the catalog stored by the ``catalog`` command, falling back to the source product list."""
    store = CatalogStore(build_session(), arguments.output)
    return (
        store.products()
        if store.table.current()
        else current_catalog(_read_products(arguments))
    )


def _open_ledger(arguments: Namespace) -> SalesLedger:
    return SalesLedger(
        build_session(), arguments.output, rules=_build_cleaning_rules(arguments)
    )


def _build_cleaning_rules(arguments: Namespace) -> CleaningRules:
    return CleaningRules(
        date_formats=arguments.date_format or DATE_FORMATS,
        prefer_catalog=arguments.prefer_catalog,
    )


def _get_feed_paths(arguments: Namespace) -> dict[str, str]:
    paths = dict(arguments.feed)
    if len(paths) < len(arguments.feed):
        raise ValueError("Each --feed needs a name of its own")
    return paths


def _parse_key_value(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if not name or not value:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler function."""
    key_value_kwargs = {"type": _parse_key_value, "action": "append", "default": []}

    output_opts = argparse.ArgumentParser(add_help=False)
    output_opts.add_argument(
        "--output", required=True, help="the folder of published tables"
    )

    table_opts = argparse.ArgumentParser(add_help=False)
    table_opts.add_argument(
        "--table",
        help="the stored sales to start from; by default the ledger, or else the fact",
    )

    reader_opts = argparse.ArgumentParser(add_help=False)
    reader_opts.add_argument(
        "--format",
        choices=SOURCE_FORMATS,
        default="parquet",
        help="of the tables to read",
    )
    reader_opts.add_argument(
        "--option",
        **key_value_kwargs,
        metavar="NAME=VALUE",
        help="for Spark's reader, such as 'sep=;'",
    )

    catalog_opts = argparse.ArgumentParser(add_help=False, parents=[reader_opts])
    catalog_opts.add_argument("--catalog", required=True, help="the product list")

    curation_opts = argparse.ArgumentParser(add_help=False, parents=[catalog_opts])
    curation_opts.add_argument(
        "--date-format",
        action="append",
        help="an accepted date form such as d/M/yyyy; repeatable",
    )
    curation_opts.add_argument(
        "--prefer-catalog",
        action="store_true",
        help="let catalog names overrule those on sales",
    )

    load_opts = argparse.ArgumentParser(add_help=False)
    load_opts.add_argument(
        "--load-id",
        help="a name for this load; a load of that name that is done is skipped",
    )

    stream_opts = argparse.ArgumentParser(add_help=False)
    stream_opts.add_argument("folder", help="where Parquet files of deliveries arrive")
    stream_opts.add_argument(
        "--interval",
        help="such as '1 minute'; without it the job ends once it has caught up",
    )

    export_opts = argparse.ArgumentParser(add_help=False)
    export_opts.add_argument("--save-format", choices=EXPORT_FORMATS, default="parquet")

    result_opts = argparse.ArgumentParser(add_help=False, parents=[export_opts])
    result_opts.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    result_opts.add_argument(
        "--save",
        help="write the whole result to this new folder instead of printing it",
    )

    parser = argparse.ArgumentParser(
        prog="tillroll", description="Curate retail sales feeds and report on them."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh_parser = add_command("refresh", _cmd_refresh, curation_opts, output_opts)
    refresh_parser.add_argument(
        "--feed",
        **key_value_kwargs,
        required=True,
        metavar="NAME=PATH",
        help="repeatable; the first wins",
    )
    refresh_parser.add_argument(
        "--text-ids", action="store_true", help="identifiers are codes, not numbers"
    )
    refresh_parser.add_argument(
        "--max-faulty-pct",
        type=float,
        default=100,
        help="publish nothing if more sales are faulty",
    )
    refresh_parser.add_argument(
        "--allow-lost-feeds",
        action="store_true",
        help="publish even if a feed has no usable row",
    )
    add_command("reports", _cmd_reports, output_opts)
    add_command("republish", _cmd_republish, table_opts, catalog_opts, output_opts)
    for name, handler, source_opts in (
        ("pages", _cmd_pages, reader_opts),
        ("star", _cmd_star, catalog_opts),
    ):
        add_command(name, handler, table_opts, source_opts, output_opts).add_argument(
            "--regions", required=True, help="the list of cities"
        )
    add_command("validate", _cmd_validate, output_opts).add_argument(
        "table", nargs="?", default=refresh.FACT_TABLE
    )
    compare_parser = add_command("compare", _cmd_compare, output_opts, result_opts)
    compare_parser.add_argument(
        "--version",
        type=int,
        help="the earlier version; by default the one before the current",
    )
    compare_parser.add_argument(
        "--sales", action="store_true", help="list each sale that differs"
    )
    add_command("handover", _cmd_handover, output_opts, export_opts).add_argument(
        "folder", help="a new folder for the copies"
    )
    add_command("exports", _cmd_exports, curation_opts, output_opts).add_argument(
        "folder", help="where the CSV files lie"
    )

    load_parser = add_command("load", _cmd_load, curation_opts, output_opts, load_opts)
    load_parser.add_argument("deliveries", help="the load's file or folder")
    load_parser.add_argument(
        "--feed",
        **key_value_kwargs,
        metavar="NAME=PATH",
        help="an extract that a new ledger starts from",
    )
    load_parser.add_argument(
        "--corrections",
        action="store_true",
        help="let a sale's latest version hold, not its first",
    )
    add_command(
        "catalog", _cmd_catalog, curation_opts, output_opts, load_opts
    ).add_argument("updates", help="the load's file or folder")
    add_command("stream", _cmd_stream, curation_opts, output_opts, stream_opts)
    add_command("monitor", _cmd_monitor, output_opts, stream_opts)

    add_command("show", _cmd_show, output_opts, result_opts).add_argument("table")
    folders_parser = add_command("folders", _cmd_folders, output_opts)
    folders_parser.add_argument("table")
    folders_parser.add_argument(
        "--unused",
        action="store_true",
        help="print those that are no longer needed instead",
    )
    add_command("list", _cmd_list)
    query_parser = add_command("query", _cmd_query, result_opts)
    query_parser.add_argument("name", choices=queries.get_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="the folder of source tables"
    )
    query_parser.add_argument(
        "--output", help="where a query that stores tables keeps them"
    )
    return parser
