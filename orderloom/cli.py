"""Command-line interface: `python -m orderloom {report,job,stream,table,sql} ...`.

Each command maps to a library function and exposes that function's parameters as options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from orderloom.cli_options import add_options
from orderloom.estimates.buyers import approx_distinct_buyers, approx_shared_buyers
from orderloom.estimates.distributions import (
    approx_heavy_products,
    approx_spend_quantiles,
)
from orderloom.jobs import (
    catalog_feed,
    customer_feed,
    customer_merge,
    customer_stats,
    line_gate,
    loading,
    price_history,
    product_feed,
    product_ranking,
    repricing,
    repricing_trials,
    segments,
    snapshot_feed,
)
from orderloom.models.customers import cluster_customers, predict_customer_reorder
from orderloom.models.demand import forecast_maker_demand, maker_price_sensitivity
from orderloom.models.recommendations import recommend_product_types
from orderloom.operators.admission import Refused
from orderloom.plans import intake, nightly
from orderloom.quality import checks, error_log, reconciliation
from orderloom.reports import (
    catalog,
    cohorts,
    customers,
    demand,
    gate,
    makers,
    permissions,
    prices,
    products,
    ranges,
)
from orderloom.session import build_session
from orderloom.sources.exports import FORMATS, ExportedTables, export
from orderloom.sources.schemas import BATCH_FEEDS, UnknownTable
from orderloom.sources.tables import SchemaMismatch, Tables
from orderloom.sources.views import register_views
from orderloom.sources.warehouse import (
    ChangedArguments,
    ConcurrentWrite,
    Warehouse,
    WrongSource,
)
from orderloom.streaming import buyers, feeds, totals

REPORTS = (
    customers.above_average_customers,
    customers.duplicate_customer_groups,
    cohorts.customer_cohort_retention,
    customer_merge.merge_outcomes,
    products.product_sales_ranking,
    products.product_abc_classes,
    products.first_and_last_sale,
    products.frequent_type_bundles,
    demand.monthly_demand_top_state,
    demand.monthly_demand_all_states,
    makers.extreme_maker_sales,
    makers.extreme_makers_by_state,
    makers.makers_covering_demand,
    ranges.full_range_buyers,
    ranges.full_range_buyers_all_makers,
    ranges.missing_range_types,
    catalog.product_catalog,
    catalog.order_line_details,
    prices.price_periods,
    prices.price_history_breaks,
    prices.unlogged_catalog_prices,
    price_history.unpaired_images,
    prices.catalog_as_of,
    prices.order_line_list_prices,
    permissions.unused_permissions,
    permissions.unpermitted_past_sales,
    repricing_trials.repricing_outlook,
    repricing_trials.repeated_repricing,
    customer_feed.customer_versions,
    gate.line_outcomes,
    gate.batch_verdicts,
    gate.refused_batch_customers,
    gate.blocking_permissions,
    checks.check_keys,
    checks.check_status_domains,
    checks.check_feed_widths,
    checks.check_references,
    checks.profile_columns,
    error_log.feed_error_log,
    reconciliation.reconcile_feeds,
    approx_distinct_buyers,
    approx_shared_buyers,
    approx_spend_quantiles,
    approx_heavy_products,
    forecast_maker_demand,
    maker_price_sensitivity,
    cluster_customers,
    predict_customer_reorder,
    recommend_product_types,
)

# Maps each job and stream to the source table for each of its DataFrame parameters.
JOBS = {
    loading.load_base_tables: {},
    loading.import_tables: {},
    loading.compact_tables: {},
    loading.number_order_lines: {},
    customer_stats.refresh_customer_stats: {},
    segments.check_customers: {},
    segments.segment_customers: {},
    segments.segment_customers_by_range: {},
    customer_feed.apply_customer_changes: {"feed": "customer_changes"},
    customer_feed.quarantine_invalid_changes: {"feed": "customer_changes"},
    customer_merge.merge_duplicate_customers: {},
    product_ranking.refresh_product_ranking: {},
    product_ranking.store_totals_by_source: {},
    repricing.reprice_products: {},
    repricing.merge_price_lists: {},
    repricing.publish_prices: {},
    price_history.capture_price_changes: {"feed": "product_updates"},
    price_history.open_price_history: {},
    price_history.soft_delete_entries: {"ids": "history_deletes"},
    price_history.soft_delete_entries_before: {},
    product_feed.replay_product_updates: {"feed": "product_updates"},
    product_feed.replace_catalog: {"snapshot": "products"},
    snapshot_feed.adopt_snapshots: {"feed": "catalog_snapshots"},
    catalog_feed.check_catalog_feed: {"feed": "catalog_inserts"},
    catalog_feed.ingest_catalog: {"feed": "catalog_inserts"},
    line_gate.check_line_feed: {"feed": "incoming_lines"},
    line_gate.admit_lines: {"feed": "incoming_lines"},
    line_gate.grant_permissions: {"grants": "permission_grants"},
    line_gate.retry_quarantined_lines: {},
    intake.gate_then_rank_products: {"feed": "incoming_lines"},
    intake.gate_then_refresh_stats: {"feed": "incoming_lines"},
    intake.grant_then_retry_lines: {"grants": "permission_grants"},
    buyers.forget_settled_lines: {},
    nightly.apply_feeds: {},
    nightly.nightly_customer_maintenance: {"feed": "customer_changes"},
    nightly.nightly_close: {},
}
STREAMS = {
    feeds.stream_customer_changes: {"feed": "customer_changes"},
    feeds.stream_price_history: {"feed": "product_updates"},
    feeds.stream_product_updates: {"feed": "product_updates"},
    feeds.stream_catalog_ingest: {"feed": "catalog_inserts"},
    feeds.stream_permission_gate: {"feed": "incoming_lines"},
    totals.stream_daily_intake: {"feed": "incoming_lines"},
    totals.stream_product_sales: {"lines": "order_lines"},
    buyers.stream_customer_stats: {"orders": "sales_orders", "lines": "order_lines"},
    buyers.stream_full_range_buyers: {"lines": "order_lines"},
}

# Errors caused by invalid data or arguments, which are reported without a traceback.
_USER_FACING_ERRORS = (
    Refused,
    SchemaMismatch,
    UnknownTable,
    WrongSource,
    ChangedArguments,
    ConcurrentWrite,
    AnalysisException,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.data is None and args.warehouse is None:
        parser.error("give --data, --warehouse or both")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    try:
        args.run(spark or build_session(), args)
    except _USER_FACING_ERRORS as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="orderloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for kind, help_text, functions, handler in (
        ("report", "compute a report, check, estimate or model", REPORTS, _run_report),
        ("job", "change the tables of a warehouse", JOBS, _run_job),
        ("stream", "keep a warehouse current as files arrive", STREAMS, _run_stream),
    ):
        group = subparsers.add_parser(kind, help=help_text)
        commands = group.add_subparsers(required=True, metavar="NAME")
        for function in functions:
            _add_command(commands, kind, function).set_defaults(run=handler)

    for kind, help_text, argument, handler in (
        ("table", "show or export a table", "name", _run_table),
        ("sql", "run Spark SQL in which every table is a view", "query", _run_sql),
    ):
        command = subparsers.add_parser(kind, help=help_text)
        command.add_argument(argument)
        _add_location_args(command, writes=False)
        command.set_defaults(run=handler)
    return parser


def _add_command(commands, kind: str, function: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    summary = description.splitlines()[0].replace("%", "%%")
    command = commands.add_parser(
        function.__name__, help=summary, description=description
    )
    _add_location_args(command, writes=kind != "report")
    if (JOBS | STREAMS).get(function) or _takes_all_feeds(function):
        command.add_argument(
            "--feeds", help="folder of feeds; default: that of the source tables"
        )
        command.add_argument("--feeds-format", default="parquet", choices=FORMATS)
    command.set_defaults(files_per_batch=None)
    if kind == "stream" and set(STREAMS[function].values()).isdisjoint(BATCH_FEEDS):
        command.add_argument(
            "--files-per-batch", type=int, help="default: all there are"
        )
    command.set_defaults(function=function, options=add_options(command, function))
    return command


def _add_location_args(command: argparse.ArgumentParser, writes: bool) -> None:
    command.add_argument("--data", help="folder of source tables, which is only read")
    command.add_argument(
        "--warehouse", required=writes, help="folder that jobs publish to"
    )
    if not writes:
        command.add_argument(
            "--out", help="new folder for the result; default: show a few rows"
        )
        command.add_argument("--format", default="parquet", choices=FORMATS)


def _takes_all_feeds(function: Callable) -> bool:
    return "feeds" in inspect.signature(function).parameters


def _open(spark: SparkSession, args: argparse.Namespace) -> Tables:
    if args.warehouse is None:
        return Tables(spark, args.data)
    return Warehouse(spark, args.warehouse, args.data)


def _open_feeds(tables: Tables, args: argparse.Namespace) -> Tables:
    return ExportedTables(tables.spark, args.feeds or tables.folder, args.feeds_format)


def _call_command(args: argparse.Namespace, tables: Tables, **inputs: object):
    if _takes_all_feeds(args.function):
        inputs["feeds"] = _open_feeds(tables, args)
    return args.function(
        tables, **inputs, **{name: getattr(args, name) for name in args.options}
    )


def _show_or_export(df: DataFrame, args: argparse.Namespace) -> None:
    if args.out is None:
        df.show(truncate=False)
    else:
        export(df, args.out, args.format)


def _run_table(spark: SparkSession, args: argparse.Namespace) -> None:
    _show_or_export(_open(spark, args).stored(args.name), args)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    register_views(_open(spark, args))
    _show_or_export(spark.sql(args.query), args)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    _show_or_export(_call_command(args, _open(spark, args)), args)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = _open(spark, args)
    inputs = {
        parameter: _open_feeds(warehouse, args).verified(table)
        for parameter, table in JOBS[args.function].items()
    }
    _call_command(args, warehouse, **inputs)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = _open(spark, args)
    inputs = {
        parameter: _open_feeds(warehouse, args).stream(table, args.files_per_batch)
        for parameter, table in STREAMS[args.function].items()
    }
    _call_command(args, warehouse, **inputs).awaitTermination()
