"""Command-line interface. See ``python -m stockloom --help``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stockloom.operators.raw_lines import number_lines
from stockloom.plans.close import close_week
from stockloom.plans.dashboard import DashboardFolder, profile_files
from stockloom.plans.gate import (
    DEFAULT_GATE,
    DeliveryRejectedError,
    QualityGate,
    validate_and_commit_lines,
    delivery_report,
)
from stockloom.plans.ingest import QUARANTINE_TABLE, load_files
from stockloom.plans.maintenance import StoredPanel, run_incremental_refresh
from stockloom.plans.rebuild import build_tables, count_table_rows
from stockloom.plans.releases import ReleaseStore, publish_marts
from stockloom.policy import DEFAULT_POLICY, Policy
from stockloom.queries.catalog import all_queries
from stockloom.session import build_session
from stockloom.sources.csv_files import read_inventory_csv
from stockloom.sources.inputs import read_panel, read_table, stream_table
from stockloom.sources.markers import recover_pending_commits
from stockloom.sources.store import Layout, TableStore
from stockloom.sources.text_files import read_file_lines, stream_file_lines
from stockloom.streaming.aggregates import ReorderPointStream, WeeklyTrendStream
from stockloom.streaming.alerts import UnderstockAlertStream
from stockloom.streaming.current_stock import CurrentStockStream
from stockloom.streaming.ingest import SnapshotFileStream
from stockloom.streaming.orders import OrderReceiptStream
from stockloom.streaming.scans import DailyMovementStream

_POLICY_OPTIONS = ("service_z", "order_cost", "holding_rate")

# Streaming job name -> (job class, source tables). The first job reads raw text files instead.
_STREAMS = {
    "snapshot-files": (SnapshotFileStream, ()),
    "weekly-trend": (WeeklyTrendStream, ("inventory_weekly",)),
    "reorder-points": (ReorderPointStream, ("inventory_weekly",)),
    "daily-movements": (DailyMovementStream, ("stock_movements",)),
    "order-receipts": (OrderReceiptStream, ("purchase_orders", "goods_receipts")),
    "current-stock": (CurrentStockStream, ("snapshot_updates",)),
    "understock-alerts": (UnderstockAlertStream, ("stock_movements",)),
}
_PANEL_SEEDED_STREAMS = (CurrentStockStream, UnderstockAlertStream)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:30} {' '.join(query.__doc__.split())}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("stockloom").setLevel(logging.INFO)
    try:
        args.run(build_session(args.master), args)
    except DeliveryRejectedError as error:
        raise SystemExit(
            f"{error}. See {error.verdict.candidate.version.path}"
        ) from None


def _build_policy(args: argparse.Namespace) -> Policy:
    return Policy(**{name: getattr(args, name) for name in _POLICY_OPTIONS})


def _build_layout(args: argparse.Namespace) -> Layout:
    return Layout(args.sku_buckets, args.by_week)


def _build_quality_gate(args: argparse.Namespace) -> QualityGate:
    return QualityGate(args.max_lost_share, args.max_negative_share)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    options = (
        _build_policy(args),
        args.database,
        _build_layout(args),
        _build_quality_gate(args),
        args.multiline,
    )
    release = publish_marts(
        spark, args.input, args.out_dir, *options, gzip=args.gzip
    ).folder
    release.manifest().show(truncate=False)
    dashboard = DashboardFolder(ReleaseStore(spark, args.out_dir, args.database))
    if args.dashboard or dashboard.is_behind():
        dashboard.deliver()


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    releases = ReleaseStore(spark, args.out_dir)
    profile_df = profile_files(
        spark, DashboardFolder(releases).deliver(), releases.current().multiline
    )
    profile_df.drop("header_line").show(truncate=False)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    releases = ReleaseStore(spark, args.out_dir)
    release = releases.earlier(args.release) if args.release else releases.current()
    _show_or_write(release.sql(args.query), args)


def _show_or_write(df: DataFrame, args: argparse.Namespace) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show()


def _releases(spark: SparkSession, args: argparse.Namespace) -> None:
    releases = ReleaseStore(spark, args.out_dir, args.database)
    if args.restore:
        releases.restore(args.restore)
        DashboardFolder(releases).catch_up()
    for version, path, metadata in releases.history():
        print(
            f"{version:4}  {metadata['row_count']:>12} rows up to {metadata['latest_week']}  {path}"
        )
    if args.changes_since:
        changes_df = releases.current().changes_since(
            releases.earlier(args.changes_since)
        )
        changes_df.orderBy(changes_df.columns).show(100, truncate=False)
    if args.keep:
        print("No longer needed:", *releases.expirable(args.keep), sep="\n")


def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    for name in recover_pending_commits(spark, args.out_dir):
        print(f"Put {name} in place")
    releases = ReleaseStore(spark, args.out_dir, args.database)
    if releases.history():
        releases.register()
        DashboardFolder(releases).catch_up()


def _admit(spark: SparkSession, args: argparse.Namespace) -> None:
    store = TableStore(spark, args.out_dir, args.database)
    gate_result = validate_and_commit_lines(
        read_file_lines(spark, args.input),
        store,
        _build_quality_gate(args),
        _build_layout(args),
    )
    delivery_report(gate_result, store).orderBy(
        "week_start_date", ascending=False
    ).show()
    gate_result.enforce()


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    store = TableStore(spark, args.out_dir, args.database)
    panel_df = read_inventory_csv(spark, args.input, multiline=args.multiline)
    build_tables(panel_df, store, args.build_id, _build_policy(args))
    count_table_rows(store).show(truncate=False)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    store = TableStore(spark, args.out_dir, args.database)
    loaded_count = load_files(args.input, store).count()
    print(
        f"{loaded_count} snapshots loaded, {store.read(QUARANTINE_TABLE).count()} lines quarantined"
    )


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    updates_df = read_table(spark, args.data_dir, "snapshot_updates")
    skus_df = run_incremental_refresh(
        read_panel(spark, args.data_dir), updates_df, args.out_dir, _build_policy(args)
    )
    status_cols = ["old_stock_status", "new_stock_status"]
    skus_df.groupBy(status_cols).count().orderBy(status_cols).show()


def _close(spark: SparkSession, args: argparse.Namespace) -> None:
    panel = StoredPanel(spark, args.out_dir)
    if not panel.table.exists():
        panel.create(read_panel(spark, args.data_dir))
    updates_df = read_table(spark, args.data_dir, "snapshot_updates")
    lines_df = number_lines(read_file_lines(spark, args.deliveries))
    release = close_week(
        panel, updates_df, lines_df, args.out_dir, _build_policy(args), gzip=args.gzip
    )
    release.manifest().show(truncate=False)
    DashboardFolder(ReleaseStore(spark, args.out_dir)).catch_up()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    _show_or_write(all_queries()[args.name](spark, args.data_dir), args)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job_class, tables = _STREAMS[args.job]
    if job_class not in _PANEL_SEEDED_STREAMS:
        job = job_class(spark, args.out_dir)
    elif args.data_dir:
        job = job_class(spark, args.out_dir, read_panel(spark, args.data_dir))
    else:
        raise SystemExit(f"{args.job} starts from the panel and needs --data-dir")
    sources = [
        stream_table(spark, f"{args.landing_dir}/{name}", name) for name in tables
    ]
    sources = sources or [stream_file_lines(spark, args.landing_dir)]
    job.start(*sources, every=args.every).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "stockloom", description="Inventory analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    io_options = argparse.ArgumentParser(add_help=False)
    io_options.add_argument(
        "input", help="a headed CSV file of weekly snapshots, or a folder of them"
    )
    io_options.add_argument("out_dir", help="the folder to write to")
    io_options.add_argument(
        "--database", help="where to register tables; by default the current one"
    )
    policy_options = argparse.ArgumentParser(add_help=False)
    for name in _POLICY_OPTIONS:
        policy_options.add_argument(
            f"--{name.replace('_', '-')}",
            type=float,
            default=getattr(DEFAULT_POLICY, name),
            help="default: %(default)s",
        )
    build_options = argparse.ArgumentParser(
        add_help=False, parents=[io_options, policy_options]
    )
    build_options.add_argument(
        "--multiline", action="store_true", help="quoted fields hold line breaks"
    )
    staging_options = argparse.ArgumentParser(add_help=False)
    staging_options.add_argument(
        "--sku-buckets", type=int, help="store the staged table bucketed by SKU"
    )
    staging_options.add_argument(
        "--by-week", action="store_true", help="store it week by week"
    )
    threshold_help = {
        "max_lost_share": "fewer rows than before",
        "max_negative_share": "negative stock",
    }
    for name, violation in threshold_help.items():
        staging_options.add_argument(
            f"--{name.replace('_', '-')}",
            type=float,
            default=getattr(DEFAULT_GATE, name),
            help=f"refuse snapshots with {violation}, beyond this share",
        )
    release_options = argparse.ArgumentParser(add_help=False)
    release_options.add_argument("out_dir", help="the folder that was published to")
    release_options.add_argument("--database", help="where its tables are registered")
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--out", help="write the whole result as Parquet to this new path"
    )

    publish = commands.add_parser(
        "publish", parents=[build_options, staging_options], help="publish a release"
    )
    publish.add_argument(
        "--dashboard", action="store_true", help="also write five plain files"
    )
    publish.add_argument("--gzip", action="store_true", help="compress the exports")
    publish.set_defaults(run=_publish)

    dashboard = commands.add_parser(
        "dashboard", help="write the current release as five files"
    )
    dashboard.add_argument("out_dir", help="the folder that was published to")
    dashboard.set_defaults(run=_dashboard)

    releases = commands.add_parser(
        "releases", parents=[release_options], help="list the releases"
    )
    releases.add_argument(
        "--restore", type=int, help="first make this one current again"
    )
    releases.add_argument(
        "--changes-since", type=int, help="compare the current one with this"
    )
    releases.add_argument(
        "--keep", type=int, help="list the folders that so many can do without"
    )
    releases.set_defaults(run=_releases)

    sql = commands.add_parser(
        "sql", parents=[output_options], help="query the five tables of a release"
    )
    sql.add_argument("out_dir", help="the folder that was published to")
    sql.add_argument("query", help="a SELECT statement")
    sql.add_argument(
        "--release", type=int, help="its number; by default the current one"
    )
    sql.set_defaults(run=_sql)

    recover = commands.add_parser(
        "recover", parents=[release_options], help="finish a stopped switch"
    )
    recover.set_defaults(run=_recover)

    admit = commands.add_parser(
        "admit", parents=[io_options, staging_options], help="add files if none repeats"
    )
    admit.set_defaults(run=_admit)

    rebuild = commands.add_parser(
        "rebuild", parents=[build_options], help="store all ten tables"
    )
    rebuild.add_argument(
        "--build-id", required=True, help="repeat an id to resume that build"
    )
    rebuild.set_defaults(run=_rebuild)

    load = commands.add_parser(
        "load", parents=[io_options], help="load files, quarantining bad lines"
    )
    load.set_defaults(run=_load)

    update = commands.add_parser(
        "update", parents=[policy_options], help="apply updates to stored tables"
    )
    update.add_argument("data_dir", help="the folder of Parquet input tables")
    update.add_argument(
        "out_dir", help="the folder of the stored panel, summary and weekly totals"
    )
    update.set_defaults(run=_update)

    close = commands.add_parser(
        "close", parents=[policy_options], help="take in a week and republish"
    )
    close.add_argument("data_dir", help="the folder of Parquet input tables")
    close.add_argument(
        "deliveries", help="a newly delivered snapshot file, or a folder of them"
    )
    close.add_argument(
        "out_dir", help="the folder of the stored panel, tables and exports"
    )
    close.add_argument("--gzip", action="store_true", help="compress the exports")
    close.set_defaults(run=_close)

    commands.add_parser("list", help="list the ready-made queries")

    query = commands.add_parser(
        "query", parents=[output_options], help="run a ready-made query"
    )
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("data_dir", help="the folder of Parquet input tables")
    query.set_defaults(run=_query)

    stream = commands.add_parser("stream", help="run a streaming job")
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "landing_dir", help="holds the raw files, or a Parquet folder per table"
    )
    stream.add_argument("out_dir", help="the folder for the job's tables and progress")
    stream.add_argument(
        "--data-dir", help="the input tables, for jobs that start from the panel"
    )
    stream.add_argument(
        "--every", help='keep running at an interval such as "5 minutes"'
    )
    stream.set_defaults(run=_stream)
    return parser
