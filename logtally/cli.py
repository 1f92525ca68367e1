"""The command line: one command per job. Paths may lie on any file system that Spark can reach."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from logtally.operators.enrichment import tail_limits
from logtally.operators.staging import conform_to_log_schema
from logtally.plans import marts
from logtally.plans.analytics import run_analytics
from logtally.plans.archive import archive_logs, estimate_from_archive
from logtally.plans.catalog import append_to_catalog_table, publish_views
from logtally.plans.dashboards import publish_dashboards
from logtally.plans.emit import emit_events
from logtally.plans.exports import export_logs, export_logs_by_day
from logtally.plans.log_table import compact, merge_logs, reload_history
from logtally.plans.mart_refresh import RefreshableMarts, refresh_marts
from logtally.plans.quarantine import replay_quarantine
from logtally.plans.retention import expire_logs
from logtally.plans.views import register_views, run_saved_query
from logtally.plans.warehouse import (
    describe_warehouse,
    run_warehouse_pipeline,
    sync_warehouse,
)
from logtally.queries.catalog import discover_reports
from logtally.schema import LOG_SCHEMA
from logtally.session import build_session
from logtally.sources.datasets import read_logs
from logtally.sources.days import PARTITION_COLUMN, collect_days
from logtally.sources.files import Location, validate_no_overlap
from logtally.sources.json_lines import write_json_events
from logtally.sources.sql_files import bundled_sql_path
from logtally.sources.streams import message_stream, parquet_stream
from logtally.sources.tables import log_table
from logtally.streaming.errors import ErrorAlerts, ErrorBursts
from logtally.streaming.ingest import Ingestion
from logtally.streaming.metrics import DailyLatency, HourlySeries, LiveMetrics
from logtally.streaming.scores import ArrivalScores, CostAnomalies, TailLatencyFlags

_PREVIEW_ROWS = 50

_MESSAGE_JOBS = {
    "metrics": LiveMetrics,
    "anomalies": CostAnomalies,
    "scores": ArrivalScores,
    "alerts": ErrorAlerts,
}
_LOG_ROW_JOBS = {"series": HourlySeries, "bursts": ErrorBursts, "latency": DailyLatency}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, report in discover_reports().items():
            print(f"{name:30}{inspect.getdoc(report)}")
        return 0
    return arguments.run(build_session(arguments.master), arguments) or 0


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made report over a data folder."""
    _write_or_show(discover_reports()[args.name](spark, args.data_dir), args.output)


def _emit(spark: SparkSession, args: Namespace) -> None:
    """Price, level and validate raw readings, and publish them as JSON events."""
    emit_events(spark, args.readings, args.events_dir, args.rejects_dir)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream messages into FOLDER/logs, then show each service's metrics."""
    job = Ingestion(spark, args.folder, deduplicate=args.deduplicate)
    job.run(_read_message_stream(spark, args), args.every)
    _publish(args, args.folder, services=job.snapshot())


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Move the quarantined events that lack only cost or level into the log table."""
    print(
        f"{replay_quarantine(Ingestion(spark, args.folder)).count()} events recovered"
    )


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Keep a live table current; series, bursts and latency read Parquet log rows."""
    if args.job in _MESSAGE_JOBS:
        job = _MESSAGE_JOBS[args.job]
        stream = _read_message_stream(spark, args)
    else:
        job = _LOG_ROW_JOBS[args.job]
        stream = parquet_stream(spark, args.source, LOG_SCHEMA, args.files_per_batch)
    job(spark, args.folder).run(stream, args.every)


def _watch_tail(spark: SparkSession, args: Namespace) -> None:
    """Flag arriving events that are slower than their service's p95 in HISTORY."""
    job = TailLatencyFlags(
        spark, args.folder, tail_limits(read_logs(spark, args.history))
    )
    job.run(_read_message_stream(spark, args), args.every)


def _reload(spark: SparkSession, args: Namespace) -> None:
    """Replace a log table with a full load of history."""
    print(f"{reload_history(spark, args.logs, args.table)} rows stored")


def _append(spark: SparkSession, args: Namespace) -> None:
    """Append log rows to a table, once per LOAD_ID."""
    table = log_table(spark, args.table)
    table.create()
    table.append(_load_logs(spark, args), args.load_id)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Add just the log rows that a table does not hold yet."""
    table = log_table(spark, args.table)
    table.create()
    merge_logs(table, _load_logs(spark, args))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a log table's small files as large ones."""
    print(f"{len(compact(log_table(spark, args.table)))} days rewritten")


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Move a log table's rows before the UTC day CUTOFF into daily totals."""
    days = expire_logs(log_table(spark, args.table), args.totals, args.cutoff)
    print(f"{len(days)} days expired")


def _analytics(spark: SparkSession, args: Namespace) -> None:
    """Write the latency and anomaly reports and export the raw logs."""
    reports = run_analytics(spark, args.logs, args.export_dir)
    _publish(
        args, args.export_dir, latency=reports.latency, anomalies=reports.anomalies
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL file over the standard views and those defined in a folder."""
    logs = _load_partitioned_logs(spark, args)
    register_views(logs)
    _write_or_show(run_saved_query(logs, args.views, args.sql_file), args.output)


def _marts(spark: SparkSession, args: Namespace) -> int:
    """Build and check the marts. The exit status is 1 if a check fails."""
    target = marts.Marts(spark, args.folder)
    build = marts.build_marts_with_quarantine if args.quarantine else marts.build_marts
    steps = build(_load_logs(spark, args), target)
    _write_or_show(target.step_report.read())
    return int(any(step.outcome == marts.FAILED for step in steps))


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Bring the marts up to date with the rows at LOAD, which LOGS holds; at first, build them."""
    load = read_logs(spark, args.load)
    refresh_marts(
        RefreshableMarts(spark, args.folder),
        _load_logs(spark, args),
        load,
        args.load_id,
    )


def _dashboards(spark: SparkSession, args: Namespace) -> None:
    """Publish the tables behind the spend and triage dashboards."""
    publish_dashboards(_load_logs(spark, args), args.folder)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the logs, replacing an earlier export."""
    validate_no_overlap(spark, args.logs, args.export_dir)
    writers = {
        "parquet": export_logs,
        "days": export_logs_by_day,
        "json": write_json_events,
        "json-gzip": lambda logs, folder: write_json_events(logs, folder, gzip=True),
    }
    writers[args.layout](_load_logs(spark, args), args.export_dir)


def _export_days(spark: SparkSession, args: Namespace) -> None:
    """Rewrite, in an export by days, only the days that the rows at LOAD touch."""
    validate_no_overlap(spark, args.logs, args.export_dir)
    days = collect_days(
        conform_to_log_schema(read_logs(spark, args.load)), "event_time"
    )
    export_logs_by_day(_load_partitioned_logs(spark, args), args.export_dir, days)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Archive all server errors and a weighted tenth of the other requests."""
    validate_no_overlap(spark, args.logs, args.folder)
    logs = _load_logs(spark, args)
    archive = archive_logs(logs, args.folder)
    _publish(args, args.folder, estimates=estimate_from_archive(logs, archive.read()))


def _sync(spark: SparkSession, args: Namespace) -> None:
    """Replace the warehouse table with every Parquet file under a folder."""
    if sync_warehouse(spark, args.export_dir, args.table, args.view_file):
        _publish(args, args.table, services=describe_warehouse(spark))


def _warehouse(spark: SparkSession, args: Namespace) -> None:
    """Take new messages through the log table and its export into the warehouse."""
    run_warehouse_pipeline(spark, args.source, args.folder, args.format)
    _publish(args, args.folder, services=describe_warehouse(spark))


def _catalog_append(spark: SparkSession, args: Namespace) -> None:
    """Append log rows to a table of the catalog, creating it if it is absent."""
    append_to_catalog_table(_load_logs(spark, args), args.table_name, args.location)


def _publish_views(spark: SparkSession, args: Namespace) -> None:
    """Run a file of view definitions over a table of the catalog."""
    publish_views(spark, args.table_name, args.view_file)


def _load_logs(spark: SparkSession, args: Namespace) -> DataFrame:
    return conform_to_log_schema(read_logs(spark, args.logs))


def _load_partitioned_logs(spark: SparkSession, args: Namespace) -> DataFrame:
    """The logs with their partition column, if they have one, so that filters can prune by it."""
    logs = read_logs(spark, args.logs)
    return logs if PARTITION_COLUMN in logs.columns else conform_to_log_schema(logs)


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return message_stream(spark, args.source, args.format, args.files_per_batch)


def _write_or_show(rows: DataFrame, output: str | None = None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(_PREVIEW_ROWS, truncate=False)


def _publish(args: Namespace, beside: str, **reports: DataFrame) -> None:
    """Write each report in full, replacing that of an earlier run, and preview it."""
    folder = args.reports or f"{beside.rstrip('/')}-reports"
    for name, rows in reports.items():
        spark = rows.sparkSession
        path = f"{folder}/{name}"
        rows.write.mode("overwrite").parquet(path)
        print(
            f"{name}: {spark.read.parquet(path).count()} rows written to {path}; the first are"
        )
        # The files are numbered in the order of the rows.
        _write_or_show(spark.read.parquet(Location(spark, path).data_children()[0].uri))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="logtally", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the ready-made reports.")

    output = ArgumentParser(add_help=False)
    output.add_argument(
        "--output", help="write all rows to this new folder, not just a preview"
    )
    feed = ArgumentParser(add_help=False)
    feed.add_argument("--format", choices=("parquet", "text"), default="parquet")
    pace = ArgumentParser(add_help=False, parents=[feed])
    pace.add_argument(
        "--files-per-batch", type=int, help="the most files in one commit"
    )
    pace.add_argument(
        "--every", help="keep polling at this interval, such as '30 seconds'"
    )
    reports = ArgumentParser(add_help=False)
    reports.add_argument(
        "--reports", help="where to write the reports; default: <target>-reports"
    )

    def command(run: Callable, *paths: str, options: Sequence = ()) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=options
        )
        for path in paths:
            sub.add_argument(path, metavar=path.upper())
        sub.set_defaults(run=run)
        return sub

    report = command(_report, "data_dir", options=[output])
    report.add_argument("name", metavar="NAME", choices=discover_reports())
    command(_emit, "readings", "events_dir", "rejects_dir")
    ingest = command(_ingest, "source", "folder", options=[pace, reports])
    ingest.add_argument(
        "--deduplicate", action="store_true", help="store repeated events once"
    )
    command(_repair, "folder")
    watch = command(_watch, "source", "folder", options=[pace])
    watch.add_argument("job", choices=[*_MESSAGE_JOBS, *_LOG_ROW_JOBS])
    command(_watch_tail, "source", "folder", "history", options=[pace])
    command(_reload, "logs", "table")
    command(_append, "logs", "table", "load_id")
    command(_merge, "logs", "table")
    command(_compact, "table")
    expire = command(_expire, "table", "totals")
    expire.add_argument("cutoff", metavar="CUTOFF", type=date.fromisoformat)
    command(_analytics, "logs", "export_dir", options=[reports])
    query = command(_query, "logs", "sql_file", options=[output])
    query.add_argument(
        "--views", default=bundled_sql_path("views"), help="a folder of view files"
    )
    build = command(_marts, "logs", "folder")
    build.add_argument("--quarantine", action="store_true", help="set dirty rows aside")
    command(_refresh, "logs", "folder", "load", "load_id")
    command(_dashboards, "logs", "folder")
    export = command(_export, "logs", "export_dir")
    layouts = ("parquet", "days", "json", "json-gzip")
    export.add_argument("--layout", choices=layouts, default="parquet")
    command(_export_days, "logs", "export_dir", "load")
    command(_archive, "logs", "folder", options=[reports])
    sync = command(_sync, "export_dir", "table", options=[reports])
    sync.add_argument("--view-file", help="more views to publish over the table")
    command(_warehouse, "source", "folder", options=[feed, reports])
    load = command(_catalog_append, "logs", "table_name")
    load.add_argument("--location", help="the folder of a new table")
    views = command(_publish_views, "table_name")
    views.add_argument(
        "--view-file", default=bundled_sql_path("catalog/health_views.sql")
    )
    return parser
