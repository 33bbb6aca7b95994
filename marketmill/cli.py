"""Batch and streaming jobs for an online marketplace. A job that fails data validation exits with status 1."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from marketmill.cleaning.jobs import compare_tables, store_cleaned
from marketmill.errors import DataError, MarketmillError
from marketmill.features.jobs import (
    RECONCILIATION,
    store_features,
    store_order_sequence,
)
from marketmill.plans.snapshot import STAGES, SnapshotRun, new_run_id
from marketmill.plans.store_sql import query_store
from marketmill.quality.gates import run_quality_gate
from marketmill.quality.rules import ERROR
from marketmill.registry import discover_queries
from marketmill.reports.dashboard import PAGES, build_dashboard_page
from marketmill.reports.export import ReportData, export_reports, summarize_reports
from marketmill.reports.population import Selection
from marketmill.session import build_session
from marketmill.sources.expiry import list_expired_entries
from marketmill.sources.exports import EXPORT_FORMATS, Source
from marketmill.sources.store import Store
from marketmill.sources.tables import Tables, layer
from marketmill.streaming import consumer, counts, event_store, timeline
from marketmill.streaming.producer import build_lifecycle_events, publish
from marketmill.streaming.runner import StreamRun, Until
from marketmill.streaming.topics import FolderTopic, KafkaTopic, Topic
from marketmill.warehouse.parity import check_parity
from marketmill.warehouse.relational import load_relational
from marketmill.warehouse.star import refresh_star

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 100
STREAM_JOBS = {
    "events": consumer.CONSUMER_JOB,
    "quarantine": consumer.QUARANTINE_JOB,
    "counts": counts.TYPE_COUNTS_JOB,
    "daily-counts": counts.DAILY_COUNTS_JOB,
    "timelines": timeline.TIMELINES_JOB,
    "all": event_store.EVENT_STORE_JOB,
}
GATE_QUERIES = ("raw_quality_gate", "clean_quality_gate")

ARGUMENTS = {
    "source": {"help": "a folder of raw tables"},
    "clean": {"help": "the output of `clean`, or a folder of snapshots"},
    "snapshots": {"help": "a folder of snapshots"},
    "relational": {"help": "the output of `load`"},
    "store": {"help": "the output of any job or stream"},
    "output": {"help": "the folder to publish into"},
    "topic": {"help": "a folder of messages or, with --kafka, the name of a topic"},
    "page": {"choices": PAGES},
    "statement": {"help": "Spark SQL"},
    "name": {"help": "see `queries`", "choices": discover_queries(), "metavar": "name"},
    "--format": {
        "choices": EXPORT_FORMATS,
        "default": "parquet",
        "help": "of the raw tables",
    },
    "--file": {
        "nargs": 2,
        "action": "append",
        "metavar": ("TABLE", "NAME"),
        "help": "a table's own CSV file name",
    },
    "--features": {
        "metavar": "FOLDER",
        "help": "the output of `features`, where there is no snapshot",
    },
    "--with-orders": {"action": "store_true", "help": "also write the selected orders"},
    "--grace-hours": {
        "type": float,
        "default": 24,
        "help": "how long readers may go on with replaced tables",
    },
    "--partitions": {
        "type": int,
        "help": "of a new folder topic; by default the number of shuffle partitions",
    },
    "--run-id": {"help": "give the id of an earlier run to resume it"},
    "--no-warehouse": {
        "action": "store_true",
        "help": "skip the relational tables and the star schema",
    },
    "--stop-after": {"choices": STAGES, "help": "pause after this stage"},
    "--replace": {
        "action": "store_true",
        "help": "replace rows that are there already",
    },
    "--status": {"nargs": "*", "help": "the order statuses to select; all by default"},
    "--first-day": {
        "type": date.fromisoformat,
        "help": "the first purchase day to select",
    },
    "--last-day": {
        "type": date.fromisoformat,
        "help": "the last purchase day to select, included",
    },
    "--kafka": {"metavar": "SERVERS", "help": "the bootstrap servers"},
    "--limit": {"type": int, "help": "replay only this many of the earliest orders"},
    "--job": {
        "choices": STREAM_JOBS,
        "default": "events",
        "help": "the tables to keep up to date",
    },
    "--orders": {
        "metavar": "CLEAN",
        "help": "cleaned tables whose orders a new store of timelines starts from",
    },
    "--follow": {
        "action": "store_true",
        "help": "keep running once the topic is drained",
    },
    "--idle-seconds": {
        "type": float,
        "help": "with --follow, stop after this long without messages",
    },
    "--max-messages": {"type": int, "help": "stop after exactly this many messages"},
    "--save": {"metavar": "FOLDER", "help": "also publish the whole result there"},
}


def run(spark: SparkSession, args: Namespace) -> None:
    """Run all pipeline stages on a raw export and publish the result as a snapshot."""
    run_id = args.run_id or new_run_id()
    log.info("Starting run %s", run_id)
    snapshot = SnapshotRun(
        Store(spark, args.snapshots),
        _source_from_args(args),
        run_id,
        not args.no_warehouse,
    )
    snapshot.run(args.stop_after)
    print(
        f"Run {run_id} has finished the stages {', '.join(snapshot.finished_stages())}"
    )


def gate(spark: SparkSession, args: Namespace) -> None:
    """Validate the raw tables, store the findings, and fail on any error."""
    _enforce_quality_gate(
        _source_from_args(args).open(spark), Store(spark, args.output), cleaned=False
    )


def clean(spark: SparkSession, args: Namespace) -> None:
    """Clean the nine raw tables."""
    raw = _source_from_args(args).open(spark)
    _show(compare_tables(raw, store_cleaned(raw, Store(spark, args.output))))


def clean_gate(spark: SparkSession, args: Namespace) -> None:
    """Validate the cleaned tables, store the findings, and fail on any error."""
    _enforce_quality_gate(
        _load_published_tables(spark, args.clean, "clean"),
        Store(spark, args.output),
        cleaned=True,
    )


def features(spark: SparkSession, args: Namespace) -> None:
    """Build and reconcile the order, customer and product features."""
    _show(
        store_features(
            _load_published_tables(spark, args.clean, "clean"),
            Store(spark, args.output),
        )[RECONCILIATION]
    )


def sequence(spark: SparkSession, args: Namespace) -> None:
    """Compute order sequence numbers and running payment totals per unique customer."""
    store_order_sequence(
        _load_published_tables(spark, args.clean, "clean"), Store(spark, args.output)
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Load the cleaned tables into relational tables with constraints."""
    load_relational(
        _load_published_tables(spark, args.clean, "clean"),
        Store(spark, args.output),
        args.replace,
    )


def parity(spark: SparkSession, args: Namespace) -> None:
    """Verify loaded tables and their SQL views against the cleaned tables."""
    relational_tables = _load_published_tables(spark, args.relational, "relational")
    checks = check_parity(
        spark, _load_published_tables(spark, args.clean, "clean"), relational_tables
    ).collect()
    print(*checks, sep="\n")
    if failed_checks := [check.check_name for check in checks if not check.passed]:
        raise DataError(f"No parity for {', '.join(failed_checks)}")


def star(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the star schema."""
    refresh_star(
        _load_published_tables(spark, args.clean, "clean"), Store(spark, args.output)
    )


def reports(spark: SparkSession, args: Namespace) -> None:
    """Write the ten business reports as CSV."""
    data = _load_report_data(spark, args)
    store = Store(spark, args.output)
    _show(summarize_reports(export_reports(data, _selection_from_args(args), store)))
    print(*store.locations(), sep="\n")


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write the tables for one dashboard page as CSV."""
    data = _load_report_data(spark, args)
    store = Store(spark, args.output)
    with store.replacing() as draft:
        draft.write(
            build_dashboard_page(
                data, args.page, _selection_from_args(args), args.with_orders
            ),
            "csv",
        )
    print(*store.locations(), sep="\n")


def sql(spark: SparkSession, args: Namespace) -> None:
    """Query published tables with SQL. Views over relational and event tables are also available."""
    _output_result(query_store(Store(spark, args.store), args.statement), args.save)


def expired(spark: SparkSession, args: Namespace) -> None:
    """List expired store entries that readers no longer need, in a safe deletion order."""
    store = Store(spark, args.store)
    for name in list_expired_entries(store, timedelta(hours=args.grace_hours)):
        print(store.folder / name)


def produce(spark: SparkSession, args: Namespace) -> None:
    """Replay the cleaned orders as lifecycle events."""
    tables = _load_published_tables(spark, args.clean, "clean")
    events_df = build_lifecycle_events(tables["orders"], tables["reviews"], args.limit)
    print(
        publish(events_df, _topic_from_args(args, args.partitions)), "messages written"
    )


def consume(spark: SparkSession, args: Namespace) -> None:
    """Consume order events into tables, resuming where the last run on this output stopped."""
    store = Store(spark, args.output)
    stop_condition = Until(not args.follow, args.idle_seconds, args.max_messages)
    if args.job in ("timelines", "all") and args.orders:
        timeline.bootstrap_from_snapshot(
            _load_published_tables(spark, args.orders, "clean")["orders"], store
        )
    print(
        dict(
            StreamRun(
                STREAM_JOBS[args.job],
                _topic_from_args(args),
                store,
                args.job,
                stop_condition,
            ).run()
        )
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a directory of raw tables."""
    result_df = discover_queries()[args.name](
        spark, _source_from_args(args).as_parquet(spark)
    )
    _output_result(result_df, args.save)
    if (
        args.name in GATE_QUERIES
        and not result_df.filter(result_df["severity"] == ERROR).isEmpty()
    ):
        raise DataError(f"{args.name} has found errors")


_SELECTION_ARGS = ("--status", "--first-day", "--last-day")
COMMANDS: dict[Callable[[SparkSession, Namespace], None], tuple[str, ...]] = {
    run: (
        "source",
        "snapshots",
        "--format",
        "--file",
        "--run-id",
        "--no-warehouse",
        "--stop-after",
    ),
    gate: ("source", "output", "--format", "--file"),
    clean: ("source", "output", "--format", "--file"),
    clean_gate: ("clean", "output"),
    features: ("clean", "output"),
    sequence: ("clean", "output"),
    load: ("clean", "output", "--replace"),
    parity: ("clean", "relational"),
    star: ("clean", "output"),
    reports: ("clean", "output", "--features", *_SELECTION_ARGS),
    dashboard: (
        "clean",
        "page",
        "output",
        "--features",
        "--with-orders",
        *_SELECTION_ARGS,
    ),
    sql: ("store", "statement", "--save"),
    expired: ("store", "--grace-hours"),
    produce: ("clean", "topic", "--kafka", "--limit", "--partitions"),
    consume: (
        "topic",
        "output",
        "--kafka",
        "--job",
        "--orders",
        "--follow",
        "--idle-seconds",
        "--max-messages",
    ),
    query: ("name", "source", "--format", "--file", "--save"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = _parser().parse_args(argv)
    if args.command is None:
        for name, query_fn in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.command(spark or build_session(), args)
    except MarketmillError as error:
        log.error("%s", error)
        return 1
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=__package__, description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    subparsers.add_parser("queries", help="List the named queries.").set_defaults(
        command=None
    )
    return parser


def _load_published_tables(spark: SparkSession, path: str, layer_name: str) -> Tables:
    """Load the given layer of a snapshot, or all tables if `path` is the output of a single job."""
    tables = Store(spark, path).published()
    return layer(tables, layer_name) or tables


def _source_from_args(args: Namespace) -> Source:
    return Source(args.source, args.format, dict(args.file or ()))


def _enforce_quality_gate(tables: Tables, store: Store, cleaned: bool) -> None:
    gate_result = run_quality_gate(tables, store, cleaned)
    _show(gate_result.findings.select("severity", "message"))
    gate_result.enforce()


def _load_report_data(spark: SparkSession, args: Namespace) -> ReportData:
    if not args.features:
        return ReportData.published_in(Store(spark, args.clean))
    return ReportData.of_steps(
        _load_published_tables(spark, args.clean, "clean"),
        _load_published_tables(spark, args.features, "analytical"),
    )


def _selection_from_args(args: Namespace) -> Selection:
    return Selection(args.status, args.first_day, args.last_day)


def _topic_from_args(args: Namespace, partitions: int | None = None) -> Topic:
    return (
        KafkaTopic(args.kafka, args.topic)
        if args.kafka
        else FolderTopic(args.topic, partitions=partitions)
    )


def _output_result(df: DataFrame, output_dir: str | None) -> None:
    _show(
        Store(df.sparkSession, output_dir).replace({"result": df})["result"]
        if output_dir
        else df
    )


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)
