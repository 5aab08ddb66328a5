"""Load payment transactions from channel feeds into a star schema with Spark.

A TOPIC is a folder or kafka://<servers>/<name>. A STORE holds the operational tables, customers and
transactions. Like a WAREHOUSE, it is a folder or, where noted, a JDBC URL. Credentials and broker
options go in the file passed to --connections, as lines like store.user = loader.
"""

from __future__ import annotations

import inspect
import signal
import threading
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from tellerflow.catalog import QUERIES
from tellerflow.functions.flags import DEFAULT_FLAG, ChanceFlag
from tellerflow.functions.times import RUN_WIDTH, TimeWindow, parse_instant
from tellerflow.plans.ingest.customers import register_customers
from tellerflow.plans.ingest.loader import Loader
from tellerflow.plans.ingest.store import Store
from tellerflow.plans.warehouse import catchup, repair
from tellerflow.plans.warehouse.arrivals import LoadCursor, load_new_arrivals
from tellerflow.plans.warehouse.etl import database_source, parquet_source, run_window
from tellerflow.plans.warehouse.store import Warehouse
from tellerflow.schemas import (
    CHANNEL_FEED_SCHEMA,
    SIGNUP_SCHEMA,
    TRANSACTION_DEFINITIONS,
)
from tellerflow.session import build_session
from tellerflow.sources.batching import Batching, stream_folder
from tellerflow.sources.connections import Connections
from tellerflow.sources.folders import Folder
from tellerflow.sources.scratch import get_checkpoint_root, temporary_snapshots
from tellerflow.sources.tables import MonthlyTable, ParquetTable
from tellerflow.sources.topics import FolderTopic, Start, Topic
from tellerflow.streaming.flow import BATCH_FILES, StreamingPipeline
from tellerflow.streaming.loading import start_loader
from tellerflow.streaming.relay import start_publisher, start_relay
from tellerflow.streaming.scorer import Scorer

Command = Callable[[SparkSession, Namespace], None]


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _assignment(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_KEY_VALUE_OPTION = {"type": _assignment, "action": "append", "default": []}
OPTIONS = {
    "--source": {"required": True, "metavar": "TOPIC"},
    "--sink": {"required": True, "metavar": "TOPIC"},
    "--store": {"required": True},
    "--definition": {
        "choices": TRANSACTION_DEFINITIONS,
        "default": "standard",
        "help": "of the transaction table",
    },
    "--warehouse": {"required": True},
    "--state": {
        "required": True,
        "metavar": "FOLDER",
        "help": "the job's own folder: checkpoint, quarantine, counts",
    },
    "--feed": {
        **_KEY_VALUE_OPTION,
        "required": True,
        "metavar": "CHANNEL=FOLDER",
        "help": "once per channel",
    },
    "--signups": {"required": True, "metavar": "FOLDER"},
    "--zone": {"default": "UTC", "help": "the zone whose months partition the facts"},
    "--namespace": {
        "help": "of a JDBC warehouse, or of Spark's catalog, which then declares Parquet tables"
    },
    "--stable-times": {
        "action": "store_true",
        "help": "all facts came from this store, so look for known events only within the times being loaded",
    },
    "--probability": {
        "type": float,
        "default": DEFAULT_FLAG.probability,
        "help": "the share of events to flag",
    },
    "--seed": {"type": int, "default": DEFAULT_FLAG.seed},
    "--interval": {
        "type": _seconds,
        "metavar": "SECONDS",
        "help": "keep running; without it, drain and stop",
    },
    "--max-rows": {
        "type": int,
        "help": "messages per batch from a broker; with --interval, whichever is first",
    },
    "--max-files": {
        "type": int,
        "help": "files per batch from a folder, rounded up to whole deliveries",
    },
    "--position": {
        "type": Start,
        "choices": list(Start),
        "default": Start.EARLIEST,
        "help": "on the first start",
    },
    "--start": {
        "type": parse_instant,
        "metavar": "ISO_TIME",
        "help": "included; by default one width before the end",
    },
    "--end": {"type": parse_instant, "metavar": "ISO_TIME", "help": "excluded"},
    "--width": {
        "type": _seconds,
        "default": RUN_WIDTH,
        "metavar": "SECONDS",
        "help": "of one run's window",
    },
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "one of %(choices)s"},
    "--data": {
        "required": True,
        "metavar": "FOLDER",
        "help": "a data folder of <table>.parquet",
    },
    "--output": {
        "metavar": "FOLDER",
        "help": "a new folder for the result; without it, the first rows are shown",
    },
    "--set": {
        **_KEY_VALUE_OPTION,
        "metavar": "PARAMETER=VALUE",
        "help": "spans in seconds, lists with commas",
    },
}
_STREAM_OPTIONS = ("--state", "--interval", "--max-rows", "--max-files")
_STORE_OPTIONS = ("--store", "--definition")
_WAREHOUSE_OPTIONS = ("--warehouse", "--zone", "--namespace", "--stable-times")
COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*options: str) -> Callable[[Command], Command]:
    def decorator(function: Command) -> Command:
        COMMANDS[function] = options
        return function

    return decorator


@_register_command(*_STORE_OPTIONS, *_WAREHOUSE_OPTIONS)
def setup(spark: SparkSession, args: Namespace) -> None:
    """Create missing tables, in folders or over JDBC, and seed the calendar dimension if it is empty."""
    _get_warehouse(spark, args).create()
    _get_store(spark, args).create()


@_register_command("--signups", "--store", "--state")
def register(spark: SparkSession, args: Namespace) -> None:
    """Insert new customers into a folder or JDBC store."""
    signups = Folder(spark, args.signups).read(SIGNUP_SCHEMA)
    rejects_folder = Folder(spark, args.state).unique_child("signups")
    added_count = register_customers(
        signups,
        _get_existing_store(spark, args).customers,
        rejects_folder,
        "quarantine",
    )
    print(f"registered {added_count} customers")


@_register_command("--feed", "--sink", *_STREAM_OPTIONS)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Merge channel feeds into the raw topic."""
    batching = _build_batching(args, reads_files=True)
    feeds = {
        channel: stream_folder(Folder(spark, path), CHANNEL_FEED_SCHEMA, batching)
        for channel, path in args.feed
    }
    start_publisher(
        feeds, _get_topic(spark, args, "sink"), Folder(spark, args.state), batching
    ).awaitTermination()


@_register_command(
    "--source", "--sink", "--probability", "--seed", "--position", *_STREAM_OPTIONS
)
def score(spark: SparkSession, args: Namespace) -> None:
    """Flag a reproducible random sample of the raw topic, and publish to the scored topic."""
    source = _get_topic(spark, args, "source")
    sink = _get_topic(spark, args, "sink")
    scorer = Scorer(
        source, sink, Folder(spark, args.state), ChanceFlag(args.probability, args.seed)
    )
    scorer.start(
        _build_batching(args, isinstance(source, FolderTopic)), args.position
    ).awaitTermination()


@_register_command("--source", "--sink", "--position", *_STREAM_OPTIONS)
def relay(spark: SparkSession, args: Namespace) -> None:
    """Copy one topic to another, keyed by customer."""
    source = _get_topic(spark, args, "source")
    sink = _get_topic(spark, args, "sink")
    batching = _build_batching(args, isinstance(source, FolderTopic))
    start_relay(
        source, sink, Folder(spark, args.state), batching, args.position
    ).awaitTermination()


@_register_command("--source", *_STORE_OPTIONS, "--namespace", *_STREAM_OPTIONS)
def load(spark: SparkSession, args: Namespace) -> None:
    """Load valid, deduplicated events from the scored topic into a folder or JDBC store."""
    source = _get_topic(spark, args, "source")
    loader = _build_loader(spark, args)
    start_loader(
        source, loader, _build_batching(args, isinstance(source, FolderTopic))
    ).awaitTermination()


@_register_command(*_STORE_OPTIONS, "--namespace", "--state")
def replay(spark: SparkSession, args: Namespace) -> None:
    """Retry messages quarantined for an unknown customer. The loader must be stopped."""
    _build_loader(spark, args).replay_orphans().groupBy("outcome").count().show()


@_register_command(*_STORE_OPTIONS, *_WAREHOUSE_OPTIONS, "--start", "--end", "--width")
def etl(spark: SparkSession, args: Namespace) -> None:
    """Load one event-time window, by default the last closed one. The store and warehouse may each be JDBC."""
    end = args.end or TimeWindow.last_closed(datetime.now(UTC), args.width).end
    window = TimeWindow.between(args.start or end - args.width, end)
    if _is_jdbc(args.store):
        source = database_source(args.connections.database(spark, "store", args.store))
    else:
        source = parquet_source(*_get_existing_store(spark, args))
    for name, result in run_window(
        source, _get_warehouse(spark, args), window, get_checkpoint_root(spark)
    ).items():
        print(f"{name}: staged {result.staged_rows}, added {result.added_rows}")


@_register_command(*_STORE_OPTIONS, *_WAREHOUSE_OPTIONS, "--state", "--end")
def arrivals(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load everything ingested since this command last ran, including late events."""
    store = _get_existing_store(spark, args)
    cursor = LoadCursor(Folder(spark, args.state))
    added = load_new_arrivals(
        store.transactions,
        _get_warehouse(spark, args),
        cursor,
        args.end,
        store.customers.read(),
    )
    added.groupBy("is_late").count().show()


@_register_command(*_STORE_OPTIONS, *_WAREHOUSE_OPTIONS, "--width")
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the full history in one run, and show load statistics for the earliest windows."""
    transactions, customers = (
        table.read() for table in _get_existing_store(spark, args)
    )
    catchup.backfill(
        transactions, customers, _get_warehouse(spark, args), args.width
    ).orderBy("window_start").show()


@_register_command("--warehouse", "--zone", "--namespace")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the fact table."""
    repair.compact_facts(_get_parquet_facts(spark, args)).groupBy(
        "copies", "conflicting"
    ).count().show()


@_register_command(*_STORE_OPTIONS, "--warehouse", "--zone", "--namespace")
def resync(spark: SparkSession, args: Namespace) -> None:
    """Insert, update and delete facts to match the transaction table."""
    changes = repair.resync_facts(
        _get_existing_store(spark, args).transactions.read(),
        _get_parquet_facts(spark, args),
    )
    changes.groupBy("action").count().show()


@_register_command(
    "--source",
    "--store",
    "--state",
    "--probability",
    "--seed",
    "--zone",
    "--max-rows",
    "--max-files",
)
def flow(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline on the raw topic with the store's customers, writing all output under the state folder."""
    source = _get_topic(spark, args, "source")
    flag = ChanceFlag(args.probability, args.seed)
    _reject_unused_option(
        args,
        "max_rows",
        isinstance(source, FolderTopic),
        "a folder is read in whole files; use --max-files",
    )
    pipeline = StreamingPipeline(
        source,
        _get_existing_store(spark, args).customers,
        Folder(spark, args.state),
        flag,
        args.zone,
    )
    pipeline.catch_up(args.max_files or BATCH_FILES, args.max_rows)


@_register_command("name", "--data", "--output", "--set")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a report, audit, model or any other named query on a data folder."""
    query_fn = QUERIES[args.name]
    defaults = {
        p.name: p.default
        for p in inspect.signature(query_fn).parameters.values()
        if p.default is not p.empty
    }
    if unknown_params := dict(args.set).keys() - defaults.keys():
        known_params = ", ".join(defaults) or "no parameters"
        raise SystemExit(
            f"{args.name} takes {known_params}, not {', '.join(sorted(unknown_params))}"
        )
    result = query_fn(
        spark,
        args.data,
        **{name: _cast_like(defaults[name], text) for name, text in args.set},
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _cast_like(default: object, text: str) -> object:
    """Convert ``text`` to the type of ``default``."""
    if isinstance(default, tuple):
        return tuple(_cast_like(default[0], part) for part in text.split(","))
    return _seconds(text) if isinstance(default, timedelta) else type(default)(text)


def _is_jdbc(address: str) -> bool:
    return address.startswith("jdbc:")


def _reject_unused_option(
    args: Namespace, option: str, is_unused: bool, reason: str
) -> None:
    """Exit with an error if an option is set but has no effect, rather than silently ignoring it."""
    if is_unused and getattr(args, option):
        raise SystemExit(f"--{option.replace('_', '-')} does not apply: {reason}")


def _build_batching(args: Namespace, reads_files: bool) -> Batching:
    _reject_unused_option(
        args,
        "max_rows",
        reads_files,
        "a folder is read in whole files; use --max-files",
    )
    _reject_unused_option(
        args,
        "max_files",
        not reads_files,
        "a broker topic has no files; use --max-rows",
    )
    return Batching(args.interval, args.max_rows, args.max_files)


def _get_topic(spark: SparkSession, args: Namespace, role: str) -> Topic:
    return args.connections.topic(spark, role, getattr(args, role))


def _get_store(spark: SparkSession, args: Namespace) -> Store:
    spec = TRANSACTION_DEFINITIONS[args.definition]
    if _is_jdbc(args.store):
        return Store.in_database(
            args.connections.database(spark, "store", args.store), spec
        )
    return Store.in_folder(Folder(spark, args.store), args.namespace, spec)


def _get_existing_store(spark: SparkSession, args: Namespace) -> Store:
    """Return the store, exiting if a Parquet table is missing so that a mistyped path isn't read as an empty store."""
    store = _get_store(spark, args)
    for table in store:
        if isinstance(table, ParquetTable) and not table.folder.exists():
            raise SystemExit(
                f"no {table.spec.name} table at {table.folder.path}; run setup first"
            )
    return store


def _build_loader(spark: SparkSession, args: Namespace) -> Loader:
    _reject_unused_option(
        args,
        "namespace",
        _is_jdbc(args.store),
        "the URL of a JDBC store names its schema",
    )
    return Loader(*_get_existing_store(spark, args), Folder(spark, args.state))


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    if _is_jdbc(args.warehouse):
        _reject_unused_option(
            args, "stable_times", True, "a database looks known events up by their key"
        )
        database = args.connections.database(
            spark, "warehouse", args.warehouse, args.namespace
        )
        return Warehouse.in_database(database, args.zone)
    folder = Folder(spark, args.warehouse)
    return Warehouse.in_folder(
        folder, args.zone, namespace=args.namespace, stable_times=args.stable_times
    )


def _get_parquet_facts(spark: SparkSession, args: Namespace) -> MonthlyTable:
    _reject_unused_option(
        args,
        "warehouse",
        _is_jdbc(args.warehouse),
        "only a warehouse in a folder can be rewritten",
    )
    return _get_warehouse(spark, args).facts


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments. The result's ``run`` attribute is the selected command's handler."""
    parser = ArgumentParser(prog="tellerflow", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; by default that of the Spark installation"
    )
    parser.add_argument(
        "--conf", **_KEY_VALUE_OPTION, metavar="KEY=VALUE", help="a Spark setting"
    )
    parser.add_argument(
        "--connections", type=Connections.read, default=Connections(), metavar="FILE"
    )
    parser.set_defaults(definition="standard", namespace=None, stable_times=False)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            function.__name__, help=function.__doc__, description=function.__doc__
        )
        subparser.set_defaults(run=function)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    spark = build_session(
        f"tellerflow {args.run.__name__}", args.master, dict(args.conf)
    )

    def stop_streams() -> None:
        for stream in spark.streams.active:
            stream.stop()

    if getattr(args, "interval", None):
        # The main thread is blocked in a JVM call, so the handler stops the streams from a separate thread.
        signal.signal(
            signal.SIGTERM, lambda *_: threading.Thread(target=stop_streams).start()
        )
    try:
        with temporary_snapshots():
            args.run(spark, args)
    finally:
        spark.stop()
