"""Command-line interface. Run `python -m tillflow <command>`, or pass this package's `__main__.py` to spark-submit."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators.events import TOPIC_PREFIX
from tillflow.operators.row_log import DATABASE
from tillflow.plans.capture.chunked import LiveSource, snapshot_in_chunks
from tillflow.plans.loading.bootstrap import create_tables
from tillflow.plans.loading.dimensions import load_files
from tillflow.plans.loading.exports import (
    DELIVERY_HEADERS,
    export_deliveries,
    append_customer_files,
)
from tillflow.plans.loading.inspection import ingest_raw_files
from tillflow.plans.orders.intake import JOURNAL, take_in
from tillflow.plans.relational.transfer import (
    append_new_rows,
    append_orders,
    extract_table,
)
from tillflow.registry import Job, get_all_jobs
from tillflow.schema import (
    DIMENSIONS,
    ORDER_DETAILS,
    ORDER_HEADERS,
    PRODUCTS,
    TABLES,
    TABLES_BY_NAME,
    get_tables_by_name,
    with_message_keys,
)
from tillflow.session import build_session
from tillflow.sources.catalog import SqlDatabase
from tillflow.sources.compaction import Compaction, compact_tables
from tillflow.sources.dataset import FEED_SCHEMAS, open_tables
from tillflow.sources.files import build_file_stream_reader
from tillflow.sources.jdbc import Database
from tillflow.sources.topics import TopicFolder, read_kafka
from tillflow.sources.warehouse import Warehouse
from tillflow.streaming import archive, live_totals, readiness, replica, traffic
from tillflow.streaming.capture import OfferedLog, capture_changes, relay
from tillflow.streaming.intake import ingest_customer_files, take_in_orders
from tillflow.streaming.suggestions import serve_suggestions, build_co_purchase_counts

Parser = argparse.ArgumentParser
Subparsers = argparse._SubParsersAction

# Read credentials from environment variables so they never appear in the process list.
JDBC_ENV_VARS = {"user": "TILLFLOW_JDBC_USER", "password": "TILLFLOW_JDBC_PASSWORD"}


def _announce(messages: DataFrame, warehouse: Warehouse, interval: str | None) -> None:
    readiness.publish_ready_orders(
        messages, warehouse, readiness.ready_topic(warehouse), interval
    )


def _suggest(requests: DataFrame, warehouse: Warehouse, interval: str | None) -> None:
    build_co_purchase_counts(
        warehouse[ORDER_DETAILS.name], warehouse[PRODUCTS.name], warehouse
    )
    serve_suggestions(requests, warehouse, interval)


# Streaming consumers available to the `follow` command: name -> (input feed, consumer function).
CONSUMERS: dict[str, tuple[str, Callable[[DataFrame, Warehouse, str | None], None]]] = {
    "archive": ("topic_messages", archive.archive_messages),
    "replica": ("topic_messages", replica.sync_replica),
    "change-feed": ("topic_messages", replica.deduplicate_changes),
    "ready-orders": ("topic_messages", _announce),
    "timeouts": ("topic_messages", readiness.watch_for_timeouts),
    "store-revenue": ("topic_messages", live_totals.track_store_revenue),
    "status-counts": ("topic_messages", live_totals.track_status_counts),
    "traffic": ("topic_messages", traffic.track_traffic),
    "trending": ("binlog_rows", live_totals.track_trending_products),
    "visits": (ORDER_HEADERS.name, live_totals.track_visits),
    "order-intake": ("order_requests", take_in_orders),
    "suggestions": ("order_requests", _suggest),
}


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _format_job_list() -> str:
    return "\n".join(
        f"{name:32}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in get_all_jobs().items()
    )


def _describe_job(job: Job) -> str:
    options = [
        f"{option.name}={option.default}"
        for option in list(inspect.signature(job).parameters.values())[2:]
    ]
    return f"{inspect.getdoc(job)}\n\nOptions: {', '.join(options) or 'none'}"


def _parse_job_options(
    job: Job, raw_options: Sequence[tuple[str, str]]
) -> dict[str, object]:
    """Convert `NAME=VALUE` options to the types of the job's parameters."""
    hints = typing.get_type_hints(job)
    valid_names = list(inspect.signature(job).parameters)[2:]
    options = {}
    for name, text in raw_options:
        if name not in valid_names:
            raise SystemExit(
                f"{job.__name__} has no option {name}; it takes: {', '.join(valid_names) or 'none'}"
            )
        option_type = (typing.get_args(hints[name]) or [hints[name]])[0]
        options[name] = (
            option_type.fromisoformat(text)
            if option_type in (date, datetime)
            else option_type(text)
        )
    return options


def _read_file_stream(spark: SparkSession, feed: str, folder: str) -> DataFrame:
    schema = FEED_SCHEMAS[feed] if feed in FEED_SCHEMAS else TABLES_BY_NAME[feed].ddl
    return build_file_stream_reader(spark).schema(schema).parquet(folder)


def _open_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    credentials = {
        name: os.environ[env_var]
        for name, env_var in JDBC_ENV_VARS.items()
        if env_var in os.environ
    }
    return Database(spark, args.url, credentials, args.connections)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    job = get_all_jobs()[args.job]
    result = job(spark, args.data_dir, **_parse_job_options(job, args.options))
    return result.write.parquet(args.result) if args.result else result


def _create(spark: SparkSession, args: argparse.Namespace) -> None:
    print(json.dumps(create_tables(Warehouse(spark, args.warehouse)), indent=2))


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return load_files(Warehouse(spark, args.warehouse), args.files)


def _receive(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        ingest_raw_files(Warehouse(spark, args.warehouse), args.files)
        .groupBy("target_table")
        .count()
    )


def _extend(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return append_customer_files(spark, args.path, args.additions).groupBy().count()


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    tables = [TABLES_BY_NAME[name] for name in args.tables or DELIVERY_HEADERS]
    export_deliveries(
        open_tables(spark, args.data_dir),
        tables,
        args.target,
        byte_order_mark=not args.no_mark,
    )


def _intake(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    with warehouse.transaction() as txn:
        take_in(
            txn,
            spark.read.schema(FEED_SCHEMAS["order_requests"]).parquet(args.requests),
        )
    return warehouse[JOURNAL].groupBy("outcome").count()


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    SqlDatabase(spark, args.database, args.location).create()
    spark.catalog.setCurrentDatabase(args.database)
    return spark.sql(args.statement)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    for name, df in Warehouse(spark, args.warehouse).snapshot(args.version).items():
        df.createOrReplaceTempView(name)
    return spark.sql(args.statement)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    policy = Compaction(min_files=args.min_files, spared_commits=args.spare)
    print(
        json.dumps(
            {
                "files_merged": compact_tables(
                    Warehouse(spark, args.warehouse), args.tables, policy
                )
            }
        )
    )


def _obsolete(spark: SparkSession, args: argparse.Namespace) -> None:
    for file in Warehouse(spark, args.warehouse).obsolete_files(args.keep):
        print(file)


def _get_log_folders(args: argparse.Namespace) -> dict[str, str]:
    folders = {"binlog_rows": args.log, "binlog_office_rows": args.office_log}
    return {feed: folder for feed, folder in folders.items() if folder}


def _read_change_logs(spark: SparkSession, args: argparse.Namespace) -> list[DataFrame]:
    reader = spark.read.option("recursiveFileLookup", True)
    return [
        reader.schema(FEED_SCHEMAS[feed]).parquet(folder)
        for feed, folder in _get_log_folders(args).items()
    ]


def _snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    source = LiveSource(
        lambda: open_tables(spark, args.data_dir),
        lambda: _read_change_logs(spark, args),
    )
    tables = get_tables_by_name(args.tables) if args.tables else TABLES
    n_completed = snapshot_in_chunks(
        source, TopicFolder(spark, args.topics), tables, args.chunks, args.stop_after
    )
    print(json.dumps({"chunks_done": n_completed, "chunks": args.chunks}))


def _capture(spark: SparkSession, args: argparse.Namespace) -> None:
    capture_changes(
        [
            _read_file_stream(spark, feed, folder)
            for feed, folder in _get_log_folders(args).items()
        ],
        open_tables(spark, args.data_dir),
        TopicFolder(spark, args.topics),
        OfferedLog.of(_read_change_logs(spark, args)),
        tables=with_message_keys(
            {table: columns.split(",") for table, columns in args.key}
        ),
        database=args.database,
        prefix=args.prefix,
        with_schema=args.with_schema,
        interval=args.every,
    )


def _relay(spark: SparkSession, args: argparse.Namespace) -> None:
    relay(
        TopicFolder(spark, args.topics),
        {"kafka.bootstrap.servers": args.servers},
        interval=args.every,
    )


def _read_topic_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        read_kafka(spark, args.kafka, args.source)
        if args.kafka
        else TopicFolder(spark, args.source).read_stream()
    )


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    feed, consume = CONSUMERS[args.consumer]
    stream = (
        _read_topic_stream(spark, args)
        if feed == "topic_messages"
        else _read_file_stream(spark, feed, args.source)
    )
    consume(stream, Warehouse(spark, args.warehouse), args.every)


def _archive(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    before = warehouse.snapshot()
    archive.archive_messages(
        _read_topic_stream(spark, args), warehouse, progress_dir=args.progress
    )
    return archive.build_archive_report(
        before, warehouse.snapshot(), args.expired and spark.read.parquet(args.expired)
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    ingest_customer_files(
        args.folder, Warehouse(spark, args.warehouse), interval=args.every
    )


def _extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    extracted_df = extract_table(
        _open_database(spark, args),
        TABLES_BY_NAME[args.table],
        Warehouse(spark, args.warehouse),
    )
    return extracted_df.groupBy().count()


def _create_relational(spark: SparkSession, args: argparse.Namespace) -> None:
    print(json.dumps({"created": _open_database(spark, args).create_tables(TABLES)}))


def _append(spark: SparkSession, args: argparse.Namespace) -> None:
    tables = open_tables(spark, args.data_dir)
    database = _open_database(spark, args)
    for table in () if args.orders_only else DIMENSIONS:
        append_new_rows(database, table, tables[table.name])
    headers_df = tables[ORDER_HEADERS.name]
    lines_df = tables[ORDER_DETAILS.name]
    append_orders(database, headers_df, lines_df, Warehouse(spark, args.quarantine))


def _add_command(
    commands: Subparsers,
    name: str,
    handler: Callable | None,
    help_text: str,
    *positionals: str,
) -> Parser:
    subparser = commands.add_parser(name, help=help_text, description=help_text)
    subparser.set_defaults(action=handler)
    for positional in positionals:
        subparser.add_argument(positional)
    return subparser


def _add_batch_commands(commands: Subparsers) -> None:
    jobs = _add_command(commands, "jobs", None, "list the named jobs, or describe one")
    jobs.add_argument("job", nargs="?", choices=get_all_jobs(), metavar="job")
    run = _add_command(commands, "run", _run, "run a named job on a folder of tables")
    run.add_argument("job", choices=get_all_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "options",
        type=_pair,
        nargs="*",
        metavar="NAME=VALUE",
        help="such as out_dir, size or seed",
    )
    run.add_argument(
        "--result",
        help="write the whole result to this new Parquet folder instead of showing its start",
    )

    _add_command(
        commands,
        "create",
        _create,
        "create the missing ones of the seven tables",
        "warehouse",
    )
    load = _add_command(
        commands,
        "load",
        _load,
        "load CSV files into the dimension tables, as one commit",
        "warehouse",
    )
    receive = _add_command(
        commands,
        "receive",
        _receive,
        "keep CSV files as csv_lines, for jobs to inspect",
        "warehouse",
    )
    for subparser in (load, receive):
        subparser.add_argument("files", type=_pair, nargs="+", metavar="TABLE=PATH")
    extend = _add_command(
        commands, "extend", _extend, "add customer files to a CSV data set", "path"
    )
    extend.add_argument("additions", nargs="+")
    export = _add_command(
        commands,
        "export",
        _export,
        "write dimension tables as delivery files",
        "data_dir",
        "target",
    )
    export.add_argument("--tables", nargs="+", choices=DELIVERY_HEADERS)
    export.add_argument(
        "--no-mark", action="store_true", help="leave out the byte-order mark"
    )
    _add_command(
        commands,
        "intake",
        _intake,
        "check, price and store a folder of order requests",
        "warehouse",
        "requests",
    )

    _add_command(
        commands,
        "sql",
        _sql,
        "run SQL on a catalog of the seven tables",
        "database",
        "location",
        "statement",
    )
    query = _add_command(
        commands,
        "query",
        _query,
        "run SQL on one version of a warehouse",
        "warehouse",
        "statement",
    )
    query.add_argument(
        "--version", type=int, help="an earlier version instead of the latest"
    )
    compact = _add_command(
        commands,
        "compact",
        _compact,
        "merge the small files that batches have left",
        "warehouse",
    )
    compact.add_argument(
        "--tables",
        nargs="+",
        help="these tables, even if they are still plain Parquet folders",
    )
    compact.add_argument(
        "--min-files",
        type=int,
        default=Compaction.min_files,
        metavar="N",
        help="in one partition",
    )
    compact.add_argument(
        "--spare",
        type=int,
        default=Compaction.spared_commits,
        metavar="N",
        help="latest commits",
    )
    obsolete = _add_command(
        commands,
        "obsolete",
        _obsolete,
        "list the files that no recent version needs",
        "warehouse",
    )
    obsolete.add_argument(
        "--keep",
        type=int,
        default=100,
        metavar="N",
        help="how many versions stay readable",
    )


def _add_stream_commands(commands: Subparsers) -> None:
    capture = _add_command(
        commands,
        "capture",
        _capture,
        "snapshot the tables once, then publish the row log",
        "data_dir",
        "log",
        "topics",
    )
    snapshot = _add_command(
        commands,
        "snapshot",
        _snapshot,
        "snapshot changing tables in chunks, or resume",
        "data_dir",
        "log",
        "topics",
    )
    snapshot.add_argument("--chunks", type=int, default=4)
    snapshot.add_argument("--tables", nargs="+", choices=TABLES_BY_NAME)
    snapshot.add_argument(
        "--stop-after",
        type=int,
        metavar="N",
        help="take only this many chunks in this run",
    )
    for subparser in (capture, snapshot):
        subparser.add_argument(
            "--office-log",
            metavar="FOLDER",
            help="the log of stores, payment methods and categories",
        )
    capture.add_argument(
        "--key", type=_pair, action="append", default=[], metavar="TABLE=COLUMN,COLUMN"
    )
    capture.add_argument("--database", default=DATABASE)
    capture.add_argument("--prefix", default=TOPIC_PREFIX)
    capture.add_argument(
        "--with-schema", action="store_true", help="wrap each value with its schema"
    )
    relay_parser = _add_command(
        commands,
        "relay",
        _relay,
        "send published topics on to Kafka",
        "topics",
        "servers",
    )

    follow = _add_command(
        commands,
        "follow",
        _follow,
        "keep tables current from topics or a folder of Parquet files",
    )
    follow.add_argument("consumer", choices=CONSUMERS)
    follow.add_argument("source")
    follow.add_argument("warehouse")
    archive_parser = _add_command(
        commands,
        "archive",
        _archive,
        "archive what topics still offer, and report",
        "source",
        "warehouse",
    )
    archive_parser.add_argument(
        "--progress",
        metavar="FOLDER",
        help="where to keep the progress, if not in the warehouse",
    )
    archive_parser.add_argument(
        "--expired",
        metavar="FOLDER",
        help="Parquet with the coordinates of the expired messages",
    )
    for subparser in (follow, archive_parser):
        subparser.add_argument(
            "--kafka",
            metavar="SERVERS",
            help="read from Kafka; the source is then a topic pattern",
        )
    watch = _add_command(
        commands,
        "watch",
        _watch,
        "load customer files as they arrive in a folder",
        "folder",
        "warehouse",
    )
    for subparser in (capture, relay_parser, follow, watch):
        subparser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, with a batch each INTERVAL: '1 minute'",
        )


def _add_relational_commands(commands: Subparsers) -> None:
    create = _add_command(
        commands,
        "jdbc-create",
        _create_relational,
        "create the seven tables in a database",
        "url",
    )
    extract = _add_command(
        commands,
        "jdbc-extract",
        _extract,
        "copy a table from a database",
        "url",
        "warehouse",
    )
    extract.add_argument("table", choices=TABLES_BY_NAME)
    append = _add_command(
        commands,
        "jdbc-append",
        _append,
        "add the rows that a database lacks",
        "url",
        "data_dir",
        "quarantine",
    )
    append.add_argument(
        "--orders-only", action="store_true", help="leave the dimension tables alone"
    )
    for subparser in (create, extract, append):
        subparser.add_argument("--connections", type=int, default=Database.connections)


def _build_parser() -> Parser:
    parser = Parser(
        prog="tillflow", description="Order data of a cafe chain, on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit doesn't set it"
    )
    parser.add_argument(
        "--conf",
        type=_pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    _add_batch_commands(commands)
    _add_stream_commands(commands)
    _add_relational_commands(commands)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        print(
            _describe_job(get_all_jobs()[args.job]) if args.job else _format_job_list()
        )
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    result = args.action(
        SparkSession.getActiveSession() or build_session(args.master, dict(args.conf)),
        args,
    )
    if result is not None:
        result.show(truncate=False)
    return 0
