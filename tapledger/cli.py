"""CLI for listing and running queries, running streaming jobs or the live service, and exporting its tables."""

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tapledger.catalog import AREAS, QUERIES
from tapledger.domain import TOPICS
from tapledger.operators.messages import ACCEPT_UNSTAMPED
from tapledger.plans.jobs.folders import merge_ledger
from tapledger.session import build_session
from tapledger.settings import ServiceSettings
from tapledger.sources import files, schemas
from tapledger.sources.broker import read_message_stream, read_parquet_stream
from tapledger.sources.database import Database
from tapledger.sources.ledger import Ledger
from tapledger.sources.tables import Tables
from tapledger.streaming.activity import HourlyActivityJob, RunningTotalsJob
from tapledger.streaming.clicks import ClickAttributionJob
from tapledger.streaming.devices import DeviceStateJob, RetentionJob
from tapledger.streaming.ingest import EventFeedJob, IngestJob
from tapledger.streaming.job import DEFAULT_TRIGGER_INTERVAL, StreamJob
from tapledger.streaming.live import LiveService
from tapledger.streaming.pending import PendingEventsJob
from tapledger.streaming.service import AttributionService

# Maps each streaming job name to its class and required options, in addition to --source and --output.
_STREAM_JOBS: dict[str, tuple[type[StreamJob], tuple[str, ...]]] = {
    "ingest": (IngestJob, ()),
    "event-feed": (EventFeedJob, ()),
    "attribution": (AttributionService, ("data",)),
    "click-attribution": (ClickAttributionJob, ("android_clicks", "ios_clicks")),
    "device-state": (DeviceStateJob, ()),
    "retention": (RetentionJob, ()),
    "running-totals": (RunningTotalsJob, ()),
    "hourly-activity": (HourlyActivityJob, ()),
    "pending-events": (PendingEventsJob, ("data",)),
}


class _UsageError(Exception):
    """Raised for an invalid combination of command-line options."""


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, defaulting to the process arguments."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.command(args)
    except _UsageError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tapledger", description="Ad attribution and device lifecycle analytics."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the queries and batch jobs").set_defaults(
        command=_list
    )

    run = subparsers.add_parser("run", help="run a query or batch job on a data folder")
    run.set_defaults(command=_run)
    run.add_argument("name", help="one of the names that 'list' shows")
    run.add_argument(
        "--data", required=True, help="folder of the stored tables; it is only read"
    )
    run.add_argument("--output", help="folder for the tables that a job maintains")
    run.add_argument(
        "--result",
        help="new folder for the returned rows as Parquet; by default the first are shown",
    )
    _add_key_value_option(
        run,
        "--set",
        "a parameter of the query with a JSON value, such as lookback_days=3",
    )

    stream = subparsers.add_parser("stream", help="start or resume a streaming job")
    stream.set_defaults(command=_stream)
    stream.add_argument("job", choices=_STREAM_JOBS)
    stream.add_argument(
        "--source",
        required=True,
        help="kafka://host:port, or a folder that receives Parquet files",
    )
    stream.add_argument(
        "--output",
        required=True,
        help="folder for the job's checkpoint, state and output",
    )
    stream.add_argument(
        "--topics",
        nargs="+",
        default=TOPICS,
        help="topics to consume (default: launch reg pay)",
    )
    stream.add_argument(
        "--interval",
        default=DEFAULT_TRIGGER_INTERVAL,
        help="time between batches (default: %(default)s)",
    )
    stream.add_argument(
        "--state-partitions",
        type=int,
        help="fixed at the first start (default: one per core)",
    )
    stream.add_argument(
        "--remember-days",
        type=float,
        help="how long resends are recognized (default: for ever)",
    )
    stream.add_argument(
        "--data", help="folder of the stored tables, for attribution and pending-events"
    )
    stream.add_argument(
        "--android-clicks",
        help="folder that receives Android clicks, for click-attribution",
    )
    stream.add_argument(
        "--ios-clicks", help="folder that receives iOS clicks, for click-attribution"
    )
    _add_key_value_option(
        stream,
        "--option",
        "an option of the message reader, such as maxOffsetsPerTrigger=1000000",
    )

    serve = subparsers.add_parser("serve", help="start or resume the live service")
    serve.set_defaults(command=_serve)

    export = subparsers.add_parser(
        "export", help="write the live service's tables as a data folder for reports"
    )
    export.set_defaults(command=_export)
    export.add_argument("--output", required=True, help="new folder for the tables")

    for command in (serve, export):
        command.add_argument(
            "--settings",
            required=True,
            help="TOML file that names broker, database and cache",
        )
    for command in (run, stream):
        command.add_argument(
            "--accept-unstamped",
            action="store_true",
            help="accept messages without event_id or ts",
        )
    for command in (stream, serve):
        command.add_argument(
            "--catch-up",
            action="store_true",
            help="stop once all waiting messages are handled",
        )
    return parser


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    def pair(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        flag,
        type=pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _list(_: argparse.Namespace) -> None:
    width = max(map(len, QUERIES))
    for area, queries in AREAS.items():
        print(area)
        for query in queries:
            print(
                f"  {query.__name__:{width}}  {inspect.getdoc(query).splitlines()[0]}"
            )


def _run(args: argparse.Namespace) -> None:
    if args.name not in QUERIES:
        raise _UsageError(f"there is no query {args.name!r}; 'list' shows them all")
    query = QUERIES[args.name]
    signature = inspect.signature(query)
    if "output_dir" in signature.parameters and not args.output:
        raise _UsageError(f"{args.name} writes tables and needs --output")
    if args.output and "output_dir" not in signature.parameters:
        raise _UsageError(
            f"{args.name} maintains no tables; use --result to store its rows"
        )
    try:
        parameters = {name: json.loads(value) for name, value in args.set}
        signature.bind_partial(**parameters)
    except (TypeError, ValueError) as error:
        raise _UsageError(f"--set for {args.name}: {error}") from error
    if args.output:
        parameters["output_dir"] = args.output
    _write_or_show(
        query(_create_session(args.name, args), args.data, **parameters), args.result
    )


def _stream(args: argparse.Namespace) -> None:
    job_class, required_options = _STREAM_JOBS[args.job]
    if missing := [
        f"--{name.replace('_', '-')}"
        for name in required_options
        if not getattr(args, name)
    ]:
        raise _UsageError(f"{args.job} needs {' and '.join(missing)}")
    spark = _create_session(args.job, args)
    streams = [read_message_stream(spark, args.source, args.topics, dict(args.option))]
    if job_class is ClickAttributionJob:
        streams.append(
            read_parquet_stream(
                spark, args.android_clicks, schemas.TABLE_SCHEMAS["android_click_log"]
            )
        )
        streams.append(
            read_parquet_stream(
                spark, args.ios_clicks, schemas.TABLE_SCHEMAS["ios_click_log"]
            )
        )
    job = _build_job(spark, args)
    interval = None if args.catch_up else args.interval
    dedup_ttl = timedelta(days=args.remember_days) if args.remember_days else None
    job.start(
        *streams,
        interval=interval,
        state_partitions=args.state_partitions,
        remember=dedup_ttl,
    ).awaitTermination()
    _write_or_show(job.result())


def _create_session(name: str, args: argparse.Namespace) -> SparkSession:
    return build_session(
        f"tapledger {name}",
        settings={ACCEPT_UNSTAMPED: "true"} if args.accept_unstamped else None,
    )


def _build_job(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    job_class, required_options = _STREAM_JOBS[args.job]
    if job_class is IngestJob:
        return IngestJob(spark, args.output, args.topics)
    if "data" in required_options:
        return job_class(spark, args.output, Tables(spark, args.data))
    return job_class(spark, args.output)


def _serve(args: argparse.Namespace) -> None:
    settings = _load_settings(args.settings)
    service = LiveService(build_session("tapledger service"), settings)
    service.serve(catch_up_only=args.catch_up).awaitTermination()
    _write_or_show(service.result())


def _export(args: argparse.Namespace) -> None:
    settings = _load_settings(args.settings)
    spark = build_session("tapledger export")
    if files.list_child_names(spark, args.output):
        raise _UsageError(f"--output must be a new folder, unlike {args.output}")
    table_source = settings.database.open(spark)
    if isinstance(table_source, Database):
        table_source.export(args.output)
    else:
        merge_ledger(table_source, Ledger(spark, settings.output), args.output)


def _load_settings(path: str) -> ServiceSettings:
    try:
        return ServiceSettings.load(path)
    except (OSError, ValueError) as error:
        raise _UsageError(str(error)) from error


def _write_or_show(df: DataFrame, path: str | None = None) -> None:
    if path:
        df.write.parquet(path)
    else:
        df.show(truncate=40)
