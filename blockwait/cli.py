"""Estimate how long pending Ethereum transactions wait for their block."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from blockwait.jobs.cold_start import start_from_latest
from blockwait.jobs.fail_fast import ingest_until_error
from blockwait.jobs.system import SystemSettings, run_system
from blockwait.jobs.training import train, train_with_mllib
from blockwait.jobs.validation import DailyScores
from blockwait.models.mllib import SavedPipeline
from blockwait.models.wait_model import ModelStore
from blockwait.operators.frames import LOOKUP_DELAY_SECONDS
from blockwait.plans.catalog import discover_plans
from blockwait.plans.inputs import fit_archive_model
from blockwait.session import build_session
from blockwait.sources import schemas
from blockwait.sources.archive import Archive
from blockwait.sources.files import read_downloads, stream_files
from blockwait.sources.indexes import open_index, open_keyed_index
from blockwait.sources.node import LiveNode
from blockwait.sources.storage import Location
from blockwait.sources.topics import FolderTopic, open_topic
from blockwait.streaming.delay import FeedClockDelay
from blockwait.streaming.ingest import (
    AnnouncementIngest,
    start_landing,
    start_live_ingest,
    start_reply_ingest,
)
from blockwait.streaming.job import Job
from blockwait.streaming.matching import ReplyMatcher
from blockwait.streaming.monitors import ErrorAlerts, SenderBursts, SlidingPrices
from blockwait.streaming.overdue import OverdueWatch
from blockwait.streaming.refresh import ModelRefresh
from blockwait.streaming.scoring import (
    ScoringOptions,
    start_scoring,
    start_deduplicated_scoring,
    start_upserting,
)
from blockwait.streaming.settlement import Settlement
from blockwait.streaming.stopping import StoppingDelay

log = logging.getLogger("blockwait")

_PATH_HELP = {
    "data": "the archive's folder",
    "frames": "a file or folder of frames",
    "snapshots": "a file or folder of gas-price tables",
    "messages": "a Parquet file or folder of archived messages",
    "models": "the folder of model versions",
    "table": "the folder of the table to write",
    "topic": "kafka://host:port/name, or a folder",
    "index": "es://host:port/name, or a folder",
    "work-dir": "the folder for the job's progress and for what it sets aside",
}


def _job(spark: SparkSession, args: argparse.Namespace) -> Job:
    return Job(Location(spark, args.work_dir), args.catch_up, args.interval)


def _read(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    return spark.read.format(file_format).schema(schema).load(path)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit the wait model on saved gas-price tables, save it and print its metrics."""
    if args.downloads:
        snapshots = read_downloads(Location(spark, args.snapshots))
    else:
        snapshots = _read(spark, args.snapshots, schemas.GAS_SNAPSHOTS_SCHEMA)
    models = Location(spark, args.models)
    metrics = train(snapshots, models, args.strict, args.preview)
    (train_with_mllib(snapshots, models) if args.mllib else metrics).show(
        vertical=True, truncate=False
    )


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load frames from JSON-lines files into a table split by day."""
    frames = stream_files(
        Location(spark, args.frames), schemas.RPC_FRAMES_SCHEMA, "json"
    )
    start_landing(
        frames, Location(spark, args.table), _job(spark, args)
    ).awaitTermination()


def _ingest(spark: SparkSession, args: argparse.Namespace) -> int | None:
    """Publish transactions to the topic: the recorded replies, or the announced hashes after looking them up."""
    topic = open_topic(spark, args.topic)
    job = _job(spark, args)
    frames = stream_files(
        Location(spark, args.frames), schemas.LANDED_FRAMES_SCHEMA, args.format
    )
    if args.transactions:
        transactions = stream_files(
            Location(spark, args.transactions),
            schemas.NODE_TRANSACTIONS_SCHEMA,
            all_at_once=True,
        )
        delay = (StoppingDelay if args.stop_on_error else FeedClockDelay)(
            job, args.delay
        )
        if AnnouncementIngest(frames, transactions, topic, job, delay).start():
            spark.streams.awaitAnyTermination()
        return _exit_status(delay.stops()) if args.stop_on_error else None
    if args.stop_on_error:
        if args.node:
            raise ValueError(
                "--stop-on-error works with recorded replies or --transactions, not with --node."
            )
        recorded = _read(spark, args.frames, schemas.RPC_FRAMES_SCHEMA, args.format)
        return _exit_status(
            ingest_until_error(recorded, frames, topic, Job(job.folder, catch_up=True))
        )
    if args.node:
        start_live_ingest(
            frames, LiveNode(args.node), topic, job, args.delay
        ).awaitTermination()
    else:
        start_reply_ingest(frames, topic, job).awaitTermination()
    return None


def _exit_status(connections: DataFrame) -> int:
    """The low byte of the earliest error's code, which is all that a process can report, and never 0 after an error."""
    stop = (
        connections.where("stopped_at is not null")
        .orderBy("stopped_at", "stop_frame_id")
        .first()
    )
    if stop is None:
        return 0
    log.error(
        "Frame %d stopped connection %d with code %s.",
        stop.stop_frame_id,
        stop.connection_id,
        stop.exit_code,
    )
    return (stop.exit_code or 0) % 256 or 1


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the topic with the newest saved model and append the documents to the index."""
    models = Location(spark, args.models)
    topic = open_topic(spark, args.topic)
    job = _job(spark, args)
    model = SavedPipeline.load(models) if args.mllib else ModelStore(models).load()
    options = ScoringOptions(
        args.strict, args.preview, args.fractional_gwei, args.legacy_ether
    )
    if args.from_latest and isinstance(topic, FolderTopic):
        start_from_latest(topic.stream(), job)
    start_scoring(
        topic.stream(), model, open_index(spark, args.index), job, options
    ).awaitTermination()


def _score_unique(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the topic into an index that holds each transaction once."""
    model = ModelStore(Location(spark, args.models)).load()
    messages = open_topic(spark, args.topic).stream()
    job = _job(spark, args)
    if args.keep == "first":
        start_deduplicated_scoring(
            messages, model, open_index(spark, args.index), job
        ).awaitTermination()
    else:
        start_upserting(
            messages, model, open_keyed_index(spark, args.index), job
        ).awaitTermination()


def _settle(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a growing archive into a table, and mark each prediction as mined or replaced when its block arrives."""
    archive = Archive(spark, args.data)
    job = _job(spark, args)
    streams = map(
        archive.stream, ("topic_messages", "node_transactions", "block_heads")
    )
    Settlement(Location(spark, args.table), job).start(
        *streams, fit_archive_model(archive)
    )
    if not job.catch_up:
        spark.streams.awaitAnyTermination()


def _monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a live view of a growing archive up to date in the work folder."""
    archive = Archive(spark, args.data)
    job = _job(spark, args)
    frames = partial(archive.stream, "rpc_frames")
    messages = partial(archive.stream, "topic_messages")
    match args.view:
        case "prices":
            query = SlidingPrices(job).start(messages(), fit_archive_model(archive))
        case "bursts":
            query = SenderBursts(job).start(messages())
        case "errors":
            query = ErrorAlerts(job).start(frames())
        case "replies":
            query = ReplyMatcher(job).start(frames())
        case _:
            query = OverdueWatch(job).start(
                frames(), *map(archive.stream, ("node_transactions", "block_heads"))
            )
    query.awaitTermination()


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save a new version of the wait model whenever gas-price tables arrive."""
    snapshots = stream_files(
        Location(spark, args.snapshots), schemas.GAS_SNAPSHOTS_SCHEMA
    )
    ModelRefresh(_job(spark, args), ModelStore(Location(spark, args.models))).start(
        snapshots
    ).awaitTermination()


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score archived messages into a table split by day, replacing only the days asked for."""
    model = ModelStore(Location(spark, args.models)).load()
    messages = _read(spark, args.messages, schemas.TOPIC_MESSAGES_SCHEMA)
    DailyScores(Location(spark, args.table)).backfill(
        messages, model, args.first_date, args.last_date
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train, ingest and score in one go."""
    settings = SystemSettings(
        args.data,
        args.topic,
        args.index,
        args.work_dir,
        args.delay,
        args.interval,
        args.catch_up,
    )
    if run_system(spark, settings):
        spark.streams.awaitAnyTermination()


def _plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the ready-made plans over an archive, and print or save its result."""
    plan = discover_plans()[args.name]
    keeps_stores = "work_dir" in inspect.signature(plan).parameters
    result = (
        plan(spark, args.data, work_dir=args.work_dir)
        if keeps_stores
        else plan(spark, args.data)
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="blockwait", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        handler: Callable, *paths: str, streams: bool = False
    ) -> argparse.ArgumentParser:
        name = handler.__name__.lstrip("_").replace("_", "-")
        sub = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(handler=handler)
        for path in paths:
            sub.add_argument(f"--{path}", required=True, help=_PATH_HELP[path])
        if streams:
            sub.add_argument(
                "--catch-up",
                action="store_true",
                help="work off the input that is there, then end",
            )
            sub.add_argument(
                "--interval", type=float, default=1.0, help="seconds between batches"
            )
        return sub

    training = command(_train, "snapshots", "models")
    training.add_argument(
        "--downloads",
        action="store_true",
        help="each file is one downloaded JSON array",
    )
    command(_land, "frames", "table", "work-dir", streams=True)

    ingest = command(_ingest, "frames", "topic", "work-dir", streams=True)
    ingest.add_argument(
        "--format",
        choices=["parquet", "json"],
        default="parquet",
        help="the format of the frames",
    )
    mode = ingest.add_mutually_exclusive_group()
    mode.add_argument(
        "--transactions", help="look announced hashes up in this Parquet table"
    )
    mode.add_argument("--node", help="look announced hashes up at this HTTP endpoint")
    ingest.add_argument(
        "--stop-on-error",
        action="store_true",
        help="end each connection at its first error frame",
    )

    scoring = command(_score, "topic", "models", "index", "work-dir", streams=True)
    scoring.add_argument(
        "--from-latest",
        action="store_true",
        help="skip a folder's backlog at first, as on a broker",
    )
    scoring.add_argument(
        "--fractional-gwei", action="store_true", help="keep the fraction of gas prices"
    )
    scoring.add_argument(
        "--legacy-ether",
        action="store_true",
        help="write ether as older indexes hold it",
    )

    unique = command(
        _score_unique, "topic", "models", "index", "work-dir", streams=True
    )
    unique.add_argument(
        "--keep",
        choices=["first", "latest"],
        default="first",
        help="which message of a hash counts",
    )

    command(_settle, "data", "table", "work-dir", streams=True)
    monitor = command(_monitor, "data", "work-dir", streams=True)
    monitor.add_argument(
        "view", choices=["prices", "bursts", "errors", "replies", "overdue"]
    )
    command(_refresh, "snapshots", "models", "work-dir", streams=True)

    backfill = command(_backfill, "messages", "models", "table")
    backfill.add_argument(
        "--first-date", type=date.fromisoformat, help="by default the earliest"
    )
    backfill.add_argument(
        "--last-date", type=date.fromisoformat, help="included; by default the latest"
    )

    system = command(_run, "data", "topic", "index", "work-dir", streams=True)
    for sub in (training, scoring):
        sub.add_argument(
            "--strict",
            action="store_true",
            help="fail on unusable input instead of setting it aside",
        )
        sub.add_argument("--preview", action="store_true", help="print the first rows")
        sub.add_argument(
            "--mllib", action="store_true", help="keep the model as an MLlib pipeline"
        )
    for sub in (ingest, system):
        sub.add_argument(
            "--delay",
            type=int,
            default=LOOKUP_DELAY_SECONDS,
            help="seconds to hold a hash",
        )

    plan = command(_plan, "data")
    plan.add_argument(
        "name", choices=discover_plans(), metavar="name", help="see the command 'list'"
    )
    plan.add_argument("--work-dir", help="keep the plan's stores in this folder")
    plan.add_argument("--output", help="save the result as Parquet in this new folder")
    commands.add_parser("list", help="List the ready-made plans.").set_defaults(
        handler=None
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(arguments)
    if args.handler is None:
        for name, plan in discover_plans().items():
            print(f"{name:31}{inspect.getdoc(plan).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return args.handler(spark or build_session(), args) or 0
    except (ValueError, FileNotFoundError, AnalysisException) as problem:
        log.error("%s", problem)
        return 2
