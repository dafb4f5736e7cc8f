"""Command-line interface: run a job on a directory of tables, or start a streaming service."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from senseweave.inference.endpoint import SETTING_PREFIX, configured_model
from senseweave.inference.models import Model
from senseweave.plans.catalog import JOBS
from senseweave.schemas import (
    BUCKET_SECONDS,
    DEFAULT_USER_ID,
    LATENESS_SECONDS,
    TABLE_SCHEMAS,
)
from senseweave.session import build_session
from senseweave.sources.media import audio_folder, image_folder, media_folders
from senseweave.sources.sinks import write_table
from senseweave.sources.tables import stream_parquet
from senseweave.sources.topics import FileTopics, KafkaTopics, Topics
from senseweave.streaming import contexts
from senseweave.streaming.decisions import Notifier
from senseweave.streaming.guard import FolderSafetyMonitor
from senseweave.streaming.producers import Producers
from senseweave.streaming.runner import StreamJob, await_all
from senseweave.streaming.watermark import Watermark


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:26} {inspect.getdoc(job).splitlines()[0]}")
    else:
        args.action(build_session(args.master, dict(args.conf)), args)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    if "output_dir" in inspect.signature(job).parameters:
        result_df = job(spark, args.data, args.output)
    else:
        result_df = job(spark, args.data)
        if args.output:
            result_df = write_table(result_df, args.output)
    if args.show:
        result_df.show(args.show, truncate=False)


def _run_producers(spark: SparkSession, args: argparse.Namespace) -> None:
    model = _create_live_model(spark, "image", "audio", "text")
    user_id = None if args.per_user else args.user
    queries = Producers(spark, _topics(spark, args), args.output).start(
        image_folder(spark, args.images, user_id),
        audio_folder(spark, args.audio, user_id),
        stream_parquet(spark, args.fixes, TABLE_SCHEMAS["gps_fixes"]),
        model,
        args.interval,
    )
    await_all(*queries)


def _run_guard(spark: SparkSession, args: argparse.Namespace) -> None:
    if not (args.images or args.audio):
        raise SystemExit("Name a folder with --images, --audio or both.")
    input_types = ["image"] * bool(args.images) + ["audio", "text"] * bool(args.audio)
    monitor = FolderSafetyMonitor(
        spark, args.output, _create_live_model(spark, *input_types)
    )
    folders = media_folders(
        spark, args.images, args.audio, None if args.per_user else args.user
    )
    job = StreamJob(args.output, args.interval)
    await_all(job.repeatedly(spark, "guard", partial(monitor.check, *folders)))


def _run_context_builder(spark: SparkSession, args: argparse.Namespace) -> None:
    job = StreamJob(args.output, args.interval)
    watermark = (
        None
        if args.lateness is None and args.sink != "final"
        else _build_watermark(args)
    )
    messages_df = _topics(spark, args).stream(
        args.start, job.folder, split_backlog=not watermark
    )
    query_args = (job, args.bucket_seconds, args.user, watermark)
    if args.sink == "final":
        query = contexts.start_final_contexts(messages_df, *query_args)
    else:
        query = contexts.start_context_updates(
            messages_df, *query_args, args.sink == "console"
        )
    await_all(query, contexts.start_quarantine(messages_df, job))


def _run_notifier(spark: SparkSession, args: argparse.Namespace) -> None:
    job = StreamJob(args.output, args.interval)
    notifier = Notifier(spark, job, _create_live_model(spark, "text"))
    messages_df = _topics(spark, args).stream(
        args.start, job.folder, split_backlog=False
    )
    read_calendar = partial(
        spark.read.schema(TABLE_SCHEMAS["calendar_entries"]).parquet, args.calendar
    )
    await_all(
        notifier.follow_topics(messages_df, read_calendar, _build_watermark(args))
    )


def _create_live_model(spark: SparkSession, *kinds: str) -> Model:
    model = configured_model(spark, *kinds)
    if model is None:
        raise SystemExit(f"This service needs a live model; set {SETTING_PREFIX}.url.")
    return model


def _build_watermark(args: argparse.Namespace) -> Watermark:
    lateness = LATENESS_SECONDS if args.lateness is None else args.lateness
    return Watermark(lateness, per_topic=args.pace == "slowest")


def _topics(spark: SparkSession, args: argparse.Namespace) -> Topics:
    if args.kafka:
        return KafkaTopics(spark, args.kafka, dict(args.kafka_option))
    return FileTopics(spark, args.topics)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="senseweave", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    session_parser, stream_parser, topic_parser, consumer_parser = (
        _build_parent_parsers()
    )

    run = commands.add_parser("run", parents=[session_parser], help="run one job")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument("--output", help="folder to write to")
    run.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    run.set_defaults(action=_run)

    produce = commands.add_parser(
        "produce", parents=[topic_parser], help="publish sensor events"
    )
    produce.add_argument("--images", required=True, help="folder of images")
    produce.add_argument("--audio", required=True, help="folder of audio clips")
    produce.add_argument(
        "--fixes", required=True, help="Parquet table of position fixes"
    )
    produce.set_defaults(action=_run_producers)

    guard = commands.add_parser(
        "guard", parents=[stream_parser], help="judge new media for danger"
    )
    guard.add_argument("--images", help="folder of images")
    guard.add_argument("--audio", help="folder of audio clips")
    guard.set_defaults(action=_run_guard)
    for command in (produce, guard):
        user_group = command.add_mutually_exclusive_group()
        user_group.add_argument(
            "--user", default=DEFAULT_USER_ID, help="owner of all media files"
        )
        user_group.add_argument(
            "--per-user", action="store_true", help="media lie in a folder per user"
        )

    build = commands.add_parser(
        "build-contexts", parents=[consumer_parser], help="fuse the topics"
    )
    build.add_argument(
        "--sink", choices=["updates", "console", "final"], default="updates"
    )
    build.add_argument("--bucket-seconds", type=int, default=BUCKET_SECONDS)
    build.add_argument(
        "--user", help="ignore message keys and stamp this user on all contexts"
    )
    build.set_defaults(action=_run_context_builder)

    notify = commands.add_parser(
        "notify", parents=[consumer_parser], help="decide and notify"
    )
    notify.add_argument(
        "--calendar", required=True, help="Parquet table of appointments"
    )
    notify.set_defaults(action=_run_notifier)
    return parser


def _build_parent_parsers() -> tuple[argparse.ArgumentParser, ...]:
    """Build the shared parsers for Spark session, streaming, topic and consumer options."""
    kv_kwargs = {
        "type": _parse_setting,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    session_parser.add_argument(
        "--conf", **kv_kwargs, help="a Spark setting; may be repeated"
    )

    stream_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    stream_parser.add_argument(
        "--output", required=True, help="folder for checkpoints and output"
    )
    stream_parser.add_argument(
        "--interval", help='keep running, with a batch every e.g. "15 seconds"'
    )

    topic_parser = argparse.ArgumentParser(add_help=False, parents=[stream_parser])
    backend_group = topic_parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument(
        "--topics", metavar="DIR", help="folder that holds the topics"
    )
    backend_group.add_argument(
        "--kafka", metavar="HOST:PORT", help="Kafka bootstrap servers"
    )
    topic_parser.add_argument(
        "--kafka-option", **kv_kwargs, help="an option of the Kafka connector"
    )

    consumer_parser = argparse.ArgumentParser(add_help=False, parents=[topic_parser])
    consumer_parser.add_argument(
        "--start", choices=["earliest", "latest"], default="earliest"
    )
    consumer_parser.add_argument(
        "--lateness", type=int, metavar="SECONDS", help="drop later events"
    )
    consumer_parser.add_argument(
        "--pace",
        choices=["slowest", "fastest"],
        default="slowest",
        help="the topic by which lateness is measured",
    )
    return session_parser, stream_parser, topic_parser, consumer_parser
