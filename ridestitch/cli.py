"""Run a job by name: python -m ridestitch JOB [options]."""

import argparse
import hashlib
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestitch.batch.backfill import backfill
from ridestitch.batch.repairs import SessionRepairer
from ridestitch.batch.retries import retry_errors
from ridestitch.config import DEFAULT_POLICY, SessionPolicy
from ridestitch.plans.catalog import discover_queries
from ridestitch.runtime import CHECKPOINT_DIR_CONF, is_cluster
from ridestitch.schemas import (
    EXPORTED_MESSAGE_SCHEMA,
    MESSAGE_SCHEMA,
    MESSAGE_WITHOUT_WATERMARK_SCHEMA,
)
from ridestitch.sinks.dataset import Dataset
from ridestitch.sinks.parquet import write_parquet
from ridestitch.sinks.session_tables import IDENTIFIER_PATTERN
from ridestitch.sources.streams import FileStreamSource, read_kafka_messages
from ridestitch.streaming.ride_job import RideJob
from ridestitch.streaming.timed_job import TimedRideJob, TimerConfig
from ridestitch.streaming.watermarks import WatermarkStrategy


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Validate the options, run the job and return the exit code.

    An unknown job name returns 1. Missing or invalid options exit with 2 before Spark is started.
    """
    argv = list(sys.argv[1:] if argv is None else argv)
    parser, job_names = _build_parser()
    if argv and not argv[0].startswith("-") and argv[0] not in job_names:
        print(
            f"Unknown job {argv[0]!r}; choose from {', '.join(job_names)}.",
            file=sys.stderr,
        )
        return 1
    options = parser.parse_args(argv)
    if (
        "dataset" in options
        and options.sessions_table.lower() == options.errors_table.lower()
    ):
        parser.error("--sessions-table and --errors-table must differ")
    options.run(spark or _create_spark_session(options.job), options)
    return 0


def _create_spark_session(job_name: str) -> SparkSession:
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ridestitch").setLevel(logging.INFO)
    return SparkSession.builder.appName(f"ridestitch {job_name}").getOrCreate()


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    checkpoint = options.checkpoint or _default_checkpoint(spark, options)
    dataset = _build_dataset(spark, options)
    job_args = (_policy(options), _build_derivation(options))
    timers = TimerConfig(options.quiet_seconds, options.late_hold_seconds)
    if timers == TimerConfig():
        job = RideJob(dataset, checkpoint, *job_args)
    else:
        job = TimedRideJob(dataset, checkpoint, timers, *job_args)
    trigger_seconds = options.trigger_seconds if options.until == "stopped" else None
    job.start(_read_message_stream(spark, options), trigger_seconds).awaitTermination()
    if options.until == "end-of-input":
        job.finish()


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    live_df = spark.read.schema(MESSAGE_SCHEMA).parquet(options.source)
    exported_df = spark.read.schema(EXPORTED_MESSAGE_SCHEMA).parquet(options.backlog)
    dataset = _build_dataset(spark, options)
    policy = _policy(options)
    handoff_callback = None
    if options.cut_over:
        live_df = live_df.filter(F.col("received_at") < F.lit(options.cut_over))
        checkpoint = options.checkpoint or _default_checkpoint(spark, options)
        handoff_callback = RideJob(dataset, checkpoint, policy).take_over
    backfill(live_df, exported_df, dataset, policy, options.loaded_at, handoff_callback)


def _run_expire(spark: SparkSession, options: argparse.Namespace) -> None:
    dataset = _build_dataset(spark, options)
    dataset.tidy(options.as_of or datetime.now(timezone.utc).date())
    for path in dataset.unused_paths():
        print(path)


def _run_repair(spark: SparkSession, options: argparse.Namespace) -> None:
    dataset = _build_dataset(spark, options)
    SessionRepairer(dataset.sessions, _policy(options)).run(dataset.errors.read())


def _run_retry(spark: SparkSession, options: argparse.Namespace) -> None:
    errors_df = _build_dataset(spark, options).errors.read()
    retry_errors(
        errors_df, f"{options.output}/recovered", f"{options.output}/still_failing"
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = discover_queries()[options.name](spark, options.data)
    if options.output:
        write_parquet(result_df, options.output)
    else:
        result_df.show(truncate=False)


def _read_message_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.source_format == "kafka":
        bootstrap_servers, _, topic = options.source.rpartition("/")
        return read_kafka_messages(
            spark, bootstrap_servers, topic, options.records_per_batch
        )
    schema = (
        MESSAGE_WITHOUT_WATERMARK_SCHEMA if options.derive_watermark else MESSAGE_SCHEMA
    )
    source = FileStreamSource(
        options.source, schema, options.files_per_batch, options.source_format
    )
    return source.stream(spark)


def _build_derivation(options: argparse.Namespace) -> WatermarkStrategy | None:
    if options.derive_watermark or options.source_format == "kafka":
        return WatermarkStrategy(options.trigger_seconds, options.cap_at_arrival)
    return None


def _dataset_path(spark: SparkSession, options: argparse.Namespace) -> str:
    warehouse = options.warehouse or spark.conf.get("spark.sql.warehouse.dir")
    if not options.warehouse and warehouse.startswith("file:") and is_cluster(spark):
        raise RuntimeError(
            f"{warehouse} is local to one machine; name a shared --warehouse"
        )
    return f"{warehouse.rstrip('/')}/{options.dataset}"


def _build_dataset(spark: SparkSession, options: argparse.Namespace) -> Dataset:
    path = _dataset_path(spark, options)
    return Dataset(
        spark, path, options.sessions_table, options.errors_table, options.dataset
    )


def _default_checkpoint(spark: SparkSession, options: argparse.Namespace) -> str:
    """Return a checkpoint path that is stable across restarts and unique to the destination."""
    dataset_path = _dataset_path(spark, options)
    checkpoint_root = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None) or f"{dataset_path}/_checkpoints"
    )
    fingerprint = hashlib.sha256(
        f"{dataset_path}/{options.sessions_table}".encode()
    ).hexdigest()[:12]
    return f"{checkpoint_root}/ridestitch/stream-{options.dataset}-{fingerprint}"


def _policy(options: argparse.Namespace) -> SessionPolicy:
    return SessionPolicy(options.gap_seconds, options.late_seconds)


def _build_parser() -> tuple[argparse.ArgumentParser, list[str]]:
    parser = argparse.ArgumentParser(prog="ridestitch", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True)

    stream_parser = subparsers.add_parser(
        "stream", help="parse live messages and upsert their sessions"
    )
    stream_parser.set_defaults(run=_run_stream)
    _add_stream_options(stream_parser)
    _add_policy_options(stream_parser)

    backfill_parser = subparsers.add_parser(
        "backfill", help="rebuild the tables from recorded messages"
    )
    backfill_parser.set_defaults(run=_run_backfill)
    backfill_parser.add_argument(
        "--source", required=True, help="Parquet files of live deliveries"
    )
    backfill_parser.add_argument(
        "--backlog", required=True, help="Parquet files exported from the broker"
    )
    backfill_parser.add_argument(
        "--loaded-at", type=_instant, help="when retention starts (default: now)"
    )
    backfill_parser.add_argument(
        "--cut-over",
        type=_instant,
        help="read deliveries before this time, and prepare a new stream to go on from them",
    )
    _add_policy_options(backfill_parser)
    for job_parser in (stream_parser, backfill_parser):
        job_parser.add_argument(
            "--checkpoint", help=f"of the stream (default: in {CHECKPOINT_DIR_CONF})"
        )

    expire_parser = subparsers.add_parser(
        "expire", help="expire sessions, compact errors, list unused paths"
    )
    expire_parser.set_defaults(run=_run_expire)
    expire_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="default: today in UTC"
    )

    retry_parser = subparsers.add_parser(
        "retry", help="parse the refused messages again, more leniently"
    )
    retry_parser.set_defaults(run=_run_retry)
    retry_parser.add_argument(
        "--output", required=True, help="a new folder for the two outcomes"
    )

    repair_parser = subparsers.add_parser(
        "repair", help="merge the recoverable errors into the sessions"
    )
    repair_parser.set_defaults(run=_run_repair)
    _add_policy_options(repair_parser)

    for job_parser in (
        stream_parser,
        backfill_parser,
        expire_parser,
        retry_parser,
        repair_parser,
    ):
        _add_destination_options(job_parser)

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query over a data folder"
    )
    query_parser.set_defaults(run=_run_query)
    _add_query_options(query_parser)
    return parser, list(subparsers.choices)


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--source", required=True, help="a folder of files, or HOST:PORT/TOPIC"
    )
    parser.add_argument(
        "--source-format", choices=["parquet", "json", "kafka"], default="parquet"
    )
    parser.add_argument(
        "--files-per-batch", type=_positive_int, help="default: by size"
    )
    parser.add_argument(
        "--records-per-batch", type=_positive_int, help="for Kafka (default: by cores)"
    )
    parser.add_argument(
        "--derive-watermark",
        action="store_true",
        help="use the newest event time of earlier triggers, for a source without a watermark",
    )
    parser.add_argument(
        "--cap-at-arrival",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="keep event times in the future from moving a derived watermark",
    )
    parser.add_argument(
        "--quiet-seconds",
        type=_positive_int,
        help="end sessions after this much silence",
    )
    parser.add_argument(
        "--late-hold-seconds",
        type=_non_negative_int,
        default=0,
        help="hold late corrections back, so that close ones are written once (default: 0)",
    )
    parser.add_argument(
        "--until",
        choices=["stopped", "caught-up", "end-of-input"],
        default="stopped",
        help="caught-up keeps sessions open for the next start; end-of-input closes them",
    )
    parser.add_argument(
        "--trigger-seconds", type=_positive_int, default=5, help="default: %(default)s"
    )


def _add_query_options(parser: argparse.ArgumentParser) -> None:
    summaries = {
        name: query.__doc__.splitlines()[0]
        for name, query in discover_queries().items()
    }
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {summary}" for name, summary in summaries.items()
    )
    parser.add_argument(
        "name", choices=summaries, metavar="NAME", help="one of those listed below"
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    parser.add_argument(
        "--output", help="a new Parquet folder (default: print the first rows)"
    )


def _add_policy_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--gap-seconds",
        type=_positive_int,
        default=DEFAULT_POLICY.gap_seconds,
        help="the pause that ends a session (default: %(default)s)",
    )
    parser.add_argument(
        "--late-seconds",
        type=_non_negative_int,
        default=DEFAULT_POLICY.late_seconds,
        help="how long a stream waits for late events (default: %(default)s)",
    )


def _add_destination_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", help="folder of datasets (default: spark.sql.warehouse.dir)"
    )
    parser.add_argument("--dataset", required=True, type=_parse_name)
    parser.add_argument(
        "--sessions-table", required=True, type=_parse_name, help="prefix of the tables"
    )
    parser.add_argument("--errors-table", required=True, type=_parse_name)


def _parse_name(text: str) -> str:
    if not IDENTIFIER_PATTERN.fullmatch(text):
        raise argparse.ArgumentTypeError(
            "must be a letter followed by letters, digits or _"
        )
    return text


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _non_negative_int(text: str) -> int:
    if not text.isdecimal():
        raise argparse.ArgumentTypeError("must be a whole number, 0 or more")
    return int(text)


def _positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) == 0:
        raise argparse.ArgumentTypeError("must be a whole number, 1 or more")
    return int(text)
