"""The command line: ``python -m weirline JOB --input FOLDER --output FOLDER``."""

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from weirline.folders import Folder
from weirline.jobs import BATCH_JOBS, STREAM_JOBS
from weirline.plans.topics import republish_topics
from weirline.session import build_session
from weirline.sinks.broker import TopicSink
from weirline.sinks.tables import save
from weirline.sources.broker import TopicSource
from weirline.streaming.job import StreamSettings

logger = logging.getLogger("weirline")


def main(arguments: Sequence[str] | None = None, only: Sequence[Callable] = ()) -> int:
    """Run one job. The exit code is 0 if it finished or was asked to stop, and 1 if it failed.

    ``only`` offers some batch jobs in place of those for stations.
    """
    options = _build_parser(only).parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session(options.job.__name__, dict(options.conf))
    try:
        result = options.run(spark, options)
        if options.show:
            result.show(options.show, truncate=False)
    except Exception:
        logger.exception("%s failed", options.job.__name__)
        return 1
    return 0


def _run_batch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    run = partial(options.job, spark, options.input, **_get_parameter_values(options))
    if "output_dir" in inspect.signature(options.job).parameters:
        return run(options.output)
    return save(run(), Folder(spark, options.output) / options.job.__name__)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    broker = dict(options.topic), dict(options.broker_option)
    settings = StreamSettings(
        interval=options.interval,
        max_batch_bytes=options.max_batch_bytes,
        replay_batches=options.replay_batches,
        source=(
            TopicSource(options.from_broker, *broker) if options.from_broker else None
        ),
        sink=TopicSink(options.to_broker, *broker) if options.to_broker else None,
    )
    parameters = _get_parameter_values(options)
    with _stop_on_signal(settings.stop):
        return options.job(spark, options.input, options.output, settings, **parameters)


@contextmanager
def _stop_on_signal(stop: Event) -> Iterator[None]:
    """For a while, SIGINT and SIGTERM set the event instead of ending the process."""
    requests = (signal.SIGINT, signal.SIGTERM)
    earlier = {
        request: signal.signal(request, lambda *_: stop.set()) for request in requests
    }
    try:
        yield
    finally:
        for request, handler in earlier.items():
            signal.signal(request, handler)


def _run_on_topics(spark: SparkSession, options: argparse.Namespace) -> None:
    broker = options.broker, dict(options.topic), dict(options.broker_option)
    options.job(spark, TopicSource(*broker), TopicSink(*broker))


def _build_parser(only: Sequence[Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="weirline", description="Run one job on Spark."
    )
    commands = parser.add_subparsers(title="jobs", metavar="JOB", required=True)

    def command(job: Callable, run: Callable) -> argparse.ArgumentParser:
        text = inspect.getdoc(job)
        summary = text.partition("\n")[0].replace("%", "%%")
        added = commands.add_parser(job.__name__, help=summary, description=text)
        added.set_defaults(job=job, run=run, show=0)
        _add_job_parameters(added, job)
        _add_key_value_option(added, "--conf", "a Spark setting")
        return added

    for job in () if only else STREAM_JOBS:
        stream = command(job, _run_stream)
        source = stream.add_mutually_exclusive_group(required=True)
        source.add_argument("--input", help="the folder of the Parquet logs")
        source.add_argument(
            "--from-broker", metavar="SERVERS", help="read the logs from topics"
        )
        _add_output_options(stream)
        _add_stream_options(stream)
    for job in only or BATCH_JOBS:
        batch = command(job, _run_batch)
        batch.add_argument(
            "--input", required=True, help="the folder of the Parquet tables"
        )
        _add_output_options(batch)
    if not only:
        on_topics = command(republish_topics, _run_on_topics)
        on_topics.add_argument("--broker", metavar="SERVERS", required=True)
        _add_topic_options(on_topics)
    return parser


def _add_output_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--output", required=True, help="the folder for results and state"
    )
    command.add_argument(
        "--show", type=int, metavar="ROWS", help="print some rows of the result"
    )


def _add_stream_options(command: argparse.ArgumentParser) -> None:
    add = command.add_argument
    add(
        "--interval",
        help='keep running, with a batch at this interval, such as "30 seconds"',
    )
    add(
        "--max-batch-bytes",
        type=int,
        default=StreamSettings.max_batch_bytes,
        help="about the most that one batch reads of a stored log",
    )
    add(
        "--replay-batches",
        type=int,
        default=0,
        help="replay stored logs in so many ranges",
    )
    add(
        "--to-broker",
        metavar="SERVERS",
        help="also publish the job's messages to topics",
    )
    _add_topic_options(command)


def _add_topic_options(command: argparse.ArgumentParser) -> None:
    _add_key_value_option(
        command, "--topic", "the topic of a log or output, if it is not named like it"
    )
    _add_key_value_option(
        command, "--broker-option", "an option for Spark's Kafka connector"
    )


def _add_key_value_option(
    command: argparse.ArgumentParser, flag: str, purpose: str
) -> None:
    def pair(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    command.add_argument(
        flag, type=pair, action="append", default=[], metavar="NAME=VALUE", help=purpose
    )


def _add_job_parameters(command: argparse.ArgumentParser, job: Callable) -> None:
    for name, default in _get_parameter_defaults(job).items():
        flag = "--" + name.replace("_", "-")
        if default is False:
            command.add_argument(flag, action="store_true")
        else:
            parse = date.fromisoformat if isinstance(default, date) else type(default)
            command.add_argument(
                flag, type=parse, default=default, help=f"default: {default}"
            )


def _get_parameter_values(options: argparse.Namespace) -> dict[str, object]:
    return {
        name: getattr(options, name) for name in _get_parameter_defaults(options.job)
    }


def _get_parameter_defaults(job: Callable) -> dict[str, object]:
    """The job's own parameters, such as a distance or a cutoff, with their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if p.default not in (p.empty, None)}
