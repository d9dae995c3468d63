"""Command-line interface. Run with ``python -m fleetgauge <command>`` or through ``spark-submit``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs import net_ratio
from fleetgauge.plans import diagnosis, formats, ratio, reports, steps, streams, upkeep
from fleetgauge.schemas import DEFAULT_INTERVAL_S, DEFAULT_TOPIC, STDOUT, TABLE_SCHEMAS
from fleetgauge.session import build_session
from fleetgauge.sources.broker import FolderBroker, KafkaBroker, Subscription
from fleetgauge.sources.jdbc import Database
from fleetgauge.sources.staging import finished_files
from fleetgauge.sources.tables import (
    append_table,
    build_rate_limited_reader,
    read_table,
)
from fleetgauge.sources.textfiles import TextFiles
from fleetgauge.streaming.deployment import (
    RESULT_TABLE,
    SAMPLE_TABLE,
    Deployment,
    SamplerSettings,
)
from fleetgauge.streaming.ingest import FileIngest, TopicIngest, TopicSummary
from fleetgauge.streaming.job import StreamJob
from fleetgauge.streaming.sampler import FanOut, ShapeSamples

Plan = Callable[[SparkSession, str], DataFrame]
Command = Callable[[SparkSession, argparse.Namespace], None]


def discover_plans() -> dict[str, Plan]:
    """Return the public functions of the plan modules, keyed by name."""
    return {
        name: function
        for module in (ratio, formats, streams, upkeep, reports, diagnosis, steps)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _ratio(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the traffic summary of a sample table, taken as one series."""
    net_ratio.summarise_table(
        spark, args.source, args.result, args.length, args.preview
    )


def _ratio_by(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append one traffic summary per host, or per other key columns."""
    net_ratio.summarise_series(
        spark, args.source, args.result, args.keys, args.length, args.as_of
    )


def _ratio_jdbc(spark: SparkSession, args: argparse.Namespace) -> None:
    """Insert the traffic summary of a database table into another."""
    options = json.load(args.options) if args.options else {}
    database = Database(args.url, args.driver, options, args.connections)
    net_ratio.summarise_database(
        spark,
        database,
        args.source,
        args.result,
        args.length,
        args.split_by,
        args.preview,
    )


def _ratio_text(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append per-host summaries of a folder of delimited files to a delimited table."""
    net_ratio.summarise_warehouse(
        spark, TextFiles(args.source, args.packed), args.result, args.length
    )


def _chain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Transform, publish, ingest and summarise a table of readings in one run."""
    net_ratio.summarise_readings(
        read_table(spark, args.source), args.result, args.length
    )


def _run_streaming_job(
    job: StreamJob, stream: DataFrame, args: argparse.Namespace
) -> None:
    job.start(stream, args.interval, args.once).awaitTermination()


def _read_readings_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        build_rate_limited_reader(spark)
        .schema(TABLE_SCHEMAS["readings"])
        .parquet(args.source)
    )


def _shape(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream readings from a folder and store them as samples."""
    _run_streaming_job(
        ShapeSamples(spark, args.result, args.metrics),
        _read_readings_stream(spark, args),
        args,
    )


def _fan_out(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream readings from a folder, logging and publishing each according to its host's settings."""
    broker = KafkaBroker(args.kafka) if args.kafka else None
    samplers = read_table(spark, args.samplers) if args.samplers else None
    defaults = {
        "metric_groups": args.metrics,
        "log_output": args.output,
        "kafka_enabled": args.topic is not None,
        "kafka_topic": args.topic,
    }
    _run_streaming_job(
        FanOut(spark, args.result, samplers, broker, defaults),
        _read_readings_stream(spark, args),
        args,
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest a topic from Kafka bootstrap servers or from a folder of its records."""
    is_dump = "/" in args.source
    broker = FolderBroker(args.source) if is_dump else KafkaBroker(args.source)
    if args.summarise:
        job = TopicSummary(spark, args.result, may_repeat=is_dump, length=args.length)
    else:
        job = TopicIngest(spark, args.result, may_repeat=is_dump)
    records = broker.subscribe(
        spark, Subscription(args.topic, args.start, args.batch_limit)
    )
    _run_streaming_job(job.named(args.table), records, args)


def _ingest_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest completed JSON files from a staging folder."""
    lines = finished_files(args.source, args.packed).stream_lines(
        spark, args.batch_limit
    )
    _run_streaming_job(
        FileIngest(spark, args.result, may_hold_exports=not args.packed).named(
            args.table
        ),
        lines,
        args,
    )


def _system(spark: SparkSession, args: argparse.Namespace) -> None:
    """Log and publish new readings from a folder, ingest them into a catalog table, and summarise it."""
    settings = SamplerSettings(args.metrics, args.output, args.publish, args.topic)
    kafka = KafkaBroker(args.kafka) if args.kafka else None
    Deployment(
        spark, args.result, settings, args.table, args.summaries, kafka, args.length
    ).run(_read_readings_stream(spark, args))


def _plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined plan on a folder of input tables."""
    result = discover_plans()[args.name](spark, args.data_dir)
    if args.result:
        append_table(result, args.result)
    else:
        result.show(truncate=False)


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _start_position(text: str) -> str | dict[int, int]:
    if text in ("earliest", "latest"):
        return text
    return {int(partition): offset for partition, offset in json.loads(text).items()}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="fleetgauge", description="Analytics for the metrics of a host fleet."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, window: bool = False, stream: bool = False
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        command.add_argument("source", help="where to read")
        command.add_argument("result", help="where to write")
        if window:
            command.add_argument(
                "--minutes",
                dest="length",
                type=_minutes,
                default="10",
                help="window length (10)",
            )
        if stream:
            command.add_argument(
                "--interval",
                type=int,
                default=DEFAULT_INTERVAL_S,
                help="seconds between batches",
            )
            command.add_argument(
                "--once",
                action="store_true",
                help="process what has arrived, then stop",
            )
        return command

    packed_kwargs = {
        "action": "store_true",
        "help": "the source is a Parquet table with one row per file",
    }
    preview_kwargs = {
        "action": "store_true",
        "help": "also print the oldest samples of the table and of the window",
    }
    table_kwargs = {
        "help": "a name in the catalog under which the landed samples can be read"
    }
    add_command("ratio", _ratio, window=True).add_argument(
        "--preview", **preview_kwargs
    )

    command = add_command("ratio-by", _ratio_by, window=True)
    command.add_argument(
        "--keys", nargs="+", default=["host"], help="the columns that identify a series"
    )
    command.add_argument(
        "--as-of", type=datetime.fromisoformat, help="ignore samples after this time"
    )

    command = add_command("ratio-jdbc", _ratio_jdbc, window=True)
    command.add_argument("--url", required=True, help="the JDBC address")
    command.add_argument("--driver", required=True, help="the JDBC class")
    command.add_argument(
        "--options",
        type=argparse.FileType(),
        help="a JSON file of options, such as credentials",
    )
    command.add_argument(
        "--split-by",
        help="a numeric or time column by which to read in parallel (the first)",
    )
    command.add_argument("--preview", **preview_kwargs)
    command.add_argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="how many to use at once",
    )

    add_command("ratio-text", _ratio_text, window=True).add_argument(
        "--packed", **packed_kwargs
    )
    add_command("chain", _chain, window=True)
    add_command("shape", _shape, stream=True).add_argument(
        "--metrics", help="a comma list of cpu, ram, disk and net (all)"
    )

    command = add_command("fan-out", _fan_out, stream=True)
    command.add_argument(
        "--samplers",
        help="a table of each host's settings, which override the next three",
    )
    command.add_argument(
        "--metrics", help="a comma list of cpu, ram, disk and net (all)"
    )
    command.add_argument("--output", help="the name of the log")
    command.add_argument(
        "--topic", help="publish to this topic; without it samples are only logged"
    )
    command.add_argument(
        "--kafka", help="bootstrap servers; without them messages go to a folder"
    )

    command = add_command("ingest", _ingest, window=True, stream=True)
    command.add_argument("--topic", default=DEFAULT_TOPIC)
    command.add_argument("--table", **table_kwargs)
    command.add_argument(
        "--start",
        type=_start_position,
        default="earliest",
        help='earliest, latest or {"0": 42}',
    )
    command.add_argument(
        "--batch-limit", type=int, help="most records, or files, per batch"
    )
    command.add_argument(
        "--summarise",
        action="store_true",
        help="also append a traffic summary after each batch",
    )

    command = add_command("ingest-files", _ingest_files, stream=True)
    command.add_argument("--packed", **packed_kwargs)
    command.add_argument("--table", **table_kwargs)
    command.add_argument("--batch-limit", type=int, help="most files per batch")

    command = add_command("system", _system, window=True)
    command.add_argument(
        "--metrics", help="a comma list of cpu, ram, disk and net (all)"
    )
    command.add_argument(
        "--output", default=STDOUT, help="the name of the log (%(default)s)"
    )
    command.add_argument(
        "--publish", action="store_true", help="without it samples are only logged"
    )
    command.add_argument("--topic", default=DEFAULT_TOPIC)
    command.add_argument(
        "--kafka", help="bootstrap servers; without them messages go through a folder"
    )
    command.add_argument(
        "--table",
        default=SAMPLE_TABLE,
        help="the catalog table of the samples (%(default)s)",
    )
    command.add_argument(
        "--summaries",
        default=RESULT_TABLE,
        help="the table of the summaries (%(default)s)",
    )

    plans_help = "\n".join(
        f"  {name:32}{plan.__doc__}" for name, plan in discover_plans().items()
    )
    command = subparsers.add_parser(
        "plan",
        help=_plan.__doc__,
        epilog=f"plans:\n{plans_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    command.set_defaults(run=_plan)
    command.add_argument("name", choices=discover_plans(), metavar="name")
    command.add_argument("data_dir", help="the folder that holds <table>.parquet")
    command.add_argument(
        "result",
        nargs="?",
        help="a table to append to; without it the first rows are printed",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    args.run(build_session(), args)
