"""Read, write and parse the samplers' text logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.columns import named
from fleetgauge.functions.logblocks import (
    parse_block_fields,
    format_block,
    split_blocks,
)
from fleetgauge.schemas import METRICS, STDOUT
from fleetgauge.sources.labelled import append_labelled, read_labelled

BLOCK_PREFIX = "["


def to_blocks(samples: DataFrame, *label_cols: str) -> DataFrame:
    """Return each sample's ``label_cols`` and its formatted log block as ``text``."""
    metrics = [name for name in METRICS if name in samples.columns]
    return samples.select(*label_cols, format_block("ts", metrics).alias("text"))


def append_log(samples: DataFrame, output: str) -> None:
    """Append one block per sample to the log directory ``output``, or print the blocks if it is 'stdout'.

    Printing is intended for monitoring a few hosts. It fetches one partition at a time to the driver.
    """
    if output == STDOUT:
        for block in to_blocks(samples).toLocalIterator():
            print(block.text)
    else:
        append_labelled(to_blocks(samples, "host", "ts"), output, opener=BLOCK_PREFIX)


def read_log(
    spark: SparkSession,
    folder: str,
    label_schema: str = "host STRING, ts TIMESTAMP_NTZ",
) -> DataFrame:
    """Read the labels and ``log_block`` of each block in a log directory written by this library."""
    return read_labelled(spark, folder, label_schema).withColumnRenamed(
        "text", "log_block"
    )


def parse_logs(files: DataFrame) -> DataFrame:
    """Parse whole log files into one sample per block, skipping unrecognised and truncated lines."""
    blocks = files.select(
        "file_path",
        "host",
        F.posexplode(split_blocks("file_text")).alias("block_no", "block"),
    )
    return blocks.filter("block_no > 0").select(
        "file_path",
        F.col("block_no").cast("long"),
        "host",
        *named(parse_block_fields("block"))
    )
