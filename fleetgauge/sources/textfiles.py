"""Read directories of text files and resolve the host of each line.

None of the text formats has a host field. Incoming files either sit in a ``host=<name>`` directory
or arrive packed as a Parquet table with one row per file. This library's own exports contain
multiple hosts per file and store them as sidecar labels.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from fleetgauge.sources.labelled import (
    LOAD_NAME,
    check_sizes,
    is_load,
    loads_in,
    read_records,
)
from fleetgauge.sources.tables import build_rate_limited_reader

_PACKED_FILES_SCHEMA = "file_path STRING, host STRING, file_text STRING"


@dataclass(frozen=True)
class TextFiles:
    """Reader for files ending in ``suffix`` at ``path``, which is a directory tree or a ``packed`` table."""

    path: str
    packed: bool = False
    suffix: str = ""

    def whole(self, spark: SparkSession) -> DataFrame:
        """Return ``file_path``, ``host`` and ``file_text`` for each file. Exported files have no single host."""
        if self.packed:
            return self._packed(spark.read)
        return self._loose(
            spark.read.option("wholetext", True), F.col("value").alias("file_text")
        )

    def lines(self, spark: SparkSession) -> DataFrame:
        """Return ``file_path``, ``host`` and ``line`` per non-empty line, restoring hosts for exports to ``path``."""
        lines = self._lines(spark.read)
        load_paths = [] if self.packed else loads_in(spark, self.path)
        if not load_paths:
            return lines
        check_sizes(spark, load_paths)
        return _restore_hosts(lines, load_paths).filter(
            F.col("file_path").endswith(self.suffix)
        )

    def stream_lines(
        self, spark: SparkSession, max_files: int | None = None
    ) -> DataFrame:
        """Stream lines from at most ``max_files`` new files per batch. Exports need :func:`with_exported_hosts`."""
        return self._lines(build_rate_limited_reader(spark, max_files))

    def _lines(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        if self.packed:
            return _split_lines(self._packed(reader), "file_text")
        line = F.regexp_replace("value", r"\r\z", "").alias("line")
        return self._loose(reader.option("lineSep", "\n"), line).filter("line != ''")

    def _packed(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return (
            reader.schema(_PACKED_FILES_SCHEMA)
            .parquet(self.path)
            .filter(F.col("file_path").endswith(self.suffix))
        )

    def _loose(
        self, reader: DataFrameReader | DataStreamReader, text: Column
    ) -> DataFrame:
        text_reader = reader.options(
            recursiveFileLookup=True, pathGlobFilter=f"*{self.suffix}"
        ).format("text")
        path = _percent_decode(F.col("_metadata.file_path"))
        host = F.nullif(F.regexp_extract(path, r".*/host=([^/]*)/", 1), F.lit(""))
        return text_reader.load(self.path).select(
            path.alias("file_path"), _percent_decode(host).alias("host"), text
        )


def with_exported_hosts(batch: DataFrame) -> DataFrame:
    """Restore the hosts of exported lines in a ``stream_lines`` batch. Runs one Spark job to list its files."""
    spark = batch.sparkSession
    load_col = F.regexp_extract("file_path", rf"(.*/{LOAD_NAME})/", 1).alias("load")
    load_by_file = dict(
        batch.select("file_path")
        .distinct()
        .select("file_path", load_col)
        .filter("load != ''")
        .collect()
    )
    load_paths = {path for path in set(load_by_file.values()) if is_load(spark, path)}
    files = [file for file, path in load_by_file.items() if path in load_paths]
    return _restore_hosts(batch, sorted(load_paths), files) if files else batch


def _restore_hosts(
    lines: DataFrame, load_paths: Sequence[str], files: Sequence[str] = ()
) -> DataFrame:
    """Replace the ``lines`` read from ``load_paths`` with their labelled versions, which include the host."""
    records = read_records(lines.sparkSession, load_paths, "host STRING", files)
    exported = _split_lines(
        records.withColumn("file_path", _percent_decode(F.col("file_uri"))), "text"
    )
    load_name = F.regexp_extract("file_path", rf".*/({LOAD_NAME})/", 1)
    return lines.filter(
        ~load_name.isin([path.rpartition("/")[2] for path in load_paths])
    ).unionByName(exported)


def _split_lines(df: DataFrame, column: str) -> DataFrame:
    return df.select(
        "file_path", "host", F.explode(F.split(column, r"\r?\n")).alias("line")
    ).filter("line != ''")


def _percent_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
