"""Backfill a streaming job by replaying historical data in arrival order."""

import uuid
from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.sources.filesystem import AtomicFolder
from fleetgauge.streaming.job import StreamJob


class DailyInbox:
    """A source directory that exposes ``df`` to a stream one day at a time, based on ``time_col``."""

    def __init__(self, df: DataFrame, path: str, time_col: str = "landed_at"):
        self._rows, self._time = df, time_col
        self._folder = AtomicFolder(df.sparkSession, path)

    def stream(self) -> DataFrame:
        """Stream the rows of all released dates, including dates released later."""
        return self._rows.sparkSession.readStream.schema(self._rows.schema).parquet(
            f"{self._folder.path}/day-*"
        )

    def released(self) -> list[date]:
        """Return the dates visible to the stream, oldest first."""
        return self._dates("", "day-")

    def release(self) -> Iterator[date]:
        """Partition unreleased rows by date in one pass, then release and yield one date at a time, oldest first."""
        staging_dir = f"_waiting-{uuid.uuid4().hex}"
        dated = self._rows.withColumn("day", F.col(self._time).cast("date"))
        unreleased = dated.filter(~F.col("day").isin(self.released()))
        unreleased.write.partitionBy("day").parquet(
            f"{self._folder.path}/{staging_dir}"
        )
        for day in self._dates(staging_dir, "day="):
            self._folder.rename(f"{staging_dir}/day={day}", f"day-{day}")
            yield day

    def _dates(self, subfolder: str, prefix: str) -> list[date]:
        names = (
            name for name in self._folder.names(subfolder) if name.startswith(prefix)
        )
        return sorted(date.fromisoformat(name.removeprefix(prefix)) for name in names)


def replay_by_day(job: StreamJob, samples: DataFrame) -> None:
    """Run ``job`` with one micro-batch per ``landed_at`` date, skipping dates it has already processed."""
    inbox = DailyInbox(samples, f"{job.folder}/inbox")
    query = job.start(inbox.stream(), interval_s=0)
    try:
        query.processAllAvailable()
        for _ in inbox.release():
            query.processAllAvailable()
    finally:
        query.stop()
