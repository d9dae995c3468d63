"""Heavy-hitter detection for hosts that flood the broker, with state bounded regardless of fleet size."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.sources.commits import UpsertTable
from fleetgauge.streaming.job import StreamJob


class HeavySenders(StreamJob):
    """Maintain a Misra-Gries summary of record counts per host, with at most ``counters`` rows.

    Each batch's exact counts are merged following Agarwal et al., "Mergeable Summaries" (2012).
    Regardless of arrival order, counts are underestimated by at most ``total / (counters + 1)``.
    """

    def __init__(self, spark: SparkSession, folder: str, counters: int = 1000):
        super().__init__(spark, folder)
        self._counters = counters
        schema = "host STRING, message_count BIGINT, total_count BIGINT"
        self.summary = UpsertTable(spark, f"{folder}/summary", schema, ["host"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("host")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        previous_summary = self.summary.read(before=batch_id)
        previous_row = previous_summary.first()
        total_count = batch.count() + (previous_row.total_count if previous_row else 0)
        sort_cols = (F.desc("message_count"), "host")
        top_hosts = (
            batch.withColumn("message_count", F.lit(1))
            .unionByName(previous_summary.drop("total_count"))
            .groupBy("host")
            .agg(F.sum("message_count").alias("message_count"))
            .orderBy(*sort_cols)
            .limit(self._counters + 1)
        )

        # Subtract the count of the highest-ranked evicted host from all retained counts.
        rank_window = Window.orderBy(*sort_cols)
        unbounded_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        decrement = F.coalesce(
            F.nth_value("message_count", self._counters + 1).over(unbounded_window),
            F.lit(0),
        )
        ranked_hosts = top_hosts.withColumns(
            {
                "rank": F.row_number().over(rank_window),
                "message_count": F.col("message_count") - decrement,
                "total_count": F.lit(total_count).cast("long"),
            }
        )
        self.summary.replace(
            batch_id, ranked_hosts.filter(F.col("rank") <= self._counters)
        )

    def above(self, min_share: float = 0.01) -> DataFrame:
        """Return all hosts with at least ``min_share`` of records; may include false positives within the error bound."""
        error_bound = 1 / (self._counters + 1)
        if min_share <= error_bound:
            raise ValueError(
                f"{self._counters} counters cannot resolve a share of {min_share}"
            )
        return self.summary.read().filter(
            F.col("message_count") >= (min_share - error_bound) * F.col("total_count")
        )
