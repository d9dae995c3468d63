"""Fold assignment and bounded sampling of labelled documents for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.text import text_or_empty
from fleetgauge.sources.tables import create_table
from fleetgauge.workspace import new_scratch_path


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id string modulo ``folds`` equals ``fold``. A null id is in no fold."""
    return (F.crc32(F.col(id_col).cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def hash_to_unit_interval(col_name: str) -> Column:
    """Hash a column to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(col_name), 11) / float(2**53)


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample at most ``max_rows`` distinct texts uniformly by id into a scratch table of ``text`` and ``label``.

    Labels with a null id or value are ignored. Conflicting labels for an id, or for duplicate texts,
    are averaged. If an id has several texts, the one that sorts first is used.
    """
    valid_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")
    ).dropna()
    ((num_ids,),) = valid_labels.select(F.approx_count_distinct("id")).collect()
    # Downsample first so the final top-k's input stays close to its output size, regardless of the task count.
    downsampled = (
        valid_labels.filter(hash_to_unit_interval("id") * num_ids < 2 * max_rows)
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )
    sampled_labels = downsampled.orderBy(hash_to_unit_interval("id"), "id").limit(
        max_rows
    )
    texts = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    ).join(F.broadcast(sampled_labels), "id")
    text_per_id = texts.groupBy("id", "label").agg(F.min("text").alias("text"))
    sample = text_per_id.groupBy("text").agg(F.avg("label").alias("label"))
    return create_table(sample, new_scratch_path(docs.sparkSession, "examples"))
