"""Exact deduplication using content-defined chunking, in pure Spark SQL.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space; null is
treated as empty. Chunk boundaries depend on word hashes, so a passage splits the same way at any position.
Each distinct chunk gets an identifier that is verified against its bytes, and a text's *signature* is
the ordered list of its chunk identifiers. Signatures are equal if and only if the texts are.

Whole documents are never shuffled for comparison. Chunks are shuffled once, after map-side
deduplication; all later stages move only signatures, which are about 2% of the text size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.groups import (
    mark_group_representatives,
    row_key,
    select_representative_rows,
)
from fleetgauge.llm.text import text_or_empty
from fleetgauge.operators.joins import lookup
from fleetgauge.workspace import materialise

CHUNK_WORDS = 128
_MAX_CHUNK_LENGTH = 4096


def _normalise_whitespace(text_col: str) -> Column:
    # Skip single spaces, which are by far the most common case and need no replacement.
    return F.regexp_replace(
        text_or_empty(text_col), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )


def _split_into_chunks(text: Column, chunk_words: int) -> Column:
    """Split normalised text into content-defined chunks. It contains no newlines, so they are a safe delimiter."""

    def mark_boundary(word: Column) -> Column:
        return F.when(
            F.hash(word) % chunk_words == 0, F.concat(word, F.lit("\n"))
        ).otherwise(word)

    delimited = F.array_join(F.transform(F.split(text, " "), mark_boundary), " ")
    return F.regexp_extract_all(delimited, F.lit(rf"[^\n]{{1,{_MAX_CHUNK_LENGTH}}}"), 0)


def _digest(chunk: Column) -> Column:
    return F.xxhash64(chunk)


def _with_chunk_identifiers(chunks: DataFrame) -> DataFrame:
    """Add ``identifier``: the chunk's digest, with a rank suffix if comparing bytes reveals a hash collision."""
    contents = chunks.select("digest", "chunk")
    collisions = materialise(
        contents.distinct()
        .groupBy("digest")
        .count()
        .filter("count > 1")
        .select("digest")
    )
    if collisions.isEmpty():
        return chunks.withColumn("identifier", F.hex("digest"))
    rank = F.row_number().over(Window.partitionBy("digest").orderBy("chunk"))
    variants = materialise(
        lookup(contents, collisions, ["digest"]).distinct().withColumn("variant", rank)
    )
    ranked = lookup(chunks, variants, ["digest", "chunk"], "left")
    return ranked.withColumn("identifier", F.concat_ws(".", F.hex("digest"), "variant"))


def _build_chunk_signatures(
    docs: DataFrame, id_col: str, text_col: str, chunk_words: int
) -> DataFrame:
    """Compute each row's signature as ``group``, collapsing duplicate rows within an input partition (``part``)."""
    texts = docs.select(
        F.col(id_col).alias("id"),
        row_key(id_col, text_col).alias("row_key"),
        F.spark_partition_id().alias("part"),
        _normalise_whitespace(text_col).alias("text"),
    )
    chunked = texts.withColumns(
        {
            "text_sha256": F.sha2("text", 256),
            "chunks": _split_into_chunks(F.col("text"), chunk_words),
        }
    )
    key_cols = ["id", "row_key", "part", "text_sha256"]
    chunks = chunked.select(
        *key_cols, F.posexplode_outer("chunks").alias("place", "chunk")
    )
    sorted_chunks = F.sort_array(F.collect_set(F.struct("place", "identifier")))
    return materialise(
        _with_chunk_identifiers(
            chunks.fillna({"place": 0, "chunk": ""}).withColumn(
                "digest", _digest(F.col("chunk"))
            )
        )
        .groupBy(*key_cols)
        .agg(
            F.array_join(sorted_chunks["identifier"], " ").alias("group"),
            F.count_if(F.col("place") == 0).alias("repeats"),
        )
    )


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_words: int = CHUNK_WORDS,
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of its normalised text.

    Exactly one row per duplicate group is marked ``kept``: one with the smallest id, even if that id
    or the entire row is duplicated. Null and empty texts form one group. ``chunk_words`` is the average
    chunk length in words and affects only performance.
    """
    members = mark_group_representatives(
        _build_chunk_signatures(docs, id_col, text_col, chunk_words), "row_key", "part"
    )
    return members.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "repeats"))
    ).select(
        F.col("id").alias(id_col),
        F.col("first_id").alias("keep_id"),
        "group_size",
        (F.col("is_first") & (F.col("copy") == 1)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_words: int = CHUNK_WORDS,
) -> DataFrame:
    """Deduplicate ``docs``, returning the original rows that :func:`exact_duplicates` marks as ``kept``."""
    return select_representative_rows(
        docs,
        _build_chunk_signatures(docs, id_col, text_col, chunk_words),
        row_key(id_col, text_col),
    )
