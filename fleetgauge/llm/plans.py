"""Corpus operators with their production settings, each exposed as a function of ``(spark, data_dir)``.

``data_dir`` contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html). Every plan scans its full input table and returns one
row per input row. Rows marked ``held_out`` are excluded from training and can be used for evaluation.
"""

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm import bpe, quality, toxicity
from fleetgauge.llm.boosting import Forest
from fleetgauge.llm.decontamination import find_contamination
from fleetgauge.llm.exact_dedup import exact_duplicates
from fleetgauge.llm.examples import in_fold
from fleetgauge.llm.language_id import fit_languages, identify_languages
from fleetgauge.llm.license_templates import MENTIONS, TEMPLATES
from fleetgauge.llm.licenses import scan_licenses
from fleetgauge.llm.line_dedup import (
    drop_boilerplate_lines,
    extract_visible_text,
    extract_url_host,
)
from fleetgauge.llm.merges import Tokenizer
from fleetgauge.llm.ngram.corpus import build_vocabulary, encode
from fleetgauge.llm.ngram.model import score, train
from fleetgauge.llm.simhash import find_near_duplicates
from fleetgauge.sources.tables import table_path
from fleetgauge.workspace import new_scratch_path

RANKS_FILE = "byte_bpe_50k.tiktoken"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, table_name))


def expected_sql(plan_name: str) -> str:
    """Return the DuckDB reference query for a plan's result, or for the part expressible in plain SQL."""
    return (resources.files(__package__) / "sql" / f"{plan_name}.sql").read_text(
        encoding="utf-8"
    )


def _is_held_out() -> Column:
    return in_fold("doc_id", folds=5, fold=0)


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarise the matching benchmark items."""
    return find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return exact_duplicates(read(spark, data_dir, "documents"))


def tokenised(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's ``token_ids``, with SHA-256 digests of the ids and of the decoded bytes.

    BPE ranks are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer = Tokenizer.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )
    return bpe.encode(docs, tokenizer, round_trip=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests for verifying the ids and the encode/decode round trip."""
    return tokenised(read(spark, data_dir, "documents"), tokenizer_dir).drop(
        "token_ids"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's nearest language, flagging matches too distant to be reliable as ``rejected``."""
    docs = read(spark, data_dir, "documents")
    return identify_languages(docs, fit_languages(docs.filter(~_is_held_out()))).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        F.col("nearest").alias("lang_pred"),
        "score",
        "rejected",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 2)."""
    components = find_near_duplicates(read(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences and best match score. The ``base`` columns cover the three short mentions."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    mentions = F.filter(
        "licenses", lambda match: match.template.isin(*map(TEMPLATES.index, MENTIONS))
    )
    scanned = scan_licenses(read(spark, data_dir, "documents").select("doc_id", "text"))
    return scanned.withColumn("base", mentions).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        format_labels(F.col("base")).alias("base_labels"),
        format_labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on six of the corpus's seven folds."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold("doc_id", folds=7, fold=2)
    vocabulary = build_vocabulary(
        docs.filter(~held_out), new_scratch_path(spark, "language-model")
    )
    train_corpus = encode(docs.filter(~held_out), vocabulary)
    test_corpus = encode(docs.filter(held_out), vocabulary)
    return score(
        train_corpus.union(test_corpus), train(train_corpus, vocabulary)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_model(docs: DataFrame, data_dir: str) -> Forest:
    """Train the quality classifier on ``docs``, excluding held-out labels."""
    return quality.fit_quality(
        docs, read(docs.sparkSession, data_dir, "labels").filter(~_is_held_out())
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether it meets the threshold to be kept."""
    docs = read(spark, data_dir, "documents")
    return _select_predictions(
        quality.score_quality(docs, quality_model(docs, data_dir)), quality.THRESHOLD
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and its predicted label."""
    docs = read(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(
        docs, read(spark, data_dir, "labels").filter(~_is_held_out())
    )
    return _select_predictions(toxicity.score_toxicity(docs, model), toxicity.THRESHOLD)


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's text, dropping lines that appear on more than 10% of its host's pages."""
    host = extract_url_host(F.col("url")).alias("host")
    text = extract_visible_text(F.col("html")).alias("text")
    return drop_boilerplate_lines(
        read(spark, data_dir, "pages").select("page_id", host, text)
    )
