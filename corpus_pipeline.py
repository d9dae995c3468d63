"""Training corpus pipeline: quality filtering, deduplication, decontamination and tokenisation.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the previous stage's full output. All
but the last return a subset of ``docs`` with rows unchanged. ``sf_dir`` contains the ``documents``,
``labels`` and ``benchmark`` tables. Usage: ``python corpus_pipeline.py <sf_dir> <folder>``.
"""

import argparse
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.llm.decontamination import drop_contaminated
from fleetgauge.llm.exact_dedup import drop_exact_duplicates
from fleetgauge.llm.plans import quality_model, read, tokenised
from fleetgauge.llm.quality import drop_low_quality
from fleetgauge.llm.simhash import drop_near_duplicates
from fleetgauge.session import build_session
from fleetgauge.sources.filesystem import AtomicFolder
from fleetgauge.sources.tables import create_table
from fleetgauge.workspace import releasing_shuffles, new_scratch_path


def quality_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    Null text is scored as empty text. If there are no labels, all documents are kept.
    """
    return drop_low_quality(docs, quality_model(docs, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per SimHash connected component. Texts with no words form one component."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Null and empty texts are kept."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and the decoded text.

    Null and empty texts produce no tokens.
    """
    return tokenised(docs)


STAGES = [
    ("quality_classifier", quality_filter),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", near_dedup),
    ("benchmark_decontamination", decontaminate),
    ("byte_bpe", tokenise),
]


def get_completed_stages(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the output path of each completed stage in ``folder``, in pipeline order."""
    output_folder = AtomicFolder(spark, folder)
    return {
        name: f"{output_folder.path}/{name}/{attempt}"
        for name, _ in STAGES
        for attempt in output_folder.names(name)
        if "_SUCCESS" in output_folder.names(f"{name}/{attempt}")
    }


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, writing each stage's output as Parquet for the next to read.

    Output goes to ``folder``, which defaults to a new shared scratch path. If it contains an interrupted
    run over the same tables, the pipeline resumes after the last completed stage. Each stage attempt
    writes to its own subfolder, so nothing is overwritten and partial output is never read.
    """
    folder = folder or new_scratch_path(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    remaining_stages = STAGES
    if completed_stages := get_completed_stages(spark, folder):
        last_stage, path = completed_stages.popitem()
        docs = spark.read.parquet(path)
        remaining_stages = STAGES[[name for name, _ in STAGES].index(last_stage) + 1 :]
    for name, stage in remaining_stages:
        result = stage(spark, docs, sf_dir)
        with releasing_shuffles(spark):
            docs = create_table(result, f"{folder}/{name}/attempt-{uuid.uuid4().hex}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print how many documents each stage kept, and where."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("sf_dir", help="the folder that holds <table>.parquet")
    parser.add_argument("folder", help="where the stages store their results")
    args = parser.parse_args(argv)
    spark = build_session()
    run(spark, args.sf_dir, args.folder)
    for name, path in get_completed_stages(spark, args.folder).items():
        print(f"{name}: {spark.read.parquet(path).count()} documents in {path}")


if __name__ == "__main__":
    main()
