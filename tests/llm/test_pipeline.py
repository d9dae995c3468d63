import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetgauge.llm import plans
from fleetgauge.sources.tables import create_table
from tests.llm.support import LONG_TEXT, PASSAGE, generate_text, write_corpus
from tests.support import collect_sorted


def test_pipeline_removes_low_quality_duplicate_and_contaminated_documents(
    spark, tmp_path
):
    clean_docs = [(n, generate_text(n, 80 + n), "aa") for n in range(60)]
    # Synthetic spam documents.
    spam_docs = [(n, f"BUY{n}!!! $$$ " * 40, "aa") for n in range(60, 90)]
    injected_docs = [
        (100, clean_docs[7][1].replace(" ", "  "), "aa"),
        (101, LONG_TEXT, "aa"),
        (102, f"{LONG_TEXT} ta", "aa"),
        (103, f"{generate_text(103, 80)} {PASSAGE}", "aa"),
        (104, f"{generate_text(104, 2000)} {PASSAGE}", "aa"),
    ]
    labels = [(n, int(n < 60), 0) for n in range(80)]
    data_dir = write_corpus(
        tmp_path,
        documents=clean_docs + spam_docs + injected_docs,
        labels=labels,
        benchmark=[(1, PASSAGE)],
    )
    actual = corpus_pipeline.run(spark, data_dir)
    assert [doc_id for doc_id, in collect_sorted(actual, "doc_id")] == [
        *range(60),
        101,
        104,
    ]
    assert actual.filter("n_tokens = 0 OR n_tokens != size(token_ids)").isEmpty()


def test_filter_stages_leave_retained_edge_case_rows_unchanged(
    spark, odd_corpus_dir, tmp_path
):
    docs = plans.read(spark, odd_corpus_dir, "documents")
    ids_by_stage = {}
    *filters, (_, tokenise) = corpus_pipeline.STAGES
    for name, stage in filters:
        filtered_df = create_table(
            stage(spark, docs, odd_corpus_dir), str(tmp_path / name)
        )
        rows = collect_sorted(filtered_df)
        assert filtered_df.dtypes == docs.dtypes and set(rows) <= set(
            collect_sorted(docs)
        )
        docs, ids_by_stage[name] = filtered_df, [row[0] for row in rows]
    assert len(ids_by_stage["quality_classifier"]) == 19
    assert ids_by_stage["exact_dedup"] == [
        None,
        -13,
        1,
        3,
        4,
        5,
        6,
        8,
        9,
        10,
        11,
        12,
        12,
    ]
    assert ids_by_stage["simhash_near_dedup"] == [
        None,
        -13,
        1,
        4,
        5,
        6,
        9,
        10,
        11,
        12,
        12,
    ]
    assert ids_by_stage["benchmark_decontamination"] == [None, -13, 1, 6, 9, 11, 12, 12]
    assert tokenise(spark, docs, odd_corpus_dir).count() == 8


def test_empty_corpus_produces_no_tokens(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []


def test_failed_run_resumes_after_last_completed_stage(
    spark, monkeypatch, tmp_path, capsys
):
    def patch_stages(**stages):
        monkeypatch.setattr(corpus_pipeline, "STAGES", list(stages.items()))

    def make_filter_stage(condition):
        return lambda _, docs, __: docs.filter(condition)

    args = [
        write_corpus(tmp_path, documents=[(n, "text", "aa") for n in range(9)]),
        f"{tmp_path}/out",
    ]
    patch_stages(
        first=make_filter_stage("doc_id > 1"),
        second=make_filter_stage(F.raise_error("lost power").isNull()),
    )
    with pytest.raises(Exception, match="lost power"):
        corpus_pipeline.main(args)
    patch_stages(first=None, second=make_filter_stage("doc_id < 5"))
    corpus_pipeline.main(args)
    patch_stages(first=None, second=None)
    assert collect_sorted(corpus_pipeline.run(spark, *args), "doc_id") == [
        (2,),
        (3,),
        (4,),
    ]
    report = [
        line.partition(" in ")[0] for line in capsys.readouterr().out.splitlines()
    ]
    assert report == ["first: 7 documents", "second: 3 documents"]
