import pytest
from pyspark.sql import functions as F

from fleetgauge.llm import exact_dedup, groups, plans
from fleetgauge.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from fleetgauge.operators.joins import BROADCAST_SETTING, ROWS_PER_SALT_SETTING
from fleetgauge.workspace import materialise
from tests.llm.support import make_documents, get_executed_plan, generate_text, run_sql
from tests.support import assert_same_rows, make_df, collect_sorted


def test_plan_matches_reference_sql(spark, any_corpus_dir):
    expected = run_sql(any_corpus_dir, plans.expected_sql("exact_duplicate_groups"))
    assert_same_rows(
        plans.exact_duplicate_groups(spark, any_corpus_dir).toArrow(), expected
    )


def test_handles_digest_collisions_and_respects_chunk_order(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda chunk: F.length(chunk).cast("long") % 2
    )
    texts = ["a b c", "a c b", "a\t\nb  c", "a b d", " a b c", "A b c", "a b c"]
    actual = exact_duplicates(make_documents(spark, texts), chunk_words=1)
    assert [keep_id for _, keep_id in collect_sorted(actual, "doc_id", "keep_id")] == [
        0,
        1,
        0,
        3,
        4,
        5,
        0,
    ]


def test_insertion_leaves_other_chunks_unchanged(spark):
    text = " ".join(generate_text(1, 3000).split())
    docs = make_documents(spark, [text, f"new words {text}", "漢" * 10_000])
    chunked_df = docs.select(
        "doc_id", exact_dedup._split_into_chunks(F.col("text"), 32)
    )
    (_, before), (_, after), (_, unspaced) = collect_sorted(chunked_df)
    assert "".join(before) == text and len(before) > 20
    assert before[1:] == after[-len(before) + 1 :]
    assert [len(chunk) for chunk in unspaced] == [4096, 4096, 1808]


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_keeps_one_full_row_per_group_with_skew_and_repeated_ids(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_SETTING, broadcast_bytes)
    configure(ROWS_PER_SALT_SETTING, 10)
    rows = [(n, "hot  text", "x") for n in range(5, 90)] + [
        (3, "twice", "b"),
        (3, "twice", "a"),
        (3, "own", "c"),
    ] * 15
    docs = make_df(
        spark,
        "doc_id BIGINT, text STRING, source STRING",
        [*rows, (None, "hot text", "y")],
    ).repartition(4)
    assert collect_sorted(drop_exact_duplicates(docs)) == [
        (3, "own", "c"),
        (3, "twice", "a"),
        (5, "hot  text", "x"),
    ]


def test_no_step_uses_python_udfs(spark, monkeypatch, odd_corpus_dir):
    executed_plans = []

    def materialise_spy(df):
        executed_plans.append(get_executed_plan(df))
        return materialise(df)

    for module in (exact_dedup, groups):
        monkeypatch.setattr(module, "materialise", materialise_spy)
    executed_plans.append(
        get_executed_plan(plans.exact_duplicate_groups(spark, odd_corpus_dir))
    )
    assert len(executed_plans) > 3 and not any(
        keyword in plan
        for plan in executed_plans
        for keyword in ("Python", "Pandas", "Arrow")
    )
