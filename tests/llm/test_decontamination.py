import random

import numpy as np
import pytest

from fleetgauge.llm import decontamination, plans
from fleetgauge.llm.decontamination import (
    remove_benchmark_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    SCHEMAS,
    make_documents,
    tokenize_alphanumeric,
    get_executed_plan,
    run_sql,
)
from tests.support import assert_same_rows, make_df, collect_sorted


def brute_force(text, items, window):
    words = tokenize_alphanumeric(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_alphanumeric(item)
        width = min(window, len(item))
        windows = (
            [item[i : i + width] for i in range(len(item) - width + 1)] if item else []
        )
        for i in range(len(words)):
            if words[i : i + width] in windows:
                hit_positions.update(range(i, i + width))
                matched_ids.add(str(item_id))
    return len(words), sorted(hit_positions), sorted(matched_ids)


def make_dense_case():
    rng = random.Random(1)
    texts = [" ".join(rng.choices("aBcd", k=rng.randrange(30))) for _ in range(60)]
    return texts, [
        (n, "-".join(rng.choices("AbCd", k=rng.randrange(3, 9)))) for n in range(7, 13)
    ]


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def test_plan_matches_reference_sql(spark, any_corpus_dir):
    expected = run_sql(any_corpus_dir, plans.expected_sql("benchmark_contamination"))
    assert_same_rows(
        plans.benchmark_contamination(spark, any_corpus_dir).toArrow(), expected
    )


@pytest.mark.parametrize("case", ["plain", "colliding hashes", "benchmark in portions"])
def test_hits_match_brute_force(spark, monkeypatch, case):
    if case == "colliding hashes":
        monkeypatch.setattr(decontamination, "_MULTIPLIER", np.uint64(0))
    texts, items = make_dense_case()
    broadcast_limit = 100 if case == "benchmark in portions" else 2**20
    benchmark = make_df(spark, SCHEMAS["benchmark"], items)
    actual = find_contamination(
        make_documents(spark, texts),
        benchmark,
        window=5,
        broadcast_bytes=broadcast_limit,
    )
    expected = [
        (doc_id, *brute_force(text, items, 5)) for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted(actual, "doc_id", "n_words", "hit_words", "item_ids") == expected
    )


def test_drops_documents_at_five_percent_contamination_threshold(spark):
    benchmark = make_df(spark, SCHEMAS["benchmark"], [(1, make_numbered_words(0, 13))])
    docs = make_documents(
        spark,
        [
            make_numbered_words(0, 260),
            make_numbered_words(0, 261),
            make_numbered_words(0, 12),
            make_numbered_words(12, 20),
            None,
        ],
        1,
    )
    assert collect_sorted(drop_contaminated(docs, benchmark), "doc_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_span_removal_preserves_surrounding_text(spark):
    benchmark = make_df(spark, SCHEMAS["benchmark"], [(1, "zwölf red foxes")])
    docs = make_documents(
        spark,
        [
            "Él saw: Zwölf, RED foxes! Then zwölf red foxes",
            "zwölf red foxes",
            "Red foxes",
            None,
        ],
    )
    expected = [(0, "Él saw: ! Then "), (1, ""), (2, "Red foxes"), (3, None)]
    assert (
        collect_sorted(remove_benchmark_spans(docs.coalesce(1), benchmark)) == expected
    )


def test_corpus_is_scanned_once_without_shuffle(spark, corpus_dir):
    plan = get_executed_plan(
        plans.benchmark_contamination(spark, corpus_dir).filter("contaminated")
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
