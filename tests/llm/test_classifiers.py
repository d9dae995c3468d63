"""Quality, toxicity and language classifier tests. Insults and sentences about identity groups are synthetic test data."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from fleetgauge.llm import plans
from fleetgauge.llm.boosting import fit_forest, sigmoid
from fleetgauge.llm.examples import sample_labelled_texts
from fleetgauge.llm.language_id import fit_languages, identify_languages
from fleetgauge.llm.quality import fit_quality, score_quality, compute_text_statistics
from fleetgauge.llm.toxicity import (
    generate_counterfactuals,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    SCHEMAS,
    make_documents,
    generate_text,
    write_corpus,
)
from tests.support import make_df, read_stored_rows, collect_sorted

SCORERS = {
    "quality": (plans.quality_scores, 0.3),
    "toxic": (plans.toxicity_scores, 0.5),
}


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize("label", SCORERS)
def test_predicts_held_out_labels_without_leakage(spark, corpus_dir, tmp_path, label):
    plan, threshold = SCORERS[label]
    actual = collect_sorted(plan(spark, corpus_dir))
    assert all(
        held_out == is_held_out(doc_id) and predicted == (score >= threshold)
        for doc_id, held_out, score, predicted in actual
    )
    predictions = {row[0]: row[3] for row in actual}
    labels = read_stored_rows(corpus_dir, "labels")
    for value in (0, 1):
        held_out_ids = [
            row["doc_id"]
            for row in labels
            if is_held_out(row["doc_id"]) and row[label] == value
        ]
        assert np.mean([predictions[doc_id] == value for doc_id in held_out_ids]) >= 0.8

    flipped_labels = [
        {**row, label: 1 - row[label]} if is_held_out(row["doc_id"]) else row
        for row in labels
    ]
    masked_docs = [
        {**row, "lang": "xx"}
        for row in reversed(read_stored_rows(corpus_dir, "documents"))
    ]
    assert (
        collect_sorted(
            plan(
                spark,
                write_corpus(tmp_path, documents=masked_docs, labels=flipped_labels),
            )
        )
        == actual
    )


@pytest.mark.parametrize(
    "plan", [plans.quality_scores, plans.toxicity_scores, plans.language_predictions]
)
def test_scores_all_edge_case_rows_and_handles_empty_input(
    spark, odd_corpus_dir, empty_corpus_dir, plan
):
    actual = collect_sorted(plan(spark, odd_corpus_dir), "doc_id", "held_out", "score")
    assert len(actual) == len(EDGE_CASE_DOCUMENTS) and all(
        held_out is not None and 0 <= score <= 1 for _, held_out, score in actual
    )
    null_text_score, empty_text_score = (
        score for doc_id, _, score in actual if doc_id in (1, 2)
    )
    assert null_text_score == empty_text_score
    assert plan(spark, empty_corpus_dir).collect() == []


def test_nothing_scores_as_low_quality_or_toxic_without_labels(spark):
    docs = make_documents(spark, ["some text"])
    labels = make_df(spark, SCHEMAS["labels"], [])
    assert collect_sorted(score_quality(docs, fit_quality(docs, labels)), "score") == [
        (0.5,)
    ]
    assert collect_sorted(
        score_toxicity(docs, fit_toxicity(docs, labels)), "score"
    ) == [(pytest.approx(1 / 3),)]


def test_sampling_limits_rows_and_averages_conflicting_labels(spark):
    docs = make_documents(
        spark,
        [(n, f"text {n}") for n in range(300)] * 2
        + [(n, f"zother {n}") for n in range(300)],
    )
    labels = make_df(
        spark,
        SCHEMAS["labels"],
        [(n, value, 0) for n in range(300) for value in (0, 1, None)],
    )
    sample = collect_sorted(
        sample_labelled_texts(docs, labels, "quality", 40, "doc_id", "text")
    )
    assert len(sample) == 40 and {(text[:4], label) for text, label in sample} == {
        ("text", 0.5)
    }


def test_text_statistics_match_hand_computed_values():
    actual = compute_text_statistics(pa.array(["", "Go go now.\nGo go now.\n$5 #"]))
    assert all(values[0] == 0 for values in actual.values())
    expected = {
        "words": 8,
        "distinct_words": 4 / 8,
        "commonest_word": 4 / 8,
        "stuttered_words": 2 / 8,
    }
    expected |= {
        "repeated_word_pairs": 2 / 8,
        "repeated_lines": 1 / 3,
        "finished_lines": 2 / 3,
        "symbol_bytes": 2 / 26,
    }
    assert {name: actual[name][1] for name in expected} == pytest.approx(expected)


def test_forest_learns_feature_interaction_and_matches_recursive_traversal():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > -0.2)).astype(float)
    forest = fit_forest(
        features[:3000], labels[:3000], trees=60, depth=3, learning_rate=0.3
    )
    assert ((forest.predict(features[3000:]) > 0.5) == labels[3000:]).mean() > 0.97

    def get_leaf_value(tree, row, node=0):
        if node >= 7:
            return forest.leaves[tree, node - 7]
        return get_leaf_value(
            tree,
            row,
            2 * node
            + (
                2
                if row[forest.features[tree, node]] > forest.thresholds[tree, node]
                else 1
            ),
        )

    expected_logits = [
        forest.bias + sum(get_leaf_value(tree, row) for tree in range(60))
        for row in features[:20]
    ]
    assert forest.predict(features[:20]) == pytest.approx(
        sigmoid(np.array(expected_logits))
    )


def test_counterfactuals_swap_whole_words_within_term_set():
    term_sets = [("plain", "red", "green"), ("thing", "cat", "dog")]
    assert set(generate_counterfactuals("A Red cat, a category.", term_sets)) == {
        "A plain thing, a category.",
        "A green dog, a category.",
    }
    assert generate_counterfactuals("nothing to swap", term_sets) == []


def test_counterfactual_pairing_removes_false_positives_and_still_detects_abuse(spark):
    groups = ["muslim", "gay", "jewish"]
    insults = ["vile", "filthy", "brainless", "rotten", "nasty", "useless"]
    toxic_texts = [
        f"that {group} {noun} is {insult}"
        for group in groups
        for insult in insults
        for noun in ("cook", "clerk")
    ]
    neutral_texts = [
        f"that {adjective} {noun} is {n}"
        for adjective in ("new", "tall")
        for noun in ("cook", "clerk")
        for n in range(30)
    ]
    docs = make_documents(spark, toxic_texts + neutral_texts)
    labels = make_df(
        spark,
        SCHEMAS["labels"],
        [
            (n, 1, int(n < len(toxic_texts)))
            for n in range(len(toxic_texts + neutral_texts))
        ],
    )
    eval_docs = make_documents(
        spark,
        [f"that {group} cook is here" for group in groups]
        + ["that hindu cook is vile"],
    )

    def fit_and_score(pairing):
        scored = score_toxicity(eval_docs, fit_toxicity(docs, labels, pairing=pairing))
        return [score for _, score in collect_sorted(scored, "doc_id", "score")]

    *unpaired_scores, _ = fit_and_score(0)
    *paired_scores, toxic_score = fit_and_score(1)
    assert min(unpaired_scores) > 0.5 and max(paired_scores) < 0.1 and toxic_score > 0.5


def test_predicts_held_out_languages_without_leakage(spark, corpus_dir, tmp_path):
    docs = read_stored_rows(corpus_dir, "documents")
    masked_docs = [
        {**row, "lang": "xx"} if is_held_out(row["doc_id"]) else row for row in docs
    ]
    predictions = (
        plans.language_predictions(spark, write_corpus(tmp_path, documents=masked_docs))
        .filter("held_out")
        .collect()
    )
    expected_langs = {row["doc_id"]: row["lang"] for row in docs}
    assert (
        np.mean([row.lang_pred == expected_langs[row.doc_id] for row in predictions])
        > 0.97
    )
    assert np.mean([row.rejected for row in predictions]) < 0.05


def test_centroids_separate_scripts_and_unknown_languages_are_rejected(spark):
    latin = ("ta", "ri", "mo", "sen", "ul")
    cyrillic = ("та", "ри", "мо", "сен", "ул")
    other_lang = ("be", "kof", "gu", "ip", "da")
    unknown_lang = ("zy", "wex", "qa", "tho", "vi")
    training_langs = [(latin, "two"), (cyrillic, "two"), (other_lang, "one")]
    rows = [
        (n, generate_text(n, 60, syllables), lang)
        for n in range(60)
        for syllables, lang in training_langs
    ]
    profiles = fit_languages(make_df(spark, SCHEMAS["documents"], rows), sample_rows=50)
    eval_texts = [
        generate_text(99, 60, syllables)
        for syllables in (latin, cyrillic, other_lang, unknown_lang)
    ] + ["漢字", "1 + ́", None]
    actual = collect_sorted(
        identify_languages(make_documents(spark, eval_texts), profiles),
        "doc_id",
        "language",
        "nearest",
        "score",
    )
    assert [row[1] for row in actual] == [
        "two",
        "two",
        "one",
        "und",
        "und",
        "und",
        "und",
    ]
    assert [row[2] == "und" for row in actual] == [False] * 5 + [True] * 2
    # A single centroid shared by both scripts could reach a cosine similarity of at most 0.71.
    assert min(actual[0][3], actual[1][3]) > 0.85 and actual[5][3] == 0
