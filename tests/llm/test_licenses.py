import random

import pytest

from fleetgauge.llm import plans
from fleetgauge.llm.license_templates import TEMPLATES, LicenseTemplate
from fleetgauge.llm.licenses import scan_licenses
from tests.llm.support import make_documents, get_executed_plan, run_sql
from tests.support import assert_same_rows, collect_sorted


def test_mentions_match_reference_sql_and_are_subset_of_labels(spark, any_corpus_dir):
    expected = run_sql(any_corpus_dir, plans.expected_sql("license_mentions"))
    actual = plans.license_labels(spark, any_corpus_dir).toArrow()
    assert_same_rows(actual.select(expected.column_names), expected)
    for row in actual.to_pylist():
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert 0 < row["score"] <= 1 if row["labels"] else row["score"] == 0


def test_each_template_text_matches_only_its_own_license(spark):
    scanned = scan_licenses(
        make_documents(
            spark, [f"Some words first. {template.text}" for template in TEMPLATES]
        )
    )
    for doc_id, matches in collect_sorted(scanned, "doc_id", "licenses"):
        assert {match.label for match in matches} == {TEMPLATES[doc_id].label}
        assert (doc_id, 3 + TEMPLATES[doc_id].phrases[0][0], 1.0) in [
            (m.template, m.word, m.score) for m in matches
        ]


def test_key_phrases_are_required_and_other_mismatches_only_lower_score(spark):
    template = LicenseTemplate(
        "own", "you may {copy this work} if you {name the author} here"
    )
    texts = [
        "We may copy this work if you name the author here",
        "copy this work if and only if you name the author",
        "you may copy this work if you pay the author here",
        "copy this work " + "and so on " * 9 + "name the author",
        "copy this worK if you name the author",
    ]
    actual = [
        matches
        for _, matches in collect_sorted(
            scan_licenses(make_documents(spark, texts), [template]),
            "doc_id",
            "licenses",
        )
    ]
    assert [len(matches) for matches in actual] == [1, 1, 0, 0, 0]
    assert 1 > actual[0][0].score > 0.8 > actual[1][0].score > 0


def test_index_finds_all_repeated_and_overlapping_matches(spark):
    phrases = ["a a", "a b a", "c", "b a c a b"]
    rng = random.Random(3)
    texts = [rng.choices("abc", k=60) for _ in range(30)]
    templates = [LicenseTemplate(phrase, f"{{{phrase}}}") for phrase in phrases]
    scanned = scan_licenses(
        make_documents(spark, [" ".join(words) for words in texts]), templates
    )
    for doc_id, matches in collect_sorted(scanned, "doc_id", "licenses"):
        expected = [
            (i, p)
            for i in range(60)
            for p in phrases
            if " ".join(texts[doc_id][i:]).startswith(p)
        ]
        assert [(match.word, match.label) for match in matches] == expected


def test_scan_tokenizes_once_without_python_udfs_or_shuffle(
    spark, configure, odd_corpus_dir
):
    configure("spark.sql.debug.maxToStringFields", 1000)
    plan = get_executed_plan(plans.license_labels(spark, odd_corpus_dir))
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Exchange", "from_json")
    )
    assert plan.count("regexp_extract_all") == 1


def test_rejects_template_without_key_phrase():
    with pytest.raises(ValueError, match="key phrases"):
        LicenseTemplate("own", "nothing is marked")
