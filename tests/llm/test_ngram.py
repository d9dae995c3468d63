import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm import plans
from fleetgauge.llm.ngram.corpus import build_vocabulary, encode
from fleetgauge.llm.ngram.elias_fano import EliasFano
from fleetgauge.llm.ngram.model import LanguageModel, score, train
from fleetgauge.llm.ngram.storage import pack, unpack
from fleetgauge.llm.ngram.trie import WEIGHTS, deduplicate_paths, quantise
from tests.llm.support import tokenize_whitespace, make_documents, run_sql
from tests.support import assert_same_rows, read_stored_rows, collect_sorted

NUMBERS = st.integers(0, 40) | st.integers(0, 2**62)


def brute_force(train_texts, order, round_weight):
    """Return a function computing P(word | history) from raw n-gram counts. The empty string is the BOS/EOS token."""
    counts_by_context = defaultdict(Counter)
    for text in train_texts:
        tokens = ["", *tokenize_whitespace(text), ""]
        for i in range(1, len(tokens)):
            for length in range(min(order - 1, i) + 1):
                counts_by_context[tuple(tokens[i - length : i])][tokens[i]] += 1

    def probability(history, word):
        prob = (counts_by_context[()][word] + 1) / (
            counts_by_context[()].total() + len(counts_by_context[()]) + 1
        )
        for length in range(1, min(order - 1, len(history)) + 1):
            if counts := counts_by_context[tuple(history[-length:])]:
                discounted_prob = max(counts[word] - 0.75, 0) / counts.total()
                backoff = 0.75 * len(counts) / counts.total()
                prob = round_weight(discounted_prob) + round_weight(backoff) * prob
        return min(prob, 1)

    return probability


def log_probability(text, probability):
    tokens = ["", *tokenize_whitespace(text), ""]
    return sum(
        math.log10(probability(tokens[:i], tokens[i])) for i in range(1, len(tokens))
    )


def generate_skewed_texts(seed, count, rare):
    """Generate texts dominated by one bigram, so that its trie nodes span several shards."""
    rng = random.Random(seed)
    phrases = (
        ["of the"] * 30 + ["The", "of"] * 4 + [f"w{number}" for number in range(rare)]
    )
    return [" ".join(rng.choices(phrases, k=rng.randrange(25))) for _ in range(count)]


def test_elias_fano_round_trip_and_successor_lookup():
    @settings(deadline=None, derandomize=True)
    @given(st.lists(NUMBERS, max_size=70), st.lists(NUMBERS, max_size=20))
    def check_encoding(values, extra_targets):
        values, targets = np.array(sorted(values), np.int64), np.array(
            values + extra_targets, np.int64
        )
        sequence = EliasFano(EliasFano.encode(values))
        positions, is_exact_match = sequence.successors(targets)
        assert sequence[np.arange(len(values))].tolist() == values.tolist()
        assert positions.tolist() == np.searchsorted(values, targets).tolist()
        assert is_exact_match.tolist() == np.isin(targets, values).tolist()
        assert unpack(pack([targets, targets // 300])).tolist() == [
            targets.tolist(),
            (targets // 300).tolist(),
        ]

    check_encoding()


def test_elias_fano_uses_log_mean_gap_plus_two_bits_per_value():
    values = np.sort(np.random.default_rng(0).integers(2**10 * 50_000, size=50_000))
    assert 8 * len(EliasFano.encode(values)) / len(values) < 12.1


def test_deduplicate_paths_sorts_paths_wider_than_int64():
    paths = np.random.default_rng(0).choice([0, 5, 2**40], size=(4, 300))
    distinct, inverse_indices = deduplicate_paths(paths)
    assert (distinct == np.unique(paths, axis=1)).all() and (
        distinct[:, inverse_indices] == paths
    ).all()


def test_base_scores_match_reference_sql_and_ngrams_beat_unigrams_on_held_out_text(
    spark, any_corpus_dir, corpus_dir
):
    ids = {row["doc_id"] for row in read_stored_rows(any_corpus_dir, "documents")} - {
        None
    }
    held_out = pa.table(
        {
            "doc_id": pa.array(
                [n for n in ids if zlib.crc32(str(n).encode()) % 7 == 2], pa.int64()
            )
        }
    )
    expected = run_sql(
        any_corpus_dir, plans.expected_sql("unigram_scores"), held_out_ids=held_out
    )
    actual = plans.language_model_scores(spark, any_corpus_dir).toArrow()
    assert_same_rows(actual.drop_columns("score"), expected)
    assert all(-math.inf < value <= 0 for value in actual["score"].to_pylist())
    if any_corpus_dir == corpus_dir:
        held_out_scores = actual.filter(actual["held_out"]).to_pydict()
        assert sum(held_out_scores["score"]) > 0.9 * sum(held_out_scores["base_score"])


@pytest.mark.parametrize(("order", "tokens_per_shard"), [(3, 100), (4, 10_000)])
def test_scores_match_brute_force_regardless_of_trie_sharding(
    spark, tmp_path, order, tokens_per_shard
):
    train_texts = generate_skewed_texts(1, 150, rare=25)
    eval_texts = [*generate_skewed_texts(2, 400, rare=30), None, "unseen unseen of the"]
    vocabulary = build_vocabulary(
        make_documents(spark, train_texts), str(tmp_path / "model"), tokens_per_shard
    )
    model = train(
        encode(make_documents(spark, train_texts), vocabulary), vocabulary, order
    )
    assert len(list(Path(model.folder).glob("0*.arrow"))) > 8
    assert len(np.unique(model.fences[:2], axis=1).T) < len(model.fences.T)

    scores = score(
        encode(make_documents(spark, eval_texts), vocabulary),
        LanguageModel.load(model.folder),
    )
    _, actual, token_counts = np.array(
        collect_sorted(scores, "doc_id", "score", "n_tokens")
    ).T
    quantised = brute_force(
        train_texts, order, lambda weight: WEIGHTS[quantise(np.array(weight))]
    )
    exact = brute_force(train_texts, order, float)
    assert actual == pytest.approx(
        [log_probability(text, quantised) for text in eval_texts]
    )
    assert (
        abs(actual - [log_probability(text, exact) for text in eval_texts])
        < 0.03 * token_counts
    ).all()
    words = {"", "unseen", *tokenize_whitespace(" ".join(train_texts))}
    assert sum(exact(["", "of", "the"], word) for word in words) == pytest.approx(1)
