import base64
import hashlib
import os
import random
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm import bpe, plans
from fleetgauge.llm.merges import SPLIT_PATTERN, Tokenizer
from tests.llm.support import make_documents
from tests.support import read_stored_rows, collect_sorted

FRAGMENTS = [
    "'",
    "s",
    "ll",
    "re",
    " ",
    "  ",
    "\n",
    "\t",
    "!",
    "a",
    "The",
    "é",
    "漢",
    "😀",
    "7",
    "٣",
    "\x1c",
    "\x85",
    "\xa0",
]


@pytest.fixture(scope="module")
def ranks_path():
    return Path(os.environ["TOKENIZER_DIR"]) / plans.RANKS_FILE


@pytest.fixture(scope="module")
def tokenizer(ranks_path):
    return Tokenizer.from_file(ranks_path)


@pytest.fixture(scope="module")
def expected_ids(ranks_path):
    lines = map(bytes.split, ranks_path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_bpe_merges_match_tiktoken(tokenizer, expected_ids):
    fragment_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)

    @settings(max_examples=150, deadline=None, derandomize=True)
    @given(
        st.lists(
            fragment_texts | st.text("abeht", min_size=40, max_size=200), max_size=4
        )
    )
    def assert_matches_tiktoken(texts):
        token_ids = tokenizer.encode(
            [tokenizer.pattern.findall(text) for text in texts]
        )
        assert token_ids.to_pylist() == [expected_ids(text) for text in texts]
        assert tokenizer.decode(token_ids).to_pylist() == [
            text.encode() for text in texts
        ]

    assert_matches_tiktoken()


def test_round_trip_plan_matches_tiktoken_and_restores_text(
    spark, any_corpus_dir, expected_ids
):
    expected = []
    for row in read_stored_rows(any_corpus_dir, "documents"):
        token_ids = expected_ids(row["text"] or "")
        expected.append(
            (
                row["doc_id"],
                len(token_ids),
                sha256(" ".join(map(str, token_ids))),
                sha256(row["text"] or ""),
            )
        )
    assert sorted(
        collect_sorted(plans.token_round_trip(spark, any_corpus_dir)), key=repr
    ) == sorted(expected, key=repr)


@pytest.mark.parametrize("chunk_bytes", [3, 50])
def test_encoding_is_independent_of_chunk_boundaries(
    spark, tokenizer, expected_ids, chunk_bytes
):
    rng = random.Random(chunk_bytes)
    texts = ["".join(rng.choices(FRAGMENTS, k=120)) for _ in range(80)]
    # Include pre-tokens longer than the overlap, which prevent adjacent chunk scans from aligning.
    texts += [
        "go " + "a" * 300 + "'ll stop",
        "x" + " " * 200 + "y",
        "😀" * 90,
        "'s" * 100,
    ]
    encoded = bpe.encode(
        make_documents(spark, texts),
        tokenizer,
        chunk_bytes=chunk_bytes,
        overlap_bytes=16,
    )
    assert collect_sorted(encoded) == [
        (doc_id, expected_ids(text)) for doc_id, text in enumerate(texts)
    ]


def test_typical_chunks_are_merged_without_reencoding(
    spark, monkeypatch, tokenizer, expected_ids
):
    monkeypatch.setattr(bpe, "_encode_again", None)
    text = "It's a naïve  sentence, isn't it?\n\n" * 40
    encoded = bpe.encode(
        make_documents(spark, [(1, text)] * 4, 2),
        tokenizer,
        chunk_bytes=41,
        overlap_bytes=16,
    )
    assert collect_sorted(encoded) == [(1, expected_ids(text))] * 4


def test_decode_returns_raw_bytes_for_partial_utf8_character(
    spark, tokenizer, expected_ids
):
    partial_char_ids = expected_ids("😀")[:1]
    df = spark.createDataFrame(
        [(0, partial_char_ids), (1, []), (2, None), (3, [None])],
        "n int, token_ids array<int>",
    )
    assert collect_sorted(bpe.decode(df, tokenizer), "n", "decoded") == [
        (0, b"\xf0\x9f\x98"),
        (1, b""),
        (2, None),
        (3, None),
    ]
