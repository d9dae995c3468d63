"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_arrow_table

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "id row row_key row_count group repeats wins part count key lines words votes hits digest label score kept "
    "n_words n_lines hit_words contaminated fingerprint token_ids nearest band held_out boilerplate _lane _lanes"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def tokenize_alphanumeric(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def generate_text(
    seed,
    num_words,
    syllables=("ta", "ri", "mo", "sen", "ul", "ka", "de", "pi", "lor", "an"),
):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        word + rng.choice(["", "", "", "", "", ",", ".", ".\n"]) for word in words
    )


LONG_TEXT = generate_text("long", 40_000)
PASSAGE = generate_text("passage", 40)
EDGE_CASE_DOCUMENTS = [
    (1, None, "aa"),
    (2, "", None),
    (3, " \t\r\n\x0b\x0c", "aa"),
    (4, "Word", "aa"),
    (5, "12 + 34 = 46", "bb"),
    (6, LONG_TEXT, "aa"),
    (7, LONG_TEXT.replace(" ", "\t ", 9), "aa"),
    (8, f"{LONG_TEXT} under the MIT License", "aa"),
    (9, "Ünï cöde K İ 漢字 😀 \x00 </s> <|endoftext|> CC BY-NC cc by nc", "bb"),
    (10, f"{PASSAGE.upper()} {generate_text(10, 60)}", "aa"),
    *[(11, generate_text(11, 50), "aa")] * 3,
    (12, generate_text(12, 50), "aa"),
    (12, generate_text("another twelve", 50), "aa"),
    (None, generate_text(12, 50), "aa"),
    (None, generate_text("unnamed", 50), None),
    (None, None, None),
    (-13, "x" * 70_000, "bb"),
]
EDGE_CASE_LABELS = [
    (1, 1, 0),
    (4, None, None),
    (None, 0, 1),
    (6, 1, 0),
    (6, 1, 0),
    (11, 1, 1),
    (11, 1, 0),
    (99, 0, 1),
]
EDGE_CASE_BENCHMARK = [
    (10, PASSAGE),
    (10, PASSAGE),
    (9, PASSAGE),
    (None, "word"),
    (3, None),
    (4, "?!"),
    (5, "34 46"),
]
EDGE_CASE_PAGES = [
    *[
        (
            page_id,
            f"http://a.test/{page_id}",
            f"<li>Home</li><p>{generate_text(page_id, 5)}</p>",
        )
        for page_id in range(10)
    ],
    *[(None, None, "<li>Home</li>")] * 3,
    (10, "http://a.test/", None),
    (11, "not a url", ""),
    (12, "http://a.test/long", f"<li>Home<p>{LONG_TEXT}"),
]


def make_documents(spark, texts, num_partitions=3):
    """Build a documents DataFrame from plain texts (assigned IDs from 0) or explicit (id, text) pairs."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(
        make_arrow_table("doc_id BIGINT, text STRING", rows)
    ).repartition(num_partitions)


def write_corpus(folder, extra_columns=(), **tables):
    """Write every corpus table to ``folder``; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = make_arrow_table(schema, tables.get(name, []))
        for column in extra_columns:
            table = table.append_column(
                column, pa.array([f"own {column}"] * len(table), pa.string())
            )
        pq.write_table(table, Path(folder) / f"{name}.parquet")
    return str(folder)


def run_sql(data_dir, sql, **tables):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in tables.items():
            conn.register(name, table)
        return conn.sql(sql).to_arrow_table()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
