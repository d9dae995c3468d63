import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetgauge.llm import plans
from fleetgauge.llm.line_dedup import (
    MAX_SHARE,
    MIN_PAGES,
    drop_boilerplate_lines,
    extract_visible_text,
    extract_url_host,
)
from fleetgauge.operators.joins import BROADCAST_SETTING, ROWS_PER_SALT_SETTING
from tests.llm.support import EDGE_CASE_PAGES
from tests.support import make_df, collect_sorted

PAGES_SCHEMA = "page_id BIGINT, host STRING, text STRING"


def brute_force(pages, max_share, min_pages):
    pages_per_host = Counter(host for _, host, _ in pages)
    counts = Counter(
        (host, line)
        for _, host, text in pages
        for line in set(map(str.strip, (text or "").split("\n")))
    )
    for page_id, host, text in pages:
        lines = text.split("\n") if text else []
        page_freq = {
            line: counts[host, line.strip()] if host and line.strip() else 0
            for line in lines
        }
        retained_lines = [
            line
            for line in lines
            if page_freq[line] < min_pages
            or page_freq[line] / pages_per_host[host] <= max_share
        ]
        yield page_id, host, text and "\n".join(retained_lines), len(lines), len(
            lines
        ) - len(retained_lines)


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_boilerplate_removal_matches_brute_force_with_host_skew(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_SETTING, broadcast_bytes)
    configure(ROWS_PER_SALT_SETTING, 20)
    rng = random.Random(5)
    lines = [
        "",
        " ",
        "menu",
        " menu\r",
        *[f"line {n}" for n in range(25) for _ in range(1 + n % 3)],
    ]
    hosts = ["hot"] * 8 + [None, *"abcdefgh"]
    pages = [
        (n, rng.choice(hosts), "\n".join(rng.choices(lines, k=rng.randrange(20))))
        for n in range(150)
    ]
    pages += [(150, "hot", None), (151, "lone", "menu"), (151, "lone", "menu")]
    cleaned = drop_boilerplate_lines(
        make_df(spark, PAGES_SCHEMA, pages).repartition(4), max_share=0.3, min_pages=3
    )
    assert collect_sorted(cleaned) == list(brute_force(pages, 0.3, 3))


def test_drops_line_only_when_per_host_share_exceeds_threshold(spark):
    pages = [
        (n, host, "note" if n < 3 else f"own {n}")
        for host, size in (("a", 10), ("b", 9))
        for n in range(size)
    ]
    docs = make_df(spark, PAGES_SCHEMA, pages).withColumns(
        {"lines": F.lit(1), "n_lines": F.lit("x")}
    )
    cleaned = drop_boilerplate_lines(docs, max_share=0.3, min_pages=3)
    assert cleaned.columns == [
        "page_id",
        "host",
        "text",
        "lines",
        "n_lines",
        "n_dropped",
    ]
    assert collect_sorted(cleaned.filter("n_dropped > 0")) == [
        (n, "b", "", 1, 1, 1) for n in range(3)
    ]


def test_extracts_url_host_and_visible_text(spark):
    html = '<title>T</title><script>var t="</p>";</script><!-- <p>x --><P class="a">a <b>b</b> &amp;lt; 1 < 2<br/>c'
    pages = make_df(
        spark,
        "url STRING, html STRING",
        [("HTTPS://me@Www.Site.test:8080/a b?c", html), ("/path", None)],
    )
    actual = collect_sorted(
        pages.select(
            extract_url_host(F.col("url")), extract_visible_text(F.col("html"))
        )
    )
    assert actual == [(None, None), ("www.site.test", "T\na b &lt; 1 < 2\nc")]


def test_plan_matches_brute_force_and_retains_most_lines(spark, corpus_dir):
    pages = plans.read(spark, corpus_dir, "pages").select(
        "page_id", extract_url_host(F.col("url")), extract_visible_text(F.col("html"))
    )
    actual = collect_sorted(plans.pages_without_boilerplate(spark, corpus_dir))
    assert actual == list(brute_force(collect_sorted(pages), MAX_SHARE, MIN_PAGES))
    assert 0 < sum(row[4] for row in actual) < 0.1 * sum(row[3] for row in actual)


def test_plan_retains_all_edge_case_pages(spark, odd_corpus_dir, empty_corpus_dir):
    actual = collect_sorted(
        plans.pages_without_boilerplate(spark, odd_corpus_dir), "page_id", "n_dropped"
    )
    assert len(actual) == len(EDGE_CASE_PAGES) and [
        page_id for page_id, n_dropped in actual if n_dropped
    ] == [*range(10), 12]
    assert plans.pages_without_boilerplate(spark, empty_corpus_dir).collect() == []
