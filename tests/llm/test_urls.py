"""All hostnames in these tests are synthetic."""

from __future__ import annotations

import math
import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, lit, when

from rankloom.llm import queries
from rankloom.llm.urls import classify_urls, viterbi
from tests.llm.corpus import read_sample_rows, table
from tests.support import assert_rows, data_dir

WORDS = "best bonus city roads garden library news example www com org net alphabets".split()


def make_vocabulary_df(spark, words=WORDS):
    return table(
        spark,
        [*((word, 50) for word in words), (None, 3), ("none", None)],
        "word string, count bigint",
    )


def pages(spark, urls):
    return table(spark, urls, "page_id bigint, url string").withColumns(
        {name: lit(0) for name in ("host", "serial")}
    )


def test_report_blocks_spam_hosts_when_no_rule_matches(spark):
    rows = queries.url_verdicts(spark, data_dir("sf0.01")).collect()
    assert_rows(
        [row[:1] for row in rows], read_sample_rows("pages", "page_id", scale="sf0.01")
    )
    # In the sample table, only the hyphenated hosts have spam names such as "cheap-pills".
    assert {("-" in row.host, row.verdict) for row in rows if row.rule is None} == {
        (True, "block"),
        (False, "allow"),
    }


def test_url_parsing_rule_matching_and_edge_cases(spark):
    long_path = "/" + "news" * 5000
    cases = [
        (
            1,
            "http://WWW.Example.NET/en/1?x=/de/#y",
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        (2, "http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        (3, "http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        (4, "http://example.net?q", "example.net", "", None, "allow"),
        (5, "ftp://casino.org/fr/x://y", "casino.org", "/fr/x://y", "org/fr/", "allow"),
        (
            6,
            "://Ä.example.com/de/%zz\n",
            "Ä.example.com",
            "/de/%zz\n",
            "example.com/de/",
            "block",
        ),
        (7, f"https://internet{long_path}", "internet", long_path, None, "allow"),
        (8, "example.net/en/", "", "", None, "allow"),
        (None, None, "", "", None, "allow"),
        (None, None, "", "", None, "allow"),
    ]
    classified_df = classify_urls(
        pages(spark, [case[:2] for case in cases]),
        make_vocabulary_df(spark),
        queries.URL_RULES,
    )
    assert_rows(
        classified_df.drop("words", "log_odds"),
        [(case[0], *case[2:]) for case in cases],
    )


def test_hostnames_are_segmented_before_classification(spark, split):
    expected_by_host = {
        "bestcasinobonus": ("best casino bonus com", "block"),
        "pokerxqzv": ("poker xqzv com", "block"),
        "cityroads": ("city roads com", "allow"),
        "alphabetslibrary": ("alphabets library com", "allow"),
        "garden-news24": ("garden news com", "allow"),
    }
    classified_df = classify_urls(
        pages(
            spark,
            [
                (page_id, f"http://{host}.com/")
                for page_id, host in enumerate(expected_by_host)
            ],
        ),
        make_vocabulary_df(spark),
    )
    expected = [
        (page_id, words.split(), verdict)
        for page_id, (words, verdict) in enumerate(expected_by_host.values())
    ]
    assert_rows(classified_df.select("page_id", "words", "verdict"), expected)


def test_naive_bayes_matches_hand_computed_log_odds(spark):
    urls = [
        (1, "x://bonusnews"),
        (2, "x://citynews"),
        (2, "x://citylibrary"),
        (3, "x://bonusbonusgarden"),
    ]
    label = when(col("page_id") < 3, col("page_id") == 1)
    classified_df = classify_urls(
        pages(spark, urls), make_vocabulary_df(spark), label=label
    ).filter("page_id = 3")
    log_odds = math.log(2 / 3) + 2 * math.log((1 + 3 / 8) / (3 / 8))
    assert_rows(classified_df.select("verdict", "log_odds"), [("block", log_odds)])


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_finds_optimal_segmentation(seed):
    rng = random.Random(seed)
    scores = {
        span: -5 * rng.random()
        for span in combinations(range(9), 2)
        if rng.random() < 0.4
    }
    segmentations = [
        (0, *offsets, 8)
        for num_splits in range(8)
        for offsets in combinations(range(1, 8), num_splits)
    ]
    best = max(
        segmentations,
        key=lambda offsets: sum(
            scores.get((a, b), -2 - (b - a)) for a, b in pairwise(offsets)
        ),
    )
    assert viterbi("abcdefgh", scores, -2) == [
        "abcdefgh"[start:end] for start, end in pairwise(best)
    ]


def test_empty_input(spark):
    assert (
        classify_urls(pages(spark, []), make_vocabulary_df(spark, [])).collect() == []
    )
