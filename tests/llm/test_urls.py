"""Tests for URL rules, and for character n-gram models against pure Python. All hosts are fake."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from holdgraph.llm.corpus import URL_RULES
from holdgraph.llm.urls import (
    ALLOW,
    BLOCK,
    UrlModels,
    UrlRule,
    apply_rules,
    classify_urls,
)
from tests.llm.corpora import ascii_lower
from tests.support import assert_rows_equal, table


def pages(spark, urls):
    df = table(spark, "page_id bigint, url string", [(None, url) for url in urls])
    return df.withColumns(
        {name: F.lit(0) for name in ("host", "rule", "verdict", "row", "gram")}
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://Example.COM/en/x?y/z",
            "example.com",
            "/en/x",
            "example.com/en/",
            BLOCK,
        ),
        (
            "s://a.www.example.com/en/#x",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://example.com?to=http://a.net/es/", "example.com", "", None, None),
        ("http://É.net/fr/a\nb", "É.net", "/fr/a\nb", "net/fr/", BLOCK),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, None),
        ("example.com/en/", "", "", None, None),
    ]
    result_df = apply_rules(
        pages(spark, [None, *(case[0] for case in cases)]), URL_RULES
    )
    assert_rows_equal(result_df.drop("page_id"), [*cases, ("", "", "", None, None)])


def mean_log_likelihood(url: str, examples: list[str], order: int) -> float:
    def iter_ngrams(text):
        padded = "\x02" * order + ascii_lower(text) + "\x03"
        for i in range(order, len(padded)):
            yield [padded[i - length : i] for length in range(order + 1)], padded[i]

    counts_by_context = defaultdict(Counter)
    for example in examples:
        for contexts, symbol in iter_ngrams(example):
            for context in contexts:
                counts_by_context[context][symbol] += 1
    log_likelihood = 0
    for contexts, symbol in iter_ngrams(url):
        prob = 1 / 256
        for counts in filter(
            None, (counts_by_context[context] for context in contexts)
        ):
            prob = (counts[symbol] + len(counts) * prob) / (
                counts.total() + len(counts)
            )
        log_likelihood += math.log(prob)
    return log_likelihood / (len(url) + 1)


def test_log_ratios_match_witten_bell_reference(spark, either_join):
    allowed = ["http://news.a/1", "http://Wiki.a/é"]
    blocked = ["http://bets.b/\U0001f3b0", "x"]
    examples = [(url, ALLOW) for url in allowed * 2] + [(url, BLOCK) for url in blocked]
    models = UrlModels.fit(
        table(spark, "url string, verdict string", examples), order=3
    )
    urls = [*allowed, *blocked, "", "ftp://new.b/\U0001f3b0\n?"]
    ratios = dict(models.log_ratios(pages(spark, urls), "url").collect())
    expected = {
        url: mean_log_likelihood(url, blocked, 3) - mean_log_likelihood(url, allowed, 3)
        for url in urls
    }
    assert ratios == pytest.approx(expected, abs=1e-4)


def test_unmatched_urls_are_classified_by_character_models(spark):
    rules = [UrlRule(ALLOW, "a.test", "/"), UrlRule(BLOCK, "b.test", "/")]
    benign_template = "https://library{}.{}.test/history/essays"
    spam_template = "http://win-casino{}.{}.test/free-spins"
    train_urls = [
        url
        for n in range(60)
        for url in (benign_template.format(n, "a"), spam_template.format(n, "b"))
    ]
    unmatched = {
        benign_template.format(7, "c"): ALLOW,
        spam_template.format(7, "c"): BLOCK,
        "": ALLOW,
    }
    unmatched[benign_template.format(8, "c") + "/history" * 20_000] = ALLOW
    allowlisted_spam_url = spam_template.format(1, "a")
    classified = classify_urls(
        pages(spark, [*train_urls, *unmatched, *unmatched, None, allowlisted_spam_url]),
        rules,
    ).collect()
    verdicts = [
        (row.url, row.verdict) for row in classified if row.url not in train_urls
    ]
    assert_rows_equal(
        verdicts,
        [
            *unmatched.items(),
            *unmatched.items(),
            ("", ALLOW),
            (allowlisted_spam_url, ALLOW),
        ],
    )


def test_allows_all_urls_without_training_data(spark):
    classified_df = classify_urls(pages(spark, ["http://a.test/"]), rules=[])
    assert_rows_equal(
        classified_df.select("verdict", "block_probability"), [(ALLOW, None)]
    )
    assert classify_urls(pages(spark, []), URL_RULES).isEmpty()
