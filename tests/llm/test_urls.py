"""Tests for URL rule matching and the fallback Markov classifier. All URLs are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from acctlens.llm import queries
from acctlens.llm.queries import URL_RULES
from acctlens.llm.urls import (
    MarkovModels,
    Rule,
    drop_blocked,
    match_longest_rule,
    classify_urls,
)
from acctlens.plans.scratch import create_small_df
from tests.helpers import assert_rows_equal, collect_by_key
from tests.llm.corpus import read_stored_rows, with_conflicting_columns


def _create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "page_id bigint, url string")
    )


def _log_likelihood(training_urls, url, order):
    def iter_transitions(text):
        padded = "\2" * order + text + "\3"
        for end in range(order, len(padded)):
            yield [padded[end - length : end] for length in range(order + 1)], padded[
                end
            ]

    counts_by_context = defaultdict(Counter)
    for contexts, character in (
        transition for text in training_urls for transition in iter_transitions(text)
    ):
        for context in contexts:
            counts_by_context[context][character] += 1
    total = 0
    for contexts, character in iter_transitions(url):
        p = 1 / 256
        for counts in filter(None, map(counts_by_context.get, contexts)):
            p = (counts[character] + len(counts) * p) / (counts.total() + len(counts))
        total += math.log(p)
    return total / (len(url) + 1)


def test_log_likelihood_ratios_match_reference(spark, as_if_huge):
    allowed = ["a.org/news", "b.org/news/1", "é.org"]
    blocked = ["bet.com/win", "a.com/\nbet"]
    training_rows = [(url, "allow") for url in allowed] + [
        (url, "block") for url in blocked
    ]
    models = MarkovModels.fit(
        create_small_df(spark, training_rows, "url string, verdict string"), 3
    )
    urls = ["", "a.org/bet", "😀", *allowed, *blocked]
    actual = dict(
        models.log_ratios(create_small_df(spark, zip(urls), "url string")).collect()
    )
    expected = {
        u: _log_likelihood(blocked, u, 3) - _log_likelihood(allowed, u, 3) for u in urls
    }
    assert actual == pytest.approx(expected, abs=1e-8)


def test_parses_host_and_path_and_matches_longest_rule(spark):
    long_path = "/fr/" + "x" * 100_000
    cases = {
        "https://A.Example.ORG/es/1?q#f": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12#?": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://com/de/://b.org/": ("com", "/de/://b.org/", "com/de/", "block"),
        f"http://É.com{long_path}": ("É.com", long_path, "com/fr/", "allow"),
        "http://example.org?a=/es/": ("example.org", "", None, None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, None),
        "http://borg/": ("borg", "/", None, None),
        **dict.fromkeys(["example.org/es/", "", None], ("", "", None, None)),
    }
    rows = [*enumerate(cases), (None, None), *[(0, "http://example.org/ES/")] * 2]
    actual = classify_urls(_create_pages_df(spark, rows), URL_RULES).collect()
    assert {row.verdict for row in actual} == {"allow", "block"}
    assert_rows_equal(
        ((*row[:4], row.rule and row.verdict) for row in actual),
        ((page_id, *cases[url]) for page_id, url in rows),
    )


def test_model_classifies_hosts_without_matching_rule(spark):
    rng = random.Random(1)
    words = {
        "allow": ["science", "history", "library", "research", "museum", "lecture"],
        "block": ["casino", "jackpot", "xxx", "cheap-pills", "bonus", "win-cash"],
    }
    cases = [
        (verdict, f"{host}.test")
        for verdict in words
        for host in [verdict] * 3 + ["new"]
    ]
    rows = [
        (
            f"http://{host}/{'/'.join(rng.choices(words[verdict], k=3))}/{page_id}",
            verdict,
        )
        for page_id, (verdict, host) in enumerate(cases * 40)
    ]
    rules = [Rule(verdict, f"{verdict}.test") for verdict in words]
    actual = collect_by_key(
        classify_urls(
            _create_pages_df(spark, enumerate(url for url, _ in rows)), rules
        ),
        "page_id",
    )
    assert sum(row.rule is None for row in actual.values()) == 80
    assert [actual[page_id].verdict for page_id in range(len(rows))] == [
        verdict for _, verdict in rows
    ]


def test_drop_blocked_uses_training_examples_when_no_rule_matches(spark):
    hosts = {"allow": "city-library", "block": "casino-win"}
    training_rows = [
        (f"http://{host}{n}.test/", verdict)
        for verdict, host in hosts.items()
        for n in range(60)
    ]
    training_rows += [
        (None, "block"),
        ("http://a.test/", None),
        ("http://a.test/", "maybe"),
        training_rows[0],
    ]
    examples_df = create_small_df(spark, training_rows, "url string, verdict string")
    allowed_rows = [
        (1, "http://casino-win.org/"),
        *[(None, "http://city-library.net/")] * 2,
    ]
    pages_df = _create_pages_df(
        spark, [*allowed_rows, *[(1, "http://casino-win.net/")] * 2]
    )
    filtered_df = drop_blocked(pages_df, [Rule("allow", "org")], examples=examples_df)
    assert filtered_df.dtypes == pages_df.dtypes
    assert_rows_equal(filtered_df, _create_pages_df(spark, allowed_rows))


@pytest.mark.parametrize("rules", [[], [Rule("block", "org")]])
def test_defaults_to_allow_without_examples_of_both_classes(spark, rules):
    rows = [
        (page_id, f"http://a.{'org' if page_id else 'net'}/{page_id}")
        for page_id in range(9)
    ]
    actual = collect_by_key(
        classify_urls(_create_pages_df(spark, rows), rules), "page_id"
    )
    assert (actual[0].verdict, actual[0].block_probability) == ("allow", 0.5)


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(_create_pages_df(spark, []), URL_RULES).collect() == []


def test_rejects_rule_with_unknown_verdict(spark):
    with pytest.raises(ValueError, match="verdict"):
        match_longest_rule(F.lit(""), F.lit(""), [Rule("maybe", "org")])


def test_models_agree_with_rules_on_sample_data_without_python_udfs(
    spark, sample_dir, plans
):
    result_df = queries.url_verdicts(spark, sample_dir)
    actual = collect_by_key(result_df, "page_id")
    assert sorted(zip(actual)) == sorted(
        read_stored_rows(sample_dir, "pages", "page_id")
    )
    matched_rows = [row for row in actual.values() if row.rule]
    agreement_count = sum(
        (row.block_probability > 0.5) == (row.verdict == "block")
        for row in matched_rows
    )
    assert agreement_count > 0.9 * len(matched_rows)
    assert not re.search("Python|Arrow|Pandas|html", plans(result_df))
