"""Tests for URL filtering against hand-written cases and a brute-force rule matcher."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import collect_multiset, create_pages_df, run_sql
from tests.support import get_physical_plan
from weirline.llm import jobs, jobs_sql
from weirline.llm.url_filter import index_rules, classify_urls, create_rule_table


def test_classifies_example_urls(spark):
    cases = [
        (
            "https://M.EXAMPLE.org/es/1?x#y",
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("http://a.net/b.com/de/", "a.net", "/b.com/de/", None, "allow"),
        ("://com/de/\n://x", "com", "/de/\n://x", "com/de/", "block"),
        ("http://É.com/fr/", "É.com", "/fr/", "com/fr/", "allow"),
        (
            f"http://a.com/de/{'x-' * 50_000}",
            "a.com",
            f"/de/{'x-' * 50_000}",
            "com/de/",
            "block",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (0, cases[2]), (None, cases[1])]
    pages_df = create_pages_df(
        spark, [(page_id, case[0]) for page_id, case in cases_with_ids]
    )
    verdicts_df = classify_urls(pages_df, create_rule_table(spark, jobs.URL_RULES))
    assert collect_multiset(verdicts_df) == Counter(
        (page_id, *case[1:]) for page_id, case in cases_with_ids
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_indexed_lookup_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr("weirline.llm.rows.BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(3)

    def join_random_parts(separator, *extra_parts):
        parts = ["a", "ab", "b1", "c-d", "e+", *extra_parts]
        return separator.join(rng.choices(parts, k=rng.randint(1, 3)))

    wildcards = ("*", "a*", "*b")
    verdicts = ["allow", "block"]
    rules = [
        (
            join_random_parts(".", *wildcards),
            "/" + join_random_parts("/", *wildcards),
            rng.choice(verdicts),
        )
        for _ in range(300)
    ]
    urls = [(join_random_parts("."), "/" + join_random_parts("/")) for _ in range(400)]

    def classify_brute_force(host, path):
        matches = [
            (len(h + p), verdict, h + p)
            for h, p, verdict in rules
            if re.fullmatch(r"(.*\.)?" + re.escape(h).replace(r"\*", ".*"), host)
            and re.match(re.escape(p).replace(r"\*", ".*"), path)
        ]
        _, verdict, rule = max(matches, default=(0, "block", None))
        return host, path, rule, verdict

    pages_df = create_pages_df(
        spark, [(n, f"http://{host}{path}") for n, (host, path) in enumerate(urls)]
    )
    verdicts_df = classify_urls(
        pages_df, create_rule_table(spark, rules), default="block"
    )
    assert collect_multiset(verdicts_df) == Counter(
        (n, *classify_brute_force(*url)) for n, url in enumerate(urls)
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    rules = [
        ("shop.com", "/sale/x", "block"),
        (None, None, "allow"),
        ("a.com", "/", None),
    ]
    tokens_df = spark.createDataFrame(
        [("com",)] * 9 + [("shop",)] * 3 + [("sale",)], "token string"
    )
    index_df = index_rules(create_rule_table(spark, rules), tokens_df).select(
        "rule", "token"
    )
    assert set(collect_multiset(index_df)) == {("shop.com/sale/x", "sale"), ("*", "")}


def test_handles_empty_pages_or_rules(spark):
    assert (
        classify_urls(
            create_pages_df(spark, []), create_rule_table(spark, jobs.URL_RULES)
        ).count()
        == 0
    )
    verdicts_df = classify_urls(
        create_pages_df(spark, [(1, "x://a/b")]), create_rule_table(spark, [])
    )
    assert list(collect_multiset(verdicts_df)) == [(1, "a", "/b", None, "allow")]


def test_stored_pages_match_reference_sql_without_python_udfs(spark, sample_dir):
    verdicts_df = jobs.url_verdicts(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_physical_plan(verdicts_df)
    )
    assert collect_multiset(verdicts_df) == collect_multiset(
        run_sql(jobs_sql.URL_VERDICTS, sample_dir)
    )
