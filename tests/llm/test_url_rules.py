"""Test URL rules on hand-written cases and the index against brute force. URLs are synthetic."""

import random
import re

from pyspark.sql.functions import lit

from candlemill.llm.queries import URL_RULES
from candlemill.llm.url_rules import (
    index_rules,
    apply_url_rules,
    pattern_rule,
    site_rule,
)
from tests.llm.corpus import collect_sorted


def make_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def test_hosts_paths_and_verdicts_match_expected_values(spark):
    long_path = "/" + "x/" * 100_000
    cases = {
        "https://A.Example.COM/en/1?x#y": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://www.example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "://net/fr/\nhttp://com/": ("net", "/fr/\nhttp://com/", "net/fr/", "block"),
        "http://casino.example.com/de/": (
            "casino.example.com",
            "/de/",
            "com/",
            "allow",
        ),
        "http://É.example.org/CASINO": ("É.example.org", "/CASINO", None, "block"),
        "http://alphabets.example.org/ads": (
            "alphabets.example.org",
            "/ads",
            None,
            "allow",
        ),
        f"http://example.org{long_path}": ("example.org", long_path, None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    extra_columns = {name: lit("mine") for name in ("host", "rule", "token", "name")}
    pages_df = make_pages_df(spark, cases).withColumns(extra_columns)
    rows = collect_sorted(
        apply_url_rules(pages_df.union(pages_df), URL_RULES), "page_id"
    )
    actual = [(row["host"], row["path"], row["rule"], row["verdict"]) for row in rows]
    assert actual == list(cases.values())


def test_indexed_rule_lookup_matches_brute_force(spark):
    rng = random.Random(0)
    verdicts = ["allow", "block"]

    def make_text(extra_parts, max_parts):
        return "".join(
            rng.choices(
                ["a", "b", "ab", "B", *extra_parts], k=rng.randint(1, max_parts)
            )
        )

    patterns = (
        rng.choice(["", "||"]) + make_text("./^^*", 5) + make_text("/^", 4)
        for _ in range(150)
    )
    rules = [pattern_rule(rng.choice(verdicts), pattern) for pattern in patterns]
    for _ in range(60):
        rules.append(
            site_rule(rng.choice(verdicts), make_text(".", 3), "/" + make_text("/", 3))
        )
    urls = [
        f"http://{make_text('..', 5).lower()}/{make_text('/.-?', 7)}"
        for _ in range(600)
    ]
    for url, row in zip(
        urls,
        collect_sorted(apply_url_rules(make_pages_df(spark, urls), rules), "page_id"),
    ):
        matches = (
            rule
            for rule in rules
            if re.search(rule.regex.replace(r"\z", r"\Z"), url[7:])
        )
        priorities = (
            (rule.is_site, len(rule.name), rule.verdict, rule.name) for rule in matches
        )
        expected = max(priorities, default=(False, 0, "allow", None))[2:]
        assert (row["verdict"], row["rule"] or row["pattern"]) == expected


def test_rule_is_indexed_by_rarest_complete_token(spark):
    tokens_df = spark.createDataFrame(
        [("example",)] * 3 + [("com",)] * 2 + [("en",)], "token string"
    )
    rules = [site_rule("block", "example.com", path) for path in ("/en/", "/en")]
    index_df = index_rules([*rules, pattern_rule("block", "track*")], tokens_df).select(
        "name", "key"
    )
    assert dict(index_df.collect()) == {
        "example.com/en/": "en",
        "example.com/en": "com",
        "track*": "",
    }


def test_empty_pages_and_empty_rules(spark):
    assert apply_url_rules(make_pages_df(spark, []), URL_RULES).collect() == []
    assert (
        apply_url_rules(make_pages_df(spark, ["http://example.org/"]), [])
        .first()
        .verdict
        == "allow"
    )
