"""Test sweep-based URL rule matching against brute force. All URLs are fictitious."""

import random

from pyspark.sql import functions as F

from leadlight.llm.queries import URL_RULES
from leadlight.llm.url_rules import apply_url_rules
from tests.support import make_dataframe

RULE_SCHEMA = "host string, path string, verdict string"
EXPECTED_URL_RESULTS = {
    "http://WWW.Example.ORG/es/a?x=/en#y": (
        "www.example.org",
        "/es/a",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/1": ("example.org", "/en/1", "example.org/en/1", "block"),
    "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "x://É.com/de/\U0010ffff\n://b": (
        "É.com",
        "/de/\U0010ffff\n://b",
        "com/de/",
        "block",
    ),
    "example.com/de/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_urls_match_expected_results_with_duplicates_and_column_collisions(spark):
    pages_df = make_dataframe(
        spark, "url string", zip([*EXPECTED_URL_RESULTS, *EXPECTED_URL_RESULTS])
    )
    pages_df = pages_df.withColumns(
        dict.fromkeys(["host", "verdict", "key"], F.lit("mine"))
    )
    rules_df = make_dataframe(
        spark, RULE_SCHEMA, [*URL_RULES, (None, "/", "block"), ("org", "/en/", None)]
    )
    rows = apply_url_rules(pages_df, rules_df).collect()
    assert len(rows) == 2 * len(EXPECTED_URL_RESULTS) and {row.key for row in rows} == {
        "mine"
    }
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == EXPECTED_URL_RESULTS
    assert apply_url_rules(pages_df.limit(0), rules_df).count() == 0
    unmatched_rows = apply_url_rules(pages_df, rules_df.limit(0), "block").collect()
    assert {row.verdict for row in unmatched_rows} == {"block"}


def test_handles_deeply_nested_rules_and_host_skew(spark):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "a-b", "ab"], k=rng.randint(1, 4)))
        return host, ("/" + "".join(rng.choices("/.x", k=5)))[: rng.randint(0, 6)]

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    url_parts = [generate_host_and_path() for _ in range(2_000)] + [
        ("a.b", f"/x{n}") for n in range(1_000)
    ]
    url_parts.append(("a." * 5_000 + "b", "/x" * 50_000))
    pages_df = make_dataframe(
        spark, "url string", [(f"http://{host}{path}",) for host, path in url_parts]
    )
    rows = apply_url_rules(
        pages_df, make_dataframe(spark, RULE_SCHEMA, rules)
    ).collect()
    assert len(rows) == len(url_parts)
    for row in rows:
        matching_rules = [
            (len(host + path), len(host), host + path, verdict)
            for host, path, verdict in rules
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert (row.rule, row.verdict) == max(
            matching_rules, default=(0, 0, None, "allow")
        )[2:]
