"""Test that the hash joins select the same URL rule as a brute-force scan of all rules."""

import random

import pytest
from pyspark.errors import PySparkException

from tastemill.llm import jobs
from tastemill.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tastemill.operators import joins
from tastemill.runtime import create_local_dataframe
from tests.llm import brute_force, corpus
from tests.support import assert_same_rows, configured, collect_rows

PAGES_SCHEMA = "page_id long, url string"
CASES = {
    "https://a.b.example.net/en/1?x=/de/#top": (
        "a.b.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "https://example.net/english": ("example.net", "/english", "net/", "block"),
    "HTTP://WWW.Example.COM/de/": (
        "www.example.com",
        "/de/",
        "example.com/de/",
        "block",
    ),
    "http://example.com/DE/": ("example.com", "/DE/", None, "allow"),
    "http://myexample.com/de/": ("myexample.com", "/de/", None, "allow"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://site.net": ("site.net", "", None, "allow"),
    "http://site.net?to=/x": ("site.net", "", None, "allow"),
    "http://site.net:80/": ("site.net:80", "/", None, "allow"),
    "http://ÉCOLE.org/fr/é": ("École.org", "/fr/é", "org/fr/", "allow"),
    "go?to=ftp://x.net/a://b": ("x.net", "/a://b", "net/", "block"),
    "file:///net/": ("", "/net/", None, "allow"),
    "site.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    f"http://{'a.' * 5000}net/{'b' * 9999}": (
        f"{'a.' * 5000}net",
        f"/{'b' * 9999}",
        "net/",
        "block",
    ),
}


def run_url_filter(pages_df, rules, **options):
    result_df = apply_url_rules(
        pages_df,
        create_local_dataframe(pages_df.sparkSession, rules, RULE_SCHEMA),
        **options,
    )
    return collect_rows(result_df.select("url", "host", "path", "rule", "verdict"))


def test_returns_expected_verdicts_with_null_ids_and_duplicate_rows(spark):
    pages_df = create_local_dataframe(
        spark, [(None, url) for url in CASES] * 2, PAGES_SCHEMA
    )
    assert_same_rows(
        run_url_filter(pages_df, jobs.URL_RULES * 2),
        [(url, *expected) for url, expected in CASES.items()] * 2,
    )


def test_colliding_rule_prefixes_match_brute_force_with_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rng = random.Random(1)

    def generate_host_and_path():
        return ".".join(rng.choices("abcd", k=rng.randint(1, 4))), "/" + "".join(
            rng.choices("xy/", k=rng.randrange(5))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(400)
    ] + [("block", "d.d", "")]
    urls = ["http://{}{}".format(*generate_host_and_path()) for _ in range(600)]

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = run_url_filter(
            create_local_dataframe(spark, enumerate(urls), PAGES_SCHEMA),
            rules,
            prefix_bytes=1,
        )

    assert_same_rows(
        actual, [(url, *brute_force.classify_url(url, rules)) for url in urls]
    )


def test_handles_edge_case_rules_and_rejects_invalid_action(spark):
    pages_df = create_local_dataframe(
        spark, [(1, "http://a.org"), (2, None)], PAGES_SCHEMA
    )
    unmatched_row = (None, "", "", None, "block")

    assert_same_rows(
        run_url_filter(pages_df, [], default="block"),
        [("http://a.org", "a.org", "", None, "block"), unmatched_row],
    )
    rules = [("allow", "ORG", None), ("allow", None, ""), ("allow", "", "")]
    assert_same_rows(
        run_url_filter(pages_df, rules, default="block"),
        [("http://a.org", "a.org", "", "org", "allow"), unmatched_row],
    )
    with pytest.raises(PySparkException, match="neither allows nor blocks"):
        run_url_filter(pages_df, [("maybe", "org", "/")])


def test_preserves_extra_columns(spark):
    pages_df = corpus.with_conflicting_columns(
        create_local_dataframe(spark, [(1, "http://a.net/")], PAGES_SCHEMA)
    )
    result_df = apply_url_rules(
        pages_df, create_local_dataframe(spark, jobs.URL_RULES, RULE_SCHEMA)
    )
    corpus.assert_columns_preserved(
        result_df, replaced=["host", "path", "rule", "verdict"]
    )


def test_job_prunes_html_column(spark, small_dir, capsys):
    jobs.filter_urls(spark, small_dir).explain()
    assert "html" not in capsys.readouterr().out
