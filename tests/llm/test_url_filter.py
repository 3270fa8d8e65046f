"""Tests for Bloom filter cascade exactness and longest-match URL rules. All URLs are synthetic."""

import re

from pyspark.sql import functions as F

from tests.comparison import assert_same_table
from tests.llm.corpora import (
    sort_rows_null_safe,
    run_duckdb_query,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tillhouse.llm import queries, sql
from tillhouse.llm.bloom_cascade import build_cascade
from tillhouse.llm.url_filter import classify_urls
from tillhouse.operators.frames import create_small_table

RULES_SCHEMA = "verdict string, host string, path string"
LONG_HOST = "a." * 100_000 + "net"

# Each case is an input URL followed by the expected host, path, rule and verdict.
CASES = [
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.net/", "", "", None, "allow"),
    ("HTTP://WWW.Éxample.NET/En/?x#y", "www.Éxample.net", "/En/", "net/", "block"),
    (
        "x://a.example.net/en/b://c\nd",
        "a.example.net",
        "/en/b://c\nd",
        "example.net/en/",
        "allow",
    ),
    ("://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("http://example.net?/en/", "example.net", "", None, "allow"),
    ("http://planet/", "planet", "/", None, "allow"),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
    (f"http://{LONG_HOST}/", LONG_HOST, "/", "net/", "block"),
    ("http://both.test", "both.test", "", "both.test", "block"),
    ("http://a.tie/bc", "a.tie", "/bc", "a.tie/", "allow"),
]


def make_pages_df(spark, urls):
    return with_conflicting_columns(
        create_small_table(spark, [(url,) for url in urls], "url string")
    )


def test_deep_cascade_has_no_false_positives_or_negatives(spark):
    universe_df = spark.range(5_000).select(
        "id", F.col("id").cast("string").alias("key")
    )
    cascade = build_cascade(
        universe_df.where("id % 50 = 0").select("key"),
        universe_df,
        first_error_rate=0.1,
    )
    assert len(cascade.filters) > 3
    assert collect_sorted_tuples(
        universe_df.where(cascade.contains(F.col("key"))), ["id"]
    ) == [(key,) for key in range(0, 5_000, 50)]


def test_query_matches_reference_sql_without_joins_shuffles_or_python_udfs(
    spark, larger_sample_dir, all_plans
):
    result_df = queries.url_verdicts(spark, larger_sample_dir)
    assert not re.search("Join|Cartesian|Python|Arrow|Pandas", all_plans(result_df))
    assert "Exchange" not in all_plans(result_df)
    assert_same_table(
        result_df.toArrow(), run_duckdb_query(sql.URL_VERDICTS, larger_sample_dir)
    )


def test_classifies_edge_case_urls_and_rules_in_two_passes(spark):
    edge_case_rules = [
        ("allow", "both.test", None),
        ("block", "BOTH.test", ""),
        ("allow", "a.tie", "/"),
        ("block", "tie", "/bc"),
    ]
    ignored_rules = [
        ("block", None, "/"),
        ("block", "", ""),
        (None, "planet", "/"),
        ("block", "plan", "et/"),
    ]
    pages_df = make_pages_df(spark, [url for url, *_ in CASES])
    classified_df = classify_urls(
        pages_df,
        create_small_table(
            spark, [*queries.URL_RULES, *edge_case_rules, *ignored_rules], RULES_SCHEMA
        ),
        rules_per_pass=4,
    )
    assert classified_df.columns == pages_df.columns
    assert collect_sorted_tuples(
        classified_df, ["url", "host", "path", "rule", "verdict"]
    ) == sort_rows_null_safe(CASES)


def test_handles_empty_rules_and_empty_pages(spark):
    rules_df = create_small_table(spark, queries.URL_RULES, RULES_SCHEMA)
    unmatched_df = classify_urls(
        make_pages_df(spark, ["http://a.net/"]), rules_df.limit(0), default="block"
    )
    assert collect_sorted_tuples(unmatched_df, ["rule", "verdict"]) == [(None, "block")]
    assert classify_urls(make_pages_df(spark, []), rules_df).collect() == []
