"""Tests for exact deduplication: two texts get the same identity if and only if they are equal."""

import re
from hashlib import sha256
from itertools import product

from pyspark.sql import functions as F

from tests.comparison import assert_same_table
from tests.llm.corpora import (
    documents,
    random_text,
    run_duckdb_query,
    collect_sorted_tuples,
)
from tillhouse.llm import queries, sql
from tillhouse.llm.exact_dedup import find_exact_duplicates, assign_text_identities


def test_query_matches_reference_sql_without_python_udfs(spark, sample_dir, all_plans):
    result = queries.exact_copies(spark, sample_dir)
    assert_same_table(result.toArrow(), run_duckdb_query(sql.EXACT_COPIES, sample_dir))
    assert not re.search("Python|Arrow|Pandas|Cartesian", all_plans(result))


def test_identities_distinguish_texts_despite_hash_collisions(
    strained_spark, monkeypatch
):
    texts = [
        "".join(letters)
        for length in range(8)
        for letters in product("a😀", repeat=length)
    ] * 2
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda *columns: F.lit(7) if columns == ("symbol",) else F.hash(*columns),
    )
    identities = assign_text_identities(
        documents(strained_spark, enumerate(texts)), block_chars=2
    ).collect()
    text_identity_pairs = {(texts[row.doc_id], row.identity) for row in identities}
    assert len(identities) == len(texts)
    assert (
        len(text_identity_pairs)
        == len(set(texts))
        == len({identity for _, identity in text_identity_pairs})
    )


def test_handles_edge_case_rows(strained_spark):
    long_text = random_text(40_000, seed=1)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "\t\r\n"),
        (5, "a  b"),
        (5, "a b"),
        (6, "a\x0bb"),
        (7, "a\xa0b"),
    ]
    rows += [
        (7, "A b"),
        (None, "a b"),
        (None, "alone"),
        (8, long_text),
        (9, long_text + "!"),
        (10, long_text.replace(" ", "\n")),
    ]
    result = find_exact_duplicates(documents(strained_spark, rows), block_chars=100_000)
    assert collect_sorted_tuples(result.drop("text_sha256")) == [
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 2, True),
        (4, 3, 2, False),
        (5, 5, 3, True),
        (6, 5, 3, False),
        (7, 7, 1, True),
        (7, 7, 1, True),
        (8, 8, 2, True),
        (9, 9, 1, True),
        (10, 8, 2, False),
        (None, 5, 3, False),
        (None, None, 1, True),
    ]
    assert (
        result.where("doc_id = 10").first().text_sha256
        == sha256(long_text.encode()).hexdigest()
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
