"""Test the FM-index against a linear scan and decontamination against reference SQL. Benchmark items are synthetic."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_table
from tests.llm.corpora import (
    documents,
    random_text,
    run_duckdb_query,
    collect_sorted_tuples,
)
from tillhouse.llm import queries, sql
from tillhouse.llm.arrays import offsets
from tillhouse.llm.decontamination import (
    SearchSettings,
    remove_contaminated_spans,
    find_contamination,
)
from tillhouse.llm.fm_index import FMIndex
from tillhouse.operators.frames import create_small_table


def items(spark, rows):
    return create_small_table(spark, rows, "item_id long, text string")


@given(
    st.lists(st.integers(1, 3), max_size=150),
    st.lists(st.lists(st.integers(0, 3), min_size=1, max_size=5), min_size=1),
    st.integers(1, 9),
)
@settings(deadline=None, database=None)
def test_backward_search_locates_every_occurrence(text, patterns, sample_rate):
    text = [*text, 3]
    index = FMIndex(np.array(text), sample_rate)
    lengths = np.array([len(pattern) for pattern in patterns])
    for pattern, start, count in zip(
        patterns,
        *index.search(np.concatenate(patterns), offsets(lengths)[:-1], lengths),
    ):
        expected = [
            i for i in range(len(text)) if text[i : i + len(pattern)] == pattern
        ]
        assert sorted(index.locate(np.arange(start, start + count))) == expected


def test_query_matches_reference_sql_without_shuffling_corpus(
    spark, larger_sample_dir, all_plans
):
    result = queries.benchmark_contamination(spark, larger_sample_dir)
    all_plans(result)
    assert "Exchange" not in all_plans(result)
    assert_same_table(
        result.toArrow(),
        run_duckdb_query(sql.BENCHMARK_CONTAMINATION, larger_sample_dir),
    )


def test_spans_merge_across_shards_and_blocks_but_not_across_documents(spark):
    benchmark = [
        (10, "one two three four"),
        (9, "Three, four; FIVE"),
        (9, "Three, four; FIVE"),
        (2, "Öl"),
        (None, "x"),
    ]
    benchmark += [(3, None), (4, "?!")]
    rows = [
        (1, "So: ONE two-three four five six, one two three"),
        (2, "one two"),
        (3, "three"),
        (4, None),
        (5, ""),
    ]
    rows += [(6, "öl Öl"), (6, "öl Öl"), (None, "a X b")]
    docs = documents(spark, rows).coalesce(1)
    search_settings = SearchSettings(window=3, shard_words=2, block_bytes=25)
    result = find_contamination(docs, items(spark, benchmark), search_settings)
    assert result.columns == docs.columns
    assert collect_sorted_tuples(
        remove_contaminated_spans(result),
        ["doc_id", "n_words", "spans", "item_ids", "text"],
    ) == [
        (1, 10, [(1, 6, 4, 27), (7, 10, 33, 46)], ["10", "9"], "So:  six, "),
        (2, 2, [], [], "one two"),
        (3, 1, [], [], "three"),
        (4, 0, [], [], None),
        (5, 0, [], [], ""),
        *[(6, 2, [(1, 2, 4, 7)], ["2"], "öl ")] * 2,
        (None, 3, [(1, 2, 2, 3)], [], "a  b"),
    ]


def test_detects_passage_spanning_shard_boundary(spark):
    n_prefix_words = SearchSettings().shard_words - 4
    passage = random_text(12, "passage")
    result = find_contamination(
        documents(spark, [(1, f"{'la ' * n_prefix_words}{passage} la")]),
        items(spark, [(7, passage)]),
    )
    assert [span[:2] for span in result.first().spans] == [
        (n_prefix_words, n_prefix_words + 12)
    ]


def test_handles_empty_benchmark_and_empty_corpus(spark):
    result = find_contamination(documents(spark, [(1, "a b")]), items(spark, []))
    assert collect_sorted_tuples(result, ["n_words", "spans", "item_ids"]) == [
        (2, [], [])
    ]
    assert (
        find_contamination(documents(spark, []), items(spark, [(1, "a")])).collect()
        == []
    )
