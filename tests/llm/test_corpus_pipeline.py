"""Tests that each pipeline stage drops the expected rows, preserves all columns and handles edge cases."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import (
    sort_rows_null_safe,
    replace_words,
    read_texts,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.operators.frames import create_small_table

STAGES = dict(corpus_pipeline.STAGES)
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def rows(spark, larger_sample_dir) -> dict[str, tuple]:
    """Build named test rows from uncontaminated sample documents labelled as high quality."""
    texts = read_texts(larger_sample_dir)
    labels_df = spark.read.parquet(f"{larger_sample_dir}/labels.parquet")
    candidates = queries.benchmark_contamination(spark, larger_sample_dir).join(
        labels_df, "doc_id"
    )
    candidates = sorted(
        candidates.filter(
            "quality = 1 AND NOT contaminated AND n_words > 400"
        ).collect()
    )
    first, second, third, fourth, *_ = {
        texts[row.doc_id][200:240]: texts[row.doc_id] for row in candidates
    }.values()
    benchmark_text = pq.read_table(f"{larger_sample_dir}/benchmark.parquet")["text"][
        0
    ].as_py()
    return {
        "original": (1, first, "en", "a", 1),
        "repeated row": (1, first, "en", "a", 1),
        "exact copy": (2, first.replace(" ", "  "), "en", "b", 1),
        "near copy": (3, replace_words(first, [50], ""), None, None, None),
        "leak": (4, f"{second} {benchmark_text}", "en", "a", 1),
        "junk": (5, "BUY!! NOW!! THE!! " * 50, "en", "a", 1),
        "long": (6, f"{third}\n" * 100, "en", "c", 1),
        "nameless": (None, fourth, "en", "b", 1),
        "null": (7, None, None, None, None),
        "empty": (8, "", "en", "a", 0),
    }


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("quality", {"junk", "null", "empty"}),
        ("exact_dedup", {"repeated row", "exact copy", "empty"}),
        ("near_dedup", {"repeated row", "exact copy", "near copy"}),
        ("decontamination", {"leak"}),
    ],
)
def test_filter_stage_drops_only_expected_rows(
    spark, larger_sample_dir, rows, stage, dropped
):
    docs = with_conflicting_columns(
        create_small_table(spark, list(rows.values()), DOCUMENT_SCHEMA)
    )
    filtered_df = STAGES[stage](spark, docs, larger_sample_dir)
    assert filtered_df.dtypes == docs.dtypes
    assert [
        row[:6] for row in collect_sorted_tuples(filtered_df)
    ] == sort_rows_null_safe((*rows[name], "mine") for name in rows.keys() - dropped)


def test_mix_word_counts_follow_source_weights(spark, larger_sample_dir, rows):
    docs = with_conflicting_columns(
        create_small_table(spark, list(rows.values()), DOCUMENT_SCHEMA)
    )
    words = {
        doc_id: brute_force.split_words(text) for doc_id, text, *_ in rows.values()
    }
    source_word_counts = Counter()
    for chunk in STAGES["mixing"](spark, docs, larger_sample_dir).collect():
        assert (
            brute_force.split_words(chunk.text)
            == words[chunk.doc_id][chunk.first_word :][: chunk.n_words]
        )
        assert (chunk.n_chars, chunk.size) == (len(chunk.text), "mine")
        source_word_counts[chunk.source] += chunk.n_words
    sources = ("a", "b", "c", None)
    sizes = [
        sum(len(words[row[0]]) for row in set(rows.values()) if row[3] == source)
        for source in sources
    ]
    targets = brute_force.compute_capped_targets(sizes, [1, 2, 3, 1], sum(sizes), 3)
    assert [source_word_counts[source] for source in sources] == pytest.approx(
        targets, rel=0.01
    )


def test_all_stages_handle_empty_input(spark, sample_dir):
    docs = create_small_table(spark, [], DOCUMENT_SCHEMA)
    for stage in STAGES.values():
        assert stage(spark, docs, sample_dir).collect() == []


def test_pipeline_output_is_deduplicated_and_decontaminated(spark, sample_dir):
    texts = read_texts(sample_dir)
    output_texts = {
        row.doc_id: texts[row.doc_id]
        for row in corpus_pipeline.run(spark, sample_dir).collect()
    }
    contaminated_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, sample_dir)
        .filter("contaminated")
        .collect()
    }
    assert len(output_texts) > 80 and not contaminated_ids & output_texts.keys()
    assert all(
        is_kept
        for *_, is_kept in brute_force.near_duplicate_groups(output_texts, 5, 0.8)
    )
