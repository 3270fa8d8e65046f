"""Test block allocation and per-source targets against sequential apportionment and water-filling references."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import compute_capped_targets, apportion_seats, split_words
from tests.llm.corpora import (
    read_texts,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tillhouse.llm import mixing, queries
from tillhouse.llm.mixing import MixSettings, cyclic_weights, plan_mix
from tillhouse.operators.frames import create_small_table

SOURCES = ("B", "a", "é", "😀", None)
LENGTHS = ([400, 0, 350, 90, *[7] * 40], [60, 61], [3], [150, 20], [33, 1])


def make_corpus_df(spark, rows):
    return with_conflicting_columns(
        create_small_table(spark, rows, "doc_id long, source string, text string")
    )


def test_blocks_are_allocated_by_highest_quotient_and_filled(
    strained_spark, monkeypatch
):
    monkeypatch.setattr(mixing, "_NUMBERS_PER_TASK", 16)
    doc_specs = [
        (source, length)
        for source, lengths in zip(SOURCES, LENGTHS)
        for length in lengths
    ]
    docs = make_corpus_df(
        strained_spark,
        [
            (doc_id, source, " w\n" * length)
            for doc_id, (source, length) in enumerate(doc_specs)
        ],
    )
    settings = MixSettings(block_words=8, blocks_per_shard=25)
    mix = plan_mix(docs, cyclic_weights([1, 2, 3]), settings)
    plan_rows = mix.documents.collect()
    sizes = list(map(sum, LENGTHS))

    targets = compute_capped_targets(sizes, [1, 2, 3, 1, 2], sum(sizes), 3)
    assert {row.source: row.target for row in plan_rows} == pytest.approx(
        dict(zip(SOURCES, targets))
    )
    block_sources = [
        SOURCES[i]
        for i in apportion_seats(
            targets, [-(-3 * size // 8) for size in sizes], round(sum(sizes) / 8)
        )
    ]
    expected_quotas = Counter(
        (block // 25, source) for block, source in enumerate(block_sources)
    )
    assert {
        (shard, source): blocks for shard, source, blocks in mix.quotas.collect()
    } == expected_quotas

    words_per_block = Counter()
    usage_counts = Counter()
    for row in plan_rows:
        assert row.taken == sum(chunk.n_words for chunk in row.pieces) <= 3 * row.size
        for shard, slot, epoch, start, n_words in row.pieces:
            assert (
                block_sources[25 * shard + slot] == row.source
                and start + n_words <= row.size
            )
            words_per_block[25 * shard + slot] += n_words
            usage_counts.update(
                (row.doc_id, epoch, position)
                for position in range(start, start + n_words)
            )
    assert set(usage_counts.values()) == {1} and len(words_per_block) == len(
        block_sources
    )
    # Only the last block of an exhausted source can be partially filled.
    assert (
        max(
            Counter(
                block_sources[block]
                for block, word_count in words_per_block.items()
                if word_count != 8
            ).values()
        )
        == 1
    )
    assert collect_sorted_tuples(
        plan_mix(docs.repartition(5), cyclic_weights([1, 2, 3]), settings).documents
    ) == collect_sorted_tuples(mix.documents)


def test_query_approximates_targets_without_python_udfs(spark, sample_dir, all_plans):
    result = queries.source_mix(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas|Cartesian", all_plans(result))
    result_pdf = result.drop("pieces").toPandas()
    assert dict(zip(result_pdf.doc_id, result_pdf["size"])) == {
        doc_id: len(split_words(text))
        for doc_id, text in read_texts(sample_dir).items()
    }
    source_stats = result_pdf.groupby("source").agg(
        {"size": "sum", "target": "max", "taken": "sum"}
    )
    weights = [1 + index % 3 for index in range(len(source_stats))]
    assert list(source_stats.target) == pytest.approx(
        compute_capped_targets(
            list(source_stats["size"]), weights, result_pdf["size"].sum(), 3
        )
    )
    assert list(source_stats.taken) == pytest.approx(
        list(source_stats.target), rel=0.005
    )
    assert (result_pdf.taken <= 3 * result_pdf["size"]).all()


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", None),
        (2, "a", "x y"),
        (2, "a", "x y"),
        (None, "a", "z " * 200_000),
    ]
    rows += [(3, "empty", ""), (4, "no", "x")]
    mix = plan_mix(
        make_corpus_df(spark, rows),
        lambda source, _: F.when(source != "no", 1),
        MixSettings(share=9.0),
    )
    assert collect_sorted_tuples(
        mix.documents, ["doc_id", "size", "target", "taken"]
    ) == [
        (1, 0, 600_006, 0),
        (2, 2, 600_006, 6),
        (3, 0, 0, 0),
        (4, 1, 0, 0),
        (None, 200_000, 600_006, 600_000),
    ]


def test_empty_input_returns_empty_mix(spark):
    mix = plan_mix(make_corpus_df(spark, []), cyclic_weights([1]))
    assert mix.documents.collect() == mix.quotas.collect() == []
