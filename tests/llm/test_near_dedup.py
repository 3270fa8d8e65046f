"""Tests for near-duplicate detection and its building blocks against an all-pairs brute-force reference."""

import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    random_text,
    replace_words,
    read_texts,
    collect_sorted_tuples,
)
from tillhouse.llm import components, queries
from tillhouse.llm.minhash import (
    ShingleSets,
    SimilaritySettings,
    prune_candidates,
    sketch,
)
from tillhouse.llm.near_dedup import find_near_duplicates
from tillhouse.operators.frames import create_small_table


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force.near_duplicate_groups(read_texts(sample_dir), 3, 0.85)
    assert (
        set(collect_sorted_tuples(queries.near_duplicate_groups(spark, sample_dir)))
        == expected
    )


def test_groups_larger_than_block_size_match_brute_force(strained_spark):
    rng = random.Random(4)
    base_text = random_text(100, "base")
    chain_words = random_text(400, "chain").split()
    edits = [sorted(rng.sample(range(5, 100, 6), 4)) for _ in range(150)]
    texts = [replace_words(base_text, positions, "") for positions in edits] + [
        " ".join(chain_words[5 * n :][:80]) for n in range(50)
    ]
    texts_by_id = dict(
        zip(rng.sample(range(-500, 500), 260), texts + [texts[0].upper()] * 60)
    )
    expected = brute_force.near_duplicate_groups(texts_by_id, 3, 0.85)
    assert 5 < sum(is_kept for *_, is_kept in expected) < 100
    result_df = find_near_duplicates(
        documents(strained_spark, texts_by_id.items()),
        SimilaritySettings(3, 0.85),
        block_bytes=60_000,
    )
    assert set(collect_sorted_tuples(result_df)) == expected


def test_handles_edge_case_documents(spark):
    long_text = random_text(50_000, 1)
    words = random_text(14, 2).split()
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b"),
        (5, "A\tB"),
        (6, "a"),
        (7, "É"),
        (8, "é"),
        (None, "a b"),
    ]
    rows += [
        (9, " ".join(words)),
        (10, " ".join(words[:12])),
        (11, " ".join(words[3:])),
    ]
    rows += [
        (12, long_text),
        (13, replace_words(long_text, range(0, 50_000, 100), "")),
        (14, long_text[:200_000]),
        (14, long_text[:200_000]),
    ]
    rows += [(15, "a"), (15, "nothing like any other text here")]
    assert collect_sorted_tuples(find_near_duplicates(documents(spark, rows))) == [
        *((doc_id, 0, doc_id, True) for doc_id in (1, 2, 3)),
        (4, 1, 4, True),
        (5, 1, 4, False),
        *((doc_id, 1, doc_id, True) for doc_id in (6, 7, 8)),
        (9, 10, 9, True),
        (10, 8, 9, False),
        (11, 7, 11, True),
        (12, 49_996, 12, True),
        (13, 49_996, 12, False),
        (14, len(long_text[:200_000].split()) - 4, 14, True),
        (15, 2, 6, False),
        (None, 1, None, True),
    ]


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_pruning_starts_where_posterior_tail_falls_below_miss_probability():
    settings = SimilaritySettings(miss_probability=1e-3)
    grid = np.linspace(0, 1, 200_001)
    for batch, min_matches in enumerate(settings.fewest_matches(), start=1):
        densities = [
            grid**m * (1 - grid) ** (batch * settings.batch_size - m)
            for m in (min_matches - 1, min_matches)
        ]
        pruned_tail, retained_tail = (
            density[grid >= settings.threshold].sum() / density.sum()
            for density in densities
        )
        assert pruned_tail < settings.miss_probability <= retained_tail
    assert (
        1 - settings.threshold**settings.band_rows
    ) ** settings.n_bands <= settings.miss_probability


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    settings = SimilaritySettings(shingle_words=1)
    words = [f"w{i}" for i in range(100)]
    texts = [words] + [
        random.Random(seed).sample(words, 80 if seed < 200 else 45)
        for seed in range(400)
    ]
    signatures = [
        list(doc_sketch[3])
        for doc_sketch in sketch(settings, [" ".join(text).encode() for text in texts])
    ]
    batches = (
        np.array(signatures).reshape(len(texts), settings.n_batches, -1).swapaxes(0, 1)
    )
    assert sorted(
        prune_candidates(batches, 0, np.arange(1, 401), settings.fewest_matches())
    ) == list(range(1, 201))


def test_shingle_sets_distinguish_shingles_that_overflow_one_integer():
    texts = [
        random_text(3_000, 1),
        replace_words(random_text(3_000, 1), [0], ""),
        random_text(3_000, 1),
    ]
    shingle_sets = ShingleSets(
        [text.encode() for text in texts],
        SimilaritySettings(shingle_words=13, threshold=1.0),
    )
    assert shingle_sets.are_similar(0, np.array([1, 2])).tolist() == [False, True]
    with pytest.raises(ValueError, match="threshold"):
        SimilaritySettings(threshold=0)


def test_connected_components_handles_chains_hubs_and_self_loops(
    strained_spark, monkeypatch
):
    monkeypatch.setattr(components, "_LINKS_AT_ONCE", 10)
    ids = random.Random(5).sample(range(-300, 300), 600)
    edges = [
        *zip(ids[:150], ids[1:151]),
        *((max(ids[200:500]), leaf) for leaf in ids[200:500]),
        (ids[550], ids[551]),
    ]
    result_df = components.connected_components(
        create_small_table(strained_spark, edges * 2, "a long, b long")
    )
    assert collect_sorted_tuples(result_df) == sorted(
        pair
        for pair in brute_force.find_components(ids, edges).items()
        if pair[0] != pair[1]
    )
