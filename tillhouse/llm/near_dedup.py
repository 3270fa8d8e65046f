"""Near-duplicate detection using MinHash LSH, Bayesian candidate pruning and verification on full shingle sets.

Documents that share an LSH band fall into the same bucket. A skewed bucket may hold a third of the corpus, so candidate
pairs are never materialized as rows. Instead, documents are packed into blocks of bounded size. Each task processes a
tile (one block or a pair of blocks), compares the documents that share a band, and emits at most a spanning forest.

1. Documents with identical shingle sets are collapsed into one node.
2. Nodes that share buckets are co-located, and each block is compared with the leader (smallest node) of each of its
   buckets. This linear pass resolves small clusters, and connects a large one if its members are similar.
3. Buckets that still span multiple components and blocks are resolved exactly: blocks with nodes outside the bucket's
   largest component are compared with all of the bucket's blocks. Bucket size is never capped, and a candidate pair
   is skipped only if it is already known to be connected.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import alias_all
from tillhouse.llm.components import connected_components
from tillhouse.llm.minhash import (
    SKETCH_SCHEMA,
    ShingleSets,
    SimilaritySettings,
    prune_candidates,
    sketch,
)
from tillhouse.llm.tasks import map_text_batches, short_lived_shuffles, text_or_empty
from tillhouse.operators.frames import union_all
from tillhouse.operators.lookup import Traffic, lookup_join, get_shuffle_partitions
from tillhouse.operators.ordering import with_running_totals
from tillhouse.sources.scratch import materialize, release

BLOCK_BYTES = 4 << 20

# Per-node overhead added to the text size. This also bounds the number of nodes per block.
_NODE_BYTES = 4_096


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster documents by shingle-set similarity and mark the smallest id in each connected component as kept.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``. Text is split on ASCII whitespace, and ASCII
    letters are lowercased. The similarity threshold is inclusive.

    Null text or text without words has an empty shingle set and matches nothing. Long text is not truncated. Rows
    with the same id are treated as one document, which can match on any of its texts and reports the size of its
    largest set. Rows with a null id also form one document, which matches nothing, has a null component and is kept.
    Other columns are ignored, and empty input produces empty output.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    sketched = texts.select(
        "doc_id",
        (F.octet_length("text").cast("long") + _NODE_BYTES).alias("weight"),
        map_text_batches(texts, partial(sketch, similarity), SKETCH_SCHEMA).alias(
            "sketch"
        ),
        F.xxhash64("text").alias("text_hash"),
    )
    with short_lived_shuffles(documents.sparkSession):
        sketches = materialize(
            sketched.select("doc_id", "text_hash", "weight", "sketch.*")
        )
        valid_sketches = sketches.filter(
            (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
        )
        roots = _find_component_roots(valid_sketches, texts, similarity, block_bytes)
        shingle_counts = sketches.groupBy("doc_id").agg(
            F.max("n_shingles").alias("n_shingles")
        )
        clusters = materialize(
            shingle_counts.join(
                roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
            ).select(
                "doc_id",
                "n_shingles",
                *alias_all(
                    component_id=F.nvl("root", "doc_id"), kept=F.col("root").isNull()
                ),
            )
        )
    release(sketches, roots)
    return clusters


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return one row per cluster from ``find_near_duplicates``, preserving all columns.

    If several rows share the retained id, the one that sorts first when cast to a string is kept. Rows with a null id
    are retained, with exact duplicates removed.
    """
    duplicates = find_near_duplicates(documents, similarity).filter(~F.col("kept"))
    fallback_key = F.when(
        F.col("doc_id").isNull(), F.sha2(F.struct("*").cast("string"), 256)
    )
    rows = documents.select(
        *alias_all(
            key=F.nvl(F.col("doc_id").cast("string"), fallback_key), row=F.struct("*")
        )
    )
    retained = rows.join(
        duplicates.select(F.col("doc_id").cast("string").alias("key")),
        "key",
        "left_anti",
    )
    return (
        retained.groupBy("key")
        .agg(F.min_by("row", F.col("row").cast("string")).alias("row"))
        .select("row.*")
    )


def _find_component_roots(
    sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
    block_bytes: int,
) -> DataFrame:
    """Compute the connected components of the similarity graph over the sketched documents."""
    representative = F.min(
        F.struct(
            F.col("doc_id").alias("node"), "text_hash", "weight", "bands", "signature"
        )
    )
    nodes = materialize(
        sketches.groupBy("fingerprint")
        .agg(representative.alias("first"))
        .select("fingerprint", "first.*")
    )
    exact_match_edges = lookup_join(
        sketches.select("fingerprint", F.col("doc_id").alias("other")),
        nodes.select("fingerprint", "node"),
        "fingerprint",
        "inner",
        spread_by="other",
    ).select("node", "other")

    node_buckets = nodes.select("node", "weight", F.explode("bands").alias("bucket"))
    traffic = Traffic(node_buckets, ["bucket"])
    buckets = (
        node_buckets.groupBy("bucket")
        .agg(*alias_all(leader=F.min("node"), size=F.count("*")))
        .filter(F.col("size") > 1)
    )
    members = materialize(
        lookup_join(
            node_buckets, buckets.drop("size"), "bucket", "inner", "node", traffic
        )
    )

    node_leaders = members.groupBy("node").agg(
        *alias_all(
            home=F.min("leader"),
            weight=F.max("weight"),
            leaders=F.collect_set("leader"),
        )
    )
    node_blocks = materialize(
        _assign_blocks(node_leaders, ["home", "node"], block_bytes)
    )
    node_texts = texts.select(
        *alias_all(
            node="doc_id",
            text_hash=F.xxhash64("text"),
            text=F.col("text").cast("binary"),
        )
    )
    candidate_nodes = nodes.join(node_blocks, "node", "left_semi").join(
        node_texts, ["node", "text_hash"]
    )
    candidates = materialize(
        candidate_nodes.select("node", "bands", "signature", "text")
    )

    block_nodes = node_blocks.select(
        "block", F.explode(F.array_append("leaders", F.col("node"))).alias("node")
    ).distinct()
    tile_assignments = block_nodes.select(
        "node",
        *alias_all(
            first_block="block", second_block="block", side="node", component="node"
        ),
    )
    roots = connected_components(
        _verify_candidate_links(tile_assignments, candidates, similarity)
    )

    tile_assignments = _assign_remaining_tiles(
        members, node_blocks, roots, traffic, block_bytes
    )
    edges = [
        exact_match_edges,
        roots.withColumnRenamed("root", "other"),
        _verify_candidate_links(tile_assignments, candidates, similarity),
    ]
    final_roots = connected_components(union_all(edges))
    release(nodes, members, node_blocks, candidates, roots, tile_assignments)
    return final_roots


def _assign_blocks(
    nodes: DataFrame, order_by: Sequence[str], block_bytes: int
) -> DataFrame:
    """Add a ``block`` index based on each node's starting offset in the running total of ``weight``."""
    start_offset = F.col("running_weight") - F.col("weight")
    return with_running_totals(nodes, order_by, ["weight"]).select(
        *nodes.columns, F.floor(start_offset / block_bytes).alias("block")
    )


def _assign_remaining_tiles(
    members: DataFrame,
    node_blocks: DataFrame,
    roots: DataFrame,
    traffic: Traffic,
    block_bytes: int,
) -> DataFrame:
    """Materialize tile assignments covering every same-bucket pair that is not yet connected or compared."""
    node_states = node_blocks.join(roots, "node", "left").select(
        "node", "block", F.nvl("root", "node").alias("component")
    )
    # Each leader has already been compared with every node in its bucket.
    non_leaders = members.filter(F.col("node") != F.col("leader")).join(
        node_states, "node"
    )
    component_stats = non_leaders.groupBy("bucket", "component").agg(
        *alias_all(
            size=F.count("*"), first_block=F.min("block"), last_block=F.max("block")
        )
    )
    is_unresolved = (F.count("*") > 1) & (F.min("first_block") < F.max("last_block"))
    largest_component = F.min(F.struct(-F.col("size"), "component"))["component"]
    unresolved_buckets = (
        component_stats.groupBy("bucket")
        .agg(*alias_all(is_open=is_unresolved, main=largest_component))
        .filter("is_open")
        .drop("is_open")
    )
    pending = materialize(
        lookup_join(
            non_leaders.drop("block", "leader"),
            unresolved_buckets,
            "bucket",
            "inner",
            "node",
            traffic,
        )
    )

    # Pack by component so that the outliers (nodes outside a bucket's largest component) occupy few blocks.
    pending_nodes = pending.groupBy("node", "component").agg(
        *alias_all(home=F.min("main"), weight=F.max("weight"))
    )
    blocks = _assign_blocks(
        pending_nodes, ["home", "component", "node"], block_bytes
    ).select("node", "block")
    is_outlier = F.col("component") != F.col("main")
    assigned = pending.join(blocks, "node").select(
        "bucket", "node", "component", "block", is_outlier.alias("is_stray")
    )
    bucket_blocks = assigned.groupBy("bucket", F.col("block").alias("met")).agg(
        F.bool_or("is_stray").alias("has_strays")
    )
    comparisons = union_all(
        lookup_join(
            probe_nodes,
            target_blocks.drop("has_strays"),
            "bucket",
            "inner",
            "node",
            traffic,
        )
        for probe_nodes, target_blocks in (
            (assigned.filter("is_stray"), bucket_blocks),
            (assigned.filter(~F.col("is_stray")), bucket_blocks.filter("has_strays")),
        )
    )
    side = F.when(F.col("block") == F.col("met"), F.col("node")).otherwise(
        F.col("block")
    )
    tile_cols = alias_all(
        first_block=F.least("block", "met"),
        second_block=F.greatest("block", "met"),
        side=side,
    )
    tile_assignments = materialize(
        comparisons.select("node", *tile_cols, "component").distinct()
    )
    release(pending)
    return tile_assignments


def _verify_candidate_links(
    tile_assignments: DataFrame, candidates: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return verified edges between components. Within a tile, nodes are compared only if their ``side`` differs."""
    min_matches = similarity.fewest_matches()

    def find_links(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, similarity, min_matches)

    tile_keys = ("first_block", "second_block")
    partitioned = tile_assignments.join(candidates, "node").repartition(
        get_shuffle_partitions(tile_assignments.sparkSession), *tile_keys
    )
    return partitioned.groupBy(*tile_keys).applyInArrow(
        find_links, "node long, other long"
    )


def _find_tile_links(
    tile: pa.Table, similarity: SimilaritySettings, min_matches: Sequence[int]
) -> pa.Table:
    components = tile["component"].to_numpy()
    sides = tile["side"].to_numpy()
    bands = (
        tile["bands"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(tile), -1)
        .T.copy()
    )
    signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint8)
    signatures = (
        signatures.reshape(len(tile), similarity.n_batches, -1).swapaxes(0, 1).copy()
    )

    candidates_by_row = {}
    needs_verification = np.zeros(len(tile), bool)
    for row in range(1, len(tile)):
        is_eligible = (components[:row] != components[row]) & (
            sides[:row] != sides[row]
        )
        band_matches = np.flatnonzero(
            is_eligible & (bands[:, :row] == bands[:, row, None]).any(axis=0)
        )
        if len(
            candidates := prune_candidates(signatures, row, band_matches, min_matches)
        ):
            candidates_by_row[row] = candidates
            needs_verification[row] = needs_verification[candidates] = True

    merged = components.copy()
    if candidates_by_row:
        shingle_sets = ShingleSets(
            tile["text"].filter(needs_verification).to_pylist(), similarity
        )
        set_index = np.cumsum(needs_verification) - 1
        for row, candidates in candidates_by_row.items():
            # Verify in growing batches, since one confirmed edge usually makes the remaining candidates redundant.
            batch_size = 1
            while len(candidates := candidates[merged[candidates] != merged[row]]):
                batch = candidates[:batch_size]
                candidates = candidates[batch_size:]
                batch_size = batch_size * 8
                if len(
                    matches := batch[
                        shingle_sets.are_similar(set_index[row], set_index[batch])
                    ]
                ):
                    ids_to_merge = np.append(merged[matches], merged[row])
                    merged[np.isin(merged, ids_to_merge)] = ids_to_merge.min()
    return pa.table(
        {
            "node": components[merged != components],
            "other": merged[merged != components],
        }
    )
