"""Connected components of a large graph, using per-partition contraction and pointer jumping across partitions."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import alias_all
from tillhouse.operators.lookup import lookup_join
from tillhouse.sources.scratch import materialize, release

_LINKS_AT_ONCE = 1 << 19


def connected_components(links: DataFrame) -> DataFrame:
    """Return a materialized mapping from each non-root ``node`` to its ``root``, the smallest id in its component.

    ``links`` is an undirected edge list with two integer id columns. Self-loops and duplicate edges are allowed. Each
    iteration preserves the components and halves the path length to their roots, until every component is a star.
    """
    edge_cols = alias_all(
        node=F.greatest(*links.columns).cast("long"),
        root=F.least(*links.columns).cast("long"),
    )
    forest = _contract_links(
        links.select(*edge_cols).filter(F.col("node") > F.col("root"))
    )
    while not _is_star_forest(forest):
        parents = forest.groupBy(F.col("node").alias("parent")).agg(
            F.min("root").alias("root")
        )
        joined = lookup_join(
            forest.withColumnRenamed("root", "parent"),
            parents,
            "parent",
            spread_by="node",
        )
        forest, previous_forest = (
            _contract_links(
                joined.select("node", F.nvl("root", "parent").alias("root"))
            ),
            forest,
        )
        release(previous_forest)
    return forest


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node for each node from 0 to ``n_nodes - 1``, given the edges' endpoints."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _is_star_forest(forest: DataFrame) -> bool:
    """Return whether no node has multiple roots or appears as both a child and a root."""
    endpoints = forest.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "id")
    )
    node_stats = endpoints.groupBy("id").agg(
        *alias_all(links=F.count("*"), has_root=F.max("has_root"))
    )
    return node_stats.filter((F.col("has_root") == 1) & (F.col("links") > 1)).isEmpty()


def _contract_links(links: DataFrame) -> DataFrame:
    """Contract edges within each partition, then again after repartitioning by node.

    The map-side pass limits skew by reducing a high-degree node to one edge per task. Sorting first makes the output
    deterministic across task retries.
    """

    def contract_partitions(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions("node", "root").mapInArrow(
            _contract_batches, "node long, root long"
        )

    return materialize(
        contract_partitions(contract_partitions(links).repartition("node"))
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract bounded chunks of edges into stars. A chunk's last node carries over, as the next may hold its edges."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= _LINKS_AT_ONCE:
            stars = _build_star_links(buffered)
            yield stars[:-1]
            buffered = [stars[-1:]]
    if buffered:
        yield _build_star_links(buffered)


def _build_star_links(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [batch[column].to_numpy() for column in ("node", "root") for batch in batches]
    )
    ids, local_indices = np.unique(endpoints, return_inverse=True)
    roots = ids[find_local_roots(len(ids), *local_indices.reshape(2, -1))]
    return pa.record_batch({"node": ids[ids != roots], "root": roots[ids != roots]})
