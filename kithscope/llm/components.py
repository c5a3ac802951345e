"""Find the connected components of a bounded-degree graph by contracting it in blocks until no edges remain."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, pmod, xxhash64

from kithscope.llm.arrays import splitmix64
from kithscope.llm.corpus import prepare_workers
from kithscope.plans.skew import lookup_join
from kithscope.plans.workspace import materialize, materialize_counted, release

EDGES_PER_BLOCK = 500_000


def label_connected_components(
    edges: DataFrame, links_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return a materialized (node, label) table for the endpoints of the edges (a, b). Connected nodes share a label.

    Each iteration hash-partitions the nodes and their edges into blocks. A task merges the nodes connected within
    its block, so each node merges with at least its first neighbour in a per-iteration hash order, and even a long
    chain shrinks by a constant factor.
    """
    prepare_workers(edges.sparkSession)
    edges, num_edges = materialize_counted(edges)
    levels: list[DataFrame] = []
    while num_edges or not levels:
        labels = materialize(
            _merge_in_blocks(
                edges, max(1, math.ceil(num_edges / links_per_block)), len(levels)
            )
        )
        levels.append(labels)
        contracted, num_edges = materialize_counted(_contract_edges(edges, labels))
        release(edges)
        edges = contracted
    labels = levels.pop()
    for level_labels in reversed(levels):
        joined = lookup_join(
            level_labels, labels.toDF("label", "final"), "label", "left"
        )
        composed = materialize(
            joined.select("node", coalesce("final", "label").alias("label"))
        )
        release(level_labels, labels)
        labels = composed
    release(edges)
    return labels


def _merge_in_blocks(edges: DataFrame, num_blocks: int, seed: int) -> DataFrame:
    def label_block_nodes(block: pa.Table) -> pa.Table:
        ids = np.concatenate([block["node"].to_numpy(), block["other"].to_numpy()])
        _, first_idx, inverse = np.unique(
            splitmix64(ids.view(np.uint64), seed),
            return_index=True,
            return_inverse=True,
        )
        src, dst = np.split(inverse, 2)
        nodes = ids[first_idx]
        roots = _find_component_roots(src, dst, len(first_idx))
        src = np.unique(src)
        return pa.table({"node": nodes[src], "label": nodes[roots[src]]})

    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    partitioned = symmetric_edges.withColumn(
        "block", pmod(xxhash64("node", lit(seed)), lit(num_blocks))
    )
    return partitioned.groupBy("block").applyInArrow(
        label_block_nodes, "node long, label long"
    )


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Map each zero-based node to the smallest node in its component, using root hooking and pointer jumping."""
    parent = np.arange(num_nodes)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    return parent


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        edges.join(labels.toDF("a", "label_a"), "a")
        .join(labels.toDF("b", "label_b"), "b")
        .filter(col("label_a") != col("label_b"))
        .select(
            least("label_a", "label_b").alias("a"),
            greatest("label_a", "label_b").alias("b"),
        )
        .distinct()
    )
