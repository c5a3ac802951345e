import random

import numpy as np
import pytest
import xxhash

from kithscope.llm import queries, simhash
from kithscope.llm.components import label_connected_components
from kithscope.plans.shapes import create_local_df
from kithscope.plans.workspace import materialize
from tests.llm import samples
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, without_broadcasts


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            component_by_node |= dict.fromkeys(
                merged := component_by_node[a] | component_by_node[b], merged
            )
    return set(component_by_node.values())


def reference_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    edges = [
        (i, j)
        for i, a in enumerate(fingerprints)
        for j, b in enumerate(fingerprints[:i])
        if (a ^ b).bit_count() <= 2
    ]
    return [
        (
            rows[i][0],
            fingerprints[i],
            min(
                (rows[j][0] for j in component if rows[j][0] is not None), default=None
            ),
        )
        for component in reference_components(range(len(rows)), edges)
        for i in component
    ]


@pytest.mark.parametrize(
    ("segments", "distance"), [(8, 2), (16, 2), (32, 2), (5, 3), (16, 1), (1, 4)]
)
def test_grid_finds_exact_pairs_within_hamming_distance_with_skewed_cells(
    spark, segments, distance
):
    rng, fingerprints = random.Random(segments), set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]:
        for _ in range(80):
            flipped = centre ^ sum(
                1 << bit
                for bit in rng.sample([*range(10), *range(56, 64)], rng.randint(0, 4))
            )
            fingerprints.add(flipped - (flipped >> 63 << 64))
    expected = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= distance
    ]
    grid = simhash.Grid(segments, distance)
    candidates_df = materialize(
        grid.meetings(
            create_local_df(
                spark, [(value,) for value in fingerprints], "fingerprint long"
            )
        )
    )
    assert_rows_equal(grid.links(candidates_df, tile_points=4), expected)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark):
    rng = random.Random(0)
    centre = rng.getrandbits(63)
    variable_bits = rng.sample(range(63), 24)
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(3, 8)))
        for _ in range(5000)
    }
    fingerprints_df = create_local_df(
        spark, [(value,) for value in cluster], "fingerprint long"
    )
    [num_comparisons] = (
        simhash.Grid(simhash.SEGMENTS, 2)
        .meetings(fingerprints_df)
        .selectExpr("sum(visitors)")
        .first()
    )
    assert num_comparisons < 0.01 * len(cluster) ** 2


def test_connected_components_of_long_chains_across_small_blocks(spark):
    nodes = random.Random(0).sample(range(-(10**15), 10**15), 400)
    edges = [(a, b) for n, (a, b) in enumerate(zip(nodes, nodes[1:])) if n % 150 != 140]
    labels = label_connected_components(
        create_local_df(spark, edges, "a long, b long"), links_per_block=60
    ).collect()
    actual = {
        frozenset(node for node, node_label in labels if node_label == label)
        for _, label in labels
    }
    assert actual == reference_components(nodes, edges)


def test_edge_case_rows_and_near_duplicates(spark):
    rows = [
        *make_edge_case_rows(),
        (None, "only without an id"),
        *((100 + n, f"{generate_text(7, 3000)} w{n} v{n}") for n in range(30)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    expected = reference_groups(rows)
    assert (
        len(
            {
                fingerprint
                for doc_id, fingerprint, component_id in expected
                if component_id == 100
            }
        )
        > 1
    )
    actual = simhash.find_near_duplicate_groups(docs).collect()
    assert_rows_equal(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual],
        expected,
    )

    samples.assert_conflicting_columns_preserved(
        deduped_rows := simhash.drop_near_duplicates(docs).collect()
    )
    assert_rows_equal(
        [row[:1] for row in deduped_rows],
        [
            (doc_id,)
            for doc_id, _, component_id in set(expected)
            if doc_id == component_id
        ],
    )


def test_drop_near_duplicates_shuffles_documents_and_retained_ids_once_each(
    spark, small_dir
):
    with without_broadcasts(spark):
        deduped_df = simhash.drop_near_duplicates(
            queries.read(spark, small_dir, "documents")
        )
        assert (
            deduped_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
            == 2
        )


def test_empty_input(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_near_duplicates_query_matches_reference(spark, medium_dir):
    expected = reference_groups(
        read_parquet_rows(medium_dir, "documents", "doc_id", "text")
    )
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    ]
    assert_rows_equal(queries.near_duplicates(spark, medium_dir), expected_hex)
