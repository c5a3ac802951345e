import math

import numpy as np
import pytest

from kithscope.llm import pivot_search, queries
from kithscope.llm.pivot_search import PivotBlock, top_inner_products
from kithscope.plans.shapes import create_local_df
from tests.llm.samples import fetch_sql_rows, with_conflicting_columns
from tests.support import assert_rows_equal

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force(query_rows: list, candidate_rows: list, k: int) -> list[tuple]:
    def filter_valid(rows: list) -> list[tuple]:
        return [
            (vec_id, tuple(vector))
            for vec_id, vector in rows
            if None not in (vec_id, vector) and None not in vector
        ]

    results = []
    for query_id, query in set(filter_valid(query_rows)):
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in filter_valid(candidate_rows)
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


@pytest.mark.parametrize("spread", [2, 40_000, 900_000_000])
def test_matches_brute_force_across_blocks_with_ties_and_edge_case_rows(spark, spread):
    rows = list(
        enumerate(
            np.random.default_rng(spread)
            .integers(-spread, spread + 1, (300, 4))
            .tolist()
        )
    )
    rows += [
        (300, None),
        (301, [1, None, 2, 3]),
        (None, [1, 2, 3, 4]),
        (302, []),
        (303, [1]),
        (304, [1] * 9),
    ]
    rows += [rows[7], (8, [0, 0, 0, 0]), *((400 + n, rows[9][1]) for n in range(30))]
    query_rows = rows[:12] + rows[300:310]
    input_dfs = [
        with_conflicting_columns(create_local_df(spark, input_rows, VECTOR_SCHEMA))
        for input_rows in (query_rows, rows)
    ]
    assert_rows_equal(
        top_inner_products(*input_dfs, 7, pivots=6, block_rows=16),
        brute_force(query_rows, rows, 7),
    )


@pytest.mark.parametrize("rows", [[], [(1, [3, 4])], [(1, [3, 4]), (2, [-1, 0])]])
def test_fewer_than_k_candidates(spark, rows):
    vectors_df = create_local_df(spark, rows, VECTOR_SCHEMA)
    assert_rows_equal(
        top_inner_products(vectors_df, vectors_df, 5), brute_force(rows, rows, 5)
    )


def test_upper_bounds_hold_and_prune_most_clustered_candidates():
    rng = np.random.default_rng(0)
    centres = rng.choice([-100, 100], (40, 32))
    vectors = centres[np.arange(4000) % 40] + rng.integers(-5, 6, (4000, 32))
    distances = np.linalg.norm(vectors[:, None] - vectors[:40], axis=2).astype(
        np.float32
    )
    block = PivotBlock(np.arange(4000), vectors, distances, longest_query=32 * 105**2)
    for row in range(100, 120):
        scores = vectors @ vectors[row]
        result = block.search(row, vectors[row], distances[row], 10)
        assert (block.upper_bounds(vectors[row], distances[row]) >= scores).all()
        assert (
            result.scores.tolist() == sorted(np.delete(scores, row), reverse=True)[:10]
        )
        assert result.scored < 400


def test_prunes_most_blocks_of_clustered_vectors(spark, monkeypatch):
    original_reachable_tiles = pivot_search.reachable_tiles
    tile_counts = []

    def reachable_tiles_spy(*args):
        tile_counts.append((tiles_df := original_reachable_tiles(*args)).count())
        return tiles_df

    monkeypatch.setattr(pivot_search, "reachable_tiles", reachable_tiles_spy)
    rng = np.random.default_rng(0)
    vectors = rng.choice([-100, 100], (8, 16))[np.arange(800) % 8] + rng.integers(
        -5, 6, (800, 16)
    )
    vectors_df = create_local_df(
        spark, rows := list(enumerate(vectors.tolist())), VECTOR_SCHEMA
    )
    assert_rows_equal(
        top_inner_products(vectors_df, vectors_df, 3, pivots=9, block_rows=50),
        brute_force(rows, rows, 3),
    )
    assert tile_counts[0] < 16 * 16 / 3


def test_nearest_vectors_query_matches_reference_sql(spark, medium_dir):
    expected = fetch_sql_rows(queries.NEAREST_VECTORS_SQL, medium_dir, "embeddings")
    assert_rows_equal(queries.nearest_vectors(spark, medium_dir), expected)


def test_nearest_vectors_query_floors_components_and_skips_non_finite_vectors(
    spark, tmp_path
):
    rows = [
        (0, [0.5, -0.01]),
        (1, [1.0, 1.0]),
        (2, [math.nan, 1.0]),
        (20, [math.inf, 1.0]),
        (3, [None, 1.0]),
    ]
    rows.append((4, None))
    create_local_df(spark, rows, "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert_rows_equal(
        queries.nearest_vectors(spark, str(tmp_path)), [(0, 1, 1, 32 * 64 - 64)]
    )
