"""Tests for graph algorithms on worst-case topologies: hubs, stars and long chains."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from kithscope.operators.graph import (
    cohesion,
    hubs,
    influence,
    kernels,
    neighbours,
    overlap,
    similarity,
)
from kithscope.plans import skew, two_step, workspace
from kithscope.queries import graph
from kithscope.queries.catalogue import get_reference_sql
from kithscope.session import spark_settings
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_follows_df,
    write_dataset,
)


@pytest.fixture(scope="module", params=[1, 2])
def hub_dir(request, tmp_path_factory) -> str:
    """Write a skewed graph of 60 users, with six connected to most others and two connected to all."""
    rng = random.Random(request.param)
    users = range(60)
    edge_probs = [1.0, 1.0, 0.8, 0.7, 0.6, 0.6, 0.5, 0.5, *[0.04] * 52]
    rng.shuffle(edge_probs)
    edges = [
        (a, b)
        for a in users
        for b in users
        if rng.random() < max(edge_probs[a], 0.8 * edge_probs[b])
    ]
    return write_dataset(
        tmp_path_factory.mktemp("hubs"),
        follow_edges=[(n, *edge, n, None) for n, edge in enumerate(edges)],
        activity_log=[(n, *edge, "viewed", n) for n, edge in enumerate(edges)],
    )


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
@pytest.mark.parametrize(
    "query",
    [graph.co_visited_pages, graph.follow_suggestions, graph.approx_similar_users],
)
def test_skew_handling_matches_reference_sql(
    spark, hub_dir, monkeypatch, query, broadcast_limit
):
    monkeypatch.setattr(two_step, "TILE_ROWS", 7)
    monkeypatch.setattr(overlap, "MOST_LISTED", 15)
    monkeypatch.setattr(hubs, "BLOCK_ROWS", 9)
    monkeypatch.setattr(similarity, "PAIRS_PER_FOLLOW", 0)
    monkeypatch.setattr(skew, "HOT_SHARE_BOUNDS", (0.05, 0.05))
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    with spark_settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit, **small_batch_conf},
    ):
        assert_matches_sql(query(spark, hub_dir), get_reference_sql(query), hub_dir)


@pytest.mark.parametrize("n_hubs", [64, 200])
@pytest.mark.parametrize("query", [graph.co_visited_pages, graph.follow_suggestions])
def test_graph_with_many_hubs_matches_reference_sql(
    spark, tmp_path, monkeypatch, query, n_hubs
):
    monkeypatch.setattr(overlap, "MOST_LISTED", 40)
    monkeypatch.setattr(hubs, "BLOCK_ROWS", 150)
    rng, users = random.Random(n_hubs), range(400)
    edges = [
        (a, b)
        for a in users
        for b in users
        if rng.random() < (0.3 if a < n_hubs else 0.03)
    ]
    data_dir = write_dataset(
        tmp_path,
        follow_edges=[(n, *edge, n, None) for n, edge in enumerate(edges)],
        activity_log=[(n, *edge, "viewed", n) for n, edge in enumerate(edges)],
    )
    assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)


def record_join_sizes(monkeypatch, module) -> list[int]:
    """Record the output row count of every many-to-many join that a module performs."""
    join_sizes = []

    def paths_spy(*args):
        joined = two_step.paths(*args)
        join_sizes.append(joined.count())
        return joined

    monkeypatch.setattr(module, "paths", paths_spy)
    return join_sizes


def test_crawlers_visiting_random_pages_use_block_join_instead_of_self_join(
    spark, monkeypatch
):
    join_sizes = record_join_sizes(monkeypatch, hubs)
    visits = (
        spark.range(40 * 4000)
        .filter("hash(id) > 0")
        .selectExpr("id % 40 AS by_who", "id div 40 AS what_page")
    )
    assert neighbours.co_visited_pages(visits).count() == 5 * 4000
    assert 0 < sum(join_sizes) <= 2 * visits.count()


def test_join_size_is_linear_when_users_follow_only_popular_accounts(
    spark, monkeypatch
):
    join_sizes = record_join_sizes(monkeypatch, similarity)
    follows = spark.range(8 * 20_000).selectExpr(
        "id div 8 AS id1", "-1 - pmod(hash(id), 300) AS id2"
    )
    copied_follows = follows.filter("id1 = 0").withColumn("id1", lit(99_999))
    similar_pairs = similarity.similar_users(
        follows.union(copied_follows).withColumn("date_of_relation", lit(0))
    )
    assert_rows_equal(
        similar_pairs.filter("similarity = 1").select("a_id", "b_id"), [(0, 99_999)]
    )
    assert join_sizes[0] < 12 * follows.count()


def test_account_following_everyone_back_does_not_cause_join_explosion(spark):
    followers = spark.range(1, 100_001)
    follows = followers.selectExpr(
        "id AS id1", "0L AS id2", "0 AS date_of_relation"
    ).union(followers.selectExpr("0", "id", "0"))
    suggestion_counts = (
        neighbours.follow_suggestions(follows).groupBy("suggested_id").count()
    )
    assert_rows_equal(suggestion_counts, [*[(n, 99_999) for n in range(1, 6)], (6, 5)])


def test_crawlers_visiting_every_page_do_not_cause_join_explosion(spark):
    visits = spark.range(300_000).selectExpr(
        "id % 3 AS by_who", "id div 3 AS what_page"
    )
    related_counts = (
        neighbours.co_visited_pages(visits).groupBy("other_page", "similarity").count()
    )
    assert_rows_equal(
        related_counts, [*[(n, 1.0, 99_999) for n in range(5)], (5, 1.0, 5)]
    )


def test_packed_lists_round_trip_and_compress_small_id_deltas():
    lists = [
        [(-(2**63), 1), (-1, 128), (2**63 - 1, 0)],
        [],
        [(10**12 + 200 * n, n) for n in range(100)],
        [],
    ]
    packed = kernels.pack_lists(
        pa.array(lists, pa.list_(pa.struct({"id": pa.int64(), "size": pa.int64()})))
    )
    assert len(packed[2].as_py()) < 310
    for offset in range(len(lists) + 1):
        row_indices, fields = kernels.unpack_lists(
            pa.concat_arrays([packed, pa.nulls(1, pa.binary())])[offset:], 2
        )
        assert list(zip(row_indices, *fields)) == [
            (n, *record)
            for n, records in enumerate(lists[offset:])
            for record in records
        ]


def record_materialized_plans(monkeypatch) -> list[str]:
    plans = []

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return workspace.materialize(df)

    monkeypatch.setattr(overlap, "materialize", materialize_spy)
    return plans


def test_partitions_are_sized_by_path_count_regardless_of_input_compression(
    spark, monkeypatch
):
    plans = record_materialized_plans(monkeypatch)
    columns = (
        "id div 200 AS id1",
        "(id div 200 + id % 200 + 1) % 500 AS id2",
        "0 AS date_of_relation",
    )
    top_suggestions = neighbours.follow_suggestions(
        spark.range(500 * 200).selectExpr(*columns), k=1
    )
    assert_rows_equal(
        top_suggestions, [(user, 1, (user + 201) % 500, 200) for user in range(500)]
    )
    [num_partitions] = re.findall(
        r"hashpartitioning\(origin.*, (\d+)\), REPARTITION_BY_NUM", "".join(plans)
    )
    assert 500 * 200 * 200 / int(num_partitions) < 1_100_000


def test_candidate_pairs_are_pruned_for_page_visited_by_all_users(spark, monkeypatch):
    emitted_count = spark.sparkContext.accumulator(0)
    original_kernel = kernels.contenders

    def kernel_spy(batches, **kwargs):
        for pairs in original_kernel(batches, **kwargs):
            emitted_count.add(len(pairs))
            yield pairs

    monkeypatch.setattr(kernels, "contenders", kernel_spy)
    visits = spark.range(3000).selectExpr(
        "id AS by_who", "explode(array(-1L, id div 3, id + 5000)) AS what_page"
    )
    hot_page_rows = [(-1, page + 1, page, 3, 0.001) for page in range(5)]
    assert_rows_equal(
        neighbours.co_visited_pages(visits),
        [*hot_page_rows, *[(n, 1, -1, 3, 0.001) for n in range(1000)]],
    )
    assert 1000 < emitted_count.value < 1200


def test_long_chain_of_mutual_follows_is_one_connected_component(spark):
    chain = [(n, n + 1) for n in range(499)]
    follows = make_follows_df(
        spark, [*chain, *[(b, a) for a, b in chain], (499, 900), (900, 901), (901, 900)]
    )
    assert_rows_equal(
        cohesion.friend_groups(follows),
        [*[(n, 0, 500) for n in range(500)], (900, 900, 2), (901, 900, 2)],
    )


def test_iterative_jobs_clean_up_intermediate_tables(spark):
    scratch_dir = Path(workspace.new_scratch_path(spark).removeprefix("file:")).parent
    follows = make_follows_df(spark, [(1, 2), (2, 1), (2, 3), (3, 2)])
    remaining_table_counts = []
    for job in (influence.influence_rank, cohesion.follow_communities):
        for iterations in (1, 4):
            existing_paths = set(scratch_dir.iterdir())
            assert job(follows, iterations).count() == 3
            remaining_table_counts.append(
                len(set(scratch_dir.iterdir()) - existing_paths)
            )
    assert remaining_table_counts == [2, 2, 1, 1]


def test_reach_has_no_hop_limit(spark):
    follows = make_follows_df(spark, [(n + 1, n) for n in range(30)])
    assert_rows_equal(
        influence.follower_reach_hops(follows),
        [(0, 0, None), *[(n, n, n - 1) for n in range(1, 31)]],
    )
