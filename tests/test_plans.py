"""Tests for physical plans and the skew helpers that distribute hot keys across tasks."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    spark_partition_id,
)

from kithscope.operators import engagement, hobbies, pages, reciprocity, staleness
from kithscope.operators.clustering import results
from kithscope.operators.graph import influence
from kithscope.plans import skew, two_step, workspace
from kithscope.plans.ranking import get_top_k, with_running_totals
from kithscope.plans.shapes import create_local_df
from kithscope.queries import activity as activity_queries
from kithscope.queries.dataset import read, start
from kithscope.session import spark_settings
from kithscope.sources import files
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_follows_df,
    without_broadcasts,
)

NO_COALESCE_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"\bExchange\b", get_physical_plan(df)))


def largest_partition_share(df: DataFrame) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def tables(spark, small_dir):
    return read(spark, small_dir, "user_profiles", "follow_edges", "activity_log")


def test_scans_use_predicate_pushdown_and_column_pruning(tables):
    profiles, _, activity = tables
    assert "EqualTo(hobby,Swimming)" in get_physical_plan(
        hobbies.users_with_exact_hobby(profiles)
    )
    assert "GreaterThanOrEqual(action_time,997840)" in get_physical_plan(
        staleness.get_active_ids(activity)
    )
    assert "ReadSchema: struct<what_page:bigint>" in get_physical_plan(
        pages.count_page_visits(activity)
    )


def test_row_wise_transformations_do_not_shuffle(spark, small_dir, tables):
    assert count_shuffles(hobbies.users_with_hobby(tables[0])) == 0
    assert (
        count_shuffles(
            results.assignments(
                *read(spark, small_dir, "data_points"), start(spark, small_dir, "k400")
            )
        )
        == 0
    )


def test_top_k_limit_is_applied_before_shuffle(spark, tables):
    profiles, follows, activity = tables
    with without_broadcasts(spark):
        global_top_df = pages.top_pages_with_profiles(activity, profiles)
        assert (
            "TakeOrderedAndProject" in get_physical_plan(global_top_df)
            and count_shuffles(global_top_df) == 1
        )
    for group_top_df in (
        hobbies.top_followed_per_hobby(profiles, follows),
        pages.trending_pages(activity),
    ):
        assert re.search(r"WindowGroupLimit .*Partial", get_physical_plan(group_top_df))


def test_reports_avoid_python_udfs_and_cross_joins(tables):
    profiles, follows, activity = tables
    reports = [
        staleness.find_outdated_by_window(activity, profiles),
        reciprocity.one_way_same_region(follows, profiles),
        pages.view_follow_up_rate(activity),
        engagement.daily_active_users(activity),
    ]
    for report in reports:
        assert not re.search(
            "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(report)
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, how):
    facts = spark.range(3000).selectExpr(
        "id",
        "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN NULL WHEN 2 THEN -5 ELSE id END AS key",
    )
    dimension = spark.range(2000).selectExpr(
        "CAST(id AS int) AS key", "id * 2 AS value"
    )
    with without_broadcasts(spark):
        assert_rows_equal(
            skew.lookup_join(facts, dimension, "key", how),
            facts.join(dimension, "key", how).collect(),
        )


def test_lookup_join_distributes_identical_rows_across_partitions(spark):
    facts = spark.range(60_000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 0, id) AS id"
    )
    with without_broadcasts(spark), spark_settings(spark, NO_COALESCE_CONFIG):
        assert largest_partition_share(facts.join(spark.range(60_000), "id")) > 0.5
        assert (
            largest_partition_share(skew.lookup_join(facts, spark.range(60_000), "id"))
            < 0.2
        )


def test_repeated_lookup_does_not_reshuffle_cached_side(spark):
    edges = workspace.materialize(
        spark.range(400_000).selectExpr(
            "xxhash64(id) AS other", "if(id % 3 = 0, 0, id) AS id"
        )
    )
    with without_broadcasts(spark), spark_settings(
        spark, NO_COALESCE_CONFIG
    ), skew.RepeatedLookup(edges, "id") as edge_lookup:
        joined_df = edge_lookup.join(spark.range(400_000))
        plan_above_cache, _ = get_physical_plan(joined_df).split("InMemoryTableScan")
        assert "Exchange" not in plan_above_cache
        assert joined_df.count() == 400_000 and largest_partition_share(joined_df) < 0.3


def test_prefilter_uses_broadcast_join_for_small_key_set(spark):
    filtered_df = skew.prefilter_for_join(
        spark.range(5_000_000),
        create_local_df(spark, [(3,), (3,), (-1,)], "id bigint"),
        "id",
    )
    assert "BroadcastHashJoin" in get_physical_plan(filtered_df)
    assert_rows_equal(filtered_df, [(3,)])


def test_paths_through_hot_key_are_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(two_step, "TILE_ROWS", 50)
    left, right = (
        spark.range(20_000).selectExpr(
            f"id AS {endpoint}", "if(id < 500, 0, id) AS via"
        )
        for endpoint in "ab"
    )
    with without_broadcasts(spark), spark_settings(spark, NO_COALESCE_CONFIG):
        joined_df = two_step.paths(left, right, "a")
        assert joined_df.distinct().count() == joined_df.count() == 500 * 500 + 19_500
        assert largest_partition_share(joined_df) < 0.3


def test_explode_range_is_contiguous_across_chunk_boundaries(spark):
    exploded_df = skew.explode_range(
        create_local_df(spark, [(0,), (1,), (4096,), (10_000,)], "n bigint"), "n", "i"
    )
    summary = exploded_df.groupBy("n").agg(
        count("*"), count_distinct("i"), F.min("i"), F.max("i")
    )
    assert_rows_equal(summary, [(n, n, n, 1, n) for n in (1, 4096, 10_000)])


def test_running_totals_accumulate_across_range_partitions(spark):
    with spark_settings(spark, NO_COALESCE_CONFIG):
        totals = with_running_totals(
            spark.range(1000), [desc("id")], total=col("id"), rank=lit(1)
        )
    assert_rows_equal(totals, [(n, sum(range(n, 1000)), 1000 - n) for n in range(1000)])


def test_top_k_breaks_ties_by_ascending_id_with_nulls_last(spark):
    df = create_local_df(
        spark, [(None, 5), (9, 5), (2, 5), (1, 4), (7, 6)], "id bigint, n bigint"
    )
    assert_rows_equal(
        get_top_k(df, 4, by="n", tie="id"),
        [(1, 7, 6), (2, 2, 5), (3, 9, 5), (4, None, 5)],
    )


@pytest.mark.parametrize("hot_share", [0.1, 0.9], ids=["one busy user", "no busy user"])
def test_sessions_match_with_and_without_hot_key_handling(
    spark, odd_dir, monkeypatch, hot_share
):
    monkeypatch.setattr(skew, "HOT_SHARE_BOUNDS", (hot_share, hot_share))
    assert_matches_sql(
        activity_queries.user_sessions(spark, odd_dir),
        activity_queries.USER_SESSIONS_SQL,
        odd_dir,
    )


def rows_per_first_shuffle_task(report: DataFrame, n_rows: int) -> float:
    """Return the mean rows per task in the first shuffle, asserting that no aggregate or sort precedes it."""
    *_, n_partitions, upstream_plan = re.split(
        r"Exchange hashpartitioning\(.*, (\d+)\)", get_physical_plan(report)
    )
    assert not re.search("Aggregate|Sort", upstream_plan)
    return n_rows / int(n_partitions)


def make_activity_log(spark, n_rows: int) -> DataFrame:
    id_exprs = "id AS action_id", "id % 1000 AS by_who", "id % 7 AS what_page"
    return spark.range(n_rows).selectExpr(
        *id_exprs, "'viewed' AS action_type", "id AS action_time"
    )


@pytest.mark.parametrize("n_rows", [4_000_000, 12_000_000])
def test_follow_up_rate_partition_size_stays_bounded_as_input_grows(spark, n_rows):
    assert (
        rows_per_first_shuffle_task(
            pages.view_follow_up_rate(make_activity_log(spark, n_rows)), n_rows
        )
        <= 400_000
    )


@pytest.mark.parametrize(
    "hot_share", [0.1, 0.9], ids=["one busy visitor", "no busy visitor"]
)
def test_follow_up_rates_match_with_and_without_hot_key_handling(
    spark, monkeypatch, hot_share
):
    monkeypatch.setattr(skew, "HOT_SHARE_BOUNDS", (hot_share, hot_share))
    id_exprs = (
        "id AS action_id",
        "if(id < 500, 0, id div 10) AS by_who",
        "7L AS what_page",
    )
    activity = spark.range(1000).selectExpr(
        *id_exprs,
        "if(id % 10 = 9, 'liked', 'viewed') AS action_type",
        "id AS action_time",
    )
    assert_rows_equal(
        pages.view_follow_up_rate(activity.union(activity)), [(7, 900, 500, 500 / 900)]
    )


@pytest.mark.parametrize("n_rows", [4_000_000, 12_000_000])
def test_session_partition_size_stays_bounded_as_input_grows(spark, n_rows):
    assert (
        rows_per_first_shuffle_task(
            engagement.user_sessions(make_activity_log(spark, n_rows)), n_rows
        )
        <= 400_000
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = workspace.materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_materialized_context_deletes_files_on_exit(spark):
    with workspace.materialized(spark.range(3)) as materialized_df:
        path = materialized_df.inputFiles()[0]
        assert files.exists(spark, path)
    assert not files.exists(spark, path)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_scratch_path(SimpleNamespace(sparkContext=stub_context, conf={}))


def test_small_bfs_frontier_does_not_shuffle_visited_set(spark, monkeypatch):
    direct_followers = range(10, 20_000)
    follows = make_follows_df(
        spark, [*((user, 0) for user in direct_followers), (1, 10), (2, 1), (11, 2)]
    )
    plans = []

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return workspace.materialize_counted(df)

    monkeypatch.setattr(influence, "materialize_counted", materialize_spy)
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        hops = influence.follower_reach_hops(follows)
    assert_rows_equal(
        hops,
        [
            (0, 0, None),
            *((user, 1, 0) for user in direct_followers),
            (1, 2, 10),
            (2, 3, 1),
        ],
    )
    assert all(re.search("BroadcastHashJoin.*LeftSemi", plan) for plan in plans[-3:])
