"""Tests that iterative jobs return the same result after losing cached blocks, as on executor failure."""

import pytest

from kithscope.operators.clustering.points import PointBlocks
from kithscope.plans.skew import RepeatedLookup
from kithscope.queries import clustering, graph
from kithscope.queries.catalogue import get_reference_sql
from tests.support import assert_matches_sql, without_broadcasts


def drop_cached_blocks(spark) -> int:
    jsc = spark.sparkContext._jsc
    cached_rdd_ids = list(jsc.getPersistentRDDs())
    for rdd_id in cached_rdd_ids:
        jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
    return len(cached_rdd_ids)


@pytest.mark.parametrize(
    ("query", "owner", "step"),
    [
        (clustering.kmeans_centres, PointBlocks, "totals"),
        (graph.follower_reach_hops, RepeatedLookup, "join"),
    ],
    ids=["k-means", "graph search"],
)
def test_blocks_lost_before_each_iteration_are_recomputed(
    spark, small_dir, monkeypatch, query, owner, step
):
    original_step = getattr(owner, step)
    drop_counts = []

    def drop_blocks_and_run_step(*args):
        drop_counts.append(drop_cached_blocks(spark))
        return original_step(*args)

    monkeypatch.setattr(owner, step, drop_blocks_and_run_step)
    with without_broadcasts(spark):
        assert_matches_sql(query(spark, small_dir), get_reference_sql(query), small_dir)
    assert sum(drop_counts) > 1
    assert drop_cached_blocks(spark) == 0
