"""Small test cases with expected results computed by hand, independently of the SQL statements."""

import numpy as np
import pytest

from kithscope import schemas
from kithscope.operators import engagement, pages
from kithscope.operators.clustering import results
from kithscope.operators.clustering.centres import Centres
from kithscope.operators.graph import cohesion, influence
from kithscope.plans.shapes import create_local_df
from tests.support import assert_rows_equal, make_follows_df

DAY = 86_400


@pytest.fixture
def log(spark):
    """Activity log with one duplicate row. Active days: 0, 1 and 8 for user 1; 0 and 7 for user 2; 1 for user 3."""
    actions = [
        (1, 10, 0),
        (1, 10, 5),
        (2, 11, DAY - 1),
        (1, 11, DAY),
        (3, 11, DAY),
        (2, 10, 7 * DAY),
        (1, 10, 8 * DAY),
    ]
    rows = [
        (n, user, page, "viewed", time) for n, (user, page, time) in enumerate(actions)
    ]
    return create_local_df(spark, [*rows, rows[0]], schemas.ACTIVITY)


def test_influence_rank_propagates_along_edges_and_redistributes_dangling_rank(spark):
    # Iteration 1: user 3 is a dangling node, so its rank is split evenly. Users 1 and 2 score 0.15 + 0.85 / 3 = 13/30
    # and user 3 scores 64/30. Iteration 2: each user receives 64/90, and user 3 also receives 26/30 from its followers.
    scores_df = influence.influence_rank(
        make_follows_df(spark, [(1, 3), (2, 3), (2, 3), (3, 3)]), iterations=2
    )
    base_score = 0.15 + 0.85 * 64 / 90
    assert_rows_equal(
        scores_df, [(1, base_score), (2, base_score), (3, base_score + 0.85 * 26 / 30)]
    )


def test_triangle_counts_for_square_with_diagonal_and_leaf_node(spark):
    follows_df = make_follows_df(
        spark, [(1, 2), (2, 1), (2, 3), (4, 3), (1, 4), (3, 1), (4, 5)]
    )
    expected = [
        (1, 3, 2, 2 / 3),
        (2, 2, 1, 1.0),
        (3, 3, 2, 2 / 3),
        (4, 3, 1, 1 / 3),
        (5, 1, 0, 0.0),
    ]
    assert_rows_equal(cohesion.follow_triangles(follows_df), expected)


def test_two_bridged_triangles_form_two_communities(spark):
    # Label propagation round 1: users 1-3 get label 1, user 4 gets 3, and users 5-6 get 4. User 4 then adopts label 4.
    mutual_edges = [(1, 2), (1, 3), (2, 3), (3, 4), (4, 5), (4, 6), (5, 6)]
    follows_df = make_follows_df(
        spark, [*mutual_edges, *[(b, a) for a, b in mutual_edges], (7, 1)]
    )
    assert_rows_equal(
        cohesion.follow_communities(follows_df),
        [(n, 1 if n < 4 else 4, 3) for n in range(1, 7)],
    )


def test_daily_active_users(log):
    expected = [(0, 3, 2, 2, 2), (1, 2, 2, 1, 3), (7, 1, 1, 0, 3), (8, 1, 1, 0, 2)]
    assert_rows_equal(engagement.daily_active_users(log), expected)


def test_cohort_retention(log):
    expected = [
        (0, 0, 2, 2, 1.0),
        (0, 1, 2, 1, 0.5),
        (0, 7, 2, 1, 0.5),
        (0, 8, 2, 1, 0.5),
        (1, 0, 1, 1, 1.0),
    ]
    assert_rows_equal(engagement.cohort_retention(log), expected)


def test_trending_pages(log):
    expected = [
        (0, 1, 10, 1, 0, 1),
        (0, 2, 11, 1, 0, 1),
        (1, 1, 11, 2, 1, 1),
        (7, 1, 10, 1, 0, 1),
    ]
    assert_rows_equal(pages.trending_pages(log), expected)


def test_cluster_quality_for_collinear_points(spark):
    # With centres at 0 and 10, the point at 2 has silhouette distances a = 2 and b = 8. The tie at 5 resolves to c0.
    points_df = create_local_df(
        spark, [(w, 0.0, 0.0, 0.0) for w in (0.0, 2.0, 5.0, 14.0)], schemas.POINTS
    )
    centres = Centres(("c0", "c1"), np.array([[0.0, 0, 0, 0], [10.0, 0, 0, 0]]))
    expected = [
        ("c0", 3, 29.0, 5.0, (1 + 6 / 8 + 0) / 3),
        ("c1", 1, 16.0, 4.0, 10 / 14),
    ]
    assert_rows_equal(results.cluster_quality(points_df, centres), expected)
