"""Tests comparing sketch-based estimates with exact results."""

import pytest

from kithscope.jobs import upkeep
from kithscope.operators import sketches
from kithscope.queries import estimates
from kithscope.queries import sql_parts as sql
from kithscope.queries.dataset import paths
from tests.support import run_sql


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(estimates_df, statement: str, data_dir: str) -> None:
    """Assert that estimated distinct counts are within tolerance of the exact SQL result.

    Rows on both sides are (key, exact metric, distinct count).
    """
    actual = sorted(map(tuple, estimates_df.collect()))
    expected = sorted(run_sql(statement, data_dir)[1])
    assert actual and [row[:2] for row in actual] == [row[:2] for row in expected]
    errors = [
        (abs(row[2] - expected_row[2]), expected_row[2])
        for row, expected_row in zip(actual, expected)
    ]
    assert all(error <= max(0.15 * count, 5) for error, count in errors)
    assert sum(error <= max(0.05 * count, 2) for error, count in errors) >= 0.99 * len(
        errors
    )


def audience_sql(day_filter: str = "true") -> str:
    return f"""
    SELECT what_page, count(DISTINCT day_no), count(DISTINCT by_who)
    FROM (SELECT what_page, by_who, {sql.time_bucket("action_time")} AS day_no FROM activity_log)
    WHERE COLUMNS(*) IS NOT NULL AND {day_filter} GROUP BY 1"""


def test_page_audiences(spark, data_dir):
    assert_close_counts(
        estimates.approx_page_audience(spark, data_dir), audience_sql(), data_dir
    )


def test_stored_sketches_support_day_range_queries(spark, small_dir, tmp_path):
    upkeep.summarize_audiences(
        spark, *paths(small_dir, "activity_log"), str(tmp_path / "daily")
    )
    estimates_df = upkeep.estimate_audiences(
        spark, str(tmp_path / "daily"), str(tmp_path / "out"), first_day=3, last_day=6
    )
    assert_close_counts(estimates_df, audience_sql("day_no BETWEEN 3 AND 6"), small_dir)


def test_two_step_reach(spark, data_dir):
    exact_sql = f"""
    WITH {sql.FOLLOWS_CTE}
    SELECT id, count(DISTINCT follower), count(DISTINCT reached)
    FROM (SELECT a.id2 AS id, a.id1 AS follower, unnest([a.id2, a.id1, b.id1]) AS reached
          FROM follows a LEFT JOIN follows b ON b.id2 = a.id1) GROUP BY 1"""
    assert_close_counts(
        estimates.approx_two_step_reach(spark, data_dir), exact_sql, data_dir
    )


def assert_heavy_pages(estimates_df, visit_counts: dict[int, int]) -> None:
    total = sum(visit_counts.values())
    rows_by_page = {row["what_page"]: row for row in estimates_df.collect()}
    assert {page for page, n in visit_counts.items() if n >= 0.002 * total} <= set(
        rows_by_page
    )
    for page, row in rows_by_page.items():
        assert (
            visit_counts[page]
            >= 0.001 * total
            >= abs(row["visits_estimate"] - visit_counts[page])
        )
        assert row["total_visits"] == total


def test_heavy_hitter_pages(spark, data_dir):
    _, visit_counts = run_sql(
        "SELECT what_page, count(*) FROM activity_log WHERE what_page IS NOT NULL GROUP BY 1",
        data_dir,
    )
    assert_heavy_pages(
        estimates.approx_heavy_pages(spark, data_dir), dict(visit_counts)
    )


def test_heavy_hitter_pages_when_cardinality_exceeds_sketch_capacity(spark):
    page_expr = "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1001 = 1 THEN -2 WHEN id < 900 THEN -3 ELSE id END AS what_page"
    activity = spark.range(400_000, numPartitions=5).selectExpr(page_expr)
    assert_heavy_pages(
        sketches.find_heavy_hitter_pages(activity),
        activity.toArrow().to_pandas()["what_page"].value_counts().to_dict(),
    )


def test_idle_time_quantiles(spark, data_dir):
    statement = """
    SELECT region_code, list((SELECT max(action_time) FROM activity_log) - last_time)
    FROM (SELECT by_who AS id, max(action_time) AS last_time FROM activity_log GROUP BY 1) JOIN user_profiles USING (id)
    WHERE region_code IS NOT NULL AND last_time IS NOT NULL GROUP BY 1"""
    idle_times = dict(run_sql(statement, data_dir)[1])
    quantiles = estimates.approx_idle_time_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in quantiles) == [
        (region, pct)
        for region in sorted(idle_times)
        for pct in (10, 25, 50, 75, 90, 99)
    ]
    for region, pct, n_users, estimate in quantiles:
        times = idle_times[region]
        assert n_users == len(times) and estimate in times
        assert 100 * sum(time < estimate for time in times) <= (pct + 0.5) * n_users
        assert 100 * sum(time <= estimate for time in times) >= (pct - 0.5) * n_users
