"""Streaming queries, each run until all available input files have been processed."""

from pyspark.sql import DataFrame, SparkSession

from kithscope.plans.workspace import new_scratch_path
from kithscope.queries import sql_parts as sql
from kithscope.queries.dataset import paths
from kithscope.streaming import activity, follows, points


def stream_activity_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw activity lines and return the valid actions, deduplicated by action id."""
    return activity.ingest_activity(
        spark, *paths(data_dir, "activity_lines"), new_scratch_path(spark)
    )


STREAM_ACTIVITY_INGEST_SQL = f"""
WITH {sql.PARSED_ACTIVITY}
SELECT DISTINCT ON (action_id) action_id, by_who, what_page, action_type, action_time, line_id
FROM parsed WHERE status = 'ok' ORDER BY line_id"""


def stream_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most visited pages in each 3600-tick tumbling window."""
    return activity.top_pages(
        spark,
        *paths(data_dir, "activity_log", "user_profiles"),
        new_scratch_path(spark),
    )


STREAM_TOP_PAGES_SQL = f"""
WITH {sql.ACTIONS_CTE}
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY visits DESC, what_page))::INT AS place,
       what_page, {sql.profile_label("nick_name")}, visits
FROM (SELECT {sql.time_bucket("action_time", 3600)} * 3600 AS window_start, what_page, count(*) AS visits
      FROM actions WHERE what_page IS NOT NULL AND action_time IS NOT NULL GROUP BY 1, 2)
LEFT JOIN user_profiles p ON id = what_page QUALIFY place <= 10"""


def stream_user_access_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's action count, distinct page count and last action time."""
    return activity.user_access_stats(
        spark, *paths(data_dir, "activity_log"), new_scratch_path(spark)
    )


STREAM_USER_ACCESS_STATS_SQL = """
SELECT by_who, count(*) AS total_actions, count(DISTINCT what_page) AS distinct_pages,
       max(action_time) AS last_action_time
FROM activity_log WHERE by_who IS NOT NULL GROUP BY 1"""


def stream_region_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions and views by visitor region in 3600-tick windows that slide by 900 ticks."""
    return activity.region_traffic(
        spark,
        *paths(data_dir, "activity_log", "user_profiles"),
        new_scratch_path(spark),
    )


STREAM_REGION_TRAFFIC_SQL = f"""
WITH {sql.ACTIONS_CTE}
SELECT ({sql.time_bucket("action_time", 900)} - back) * 900 AS window_start, region_code, count(*) AS actions,
       count(*) FILTER (starts_with(action_type, 'viewed')) AS n_views
FROM (SELECT *, unnest(range(4)) AS back FROM actions WHERE action_time IS NOT NULL)
LEFT JOIN user_profiles ON id = by_who GROUP BY 1, 2"""


def stream_follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count followers per followed id and flag counts above the average."""
    return follows.follower_counts(
        spark, *paths(data_dir, "follow_edges"), new_scratch_path(spark)
    )


STREAM_FOLLOWER_COUNTS_SQL = """
SELECT id2 AS id, count(*) AS followers, count(*) > avg(count(*)) OVER () AS is_popular
FROM follow_edges WHERE id2 IS NOT NULL GROUP BY 1"""


def stream_inactivity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's inactivity periods longer than 2160 ticks, whether ongoing or ended."""
    return activity.inactivity_alerts(
        spark, *paths(data_dir, "activity_log"), new_scratch_path(spark)
    )


STREAM_INACTIVITY_ALERTS_SQL = """
SELECT by_who, silent_since, lead(silent_since) OVER (PARTITION BY by_who ORDER BY silent_since) AS returned_at
FROM (SELECT DISTINCT by_who, action_time AS silent_since FROM activity_log) WHERE COLUMNS(*) IS NOT NULL
QUALIFY coalesce(returned_at, max(silent_since) OVER ()) - silent_since > 2160"""


def stream_view_follow_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each view to the follow-up actions that occurred up to five ticks after it."""
    return activity.view_follow_ups(
        spark, *paths(data_dir, "activity_log"), new_scratch_path(spark)
    )


STREAM_VIEW_FOLLOW_UPS_SQL = f"""
WITH {sql.ACTIONS_CTE}
SELECT v.action_id AS view_id, f.action_id AS follow_up_id, by_who, what_page,
       f.action_time - v.action_time AS lag_ticks
FROM actions v JOIN actions f USING (by_who, what_page)
WHERE starts_with(v.action_type, 'viewed') AND NOT starts_with(f.action_type, 'viewed') AND lag_ticks BETWEEN 0 AND 5"""


def stream_one_way_same_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return same-region follows that are still unreciprocated."""
    return follows.one_way_same_region(
        spark,
        *paths(data_dir, "follow_edges", "user_profiles"),
        new_scratch_path(spark),
    )


STREAM_ONE_WAY_SAME_REGION_SQL = f"""
WITH {sql.FOLLOWS_CTE}
SELECT a.id AS a_id, b.id AS b_id, a.region_code, since AS followed_since
FROM follows f JOIN user_profiles a ON a.id = f.id1 JOIN user_profiles b ON b.id = f.id2
WHERE a.region_code = b.region_code AND NOT EXISTS (FROM follows r WHERE r.id1 = f.id2 AND r.id2 = f.id1)"""


def stream_cluster_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and distance metrics of each cluster, using the fixed centre set 'k24'."""
    input_paths = paths(data_dir, "data_points", "start_centres")
    return points.cluster_totals(
        spark, *input_paths, new_scratch_path(spark), start_name="k24"
    )


STREAM_CLUSTER_TOTALS_SQL = f"""
SELECT cid, count(*) AS n_points, avg(distance) AS mean_distance, max(distance) AS max_distance
FROM ({sql.nearest_start_centre("k24")}) GROUP BY 1"""


def stream_kmeans_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centres of the set 'main' after an online K-means update for each batch of point lines."""
    input_paths = paths(data_dir, "point_lines", "start_centres")
    return points.kmeans_online(
        spark, *input_paths, new_scratch_path(spark), start_name="main"
    )
