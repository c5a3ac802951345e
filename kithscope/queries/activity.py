"""User engagement and page traffic queries."""

from pyspark.sql import DataFrame, SparkSession

from kithscope.operators import engagement, pages
from kithscope.queries import sql_parts as sql
from kithscope.queries.dataset import read

_DATED = f"""dated AS (
    SELECT DISTINCT *, {sql.time_bucket("action_time")} AS day_no, min(day_no) OVER (PARTITION BY by_who) AS first_day
    FROM activity_log WHERE by_who IS NOT NULL AND action_time IS NOT NULL)"""


def top_pages_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten pages most visited by each region's users."""
    return pages.top_pages_per_region(
        *read(spark, data_dir, "activity_log", "user_profiles")
    )


TOP_PAGES_PER_REGION_SQL = f"""
SELECT v.region_code, (row_number() OVER (PARTITION BY v.region_code ORDER BY visits DESC, what_page))::INT AS place,
       what_page, {sql.profile_label("nick_name")}, visits
FROM (SELECT region_code, what_page, count(*) AS visits FROM activity_log JOIN user_profiles ON id = by_who
      WHERE region_code IS NOT NULL AND what_page IS NOT NULL GROUP BY 1, 2) v
LEFT JOIN user_profiles p ON id = what_page QUALIFY place <= 10"""


def page_visits_by_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each page's visits by its owner, existing followers, later followers and non-followers."""
    return pages.page_visits_by_followers(
        *read(spark, data_dir, "activity_log", "follow_edges")
    )


PAGE_VISITS_BY_FOLLOWERS_SQL = f"""
WITH {sql.ACTIONS_CTE}, {sql.FOLLOWS_CTE}
SELECT what_page, count(*) AS visits, count(*) FILTER (kind = 1) AS by_owner,
       count(*) FILTER (kind = 2) AS by_followers,
       count(*) FILTER (kind = 3) AS by_later_followers, count(*) FILTER (kind = 4) AS by_strangers
FROM (SELECT what_page, CASE WHEN by_who = what_page THEN 1 WHEN since <= action_time THEN 2
                             WHEN since > action_time THEN 3 ELSE 4 END AS kind
      FROM actions LEFT JOIN follows ON id1 = by_who AND id2 = what_page
      WHERE by_who IS NOT NULL AND what_page IS NOT NULL AND action_time IS NOT NULL)
GROUP BY 1"""


def view_follow_up_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each page's views that lead to a follow-up action."""
    return pages.view_follow_up_rate(*read(spark, data_dir, "activity_log"))


VIEW_FOLLOW_UP_RATE_SQL = f"""
WITH {sql.ACTIONS_CTE}
SELECT what_page, count(*) AS n_views, count(*) FILTER (engaged) AS engaged_views,
       engaged_views / n_views AS engaged_share
FROM (SELECT what_page, EXISTS (
          FROM actions f WHERE f.by_who = v.by_who AND f.what_page = v.what_page
          AND NOT starts_with(f.action_type, 'viewed') AND f.action_time - v.action_time BETWEEN 0 AND 5) AS engaged
      FROM actions v WHERE starts_with(action_type, 'viewed') AND COLUMNS(*) IS NOT NULL)
GROUP BY 1"""


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's activity, splitting on inactivity gaps of more than 1800 ticks."""
    return engagement.user_sessions(*read(spark, data_dir, "activity_log"))


USER_SESSIONS_SQL = f"""
WITH {_DATED},
marked AS (
    SELECT *, coalesce(action_time - lag(action_time) OVER (PARTITION BY by_who ORDER BY action_time) > 1800,
           true) AS opens
    FROM dated)
SELECT by_who, session_no, min(action_time) AS start_time, max(action_time) AS end_time, count(*) AS total_actions,
       count(DISTINCT what_page) AS distinct_pages
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY by_who ORDER BY action_time) AS session_no FROM marked)
GROUP BY 1, 2"""


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, new and trailing seven-day active users."""
    return engagement.daily_active_users(*read(spark, data_dir, "activity_log"))


DAILY_ACTIVE_USERS_SQL = f"""
WITH {_DATED}
SELECT day_no, count(*) AS actions, count(DISTINCT by_who) AS active_users,
       count(DISTINCT by_who) FILTER (day_no = first_day) AS new_users,
       (SELECT count(DISTINCT by_who) FROM dated w WHERE w.day_no BETWEEN d.day_no - 6 AND d.day_no) AS active_users_7d
FROM dated d GROUP BY day_no"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for user cohorts defined by first active day."""
    return engagement.cohort_retention(*read(spark, data_dir, "activity_log"))


COHORT_RETENTION_SQL = f"""
WITH {_DATED}
SELECT first_day AS cohort_day, day_no - first_day AS days_since, cohort_size, count(DISTINCT by_who) AS active_users,
       active_users / cohort_size AS retention
FROM dated JOIN (SELECT first_day, count(DISTINCT by_who) AS cohort_size FROM dated GROUP BY 1) USING (first_day)
GROUP BY 1, 2, 3"""


def trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten pages by day-over-day gain in distinct visitors."""
    return pages.trending_pages(*read(spark, data_dir, "activity_log"))


TRENDING_PAGES_SQL = f"""
WITH {_DATED},
daily AS (SELECT day_no, what_page, count(DISTINCT by_who) AS visitors FROM dated WHERE what_page IS NOT NULL
          GROUP BY 1, 2)
SELECT day_no, (row_number() OVER (PARTITION BY day_no ORDER BY gain DESC, what_page))::INT AS place, * EXCLUDE (day_no)
FROM (SELECT d.*, coalesce(e.visitors, 0) AS previous_visitors, d.visitors - previous_visitors AS gain
      FROM daily d LEFT JOIN daily e ON e.what_page = d.what_page AND e.day_no = d.day_no - 1)
WHERE gain > 0 QUALIFY place <= 10"""
