"""Queries for the standard reports."""

from pyspark.sql import DataFrame, SparkSession

from kithscope.jobs import reports, suite
from kithscope.plans.workspace import new_scratch_path
from kithscope.queries import sql_parts as sql
from kithscope.queries.dataset import paths


def hobby_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profiles per hobby."""
    return reports.hobby_frequency(
        spark, *paths(data_dir, "user_profiles"), new_scratch_path(spark)
    )


HOBBY_FREQUENCY_SQL = (
    "SELECT hobby, count(*) AS frequency FROM user_profiles GROUP BY hobby"
)

_VISITS = """visits AS (
    SELECT what_page AS id, count(*) AS visits FROM activity_log WHERE what_page IS NOT NULL GROUP BY 1)"""


def top_pages_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most visited pages with their visit counts and owners."""
    input_paths = paths(data_dir, "activity_log", "user_profiles")
    return reports.top_pages_labelled(
        spark, *input_paths, new_scratch_path(spark, "visits"), new_scratch_path(spark)
    )


TOP_PAGES_LABELLED_SQL = f"""
WITH {_VISITS}
SELECT (row_number() OVER (ORDER BY visits DESC, v.id))::INT AS place, v.id,
       {sql.profile_label("nick_name")}, {sql.profile_label("job_title")}, visits
FROM visits v LEFT JOIN user_profiles p ON p.id = v.id QUALIFY place <= 10"""


def top_pages_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most visited pages among those with a profile or at least one visit."""
    return reports.top_pages_all(
        spark,
        *paths(data_dir, "activity_log", "user_profiles"),
        new_scratch_path(spark),
    )


TOP_PAGES_ALL_SQL = f"""
WITH {_VISITS}
SELECT (row_number() OVER (ORDER BY coalesce(visits, 0) DESC, coalesce(v.id, p.id)))::INT AS place,
       coalesce(v.id, p.id) AS id, {sql.profile_label("nick_name")}, {sql.profile_label("job_title")}
FROM visits v FULL JOIN user_profiles p ON p.id = v.id QUALIFY place <= 10"""


def top_pages_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ten most visited pages, then drop those without a profile."""
    return reports.top_pages_known(
        spark,
        *paths(data_dir, "activity_log", "user_profiles"),
        new_scratch_path(spark),
    )


TOP_PAGES_KNOWN_SQL = """
SELECT id, nick_name, job_title FROM user_profiles
WHERE id IN (SELECT what_page FROM activity_log GROUP BY 1 ORDER BY count(*) DESC, what_page NULLS LAST LIMIT 10)"""


def top_pages_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten most visited pages directly from raw log and profile lines."""
    input_paths = paths(data_dir, "activity_lines", "profile_lines")
    return reports.top_pages_from_text(
        spark, *input_paths, new_scratch_path(spark, "visits"), new_scratch_path(spark)
    )


TOP_PAGES_FROM_TEXT_SQL = f"""
WITH visits AS (
    SELECT {sql.trim_text("f[3]")} AS page_id, count(*) AS visits
    FROM (SELECT {sql.split_raw_fields()} AS f FROM activity_lines) WHERE len(f) = 5 AND f[3] <> 'WhatPage' GROUP BY 1),
owners AS (
    SELECT {sql.trim_text("f[1]")} AS id, {sql.trim_text("f[2]")} AS nick_name, {sql.trim_text("f[3]")} AS job_title
    FROM (SELECT line_id, {sql.split_raw_fields()} AS f FROM profile_lines) WHERE len(f) >= 3 AND f[1] <> 'ID'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY id))
SELECT (row_number() OVER (ORDER BY visits DESC, page_id))::INT AS place, page_id,
       {sql.profile_label("nick_name")}, {sql.profile_label("job_title")}, visits
FROM visits LEFT JOIN owners p ON p.id = page_id QUALIFY place <= 10"""


def users_with_hobby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose hobby is swimming, ignoring case and surrounding whitespace."""
    return reports.users_with_hobby(
        spark, *paths(data_dir, "user_profiles"), new_scratch_path(spark)
    )


USERS_WITH_HOBBY_SQL = f"""
SELECT {sql.trim_text("nick_name")} AS nick_name, {sql.trim_text("job_title")} AS job_title
FROM user_profiles WHERE {sql.normalize_text("hobby")} = 'swimming'"""


def users_with_hobby_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose hobby is exactly 'Swimming'."""
    return reports.users_with_hobby_exact(
        spark, *paths(data_dir, "user_profiles"), new_scratch_path(spark)
    )


USERS_WITH_HOBBY_EXACT_SQL = (
    "SELECT nick_name, job_title FROM user_profiles WHERE hobby = 'Swimming'"
)


def users_with_hobby_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose hobby is swimming, sorted by nickname."""
    return reports.users_with_hobby_sorted(
        spark, *paths(data_dir, "user_profiles"), new_scratch_path(spark)
    )


USERS_WITH_HOBBY_SORTED_SQL = f"""
SELECT rank() OVER (ORDER BY nick_name NULLS FIRST) AS place, * FROM ({USERS_WITH_HOBBY_SQL})"""


def follower_count_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count followers for every profile and for every followed id without a profile."""
    return reports.follower_count_all(
        spark,
        *paths(data_dir, "follow_edges", "user_profiles"),
        new_scratch_path(spark),
    )


FOLLOWER_COUNT_ALL_SQL = f"""
SELECT {sql.profile_label("nick_name")}, coalesce(n, 0) AS followers
FROM (SELECT id2, count(*) AS n FROM follow_edges WHERE id2 IS NOT NULL GROUP BY 1)
FULL JOIN user_profiles p ON id = id2"""


def follower_count_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count followers for every profile."""
    return reports.follower_count_known(
        spark,
        *paths(data_dir, "follow_edges", "user_profiles"),
        new_scratch_path(spark),
    )


FOLLOWER_COUNT_KNOWN_SQL = f"WITH {sql.FOLLOWED_PROFILES_CTE} SELECT nick_name, followers FROM followed_profiles"


def following_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outgoing follows for every profile."""
    return reports.following_count(
        spark,
        *paths(data_dir, "follow_edges", "user_profiles"),
        new_scratch_path(spark),
    )


FOLLOWING_COUNT_SQL = """
SELECT nick_name, (SELECT count(*) FROM follow_edges WHERE id1 = id) AS follows_made FROM user_profiles"""


def user_access_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions and distinct pages per user."""
    return reports.user_access_stats(
        spark, *paths(data_dir, "activity_log"), new_scratch_path(spark)
    )


USER_ACCESS_STATS_SQL = """
SELECT by_who, count(*) AS total_actions, count(DISTINCT what_page) AS distinct_pages
FROM activity_log WHERE by_who IS NOT NULL GROUP BY 1"""


def page_access_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions and distinct users per page."""
    return reports.page_access_stats(
        spark, *paths(data_dir, "activity_log"), new_scratch_path(spark)
    )


PAGE_ACCESS_STATS_SQL = """
SELECT what_page, count(*) AS total_actions, count(DISTINCT by_who) AS distinct_users FROM activity_log GROUP BY 1"""


def popular_among_followed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids whose follower count is above the average across followed ids."""
    return reports.popular_among_followed(
        spark, *paths(data_dir, "follow_edges"), new_scratch_path(spark)
    )


POPULAR_AMONG_FOLLOWED_SQL = """
SELECT id2 AS id FROM follow_edges WHERE id2 IS NOT NULL GROUP BY 1 QUALIFY count(*) > avg(count(*)) OVER ()"""


def popular_among_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profiles whose follower count is above the average across all profiles."""
    return reports.popular_among_profiles(
        spark,
        *paths(data_dir, "follow_edges", "user_profiles"),
        new_scratch_path(spark),
    )


POPULAR_AMONG_PROFILES_SQL = (
    f"{FOLLOWER_COUNT_KNOWN_SQL} QUALIFY followers > avg(followers) OVER ()"
)


def outdated_fixed_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with no activity since the default cutoff."""
    return reports.outdated_fixed_cutoff(
        spark,
        *paths(data_dir, "activity_log", "user_profiles"),
        new_scratch_path(spark),
    )


OUTDATED_FIXED_CUTOFF_SQL = f"""
SELECT coalesce(id, by_who) AS id, {sql.profile_label("nick_name")}
FROM (SELECT by_who, max(action_time) AS last_time FROM activity_log WHERE by_who IS NOT NULL GROUP BY 1)
FULL JOIN user_profiles p ON id = by_who WHERE coalesce(last_time, 0) < 997840"""


def outdated_relative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profiles inactive in the 90 days up to the latest logged action, with ticks as seconds and as hours."""
    return reports.outdated_relative(
        spark,
        *paths(data_dir, "activity_log", "user_profiles"),
        new_scratch_path(spark),
    )


OUTDATED_RELATIVE_SQL = """
SELECT * FROM (SELECT unnest([7776000, 2160])::BIGINT AS window_ticks, id, nick_name FROM user_profiles)
WHERE NOT EXISTS (
    FROM activity_log WHERE by_who = id AND action_time >= (SELECT max(action_time)
    FROM activity_log) - window_ticks)"""


def one_way_same_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unreciprocated follows between users in the same region."""
    return reports.one_way_same_region(
        spark,
        *paths(data_dir, "follow_edges", "user_profiles"),
        new_scratch_path(spark),
    )


ONE_WAY_SAME_REGION_SQL = """
SELECT a.id AS a_id, a.nick_name AS a_nick, b.id AS b_id, b.nick_name AS b_nick
FROM follow_edges f JOIN user_profiles a ON a.id = f.id1 JOIN user_profiles b ON b.id = f.id2
WHERE a.region_code = b.region_code AND NOT EXISTS (FROM follow_edges r WHERE r.id1 = f.id2 AND r.id2 = f.id1)"""


def report_suite_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eight standard reports as one job and return the row count of each."""
    input_paths = paths(data_dir, "user_profiles", "follow_edges", "activity_log")
    return suite.report_suite(spark, *input_paths, new_scratch_path(spark))


REPORT_SUITE_RUN_SQL = f"""
SELECT 'hobby_frequency' AS report, count(*) AS row_count FROM ({HOBBY_FREQUENCY_SQL})
UNION ALL SELECT 'top_pages_all', count(*) FROM ({TOP_PAGES_ALL_SQL})
UNION ALL SELECT 'users_with_hobby', count(*) FROM ({USERS_WITH_HOBBY_SQL})
UNION ALL SELECT 'follower_count_all', count(*) FROM ({FOLLOWER_COUNT_ALL_SQL})
UNION ALL SELECT 'user_access_stats', count(*) FROM ({USER_ACCESS_STATS_SQL})
UNION ALL SELECT 'popular_among_followed', count(*) FROM ({POPULAR_AMONG_FOLLOWED_SQL})
UNION ALL SELECT 'outdated_fixed_cutoff', count(*) FROM ({OUTDATED_FIXED_CUTOFF_SQL})
UNION ALL SELECT 'one_way_same_region', count(*) FROM ({ONE_WAY_SAME_REGION_SQL})"""
