"""Queries over user profiles and the follow graph."""

from pyspark.sql import DataFrame, SparkSession

from kithscope.jobs import upkeep
from kithscope.operators import followers, hobbies, profiles, reciprocity, staleness
from kithscope.plans.workspace import new_scratch_path
from kithscope.queries import sql_parts as sql
from kithscope.queries.dataset import paths, read

_NETWORK = ("user_profiles", "follow_edges", "activity_log")


def outdated_profile_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive outdated profiles and their follows, and return the remaining profiles with follow counts."""
    return upkeep.purge_outdated(
        spark, *paths(data_dir, *_NETWORK), new_scratch_path(spark)
    )


OUTDATED_PROFILE_PURGE_SQL = f"""
WITH {sql.ACTIVE_USERS_CTE},
live AS (FROM user_profiles SEMI JOIN active USING (id)),
edges AS (SELECT *, EXISTS (FROM live WHERE id = id1) AND EXISTS (FROM live WHERE id = id2) AS stays FROM follow_edges)
SELECT id, nick_name, (SELECT count(*) FROM edges WHERE id2 = id AND stays) AS followers,
       (SELECT count(*) FROM edges WHERE id1 = id AND stays) AS follows_made,
       (SELECT count(*) FROM edges WHERE id2 = id AND NOT stays) AS followers_lost
FROM live"""


def profile_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count follows and actions with no matching profile, which cause the 'N/A' rows in reports."""
    return profiles.audit_id_columns(*read(spark, data_dir, *_NETWORK))


PROFILE_REFERENCE_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(*) AS n_rows, count(*) - count({column}) AS null_rows,
           count({column}) FILTER (id IS NULL) AS unknown_rows,
           count(DISTINCT {column}) FILTER (id IS NULL) AS unknown_ids,
           (SELECT count(*) FROM user_profiles ANTI JOIN {table} ON id = {column}) AS unused_profiles
    FROM {table} LEFT JOIN user_profiles ON id = {column}"""
    for table, columns in {
        "follow_edges": ("id1", "id2"),
        "activity_log": ("by_who", "what_page"),
    }.items()
    for column in columns
)


def profile_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per profile with follow, activity, popularity and staleness metrics."""
    return upkeep.profile_scorecard(
        spark, *paths(data_dir, *_NETWORK), new_scratch_path(spark)
    )


PROFILE_SCORECARD_SQL = f"""
WITH {sql.FOLLOWED_PROFILES_CTE}
SELECT id, nick_name, followers, (SELECT count(*) FROM follow_edges WHERE id1 = id) AS follows_made, acting.*,
       visited.*,
       followers > avg(followers) OVER () AS is_popular, coalesce(last_action_time < 997840, true) AS is_outdated
FROM followed_profiles,
     LATERAL (SELECT count(*) AS actions, count(DISTINCT what_page) AS pages_visited,
                     max(action_time) AS last_action_time
              FROM activity_log WHERE by_who = id) acting,
     LATERAL (SELECT count(*) AS visits, count(DISTINCT by_who) AS visitors FROM activity_log
              WHERE what_page = id) visited"""


def profile_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and outdated profiles over a cube of region, hobby and job title."""
    return profiles.profile_breakdown(
        *read(spark, data_dir, "user_profiles", "activity_log")
    )


PROFILE_BREAKDOWN_SQL = f"""
WITH {sql.ACTIVE_USERS_CTE}
SELECT ['region_code,hobby,job_title', 'region_code,hobby', 'region_code,job_title', 'region_code', 'hobby,job_title',
        'hobby', 'job_title', 'all'][grouping(region_code, hobby, job_title) + 1] AS grouped_by,
       region_code, hobby, job_title, count(*) AS n_profiles, count(*) - count(active.id) AS n_outdated
FROM user_profiles p LEFT JOIN active ON active.id = p.id
GROUP BY CUBE (region_code, hobby, job_title) HAVING count(*) > 0"""


def hobby_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each hobby's case and whitespace variants, which split its count and are missed by an exact match."""
    return hobbies.hobby_spellings(*read(spark, data_dir, "user_profiles"))


HOBBY_SPELLINGS_SQL = f"""
SELECT *, first_value(spelling) OVER (PARTITION BY hobby ORDER BY n_profiles DESC, spelling) AS usual_spelling
FROM (SELECT {sql.normalize_text("p.hobby")} AS hobby, p.hobby AS spelling, count(*) AS n_profiles
      FROM user_profiles p GROUP BY ALL)
WHERE hobby IS NOT NULL"""


def top_followed_per_hobby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most followed users for each hobby."""
    return hobbies.top_followed_per_hobby(
        *read(spark, data_dir, "user_profiles", "follow_edges")
    )


TOP_FOLLOWED_PER_HOBBY_SQL = f"""
WITH {sql.FOLLOWED_PROFILES_CTE}
SELECT hobby, (row_number() OVER (PARTITION BY hobby ORDER BY followers DESC, id))::INT AS place, id, nick_name,
       followers
FROM (SELECT * REPLACE ({sql.normalize_text("hobby")} AS hobby) FROM followed_profiles) WHERE hobby IS NOT NULL
QUALIFY place <= 10"""


def popular_within_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profiles whose follower count is above their region's average."""
    return followers.popular_within_region(
        *read(spark, data_dir, "follow_edges", "user_profiles")
    )


POPULAR_WITHIN_REGION_SQL = f"""
WITH {sql.FOLLOWED_PROFILES_CTE}
SELECT id, nick_name, region_code, followers, avg(followers) OVER (PARTITION BY region_code) AS region_mean
FROM followed_profiles WHERE region_code IS NOT NULL QUALIFY followers > region_mean"""


def outdated_follower_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each user's followers that are outdated accounts."""
    return staleness.outdated_follower_share(
        *read(spark, data_dir, "follow_edges", "activity_log")
    )


OUTDATED_FOLLOWER_SHARE_SQL = f"""
WITH {sql.FOLLOWS_CTE}, {sql.ACTIVE_USERS_CTE}
SELECT id2 AS id, count(*) AS followers, count(*) - count(active.id) AS outdated_followers,
       outdated_followers / followers AS outdated_share, id2 NOT IN (FROM active) AS is_outdated
FROM follows LEFT JOIN active ON active.id = id1 GROUP BY id2"""


def follows_never_visited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return follows where the follower has no activity on the followed user's page."""
    return followers.follows_never_visited(
        *read(spark, data_dir, "follow_edges", "activity_log")
    )


FOLLOWS_NEVER_VISITED_SQL = f"""
WITH {sql.FOLLOWS_CTE}
SELECT id1, id2, since AS followed_since FROM follows ANTI JOIN activity_log ON by_who = id1 AND what_page = id2"""


def follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new and cumulative follower counts per user and day."""
    return followers.follower_growth(*read(spark, data_dir, "follow_edges"))


FOLLOWER_GROWTH_SQL = f"""
WITH {sql.FOLLOWS_CTE}
SELECT *, (sum(new_followers) OVER (PARTITION BY id ORDER BY day_no))::BIGINT AS total_followers
FROM (SELECT id2 AS id, {sql.time_bucket("since")} AS day_no, count(*) AS new_followers
      FROM follows WHERE since IS NOT NULL GROUP BY 1, 2)"""


def mutual_follow_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mutual follow pairs with the first follower and the follow-back delay."""
    return reciprocity.mutual_follow_pairs(*read(spark, data_dir, "follow_edges"))


MUTUAL_FOLLOW_PAIRS_SQL = f"""
WITH {sql.FOLLOWS_CTE}
SELECT a.id1 AS a_id, a.id2 AS b_id, least(a.since, b.since) + abs(a.since - b.since) AS mutual_since,
       abs(a.since - b.since) AS wait_ticks,
       CASE WHEN a.since < b.since THEN a.id1 WHEN b.since < a.since THEN b.id1 END AS first_follower
FROM follows a JOIN follows b ON a.id1 = b.id2 AND a.id2 = b.id1 WHERE a.id1 < a.id2"""


def region_follow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return follow counts within and between regions, with the unreciprocated share."""
    return reciprocity.region_follow_matrix(
        *read(spark, data_dir, "follow_edges", "user_profiles")
    )


REGION_FOLLOW_MATRIX_SQL = f"""
WITH {sql.FOLLOWS_CTE}
SELECT a.region_code AS from_region, b.region_code AS to_region, count(*) AS n_follows,
       count(*) - count(back.id1) AS one_way, one_way / n_follows AS one_way_share
FROM follows f JOIN user_profiles a ON a.id = f.id1 JOIN user_profiles b ON b.id = f.id2
LEFT JOIN follows back ON back.id1 = f.id2 AND back.id2 = f.id1
WHERE from_region IS NOT NULL AND to_region IS NOT NULL GROUP BY 1, 2"""


def follower_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of follower counts across profiles."""
    return followers.follower_distribution(
        *read(spark, data_dir, "follow_edges", "user_profiles")
    )


FOLLOWER_DISTRIBUTION_SQL = f"""
WITH {sql.FOLLOWED_PROFILES_CTE}
SELECT DISTINCT followers, count(*) OVER (PARTITION BY followers) AS n_profiles,
       count(*) OVER (ORDER BY followers DESC) / count(*) OVER () AS profile_share_at_least,
       sum(followers) OVER (ORDER BY followers DESC) / nullif(sum(followers) OVER (), 0) AS follow_share_at_least
FROM followed_profiles"""
