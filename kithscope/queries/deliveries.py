"""Queries that ingest, validate and merge the dataset's raw text batches."""

from pyspark.sql import DataFrame, SparkSession

from kithscope.jobs import loading, merging
from kithscope.plans.workspace import new_scratch_path
from kithscope.queries import sql_parts as sql
from kithscope.queries.dataset import paths

_PROFILES = f"""delivered AS (
    SELECT line_id, batch_no, {sql.try_cast_integer("f[1]")} AS id, nullif(f[2], '') AS nick_name, nullif(f[3], '') AS job_title,
           {sql.try_cast_integer("f[4]", "INT")} AS region_code, nullif(f[5], '') AS hobby
    FROM (SELECT *, {sql.split_trimmed_fields()} AS f FROM profile_lines) WHERE len(f) >= 5 AND id IS NOT NULL)"""

_FOLLOWS = f"""delivered AS (
    SELECT line_id, batch_no, {sql.try_cast_integer("f[1]")} AS col_rel, {sql.try_cast_integer("f[2]")} AS id1,
           {sql.try_cast_integer("f[3]")} AS id2,
           {sql.try_cast_integer("f[4]")} AS date_of_relation, nullif(f[5], '') AS descr
    FROM (SELECT *, {sql.split_trimmed_fields()} AS f FROM follow_lines))"""


def load_profile_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the profile lines and return the valid records."""
    [input_path] = paths(data_dir, "profile_lines")
    return loading.load_profiles(
        spark,
        input_path,
        new_scratch_path(spark),
        new_scratch_path(spark, "quarantine"),
    )


LOAD_PROFILE_TEXT_SQL = f"WITH {_PROFILES} SELECT * EXCLUDE (batch_no) FROM delivered"


def load_follow_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every follow line, setting unparseable fields to null."""
    return loading.load_follows(
        spark, *paths(data_dir, "follow_lines"), new_scratch_path(spark)
    )


LOAD_FOLLOW_TEXT_SQL = f"WITH {_FOLLOWS} SELECT * EXCLUDE (batch_no) FROM delivered"


def load_activity_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed record or rejection reason for every activity line."""
    [input_path] = paths(data_dir, "activity_lines")
    return loading.load_activity(
        spark,
        input_path,
        new_scratch_path(spark),
        new_scratch_path(spark, "quarantine"),
    )


LOAD_ACTIVITY_TEXT_SQL = f"""
WITH {sql.PARSED_ACTIVITY}
SELECT line_id, status, action_id, by_who, what_page, action_type, action_time FROM parsed WHERE status = 'ok'
UNION ALL BY NAME SELECT line_id, status FROM parsed WHERE status <> 'ok'"""


def load_point_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the point lines and return the records that are valid for clustering."""
    return loading.load_points(
        spark, *paths(data_dir, "point_lines"), new_scratch_path(spark)
    )


LOAD_POINT_TEXT_SQL = f"SELECT line_id, w, x, y, z FROM ({sql.PARSED_POINTS})"


def load_centre_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centres from every valid centre file, in file order."""
    return loading.load_centres(
        spark, *paths(data_dir, "centre_lines"), new_scratch_path(spark)
    )


LOAD_CENTRE_TEXT_SQL = f"""
SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY line_id))::INT AS place, cid, w, x, y, z
FROM ({sql.PARSED_CENTRES}) QUALIFY bool_and(list_count([w, x, y, z]) = 4) OVER (PARTITION BY file_name)"""


def delivery_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each input file for lines with too few fields or unparseable numbers."""
    input_paths = paths(data_dir, "profile_lines", "follow_lines", "activity_lines")
    return loading.check_delivery(spark, *input_paths, new_scratch_path(spark))


def _line_checks_sql(table: str, *positions: int) -> str:
    cast_exprs = [sql.try_cast_integer(f"f[{n}]") for n in positions]
    return f"""SELECT '{table}' AS source_table, file_name, line_id, len(f) < 5 AS short,
        NOT short AND list_count([{", ".join(cast_exprs)}]) < {len(cast_exprs)} AS unreadable
        FROM (SELECT *, {sql.split_trimmed_fields()} AS f FROM {table})"""


DELIVERY_FILE_CHECK_SQL = f"""
SELECT source_table, file_name, count(*) AS n_lines, count(*) FILTER (short) AS short_lines,
       count(*) FILTER (unreadable) AS unreadable_lines, min(line_id) FILTER (short OR unreadable) AS first_bad_line_id,
       first_bad_line_id IS NULL AS passed
FROM ({_line_checks_sql("profile_lines", 1, 4)}
      UNION ALL {_line_checks_sql("follow_lines", 1, 2, 3, 4)}
      UNION ALL {_line_checks_sql("activity_lines", 1, 2, 3, 5)})
GROUP BY 1, 2"""


def profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all profile batches and mark each profile as inserted, updated or unchanged."""
    return merging.upsert_profiles(
        spark,
        *paths(data_dir, "user_profiles", "profile_lines"),
        new_scratch_path(spark),
    )


PROFILE_UPSERT_SQL = f"""
WITH {_PROFILES},
merged AS (
    SELECT DISTINCT ON (id) id, nick_name, job_title, region_code, hobby
    FROM (FROM delivered UNION ALL BY NAME FROM user_profiles) ORDER BY batch_no DESC NULLS LAST, line_id DESC)
SELECT m.*, CASE WHEN p.id IS NULL THEN 'inserted' WHEN p IS NOT DISTINCT FROM m THEN 'unchanged'
                 ELSE 'updated' END AS outcome
FROM merged m LEFT JOIN user_profiles p ON p.id = m.id"""


def activity_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all batches to the day-partitioned activity log, deduplicating by action ID."""
    return merging.append_activity(
        spark,
        *paths(data_dir, "activity_log", "activity_lines"),
        new_scratch_path(spark),
    )


ACTIVITY_APPEND_SQL = f"""
WITH {sql.PARSED_ACTIVITY}
SELECT DISTINCT ON (action_id) action_id, by_who, what_page, action_type, action_time,
       {sql.time_bucket("action_time")} AS day_no
FROM (FROM parsed WHERE status = 'ok' UNION ALL BY NAME FROM activity_log) ORDER BY batch_no NULLS FIRST, line_id"""


def follower_count_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The follower counts after adding the newly delivered follows."""
    return merging.refresh_follower_counts(
        spark, *paths(data_dir, "follow_edges", "follow_lines"), new_scratch_path(spark)
    )


FOLLOWER_COUNT_REFRESH_SQL = f"""
WITH {_FOLLOWS},
kept AS (
    SELECT DISTINCT ON (col_rel) id2, line_id FROM delivered ANTI JOIN follow_edges USING (col_rel)
    WHERE col_rel IS NOT NULL AND id2 IS NOT NULL ORDER BY batch_no, line_id)
SELECT id2 AS id, count(*) AS followers, count(line_id) AS added
FROM (FROM kept UNION ALL BY NAME FROM follow_edges) WHERE id2 IS NOT NULL GROUP BY 1"""
