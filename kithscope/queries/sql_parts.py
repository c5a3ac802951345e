"""SQL fragments shared across queries."""

# Deduplicate follow edges, keeping the earliest date and excluding self-follows.
FOLLOWS_CTE = "follows AS (SELECT id1, id2, min(date_of_relation) AS since FROM follow_edges WHERE id1 <> id2 GROUP BY ALL)"

FOLLOWED_PROFILES_CTE = """followed_profiles AS (
    SELECT *, (SELECT count(*) FROM follow_edges WHERE id2 = id) AS followers FROM user_profiles)"""

ACTIONS_CTE = "actions AS (SELECT DISTINCT * FROM activity_log)"

ACTIVE_USERS_CTE = "active AS (SELECT DISTINCT by_who AS id FROM activity_log WHERE by_who IS NOT NULL AND action_time >= 997840)"


def time_bucket(time_col: str, bucket_ticks: int = 86400) -> str:
    return f"({time_col} // {bucket_ticks} - ({time_col} % {bucket_ticks} < 0)::BIGINT)"


def trim_text(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def normalize_text(expr: str) -> str:
    return f"nullif(lower({trim_text(expr)}), '')"


def profile_label(column: str) -> str:
    """Build SQL selecting a column of the outer-joined profile ``p``, or 'N/A' if no profile matched."""
    return f"CASE WHEN p.id IS NULL THEN 'N/A' ELSE p.{column} END AS {column}"


def split_raw_fields(line: str = "raw_line") -> str:
    return rf"string_split(rtrim(regexp_replace({line}, '\r$', ''), ','), ',')"


def split_trimmed_fields(line: str = "raw_line") -> str:
    return f"[{trim_text('field')} FOR field IN {split_raw_fields(line)}]"


def try_cast_integer(expr: str, sql_type: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {sql_type}) END"


def try_cast_double(expr: str) -> str:
    is_number = rf"regexp_full_match({expr}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {is_number} AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"


COORDINATES = ", ".join(
    f"{try_cast_double(f'f[{n}]')} AS {axis}" for n, axis in enumerate("wxyz", 1)
)

FINITE_PREDICATE = "isfinite(w) AND isfinite(x) AND isfinite(y) AND isfinite(z)"

PARSED_ACTIVITY = f"""parsed AS (
    SELECT line_id, batch_no, {try_cast_integer("f[1]")} AS action_id, {try_cast_integer("f[2]")} AS by_who,
           {try_cast_integer("f[3]")} AS what_page, nullif(f[4], '') AS action_type, {try_cast_integer("f[5]")} AS action_time,
           CASE WHEN len(f) <> 5 THEN 'field_count'
                WHEN f[3] = 'WhatPage' THEN 'header'
                WHEN list_count([action_id, by_who, what_page, action_time]) < 4 THEN 'bad_number'
                ELSE 'ok' END AS status
    FROM (SELECT *, {split_trimmed_fields()} AS f FROM activity_lines))"""

PARSED_POINTS = f"""SELECT * FROM (
    SELECT line_id, batch_no, {COORDINATES} FROM (SELECT *, {split_trimmed_fields()} AS f FROM point_lines)) WHERE {FINITE_PREDICATE}"""

PARSED_CENTRES = f"""SELECT file_name, line_id, cid, {COORDINATES} FROM (
    SELECT *, string_split({trim_text("raw_line")}, chr(9)) AS halves,
           CASE len(halves) WHEN 1 THEN ({split_trimmed_fields("halves[1]")})[1] ELSE {trim_text("halves[1]")} END AS cid,
           CASE len(halves) WHEN 1 THEN ({split_trimmed_fields("halves[1]")})[2:] WHEN 2 THEN {split_trimmed_fields("halves[2]")} END AS f
    FROM centre_lines) WHERE len(f) >= 4"""


def squared_distance(
    point_alias: str, centre_alias: str, scale: str | None = None
) -> str:
    diffs = [
        f"({point_alias}.{axis} - {centre_alias}.{axis})"
        + (f" / {scale}.{axis}" if scale else "")
        for axis in "wxyz"
    ]
    return " + ".join(f"({diff}) * ({diff})" for diff in diffs)


def nearest_start_centre(set_name: str) -> str:
    """Build SQL assigning each finite point to its nearest initial centre, as (w, x, y, z, cid, distance)."""
    return f"""
    SELECT p.w, p.x, p.y, p.z, c.cid, sqrt({squared_distance("p", "c")}) AS distance
    FROM (SELECT row_number() OVER () AS point, * FROM data_points WHERE {FINITE_PREDICATE}) p,
         LATERAL (SELECT * FROM start_centres s WHERE set_name = '{set_name}' AND {FINITE_PREDICATE}
                  ORDER BY {squared_distance("p", "s")}, centre_no LIMIT 1) c"""
