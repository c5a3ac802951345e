"""K-means queries. By default, runs stop when no centre shifts by more than 0.001 or after 20 iterations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kithscope.jobs import clustering
from kithscope.operators.clustering import results
from kithscope.operators.clustering.kmeans import StopRule, fit_centres
from kithscope.plans.workspace import new_scratch_path
from kithscope.queries import sql_parts as sql
from kithscope.queries.dataset import paths, read, start

_RULE = StopRule()
_COMPARED_RULES = (
    _RULE,
    StopRule(20, 5000.0),
    StopRule(20, -1.0),
    StopRule(2, 0.001),
    StopRule(0, 0.001),
)
_COMPARED_SETS = ("k3", "k6", "main", "k24")


def _iterations_sql(
    set_name: str = "main",
    limit: int = _RULE.max_rounds,
    standardized: bool = False,
    points: str = f"SELECT * FROM data_points WHERE {sql.FINITE_PREDICATE}",
    centres: str = "SELECT set_name, centre_no, cid, w, x, y, z FROM start_centres",
) -> str:
    """Build the CTEs `path` (all `limit` iterations), `history` (until stopping), `final` and `labelled`."""
    scale_table = "scale" if standardized else None
    stddev_exprs = ", ".join(
        f"coalesce(nullif(stddev_pop({axis}), 0), 1) AS {axis}" for axis in "wxyz"
    )
    iteration_ctes = "".join(
        f"""
    step{n} AS MATERIALIZED (
        SELECT {n} AS iteration, cid, cid AS precedence, m.* EXCLUDE (cid),
               sqrt({sql.squared_distance("m", "c", scale_table)}) AS shift
        FROM (SELECT cid, avg(w) AS w, avg(x) AS x, avg(y) AS y, avg(z) AS z, count(*) AS n_points
              FROM (SELECT p.*, first(cid ORDER BY {sql.squared_distance("p", "c", scale_table)}, precedence) AS cid
                    FROM points p, (FROM step{n - 1} WHERE {sql.FINITE_PREDICATE}) c, scale GROUP BY ALL) GROUP BY cid) m
        JOIN (FROM step{n - 1} QUALIFY precedence = max(precedence) OVER (PARTITION BY cid)) c USING (cid), scale),"""
        for n in range(1, limit + 1)
    )
    union_sql = " UNION ALL ".join(
        f"SELECT * EXCLUDE (precedence) FROM step{n}" for n in range(limit + 1)
    )
    return f"""
    WITH points AS MATERIALIZED (SELECT row_number() OVER () AS point, w, x, y, z FROM ({points})),
    scale AS MATERIALIZED (SELECT {stddev_exprs} FROM points),
    step0 AS MATERIALIZED (
        SELECT 0 AS iteration, cid, centre_no AS precedence, w, x, y, z, NULL::BIGINT AS n_points, NULL::DOUBLE AS shift
        FROM ({centres}) WHERE set_name = '{set_name}'),{iteration_ctes}
    path AS MATERIALIZED ({union_sql}),
    moves AS (
        SELECT n::INT AS n, (SELECT coalesce(max(shift), 0) FROM path WHERE iteration = n) AS shift
        FROM generate_series(1, {limit}) numbers(n)),
    ending AS (
        SELECT coalesce(min(n), {limit}) AS rounds_run, count(*) > 0 AS converged FROM moves WHERE shift <= 0.001),
    history AS (FROM path WHERE iteration <= (SELECT rounds_run FROM ending)),
    final AS (FROM path WHERE iteration = (SELECT rounds_run FROM ending)),
    labelled AS (
        SELECT p.*, first(cid ORDER BY {sql.squared_distance("p", "c")}, cid) AS cid,
               min({sql.squared_distance("p", "c")}, 2) AS squared
        FROM points p, final c GROUP BY ALL)
    """


def _run_kmeans_job(
    spark: SparkSession, inputs: list[str], start_name: str, mode: str
) -> DataFrame:
    return clustering.kmeans(
        spark,
        *inputs,
        new_scratch_path(spark),
        _RULE.max_rounds,
        _RULE.threshold,
        mode,
        start_name=start_name,
    )


def kmeans_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final centres of a run initialized from the centre set 'main'."""
    return _run_kmeans_job(
        spark,
        paths(data_dir, "data_points", "start_centres"),
        "main",
        clustering.CENTRES_MODE,
    )


KMEANS_CENTRES_SQL = _iterations_sql() + "SELECT cid, w, x, y, z FROM final"


def kmeans_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point with its final cluster assignment and cluster centre."""
    return _run_kmeans_job(
        spark,
        paths(data_dir, "data_points", "start_centres"),
        "main",
        clustering.ASSIGNMENTS_MODE,
    )


KMEANS_ASSIGNMENTS_SQL = f"""{_iterations_sql()}
SELECT p.w, p.x, p.y, p.z, cid, c.w AS cw, c.x AS cx, c.y AS cy, c.z AS cz FROM labelled p JOIN final c USING (cid)"""


def kmeans_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final centres for the raw point lines, initialized from the centre file 'start.csv'."""
    return _run_kmeans_job(
        spark,
        paths(data_dir, "point_lines", "centre_lines"),
        "start.csv",
        clustering.CENTRES_MODE,
    )


_CENTRE_FILES = (
    f"SELECT file_name AS set_name, line_id AS centre_no, * FROM ({sql.PARSED_CENTRES})"
)
KMEANS_FROM_TEXT_SQL = f"""{_iterations_sql("start.csv", points=sql.PARSED_POINTS, centres=_CENTRE_FILES)}
SELECT cid, w, x, y, z FROM final"""


def kmeans_convergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report K-means convergence for five combinations of iteration limit and threshold."""
    [points] = read(spark, data_dir, "data_points")
    return clustering.compare_stop_rules(
        points, start(spark, data_dir, "main"), new_scratch_path(spark), _COMPARED_RULES
    )


KMEANS_CONVERGENCE_REPORT_SQL = f"""{_iterations_sql()},
states AS (
    SELECT n, shift, n - coalesce(max(n) FILTER (shift > 1e-9) OVER (ORDER BY n), 0) AS streak FROM moves
    UNION ALL SELECT 0, 'infinity'::DOUBLE, 0)
SELECT max_rounds, threshold::DOUBLE AS threshold, shift <= threshold OR streak >= 2 AS converged, n AS rounds_run,
       shift AS max_shift_last, streak AS unchanged_streak
FROM (VALUES (20, 0.001), (20, 5000), (20, -1), (2, 0.001), (0, 0.001)) rules(max_rounds, threshold)
JOIN states ON n <= max_rounds WHERE converged OR n = max_rounds
QUALIFY n = min(n) OVER (PARTITION BY max_rounds, threshold)"""


def kmeans_centre_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each centre's position and shift after every iteration."""
    [points] = read(spark, data_dir, "data_points")
    run = clustering.fit_and_save(
        points, start(spark, data_dir, "main"), new_scratch_path(spark)
    )
    return results.history_table(spark, run)


KMEANS_CENTRE_HISTORY_SQL = (
    _iterations_sql() + "SELECT iteration, cid, w, x, y, z, shift FROM history"
)


def kmeans_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final centres of a run initialized from 'k6', paused after three iterations and resumed."""
    [points] = read(spark, data_dir, "data_points")
    centres = start(spark, data_dir, "k6")
    output_path = new_scratch_path(spark)
    clustering.fit_and_save(points, centres, output_path, pause_after=3)
    last_iteration = clustering.fit_and_save(
        points, centres, output_path, resume=True
    ).last
    return results.centre_table(spark, last_iteration.centres).withColumn(
        "rounds_run", lit(last_iteration.number)
    )


KMEANS_RESUME_SQL = (
    _iterations_sql("k6") + "SELECT cid, w, x, y, z, iteration AS rounds_run FROM final"
)


def nearest_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to the nearest of the 400 centres in the set 'k400'."""
    return results.nearest_centre(
        *read(spark, data_dir, "data_points"), start(spark, data_dir, "k400")
    )


NEAREST_CENTRE_SQL = sql.nearest_start_centre("k400")


def kmeans_single_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one iteration from the centre set 'main' and return each centre with its point count and shift."""
    input_paths = paths(data_dir, "data_points", "start_centres")
    return clustering.kmeans_step(
        spark, *input_paths, new_scratch_path(spark), start_name="main"
    )


KMEANS_SINGLE_ROUND_SQL = f"""{_iterations_sql(limit=1)}
SELECT cid, n_points, w, x, y, z, shift, shift <= 1e-9 AS unchanged FROM final"""


def kmeans_choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the final sum of squared errors for 3, 6, 12 and 24 initial centres."""
    initial_centre_sets = {
        name: start(spark, data_dir, name) for name in _COMPARED_SETS
    }
    return results.compare_start_sets(
        *read(spark, data_dir, "data_points"), initial_centre_sets
    )


KMEANS_CHOOSE_K_SQL = " UNION ALL ".join(
    f"""({_iterations_sql(name)}
    SELECT '{name}' AS set_name, (SELECT count(*) FROM step0)::INT AS k_start,
           (SELECT count(*) FROM final)::INT AS k_final,
           rounds_run, converged, (SELECT coalesce(sum(squared[1]), 0) FROM labelled) AS sse FROM ending)"""
    for name in _COMPARED_SETS
)


def kmeans_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final centres of a run with all four features standardized."""
    return results.standardized_centres(
        *read(spark, data_dir, "data_points"), start(spark, data_dir, "main")
    )


KMEANS_STANDARDIZED_SQL = (
    _iterations_sql(standardized=True) + "SELECT cid, w, x, y, z, n_points FROM final"
)


def cluster_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, SSE, radius and simplified silhouette score of each fitted cluster."""
    [points] = read(spark, data_dir, "data_points")
    return results.cluster_quality(
        points, fit_centres(points, start(spark, data_dir, "main"))
    )


CLUSTER_QUALITY_SQL = f"""{_iterations_sql()}
SELECT cid, count(*) AS n_points, sum(squared[1]) AS sse, sqrt(max(squared[1])) AS radius,
       avg(CASE WHEN squared[2] > 0 THEN 1 - sqrt(squared[1]) / sqrt(squared[2]) ELSE 0 END) AS silhouette
FROM labelled GROUP BY cid"""


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points whose distance to their centre exceeds three times the cluster's RMS distance."""
    [points] = read(spark, data_dir, "data_points")
    return results.cluster_outliers(
        points, fit_centres(points, start(spark, data_dir, "main"))
    )


CLUSTER_OUTLIERS_SQL = f"""{_iterations_sql()}
SELECT w, x, y, z, cid, sqrt(squared[1]) AS distance, sqrt(avg(squared[1]) OVER (PARTITION BY cid)) AS cluster_rms
FROM labelled QUALIFY distance > 3 * cluster_rms"""


def kmeans_auto_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten clusters with automatically initialized centres."""
    return clustering.kmeans_auto_start(
        spark, *paths(data_dir, "data_points"), new_scratch_path(spark)
    )
