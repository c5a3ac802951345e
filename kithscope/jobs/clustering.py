"""K-means jobs. Points are read from a point table, a line table or ``w,x,y,z`` text files."""

from collections.abc import Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kithscope import schemas
from kithscope.jobs.centre_files import RunFolder, format_centres, save_centres
from kithscope.operators import parsing
from kithscope.operators.clustering import results
from kithscope.operators.clustering.centres import Centres, get_initial_centres
from kithscope.operators.clustering.kmeans import Run, StopRule, fit, iterate
from kithscope.operators.clustering.points import PointBlocks, with_nearest_centre
from kithscope.operators.clustering.seeding import fit_clusters
from kithscope.sources.inputs import read_table
from kithscope.sources.lines import is_line_source, read_raw_lines
from kithscope.sources.sinks import COMMA, TAB, as_text, write_text

CENTRES_MODE = "centers"
ASSIGNMENTS_MODE = "assignments"


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Read points as (w, x, y, z), skipping lines without four finite numbers."""
    if not is_line_source(spark, path):
        return read_table(spark, path, schemas.POINTS)
    return parsing.get_accepted_rows(
        parsing.parse_points(read_raw_lines(spark, path))
    ).select(*schemas.AXES)


def read_initial_centres(
    spark: SparkSession, path: str, name: str | None = None
) -> Centres:
    """Read initial centres from text in either supported format, or from a table of initial centres.

    `name` selects one text file, or one set of centres in the table. A non-numeric coordinate raises ValueError.
    """
    if not is_line_source(spark, path):
        table = read_table(spark, path, schemas.START_CENTRES)
        return (
            get_initial_centres(table, name)
            if name
            else Centres.from_table(table, "centre_no")
        )
    lines = read_raw_lines(spark, path)
    parsed = parsing.parse_start_centres(
        lines.filter(col("file_name") == name) if name else lines
    )
    if (
        invalid_row := parsed.filter(col("status") == parsing.BAD_NUMBER)
        .orderBy("line_id")
        .first()
    ):
        raise ValueError(
            f"a coordinate in {invalid_row['file_name']} is not a number: {invalid_row['raw_line']!r}"
        )
    return Centres.from_table(parsing.get_accepted_rows(parsed), "line_id")


def fit_and_save(
    points: DataFrame,
    initial_centres: Centres,
    output_base: str,
    stop_rule: StopRule = StopRule(),
    *,
    resume: bool = False,
    pause_after: int | None = None,
) -> Run:
    """Fit K-means, checkpointing the centres after each iteration and writing a convergence report at the end.

    A new run first archives any previous output; with `resume` it continues from the last complete
    iteration instead. `pause_after` stops after that many iterations so the run can be resumed later.
    """
    run = Run.starting_at(initial_centres, stop_rule)
    run_folder = RunFolder(points.sparkSession, output_base)
    if resume and (history := run_folder.saved_history()):
        if format_centres(history[0].centres) != format_centres(initial_centres):
            raise ValueError(f"the run saved in {output_base} began from other centres")
        run.history = history
    else:
        run_folder.clear()
        run_folder.save_iteration(run.last)
    with PointBlocks(points) as blocks:
        for _ in islice(iterate(blocks, [run]), pause_after):
            run_folder.save_iteration(run.last)
    if run.finished:
        run_folder.save_report(run)
    return run


def kmeans(
    spark: SparkSession,
    points: str,
    start_centres: str,
    output_base: str,
    max_rounds: int,
    threshold: float,
    mode: str,
    *,
    start_name: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run K-means from initial centres. Mode 'centers' returns the centres; 'assignments' also labels each point."""
    if mode.lower() not in (CENTRES_MODE, ASSIGNMENTS_MODE):
        raise ValueError(
            f"the mode is {CENTRES_MODE!r} or {ASSIGNMENTS_MODE!r}, not {mode!r}"
        )
    points_df = read_points(spark, points)
    initial = read_initial_centres(spark, start_centres, start_name)
    centres = fit_and_save(
        points_df, initial, output_base, StopRule(max_rounds, threshold), resume=resume
    ).last.centres
    if mode.lower() == CENTRES_MODE:
        return results.centre_table(spark, centres)
    _write_assignments(points_df, centres, RunFolder(spark, output_base).assignments)
    return results.assignments(points_df, centres)


def _write_assignments(points: DataFrame, centres: Centres, path: str) -> None:
    """Write ``w,x,y,z,cid,cw,cx,cy,cz<TAB>1`` lines. The suffix after the point is formatted once per centre."""
    suffixes = tuple(
        COMMA.join(map(as_text, centre)) + f"{TAB}1" for centre in centres.rows()
    )
    lines = with_nearest_centre(
        points.select(*schemas.AXES), Centres(suffixes, centres.positions)
    )
    write_text(lines, path, COMMA, replace=True, escape=False)


def kmeans_step(
    spark: SparkSession,
    points: str,
    start_centres: str,
    output: str,
    *,
    start_name: str | None = None,
) -> DataFrame:
    """Run one K-means iteration and write the updated centres for use as input to the next one."""
    run = Run.starting_at(
        read_initial_centres(spark, start_centres, start_name), StopRule(max_rounds=1)
    )
    with PointBlocks(read_points(spark, points)) as blocks:
        fit(blocks, [run])
    save_centres(spark, output, run.last.centres)
    return results.iteration_table(spark, run.last)


def compare_stop_rules(
    points: DataFrame, centres: Centres, output_base: str, rules: Sequence[StopRule]
) -> DataFrame:
    """Write a convergence report per stop rule. Runs share initial centres, so each iteration is computed once."""
    with PointBlocks(points) as blocks:
        runs = fit(blocks, [Run.starting_at(centres, rule) for rule in rules])
    for run in runs:
        run_name = f"limit_{run.rule.max_rounds}_threshold_{run.rule.threshold}"
        RunFolder(points.sparkSession, f"{output_base}/{run_name}").save_report(run)
    return results.convergence_table(points.sparkSession, runs)


def kmeans_auto_start(
    spark: SparkSession,
    points: str,
    output: str,
    *,
    k: int = 10,
    seed: int = 0,
    max_iterations: int = 200,
) -> DataFrame:
    """Fit k centres with automatic initialisation and write them for reuse as initial centres."""
    clustering = fit_clusters(
        read_points(spark, points), k, seed=seed, max_iterations=max_iterations
    )
    save_centres(spark, output, clustering.centres)
    return results.clustering_table(spark, clustering)
