"""Run the eight standard reports as one restartable job."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kithscope import schemas
from kithscope.jobs import reports as report_jobs
from kithscope.plans.shapes import run_concurrently, create_local_df
from kithscope.sources import files
from kithscope.sources.inputs import validate_input
from kithscope.sources.sinks import read_summary, write_summary

_log = logging.getLogger(__name__)

_INPUT_LAYOUTS = {
    "profiles": schemas.PROFILES,
    "follows": schemas.FOLLOWS,
    "activity": schemas.ACTIVITY,
}

# Maps each report name to its job function and required inputs.
_REPORTS = {
    "hobby_frequency": (report_jobs.hobby_frequency, ["profiles"]),
    "top_pages_all": (report_jobs.top_pages_all, ["activity", "profiles"]),
    "users_with_hobby": (report_jobs.users_with_hobby, ["profiles"]),
    "follower_count_all": (report_jobs.follower_count_all, ["follows", "profiles"]),
    "user_access_stats": (report_jobs.user_access_stats, ["activity"]),
    "popular_among_followed": (report_jobs.popular_among_followed, ["follows"]),
    "outdated_fixed_cutoff": (
        report_jobs.outdated_fixed_cutoff,
        ["activity", "profiles"],
    ),
    "one_way_same_region": (report_jobs.one_way_same_region, ["follows", "profiles"]),
}
STANDARD_REPORTS = tuple(_REPORTS)


class ReportsFailed(RuntimeError):
    """Raised when one or more reports fail. The remaining reports are complete and are skipped on restart."""

    def __init__(self, failures: dict[str, Exception]):
        super().__init__(f"failed reports: {', '.join(failures)}")
        self.failures = failures


def report_suite(
    spark: SparkSession,
    profiles: str,
    follows: str,
    activity: str,
    output_base: str,
    *,
    reports: Sequence[str] = STANDARD_REPORTS,
) -> DataFrame:
    """Write each report to its own subdirectory and return the row counts, skipping completed reports on restart.

    A report is complete once its completion marker exists in ``_finished``. Use a new `output_base` for a new run.
    """
    names = list(dict.fromkeys(reports))
    if unknown := [name for name in names if name not in _REPORTS]:
        raise ValueError(
            f"unknown reports {', '.join(unknown)}; choose from {', '.join(STANDARD_REPORTS)}"
        )
    input_paths = {"profiles": profiles, "follows": follows, "activity": activity}
    for source in sorted({source for name in names for source in _REPORTS[name][1]}):
        validate_input(spark, input_paths[source], _INPUT_LAYOUTS[source])

    def try_run_report(name: str) -> int | Exception:
        try:
            return _run_report(spark, name, input_paths, output_base)
        except Exception as error:
            _log.error("report %s failed: %s", name, error)
            return error

    results = dict(
        zip(
            names,
            run_concurrently(spark, *[partial(try_run_report, name) for name in names]),
        )
    )
    if failures := {
        name: result
        for name, result in results.items()
        if isinstance(result, Exception)
    }:
        raise ReportsFailed(failures) from next(iter(failures.values()))
    return create_local_df(spark, results.items(), "report string, row_count bigint")


def _run_report(
    spark: SparkSession, name: str, input_paths: dict[str, str], output_base: str
) -> int:
    job, sources = _REPORTS[name]
    inputs = {source: input_paths[source] for source in sources}
    output_path = f"{output_base}/{name}"
    marker_path = f"{output_base}/_finished/{name}"
    if files.exists(spark, marker_path) and files.exists(spark, output_path):
        previous_run = read_summary(spark, marker_path)
        if inputs.items() <= previous_run.items():
            return int(previous_run["row_count"])
    files.archive_existing(spark, marker_path)
    files.archive_existing(spark, output_path)
    row_count = job(spark, **inputs, output=output_path).count()
    write_summary(spark, marker_path, {"row_count": row_count, **inputs})
    return row_count
