"""Command-line interface: ``python -m kithscope COMMAND ...``.

Each command maps to a job function. Positional parameters become arguments and keyword-only
parameters become options. The exit code is 0 on success, 1 if the job fails and 2 on a usage error.
"""

import argparse
import dataclasses
import inspect
import sys
import time
from collections.abc import Callable, Mapping, Sequence
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from kithscope.jobs import (
    clustering,
    generating,
    learning,
    loading,
    merging,
    reports,
    suite,
    upkeep,
)
from kithscope.queries.catalogue import QUERIES
from kithscope.session import create_session_builder
from kithscope.sources.sinks import write_table
from kithscope.streaming import activity, follows, points
from kithscope.streaming.runner import Pace


def query(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run a predefined query on a dataset directory and write the result as a Parquet table."""
    if name not in QUERIES:
        raise ValueError(f"unknown query {name!r}; choose from {', '.join(QUERIES)}")
    return write_table(QUERIES[name](spark, data_dir), output)


_BATCH_JOBS = (
    reports.hobby_frequency,
    reports.hobby_frequency_extract,
    reports.top_pages_labelled,
    reports.top_pages_all,
    reports.top_pages_known,
    reports.top_pages_from_text,
    reports.users_with_hobby,
    reports.users_with_hobby_exact,
    reports.users_with_hobby_sorted,
    reports.follower_count_all,
    reports.follower_count_known,
    reports.following_count,
    reports.user_access_stats,
    reports.page_access_stats,
    reports.popular_among_followed,
    reports.popular_among_profiles,
    reports.outdated_fixed_cutoff,
    reports.outdated_relative,
    reports.one_way_same_region,
    suite.report_suite,
    clustering.kmeans,
    clustering.kmeans_step,
    clustering.kmeans_auto_start,
    loading.number_lines,
    loading.load_profiles,
    loading.load_follows,
    loading.load_activity,
    loading.load_points,
    loading.load_centres,
    loading.check_delivery,
    merging.upsert_profiles,
    merging.append_activity,
    merging.refresh_follower_counts,
    upkeep.purge_outdated,
    upkeep.profile_scorecard,
    upkeep.summarize_audiences,
    upkeep.estimate_audiences,
    learning.segment_users,
    learning.forecast_inactivity,
    learning.forecast_follow_backs,
    learning.infer_hobbies,
    learning.recommend_pages,
    generating.generate,
    query,
)
_STREAMING_JOBS = (
    activity.ingest_activity,
    activity.top_pages,
    activity.user_access_stats,
    activity.region_traffic,
    activity.inactivity_alerts,
    activity.view_follow_ups,
    follows.follower_counts,
    follows.one_way_same_region,
    points.cluster_totals,
    points.kmeans_online,
)
Commands = Mapping[str, Callable[..., DataFrame]]
COMMANDS: Commands = {
    (prefix + job.__name__).replace("_", "-"): job
    for prefix, jobs in (("", _BATCH_JOBS), ("stream_", _STREAMING_JOBS))
    for job in jobs
}


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    flag = "--" + name.replace("_", "-")
    if annotation is bool:
        parser.add_argument(flag, action="store_true")
        return
    arg_type = next(iter(get_args(annotation)), annotation)
    nargs = "+" if get_origin(annotation) is Sequence else None
    parser.add_argument(
        flag, type=arg_type, nargs=nargs, default=default, help="default: %(default)s"
    )


def build_parser(
    jobs: Commands = COMMANDS, program: str = "kithscope"
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in jobs.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.kind is not parameter.KEYWORD_ONLY:
                subparser.add_argument(parameter.name, type=parameter.annotation)
            elif parameter.annotation is Pace:
                for field in dataclasses.fields(Pace):
                    _add_option(subparser, field.name, field.type, field.default)
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Commands = COMMANDS,
    program: str = "kithscope",
) -> int:
    arguments = vars(build_parser(jobs, program).parse_args(argv))
    name = arguments.pop("command")
    if jobs[name] in _STREAMING_JOBS:
        arguments["pace"] = Pace(
            **{
                field.name: arguments.pop(field.name)
                for field in dataclasses.fields(Pace)
            }
        )
    spark = create_session_builder(f"{program} {name}").getOrCreate()
    start_time = time.monotonic()
    try:
        jobs[name](spark, **arguments)
    except (OSError, ValueError, suite.ReportsFailed) as error:
        print(f"{name} failed: {error}", file=sys.stderr)
        return 1
    print(f"{name} finished in {time.monotonic() - start_time:.1f} s")
    return 0
