"""Ingest raw text into typed tables. `lines` is the path to a line table or text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kithscope import schemas
from kithscope.operators import parsing
from kithscope.plans.shapes import run_concurrently, union_all
from kithscope.sources.lines import read_lines
from kithscope.sources.sinks import write_table


class MalformedBatchError(ValueError):
    """Raised when an input file contains a line that would fail a strict job."""


def _write_and_quarantine(
    parsed: DataFrame, table: str, quarantine: str
) -> list[DataFrame]:
    return run_concurrently(
        parsed.sparkSession,
        lambda: write_table(parsing.get_accepted_rows(parsed), table),
        lambda: write_table(parsing.get_rejected_rows(parsed), quarantine),
    )


def number_lines(
    spark: SparkSession, text: str, batch_no: int, table: str
) -> DataFrame:
    """Write a batch of text files to a new line table, the text input format for streaming jobs."""
    return write_table(read_lines(spark, text, batch_no), table, replace=False)


def load_profiles(
    spark: SparkSession, lines: str, table: str, quarantine: str
) -> DataFrame:
    """Parse and load profiles, quarantining headers and lines with too few fields or no id."""
    accepted_df, _ = _write_and_quarantine(
        parsing.parse_profiles(read_lines(spark, lines)), table, quarantine
    )
    return accepted_df


def load_follows(spark: SparkSession, lines: str, table: str) -> DataFrame:
    """Parse and load every follow line, setting missing or unparseable fields to null."""
    parsed = parsing.parse_follows(read_lines(spark, lines))
    return write_table(parsed.select("line_id", *schemas.FOLLOWS.names), table)


def load_activity(
    spark: SparkSession, lines: str, table: str, quarantine: str
) -> DataFrame:
    """Load valid activity lines, quarantine the rest with a reason, and return the status of every line."""
    accepted_df, rejected_df = _write_and_quarantine(
        parsing.parse_activity(read_lines(spark, lines)), table, quarantine
    )
    status_df = union_all(
        [accepted_df.withColumn("status", lit(parsing.OK)), rejected_df]
    )
    return status_df.select("line_id", "status", *schemas.ACTIVITY.names)


def load_points(spark: SparkSession, lines: str, table: str) -> DataFrame:
    """Parse and load points, skipping lines that are invalid for clustering."""
    return write_table(
        parsing.get_accepted_rows(parsing.parse_points(read_lines(spark, lines))), table
    )


def load_centres(spark: SparkSession, lines: str, report: str) -> DataFrame:
    """Read centre files in either format, and report which files are valid, are rejected or contain no centres."""
    parsed = parsing.parse_centres(read_lines(spark, lines))
    return parsing.get_centres_from_valid_files(
        parsed, write_table(parsing.validate_centre_files(parsed), report)
    )


def check_delivery(
    spark: SparkSession,
    profile_lines: str,
    follow_lines: str,
    activity_lines: str,
    report: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Report input files with incomplete or unparseable lines; in strict mode, fail on the first invalid file."""
    sources = {
        "profile_lines": (read_lines(spark, profile_lines), schemas.PROFILES),
        "follow_lines": (read_lines(spark, follow_lines), schemas.FOLLOWS),
        "activity_lines": (read_lines(spark, activity_lines), schemas.ACTIVITY),
    }
    report_df = write_table(parsing.validate_input_files(sources), report)
    if strict and (
        failure := report_df.filter(~col("passed"))
        .orderBy("source_table", "first_bad_line_id")
        .first()
    ):
        raise MalformedBatchError(
            f"{failure['source_table']}: file {failure['file_name']} fails at line {failure['first_bad_line_id']}"
        )
    return report_df
