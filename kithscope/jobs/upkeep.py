"""Jobs that derive tables from the whole network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kithscope.operators import profiles as profile_summaries
from kithscope.operators import sketches, staleness
from kithscope.sources.inputs import read_activity, read_follows, read_profiles
from kithscope.sources.sinks import write_split_by_flag, write_table


def purge_outdated(
    spark: SparkSession,
    profiles: str,
    follows: str,
    activity: str,
    output_base: str,
    *,
    cutoff: int = staleness.CUTOFF,
) -> DataFrame:
    """Write live and archived profiles and follows as four tables, and return a summary of the live network."""
    flagged_dfs = staleness.mark_live(
        read_profiles(spark, profiles),
        read_follows(spark, follows),
        read_activity(spark, activity),
        cutoff,
    )
    tables = {}
    for dataset, df in zip(("profiles", "follows"), flagged_dfs):
        table_names = f"live_{dataset}", f"archived_{dataset}"
        tables.update(
            zip(
                table_names,
                write_split_by_flag(df, "is_live", output_base, *table_names),
            )
        )
    return staleness.describe_live_network(staleness.PurgedNetwork(**tables))


def profile_scorecard(
    spark: SparkSession,
    profiles: str,
    follows: str,
    activity: str,
    output: str,
    *,
    cutoff: int = staleness.CUTOFF,
) -> DataFrame:
    """Write one wide row of follow, activity, popularity and staleness metrics per profile."""
    scorecard = profile_summaries.profile_scorecard(
        read_profiles(spark, profiles),
        read_follows(spark, follows),
        read_activity(spark, activity),
        cutoff,
    )
    return write_table(scorecard, output)


def summarize_audiences(
    spark: SparkSession, activity: str, summaries: str
) -> DataFrame:
    """Write a distinct-visitor sketch for each page and day."""
    daily_sketches = sketches.build_daily_audience_sketches(
        read_activity(spark, activity)
    )
    # Sort by day so that Parquet statistics let readers skip data outside the requested day range.
    return write_table(daily_sketches.sortWithinPartitions("day_no"), summaries)


def estimate_audiences(
    spark: SparkSession,
    summaries: str,
    output: str,
    *,
    first_day: int | None = None,
    last_day: int | None = None,
) -> DataFrame:
    """Estimate distinct visitors per page over a range of days, using only the stored sketches."""
    daily_sketches = spark.read.parquet(summaries)
    if first_day is not None:
        daily_sketches = daily_sketches.filter(col("day_no") >= first_day)
    if last_day is not None:
        daily_sketches = daily_sketches.filter(col("day_no") <= last_day)
    return write_table(sketches.estimate_page_audience(daily_sketches), output)
