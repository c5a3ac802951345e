"""Streaming jobs over the activity log.

Each job reads the Parquet files in its source directory, writes its tables and checkpoint under `target`,
and returns its main table. When restarted with the same target, it resumes from the checkpoint.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    try_add,
)

from kithscope import schemas
from kithscope.functions.ticks import period_index
from kithscope.operators import parsing
from kithscope.operators.network import is_view, with_profile_labels
from kithscope.operators.pages import (
    FOLLOW_UP_TICKS,
    TOP_PAGES,
    drop_incomplete_actions,
)
from kithscope.operators.staleness import NINETY_DAYS_IN_HOURS
from kithscope.plans.ranking import get_top_k_per_group
from kithscope.plans.shapes import run_concurrently, union_all
from kithscope.plans.sizing import get_shuffle_partitions
from kithscope.plans.skew import prefilter_for_join
from kithscope.plans.workspace import materialized
from kithscope.sources.inputs import read_profiles
from kithscope.sources.tables import DELETED_COLUMN, AppendTable, KeyedTable
from kithscope.streaming import silences
from kithscope.streaming.runner import (
    FileStream,
    Pace,
    deduplicate_stream,
    pack_into_arrays,
)

_IDS_PER_PACK = 512


def ingest_activity(
    spark: SparkSession, lines: str, target: str, *, pace: Pace = Pace()
) -> DataFrame:
    """Validate incoming activity lines, keep the first line per action and quarantine rejected lines.

    The state store tracks the minimum `line_id` per action, so micro-batches never read the table. Files may arrive
    out of order: a line that precedes a stored one is also appended, and ``corrections`` marks the old row as superseded.
    """
    source = FileStream(spark, lines, schemas.LINES, target, pace)
    parsed_df = parsing.clear_accepted_raw_lines(parsing.parse_activity(source.rows))
    actions = AppendTable(
        spark,
        f"{target}/actions",
        parsed_df.select(*schemas.ACTIVITY.names, "line_id").schema,
    )
    corrections = AppendTable(spark, f"{target}/corrections", "action_id bigint")
    quarantine = AppendTable(
        spark, f"{target}/quarantine", parsing.get_rejected_rows(parsed_df).schema
    )
    running_aggs = F.min("line_id").alias("line_id"), count("*").alias("lines_so_far")
    action_state = (
        parsing.get_accepted_rows(parsed_df).groupBy("action_id").agg(*running_aggs)
    )

    def process_batch(lines_and_state: DataFrame, batch_id: int) -> None:
        with materialized(lines_and_state) as batch_df:
            state_updates = batch_df.dropna(subset="lines_so_far").select(
                action_state.columns
            )
            first_line = F.min(struct("line_id", *schemas.ACTIVITY.names[1:])).alias(
                "line"
            )
            candidates = (
                parsing.get_accepted_rows(batch_df)
                .groupBy("action_id")
                .agg(first_line, count("*").alias("lines_now"))
            )
            earliest_lines = candidates.select("action_id", "line.*", "lines_now").join(
                state_updates, ["action_id", "line_id"]
            )
            with materialized(earliest_lines) as new_actions:
                run_concurrently(
                    spark,
                    lambda: actions.write(batch_id, new_actions),
                    lambda: corrections.write(
                        batch_id, new_actions.filter("lines_so_far > lines_now")
                    ),
                    lambda: quarantine.write(
                        batch_id, parsing.get_rejected_rows(batch_df)
                    ),
                )

    source.run(union_all([parsed_df, action_state]), "update", process_batch)
    committed_batch_ids = sorted(set(actions.batches()) & set(corrections.batches()))
    actions_df = actions.read_batches(committed_batch_ids)
    corrections_df = corrections.read_batches(committed_batch_ids)
    is_superseded = (actions_df["action_id"] == corrections_df["action_id"]) & (
        actions_df["batch"] < corrections_df["batch"]
    )
    return actions_df.join(corrections_df, is_superseded, "left_anti").drop("batch")


def top_pages(
    spark: SparkSession,
    activity: str,
    profiles: str,
    target: str,
    *,
    window: int = 3600,
    k: int = TOP_PAGES,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain a leaderboard of the `k` most visited pages per tumbling window of `window` ticks.

    Counts only increase, so a window's new top k can be computed from its previous top k and the updated pages.
    """
    source = FileStream(spark, activity, schemas.ACTIVITY, target, pace)
    window_start = (period_index("action_time", window) * window).alias("window_start")
    visits = source.rows.select(
        "action_id", window_start, col("what_page").alias("id")
    ).dropna()
    counts = (
        deduplicate_stream(visits, "action_id")
        .groupBy("window_start", "id")
        .agg(count("*").alias("visits"))
    )
    schema = "window_start bigint, place int, what_page bigint, nick_name string, visits bigint"
    leaderboard = KeyedTable(
        spark, f"{target}/leaderboard", schema, key=["window_start", "place"]
    )
    owners = read_profiles(spark, profiles).select("id", "nick_name")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(
            get_top_k_per_group(batch_df, "window_start", k, desc("visits"), "id")
        ) as batch_top_k:
            labelled_df = with_profile_labels(
                batch_top_k, prefilter_for_join(owners, batch_top_k, "id"), "nick_name"
            )
            previous_top_k = leaderboard.read(before=batch_id).join(
                batch_top_k, "window_start", "left_semi"
            )
            candidates = (
                union_all(
                    [previous_top_k, labelled_df.withColumnRenamed("id", "what_page")]
                )
                .groupBy("window_start", "what_page")
                .agg(
                    F.max("visits").alias("visits"),
                    max_by("nick_name", "visits").alias("nick_name"),
                )
            )
            leaderboard.upsert(
                batch_id,
                get_top_k_per_group(
                    candidates, "window_start", k, desc("visits"), "what_page"
                ),
            )

    source.run(counts, "update", process_batch)
    return leaderboard.read()


def user_access_stats(
    spark: SparkSession, activity: str, target: str, *, pace: Pace = Pace()
) -> DataFrame:
    """Maintain each user's action count, exact distinct page count and last action time.

    State is keyed by (user, page) instead of holding one set per user, so hot keys such as crawlers do not skew it.
    """
    source = FileStream(spark, activity, schemas.ACTIVITY, target, pace)
    actions = source.rows.filter(col("by_who").isNotNull())
    new_pages = deduplicate_stream(
        actions.select("by_who", "what_page").dropna(), "by_who", "what_page"
    )
    totals = (
        union_all(
            [
                actions.select("by_who", "action_time"),
                new_pages.toDF("by_who", "new_page"),
            ]
        )
        .groupBy("by_who")
        .agg(
            count_if(col("new_page").isNull()).alias("total_actions"),
            count("new_page").alias("distinct_pages"),
            F.max("action_time").alias("last_action_time"),
        )
    )
    stats = KeyedTable(spark, f"{target}/user_stats", totals.schema, key=["by_who"])
    source.run(
        totals, "update", lambda batch_df, batch_id: stats.upsert(batch_id, batch_df)
    )
    return stats.read()


def region_traffic(
    spark: SparkSession,
    activity: str,
    profiles: str,
    target: str,
    *,
    window: int = 3600,
    slide: int = 900,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain action and view counts per visitor region (null if unknown) over sliding windows of ticks.

    Actions are pre-aggregated by user and slide before the profile join to reduce skew from highly active
    users, then by region and slide before being exploded into the overlapping windows.
    """
    if window % slide:
        raise ValueError("the window must be a multiple of the slide")
    source = FileStream(spark, activity, schemas.ACTIVITY, target, pace)
    slide_start = (period_index("action_time", slide) * slide).alias("slide_start")
    actions = source.rows.select(
        "action_id", col("by_who").alias("id"), slide_start, is_view().alias("is_view")
    )
    schema = "window_start bigint, region_code int, actions bigint, n_views bigint"
    traffic = KeyedTable(
        spark, f"{target}/traffic", schema, key=["window_start", "region_code"]
    )
    regions = read_profiles(spark, profiles).select("id", "region_code")
    count_aggs = [count("*").alias("actions"), count_if("is_view").alias("n_views")]
    sum_aggs = [F.sum(name).alias(name) for name in ("actions", "n_views")]
    window_starts = sequence(
        col("slide_start") - (window - slide), "slide_start", lit(slide)
    )
    window_start = explode(window_starts).alias("window_start")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(
            batch_df.groupBy("id", "slide_start").agg(*count_aggs)
        ) as user_counts:
            enriched_df = user_counts.join(
                prefilter_for_join(regions, user_counts, "id"), "id", "left"
            )
            increments = (
                enriched_df.groupBy("region_code", "slide_start")
                .agg(*sum_aggs)
                .select("*", window_start)
            )
            affected_windows = (
                user_counts.select("slide_start").distinct().select(window_start)
            )
            previous_totals = traffic.read(before=batch_id).join(
                affected_windows, "window_start", "left_semi"
            )
            traffic.upsert(
                batch_id,
                union_all([increments, previous_totals])
                .groupBy(traffic.key)
                .agg(*sum_aggs),
            )

    source.run(
        deduplicate_stream(actions.dropna(subset="slide_start"), "action_id"),
        "append",
        process_batch,
    )
    return traffic.read()


def inactivity_alerts(
    spark: SparkSession,
    activity: str,
    target: str,
    *,
    silence: int = NINETY_DAYS_IN_HOURS,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain one alert per user inactivity gap, closed when the user returns and corrected by late data.

    Closed gaps are tracked per user in the state store, and only changes are emitted. Recently active users stay
    on a watch list until they act again or fall more than `silence` ticks behind the latest event time. Each
    micro-batch therefore reads only its own rows and the watch list, regardless of history size.
    """
    source = FileStream(spark, activity, schemas.ACTIVITY, target, pace)
    watch_list = KeyedTable(
        spark,
        f"{target}/watch_list",
        "by_who bigint, silent_since bigint",
        key=["by_who"],
    )
    schema = "by_who bigint, silent_since bigint, returned_at bigint"
    alerts = KeyedTable(
        spark,
        f"{target}/alerts",
        schema,
        key=["by_who", "silent_since"],
        snapshots=False,
    )

    def exceeds_inactivity_threshold(last_actions: DataFrame) -> Column:
        max_event_time = lit(last_actions.agg(F.max("silent_since")).first()[0])
        return coalesce(
            max_event_time > try_add("silent_since", lit(silence)), lit(False)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df) as changes:
            closed_gaps, retracted_gaps, new_last_seen, stale_last_seen = (
                changes.filter(col("change") == change_type)
                for change_type in silences.CHANGES
            )
            previous_last_seen = watch_list.read(before=batch_id)
            last_seen = union_all(
                [
                    previous_last_seen.join(stale_last_seen, "by_who", "left_anti"),
                    new_last_seen,
                ]
            )
            was_inactive = exceeds_inactivity_threshold(previous_last_seen)
            is_inactive = exceeds_inactivity_threshold(last_seen)
            false_alerts = stale_last_seen.filter(was_inactive).join(
                closed_gaps, alerts.key, "left_anti"
            )
            upserts = union_all([closed_gaps, last_seen.filter(is_inactive)])
            deletes = union_all([retracted_gaps, false_alerts])
            alert_changes = [
                df.withColumn(DELETED_COLUMN, lit(df is deletes))
                for df in (upserts, deletes)
            ]
            run_concurrently(
                spark,
                lambda: alerts.upsert(batch_id, union_all(alert_changes)),
                lambda: watch_list.replace_all(
                    batch_id, last_seen.filter(~is_inactive)
                ),
            )

    source.run(
        silences.track_inactivity_changes(source.rows, silence), "append", process_batch
    )
    return alerts.read()


def view_follow_ups(
    spark: SparkSession,
    activity: str,
    target: str,
    *,
    within: int = FOLLOW_UP_TICKS,
    pace: Pace = Pace(),
) -> DataFrame:
    """Join each follow-up to views with the same user and page up to `within` ticks earlier, in any arrival order.

    The join key includes a short time bucket, so even a bot's actions on one page are compared only with
    those close in time. Each follow-up is exploded into the one or two buckets that its lookback covers.

    A burst within one bucket still creates a hot key, so simultaneous actions are joined as arrays of IDs, and
    the matches are repartitioned across all tasks before the arrays are exploded.
    """
    source = FileStream(spark, activity, schemas.ACTIVITY, target, pace)
    actions = drop_incomplete_actions(source.rows)
    bucket_ticks = within + 1

    def prepare_join_side(df: DataFrame, prefix: str, lookback: int) -> DataFrame:
        bucket = period_index("action_time", bucket_ticks)
        overlaps_previous = pmod("action_time", lit(bucket_ticks)) < lookback
        return pack_into_arrays(
            deduplicate_stream(df.drop("is_view"), "action_id"),
            "action_id",
            _IDS_PER_PACK,
        ).select(
            "by_who",
            "what_page",
            explode(sequence(bucket - overlaps_previous.cast("bigint"), bucket)).alias(
                "slot"
            ),
            col("action_id").alias(f"{prefix}_ids"),
            col("action_time").alias(f"{prefix}_time"),
        )

    views = prepare_join_side(actions.filter(col("is_view")), "view", lookback=0)
    follow_ups = prepare_join_side(
        actions.filter(~col("is_view")), "follow_up", lookback=within
    )
    matched_df = (
        views.join(follow_ups, ["by_who", "what_page", "slot"])
        .selectExpr(
            "view_ids",
            "follow_up_ids",
            "by_who",
            "what_page",
            "follow_up_time - view_time AS lag_ticks",
        )
        .filter(col("lag_ticks").between(0, within))
    )
    schema = "view_id bigint, follow_up_id bigint, by_who bigint, what_page bigint, lag_ticks bigint"
    pairs = AppendTable(spark, f"{target}/pairs", schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the ID arrays first so that repartitioning is deterministic across task retries.
        with materialized(batch_df) as packed_df:
            repartitioned_df = packed_df.repartition(
                get_shuffle_partitions(spark), "view_ids", "follow_up_ids"
            )
            per_view_df = repartitioned_df.withColumn("view_id", explode("view_ids"))
            pairs.write(
                batch_id,
                per_view_df.withColumn("follow_up_id", explode("follow_up_ids")),
            )

    source.run(matched_df, "append", process_batch)
    return pairs.read()
