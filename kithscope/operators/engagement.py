"""User engagement metrics: activity counts, sessions, active users and retention."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lag,
    lit,
    sequence,
    shiftright,
    try_subtract,
    when,
)

from kithscope.functions.ticks import day_index, period_index
from kithscope.plans.sizing import num_partitions_for_rows
from kithscope.plans.skew import HotKeys, lookup_join
from kithscope.plans.workspace import materialize

SESSION_GAP = 1800
_DAYS_PER_WEEK = 7


def user_access_stats(activity: DataFrame) -> DataFrame:
    """Count each user's activity log rows and distinct pages accessed."""
    return (
        activity.filter(col("by_who").isNotNull())
        .groupBy("by_who")
        .agg(
            count("*").alias("total_actions"),
            count_distinct("what_page").alias("distinct_pages"),
        )
    )


def activity_spans(activity: DataFrame, gap: int) -> DataFrame:
    """Return (by_who, slot, first_time, last_time) for each user and time slot of `gap` + 1 ticks.

    An idle period longer than `gap` cannot fit inside a slot, so the spans preserve every session boundary.
    The number of spans per user is bounded by the log's time range rather than by the user's row count.
    """
    return (
        activity.dropna(subset=["by_who", "action_time"])
        .groupBy("by_who", period_index("action_time", gap + 1).alias("slot"))
        .agg(
            F.min("action_time").alias("first_time"),
            F.max("action_time").alias("last_time"),
        )
    )


def _session_no(user_window: WindowSpec, gap: int) -> Column:
    is_session_start = when(col("pause") <= gap, 0).otherwise(1)
    return F.sum(is_session_start).over(
        user_window.rowsBetween(Window.unboundedPreceding, 0)
    )


def _aggregate_sessions(actions: DataFrame) -> DataFrame:
    return actions.groupBy("by_who", "session_no").agg(
        F.min("action_time").alias("start_time"),
        F.max("action_time").alias("end_time"),
        count("*").alias("total_actions"),
        count_distinct("what_page").alias("distinct_pages"),
    )


def user_sessions(activity: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Group each user's actions into sessions, split by more than `gap` ticks of inactivity.

    Most users' actions are shuffled once, then deduplicated, sessionized and aggregated within the partition.
    To avoid skew, a hot key's actions are never sent to a single partition: its session numbers are computed
    on `activity_spans` and joined back. The partition count scales with the row count to bound task memory.
    """
    actions = activity.select("action_id", "by_who", "what_page", "action_time").dropna(
        subset=["by_who", "action_time"]
    )
    num_partitions = num_partitions_for_rows(activity)
    hot_keys = HotKeys(actions, "by_who", num_partitions)
    sessions = _aggregate_sessions(
        _sessionize_by_user(
            actions.filter(~hot_keys.matches).repartition(num_partitions, "by_who"), gap
        )
    )
    if not hot_keys.found:
        return sessions
    return sessions.unionByName(
        _aggregate_sessions(_sessionize_by_slot(actions.filter(hot_keys.matches), gap))
    )


def _sessionize_by_user(actions: DataFrame, gap: int) -> DataFrame:
    user_window = Window.partitionBy("by_who").orderBy("action_time", "action_id")
    is_duplicate = col("action_id").eqNullSafe(lag("action_id").over(user_window))
    idle_time = try_subtract("action_time", lag("action_time").over(user_window))
    deduplicated = actions.withColumns(
        {"is_copy": is_duplicate, "pause": idle_time}
    ).filter(~col("is_copy"))
    return deduplicated.withColumn("session_no", _session_no(user_window, gap))


def _sessionize_by_slot(actions: DataFrame, gap: int) -> DataFrame:
    user_window = Window.partitionBy("by_who").orderBy("slot")
    idle_time = try_subtract("first_time", lag("last_time").over(user_window))
    spans = activity_spans(actions, gap).withColumn("pause", idle_time)
    session_lookup = materialize(
        spans.select(
            "by_who", "slot", _session_no(user_window, gap).alias("session_no")
        )
    )
    actions_with_slot = actions.withColumn("slot", period_index("action_time", gap + 1))
    return lookup_join(
        actions_with_slot.distinct(),
        session_lookup,
        ["by_who", "slot"],
        skew_of=actions_with_slot,
    )


def _dated_actions(activity: DataFrame) -> DataFrame:
    actions = activity.select(
        "action_id", "by_who", day_index("action_time").alias("day_no")
    )
    return actions.dropna(subset=["by_who", "day_no"])


def _count_distinct_actions_per_day(actions: DataFrame) -> DataFrame:
    """Count distinct ids with 64-bit bitmaps. Ids follow arrival order, so this shrinks the shuffle by up to 64x."""
    bitmap_agg = expr("bit_or(shiftleft(1L, CAST(action_id & 63 AS int))) AS bits")
    bitmaps = actions.groupBy("day_no", shiftright("action_id", 6)).agg(bitmap_agg)
    return bitmaps.groupBy("day_no").agg(F.sum(bit_count("bits")).alias("actions"))


def daily_active_users(activity: DataFrame) -> DataFrame:
    """Count actions, active users, new users and trailing seven-day active users for each day with activity.

    Each active user-day contributes only to the seven-day windows that none of the user's earlier
    active days already covers. This turns the rolling distinct count into a plain sum.
    """
    actions = _dated_actions(activity)
    user_days = actions.select("by_who", "day_no").distinct()
    previous_day = lag("day_no").over(Window.partitionBy("by_who").orderBy("day_no"))
    is_new = col("pause").isNull()
    is_same_day = col("ahead") == 0
    user_counts = (
        user_days.withColumn("pause", col("day_no") - previous_day)
        .withColumn("ahead", explode(sequence(lit(0), lit(_DAYS_PER_WEEK - 1))))
        .groupBy((col("day_no") + col("ahead")).alias("day_no"))
        .agg(
            count_if(is_same_day).alias("active_users"),
            count_if(is_same_day & is_new).alias("new_users"),
            count_if(is_new | (col("pause") + col("ahead") >= _DAYS_PER_WEEK)).alias(
                "active_users_7d"
            ),
        )
    )
    return _count_distinct_actions_per_day(actions).join(user_counts, "day_no")


def cohort_retention(activity: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts of users grouped by their first active day."""
    user_days = _dated_actions(activity).select("by_who", "day_no").distinct()
    cohort_activity = (
        user_days.withColumn(
            "cohort_day", F.min("day_no").over(Window.partitionBy("by_who"))
        )
        .groupBy("cohort_day", (col("day_no") - col("cohort_day")).alias("days_since"))
        .agg(count("*").alias("active_users"))
    )
    # The whole cohort is active on its first day, so the maximum daily count is the cohort size.
    cohort_stats = cohort_activity.withColumn(
        "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_day"))
    )
    return cohort_stats.select(
        "cohort_day",
        "days_since",
        "cohort_size",
        "active_users",
        (col("active_users") / col("cohort_size")).alias("retention"),
    )
