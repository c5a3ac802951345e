"""Core transformations of the network data, shared by most analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from kithscope.plans.skew import prepare_lookup_join

# Shown in place of a nickname or job title when an id has no profile.
MISSING_PROFILE_LABEL = "N/A"

# An action whose type starts with this prefix is a view; any other is a follow-up.
VIEW_PREFIX = "viewed"


def is_view() -> Column:
    return col("action_type").startswith(VIEW_PREFIX)


def count_rows_per_id(df: DataFrame, id_column: str, count_column: str) -> DataFrame:
    """Return (id, `count_column`) with the row count for each non-null id."""
    return (
        df.select(col(id_column).alias("id"))
        .dropna()
        .groupBy("id")
        .agg(count("*").alias(count_column))
    )


def with_row_count(
    profiles: DataFrame, df: DataFrame, id_column: str, count_column: str
) -> DataFrame:
    """Add the number of rows in `df` that match each profile's id, or zero if none match."""
    return profiles.join(
        count_rows_per_id(df, id_column, count_column), "id", "left"
    ).fillna(0, [count_column])


def with_profile_labels(
    df: DataFrame, profiles: DataFrame, *labels: str, how: str = "left"
) -> DataFrame:
    """Join profile columns onto `df`, which should have few rows per `id`. Ids without a profile get 'N/A'.

    A null in an existing profile stays null.
    """
    profile_labels = profiles.select("id", *labels, lit(True).alias("_known"))
    label_columns = {
        name: when(col("_known"), col(name)).otherwise(MISSING_PROFILE_LABEL)
        for name in labels
    }
    return df.join(profile_labels, "id", how).withColumns(label_columns).drop("_known")


def get_endpoint_ids(edges: DataFrame) -> DataFrame:
    """Explode `id1` and `id2` into one `id` row per endpoint."""
    return edges.select(explode(array("id1", "id2")).alias("id"))


def with_endpoint_attributes(
    edges: DataFrame,
    users: DataFrame,
    how: str = "inner",
    *,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Join the columns of `users` on both `id1` and `id2`, suffixing their names with 1 and 2."""
    join_users = prepare_lookup_join(
        users, "id", skew_of=get_endpoint_ids(edges if skew_of is None else skew_of)
    )
    for suffix in "12":
        joined = join_users(edges.withColumnRenamed(f"id{suffix}", "id"), how)
        edges = joined.withColumnsRenamed(
            {name: name + suffix for name in users.columns}
        )
    return edges


def distinct_follows(follows: DataFrame) -> DataFrame:
    """Deduplicate follows into (id1, id2, since), dropping self-follows and keeping the earliest date, if any."""
    return (
        follows.filter(col("id1") != col("id2"))
        .groupBy("id1", "id2")
        .agg(F.min("date_of_relation").alias("since"))
    )


def build_undirected_edges(follows: DataFrame) -> DataFrame:
    """Return one row per pair of distinct users with a follow in either direction, where `id1` < `id2`.

    `n1` and `since1` are the count and earliest date of the rows in which `id1` is the follower;
    `n2` and `since2` are the same for `id2`. Grouping both directions under one key finds follow-backs
    in a single shuffle.
    """
    is_forward = col("id1") < col("id2")
    date = col("date_of_relation")
    return (
        follows.filter(col("id1") != col("id2"))
        .groupBy(least("id1", "id2").alias("id1"), greatest("id1", "id2").alias("id2"))
        .agg(
            count_if(is_forward).alias("n1"),
            count_if(~is_forward).alias("n2"),
            F.min(when(is_forward, date)).alias("since1"),
            F.min(when(~is_forward, date)).alias("since2"),
        )
    )


def is_mutual() -> Column:
    """Return whether an edge from `build_undirected_edges` has follows in both directions."""
    return (col("n1") > 0) & (col("n2") > 0)


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse, in which the columns suffixed 1 and 2 are swapped."""
    opposite_suffix = {"1": "2", "2": "1"}
    swapped = [
        col(name[:-1] + opposite_suffix.get(name[-1], name[-1])).alias(name)
        for name in edges.columns
    ]
    return edges.select(inline(array(struct(*edges.columns), struct(*swapped))))


def distinct_visits(activity: DataFrame) -> DataFrame:
    """Return the distinct non-null (by_who, what_page) pairs."""
    return activity.select("by_who", "what_page").dropna().distinct()


def last_action_times(activity: DataFrame) -> DataFrame:
    """Return (id, last_time) for each user with activity; `last_time` is null if all their action times are null."""
    user_actions = activity.filter(col("by_who").isNotNull())
    return user_actions.groupBy(col("by_who").alias("id")).agg(
        F.max("action_time").alias("last_time")
    )


def latest_action_time(activity: DataFrame) -> Column:
    return activity.agg(F.max("action_time")).scalar()


def require_unique_ids(profiles: DataFrame) -> None:
    """Raise ValueError on null or duplicate ids. Reports assume there are none, so call this on untrusted input."""
    counts = profiles.groupBy("id").count()
    violation = counts.filter((col("count") > 1) | col("id").isNull()).first()
    if violation:
        raise ValueError(
            f"profile id {violation['id']} occurs in {violation['count']} rows"
        )
