"""Reports on the hobbies listed in profiles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, lit, struct

from kithscope.functions.text import normalize_label, trim_padding
from kithscope.operators.network import with_row_count
from kithscope.plans.ranking import get_top_k_per_group, with_running_totals
from kithscope.plans.skew import lookup_join
from kithscope.plans.workspace import materialize

DEFAULT_HOBBY = "Swimming"


def hobby_frequency(profiles: DataFrame, *, only_with_id: bool = False) -> DataFrame:
    """Return (hobby, frequency) for each raw hobby value, treating null as its own group."""
    return profiles.groupBy("hobby").agg(
        count("id" if only_with_id else "*").alias("frequency")
    )


def hobby_spellings(profiles: DataFrame) -> DataFrame:
    """Map each raw spelling of a hobby to its most common spelling, to show the variants an exact match misses."""
    counts = profiles.groupBy(col("hobby").alias("spelling")).agg(
        count("*").alias("n_profiles")
    )
    spellings = materialize(
        counts.withColumn("hobby", normalize_label("spelling")).dropna(subset="hobby")
    )
    most_common = get_top_k_per_group(
        spellings, "hobby", 1, desc("n_profiles"), "spelling"
    )
    return lookup_join(
        spellings,
        most_common.selectExpr("hobby", "spelling AS usual_spelling"),
        "hobby",
    )


def users_with_hobby(profiles: DataFrame, hobby: str = DEFAULT_HOBBY) -> DataFrame:
    """Return trimmed (id, nick_name, job_title) for users whose hobby matches, ignoring case and padding."""
    return profiles.filter(
        normalize_label("hobby") == normalize_label(lit(hobby))
    ).select(
        "id",
        trim_padding("nick_name").alias("nick_name"),
        trim_padding("job_title").alias("job_title"),
    )


def users_with_exact_hobby(
    profiles: DataFrame, hobby: str = DEFAULT_HOBBY
) -> DataFrame:
    """Return raw (id, nick_name, job_title) for users whose hobby matches exactly."""
    return profiles.filter(col("hobby") == hobby).select("id", "nick_name", "job_title")


def hobby_directory(profiles: DataFrame, hobby: str = DEFAULT_HOBBY) -> DataFrame:
    """Rank `users_with_hobby` by nickname, nulls first, in a `place` column. Equal nicknames share a rank."""
    # Wrap the nickname in a struct to make the join null-safe.
    users = users_with_hobby(profiles, hobby).withColumn("name", struct("nick_name"))
    name_counts = with_running_totals(
        users.groupBy("name").count(), [col("name")], so_far=col("count")
    )
    ranks = name_counts.select(
        "name", (col("so_far") - col("count") + 1).alias("place")
    )
    return lookup_join(users, ranks, "name").select(
        "place", "id", "nick_name", "job_title"
    )


def top_followed_per_hobby(
    profiles: DataFrame, follows: DataFrame, k: int = 10
) -> DataFrame:
    """Return the `k` most followed users per hobby, with hobbies trimmed and lowercased."""
    users = profiles.select(
        "id", "nick_name", normalize_label("hobby").alias("hobby")
    ).dropna(subset="hobby")
    follower_counts = with_row_count(users, follows, "id2", "followers")
    return get_top_k_per_group(
        follower_counts, "hobby", k, desc("followers"), "id"
    ).select("hobby", "place", "id", "nick_name", "followers")
