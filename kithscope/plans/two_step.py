"""Many-to-many joins that produce two-hop paths from left rows to right rows on the join key `via`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from kithscope.plans.sizing import fits_broadcast
from kithscope.plans.skew import lookup_join, spread
from kithscope.plans.workspace import materialize_counted

# Approximate maximum number of rows per side that a task joins for one `via` value.
TILE_ROWS = 1024

# Estimated fan-out per input row, used to choose partition counts.
PATHS_PER_ROW = 16

_TILE = ["via", "left_strip", "right_strip"]


def count_rows_per_join_key(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each side's row count per join key as (via, n_left, n_right)."""
    tagged_keys = left.selectExpr("via", "true AS is_left").union(
        right.selectExpr("via", "false")
    )
    is_left = col("is_left")
    return tagged_keys.groupBy("via").agg(
        count_if(is_left).alias("n_left"), count_if(~is_left).alias("n_right")
    )


def paths(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Inner join on `via`, distributing the output evenly across tasks. Both sides should be cheap to read.

    A small right side is broadcast, and the output is then partitioned by the left columns `keys`,
    which should not be skewed. Otherwise, hot `via` values are salted on both sides.
    """
    if fits_broadcast(right):
        return spread(left, *keys, growth=PATHS_PER_ROW).join(broadcast(right), "via")
    is_hot_key = greatest("n_left", "n_right") > TILE_ROWS
    hot_key_counts, num_hot_keys = materialize_counted(
        count_rows_per_join_key(left, right).filter(is_hot_key)
    )
    if not num_hot_keys:
        return spread(left, "via", growth=PATHS_PER_ROW).join(right, "via")
    left = _salt_and_replicate(left, hot_key_counts, "left", "right")
    right = _salt_and_replicate(right, hot_key_counts, "right", "left")
    return (
        spread(left, *_TILE, growth=PATHS_PER_ROW)
        .join(right, _TILE)
        .drop("left_strip", "right_strip")
    )


def _salt_and_replicate(
    df: DataFrame, hot_key_counts: DataFrame, this_side: str, other_side: str
) -> DataFrame:
    """Assign each row a salt for its own side and replicate it for every salt of the other side."""

    def get_num_salts(side: str) -> Column:
        return greatest(ceil(col(f"n_{side}") / TILE_ROWS), lit(1))

    return lookup_join(df, hot_key_counts, "via", "left").select(
        *df.columns,
        pmod(xxhash64(*df.columns), get_num_salts(this_side)).alias(
            f"{this_side}_strip"
        ),
        explode(sequence(lit(0), get_num_salts(other_side) - 1)).alias(
            f"{other_side}_strip"
        ),
    )
