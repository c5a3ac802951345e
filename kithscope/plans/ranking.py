"""Top-k rankings and running totals that avoid sorting a large group in a single task."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc,
    expr,
    lit,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from kithscope.plans.skew import lookup_join
from kithscope.plans.workspace import materialize, materialized


def get_top_k(rows: DataFrame, k: int, by: str, tie: str) -> DataFrame:
    """Return the top `k` rows by the numeric column `by`, with a 1-based rank in `place`.

    Ties are broken by ascending `tie`, nulls last. Each task keeps only its local top `k` rows.
    """
    sort_keys = [
        (-col(by)).alias("_lead"),
        col(tie).isNull().alias("_no_tie"),
        col(tie).alias("_tie"),
    ]
    top_rows = rows.orderBy(desc(by), asc_nulls_last(tie)).limit(k)
    return (
        top_rows.agg(
            sort_array(
                collect_list(struct(*sort_keys, struct("*").alias("row")))
            ).alias("all")
        )
        .select(posexplode("all"))
        .select((col("pos") + 1).alias("place"), "col.row.*")
    )


def get_top_k_per_group(
    rows: DataFrame, group: str | list[str], k: int, *order: Column | str
) -> DataFrame:
    """Return the first `k` rows of each group in the given order, with a 1-based rank in `place`.

    For `k` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark limits each group to `k` rows
    per task before the shuffle, so skewed groups are not a bottleneck.
    """
    rank = row_number().over(Window.partitionBy(group).orderBy(*order))
    return rows.withColumn("place", rank).filter(col("place") <= k)


def with_running_totals(
    rows: DataFrame, order: list[Column], **amounts: Column
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each named integer expression in `amounts`.

    The sort key must be unique. Rows are range-partitioned and summed within each partition; only the
    partition subtotals are collected to the driver, to compute each partition's starting offset.
    """
    return _compute_running_totals(
        materialize(_partition_by_range(rows, order)), order, amounts
    )


@contextmanager
def with_places(
    rows: DataFrame, group: str, order: list[Column]
) -> Iterator[DataFrame]:
    """Yield the rows with 1-based row numbers, per group (`place`) and global (`position`), for a ``with`` block."""
    order = [col(group), *order]
    with materialized(_partition_by_range(rows, order)) as partitioned:
        numbered = _compute_running_totals(partitioned, order, {"position": lit(1)})
        offsets = numbered.groupBy(group).agg(F.min("position").alias("_start"))
        joined = lookup_join(numbered, offsets, group, skew_of=partitioned)
        yield joined.withColumn("place", col("position") - col("_start") + 1).drop(
            "_start"
        )


def _partition_by_range(rows: DataFrame, order: list[Column]) -> DataFrame:
    return rows.repartitionByRange(*order).withColumn("_range", spark_partition_id())


def _compute_running_totals(
    partitioned: DataFrame, order: list[Column], amounts: dict[str, Column]
) -> DataFrame:
    sum_exprs = [F.sum(amount).alias(name) for name, amount in amounts.items()]
    subtotals = {
        row["_range"]: row
        for row in partitioned.groupBy("_range").agg(*sum_exprs).collect()
    }
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def get_offset(name: str) -> Column:
        partition_sums = (
            subtotals[i][name] if i in subtotals else 0
            for i in range(max(subtotals, default=0))
        )
        offsets = ", ".join(
            f"{total}L" for total in accumulate(partition_sums, initial=0)
        )
        return expr(f"array({offsets})[_range]")

    totals = {
        name: get_offset(name) + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return partitioned.withColumns(totals).drop("_range")
