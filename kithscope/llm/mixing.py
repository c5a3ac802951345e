"""Mix sources to target weights using Pareto order sampling (Rosén 1997).

A source whose target is 2.3 times its word count contributes two guaranteed copies of every document, plus a
sample for the remaining 0.3. Document lengths are heavy-tailed, so sampling a fixed number of documents would
miss the word target by a wide margin. Each source is therefore stratified into length bands, and each band's
sample size is fixed in advance. Within a band, documents are ranked by the ratio of their random odds to their
inclusion odds, and the lowest ranks are selected.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    inline,
    least,
    lit,
    log2,
    regexp_count,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from kithscope.llm.corpus import (
    WORD_PATTERN,
    doc_id_as_long,
    deterministic_uniform,
    text_or_empty,
)
from kithscope.llm.selection import nth_smallest
from kithscope.plans.shapes import with_columns_computed_once
from kithscope.plans.skew import lookup_join
from kithscope.plans.workspace import materialize, release

# Returns a weight column for a DataFrame with one row per ``source``.
Weights = Callable[[], Column]


def named_weights(weights: Mapping[str | None, float]) -> Weights:
    """Assign weights by source name. Unlisted sources get a weight of zero."""
    return lambda: coalesce(
        *(
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ),
        lit(0.0)
    )


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def build_weight_column() -> Column:
        position = row_number().over(Window.orderBy(asc_nulls_last("source")))
        return lit([float(value) for value in cycle])[(position - 1) % len(cycle)]

    return build_weight_column


@dataclass(frozen=True)
class SourceMix:
    """Resamples a corpus to `scale` times its word count, allocated across sources by `weights`.

    Each document appears at most `max_copies` times; a capped source's shortfall is redistributed to the
    others. Within a band, inclusion probabilities are proportional to the `priority` column, such as a
    quality score, or to the word count by default. Null and non-positive priorities rank last.

    Null is treated as its own source. A document with no words gets only its source's guaranteed copies. Rows
    with the same doc_id, text, source and priority are sampled as one unit. Random draws are hashes of the
    seed, doc_id and text, so the result is deterministic and independent of partitioning.
    """

    weights: Weights
    scale: float = 1.0
    max_copies: int = 3
    priority: str | None = None
    seed: int = 0
    bands_per_doubling: int = 2

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return each row's doc_id, source, size (in words), source_size, target (for its source) and copies."""
        doc_stats = materialize(self._sized(docs, col("doc_id")))
        return self._with_copies(doc_stats, doc_stats).select(
            col("carried").alias("doc_id"),
            "group.source",
            "size",
            "source_size",
            "target",
            "copies",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Repeat each row by its `copies` count from `plan`, preserving all columns."""
        doc_stats = self._sized(docs, struct("*"))
        materialized_stats = materialize(doc_stats.drop("carried"))
        with_copies = self._with_copies(doc_stats, materialized_stats)
        release(materialized_stats)
        return with_copies.select(inline(array_repeat("carried", col("copies"))))

    def _sized(self, docs: DataFrame, payload: Column) -> DataFrame:
        rows = docs.select(
            payload.alias("carried"),
            col("source").cast("string").alias("source"),
            text_or_empty().alias("text"),
            deterministic_uniform(self.seed, doc_id_as_long(), text_or_empty()).alias(
                "draw"
            ),
            (col(self.priority) if self.priority else lit(None))
            .cast("double")
            .alias("given"),
        )
        size = col("size")
        band = when(size > 0, floor(log2(size) * self.bands_per_doubling))
        valid_priority = when(
            (col("given") > 0) & (col("given") < float("inf")), col("given")
        ).otherwise(0.0)
        return with_columns_computed_once(
            rows, size=regexp_count("text", lit(WORD_PATTERN)).cast("long")
        ).select(
            "carried",
            struct("source", band.alias("band")).alias("group"),
            "size",
            "draw",
            (valid_priority if self.priority else size.cast("double")).alias(
                "priority"
            ),
        )

    def _with_copies(
        self, doc_stats: DataFrame, materialized_stats: DataFrame
    ) -> DataFrame:
        """Add `copies` by comparing each row's rank to its band's cutoff, computed from `materialized_stats`."""
        bands = self._bands(materialized_stats)
        candidates = lookup_join(materialized_stats, bands, "group").filter(
            col("n") > 0
        )
        rank_cutoffs = nth_smallest(
            candidates.select("group", _pareto_rank().alias("value"), "n")
        )
        sampling_plan = materialize(bands.join(rank_cutoffs, "group", "left"))
        release(bands, rank_cutoffs)
        extra_copy = when(_pareto_rank() <= col("value"), 1).otherwise(0)
        return lookup_join(
            doc_stats, sampling_plan, "group", skew_of=materialized_stats
        ).withColumn("copies", col("certain") + extra_copy)

    def _bands(self, doc_stats: DataFrame) -> DataFrame:
        """Return each band's sample size `n` and total priority, with its source's size, target and guaranteed copies."""
        band_totals = doc_stats.groupBy("group").agg(
            count("*").alias("documents"),
            F.sum("size").alias("words"),
            F.sum("priority").alias("priorities"),
            expr(
                "coalesce(try_divide(sum(priority), max(priority)), 0) AS knee_documents"
            ),
            expr(
                "coalesce(try_divide(sum(priority * size), max(priority)), 0) AS knee_words"
            ),
        )
        longest_first = sort_array(collect_list(struct("*")), asc=False)
        sources = materialize(
            band_totals.groupBy("group.source").agg(
                F.sum("words").alias("source_size"), longest_first.alias("bands")
            )
        )
        rate = coalesce(try_divide("target", "source_size"), lit(0.0))
        bands = materialize(
            self._with_targets(sources)
            .withColumns(
                {
                    "certain": floor(rate).cast("int"),
                    "n": _sample_sizes(col("bands"), rate % 1),
                }
            )
            .select(
                "source_size", "target", "certain", inline(arrays_zip("bands", "n"))
            )
            .select(
                "bands.group",
                "bands.priorities",
                "source_size",
                "target",
                "certain",
                "n",
            )
        )
        release(sources)
        return bands

    def _with_targets(self, sources: DataFrame) -> DataFrame:
        """Allocate the word budget by weight, using non-iterative water-filling over one row per source.

        Sources are ordered by capacity per unit of weight. For each source, assuming that all preceding ones
        are capped gives a level in words per unit of weight. Redistribution converges to the highest such level.
        """
        weight = col("weight")
        capacity = col("source_size") * float(self.max_copies)
        window = Window.orderBy(try_divide(capacity, weight).asc_nulls_last(), "source")
        first = Window.unboundedPreceding
        last = Window.unboundedFollowing
        all_rows = window.rowsBetween(first, last)
        preceding_rows = window.rowsBetween(first, -1)

        def sum_preceding(column: Column) -> Column:
            return coalesce(F.sum(column).over(preceding_rows), lit(0.0))

        remaining_words = F.sum("source_size").over(
            all_rows
        ) * self.scale - sum_preceding(capacity)
        level = when(
            weight > 0,
            try_divide(
                remaining_words, F.sum(weight).over(all_rows) - sum_preceding(weight)
            ),
        )
        allocation = when(weight > 0, weight * F.max("level").over(all_rows)).otherwise(
            0.0
        )
        weighted = sources.withColumn("weight", self.weights())
        return weighted.withColumn("level", level).withColumn(
            "target", least(capacity, allocation)
        )


def _sample_sizes(bands: Column, fraction: Column) -> Column:
    """Compute the number of documents to sample per band, carrying word rounding error over to shorter bands.

    A sample's expected word count is proportional to its size up to a knee point, where the highest inclusion
    probability reaches 1. Beyond that, it is approximated by linear interpolation to the band's total.
    """

    def interpolate(
        x: Column, knee: tuple[Column, Column], end: tuple[Column, Column]
    ) -> Column:
        below_knee = try_divide(x * knee[1], knee[0])
        above_knee = knee[1] + try_divide(
            (x - knee[0]) * (end[1] - knee[1]), end[0] - knee[0]
        )
        return (
            when(x <= 0, 0.0)
            .when(x >= end[0], end[1])
            .when(x <= knee[0], below_knee)
            .otherwise(above_knee)
        )

    def allocate_band(acc: Column, band: Column) -> Column:
        target_words = acc.owed + fraction * band.words
        knee = (band.knee_words, band.knee_documents)
        end = (band.words, band.documents)
        n = F.round(interpolate(target_words, knee, end)).cast("long")
        residual = target_words - interpolate(n, knee[::-1], end[::-1])
        return struct(residual.alias("owed"), array_append(acc.sizes, n).alias("sizes"))

    initial = struct(lit(0.0).alias("owed"), array().cast("array<long>").alias("sizes"))
    return aggregate(bands, initial, allocate_band).sizes


def _pareto_rank() -> Column:
    """Rank by random odds over inclusion odds, breaking ties by draw. A probability of 1 or more ranks first."""
    draw = col("draw")
    inclusion_prob = least(
        coalesce(try_divide(col("n") * col("priority"), "priorities"), lit(0.0)),
        lit(1.0),
    )
    odds_ratio = try_divide(draw / (1 - draw) * (1 - inclusion_prob), inclusion_prob)
    return struct(coalesce(odds_ratio, lit(float("inf"))).alias("ratio"), draw)
