"""Rule-based quality filtering with adaptive thresholds per language and source, using only built-in functions.

Typical values vary by group: German words are long, and forums use more symbols than newspapers. Each signal
therefore gets a quantile sketch per language and source, and a document fails if it lies far outside the quartiles
of its own group. Unlike a fixed percentile cutoff, these outlier bounds remove nothing from a clean group.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    map_from_entries,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from kithscope.llm import quantile_sketch
from kithscope.llm.corpus import WORD_PATTERN, text_or_empty
from kithscope.plans.shapes import with_columns_computed_once
from kithscope.plans.skew import lookup_join
from kithscope.plans.workspace import materialize, materialized

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
]

# A single symbol or line can inflate a ratio in a short text, so allow this many occurrences beyond a bound.
TOLERATED_OCCURRENCES = 2

_SYMBOL = "[#*$%&|<>]"
_TAIL_QUANTILES = {"p80": 0.8, "p85": 0.85, "p90": 0.9}


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts. One occurrence adds up to `unit` to the numerator, e.g. six words per repeated trigram."""

    count: str
    per: str
    unit: int = 1
    may_be_too_low: bool = False


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", may_be_too_low=True),
    "symbols": Signal("n_symbols", "n_words"),
    "capitals": Signal("n_capitals", "word_chars"),
    "duplicate_lines": Signal("n_dup_lines", "n_lines"),
    "repeated_words": Signal("n_repeat_words", "n_words", unit=6),
}


def judge(docs: DataFrame, *, reach: float = 4.0, min_documents: int = 50) -> DataFrame:
    """Return doc_id, `COUNT_COLUMNS`, base_failed, outliers and kept for each (doc_id, text, lang, source) row.

    `base_failed` is true if a document has fewer than 50 words (including null and empty texts) or over half of its
    words are in repeated trigrams. `outliers` lists the signals more than `TOLERATED_OCCURRENCES` outside the
    group's outlier bounds. `kept` is true if both checks pass. A null language or source is a valid group key.
    Duplicate rows are counted and evaluated separately; doc_id is only passed through.
    """
    metrics_df = materialize(compute_quality_metrics(docs, col("doc_id")))
    evaluated_df = _apply_quality_rules(
        metrics_df,
        compute_outlier_bounds(build_signal_sketches(metrics_df), reach, min_documents),
        skew_of=metrics_df,
    )
    return evaluated_df.select(
        col("carried").alias("doc_id"),
        *COUNT_COLUMNS,
        "base_failed",
        "outliers",
        "kept"
    )


def filter_by_quality(
    docs: DataFrame, *, reach: float = 4.0, min_documents: int = 50
) -> DataFrame:
    """Return the rows that `judge` keeps, with all columns. Metrics are computed twice to avoid storing the texts."""
    metrics_df = compute_quality_metrics(docs, struct("*"))
    bounds_df = compute_outlier_bounds(
        build_signal_sketches(metrics_df), reach, min_documents
    )
    return (
        _apply_quality_rules(metrics_df, bounds_df, skew_of=docs.select(_group_key()))
        .filter("kept")
        .select("carried.*")
    )


def _group_key() -> Column:
    """Build a null-safe join key from language and source: structs match even when their fields are null."""
    return struct(
        *(col(name).cast("string").alias(name) for name in ("lang", "source"))
    ).alias("origin")


def compute_quality_metrics(docs: DataFrame, passthrough: Column) -> DataFrame:
    """Return (carried, origin, `COUNT_COLUMNS`, base_failed) for each row, without a shuffle."""
    text = col("text")
    tokenized_df = with_columns_computed_once(
        docs.select(
            passthrough.alias("carried"), _group_key(), text_or_empty().alias("text")
        ),
        words=regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    counts_df = with_columns_computed_once(
        _with_candidate_windows(tokenized_df),
        n_words=size("words"),
        word_chars=length(concat_ws("", "words")),
        n_symbols=regexp_count(text, lit(_SYMBOL)),
        n_capitals=regexp_count(text, lit(r"\p{Lu}")),
        n_lines=size("lines"),
        n_dup_lines=size("lines") - size(array_distinct("lines")),
        n_repeat_words=_count_repeated_words(col("windows")),
    ).select("carried", "origin", *(col(name).cast("long") for name in COUNT_COLUMNS))
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return counts_df.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def _with_candidate_windows(tokenized_df: DataFrame) -> DataFrame:
    """Add `windows`: candidate duplicate trigrams and their start positions, sorted so equal ones are adjacent.

    Sorting all trigrams as strings is slow, so each is first packed into a long, with a hash in the high bits and
    its start position in the low bits. Only trigrams with a duplicate hash are converted to strings.
    """
    words, keys = col("words"), col("keys")
    trigrams = arrays_zip(
        *(
            F.slice(words, position, greatest(size(words) - 2, lit(0)))
            for position in (1, 2, 3)
        )
    )
    packed_keys = transform(
        trigrams,
        lambda trigram, index: shiftleft(xxhash64(trigram), 32).bitwiseOR(index),
    )

    def pair_if_same_hash(key: Column, next_key: Column) -> Column:
        return when(
            shiftright(key.bitwiseXOR(next_key), 32) == 0, array(key, next_key)
        ).otherwise(array())

    def resolve_trigram(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        trigram_text = concat_ws(" ", *(words[start + offset] for offset in range(3)))
        return struct(trigram_text.alias("words"), start.alias("start"))

    candidate_keys = array_distinct(
        flatten(zip_with(keys, F.slice(keys, 2, size(keys)), pair_if_same_hash))
    )
    sorted_keys_df = with_columns_computed_once(
        tokenized_df.withColumn("packed", packed_keys), keys=sort_array("packed")
    )
    return with_columns_computed_once(
        sorted_keys_df, windows=sort_array(transform(candidate_keys, resolve_trigram))
    )


def _count_repeated_words(windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        return (window.words == get(windows, index - 1).words) | (
            window.words == get(windows, index + 1).words
        )

    word_positions = transform(
        F.filter(windows, is_duplicate),
        lambda window: sequence(window.start, window.start + 2),
    )
    return size(array_distinct(flatten(word_positions)))


def _signal_values() -> Column:
    """Build an array of (signal, value, step) structs, where step is what one occurrence adds to the value."""

    def build_signal_struct(name: str, signal: Signal) -> Column:
        value = try_divide(signal.count, signal.per)
        step = try_divide(lit(signal.unit), signal.per)
        return struct(
            lit(name).alias("signal"), value.alias("value"), step.alias("step")
        )

    return array(
        *(build_signal_struct(name, signal) for name, signal in SIGNALS.items())
    )


def build_signal_sketches(metrics_df: DataFrame) -> DataFrame:
    """Build a quantile sketch per origin, signal and part (value or step) from documents with at least one word."""
    signals_df = metrics_df.select("origin", inline(_signal_values()))
    unpivoted_df = signals_df.unpivot(
        ["origin", "signal"], ["value", "step"], "part", "number"
    )
    return quantile_sketch.build_sketch(
        unpivoted_df, ["origin", "signal", "part"], "number"
    )


def compute_outlier_bounds(
    sketches_df: DataFrame, reach: float, min_documents: int
) -> DataFrame:
    """Return a materialized (origin, fences) table, where fences maps each signal to its (low, high) bounds.

    The bounds lie `reach` times the group's `_spread` beyond the quartiles. A group smaller than `min_documents`
    falls back to the merged sketch of its language, or to that of the whole corpus if the language is also too small.
    """

    def compute_stats(level: str, *group_cols: str) -> DataFrame:
        keys = [*group_cols, "signal"]
        quantiles_df = quantile_sketch.estimate_quantiles(
            materialized_df.filter("part = 'value'"),
            keys,
            lower=0.25,
            upper=0.75,
            **_TAIL_QUANTILES
        )
        median_steps_df = quantile_sketch.estimate_quantiles(
            materialized_df.filter("part = 'step'"), keys, step=0.5
        ).drop("n")
        return quantiles_df.join(median_steps_df, keys).select(
            *keys, struct("n", "lower", "upper", *_TAIL_QUANTILES, "step").alias(level)
        )

    eligible_stats = (
        when(col(level).n >= min_documents, col(level))
        for level in ("of_origin", "of_language")
    )
    stats = coalesce(*eligible_stats, "of_corpus")
    margin = reach * _spread(stats, reach)
    has_lower_bound = col("signal").isin(
        [name for name, signal in SIGNALS.items() if signal.may_be_too_low]
    )
    lower_bound = when(has_lower_bound, stats["lower"] - margin).otherwise(0.0)
    bounds_entry = struct(
        "signal",
        struct(lower_bound.alias("low"), (stats["upper"] + margin).alias("high")),
    )
    with materialized(
        sketches_df.withColumn("language", struct("origin.lang"))
    ) as materialized_df:
        return materialize(
            compute_stats("of_origin", "origin", "language")
            .join(compute_stats("of_language", "language"), ["language", "signal"])
            .join(compute_stats("of_corpus"), "signal")
            .groupBy("origin")
            .agg(map_from_entries(collect_list(bounds_entry)).alias("fences"))
        )


def _spread(stats: Column, reach: float) -> Column:
    """Return the interquartile range, or the sketch bucket width if the sketch cannot resolve the quartiles.

    A zero-inflated signal varies only in its upper tail, so the highest of its `_TAIL_QUANTILES` is used if larger.
    Tail quantiles that are themselves outliers, relative to both the range and the group's median step, are ignored.
    Otherwise, a group with many low-quality documents would widen its bounds enough to accept them.
    """
    q1, q3 = stats["lower"], stats["upper"]
    iqr = greatest(q3 - q1, 2 * quantile_sketch.RELATIVE_ERROR * q3)
    tail_cutoff = q3 + reach * greatest(iqr, stats["step"])
    return greatest(
        iqr,
        *(
            when((q1 == 0) & (stats[name] <= tail_cutoff), stats[name])
            for name in _TAIL_QUANTILES
        )
    )


def _apply_quality_rules(
    metrics_df: DataFrame, bounds_df: DataFrame, skew_of: DataFrame
) -> DataFrame:
    def is_outlier(metric: Column) -> Column:
        bounds = col("fences")[metric.signal]
        tolerance = TOLERATED_OCCURRENCES * metric.step
        return ~metric.value.between(bounds.low - tolerance, bounds.high + tolerance)

    return (
        lookup_join(metrics_df, bounds_df, "origin", "left", skew_of=skew_of)
        .withColumn("outliers", F.filter(_signal_values(), is_outlier).signal)
        .withColumn("kept", ~col("base_failed") & (size("outliers") == 0))
    )
