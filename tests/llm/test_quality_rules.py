import re
from collections import Counter

import numpy as np
import pytest

from kithscope.llm import quality_rules, quantile_sketch, queries
from kithscope.llm.corpus import WORD_PATTERN
from kithscope.plans.shapes import create_local_df
from tests.llm import samples
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, without_broadcasts

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_edge_case_counts_match_reference_without_python_udfs(spark):
    rows = [
        *make_edge_case_rows(),
        (20, "a a a"),
        (21, "a a a a"),
        (22, "x <y> z | x <y> z\n \n \nq\nq\nq\r"),
    ]
    quality_df = quality_rules.judge(with_conflicting_columns(documents(spark, rows)))
    assert_rows_equal(
        quality_df.select(BASE_COLUMNS), [reference_counts(*row[:2]) for row in rows]
    )
    assert quality_df.where("kept IS NULL OR kept AND base_failed").count() == 0

    filtered_df = quality_rules.filter_by_quality(
        with_conflicting_columns(documents(spark, rows))
    )
    assert not re.search(
        "Python|Pandas|Arrow",
        filtered_df._jdf.queryExecution().executedPlan().toString(),
    )
    samples.assert_conflicting_columns_preserved(filtered_rows := filtered_df.collect())
    assert_rows_equal(
        [row[:1] for row in filtered_rows],
        quality_df.where("kept").select("doc_id").collect(),
    )


def test_thresholds_are_per_source_and_small_groups_fall_back_to_language(spark):
    def make_tabular_text(seed: int) -> str:
        return generate_text(seed, 90).replace(" ", "| ")

    rows = [(n, generate_text(n, 90), "en", "news") for n in range(200)]
    rows += [(n, make_tabular_text(n), "en", "tables") for n in range(200, 250)]
    rows += [(n, make_tabular_text(n), None, None) for n in range(250, 300)]
    rows += [
        (900, make_tabular_text(1), "en", "news"),
        (901, make_tabular_text(2), "en", "tiny"),
        (902, make_tabular_text(3), None, "tiny"),
    ]
    rows += [(903, generate_text(4, 90).upper(), "xx", "tiny")]
    with without_broadcasts(spark):
        rejected_df = (
            quality_rules.judge(documents(spark, rows))
            .where("NOT kept")
            .select("doc_id", "outliers")
        )
        assert_rows_equal(
            rejected_df, [(900, ["symbols"]), (901, ["symbols"]), (903, ["capitals"])]
        )


def test_mostly_zero_signal_uses_per_group_outlier_threshold(spark):
    def make_repetitive_text(seed: int, repeats: int) -> str:
        return generate_text(seed, 240) + "".join(
            f"\nrefrain\n{generate_text(1000 * (n + 1) + seed, 12)}"
            for n in range(repeats + 1)
        )

    rows = [(n, make_repetitive_text(n, 0), "en", "news") for n in range(100)]
    rows += [
        (n, make_repetitive_text(n, 0 if n % 5 else 3), "en", "songs")
        for n in range(100, 200)
    ]
    rows += [
        (n, make_repetitive_text(n, 0 if n % 5 else 20), "en", "spam")
        for n in range(200, 300)
    ]
    rows += [
        (900, make_repetitive_text(900, 10), "en", "news"),
        (901, make_repetitive_text(900, 10), "en", "songs"),
    ]
    rows += [(902, make_repetitive_text(902, 1), "en", "news")]
    rejected_df = (
        quality_rules.judge(documents(spark, rows))
        .where("NOT kept")
        .select("doc_id", "outliers")
    )
    assert_rows_equal(
        rejected_df, [(n, ["duplicate_lines"]) for n in (*range(200, 300, 5), 900)]
    )


def test_merged_sketches_match_single_sketch_and_stay_within_error_bound(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 2, 3000), np.zeros(400))
    values_df = create_local_df(
        spark,
        [(0, n % 7, float(x)) for n, x in enumerate(values)],
        "all int, part int, x double",
    )
    partial_sketches = quantile_sketch.build_sketch(values_df, ["all", "part"], "x")
    assert_rows_equal(
        quantile_sketch.merge_sketches(partial_sketches, ["all"]),
        quantile_sketch.build_sketch(values_df, ["all"], "x").collect(),
    )
    estimates = quantile_sketch.estimate_quantiles(
        partial_sketches, ["all"], low=0.1, middle=0.5, high=0.99
    ).first()
    exact = np.quantile(values, [0.1, 0.5, 0.99])
    assert estimates[2:] == pytest.approx(exact, rel=quantile_sketch.RELATIVE_ERROR)


def test_empty_input(spark):
    assert quality_rules.judge(documents(spark, [])).collect() == []


def test_quality_query_matches_reference_counts_and_labels(spark, medium_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, medium_dir).collect()
    }
    texts = read_parquet_rows(medium_dir, "documents", "doc_id", "text")
    assert_rows_equal(
        [row[: len(BASE_COLUMNS)] for row in rows_by_id.values()],
        [reference_counts(*row) for row in texts],
    )
    labels = read_parquet_rows(medium_dir, "labels", "doc_id", "quality")
    assert (
        np.mean(
            [
                rows_by_id[doc_id].kept
                for doc_id, is_good in labels
                if is_good and not rows_by_id[doc_id].base_failed
            ]
        )
        >= 0.99
    )
    assert (
        np.mean([rows_by_id[doc_id].kept for doc_id, is_good in labels if not is_good])
        <= 0.05
    )
