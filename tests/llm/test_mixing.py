import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit

from kithscope.llm import queries
from kithscope.llm.mixing import SourceMix, cyclic_weights, named_weights
from kithscope.llm.selection import nth_smallest
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, without_broadcasts


def redistribute_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: index % 3 + 1 for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        over_cap = [
            source
            for source, weight in uncapped_weights.items()
            if weight * size_per_weight > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: weight * size_per_weight
                for source, weight in uncapped_weights.items()
            }
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            del uncapped_weights[source]


def assert_matches_targets(rows: list, tolerance: float) -> None:
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row["size"]
        sampled_sizes[row.source] += row["size"] * row.copies
    targets = redistribute_targets(sizes)
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            abs(row.copies - row.target / max(row.source_size, 1)) < 1
            and row.copies <= 3
        )
    assert sampled_sizes == pytest.approx(targets, rel=tolerance)


def test_targets_are_capped_redistributed_and_met_regardless_of_partitioning(spark):
    rng = random.Random(0)
    counts = {
        "a": 900,
        "b": 300,
        "c": 4,
        "d": 200,
        "é": 70,
        "𝒜": 120,
        "￮": 90,
        None: 150,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, "w " * int(rng.lognormvariate(4, 1)), "en", source)
        for n, source in enumerate(sources)
    ]
    docs = documents(spark, [*rows, (-1, None, "en", "wordless")])
    mix = SourceMix(cyclic_weights([1, 2, 3]))
    assert_matches_targets(plan := mix.plan(docs).collect(), tolerance=0.03)
    with without_broadcasts(spark):
        mixed_df = mix.apply(docs.repartition(5, "text")).select("doc_id")
        assert_rows_equal(
            mixed_df, [(row.doc_id,) for row in plan for _ in range(row.copies)]
        )


def test_sample_size_is_fixed_and_inclusion_is_proportional_to_priority(spark):
    priorities = array(*map(lit, [1.0, 3.0, 6.0, None, float("nan")]))[
        col("doc_id") % 5
    ]
    docs = documents(
        spark, [(n, "four words each time") for n in range(5000)]
    ).withColumn("score", priorities)
    plan = (
        SourceMix(named_weights({"web": 1}), scale=0.2, priority="score")
        .plan(docs)
        .collect()
    )
    assert sum(row.copies for row in plan) == 1000
    inclusion_rates = [
        np.mean([row.copies for row in plan if row.doc_id % 5 == group])
        for group in range(5)
    ]
    assert inclusion_rates == pytest.approx([0.1, 0.3, 0.6, 0, 0], abs=0.04)


def test_target_is_met_when_long_documents_reach_inclusion_probability_one(spark):
    docs = documents(spark, [(n, "w " * (64 + n % 26)) for n in range(3000)])
    plan = SourceMix(named_weights({"web": 1}), scale=0.999).plan(docs).collect()
    assert sum(row["size"] * row.copies for row in plan) == pytest.approx(
        plan[0].target, rel=0.001
    )


def test_source_without_weight_is_excluded_and_others_are_capped(spark):
    docs = documents(spark, [(1, "a b", "en", None), (2, "a " * 50, "en", "spam")])
    plan = SourceMix(named_weights({None: 1})).plan(docs)
    assert_rows_equal(
        plan.select("doc_id", "target", "copies"), [(1, 6.0, 3), (2, 0.0, 0)]
    )


def test_replicates_edge_case_rows_and_preserves_columns(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    mix = SourceMix(cyclic_weights([1, 2, 3]))
    plan = mix.plan(docs).collect()
    mixed_df = mix.apply(docs)
    sizes = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert_rows_equal([(row.doc_id, row["size"]) for row in plan], sizes)
    assert_conflicting_columns_preserved(rows := mixed_df.collect())
    assert mixed_df.columns == docs.columns
    assert_rows_equal(
        [row[:1] for row in rows], [row[:1] for row in plan for _ in range(row.copies)]
    )


def test_empty_input(spark):
    assert SourceMix(cyclic_weights([1])).apply(documents(spark, [])).collect() == []


def test_nth_smallest_of_group_spanning_many_ranges(spark):
    values_df = spark.range(300_000).selectExpr("least(id, 3) AS group", "-id AS value")
    input_df = values_df.withColumn("n", lit([0, 1, 2, 123_457])[col("group")])
    assert_rows_equal(nth_smallest(input_df), [(1, -1), (3, -300_000 + 123_457)])


def test_source_mix_query_meets_targets(spark, medium_dir):
    rows = queries.source_mix(spark, medium_dir).collect()
    sizes = {
        doc_id: len(text.encode().split())
        for doc_id, text in read_parquet_rows(medium_dir, "documents", "doc_id", "text")
    }
    assert {row.doc_id: row["size"] for row in rows} == sizes
    assert all(row.taken == row["size"] * row.copies for row in rows)
    assert_matches_targets(rows, tolerance=0.06)
