import numpy as np
import pyarrow as pa
import pytest

from kithscope.llm.queries import read
from kithscope.llm.resampling import Resampler, hash_ngrams
from kithscope.plans.shapes import create_local_df
from tests.llm import samples
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

LABEL_SCHEMA = "doc_id long, quality int"


def test_ngrams_respect_document_boundaries_and_hash_whole_words():
    def get_buckets(*texts: str) -> list[list[int]]:
        row_indices, bucket_ids = hash_ngrams(
            pa.array([text.encode() for text in texts]), 1 << 30
        )
        return [sorted(bucket_ids[row_indices == row]) for row in range(len(texts))]

    assert get_buckets("one two!", "", "two é") == [
        *get_buckets("one  two !"),
        [],
        *get_buckets("two\né"),
    ]
    assert len(get_buckets("one two!")[0]) == 3 + 2
    assert get_buckets("x" * 20 + "a" + "x" * 20) != get_buckets(
        "x" * 20 + "b" + "x" * 20
    )
    assert len(set(get_buckets("go go go")[0]) & set(get_buckets("no no no")[0])) == 2


def test_held_out_accuracy_with_capped_label_sample(spark, medium_dir):
    train_labels = read(spark, medium_dir, "labels").filter("doc_id % 2 = 0")
    scored_df = Resampler(max_labels=150).judge(
        read(spark, medium_dir, "documents"), train_labels
    )
    kept_by_id = dict(scored_df.select("doc_id", "kept").collect())
    held_out = [
        (kept_by_id[doc_id], is_good)
        for doc_id, is_good in read_parquet_rows(
            medium_dir, "labels", "doc_id", "quality"
        )
        if doc_id % 2
    ]
    assert np.mean([is_kept for is_kept, is_good in held_out if is_good]) >= 0.98
    assert np.mean([is_kept for is_kept, is_good in held_out if not is_good]) <= 0.1


def test_top_k_samples_in_proportion_to_weights(spark):
    docs = documents(spark, [(n, "apple" if n % 2 else "pear") for n in range(12_000)])
    labels = create_local_df(
        spark, [(n, 1) for n in range(6000) if n % 2 or n % 6 == 0], LABEL_SCHEMA
    )
    rows = Resampler(k=1000).judge(docs, labels).collect()
    log_weights = {row.doc_id % 2: row.log_weight for row in rows}
    assert np.exp([log_weights[1], log_weights[0]]) == pytest.approx(
        [1.5, 0.5], abs=0.01
    )
    assert sum(row.kept for row in rows) == 1000
    assert np.mean([row.doc_id % 2 for row in rows if row.kept]) == pytest.approx(
        0.75, abs=0.05
    )


def test_edge_case_rows_and_labels(spark):
    rows = make_edge_case_rows() + [(n, generate_text(n, 150)) for n in range(100, 160)]
    # Synthetic low-quality documents.
    rows += [(n, generate_text(n, 150).replace(" ", "$$$ ")) for n in range(200, 220)]
    label_rows = [(n, int(n < 200)) for n in range(100, 220, 2)] + [
        (None, 1),
        (1, None),
        (200, 1),
        (100, 1),
        (777, 0),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    labels = create_local_df(spark, label_rows, LABEL_SCHEMA)
    scored_rows = Resampler().judge(docs, with_conflicting_columns(labels)).collect()
    kept_ids = [row.doc_id for row in scored_rows if row.kept]
    assert (
        len(scored_rows) == len(rows)
        and kept_ids.count(1) == 2
        and kept_ids.count(None) == 1
    )
    assert {6, *range(100, 160)} <= set(kept_ids) and not {
        2,
        3,
        4,
        *range(200, 220),
    } & set(kept_ids)

    samples.assert_conflicting_columns_preserved(
        sampled_rows := Resampler().keep(docs.repartition(4), labels).collect()
    )
    assert_rows_equal(
        [row[:1] for row in sampled_rows], [(doc_id,) for doc_id in kept_ids]
    )


def test_empty_labels_keep_non_null_texts_and_empty_input_returns_no_rows(spark):
    empty_labels = create_local_df(spark, [], LABEL_SCHEMA)
    scored_df = Resampler().judge(
        documents(spark, [(1, "a b"), (2, "$$$"), (3, None)]), empty_labels
    )
    assert_rows_equal(
        scored_df.select("doc_id", "kept"), [(1, True), (2, True), (3, False)]
    )
    assert Resampler(k=5).judge(documents(spark, []), empty_labels).collect() == []
