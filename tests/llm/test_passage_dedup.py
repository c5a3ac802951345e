import hashlib
import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kithscope.llm import bwt, passage_dedup, queries
from kithscope.llm.anchors import find_anchor_runs
from kithscope.llm.arrays import flatten
from kithscope.llm.passage_dedup import PassageDedup
from tests.llm import samples
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, without_broadcasts


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(
        (row for row in texts if row[0] is not None), reverse=True
    ):
        first_doc_by_window.update(
            (text[offset : offset + window], doc_id)
            for offset in range(len(text) - window + 1)
        )
    results = []
    for doc_id, text in texts:
        removed_mask = np.zeros(len(text), bool)
        for offset in range(len(text) - window + 1 if doc_id is not None else 0):
            if first_doc_by_window[text[offset : offset + window]] < doc_id:
                removed_mask[offset : offset + window] = True
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results.append(
            (doc_id, np.frombuffer(text, np.uint8)[~removed_mask].tobytes(), spans)
        )
    return results


def normalize_rows(rows: list) -> list[tuple]:
    return [
        (row.doc_id, bytes(row.kept), [list(span) for span in row.removed])
        for row in rows
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([1, 2, 2, 2, 257]), max_size=80), st.integers(1, 30))
def test_suffix_array_and_bounded_lcp(symbols, limit):
    text = [*symbols, 0]
    suffix_array = bwt.build_suffix_array(np.array(text, np.uint16))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda offset: text[offset:]
    )
    expected = [
        0,
        *(
            min(limit, len(commonprefix([text[a:], text[b:]])))
            for a, b in zip(suffix_array, suffix_array[1:])
        ),
    ]
    assert (
        bwt.compute_bounded_lcp(
            np.array(text, np.uint16)[suffix_array - 1], limit
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("window", "anchor_bytes"), [(50, 24), (50, 50), (9, 4), (1, 1)]
)
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(
    window, anchor_bytes
):
    texts = [
        text.encode()
        for text in (
            generate_text(1, 7000),
            "",
            "short",
            "a" * 400,
            "x" + generate_text(1, 7000),
            "b" * 50,
        )
    ]
    seen, anchor_by_window = [], {}
    for row, start, num_windows, anchor in zip(
        *find_anchor_runs(*flatten(pa.array(texts)), window, anchor_bytes)
    ):
        for offset in range(start, start + num_windows):
            seen.append((row, offset))
            assert (
                anchor_by_window.setdefault(
                    texts[row][offset : offset + window], anchor
                )
                == anchor
            )
    assert seen == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - window + 1)
    ]


@pytest.mark.parametrize(
    "dedup",
    [PassageDedup(12), PassageDedup(12, block_bytes=300, max_group=5), PassageDedup(1)],
)
def test_matches_brute_force_on_small_alphabet(spark, dedup):
    rng = random.Random(0)
    rows = [
        (rng.randrange(150), "".join(rng.choices("aab\x00é", k=rng.randrange(300))))
        for _ in range(200)
    ]
    with without_broadcasts(spark):
        assert_rows_equal(
            normalize_rows(dedup.apply(documents(spark, rows)).collect()),
            brute_force(rows, dedup.min_bytes),
        )


def test_edge_case_rows_and_min_length_boundary(spark):
    passage = "".join(map(chr, range(48, 98)))
    rows = [
        *make_edge_case_rows(),
        (20, passage),
        (21, f"<{passage[:49]}>"),
        (22, f"<{passage}>"),
        (23, "a" * 1000),
    ]
    rows += [
        (24, passage[::-1][:25]),
        (25, passage[::-1][25:]),
        (26, passage[::-1] * 2),
        (27, generate_text(5, 40_000)[9:]),
    ]
    actual = (
        PassageDedup(max_group=100)
        .apply(with_conflicting_columns(documents(spark, rows)))
        .collect()
    )
    assert_rows_equal(normalize_rows(actual), brute_force(rows, 50))
    assert [
        row.doc_id for row in actual if row.removed and row.doc_id in (20, 21, 22, 26)
    ] == [22]
    samples.assert_conflicting_columns_preserved(actual)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None), (2, "short")],
        [(1, generate_text(1, 50)), (2, generate_text(2, 50))],
    ],
)
def test_no_duplicate_passages(spark, rows):
    assert_rows_equal(
        normalize_rows(PassageDedup().apply(documents(spark, rows)).collect()),
        brute_force(rows, 50),
    )


def test_boilerplate_in_varying_contexts_is_not_exploded_per_window(spark, monkeypatch):
    row_counts = []
    original_staged = passage_dedup.staged

    def staged_spy(df):
        staged_df = original_staged(df)
        row_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(passage_dedup, "staged", staged_spy)
    # The random characters around the phrase are synthetic test data.
    rng = random.Random(0)
    phrase = "all rights are kept by those who wrote this, now and for ever"
    rows = [
        (n, rng.randbytes(30).hex() + phrase + rng.randbytes(30).hex())
        for n in range(600)
    ]
    actual = PassageDedup(max_group=300).apply(documents(spark, rows)).collect()
    assert_rows_equal(normalize_rows(actual), brute_force(rows, 50))
    assert max(row_counts) < 15 * len(rows)


def test_repeated_passages_query_matches_brute_force(spark, small_dir):
    expected = []
    for doc_id, deduped_text, spans in brute_force(
        read_parquet_rows(small_dir, "documents", "doc_id", "text"), 50
    ):
        removed_bytes = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(deduped_text) + removed_bytes,
                removed_bytes,
                len(spans),
                hashlib.sha256(deduped_text).hexdigest(),
            )
        )
    assert_rows_equal(queries.repeated_passages(spark, small_dir), expected)
