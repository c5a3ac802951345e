"""Exact, corpus-wide substring deduplication: remove passages that occur in an earlier document.

A suffix array over the whole corpus would be too large, and most text is unique. So `anchors` first finds
candidate ranges, with no false negatives. These are split into snippets, one per run of windows with the same
anchor, and partitioned by anchor into small blocks. Identical windows end up in the same block, where the
Burrows-Wheeler transform identifies those that also occur under a smaller doc_id.

A snippet is a row of (anchor, doc_id, text_key, start, end, text). If a smaller doc_id has an identical snippet,
the duplicate is not indexed: its anchor and text are set to null to mark the whole span for removal. Similar
ranges are co-located before splitting, so most duplicates are detected before they expand into many snippets.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_set, isnull, shiftleft

from kithscope.llm.anchors import find_anchor_runs, merge_spans, find_candidate_ranges
from kithscope.llm.arrays import (
    SLICE_BYTES,
    flatten,
    lengths_to_offsets,
    aggregate_over_runs,
    positions_to_rows,
    concat_ranges,
    find_run_starts,
    split_batches,
    split_lengths,
    gather_substrings,
)
from kithscope.llm.bwt import mark_duplicate_windows
from kithscope.llm.corpus import (
    doc_id_as_long,
    prepare_workers,
    staged,
    text_bytes,
    text_key,
    unique_column_name,
    join_document_result,
)
from kithscope.plans.shapes import union_all
from kithscope.plans.skew import lookup_join, spread
from kithscope.plans.workspace import materialize_counted, release

_SPANS = "doc_id long, text_key long, start long, end long"
_SPAN_COLUMNS = ["doc_id", "text_key", "start", "end"]
_STRETCHES = "likeness long, doc_id long, text_key long, start long, text binary"
_SNIPPETS = f"anchor long, {_SPANS}, text binary"
_CUT = "kept binary, removed array<struct<start: long, end: long>>"
# Processing cost per byte of materialized snippets, relative to other materialized tables.
_SEARCH_GROWTH = 8
_STRETCH_WINDOWS = 1 << 16


@dataclass(frozen=True)
class PassageDedup:
    """Removes every byte covered by a substring of length `min_bytes` that also occurs under a smaller doc_id.

    Substrings are matched against the original input and never cross document boundaries. Repeats within one
    doc_id are ignored, so duplicate rows do not erase each other. Null text is treated as empty. A row with a
    null doc_id is left intact and does not affect other rows.

    An anchor with more than `max_group` snippets, such as a common phrase in many contexts, is a hot key. Its
    exact duplicates are resolved first, and its distinct snippets are repartitioned by a longer anchor. Only
    groups that are still skewed are repartitioned per window. Neither this nor `block_bytes` affects the result.
    """

    min_bytes: int = 50
    block_bytes: int = 1 << 17
    max_group: int = 1 << 12

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add `kept` (the remaining bytes) and `removed` (the maximal (start, end) byte spans removed) to each row.

        A span may split a multi-byte character; use ``make_valid_utf8(string(kept))`` to get valid text.
        """
        prepare_workers(docs.sparkSession)
        result_col = unique_column_name(docs, "cut")
        spans = self._repeated_spans(docs).withColumnRenamed("spans", result_col)
        cleaned = join_document_result(docs, spans, result_col).withColumn(
            result_col, arrow_udf(_remove_spans, _CUT)(text_bytes(), result_col)
        )
        return cleaned.withColumns(
            {name: col(result_col)[name] for name in ("kept", "removed")}
        ).drop(result_col)

    @property
    def _anchor_bytes(self) -> int:
        return max(1, (self.min_bytes - 1) // 2)

    def _repeated_spans(self, docs: DataFrame) -> DataFrame:
        """Return materialized (doc_id, text_key, spans) rows, with each span's start and end packed into one long."""
        texts = docs.select(
            doc_id_as_long(), text_key(), text_bytes().alias("text")
        ).dropna(subset="doc_id")
        candidate_ranges = staged(
            find_candidate_ranges(
                texts.drop("text_key"), self.min_bytes, self._anchor_bytes
            )
        )
        snippets = staged(
            texts.join(candidate_ranges, "doc_id")
            .mapInArrow(self._cut_stretches, _STRETCHES)
            # Unlike a repartition, a rebalance splits a group of duplicates that is too large for one task.
            .hint("rebalance", "likeness")
            .sortWithinPartitions("likeness")
            .mapInArrow(
                partial(self._cut_snippets, self._anchor_bytes, SLICE_BYTES // 2),
                _SNIPPETS,
            )
        )
        intermediates = [candidate_ranges, snippets]
        unskewed_parts = []
        for anchor_bytes in (
            (self._anchor_bytes + self.min_bytes) // 2,
            self.min_bytes,
        ):
            anchor_counts = snippets.dropna(subset="anchor").groupBy("anchor").count()
            hot_anchors, n_hot = materialize_counted(
                anchor_counts.filter(col("count") > self.max_group).drop("count")
            )
            intermediates.append(hot_anchors)
            if not n_hot:
                break
            unskewed_parts.append(
                lookup_join(snippets, hot_anchors, "anchor", "left_anti")
            )
            snippets = self._recut(
                lookup_join(snippets, hot_anchors, "anchor", "left_semi"), anchor_bytes
            )
            intermediates.append(snippets)
        snippets = union_all([*unskewed_parts, snippets])
        indexed = snippets.dropna(subset="anchor")
        duplicates = snippets.filter(isnull("anchor"))
        spans = staged(
            spread(indexed, "anchor", growth=_SEARCH_GROWTH)
            .sortWithinPartitions("anchor")
            .mapInArrow(self._search_blocks, _SPANS)
            .union(duplicates.select(_SPAN_COLUMNS))
            .groupBy("doc_id", "text_key")
            .agg(collect_set(shiftleft("start", 32) + col("end")).alias("spans"))
        )
        release(*intermediates)
        return spans

    def _recut(self, skewed_snippets: DataFrame, anchor_bytes: int) -> DataFrame:
        """Materialize snippets re-split by a longer anchor for each text's smallest doc_id; mark the rest for removal."""
        min_doc_ids = staged(
            skewed_snippets.groupBy("text").agg(F.min("doc_id").alias("holder"))
        )
        joined = staged(lookup_join(skewed_snippets, min_doc_ids, "text"))
        is_duplicate = col("doc_id") > col("holder")
        originals = spread(
            joined.filter(~is_duplicate).select(skewed_snippets.columns),
            "text",
            "start",
            growth=_SEARCH_GROWTH,
        )
        resplit = originals.mapInArrow(
            partial(self._cut_snippets, anchor_bytes, SLICE_BYTES // 8), _SNIPPETS
        )
        result = staged(
            union_all([resplit, joined.filter(is_duplicate).select(_SPAN_COLUMNS)])
        )
        release(min_doc_ids, joined)
        return result

    def _cut_stretches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            data, offsets = flatten(batch["text"])
            rows = np.repeat(
                np.arange(len(batch)), pc.list_value_length(batch["starts"])
            )
            # Rows that share a doc_id also get each other's candidate ranges, which may be out of bounds.
            starts = batch["starts"].flatten().to_numpy()
            ends = np.minimum(
                batch["ends"].flatten(), np.diff(offsets)[rows] - self.min_bytes + 1
            )
            range_indices, chunk_offsets, window_counts = split_lengths(
                np.maximum(ends - starts, 0), _STRETCH_WINDOWS
            )
            rows = rows[range_indices]
            starts = starts[range_indices] + chunk_offsets
            excerpts = gather_substrings(
                data, offsets[rows] + starts, window_counts + self.min_bytes - 1
            ).cast(pa.binary())
            runs = find_anchor_runs(
                *flatten(excerpts), self.min_bytes, self._anchor_bytes
            )
            min_anchors = np.full(len(rows), np.iinfo(np.int64).max)
            np.minimum.at(min_anchors, runs.rows, runs.anchors.view(np.int64))
            columns = [
                min_anchors,
                *batch.select(["doc_id", "text_key"]).take(rows),
                starts,
                excerpts,
            ]
            yield pa.record_batch(
                columns, ["likeness", "doc_id", "text_key", "start", "text"]
            )

    def _cut_snippets(
        self, anchor_bytes: int, slice_bytes: int, batches: Iterable[pa.RecordBatch]
    ):
        """Split document excerpts, given as (doc_id, text_key, start, text), into snippets."""
        for batch in split_batches(batches, slice_bytes):
            data, offsets = flatten(batch["text"])
            rows, starts, window_counts, anchors = find_anchor_runs(
                data, offsets, self.min_bytes, anchor_bytes
            )
            ends = starts + window_counts + self.min_bytes - 1
            strings = gather_substrings(
                data, offsets[rows] + starts, ends - starts
            ).cast(pa.binary())
            is_duplicate = _DistinctSnippets(
                strings, batch["doc_id"].to_numpy()[rows]
            ).is_copy
            indexed = _to_document_spans(batch, rows, starts, ends).add_column(
                0, "anchor", pa.array(anchors.view(np.int64))
            )
            yield indexed.append_column("text", strings).filter(~is_duplicate)
            duplicates = _to_document_spans(
                batch,
                *merge_spans(
                    rows[is_duplicate], starts[is_duplicate], ends[is_duplicate]
                ),
            )
            null_anchors, null_texts = (
                pa.nulls(len(duplicates), dtype) for dtype in (pa.int64(), pa.binary())
            )
            yield duplicates.add_column(0, "anchor", null_anchors).append_column(
                "text", null_texts
            )

    def _search_blocks(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Buffer anchor-sorted snippets into blocks that end on anchor boundaries, and search each for duplicates."""
        block: list[pa.RecordBatch] = []
        for batch in split_batches(batches, self.block_bytes):
            is_duplicate = _DistinctSnippets(
                batch["text"], batch["doc_id"].to_numpy()
            ).is_copy
            yield batch.select(_SPAN_COLUMNS).filter(is_duplicate)
            batch = batch.filter(~is_duplicate)
            anchors = batch["anchor"].to_numpy()
            last_group_start = np.searchsorted(anchors, anchors[-1])
            if (
                last_group_start
                and sum(part["text"].nbytes for part in [*block, batch])
                >= self.block_bytes
            ):
                yield from self._search(
                    pa.concat_batches([*block, batch[:last_group_start]])
                )
                block, batch = [], batch[last_group_start:]
            block.append(batch)
        if block:
            yield from self._search(pa.concat_batches(block))

    def _search(self, block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        is_duplicate = _DistinctSnippets(
            block["text"], block["doc_id"].to_numpy()
        ).is_copy
        yield block.select(_SPAN_COLUMNS).filter(is_duplicate)
        block = block.filter(~is_duplicate)
        # Skip anchors with only one remaining document: their windows cannot occur in an earlier one.
        doc_ids = block["doc_id"].to_numpy()
        group_starts = find_run_starts(block["anchor"].to_numpy())
        block = block.filter(
            aggregate_over_runs(np.minimum, doc_ids, group_starts)
            < aggregate_over_runs(np.maximum, doc_ids, group_starts)
        )
        if len(block):
            yield self._repeats_in(block)

    def _repeats_in(self, block: pa.RecordBatch) -> pa.RecordBatch:
        """Index each distinct snippet once and map its duplicate spans back to all its occurrences."""
        distinct = _DistinctSnippets(block["text"], block["doc_id"].to_numpy())
        data, offsets = flatten(distinct.strings)
        window_starts = np.flatnonzero(
            mark_duplicate_windows(
                data, offsets, distinct.first_holders, self.min_bytes
            )
        )
        snippet_ids = positions_to_rows(offsets, window_starts)
        window_starts -= offsets[snippet_ids]
        snippet_ids, starts, ends = merge_spans(
            snippet_ids, window_starts, window_starts + self.min_bytes
        )

        spans_per_snippet = np.bincount(snippet_ids, minlength=len(distinct.strings))
        counts = spans_per_snippet[distinct.codes]
        span_indices = concat_ranges(
            lengths_to_offsets(spans_per_snippet)[distinct.codes], counts
        )
        return _to_document_spans(
            block,
            np.repeat(np.arange(len(block)), counts),
            starts[span_indices],
            ends[span_indices],
        )


def _to_document_spans(
    excerpts: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Convert excerpt-relative spans in the given rows to document-relative spans."""
    doc_ids, text_keys, base_offsets = excerpts.select(
        ["doc_id", "text_key", "start"]
    ).take(rows)
    return pa.record_batch(
        [doc_ids, text_keys, starts + base_offsets, ends + base_offsets], _SPAN_COLUMNS
    )


class _DistinctSnippets:
    """Dictionary-encoded snippet texts, with each text's smallest doc_id and a mask of duplicates in later documents."""

    def __init__(self, texts: pa.Array, doc_ids: np.ndarray):
        encoded = texts.dictionary_encode()
        self.strings = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.first_holders = np.full(len(self.strings), np.iinfo(np.int64).max)
        np.minimum.at(self.first_holders, self.codes, doc_ids)
        self.is_copy = doc_ids > self.first_holders[self.codes]


def _remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    packed = span_lists.flatten().to_numpy()
    counts = pc.list_value_length(span_lists).fill_null(0)
    rows, starts, ends = merge_spans(
        np.repeat(np.arange(len(texts)), counts), packed >> 32, packed & 0xFFFFFFFF
    )
    span_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))

    def get_remaining_bytes(row: int) -> bytes:
        text = texts[row].as_py()
        row_spans = slice(span_offsets[row], span_offsets[row + 1])
        return b"".join(
            text[start:end]
            for start, end in zip(
                [0, *ends[row_spans]], [*starts[row_spans], len(text)]
            )
        )

    removed = pa.ListArray.from_arrays(
        span_offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    )
    cleaned_texts = pa.array(map(get_remaining_bytes, range(len(texts))), pa.binary())
    return pa.StructArray.from_arrays([cleaned_texts, removed], ["kept", "removed"])
