"""Use anchors as shuffle keys to co-locate identical text windows without shuffling every window.

A window's anchor is the minimum hash of its shorter fixed-length substrings (a minimizer). It depends only on
the window's bytes, and adjacent windows usually share it, so a run of windows is shuffled as a single record.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from kithscope.llm.arrays import (
    sliding_uint64,
    flatten,
    aggregate_over_runs,
    positions_to_rows,
    find_run_starts,
    splitmix64,
    split_batches,
    split_lengths,
)
from kithscope.plans.sizing import estimate_num_partitions

TEXT_BYTES_PER_BUCKET = 8 << 20

_WINDOWS_PER_CHUNK = 1 << 15
_PACKED_BUCKET_SCHEMA = "bucket long, records binary"
_LOCATION_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<u4"), ("windows", "<u4")])
_OCCURRENCE_DTYPE = np.dtype(
    [*_LOCATION_DTYPE.descr, ("anchor", "<u8"), ("shared", "?")]
)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor: row index, start offset in the text and window count."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> AnchorRuns:
    """Group all `window`-byte windows of the flattened texts into anchor runs of at most `window` windows."""
    num_windows = max(0, len(data) - window + 1)
    words = sliding_uint64(data)
    is_run_start = np.zeros(len(data) + 1, bool)
    is_run_start[offsets] = is_run_start[
        np.maximum(offsets[1:] - window + 1, offsets[:-1])
    ] = True
    anchors = [np.empty(0, np.uint64)]
    for chunk_start in range(0, num_windows, _WINDOWS_PER_CHUNK):
        low = max(chunk_start - 1, 0)
        high = min(chunk_start + _WINDOWS_PER_CHUNK, num_windows)
        mins = _sliding_minimum(
            _hash_windows(words[low : high + window - 1], anchor_bytes),
            window - anchor_bytes + 1,
        )
        is_run_start[low + 1 : high] |= mins[1:] != mins[:-1]
        anchors.append(mins[chunk_start - low :][is_run_start[chunk_start:high]])

    starts = np.flatnonzero(is_run_start[:num_windows])
    rows = positions_to_rows(offsets, starts)
    lengths = np.diff(starts, append=num_windows)
    run, shift, counts = split_lengths(
        np.where(starts + window <= offsets[rows + 1], lengths, 0), window
    )
    return AnchorRuns(
        rows[run],
        (starts - offsets[rows])[run] + shift,
        counts,
        splitmix64(np.concatenate(anchors))[run],
    )


def _hash_windows(words: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length`-byte substring at each position that has enough bytes remaining."""
    count = len(words) - length + 1
    hashes = np.zeros(count, np.uint64)
    for offset in [*range(0, length - 8, 8), max(length - 8, 0)]:
        hashes += (
            words[offset : offset + count]
            if length >= 8
            else words[:count] << (64 - 8 * length)
        )
        hashes *= 0x9E3779B97F4A7C15
        hashes ^= hashes >> 32
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row. The result is sorted by row and start."""
    row_prefix = rows.astype(np.int64) << 32
    start_keys = np.sort(row_prefix + starts)
    end_keys = np.sort(row_prefix + ends)
    after_gap = np.append(True, start_keys[1:] > end_keys[:-1])[: len(start_keys)]
    start_keys = start_keys[after_gap]
    end_keys = end_keys[np.roll(after_gap, -1)]
    return start_keys >> 32, start_keys & 0xFFFFFFFF, end_keys & 0xFFFFFFFF


def find_candidate_ranges(
    texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return (doc_id, starts, ends) with the ranges of window starts whose anchor also occurs in another document.

    Windows outside these ranges cannot be duplicates. Only hashes and positions are shuffled, packed many records
    to a row, and the bucket count scales with the total text size to keep each bucket small.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(
        estimate_num_partitions(texts), math.ceil(total_bytes / TEXT_BYTES_PER_BUCKET)
    )

    def bucket_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            runs = find_anchor_runs(*flatten(batch["text"]), window, anchor_bytes)
            columns = (
                batch["doc_id"].to_numpy()[runs.rows],
                *runs[1:],
                np.zeros(len(runs.rows), bool),
            )
            occurrences, starts = _mark_shared_anchors(
                np.rec.fromarrays(columns, _OCCURRENCE_DTYPE).view(np.ndarray)
            )
            # If an anchor is shared within the batch, only one occurrence needs to be bucketed by anchor. The rest
            # are already flagged and get a salted key, so a passage in a third of all documents causes no skew.
            should_salt = occurrences["shared"].copy()
            should_salt[starts] = False
            salted_keys = (
                splitmix64(occurrences["doc_id"].view(np.uint64)) + occurrences["start"]
            )
            yield _pack_buckets(
                occurrences,
                np.where(should_salt, salted_keys, occurrences["anchor"]) % num_buckets,
            )

    def bucket_by_document(packed: pa.Table) -> pa.Table:
        occurrences, _ = _mark_shared_anchors(
            _unpack_buckets(packed, _OCCURRENCE_DTYPE)
        )
        locations = occurrences[occurrences["shared"]][
            list(_LOCATION_DTYPE.names)
        ].astype(_LOCATION_DTYPE)
        return pa.table(
            _pack_buckets(
                locations, splitmix64(locations["doc_id"].view(np.uint64)) % num_buckets
            )
        )

    def merge_ranges(packed: pa.Table) -> pa.Table:
        locations = _unpack_buckets(packed, _LOCATION_DTYPE)
        doc_ids, rows = np.unique(locations["doc_id"], return_inverse=True)
        rows, *bounds = merge_spans(
            rows, locations["start"], locations["start"] + locations["windows"]
        )
        offsets = np.append(find_run_starts(rows), len(rows))
        list_arrays = [pa.ListArray.from_arrays(offsets, values) for values in bounds]
        return pa.table([doc_ids, *list_arrays], ["doc_id", "starts", "ends"])

    return (
        texts.mapInArrow(bucket_by_anchor, _PACKED_BUCKET_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(bucket_by_document, _PACKED_BUCKET_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(merge_ranges, "doc_id long, starts array<long>, ends array<long>")
    )


def _mark_shared_anchors(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort by anchor and flag anchors that occur in multiple documents. Also return each anchor's first index."""
    occurrences = occurrences.take(np.argsort(occurrences["anchor"]))
    anchor_starts = find_run_starts(occurrences["anchor"])
    doc_id_changed = np.diff(occurrences["doc_id"], prepend=0) != 0
    doc_id_changed[anchor_starts] = False
    occurrences["shared"] = aggregate_over_runs(
        np.logical_or, doc_id_changed | occurrences["shared"], anchor_starts
    )
    return occurrences, anchor_starts


def _pack_buckets(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialize records into one row per bucket, transposed into byte planes for better shuffle compression."""
    sort_keys = np.sort(buckets.astype(np.int64) << 32 | np.arange(len(records)))
    buckets = sort_keys >> 32
    records = records.take(sort_keys & 0xFFFFFFFF)
    starts = find_run_starts(buckets)
    parts = np.split(records.view(np.uint8).reshape(-1, records.itemsize), starts)[1:]
    return pa.record_batch(
        {
            "bucket": buckets[starts],
            "records": pa.array([p.T.tobytes() for p in parts], "binary"),
        }
    )


def _unpack_buckets(packed: pa.Table, dtype: np.dtype) -> np.ndarray:
    planes = [
        np.frombuffer(blob.as_buffer(), np.uint8).reshape(dtype.itemsize, -1)
        for blob in packed["records"]
    ]
    return np.ascontiguousarray(np.hstack(planes).T).view(dtype).ravel()
