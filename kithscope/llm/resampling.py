"""Select documents that resemble a target set using importance resampling (DSIR, Xie et al. 2023).

Two generative models are fitted to hashed unigram and bigram counts, one on the documents labelled good and
one on the whole corpus. A document's importance weight is its likelihood ratio under the two models. Adding
Gumbel noise to the log weights and keeping the top k gives a weighted sample without replacement.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    broadcast,
    coalesce,
    col,
    lit,
    log,
)

from kithscope.llm.arrays import (
    sliding_uint64,
    flatten,
    lengths_to_offsets,
    positions_to_rows,
    concat_ranges,
    splitmix64,
    split_batches,
    slice_texts,
)
from kithscope.llm.characters import (
    LETTER,
    SPACE,
    classify_bytes,
    mark_class_boundaries,
)
from kithscope.llm.corpus import (
    doc_id_as_long,
    prepare_workers,
    deterministic_uniform,
    valid_text_bytes,
    text_or_empty,
)
from kithscope.llm.selection import bounded_sample, nth_smallest
from kithscope.plans.workspace import materialize, release

_REPEAT_MARKER = 0
_PRIOR_COUNT = 25
# Log ratios are rounded to multiples of this, so that their sums are exact in any order.
_RATIO_UNIT = 2.0**-16


def hash_ngrams(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram.

    A token is a case-sensitive run of letters, of digits or of other non-whitespace characters. A word that repeats
    the previous word is replaced with `_REPEAT_MARKER`, so that repetition yields the same feature for any word.
    """
    data, offsets = flatten(texts)
    classes = classify_bytes(data)
    boundaries = np.flatnonzero(mark_class_boundaries(classes, offsets))
    is_token = classes[boundaries[:-1]] != SPACE
    starts = boundaries[:-1][is_token]
    rows = positions_to_rows(offsets, starts)
    tokens = _hash_spans(data, starts, np.diff(boundaries)[is_token])

    word_indices = np.flatnonzero(classes[starts] == LETTER)
    tokens[
        word_indices[1:][
            (np.diff(tokens[word_indices]) == 0) & (np.diff(rows[word_indices]) == 0)
        ]
    ] = _REPEAT_MARKER
    same_row = rows[1:] == rows[:-1]
    ngrams = np.concatenate([tokens, (splitmix64(tokens[:-1]) + tokens[1:])[same_row]])
    return np.concatenate([rows, rows[1:][same_row]]), (
        (ngrams >> 32) * num_buckets >> 32
    ).view(np.int64)


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each span by summing the hashes of its 8-byte chunks, each salted with the number of bytes remaining."""

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        excess_bits = (64 - 8 * np.minimum(remaining_bytes, 8)).view(np.uint64)
        return splitmix64(
            (chunks[positions] << excess_bits) + remaining_bytes.view(np.uint64)
        )

    chunks = sliding_uint64(data)
    long_spans = np.flatnonzero(lengths > 8)
    hashes = hash_chunks(starts, lengths)
    tail_chunk_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, tail_chunk_counts)
    chunk_offsets = 8 * concat_ranges(np.ones_like(long_spans), tail_chunk_counts)
    tail_hashes = hash_chunks(
        starts[span_indices] + chunk_offsets, lengths[span_indices] - chunk_offsets
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(tail_chunk_counts)[:-1]
    )
    return hashes


@dataclass(frozen=True)
class Resampler:
    """Samples `k` documents, weighted by similarity to those with quality 1 in `labels` (doc_id, quality).

    By default, `k` is the number of documents above a weight threshold estimated from the good and bad labels; if
    either class is missing, all eligible documents are kept. At most `max_labels` labelled ids are sampled by hash.
    Null labels are ignored, and an id with conflicting labels is treated as bad. The corpus model uses all documents.

    Log weights of texts longer than `passage_ngrams` n-grams are normalised to that length to avoid length bias.
    A null or blank text has a null weight and is never kept. Noise is a hash of the seed, the doc_id (even if null)
    and the text, so runs are deterministic and duplicate rows are kept or dropped together, even if that exceeds `k`.
    """

    k: int | None = None
    buckets: int = 1 << 16
    passage_ngrams: int = 256
    max_labels: int = 100_000
    seed: int = 1

    def judge(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return doc_id, log_weight, gumbel_key and kept for each row."""
        _, scored_df, min_key = self._fit(docs, labels)
        return scored_df.withColumn(
            "kept", coalesce(col("gumbel_key") >= min_key, lit(False))
        )

    def keep(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the rows that `judge` keeps, with all columns. Texts are rescored to avoid shuffling them."""
        log_weight, scored_df, min_key = self._fit(docs, labels)
        release(scored_df)
        return docs.filter(log_weight + self._noise() >= min_key)

    def _fit(
        self, docs: DataFrame, labels: DataFrame
    ) -> tuple[Column, DataFrame, float]:
        """Return the log weight expression, a materialized table of weights and keys, and the k-th largest key."""
        prepare_workers(docs.sparkSession)
        labels_by_doc = (
            labels.select(doc_id_as_long(), "quality").dropna().groupBy("doc_id")
        )
        labelled_df = labels_by_doc.agg(bool_and(col("quality") == 1).alias("good"))
        sample_df = materialize(bounded_sample(labelled_df, "doc_id", self.max_labels))
        log_weight = self._log_weight(self._log_ratios(docs, sample_df))
        weights_df = docs.select(
            doc_id_as_long(),
            log_weight.alias("log_weight"),
            self._noise().alias("noise"),
        )
        scored_df = materialize(
            weights_df.selectExpr(
                "doc_id", "log_weight", "log_weight + noise AS gumbel_key"
            )
        )

        eligible_df = scored_df.dropna(subset="log_weight")
        k = (
            self.k
            if self.k is not None
            else eligible_df.filter(
                col("log_weight") > _estimate_threshold(eligible_df, sample_df)
            ).count()
        )
        kth_key_df = nth_smallest(
            eligible_df.selectExpr("0 AS group", "-gumbel_key AS value", f"{k}L AS n")
        )
        min_key = next(
            (-row.value for row in kth_key_df.collect()),
            -math.inf if k > 0 else math.inf,
        )
        release(sample_df, kth_key_df)
        return log_weight, scored_df, min_key

    def _noise(self) -> Column:
        return -log(
            -log(deterministic_uniform(self.seed, doc_id_as_long(), text_or_empty()))
        )

    def _log_ratios(self, docs: DataFrame, sample_df: DataFrame) -> np.ndarray:
        """Compute each bucket's log ratio of target probability to corpus probability in a single pass."""

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(2 * self.buckets, np.int64)
            for batch in split_batches(batches):
                rows, buckets = hash_ngrams(batch["text"], self.buckets)
                in_target = batch["good"].to_numpy(zero_copy_only=False)[rows]
                counts += np.bincount(2 * buckets + in_target, minlength=len(counts))
            other_counts, target_counts = counts.reshape(-1, 2).T
            seen_buckets = np.flatnonzero(other_counts + target_counts)
            yield pa.record_batch(
                {
                    "bucket": seen_buckets,
                    "target": target_counts[seen_buckets],
                    "corpus": (other_counts + target_counts)[seen_buckets],
                }
            )

        totals = (
            docs.select(doc_id_as_long(), valid_text_bytes().alias("text"))
            .join(broadcast(sample_df), "doc_id", "left")
            .select("text", coalesce("good", lit(False)).alias("good"))
            .mapInArrow(count_ngrams, "bucket long, target long, corpus long")
            .groupBy("bucket")
            .agg(F.sum("target"), F.sum("corpus"))
            .toArrow()
        )
        seen_buckets, target_counts, corpus_counts = (
            column.to_numpy() for column in totals.columns
        )
        # The prior smooths the target model towards the corpus model for n-grams too rare to estimate reliably.
        expected_counts = corpus_counts * (
            target_counts.sum() / max(corpus_counts.sum(), 1)
        )
        log_ratios = np.zeros(self.buckets)
        log_ratios[seen_buckets] = np.log(
            (target_counts + _PRIOR_COUNT) / (expected_counts + _PRIOR_COUNT)
        )
        return np.round(log_ratios / _RATIO_UNIT) * _RATIO_UNIT

    def _log_weight(self, log_ratios: np.ndarray) -> Column:
        def compute_log_weights(texts: pa.Array) -> pa.Array:
            sums, counts = np.zeros((2, len(texts)))
            for chunk in slice_texts(texts):
                rows, buckets = hash_ngrams(texts[chunk], self.buckets)
                sums[chunk] = np.bincount(
                    rows, log_ratios[buckets], minlength=chunk.stop - chunk.start
                )
                counts[chunk] = np.bincount(rows, minlength=chunk.stop - chunk.start)
            return pa.array(
                sums * (self.passage_ngrams / np.maximum(counts, self.passage_ngrams)),
                mask=counts == 0,
            )

        return arrow_udf(compute_log_weights, "double")(valid_text_bytes())


def _estimate_threshold(scored_df: DataFrame, sample_df: DataFrame) -> float:
    """Return the log weight a third of the way from the good documents' 5th percentile to the bad documents' 80th.

    Percentiles limit the effect of outliers. The target model was fitted on the good documents, so their weights are
    biased slightly upwards. A tight threshold that minimised training error would drop many unlabelled good documents.
    """
    labelled_weights = (
        scored_df.join(broadcast(sample_df), "doc_id")
        .groupBy("doc_id", "good")
        .agg(F.min("log_weight"))
        .toArrow()
    )
    _, is_good, weights = (column.to_numpy() for column in labelled_weights.columns)
    if is_good.all() or not is_good.any():
        return -math.inf
    return (
        float(
            2 * np.quantile(weights[is_good], 0.05)
            + np.quantile(weights[~is_good], 0.8)
        )
        / 3
    )
