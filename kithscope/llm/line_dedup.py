"""Line-level deduplication: keep each boilerplate line in only one of the documents that contain it.

Lines are identified by a 128-bit hash. The distinct hashes of shared lines are partitioned into shards. In
each shard, a minimal perfect hash indexes three flat arrays: the fingerprint, the document count, and the
doc_id that keeps the line. This takes under 18 bytes per line. Documents then probe the arrays, which avoids
joining on line text. A line found in only one document is not indexed and fails the fingerprint check.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count_distinct,
    lit,
    octet_length,
    pmod,
)

from kithscope.llm.arrays import lengths_to_offsets, split_batches, slice_texts
from kithscope.llm.corpus import (
    doc_id_as_long,
    prepare_workers,
    text_bytes,
    text_key,
    unique_column_name,
    join_document_result,
)
from kithscope.llm.perfect_hash import PerfectHash
from kithscope.plans.skew import in_lanes
from kithscope.plans.workspace import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
    materialized,
    release,
)

_MAX_COUNT = 255
_ARRAY_DTYPES = {
    "bitmap": "<u8",
    "level_words": "<i8",
    "fingerprints": "<u8",
    "counts": "u1",
    "keepers": "<i8",
}
_CLEANED_SCHEMA = "text binary, n_lines long, n_dropped long"
_NULL_ID_SENTINEL = -(2**63)


@dataclass(frozen=True)
class Shard:
    """Lookup arrays for one partition of the line hashes. Counts are capped at 255."""

    numbering: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    @staticmethod
    def pack(lines: pa.Table) -> pa.Table:
        """Serialize a shard's (shard, high, low, documents, keeper) records into a single index row."""
        hashes = _hash_pairs(lines)
        perfect_hash = PerfectHash.build(hashes)
        slot_order = np.argsort(perfect_hash.slots(hashes))
        counts = np.minimum(lines["documents"].to_numpy(), _MAX_COUNT)
        keepers = lines["keeper"].to_numpy()
        arrays = (
            perfect_hash.bitmap,
            perfect_hash.level_words,
            hashes[slot_order, 1],
            counts[slot_order],
            keepers[slot_order],
        )
        packed = {
            name: [array.astype(dtype).tobytes()]
            for (name, dtype), array in zip(_ARRAY_DTYPES.items(), arrays)
        }
        return pa.table({"shard": lines["shard"][:1], **packed})

    @classmethod
    def unpack(cls, row: Mapping) -> "Shard":
        bitmap, level_words, *arrays = (
            np.frombuffer(row[name], dtype) for name, dtype in _ARRAY_DTYPES.items()
        )
        return cls(PerfectHash(bitmap, level_words), *arrays)

    def drops(
        self, hashes: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return a mask of the lines to drop, given each line's hash and doc_id."""
        slots = self.numbering.slots(hashes)
        is_indexed = (slots >= 0) & (self.fingerprints[slots] == hashes[:, 1])
        return (
            is_indexed
            & (self.counts[slots] >= min_documents)
            & (self.keepers[slots] != doc_ids)
        )


@dataclass(frozen=True)
class LineDedup:
    """Drops lines whose key has at least `min_chars` code points and occurs in at least `min_documents` documents.

    A line's key is the line stripped of surrounding ASCII whitespace, with A-Z lowercased. The largest doc_id
    containing a key keeps all its occurrences. Documents are counted by doc_id, so duplicate rows count once;
    null IDs count as one document that sorts before all others. Null or empty text counts as one empty line.

    An index of up to `broadcast_bytes` is broadcast to avoid shuffling the documents. A larger index stays
    distributed, and the line hashes are shuffled to its shards. Both strategies give the same result.
    """

    min_chars: int = 20
    min_documents: int = 3
    shard_lines: int = 500_000
    broadcast_bytes: int = 32 << 20

    def __post_init__(self):
        if not 2 <= self.min_documents <= _MAX_COUNT:
            raise ValueError(f"min_documents must be from 2 to {_MAX_COUNT}")

    def apply(self, docs: DataFrame, with_counts: bool = True) -> DataFrame:
        """Remove duplicate lines from `text`, keeping all rows. Optionally add n_lines (original) and n_dropped."""
        prepare_workers(docs.sparkSession)
        lines = self._lines(docs)
        index, n_shards, index_bytes = self._index(lines)
        result_col = unique_column_name(docs, "cleaned")
        if index_bytes <= self.broadcast_bytes:
            cleaned = docs.withColumn(result_col, self._probe_in_place(index, n_shards))
        else:
            dropped_lines = self._probe_at_shards(
                lines, index, n_shards
            ).withColumnRenamed("dropped", result_col)
            remove_udf = arrow_udf(_remove_lines, _CLEANED_SCHEMA)
            cleaned = join_document_result(docs, dropped_lines, result_col).withColumn(
                result_col, remove_udf(text_bytes(), result_col)
            )
        release(index)
        counts = {
            name: col(result_col)[name]
            for name in ("n_lines", "n_dropped")
            if with_counts
        }
        return cleaned.withColumns(
            {"text": col(result_col).text.cast("string"), **counts}
        ).drop(result_col)

    def _hash_lines(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, line number and hash of each line whose key meets `min_chars`."""
        rows, line_numbers, digests = [], [], []
        for row, text in enumerate(texts):
            for line_number, key in enumerate(
                map(bytes.strip, text.as_py().lower().split(b"\n"))
            ):
                if (
                    len(key) >= 4 * self.min_chars
                    or len(key.decode(errors="replace")) >= self.min_chars
                ):
                    rows.append(row)
                    line_numbers.append(line_number)
                    digests.append(xxhash.xxh3_128_digest(key))
        hashes = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
        return np.array(rows, np.int64), np.array(line_numbers, np.int32), hashes

    def _lines(self, docs: DataFrame) -> DataFrame:
        def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                rows, line_numbers, hashes = self._hash_lines(batch["text"])
                columns = [
                    batch["doc_id"].take(rows),
                    batch["text_key"].take(rows),
                    line_numbers,
                    *hashes.view("<i8").T,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "text_key", "line", "high", "low"]
                )

        texts = docs.select(doc_id_as_long(), text_key(), text_bytes().alias("text"))
        return texts.mapInArrow(
            hash_batches, "doc_id long, text_key long, line int, high long, low long"
        )

    def _index(self, lines: DataFrame) -> tuple[DataFrame, int, int]:
        """Materialize the index and return it with its shard count and size in bytes."""
        line_stats = lines.groupBy("high", "low").agg(
            count_distinct(_doc_id_or_sentinel()).alias("documents"),
            F.max(_doc_id_or_sentinel()).alias("keeper"),
        )
        shared_lines, n_shared = materialize_counted(
            line_stats.filter(col("documents") > 1)
        )
        n_shards = max(1, math.ceil(n_shared / self.shard_lines))
        schema = ", ".join(
            ["shard long", *(f"{name} binary" for name in _ARRAY_DTYPES)]
        )
        packed = (
            shared_lines.withColumn("shard", _shard_id(n_shards))
            .groupBy("shard")
            .applyInArrow(Shard.pack, schema)
        )
        index, metrics = materialize_with_metrics(
            packed, size=F.sum(sum(octet_length(name) for name in _ARRAY_DTYPES))
        )
        release(shared_lines)
        return index, n_shards, metrics["size"] or 0

    def _probe_in_place(self, index: DataFrame, n_shards: int) -> Column:
        broadcast_index = index.sparkSession.sparkContext.broadcast(
            [row.asDict() for row in index.collect()]
        )

        def deduplicate_lines(doc_ids: pa.Array, texts: pa.Array) -> pa.Array:
            shards = {row["shard"]: Shard.unpack(row) for row in broadcast_index.value}
            cleaned_chunks = []
            for chunk in slice_texts(texts):
                rows, line_numbers, hashes = self._hash_lines(texts[chunk])
                line_doc_ids = doc_ids[chunk].to_numpy()[rows]
                shard_ids = hashes[:, 0].view("<i8") % n_shards
                drop_mask = np.zeros(len(rows), bool)
                for shard_id, shard in shards.items():
                    in_shard = shard_ids == shard_id
                    drop_mask[in_shard] = shard.drops(
                        hashes[in_shard], line_doc_ids[in_shard], self.min_documents
                    )
                drop_counts = np.bincount(
                    rows[drop_mask], minlength=chunk.stop - chunk.start
                )
                cleaned_chunks.append(
                    _remove_lines(
                        texts[chunk],
                        pa.ListArray.from_arrays(
                            lengths_to_offsets(drop_counts), line_numbers[drop_mask]
                        ),
                    )
                )
            return pa.concat_arrays(cleaned_chunks)

        return arrow_udf(deduplicate_lines, _CLEANED_SCHEMA)(
            _doc_id_or_sentinel(), text_bytes()
        )

    def _probe_at_shards(
        self, lines: DataFrame, index: DataFrame, n_shards: int
    ) -> DataFrame:
        """Return materialized (doc_id, text_key, dropped) rows. Hot shards are replicated across tasks."""

        def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
            drop_mask = np.zeros(len(probes), bool)
            doc_ids = probes["doc_id"].fill_null(_NULL_ID_SENTINEL).to_numpy()
            for row in shard.to_pylist():
                drop_mask = Shard.unpack(row).drops(
                    _hash_pairs(probes), doc_ids, self.min_documents
                )
            return probes.select(["doc_id", "text_key", "line"]).filter(drop_mask)

        with (
            materialized(lines.withColumn("shard", _shard_id(n_shards))) as probes,
            in_lanes(probes, index, "shard", self.shard_lines) as cogrouped,
        ):
            dropped_lines = cogrouped.applyInArrow(
                probe_shard, "doc_id long, text_key long, line int"
            )
            return materialize(
                dropped_lines.groupBy("doc_id", "text_key").agg(
                    collect_set("line").alias("dropped")
                )
            )


def _doc_id_or_sentinel() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL))


def _shard_id(n_shards: int) -> Column:
    return pmod("high", lit(n_shards))


def _hash_pairs(lines: pa.Table) -> np.ndarray:
    return np.column_stack([lines["high"].to_numpy(), lines["low"].to_numpy()]).view(
        np.uint64
    )


def _remove_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    cleaned_texts = []
    line_counts = []
    drop_counts = []
    for text, line_numbers in zip(texts, dropped.to_pylist()):
        lines = text.as_py().split(b"\n")
        keep_mask = [True] * len(lines)
        for line_number in line_numbers or ():
            keep_mask[line_number] = False
        cleaned_texts.append(b"\n".join(compress(lines, keep_mask)))
        line_counts.append(len(lines))
        drop_counts.append(len(line_numbers or ()))
    columns = [
        pa.array(cleaned_texts, pa.binary()),
        pa.array(line_counts, pa.int64()),
        pa.array(drop_counts, pa.int64()),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_lines", "n_dropped"])
