"""Write token ids in training order as flat binary shards that a trainer reads sequentially.

Documents are concatenated, each terminated by an end-of-text id, and split into fixed-length sequences. A keyed
Feistel permutation assigns each sequence a slot in the training order, and each range of slots forms a shard.
All sequences have the same byte size, so a trainer only needs a slot number to resume.

The output folder contains ``shard-NNNNNN.bin``, a Parquet table ``index`` and ``manifest.json``, written last.
"""

import hashlib
import json
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    expr,
    lit,
    octet_length,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from kithscope.llm import tokenizing
from kithscope.llm.arrays import flatten, concat_ranges, unflatten
from kithscope.llm.corpus import shuffle_cleanup, doc_id_as_long, staged, text_key
from kithscope.llm.feistel import FeistelPermutation
from kithscope.plans.shapes import create_local_df
from kithscope.plans.sizing import get_shuffle_partitions
from kithscope.plans.workspace import release
from kithscope.sources import files

MANIFEST_FILE = "manifest.json"

_HASH_RANGES_PER_PARTITION = 8
_PIECES_SCHEMA = "slot long, sequence long, position long, doc_id long, ids binary"
_INDEX_SCHEMA = "slot long, shard long, byte_offset long, sequence long, n_tokens long, doc_ids array<long>, sha256 string"
_INDEX_TYPES = [*[pa.int64()] * 5, pa.list_(pa.int64()), pa.string()]


@dataclass(frozen=True)
class Manifest:
    """Shard layout metadata. Token ids are little-endian unsigned integers, `id_bytes` bytes wide."""

    tokens: int
    sequence_length: int
    shard_sequences: int
    id_bytes: int
    end_id: int
    key: str

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        return self.sequence_length * self.id_bytes


def shard_name(shard: int) -> str:
    return f"shard-{shard:06d}.bin"


def write_shards(
    docs: DataFrame,
    vocabulary: tokenizing.Vocabulary,
    folder: str,
    *,
    key: str,
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    waves: int = 2,
) -> DataFrame:
    """Write the shards to a new `folder` and return their index, with one row per sequence.

    The index columns are slot, shard, byte_offset, sequence (the position before permutation), n_tokens (excluding
    padding), doc_ids and the sha256 of the bytes written. The end-of-text id is the first id after the vocabulary;
    it also pads the final partial sequence. A null or empty text contributes only that id, a long text spans
    multiple sequences, and rows are not deduplicated. Empty input produces a manifest with no shards.

    Output is deterministic for the same rows and `key`, regardless of row order or partitioning. The folder must
    be accessible to PyArrow from every executor: a shared mount, HDFS or an object store. Shards are written in
    `waves`, so executor disks hold only one wave's shuffle data at a time.
    """
    spark = docs.sparkSession
    files.require_absent(spark, folder)
    end_id = vocabulary.first_free_id()
    id_bytes = 2 if end_id < 2**16 else 4
    encoded = tokenizing.encode(
        docs.select(doc_id_as_long(), text_key(), "text"), vocabulary, id_bytes
    )
    terminated_ids = concat(
        "token_ids", lit(end_id.to_bytes(id_bytes, "little"))
    ).alias("ids")
    partitioned = _partition_by_hash_range(
        encoded.select("doc_id", "text_key", terminated_ids), id_bytes
    )
    with_offsets, num_tokens = _with_global_offsets(partitioned)

    manifest = Manifest(
        num_tokens, sequence_length, shard_sequences, id_bytes, end_id, key
    )
    pieces = with_offsets.mapInArrow(
        partial(_split_at_sequence_boundaries, manifest), _PIECES_SCHEMA
    )
    wave_size = max(
        math.ceil(manifest.shards / waves), spark.sparkContext.defaultParallelism
    )
    for start in range(0, max(1, manifest.shards), wave_size):
        _write_shard_batch(
            pieces,
            manifest,
            folder,
            range(start, max(1, min(start + wave_size, manifest.shards))),
        )
    release(partitioned)
    files.write_small_file(
        spark, f"{folder}/{MANIFEST_FILE}", json.dumps(asdict(manifest), indent=2)
    )
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order from `first_slot`. Takes a URI or absolute path and needs no SparkSession."""
    fs, path = FileSystem.from_uri(folder)
    with fs.open_input_stream(f"{path}/{MANIFEST_FILE}") as stream:
        manifest = Manifest(**json.loads(stream.read()))
    first_shard, slot_offset = divmod(
        min(first_slot, manifest.sequences), manifest.shard_sequences
    )
    for shard in range(first_shard, manifest.shards):
        with fs.open_input_file(f"{path}/{shard_name(shard)}") as stream:
            stream.seek(slot_offset * manifest.stride if shard == first_shard else 0)
            while record := stream.read(manifest.stride):
                yield np.frombuffer(record, f"<u{manifest.id_bytes}")


def _partition_by_hash_range(encoded: DataFrame, id_bytes: int) -> DataFrame:
    """Stage the documents in hash order, each with its starting token offset within its hash range."""
    num_ranges = _HASH_RANGES_PER_PARTITION * get_shuffle_partitions(
        encoded.sparkSession
    )
    window = Window.partitionBy("stretch").orderBy("order", "doc_id", "text_key")
    return staged(
        encoded.withColumn(
            "order", shiftrightunsigned(xxhash64("doc_id", "text_key"), 32)
        )
        .withColumn("stretch", shiftright(col("order") * num_ranges, 32))
        .withColumn("n", (octet_length("ids") / id_bytes).cast("long"))
        .withColumn(
            "start",
            F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, 0))
            - col("n"),
        )
        .select("stretch", "start", "n", "doc_id", "ids")
    )


def _with_global_offsets(df: DataFrame) -> tuple[DataFrame, int]:
    """Return (start, doc_id, ids) and the total token count. Only one sum per hash range is collected and broadcast."""
    totals = sorted(df.groupBy("stretch").agg(F.sum("n")).collect())
    *prefix_sums, num_tokens = accumulate((total for _, total in totals), initial=0)
    offsets = [(range_id, offset) for (range_id, _), offset in zip(totals, prefix_sums)]
    offsets_df = create_local_df(df.sparkSession, offsets, "stretch long, offset long")
    return (
        df.join(broadcast(offsets_df), "stretch").selectExpr(
            "offset + start AS start", "doc_id", "ids"
        ),
        num_tokens,
    )


def _split_at_sequence_boundaries(
    manifest: Manifest, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    permutation = FeistelPermutation(manifest.sequences, manifest.key)
    seq_len = manifest.sequence_length
    for batch in batches:
        (data, offsets), starts = flatten(batch["ids"]), batch["start"].to_numpy()
        piece_counts = (
            (starts + np.diff(offsets) // manifest.id_bytes - 1) // seq_len
            - starts // seq_len
            + 1
        )
        rows = np.repeat(np.arange(len(batch)), piece_counts)
        sequences = concat_ranges(starts // seq_len, piece_counts)
        piece_starts = np.maximum(sequences * seq_len, starts[rows])
        byte_offsets = np.append(
            offsets[rows] + (piece_starts - starts[rows]) * manifest.id_bytes, len(data)
        )
        yield pa.record_batch(
            {
                "slot": permutation.forward(sequences),
                "sequence": sequences,
                "position": piece_starts % seq_len,
                "doc_id": batch["doc_id"].take(rows),
                "ids": unflatten(data, byte_offsets).cast(pa.binary()),
            }
        )


def _write_shard_batch(
    pieces: DataFrame, manifest: Manifest, folder: str, shards: range
) -> None:
    """Write a range of shards, one contiguous subrange per task, and append their rows to the index."""
    spark = pieces.sparkSession
    num_tasks = min(len(shards), get_shuffle_partitions(spark))
    shard_expr = f"(slot DIV {manifest.shard_sequences})"
    index = (
        pieces.filter(
            f"{shard_expr} >= {shards.start} AND {shard_expr} < {shards.stop}"
        )
        .repartitionById(
            num_tasks,
            expr(
                f"int(({shard_expr} - {shards.start}) * {num_tasks} DIV {len(shards)})"
            ),
        )
        .sortWithinPartitions("slot", "position")
        .mapInArrow(
            partial(_write_shard_range, manifest, files.qualify_path(spark, folder)),
            _INDEX_SCHEMA,
        )
    )
    with shuffle_cleanup(spark):
        index.write.mode("append").parquet(f"{folder}/index")


def _write_shard_range(
    manifest: Manifest, folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream sorted pieces into shards. Each is written to a temp file and then renamed, so task retries are safe."""
    fs, path = FileSystem.from_uri(folder)
    fs.create_dir(path)
    padding = manifest.end_id.to_bytes(manifest.id_bytes, "little")
    pieces = (piece for batch in batches for piece in batch.to_pylist())
    for shard, shard_pieces in groupby(
        pieces, lambda piece: piece["slot"] // manifest.shard_sequences
    ):
        temp_path = f"{path}/.{shard_name(shard)}.{uuid.uuid4().hex}"
        index_rows = []
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for slot, slot_pieces in groupby(shard_pieces, itemgetter("slot")):
                sequences, doc_ids, chunks = zip(
                    *map(itemgetter("sequence", "doc_id", "ids"), slot_pieces)
                )
                num_tokens = sum(map(len, chunks)) // manifest.id_bytes
                record = b"".join(chunks) + padding * (
                    manifest.sequence_length - num_tokens
                )
                digest = hashlib.sha256(record).hexdigest()
                index_rows.append(
                    (
                        slot,
                        shard,
                        stream.tell(),
                        sequences[0],
                        num_tokens,
                        doc_ids,
                        digest,
                    )
                )
                stream.write(record)
        fs.move(temp_path, f"{path}/{shard_name(shard)}")
        column_names = [column.split()[0] for column in _INDEX_SCHEMA.split(", ")]
        yield pa.record_batch(
            list(map(pa.array, zip(*index_rows), _INDEX_TYPES)), column_names
        )
