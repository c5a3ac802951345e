"""Byte-level BPE encoding and decoding of document tables."""

import base64
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from kithscope.llm.arrays import SLICE_BYTES, flatten, slice_texts, unflatten
from kithscope.llm.corpus import prepare_workers, valid_text_bytes
from kithscope.llm.pieces import find_piece_offsets
from kithscope.llm.transducer import Transducer
from kithscope.llm.utf8 import Utf8Stream

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

_IDS_PER_CHUNK = 4096


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a rank file. Each line holds a base64-encoded token and its rank, which is also its id.

    The contents are serialized with the tasks, so only the driver needs access to the file.
    """

    rank_file: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str | Path | None = None) -> "Vocabulary":
        """Read a rank file, defaulting to `DEFAULT_RANK_FILE` in the ``TOKENIZER_DIR`` directory."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
            ).read_bytes()
        )

    def ranks(self) -> dict[bytes, int]:
        fields = self.rank_file.split()
        return {
            base64.b64decode(token): int(rank)
            for token, rank in zip(fields[::2], fields[1::2], strict=True)
        }

    def first_free_id(self) -> int:
        return max(self.ranks().values()) + 1


class Codec:
    """A per-process BPE encoder and decoder compiled from a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self._ranks = vocabulary.ranks()

    @staticmethod
    @lru_cache(maxsize=1)
    def shared(vocabulary: Vocabulary) -> "Codec":
        """Return a codec cached per worker process, so tasks reuse the transducer arcs already compiled."""
        return Codec(vocabulary)

    @cached_property
    def transducer(self) -> Transducer:
        return Transducer(self._ranks)

    @cached_property
    def _tokens(self) -> pa.Array:
        by_id = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [
                by_id.get(i, "\N{REPLACEMENT CHARACTER}".encode())
                for i in range(max(by_id) + 2)
            ]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts, returning the concatenated token ids and the per-text offsets.

        Duplicate pieces are encoded once. A piece in the vocabulary maps to that token, even if no merges produce it.
        """
        data, offsets = flatten(texts)
        piece_offsets = find_piece_offsets(data, offsets)
        pieces = unflatten(data, piece_offsets).dictionary_encode()
        ids, id_offsets = self.transducer.encode(*flatten(pieces.dictionary))
        encoded = unflatten(ids, 4 * id_offsets)
        if unmergeable := list(self.transducer.unmergeable):
            unmergeable_ids = pa.array(
                [np.uint32(self._ranks[token]).tobytes() for token in unmergeable],
                encoded.type,
            )
            encoded = pc.coalesce(
                unmergeable_ids.take(
                    pc.index_in(pieces.dictionary, pa.array(unmergeable))
                ),
                encoded,
            )
        packed, piece_starts = flatten(encoded.take(pieces.indices))
        return (
            packed.view(np.uint32),
            piece_starts[np.searchsorted(piece_offsets, offsets)] // 4,
        )

    def bytes_of(self, ids: Sequence[int]) -> bytes:
        """Return the concatenated token bytes for `ids`. Unknown ids map to U+FFFD."""
        clamped_ids = np.minimum(
            np.asarray(ids, np.int64).view(np.uint64), len(self._tokens) - 1
        )
        return flatten(self._tokens.take(clamped_ids))[0].tobytes()


class StreamingDecoder:
    """Decodes token ids incrementally, buffering only the bytes of an incomplete UTF-8 character."""

    def __init__(self, codec: Codec):
        self._codec, self._stream = codec, Utf8Stream()

    def feed(self, ids: Sequence[int]) -> str:
        return self._stream.feed(self._codec.bytes_of(ids))

    def finish(self) -> str:
        return self._stream.finish()


def encode(
    docs: DataFrame, vocabulary: Vocabulary, id_bytes: int | None = None
) -> DataFrame:
    """Add a `token_ids` column: the text pre-tokenized by `pieces.SPLIT_PATTERN` and encoded without special tokens.

    The column is an integer array or, if `id_bytes` (2 or 4) is set, a binary value of packed little-endian unsigned
    integers, which Spark transfers much faster. A null or empty text has no ids. Malformed UTF-8 is read as U+FFFD.
    """
    if id_bytes and vocabulary.first_free_id() > 256**id_bytes:
        raise ValueError(f"the vocabulary's ids do not fit {id_bytes} bytes")

    def encode_batch(texts: pa.Array) -> pa.Array:
        codec, chunks = Codec.shared(vocabulary), []
        for text_slice in slice_texts(texts, 2 * SLICE_BYTES):
            ids, offsets = codec.encode(texts[text_slice])
            if id_bytes:
                chunks.append(
                    unflatten(ids.astype(f"<u{id_bytes}"), offsets * id_bytes).cast(
                        pa.binary()
                    )
                )
            else:
                chunks.append(pa.ListArray.from_arrays(offsets, ids.astype(np.int32)))
        return pa.concat_arrays(chunks)

    prepare_workers(docs.sparkSession)
    encode_udf = arrow_udf(encode_batch, "binary" if id_bytes else "array<int>")
    return docs.withColumn("token_ids", encode_udf(valid_text_bytes()))


def decode(
    docs: DataFrame, vocabulary: Vocabulary, id_bytes: int | None = None
) -> DataFrame:
    """Add a `decoded` text column from `token_ids`. `id_bytes` must match the value passed to `encode`.

    Null or empty `token_ids` decode to the empty string. Null or unknown ids and invalid UTF-8 decode to U+FFFD.
    """

    def decode_chunks(value: pa.Scalar, decoder: StreamingDecoder) -> Iterator[str]:
        if value.is_valid:
            ids = (
                np.frombuffer(value.as_py(), f"<u{id_bytes}")
                if id_bytes
                else value.values.fill_null(-1).to_numpy()
            )
            for start in range(0, len(ids), _IDS_PER_CHUNK):
                yield decoder.feed(ids[start : start + _IDS_PER_CHUNK])
        yield decoder.finish()

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        decoder = StreamingDecoder(Codec.shared(vocabulary))
        return pa.array(
            ("".join(decode_chunks(ids, decoder)) for ids in id_lists), pa.string()
        )

    prepare_workers(docs.sparkSession)
    return docs.withColumn("decoded", arrow_udf(decode_batch, "string")("token_ids"))
