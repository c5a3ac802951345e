import hashlib
from itertools import islice
from pathlib import Path

import numpy as np
import pytest

from kithscope.llm import queries
from kithscope.llm.feistel import FeistelPermutation
from kithscope.llm.training_shards import read_sequences, shard_name, write_shards
from kithscope.session import spark_settings
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)

EOS_TOKEN_ID = 50256


def read_shard_bytes(shard_dir: Path) -> list[bytes]:
    return [path.read_bytes() for path in sorted(shard_dir.glob("shard-*.bin"))]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, "key")
    slots = permutation.forward(np.arange(size))
    assert sorted(slots) == permutation.inverse(slots).tolist() == list(range(size))


def test_permutation_shuffles_values_and_works_beyond_32_bits():
    values = np.arange(10_000)
    assert (
        abs(
            np.corrcoef(values, FeistelPermutation(len(values), "key").forward(values))[
                0, 1
            ]
        )
        < 0.05
    )
    large_permutation = FeistelPermutation(10**15, "key")
    assert large_permutation.forward(values).mean() == pytest.approx(5e14, rel=0.05)
    assert (
        large_permutation.inverse(large_permutation.forward(values)) == values
    ).all()


def test_edge_case_rows_round_trip_through_shards(
    spark, tmp_path, vocabulary, library_encoding
):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    shard_dir = tmp_path / "my shards"
    index_df = write_shards(
        docs,
        vocabulary,
        str(shard_dir),
        key="a",
        sequence_length=97,
        shard_sequences=50,
    )
    index = sorted(index_df.collect())
    sequences = np.array(list(read_sequences(str(shard_dir))))
    assert [row.slot for row in index] == list(range(len(sequences)))
    for row in index:
        stored_bytes = (shard_dir / shard_name(row.shard)).read_bytes()[
            row.byte_offset :
        ][: 2 * 97]
        assert (row.shard, row.byte_offset // (2 * 97)) == divmod(row.slot, 50)
        assert (
            hashlib.sha256(stored_bytes).hexdigest() == row.sha256
            and stored_bytes == sequences[row.slot].tobytes()
        )

    stream = sequences[
        FeistelPermutation(len(index), "a").forward(np.arange(len(index)))
    ].ravel()
    num_tokens = sum(row.n_tokens for row in index)
    tokenized_docs = np.split(
        stream, np.flatnonzero(stream[:num_tokens] == EOS_TOKEN_ID) + 1
    )[:-1]
    texts = [library_encoding.decode(ids[:-1]) for ids in tokenized_docs]
    assert sorted(texts) == sorted(text or "" for _, text, *_ in make_edge_case_rows())
    assert (stream[num_tokens:] == EOS_TOKEN_ID).all() and len(stream) - num_tokens < 97

    for slot in (49, 50, 123, len(index) - 1, len(index), len(index) + 500):
        resumed = [
            sequence.tolist()
            for sequence in islice(read_sequences(str(shard_dir), slot), 60)
        ]
        assert resumed == sequences[slot : slot + 60].tolist()


def test_shard_bytes_depend_on_key_but_not_partitioning(spark, tmp_path, vocabulary):
    def write_and_read(name: str, docs, key: str) -> list[bytes]:
        write_shards(
            docs,
            vocabulary,
            str(tmp_path / name),
            key=key,
            sequence_length=32,
            shard_sequences=64,
        )
        return read_shard_bytes(tmp_path / name)

    rows = [(n, generate_text(n, n)) for n in range(80)]
    baseline = write_and_read("first", documents(spark, rows), "a")
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            write_and_read("again", documents(spark, rows[::-1]).repartition(2), "a")
            == baseline
        )
    assert write_and_read("other", documents(spark, rows), "b") != baseline
    with pytest.raises(FileExistsError):
        write_and_read("first", documents(spark, rows), "a")


def test_empty_input(spark, tmp_path, vocabulary):
    assert (
        write_shards(
            documents(spark, []), vocabulary, f"{tmp_path}/out", key="a"
        ).collect()
        == []
    )
    assert (
        list(read_sequences(f"{tmp_path}/out"))
        == read_shard_bytes(tmp_path / "out")
        == []
    )


def test_training_order_query_includes_every_token(spark, small_dir, library_encoding):
    index = queries.training_order(spark, small_dir).collect()
    texts = dict(read_parquet_rows(small_dir, "documents", "doc_id", "text"))
    assert {doc_id for row in index for doc_id in row.doc_ids} == set(texts)
    token_counts = [
        len(library_encoding.encode_ordinary(text)) + 1 for text in texts.values()
    ]
    assert sum(row.n_tokens for row in index) == sum(token_counts)
