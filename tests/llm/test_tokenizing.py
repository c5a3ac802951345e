import base64
import hashlib
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from kithscope.llm import queries, tokenizing
from kithscope.llm.arrays import flatten
from kithscope.llm.tokenizing import Codec, StreamingDecoder
from kithscope.llm.transducer import Transducer
from kithscope.llm.utf8 import Utf8Stream
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

FRAGMENTS = [*"'stremvld S1²!\n\t\x1c\x85 　é語🙂", "  ", "'ll", "'re", "the"]


def split_by_offsets(ids: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def to_binary_array(texts: list[str]) -> pa.Array:
    return pa.array([text.encode() for text in texts], pa.binary())


@settings(max_examples=250, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
        ),
        max_size=12,
    )
)
def test_encoding_matches_tiktoken(vocabulary, library_encoding, texts):
    actual = split_by_offsets(*Codec.shared(vocabulary).encode(to_binary_array(texts)))
    assert actual == [library_encoding.encode_ordinary(text) for text in texts]


@pytest.mark.parametrize("seed", range(25))
def test_transducer_respects_any_merge_order_despite_arc_eviction(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        "".join(rng.choices("abc", k=rng.randint(2, 4))).encode() for _ in range(40)
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([value]) for value in range(256)), *tokens]
        )
    }
    pieces = ["".join(rng.choices("aabc", k=rng.randint(5, 90))) for _ in range(60)]
    reference_encoding = tiktoken.Encoding(
        "random", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    actual = split_by_offsets(
        *Transducer(ranks, max_arcs=20 if seed % 2 else 10_000).encode(
            *flatten(to_binary_array(pieces))
        )
    )
    assert actual == [reference_encoding.encode_ordinary(piece) for piece in pieces]


def test_token_unreachable_by_merges_only_matches_whole_piece():
    tokens = [*(bytes([value]) for value in range(256)), b"abc"]
    rank_file = b"\n".join(
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    )
    codec = Codec(tokenizing.Vocabulary(rank_file))
    assert split_by_offsets(*codec.encode(to_binary_array(["abc", "xabc"]))) == [
        [256],
        list(b"xabc"),
    ]


def test_lookahead_does_not_grow_with_piece_length(vocabulary, library_encoding):
    codec = Codec(vocabulary)
    text = "a" * 20_000 + "".join(filter(str.isalpha, generate_text(1, 3000)))
    assert split_by_offsets(*codec.encode(to_binary_array([text]))) == [
        library_encoding.encode_ordinary(text)
    ]
    assert codec.transducer.longest_lookahead() < 24


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf1\xf4\xff"
            )
        ).map(bytes)
    )
)
def test_utf8_stream_is_independent_of_chunking_even_with_invalid_bytes(chunks):
    stream = Utf8Stream()
    assert "".join(map(stream.feed, chunks)) + stream.finish() == b"".join(
        chunks
    ).decode(errors="replace")


def test_streaming_decoder_buffers_only_incomplete_characters(
    vocabulary, library_encoding
):
    decoder = StreamingDecoder(Codec.shared(vocabulary))
    assert [
        decoder.feed([token_id])
        for token_id in library_encoding.encode_ordinary("Hi🙂!")
    ] == ["Hi", "", "🙂", "!"]


@pytest.mark.parametrize("id_bytes", [None, 2, 4])
def test_edge_case_rows_round_trip(spark, vocabulary, library_encoding, id_bytes):
    encoded_df = tokenizing.encode(
        with_conflicting_columns(documents(spark, make_edge_case_rows())),
        vocabulary,
        id_bytes,
    )
    rows = tokenizing.decode(encoded_df, vocabulary, id_bytes).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        ids = (
            np.frombuffer(row.token_ids, f"<u{id_bytes}").tolist()
            if id_bytes
            else row.token_ids
        )
        assert (row.decoded, row.ids) == (row.text or "", "my ids")
        assert ids == library_encoding.encode_ordinary(row.text or "")


def test_unknown_ids_malformed_utf8_and_empty_input(spark, vocabulary):
    ids = spark.sql(
        "VALUES (array(64, -5, 9999999, NULL)), (NULL), (array()) AS rows(token_ids)"
    )
    assert_rows_equal(
        tokenizing.decode(ids, vocabulary).select("decoded"), [("a���",), ("",), ("",)]
    )
    # Deliberately malformed UTF-8.
    malformed_df = tokenizing.encode(
        spark.sql("SELECT string(X'61FF62') AS text"), vocabulary
    )
    assert tokenizing.decode(malformed_df, vocabulary).first().decoded == "a�b"
    assert tokenizing.encode(documents(spark, []), vocabulary).collect() == []


def test_token_round_trip_query_digests_match_reference(
    spark, medium_dir, library_encoding
):
    expected = []
    for doc_id, text in read_parquet_rows(medium_dir, "documents", "doc_id", "text"):
        ids = np.array(library_encoding.encode_ordinary(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in (ids, text.encode())),
            )
        )
    assert_rows_equal(queries.token_round_trip(spark, medium_dir), expected)
