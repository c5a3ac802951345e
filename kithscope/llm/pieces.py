"""Pre-tokenization: split texts into the pieces that byte-level BPE encodes separately."""

import numpy as np

from kithscope.llm.characters import (
    SPACE,
    classify_bytes,
    mark_class_boundaries,
    is_continuation,
)

# The pre-tokenization pattern for GPT-2-style vocabularies, and the contraction suffixes it splits off.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def find_piece_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets that split flattened texts into `SPLIT_PATTERN` matches, vectorized over all texts."""
    classes = classify_bytes(data)
    is_boundary = mark_class_boundaries(classes, offsets)
    is_text_start = np.zeros(len(is_boundary), bool)
    is_text_start[offsets] = True

    # Split off the last character of a whitespace run. If it is an ASCII space, it prefixes the next piece.
    is_space = classes == SPACE
    after_space = (
        np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1]) + 1
    )
    last_space = after_space - 1
    for _ in range(2):
        last_space -= is_continuation(data[last_space])
    is_boundary[last_space] = True
    is_boundary[after_space] = data[last_space] != ord(" ")

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matched = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matched = matched[~is_text_start[matched + offset]]
            matched = matched[data[matched + offset] == letter]
        is_boundary[matched + 1] = False
        is_boundary[matched + 1 + len(suffix)] = True
    return np.flatnonzero(is_boundary)
