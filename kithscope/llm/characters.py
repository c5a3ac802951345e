"""Classify Unicode characters in batches of valid UTF-8 without decoding them to strings."""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kithscope.llm.arrays import unflatten

OTHER, SPACE, LETTER, NUMBER = range(4)

# Arrow treats these four control characters as whitespace, but Unicode's White_Space property does not.
_INFORMATION_SEPARATORS = slice(0x1C, 0x20)


@cache
def _build_char_class_table() -> np.ndarray:
    all_chars = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "replace")
    )
    data = np.frombuffer(all_chars.encode(), np.uint8)
    characters = unflatten(
        data, np.append(np.flatnonzero(~is_continuation(data)), len(data))
    ).cast(pa.large_string())
    classes = np.full(len(characters), OTHER, np.uint8)
    for char_class, predicate in {
        SPACE: pc.utf8_is_space,
        LETTER: pc.utf8_is_alpha,
        NUMBER: pc.utf8_is_numeric,
    }.items():
        classes[predicate(characters).to_numpy(zero_copy_only=False)] = char_class
    classes[_INFORMATION_SEPARATORS] = OTHER
    return classes


def is_continuation(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    table = _build_char_class_table()
    classes = np.frombuffer(bytearray(data).translate(table[:256].tobytes()), np.uint8)
    lead_positions = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
    for width in (2, 3, 4):
        starts = lead_positions[widths == width]
        code_points = data[starts].astype(np.int32) & (0x7F >> width)
        for offset in range(1, width):
            code_points = code_points << 6 | data[starts + offset] & 0x3F
        for offset in range(width):
            classes[starts + offset] = table[code_points]
    return classes


def mark_class_boundaries(classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag the start of each text, each change of character class, and the end of the data."""
    is_boundary = np.zeros(len(classes) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    return is_boundary
