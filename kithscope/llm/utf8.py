"""An incremental UTF-8 decoder, for tokens that end in the middle of a character."""

_CONTINUATION_BYTES = range(0x80, 0xC0)

# Well-formed sequences per the Unicode standard: lead bytes, and the valid range of each continuation byte.
_VALID_SEQUENCES = [
    (range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    (range(0xE0, 0xE1), (range(0xA0, 0xC0), _CONTINUATION_BYTES)),
    (range(0xE1, 0xED), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xED, 0xEE), (range(0x80, 0xA0), _CONTINUATION_BYTES)),
    (range(0xEE, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xF0, 0xF1), (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (
        range(0xF1, 0xF4),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    (range(0xF4, 0xF5), (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
]
_STATE_AFTER_LEAD = {
    lead: expected for leads, expected in _VALID_SEQUENCES for lead in leads
}
_MAX_PENDING_BYTES = 3


class Utf8Stream:
    """A streaming decoder whose state is the byte ranges still expected for the current character.

    The output does not depend on how the input is chunked. Malformed sequences are replaced with U+FFFD.
    """

    def __init__(self):
        self._awaited: tuple[range, ...] = ()
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Decode a chunk and return the completed characters, buffering any incomplete trailing sequence."""
        # UTF-8 is self-synchronising, so the state after a long chunk depends only on its last bytes.
        expected = self._awaited if len(data) <= _MAX_PENDING_BYTES else ()
        n_pending = len(self._held)
        for byte in data[-_MAX_PENDING_BYTES:]:
            if expected and byte in expected[0]:
                expected, n_pending = expected[1:], n_pending + 1
            else:
                expected = _STATE_AFTER_LEAD.get(byte, ())
                n_pending = 1
        data = self._held + data
        n_complete = len(data) - n_pending if expected else len(data)
        self._awaited, self._held = expected, data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer and reset the decoder. A truncated character becomes U+FFFD."""
        remaining, self._awaited, self._held = self._held, (), b""
        return remaining.decode(errors="replace")
