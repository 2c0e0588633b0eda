"""Incremental UTF-8 decoding for chunks that may end in the middle of a character."""

_CONTINUATION_BYTES = range(0x80, 0xC0)

# Well-formed sequences per the Unicode standard, as (lead bytes, continuation byte ranges).
_VALID_SEQUENCES = (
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
)
_CONTINUATIONS_BY_LEAD_BYTE = {
    lead: ranges for leads, ranges in _VALID_SEQUENCES for lead in leads
}
_MAX_PENDING_BYTES = 3


class Utf8Stream:
    """Incremental UTF-8 decoder that emits complete characters and buffers an incomplete one.

    The output is independent of chunk boundaries. Malformed sequences are replaced with U+FFFD.
    """

    def __init__(self):
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Consume a chunk of bytes and return the characters it completes."""
        data = self._held + data
        # The state is the continuation ranges still expected. A lead byte resets it, so only the
        # last few bytes need scanning. Bytes before the incomplete character are decoded in bulk.
        expected_ranges, n_pending = (), 0
        for byte in data[-_MAX_PENDING_BYTES:]:
            if expected_ranges and byte in expected_ranges[0]:
                expected_ranges = expected_ranges[1:]
                n_pending = n_pending + 1
            else:
                expected_ranges = _CONTINUATIONS_BY_LEAD_BYTE.get(byte, ())
                n_pending = 1
        n_complete = len(data) - (n_pending if expected_ranges else 0)
        self._held = data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def finish(self) -> str:
        """Flush any incomplete character as U+FFFD and reset the decoder for a new stream."""
        pending, self._held = self._held, b""
        return pending.decode(errors="replace")
