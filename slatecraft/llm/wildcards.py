"""Multi-pattern glob matching with a bit-parallel Shift-And automaton.

In a glob, `?` matches any single character except `/`, `*` matches zero or more such characters,
`**` matches any sequence, and a backslash escapes the next character. A glob must match the
entire string.

Each glob has one start state bit, plus one bit for each character it consumes. A star is a
self-loop on the preceding state. The bits of all globs are packed contiguously into 64-bit words,
so one shift and two masks advance every glob by one character.
"""

import re
from collections import defaultdict
from collections.abc import Sequence

import numpy as np

from slatecraft.llm.batches import lengths_to_offsets

NO_MATCH = -1

_GLOB_TOKEN_PATTERN = re.compile(r"\*\*|\\.|.", re.DOTALL)
_STATE_WORDS_PER_BATCH = 2**18


def escape(literal: str) -> str:
    """Escape glob metacharacters so that the text is matched literally."""
    return re.sub(r"([*?\\])", r"\\\1", literal)


class GlobAutomaton:
    """A matcher that compiles globs, given in priority order, into bitmasks."""

    def __init__(self, globs: Sequence[str]):
        literal_bits: dict[str, list[int]] = defaultdict(list, {"/": []})
        wildcard_bits: dict[str, list[int]] = {"?": [], "*": [], "**": []}
        start_bits, accept_bits, bit = [], [], 0
        for glob in globs:
            start_bits.append(bit)
            for token in _GLOB_TOKEN_PATTERN.findall(glob):
                bit += token not in ("*", "**")
                if token in wildcard_bits:
                    wildcard_bits[token].append(bit)
                else:
                    literal_bits[token[-1]].append(bit)
            accept_bits.append(bit)
            bit += 1

        self._n_words = bit // 64 + 1
        self._start, self._accept = self._mask(start_bits), self._mask(accept_bits)
        self._last_bits = np.array(accept_bits, np.int64)

        # The transition tables have one row per literal character and a final row for all others.
        alphabet = sorted(literal_bits)
        self._alphabet = np.array([*map(ord, alphabet), 2**32 - 1], np.uint32)
        self._advance = np.stack(
            [*(self._mask(literal_bits[c]) for c in alphabet), self._mask([])]
        )
        self._stay = np.tile(self._mask(wildcard_bits["**"]), (len(self._alphabet), 1))
        self._advance[self._alphabet != ord("/")] |= self._mask(wildcard_bits["?"])
        self._stay[self._alphabet != ord("/")] |= self._mask(wildcard_bits["*"])

    def first_match(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching glob for each text, or `NO_MATCH`."""
        longest_first = np.argsort([-len(text) for text in texts])
        matches = np.empty(len(texts), np.int32)
        batch_size = max(1, _STATE_WORDS_PER_BATCH // self._n_words)
        for start in range(0, len(texts), batch_size):
            indices = longest_first[start : start + batch_size]
            matches[indices] = self._first_accepting(
                self._run([texts[i] for i in indices])
            )
        return matches

    def _mask(self, bits: Sequence[int]) -> np.ndarray:
        flags = np.zeros(64 * self._n_words, bool)
        flags[list(bits)] = True
        return np.packbits(flags, bitorder="little").view("<u8")

    def _run(self, texts: Sequence[str]) -> np.ndarray:
        """Run the automaton over all texts in one vectorized pass and return their final states.

        The texts must be sorted by descending length.
        """
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        symbol_ids = np.searchsorted(self._alphabet, code_points)
        symbol_ids[self._alphabet[symbol_ids] != code_points] = -1
        lengths = np.array([len(text) for text in texts])
        offsets = lengths_to_offsets(lengths)
        states = np.tile(self._start, (len(texts), 1))
        for position, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = states[:n_active]
            symbols = symbol_ids[offsets[:n_active] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state &= self._stay[symbols]
            state |= shifted & self._advance[symbols]
        return states

    def _first_accepting(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self._accept
        word_index = (accepted != 0).argmax(axis=1)
        word = accepted[np.arange(len(accepted)), word_index]
        lowest_bit = 64 * word_index + np.bitwise_count(~word & (word - 1))
        return np.where(
            word != 0, np.searchsorted(self._last_bits, lowest_bit), NO_MATCH
        )
