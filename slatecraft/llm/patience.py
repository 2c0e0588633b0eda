"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Pair]:
    """Return index pairs of matching words, ascending in both sequences.

    Words that occur exactly once on each side are candidate anchors, and their longest common
    subsequence is matched first. The surrounding gaps are aligned the same way, since a globally
    repeated word is often unique within a gap. Gaps without anchors fall back to matching their
    common prefix and suffix.
    """
    pairs: list[Pair] = []
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_gap, right_gap = gaps.pop()
        if not left_gap or not right_gap:
            continue
        left_index, right_index = _index_unique_words(
            left, left_gap
        ), _index_unique_words(right, right_gap)
        shared = [
            (i, right_index[word])
            for word, i in left_index.items()
            if word in right_index
        ]
        if not shared:
            pairs += _match_prefix_and_suffix(left, right, left_gap, right_gap)
            continue
        anchors = longest_increasing_subsequence(shared)
        pairs += anchors
        bounds = [
            (left_gap.start - 1, right_gap.start - 1),
            *anchors,
            (left_gap.stop, right_gap.stop),
        ]
        gaps += [
            (range(i + 1, k), range(j + 1, m))
            for (i, j), (k, m) in zip(bounds, bounds[1:])
        ]
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    pile_nodes: list[tuple | None] = [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        pile_nodes[pile + 1 : pile + 2] = [(pair, pile_nodes[pile])]
    subsequence, node = [], pile_nodes[-1]
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _index_unique_words(
    words: Sequence[Hashable], positions: range
) -> dict[Hashable, int]:
    """Map each word that occurs exactly once in the range to its position, in position order."""
    seen: dict[Hashable, int | None] = {}
    for position in positions:
        seen[words[position]] = None if words[position] in seen else position
    return {word: position for word, position in seen.items() if position is not None}


def _match_prefix_and_suffix(
    left: Sequence, right: Sequence, left_gap: range, right_gap: range
) -> list[Pair]:
    def match_prefix(left_positions: range, right_positions: range) -> list[Pair]:
        matches = []
        for i, j in zip(left_positions, right_positions):
            if left[i] != right[j]:
                break
            matches.append((i, j))
        return matches

    prefix = match_prefix(left_gap, right_gap)
    return prefix + match_prefix(
        left_gap[len(prefix) :][::-1], right_gap[len(prefix) :][::-1]
    )
