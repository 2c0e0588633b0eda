"""Byte-pair encoding (BPE) as a finite-state transducer from bytes to tokens.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the
encoding of its own bytes (Berglund and van der Merwe, 2023). A nondeterministic transducer
therefore only needs to guess token boundaries and check each token against the previous one. It
is determinized by subset construction with delayed output: a state is the set of active
hypotheses, and a token is emitted once they all start with it. The maximum delay depends only on
the vocabulary, not on the input. There are too many states to enumerate, so they are built lazily.
"""

from collections.abc import Mapping
from math import inf

MAX_TRANSITIONS = 200_000

# A hypothesis holds its pending (not yet emitted) tokens and the bytes of the current token.
Hypothesis = tuple[tuple[int, ...], bytes]
# The last hypothesis in a state is the only one at a token boundary.
State = tuple[Hypothesis, ...]

_INITIAL_STATE: State = (((), b""),)


def compile_merges(ranks: Mapping[bytes, int]) -> dict[tuple[int, int], int]:
    """Build the BPE merge table, mapping token pairs to the multi-byte tokens they form."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    merges = {}
    for token, rank in ranks.items():
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            pair_ranks = [
                ranks.get(left + right, inf) for left, right in zip(parts, parts[1:])
            ]
            if min(pair_ranks) > rank:
                raise ValueError(f"token {rank} is not a merge of tokens of lower rank")
            merge_index = pair_ranks.index(min(pair_ranks))
            parts[merge_index : merge_index + 2] = [
                parts[merge_index] + parts[merge_index + 1]
            ]
        if len(parts) == 2:
            merges[ranks[parts[0]], ranks[parts[1]]] = rank
    return merges


class MergeTransducer:
    """Single-pass, left-to-right BPE encoder that uses ranks as token ids.

    To bound memory, the state and transition caches are cleared on reaching `max_transitions`.
    """

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        merges: Mapping[tuple[int, int], int],
        max_transitions: int = MAX_TRANSITIONS,
    ):
        self._ranks = ranks
        self._merges = merges
        self._max_transitions = max_transitions
        self._halves = {token: pair for pair, token in merges.items()}
        self._unfinished = {token[:n] for token in ranks for n in range(1, len(token))}
        self._states: list[State] = []
        self._numbers: dict[State, int] = {}
        self._transitions: dict[int, tuple[int, tuple[int, ...]]] = {}
        self._number(_INITIAL_STATE)

    def encode(self, data: bytes) -> list[int]:
        """Encode a byte string into token ids."""
        tokens = []
        state_id = 0
        get_cached = self._transitions.get
        for byte in data:
            state_id, emitted = get_cached(
                state_id << 8 | byte
            ) or self._add_transition(state_id, byte)
            if emitted:
                tokens += emitted
        tokens += self._states[state_id][-1][0]
        return tokens

    def step(self, state: State | None, byte: int) -> tuple[State, tuple[int, ...]]:
        """Consume one byte and return the next state and the tokens that can now be emitted.

        Pass None as `state` to start from the initial state.
        """
        hypotheses, completed, input_byte = [], None, bytes((byte,))
        for pending, prefix in state or _INITIAL_STATE:
            prefix += input_byte
            if prefix in self._unfinished:
                hypotheses.append((pending, prefix))
            if completed is None and (token := self._ranks.get(prefix)) is not None:
                if not pending or self._stay_apart(pending[-1], token):
                    completed = (*pending, token)
        n_common = len(completed)
        for pending, _ in hypotheses:
            while pending[:n_common] != completed[:n_common]:
                n_common -= 1
        hypotheses.append((completed, b""))
        if n_common:
            hypotheses = [
                (pending[n_common:], prefix) for pending, prefix in hypotheses
            ]
        return tuple(hypotheses), completed[:n_common]

    def _add_transition(self, state_id: int, byte: int) -> tuple[int, tuple[int, ...]]:
        state = self._states[state_id]
        if len(self._transitions) >= self._max_transitions:
            for cache in (self._states, self._numbers, self._transitions):
                cache.clear()
            self._number(_INITIAL_STATE)
            state_id = self._number(state)
        next_state, emitted = self.step(state, byte)
        transition = self._transitions[state_id << 8 | byte] = (
            self._number(next_state),
            emitted,
        )
        return transition

    def _number(self, state: State) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the concatenated bytes of two tokens as the same two tokens.

        Their merges are undone in reverse order. At each step, the pair spanning the boundary must
        not have a merge that takes priority over the one just undone. Ties in rank are broken in
        favor of the leftmost merge.
        """
        merges = self._merges
        pair_by_token = self._halves
        next_merge_rank = inf
        while merges.get((left, right), inf) >= next_merge_rank:
            if left in pair_by_token and (right not in pair_by_token or left > right):
                next_merge_rank = left
                left = pair_by_token[left][1]
            elif right in pair_by_token:
                next_merge_rank = right + 1
                right = pair_by_token[right][0]
            else:
                return True
        return False
