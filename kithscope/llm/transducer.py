"""Byte-pair encoding (BPE) as a lazily determinised finite-state transducer.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, that is,
encodes to itself. A nondeterministic transducer can therefore read a token's bytes, guess its boundary, and
continue only if it is compatible with the previous token. A deterministic state is the set of active
hypotheses, each with its pending tokens, and a token is emitted once all hypotheses agree on it. The required
lookahead depends only on the vocabulary (Berglund and van der Merwe 2023).

The full automaton would be too large to build, so each arc is compiled on first use and cached. After that,
each byte costs a few table lookups, and no merge is ever applied to the input text.
"""

import math
import pickle
from array import array
from collections.abc import Iterable, Iterator, Mapping
from functools import cache
from itertools import pairwise
from os.path import commonprefix
from typing import NamedTuple

import numpy as np

from kithscope.llm.arrays import sliding_uint64, concat_ranges

# Complete tokens that have not been emitted yet, followed by the prefix of the current token.
Hypothesis = tuple[bytes, ...]

_BYTES = [bytes([value]) for value in range(256)]
_END_OF_PIECE = 256
_PAGES_PER_STATE = 17
_PIECES_PER_BATCH = 1 << 15
_SMALL_BATCH_PIECES = 16


class _MergeStage(NamedTuple):
    """One step in a token's merge sequence: its first and last parts, and the rank of the next merge."""

    first: bytes
    last: bytes
    next_rank: float


class MergeRules:
    """BPE merge rules: the adjacent pair whose concatenation has the lowest rank merges first, leftmost on a tie."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._stages = cache(self._replay)

    def _replay(self, token: bytes) -> list[_MergeStage] | None:
        """Return the merge stages that build a token, or None if the merges cannot produce it."""
        parts = [_BYTES[value] for value in token]
        stages = []
        while True:
            merges = (
                (self._ranks.get(left + right, math.inf), i)
                for i, (left, right) in enumerate(pairwise(parts))
            )
            rank, i = min(merges, default=(math.inf, 0))
            stages.append(_MergeStage(parts[0], parts[-1], rank))
            if rank == math.inf:
                return stages if len(parts) == 1 else None
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def may_end(self, hypothesis: Hypothesis) -> bool:
        """Return whether the current bytes form a token that no merge would join with the previous token."""
        if hypothesis[-1] not in self._ranks or not (
            right_stages := self._stages(hypothesis[-1])
        ):
            return False
        if len(hypothesis) == 1:
            return True
        left_iter = iter(self._stages(hypothesis[-2]))
        right_iter = iter(right_stages)
        left, right = next(left_iter), next(right_iter)
        while True:
            boundary_rank = self._ranks.get(left.last + right.first, math.inf)
            if boundary_rank < left.next_rank and boundary_rank <= right.next_rank:
                return False
            if right.next_rank < left.next_rank:
                right = next(right_iter)
            elif left.next_rank < math.inf:
                left = next(left_iter)
            else:
                return True


class Transducer:
    """Encodes pieces of text as token ids. Pieces are processed in vectorised batches, one symbol per step.

    To bound memory, the arc cache is cleared once it holds `max_arcs` arcs, and arcs are recompiled on demand.
    `unmergeable` collects the tokens seen so far that merges cannot produce; trained vocabularies rarely have any.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = 600_000):
        if any(value not in ranks for value in _BYTES):
            raise ValueError("a byte-level vocabulary must have a token for every byte")
        self._ranks = ranks
        self._rules = MergeRules(ranks)
        self._max_arcs = max_arcs
        self._prefixes = {token[: i + 1] for token in ranks for i in range(len(token))}
        self.unmergeable: set[bytes] = set()
        self._forget()

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode flattened pieces and return the concatenated token ids with the offsets of each piece."""
        symbols = np.insert(data.astype(np.int16), offsets[1:], _END_OF_PIECE)
        starts = offsets + np.arange(len(offsets))
        emitted = [(np.empty(0, np.int64), np.empty(0, np.uint32))]
        # Sort by prefix for CPU cache locality: pieces with a common prefix traverse the same arcs.
        prefix_keys = sliding_uint64(data)[offsets[:-1]].byteswap()
        sorted_starts = starts[np.argsort(prefix_keys)]
        for batch_start in range(0, len(sorted_starts), _PIECES_PER_BATCH):
            emitted += self._run(
                symbols, sorted_starts[batch_start : batch_start + _PIECES_PER_BATCH]
            )
        positions, ids = map(np.concatenate, zip(*emitted))
        order = np.sort(positions << 32 | np.arange(len(ids)))
        return ids[order & 0xFFFFFFFF], np.searchsorted(order, starts << 32)

    def longest_lookahead(self) -> int:
        """Return the maximum number of pending (read but not emitted) bytes in any compiled state."""
        return max(map(len, self._state_of_pending))

    def _run(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Encode the pieces that start at `positions`, yielding (emit positions, token ids)."""
        states = np.zeros(len(positions), np.int32)
        while len(positions) > _SMALL_BATCH_PIECES:
            if self._is_full():
                states = np.array(self._forget(states.tolist()))
            current_symbols = symbols[positions]
            arcs = self._arc(states, current_symbols)
            if len(missing := np.flatnonzero(arcs == 0)):
                for state, symbol in set(
                    zip(states[missing].tolist(), current_symbols[missing].tolist())
                ):
                    self._compile(state, symbol)
                arcs[missing] = self._arc(states[missing], current_symbols[missing])
            yield self._output(positions, arcs)
            is_active = current_symbols != _END_OF_PIECE
            positions, states = positions[is_active] + 1, self._targets[arcs[is_active]]
        for position, hypotheses in zip(
            positions.tolist(), [self._guesses(state) for state in states]
        ):
            yield from self._run_alone(symbols, position, self._state_of(hypotheses))

    def _run_alone(
        self, symbols: np.ndarray, start: int, state: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Finish one piece in a scalar loop, which is cheaper than vectorised steps when few pieces remain."""
        symbol = None
        while symbol != _END_OF_PIECE:
            if self._is_full():
                [state] = self._forget([state])
            arcs = []
            for symbol in symbols[start : start + _PIECES_PER_BATCH].data:
                arcs.append(self._arc(state, symbol) or self._compile(state, symbol))
                state = self._targets.item(arcs[-1])
                if symbol == _END_OF_PIECE:
                    break
            yield self._output(start + np.arange(len(arcs)), np.array(arcs))
            start += len(arcs)

    def _arc(self, state, symbol):
        """Look up arc ids for scalars or arrays; 0 means not compiled. Each page holds 16 consecutive symbols."""
        return self._arcs[
            self._pages[state * _PAGES_PER_STATE + (symbol >> 4)] + (symbol & 15)
        ]

    def _output(
        self, positions: np.ndarray, arcs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = self._output_ends[arcs - 1]
        counts = self._output_ends[arcs] - starts
        return (
            np.repeat(positions, counts),
            np.frombuffer(self._outputs, np.uint32)[concat_ranges(starts, counts)],
        )

    def _compile(self, state: int, symbol: int) -> int:
        """Determinise one arc: extend each hypothesis by the byte, and start a new token from the accepting one."""
        previous = self._guesses(state)
        if symbol == _END_OF_PIECE:
            if (
                len(previous[0]) > 1
                and (pending := b"".join(previous[0])) in self._ranks
            ):
                self.unmergeable.add(pending)
            return self._add_arc(state, symbol, 0, previous[0])
        byte = _BYTES[symbol]
        hypotheses = [(*previous[0], byte)]
        hypotheses += [
            (*h[:-1], h[-1] + byte)
            for h in previous
            if h and h[-1] + byte in self._prefixes
        ]
        n_common = len(commonprefix([h[:-1] for h in hypotheses]))
        return self._add_arc(
            state,
            symbol,
            self._state_of([h[n_common:] for h in hypotheses]),
            hypotheses[0][:n_common],
        )

    def _add_arc(
        self, state: int, symbol: int, target: int, tokens: Iterable[bytes]
    ) -> int:
        page_index = state * _PAGES_PER_STATE + (symbol >> 4)
        if not self._pages[page_index]:
            self._n_pages += 1
            self._pages[page_index] = 16 * self._n_pages
        self._n_arcs += 1
        self._outputs.extend(map(self._ranks.__getitem__, tokens))
        self._arcs[self._pages[page_index] + (symbol & 15)] = self._n_arcs
        self._targets[self._n_arcs], self._output_ends[self._n_arcs] = target, len(
            self._outputs
        )
        return self._n_arcs

    def _guesses(self, state: int) -> list[Hypothesis]:
        """Return a state's active hypotheses. The first is the accepting one, emitted if the piece ends there."""
        return pickle.loads(self._packed_states[state])

    def _state_of(self, hypotheses: list[Hypothesis]) -> int:
        pending = b"".join(hypotheses[0])
        if pending not in self._state_of_pending:
            accepting = next(filter(self._rules.may_end, hypotheses))
            self._state_of_pending[pending] = len(self._packed_states)
            self._packed_states.append(
                pickle.dumps(
                    [accepting, *(h for h in hypotheses if h is not accepting)]
                )
            )
        return self._state_of_pending[pending]

    def _is_full(self) -> bool:
        return self._n_arcs >= self._max_arcs

    def _forget(self, states: Iterable[int] = ()) -> list[int]:
        """Reset the state and arc tables, and return the new ids of the given states."""
        retained = [self._guesses(state) for state in states]
        capacity = self._max_arcs + 3 * _PIECES_PER_BATCH
        self._state_of_pending, self._packed_states = {b"": 0}, [pickle.dumps([()])]
        self._pages, self._arcs = np.zeros(
            capacity * _PAGES_PER_STATE, np.int32
        ), np.zeros(capacity * 16, np.int32)
        self._targets, self._output_ends = np.zeros((capacity, 2), np.int32).T
        self._outputs, self._n_pages, self._n_arcs = array("I"), 0, 0
        return [self._state_of(hypotheses) for hypotheses in retained]
