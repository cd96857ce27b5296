"""Data-parallel execution of a deterministic transducer over a long, chunked input.

Each chunk maps an entry state to an exit state. These maps are computed in parallel and composed with a parallel
prefix scan, which yields the actual entry state of every chunk. A final pass emits the outputs.
"""

from collections.abc import Callable, Hashable

import numpy as np

from planloom.llm.batches import enumerate_groups
from planloom.session import register_module_by_value

register_module_by_value(__name__)

# A lane is a (chunk, entry state) pair, encoded as chunk * _LANE + state.
_LANE = 1 << 32
# A transition packs its target state and output as state << 8 | output + _BIAS; 0 means not yet compiled.
_BIAS = 128


class Transducer:
    """Transducer defined by ``step(state, symbol) -> (state, output)``, with outputs between -127 and 127.

    Transitions are compiled lazily into a lookup table, which is cleared once it exceeds ``max_states`` states.
    Input is processed in blocks of ``chunks_at_once`` chunks, each of ``chunk`` symbols. None of these settings
    affects the output.
    """

    def __init__(
        self,
        start: Hashable,
        step: Callable[[Hashable, int], tuple[Hashable, int]],
        n_symbols: int,
        max_states: int = 100_000,
        chunk: int = 64,
        chunks_at_once: int = 8192,
    ):
        self._start = start
        self._step = step
        self._n_symbols = n_symbols
        self._max_states = max_states
        self._chunk = chunk
        self._block = chunk * chunks_at_once
        self._clear()

    def run(self, symbols: np.ndarray, reset_mask: np.ndarray) -> np.ndarray:
        """Return the output for each symbol. Where ``reset_mask`` is true, the symbol is read in the start state."""
        outputs = np.empty(len(symbols), np.int8)
        state = self._start
        for offset in range(0, len(symbols), self._block):
            if len(self._states) > self._max_states:
                self._clear()
            block = slice(offset, offset + self._block)
            inputs = self._by_chunk(symbols[block])
            carry_mask = self._by_chunk(~reset_mask[block])
            transitions = self._walk(
                self._entry_states(self._number(state), inputs, carry_mask),
                inputs,
                carry_mask,
            )
            outputs[block] = (
                ((transitions & 255) - _BIAS)
                .astype(np.int8)
                .T.ravel()[: len(outputs[block])]
            )
            state = self._states[transitions[-1, -1] >> 8]
        return outputs

    def _by_chunk(self, values: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(
            np.pad(values, (0, -len(values) % self._chunk)).reshape(-1, self._chunk).T
        )

    def _entry_states(
        self, initial_state: int, symbols: np.ndarray, carry_mask: np.ndarray
    ) -> np.ndarray:
        """Find each chunk's entry state by prefix scan: composing the k-chunk map with itself spans 2k chunks."""
        lanes, successors = self._chunk_maps(initial_state, symbols, carry_mask)
        order = np.argsort(lanes)
        lanes = lanes[order]
        jump = np.minimum(np.searchsorted(lanes, successors[order]), len(lanes) - 1)
        path = np.searchsorted(lanes, [initial_state])
        while len(path) < symbols.shape[1]:
            path = np.concatenate([path, jump[path]])
            jump = jump[jump]
        return lanes[path[: symbols.shape[1]]] % _LANE

    def _chunk_maps(
        self, initial_state: int, symbols: np.ndarray, carry_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lanes and their successors, evaluating each chunk from every exit state of the previous chunk.

        On typical text the exit state is independent of the entry state, so two passes suffice. Otherwise, as in a
        long run of one letter, each new state is also evaluated speculatively on a growing window of later chunks.
        """
        n_chunks = symbols.shape[1]
        lanes = successors = np.empty(0, np.int64)
        pending = np.arange(n_chunks) * _LANE + initial_state
        lookahead = 1
        while len(pending):
            chunks, entries = np.divmod(pending, _LANE)
            exits = (
                self._walk(
                    entries,
                    symbols.take(chunks, axis=1),
                    carry_mask.take(chunks, axis=1),
                )[-1]
                >> 8
            )
            next_lanes = (chunks + 1) * _LANE + exits
            lanes = np.concatenate([lanes, pending])
            successors = np.concatenate([successors, next_lanes])
            missing = _find_new_values(next_lanes[chunks + 1 < n_chunks], lanes)
            indices, shifts = enumerate_groups(
                np.clip(np.diff(missing // _LANE, append=n_chunks), 1, lookahead)
            )
            pending = _find_new_values(missing[indices] + shifts * _LANE, lanes)
            lookahead = min(2 * lookahead, n_chunks)
        return lanes, successors

    def _walk(
        self, states: np.ndarray, symbols: np.ndarray, carry_mask: np.ndarray
    ) -> np.ndarray:
        """Return the transitions taken by each chunk (one per column), starting from ``states``."""
        transitions = np.empty(symbols.shape, np.int32)
        states = states.astype(np.int32)
        for position in range(len(symbols)):
            table_indices = (
                states * carry_mask[position] * self._n_symbols + symbols[position]
            )
            transitions[position] = self._table.take(table_indices)
            if not transitions[position].all():
                for table_index in set(
                    table_indices[transitions[position] == 0].tolist()
                ):
                    self._compile(table_index)
                transitions[position] = self._table.take(table_indices)
            states = transitions[position] >> 8
        return transitions

    def _compile(self, table_index: int) -> None:
        source, symbol = divmod(table_index, self._n_symbols)
        target, output = self._step(self._states[source], symbol)
        if abs(output) >= _BIAS:
            raise OverflowError(f"The output {output} doesn't fit into a transition.")
        transition = self._number(target) << 8 | output + _BIAS
        self._table[table_index] = transition

    def _number(self, state: Hashable) -> int:
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            if len(self._states) * self._n_symbols > len(self._table):
                self._table = np.concatenate([self._table, np.zeros_like(self._table)])
        return self._numbers[state]

    def _clear(self) -> None:
        self._states, self._numbers = [self._start], {self._start: 0}
        self._table = np.zeros(self._n_symbols, np.int32)


def _find_new_values(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Return the sorted distinct ``values`` that are not in ``known``, which must contain no duplicates."""
    values = np.sort(values)
    return np.setdiff1d(
        values[np.diff(values, prepend=-1) > 0], known, assume_unique=True
    )
