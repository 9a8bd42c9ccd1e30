"""Two deterministic finite-state transducers that count tokens for a byte-level BPE tokenizer.

`WordSplitter` flags the bytes that start a word. `TokenCountTransducer` reads the flagged bytes and
emits a token count delta on each transition. Both are vectorized: the input is a matrix with one
chunk per column, and all chunks advance in lockstep. This gives each chunk a map from entry state
to exit state and count, and `prefix_scan` composes the maps.
"""

from array import array
from enum import IntEnum

import numpy as np

from driptide.llm.vocabulary import NO_TOKEN, Vocabulary

# Never occurs in valid UTF-8. Terminates each text and resets both transducers.
PAD = 0xFF
# Flag added to the first byte of a word.
WORD_START = 256

# The splitter's input alphabet. Dedicated kinds encode the regex lookahead: the last whitespace
# before non-whitespace, and an apostrophe before a one- or two-letter contraction suffix.
Kind = IntEnum(
    "Kind",
    "LETTER NUMBER OTHER WHITE LAST_SPACE LAST_WHITE QUOTE_1 QUOTE_2 TRAILING END",
    start=0,
)
_State = IntEnum(
    "_State", "START LETTERS NUMBERS OTHERS WHITES SPACED OWES_1 OWES_2", start=0
)


def prefix_scan(exits: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run an inclusive scan over state maps: row i of the result composes chunks 0 through i.

    ``exits[i, s]`` and ``counts[i, s]`` are the exit state and count of chunk i for entry state s.
    Composition is associative, so adjacent chunks are paired and the pairs scanned recursively.
    """
    if len(exits) < 2:
        return exits, counts

    def compose(
        prefix: tuple[np.ndarray, ...], chunks: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        entries, prefix_counts = (part[: len(exits[chunks])] for part in prefix)
        rows = np.arange(len(entries))[:, None]
        return (
            exits[chunks][rows, entries],
            prefix_counts + counts[chunks][rows, entries],
        )

    odd, even = slice(1, None, 2), slice(2, None, 2)
    pairs = prefix_scan(*compose((exits[::2], counts[::2]), odd))
    all_exits = exits.copy()
    all_counts = counts.copy()
    all_exits[odd], all_counts[odd] = pairs
    all_exits[even], all_counts[even] = compose(pairs, even)
    return all_exits, all_counts


class WordSplitter:
    r"""An eight-state transducer that implements the standard byte-level pre-tokenizer regex:

    ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``
    """

    def __init__(self) -> None:
        table = np.array(
            [self._step(state, kind) for kind in Kind for state in _State], np.uint8
        )
        self._next, self._begins = np.ascontiguousarray(table.T)

    def beginnings(self, kinds: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a word, given each byte's `Kind`."""
        rows = kinds * np.uint8(len(_State))
        exits = np.arange(len(_State), dtype=np.uint8)[:, None]
        for row in rows:
            exits = self._next.take(row + exits)
        exits, _ = prefix_scan(exits.T, np.zeros_like(exits.T))

        states = np.insert(exits[:-1, _State.START], 0, _State.START)
        is_start = np.empty_like(rows)
        for i, row in enumerate(rows):
            is_start[i], states = self._begins.take(row + states), self._next.take(
                row + states
            )
        return is_start

    @staticmethod
    def _step(state: _State, kind: Kind) -> tuple[_State, bool]:
        if kind in (Kind.TRAILING, Kind.END):
            return state if kind is Kind.TRAILING else _State.START, False
        if state in (_State.OWES_1, _State.OWES_2):
            return _State.START if state is _State.OWES_1 else _State.OWES_1, False
        if kind in (Kind.LAST_SPACE, Kind.LAST_WHITE):
            return _State.SPACED if kind is Kind.LAST_SPACE else _State.START, True
        if kind in (Kind.QUOTE_1, Kind.QUOTE_2) and state not in (
            _State.SPACED,
            _State.OTHERS,
        ):
            return _State.OWES_1 if kind is Kind.QUOTE_1 else _State.OWES_2, True
        runs = {
            Kind.LETTER: _State.LETTERS,
            Kind.NUMBER: _State.NUMBERS,
            Kind.WHITE: _State.WHITES,
        }
        next_state = runs.get(kind, _State.OTHERS)
        return next_state, state not in (next_state, _State.SPACED)


class TokenCountTransducer:
    """Emits the change in the current word's token count for each byte. Deltas can be negative.

    A state lists the candidate start positions of the word's last token. Each candidate stores the
    trie node for the bytes read since that position, the token ending there, and the token count
    there relative to the current count. For any next byte, exactly one candidate completes a
    compatible token.

    The state space is finite but far larger than any corpus visits, so transitions are compiled
    lazily and the cache is reset once it exceeds ``max_transitions``.
    """

    # A transition packs the next state into the high bits and the biased count into the low bits.
    _SYMBOL_BITS, _COUNT_BITS, _BIAS = 9, 16, 1 << 15
    # Bytes of lookback used to predict a chunk's entry state. A state rarely depends on more.
    _LOOK_BACK = 16

    def __init__(self, vocabulary: Vocabulary, max_transitions: int = 900_000) -> None:
        self._compatible = vocabulary.compatible
        self._max_transitions = max_transitions
        self._children: dict[int, int] = {}
        self._token_at = [NO_TOKEN]
        self._branches = [True]
        for token, spelling in enumerate(vocabulary.spellings):
            node = 0
            for byte in spelling.encode("latin-1"):
                self._branches[node] = True
                node = self._children.setdefault(node << 8 | byte, len(self._token_at))
                if node == len(self._token_at):
                    self._token_at.append(NO_TOKEN)
                    self._branches.append(False)
            self._token_at[node] = token
        self._start_afresh()

    def running_counts(
        self, symbols: np.ndarray, chunks_per_batch: int = 8192
    ) -> np.ndarray:
        """Return the cumulative token count at the end of each chunk."""
        totals, state = [np.zeros(1, np.int64)], 0
        for start in range(0, symbols.shape[1], chunks_per_batch):
            if len(self._table) > self._max_transitions:
                serialized_state = self._states[state]
                self._start_afresh()
                state = self._number(serialized_state)
            counts, state = self._scan(
                symbols[:, start : start + chunks_per_batch], state
            )
            totals.append(totals[-1][-1] + counts)
        return np.concatenate(totals)[1:]

    def _scan(self, symbols: np.ndarray, state: int) -> tuple[np.ndarray, int]:
        """Return the cumulative counts and final state by composing per-chunk state maps.

        Each chunk runs speculatively from a predicted entry state. Any other exit state of the
        previous chunk is added to its map, until all are covered. Mispredictions only cost time.
        """
        n_chunks = symbols.shape[1]
        predicted, _ = self._run(
            symbols[-self._LOOK_BACK :, :-1], np.zeros(n_chunks - 1, np.int64)
        )
        predicted = np.insert(predicted, 0, state)
        end_states, emitted = self._run(symbols, predicted)

        fallbacks: dict[int, dict[int, tuple[int, int]]] = {}
        for chunk in (np.flatnonzero(end_states[:-1] != predicted[1:]) + 1).tolist():
            state = int(end_states[chunk - 1])
            while chunk < n_chunks and state != predicted[chunk]:
                if state in (state_map := fallbacks.setdefault(chunk, {})):
                    break
                state_map[state] = self._run_one(symbols[:, chunk].tolist(), state)
                chunk, state = chunk + 1, state_map[state][0]

        # Slot 0 holds a chunk's predicted entry state; fallback entry states start at slot 1.
        shape = n_chunks, 1 + max(map(len, fallbacks.values()), default=0)
        entries = np.full(shape, -1)
        exits = np.full(shape, -1)
        counts = np.zeros(shape, np.int64)
        entries[:, 0], exits[:, 0], counts[:, 0] = predicted, end_states, emitted
        for chunk, state_map in fallbacks.items():
            for slot, (entry, (end, count)) in enumerate(state_map.items(), 1):
                entries[chunk, slot], exits[chunk, slot], counts[chunk, slot] = (
                    entry,
                    end,
                    count,
                )
        slots = np.zeros(shape, np.int64)
        for slot in range(1, shape[1]):
            slots[:-1][exits[:-1] == entries[1:, slot, None]] = slot

        slots, counts = prefix_scan(slots, counts)
        return counts[:, 0], int(exits[-1, slots[-2, 0] if n_chunks > 1 else 0])

    def _run(
        self, symbols: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the exit state and token count of each chunk."""
        counts = np.full(len(states), -self._BIAS * len(symbols))
        for row in symbols:
            transitions = self._table.get_all(states << self._SYMBOL_BITS | row)
            counts += transitions & (1 << self._COUNT_BITS) - 1
            states = transitions >> self._COUNT_BITS
        return states, counts

    def _run_one(self, symbols: list[int], state: int) -> tuple[int, int]:
        count = 0
        for symbol in symbols:
            transition = self._table.get(state << self._SYMBOL_BITS | symbol)
            state, biased_delta = divmod(transition, 1 << self._COUNT_BITS)
            count += biased_delta - self._BIAS
        return state, count

    def _compile(self, key: int) -> int:
        """Compute the transition for a packed (state, symbol) key."""
        byte = key & 0xFF
        if byte == PAD:
            return self._BIAS
        state = 0 if key & WORD_START else key >> self._SYMBOL_BITS
        fields = iter(array("i", self._states[state]))
        candidates, last_token, delta = [], NO_TOKEN, 0
        for node, prev_token, relative_count in zip(fields, fields, fields):
            if child := self._children.get(node << 8 | byte):
                token = self._token_at[child]
                if last_token == NO_TOKEN != token and self._compatible(
                    prev_token, token
                ):
                    last_token, delta = token, relative_count + 1
                if self._branches[child]:
                    candidates += child, prev_token, relative_count
        candidates[2::3] = [
            relative_count - delta for relative_count in candidates[2::3]
        ]
        state = self._number(array("i", [*candidates, 0, last_token, 0]).tobytes())
        return state << self._COUNT_BITS | self._BIAS + delta

    def _number(self, serialized_state: bytes) -> int:
        state = self._numbers.setdefault(serialized_state, len(self._states))
        if state == len(self._states):
            self._states.append(serialized_state)
        return state

    def _start_afresh(self) -> None:
        self._states: list[bytes] = []
        self._numbers: dict[bytes, int] = {}
        self._table = _LazyTable(self._compile)
        self._number(array("i", [0, NO_TOKEN, 0]).tobytes())


class _LazyTable:
    """An open-addressing hash table that memoizes a function of non-negative integers."""

    _FREE, _MULTIPLIER = -1, 0x2545F4914F6CDD1D

    def __init__(self, function) -> None:
        self._function, self._size = function, 0
        self._allocate(1 << 16)

    def __len__(self) -> int:
        return self._size

    def get(self, key: int) -> int:
        slot = self._find(key)
        if self._cells[slot, 0] == key:
            return self._cells[slot, 1]
        self._cells[slot, 1] = value = self._function(key)
        self._cells[slot, 0] = key
        self._size += 1
        if 2 * self._size > len(self._slots):
            self._grow()
        return value

    def get_all(self, keys: np.ndarray) -> np.ndarray:
        slots = self._home(keys)
        stored_keys, values = self._slots.take(slots, axis=0).T
        pending = misses = np.flatnonzero(stored_keys != keys)
        while len(pending := pending[stored_keys[pending] != self._FREE]) > 16:
            slots[pending] += 1
            probed = self._slots.take(slots[pending], axis=0, mode="wrap")
            stored_keys[pending], values[pending] = probed.T
            pending = pending[stored_keys[pending] != keys[pending]]
        misses = misses[stored_keys[misses] != keys[misses]]
        values[misses] = list(map(self.get, keys[misses].tolist()))
        return values

    def _home(self, keys):
        return keys * self._MULTIPLIER >> 36 & len(self._slots) - 1

    def _find(self, key: int) -> int:
        slot = self._home(key)
        while self._cells[slot, 0] not in (key, self._FREE):
            slot = (slot + 1) % len(self._slots)
        return slot

    def _allocate(self, n_slots: int) -> None:
        self._slots = np.full((n_slots, 2), self._FREE, np.int64)
        self._cells = memoryview(self._slots)

    def _grow(self) -> None:
        old_cells = self._cells
        occupied = np.flatnonzero(self._slots[:, 0] != self._FREE)
        self._allocate(2 * len(self._slots))
        for row in memoryview(occupied):
            slot = self._find(old_cells[row, 0])
            self._cells[slot, 0], self._cells[slot, 1] = (
                old_cells[row, 0],
                old_cells[row, 1],
            )
