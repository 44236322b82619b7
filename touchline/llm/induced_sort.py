"""External suffix sorting by induction, which finds strings that occur before.

``repeats`` sorts all suffixes of a set of strings far enough to group those
that share their first ``window`` characters:

1. A suffix is of type S if it is smaller than the next one, else of type L.
   Only S suffixes that follow an L suffix are sorted directly, word by word.
2. Scanning suffixes in order induces the order of their predecessors: first of
   all L suffixes, ascending, then of all S suffixes, descending.

Suffixes wait for their turn in one queue per first character. They carry their
position and the length of the prefix shared with the one before, so no later
pass compares strings. Queues move to a temporary file when they outgrow
``MEMORY_BYTES``; the file goes away by itself when it is closed.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

SYMBOLS = 257  # 0 ends a string, bytes follow from 1
MEMORY_BYTES = 128 << 20
_AT_ONCE = 1 << 20
_PER_WORD = 7  # symbols of 9 bits in one 64-bit word


class SuffixQueues:
    """A priority queue over first characters: entries of one character leave in the order they came."""

    def __init__(self, memory_bytes: int = MEMORY_BYTES):
        self.limit, self.held, self.file = memory_bytes, 0, None
        self.waiting: list[list] = [[] for _ in range(SYMBOLS)]

    def push(self, symbol: int, positions: np.ndarray, shared: np.ndarray) -> None:
        self.waiting[symbol].append((positions, shared))
        self.held += positions.nbytes + shared.nbytes
        if self.held > self.limit:
            self._spill()

    def _spill(self) -> None:
        if self.file is None:
            self.file = tempfile.TemporaryFile()
        self.file.seek(0, 2)
        for entries in self.waiting:
            for k, (positions, shared) in enumerate(entries):
                if shared is not None:
                    entries[k] = ((self.file.tell(), len(positions), positions.dtype), None)
                    self.file.write(positions.tobytes())
                    self.file.write(shared.tobytes())
        self.held = 0

    def _load(self, entry: tuple) -> tuple[np.ndarray, np.ndarray]:
        positions, shared = entry
        if shared is None:
            at, n, dtype = positions
            self.file.seek(at)
            positions = np.frombuffer(self.file.read(n * dtype.itemsize), dtype)
            return positions, np.frombuffer(self.file.read(n), np.uint8)
        self.held -= positions.nbytes + shared.nbytes
        return positions, shared

    def take(self, symbol: int, last_first: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Remove and return the entries of ``symbol`` in blocks, also those pushed meanwhile."""
        entries = self.waiting[symbol]
        while entries:
            block, size = [], 0
            while entries and size < _AT_ONCE:
                block.append(self._load(entries.pop(-1 if last_first else 0)))
                size += len(block[-1][0])
            if last_first:
                block.reverse()
            yield np.concatenate([b[0] for b in block]), np.concatenate([b[1] for b in block])


class _Induction:
    """Passes scanned suffixes on to the queues of their predecessors."""

    def __init__(self, text: np.ndarray, is_s: np.ndarray, of_type_s: bool, queues: SuffixQueues, cap: int):
        self.text, self.is_s, self.of_type_s, self.queues, self.cap = text, is_s, of_type_s, queues, cap
        # Least shared prefix scanned since the last entry of each queue.
        self.least = np.full(SYMBOLS, 255, np.uint8)
        self.used = np.zeros(SYMBOLS, bool)

    def scan(self, positions: np.ndarray, shared: np.ndarray) -> None:
        before = positions - positions.dtype.type(1)  # wraps at 0, which is masked
        before[positions == 0] = 0
        symbols = self.text[before]
        at = np.flatnonzero((positions > 0) & (self.is_s[before] == self.of_type_s) & (symbols > 0))
        so_far = np.minimum.accumulate(shared)
        if not len(at):
            np.minimum(self.least, so_far[-1], out=self.least)
            return
        at = at[np.argsort(symbols[at], kind="stable")]
        symbol = symbols[at]
        first = np.ones(len(at), bool)
        first[1:] = symbol[1:] != symbol[:-1]
        starts = np.flatnonzero(first)
        low = np.empty(len(at), np.uint8)
        low[starts] = np.minimum(self.least[symbol[starts]], so_far[at[starts]])
        rest = np.flatnonzero(~first)
        low[rest] = _range_minima(shared, at[rest - 1] + 1, at[rest] + 1)
        found = np.minimum(low, self.cap - 1) + np.uint8(1)
        found[starts[~self.used[symbol[starts]]]] = 0
        ends = np.append(starts[1:], len(at))
        for a, b in zip(starts.tolist(), ends.tolist()):
            self.queues.push(int(symbol[a]), before[at[a:b]], found[a:b])
        after = np.append(np.minimum.accumulate(shared[::-1])[::-1], np.uint8(255))
        np.minimum(self.least, so_far[-1], out=self.least)
        self.least[symbol[starts]] = after[at[ends - 1] + 1]
        self.used[symbol[starts]] = True


def _range_minima(values: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least of ``values[a:b]`` for each pair; all ranges hold at least one value."""
    if not len(a):
        return np.empty(0, np.uint8)
    level = np.frexp((b - a).astype(np.float64))[1] - 1
    table = [values]
    for k in range(int(level.max())):
        step = 1 << k
        higher = table[-1].copy()
        np.minimum(table[-1][:-step], table[-1][step:], out=higher[:-step])
        table.append(higher)
    flat = np.concatenate(table)
    row = level.astype(np.int64) * len(values)
    return np.minimum(flat[row + a], flat[row + b - (1 << level.astype(np.int64))])


def _words(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The next symbols from each position as one number; nothing counts after the end of a string."""
    word = np.zeros(len(at), np.uint64)
    alive = np.ones(len(at), bool)
    for k in range(_PER_WORD):
        symbol = np.where(alive, text[np.minimum(at + k, len(text) - 1)], 0)
        alive &= symbol > 0
        word = (word << np.uint64(9)) | symbol.astype(np.uint64)
    return word


def _shared_symbols(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    differ = x ^ y
    return sum(((differ >> np.uint64(9 * k)) == 0).astype(np.uint8) for k in range(_PER_WORD))


def _sort_directly(text: np.ndarray, at: np.ndarray, cap: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``at`` by their first ``cap`` symbols; also each one's prefix shared with the last."""
    order, shared = at.copy(), np.zeros(len(at), np.uint8)
    open_ = np.arange(len(at))  # places whose order is not settled yet
    group = np.zeros(len(at), np.int64)
    for depth in range(0, cap, _PER_WORD):
        if not len(open_):
            break
        word = _words(text, order[open_] + depth)
        by = np.lexsort((word, group)) if depth else np.argsort(word, kind="stable")
        order[open_], word = order[open_][by], word[by]
        same_group = np.zeros(len(open_), bool)
        same_group[1:] = group[1:] == group[:-1]
        same_word = np.zeros(len(open_), bool)
        same_word[1:] = same_group[1:] & (word[1:] == word[:-1])
        parted = np.flatnonzero(same_group & ~same_word)
        shared[open_[parted]] = np.minimum(cap, depth + _shared_symbols(word[parted], word[parted - 1]))
        ended = (word & np.uint64(511)) == 0
        equal = np.flatnonzero(same_word)
        length = depth + np.where(ended[equal], _symbols(word[equal]), _PER_WORD)
        shared[open_[equal]] = np.minimum(cap, length)
        more = ~ended & (same_word | np.append(same_word[1:], False))
        group = np.cumsum(~same_word)[more]
        open_ = open_[more]
    return order, shared


def _symbols(word: np.ndarray) -> np.ndarray:
    return sum(((word >> np.uint64(9 * k)) & np.uint64(511) > 0).astype(np.uint8) for k in range(_PER_WORD))


def _run(text: np.ndarray, at: int, cap: int) -> int:
    """How often the symbol at ``at`` repeats from there, up to ``cap``."""
    part = text[at:at + cap]
    other = np.flatnonzero(part != part[0])
    return int(other[0]) if len(other) else len(part)


def repeats(text: np.ndarray, lengths: np.ndarray, window: int, memory_bytes: int = MEMORY_BYTES) -> np.ndarray:
    """Whether the ``window`` bytes from each byte of ``text`` also start at an earlier byte.

    ``text`` holds strings of ``lengths`` bytes end to end; no match crosses the
    end of a string. ``window`` is at most 250.
    """
    if not len(lengths):
        return np.zeros(0, bool)
    ends = np.cumsum(lengths + 1) - 1
    is_end = np.zeros(len(text) + len(lengths), bool)
    is_end[ends] = True
    symbols = np.zeros(len(is_end), np.uint16)
    symbols[~is_end] = text.astype(np.uint16) + 1
    kind = np.uint32 if len(symbols) < 1 << 32 else np.int64

    run_starts = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
    following = np.append(symbols[run_starts[1:]], SYMBOLS)
    is_s = np.repeat(following > symbols[run_starts], np.diff(run_starts, append=len(symbols)))
    seeds, seeds_shared = _sort_directly(symbols, np.flatnonzero(is_s[1:] & ~is_s[:-1]) + 1, window)
    seeds = seeds.astype(kind)
    seed_ends = np.searchsorted(symbols[seeds], np.arange(SYMBOLS + 1))

    larger, done = SuffixQueues(memory_bytes), SuffixQueues(memory_bytes)
    ascending = _Induction(symbols, is_s, False, larger, window)
    last_l: dict[int, int] = {}
    for symbol in range(SYMBOLS):
        for positions, shared in larger.take(symbol):
            ascending.scan(positions, shared)
            done.push(symbol, positions, shared)
            last_l[symbol] = int(positions[-1])
        a, b = seed_ends[symbol], seed_ends[symbol + 1]
        if a < b:
            shared = seeds_shared[a:b].copy()
            shared[0] = min(_run(symbols, last_l[symbol], window), _run(symbols, int(seeds[a]), window)) \
                if symbol in last_l else 0
            ascending.scan(seeds[a:b], shared)

    found = np.ones(len(symbols), bool)
    first = -1  # least position of the group of equal windows that is still open

    def group(positions: np.ndarray, shared: np.ndarray) -> None:
        nonlocal first
        starts = np.flatnonzero(np.append(True, shared[1:] < window))
        least = np.minimum.reduceat(positions, starts).astype(np.int64)
        if shared[0] >= window:
            least[0] = min(least[0], first)
        elif first >= 0:
            found[first] = False
        found[least[:-1]] = False
        first = int(least[-1])

    smaller = SuffixQueues(memory_bytes)
    descending = _Induction(symbols, is_s, True, smaller, window)
    for symbol in range(SYMBOLS - 1, 0, -1):
        last_s = None
        for positions, shared in smaller.take(symbol):
            descending.scan(positions, shared)
            group(positions, shared)
            last_s = int(positions[-1])
        border = 0 if last_s is None or symbol not in last_l else min(
            _run(symbols, last_s, window), _run(symbols, last_l[symbol], window))
        for positions, shared in done.take(symbol, last_first=True):
            # Seen from the other end, each shared prefix belongs to the neighbour.
            turned = np.append(np.uint8(border), shared[:0:-1])
            border = int(shared[0])
            positions = positions[::-1].copy()
            descending.scan(positions, turned)
            group(positions, turned)
    if first >= 0:
        found[first] = False
    return found[~is_end]
