"""Pack tokenised documents into as few sequences of a fixed length as possible.

Packing depends only on how many pieces there are of each length, and there are
at most ``capacity`` lengths. So Spark counts the lengths, the search runs over
that small table, and Spark hands every piece its place by its rank among the
pieces of its length. The work of the search does not grow with the corpus.

The search is bin completion with branch and bound: take the largest piece
left, list the fillings of the rest of its sequence that no other filling
dominates, and follow the one that wastes least first. A branch ends when its
waste rules out beating the best packing known. The first packing known is the
one of best fit in decreasing order.
"""

from __future__ import annotations

from array import array
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import documents, id_and_text, stored
from touchline.llm.tokenizers import text_encoder, tokenizer_file
from touchline.operators.ordered import global_rank

VOCABULARY = "byte_bpe_50k.tiktoken"
CAPACITY = 2048
END_OF_TEXT = 0
# How many fillings the search may try before it settles for the best packing found.
SEARCH_STEPS = 6_000
# Bytes of words and ids that a worker remembers, and the longest word worth remembering.
_REMEMBERED_BYTES = 64 << 20
_LONGEST_WORD = 64
_ENTRY_BYTES = 250  # what an entry takes beside its characters and ids

# A packing: how often each filling (lengths, largest first) is used.
Packing = list[tuple[tuple[int, ...], int]]


class _WordIds(dict):
    """Token ids of text between two single spaces, as bytes; encoded when first seen.

    The value is None for text that starts or ends with white space, where the
    split into words depends on what stands beside it.
    """

    def __init__(self, path: str):
        super().__init__()
        self.encode_text = text_encoder(path).encode_ordinary
        self.held = 0

    def encode(self, text: str) -> bytes:
        return array("I", self.encode_text(text)).tobytes()

    def __missing__(self, text: str) -> bytes | None:
        edge = text.strip() != text or not text
        found = None if edge else self.encode(" " + text)
        if len(text) <= _LONGEST_WORD:
            self.held += _ENTRY_BYTES + 4 * len(text) + len(found or b"")
            if self.held > _REMEMBERED_BYTES:
                self.clear()
                self.held = 0
            self[text] = found
        return found

    def of_text(self, text: str) -> bytes:
        """The ids of a whole text, the same as from encoding it at once."""
        if not text:
            return b""
        first, *others = text.split(" ")
        found = [self[w] for w in others]
        if None in found or first.strip() != first or not first:
            return self.encode(text)
        return b"".join([self.encode(first), *found])


_encoders: dict[str, _WordIds] = {}


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of each document and an end mark, cut into pieces of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a rank file. Returns doc_id, piece (from 0),
    start, length and ids (little-endian unsigned 32-bit). Only documents longer
    than ``capacity`` are cut; all their pieces but the first are full. A NULL
    text is an empty one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _encoders:  # kept for the next task of this worker
            _encoders[tokenizer] = _WordIds(tokenizer)
        encoder = _encoders[tokenizer]
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = encoder.of_text(text or "") + end
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                rows += [(doc_id, k, a, b - a, ids[4 * a:4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), _piece_types, strict=True)] if rows
                else [pa.array([], t) for t in _piece_types], _piece_names)

    return id_and_text(docs).mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


_piece_names = ["doc_id", "piece", "start", "length", "ids"]
_piece_types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]


def best_fit(counts: dict[int, int], capacity: int) -> Packing:
    """Place pieces, largest first, where they leave the least space; equal sequences are handled together."""
    opened: dict[int, Counter] = {}  # space left -> how many sequences have each filling
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            space = min((s for s in opened if s >= length), default=None)
            if space is None:
                fit = capacity // length
                groups = [((length,) * fit, left // fit)] if left >= fit else []
                if left % fit:
                    groups.append(((length,) * (left % fit), 1))
                for filling, n in groups:
                    opened.setdefault(capacity - sum(filling), Counter())[filling] += n
                left = 0
                continue
            filling, n = next(iter(opened[space].items()))
            fit = min(space // length, left)
            used = min(n, left // fit)
            opened[space][filling] -= used
            if not opened[space][filling]:
                del opened[space][filling]
            if not opened[space]:
                del opened[space]
            opened.setdefault(space - fit * length, Counter())[filling + (length,) * fit] += used
            left -= fit * used
    return [(filling, n) for group in opened.values() for filling, n in group.items()]


def fillings(space: int, counts: dict[int, int], lengths: list[int], most: int = 8) -> list[tuple[int, ...]]:
    """Up to ``most`` undominated ways to fill ``space``, least waste first.

    A filling is dominated if a piece that is left could be added to it or
    could replace a smaller one. ``lengths`` lists the lengths left, ascending.
    """
    found: list[tuple[int, tuple[int, ...]]] = []
    steps = 0

    def free(length: int, chosen: tuple[int, ...]) -> bool:
        return counts[length] > chosen.count(length)

    def undominated(chosen: tuple[int, ...], waste: int) -> bool:
        if not waste:
            return True
        for low in (0, *chosen):
            at = bisect_right(lengths, low + waste) - 1
            while at >= 0 and lengths[at] > low:
                if free(lengths[at], chosen):
                    return False
                at -= 1
        return True

    def extend(chosen: tuple[int, ...], left: int, largest: int) -> None:
        nonlocal steps
        at = bisect_right(lengths, min(left, largest)) - 1
        tried = 0
        while at >= 0 and len(found) < most and steps < 50 * most and tried < most:
            length = lengths[at]
            at -= 1
            if free(length, chosen):
                steps += 1
                tried += 1
                extend((*chosen, length), left - length, length)
        if not tried and undominated(chosen, left):
            found.append((left, chosen))

    extend((), space, space)
    if not found:  # the steps ran out on the way: fill up greedily
        chosen, left = (), space
        for length in reversed(lengths):
            while length <= left and free(length, chosen):
                chosen, left = (*chosen, length), left - length
        found.append((left, chosen))
    return [chosen for _, chosen in sorted(found)]


def pack_lengths(counts: dict[int, int], capacity: int = CAPACITY, steps: int = SEARCH_STEPS) -> Packing:
    """A packing of ``counts[length]`` pieces of each length into few sequences.

    Stops at a packing that provably cannot be improved, or after ``steps`` fillings.
    """
    counts = {length: n for length, n in counts.items() if n}
    best = best_fit(counts, capacity)
    fewest = sum(n for _, n in best)
    tokens = sum(length * n for length, n in counts.items())
    bound = -(-tokens // capacity)
    path: list[tuple[tuple[int, ...], int]] = []
    waiting: list[Iterator[tuple[int, ...]]] = []
    left, used = tokens, 0

    def choices() -> Iterator[tuple[int, ...]]:
        lengths = sorted(length for length, n in counts.items() if n)
        largest = lengths[-1]
        counts[largest] -= 1
        listed = fillings(capacity - largest, counts, [x for x in lengths if counts[x]])
        counts[largest] += 1
        return iter([(largest, *chosen) for chosen in listed])

    if fewest > bound:
        waiting.append(choices())
    while waiting and steps and fewest > bound:
        steps -= 1
        filling = next(waiting[-1], None)
        if filling is None:
            waiting.pop()
            if path:
                filling, times = path.pop()
                for length in filling:
                    counts[length] += times
                left, used = left + times * sum(filling), used - times
            continue
        times = min(counts[length] // k for length, k in Counter(filling).items())
        for length in filling:
            counts[length] -= times
        left, used = left - times * sum(filling), used + times
        path.append((filling, times))
        if not left and used < fewest:
            best, fewest = list(path), used
        # Even without further waste this branch needs so many sequences.
        waiting.append(choices() if left and used + -(-left // capacity) < fewest else iter(()))
    return best


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY, steps: int = SEARCH_STEPS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each row of ``pieces`` (doc_id, piece, length, any others).

    Sequences are filled without gaps from offset 0. Lengths must lie between 1
    and ``capacity``.
    """
    # One row per length, so at most ``capacity`` rows.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    slots, sequence, taken = [], 0, Counter()
    for filling, times in pack_lengths(counts, capacity, steps):
        offset = 0
        for length, k in sorted(Counter(filling).items(), reverse=True):
            slots.append((length, taken[length], sequence, offset, k))
            taken[length] += k * times
            offset += k * length
        sequence += times
    smaller, before = 0, {}
    for length in sorted(counts):
        before[length] = smaller
        smaller += counts[length]
    # Slots in the order of the pieces' global rank by length: first rank, first sequence, offset, repeats, length.
    table = np.array(sorted((before[s[0]] + s[1], *s[2:], s[0]) for s in slots), np.int64).reshape(-1, 5)
    shared = pieces.sparkSession.sparkContext.broadcast(table)
    ranked = global_rank(pieces, ["length", "doc_id", "piece"], "_rank")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, sequences, offsets, repeats, lengths = shared.value.T
        for batch in batches:
            rank = batch.column("_rank").to_numpy() - 1
            slot = np.searchsorted(first, rank, side="right") - 1
            nth = rank - first[slot]
            yield pa.RecordBatch.from_arrays(
                [*batch.drop_columns(["_rank"]).columns, pa.array(sequences[slot] + nth // repeats[slot]),
                 pa.array(offsets[slot] + nth % repeats[slot] * lengths[slot])], [*names, "sequence_id", "offset"])

    names = [c for c in ranked.columns if c != "_rank"]
    ranked = ranked.select(*names, F.col("_rank").cast("long"))
    schema = ranked.drop("_rank").withColumns({c: F.lit(0).cast("long") for c in ("sequence_id", "offset")}).schema
    return ranked.mapInArrow(place, schema)


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Where every piece of every document lies, with the checksum of its token ids.

    Training code that needs the ids themselves passes ``token_pieces`` with
    their ``ids`` to ``place_pieces`` and groups the result by ``sequence_id``.
    """
    pieces = token_pieces(docs, tokenizer, capacity).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return place_pieces(stored(pieces, "pieces"), capacity)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored documents packed into training sequences."""
    return packed_documents(documents(spark, tables_dir), tokenizer_file(VOCABULARY))
