"""Remove passages that occur earlier in the corpus, byte for byte.

A byte goes if it lies in a string of ``WINDOW`` bytes that also starts earlier:
in a document with a smaller id, or further up in the same one. Suffix sorting
finds such strings, but sorting every suffix of a large corpus in one order
would shuffle many times its size. So strings are first brought together:

1. Every window of ``WINDOW`` bytes has an anchor: the ``ANCHOR_BYTES``-byte
   string inside it with the least hash. Equal windows have equal anchors.
   Neighbouring windows that share an anchor form one stretch of text.
2. Stretches are grouped by anchor over the whole corpus, by hashes only. Of
   equal stretches only the first can hold first occurrences.
3. Different stretches with a common anchor are sorted by suffix in shards, by
   external induced sorting, which tells which of their windows come earlier.
   There are as many shards as their text needs, so a shard does not grow with
   the corpus.

A string that stands in very many different surroundings would bring all of them
into one shard. Such a crowded anchor is found in step 2, and steps 1 and 2 then
run again with it, and other frequent strings around it, as the last choice:
windows that hold any other string take that as their anchor. What remains at the
crowded ones are equal stretches.

Documents stay in blocks, stored once; only hashes, the stretches of step 3 and
one bit per window travel. No group of copies is ever gathered with its texts:
each block sends an anchor's equal stretches once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import binary_texts, documents, id_and_text, stored, stored_by
from touchline.llm.induced_sort import repeats
from touchline.llm.tokenizers import take_runs

WINDOW = 100
ANCHOR_BYTES = 24
BLOCK_BYTES = 8 << 20
_STEP = 1 << 19  # windows handled at once
# Text of the stretches that one shard sorts, and the distinct stretches that make an anchor crowded.
SHARD_BYTES = 8 << 20
CROWD = 20_000
# At most so many strings are given up as anchors, the most frequent ones first.
MOST_CROWDED = 1 << 20
_TOP = np.uint64(40)
_TOP_BITS = np.uint64(24)

_P = 0xD6E8FEB86659FD93
_INVERSE = pow(_P, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)

# What is known about a stretch after step 2.
_REPEATED, _ONLY, _SORT, _CROWDED = 0, 1, 2, 3

_DATA = "data binary, size long"
_ROWS = f"block long, part int, {_DATA}"
_KNOWN = f"{_ROWS}, to_sort long, crowded long"


def _pack(*arrays: np.ndarray) -> tuple[bytes, int]:
    data = b"".join(a.tobytes() for a in arrays)
    return pa.compress(data, codec="zstd", asbytes=True), len(data)


def _unpack(data: bytes, size: int) -> bytes:
    return pa.decompress(data, size, codec="zstd", asbytes=True)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n - 1, base, np.uint64)))


class CrowdedStrings:
    """Codes of strings that are anchors only where a window has no other."""

    def __init__(self, codes: np.ndarray):
        self.codes = np.sort(codes.astype(np.uint32))
        self.hint = np.zeros(1 << 22, bool)
        self.hint[self.codes & np.uint32(len(self.hint) - 1)] = True

    def find(self, codes: np.ndarray) -> np.ndarray:
        """Places in ``codes`` that hold a crowded string."""
        maybe = np.flatnonzero(self.hint[codes & np.uint32(len(self.hint) - 1)])
        return maybe[np.isin(codes[maybe], self.codes)]


def _string_codes(text: np.ndarray) -> np.ndarray:
    """31-bit hashes of the ``ANCHOR_BYTES`` bytes from each place."""
    h = text.astype(np.uint32) * np.uint32(0x9E3779B1) + np.uint32(77)
    n = 1
    while n < ANCHOR_BYTES:
        step = min(n, ANCHOR_BYTES - n)
        h = h[:-step] * np.uint32(0x85EBCA6B + 2 * n) + (h[step:] ^ (h[step:] >> np.uint32(15)))
        n += step
    h ^= h >> np.uint32(16)
    h *= np.uint32(0x7FEB352D)
    h ^= h >> np.uint32(15)
    return h >> np.uint32(1)


def _anchors(text: np.ndarray, crowded: CrowdedStrings | None) -> np.ndarray:
    """Place of each window's anchor, for all windows that fit into ``text``."""
    h = _string_codes(text)
    if crowded is not None:
        h[crowded.find(h)] |= np.uint32(1 << 31)
    # The place breaks ties, so the first of equal anchors in a window counts.
    key = (h.astype(np.uint64) << np.uint64(32)) | np.arange(len(h), dtype=np.uint64)
    n, places = 1, WINDOW - ANCHOR_BYTES + 1
    while n < places:
        step = min(n, places - n)
        key = np.minimum(key[:-step], key[step:])
        n += step
    return (key & np.uint64(0xFFFFFFFF)).astype(np.int64)


def stretches(text: np.ndarray, lengths: np.ndarray, crowded: CrowdedStrings | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and anchor place of each stretch in documents laid end to end."""
    ends = np.cumsum(lengths)
    found = []
    for at in range(0, max(0, len(text) - WINDOW + 1), _STEP):
        part = text[at:at + _STEP + WINDOW - 1]
        anchor = _anchors(part, crowded) + at
        window = np.arange(at, at + len(anchor))
        inside = window + WINDOW <= ends[np.searchsorted(ends, window, side="right")]
        window, anchor = window[inside], anchor[inside]
        new = np.ones(len(window), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (window[1:] != window[:-1] + 1)
        first = np.flatnonzero(new)
        found.append((window[first], np.diff(first, append=len(window)), anchor[first]))
    if not found:
        return (np.empty(0, np.int64),) * 3
    return tuple(np.concatenate(c) for c in zip(*found))


def _string_hashes(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """64-bit hashes of the strings at ascending ``starts``, from running sums over pieces of the text."""
    out = np.empty(len(starts), np.uint64)
    span = _STEP + 4 * WINDOW
    powers, inverse = _powers(_P, span), _powers(_INVERSE, span)
    cuts = np.searchsorted(starts, np.arange(0, len(text) + _STEP, _STEP))
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a < b:
            part = text[k * _STEP:k * _STEP + span]
            sums = np.append(np.uint64(0), np.cumsum(_BYTE_CODES[part] * powers[:len(part)]))
            s = starts[a:b] - k * _STEP
            out[a:b] = (sums[s + sizes[a:b]] - sums[s]) * inverse[s]
    out ^= out >> np.uint64(29)
    return out * _MIX


class Block:
    """Texts of some documents, end to end in order of their ids, with their stretches."""

    def __init__(self, row: dict):
        self.ids = row["ids"]
        data = _unpack(row["data"], row["size"])
        n = len(self.ids)
        self.lengths = np.frombuffer(data, "<i8", n)
        size = int(self.lengths.sum())
        self.text = np.frombuffer(data, np.uint8, size, 8 * n)
        gap, windows, ahead = np.frombuffer(data, "<i4", 3 * row["stretches"], row["at"]).reshape(3, -1).astype(np.int64)
        self.windows = windows
        self.starts = np.cumsum(gap + np.append(0, windows[:-1])) if len(gap) else gap
        self.anchors = self.starts + ahead
        self.sizes = windows + WINDOW - 1

    def distinct(self) -> None:
        """Find the distinct stretches, ordered by anchor hash, and the first place of each."""
        key = _string_hashes(self.text, self.starts + 0, self.sizes)
        anchor = np.zeros(len(self.anchors), np.uint64)
        for k in range(ANCHOR_BYTES):
            anchor = anchor * np.uint64(_P) + _BYTE_CODES[self.text[self.anchors + k]]
        anchor = (anchor ^ (anchor >> np.uint64(31))) * _MIX
        # The upper bits of the anchor choose the part; the rest tells stretches apart.
        pair = (anchor >> _TOP << _TOP) | (((anchor * np.uint64(3)) ^ key) * _MIX >> _TOP_BITS)
        _, self.first, self.of = np.unique(pair, return_index=True, return_inverse=True)
        self.anchor_hash, self.key = anchor[self.first], key[self.first]

    def parts(self, n: int) -> np.ndarray:
        """Where each of ``n`` parts of the distinct stretches starts, and the end."""
        part = ((self.anchor_hash >> _TOP) * np.uint64(n)) >> _TOP_BITS
        return np.searchsorted(part, np.arange(n + 1, dtype=np.uint64))

    def doc_of(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(np.cumsum(self.lengths), places, side="right")


_block_schema = pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("rest", pa.binary()),
                           ("data", pa.binary()),
                           ("size", pa.int64()), ("at", pa.int64()), ("stretches", pa.int64())])
_BLOCKS = f"block long, ids array<long>, rest binary, {_DATA}, at long, stretches long"
_row_schema = pa.schema([("block", pa.int64()), ("part", pa.int32()), ("data", pa.binary()), ("size", pa.int64())])
_known_schema = pa.schema([*_row_schema, ("to_sort", pa.int64()), ("crowded", pa.int64())])


def _to_bytes(column: pa.Array) -> bytes:
    sink = pa.BufferOutputStream()
    batch = pa.RecordBatch.from_arrays([column], ["rest"])
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _make_blocks(crowded: Broadcast | None):
    return lambda batches: _blocks_of(batches, crowded and crowded.value)


def _blocks_of(batches: Iterator[pa.RecordBatch], crowded: CrowdedStrings | None) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32

    def packed(docs: list[tuple]) -> pa.RecordBatch:
        docs.sort(key=lambda d: (d[0] is None, d[0] or 0))
        lengths = np.array([len(d[1]) for d in docs], "<i8")
        text = np.frombuffer(b"".join(d[1] for d in docs), np.uint8)
        start, windows, anchor = stretches(text, lengths, crowded)
        gap = np.diff(start, prepend=0) - np.append(0, windows[:-1]) if len(start) else start
        data, size = _pack(lengths, text, gap.astype("<i4"), windows.astype("<i4"), (anchor - start).astype("<i4"))
        return pa.RecordBatch.from_pylist([{
            "block": number, "ids": [d[0] for d in docs],
            "rest": _to_bytes(pa.array([d[2] for d in docs], rest_type)), "data": data, "size": size,
            "at": lengths.nbytes + len(text), "stretches": len(start)}], schema=_block_schema)

    docs, size, rest_type = [], 0, None
    for batch in batches:
        rest_type = pa.struct([f.with_nullable(True) for f in batch.column("rest").type])
        for doc in zip(batch.column("doc_id").to_pylist(), binary_texts(batch.column("text")),
                       batch.column("rest").to_pylist(), strict=True):
            docs.append(doc)
            size += len(doc[1])
            if size >= BLOCK_BYTES:
                yield packed(docs)
                docs, size, number = [], 0, number + 1
    if docs:
        yield packed(docs)


def _send_hashes(n_parts: int):
    """Step 2, sender: anchor and stretch hash and document id of each distinct stretch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                block.distinct()
                ids = np.array([np.iinfo(np.int64).max if i is None else i for i in block.ids], "<i8")
                ids = ids[block.doc_of(block.starts[block.first])]
                cuts = block.parts(n_parts)
                rows = []
                for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    if a < b:
                        six = [h[a:b].astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].T.copy()
                               for h in (block.anchor_hash, block.key)]
                        columns = ids[a:b].view(np.uint8).reshape(-1, 8).T.copy()
                        data, size = _pack(*six, columns)
                        rows.append({"block": row["block"], "part": part, "data": data, "size": size})
                yield pa.RecordBatch.from_pylist(rows, schema=_row_schema)

    return run


def _judge_hashes(crowd: int):
    """Step 2, receiver: what is known about each stretch of one part, by block."""
    def run(table: pa.Table) -> pa.Table:
        rows = table.sort_by("block").to_pylist()
        columns = []
        for row in rows:
            raw = np.frombuffer(_unpack(row["data"], row["size"]), np.uint8).reshape(20, -1)
            wide = np.zeros((3, raw.shape[1], 8), np.uint8)
            wide[0, :, 2:], wide[1, :, 2:], wide[2] = raw[:6].T, raw[6:12].T, raw[12:].T
            columns.append(wide.view("<u8")[:, :, 0])
        sizes = [c.shape[1] for c in columns]
        anchor, key, ids = np.concatenate(columns, axis=1)
        # Rows are sorted by block already, which settles the order of equal ids.
        order = np.lexsort((ids.view("<i8"), key, anchor))
        anchor, key = anchor[order], key[order]
        new_anchor = np.append(True, anchor[1:] != anchor[:-1])
        new_key = new_anchor | np.append(True, key[1:] != key[:-1])
        group = np.cumsum(new_anchor) - 1
        different = np.bincount(group, new_key)[group]
        known = np.empty(len(order), np.uint8)
        known[order] = np.where(new_key, np.where(different > crowd, _CROWDED, np.where(different > 1, _SORT, _ONLY)),
                                _REPEATED)
        out, at = [], 0
        for row, n in zip(rows, sizes, strict=True):
            mine = known[at:at + n]
            data, size = _pack(mine)
            out.append({"block": row["block"], "part": row["part"], "data": data, "size": size,
                        "to_sort": int((mine >= _SORT).sum()), "crowded": int((mine == _CROWDED).sum())})
            at += n
        return pa.Table.from_pylist(out, schema=_known_schema)

    return run


def _joined(table: pa.Table) -> bytes:
    return b"".join(_unpack(r["data"], r["size"]) for r in table.sort_by("part").to_pylist())


def _crowded_strings(blocks: pa.Table, known: pa.Table) -> pa.Table:
    """How often each string stands in the stretches of one block that have a crowded anchor."""
    code = np.frombuffer(_joined(known), np.uint8)
    if not (code == _CROWDED).any():
        return pa.table({"code": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
    block = Block(blocks.to_pylist()[0])
    block.distinct()
    chosen = block.first[code == _CROWDED]
    sizes = block.sizes[chosen]
    strings = _string_codes(take_runs(block.text, block.starts, block.sizes, chosen))
    # The last places of a stretch begin strings that reach into the next one.
    inside = np.arange(len(strings)) <= np.repeat(np.cumsum(sizes) - ANCHOR_BYTES, sizes)[:len(strings)]
    found, n = np.unique(strings[inside], return_counts=True)
    return pa.table({"code": pa.array(found.astype(np.int64)), "n": pa.array(n.astype(np.int64))})


def _send_stretches(n_parts: int):
    """Step 3, sender: texts of the stretches that have to be sorted."""
    def run(blocks: pa.Table, known: pa.Table) -> pa.Table:
        rows = []
        for row in blocks.to_pylist():
            block = Block(row)
            block.distinct()
            code = np.frombuffer(_joined(known), np.uint8)
            ids = np.array([np.iinfo(np.int64).max if i is None else i for i in block.ids], "<i8")
            cuts = block.parts(n_parts)
            for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
                chosen = block.first[a:b][code[a:b] >= _SORT]
                if len(chosen):
                    start, size = block.starts[chosen], block.sizes[chosen]
                    text = take_runs(block.text, start, size, np.arange(len(chosen)))
                    data, n = _pack(np.array([len(chosen)], "<i8"), ids[block.doc_of(start)], start.astype("<i8"),
                                    size.astype("<i8"), text)
                    rows.append({"block": row["block"], "part": part, "data": data, "size": n})
        return pa.Table.from_pylist(rows, schema=_row_schema)

    return run


def _sort_stretches(table: pa.Table) -> pa.Table:
    """Step 3, receiver: for each window of each stretch of one part, whether it occurs earlier."""
    rows = table.sort_by("block").to_pylist()
    numbers, texts = [], []
    for row in rows:
        data = _unpack(row["data"], row["size"])
        n = int(np.frombuffer(data, "<i8", 1)[0])
        numbers.append(np.frombuffer(data, "<i8", 3 * n, 8).reshape(3, n))
        texts.append(np.frombuffer(data, np.uint8, offset=8 + 24 * n))
    counts = [m.shape[1] for m in numbers]
    ids, start, size = np.concatenate(numbers, axis=1)
    text = np.concatenate(texts)
    del texts
    order = np.lexsort((start, np.repeat(np.arange(len(rows)), counts), ids))
    at = np.cumsum(size) - size
    earlier = repeats(take_runs(text, at, size, order), size[order], WINDOW)
    # Back to the order in which the stretches came, without the places where no window starts.
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(size[order]) - size[order]
    windows = size - (WINDOW - 1)
    out, done = [], 0
    for row, n in zip(rows, counts, strict=True):
        mine = np.arange(done, done + n)
        done += n
        data, packed = _pack(take_runs(earlier, place, windows, mine))
        out.append({"block": row["block"], "part": row["part"], "data": data, "size": packed})
    return pa.Table.from_pylist(out, schema=_row_schema)


def _covered(block: Block, code: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Which bytes of the block lie in a window that occurs earlier."""
    is_first = np.zeros(len(block.starts), bool)
    is_first[block.first] = True
    of_first = np.where(is_first, code[block.of], _REPEATED) if len(block.of) else np.empty(0, np.uint8)
    flags = np.zeros(len(block.text) + 1, np.int32)
    gone = of_first == _REPEATED
    np.add.at(flags, block.starts[gone], 1)
    np.add.at(flags, (block.starts + block.windows)[gone], -1)
    flags = (np.cumsum(flags[:-1], dtype=np.int32) > 0)
    chosen = block.first[code >= _SORT]
    n = block.windows[chosen]
    place = np.repeat(block.starts[chosen] - (np.cumsum(n) - n), n) + np.arange(n.sum())
    flags[place] = earlier
    so_far = np.cumsum(flags, dtype=np.int32)
    covered = so_far > 0
    covered[WINDOW:] = so_far[WINDOW:] > so_far[:-WINDOW]
    return covered


def _whole_characters(text: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """Keep a UTF-8 character whole unless all its bytes go."""
    starts = np.flatnonzero((text & 0xC0) != 0x80)
    if not len(starts):
        return gone
    return np.repeat(np.logical_and.reduceat(gone, starts), np.diff(starts, append=len(text)))


def _cut_documents(whole_characters: bool):
    """Kept bytes and removed spans of the documents of one block."""
    def run(blocks: pa.Table, known: pa.Table) -> pa.Table:
        judged = known.filter(pc.equal(known["kind"], 0)).drop_columns("kind")
        sorted_ = known.filter(pc.equal(known["kind"], 1)).drop_columns("kind")
        tables = []
        for row in blocks.to_pylist():
            block = Block(row)
            block.distinct()
            covered = _covered(block, np.frombuffer(_joined(judged), np.uint8), np.frombuffer(_joined(sorted_), bool))
            at, kept, spans = 0, [], []
            for n in block.lengths.tolist():
                text, gone = block.text[at:at + n], covered[at:at + n]
                at += n
                if whole_characters and gone.any():
                    gone = _whole_characters(text, gone)
                edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
                kept.append((text[~gone] if len(edges) else text).tobytes())
                spans.append(edges)
            tables.append(pa.table({
                "doc_id": pa.array(block.ids, pa.int64()), "kept": pa.array(kept, pa.binary()),
                "n_bytes": pa.array(block.lengths), "starts": pa.array([e[0::2] for e in spans], pa.list_(pa.int64())),
                "ends": pa.array([e[1::2] for e in spans], pa.list_(pa.int64())),
                "rest": pa.ipc.open_stream(row["rest"]).read_all()["rest"].combine_chunks()}))
        return pa.concat_tables(tables)

    return run


def _judged_blocks(source: DataFrame, n_parts: int, crowd: int) -> tuple[DataFrame, DataFrame]:
    """Steps 1 and 2, repeated while there are further crowded strings: the blocks and what is known of their stretches."""
    codes, crowded = np.empty(0, np.int64), None
    while True:
        blocks = stored_by(source.mapInArrow(_make_blocks(crowded), _BLOCKS), "text_blocks", "block")
        limit = max(crowd, (blocks.agg(F.sum("stretches")).first()[0] or 0) // MOST_CROWDED)
        hashes = blocks.drop("rest").mapInArrow(_send_hashes(n_parts), _ROWS)
        known = stored(hashes.groupBy("part").applyInArrow(_judge_hashes(limit), _KNOWN), "known-stretches")
        if known.where("crowded > 0").isEmpty():
            return blocks, known
        strings = blocks.drop("rest").groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
            _crowded_strings, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
        # All frequent strings around a crowded anchor, not it alone: the next choice would be one of them.
        found = strings.where(F.col("n") > limit).orderBy(F.desc("n"), "code").limit(MOST_CROWDED).toPandas()["code"]
        new = np.setdiff1d(found.to_numpy(), codes)[:MOST_CROWDED - len(codes)]
        if not len(new):
            return blocks, known
        codes = np.union1d(codes, new)
        crowded = source.sparkSession.sparkContext.broadcast(CrowdedStrings(codes))


def remove_repeats(docs: DataFrame, whole_characters: bool = False, crowd: int = CROWD,
                   shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Per row of ``docs`` (integer doc_id, text): ``kept`` bytes, ``n_bytes`` before, and removed spans.

    Spans are the arrays ``starts`` and ``ends`` of byte positions in the UTF-8
    text. With ``whole_characters`` a character stays unless all its bytes go,
    so that what is kept is a valid text. NULL is an empty text. Rows without an
    id come last in the order of documents; rows that share an id follow each
    other in a fixed order. All other columns come back in the struct ``rest``.

    An anchor with more than ``crowd`` distinct stretches is crowded; a shard
    sorts about ``shard_bytes`` of text.
    """
    n_parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")] or [F.lit(None).cast("int").alias("none")]
    source = docs.select(F.col("doc_id").cast("long"), "text", F.struct(*others).alias("rest"))
    blocks, known = _judged_blocks(source, n_parts, crowd)
    # A stretch has about half as many bytes again as a window.
    text_bytes = (known.agg(F.sum("to_sort")).first()[0] or 0) * WINDOW * 3 // 2
    n_shards = n_parts * (1 + text_bytes // n_parts // shard_bytes)
    known = known.select("block", "part", "data", "size")
    chosen = blocks.drop("rest").groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        _send_stretches(n_shards), _ROWS)
    earlier = chosen.groupBy("part").applyInArrow(_sort_stretches, _ROWS)
    both = known.withColumn("kind", F.lit(0)).unionByName(earlier.withColumn("kind", F.lit(1)))
    rest = source.schema["rest"].dataType.simpleString()
    return blocks.groupBy("block").cogroup(both.groupBy("block")).applyInArrow(
        _cut_documents(whole_characters),
        f"doc_id long, kept binary, n_bytes long, starts array<long>, ends array<long>, rest {rest}")


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated passages cost each stored document, and a digest of the rest."""
    cut = remove_repeats(id_and_text(documents(spark, tables_dir)))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
