"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A 64-bit fingerprint takes the majority of each bit over the hashes of all word
shingles. Fingerprints that differ in few bits are linked; documents that reach
each other over links form one group.

The index sorts fingerprints by Gray rank, in which neighbours share long bit
patterns. Upper nodes hold the pattern shared by all fingerprints below them;
two nodes are compared by their patterns, differences add up on the way down,
and a pair of nodes beyond the limit is dropped with everything below it.

The index is spread over the cluster by its top nodes. Of ``b`` blocks of bits,
two linked fingerprints agree in all but the limit's number. So each fingerprint
is filed once per choice of that many agreeing blocks, with these blocks moved
to the front. More blocks make longer keys, and a table with more fingerprints
gets more of them, so that top nodes stay small. Those that still hold many
fingerprints are split into pieces that meet pairwise in separate tasks. Each
task returns only links that join what is not yet joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import binary_texts, documents, id_and_text, stored
from touchline.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# A top node with more fingerprints than this is split into pieces.
NODE_ROWS = 8192
# Fingerprints in a top node on average, beyond which keys get longer.
USUAL_ROWS = 1024
# Rows of one fingerprint that are not sent to one task, and the most fingerprints treated so.
HEAVY_ROWS = 1000
MOST_HEAVY = 1 << 20
_GATHER_ROWS = 1 << 17
_PAIRS_AT_ONCE = 1 << 20
_LEVEL_BITS = 8


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text, as a signed 64-bit number; 0 for a text without words.

    Letters A-Z are lower-cased. A text of fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    solid = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(solid[a:b], HASH_SEED) for a, b in zip(starts, ends[size - 1:].tolist(), strict=True)],
                      dtype=">u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        part = hashes[at:at + (1 << 15)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fp`` of each row of ``docs`` (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(t, shingle_words) for t in binary_texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fp"])

    source = id_and_text(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    return source.mapInArrow(run, "doc_id long, fp long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in Gray order, in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Hierarchical index over fingerprints that are sorted by (node, side, Gray rank).

    ``links`` returns a spanning forest of all pairs within the same top node
    that differ in at most ``max_bits`` bits. In a top node with two sides, only
    pairs across the sides are sought.
    """

    def __init__(self, node: np.ndarray, side: np.ndarray, codes: np.ndarray, top_bits: int, max_bits: int):
        self.codes, self.max_bits, self.n = codes, max_bits, len(codes)
        new = np.ones(self.n, bool)
        new[1:] = (node[1:] != node[:-1]) | (side[1:] != side[:-1])
        self.starts, self.patterns, self.masks = [np.flatnonzero(new)], [], []
        self.top_node, self.top_side = node[self.starts[0]], side[self.starts[0]]
        bits = top_bits
        while bits < 64:
            step = min(_LEVEL_BITS, 64 - bits)
            bits += step
            prefix = codes >> np.uint64(64 - bits)
            new[1:] |= prefix[1:] != prefix[:-1]
            self.starts.append(np.flatnonzero(new))
            self.patterns.append(prefix[self.starts[-1]])
            self.masks.append(np.uint64((1 << step) - 1))
        self.labels = np.arange(self.n)

    def _children(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        first = np.searchsorted(self.starts[level + 1], self.starts[level])
        return first, np.diff(first, append=len(self.starts[level + 1]))

    def _top_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        tops = np.arange(len(self.top_node))
        # A top node that was split holds two sides, which follow each other.
        paired = np.flatnonzero((self.top_node[1:] == self.top_node[:-1]))
        alone = np.ones(len(tops), bool)
        alone[paired] = alone[paired + 1] = False
        return np.concatenate([tops[alone], paired]), np.concatenate([tops[alone], paired + 1])

    def _join(self, a: np.ndarray, b: np.ndarray) -> None:
        labels = self.labels
        while True:
            la, lb = labels[a], labels[b]
            apart = la != lb
            if not apart.any():
                return
            a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
            np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
            while (jumped := labels[labels]).tobytes() != labels.tobytes():
                labels[:] = jumped

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        children = [self._children(level) for level in range(len(self.patterns))]
        a, b = self._top_pairs()
        waiting = [(0, a, b, np.zeros(len(a), np.uint8))]
        while waiting:
            level, a, b, apart = waiting.pop()
            if level == len(self.patterns):
                self._join(self.starts[level][a], self.starts[level][b])
                continue
            first, count = children[level]
            grown = count[a] * count[b]
            if len(a) > 1 and grown.sum() > _PAIRS_AT_ONCE:
                half = len(a) // 2
                waiting += [(level, a[half:], b[half:], apart[half:]), (level, a[:half], b[:half], apart[:half])]
                continue
            pair = np.repeat(np.arange(len(a)), grown)
            place = np.arange(len(pair)) - np.repeat(np.cumsum(grown) - grown, grown)
            below_a, below_b = place // count[b][pair], place % count[b][pair]
            x, y = first[a][pair] + below_a, first[b][pair] + below_b
            differ = self.patterns[level][x] ^ self.patterns[level][y]
            total = apart[pair] + np.bitwise_count(differ & self.masks[level])
            near = (total <= self.max_bits) & (x <= y)
            waiting.append((level + 1, x[near], y[near], total[near]))
        joined = np.flatnonzero(self.labels != np.arange(self.n))
        return joined, self.labels[joined]


def key_layout(fingerprints: int, max_bits: int) -> tuple[list[list[tuple[int, int]]], int]:
    """Orders of the blocks (first bit, bits) of a fingerprint, and how many leading bits make the key.

    Uses the fewest blocks whose keys leave ``USUAL_ROWS`` or fewer fingerprints to a top node.
    """
    for n_blocks in range(max_bits + 1, max_bits + 5):
        edges = [64 * i // n_blocks for i in range(n_blocks + 1)]
        blocks = [(a, b - a) for a, b in zip(edges, edges[1:])]
        fronts = list(combinations(blocks, n_blocks - max_bits))
        width = min(sum(bits for _, bits in front) for front in fronts)
        if fingerprints >> width <= USUAL_ROWS:
            break
    return [[*front, *(b for b in blocks if b not in front)] for front in fronts], width


def _reordered(blocks: list[tuple[int, int]]) -> Column:
    """The fingerprint ``fp`` with its blocks in another order."""
    at, code = 0, F.lit(0).cast("long")
    for first, bits in blocks:
        block = F.shiftrightunsigned(F.shiftleft("fp", first), 64 - bits)
        code = code.bitwiseOR(F.shiftleft(block, 64 - at - bits))
        at += bits
    return code


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, node_rows: int = NODE_ROWS) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints reachable over steps of at most ``max_bits`` bits.

    ``prints`` has one row per distinct ``fp`` with the id ``rep`` that stands for it.
    """
    orders, width = key_layout(prints.count(), max_bits)
    filed = prints.select("rep", F.inline(F.array(*[
        F.struct(_reordered(order).alias("code"), F.lit(i).cast("long").alias("order")) for i, order in enumerate(orders)])))
    top = F.shiftrightunsigned("code", 64 - width).bitwiseOR(F.shiftleft("order", width))
    filed = filed.select("rep", "code", top.alias("node"))
    # Stored, so that Spark knows its size when it chooses the join.
    heavy = stored(filed.groupBy("node").count().where(F.col("count") > node_rows).select(
        "node", F.ceil(F.col("count") / node_rows).cast("int").alias("pieces")), "heavy-nodes")
    split = filed.join(heavy, "node", "left").withColumn("pieces", F.coalesce("pieces", F.lit(1)))
    piece = F.pmod(F.xxhash64("rep"), F.col("pieces")).cast("int")
    met = split.withColumn("piece", piece).select(
        "rep", "code", "node", "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("other"))
    keyed = met.select("node", F.least("piece", "other").alias("lo"), F.greatest("piece", "other").alias("hi"),
                       (F.col("piece") > F.col("other")).cast("int").alias("side"), "rep", "code")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []

        def found(rows: np.ndarray) -> pa.RecordBatch:
            node, lo, hi, side, rep, code = rows
            code = code.view(np.uint64)
            order = np.lexsort((gray_rank(code), side, hi, lo, node))
            key = np.cumsum(np.any(np.diff(rows[:3, order], axis=1, prepend=-1) != 0, axis=0))
            a, b = GrayIndex(key, side[order], code[order], width, max_bits).links()
            return pa.RecordBatch.from_pydict({"a": rep[order[a]], "b": rep[order[b]]})

        for batch in batches:
            kept.append(np.array([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]))
            if sum(k.shape[1] for k in kept) >= _GATHER_ROWS:
                rows = np.concatenate(kept, axis=1)
                # The last node may go on in the next batch.
                last = np.flatnonzero(np.any(rows[:3] != rows[:3, -1:], axis=0))
                cut = last[-1] + 1 if len(last) else 0
                if cut:
                    yield found(rows[:, :cut])
                kept = [rows[:, cut:]]
        if kept and sum(k.shape[1] for k in kept):
            yield found(np.concatenate(kept, axis=1))

    keys = ["node", "lo", "hi"]
    return keyed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(search, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``fingerprint`` (hex) and ``component_id``, the least id of its group.

    Texts without words share the fingerprint zero and are grouped like any
    others. A row without an id takes the group of its fingerprint's other
    rows, or none. Columns other than doc_id and text are ignored.
    """
    prints = stored(with_fingerprints(docs, shingle_words), "simhash")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("n")), "fingerprints")
    linked = connected_components(near_links(distinct.where("rep IS NOT NULL").select("rep", "fp"), max_bits))
    groups = stored(distinct.join(linked, F.col("rep") == F.col("a"), "left").select(
        "fp", F.coalesce("b", "rep").alias("component_id"), "n"), "fingerprint-groups")
    # The copies of a text would all meet in one task. There are at most MOST_HEAVY texts with more copies than this.
    many = max(HEAVY_ROWS, (distinct.agg(F.sum("n")).first()[0] or 0) // MOST_HEAVY)
    heavy = F.broadcast(groups.where(F.col("n") > many))
    found = prints.join(heavy, "fp").unionByName(
        prints.join(heavy, "fp", "left_anti").join(groups.where(F.col("n") <= many), "fp"))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` that stand for their group of near-duplicates, with all their columns.

    Of rows that share an id one stays. Rows without an id cannot stand for a
    group; they stay, as nothing tells them apart.
    """
    groups = near_duplicate_groups(docs.select("doc_id", "text"), shingle_words, max_bits)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return named.unionByName(docs.where(F.col("doc_id").isNull()))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored documents."""
    return near_duplicate_groups(documents(spark, tables_dir))
