"""Exact copies of documents, found with a cuckoo-filter index over the digests of live texts.

The index is spread over shards by digest. Each shard keeps short tags of its
digests in a cuckoo table: a digest has two buckets of four slots, and a full
bucket pushes a tag on to its other bucket. A tag that matches is only a hint,
so the digest stored with it is compared. Digests can be taken out again, and a
table that overflows is built anew, twice as large, from the stored digests.

Copies are combined by block of documents before they reach their shard, and
every block gets its own answer. So a text with any number of copies sends no
more than one row per block to a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import documents, stored

SLOTS = 4
# Rounds of moving tags on before a table counts as full.
MAX_ROUNDS = 200
# Digests in one shard of the index, on average.
SHARD_ROWS = 1_000_000
_FIRST_BUCKETS = 1024
_WIDTH = 32


class CuckooIndex:
    """Digests of 32 bytes with a count and the greatest document id of each.

    Digests are passed as rows of four unsigned 64-bit numbers.
    """

    def __init__(self, buckets: int = _FIRST_BUCKETS):
        self.digests = np.zeros((0, 4), np.uint64)
        self.counts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int64)
        self.used = self.live = 0
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.tags = np.zeros((buckets, SLOTS), np.uint16)
        self.rows = np.zeros((buckets, SLOTS), np.int64)

    def _places(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tag (never 0, which marks a free slot) and both buckets of each digest."""
        mask = np.uint64(len(self.tags) - 1)
        tags = (digests[:, 1] & np.uint64(0xFFFF)).astype(np.uint16)
        tags[tags == 0] = 1
        home = digests[:, 0] & mask
        return tags, home.astype(np.int64), (home ^ self._jump(tags)).astype(np.int64)

    def _jump(self, tags: np.ndarray) -> np.ndarray:
        """Distance between a tag's buckets; it depends on the tag alone, so either bucket leads to the other."""
        return (tags.astype(np.uint64) * np.uint64(0x5BD1E995)) & np.uint64(len(self.tags) - 1)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """Stored row of each digest, or -1."""
        found = np.full(len(digests), -1)
        tags, *buckets = self._places(digests)
        for bucket in buckets:
            for slot in range(SLOTS):
                hits = np.flatnonzero((self.tags[bucket, slot] == tags) & (found < 0))
                rows = self.rows[bucket[hits], slot]
                same = (self.digests[rows] == digests[hits]).all(axis=1)
                found[hits[same]] = rows[same]
        return found

    def _place(self, rows: np.ndarray) -> bool:
        """Put stored rows into free slots, moving others on; False if that does not end."""
        tags, bucket, other = self._places(self.digests[rows])
        # Take the emptier bucket first.
        fuller = (self.tags[bucket] != 0).sum(axis=1) > (self.tags[other] != 0).sum(axis=1)
        bucket = np.where(fuller, other, bucket)
        for turn in range(MAX_ROUNDS):
            if not len(rows):
                return True
            # One row per bucket and round.
            _, first = np.unique(bucket, return_index=True)
            at = bucket[first]
            free = self.tags[at] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), (turn + at) % SLOTS)
            old_tags, old_rows = self.tags[at, slot], self.rows[at, slot]
            self.tags[at, slot], self.rows[at, slot] = tags[first], rows[first]
            out = old_tags != 0
            waiting = np.ones(len(rows), bool)
            waiting[first] = False
            onward = at[out] ^ self._jump(old_tags[out]).astype(np.int64)
            rows = np.concatenate([rows[waiting], old_rows[out]])
            tags = np.concatenate([tags[waiting], old_tags[out]])
            bucket = np.concatenate([bucket[waiting], onward])
        return not len(rows)

    def _insert(self, digests: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        start, end = self.used, self.used + len(digests)
        if end > len(self.digests):
            grow = max(end, 2 * len(self.digests)) - len(self.digests)
            self.digests = np.concatenate([self.digests, np.zeros((grow, 4), np.uint64)])
            self.counts = np.concatenate([self.counts, np.zeros(grow, np.int64)])
            self.ids = np.concatenate([self.ids, np.zeros(grow, np.int64)])
        self.digests[start:end], self.counts[start:end], self.ids[start:end] = digests, counts, ids
        self.used, self.live = end, self.live + len(digests)
        rows = np.arange(start, end)
        # More digests than slots can never fit.
        while self.live > self.tags.size or not self._place(rows):
            self._clear(2 * len(self.tags))
            rows = np.flatnonzero(self.counts[:end] > 0)

    def add(self, digests: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        """Add ``counts`` copies of each digest; the greatest of its ids stays."""
        if not len(digests):
            return
        distinct, place = np.unique(np.ascontiguousarray(digests).view(f"V{_WIDTH}").ravel(), return_inverse=True)
        distinct = distinct.view(np.uint64).reshape(-1, 4)
        total = np.zeros(len(distinct), np.int64)
        np.add.at(total, place, counts)
        last = np.full(len(distinct), np.iinfo(np.int64).min)
        np.maximum.at(last, place, ids)
        rows = self.find(distinct)
        known = rows >= 0
        self.counts[rows[known]] += total[known]
        self.ids[rows[known]] = np.maximum(self.ids[rows[known]], last[known])
        self._insert(distinct[~known], total[~known], last[~known])

    def remove(self, digests: np.ndarray) -> None:
        """Take digests out of the index; those it does not hold are ignored."""
        rows = self.find(digests)
        digests, rows = digests[rows >= 0], rows[rows >= 0]
        self.counts[rows] = 0
        self.live -= len(np.unique(rows))
        tags, *buckets = self._places(digests)
        for bucket in buckets:
            for slot in range(SLOTS):
                own = (self.tags[bucket, slot] == tags) & (self.rows[bucket, slot] == rows)
                self.tags[bucket[own], slot] = 0


def _as_digests(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 4)


def copy_groups(entries: DataFrame, shards: int) -> DataFrame:
    """Look up each (``block``, ``digest``) of ``entries`` in an index over all of them.

    ``entries`` also has the number ``n`` of documents, their greatest id ``last``
    and whether the text is ``withdrawn``. Returns ``block``, ``digest``,
    ``keep_id`` and ``group_size``, which is 0 for withdrawn texts.
    """
    lowest = np.iinfo(np.int64).min

    def answers(index: CuckooIndex, asked: list[tuple[pa.Array, pa.Array]]) -> Iterator[pa.RecordBatch]:
        for block, digest in asked:
            rows = index.find(_as_digests(digest))
            live = rows >= 0
            ids, sizes = np.full(len(rows), lowest), np.zeros(len(rows), np.int64)
            ids[live], sizes[live] = index.ids[rows[live]], index.counts[rows[live]]
            yield pa.RecordBatch.from_arrays(
                [block, digest, pa.array(ids, mask=ids == lowest), pa.array(sizes)],
                ["block", "digest", "keep_id", "group_size"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, index, asked = None, CuckooIndex(), []
        for batch in batches:
            shard_of = batch.column("shard").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(shard_of)) + 1).tolist(), len(shard_of)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                if start == end:
                    continue
                if shard_of[start] != shard:
                    yield from answers(index, asked)
                    shard, index, asked = shard_of[start], CuckooIndex(), []
                part = batch.slice(start, end - start)
                digests = _as_digests(part.column("digest"))
                gone = part.column("withdrawn").to_numpy(zero_copy_only=False)
                counts = part.column("n").to_numpy()
                ids = part.column("last").fill_null(lowest).to_numpy()
                index.add(digests[~gone], counts[~gone], ids[~gone])
                index.remove(digests[gone])
                kept = part.filter(pa.array(~gone))
                asked.append((kept.column("block"), kept.column("digest")))
        yield from answers(index, asked)

    sharded = entries.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)))
    return sharded.repartition("shard").sortWithinPartitions("shard", "withdrawn").mapInArrow(
        run, "block int, digest binary, keep_id long, group_size long")


def exact_copies(docs: DataFrame, withdrawn: DataFrame | None = None) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the greatest ``doc_id`` stays. A NULL text equals
    an empty one. Rows without an id never stand for a group that has ids; in a
    group without any, all stay. Rows that share id and text stay or go together.
    No row stays whose text is among the ``text`` of ``withdrawn``; its
    ``group_size`` is 0. Other columns are ignored.
    """
    spark = docs.sparkSession

    def digest(df: DataFrame) -> F.Column:
        return F.unhex(F.sha2(F.coalesce(df["text"], F.lit("")).cast("binary"), 256)).alias("digest")

    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    prints = stored(docs.select(F.col("doc_id").cast("long"), digest(docs)).withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")), "text-digests")
    entries = prints.groupBy("block", "digest").agg(
        F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("last"), F.lit(False).alias("withdrawn"))
    if withdrawn is not None:
        entries = entries.unionByName(withdrawn.select(
            F.lit(0).alias("block"), digest(withdrawn), F.lit(0).cast("long").alias("n"),
            F.lit(None).cast("long").alias("last"), F.lit(True).alias("withdrawn")).distinct())
    groups = copy_groups(entries, prints.count() // SHARD_ROWS + 8 * blocks)
    kept = (F.col("group_size") > 0) & (F.col("keep_id").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id")))
    return prints.join(groups, ["block", "digest"]).select(
        "doc_id", "keep_id", "group_size", kept.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all stored documents."""
    return exact_copies(documents(spark, tables_dir))
