"""Tables that a stream adds to, cheap to read and to extend however many micro-batches there were.

Every micro-batch writes one part. Each ``FANOUT`` parts of one level are merged
into a part of the next, so the rows of n micro-batches lie in a few parts whose
number grows with the logarithm of n. A merged part counts once it is complete.
What it was merged from stays: for readers that have begun, and for a
micro-batch that is replayed and must see the table as it was before.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sinks.tables import is_complete

FANOUT = 16
TOP_LEVEL = 7


def _unchanged(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class ChangeTable:
    """A table at ``path`` made of one part per micro-batch.

    ``merge`` combines the rows of several parts (it must not matter how they
    are grouped). Merged parts are sorted by ``key``, so that reads of a range of
    keys skip the rest.
    """
    path: str
    schema: str
    key: str
    merge: Callable[[DataFrame], DataFrame] = _unchanged

    def _part(self, level: int, number: int) -> str:
        return f"{self.path}/level={level}/part={number}"

    def _parts(self, spark: SparkSession, before: int | None) -> tuple[list[str], int]:
        """The fewest complete parts that hold all micro-batches, or those ``before`` one, and how many these are."""
        found, done = [], 0
        for level in range(TOP_LEVEL, -1, -1):
            size = FANOUT ** level
            while before is None or done + size <= before:
                part = self._part(level, done // size)
                if not is_complete(spark, part):
                    break
                found.append(part)
                done += size
        return found, done

    def length(self, spark: SparkSession) -> int:
        """How many micro-batches are stored."""
        return self._parts(spark, None)[1]

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """All rows, or those of micro-batches ``before`` one, merged."""
        parts, _ = self._parts(spark, before)
        if not parts:
            return spark.createDataFrame([], self.schema)
        return self.merge(spark.read.schema(self.schema).parquet(*parts))

    def add(self, rows: DataFrame, epoch: int) -> None:
        """Store the rows of micro-batch ``epoch``, replacing those of an earlier try, and merge full levels."""
        spark = rows.sparkSession
        columns = spark.createDataFrame([], self.schema).columns
        rows.select(*columns).write.mode("overwrite").parquet(self._part(0, epoch))
        level, end = 1, epoch + 1
        while end % FANOUT ** level == 0:
            last = end // FANOUT ** (level - 1)
            parts = [self._part(level - 1, n) for n in range(last - FANOUT, last)]
            merged = self.merge(spark.read.schema(self.schema).parquet(*parts)).select(*columns)
            merged.sortWithinPartitions(self.key).write.mode("overwrite").parquet(
                self._part(level, end // FANOUT ** level - 1))
            level += 1


def within(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """The part of ``table`` whose ``key`` lies in the range of the keys of ``rows``; other files are skipped.

    The literal bounds reach the scan, which a join alone would not narrow.
    """
    first, last = rows.agg(F.min(key), F.max(key)).first()
    return table.where(F.col(key).between(F.lit(first), F.lit(last)) if first is not None else F.lit(False))


def latest_by(key: str, values: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Merge to the values that the last micro-batch (``epoch``) gave each ``key``."""
    def merge(rows: DataFrame) -> DataFrame:
        newest = F.max_by(F.struct(*values), "epoch").alias("_now")
        return rows.groupBy(key).agg(newest, F.max("epoch").alias("epoch")).select(key, "_now.*", "epoch")
    return merge
