"""Connected components of a graph whose links are rows, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.common import stored


def _star(pairs: DataFrame, to_larger_only: bool) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` to the least id among them and ``a``."""
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = pairs.join(least, "a")
    if to_larger_only:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
        least.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked id (``a``) to the smallest id it can reach (``b``).

    ``links`` has two bigint columns ``a`` and ``b`` in any direction. Ids that
    reach nothing smaller are not returned. Each round is written to the shared
    work folder; the number of rounds grows with the logarithm of the longest chain.
    """
    def tidy(df: DataFrame) -> DataFrame:
        return df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    current = stored(tidy(links), "links")
    before = state(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = tidy(_star(both, to_larger_only=True))
        current = stored(tidy(_star(large, to_larger_only=False)), "links")
        after = state(current)
        if after == before:
            break
        before = after
    return current
