"""Estimates with stated error: distinct counts (HyperLogLog) and quantiles (GK sketch).

Both sketches are mergeable aggregates, so Spark builds them per partition
before the shuffle and merges them after; no group is ever materialised. Small
groups are counted almost exactly, because the sketch keeps few values as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import trim_ws
from touchline.operators.history import decade

# Binary logarithm of the number of sketch buckets: a standard error below 1%.
DISTINCT_BITS = 14
# Accuracy of the quantile sketch: relative rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(df: DataFrame, keys: Sequence[str], value: str, out: str,
                      bits: int = DISTINCT_BITS) -> DataFrame:
    """Per group of ``keys``: ``rows`` and an estimate ``out`` of the distinct ``value`` count.

    Values are hashed first, as the sketch itself would skip empty text. NULL is not a value.
    """
    hashed = F.when(F.col(value).isNotNull(), F.xxhash64(value))
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(hashed, bits)), F.lit(0)).cast("double").alias(out))


def distinct_teams_by_decade(m: DataFrame) -> DataFrame:
    dated = m.where(F.col("match_date").isNotNull()).select(
        decade().alias("decade"),
        F.inline(F.array(F.struct(trim_ws("home_team").alias("team")),
                         F.struct(trim_ws("away_team").alias("team")))),
    )
    return distinct_estimate(dated, ["decade"], "team", "est_teams").select("decade", "est_teams")


def distinct_hosts_by_country(m: DataFrame) -> DataFrame:
    venues = m.where(F.col("city").isNotNull()).select(
        trim_ws("country").alias("country"), trim_ws("city").alias("city"))
    return distinct_estimate(venues, ["country"], "city", "est_cities").select("country", "est_cities")


def goal_quantiles_by_tournament(m: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    scored = m.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull()).select(
        trim_ws("tournament").alias("tournament"),
        (F.col("home_score") + F.col("away_score")).alias("total"),
    )
    return scored.groupBy("tournament").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("total", 0.5, accuracy).cast("int").alias("median"),
        F.percentile_approx("total", 0.9, accuracy).cast("int").alias("p90"),
    )


def distinct_values_by_partition(records: DataFrame) -> DataFrame:
    est = distinct_estimate(records.select("topic", "partition", "value"), ["topic", "partition"], "value",
                            "est_distinct_values")
    return est.select("topic", "partition", F.col("rows").alias("records"), "est_distinct_values")
