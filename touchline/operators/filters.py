"""Row filters over match rows: by date range, by tournament, by team.

Plain predicates on stored columns reach the Parquet scan as pushed filters;
predicates on trimmed names are evaluated right after the scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.text import trim_ws


def in_date_range(m: DataFrame, start: dt.date | str, end: dt.date | str, column: str = "match_date") -> DataFrame:
    """Rows whose date lies in ``[start, end]``; NULL dates are left out."""
    return m.where(F.col(column).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def overlapping(df: DataFrame, start: dt.date | str, end: dt.date | str,
                from_col: str = "from_date", to_col: str = "to_date") -> DataFrame:
    """Rows whose period ``[from, to]`` overlaps ``[start, end]``."""
    return df.where((F.col(from_col) <= F.lit(end).cast("date")) & (F.col(to_col) >= F.lit(start).cast("date")))


def in_tournaments(m: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rows whose trimmed tournament equals one of ``names`` exactly (case-sensitive)."""
    trimmed = m.withColumn("tournament", trim_ws("tournament"))
    return trimmed.where(F.col("tournament").isin(list(names)))


def most_frequent_home_team(m: DataFrame) -> DataFrame:
    """One-row DataFrame with the trimmed home team of the most rows (ties: smallest name)."""
    counts = m.select(trim_ws("home_team").alias("team")).groupBy("team").agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.col("_n").desc(), F.col("team").asc()).limit(1).select("team")


def teams_frame(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(n,) for n in names], "team STRING")


def of_teams(m: DataFrame, teams: DataFrame) -> DataFrame:
    """Rows where a team of ``teams`` plays, once per matching side, names trimmed.

    The match is split into its two sides and equi-joined with the team list,
    so a match with both sides listed gives two rows.
    """
    sides = m.select(
        "*",
        F.inline(F.array(
            F.struct(F.lit("home").alias("side"), trim_ws("home_team").alias("team")),
            F.struct(F.lit("away").alias("side"), trim_ws("away_team").alias("team")),
        )),
    )
    hits = sides.join(teams.select("team").distinct(), "team", "left_semi")
    return hits.withColumns({"home_team": trim_ws("home_team"), "away_team": trim_ws("away_team")})
