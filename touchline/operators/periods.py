"""Figures for many date ranges at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.history import own_and_opponent

FIRST, LAST = "range_from", "range_to"


def in_date_ranges(rows: DataFrame, ranges: DataFrame, date_col: str) -> DataFrame:
    """Each row once per range that holds its date, with the range's columns.

    ``ranges`` has ``range_from`` and ``range_to``, both days included. Rows meet
    ranges by month, so a row is compared with the ranges that touch its month,
    not with all of them.
    """
    month = F.trunc(date_col, "month")
    months = ranges.where(F.col(FIRST) <= F.col(LAST)).withColumn("_month", F.explode(
        F.sequence(F.trunc(FIRST, "month"), F.trunc(LAST, "month"), F.expr("INTERVAL 1 MONTH"))))
    return rows.withColumn("_month", month).join(months, "_month").where(
        F.col(date_col).between(F.col(FIRST), F.col(LAST))).drop("_month")


def period_figures(current: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per range: its matches and their goals, from one row per day. Ranges without matches have zeros."""
    days = current.where("match_date IS NOT NULL").groupBy("match_date").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum((F.coalesce("home_score", F.lit(0)) + F.coalesce("away_score", F.lit(0))).cast("bigint")).alias("goals"))
    ranges = ranges.select(FIRST, LAST).distinct()
    found = in_date_ranges(days, ranges, "match_date").groupBy(FIRST, LAST).agg(
        F.sum("matches").alias("matches"), F.sum("goals").alias("goals"))
    return ranges.join(found, [FIRST, LAST], "left").fillna(0, ["matches", "goals"])


def goals_until(current: DataFrame, asked: DataFrame) -> DataFrame:
    """For each distinct ``team`` and ``day`` asked: ``goals`` of the team up to and including that day.

    Goals are summed per team and day first. A team then has no more rows than
    the calendar has days, so its running total fits one task.
    """
    goals = own_and_opponent(current.where("match_date IS NOT NULL"), carry=("match_date",))
    days = goals.groupBy("team", F.col("match_date").alias("day")).agg(F.sum("own").alias("goals"))
    points = days.withColumn("asked", F.lit(False)).unionByName(
        asked.select("team", "day").distinct().select("team", "day", F.lit(None).cast("bigint").alias("goals"),
                                                      F.lit(True).alias("asked")))
    running = F.sum("goals").over(Window.partitionBy("team").orderBy("day"))
    return points.withColumn("goals", F.coalesce(running, F.lit(0))).where("asked").select("team", "day", "goals")


def audited_goals(saved: DataFrame, current: DataFrame) -> DataFrame:
    """Compare saved goal totals (``from_date``, ``to_date``, ``team``, ``goals``) with the match history.

    ``all_goals`` covers the whole period. ``inner_goals`` leaves out its first
    and last day, which neighbouring files may share. A saved total between the
    two fits.
    """
    saved = saved.select("from_date", "to_date", "team", "goals").distinct()
    first, last = F.least("from_date", "to_date"), F.greatest("from_date", "to_date")
    ends = {"before": F.date_sub(first, 1), "first": first, "inner": F.date_sub(last, 1), "last": last}
    asked = saved.select("team", F.explode(F.array(*ends.values())).alias("day"))
    until = goals_until(current, asked).groupBy("team").agg(
        F.map_from_entries(F.collect_list(F.struct("day", "goals"))).alias("until"))

    def goals(after: Column, to: Column) -> Column:
        return F.when(after < to, F.col("until")[to] - F.col("until")[after]).otherwise(0).cast("bigint")

    found = saved.join(until, "team").withColumns({
        "inner_goals": goals(ends["first"], ends["inner"]), "all_goals": goals(ends["before"], ends["last"])})
    verdict = F.when(F.col("goals") < F.col("inner_goals"), "low").when(
        F.col("goals") > F.col("all_goals"), "high").otherwise("fits")
    return found.select("from_date", "to_date", "team", "goals", "inner_goals", "all_goals", verdict.alias("verdict"))


def tournament_growth(current: DataFrame, critical: float = 1.96) -> DataFrame:
    """Whether a tournament's matches lie later than all others since it began, by a rank test.

    Pairs of an own and another match are counted from running totals per day, never listed:
    ``shift`` is the share of pairs with the own match later less those with it
    earlier, and ``z`` that number in standard deviations of a random order.
    """
    dated = current.where("match_date IS NOT NULL")
    own = dated.groupBy(F.btrim("tournament", F.lit(" \t")).alias("tournament"), "match_date").agg(
        F.count(F.lit(1)).alias("own"))
    per_day = dated.groupBy("match_date").agg(F.count(F.lit(1)).cast("decimal(20,0)").alias("n"))
    # One row per day of the calendar: few enough for one task.
    so_far = Window.orderBy("match_date")
    ties = F.col("n").cast("double") * (F.col("n").cast("double") * F.col("n") - 1)
    days = per_day.select("match_date", "n", F.sum("n").over(so_far).alias("until"), F.sum(ties).over(so_far).alias("ties"),
                          F.sum("n").over(Window.partitionBy()).alias("total"),
                          F.sum(ties).over(Window.partitionBy()).alias("all_ties"))
    # Earlier matches less later ones.
    balance = F.col("until") - F.col("n") - (F.col("total") - F.col("until"))
    first = F.min_by(F.struct("own", (F.col("own") * balance).alias("balance"), "until", "ties"), "match_date")
    sums = own.join(days, "match_date").groupBy("tournament").agg(
        F.sum("own").alias("matches"), F.sum(F.col("own") * balance).alias("balance"), first.alias("first"),
        F.max("total").alias("total"), F.max("all_ties").alias("all_ties"))
    m = F.col("matches") - F.col("first.own")
    n = (F.col("total") - F.col("first.until")).cast("double")
    # Matches up to the first day came before every own one counted.
    u = F.col("balance") - F.col("first.balance") - m * F.col("first.until")
    counted = sums.select("tournament", "matches", m.cast("double").alias("m"), n.alias("n"), u.cast("double").alias("u"),
                          (F.col("all_ties") - F.col("first.ties")).alias("w"))
    pairs = F.col("m") * (F.col("n") - F.col("m"))
    variance = pairs * (F.col("n") + 1 - F.try_divide("w", F.col("n") * (F.col("n") - 1))) / 3
    z = F.when((pairs > 0) & (variance > 0) & (F.col("u") != 0), F.col("u") / F.sqrt(variance)).otherwise(0.0)
    trend = F.when(F.col("z") > critical, "growing").when(F.col("z") < -critical, "shrinking").otherwise("none")
    return counted.select("tournament", "matches", F.try_divide("u", pairs).alias("shift"), z.alias("z")).withColumn(
        "trend", trend)
