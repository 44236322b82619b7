"""Saved result files (goals, tournaments, hosts) loaded back as typed tables.

Each saved line is one text row with the file it came from. The kind of a line
is the base name of its file. Goals and tournaments lines are four-field CSV
records ``"FROM","TO",N,"NAME"``; host lines are ``FROM,TO,(CITY,COUNTRY),N``.
Lines that do not load are set aside, never dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.csvline import with_host_result_columns, with_result_columns

GOALS, TOURNAMENTS, HOSTS = "goals.txt", "tournaments.txt", "hosts.txt"


def with_kind(lines: DataFrame) -> DataFrame:
    """Add ``kind``: the base name of ``file_name``."""
    return lines.withColumn("kind", F.regexp_extract("file_name", "([^/]*)$", 1))


def typed_goals(lines: DataFrame) -> DataFrame:
    """Goals lines with ``_valid``, ``from_date``, ``to_date``, ``goals``, ``team``."""
    rows = with_result_columns(with_kind(lines).where(F.col("kind") == GOALS), "value")
    return rows.withColumnsRenamed({"measure": "goals", "name": "team"})


def typed_tournaments(lines: DataFrame) -> DataFrame:
    rows = with_result_columns(with_kind(lines).where(F.col("kind") == TOURNAMENTS), "value")
    return rows.withColumnsRenamed({"measure": "matches", "name": "tournament"})


def typed_hosts(lines: DataFrame) -> DataFrame:
    return with_host_result_columns(with_kind(lines).where(F.col("kind") == HOSTS), "value")


def loaded(typed: DataFrame, columns: list[str]) -> DataFrame:
    return typed.where(F.col("_valid")).select("file_name", "line_no", *columns)


def rejects(lines: DataFrame) -> DataFrame:
    """Lines that load into none of the three tables, or come from another file kind."""
    kept = ["file_name", "line_no", "value", "kind"]
    four = with_result_columns(with_kind(lines), "value").select(*kept, F.col("_valid").alias("four"))
    both = with_host_result_columns(four, "value").select(*kept, "four", F.col("_valid").alias("host"))
    fits = (F.col("kind").isin(GOALS, TOURNAMENTS) & F.col("four")) | ((F.col("kind") == HOSTS) & F.col("host"))
    return both.where(~fits).select("file_name", "line_no", "value")


def distinct_goal_lines(lines: DataFrame) -> DataFrame:
    """Loaded goals lines with a value repeated inside one file counted once."""
    goals = loaded(typed_goals(lines), ["value", "from_date", "to_date", "goals", "team"])
    return goals.dropDuplicates(["file_name", "value"])


def team_statistics(goal_lines: DataFrame) -> DataFrame:
    return goal_lines.groupBy("team").agg(
        F.count(F.lit(1)).alias("periods"),
        F.sum("goals").cast("bigint").alias("total_goals"),
        F.min("goals").alias("min_goals"),
        F.max("goals").alias("max_goals"),
        F.avg("goals").alias("mean_goals"),
    )
