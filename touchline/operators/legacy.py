"""Per-batch goal totals under the legacy line-splitting rules.

Kept for parity checks against result files that were produced with them.
The legacy rules:

- drop the first line of each batch by position (whatever it holds), so a
  later header reaches the parser and a headerless file loses a match;
- split each line on every comma, dropping trailing empty fields, so a
  quoted comma changes the field count;
- keep quote characters in team names, and trim characters up to U+0020;
- strip one leading and one trailing quote from a score, trim it and read
  it as an integer;
- map a line without exactly nine fields to the team ``Invalid`` with 0.

A score that does not read as an integer made the legacy computation fail;
such a line contributes nothing here. Totals are not thresholded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INVALID_TEAM = "Invalid"


def _java_trim(c: Column) -> Column:
    return F.regexp_replace(c, "^[\\x00-\\x20]+|[\\x00-\\x20]+$", "")


def _java_int(c: Column) -> Column:
    text = _java_trim(F.regexp_replace(c, '^"|"$', ""))
    return F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast("int"))


def _without_first_line(lines: DataFrame, batch: str) -> DataFrame:
    """Drop the first line of each batch in file order (arrival, file, line), whatever it holds."""
    order = F.struct("arrived_at", "file_id", "line_no")
    first = lines.groupBy(batch).agg(F.min(order).alias("_first")).select(
        batch, F.col("_first.file_id").alias("file_id"), F.col("_first.line_no").alias("line_no"))
    return lines.join(first, [batch, "file_id", "line_no"], "left_anti")


def legacy_team_totals(lines: DataFrame, batch: str = "batch_start") -> DataFrame:
    """``lines`` carries ``batch``, ``arrived_at``, ``file_id``, ``line_no`` and ``value``."""
    body = _without_first_line(lines, batch)

    text = F.regexp_replace(F.col("value"), "\\r\\z", "")
    parts = F.split(text, ",")
    kept_fields = F.size(F.split(F.regexp_replace(text, ",+$", ""), ","))
    nine = kept_fields == 9
    sides = F.array(
        F.struct(_java_trim(F.get(parts, 1)).alias("team"), _java_int(F.get(parts, 3)).alias("goals")),
        F.struct(_java_trim(F.get(parts, 2)).alias("team"), _java_int(F.get(parts, 4)).alias("goals")),
    )
    sentinel = F.array(F.struct(F.lit(INVALID_TEAM).alias("team"), F.lit(0).alias("goals")),
                       F.struct(F.lit(INVALID_TEAM).alias("team"), F.lit(0).alias("goals")))
    rows = body.select(batch, F.inline(F.when(nine, sides).otherwise(sentinel)))
    return rows.where(F.col("goals").isNotNull()).groupBy(batch, "team").agg(
        F.sum("goals").cast("bigint").alias("goals"))


def legacy_host_totals(lines: DataFrame, batch: str = "batch_start") -> DataFrame:
    """Per batch, matches per ``(city, country)`` under the legacy rules: the seventh and
    eighth comma-separated fields, untrimmed and with their quotes, for every line
    (after the positional first-line drop) that has at least eight fields once
    trailing empty fields are dropped; shorter lines made the legacy computation
    fail and are left out. Counts are not thresholded."""
    body = _without_first_line(lines, batch)
    text = F.regexp_replace(F.col("value"), "\\r\\z", "")
    parts = F.split(text, ",")
    kept_fields = F.size(F.split(F.regexp_replace(text, ",+$", ""), ","))
    venues = body.where(kept_fields >= 8).select(
        batch, F.get(parts, 6).alias("city"), F.get(parts, 7).alias("country"))
    return venues.groupBy(batch, "city", "country").agg(F.count(F.lit(1)).alias("matches"))


def legacy_tournament_totals(lines: DataFrame, batch: str = "batch_start") -> DataFrame:
    """Per batch, matches per trimmed sixth field of lines with exactly nine fields; any
    other line adds 0 to the tournament ``Invalid``, which thereby gets a row."""
    body = _without_first_line(lines, batch)
    text = F.regexp_replace(F.regexp_replace(F.col("value"), "\\r\\z", ""), ",+\\z", "")
    parts = F.split(text, ",")
    nine = F.size(parts) == 9
    rows = body.select(batch, F.when(nine, _java_trim(F.get(parts, 5))).otherwise(INVALID_TEAM).alias("tournament"),
                       F.when(nine, 1).otherwise(0).alias("n"))
    return rows.groupBy(batch, "tournament").agg(F.sum("n").cast("bigint").alias("matches"))
