"""The per-batch log: the batch period, then each non-empty result section under its banner.

Lines are numbered per batch. Banner lines come from the first-ranked row of
each section, so an empty section has no banner and no extra pass is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators import loads as L

# Texts of the per-batch log format, kept exactly (including the trailing
# space of the format lines and the "threshold 40" banner wording).
START_LABEL = "Dataset Tournament Start Date"
END_LABEL = "Dataset Tournament End Date"
GOALS_BANNER = "******Writing total goal scored by each country********"
GOALS_FORMAT = "The format is <Total Number of goals, Country> "
TOURNAMENTS_BANNER = "******Writing type of match and total number of match********"
TOURNAMENTS_FORMAT = "The format is <Total Number of match, MatchType> "
HOSTS_BANNER = ("******Writing pattern of International football tournament organizer by city "
                "for threshold 40********")
HOSTS_FORMAT = "The format is <<City, Country>, TotalNumberofMatches> "


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def _day(c: str) -> Column:
    return _text(F.date_format(F.col(c), "yyyy-MM-dd"))


def _entry(section: int, order: Column | int, line: Column | str) -> Column:
    return F.struct(F.lit(section).alias("section"),
                    (order if isinstance(order, Column) else F.lit(order)).alias("ord"),
                    (line if isinstance(line, Column) else F.lit(line)).alias("line"))


def _by_section(goals: Column | str, tournaments: Column | str, hosts: Column | str) -> Column:
    def lit(v):
        return v if isinstance(v, Column) else F.lit(v)
    sec = F.col("section")
    return F.when(sec == "goals", lit(goals)).when(sec == "tournaments", lit(tournaments)).otherwise(lit(hosts))


def report_lines(m: DataFrame, keys: Sequence[str] = L.LOAD_KEYS, threshold: int = L.DEFAULT_ABOVE) -> DataFrame:
    """``(keys..., line_no, line)`` for every batch of ``m``, from one scan of ``m``.

    Every kept result row emits its own line; the first-ranked row of a
    section also emits the section's banner and format lines, and the
    first-ranked tournament (every batch has one) also emits the period lines.
    """
    kept = L.section_totals(m, keys).where(L.is_kept(threshold))
    ranked = L.rank_within(kept, [*keys, "section"], "measure", ["name", "country"])
    measure, name, country = _text(F.col("measure")), _text(F.col("name")), _text(F.col("country"))
    number = _by_section(F.lit(1), F.lit(2), F.lit(3))
    plain = F.concat(measure, F.lit(","), name)
    line = _by_section(plain, plain, F.concat(F.lit("("), name, F.lit(","), country, F.lit("),"), measure))
    data = _entry_col(number, F.col("position") + 2, line)
    head = [_entry_col(number, F.lit(0), _by_section(GOALS_BANNER, TOURNAMENTS_BANNER, HOSTS_BANNER)),
            _entry_col(number, F.lit(1), _by_section(GOALS_FORMAT, TOURNAMENTS_FORMAT, HOSTS_FORMAT))]
    period = [_entry(0, 0, F.concat(F.lit(START_LABEL), _day("from_date"))),
              _entry(0, 1, F.concat(F.lit(END_LABEL), _day("to_date")))]
    first = F.col("position") == 1
    entries = (F.when(first & (F.col("section") == "tournaments"), F.array(*period, *head, data))
               .when(first, F.array(*head, data))
               .otherwise(F.array(data)))
    lines = ranked.select(*keys, F.inline(entries))
    order = Window.partitionBy(*keys).orderBy("section", "ord")
    return lines.select(*keys, F.row_number().over(order).alias("line_no"), "line")


def _entry_col(section: Column, order: Column, line: Column) -> Column:
    return F.struct(section.alias("section"), order.alias("ord"), line.alias("line"))
