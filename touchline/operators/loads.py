"""Per-batch analyses: team goals, tournament counts and host-venue counts.

Every analysis is keyed by a batch: a load of a split file ``(chunk_id,
loaded_at)``, an arrival interval ``batch_start`` or one arrived ``file_id``.
Totals restart in each batch; nothing is carried between batches.

Plan shape: one scan, a partial aggregation before the shuffle on
``(batch, name)``, then a window partitioned by the batch over the already
aggregated rows for the batch period and the positions. A batch holding a
large share of all rows therefore never lands in one task as raw rows; only
its per-name totals (bounded by the number of distinct names) do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.text import trim_ws

LOAD_KEYS = ("chunk_id", "loaded_at")
DEFAULT_ABOVE = 50


def team_rows(m: DataFrame, keys: Sequence[str] = LOAD_KEYS, carry: Sequence[str] = ()) -> DataFrame:
    """Two rows per match, home side then away side, duplicates kept.

    Built with ``inline(array(struct, struct))`` so the input is scanned once
    instead of twice as a union of two projections would.
    """
    sides = F.array(
        F.struct(F.lit("home").alias("side"), trim_ws("home_team").alias("team"),
                 F.col("home_score").alias("goals")),
        F.struct(F.lit("away").alias("side"), trim_ws("away_team").alias("team"),
                 F.col("away_score").alias("goals")),
    )
    return m.select(*keys, *carry, F.inline(sides))


def _date_bounds(date_col: str) -> list[Column]:
    return [F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date")]


def team_totals(m: DataFrame, keys: Sequence[str] = LOAD_KEYS, date_col: str = "match_date") -> DataFrame:
    """Per batch and team: goals as home plus away side (NULL adds nothing), matches.

    Also keeps the least and greatest date of the team's rows, from which the
    batch period is derived without a second pass over the input.
    """
    rows = team_rows(m, keys, carry=(date_col,))
    return rows.groupBy(*keys, "team").agg(
        F.coalesce(F.sum("goals"), F.lit(0)).cast("bigint").alias("goals"),
        F.count(F.lit(1)).alias("matches"),
        *_date_bounds(date_col),
    )


def tournament_totals(m: DataFrame, keys: Sequence[str] = LOAD_KEYS, date_col: str = "match_date") -> DataFrame:
    """Per batch and trimmed tournament name: number of matches."""
    return (
        m.select(*keys, trim_ws("tournament").alias("tournament"), date_col)
        .groupBy(*keys, "tournament")
        .agg(F.count(F.lit(1)).alias("matches"), *_date_bounds(date_col))
    )


def host_totals(m: DataFrame, keys: Sequence[str] = LOAD_KEYS, date_col: str = "match_date") -> DataFrame:
    """Per batch and venue ``(city, country)``: number of matches; a NULL city is a group."""
    return (
        m.select(*keys, trim_ws("city").alias("city"), trim_ws("country").alias("country"), date_col)
        .groupBy(*keys, "city", "country")
        .agg(F.count(F.lit(1)).alias("matches"), *_date_bounds(date_col))
    )


def stamp_period(totals: DataFrame, keys: Sequence[str] = LOAD_KEYS) -> DataFrame:
    """Add the batch period ``from_date``/``to_date`` to every total of the batch.

    ``totals`` must hold every group of each batch (apply thresholds after
    this), so the least first date over the groups is the batch's least date.
    """
    batch = Window.partitionBy(*keys)
    return totals.withColumns({
        "from_date": F.min("first_date").over(batch),
        "to_date": F.max("last_date").over(batch),
    }).drop("first_date", "last_date")


def above(totals: DataFrame, measure: str, threshold: int = DEFAULT_ABOVE) -> DataFrame:
    """Keep totals strictly above ``threshold`` (a total equal to it is left out)."""
    return totals.where(F.col(measure) > F.lit(threshold))


def rank_within(totals: DataFrame, keys: Sequence[str], measure: str, names: Sequence[str],
                position: str = "position") -> DataFrame:
    """Number each batch's rows from 1 by ``measure`` descending, then names ascending."""
    order = [F.col(measure).desc()] + [F.col(n).asc_nulls_first() for n in names]
    return totals.withColumn(position, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def goal_leaderboard(m: DataFrame, keys: Sequence[str] = LOAD_KEYS, threshold: int = DEFAULT_ABOVE) -> DataFrame:
    """Teams above ``threshold`` goals per batch, best first, stamped with the batch period."""
    stamped = stamp_period(team_totals(m, keys), keys)
    kept = above(stamped, "goals", threshold)
    ranked = rank_within(kept, keys, "goals", ["team"])
    return ranked.select(*keys, "from_date", "to_date", "team", "goals", "position")


def tournament_leaderboard(m: DataFrame, keys: Sequence[str] = LOAD_KEYS) -> DataFrame:
    """All tournaments per batch by matches descending, stamped with the batch period."""
    stamped = stamp_period(tournament_totals(m, keys), keys)
    ranked = rank_within(stamped, keys, "matches", ["tournament"])
    return ranked.select(*keys, "from_date", "to_date", "tournament", "matches", "position")


def host_report(m: DataFrame, keys: Sequence[str] = LOAD_KEYS, threshold: int = DEFAULT_ABOVE) -> DataFrame:
    """Venues above ``threshold`` matches per batch, stamped with the batch period."""
    stamped = stamp_period(host_totals(m, keys), keys)
    return above(stamped, "matches", threshold).select(
        *keys, "from_date", "to_date", "city", "country", "matches")


def top_ten(m: DataFrame, keys: Sequence[str] = LOAD_KEYS, n: int = 10,
            threshold: int = DEFAULT_ABOVE) -> DataFrame:
    """Preview per batch: the ``n`` best teams above the threshold and the ``n`` most played tournaments.

    Both sections come from one scan and one aggregation: every match emits
    its two team rows (measure: the side's goals) and one tournament row
    (measure: 1). The limit is applied per batch and section through a
    ranking window, which Spark plans as a group limit before the final sort.
    """
    def entry(section: str, name: str, measure):
        return F.struct(F.lit(section).alias("section"), trim_ws(name).alias("name"), measure.alias("measure"))

    rows = m.select(*keys, F.inline(F.array(
        entry("goals", "home_team", F.col("home_score")),
        entry("goals", "away_team", F.col("away_score")),
        entry("tournaments", "tournament", F.lit(1)),
    )))
    totals = rows.groupBy(*keys, "section", "name").agg(
        F.coalesce(F.sum("measure"), F.lit(0)).cast("bigint").alias("measure"))
    kept = totals.where((F.col("section") != "goals") | (F.col("measure") > F.lit(threshold)))
    ranked = rank_within(kept, [*keys, "section"], "measure", ["name"])
    return ranked.where(F.col("position") <= n).select(*keys, "section", "position", "name", "measure")


SECTIONS = ("goals", "tournaments", "hosts")


def section_entry(section: str, name: Column, measure: Column, country: Column | None = None) -> Column:
    """A tagged name with the measure it adds to ``section``; ``country`` is NULL outside hosts."""
    return F.struct(F.lit(section).alias("section"), name.alias("name"),
                    (country if country is not None else F.lit(None).cast("string")).alias("country"),
                    measure.alias("measure"))


def match_entries(sections: Sequence[str] = SECTIONS) -> list[Column]:
    """What a match adds to ``sections``: its two sides' goals, its tournament and its venue once each."""
    one = F.lit(1)
    entries = {
        "goals": [section_entry("goals", trim_ws("home_team"), F.col("home_score")),
                  section_entry("goals", trim_ws("away_team"), F.col("away_score"))],
        "tournaments": [section_entry("tournaments", trim_ws("tournament"), one)],
        "hosts": [section_entry("hosts", trim_ws("city"), one, trim_ws("country"))],
    }
    return [e for s in sections for e in entries[s]]


def entry_totals(entries: DataFrame, keys: Sequence[str] = LOAD_KEYS, date_col: str = "match_date") -> DataFrame:
    """Sum entries per batch, section and name, with the least and greatest date of their rows."""
    return entries.groupBy(*keys, "section", "name", "country").agg(
        F.coalesce(F.sum("measure"), F.lit(0)).cast("bigint").alias("measure"), *_date_bounds(date_col))


def section_totals(m: DataFrame, keys: Sequence[str] = LOAD_KEYS, date_col: str = "match_date") -> DataFrame:
    """All three per-batch analyses from one scan and one aggregation, stamped with the batch period.

    Columns: keys, ``section``, ``name``, ``country`` (NULL outside hosts),
    ``measure``, ``from_date``, ``to_date``. No threshold is applied.
    """
    entries = m.select(*keys, date_col, F.inline(F.array(*match_entries())))
    return stamp_period(entry_totals(entries, keys, date_col), keys)


def is_kept(threshold: int = DEFAULT_ABOVE) -> Column:
    """Whether a section's total is a result of the per-batch job: goals and hosts above the threshold, all tournaments."""
    return (F.col("section") == "tournaments") | (F.col("measure") > F.lit(threshold))


def top_hosts(m: DataFrame, keys: Sequence[str] = LOAD_KEYS, n: int = 10, threshold: int = DEFAULT_ABOVE) -> DataFrame:
    """Per batch, the ``n`` venues with the most matches among those above the threshold."""
    kept = above(host_totals(m, keys), "matches", threshold)
    ranked = rank_within(kept, keys, "matches", ["city", "country"])
    return ranked.where(F.col("position") <= n).select(*keys, "position", "city", "country", "matches")


def tournament_share(m: DataFrame, keys: Sequence[str] = LOAD_KEYS) -> DataFrame:
    """Each tournament's share of its batch's matches; shares within a batch sum to 1."""
    totals = tournament_totals(m, keys)
    share = F.col("matches") / F.sum("matches").over(Window.partitionBy(*keys))
    return totals.select(*keys, "tournament", "matches", share.cast("double").alias("share"))


def team_goal_statistics(m: DataFrame, keys: Sequence[str] = LOAD_KEYS) -> DataFrame:
    """Count, sum, min, max and mean of each team's per-batch goal totals."""
    per_batch = team_totals(m, keys)
    return per_batch.groupBy("team").agg(
        F.count(F.lit(1)).alias("loads"),
        F.sum("goals").cast("bigint").alias("total_goals"),
        F.min("goals").alias("min_goals"),
        F.max("goals").alias("max_goals"),
        F.avg("goals").alias("mean_goals"),
    )
