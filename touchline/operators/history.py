"""Whole-history analyses over the current match table.

``match_results`` keeps every load of every split file. The current table
holds each file position ``(chunk_id, line_no)`` once, with its row from the
latest load: reloads and repeated loads then count once, while a match that
repeats at another line still counts again.

The current table is built with one aggregation keyed on the position
(``max_by`` over the needed columns), so copies of a row inside one input
split are combined before the shuffle and only the columns a job uses move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.text import trim_ws
from touchline.operators.ordered import global_rank, max_before

POSITION = ("chunk_id", "line_no")


def latest_rows(m: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``(chunk_id, line_no)``: the one with the greatest ``loaded_at``.

    ``columns`` limits the carried columns to what the caller needs; by
    default all columns are kept. Rows equal in position and ``loaded_at``
    are copies, so which copy wins does not matter.
    """
    wanted = [c for c in (columns or m.columns) if c not in POSITION]
    carried = [c for c in wanted if c != "loaded_at"]
    latest = m.groupBy(*POSITION).agg(
        F.max("loaded_at").alias("loaded_at"),
        F.max_by(F.struct(*carried), "loaded_at").alias("_row"),
    )
    out = latest.select(*POSITION, "_row.*", "loaded_at")
    return out.select(*POSITION, *wanted)


def decade(date_col: str | Column = "match_date") -> Column:
    """Year of the date rounded down to a multiple of ten (1872 gives 1870)."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return (F.floor(F.year(d) / 10) * 10).cast("int")


def own_and_opponent(m: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Two rows per match, one per side: trimmed team, its own score and the opponent's."""
    sides = F.array(
        F.struct(trim_ws("home_team").alias("team"), F.col("home_score").alias("own"),
                 F.col("away_score").alias("opp")),
        F.struct(trim_ws("away_team").alias("team"), F.col("away_score").alias("own"),
                 F.col("home_score").alias("opp")),
    )
    return m.select(*carry, F.inline(sides))


def top_k(totals: DataFrame, k: int, order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``position``.

    Spark plans ``orderBy().limit(k)`` as a per-partition top-k followed by a
    merge, so no task sees more than ``k`` rows per input partition; the
    position window then runs over those ``k`` rows only.
    """
    best = totals.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("position"), *columns)


def all_time_team_goals(current: DataFrame) -> DataFrame:
    """Per team over the whole history: goals as home plus away side (NULL adds nothing)."""
    rows = own_and_opponent(current)
    return rows.groupBy("team").agg(F.coalesce(F.sum("own"), F.lit(0)).cast("bigint").alias("goals"))


def host_city_totals(current: DataFrame) -> DataFrame:
    return (
        current.where(F.col("city").isNotNull())
        .select(trim_ws("city").alias("city"), trim_ws("country").alias("country"))
        .groupBy("city", "country").agg(F.count(F.lit(1)).alias("matches"))
    )


def host_country_totals(current: DataFrame) -> DataFrame:
    return (
        current.select(trim_ws("country").alias("country"))
        .groupBy("country").agg(F.count(F.lit(1)).alias("matches"))
    )


def tournament_share_by_decade(current: DataFrame) -> DataFrame:
    """Each tournament's share of a decade's matches; dated rows only."""
    counts = (
        current.where(F.col("match_date").isNotNull())
        .select(decade().alias("decade"), trim_ws("tournament").alias("tournament"))
        .groupBy("decade", "tournament").agg(F.count(F.lit(1)).alias("matches"))
    )
    share = F.col("matches") / F.sum("matches").over(Window.partitionBy("decade"))
    return counts.select("decade", "tournament", "matches", share.cast("double").alias("share"))


def host_country_names(current: DataFrame) -> DataFrame:
    """Cities listed under two or more host-country names, one row per name with its span."""
    venues = (
        current.where(F.col("city").isNotNull())
        .select(trim_ws("city").alias("city"), trim_ws("country").alias("country"), "match_date")
        .groupBy("city", "country")
        .agg(F.count(F.lit(1)).alias("matches"), F.min("match_date").alias("first_date"),
             F.max("match_date").alias("last_date"))
    )
    names = F.count(F.lit(1)).over(Window.partitionBy("city"))
    return venues.withColumn("_names", names).where(F.col("_names") >= 2).drop("_names")


def team_goals_by_decade(current: DataFrame) -> DataFrame:
    dated = current.where(F.col("match_date").isNotNull()).withColumn("decade", decade())
    rows = own_and_opponent(dated, carry=("decade",))
    return rows.groupBy("team", "decade").agg(
        F.count(F.lit(1)).alias("matches"),
        F.coalesce(F.sum("own"), F.lit(0)).cast("bigint").alias("scored"),
        F.coalesce(F.sum("opp"), F.lit(0)).cast("bigint").alias("conceded"),
    )


def goals_per_match_by_tournament(current: DataFrame) -> DataFrame:
    scored = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    totals = (
        current.select(trim_ws("tournament").alias("tournament"), scored.alias("_scored"),
                       (F.col("home_score") + F.col("away_score")).cast("bigint").alias("_goals"))
        .groupBy("tournament")
        .agg(F.count(F.lit(1)).alias("matches"),
             F.count_if("_scored").alias("scored_matches"),
             F.coalesce(F.sum("_goals"), F.lit(0)).cast("bigint").alias("total_goals"))
    )
    avg = F.when(F.col("scored_matches") > 0, F.col("total_goals") / F.col("scored_matches"))
    return totals.withColumn("avg_goals", avg.cast("double"))


def neutral_share_by_decade(current: DataFrame) -> DataFrame:
    totals = (
        current.where(F.col("match_date").isNotNull())
        .select(decade().alias("decade"), "neutral")
        .groupBy("decade")
        .agg(F.count(F.lit(1)).alias("matches"),
             F.count_if(F.col("neutral")).alias("neutral_matches"),
             F.count_if(F.col("neutral").isNull()).alias("unknown"))
    )
    known = F.col("matches") - F.col("unknown")
    share = F.when(known > 0, F.col("neutral_matches") / known)
    return totals.withColumn("share", share.cast("double"))


def team_records(current: DataFrame) -> DataFrame:
    scored = current.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    rows = own_and_opponent(scored)
    return rows.groupBy("team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("own") > F.col("opp")).alias("wins"),
        F.count_if(F.col("own") == F.col("opp")).alias("draws"),
        F.count_if(F.col("own") < F.col("opp")).alias("losses"),
        F.sum("own").cast("bigint").alias("goals_for"),
        F.sum("opp").cast("bigint").alias("goals_against"),
    )


def tournament_span(current: DataFrame) -> DataFrame:
    return (
        current.select(trim_ws("tournament").alias("tournament"), "match_date")
        .groupBy("tournament")
        .agg(F.count(F.lit(1)).alias("matches"),
             F.min("match_date").alias("first_date"),
             F.max("match_date").alias("last_date"),
             F.count_distinct(F.year("match_date")).alias("years"))
    )


def duplicate_matches(m: DataFrame) -> DataFrame:
    """Matches (date, trimmed home, trimmed away) found at two or more file positions."""
    positions = (
        m.where(F.col("match_date").isNotNull())
        .select("match_date", trim_ws("home_team").alias("home_team"),
                trim_ws("away_team").alias("away_team"), *POSITION)
        .distinct()
    )
    found = positions.groupBy("match_date", "home_team", "away_team").agg(
        F.count(F.lit(1)).alias("positions"))
    return found.where(F.col("positions") >= 2)


def head_to_head(current: DataFrame) -> DataFrame:
    """All-time record between each pair of teams that met, from the matches with both scores.

    Each match maps to exactly one pair ``(team_a, team_b)`` with ``team_a``
    the smaller trimmed name, so this is one aggregation keyed by the pair;
    no pairs are enumerated.
    """
    scored = current.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull()).select(
        trim_ws("home_team").alias("h"), trim_ws("away_team").alias("a"), "home_score", "away_score")
    a_is_home = F.col("h") <= F.col("a")
    oriented = scored.select(
        F.when(a_is_home, F.col("h")).otherwise(F.col("a")).alias("team_a"),
        F.when(a_is_home, F.col("a")).otherwise(F.col("h")).alias("team_b"),
        F.when(a_is_home, F.col("home_score")).otherwise(F.col("away_score")).alias("goals_a"),
        F.when(a_is_home, F.col("away_score")).otherwise(F.col("home_score")).alias("goals_b"),
    )
    return oriented.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("goals_a") > F.col("goals_b")).alias("wins_a"),
        F.count_if(F.col("goals_a") < F.col("goals_b")).alias("wins_b"),
        F.count_if(F.col("goals_a") == F.col("goals_b")).alias("draws"),
        F.sum("goals_a").cast("bigint").alias("goals_a"),
        F.sum("goals_b").cast("bigint").alias("goals_b"),
    )


def _sides_in_order(m: DataFrame, reach: int, block_rows: int) -> DataFrame:
    """Both sides of each dated, scored match in order per team, in blocks for windows that reach ``reach`` rows back.

    A team may hold a large share of all matches, so no window spans a whole
    team: rows are numbered in order and cut into blocks, and each block also
    gets the last rows of the one before. Those have another ``own_block``.
    """
    sides = m.where("match_date IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL").select(
        *POSITION, "match_date", F.inline(F.array(
            F.struct(F.lit(0).alias("away"), trim_ws("home_team").alias("team"), F.col("home_score").alias("own"),
                     F.col("away_score").alias("opp")),
            F.struct(F.lit(1).alias("away"), trim_ws("away_team").alias("team"), F.col("away_score").alias("own"),
                     F.col("home_score").alias("opp")))))
    ranked = global_rank(sides, ["team", "match_date", *POSITION, "away"])
    block = F.floor(F.col("rank") / block_rows)
    reached = F.pmod("rank", F.lit(block_rows)) >= block_rows - reach
    return ranked.withColumn("own_block", block).withColumn("block", F.explode(
        F.when(reached, F.array(block, block + 1)).otherwise(F.array(block))))


def team_form(m: DataFrame, last: int = 10, block_rows: int = 10_000) -> DataFrame:
    """Per match and side: the team's results over its last ``last`` dated, scored matches."""
    shared = _sides_in_order(m, last - 1, block_rows)
    window = Window.partitionBy("block", "team").orderBy("rank").rowsBetween(1 - last, 0)

    def total(value: Column) -> Column:
        return F.sum(value.cast("bigint")).over(window)

    own, opp = F.col("own"), F.col("opp")
    return shared.select(
        *POSITION, F.when(F.col("away") == 0, "home").otherwise("away").alias("side"), "team", "match_date",
        F.count(F.lit(1)).over(window).alias("matches"), total((own > opp).cast("int")).alias("wins"),
        total((own == opp).cast("int")).alias("draws"), total((own < opp).cast("int")).alias("losses"),
        total(own).alias("goals_for"), total(opp).alias("goals_against"), "block", "own_block",
    ).where("block = own_block").drop("block", "own_block")


def upsets(m: DataFrame, last: int = 10, block_rows: int = 10_000) -> DataFrame:
    """Matches won by the side with the weaker form: (wins - losses) / matches over the ``last`` matches before."""
    two_teams = m.where(trim_ws("home_team") != trim_ws("away_team"))
    before = Window.partitionBy("block", "team").orderBy("rank").rowsBetween(-last, -1)
    form = F.try_divide(F.sum(F.sign(F.col("own") - F.col("opp"))).over(before), F.count(F.lit(1)).over(before))
    sides = _sides_in_order(two_teams, last, block_rows).select(
        *POSITION, "match_date", "own", F.struct("team", F.col("own").alias("goals"), form.alias("form")).alias("side"),
        "block", "own_block").where("block = own_block")
    games = sides.groupBy(*POSITION, "match_date").agg(F.max_by("side", "own").alias("w"), F.min_by("side", "own").alias("l"))
    return games.where("w.goals > l.goals AND w.form < l.form").select(
        *POSITION, "match_date", F.col("w.team").alias("winner"), F.col("l.team").alias("loser"),
        F.col("w.goals").alias("winner_goals"), F.col("l.goals").alias("loser_goals"),
        F.col("w.form").alias("winner_form"), F.col("l.form").alias("loser_form"))


def unbeaten_runs(m: DataFrame) -> DataFrame:
    """Each team's longest run of dated, scored matches without a defeat; the earliest of equally long ones.

    A run is named by the rank of the defeat before it, which a distributed
    running maximum finds, so neither a busy team nor a long run fills one task.
    """
    two_teams = m.where(trim_ws("home_team") != trim_ws("away_team"))
    sides = _sides_in_order(two_teams, 0, 1_000_000_000).select("team", "match_date", "rank", "own", "opp")
    lost = F.col("own") < F.col("opp")
    marked = max_before(sides.withColumn("defeat", F.when(lost, F.col("rank"))), ["team"], "rank", "defeat", "earlier")
    unbeaten = marked.withColumns({"run": F.coalesce("defeat", "earlier", F.lit(0)), "held": ~lost})
    runs = unbeaten.groupBy("team", "run").agg(
        F.count_if("held").alias("matches"), F.count_if(F.col("own") > F.col("opp")).alias("wins"),
        F.min(F.when(F.col("held"), F.col("match_date"))).alias("first_date"),
        F.max(F.when(F.col("held"), F.col("match_date"))).alias("last_date"),
        F.max(F.when(F.col("held"), F.col("rank"))).alias("last_held"), F.max("rank").alias("last_rank"))
    best = F.max_by(F.struct("matches", "wins", "first_date", "last_date", "last_held"), F.struct("matches", -F.col("run")))
    return runs.groupBy("team").agg(best.alias("r"), F.max("last_rank").alias("last_rank")).select(
        "team", "r.matches", "r.wins", "r.first_date", "r.last_date",
        F.coalesce(F.col("r.last_held") == F.col("last_rank"), F.lit(False)).alias("ongoing"))


def host_advantage(m: DataFrame) -> DataFrame:
    """Per decade: matches, home wins and their share, at home venues and at neutral ones."""
    won = F.col("home_score") > F.col("away_score")
    counted = m.where(F.col("match_date").isNotNull() & won.isNotNull() & F.col("neutral").isNotNull())
    counts = counted.groupBy(decade().alias("decade")).agg(
        F.count_if(~F.col("neutral")).alias("home_venue_matches"),
        F.count_if(~F.col("neutral") & won).alias("home_venue_wins"),
        F.count_if("neutral").alias("neutral_matches"), F.count_if(F.col("neutral") & won).alias("neutral_wins"))

    def share(kind: str) -> Column:
        return F.try_divide(f"{kind}_wins", f"{kind}_matches").alias(f"{kind}_share")

    return counts.select("decade", "home_venue_matches", "home_venue_wins", share("home_venue"),
                         "neutral_matches", "neutral_wins", share("neutral"))


CUBE_KEYS = ("year", "tournament", "country")


def summary_cube(current: DataFrame) -> DataFrame:
    """Match figures per year, tournament and host country with all subtotals; NULL stands for all values.

    The finest level is summed first, so the eight levels are built from its
    few rows and not from eight copies of every match.
    """
    home, away = F.col("home_score"), F.col("away_score")
    scored = home.isNotNull() & away.isNotNull()
    dated = current.where(F.col("match_date").isNotNull()).select(
        F.year("match_date").alias("year"), trim_ws("tournament").alias("tournament"),
        trim_ws("country").alias("country"), home, away)
    finest = dated.groupBy(*CUBE_KEYS).agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(scored).alias("scored_matches"),
        F.coalesce(F.sum((home + away).cast("bigint")), F.lit(0)).alias("goals"),
        F.count_if(home > away).alias("home_wins"), F.count_if(home == away).alias("draws"),
        F.count_if(home < away).alias("away_wins"))
    measures = [c for c in finest.columns if c not in CUBE_KEYS]
    cube = finest.cube(*CUBE_KEYS).agg(*[F.sum(c).alias(c) for c in measures])
    return cube.select(*CUBE_KEYS, *measures)

