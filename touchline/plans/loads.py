"""Per-load jobs over ``match_results``.

A load is the set of ``match_results`` rows sharing ``chunk_id`` and
``loaded_at``: one split file as one run loaded it. Every row of a load counts,
repeated rows included, and totals restart in each load. Names are trimmed of
spaces and tabs; case and Unicode form are kept.

Each job takes the folder holding the tables and returns a DataFrame. The
``*_SQL`` constants state the same results in plain SQL over the stored tables
and serve as independent checks of the DataFrame plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import loads as L
from touchline.sources.tables import match_results

# SQL shared by the checks: a load's trimmed rows and its team rows.
_TRIMMED = """
trimmed AS (
  SELECT chunk_id, line_no, loaded_at, match_date, home_score, away_score, neutral,
         trim(home_team, ' ' || chr(9)) AS home_team, trim(away_team, ' ' || chr(9)) AS away_team,
         trim(tournament, ' ' || chr(9)) AS tournament, trim(city, ' ' || chr(9)) AS city,
         trim(country, ' ' || chr(9)) AS country
  FROM match_results
)"""
_SIDES = _TRIMMED + """,
sides AS (
  SELECT chunk_id, loaded_at, line_no, match_date, 'home' AS side, home_team AS team, home_score AS goals FROM trimmed
  UNION ALL
  SELECT chunk_id, loaded_at, line_no, match_date, 'away' AS side, away_team AS team, away_score AS goals FROM trimmed
),
periods AS (
  SELECT chunk_id, loaded_at, min(match_date) AS from_date, max(match_date) AS to_date
  FROM match_results GROUP BY chunk_id, loaded_at
),
team_goals AS (
  SELECT chunk_id, loaded_at, team, CAST(coalesce(sum(goals), 0) AS BIGINT) AS goals,
         CAST(count(*) AS BIGINT) AS matches
  FROM sides GROUP BY chunk_id, loaded_at, team
),
tournament_counts AS (
  SELECT chunk_id, loaded_at, tournament, CAST(count(*) AS BIGINT) AS matches
  FROM trimmed GROUP BY chunk_id, loaded_at, tournament
),
host_counts AS (
  SELECT chunk_id, loaded_at, city, country, CAST(count(*) AS BIGINT) AS matches
  FROM trimmed GROUP BY chunk_id, loaded_at, city, country
)"""


def _matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_results(spark, tables_dir)


TEAM_SCORE_ROWS_SQL = "WITH" + _SIDES + """
SELECT chunk_id, loaded_at, line_no, side, team, goals FROM sides"""


def team_score_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two team rows per match row: the home side and the away side, duplicates kept."""
    rows = L.team_rows(_matches(spark, tables_dir), L.LOAD_KEYS, carry=("line_no",))
    return rows.select("chunk_id", "loaded_at", "line_no", "side", "team", "goals")


LOAD_TEAM_GOALS_SQL = "WITH" + _SIDES + """
SELECT chunk_id, loaded_at, team, goals, matches FROM team_goals"""


def load_team_goals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load and team: home plus away goals and matches played, no threshold."""
    totals = L.team_totals(_matches(spark, tables_dir))
    return totals.select(*L.LOAD_KEYS, "team", "goals", "matches")


LOAD_TOURNAMENT_COUNTS_SQL = "WITH" + _SIDES + """
SELECT chunk_id, loaded_at, tournament, matches FROM tournament_counts"""


def load_tournament_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load and tournament: number of matches, no threshold."""
    totals = L.tournament_totals(_matches(spark, tables_dir))
    return totals.select(*L.LOAD_KEYS, "tournament", "matches")


LOAD_HOST_COUNTS_SQL = "WITH" + _SIDES + """
SELECT chunk_id, loaded_at, city, country, matches FROM host_counts"""


def load_host_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load and venue (city, country): number of matches, no threshold."""
    totals = L.host_totals(_matches(spark, tables_dir))
    return totals.select(*L.LOAD_KEYS, "city", "country", "matches")


HIGH_SCORING_TEAMS_SQL = "WITH" + _SIDES + """
SELECT chunk_id, loaded_at, team, goals FROM team_goals WHERE goals > 50"""


def high_scoring_teams(spark: SparkSession, tables_dir: str, threshold: int = L.DEFAULT_ABOVE) -> DataFrame:
    """Per load, the teams whose home plus away goals are strictly above the threshold."""
    totals = L.above(L.team_totals(_matches(spark, tables_dir)), "goals", threshold)
    return totals.select(*L.LOAD_KEYS, "team", "goals")


FREQUENT_HOSTS_SQL = "WITH" + _SIDES + """
SELECT chunk_id, loaded_at, city, country, matches FROM host_counts WHERE matches > 50"""


def frequent_hosts(spark: SparkSession, tables_dir: str, threshold: int = L.DEFAULT_ABOVE) -> DataFrame:
    """Per load, the venues that hosted strictly more matches than the threshold."""
    totals = L.above(L.host_totals(_matches(spark, tables_dir)), "matches", threshold)
    return totals.select(*L.LOAD_KEYS, "city", "country", "matches")


GOAL_LEADERBOARD_SQL = "WITH" + _SIDES + """
SELECT g.chunk_id, g.loaded_at, p.from_date, p.to_date, g.team, g.goals,
       CAST(row_number() OVER (PARTITION BY g.chunk_id, g.loaded_at ORDER BY g.goals DESC, g.team) AS INT) AS position
FROM team_goals g JOIN periods p USING (chunk_id, loaded_at)
WHERE g.goals > 50"""


def goal_leaderboard(spark: SparkSession, tables_dir: str, threshold: int = L.DEFAULT_ABOVE) -> DataFrame:
    """Teams above 50 goals in each load, best first, stamped with the load's period."""
    return L.goal_leaderboard(_matches(spark, tables_dir), L.LOAD_KEYS, threshold)


TOURNAMENT_LEADERBOARD_SQL = "WITH" + _SIDES + """
SELECT t.chunk_id, t.loaded_at, p.from_date, p.to_date, t.tournament, t.matches,
       CAST(row_number() OVER (PARTITION BY t.chunk_id, t.loaded_at ORDER BY t.matches DESC, t.tournament) AS INT) AS position
FROM tournament_counts t JOIN periods p USING (chunk_id, loaded_at)"""


def tournament_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load, tournaments by number of matches, stamped with the load's period."""
    return L.tournament_leaderboard(_matches(spark, tables_dir), L.LOAD_KEYS)


LOAD_TOP_TEN_SQL = "WITH" + _SIDES + """,
both_sections AS (
  SELECT chunk_id, loaded_at, 'goals' AS section, team AS name, goals AS measure FROM team_goals WHERE goals > 50
  UNION ALL
  SELECT chunk_id, loaded_at, 'tournaments', tournament, matches FROM tournament_counts
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY chunk_id, loaded_at, section ORDER BY measure DESC, name) AS INT) AS position
  FROM both_sections
)
SELECT chunk_id, loaded_at, section, position, name, measure FROM ranked WHERE position <= 10"""


def load_top_ten(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Preview per load: the ten best teams above 50 goals and the ten most played tournaments."""
    return L.top_ten(_matches(spark, tables_dir), L.LOAD_KEYS, n)


LOAD_TOP_HOSTS_SQL = "WITH" + _SIDES + """
SELECT * FROM (
  SELECT chunk_id, loaded_at, CAST(row_number() OVER (PARTITION BY chunk_id, loaded_at
           ORDER BY matches DESC, city NULLS FIRST, country) AS INT) AS position, city, country, matches
  FROM host_counts WHERE matches > 50)
WHERE position <= 10"""


def load_top_hosts(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Preview per load: the ten venues that hosted the most matches, among those with more than 50."""
    return L.top_hosts(_matches(spark, tables_dir), L.LOAD_KEYS, n)


TOURNAMENT_SHARE_BY_LOAD_SQL = "WITH" + _SIDES + """
SELECT chunk_id, loaded_at, tournament, matches,
       matches / sum(matches) OVER (PARTITION BY chunk_id, loaded_at) AS share
FROM tournament_counts"""


def tournament_share_by_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tournament's popularity per load as its share of the load's matches."""
    return L.tournament_share(_matches(spark, tables_dir), L.LOAD_KEYS)


TEAM_GOAL_STATISTICS_SQL = "WITH" + _SIDES + """
SELECT team, CAST(count(*) AS BIGINT) AS loads, CAST(sum(goals) AS BIGINT) AS total_goals,
       min(goals) AS min_goals, max(goals) AS max_goals, avg(goals) AS mean_goals
FROM team_goals GROUP BY team"""


def team_goal_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, sum, min, max and mean of each team's per-load goal totals."""
    return L.team_goal_statistics(_matches(spark, tables_dir), L.LOAD_KEYS)


__all__ = [
    "goal_leaderboard",
    "high_scoring_teams",
    "frequent_hosts",
    "load_host_counts",
    "load_team_goals",
    "load_top_hosts",
    "load_top_ten",
    "load_tournament_counts",
    "team_goal_statistics",
    "team_score_rows",
    "tournament_leaderboard",
    "tournament_share_by_load",
]
