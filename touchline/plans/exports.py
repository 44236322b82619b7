"""Export and backfill jobs: result text lines, the per-batch log, and stored result tables.

Every job keys its results by load ``(chunk_id, loaded_at)`` and writes them
so that rewriting a load replaces that load's output; reruns add nothing.
The ``*_SQL`` constants restate each result in plain SQL over the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import loads as L
from touchline.operators.report import report_lines
from touchline.sinks.exports import host_line, load_folder, measure_line, write_lines
from touchline.sinks.tables import declare_table, is_folder, read_parquet, replace_rows, state_dir, written
from touchline.sources.tables import match_results

_T = "' ' || chr(9)"
_BASE = f"""
t AS (
  SELECT chunk_id, loaded_at, match_date, home_score, away_score,
         trim(home_team, {_T}) AS home_team, trim(away_team, {_T}) AS away_team,
         trim(tournament, {_T}) AS tournament, trim(city, {_T}) AS city, trim(country, {_T}) AS country
  FROM match_results
),
periods AS (SELECT chunk_id, loaded_at, min(match_date) AS from_date, max(match_date) AS to_date FROM t GROUP BY ALL),
sides AS (
  SELECT chunk_id, loaded_at, home_team AS team, home_score AS goals FROM t
  UNION ALL SELECT chunk_id, loaded_at, away_team, away_score FROM t
),
goals AS (
  SELECT g.*, p.from_date, p.to_date FROM (
    SELECT chunk_id, loaded_at, team, CAST(coalesce(sum(goals), 0) AS BIGINT) AS goals FROM sides GROUP BY ALL) g
  JOIN periods p USING (chunk_id, loaded_at)
),
tours AS (
  SELECT g.*, p.from_date, p.to_date FROM (
    SELECT chunk_id, loaded_at, tournament, CAST(count(*) AS BIGINT) AS matches FROM t GROUP BY ALL) g
  JOIN periods p USING (chunk_id, loaded_at)
),
hosts AS (
  SELECT g.*, p.from_date, p.to_date FROM (
    SELECT chunk_id, loaded_at, city, country, CAST(count(*) AS BIGINT) AS matches FROM t GROUP BY ALL) g
  JOIN periods p USING (chunk_id, loaded_at)
)"""


def _q(x: str) -> str:
    return f"""'"' || replace(coalesce(CAST({x} AS VARCHAR), ''), '"', '""') || '"'"""


def _d(x: str) -> str:
    return _q(f"strftime({x}, '%Y-%m-%d')")


EXPORT_GOAL_LINES_SQL = "WITH" + _BASE + f"""
SELECT chunk_id, loaded_at, {_d('from_date')} || ',' || {_d('to_date')} || ',' || CAST(goals AS VARCHAR) || ',' || {_q('team')} AS line
FROM goals WHERE goals > 50"""

EXPORT_TOURNAMENT_LINES_SQL = "WITH" + _BASE + f"""
SELECT chunk_id, loaded_at,
       {_d('from_date')} || ',' || {_d('to_date')} || ',' || CAST(matches AS VARCHAR) || ',' || {_q('tournament')} AS line
FROM tours"""

EXPORT_HOST_LINES_SQL = "WITH" + _BASE + f"""
SELECT chunk_id, loaded_at,
       {_d('from_date')} || ',' || {_d('to_date')} || ',(' || {_q('city')} || ',' || {_q('country')} || '),'
       || CAST(matches AS VARCHAR) AS line
FROM hosts WHERE matches > 50"""


def _export(spark: SparkSession, lines: DataFrame, m: DataFrame, job: str, out_dir: str | None) -> DataFrame:
    """Write the lines of the loads in ``m``, one folder per load, and return all stored lines.

    If the folder holds earlier loads too, all lines are read back from it. A new
    one holds these lines alone, which are kept in a few files as well, because
    listing and opening a file per load takes long.
    """
    path = state_dir(spark, job, out_dir)
    if not is_folder(spark, path):
        lines = written(lines, f"{job}_rows")
        write_lines(lines, m, L.LOAD_KEYS, path)
        return lines
    write_lines(lines, m, L.LOAD_KEYS, path)
    stored = spark.read.schema("value STRING, batch STRING").text(path)
    parts = F.split("batch", "_")
    return stored.select(
        F.get(parts, 0).cast("bigint").alias("chunk_id"),
        F.to_timestamp_ntz(F.get(parts, 1), F.lit("yyyyMMdd'T'HHmmssSSSSSS")).alias("loaded_at"),
        F.col("value").alias("line"))


def export_goal_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per load, the text lines of teams above 50 goals, written one folder per load."""
    m = match_results(spark, tables_dir)
    lines = L.goal_leaderboard(m).select(*L.LOAD_KEYS, measure_line("goals", "team").alias("line"))
    return _export(spark, lines, m, "goal_lines", out_dir)


def export_tournament_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per load, one text line per tournament with its match count."""
    m = match_results(spark, tables_dir)
    lines = L.tournament_leaderboard(m).select(*L.LOAD_KEYS, measure_line("matches", "tournament").alias("line"))
    return _export(spark, lines, m, "tournament_lines", out_dir)


def export_host_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per load, the venues above 50 matches as bracketed text lines."""
    m = match_results(spark, tables_dir)
    lines = L.host_report(m).select(*L.LOAD_KEYS, host_line().alias("line"))
    return _export(spark, lines, m, "host_lines", out_dir)


def _c(x: str) -> str:
    return f"coalesce(CAST({x} AS VARCHAR), '')"


BATCH_REPORT_LINES_SQL = "WITH" + _BASE + f""",
kept_goals AS (SELECT *, row_number() OVER (PARTITION BY chunk_id, loaded_at ORDER BY goals DESC, team) AS pos
               FROM goals WHERE goals > 50),
ranked_tours AS (SELECT *, row_number() OVER (PARTITION BY chunk_id, loaded_at ORDER BY matches DESC, tournament) AS pos
                 FROM tours),
kept_hosts AS (SELECT *, row_number() OVER (PARTITION BY chunk_id, loaded_at ORDER BY matches DESC, city, country) AS pos
               FROM hosts WHERE matches > 50),
entries AS (
  SELECT chunk_id, loaded_at, 0 AS sec, 0 AS ord,
         'Dataset Tournament Start Date' || coalesce(strftime(from_date, '%Y-%m-%d'), '') AS line FROM periods
  UNION ALL SELECT chunk_id, loaded_at, 0, 1,
         'Dataset Tournament End Date' || coalesce(strftime(to_date, '%Y-%m-%d'), '') FROM periods
  UNION ALL SELECT DISTINCT chunk_id, loaded_at, 1, 0, '******Writing total goal scored by each country********' FROM kept_goals
  UNION ALL SELECT DISTINCT chunk_id, loaded_at, 1, 1, 'The format is <Total Number of goals, Country> ' FROM kept_goals
  UNION ALL SELECT chunk_id, loaded_at, 1, pos + 1, {_c('goals')} || ',' || {_c('team')} FROM kept_goals
  UNION ALL SELECT DISTINCT chunk_id, loaded_at, 2, 0,
         '******Writing type of match and total number of match********' FROM ranked_tours
  UNION ALL SELECT DISTINCT chunk_id, loaded_at, 2, 1, 'The format is <Total Number of match, MatchType> ' FROM ranked_tours
  UNION ALL SELECT chunk_id, loaded_at, 2, pos + 1, {_c('matches')} || ',' || {_c('tournament')} FROM ranked_tours
  UNION ALL SELECT DISTINCT chunk_id, loaded_at, 3, 0,
         '******Writing pattern of International football tournament organizer by city for threshold 40********'
         FROM kept_hosts
  UNION ALL SELECT DISTINCT chunk_id, loaded_at, 3, 1, 'The format is <<City, Country>, TotalNumberofMatches> '
         FROM kept_hosts
  UNION ALL SELECT chunk_id, loaded_at, 3, pos + 1,
         '(' || {_c('city')} || ',' || {_c('country')} || '),' || {_c('matches')} FROM kept_hosts
)
SELECT chunk_id, loaded_at, CAST(row_number() OVER (PARTITION BY chunk_id, loaded_at ORDER BY sec, ord) AS INT) AS line_no,
       line
FROM entries"""


def batch_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-load log: period lines, then each non-empty section under its banner, numbered."""
    return report_lines(match_results(spark, tables_dir))


BATCH_BACKFILL_JOB_SQL = "WITH" + _BASE + """
SELECT chunk_id, loaded_at, 'goals' AS section, team AS name, CAST(NULL AS VARCHAR) AS country, goals AS measure,
       from_date, to_date FROM goals WHERE goals > 50
UNION ALL
SELECT chunk_id, loaded_at, 'tournaments', tournament, NULL, matches, from_date, to_date FROM tours
UNION ALL
SELECT chunk_id, loaded_at, 'hosts', city, country, matches, from_date, to_date FROM hosts WHERE matches > 50"""

RESULT_COLUMNS = (*L.LOAD_KEYS, "section", "name", "country", "measure", "from_date", "to_date")
SECTION_TABLE_SCHEMA = ("chunk_id BIGINT, loaded_at TIMESTAMP_NTZ, name STRING, country STRING, measure BIGINT, "
                        "from_date DATE, to_date DATE, kept BOOLEAN, load STRING, section STRING, slice INT")


def backfill(spark: SparkSession, m: DataFrame, path: str, threshold: int = L.DEFAULT_ABOVE) -> DataFrame:
    """Run the three per-load analyses over ``m``, store them at ``path`` and return the kept results.

    One scan and one aggregation produce all three analyses, stored as
    ``section=goals``, ``section=tournaments`` and ``section=hosts``, each
    partitioned by a hash of the load. Every total is stored; ``kept`` marks the
    results (goals and hosts above the threshold, all tournaments). The table is
    declared as ``touchline.load_results``.
    """
    load = load_folder(L.LOAD_KEYS).alias("load")
    totals = L.section_totals(m).withColumns({"kept": L.is_kept(threshold), "load": load})
    columns = [c.split()[0] for c in SECTION_TABLE_SCHEMA.split(", ")][:-1]
    replace_rows(totals.select(*columns), path, "load", m.select(load), within=["section"])
    declare_table(spark, "load_results", path, SECTION_TABLE_SCHEMA, ["section", "slice"])
    return read_parquet(spark, path, SECTION_TABLE_SCHEMA).where("kept").select(*RESULT_COLUMNS)


def batch_backfill_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The three per-batch analyses over the whole loaded history, one batch per load, stored."""
    return backfill(spark, match_results(spark, tables_dir), state_dir(spark, "backfill", out_dir))
