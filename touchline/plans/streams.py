"""Streaming jobs run to completion over the stored arrivals, and their results.

Each job starts a Structured Streaming query over the stored feed or topic
tables with an ``availableNow`` trigger, so it processes everything present
and stops; its checkpoint sits next to its output, so running it again only
picks up what arrived since. On a cluster the same ``start_*`` functions run
with a 20-second processing-time trigger over the watched folders or topic.

The ``*_SQL`` constants state the final results in plain SQL over the stored
tables, so a streamed run can be checked against a direct computation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.plans.feed import CLASSIFIED_CTE
from touchline.sinks.tables import state_dir
from touchline.sources.tables import FEED_FILES, FEED_LINES
from touchline.streaming import feed_stream as S

AVAILABLE_NOW = {"availableNow": True}


def run_match_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     max_files: int | None = None, only: str | None = None) -> str:
    """Process every stored arrival with the per-batch stream job; return its output folder.

    A new run may compute ``only`` one result table. A run that goes on in
    ``out_dir`` keeps all of them up to date.
    """
    base = state_dir(spark, "match_stream", out_dir)
    rows = S.feed_stream(spark, tables_dir, max_files)
    query = S.start_match_stream(rows, S.arrivals_of_lines(base), base, f"{base}/_checkpoint", AVAILABLE_NOW,
                                 only=None if out_dir else only)
    query.awaitTermination()
    return base


def arrived_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every arrived line with its file path and arrival time, read as a stream.

    Files present at the start are a backfill. With ``out_dir`` the checkpoint
    beside the stored lines makes a later run add only what arrived since.
    """
    base = state_dir(spark, "arrived_lines", out_dir)
    rows = S.feed_stream(spark, tables_dir)
    S.start_arrived_lines(rows, S.arrivals_of_lines(base), base, f"{base}/_checkpoint", AVAILABLE_NOW).awaitTermination()
    return S.lines_table(base).read(spark)


FEED_TO_WAREHOUSE_JOB_SQL = "WITH" + CLASSIFIED_CTE + """,
once AS (SELECT * FROM valid WHERE file_id IN (
  SELECT arg_min(file_id, (arrived_at, file_id)) FROM feed_files GROUP BY file_name)),
s AS (SELECT home_team AS team, home_score AS goals FROM once UNION ALL SELECT away_team, away_score FROM once)
SELECT 'goals' AS section, team AS name, NULL AS country, CAST(coalesce(sum(goals), 0) AS BIGINT) AS measure
FROM s GROUP BY team
UNION ALL SELECT 'tournaments', tournament, NULL, count(*) FROM once GROUP BY tournament
UNION ALL SELECT 'hosts', city, country, count(*) FROM once GROUP BY city, country"""


def feed_to_warehouse_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All-time goals, tournaments and hosts from the feed, each file taken once although it may be copied again."""
    base = state_dir(spark, "feed_to_warehouse", out_dir)
    rows = S.feed_stream(spark, tables_dir)
    S.start_warehouse_stream(rows, base, f"{base}/_checkpoint", AVAILABLE_NOW).awaitTermination()
    return S.read_warehouse_totals(spark, base)


MATCH_STREAM_JOB_SQL = "WITH" + CLASSIFIED_CTE + """
SELECT a.batch_start, CAST(count(*) FILTER (WHERE status = 'header') AS BIGINT) AS header_lines,
       CAST(count(*) FILTER (WHERE status = 'valid') AS BIGINT) AS valid_lines,
       CAST(count(*) FILTER (WHERE status = 'rejected') AS BIGINT) AS rejected_lines,
       min(match_date) AS from_date, max(match_date) AS to_date
FROM classified c JOIN arrivals a USING (file_id) GROUP BY a.batch_start"""


def match_stream_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per 20-second arrival batch: header, valid and rejected lines and the valid date range."""
    base = run_match_stream(spark, tables_dir, out_dir)
    return S.read_results(spark, base, "batch_log").select(
        "batch_start", "header_lines", "valid_lines", "rejected_lines", "from_date", "to_date")


_BATCH_VALID = """,
bv AS (SELECT a.batch_start, v.* FROM valid v JOIN arrivals a USING (file_id)),
bp AS (SELECT batch_start, min(match_date) AS from_date, max(match_date) AS to_date FROM bv GROUP BY batch_start),
bs AS (
  SELECT batch_start, home_team AS team, home_score AS goals FROM bv
  UNION ALL SELECT batch_start, away_team, away_score FROM bv
)"""

STREAM_GOAL_REPORT_SQL = "WITH" + CLASSIFIED_CTE + _BATCH_VALID + """,
g AS (SELECT batch_start, team, CAST(coalesce(sum(goals), 0) AS BIGINT) AS goals FROM bs GROUP BY ALL)
SELECT g.batch_start, bp.from_date, bp.to_date, g.team, g.goals,
       CAST(row_number() OVER (PARTITION BY g.batch_start ORDER BY g.goals DESC, g.team) AS INT) AS position
FROM g JOIN bp USING (batch_start) WHERE g.goals > 50"""


def stream_goal_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per arrival batch, teams above 50 goals, ranked, with the batch period."""
    base = run_match_stream(spark, tables_dir, out_dir, only="goals")
    return S.read_results(spark, base, "goals")


STREAM_TOURNAMENT_REPORT_SQL = "WITH" + CLASSIFIED_CTE + _BATCH_VALID + """,
t AS (SELECT batch_start, tournament, CAST(count(*) AS BIGINT) AS matches FROM bv GROUP BY ALL)
SELECT t.batch_start, bp.from_date, bp.to_date, t.tournament, t.matches,
       CAST(row_number() OVER (PARTITION BY t.batch_start ORDER BY t.matches DESC, t.tournament) AS INT) AS position
FROM t JOIN bp USING (batch_start)"""


def stream_tournament_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per arrival batch, valid matches per tournament, ranked, with the batch period."""
    base = run_match_stream(spark, tables_dir, out_dir, only="tournaments")
    return S.read_results(spark, base, "tournaments")


STREAM_HOST_REPORT_SQL = "WITH" + CLASSIFIED_CTE + _BATCH_VALID + """,
h AS (SELECT batch_start, city, country, CAST(count(*) AS BIGINT) AS matches FROM bv GROUP BY ALL)
SELECT h.batch_start, bp.from_date, bp.to_date, h.city, h.country, h.matches
FROM h JOIN bp USING (batch_start) WHERE h.matches > 50"""


def stream_host_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per arrival batch, venues above 50 valid matches, with the batch period."""
    base = run_match_stream(spark, tables_dir, out_dir, only="hosts")
    return S.read_results(spark, base, "hosts")


STREAM_RUNNING_TEAM_GOALS_SQL = "WITH" + CLASSIFIED_CTE + """,
s AS (SELECT home_team AS team, home_score AS goals FROM valid UNION ALL SELECT away_team, away_score FROM valid)
SELECT team, CAST(coalesce(sum(goals), 0) AS BIGINT) AS goals, CAST(count(*) AS BIGINT) AS matches
FROM s GROUP BY team"""


def run_running_totals(spark: SparkSession, matches: DataFrame, job: str, tables_dir: str,
                       out_dir: str | None) -> DataFrame:
    base = state_dir(spark, job, out_dir)
    query = S.start_running_totals(matches, f"{base}/totals", f"{base}/_checkpoint", AVAILABLE_NOW)
    query.awaitTermination()
    return S.read_current(spark, S.running_totals_table(f"{base}/totals"))


def stream_running_team_goals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All-time goals and matches per team, kept as streaming state across batches of arrivals."""
    lines = S.table_stream(spark, tables_dir, FEED_LINES)
    return run_running_totals(spark, S.valid_feed_matches(lines), "running_team_goals", tables_dir, out_dir)


def approx_heavy_hitter_teams(spark: SparkSession, tables_dir: str, min_share: float = 0.01,
                              out_dir: str | None = None) -> DataFrame:
    """Teams taking part in at least 1% of all team appearances in the arrivals, with their share.

    Shares come from the exact per-team appearance counts kept by the running
    totals stream, so every team at or above the share is reported.
    """
    totals = stream_running_team_goals(spark, tables_dir, out_dir)
    total = totals.select(F.sum("matches")).scalar()
    shares = totals.select("team", (F.col("matches") / total).alias("est_share"))
    return shares.where(F.col("est_share") >= F.lit(min_share))


def topic_match_goals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All-time goals per team from match lines consumed from the topic as a stream."""
    records = S.topic_stream(spark, tables_dir=tables_dir)
    return run_running_totals(spark, S.topic_matches(records), "topic_match_goals", tables_dir, out_dir)


def stream_first_arrivals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each file name's first arrival and arrival count, remembered by a stateful stream."""
    base = state_dir(spark, "first_arrivals", out_dir)
    files = S.table_stream(spark, tables_dir, FEED_FILES)
    query = S.start_first_arrivals(files, f"{base}/firsts", f"{base}/_checkpoint", AVAILABLE_NOW)
    query.awaitTermination()
    return S.read_current(spark, S.first_arrivals_table(f"{base}/firsts"))
