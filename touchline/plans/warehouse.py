"""Warehouse jobs: saved result files, topic records and the wide-column cell table.

The ``*_SQL`` constants restate each exact result in plain SQL over the stored
tables, as independent checks of the DataFrame plans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import approx, cells as C, filters, results as R, topic as T
from touchline.operators.history import top_k
from touchline.operators.loads import LOAD_KEYS, goal_leaderboard
from touchline.sinks.exports import load_folder
from touchline.sinks.tables import (
    declare_table, latest_version_path, read_parquet, replace_batches, replace_rows, state_dir, write_next_version)
from touchline.sources.tables import SCHEMAS, SCORE_CELLS, match_results, result_lines, score_cells, topic_records

# ---------------------------------------------------------------------------
# SQL statement of the result-line loaders.
_FIELD = '[ \\t]*("(?:[^"]|"")*"|[^,"]*)[ \\t]*'
_RECORD4 = "^" + ",".join([_FIELD] * 4) + "$"
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOST = (f'^(?:"({_DATE})"|({_DATE})),(?:"({_DATE})"|({_DATE})),'
         '\\((?:"((?:[^"]|"")*)"|([^,"()]*)),(?:"((?:[^"]|"")*)"|([^,"()]*))\\),([0-9]+)$')


def _unq(g: str) -> str:
    return (f"trim(CASE WHEN starts_with({g}, '\"') THEN replace(substr({g}, 2, length({g}) - 2), '\"\"', '\"') "
            f"ELSE {g} END, ' ' || chr(9))")


def _real_date(u: str) -> str:
    return (f"CASE WHEN length({u}) = 10 AND regexp_full_match({u}, '{_DATE}') AND substr({u}, 1, 4) <> '0000' "
            f"THEN CAST(try_strptime({u}, '%Y-%m-%d') AS DATE) END")


RESULT_LINES_CTE = f"""
k AS (SELECT *, regexp_extract(file_name, '([^/]*)$', 1) AS kind FROM result_lines),
r0 AS (
  SELECT *, regexp_matches(value, '{_RECORD4}') AS shaped,
         regexp_extract(value, '{_RECORD4}', ['a', 'b', 'c', 'd']) AS g
  FROM k WHERE kind IN ('goals.txt', 'tournaments.txt')
),
r1 AS (SELECT *, {_unq('g.a')} AS u1, {_unq('g.b')} AS u2, {_unq('g.c')} AS u3, {_unq('g.d')} AS u4 FROM r0),
r2 AS (
  SELECT file_name, line_no, value, kind, {_real_date('u1')} AS from_date, {_real_date('u2')} AS to_date,
         CASE WHEN regexp_full_match(u3, '[0-9]+') THEN TRY_CAST(u3 AS BIGINT) END AS measure, u4 AS name, shaped
  FROM r1
),
four AS (
  SELECT *, shaped AND from_date IS NOT NULL AND to_date IS NOT NULL AND measure IS NOT NULL AND name <> '' AS ok
  FROM r2
),
h0 AS (
  SELECT *, regexp_matches(value, '{_HOST}') AS shaped,
         regexp_extract(value, '{_HOST}', ['q1','b1','q2','b2','qc','bc','qn','bn','m']) AS g
  FROM k WHERE kind = 'hosts.txt'
),
hosts AS (
  SELECT file_name, line_no, value,
         {_real_date("(g.q1 || g.b1)")} AS from_date, {_real_date("(g.q2 || g.b2)")} AS to_date,
         replace(g.qc, '\"\"', '\"') || g.bc AS city, replace(g.qn, '\"\"', '\"') || g.bn AS country,
         TRY_CAST(g.m AS BIGINT) AS matches, shaped
  FROM h0
),
host_ok AS (SELECT *, shaped AND from_date IS NOT NULL AND to_date IS NOT NULL AND matches IS NOT NULL AS ok FROM hosts),
goal_lines AS (SELECT file_name, line_no, value, from_date, to_date, measure AS goals, name AS team
               FROM four WHERE kind = 'goals.txt' AND ok),
distinct_goal_lines AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, value ORDER BY line_no) AS rn FROM goal_lines)
  WHERE rn = 1
)"""
# ---------------------------------------------------------------------------


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return result_lines(spark, tables_dir)


def _load(spark: SparkSession, typed: DataFrame, table: str, out_dir: str | None, columns: str) -> DataFrame:
    """Store good lines under ``loaded=true``, declared as ``touchline.<table>``, and bad ones under ``loaded=false``.

    Both are partitioned by file, so a file that is loaded again replaces its rows.
    """
    path = state_dir(spark, table, out_dir)
    names = [c.split()[0] for c in columns.split(", ")]
    rows = typed.select("line_no", "value", *names, F.col("_valid").alias("loaded"), "file_name")
    replace_batches(rows, path, ["loaded", "file_name"], typed.select("file_name").distinct())
    schema = f"line_no INT, value STRING, {columns}, file_name STRING"
    declare_table(spark, table, f"{path}/loaded=true", schema, ["file_name"])
    stored = read_parquet(spark, path, f"{schema}, loaded BOOLEAN")
    return stored.where("loaded").select("file_name", "line_no", *names)


LOAD_GOAL_RESULTS_SQL = "WITH" + RESULT_LINES_CTE + """
SELECT file_name, line_no, from_date, to_date, goals, team FROM goal_lines"""


def load_goal_results(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Saved goal lines as a typed table (period, goals, team); bad lines are set aside with their place."""
    rows = R.typed_goals(_lines(spark, tables_dir))
    return _load(spark, rows, "goal_results", out_dir,
                 "from_date DATE, to_date DATE, goals BIGINT, team STRING")


LOAD_TOURNAMENT_RESULTS_SQL = "WITH" + RESULT_LINES_CTE + """
SELECT file_name, line_no, from_date, to_date, measure AS matches, name AS tournament
FROM four WHERE kind = 'tournaments.txt' AND ok"""


def load_tournament_results(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Saved tournament lines as a typed table (period, matches, tournament)."""
    rows = R.typed_tournaments(_lines(spark, tables_dir))
    return _load(spark, rows, "tournament_results", out_dir,
                 "from_date DATE, to_date DATE, matches BIGINT, tournament STRING")


LOAD_HOST_RESULTS_SQL = "WITH" + RESULT_LINES_CTE + """
SELECT file_name, line_no, from_date, to_date, city, country, matches FROM host_ok WHERE ok"""


def load_host_results(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Saved host lines with their bracketed (city, country) pair as a typed table."""
    rows = R.typed_hosts(_lines(spark, tables_dir))
    return _load(spark, rows, "host_results", out_dir,
                 "from_date DATE, to_date DATE, city STRING, country STRING, matches BIGINT")


RESULT_LINE_REJECTS_SQL = "WITH" + RESULT_LINES_CTE + """
SELECT file_name, line_no, value FROM four WHERE NOT coalesce(ok, false)
UNION ALL SELECT file_name, line_no, value FROM host_ok WHERE NOT coalesce(ok, false)
UNION ALL SELECT file_name, line_no, value FROM k WHERE kind NOT IN ('goals.txt', 'tournaments.txt', 'hosts.txt')"""


def result_line_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Saved result lines that load into none of the goals, tournaments or hosts tables."""
    lines = _lines(spark, tables_dir)
    path = state_dir(spark, "result_rejects", out_dir)
    replace_batches(R.rejects(lines), path, ["file_name"], lines.select("file_name").distinct())
    return read_parquet(spark, path, "line_no INT, value STRING, file_name STRING").select("file_name", "line_no", "value")


RESULTS_OVERLAPPING_DATES_SQL = "WITH" + RESULT_LINES_CTE + """
SELECT file_name, line_no, from_date, to_date, goals, team FROM goal_lines
WHERE from_date <= DATE '1959-12-31' AND to_date >= DATE '1950-01-01'"""


def results_overlapping_dates(spark: SparkSession, tables_dir: str, start: dt.date | str = "1950-01-01",
                              end: dt.date | str = "1959-12-31") -> DataFrame:
    """Saved goal results whose period overlaps ``[start, end]``, by default the 1950s."""
    rows = R.loaded(R.typed_goals(_lines(spark, tables_dir)), ["from_date", "to_date", "goals", "team"])
    return filters.overlapping(rows, start, end)


ALL_TIME_TOP_SCORERS_FROM_RESULTS_SQL = "WITH" + RESULT_LINES_CTE + """,
totals AS (SELECT team, CAST(sum(goals) AS BIGINT) AS goals FROM distinct_goal_lines GROUP BY team)
SELECT CAST(row_number() OVER (ORDER BY goals DESC, team) AS INT) AS position, team, goals
FROM totals ORDER BY goals DESC, team LIMIT 10"""


def all_time_top_scorers_from_results(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top ten teams by goals summed over the saved goal files (which hold only totals above 50)."""
    goals = R.distinct_goal_lines(_lines(spark, tables_dir))
    totals = goals.groupBy("team").agg(F.sum("goals").cast("bigint").alias("goals"))
    return top_k(totals, k, [F.col("goals").desc(), F.col("team").asc()], ["team", "goals"])


RESULT_TABLE_STATISTICS_SQL = "WITH" + RESULT_LINES_CTE + """
SELECT team, CAST(count(*) AS BIGINT) AS periods, CAST(sum(goals) AS BIGINT) AS total_goals,
       min(goals) AS min_goals, max(goals) AS max_goals, avg(goals) AS mean_goals
FROM distinct_goal_lines GROUP BY team"""


def result_table_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team over the saved goal files: periods listed, sum, min, max and mean of goals."""
    return R.team_statistics(R.distinct_goal_lines(_lines(spark, tables_dir)))


# ---------------------------------------------------------------------------
# Topic records.

def topic_consume_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each match-topic message with the fixed prefix the consumer prints."""
    return T.consume_log(topic_records(spark, tables_dir))


def topic_match_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed match rows of the topic messages that hold valid match lines."""
    return T.parsed_matches(topic_records(spark, tables_dir))


TOPIC_LATE_RECORDS_SQL = """
WITH m AS (
  SELECT topic, "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM topic_records
)
SELECT topic, "partition", "offset", "timestamp", CAST(epoch_us(prev_max) - epoch_us("timestamp") AS BIGINT) AS lag_us
FROM m WHERE epoch_us(prev_max) - epoch_us("timestamp") > 600000000"""


def topic_late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records stamped over ten minutes before records already written to their partition."""
    return T.late_records(topic_records(spark, tables_dir))


TOPIC_RETRY_DUPLICATES_SQL = """
WITH o AS (
  SELECT topic, "partition", "offset", value,
         lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev_offset,
         lag(value) OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev_value
  FROM topic_records
)
SELECT topic, "partition", "offset", prev_offset FROM o WHERE value = prev_value"""


def topic_retry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records repeating the previous record's value in their partition, as producer retries leave them."""
    return T.retry_duplicates(topic_records(spark, tables_dir))


def approx_distinct_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: exact record count and estimated distinct message values."""
    return approx.distinct_values_by_partition(topic_records(spark, tables_dir))


# ---------------------------------------------------------------------------
# Wide-column cells.

_RESOLVED = """
resolved AS (
  SELECT row_key, family, qualifier, value, version FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS rn
    FROM score_cells) WHERE rn = 1
),
present AS (SELECT * FROM resolved WHERE value IS NOT NULL)"""

SCORE_CELLS_CURRENT_SQL = "WITH" + _RESOLVED + """
SELECT row_key, family, qualifier, value, version FROM present"""


def score_cells_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current value of every cell of the versioned cell table, delete markers honoured."""
    return C.current_cells(score_cells(spark, tables_dir))


SCORE_ROWS_FROM_CELLS_SQL = "WITH" + _RESOLVED + """
SELECT row_key,
       max(value) FILTER (WHERE family = 'fromDate' AND qualifier = 'From') AS from_text,
       max(value) FILTER (WHERE family = 'toDate' AND qualifier = 'To') AS to_text,
       max(value) FILTER (WHERE family = 'Score' AND qualifier = 'TotalScore') AS total_score,
       max(value) FILTER (WHERE family = 'Country' AND qualifier = 'CountryName') AS country_name
FROM present GROUP BY row_key"""


def score_rows_from_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cell table read back as one row per row key with period, score and team text."""
    return C.score_rows(C.current_cells(score_cells(spark, tables_dir)))


_T = "' ' || chr(9)"
_NEW_CELLS = f"""
t AS (
  SELECT chunk_id, loaded_at, match_date, trim(home_team, {_T}) AS home_team, trim(away_team, {_T}) AS away_team,
         home_score, away_score FROM match_results
),
sides AS (
  SELECT chunk_id, loaded_at, home_team AS team, home_score AS goals FROM t
  UNION ALL SELECT chunk_id, loaded_at, away_team, away_score FROM t
),
periods AS (SELECT chunk_id, loaded_at, strftime(min(match_date), '%Y-%m-%d') AS f,
                   strftime(max(match_date), '%Y-%m-%d') AS tt FROM t GROUP BY ALL),
totals AS (SELECT chunk_id, loaded_at, team, CAST(coalesce(sum(goals), 0) AS BIGINT) AS goals FROM sides GROUP BY ALL),
kept AS (SELECT * FROM totals JOIN periods USING (chunk_id, loaded_at) WHERE goals > 50),
new_cells AS (
  SELECT chunk_id, loaded_at, concat_ws('|', f, tt, team) AS row_key, c.family, c.qualifier, c.value,
         CAST(epoch_ms(loaded_at) AS BIGINT) AS version
  FROM kept, (SELECT UNNEST([
      {{'family': 'fromDate', 'qualifier': 'From', 'value': f}},
      {{'family': 'toDate', 'qualifier': 'To', 'value': tt}},
      {{'family': 'Score', 'qualifier': 'TotalScore', 'value': CAST(goals AS VARCHAR)}},
      {{'family': 'Country', 'qualifier': 'CountryName', 'value': team}}]) AS c)
)"""

GOAL_CELLS_SQL = "WITH" + _NEW_CELLS + """
SELECT row_key, family, qualifier, arg_max(value, (loaded_at, chunk_id)) AS value,
       arg_max(version, (loaded_at, chunk_id)) AS version
FROM new_cells GROUP BY row_key, family, qualifier"""


def goal_cells(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each load's goal totals above 50 as four cells per period and team; the latest load wins.

    The cells are stored in a table standing in for the wide-column store,
    partitioned by a hash of the load; a load that is replayed replaces its own cells.
    """
    m = match_results(spark, tables_dir)
    load = load_folder(LOAD_KEYS).alias("load")
    path = state_dir(spark, "goal_cells", out_dir)
    cells = C.goal_total_cells(goal_leaderboard(m, LOAD_KEYS))
    replace_rows(cells.withColumn("load", load), path, "load", m.select(load))
    return C.latest_goal_cells(read_parquet(
        spark, path, f"chunk_id BIGINT, loaded_at TIMESTAMP_NTZ, {SCHEMAS[SCORE_CELLS]}, load STRING"))


GOAL_CELLS_UPSERT_SQL = "WITH" + _NEW_CELLS + """,
both_sides AS (
  SELECT row_key, family, qualifier, value, version, 0 AS is_new, CAST(NULL AS BIGINT) AS chunk FROM score_cells
  UNION ALL
  SELECT row_key, family, qualifier, value, version, 1, chunk_id FROM new_cells
),
w AS (
  SELECT row_key, family, qualifier, value, version FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                                 ORDER BY version DESC, is_new DESC, chunk DESC NULLS LAST) AS rn
    FROM both_sides) WHERE rn = 1
)
SELECT * FROM w WHERE value IS NOT NULL"""


def upsert_goal_cells(spark: SparkSession, new_cells: DataFrame, table_dir: str, initial: DataFrame) -> DataFrame:
    """Merge the cells ``initial``, the table state at ``table_dir`` (if any) and ``new_cells``,
    write the result as the next state and return its present cells. Of equal versions the
    stored state wins over ``initial``, and new cells win over both."""
    current = latest_version_path(spark, table_dir)
    existing = initial if current is None else C.merge_cells(
        initial, read_parquet(spark, current, SCHEMAS[SCORE_CELLS]).withColumn("chunk_id", F.lit(None).cast("bigint")))
    path = write_next_version(spark, C.merge_cells(existing, new_cells), table_dir)
    return C.present(read_parquet(spark, path, SCHEMAS[SCORE_CELLS]))


def goal_cells_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the cells of every load's goal totals into the cell table and return its current state."""
    board = goal_leaderboard(match_results(spark, tables_dir), LOAD_KEYS)
    new_cells = C.goal_total_cells(board)
    table_dir = state_dir(spark, "cell_table", out_dir)
    return upsert_goal_cells(spark, new_cells, table_dir, score_cells(spark, tables_dir))
