"""Jobs over arrived match files (``feed_files`` and ``feed_lines``).

The ``*_SQL`` constants restate each result in plain SQL over the stored
tables; the SQL classifier takes the nine fields from one anchored pattern,
a different route from the DataFrame classifier, as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import feed, loads as L
from touchline.operators.legacy import legacy_host_totals, legacy_team_totals, legacy_tournament_totals
from touchline.operators.feed import BATCH_SECONDS
from touchline.sinks.tables import read_parquet, replace_rows, run_dir, state_dir
from touchline.sinks.topic import publish, topic_records_of
from touchline.sources.tables import feed_files, feed_lines, spread

# ---------------------------------------------------------------------------
# SQL statement of the line classifier.
_FIELD = '[ \\t]*("(?:[^"]|"")*"|[^,"]*)[ \\t]*'
_RECORD9 = "^" + ",".join([_FIELD] * 9) + "$"
_HEADER = '(?s)^ *(?:date|"date") *, *(?:home_team|"home_team") *(?:,.*)?$'
_NAMES = ", ".join(f"'f{i}'" for i in range(1, 10))


def _unq(i: int) -> str:
    g = f"g.f{i}"
    return (f"trim(CASE WHEN starts_with({g}, '\"') THEN replace(substr({g}, 2, length({g}) - 2), '\"\"', '\"') "
            f"ELSE {g} END, ' ' || chr(9)) AS u{i}")


def _score_ok(u: str) -> str:
    return f"({u} = '' OR {u} = 'NA' OR (regexp_full_match({u}, '[+-]?[0-9]+') AND TRY_CAST({u} AS INTEGER) IS NOT NULL))"


def _score(u: str) -> str:
    return f"CASE WHEN {u} = '' OR {u} = 'NA' THEN NULL ELSE TRY_CAST({u} AS INTEGER) END"


CLASSIFIED_CTE = f"""
c0 AS (
  SELECT file_id, line_no, value,
         regexp_replace(regexp_replace(value, '^\\x{{FEFF}}', ''), '\\r$', '') AS s FROM feed_lines
),
c1 AS (
  SELECT *, regexp_matches(s, '{_HEADER}') AS hdr, regexp_matches(s, '{_RECORD9}') AS shaped,
         regexp_extract(s, '{_RECORD9}', [{_NAMES}]) AS g FROM c0
),
c2 AS (
  SELECT file_id, line_no, value, hdr, shaped, {", ".join(_unq(i) for i in range(1, 10))} FROM c1
),
c3 AS (
  SELECT *, CASE WHEN length(u1) = 10 AND regexp_full_match(u1, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                  AND substr(u1, 1, 4) <> '0000' THEN CAST(try_strptime(u1, '%Y-%m-%d') AS DATE) END AS d
  FROM c2
),
classified AS (
  SELECT file_id, line_no, value,
         CASE WHEN hdr THEN 'header'
              WHEN shaped AND d IS NOT NULL AND {_score_ok('u4')} AND {_score_ok('u5')}
                   AND (u9 = '' OR upper(u9) IN ('TRUE', 'FALSE')) THEN 'valid'
              ELSE 'rejected' END AS status,
         d AS match_date, nullif(u2, '') AS home_team, nullif(u3, '') AS away_team,
         {_score('u4')} AS home_score, {_score('u5')} AS away_score,
         nullif(u6, '') AS tournament, nullif(u7, '') AS city, nullif(u8, '') AS country,
         CASE upper(u9) WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END AS neutral
  FROM c3
),
valid AS (SELECT * FROM classified WHERE status = 'valid'),
arrivals AS (
  SELECT file_id, file_name, directory, arrived_at, size_bytes,
         to_timestamp(floor(epoch_us(arrived_at) / {BATCH_SECONDS * 1_000_000}) * {BATCH_SECONDS})::TIMESTAMP AS batch_start
  FROM feed_files
)"""
# ---------------------------------------------------------------------------


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Matching the patterns takes far longer than reading the lines.
    return feed.classify(spread(feed_lines(spark, tables_dir), "file_id", "line_no"))


DROP_HEADER_LINES_SQL = "WITH" + CLASSIFIED_CTE + """
SELECT file_id, line_no, value FROM classified WHERE status <> 'header'"""


def drop_header_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrived lines without the header lines, wherever in a file they occur."""
    return feed.without_headers(feed_lines(spark, tables_dir)).select("file_id", "line_no", "value")


PARSE_MATCH_LINES_SQL = "WITH" + CLASSIFIED_CTE + """
SELECT file_id, line_no, match_date, home_team, away_team, home_score, away_score, tournament, city, country, neutral
FROM valid"""


def parse_match_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, cleaned match rows of every valid arrived line."""
    return feed.valid_matches(_classified(spark, tables_dir)).select("file_id", "line_no", *feed.MATCH_COLUMNS)


FEED_REJECTS_SQL = "WITH" + CLASSIFIED_CTE + """
SELECT file_id, line_no, value FROM classified WHERE status = 'rejected'"""


def feed_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine of arrived lines that are neither headers nor valid match lines.

    The rejects are written to a quarantine table, and the stored table is returned.
    """
    rejects = feed.rejected_lines(_classified(spark, tables_dir)).select("file_id", "line_no", "value")
    path = run_dir(spark, "feed_rejects", out_dir)
    rejects.write.parquet(path)
    return read_parquet(spark, path, "file_id BIGINT, line_no INT, value STRING")


FEED_VALIDATION_SUMMARY_SQL = "WITH" + CLASSIFIED_CTE + """,
counts AS (
  SELECT file_id, count(*) AS lines, count(*) FILTER (WHERE status = 'header') AS header_lines,
         count(*) FILTER (WHERE status = 'valid') AS valid_lines,
         count(*) FILTER (WHERE status = 'rejected') AS rejected_lines
  FROM classified GROUP BY file_id
)
SELECT f.file_id, f.file_name, CAST(coalesce(lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(header_lines, 0) AS BIGINT) AS header_lines, CAST(coalesce(valid_lines, 0) AS BIGINT) AS valid_lines,
       CAST(coalesce(rejected_lines, 0) AS BIGINT) AS rejected_lines
FROM feed_files f LEFT JOIN counts c USING (file_id)"""


def feed_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrived file: header, valid and rejected line counts that add up to its lines."""
    return feed.validation_summary(feed_files(spark, tables_dir), _classified(spark, tables_dir))


PUBLISH_MATCH_MESSAGES_SQL = "WITH" + CLASSIFIED_CTE + """
SELECT 'match_messages' AS topic, CAST(NULL AS BLOB) AS key, encode(value) AS value
FROM classified WHERE status <> 'header'"""


def publish_match_messages(spark: SparkSession, tables_dir: str, topic: str = "match_messages",
                           sink_format: str = "parquet", sink_options: dict[str, str] | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Publish every arrived non-header line, unchanged and keyless, to the match topic.

    ``sink_format`` and ``sink_options`` name the topic sink (``kafka`` with its
    ``kafka.bootstrap.servers`` on a cluster). With a file format the records
    land in a folder standing in for the topic, and the delivered records are
    returned as read back from it.
    """
    records = topic_records_of(feed.without_headers(feed_lines(spark, tables_dir)), "value", topic)
    target = dict(sink_options or {})
    if sink_format != "kafka":
        target.setdefault("path", run_dir(spark, "match_topic", out_dir))
    publish(records, sink_format, target)
    if sink_format == "kafka":
        return records
    return spark.read.schema("topic STRING, key BINARY, value BINARY").parquet(target["path"])


ARRIVED_LINES_SQL = """
SELECT l.file_id, f.directory || f.file_name AS path, f.arrived_at, l.line_no, l.value
FROM feed_lines l JOIN feed_files f USING (file_id)"""


FEED_BATCHES_SQL = "WITH" + CLASSIFIED_CTE + """,
per_file AS (SELECT file_id, count(*) AS n FROM feed_lines GROUP BY file_id)
SELECT batch_start, CAST(count(*) AS BIGINT) AS files, CAST(coalesce(sum(n), 0) AS BIGINT) AS lines,
       CAST(sum(size_bytes) AS BIGINT) AS bytes
FROM arrivals LEFT JOIN per_file USING (file_id) GROUP BY batch_start"""


def feed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrived files grouped into 20-second processing batches, with files, lines and bytes."""
    return feed.batches(feed_files(spark, tables_dir), feed_lines(spark, tables_dir))


FEED_STALLS_SQL = """
WITH o AS (
  SELECT directory, file_id, arrived_at,
         lag(file_id) OVER (PARTITION BY directory ORDER BY arrived_at, file_id) AS prev_file_id,
         lag(arrived_at) OVER (PARTITION BY directory ORDER BY arrived_at, file_id) AS prev_at
  FROM feed_files
)
SELECT directory, file_id, prev_file_id, CAST(epoch_us(arrived_at) - epoch_us(prev_at) AS BIGINT) AS gap_us
FROM o WHERE epoch_us(arrived_at) - epoch_us(prev_at) > 60000000"""


def feed_stalls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pauses of over a minute between consecutive arrivals in the same incoming directory."""
    return feed.stalls(feed_files(spark, tables_dir))


STREAM_FIRST_ARRIVALS_SQL = """
SELECT file_name, arg_min(file_id, (arrived_at, file_id)) AS first_file_id, min(arrived_at) AS first_arrived_at,
       CAST(count(*) AS BIGINT) AS arrivals
FROM feed_files GROUP BY file_name"""


POSITIONAL_BATCH_PERIOD_SQL = "WITH" + CLASSIFIED_CTE + """
SELECT a.batch_start, arg_min(v.match_date, (a.arrived_at, v.file_id, v.line_no)) AS first_date,
       arg_max(v.match_date, (a.arrived_at, v.file_id, v.line_no)) AS last_date
FROM valid v JOIN arrivals a USING (file_id) GROUP BY a.batch_start"""


def positional_batch_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 20-second batch, the dates of its first and last valid line in file order."""
    valid = feed.valid_matches(_classified(spark, tables_dir))
    return feed.positional_periods(feed.with_arrival(valid, feed_files(spark, tables_dir)))


LATE_FEED_FILES_SQL = "WITH" + CLASSIFIED_CTE + """,
r AS (SELECT file_id, min(match_date) AS from_date, max(match_date) AS to_date FROM valid GROUP BY file_id),
p AS (SELECT f.file_id, f.arrived_at, r.from_date, r.to_date FROM feed_files f LEFT JOIN r USING (file_id))
SELECT file_id, arrived_at, from_date, to_date,
       coalesce(from_date < (SELECT max(q.to_date) FROM p q WHERE q.arrived_at < p.arrived_at), false) AS late
FROM p"""


def late_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrived files holding matches older than matches that arrived before them."""
    valid = feed.valid_matches(_classified(spark, tables_dir))
    return feed.late_files(feed_files(spark, tables_dir), valid)


FILE_GOAL_REPORT_SQL = "WITH" + CLASSIFIED_CTE + """,
sides AS (
  SELECT file_id, match_date, home_team AS team, home_score AS goals FROM valid
  UNION ALL SELECT file_id, match_date, away_team, away_score FROM valid
),
per AS (SELECT file_id, min(match_date) AS from_date, max(match_date) AS to_date FROM valid GROUP BY file_id),
tot AS (SELECT file_id, team, CAST(coalesce(sum(goals), 0) AS BIGINT) AS goals FROM sides GROUP BY file_id, team)
SELECT t.file_id, p.from_date, p.to_date, t.team, t.goals,
       CAST(row_number() OVER (PARTITION BY t.file_id ORDER BY t.goals DESC, t.team) AS INT) AS position
FROM tot t JOIN per p USING (file_id) WHERE t.goals > 50"""


def file_goal_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Teams above 50 goals per arrived file, so results do not depend on arrival timing.

    Results are written partitioned by a hash of the file; a file that is read again replaces its own.
    """
    valid = feed.valid_matches(_classified(spark, tables_dir))
    report = L.goal_leaderboard(valid, ("file_id",))
    path = state_dir(spark, "file_goal_report", out_dir)
    replace_rows(report, path, "file_id", feed_files(spark, tables_dir).select("file_id"))
    stored = read_parquet(spark, path, "from_date DATE, to_date DATE, team STRING, goals BIGINT, "
                                       "position INT, file_id BIGINT")
    return stored.select("file_id", "from_date", "to_date", "team", "goals", "position")


def legacy_goal_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch goal totals under the legacy line-splitting rules, for parity checks against saved results."""
    lines = feed.with_arrival(feed_lines(spark, tables_dir), feed_files(spark, tables_dir))
    return legacy_team_totals(lines)


LEGACY_TOURNAMENT_TOTALS_SQL = """
WITH l AS (
  SELECT time_bucket(INTERVAL 20 SECOND, f.arrived_at, TIMESTAMP '1970-01-01') AS batch_start,
         row_number() OVER (PARTITION BY time_bucket(INTERVAL 20 SECOND, f.arrived_at, TIMESTAMP '1970-01-01')
                            ORDER BY f.arrived_at, l.file_id, l.line_no) AS rn,
         regexp_replace(regexp_replace(l.value, '\\r$', ''), ',+$', '') AS line
  FROM feed_lines l JOIN feed_files f USING (file_id)
),
s AS (SELECT batch_start, string_split(line, ',') AS parts FROM l WHERE rn > 1)
SELECT batch_start, CASE WHEN len(parts) = 9 THEN regexp_replace(parts[6], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')
                         ELSE 'Invalid' END AS tournament,
       CAST(sum(CASE WHEN len(parts) = 9 THEN 1 ELSE 0 END) AS BIGINT) AS matches
FROM s GROUP BY ALL"""


def legacy_tournament_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch tournament counts under the legacy line-splitting rules, with their visible Invalid row."""
    lines = feed.with_arrival(feed_lines(spark, tables_dir), feed_files(spark, tables_dir))
    return legacy_tournament_totals(lines)


def legacy_host_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch host counts under the legacy line-splitting rules, for parity checks against saved results."""
    lines = feed.with_arrival(feed_lines(spark, tables_dir), feed_files(spark, tables_dir))
    return legacy_host_totals(lines)
