"""Whole-history jobs over the current match table, plus row filters and estimates.

The current table keeps each file position ``(chunk_id, line_no)`` once with
its row from the latest load. Names are trimmed of spaces and tabs; case and
Unicode form are kept. The ``*_SQL`` constants state each exact result in plain
SQL over the stored tables, as independent checks of the DataFrame plans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import approx, filters, history as H, quality
from touchline.operators.loads import LOAD_KEYS
from touchline.operators.ordered import global_rank
from touchline.sinks.tables import (
    declare_table, latest_version_path, read_parquet, replace_batches, state_dir, write_next_version)
from touchline.sources.tables import SCHEMAS, MATCH_RESULTS, match_results

_T = "' ' || chr(9)"
CURRENT_CTE = f"""
current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY chunk_id, line_no ORDER BY loaded_at DESC) AS rn
    FROM match_results) WHERE rn = 1
),
cur AS (
  SELECT chunk_id, line_no, loaded_at, match_date, home_score, away_score, neutral,
         trim(home_team, {_T}) AS home_team, trim(away_team, {_T}) AS away_team,
         trim(tournament, {_T}) AS tournament, trim(city, {_T}) AS city, trim(country, {_T}) AS country
  FROM current
),
cur_sides AS (
  SELECT match_date, home_team AS team, home_score AS own, away_score AS opp FROM cur
  UNION ALL
  SELECT match_date, away_team, away_score, home_score FROM cur
)"""


def _current(spark: SparkSession, tables_dir: str, columns: Sequence[str]) -> DataFrame:
    return H.latest_rows(match_results(spark, tables_dir), columns)


ALL_TIME_TOP_SCORERS_SQL = "WITH" + CURRENT_CTE + """,
totals AS (SELECT team, CAST(coalesce(sum(own), 0) AS BIGINT) AS goals FROM cur_sides GROUP BY team)
SELECT CAST(row_number() OVER (ORDER BY goals DESC, team) AS INT) AS position, team, goals
FROM totals ORDER BY goals DESC, team LIMIT 10"""


def all_time_top_scorers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten teams with the most goals over the whole history, each file line counted once."""
    current = _current(spark, tables_dir, ["home_team", "away_team", "home_score", "away_score"])
    totals = H.all_time_team_goals(current)
    return H.top_k(totals, k, [F.col("goals").desc(), F.col("team").asc()], ["team", "goals"])


TOP_HOST_CITIES_SQL = "WITH" + CURRENT_CTE + """,
totals AS (SELECT city, country, CAST(count(*) AS BIGINT) AS matches FROM cur WHERE city IS NOT NULL GROUP BY city, country)
SELECT CAST(row_number() OVER (ORDER BY matches DESC, city, country) AS INT) AS position, city, country, matches
FROM totals ORDER BY matches DESC, city, country LIMIT 10"""


def top_host_cities(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten venues (city, country) that hosted the most matches over the whole history."""
    totals = H.host_city_totals(_current(spark, tables_dir, ["city", "country"]))
    order = [F.col("matches").desc(), F.col("city").asc(), F.col("country").asc()]
    return H.top_k(totals, k, order, ["city", "country", "matches"])


TOP_HOST_COUNTRIES_SQL = "WITH" + CURRENT_CTE + """,
totals AS (SELECT country, CAST(count(*) AS BIGINT) AS matches FROM cur GROUP BY country)
SELECT CAST(row_number() OVER (ORDER BY matches DESC, country) AS INT) AS position, country, matches
FROM totals ORDER BY matches DESC, country LIMIT 10"""


def top_host_countries(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten countries that hosted the most matches over the whole history."""
    totals = H.host_country_totals(_current(spark, tables_dir, ["country"]))
    return H.top_k(totals, k, [F.col("matches").desc(), F.col("country").asc()], ["country", "matches"])


TOURNAMENT_SHARE_BY_DECADE_SQL = "WITH" + CURRENT_CTE + """,
counts AS (
  SELECT CAST(floor(year(match_date) / 10) * 10 AS INT) AS decade, tournament, CAST(count(*) AS BIGINT) AS matches
  FROM cur WHERE match_date IS NOT NULL GROUP BY ALL
)
SELECT decade, tournament, matches, matches / sum(matches) OVER (PARTITION BY decade) AS share FROM counts"""


def tournament_share_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tournament's share of all matches per decade over the whole history."""
    return H.tournament_share_by_decade(_current(spark, tables_dir, ["match_date", "tournament"]))


HOST_COUNTRY_NAMES_SQL = "WITH" + CURRENT_CTE + """,
venues AS (
  SELECT city, country, CAST(count(*) AS BIGINT) AS matches, min(match_date) AS first_date, max(match_date) AS last_date
  FROM cur WHERE city IS NOT NULL GROUP BY city, country
)
SELECT city, country, matches, first_date, last_date FROM venues
WHERE city IN (SELECT city FROM venues GROUP BY city HAVING count(*) >= 2)"""


def host_country_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities listed under more than one host-country name, with each name's span and count."""
    current = _current(spark, tables_dir, ["city", "country", "match_date"])
    return H.host_country_names(current).select("city", "country", "matches", "first_date", "last_date")


TEAM_GOALS_BY_DECADE_SQL = "WITH" + CURRENT_CTE + """
SELECT team, CAST(floor(year(match_date) / 10) * 10 AS INT) AS decade, CAST(count(*) AS BIGINT) AS matches,
       CAST(coalesce(sum(own), 0) AS BIGINT) AS scored, CAST(coalesce(sum(opp), 0) AS BIGINT) AS conceded
FROM cur_sides WHERE match_date IS NOT NULL GROUP BY ALL"""


def team_goals_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goals scored and conceded by each team per decade."""
    current = _current(spark, tables_dir, ["match_date", "home_team", "away_team", "home_score", "away_score"])
    return H.team_goals_by_decade(current).select("team", "decade", "matches", "scored", "conceded")


GOALS_PER_MATCH_BY_TOURNAMENT_SQL = "WITH" + CURRENT_CTE + """
SELECT tournament, CAST(count(*) AS BIGINT) AS matches,
       CAST(count(*) FILTER (WHERE home_score IS NOT NULL AND away_score IS NOT NULL) AS BIGINT) AS scored_matches,
       CAST(coalesce(sum(home_score + away_score), 0) AS BIGINT) AS total_goals,
       CAST(sum(home_score + away_score) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE home_score IS NOT NULL AND away_score IS NOT NULL), 0) AS avg_goals
FROM cur GROUP BY tournament"""


def goals_per_match_by_tournament(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tournament: matches, matches with known scores, total goals and goals per scored match."""
    current = _current(spark, tables_dir, ["tournament", "home_score", "away_score"])
    return H.goals_per_match_by_tournament(current)


NEUTRAL_SHARE_BY_DECADE_SQL = "WITH" + CURRENT_CTE + """,
d AS (
  SELECT CAST(floor(year(match_date) / 10) * 10 AS INT) AS decade, CAST(count(*) AS BIGINT) AS matches,
         CAST(count(*) FILTER (WHERE neutral) AS BIGINT) AS neutral_matches,
         CAST(count(*) FILTER (WHERE neutral IS NULL) AS BIGINT) AS unknown
  FROM cur WHERE match_date IS NOT NULL GROUP BY 1
)
SELECT decade, matches, neutral_matches, unknown,
       neutral_matches / nullif(matches - unknown, 0) AS share FROM d"""


def neutral_share_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of matches played at neutral venues per decade."""
    return H.neutral_share_by_decade(_current(spark, tables_dir, ["match_date", "neutral"]))


TEAM_RECORDS_SQL = "WITH" + CURRENT_CTE + """
SELECT team, CAST(count(*) AS BIGINT) AS played,
       CAST(count(*) FILTER (WHERE own > opp) AS BIGINT) AS wins,
       CAST(count(*) FILTER (WHERE own = opp) AS BIGINT) AS draws,
       CAST(count(*) FILTER (WHERE own < opp) AS BIGINT) AS losses,
       CAST(sum(own) AS BIGINT) AS goals_for, CAST(sum(opp) AS BIGINT) AS goals_against
FROM cur_sides WHERE own IS NOT NULL AND opp IS NOT NULL GROUP BY team"""


def team_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time record per team: played, wins, draws, losses, goals for and against."""
    current = _current(spark, tables_dir, ["home_team", "away_team", "home_score", "away_score"])
    return H.team_records(current)


TOURNAMENT_SPAN_SQL = "WITH" + CURRENT_CTE + """
SELECT tournament, CAST(count(*) AS BIGINT) AS matches, min(match_date) AS first_date,
       max(match_date) AS last_date, CAST(count(DISTINCT year(match_date)) AS BIGINT) AS years
FROM cur GROUP BY tournament"""


def tournament_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last match date, matches and distinct years of each tournament."""
    return H.tournament_span(_current(spark, tables_dir, ["tournament", "match_date"]))


DUPLICATE_MATCHES_SQL = f"""
WITH pos AS (
  SELECT DISTINCT match_date, trim(home_team, {_T}) AS home_team, trim(away_team, {_T}) AS away_team, chunk_id, line_no
  FROM match_results WHERE match_date IS NOT NULL
)
SELECT match_date, home_team, away_team, CAST(count(*) AS BIGINT) AS positions
FROM pos GROUP BY match_date, home_team, away_team HAVING count(*) >= 2"""


def duplicate_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches found at two or more file positions, for review of repeats and overlaps."""
    return H.duplicate_matches(match_results(spark, tables_dir))


MATCHES_IN_DATE_RANGE_SQL = """
SELECT chunk_id, line_no, loaded_at, match_date, home_team, away_team, home_score, away_score, tournament
FROM match_results WHERE match_date BETWEEN DATE '1990-01-01' AND DATE '1999-12-31'"""


def matches_in_date_range(spark: SparkSession, tables_dir: str, start: dt.date | str = "1990-01-01",
                          end: dt.date | str = "1999-12-31") -> DataFrame:
    """Match rows dated within ``[start, end]``, by default the 1990s; columns unchanged."""
    m = match_results(spark, tables_dir)
    return filters.in_date_range(m, start, end).select(
        "chunk_id", "line_no", "loaded_at", "match_date", "home_team", "away_team",
        "home_score", "away_score", "tournament")


MATCHES_IN_TOURNAMENTS_SQL = f"""
SELECT chunk_id, line_no, loaded_at, match_date, home_team, away_team, trim(tournament, {_T}) AS tournament
FROM match_results WHERE trim(tournament, {_T}) IN ('Friendly')"""


def matches_in_tournaments(spark: SparkSession, tables_dir: str,
                           names: Sequence[str] = ("Friendly",)) -> DataFrame:
    """Match rows of the named tournaments (exact, case-sensitive), by default friendlies."""
    m = match_results(spark, tables_dir)
    return filters.in_tournaments(m, names).select(
        "chunk_id", "line_no", "loaded_at", "match_date", "home_team", "away_team", "tournament")


MATCHES_OF_TEAMS_SQL = f"""
WITH t AS (
  SELECT chunk_id, line_no, loaded_at, match_date, trim(home_team, {_T}) AS home_team,
         trim(away_team, {_T}) AS away_team FROM match_results
),
pick AS (SELECT home_team AS team FROM t GROUP BY home_team ORDER BY count(*) DESC, home_team LIMIT 1)
SELECT chunk_id, line_no, loaded_at, match_date, home_team, away_team, 'home' AS side
FROM t WHERE home_team IN (SELECT team FROM pick)
UNION ALL
SELECT chunk_id, line_no, loaded_at, match_date, home_team, away_team, 'away'
FROM t WHERE away_team IN (SELECT team FROM pick)"""


def matches_of_teams(spark: SparkSession, tables_dir: str, teams: Sequence[str] | None = None) -> DataFrame:
    """Match rows where a named team plays, once per matching side; by default the team
    that is home side most often."""
    m = match_results(spark, tables_dir)
    chosen = filters.most_frequent_home_team(m) if teams is None else filters.teams_frame(spark, teams)
    return filters.of_teams(m, chosen).select(
        "chunk_id", "line_no", "loaded_at", "match_date", "home_team", "away_team", "side")


TEAM_NAME_VARIANTS_SQL = f"""
WITH v AS (
  SELECT variant, CAST(count(*) AS BIGINT) AS appearances FROM (
    SELECT home_team AS variant FROM match_results UNION ALL SELECT away_team FROM match_results)
  GROUP BY variant
),
k AS (SELECT lower(nfc_normalize(trim(variant, {_T}))) AS norm_key, variant, appearances FROM v)
SELECT norm_key, variant, appearances FROM k
WHERE norm_key IN (SELECT norm_key FROM k GROUP BY norm_key HAVING count(*) >= 2)"""


def team_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team names that differ only by padding, letter case or Unicode composition."""
    return quality.team_name_variants(match_results(spark, tables_dir))


LATE_LOADS_SQL = """
WITH p AS (
  SELECT chunk_id, loaded_at, CAST(count(*) AS BIGINT) AS rows, min(match_date) AS from_date, max(match_date) AS to_date
  FROM match_results GROUP BY chunk_id, loaded_at
)
SELECT chunk_id, loaded_at, rows, from_date, to_date,
       coalesce(from_date < (SELECT max(q.to_date) FROM p q WHERE q.loaded_at < p.loaded_at), false) AS late
FROM p"""


def late_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads whose matches are older than matches already loaded (out-of-order arrivals)."""
    m = match_results(spark, tables_dir)
    periods = m.groupBy(*LOAD_KEYS).agg(
        F.count(F.lit(1)).alias("rows"), F.min("match_date").alias("from_date"),
        F.max("match_date").alias("to_date"))
    return quality.late_batches(periods, "loaded_at", [*LOAD_KEYS, "rows", "from_date", "to_date"])


def approx_distinct_teams_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct teams per decade (sketch, about 1% standard error)."""
    return approx.distinct_teams_by_decade(match_results(spark, tables_dir))


def approx_distinct_hosts_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct host cities per host country."""
    return approx.distinct_hosts_by_country(match_results(spark, tables_dir))


def approx_goal_quantiles_by_tournament(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of goals per match per tournament, from a quantile sketch."""
    return approx.goal_quantiles_by_tournament(match_results(spark, tables_dir))


MATCH_TABLE_UPSERT_SQL = """
SELECT chunk_id, line_no, match_date, home_team, away_team, home_score, away_score, tournament, city,
       country, neutral, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY chunk_id, line_no ORDER BY loaded_at DESC) AS rn FROM match_results)
WHERE rn = 1"""

_MATCH_COLUMNS = ["chunk_id", "line_no", "match_date", "home_team", "away_team", "home_score", "away_score",
                  "tournament", "city", "country", "neutral", "loaded_at"]


def upsert_matches(spark: SparkSession, incoming: DataFrame, table_dir: str) -> DataFrame:
    """Merge loads into the current match table at ``table_dir`` and return the new state.

    The new state keeps, per ``(chunk_id, line_no)``, the row with the greatest
    ``loaded_at`` among the current table and the incoming rows; keys absent
    from the incoming rows keep their row. It is written as the next version,
    so merging the same loads again, or in another order, gives the same table.
    """
    current = latest_version_path(spark, table_dir)
    rows = incoming.select(*_MATCH_COLUMNS)
    if current is not None:
        rows = read_parquet(spark, current, SCHEMAS[MATCH_RESULTS]).select(*_MATCH_COLUMNS).unionByName(rows)
    path = write_next_version(spark, H.latest_rows(rows, _MATCH_COLUMNS), table_dir)
    return read_parquet(spark, path, SCHEMAS[MATCH_RESULTS]).select(*_MATCH_COLUMNS)


def match_table_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge every load of the split files into one current match table and return it."""
    table_dir = state_dir(spark, "match_table", out_dir)
    return upsert_matches(spark, match_results(spark, tables_dir), table_dir)


SPLIT_HISTORY_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY chunk_id, line_no ORDER BY loaded_at DESC) AS rn
                 FROM match_results) WHERE rn = 1
)
SELECT chunk_id, line_no, match_date,
       CAST((row_number() OVER (ORDER BY match_date NULLS LAST, chunk_id, line_no) - 1) // 1000 AS BIGINT) AS new_chunk
FROM cur"""

SPLIT_HEADER = ["date", "home_team", "away_team", "home_score", "away_score", "tournament", "city",
                "country", "neutral"]


def split_history(spark: SparkSession, tables_dir: str, rows_per_file: int = 1000,
                  out_dir: str | None = None) -> DataFrame:
    """Cut the current match history into consecutive CSV files of ``rows_per_file`` rows in date order.

    Rows are ranked over the whole history with a distributed global rank, and
    written one file per new chunk (with a header line) under folders named
    ``chunk=<zero-padded number>`` so they sort in chunk order. Returns
    ``(chunk_id, line_no, match_date, new_chunk)`` for every row.
    """
    base = state_dir(spark, "split_history", out_dir)
    current = _current(spark, tables_dir, [c for c in _MATCH_COLUMNS if c != "loaded_at"])
    ranked = global_rank(current, [F.col("match_date").asc_nulls_last(), "chunk_id", "line_no"])
    chunked = ranked.withColumn("new_chunk", F.floor((F.col("rank") - 1) / rows_per_file).cast("bigint"))
    chunked.write.mode("overwrite").parquet(f"{base}/assignment")
    stored = spark.read.parquet(f"{base}/assignment")
    files = stored.select(
        F.format_string("%010d", F.col("new_chunk")).alias("chunk"), "rank",
        F.col("match_date").alias("date"), *SPLIT_HEADER[1:])
    (files.repartition("chunk").sortWithinPartitions("chunk", "rank").drop("rank")
     .write.mode("overwrite").partitionBy("chunk")
     .options(header="true", escape='"', ignoreLeadingWhiteSpace="false",
              ignoreTrailingWhiteSpace="false", dateFormat="yyyy-MM-dd")
     .csv(f"{base}/files"))
    return stored.select("chunk_id", "line_no", "match_date", "new_chunk")



HEAD_TO_HEAD_RECORDS_SQL = "WITH" + CURRENT_CTE + """,
o AS (
  SELECT CASE WHEN home_team <= away_team THEN home_team ELSE away_team END AS team_a,
         CASE WHEN home_team <= away_team THEN away_team ELSE home_team END AS team_b,
         CASE WHEN home_team <= away_team THEN home_score ELSE away_score END AS ga,
         CASE WHEN home_team <= away_team THEN away_score ELSE home_score END AS gb
  FROM cur WHERE home_score IS NOT NULL AND away_score IS NOT NULL
)
SELECT team_a, team_b, CAST(count(*) AS BIGINT) AS played,
       CAST(count(*) FILTER (WHERE ga > gb) AS BIGINT) AS wins_a,
       CAST(count(*) FILTER (WHERE ga < gb) AS BIGINT) AS wins_b,
       CAST(count(*) FILTER (WHERE ga = gb) AS BIGINT) AS draws,
       CAST(sum(ga) AS BIGINT) AS goals_a, CAST(sum(gb) AS BIGINT) AS goals_b
FROM o GROUP BY team_a, team_b"""


def head_to_head_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time record between each pair of teams: played, wins of each side, draws and goals."""
    current = _current(spark, tables_dir, ["home_team", "away_team", "home_score", "away_score"])
    return H.head_to_head(current)


TEAM_FORM_SQL = "WITH" + CURRENT_CTE + """,
s AS (
  SELECT chunk_id, line_no, 0 AS away, 'home' AS side, home_team AS team, match_date, home_score AS own, away_score AS opp FROM cur
  UNION ALL SELECT chunk_id, line_no, 1, 'away', away_team, match_date, away_score, home_score FROM cur
)
SELECT chunk_id, line_no, side, team, match_date, CAST(count(*) OVER w AS BIGINT) AS matches,
       CAST(sum(CAST(own > opp AS INT)) OVER w AS BIGINT) AS wins, CAST(sum(CAST(own = opp AS INT)) OVER w AS BIGINT) AS draws,
       CAST(sum(CAST(own < opp AS INT)) OVER w AS BIGINT) AS losses, CAST(sum(own) OVER w AS BIGINT) AS goals_for,
       CAST(sum(opp) OVER w AS BIGINT) AS goals_against
FROM s WHERE match_date IS NOT NULL AND own IS NOT NULL AND opp IS NOT NULL
WINDOW w AS (PARTITION BY team ORDER BY match_date, chunk_id, line_no, away ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)"""


def team_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's results over its last ten dated matches, at every match it played."""
    return H.team_form(_current(spark, tables_dir, ["match_date", "home_team", "away_team", "home_score", "away_score"]))


HOST_ADVANTAGE_BY_DECADE_SQL = "WITH" + CURRENT_CTE + """,
c AS (SELECT CAST(year(match_date) // 10 * 10 AS INT) AS decade, neutral, home_score > away_score AS won FROM cur
      WHERE match_date IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL AND neutral IS NOT NULL),
n AS (SELECT decade, count(*) FILTER (WHERE NOT neutral) AS hm, count(*) FILTER (WHERE NOT neutral AND won) AS hw,
             count(*) FILTER (WHERE neutral) AS nm, count(*) FILTER (WHERE neutral AND won) AS nw FROM c GROUP BY decade)
SELECT decade, hm AS home_venue_matches, hw AS home_venue_wins, hw / nullif(hm, 0) AS home_venue_share,
       nm AS neutral_matches, nw AS neutral_wins, nw / nullif(nm, 0) AS neutral_share FROM n"""


def host_advantage_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the home side wins at its own venues and at neutral ones, per decade."""
    return H.host_advantage(_current(spark, tables_dir, ["match_date", "home_score", "away_score", "neutral"]))


MATCH_SUMMARY_CUBE_SQL = "WITH" + CURRENT_CTE + """,
c AS (SELECT CAST(year(match_date) AS INT) AS year, tournament, country, home_score AS h, away_score AS a
      FROM cur WHERE match_date IS NOT NULL)
SELECT year, tournament, country, count(*) AS matches, count(h + a) AS scored_matches,
       CAST(coalesce(sum(h + a), 0) AS BIGINT) AS goals, count(*) FILTER (WHERE h > a) AS home_wins,
       count(*) FILTER (WHERE h = a) AS draws, count(*) FILTER (WHERE h < a) AS away_wins
FROM c GROUP BY CUBE (year, tournament, country)"""


MATCH_SUMMARY_SCHEMA = ("tournament STRING, country STRING, matches BIGINT, scored_matches BIGINT, goals BIGINT, "
                        "home_wins BIGINT, draws BIGINT, away_wins BIGINT, year INT")


def match_summary_cube(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Match figures by year, tournament and host country with all subtotals.

    They are stored for dashboards as the table ``touchline.match_summary``.
    """
    current = _current(spark, tables_dir, ["match_date", "tournament", "country", "home_score", "away_score"])
    path = state_dir(spark, "match_summary", out_dir)
    # Partitioned by year, with the totals over all years in a partition of their own.
    replace_batches(H.summary_cube(current).repartition("year"), path, ["year"])
    declare_table(spark, "match_summary", path, MATCH_SUMMARY_SCHEMA, ["year"])
    return read_parquet(spark, path, MATCH_SUMMARY_SCHEMA).select(
        *H.CUBE_KEYS, "matches", "scored_matches", "goals", "home_wins", "draws", "away_wins")
