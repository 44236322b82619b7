"""Result-file loaders, topic jobs and wide-column cells against SQL or brute-force statements."""

from __future__ import annotations

import functools

import duckdb
import pandas as pd
import pytest

from oracle import TABLES, assert_same, duckdb_rows
from touchline.operators import cells as C
from touchline.plans import feed as FP
from touchline.plans import warehouse as P

WRITING = {"load_goal_results", "load_tournament_results", "load_host_results", "result_line_rejects",
           "goal_cells", "goal_cells_upsert"}

CASES = [
    (P.load_goal_results, P.LOAD_GOAL_RESULTS_SQL),
    (P.load_tournament_results, P.LOAD_TOURNAMENT_RESULTS_SQL),
    (P.load_host_results, P.LOAD_HOST_RESULTS_SQL),
    (P.result_line_rejects, P.RESULT_LINE_REJECTS_SQL),
    (P.results_overlapping_dates, P.RESULTS_OVERLAPPING_DATES_SQL),
    (P.all_time_top_scorers_from_results, P.ALL_TIME_TOP_SCORERS_FROM_RESULTS_SQL),
    (P.result_table_statistics, P.RESULT_TABLE_STATISTICS_SQL),
    (P.topic_late_records, P.TOPIC_LATE_RECORDS_SQL),
    (P.topic_retry_duplicates, P.TOPIC_RETRY_DUPLICATES_SQL),
    (P.score_cells_current, P.SCORE_CELLS_CURRENT_SQL),
    (P.score_rows_from_cells, P.SCORE_ROWS_FROM_CELLS_SQL),
    (P.goal_cells, P.GOAL_CELLS_SQL),
    (P.goal_cells_upsert, P.GOAL_CELLS_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, scratch_dir, job, sql, which):
    tables_dir = request.getfixturevalue(which)
    if job.__name__ in WRITING:
        job = functools.partial(job, out_dir=scratch_dir)
    assert_same(job(spark, tables_dir), sql, tables_dir)


def _topic_frame(tables_dir):
    _, rows = duckdb_rows('SELECT topic, "partition", "offset", value FROM topic_records', tables_dir)
    return rows


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_consume_log_prefixes_every_record(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    expected = {}
    for topic, part, off, value in _topic_frame(tables_dir):
        if topic == "match_messages":
            expected[(part, off)] = value.decode("utf-8", errors="replace")
    out = P.topic_consume_log(spark, tables_dir).collect()
    assert len(out) == len(expected)
    for r in out:
        assert r.line == "Message received is " + r.message
        if "�" not in expected[(r.partition, r.offset)]:
            assert r.message == expected[(r.partition, r.offset)]


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_topic_parse_equals_line_parse(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    decoded = []
    for topic, part, off, value in _topic_frame(tables_dir):
        if topic != "match_messages":
            continue
        try:
            decoded.append((part, off, value.decode("utf-8")))
        except UnicodeDecodeError:
            continue
    con = duckdb.connect()
    frame = pd.DataFrame(decoded, columns=["file_id", "line_no", "value"])
    con.register("feed_lines_frame", frame)
    con.execute("CREATE VIEW feed_lines AS SELECT * FROM feed_lines_frame")
    con.execute("CREATE VIEW feed_files AS SELECT 0 AS file_id, '' AS file_name, '' AS directory, "
                "TIMESTAMP '2020-01-01' AS arrived_at, 0 AS size_bytes")
    sql = "WITH" + FP.CLASSIFIED_CTE + """
      SELECT file_id, line_no, match_date, home_team, away_team, home_score, away_score, tournament, city,
             country, neutral FROM valid"""
    expected = sorted(tuple(r) for r in con.execute(sql).fetchall())
    got = sorted((r.partition, r.offset, *r[3:]) for r in P.topic_match_parse(spark, tables_dir).collect())
    assert got == expected


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_distinct_message_estimate(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    exact = {(t, p): (n, d) for t, p, n, d in duckdb_rows(
        'SELECT topic, "partition", count(*), count(DISTINCT value) FROM topic_records GROUP BY 1, 2',
        tables_dir)[1]}
    out = P.approx_distinct_messages(spark, tables_dir).collect()
    assert {(r.topic, r.partition) for r in out} == set(exact)
    for r in out:
        n, d = exact[(r.topic, r.partition)]
        assert r.records == n and abs(r.est_distinct_values - d) <= 0.05 * d


def test_cell_resolution_honours_markers(spark):
    rows = [("k", "Score", "TotalScore", "10", 1), ("k", "Score", "TotalScore", None, 2),
            ("k", "Country", "CountryName", "A", 1), ("j", "Score", "TotalScore", "5", 3)]
    cells = spark.createDataFrame(rows, "row_key STRING, family STRING, qualifier STRING, value STRING, version BIGINT")
    cur = sorted(tuple(r) for r in C.current_cells(cells).collect())
    assert cur == [("j", "Score", "TotalScore", "5", 3), ("k", "Country", "CountryName", "A", 1)]
    new = spark.createDataFrame([("k", "Score", "TotalScore", "11", 2, 7)],
                                "row_key STRING, family STRING, qualifier STRING, value STRING, version BIGINT, "
                                "chunk_id BIGINT")
    merged = {(r.row_key, r.family): r.value for r in C.present(C.merge_cells(cells, new)).collect()}
    assert merged[("k", "Score")] == "11"


def test_cell_upsert_replay_changes_nothing(spark, odd_dir, scratch_dir):
    first = P.goal_cells_upsert(spark, odd_dir, out_dir=scratch_dir)
    n = assert_same(first, P.GOAL_CELLS_UPSERT_SQL, odd_dir)
    again = P.goal_cells_upsert(spark, odd_dir, out_dir=scratch_dir)
    assert assert_same(again, P.GOAL_CELLS_UPSERT_SQL, odd_dir) == n


assert TABLES
