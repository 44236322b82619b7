"""Arrived-file jobs against their SQL statements, and the line classifier on odd lines."""

from __future__ import annotations

import datetime as dt
import functools

import pytest

from oracle import assert_same
from touchline.operators import feed
from touchline.operators.legacy import legacy_team_totals
from touchline.plans import feed as P
from touchline.plans import streams

WRITING = {"feed_rejects", "publish_match_messages", "file_goal_report"}

CASES = [
    (P.drop_header_lines, P.DROP_HEADER_LINES_SQL),
    (P.parse_match_lines, P.PARSE_MATCH_LINES_SQL),
    (P.feed_rejects, P.FEED_REJECTS_SQL),
    (P.feed_validation_summary, P.FEED_VALIDATION_SUMMARY_SQL),
    (P.publish_match_messages, P.PUBLISH_MATCH_MESSAGES_SQL),
    (streams.arrived_lines, P.ARRIVED_LINES_SQL),
    (P.legacy_tournament_totals_job, P.LEGACY_TOURNAMENT_TOTALS_SQL),
    (P.feed_batches, P.FEED_BATCHES_SQL),
    (P.feed_stalls, P.FEED_STALLS_SQL),
    (streams.stream_first_arrivals, P.STREAM_FIRST_ARRIVALS_SQL),
    (P.positional_batch_period, P.POSITIONAL_BATCH_PERIOD_SQL),
    (P.late_feed_files, P.LATE_FEED_FILES_SQL),
    (P.file_goal_report, P.FILE_GOAL_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, scratch_dir, job, sql, which):
    tables_dir = request.getfixturevalue(which)
    if job.__name__ in WRITING:
        job = functools.partial(job, out_dir=scratch_dir)
    assert_same(job(spark, tables_dir), sql, tables_dir)


# Made-up lines for the test: one per case the classifier must handle.
DIRTY = [
    "date,home_team,away_team,home_score,away_score,tournament,city,country,neutral",
    '"1880-03-01","Avalon","Borduria",3,1,"Friendly","Port","Avalon",FALSE',
    '1880-03-02,Avalon,Curaçao,"2","2",Friendly,Port,Avalon,FALSE',
    "1880-03-03, Avalon ,Borduria, 1 ,0,Cup, Port ,Avalon,TRUE",
    '1880-03-04,Borduria,Curaçao,4,0,Cup,"Hill, North",Borduria,FALSE',
    "1880-03-05,Curaçao,Avalon,NA,NA,Cup,Bay,Curaçao,FALSE",
    "1880-03-06,Curaçao,Borduria,1,1,Friendly,Bay,Curaçao,",
    "1880-03-07,Avalon,Borduria,x,0,Cup,Port,Avalon,FALSE",
    "1880-03-08,Avalon,Borduria",
    "1880-03-09,Avalon,Borduria,1,0,Cup,Port,Avalon,FALSE,extra",
    "not-a-date,Avalon,Borduria,1,0,Cup,Port,Avalon,FALSE",
    '\ufeff"date","home_team","away_team"\r',
    "",
    "1880-02-30,Avalon,Borduria,1,0,Cup,Port,Avalon,FALSE",
    '1880-03-10,"Av ""Old"" alon",Borduria,1,0,Cup,Port,Avalon,true\r',
    '1880-03-11,"Avalon,Borduria,1,0,Cup,Port,Avalon,FALSE',
]


def test_classifier_on_dirty_lines(spark):
    lines = spark.createDataFrame([(1, i, v) for i, v in enumerate(DIRTY)], "file_id BIGINT, line_no INT, value STRING")
    out = {r.line_no: r for r in feed.classify(lines).collect()}
    status = {i: out[i].status for i in out}
    assert [i for i, s in status.items() if s == "header"] == [0, 11]
    assert [i for i, s in status.items() if s == "valid"] == [1, 2, 3, 4, 5, 6, 14]
    assert out[3].home_team == "Avalon" and out[3].city == "Port" and out[3].home_score == 1
    assert out[4].city == "Hill, North"
    assert out[5].home_score is None and out[5].away_score is None
    assert out[6].neutral is None
    assert out[14].home_team == 'Av "Old" alon' and out[14].neutral is True
    assert out[1].match_date == dt.date(1880, 3, 1)


def test_validation_counts_add_up(spark):
    files = spark.createDataFrame([(1, "a.csv"), (2, "empty.csv")], "file_id BIGINT, file_name STRING")
    lines = spark.createDataFrame([(1, i, v) for i, v in enumerate(DIRTY)], "file_id BIGINT, line_no INT, value STRING")
    rows = {r.file_id: r for r in feed.validation_summary(files, feed.classify(lines)).collect()}
    assert (rows[1].lines, rows[1].header_lines, rows[1].valid_lines, rows[1].rejected_lines) == (16, 2, 7, 7)
    assert (rows[2].lines, rows[2].valid_lines) == (0, 0)


def test_legacy_totals_keep_quotes_and_sentinel(spark):
    at = dt.datetime(2026, 5, 1, 8, 0, 1)
    rows = [
        (1, 0, "date,home_team,away_team,home_score,away_score,tournament,city,country,neutral"),
        (1, 1, '"1880-03-01","Avalon","Borduria",3,1,"Friendly","Port","Avalon",FALSE'),
        (1, 2, '1880-03-02,Avalon,Borduria,"2",2,Cup,"Hill, North",Avalon,FALSE'),
        (1, 3, "1880-03-03, Avalon ,Borduria,1,0,Cup,Port,Avalon,TRUE"),
    ]
    lines = spark.createDataFrame(rows, "file_id BIGINT, line_no INT, value STRING").selectExpr(
        "*", f"TIMESTAMP_NTZ'{at}' AS arrived_at", f"TIMESTAMP_NTZ'{at.replace(second=0)}' AS batch_start")
    out = {r.team: r.goals for r in legacy_team_totals(lines).collect()}
    assert out == {'"Avalon"': 3, '"Borduria"': 1, "Invalid": 0, "Avalon": 1, "Borduria": 0}


def test_legacy_host_totals_keep_raw_fields(spark):
    from touchline.operators.legacy import legacy_host_totals
    at = dt.datetime(2026, 5, 1, 8, 0, 1)
    rows = [
        (1, 0, '"1880-03-01","Avalon","Borduria",3,1,"Friendly","Port","Avalon",FALSE'),
        (1, 1, '"1880-03-02","Avalon","Borduria",3,1,"Friendly","Port","Avalon",FALSE'),
        (1, 2, "1880-03-03,Avalon,Borduria,1,0,Cup, Port ,Avalon,"),
        (1, 3, '1880-03-04,Avalon,Borduria,1,0,Cup,"Hill, North",Avalon,FALSE'),
        (1, 4, "1880-03-05,Avalon,Borduria"),
    ]
    lines = spark.createDataFrame(rows, "file_id BIGINT, line_no INT, value STRING").selectExpr(
        "*", f"TIMESTAMP_NTZ'{at}' AS arrived_at", f"TIMESTAMP_NTZ'{at.replace(second=0)}' AS batch_start")
    out = {(r.city, r.country): r.matches for r in legacy_host_totals(lines).collect()}
    assert out == {('"Port"', '"Avalon"'): 1, (" Port ", "Avalon"): 1, ('"Hill', ' North"'): 1}
