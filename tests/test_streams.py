"""Streaming jobs: a streamed run equals the direct computation, also across a restart."""

from __future__ import annotations

import functools
import os

import duckdb
import pandas as pd
import pytest

from oracle import assert_same, duckdb_rows
from touchline.plans import feed as FP
from touchline.plans import streams as P

CASES = [
    (P.match_stream_job, P.MATCH_STREAM_JOB_SQL),
    (P.stream_goal_report, P.STREAM_GOAL_REPORT_SQL),
    (P.stream_tournament_report, P.STREAM_TOURNAMENT_REPORT_SQL),
    (P.stream_host_report, P.STREAM_HOST_REPORT_SQL),
    (P.stream_running_team_goals, P.STREAM_RUNNING_TEAM_GOALS_SQL),
    (P.feed_to_warehouse_job, P.FEED_TO_WAREHOUSE_JOB_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_stream_equals_direct(spark, request, scratch_dir, job, sql, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(functools.partial(job, out_dir=scratch_dir)(spark, tables_dir), sql, tables_dir)


def test_restart_picks_up_new_arrivals_once(spark, mid_dir, scratch_dir):
    tables = os.path.join(scratch_dir, "tables")
    os.makedirs(tables)
    con = duckdb.connect()

    def src(t):
        return os.path.join(mid_dir, f"{t}.parquet")

    con.execute(f"COPY (SELECT * FROM read_parquet('{src('feed_files')}')) TO '{tables}/feed_files.parquet'")
    con.execute(f"COPY (SELECT * FROM read_parquet('{src('feed_lines')}') WHERE file_id % 2 = 0) "
                f"TO '{tables}/feed_lines_a.parquet'")
    out = os.path.join(scratch_dir, "out")
    P.run_match_stream(spark, tables, out)
    first = P.match_stream_job(spark, tables, out).count()
    con.execute(f"COPY (SELECT * FROM read_parquet('{src('feed_lines')}') WHERE file_id % 2 = 1) "
                f"TO '{tables}/feed_lines_b.parquet'")
    again = P.match_stream_job(spark, tables, out)
    assert again.count() >= first
    assert_same(again, P.MATCH_STREAM_JOB_SQL, mid_dir)
    assert_same(P.stream_goal_report(spark, tables, out), P.STREAM_GOAL_REPORT_SQL, mid_dir)


def test_lines_wait_for_the_row_of_their_file(spark, mid_dir, scratch_dir):
    tables = os.path.join(scratch_dir, "tables")
    os.makedirs(os.path.join(tables, "feed_files.parquet"))
    con = duckdb.connect()

    def put(table, where, name):
        source = os.path.join(mid_dir, f"{table}.parquet")
        con.execute(f"COPY (SELECT * FROM read_parquet('{source}') WHERE {where}) TO '{tables}/{name}'")

    middle = con.execute(f"SELECT median(arrived_at) FROM read_parquet('{mid_dir}/feed_files.parquet')").fetchone()[0]
    put("feed_files", f"arrived_at < TIMESTAMP '{middle}'", "feed_files.parquet/a.parquet")
    put("feed_lines", "file_id % 2 = 0", "feed_lines_a.parquet")
    jobs = [(P.match_stream_job, P.MATCH_STREAM_JOB_SQL), (P.arrived_lines, FP.ARRIVED_LINES_SQL),
            (P.feed_to_warehouse_job, P.FEED_TO_WAREHOUSE_JOB_SQL)]
    folders = [os.path.join(scratch_dir, job.__name__) for job, _ in jobs]
    for (job, _), out in zip(jobs, folders):
        job(spark, tables, out).count()
    put("feed_files", f"arrived_at >= TIMESTAMP '{middle}'", "feed_files.parquet/b.parquet")
    put("feed_lines", "file_id % 2 = 1", "feed_lines_b.parquet")
    for (job, sql), out in zip(jobs, folders):
        assert_same(job(spark, tables, out), sql, mid_dir)


def test_large_watched_files_are_numbered_across_blocks(spark, scratch_dir):
    from touchline.streaming import feed_stream as S

    incoming = os.path.join(scratch_dir, "incoming")
    os.makedirs(incoming)
    for name in ("a.csv", "b.csv"):
        with open(os.path.join(incoming, name), "w", encoding="utf-8") as fh:
            fh.writelines(f"{name} {i}\n" for i in range(20_000))
    found = {}

    def collect(df, _epoch):
        rows = S.numbered_lines(df).select("path", "line_no", "value", "file_id").collect()
        found.update({(os.path.basename(r.path), r.line_no): r.value for r in rows})

    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        lines = S.watched_files_stream(spark, [incoming])
        (lines.writeStream.foreachBatch(collect).option("checkpointLocation", os.path.join(scratch_dir, "_c"))
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert found == {(name, i): f"{name} {i}" for name in ("a.csv", "b.csv") for i in range(20_000)}


def test_heavy_hitters_cover_every_team_above_share(spark, odd_dir, scratch_dir):
    _, rows = duckdb_rows("WITH" + FP.CLASSIFIED_CTE + """,
        s AS (SELECT home_team AS team FROM valid UNION ALL SELECT away_team FROM valid)
        SELECT team, count(*) / (SELECT count(*) FROM s) FROM s GROUP BY team""", odd_dir)
    exact = dict(rows)
    got = {r.team: r.est_share for r in P.approx_heavy_hitter_teams(spark, odd_dir, out_dir=scratch_dir).collect()}
    assert {t for t, s in exact.items() if s >= 0.01} <= set(got)
    assert all(exact[t] >= 0.009 and abs(got[t] - exact[t]) <= 0.001 for t in got)


def test_topic_goals_match_parsed_topic_lines(spark, odd_dir, scratch_dir):
    _, recs = duckdb_rows('SELECT topic, value FROM topic_records', odd_dir)
    decoded = []
    for i, (topic, value) in enumerate(recs):
        if topic != "match_messages":
            continue
        try:
            decoded.append((0, i, value.decode("utf-8")))
        except UnicodeDecodeError:
            continue
    con = duckdb.connect()
    con.register("frame", pd.DataFrame(decoded, columns=["file_id", "line_no", "value"]))
    con.execute("CREATE VIEW feed_lines AS SELECT * FROM frame")
    con.execute("CREATE VIEW feed_files AS SELECT 0 AS file_id, '' AS file_name, '' AS directory, "
                "TIMESTAMP '2020-01-01' AS arrived_at, 0 AS size_bytes")
    expected = sorted(con.execute(P.STREAM_RUNNING_TEAM_GOALS_SQL).fetchall())
    got = sorted(tuple(r) for r in P.topic_match_goals(spark, odd_dir, out_dir=scratch_dir).collect())
    assert got == expected


def test_watched_folder_source_feeds_the_batch_job(spark, scratch_dir):
    from touchline.streaming import feed_stream as S

    incoming = os.path.join(scratch_dir, "incoming")
    os.makedirs(incoming)
    # Made-up match files for the test, with a header, a padded line and a bad line.
    rows = ["date,home_team,away_team,home_score,away_score,tournament,city,country,neutral"]
    rows += [f"1901-01-{d:02d},Avalon,Borduria,30,1,Cup,Port,Avalon,FALSE" for d in (1, 2)]
    rows += ["1901-01-03, Avalon ,Borduria,NA,NA,Cup,Port,Avalon,", "1901-01-04,Avalon"]
    with open(os.path.join(incoming, "chunk_a.csv"), "w", encoding="utf-8") as fh:
        fh.write("\r\n".join(rows) + "\r\n")
    out = os.path.join(scratch_dir, "out")
    lines = S.watched_files_stream(spark, [incoming])
    S.start_match_stream(lines, S.numbered_lines, out, os.path.join(out, "_checkpoint"),
                         {"availableNow": True}).awaitTermination()
    log = S.read_results(spark, out, "batch_log").collect()
    assert [(r.header_lines, r.valid_lines, r.rejected_lines) for r in log] == [(1, 3, 1)]
    goals = {r.team: r.goals for r in S.read_results(spark, out, "goals").collect()}
    assert goals == {"Avalon": 60}
    assert [(r.line_no, r.value) for r in S.read_rejects(spark, out).collect()] == [(4, "1901-01-04,Avalon\r")]


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_first_arrivals_stream_equals_direct(spark, request, scratch_dir, which):
    tables_dir = request.getfixturevalue(which)
    got = P.stream_first_arrivals(spark, tables_dir, out_dir=scratch_dir)
    assert_same(got, FP.STREAM_FIRST_ARRIVALS_SQL, tables_dir)
    from touchline.streaming import feed_stream as S
    from touchline.sources.tables import feed_lines
    kept = S.first_arrival_lines(feed_lines(spark, tables_dir), got.select(got.first_file_id.alias("file_id")))
    assert_same(kept, """SELECT l.* FROM feed_lines l WHERE file_id IN (
        SELECT arg_min(file_id, (arrived_at, file_id)) FROM feed_files GROUP BY file_name)""", tables_dir)
