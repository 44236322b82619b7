"""What is stored: a folder per run, or lasting results that a rerun replaces, and tables by name."""

from __future__ import annotations

import glob
import os
import time

import duckdb
import pytest

from touchline.functions.csvline import record_fields
from touchline.plans import exports, feed, history, streams, warehouse
from touchline.sinks.tables import SLICES, replace_batches


@pytest.fixture()
def tables(spark, mid_dir, scratch_dir):
    """Tables that a test may replace: ``put(name, sql)`` writes one from a query over the stored one."""
    def put(name: str, sql: str = "SELECT * FROM t") -> None:
        source = os.path.join(mid_dir, f"{name}.parquet")
        duckdb.sql(f"COPY (WITH t AS (SELECT * FROM '{source}') {sql}) TO '{scratch_dir}/{name}.parquet'")
        spark.catalog.refreshByPath(scratch_dir)
    return scratch_dir, put


def test_export_forgets_loads_without_goals(spark, tables):
    folder, put = tables
    put("match_results")
    assert exports.export_goal_lines(spark, folder).count() > 0
    put("match_results", "SELECT * REPLACE (0 AS home_score, 0 AS away_score) FROM t")
    assert exports.export_goal_lines(spark, folder).count() == 0


def test_rejects_and_stream_follow_replaced_lines(spark, tables):
    folder, put = tables
    put("feed_files")
    put("feed_lines", "SELECT * FROM t WHERE file_id % 4 = 0")
    few = feed.feed_rejects(spark, folder).count()
    few_lines = streams.match_stream_job(spark, folder).selectExpr("sum(valid_lines)").first()[0]
    put("feed_lines", "SELECT * FROM t WHERE file_id % 4 < 2")
    more = feed.feed_rejects(spark, folder)
    assert more.count() > few
    assert streams.match_stream_job(spark, folder).selectExpr("sum(valid_lines)").first()[0] > few_lines
    put("feed_lines", "SELECT * FROM t WHERE file_id % 4 = 0")
    assert feed.feed_rejects(spark, folder).count() == few


def test_earlier_result_stays_readable(spark, mid_dir):
    first = warehouse.load_goal_results(spark, mid_dir)
    second = warehouse.load_goal_results(spark, mid_dir)
    assert first.count() == second.count() > 0


STORING = [
    (exports.export_goal_lines, "text"), (exports.export_tournament_lines, "text"), (exports.export_host_lines, "text"),
    (exports.batch_backfill_job, "parquet"), (feed.file_goal_report, "parquet"), (warehouse.goal_cells, "parquet"),
    (warehouse.load_goal_results, "parquet"), (warehouse.load_tournament_results, "parquet"),
    (warehouse.load_host_results, "parquet"),
    (history.match_summary_cube, "parquet"),
]


@pytest.mark.parametrize("job,fmt", STORING, ids=[job.__name__ for job, _ in STORING])
def test_rerun_replaces_what_is_stored(spark, mid_dir, scratch_dir, job, fmt):
    def stored() -> int:
        return spark.read.format(fmt).load(out).count()

    out = os.path.join(scratch_dir, "out")
    first = sorted(map(str, job(spark, mid_dir, out_dir=out).collect()))
    rows = stored()
    again = sorted(map(str, job(spark, mid_dir, out_dir=out).collect()))
    assert again == first
    assert stored() == rows > 0


def test_rerun_replaces_its_own_loads_only(spark, tables, scratch_dir):
    folder, put = tables
    out = os.path.join(scratch_dir, "out")
    put("match_results", "SELECT * FROM t WHERE chunk_id % 2 = 0")
    even = exports.export_goal_lines(spark, folder, out_dir=out)
    even_rows = {tuple(r) for r in even.collect()}
    put("match_results", "SELECT * FROM t WHERE chunk_id % 2 = 1")
    both = {tuple(r) for r in exports.export_goal_lines(spark, folder, out_dir=out).collect()}
    assert {r for r in both if r[0] % 2 == 0} == even_rows != both
    # The odd loads come again, now without goals.
    put("match_results", "SELECT * REPLACE (0 AS home_score, 0 AS away_score) FROM t WHERE chunk_id % 2 = 1")
    assert {tuple(r) for r in exports.export_goal_lines(spark, folder, out_dir=out).collect()} == even_rows


def test_rejects_of_a_mended_file_disappear(spark, tables, scratch_dir):
    folder, put = tables
    out = os.path.join(scratch_dir, "out")
    # A made-up broken line in one of the files.
    put("result_lines", "SELECT * FROM t UNION ALL SELECT min(file_name), 99999, 'broken' FROM t")
    for _ in range(2):
        assert [r.value for r in warehouse.result_line_rejects(spark, folder, out_dir=out).collect()] == ["broken"]
    put("result_lines")
    assert warehouse.result_line_rejects(spark, folder, out_dir=out).isEmpty()


def test_files_with_odd_names_are_replaced(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    names = ["a b/goals.txt", "c%2F:d=é.txt", None]
    first = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "v INT, file STRING")
    replace_batches(first, out, ["file"])
    replace_batches(first.where("v = 3"), out, ["file"], first.where("v <> 1").select("file"))
    assert [tuple(r) for r in spark.read.schema("v INT, file STRING").parquet(out).collect()] == [(1, names[1])]


def test_results_can_be_queried_by_name(spark, small_dir, mid_dir, scratch_dir):
    jobs = {"goal_results": warehouse.load_goal_results, "tournament_results": warehouse.load_tournament_results,
            "host_results": warehouse.load_host_results, "match_summary": history.match_summary_cube}
    for tables_dir in (small_dir, mid_dir, mid_dir):
        for name, job in jobs.items():
            rows = job(spark, tables_dir, out_dir=os.path.join(scratch_dir, name))
            named = spark.table(f"touchline.{name}").select(rows.columns)
            assert named.exceptAll(rows).isEmpty() and rows.exceptAll(named).isEmpty() and not rows.isEmpty()
    exports.batch_backfill_job(spark, small_dir)
    assert spark.sql("SELECT count(*) FROM touchline.load_results WHERE kept AND section = 'goals'").first()[0] > 0


def test_lines_that_do_not_load_are_set_aside(spark, mid_dir, scratch_dir):
    loaded = warehouse.load_goal_results(spark, mid_dir, out_dir=scratch_dir).count()
    stored = spark.read.parquet(scratch_dir)
    total = warehouse.result_lines(spark, mid_dir).where("file_name LIKE '%goals.txt'").count()
    assert stored.where("loaded = 'true'").count() == loaded
    assert stored.where("loaded = 'false' AND value IS NOT NULL").count() == total - loaded


def test_backfill_keeps_results_beside_totals(spark, mid_dir, scratch_dir):
    kept = exports.batch_backfill_job(spark, mid_dir, out_dir=scratch_dir).count()
    stored = spark.read.parquet(scratch_dir)
    assert stored.where("kept").count() == kept < stored.count()


def test_padded_bad_lines_fail_fast(spark):
    pad = " " * 40
    # Made-up lines: one field too many, and a quote that is never closed.
    lines = [f"{pad},{pad}".join(["x"] * 10), f"{pad},{pad}".join(['"x'] + ["y"] * 8), ",".join([f"{pad}z{pad}"] * 9)]
    df = spark.createDataFrame([(v,) for v in lines], "value STRING")
    start = time.monotonic()
    found = [r[0] for r in df.select(record_fields(df.value, 9)).collect()]
    assert found == [None, None, ["z"] * 9]
    assert time.monotonic() - start < 20


MANY = "SELECT t.* REPLACE ({key} + copy * 1000000 AS {key}) FROM t, range(4) r(copy)"


def test_cells_of_many_loads_share_folders(spark, tables):
    folder, put = tables
    out = os.path.join(folder, "out")
    put("match_results", MANY.format(key="chunk_id"))
    first = {tuple(r) for r in warehouse.goal_cells(spark, folder, out_dir=out).collect()}
    stored = spark.read.parquet(out)
    rows = stored.count()
    assert stored.select("load").distinct().count() > SLICES >= len(glob.glob(f"{out}/*=*"))
    # One load comes again without goals: its cells go, those of all other loads stay.
    gone = stored.select("chunk_id", "loaded_at", "load").first()
    put("match_results", f"SELECT * REPLACE (0 AS home_score, 0 AS away_score, {gone.chunk_id} AS chunk_id, "
                         f"TIMESTAMP '{gone.loaded_at}' AS loaded_at) FROM t LIMIT 100")
    own = stored.where(stored.load == gone.load).count()
    warehouse.goal_cells(spark, folder, out_dir=out)
    left = spark.read.parquet(out)
    assert left.where(left.load == gone.load).isEmpty() and left.count() == rows - own
    put("match_results", MANY.format(key="chunk_id"))
    assert {tuple(r) for r in warehouse.goal_cells(spark, folder, out_dir=out).collect()} == first


def test_backfill_of_many_loads_shares_folders(spark, tables):
    folder, put = tables
    out = os.path.join(folder, "out")
    put("match_results", MANY.format(key="chunk_id"))
    first = {tuple(r) for r in exports.batch_backfill_job(spark, folder, out_dir=out).collect()}
    stored = spark.read.parquet(out)
    assert stored.select("load").distinct().count() > SLICES >= len(glob.glob(f"{out}/section=hosts/*=*"))
    # One load comes again with a single match: its rows are replaced, those of all other loads stay.
    chunk, loaded = stored.select("chunk_id", "loaded_at").first()
    put("match_results", f"SELECT * REPLACE ({chunk} AS chunk_id, TIMESTAMP '{loaded}' AS loaded_at) FROM t LIMIT 1")
    left = {tuple(r) for r in exports.batch_backfill_job(spark, folder, out_dir=out).collect()}
    others = {r for r in first if r[:2] != (chunk, loaded)}
    assert others < left and [r[2] for r in left - others] == ["tournaments"]


def test_reports_of_many_files_share_folders(spark, tables):
    folder, put = tables
    out = os.path.join(folder, "out")
    for name in ("feed_files", "feed_lines"):
        put(name, MANY.format(key="file_id"))
    first = {tuple(r) for r in feed.file_goal_report(spark, folder, out_dir=out).collect()}
    assert len({r[0] for r in first}) > SLICES >= len(glob.glob(f"{out}/*=*"))
    # One file is read again without its lines: its results go, those of all other files stay.
    gone = min(r[0] for r in first)
    put("feed_files", f"SELECT * FROM t WHERE file_id = {gone}")
    put("feed_lines", "SELECT * FROM t LIMIT 0")
    left = {tuple(r) for r in feed.file_goal_report(spark, folder, out_dir=out).collect()}
    assert left == {r for r in first if r[0] != gone}


def test_lines_of_one_small_file_are_parsed_on_all_cores(spark, mid_dir):
    assert feed.parse_match_lines(spark, mid_dir).rdd.getNumPartitions() > 1
