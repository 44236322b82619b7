"""Export lines, the per-load log and the backfill job against their SQL statements."""

from __future__ import annotations

import functools
import glob
import os
from collections import Counter

import pytest

from oracle import assert_same, duckdb_rows
from touchline.plans import exports as P

WRITING = {"export_goal_lines", "export_tournament_lines", "export_host_lines", "batch_backfill_job"}

CASES = [
    (P.export_goal_lines, P.EXPORT_GOAL_LINES_SQL),
    (P.export_tournament_lines, P.EXPORT_TOURNAMENT_LINES_SQL),
    (P.export_host_lines, P.EXPORT_HOST_LINES_SQL),
    (P.batch_report_lines, P.BATCH_REPORT_LINES_SQL),
    (P.batch_backfill_job, P.BATCH_BACKFILL_JOB_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, scratch_dir, job, sql, which):
    tables_dir = request.getfixturevalue(which)
    if job.__name__ in WRITING:
        job = functools.partial(job, out_dir=scratch_dir)
    assert_same(job(spark, tables_dir), sql, tables_dir)


def test_rerun_replaces_and_adds_nothing(spark, odd_dir, scratch_dir):
    first = assert_same(P.batch_backfill_job(spark, odd_dir, out_dir=scratch_dir), P.BATCH_BACKFILL_JOB_SQL, odd_dir)
    second = assert_same(P.batch_backfill_job(spark, odd_dir, out_dir=scratch_dir), P.BATCH_BACKFILL_JOB_SQL, odd_dir)
    assert first == second
    lines_dir = os.path.join(scratch_dir, "lines")
    n1 = P.export_goal_lines(spark, odd_dir, out_dir=lines_dir).count()
    n2 = P.export_goal_lines(spark, odd_dir, out_dir=lines_dir).count()
    assert n1 == n2
    folders = glob.glob(os.path.join(lines_dir, "batch=*"))
    assert folders and all(os.path.basename(f).count("_") == 1 for f in folders)


@pytest.mark.parametrize("job,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_new_folder_holds_one_plain_file_per_load(spark, mid_dir, scratch_dir, job, sql):
    out = os.path.join(scratch_dir, "new")
    assert_same(job(spark, mid_dir, out_dir=out), sql, mid_dir)
    rows = duckdb_rows(sql, mid_dir)[1]
    expected = Counter((f"batch={chunk}_{loaded:%Y%m%dT%H%M%S%f}", line) for chunk, loaded, line in rows)
    stored = Counter()
    files = glob.glob(os.path.join(out, "batch=*", "*"), include_hidden=True)
    assert len(files) == len({load for load, _ in expected})
    for name in files:
        with open(name, encoding="utf-8", newline="\n") as lines:
            stored.update((os.path.basename(os.path.dirname(name)), line.rstrip("\n")) for line in lines)
    assert stored == expected
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
