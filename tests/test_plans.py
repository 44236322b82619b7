"""Plan shape and invariants: single scans, no Python in hot paths, sums that must agree."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from touchline.operators import loads as L
from touchline.plans import feed, history, loads
from touchline.sources.tables import match_results


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [loads.goal_leaderboard, loads.tournament_leaderboard, loads.load_top_ten,
                                 history.all_time_top_scorers, feed.parse_match_lines])
def test_one_scan_no_python_no_global_window(spark, mid_dir, job):
    plan = _plan(job(spark, mid_dir))
    assert len(re.findall(r"FileScan parquet", plan)) == 1
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    for spec in re.findall(r"windowspecdefinition\(([^)]*)", plan):
        # every window over match rows is partitioned (top-k positions run over k rows only)
        assert spec.split(",")[0].strip().startswith(("chunk_id", "batch_start", "file_id", "goals", "matches"))


def test_filters_reach_the_scan(spark, mid_dir):
    plan = _plan(history.matches_in_date_range(spark, mid_dir))
    assert "PushedFilters: [IsNotNull(match_date), GreaterThanOrEqual(match_date" in plan


def test_team_goals_sum_to_scores_and_counts_to_rows(spark, odd_dir):
    m = match_results(spark, odd_dir)
    scores = m.agg(F.coalesce(F.sum("home_score"), F.lit(0)) + F.coalesce(F.sum("away_score"), F.lit(0))).first()[0]
    assert L.team_totals(m).agg(F.sum("goals")).first()[0] == scores
    rows = m.count()
    assert L.tournament_totals(m).agg(F.sum("matches")).first()[0] == rows
    assert L.host_totals(m).agg(F.sum("matches")).first()[0] == rows
    assert L.team_totals(m).agg(F.sum("matches")).first()[0] == 2 * rows


def test_hot_team_is_combined_before_the_shuffle(spark):
    # Made-up skewed rows: one team plays in a third of all matches.
    import datetime as dt
    from touchline.sources.tables import SCHEMAS
    rows = [(1, i, dt.date(1950, 1, 1), "Avalon" if i % 3 == 0 else f"T{i % 50}", f"U{i % 40}", 1, 0,
             "Cup", "Port", "Avalon", False, dt.datetime(2026, 1, 1)) for i in range(3000)]
    m = spark.createDataFrame(rows, SCHEMAS["match_results"])
    plan = _plan(L.goal_leaderboard(m))
    partial = plan.index("partial_sum")
    assert plan.rfind("Exchange hashpartitioning(chunk_id", 0, partial) != -1
    out = {r.team: r.goals for r in L.team_totals(m).collect()}
    assert out["Avalon"] == 1000
