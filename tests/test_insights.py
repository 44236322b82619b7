"""Clean match table, ratings, trends, upsets, runs and audits against SQL, a dense solution and made-up cases."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from touchline.operators import periods, ratings
from touchline.operators.history import latest_rows
from touchline.sources.tables import SCHEMAS, match_results


def _matches(spark, rows: list[tuple]):
    """Made-up matches from (day, home, away, home_score, away_score[, loaded day])."""
    full = [(1, i, r[0] and dt.date(2000, 1, r[0]), r[1], r[2], r[3], r[4], "Cup", "Port", "Avalon", False,
             dt.datetime(2026, 1, r[5] if len(r) > 5 else 1)) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMAS["match_results"])


def test_ratings_of_three_teams(spark):
    # A beat B, B beat C, and C only drew with A: A has no loss and shares its rating equally.
    m = _matches(spark, [(1, "A", "B", 1, 0), (2, "C", "B", 0, 3), (3, "C", "A", 2, 2), (4, "A", "A", 1, 0)])
    found = {r.team: r.rating for r in ratings.strength_ratings(m).collect()}
    assert abs(sum(found.values()) - 1) < 1e-9
    # c = x, b = x + 0.85 c, a = x + 0.85 b with x = 0.05 + 0.85 a / 3
    a = np.linalg.solve([[1 - .85 / 3, -.85, 0], [-.85 / 3, 1, -.85], [-.85 / 3, 0, 1]], [.05] * 3)
    assert np.allclose([found["A"], found["B"], found["C"]], a, rtol=1e-4)
    assert ratings.strength_ratings(m.limit(0)).count() == 0


def test_date_ranges_equal_nested_loop_without_cross_join(spark, mid_dir):
    current = latest_rows(match_results(spark, mid_dir), ["match_date"]).where("match_date IS NOT NULL")
    days = [r[0] for r in current.select("match_date").distinct().orderBy("match_date").limit(60).collect()]
    wanted = [(a, b) for i, a in enumerate(days[::7]) for b in days[i::11]]
    ranges = spark.createDataFrame(wanted, "range_from DATE, range_to DATE")
    found = periods.in_date_ranges(current, ranges, "match_date")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    dates = [r[0] for r in current.select("match_date").where(F.col("match_date") <= max(days)).collect()]
    assert found.count() == sum(a <= d <= b for a, b in wanted for d in dates)
