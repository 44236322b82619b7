"""Per-load analyses: DataFrame plans against their SQL statements, plus edge rows."""

from __future__ import annotations

import datetime as dt

import pytest

from oracle import assert_same
from touchline.operators import loads as L
from touchline.plans import loads as P
from touchline.sources.tables import SCHEMAS, MATCH_RESULTS

CASES = [
    (P.team_score_rows, P.TEAM_SCORE_ROWS_SQL),
    (P.load_team_goals, P.LOAD_TEAM_GOALS_SQL),
    (P.load_tournament_counts, P.LOAD_TOURNAMENT_COUNTS_SQL),
    (P.load_host_counts, P.LOAD_HOST_COUNTS_SQL),
    (P.high_scoring_teams, P.HIGH_SCORING_TEAMS_SQL),
    (P.frequent_hosts, P.FREQUENT_HOSTS_SQL),
    (P.goal_leaderboard, P.GOAL_LEADERBOARD_SQL),
    (P.tournament_leaderboard, P.TOURNAMENT_LEADERBOARD_SQL),
    (P.load_top_ten, P.LOAD_TOP_TEN_SQL),
    (P.load_top_hosts, P.LOAD_TOP_HOSTS_SQL),
    (P.tournament_share_by_load, P.TOURNAMENT_SHARE_BY_LOAD_SQL),
    (P.team_goal_statistics, P.TEAM_GOAL_STATISTICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), sql, tables_dir)


T0 = dt.datetime(2026, 1, 1, 10, 0, 0)
T1 = dt.datetime(2026, 1, 2, 10, 0, 0)


def _row(chunk, line, day, home, away, hs, as_, tour="Cup", city="Port", country="Avalon", at=T0):
    return (chunk, line, day, home, away, hs, as_, tour, city, country, False, at)


def _frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS[MATCH_RESULTS])


def test_threshold_is_strict_and_both_sides_count(spark):
    d = dt.date(1901, 1, 1)
    rows = [
        _row(1, 1, d, "Avalon", "Borduria", 30, 0),
        _row(1, 2, d, "Borduria", "Avalon", 50, 21),   # Avalon 30 + 21 = 51, Borduria 50
        _row(1, 3, dt.date(1901, 1, 9), " Curaçao\t", "Dorne", 41, None),
        _row(1, 4, None, "Dorne", "Curaçao", None, None),
    ]
    out = L.goal_leaderboard(_frame(spark, rows)).collect()
    assert [(r.team, r.goals, r.position) for r in out] == [("Avalon", 51, 1)]
    assert (out[0].from_date, out[0].to_date) == (d, dt.date(1901, 1, 9))


def test_totals_restart_per_load_and_copies_count(spark):
    d = dt.date(1950, 5, 5)
    rows = [_row(1, 1, d, "Avalon", "Borduria", 30, 0)] * 2 + [_row(1, 1, d, "Avalon", "Borduria", 30, 0, at=T1)]
    out = {(r.loaded_at, r.team): (r.goals, r.matches) for r in L.team_totals(_frame(spark, rows)).collect()}
    assert out[(T0, "Avalon")] == (60, 2)
    assert out[(T1, "Avalon")] == (30, 1)
    assert out[(T0, "Borduria")] == (0, 2)


def test_host_groups_keep_null_city_and_two_countries(spark):
    d = dt.date(1960, 1, 1)
    rows = [
        _row(1, 1, d, "A", "B", 1, 1, city="Port", country="Avalon"),
        _row(1, 2, d, "A", "B", 1, 1, city="Port ", country="Avalonia"),
        _row(1, 3, d, "A", "B", 1, 1, city=None, country="Avalon"),
        _row(1, 4, d, "A", "B", 1, 1, city=None, country="Avalon"),
    ]
    out = {(r.city, r.country): r.matches for r in L.host_totals(_frame(spark, rows)).collect()}
    assert out == {("Port", "Avalon"): 1, ("Port", "Avalonia"): 1, (None, "Avalon"): 2}


def test_top_ten_keeps_ten_per_section(spark):
    d = dt.date(1970, 1, 1)
    rows = [_row(1, i, d, f"T{i:02d}", "X", 60, 0, tour=f"Cup{i:02d}") for i in range(15)]
    out = L.top_ten(_frame(spark, rows)).collect()
    goals = sorted((r.position, r.name) for r in out if r.section == "goals")
    assert [p for p, _ in goals] == list(range(1, 11))
    assert goals[0][1] == "T00"
    assert sum(1 for r in out if r.section == "tournaments") == 10
