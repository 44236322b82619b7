"""Whole-history jobs, filters, estimates and writers against SQL statements of the same results."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import pytest

from oracle import assert_same, duckdb_rows
from touchline.operators import ordered
from touchline.plans import history as P

CASES = [
    (P.all_time_top_scorers, P.ALL_TIME_TOP_SCORERS_SQL),
    (P.top_host_cities, P.TOP_HOST_CITIES_SQL),
    (P.top_host_countries, P.TOP_HOST_COUNTRIES_SQL),
    (P.tournament_share_by_decade, P.TOURNAMENT_SHARE_BY_DECADE_SQL),
    (P.host_country_names, P.HOST_COUNTRY_NAMES_SQL),
    (P.team_goals_by_decade, P.TEAM_GOALS_BY_DECADE_SQL),
    (P.goals_per_match_by_tournament, P.GOALS_PER_MATCH_BY_TOURNAMENT_SQL),
    (P.neutral_share_by_decade, P.NEUTRAL_SHARE_BY_DECADE_SQL),
    (P.team_records, P.TEAM_RECORDS_SQL),
    (P.head_to_head_records, P.HEAD_TO_HEAD_RECORDS_SQL),
    (P.tournament_span, P.TOURNAMENT_SPAN_SQL),
    (P.duplicate_matches, P.DUPLICATE_MATCHES_SQL),
    (P.matches_in_date_range, P.MATCHES_IN_DATE_RANGE_SQL),
    (P.matches_in_tournaments, P.MATCHES_IN_TOURNAMENTS_SQL),
    (P.matches_of_teams, P.MATCHES_OF_TEAMS_SQL),
    (P.team_name_variants, P.TEAM_NAME_VARIANTS_SQL),
    (P.late_loads, P.LATE_LOADS_SQL),
    (P.team_form, P.TEAM_FORM_SQL),
    (P.host_advantage_by_decade, P.HOST_ADVANTAGE_BY_DECADE_SQL),
    (P.match_summary_cube, P.MATCH_SUMMARY_CUBE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), sql, tables_dir)


def test_upsert_is_replay_safe(spark, odd_dir, scratch_dir):
    first = P.match_table_upsert(spark, odd_dir, out_dir=scratch_dir)
    assert_same(first, P.MATCH_TABLE_UPSERT_SQL, odd_dir)
    again = P.match_table_upsert(spark, odd_dir, out_dir=scratch_dir)
    assert_same(again, P.MATCH_TABLE_UPSERT_SQL, odd_dir)


def test_split_history_ranks_and_files(spark, mid_dir, scratch_dir):
    out = P.split_history(spark, mid_dir, out_dir=scratch_dir)
    n = assert_same(out, P.SPLIT_HISTORY_SQL, mid_dir)
    folders = sorted(glob.glob(os.path.join(scratch_dir, "files", "chunk=*")))
    assert len(folders) == math.ceil(n / 1000)
    first = glob.glob(os.path.join(folders[0], "*.csv"))
    assert len(first) == 1
    with open(first[0], encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == ",".join(P.SPLIT_HEADER)
    assert len(lines) == 1001


@pytest.fixture()
def many_slices(spark):
    """Keep every shuffle partition, so that small inputs spread over several slices."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def test_global_rank_across_slices(spark, many_slices):
    df = spark.range(0, 5000).selectExpr("id", "(id * 7919) % 5000 AS k")
    ranked = ordered.global_rank(df, ["k"]).collect()
    assert sorted((r.k, r["rank"]) for r in ranked) == [(k, k + 1) for k in range(5000)]


def test_previous_row_and_max_before_across_slices(spark, many_slices):
    rows = [("a" if i % 3 else "b", i * 2, (i * 37) % 101) for i in range(400)]
    df = spark.createDataFrame(rows, "g STRING, o INT, v INT")
    prev = {(r.g, r.o): r.prev_v for r in ordered.previous_row(df, ["g"], ["o"], ["v"]).collect()}
    mx = {(r.g, r.o): r.mx for r in ordered.max_before(df, ["g"], "o", "v", "mx").collect()}
    for g in ("a", "b"):
        seq = sorted((o, v) for gg, o, v in rows if gg == g)
        for i, (o, v) in enumerate(seq):
            assert prev[(g, o)] == (seq[i - 1][1] if i else None)
            assert mx[(g, o)] == (max(x for _, x in seq[:i]) if i else None)


def _exact(sql, tables_dir):
    return dict(duckdb_rows(sql, tables_dir)[1])


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_estimates_within_bounds(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    t = "' ' || chr(9)"
    teams = _exact(f"""SELECT CAST(floor(year(match_date)/10)*10 AS INT), count(DISTINCT team) FROM (
        SELECT match_date, trim(home_team, {t}) AS team FROM match_results UNION ALL
        SELECT match_date, trim(away_team, {t}) FROM match_results) WHERE match_date IS NOT NULL GROUP BY 1""",
                   tables_dir)
    est = {r.decade: r.est_teams for r in P.approx_distinct_teams_by_decade(spark, tables_dir).collect()}
    assert est.keys() == teams.keys()
    assert all(abs(est[k] - v) <= 0.05 * v for k, v in teams.items())
    cities = _exact(f"""SELECT trim(country, {t}), count(DISTINCT trim(city, {t})) FROM match_results
        WHERE city IS NOT NULL GROUP BY 1""", tables_dir)
    est = {r.country: r.est_cities for r in P.approx_distinct_hosts_by_country(spark, tables_dir).collect()}
    assert est.keys() == cities.keys()
    assert all(abs(est[k] - v) <= 0.05 * v for k, v in cities.items())


def test_quantiles_within_rank_error(spark, odd_dir):
    t = "' ' || chr(9)"
    _, rows = duckdb_rows(f"""SELECT trim(tournament, {t}), list(home_score + away_score ORDER BY home_score + away_score)
        FROM match_results WHERE home_score IS NOT NULL AND away_score IS NOT NULL GROUP BY 1""", odd_dir)
    sorted_totals = dict(rows)
    out = P.approx_goal_quantiles_by_tournament(spark, odd_dir).collect()
    assert {r.tournament for r in out} == set(sorted_totals)
    for r in out:
        values = sorted_totals[r.tournament]
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.median), (0.9, r.p90)):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert got in values[lo - 1:hi], (r.tournament, q, got)


def test_filters_keep_odd_rows(spark):
    rows = [
        (1, 1, dt.date(1990, 1, 1), " Avalon", "Borduria", 1, 1, "Friendly ", "C", "X", None, dt.datetime(2026, 1, 1)),
        (1, 2, dt.date(1999, 12, 31), "Avalon", "Avalon", 1, 1, "FRIENDLY", "C", "X", None, dt.datetime(2026, 1, 1)),
        (1, 3, None, "Borduria", "Avalon", 1, 1, "Friendly", "C", "X", None, dt.datetime(2026, 1, 1)),
    ]
    from touchline.operators import filters
    from touchline.sources.tables import SCHEMAS
    m = spark.createDataFrame(rows, SCHEMAS["match_results"])
    assert filters.in_date_range(m, "1990-01-01", "1999-12-31").count() == 2
    assert sorted(r.line_no for r in filters.in_tournaments(m, ["Friendly"]).collect()) == [1, 3]
    sides = sorted((r.line_no, r.side) for r in filters.of_teams(m, filters.teams_frame(spark, ["Avalon"])).collect())
    assert sides == [(1, "home"), (2, "away"), (2, "home"), (3, "away")]


def test_sketch_path_within_bounds(spark):
    from touchline.operators.approx import distinct_estimate
    df = spark.range(0, 60000).selectExpr("id % 3 AS g", "CAST(id % 20011 AS STRING) AS v")
    out = {r.g: (r.rows, r.est) for r in distinct_estimate(df, ["g"], "v", "est").collect()}
    for g, (rows, est) in out.items():
        exact = len({i % 20011 for i in range(g, 60000, 3)})
        assert rows == 20000
        assert abs(est - exact) <= 0.05 * exact


def test_distinct_estimate_counts_small_groups_empty_text_and_no_nulls(spark):
    from touchline.operators.approx import distinct_estimate
    df = spark.createDataFrame([("a", ""), ("a", "x"), ("a", "x"), ("a", None), ("b", None)], "g STRING, v STRING")
    assert {r.g: (r.rows, round(r.est)) for r in distinct_estimate(df, ["g"], "v", "est").collect()} == {
        "a": (4, 2), "b": (1, 0)}


def _matches(spark, rows):
    """Made-up matches: (line_no, date, home, away, home score, away score, neutral)."""
    return spark.createDataFrame(
        [(1, n, dt.date.fromisoformat(d) if d else None, h, a, hs, as_, neutral) for n, d, h, a, hs, as_, neutral in rows],
        "chunk_id BIGINT, line_no INT, match_date DATE, home_team STRING, away_team STRING, home_score INT, "
        "away_score INT, neutral BOOLEAN")


def test_team_form_worked_out_by_hand(spark, many_slices):
    from touchline.operators.history import team_form
    rows = [(n, f"1990-01-{n:02d}", "Avalon", "Lyonesse", n % 3, 1, False) for n in range(1, 13)]
    rows.append((13, None, "Avalon", "Lyonesse", 9, 9, False))
    # Blocks of four rows, so that most windows of three reach over a border.
    form = {(r.line_no, r.side): tuple(r)[5:] for r in team_form(_matches(spark, rows), last=3, block_rows=4).collect()}
    assert len(form) == 24
    assert form[1, "home"] == (1, 0, 1, 0, 1, 1)
    assert form[2, "home"] == (2, 1, 1, 0, 3, 2)
    for n in range(3, 13):  # any three matches in a row hold one win, one draw and one loss
        assert form[n, "home"] == (3, 1, 1, 1, 3, 3) == form[n, "away"]


def test_host_advantage_worked_out_by_hand(spark):
    from touchline.operators.history import host_advantage
    rows = [(1, "1989-12-31", "A", "B", 2, 1, False), (2, "1990-01-01", "A", "B", 1, 1, False),
            (3, "1999-01-01", "A", "B", 3, 1, False), (4, "1995-01-01", "A", "B", 0, 1, True),
            (5, "1995-01-01", "A", "B", 5, 1, None)]
    assert sorted(tuple(r) for r in host_advantage(_matches(spark, rows)).collect()) == [
        (1980, 1, 1, 1.0, 0, 0, None), (1990, 2, 1, 0.5, 1, 0, 0.0)]
