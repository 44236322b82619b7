"""Edge scenarios of the per-batch job on small made-up arrivals."""

from __future__ import annotations

import datetime as dt

from touchline.operators import feed, loads as L

HEADER = "date,home_team,away_team,home_score,away_score,tournament,city,country,neutral"
T0 = dt.datetime(2026, 5, 1, 8, 0, 1)


def _arrivals(spark, files):
    """``files``: list of (file_id, seconds after T0, [lines])."""
    rows = [(fid, i, line, T0 + dt.timedelta(seconds=sec))
            for fid, sec, lines in files for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_id BIGINT, line_no INT, value STRING, arrived_at TIMESTAMP_NTZ")
    return df.withColumn("batch_start", feed.interval_start("arrived_at", feed.BATCH_SECONDS))


def _match(day, home="Avalon", away="Borduria", hs=1, as_=0):
    return f"{day},{home},{away},{hs},{as_},Cup,Port,Avalon,FALSE"


def test_two_files_with_headers_form_one_batch(spark):
    lines = _arrivals(spark, [(1, 0, [HEADER, _match("1901-01-01")]), (2, 5, [HEADER, _match("1901-01-02")])])
    log = feed.status_counts(feed.classify(lines), ["batch_start"]).collect()
    assert [(r.header_lines, r.valid_lines, r.rejected_lines) for r in log] == [(2, 2, 0)]
    assert (log[0].from_date, log[0].to_date) == (dt.date(1901, 1, 1), dt.date(1901, 1, 2))


def test_header_only_file_gives_no_results(spark):
    lines = _arrivals(spark, [(1, 0, [HEADER])])
    valid = feed.valid_matches(feed.classify(lines))
    assert L.goal_leaderboard(valid, ("batch_start",)).count() == 0
    assert L.tournament_leaderboard(valid, ("batch_start",)).count() == 0


def test_unsorted_file_period_is_min_and_max(spark):
    lines = _arrivals(spark, [(1, 0, [_match("1903-01-01"), _match("1901-01-01"), _match("1902-01-01")])])
    valid = feed.valid_matches(feed.classify(lines))
    board = L.tournament_leaderboard(valid, ("batch_start",)).collect()
    assert (board[0].from_date, board[0].to_date) == (dt.date(1901, 1, 1), dt.date(1903, 1, 1))
    positional = feed.positional_periods(valid).collect()
    assert (positional[0].first_date, positional[0].last_date) == (dt.date(1903, 1, 1), dt.date(1902, 1, 1))


def test_shared_date_across_batches_counts_once_each(spark):
    lines = _arrivals(spark, [(1, 0, [_match("1901-01-01", hs=30)]), (2, 40, [_match("1901-01-01", hs=30)])])
    valid = feed.valid_matches(feed.classify(lines))
    totals = L.team_totals(valid, ("batch_start",)).where("team = 'Avalon'").collect()
    assert sorted(r.goals for r in totals) == [30, 30]
