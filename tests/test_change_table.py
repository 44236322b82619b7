"""Tables made of one part per micro-batch: merged parts keep every row, and few parts are read."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from touchline.plans import streams
from touchline.sources.tables import SCHEMAS
from touchline.streaming import change_table
from touchline.streaming import feed_stream as S


def test_parts_stay_few_and_every_earlier_state_readable(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(change_table, "FANOUT", 3)
    table = S.state_table(os.path.join(scratch_dir, "t"), "team STRING, goals BIGINT")
    states, now = [{}], {}
    for epoch in range(30):
        changed = {f"T{epoch % 4}": epoch, "all": 2 * epoch}
        now = now | changed
        states.append(now)
        rows = spark.createDataFrame(list(changed.items()), "team STRING, goals BIGINT").coalesce(1)
        for _ in range(1 + (epoch == 26)):  # One micro-batch is tried twice, after its parts were merged.
            table.add(rows.withColumn("epoch", F.lit(epoch).cast("long")), epoch)
    for before, state in enumerate(states):
        if before % 5 == 0 or before > 25:
            assert {r.team: r.goals for r in table.read(spark, before).collect()} == state
    assert table.length(spark) == 30
    # 30 is 27 + 3.
    assert len(table._parts(spark, None)[0]) == 2


def _file(file_id: int, name: str, second: int) -> str:
    return f"({file_id}L, '{name}', 'in/', TIMESTAMP_NTZ '2026-01-01 00:00:{second:02d}', 1L)"


def test_late_arrival_rows_change_no_total(spark, scratch_dir):
    tables = os.path.join(scratch_dir, "tables")

    def put(table: str, rows: str) -> None:
        names = ", ".join(c.split()[0] for c in SCHEMAS[table].split(", "))
        spark.sql(f"SELECT * FROM VALUES {rows} AS t({names})").coalesce(1).write.mode("append").parquet(
            f"{tables}/{table}.parquet")

    def totals() -> dict:
        rows = streams.feed_to_warehouse_job(spark, tables, out_dir=os.path.join(scratch_dir, "out")).collect()
        return {(r.section, r.name): r.measure for r in rows}

    # Made-up matches: file 2 is a later copy of file 1, but its row and lines turn up first.
    line = "1950-01-01,{},Borduria,{},1,Cup,Port,Avalon,FALSE"
    put("feed_lines", f"(2L, 0, '{line.format('Avalon', 3)}'), (3L, 0, '{line.format('Syldavia', 2)}')")
    put("feed_files", ", ".join([_file(2, "a.csv", 30), _file(3, "b.csv", 31)]))
    assert totals()[("tournaments", "Cup")] == 2
    put("feed_lines", f"(1L, 0, '{line.format('Cascara', 5)}')")
    assert totals()[("tournaments", "Cup")] == 2
    put("feed_files", _file(1, "a.csv", 10))
    expected = {("goals", "Cascara"): 5, ("goals", "Syldavia"): 2, ("goals", "Borduria"): 2,
                ("tournaments", "Cup"): 2, ("hosts", "Port"): 2}
    assert totals() == expected
    # Another copy, and a run without anything new.
    put("feed_lines", f"(4L, 0, '{line.format('Cascara', 5)}')")
    put("feed_files", _file(4, "a.csv", 50))
    assert totals() == totals() == expected
    kept = S.read_warehouse_matches(spark, os.path.join(scratch_dir, "out")).select("file_id").collect()
    assert sorted(r.file_id for r in kept) == [1, 3]
