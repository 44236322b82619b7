"""Result-file text lines in the format the warehouse loads, and their writer.

Formats (no header, UTF-8, quoted values with inner double quotes doubled):

- goals:        ``"FROM","TO",GOALS,"TEAM"``
- tournaments:  ``"FROM","TO",MATCHES,"TOURNAMENT"``
- hosts:        ``"FROM","TO",("CITY","COUNTRY"),MATCHES``
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from touchline.sinks.tables import is_folder, local_path, mark_complete, replace_batches


def quoted(c: Column | str) -> Column:
    """The text in double quotes, inner quotes doubled; NULL is written as an empty string."""
    col = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit('"'), F.replace(F.coalesce(col.cast("string"), F.lit("")), F.lit('"'), F.lit('""')),
                    F.lit('"'))


def day(c: str) -> Column:
    return F.date_format(F.col(c), "yyyy-MM-dd")


def measure_line(measure: str, name: str) -> Column:
    """``"FROM","TO",N,"NAME"`` for goals and tournaments."""
    return F.concat(quoted(day("from_date")), F.lit(","), quoted(day("to_date")), F.lit(","),
                    F.col(measure).cast("string"), F.lit(","), quoted(name))


def host_line() -> Column:
    """``"FROM","TO",("CITY","COUNTRY"),MATCHES``; a comma inside a name stays inside its quotes."""
    return F.concat(quoted(day("from_date")), F.lit(","), quoted(day("to_date")), F.lit(",("),
                    quoted("city"), F.lit(","), quoted("country"), F.lit("),"),
                    F.col("matches").cast("string"))


def load_folder(keys: Sequence[str]) -> Column:
    """A folder name for one batch, safe on any file system (``<chunk>_<load time>``)."""
    parts = []
    for k in keys:
        if k in ("loaded_at", "batch_start"):
            parts.append(F.date_format(F.col(k), "yyyyMMdd'T'HHmmssSSSSSS"))
        else:
            parts.append(F.col(k).cast("string"))
    return F.concat_ws("_", *parts)


def _write_files(rows: Iterator[Row], path: str) -> None:
    """Write rows that are sorted by ``batch`` as one text file per batch, below the local folder ``path``."""
    for batch, lines in groupby(rows, key=lambda r: r.batch):
        folder = os.path.join(path, f"batch={batch or '__HIVE_DEFAULT_PARTITION__'}")
        os.makedirs(folder, exist_ok=True)
        # Readers skip names with a leading dot; a task that runs twice replaces its file as a whole.
        unfinished = os.path.join(folder, f".{uuid.uuid4().hex}")
        with open(unfinished, "wb") as out:
            out.writelines(r.line + b"\n" for r in lines)
        os.replace(unfinished, os.path.join(folder, "part-00000.txt"))


def write_lines(lines: DataFrame, at_hand: DataFrame, keys: Sequence[str], path: str) -> None:
    """Write ``line`` as headerless UTF-8 text, one folder per batch.

    A rewrite replaces the folders of the batches ``at_hand``; those without any
    line left become empty. The folders of a new local ``path`` are written by the
    tasks themselves: Spark's writer starts several processes for each file there
    if Hadoop's native library is missing.
    """
    spark = lines.sparkSession
    batch = load_folder(keys).alias("batch")
    # A set number of tasks: the lines are few, but creating their many files takes time.
    tasks = 4 * spark.sparkContext.defaultParallelism
    dealt = lines.select("line", batch).repartition(tasks, "batch")
    local = local_path(spark, path)
    if local is None or is_folder(spark, path):
        replace_batches(dealt, path, ["batch"], at_hand.select(batch).distinct(), fmt="text")
        return
    dealt = dealt.select(F.col("line").cast("binary").alias("line"), "batch").sortWithinPartitions("batch")
    dealt.foreachPartition(lambda rows: _write_files(rows, local))
    mark_complete(spark, path)
