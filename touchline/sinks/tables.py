"""Replay-safe table writes under the session's shared work folder.

Jobs write below ``spark.checkpoint.dir`` (the shared folder a cluster names for
checkpoints), in a new folder per run, unless the caller passes a folder. A
folder that is passed holds the job's lasting results: a rerun replaces what it
computes anew, batch by batch, and leaves other batches alone. Merged tables are
written as numbered versions. Result tables can also be queried by name, as
``touchline.<table>``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DATABASE = "touchline"
# Folders that the batches of one table share.
SLICES = 32


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; below its warehouse folder when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def _run_name() -> str:
    """Unique, and sorts by time."""
    return f"run-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A new folder for one run of a job whose output adds up, below ``out_dir`` if given."""
    return f"{(out_dir or f'{work_root(spark)}/touchline/{job}').rstrip('/')}/{_run_name()}"


def state_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """The folder of a job's lasting results or state: ``out_dir``, or a new one for this run alone."""
    return out_dir.rstrip("/") if out_dir else run_dir(spark, job)


def written(df: DataFrame, what: str) -> DataFrame:
    """Write ``df`` once to a new folder and read it back, which cuts its lineage and tells Spark its size."""
    path = run_dir(df.sparkSession, what)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has finished; Spark then leaves a marker there."""
    hpath, fs = _hadoop_path(spark, f"{path}/_SUCCESS")
    return fs.exists(hpath)


def mark_complete(spark: SparkSession, path: str) -> None:
    """Leave the marker of a finished write at ``path``, which is created if nothing was written."""
    hpath, fs = _hadoop_path(spark, f"{path}/_SUCCESS")
    fs.create(hpath).close()


def local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as files on this machine or a shared mount are opened; None in any other store."""
    hpath, fs = _hadoop_path(spark, path)
    uri = fs.makeQualified(hpath).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def is_folder(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_path(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet",
                         **options: str) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds."""
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .options(**options)
       .partitionBy(*partition_cols)
       .format(fmt)
       .save(path))


def _same(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Equal in all ``keys``, where NULL equals NULL."""
    return reduce(and_, [left[k].eqNullSafe(right[k]) for k in keys])


def replace_batches(df: DataFrame, path: str, keys: list[str], at_hand: DataFrame | None = None,
                    fmt: str = "parquet", **options: str) -> None:
    """Store ``df`` partitioned by ``keys`` as the new result of the batches ``at_hand``.

    ``at_hand`` has one or more of the ``keys``; by default all stored batches
    count. Partitions that ``df`` holds are replaced. Stored partitions of batches
    at hand that have no rows any more are overwritten with none. Other
    partitions stay as they are.
    """
    spark = df.sparkSession
    hpath, fs = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        overwrite_partitions(df, path, keys, fmt, **options)
        return
    df = df.persist()
    try:
        overwrite_partitions(df, path, keys, fmt, **options)
        stored = spark.read.format(fmt).schema(df.schema).load(path).select(
            *keys, F.col("_metadata.file_path").alias("_file")).groupBy(*keys).agg(F.min("_file").alias("_file"))
        present = df.select(*keys).distinct()
        gone = stored.join(present, _same(stored, present, keys), "left_anti")
        if at_hand is not None:
            gone = gone.join(at_hand, _same(gone, at_hand, at_hand.columns), "left_semi")
        nothing = spark.createDataFrame([], df.drop(*keys).schema)
        for row in gone.toLocalIterator():
            # File paths are given as encoded URIs.
            file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(spark.sparkContext._jvm.java.net.URI(row["_file"]))
            nothing.write.mode("overwrite").format(fmt).options(**options).save(file.getParent().toString())
    finally:
        df.unpersist()


def replace_rows(df: DataFrame, path: str, batch: str, at_hand: DataFrame, within: Sequence[str] = ()) -> None:
    """Store ``df`` as the new rows of the batches ``at_hand``, in a table for any number of batches.

    The table is partitioned by the columns ``within`` and by ``slice``, a hash of
    the column ``batch``: all rows of a batch are in one slice, and the number of
    folders does not grow with the batches. Other batches in the slices at hand
    are written again unchanged.
    """
    spark = df.sparkSession
    keys = [*within, "slice"]
    slice_of = F.pmod(F.xxhash64(batch), F.lit(SLICES)).cast("int").alias("slice")
    df = df.select("*", slice_of)
    hpath, fs = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        overwrite_partitions(df.hint("rebalance", *keys), path, keys)
        return
    at_hand = at_hand.select(batch).distinct()
    slices = at_hand.select(slice_of).distinct()
    stored = spark.read.schema(df.schema).parquet(path).join(slices, "slice", "left_semi")
    others = stored.join(at_hand, _same(stored, at_hand, [batch]), "left_anti")
    # Written apart first, because the files that ``others`` comes from are replaced.
    rows = written(others.unionByName(df), "replaced_rows")
    replace_batches(rows.hint("rebalance", *keys), path, keys, slices)


def declare_table(spark: SparkSession, name: str, path: str, schema: str, partitioned_by: Sequence[str]) -> None:
    """Make the Parquet files at ``path`` the table ``touchline.<name>``, in place of an earlier run's.

    Only the catalogue's entry is replaced; the earlier files stay.
    """
    table = f"{DATABASE}.{name}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} is not a table of stored results")
        spark.sql(f"DROP TABLE {table}")
    hpath, fs = _hadoop_path(spark, path)
    fs.mkdirs(hpath)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {table} ({schema}) USING parquet PARTITIONED BY ({', '.join(partitioned_by)}) "
              f"LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    hpath, fs = _hadoop_path(spark, table_dir)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def latest_version_path(spark: SparkSession, table_dir: str) -> str | None:
    versions = _versions(spark, table_dir)
    return f"{table_dir}/version={versions[-1]}" if versions else None


def write_next_version(spark: SparkSession, df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as the next numbered version of a merged table and return its path.

    A version becomes visible only once its commit marker exists, so a failed
    write leaves the previous version current.
    """
    versions = _versions(spark, table_dir)
    path = f"{table_dir}/version={(versions[-1] + 1) if versions else 0}"
    df.write.mode("overwrite").parquet(path)
    return path


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


__all__ = [
    "declare_table",
    "is_complete",
    "is_folder",
    "latest_version_path",
    "local_path",
    "mark_complete",
    "overwrite_partitions",
    "read_parquet",
    "replace_batches",
    "replace_rows",
    "run_dir",
    "state_dir",
    "work_root",
    "write_next_version",
    "written",
]
