"""Readers for the stored Parquet tables the jobs work on.

Each table lives at ``<tables_dir>/<name>.parquet``. Reads are lazy, so Catalyst
prunes columns and pushes filters into the Parquet scan of every job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MATCH_RESULTS = "match_results"
FEED_FILES = "feed_files"
FEED_LINES = "feed_lines"
RESULT_LINES = "result_lines"
TOPIC_RECORDS = "topic_records"
SCORE_CELLS = "score_cells"

# Column layout of every table, used for streaming reads and typed fixtures.
SCHEMAS = {
    MATCH_RESULTS: (
        "chunk_id BIGINT, line_no INT, match_date DATE, home_team STRING, away_team STRING, "
        "home_score INT, away_score INT, tournament STRING, city STRING, country STRING, "
        "neutral BOOLEAN, loaded_at TIMESTAMP_NTZ"
    ),
    FEED_FILES: "file_id BIGINT, file_name STRING, directory STRING, arrived_at TIMESTAMP_NTZ, size_bytes BIGINT",
    FEED_LINES: "file_id BIGINT, line_no INT, value STRING",
    RESULT_LINES: "file_name STRING, line_no INT, value STRING",
    TOPIC_RECORDS: (
        "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP_NTZ, key BINARY, value BINARY"
    ),
    SCORE_CELLS: "row_key STRING, family STRING, qualifier STRING, value STRING, version BIGINT",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Deal ``rows`` to all cores by ``keys`` if their files are read in fewer parts, as well-compressed text is."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(4 * cores, *keys) if rows.rdd.getNumPartitions() < cores else rows


def match_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MATCH_RESULTS)


def feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FEED_FILES)


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FEED_LINES)


def result_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RESULT_LINES)


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TOPIC_RECORDS)


def score_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SCORE_CELLS)
