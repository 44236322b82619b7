"""Arrived match files: line classification, parsing, batching and arrival checks.

Every raw line is cleaned (one leading U+FEFF and one trailing CR dropped),
then classified once as ``header``, ``valid`` or ``rejected``:

- a header's first two fields, unquoted and padded or not, are ``date`` and
  ``home_team``; headers are dropped wherever they occur in a file;
- a valid line is a nine-field CSV record with a real yyyy-MM-dd date,
  integer/NA/empty scores and TRUE/FALSE/empty neutral;
- everything else, blank lines included, is rejected and quarantined.

A batch of arrivals is every file whose ``arrived_at`` falls in one
20-second interval aligned to the epoch, which is how a processing-time
trigger of 20 seconds groups them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.csvline import MATCH_COLUMNS, with_match_columns
from touchline.functions.text import clean_line, interval_start, is_header, micros_between, trim_ws
from touchline.operators.ordered import max_before, previous_row

HEADER, VALID, REJECTED = "header", "valid", "rejected"
BATCH_SECONDS = 20


def classify(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``status`` (header / valid / rejected) and the typed match columns."""
    cleaned = lines.withColumn("_line", clean_line(value))
    flagged = cleaned.withColumn("_header", is_header("_line"))
    typed = with_match_columns(flagged, "_line", skip=F.col("_header"))
    status = (F.when(F.col("_header"), F.lit(HEADER))
              .when(F.col("_valid"), F.lit(VALID))
              .otherwise(F.lit(REJECTED)))
    return typed.withColumn("status", status).drop("_line", "_header", "_valid")


def without_headers(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines that are not headers, unchanged (blank and malformed lines kept)."""
    return lines.where(~is_header(clean_line(value)))


def valid_matches(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == VALID)


def rejected_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == REJECTED)


def with_arrival(lines: DataFrame, files: DataFrame, how: str = "inner", carry: Sequence[str] = ()) -> DataFrame:
    """Attach ``arrived_at``, ``path`` and the 20-second ``batch_start`` of each line's file.

    With ``how="left"``, lines whose file has no row stay, with NULLs. ``carry``
    names further columns of ``files`` to attach.

    ``files`` has one row per arrival, far fewer than lines; Spark broadcasts
    it when its measured size is under the broadcast threshold and shuffles
    both sides otherwise.
    """
    arrivals = files.select(
        "file_id", "arrived_at", *carry,
        F.concat("directory", "file_name").alias("path"),
        interval_start("arrived_at", BATCH_SECONDS).alias("batch_start"),
    )
    return lines.join(arrivals, "file_id", how)


def status_counts(classified: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: lines, header, valid and rejected lines, and the valid date range."""
    return classified.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == HEADER).alias("header_lines"),
        F.count_if(F.col("status") == VALID).alias("valid_lines"),
        F.count_if(F.col("status") == REJECTED).alias("rejected_lines"),
        F.min("match_date").alias("from_date"),
        F.max("match_date").alias("to_date"),
    )


def checked_total(counts: DataFrame) -> Column:
    """``lines``, failing the query if header, valid and rejected lines do not add up to it."""
    parts = F.col("header_lines") + F.col("valid_lines") + F.col("rejected_lines")
    check = F.assert_true(parts == F.col("lines"), F.lit("line counts do not add up"))
    return F.when(check.isNull(), F.col("lines"))


def validation_summary(files: DataFrame, classified: DataFrame) -> DataFrame:
    """One row per arrived file with header, valid and rejected line counts."""
    counts = status_counts(classified, ["file_id"])
    joined = files.select("file_id", "file_name").join(counts, "file_id", "left")
    filled = joined.fillna(0, ["lines", "header_lines", "valid_lines", "rejected_lines"])
    return filled.select("file_id", "file_name", checked_total(filled).alias("lines"),
                         "header_lines", "valid_lines", "rejected_lines")


def batches(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per 20-second arrival batch: files arrived, their lines and their bytes."""
    per_file = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("_lines"))
    sized = files.join(per_file, "file_id", "left").withColumn(
        "batch_start", interval_start("arrived_at", BATCH_SECONDS))
    return sized.groupBy("batch_start").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.sum("size_bytes").cast("bigint").alias("bytes"),
    )


def stalls(files: DataFrame, min_gap_seconds: int = 60) -> DataFrame:
    """Arrivals more than ``min_gap_seconds`` after the previous arrival in the same directory."""
    with_prev = previous_row(files.select("directory", "file_id", "arrived_at"), ["directory"],
                             ["arrived_at", "file_id"], ["file_id", "arrived_at"])
    gap = micros_between("prev_arrived_at", "arrived_at")
    return with_prev.select(
        "directory", "file_id", F.col("prev_file_id"), gap.alias("gap_us"),
    ).where(F.col("gap_us") > F.lit(min_gap_seconds * 1_000_000))


def first_arrivals(files: DataFrame) -> DataFrame:
    """Per file name: its first arrival (earliest time, then smallest id) and how often it arrived."""
    first = F.min_by(F.struct("file_id", "arrived_at"), F.struct("arrived_at", "file_id"))
    return files.groupBy("file_name").agg(first.alias("_first"), F.count(F.lit(1)).alias("arrivals")) \
        .select("file_name", F.col("_first.file_id").alias("first_file_id"),
                F.col("_first.arrived_at").alias("first_arrived_at"), "arrivals")


def missing_matches(files: DataFrame, messages: DataFrame, loaded: DataFrame) -> DataFrame:
    """Matches (day and teams) of valid lines in ``files`` or ``messages`` that are not in ``loaded``.

    Adds how often each source had the match, and ``line``, a complete record of it.
    """
    key = MATCH_COLUMNS[:3]
    both = files.withColumn("_topic", F.lit(0)).unionByName(messages.withColumn("_topic", F.lit(1)))
    neutral = F.upper(F.col("neutral").cast("string"))
    record = F.struct(*[neutral.alias(c) if c == "neutral" else F.col(c) for c in MATCH_COLUMNS])
    line = F.to_csv(record, {"dateFormat": "yyyy-MM-dd", "escape": '"', "emptyValue": ""})
    found = both.where("home_team IS NOT NULL AND away_team IS NOT NULL").groupBy(*key).agg(
        F.count_if(F.col("_topic") == 0).alias("feed_count"), F.count_if(F.col("_topic") == 1).alias("topic_count"),
        F.max(line).alias("line"))
    known = loaded.select("match_date", trim_ws("home_team").alias("home_team"), trim_ws("away_team").alias("away_team"))
    return found.join(known, key, "left_anti")


def positional_periods(valid_with_arrival: DataFrame) -> DataFrame:
    """Per batch: dates of its first and last valid line in file order (arrival, file, line)."""
    order = F.struct("arrived_at", "file_id", "line_no")
    return valid_with_arrival.groupBy("batch_start").agg(
        F.min_by("match_date", order).alias("first_date"),
        F.max_by("match_date", order).alias("last_date"),
    )


def late_files(files: DataFrame, valid: DataFrame) -> DataFrame:
    """Flag files whose first valid date precedes the last valid date of strictly earlier arrivals."""
    ranges = valid.groupBy("file_id").agg(F.min("match_date").alias("from_date"),
                                          F.max("match_date").alias("to_date"))
    per_file = files.select("file_id", "arrived_at").join(ranges, "file_id", "left")
    with_prev = max_before(per_file, [], "arrived_at", "to_date", "_earlier_to")
    late = F.coalesce(F.col("from_date") < F.col("_earlier_to"), F.lit(False))
    return with_prev.select("file_id", "arrived_at", "from_date", "to_date", late.alias("late"))
