"""Structured Streaming jobs over arriving match files and topic records.

Per-batch results are computed inside ``foreachBatch``: totals restart in every 20-second arrival batch, which a
streaming ``groupBy`` (cumulative) cannot express. Each micro-batch:

1. classifies its lines once and stores the rejected ones in a quarantine table;
2. stores what its lines add to each batch, as totals per name;
3. adds up the stored totals of the batches it touched, so a batch whose files
   arrive across several micro-batches is complete, and stores those batches'
   goals, tournaments, hosts and log rows and text result lines. ``read_results``
   returns each batch as its last micro-batch left it.

Everything a micro-batch stores goes to a ``ChangeTable``, whose old parts are
merged, and earlier lines are never read again: a trigger costs its own lines
and a few totals, however long the stream has run. A replayed micro-batch
rewrites its own parts, and the source checkpoint makes a restart resume after
the last committed micro-batch, so no batch is lost or counted twice.

Lines and arrivals of the stored feed come in one stream and in any order: lines
wait for their file's row. All-time totals use a stateful streaming aggregation
instead, whose state survives restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.csvline import MATCH_COLUMNS
from touchline.functions.text import interval_start
from touchline.operators import feed, loads as L
from touchline.operators.feed import BATCH_SECONDS, HEADER, REJECTED, VALID
from touchline.operators.topic import parsed_matches
from touchline.sinks.exports import host_line, measure_line
from touchline.sinks.tables import is_folder, overwrite_partitions
from touchline.sources.tables import FEED_FILES, FEED_LINES, MATCH_RESULTS, SCHEMAS, TOPIC_RECORDS, table_path
from touchline.streaming.change_table import ChangeTable, latest_by, within

BATCH_KEYS = ("batch_start",)
LINES = "lines"
ENTRY = ("section", "name", "country")
RESULT_SCHEMAS = {
    "goals": "batch_start TIMESTAMP_NTZ, from_date DATE, to_date DATE, team STRING, goals BIGINT, "
             "position INT, epoch BIGINT",
    "tournaments": "batch_start TIMESTAMP_NTZ, from_date DATE, to_date DATE, tournament STRING, "
                   "matches BIGINT, position INT, epoch BIGINT",
    "hosts": "batch_start TIMESTAMP_NTZ, from_date DATE, to_date DATE, city STRING, country STRING, "
             "matches BIGINT, epoch BIGINT",
    "batch_log": "batch_start TIMESTAMP_NTZ, header_lines BIGINT, valid_lines BIGINT, rejected_lines BIGINT, "
                 "from_date DATE, to_date DATE, epoch BIGINT",
}
EVERY_BATCH = {"processingTime": f"{BATCH_SECONDS} seconds"}

# Turns the new rows of a micro-batch into lines with file_id, line_no, value, path, arrived_at and batch_start.
Prepare = Callable[[DataFrame, int], DataFrame]


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*BATCH_KEYS, *ENTRY).agg(
        F.sum("measure").alias("measure"), F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))


def _last_of_each_batch(rows: DataFrame) -> DataFrame:
    last = rows.groupBy(*BATCH_KEYS).agg(F.max("epoch").alias("epoch"))
    return rows.join(last, [*BATCH_KEYS, "epoch"], "left_semi")


def totals_table(out_dir: str) -> ChangeTable:
    """What the lines of each micro-batch add to each arrival batch."""
    return ChangeTable(f"{out_dir}/totals", "batch_start TIMESTAMP_NTZ, section STRING, name STRING, country STRING, "
                                            "measure BIGINT, first_date DATE, last_date DATE", "batch_start", _summed)


def result_table(out_dir: str, name: str) -> ChangeTable:
    return ChangeTable(f"{out_dir}/{name}", RESULT_SCHEMAS[name], "batch_start", _last_of_each_batch)


def rejects_table(out_dir: str) -> ChangeTable:
    return ChangeTable(f"{out_dir}/rejects", "file_id BIGINT, line_no INT, value STRING, path STRING, "
                                             "batch_start TIMESTAMP_NTZ", "file_id")


def arrivals_table(out_dir: str) -> ChangeTable:
    """The arrivals that a stream has seen so far."""
    return ChangeTable(f"{out_dir}/arrivals",
                       "file_id BIGINT, file_name STRING, directory STRING, arrived_at TIMESTAMP_NTZ", "file_id")


def lines_table(out_dir: str) -> ChangeTable:
    return ChangeTable(f"{out_dir}/lines", "file_id BIGINT, path STRING, arrived_at TIMESTAMP_NTZ, line_no INT, "
                                           "value STRING", "file_id")


def table_stream(spark: SparkSession, directory: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``directory`` (each new file once).

    The table is a folder of its own, or files whose names begin with its name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    folder = table_path(directory, name)
    if is_folder(spark, folder):
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(directory)


def feed_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Lines and arrivals of the stored feed in one stream; ``is_arrival`` tells them apart."""
    lines = table_stream(spark, tables_dir, FEED_LINES, max_files).withColumn("is_arrival", F.lit(False))
    files = table_stream(spark, tables_dir, FEED_FILES, max_files).withColumn("is_arrival", F.lit(True))
    return lines.unionByName(files.drop("size_bytes"), allowMissingColumns=True)


def arrivals_of_lines(out_dir: str) -> Prepare:
    """Take the lines out of rows of ``feed_stream`` and attach each line's arrival.

    New arrivals are added to ``arrivals_table``. Lines whose file has no row
    yet come out with NULL ``arrived_at``. The job keeps them with
    ``keep_waiting``; here they join the next micro-batch.
    """
    def prepare(rows: DataFrame, epoch: int) -> DataFrame:
        spark = rows.sparkSession
        arrivals = arrivals_table(out_dir)
        arrivals.add(rows.where("is_arrival"), epoch)
        lines = rows.where("NOT is_arrival").select("file_id", "line_no", "value")
        if epoch > 0:
            waiting = spark.read.schema(SCHEMAS[FEED_LINES]).parquet(f"{out_dir}/waiting/epoch={epoch - 1}")
            lines = lines.unionByName(waiting)
        known = within(arrivals.read(spark, epoch + 1), lines, "file_id")
        return feed.with_arrival(lines, known, "left", ["file_name"])
    return prepare


def keep_waiting(lines: DataFrame, out_dir: str, epoch: int) -> DataFrame:
    """Store the lines without an arrival for the next micro-batch and return the others."""
    waiting = lines.where(F.col("arrived_at").isNull()).select("file_id", "line_no", "value")
    waiting.write.mode("overwrite").parquet(f"{out_dir}/waiting/epoch={epoch}")
    return lines.where(F.col("arrived_at").isNotNull())


def watched_files_stream(spark: SparkSession, directories: Sequence[str]) -> DataFrame:
    """Lines of CSV files newly placed in the watched ``directories``, to be numbered by ``numbered_lines``.

    Large files are read in blocks by several tasks. The arrival time is the
    file's modification time and the arrival id is derived from path and time.
    Files already present when the stream first starts are read as a backfill.
    """
    streams = [
        spark.readStream.format("text").option("lineSep", "\n").load(d).select(
            "value", F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
            F.col("_metadata.file_block_start").alias("block_start"))
        for d in directories]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def numbered_lines(lines: DataFrame, _epoch: int = 0) -> DataFrame:
    """Number each watched file's lines from 0: lines of earlier blocks, then the row order inside the block."""
    block = ["path", "arrived_at", "block_start"]
    rows = lines.withColumn("_row", F.monotonically_increasing_id())
    blocks = rows.groupBy(*block).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("path", "arrived_at").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    shifts = blocks.select(*block, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return rows.join(shifts, block).select(
        F.xxhash64("path", "arrived_at").alias("file_id"), (F.col("_row") + F.col("_shift")).cast("int").alias("line_no"),
        "value", "path", "arrived_at", interval_start("arrived_at", BATCH_SECONDS).alias("batch_start"))


def line_totals(classified: DataFrame, keys: Sequence[str], sections: Sequence[str] = L.SECTIONS) -> DataFrame:
    """What the lines add to each batch: lines per status, and the sections' totals of the valid ones."""
    line = L.section_entry(LINES, F.col("status"), F.lit(1))
    entries = F.when(F.col("status") == VALID, F.array(line, *L.match_entries(sections))).otherwise(F.array(line))
    return L.entry_totals(classified.select(*keys, "match_date", F.inline(entries)), keys)


def batch_results(totals: DataFrame, threshold: int = L.DEFAULT_ABOVE) -> dict[str, DataFrame]:
    """The result tables of complete batches from their totals, stamped with the batch period."""
    stamped = L.stamp_period(totals, BATCH_KEYS)
    period = [*BATCH_KEYS, "from_date", "to_date"]

    def section(name: str, *columns: F.Column) -> DataFrame:
        return stamped.where(F.col("section") == name).select(*period, *columns)

    name, measure = F.col("name"), F.col("measure")
    goals = L.above(section("goals", name.alias("team"), measure.alias("goals")), "goals", threshold)
    tournaments = section("tournaments", name.alias("tournament"), measure.alias("matches"))
    hosts = section("hosts", name.alias("city"), F.col("country"), measure.alias("matches"))
    counts = [F.coalesce(F.sum(F.when(name == status, measure)), F.lit(0)).alias(f"{status}_lines")
              for status in (HEADER, VALID, REJECTED)]
    return {
        "goals": L.rank_within(goals, BATCH_KEYS, "goals", ["team"]),
        "tournaments": L.rank_within(tournaments, BATCH_KEYS, "matches", ["tournament"]),
        "hosts": L.above(hosts, "matches", threshold),
        "batch_log": section(LINES, name, measure).groupBy(*period).agg(*counts),
    }


def process_batch(batch: DataFrame, out_dir: str, epoch: int, threshold: int = L.DEFAULT_ABOVE,
                  only: str | None = None) -> None:
    """Handle one micro-batch of arrived lines (see the module text).

    With ``only``, just that result table is computed.
    """
    spark = batch.sparkSession
    cached = [feed.classify(batch).persist()]
    try:
        classified = keep_waiting(cached[0], out_dir, epoch)
        rejects_table(out_dir).add(feed.rejected_lines(classified), epoch)
        sections = [s for s in L.SECTIONS if only in (None, s)]
        added = line_totals(classified, BATCH_KEYS, sections).persist()
        cached.append(added)
        stored = totals_table(out_dir)
        stored.add(added, epoch)
        touched = within(stored.read(spark, epoch + 1), added, *BATCH_KEYS)
        totals = touched.join(added.select(*BATCH_KEYS).distinct(), [*BATCH_KEYS], "left_semi").persist()
        cached.append(totals)
        results = batch_results(totals, threshold)
        if only:
            results = {name: results[name] for name in (only, "batch_log")}
        # The log comes last: readers take the batches that it lists.
        for name, df in results.items():
            result_table(out_dir, name).add(df.withColumn("epoch", F.lit(epoch).cast("long")), epoch)
        if not only:
            _store_text(results, out_dir)
    finally:
        for df in cached:
            df.unpersist()


def _store_text(results: dict[str, DataFrame], out_dir: str) -> None:
    """Write the result lines into one file per kind and batch, replacing the batch's earlier ones."""
    lines = {"goals": measure_line("goals", "team"), "tournaments": measure_line("matches", "tournament"),
             "hosts": host_line()}
    texts = [results[kind].select(F.lit(kind).alias("kind"), F.date_format("batch_start", "yyyyMMdd'T'HHmmss").alias("batch"),
                                  line.alias("line")) for kind, line in lines.items()]
    every = texts[0].unionByName(texts[1]).unionByName(texts[2])
    # A set number of tasks: the rows are few, but a backfill writes thousands of files.
    tasks = every.sparkSession.sparkContext.defaultParallelism
    overwrite_partitions(every.repartition(tasks, "batch"), f"{out_dir}/text", ["kind", "batch"], fmt="text")


def _start(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None,
           mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or EVERY_BATCH)).start()


def start_match_stream(lines: DataFrame, prepare: Prepare, out_dir: str, checkpoint: str, trigger: dict | None = None,
                       threshold: int = L.DEFAULT_ABOVE, only: str | None = None) -> StreamingQuery:
    """Start the per-batch job over new lines.

    ``prepare`` is ``arrivals_of_lines(...)`` for rows of ``feed_stream`` and
    ``numbered_lines`` for watched folders.
    """
    def handle(df: DataFrame, epoch: int) -> None:
        process_batch(prepare(df, epoch), out_dir, epoch, threshold, only)
    return _start(lines, handle, checkpoint, trigger)


def start_arrived_lines(lines: DataFrame, prepare: Prepare, out_dir: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Store every arrived line once with its file's path and arrival time."""
    def handle(df: DataFrame, epoch: int) -> None:
        prepared = prepare(df, epoch).persist()
        arrived = keep_waiting(prepared, out_dir, epoch).select("file_id", "path", "arrived_at", "line_no", "value")
        lines_table(out_dir).add(arrived, epoch)
        prepared.unpersist()
    return _start(lines, handle, checkpoint, trigger)


def _first_of_each_name(rows: DataFrame) -> DataFrame:
    return feed.first_arrivals(rows).select(
        "file_name", F.col("first_file_id").alias("file_id"), F.col("first_arrived_at").alias("arrived_at"))


def firsts_table(out_dir: str) -> ChangeTable:
    """The first arrival of each file name."""
    return ChangeTable(f"{out_dir}/firsts", "file_name STRING, file_id BIGINT, arrived_at TIMESTAMP_NTZ", "file_name",
                       _first_of_each_name)


def matches_table(out_dir: str) -> ChangeTable:
    """Valid lines of files that were a first arrival when they were read."""
    columns = SCHEMAS[MATCH_RESULTS].removeprefix("chunk_id BIGINT, ").removesuffix(", loaded_at TIMESTAMP_NTZ")
    return ChangeTable(f"{out_dir}/matches", f"file_id BIGINT, {columns}", "file_id")


def _summed_entries(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*ENTRY).agg(F.sum("measure").alias("measure"), F.sum("entries").alias("entries"))


def entries_table(out_dir: str) -> ChangeTable:
    """What each micro-batch adds to, and takes from, the all-time totals; ``entries`` counts the rows behind them."""
    return ChangeTable(f"{out_dir}/totals", "section STRING, name STRING, country STRING, measure BIGINT, entries BIGINT",
                       "name", _summed_entries)


def start_warehouse_stream(rows: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep all-time tables from rows of ``feed_stream``, taking each file name's first arrival only.

    Each micro-batch stores its valid and rejected lines and what it adds to the
    three sections. When an earlier arrival of a file turns up late, what the
    copy read before it had added is taken back, so the tables do not depend on
    the order in which arrivals appear.
    """
    prepare = arrivals_of_lines(out_dir)
    firsts, matches = firsts_table(out_dir), matches_table(out_dir)

    def handle(df: DataFrame, epoch: int) -> None:
        spark = df.sparkSession
        placed = prepare(df, epoch).persist()
        arrived = keep_waiting(placed, out_dir, epoch)
        new = df.where("is_arrival").select("file_name", "file_id", "arrived_at")
        firsts.add(_first_of_each_name(new), epoch)
        now = firsts.read(spark, epoch + 1)
        classified = feed.classify(first_arrival_lines(arrived, within(now, arrived, "file_name"))).persist()
        rejects_table(out_dir).add(feed.rejected_lines(classified), epoch)
        valid = feed.valid_matches(classified).select("file_id", "line_no", *MATCH_COLUMNS)
        matches.add(valid, epoch)
        # Files that were the first of their name until this micro-batch.
        replaced = within(firsts.read(spark, epoch), new, "file_name").join(
            within(now, new, "file_name"), ["file_name", "file_id"], "left_anti").persist()
        withdrawn = first_arrival_lines(within(matches.read(spark, epoch), replaced, "file_id"), replaced)
        signed = valid.withColumn("sign", F.lit(1)).unionByName(withdrawn.withColumn("sign", F.lit(-1)))
        entries = signed.select("sign", F.inline(F.array(*L.match_entries())))
        totals = entries.groupBy(*ENTRY).agg(
            F.coalesce(F.sum(F.col("measure") * F.col("sign")), F.lit(0)).alias("measure"), F.sum("sign").alias("entries"))
        entries_table(out_dir).add(totals, epoch)
        for cached in (placed, classified, replaced):
            cached.unpersist()
    return _start(rows, handle, checkpoint, trigger)


def read_warehouse_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """All-time goals, tournaments and hosts: ``section``, ``name``, ``country`` and ``measure``."""
    return entries_table(out_dir).read(spark).where("entries > 0").select(*ENTRY, "measure")


def read_warehouse_matches(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed matches behind the all-time totals."""
    return first_arrival_lines(matches_table(out_dir).read(spark), firsts_table(out_dir).read(spark))


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined lines: file, line number, text, path and arrival batch."""
    return rejects_table(out_dir).read(spark)


def read_results(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A per-batch table (goals, tournaments, hosts or batch_log): each batch as its last micro-batch left it."""
    log = result_table(out_dir, "batch_log")
    length = log.length(spark)
    last = log.read(spark, length)
    if name == "batch_log":
        return last.drop("epoch")
    stored = result_table(out_dir, name).read(spark, length)
    return stored.join(last.select(*BATCH_KEYS, "epoch"), [*BATCH_KEYS, "epoch"], "left_semi").drop("epoch")


def team_appearances(matches: DataFrame) -> DataFrame:
    """Two rows per valid match (home and away side) with the team's goals."""
    return matches.select(F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), F.col("home_score").alias("goals")),
        F.struct(F.col("away_team").alias("team"), F.col("away_score").alias("goals")))))


def state_table(path: str, schema: str) -> ChangeTable:
    """The latest values of every key; the first column of ``schema`` is the key."""
    key, *values = [column.split()[0] for column in schema.split(", ")]
    return ChangeTable(path, f"{schema}, epoch BIGINT", key, latest_by(key, values))


def _start_changes(state: DataFrame, table: ChangeTable, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Store the keys that each micro-batch changed, with their new values.

    Nothing is replaced, so readers always find a whole table, and a trigger
    writes no more than what changed.
    """
    def store(df: DataFrame, epoch: int) -> None:
        table.add(df.withColumn("epoch", F.lit(epoch).cast("long")), epoch)
    return _start(state, store, checkpoint, trigger, "update")


def read_current(spark: SparkSession, table: ChangeTable) -> DataFrame:
    return table.read(spark).drop("epoch")


def running_totals_table(path: str) -> ChangeTable:
    return state_table(path, "team STRING, goals BIGINT, matches BIGINT")


def first_arrivals_table(path: str) -> ChangeTable:
    return state_table(path, "file_name STRING, first_file_id BIGINT, first_arrived_at TIMESTAMP_NTZ, arrivals BIGINT")


def start_running_totals(matches: DataFrame, out_path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep all-time goals and matches per team across batches and restarts, with one row of state per team."""
    totals = team_appearances(matches).groupBy("team").agg(
        F.coalesce(F.sum("goals"), F.lit(0)).cast("bigint").alias("goals"),
        F.count(F.lit(1)).alias("matches"))
    return _start_changes(totals, running_totals_table(out_path), checkpoint, trigger)


def start_first_arrivals(files: DataFrame, out_path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Remember each file name's first arrival (earliest time, then smallest id) across restarts."""
    return _start_changes(feed.first_arrivals(files), first_arrivals_table(out_path), checkpoint, trigger)


def first_arrival_lines(lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """Only the lines of the files ``firsts`` (``file_id``); lines of files the feeders copied again are skipped."""
    return lines.join(firsts.select("file_id"), "file_id", "left_semi")


def valid_feed_matches(lines: DataFrame) -> DataFrame:
    return feed.valid_matches(feed.classify(lines)).select(*MATCH_COLUMNS)


def topic_stream(spark: SparkSession, source_format: str = "kafka", options: dict[str, str] | None = None,
                 tables_dir: str | None = None) -> DataFrame:
    """Topic records as a stream: from Kafka (``subscribe``, ``startingOffsets=earliest``)
    or, with ``tables_dir``, from stored topic record files."""
    if tables_dir is not None:
        return table_stream(spark, tables_dir, TOPIC_RECORDS)
    opts = {"startingOffsets": "earliest", **(options or {})}
    return spark.readStream.format(source_format).options(**opts).load()


def topic_matches(records: DataFrame) -> DataFrame:
    """Valid match lines of the match topic; other messages are skipped without stopping."""
    return parsed_matches(records).select(*MATCH_COLUMNS)
