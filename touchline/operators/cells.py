"""Goal totals as wide-column cells, and the versioned cell table read back.

A goal total of a team in a period becomes one row key ``FROM|TO|TEAM`` with
four string cells: ``fromDate:From``, ``toDate:To``, ``Score:TotalScore`` and
``Country:CountryName``. The cell table keeps several versions per cell; the
current value is the one with the greatest version, and a NULL value is a
delete marker that hides the cell and every older version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import epoch_millis

CELL_KEY = ["row_key", "family", "qualifier"]
# The four cells of one goal total: (family, qualifier, source column).
GOAL_CELLS = [
    ("fromDate", "From", "from_text"),
    ("toDate", "To", "to_text"),
    ("Score", "TotalScore", "score_text"),
    ("Country", "CountryName", "team"),
]


def goal_total_cells(leaderboard: DataFrame) -> DataFrame:
    """Four cells per (period, team) goal total, with ``version`` = load time in epoch ms.

    Keeps ``chunk_id`` and ``loaded_at`` so later steps can pick the latest load.
    """
    texts = leaderboard.select(
        "chunk_id", "loaded_at", "team",
        F.coalesce(F.date_format("from_date", "yyyy-MM-dd"), F.lit("")).alias("from_text"),
        F.coalesce(F.date_format("to_date", "yyyy-MM-dd"), F.lit("")).alias("to_text"),
        F.col("goals").cast("string").alias("score_text"),
    ).withColumn("row_key", F.concat_ws("|", "from_text", "to_text", "team"))
    cells = F.array(*[
        F.struct(F.lit(fam).alias("family"), F.lit(qual).alias("qualifier"), F.col(src).alias("value"))
        for fam, qual, src in GOAL_CELLS
    ])
    return texts.select("chunk_id", "loaded_at", "row_key", F.inline(cells)) \
        .withColumn("version", epoch_millis("loaded_at"))


def latest_goal_cells(cells: DataFrame) -> DataFrame:
    """One cell per key, from the load with the greatest ``loaded_at``, then ``chunk_id``."""
    win = F.max_by(F.struct("value", "version"), F.struct("loaded_at", "chunk_id"))
    return cells.groupBy(*CELL_KEY).agg(win.alias("_w")).select(
        *CELL_KEY, F.col("_w.value").alias("value"), F.col("_w.version").alias("version"))


def resolve(cells: DataFrame, rank: list[str] | None = None) -> DataFrame:
    """Winning version of each cell (greatest ``version``, then ``rank`` columns), markers included."""
    order = F.struct("version", *(rank or []))
    return cells.groupBy(*CELL_KEY).agg(F.max_by(F.struct("value", "version"), order).alias("_w")) \
        .select(*CELL_KEY, F.col("_w.value").alias("value"), F.col("_w.version").alias("version"))


def present(resolved: DataFrame) -> DataFrame:
    """Cells whose winning version is not a delete marker."""
    return resolved.where(F.col("value").isNotNull())


def current_cells(cells: DataFrame) -> DataFrame:
    return present(resolve(cells))


def merge_cells(existing: DataFrame, new_cells: DataFrame) -> DataFrame:
    """Winning versions after putting ``new_cells`` beside ``existing``.

    The greatest version wins; on equal versions a new cell beats an existing
    one, and among new cells the greater ``chunk_id`` wins.
    """
    old = existing.select(*CELL_KEY, "value", "version", F.lit(0).alias("_new"),
                          F.lit(None).cast("bigint").alias("_chunk"))
    new = new_cells.select(*CELL_KEY, "value", "version", F.lit(1).alias("_new"),
                           F.col("chunk_id").alias("_chunk"))
    return resolve(old.unionByName(new), ["_new", "_chunk"])


def score_rows(current: DataFrame) -> DataFrame:
    """One row per row key with a present cell, the four goal cells as text columns."""
    def cell(fam: str, qual: str):
        return F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == qual), F.col("value")))
    return current.groupBy("row_key").agg(
        cell("fromDate", "From").alias("from_text"),
        cell("toDate", "To").alias("to_text"),
        cell("Score", "TotalScore").alias("total_score"),
        cell("Country", "CountryName").alias("country_name"),
    )
