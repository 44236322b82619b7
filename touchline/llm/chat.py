"""Chat formatting: collapse cumulative snapshots of conversations, then render the rest.

Chat services often log the whole conversation again after every turn. A
logged conversation whose turns are the first turns of a longer one adds
nothing. Every turn gets a rolling hash of the conversation up to it; a
conversation is dropped if its last hash is also the hash of an inner turn of
another one. Of identical conversations the one with the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_PREFIX = ["turns", "h1", "h2"]


def rolling_prefixes(turns: DataFrame) -> DataFrame:
    """Add to each turn its place ``turns`` and a 128-bit hash ``h1``, ``h2`` of all turns up to it.

    The hashes of single turns include the place, so their running exclusive-or
    depends on the order of the turns.
    """
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.withColumn("turns", F.row_number().over(ordered))
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def rolling(seed: int) -> Column:
        # NULL and empty text differ: a hash skips NULL, so its presence is hashed too.
        own = F.xxhash64(F.lit(seed), "turns", "role", F.col("role").isNull(), "text", F.col("text").isNull())
        return F.bit_xor(own).over(so_far)

    return placed.withColumns({"h1": rolling(1), "h2": rolling(2)})


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Ids (``conv_id``) and lengths (``turns``) of conversations that are not the start of a longer one."""
    rolled = rolling_prefixes(turns).select("conv_id", *_PREFIX)
    length = F.max("turns").over(Window.partitionBy("conv_id"))
    marked = rolled.withColumn("last", F.col("turns") == length)
    # One row per distinct conversation and per distinct inner prefix, so common
    # openings and repeated conversations are combined before they meet.
    whole = marked.where("last").groupBy(*_PREFIX).agg(F.min("conv_id").alias("conv_id"))
    inner = marked.where(~F.col("last")).select(*_PREFIX).distinct()
    return whole.join(inner, _PREFIX, "left_anti").select("conv_id", "turns")


def render(role: Column, text: Column) -> Column:
    """One turn in the chat markup language: role marker, text, end marker."""
    return F.concat(F.lit("<|im_start|>"), F.coalesce(role, F.lit("unknown")), F.lit("\n"),
                    F.coalesce(text, F.lit("")), F.lit("<|im_end|>\n"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Per maximal conversation: ``conv_id``, ``n_turns`` and its rendered ``text``.

    Needs the columns conv_id, turn, role and text; others are ignored. Rows
    without a conv_id belong to no conversation and are left out. Identical
    rows are one turn logged twice and count once. Turns without a number come
    first; turns with equal numbers follow by role and text. A NULL role is
    rendered as ``unknown``, a NULL text as empty.
    """
    clean = turns.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", "role", "text").distinct()
    kept = maximal_conversations(clean).withColumnRenamed("turns", "n_turns")
    parts = clean.join(kept, "conv_id").groupBy("conv_id", "n_turns").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("parts"))
    return parts.select("conv_id", "n_turns", F.array_join(
        F.transform("parts", lambda p: render(p["role"], p["text"])), "").alias("text"))


def formatted_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored conversations, snapshots collapsed, as training text."""
    return format_conversations(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
