"""The clean match history: one spelling per team, one row per match.

Names are put in Unicode NFC form. Spark has no built-in for that, so distinct
names are counted first and Python sees each of them once. Teams whose names
then differ in letter case alone are one team, written as it is written most often.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from touchline.functions.text import trim_ws
from touchline.operators.history import POSITION
from touchline.operators.quality import nfc_lower

MATCH_KEY = ["match_date", "home_team", "away_team"]
NAMES = {"home_team": True, "away_team": True, "tournament": False, "city": False, "country": False}
CURATED_COLUMNS = [*MATCH_KEY, "home_score", "away_score", "tournament", "city", "country", "neutral", *POSITION]


@F.pandas_udf(StringType())
def nfc(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def replaced_names(current: DataFrame) -> DataFrame:
    """Names that the clean history writes in another way.

    Columns: ``is_team``, ``name`` (trimmed), ``spelling`` (as it is written from now on) and ``appearances``.
    """
    every = current.select(F.inline(F.array(*[
        F.struct(F.lit(is_team).alias("is_team"), trim_ws(c).alias("name")) for c, is_team in NAMES.items()])))
    names = every.where("name IS NOT NULL").groupBy("is_team", "name").agg(F.count(F.lit(1)).alias("appearances"))
    names = names.withColumns({"composed": nfc("name"), "team_key": nfc_lower("name")})
    key = F.when(F.col("is_team"), F.col("team_key")).otherwise(F.col("composed"))
    names = names.withColumn("key", key)
    spellings = names.groupBy("is_team", "key", "composed").agg(F.sum("appearances").alias("n"))
    chosen = spellings.groupBy("is_team", "key").agg(F.min_by("composed", F.struct(-F.col("n"), "composed")).alias("spelling"))
    return names.join(chosen, ["is_team", "key"]).where("name <> spelling").select(
        "is_team", "name", "spelling", "appearances")


def with_one_spelling(current: DataFrame, replaced: DataFrame) -> DataFrame:
    """All rows with trimmed names, those in ``replaced`` in their new spelling."""
    rows = current.withColumns({c: trim_ws(c) for c in NAMES})
    for column, is_team in NAMES.items():
        new = replaced.where(F.col("is_team") == is_team).select(F.col("name").alias(column), "spelling")
        rows = rows.join(new, column, "left").withColumn(column, F.coalesce("spelling", column)).drop("spelling")
    return rows


def one_row_per_match(rows: DataFrame) -> DataFrame:
    """Of dated rows equal in day and teams, the last loaded one, then the first in chunk and line."""
    rest = [c for c in rows.columns if c not in MATCH_KEY]
    order = F.struct("loaded_at", -F.col("chunk_id"), -F.col("line_no"))
    return rows.where("match_date IS NOT NULL").groupBy(*MATCH_KEY).agg(
        F.max_by(F.struct(*rest), order).alias("_row")).select(*MATCH_KEY, "_row.*")


def dropped_repeats(rows: DataFrame, matches: DataFrame) -> DataFrame:
    """Positions of dated rows that another row stands for, and that row's position."""
    kept = matches.select(*MATCH_KEY, *[F.col(c).alias(f"kept_{c}") for c in POSITION])
    return rows.select(*MATCH_KEY, *POSITION).join(kept, MATCH_KEY).where(
        "chunk_id <> kept_chunk_id OR line_no <> kept_line_no")
