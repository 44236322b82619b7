"""Data-quality reports: name variants, out-of-order loads."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from touchline.functions.text import trim_ws
from touchline.operators.ordered import max_before


@F.pandas_udf(StringType())
def nfc_lower(names: pd.Series) -> pd.Series:
    """Unicode NFC form, then the default lower-case mapping (Spark has no NFC built-in)."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).lower())


def team_name_variants(m: DataFrame) -> DataFrame:
    """Team names that differ only by padding, case or Unicode composition.

    Appearances are counted per exact stored value first, so the Python
    normalisation runs once per distinct name, not once per row.
    """
    names = m.select(F.inline(F.array(F.struct(F.col("home_team").alias("variant")),
                                      F.struct(F.col("away_team").alias("variant")))))
    per_variant = names.groupBy("variant").agg(F.count(F.lit(1)).alias("appearances"))
    keyed = per_variant.withColumn("norm_key", nfc_lower(trim_ws("variant")))
    spread = F.count(F.lit(1)).over(Window.partitionBy("norm_key"))
    return (
        keyed.withColumn("_variants", spread)
        .where(F.col("_variants") >= 2)
        .select("norm_key", "variant", "appearances")
    )


def late_batches(periods: DataFrame, order: str, rows_cols: list[str]) -> DataFrame:
    """Flag batches whose first date is before the greatest last date of strictly earlier batches.

    ``periods`` has one row per batch with ``from_date``, ``to_date`` and the
    ordering column. The greatest earlier ``to_date`` comes from a distributed
    prefix maximum, never from a single-task window over all batches.
    """
    with_prev = max_before(periods, [], order, "to_date", "_earlier_to")
    late = F.coalesce(F.col("from_date") < F.col("_earlier_to"), F.lit(False))
    return with_prev.select(*rows_cols, late.alias("late"))
