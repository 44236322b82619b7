"""Order-dependent operators that stay distributed: global rank, previous row, max-before.

A plain ``Window`` without ``partitionBy`` (or partitioned by a key that may
hold a large share of the rows) moves every row of that key into one task.
These helpers instead range-partition the rows on the full ordering into
balanced slices, do the ordered work inside each slice, and carry
what crosses a slice border through a per-slice summary. The summary has one
row per slice (per slice and group for grouped operators), so its size is set
by the number of slices and groups, not by the rows. The session's shuffle
setting decides how many slices there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.sinks.tables import work_root

_SLICE = "_slice"


def _ordered(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def range_slices(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Range-partition on ``order`` into slices, sorted inside each.

    Adds ``_slice`` (the slice number, increasing with the ordering). Equal
    ordering values always land in one slice.
    """
    cols = _ordered(order)
    return (
        df.repartitionByRange(*cols)
        .sortWithinPartitions(*cols)
        .withColumn(_SLICE, F.spark_partition_id())
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Range bounds are sampled from the input, and rows coming out of a shuffle
    arrive in no fixed order, so two branches recomputing the same slicing
    could disagree. Reading both branches from one reliable checkpoint keeps
    them consistent and also cuts the lineage if an executor is lost.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def global_rank(df: DataFrame, order: Sequence[str | Column], rank_col: str = "rank") -> DataFrame:
    """Number all rows from 1 in ``order`` (which should be unique), like a global row_number.

    Rows are ranked inside their slice from the generated row id, and each
    slice's offset is the number of rows in earlier slices, found from a
    one-row-per-slice count table.
    """
    sliced = materialize(range_slices(df, order).withColumn("_rid", F.monotonically_increasing_id()))
    # monotonically_increasing_id puts the partition number in the upper 31 bits.
    within = F.col("_rid") - F.shiftleft(F.col(_SLICE).cast("bigint"), 33)
    counts = sliced.groupBy(_SLICE).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _SLICE,
        F.coalesce(
            F.sum("_n").over(Window.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    ranked = sliced.join(F.broadcast(offsets), _SLICE)
    return ranked.withColumn(rank_col, F.col("_offset") + within + F.lit(1)).drop(_SLICE, "_rid", "_offset")


def previous_row(df: DataFrame, group: Sequence[str], order: Sequence[str], carry: Sequence[str],
                 prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: its value on the row just before in ``order``
    within ``group`` (NULL for a group's first row)."""
    sliced = materialize(range_slices(df, [*group, *order]))
    in_slice = Window.partitionBy(_SLICE, *group).orderBy(*order)
    with_lag = sliced.withColumns({f"{prefix}{c}": F.lag(c).over(in_slice) for c in carry}).withColumn(
        "_first", F.row_number().over(in_slice) == 1)
    # Last row of each group in each slice, then for each slice the last row of the
    # same group in the nearest earlier slice that holds the group.
    last = sliced.groupBy(_SLICE, *group).agg(
        F.max_by(F.struct(*[F.col(c) for c in carry]), F.struct(*order)).alias("_last"))
    carried = last.select(
        _SLICE, *group,
        F.lag("_last").over(Window.partitionBy(*group).orderBy(_SLICE)).alias("_carried"),
    )
    joined = with_lag.join(carried, [_SLICE, *group], "left")
    return joined.withColumns({
        f"{prefix}{c}": F.when(F.col("_first"), F.col(f"_carried.{c}")).otherwise(F.col(f"{prefix}{c}"))
        for c in carry
    }).drop(_SLICE, "_first", "_carried")


def max_before(df: DataFrame, group: Sequence[str], order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` over rows of the same ``group`` whose ``order``
    is strictly smaller (NULL when there is none). ``df`` is computed once."""
    df = materialize(df)
    per_key = df.groupBy(*group, order).agg(F.max(value).alias("_v"))
    sliced = materialize(range_slices(per_key, [*group, order]))
    in_slice = Window.partitionBy(_SLICE, *group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.withColumn("_local", F.max("_v").over(in_slice))
    slice_max = sliced.groupBy(_SLICE, *group).agg(F.max("_v").alias("_smax"))
    earlier = slice_max.select(
        _SLICE, *group,
        F.max("_smax").over(
            Window.partitionBy(*group).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_earlier"),
    )
    prefix = local.join(earlier, [_SLICE, *group], "left").select(
        *group, order, F.greatest("_local", "_earlier").alias(out))
    return df.join(prefix, [*group, order], "left")
