"""Ranks and running totals over a whole table, by range partitions instead of one sort in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _before():
    """All ranges before this one."""
    return Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)


def _in_ranges(df: DataFrame, order: tuple) -> DataFrame:
    """The rows sorted by ranges, with `__part`, the range, and `__row`, the place within it from 1.

    They are checkpointed, because ranges may be drawn differently when computed again.
    """
    row = F.monotonically_increasing_id().alias("__row")  # the range's number in the upper bits
    rows = df.repartitionByRange(*order).sortWithinPartitions(*order).select("*", row).checkpoint()
    place = F.col("__row").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return rows.withColumns({"__part": F.shiftright("__row", 33), "__row": place})


def with_rank(df: DataFrame, *order: Column | str, name: str = "rank") -> DataFrame:
    """Add `name`: the place of each row in the given order, from 1 without gaps.

    End the order with a unique column, so that ties are spread over tasks too and ranks
    are repeatable.
    """
    rows = _in_ranges(df, order)
    starts = rows.groupBy("__part").count().select("__part", F.coalesce(F.sum("count").over(_before()), F.lit(0)).alias("__start"))
    # One row for each range.
    ranked = rows.join(F.broadcast(starts), "__part")
    return ranked.withColumn(name, F.col("__row") + F.col("__start")).drop("__row", "__part", "__start")


def with_running_totals(df: DataFrame, order: Column, cols: list[str]) -> DataFrame:
    """Add `cum_<c>` for each column: its sum over all rows up to this one in the given order, which must be unique."""
    rows = _in_ranges(df, (order,))
    sums = rows.groupBy("__part").agg(*[F.sum(c).alias(c) for c in cols])
    starts = sums.select("__part", *[F.coalesce(F.sum(c).over(_before()), F.lit(0)).alias(f"__{c}") for c in cols])
    within = Window.partitionBy("__part").orderBy("__row")
    # One row for each range.
    joined = rows.join(F.broadcast(starts), "__part")
    return joined.select(*df.columns, *[(F.sum(c).over(within) + F.col(f"__{c}")).alias(f"cum_{c}") for c in cols])
