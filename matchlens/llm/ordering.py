"""Running totals over groups of any size, without sorting a group in one task.

Rows are ordered by a 64-bit hash. Its leading bits cut every group into
slices of about equal size, so a group with a third of all rows is spread over
many tasks. Each slice starts from the total of the slices before it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_SLICE = 20_000


def slice_bits(rows: int, rows_per_slice: int = ROWS_PER_SLICE) -> int:
    """Leading hash bits that cut ``rows`` into slices of about ``rows_per_slice``."""
    return max(1, math.ceil(math.log2(max(1, rows) / rows_per_slice)) if rows > rows_per_slice else 1)


def running_total(df: DataFrame, group: str, key: str, ties: list[str], weight: str, bits: int, out: str) -> DataFrame:
    """Add ``out``: the total of ``weight`` up to and including each row of its ``group``.

    ``key`` is a uniform 64-bit hash and gives the order, then ``ties``; rows
    equal in all of them are interchangeable. ``group`` must not be null. ``df``
    is read twice, so pass stored rows.
    """
    sliced = df.withColumn("_slice", F.shiftrightunsigned(F.col(key), 64 - bits))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sliced.groupBy(group, "_slice")
        .agg(F.sum(weight).alias("_sum"))
        .select(group, "_slice", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(group, "_slice").orderBy(key, *ties).rowsBetween(Window.unboundedPreceding, 0)
    return (
        sliced.join(starts, [group, "_slice"])
        .withColumn(out, F.col("_start") + F.sum(weight).over(within))
        .drop("_slice", "_start")
    )
