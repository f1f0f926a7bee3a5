"""Deterministic ranking: global top-k and top-k per group with ties kept.

Ties at the cut of a global top-k go to the lower label, so results never
depend on partitioning. Per-group ranking uses ``dense_rank`` so equal counts
share a rank and all tied rows are kept; Catalyst pushes the ``rank <= k``
filter into the window (a group limit) so each group is cut before the sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, labels: Sequence[str], k: int, ascending: bool = False) -> DataFrame:
    """The ``k`` rows with the highest (or lowest) ``measure``, nulls last; ties by ``labels``.

    Planned as a single TakeOrderedAndProject: each partition keeps its own
    top k and only those reach the final merge.
    """
    m = F.asc_nulls_last(measure) if ascending else F.desc_nulls_last(measure)
    return df.orderBy(m, *[F.asc(c) for c in labels]).limit(k)


def dense_rank_within(df: DataFrame, group: Sequence[str], measure: str, name: str = "rank") -> Column:
    w = Window.partitionBy(*group).orderBy(F.desc(measure))
    return F.dense_rank().over(w).cast("int").alias(name)


def top_k_per_group(df: DataFrame, group: Sequence[str], measure: str, k: int, name: str = "rank") -> DataFrame:
    """Rows whose dense rank of ``measure`` (descending) within ``group`` is at most ``k``.

    Equal measures share a rank, so a group can return more than ``k`` rows.
    """
    ranked = df.select("*", dense_rank_within(df, group, measure, name))
    return ranked.where(F.col(name) <= k)


def positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add the 1-based row number under ``order`` for a small, already-cut result."""
    return df.select("*", F.row_number().over(Window.orderBy(*order)).cast("int").alias(name))
