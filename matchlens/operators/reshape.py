"""Domain-neutral reshaping operators built from native expressions.

* ``explode_keep_parent`` - one row per array element beside the parent's columns.
* ``vocabulary`` - distinct elements of an array column in binary order.
* ``multi_hot_columns`` / ``multi_hot_vector`` - encode an array column as
  0/1 flags over a vocabulary, as columns or as one array.
* ``pack_columns`` - gather named columns into one array in a given order.
* ``decode_signed_cells`` - turn signed indicator columns into long rows
  (label, team) for the cells that hold a team code.
* ``marked_cells`` / ``decode_marked_cells`` - the same in two steps, for when the
  cells without a team code are wanted too.
* ``decode_packed`` - expand a packed code array into one row per position.

All of them stay inside the JVM (no Python per row) so that Catalyst can fuse
them into the scan's code-generated stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.codes import DIRE, DIRE_CODE, RADIANT, RADIANT_CODE, decode_team
from matchlens.functions.names import col


def explode_keep_parent(df: DataFrame, array_col: str, out: str, keep: Sequence[str]) -> DataFrame:
    """One row per element of ``array_col`` (NULL elements kept, repeats kept).

    A NULL or empty array gives no row.
    """
    return df.select(*[col(c) for c in keep], F.explode(col(array_col)).alias(out))


def vocabulary(df: DataFrame, array_col: str, out: str = "value") -> DataFrame:
    """Distinct non-null elements of an array column with their zero-based rank.

    Rank is by ascending binary string order. The result has one row per
    distinct element, so it is as small as the vocabulary itself.
    """
    distinct = (
        df.select(F.explode(col(array_col)).alias(out)).where(F.col(out).isNotNull()).distinct()
    )
    # One row per distinct tag, so a single ordered window is small.
    return distinct.select(out, (F.dense_rank().over(Window.orderBy(out)) - 1).cast("int").alias("position"))


def contains_flag(array_col: Column, value: str) -> Column:
    """1 if the array holds ``value`` exactly, else 0 (a NULL array gives 0)."""
    return F.coalesce(F.array_contains(array_col, F.lit(value)), F.lit(False)).cast("int")


def multi_hot_columns(
    df: DataFrame, array_col: str, vocab: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Replace ``array_col`` with one 0/1 int column per vocabulary entry, named by it."""
    arr = col(array_col)
    return df.select(*[col(c) for c in keep], *[contains_flag(arr, v).alias(v) for v in vocab])


def multi_hot_vector(array_col: Column, vocab: Sequence[str]) -> Column:
    """array<int> with element i = 1 if the array holds ``vocab[i]``; repeats count once."""
    return F.array(*[contains_flag(array_col, v) for v in vocab])


def pack_columns(names: Sequence[str]) -> Column:
    """array of the named columns' values, in the given order (NULLs kept)."""
    return F.array(*[col(n) for n in names])


def decode_signed_cells(
    df: DataFrame, names: Sequence[str], keep: Sequence[str], label: str = "hero", team: str = "team"
) -> DataFrame:
    """One row per signed indicator cell: ``keep`` columns, the cell's column name and team.

    Only cells holding exactly '1' (radiant) or '-1' (dire) give a row; any
    other text, NULL included, gives none. The named columns are packed and
    position-exploded in one expression, then filtered: a tight generated
    loop inside the scan's code-generated stage, with the name looked up by
    position afterwards for the few cells that are picks.
    """
    labels = F.array(*[F.lit(n) for n in names])
    cells = df.select(*[col(c) for c in keep], F.posexplode(pack_columns(names)).alias("__pos", "__code"))
    picks = cells.where(F.col("__code").isin(RADIANT_CODE, DIRE_CODE))
    return picks.select(
        *[col(c) for c in keep],
        F.get(labels, F.col("__pos")).alias(label),
        F.when(F.col("__code") == F.lit(RADIANT_CODE), F.lit(RADIANT)).otherwise(F.lit(DIRE)).alias(team),
    )


def marked_cells(df: DataFrame, names: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """The ``keep`` columns, position and value of every named cell other than exactly '0', NULL included."""
    cells = df.select(*[col(c) for c in keep], F.posexplode(pack_columns(names)).alias("position", "value"))
    return cells.where(~F.col("value").eqNullSafe(F.lit("0")))


def decode_marked_cells(
    cells: DataFrame, names: Sequence[str], keep: Sequence[str], label: str = "hero", team: str = "team"
) -> DataFrame:
    """What ``decode_signed_cells`` gives, from ``marked_cells`` of the same rows."""
    labels = F.array(*[F.lit(n) for n in names])
    return cells.where(F.col("value").isin(RADIANT_CODE, DIRE_CODE)).select(
        *[col(c) for c in keep], F.get(labels, F.col("position")).alias(label), decode_team("value").alias(team)
    )


def count_code(codes: Column, code: str) -> Column:
    """Number of elements of a packed code array equal to ``code`` exactly (as int)."""
    return (F.size(codes) - F.size(F.array_remove(codes, F.lit(code)))).cast("int")


def decode_packed(
    df: DataFrame, packed: str, labels: Sequence[str], keep: Sequence[str], label: str = "hero", team: str = "team"
) -> DataFrame:
    """One row per position of a packed code array: position, its label and decoded team.

    ``labels[i]`` names position i; the team is NULL when the code is not a pick.
    """
    names = F.array(*[F.lit(x) for x in labels])
    exploded = df.select(*[col(c) for c in keep], F.posexplode(col(packed)).alias("position", "__code"))
    return exploded.select(
        *[col(c) for c in keep],
        F.col("position").cast("int").alias("position"),
        F.get(names, F.col("position")).alias(label),
        decode_team("__code").alias(team),
    )
