"""Stable row positions for file-based tables without a key.

A match has no key: its position in the table (files in ascending path order,
rows in file order) is its only identity, and identical rows are separate
matches, so a content hash cannot serve. The position is computed without a
global sort of the data:

* Parquet exposes ``_metadata.row_index``, the row's index inside its file.
  One pass counts rows per file; a running sum over that small table (one row
  per file) gives each file's offset, and ``offset + row_index`` is the
  position.
* Text formats have no row index. There, each scan split is a contiguous run
  of lines read in order inside one task, so ``monotonically_increasing_id``
  minus its smallest value within the split is the line's place in the split;
  offsets are a running sum over splits ordered by (path, split start). Rows and
  their splits are stored once as Parquet under the checkpoint folder, since a
  second scan may be split differently; each later step reads only its columns.

Both results depend only on the files, never on partitioning or the run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.sources.storage import stored

# The offset table has a 64-bit key and an offset per file or split: 16 bytes,
# so this many rows are some 300 MB. Beyond it the table is joined with a shuffle.
MAX_BROADCAST_PARTS = 20_000_000
# Up to this many offsets are one map value, searched in each row without a join:
# a join copies all columns of a wide row, which costs more than reading them.
MAX_INLINE_PARTS = 2_000

_FILE = "__file"
_START = "__split_start"
_ROW = "__row"
_OFFSET = "__offset"
_N = "__n"
_KEY = "__key"


def _has_row_index(df: DataFrame) -> bool:
    try:
        meta = df.select("_metadata").schema[0].dataType
    except Exception:
        return False
    return "row_index" in meta.fieldNames()


def _offsets(counts: DataFrame, order: list[str]) -> DataFrame:
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        *order, F.coalesce(F.sum(_N).over(before), F.lit(0)).cast("bigint").alias(_OFFSET)
    )


def _with_offsets(rows: DataFrame, offsets: DataFrame, keys: list[str], n_parts: int) -> DataFrame:
    """Add each row's offset by a hash of the keys; two parts with the same hash are an error, never a wrong match."""
    key = F.xxhash64(*keys)
    if n_parts <= MAX_INLINE_PARTS:
        entries = F.collect_list(F.struct(key.alias(_KEY), _OFFSET))
        return rows.withColumn(_OFFSET, F.element_at(offsets.agg(F.map_from_entries(entries)).scalar(), key))
    same = F.count(F.lit(1)).over(Window.partitionBy(_KEY))
    hashed = offsets.withColumn(_KEY, key).withColumn(
        _KEY, F.when(same == 1, F.col(_KEY)).otherwise(F.raise_error(F.lit("two input files have the same path hash")))
    )
    hashed = hashed.drop(*keys)
    if n_parts <= MAX_BROADCAST_PARTS:
        hashed = F.broadcast(hashed)
    return rows.withColumn(_KEY, key).join(hashed, _KEY, "inner")


def with_row_position(
    scan: DataFrame, name: str = "match_id", durable_offsets: bool = False, data: Sequence[Column] | None = None
) -> DataFrame:
    """Prepend ``name``: the zero-based position of each row across the scanned files.

    ``scan`` must be the DataFrame returned by ``spark.read`` (a file scan with
    its ``_metadata`` column), before any other transformation. With
    ``durable_offsets`` the offset table (one row per file or split) is
    checkpointed to the session's checkpoint directory, so several writes of
    the same rows share one assignment. ``data`` are the columns to return beside
    the position, all of ``scan`` by default. They are computed in the scan, so
    for text files only they are stored.
    """
    try:
        scan.select("_metadata")
    except Exception as err:
        raise ValueError("row positions need a DataFrame read directly from files") from err
    columns = list(data) if data is not None else [F.col(f"`{c}`") for c in scan.columns]
    names = scan.select(*columns).columns
    if _has_row_index(scan):
        rows = scan.select(
            F.col("_metadata.file_path").alias(_FILE),
            F.col("_metadata.row_index").alias(_ROW),
            *columns,
        )
        counts = (
            scan.select(F.col("_metadata.file_path").alias(_FILE))
            .groupBy(_FILE)
            .agg(F.count(F.lit(1)).alias(_N))
        )
        offsets = _offsets(counts, [_FILE])
        if durable_offsets:
            offsets = offsets.checkpoint(eager=True)
        placed = _with_offsets(rows, offsets, [_FILE], len(scan.inputFiles()))
    else:
        rows = scan.select(
            F.col("_metadata.file_path").alias(_FILE),
            F.col("_metadata.file_block_start").alias(_START),
            F.monotonically_increasing_id().alias(_ROW),
            *columns,
        )
        rows = stored(rows, "numbered-rows")
        splits = rows.groupBy(_FILE, _START).agg(
            F.count(F.lit(1)).alias(_N), F.min(_ROW).alias("__first")
        )
        firsts = splits.select(_FILE, _START, "__first")
        offsets = _offsets(splits.select(_FILE, _START, _N), [_FILE, _START]).join(firsts, [_FILE, _START])
        offsets = offsets.select(_FILE, _START, (F.col(_OFFSET) - F.col("__first")).alias(_OFFSET))
        if durable_offsets:
            offsets = offsets.checkpoint(eager=True)
        placed = _with_offsets(rows, offsets, [_FILE, _START], splits.count())
    position = F.col(_OFFSET) + F.col(_ROW)
    return placed.select(position.cast("bigint").alias(name), *[F.col(f"`{c}`") for c in names])
