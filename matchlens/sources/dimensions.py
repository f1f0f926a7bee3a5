"""Dimension sources and sinks: heroes, lobbies and server clusters.

Dimensions are small and fixed (they describe the game, not its history), but
their size is still checked before anything is collected or broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.sources.schemas import DIMENSION_RECORDS, wrapped_dimension

# Largest dimension this library will collect to name columns or broadcast.
MAX_DIMENSION_ROWS = 100_000


class DimensionTooLarge(ValueError):
    pass


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table."""
    return spark.read.parquet(path)


def read_wrapped_json(spark: SparkSession, path: str, entity: str, multi_line: bool = True) -> DataFrame:
    """Read JSON documents that each wrap an array of records under ``entity``.

    The schema is declared, not inferred; the array is unwrapped into one row
    per record, keeping only the record's fields. ``multi_line`` reads each
    file as one document; without it every line is a document.
    """
    schema = wrapped_dimension(entity, DIMENSION_RECORDS[entity])
    docs = spark.read.schema(schema).option("multiLine", multi_line).json(path)
    return docs.select(F.inline(F.col(entity)))


def write_wrapped_json(records: DataFrame, path: str, entity: str, mode: str = "errorifexists") -> None:
    """Write a dimension as one multi-line JSON document ``{entity: [records...]}``.

    The layout is a single document, so it is produced by one task; the row
    count is checked first so that only a dimension-sized table takes this path.
    """
    n = records.count()
    if n > MAX_DIMENSION_ROWS:
        raise DimensionTooLarge(f"{entity}: {n} records exceed {MAX_DIMENSION_ROWS}")
    cols = records.columns
    doc = records.agg(
        F.collect_list(F.struct(*[F.col(f"`{c}`") for c in cols])).alias(entity)
    ).select(F.to_json(F.struct(entity), {"ignoreNullFields": "false", "pretty": "true"}).alias("value"))
    doc.coalesce(1).write.mode(mode).text(path)


def bounded_collect(df: DataFrame, what: str, limit: int = MAX_DIMENSION_ROWS) -> list:
    """Collect a dimension-sized result, refusing anything above ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise DimensionTooLarge(f"{what}: more than {limit} rows")
    return rows
