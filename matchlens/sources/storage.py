"""Parquet storage of curated tables and results, and scratch locations.

Writes fail when the target folder exists unless overwriting is requested,
so a rerun never silently mixes old and new files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class OutputExists(FileExistsError):
    pass


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path`` (any Hadoop-compatible URI)."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def refuse_existing(spark: SparkSession, paths: list[str], overwrite: bool) -> None:
    """Fail before writing anything if any target exists and overwriting was not asked."""
    if overwrite:
        return
    taken = [p for p in paths if exists(spark, p)]
    if taken:
        raise OutputExists(f"output exists (pass overwrite=True to replace): {taken}")


def write_parquet(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write ``df`` as a Parquet folder; without ``overwrite`` an existing folder is an error."""
    df.write.mode("overwrite" if overwrite else "errorifexists").parquet(path)


def scratch_location(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's checkpoint directory.

    The checkpoint directory is the shared location the cluster names for
    durable intermediate data, so scratch output written here survives the
    loss of any executor.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir (a shared folder) to get scratch locations")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a scratch location and read it back, column by column where that suffices."""
    path = scratch_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
