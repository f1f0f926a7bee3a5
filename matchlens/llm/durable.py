"""Intermediate tables that survive the loss of an executor."""

from __future__ import annotations

import tempfile

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def shared_folder(spark: SparkSession) -> str:
    """The folder for stored intermediate tables: the one named by ``spark.checkpoint.dir``.

    Only a local session without that setting gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        named = spark.conf.get("spark.checkpoint.dir", None)
        if not named and not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(named or tempfile.mkdtemp(prefix="run-"))
    return sc.getCheckpointDir()


def durable(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared folder and continue from the stored rows."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under a new name in the shared folder and read it back."""
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def nearby(keys: DataFrame) -> DataFrame:
    """``keys`` stored, and marked for broadcast if they are few enough; a join shuffles them otherwise."""
    kept = durable(keys)
    return F.broadcast(kept) if kept.count() <= BROADCAST_ROWS else kept
