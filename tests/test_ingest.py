"""Incremental ingest: path order, restarts inside a batch, late files, both formats."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F
from matchlens.plans.curation import match_rows
from matchlens.sources.matches import write_matches_csv


def test_match_files_keep_text_and_order_and_compute_each_row_once(spark, scratch):
    # Cells made up for the test: white space, separators, quotes, empty text and nulls.
    cells = [" 1", "a,b", 'say "x"', "", None, "-1 "]
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def cell(i):
        computed.add(1)
        return cells[i % len(cells)]

    rows = spark.range(60).repartition(7).select(F.col("id").alias("match_id"), F.col("id").cast("string").alias("n"), cell("id").alias("cell"))
    write_matches_csv(rows, f"{scratch}/lines", files=4)
    assert computed.value == 60
    files = sorted(glob.glob(f"{scratch}/lines/part-*"))
    back = [tuple(r) for f in files for r in spark.read.schema("n string, cell string").csv(f).collect()]
    assert len(files) == 4
    assert back == [(str(i), cells[i % len(cells)] or None) for i in range(60)]
