"""Session settings for the wide match table.

A match row has four header columns plus one per hero (about 120). Spark
turns off both whole-stage code generation and the vectorized Parquet reader
for plans wider than ``spark.sql.codegen.maxFields`` (100 by default), which
makes every scan of the match table row-by-row and several times slower.
``tune_for_wide_rows`` raises that limit, and caps generated method size so
that an oversized method falls back to split expression code instead of
running without JIT compilation. Both are runtime SQL settings; only values
below what the table needs are changed.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

WIDE_ROW_FIELDS = 1000
HUGE_METHOD_LIMIT = 8000


def tune_for_wide_rows(spark: SparkSession, fields: int = WIDE_ROW_FIELDS) -> None:
    """Keep codegen and vectorized reads on for tables up to ``fields`` columns."""
    current = int(spark.conf.get("spark.sql.codegen.maxFields", "100"))
    if current < fields:
        spark.conf.set("spark.sql.codegen.maxFields", str(fields))
    limit = int(spark.conf.get("spark.sql.codegen.hugeMethodLimit", "65535"))
    if limit > HUGE_METHOD_LIMIT:
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", str(HUGE_METHOD_LIMIT))
