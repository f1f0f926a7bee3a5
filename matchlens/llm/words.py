"""Words as maximal runs of characters other than ASCII white space, in Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
GAP = r"[\x20\x09-\x0D]+"


def word_array(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null, empty or blank text."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, GAP)).otherwise(F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    """Number of words of ``text`` as long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")
