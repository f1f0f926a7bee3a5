"""Helpers for data values used as column names (hero names, skill tags)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Backtick-quote a column name so dots, spaces and backticks are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Column reference by exact name, whatever characters it holds."""
    return F.col(quote(name))
