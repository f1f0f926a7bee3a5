"""The wide match table: one row per match, every field text.

Columns are ``winner, cluster_id, game_mode, game_type`` followed by one column
per hero, named by the hero's internal name, in ascending hero id order. The
table has no key; a match is identified by its position (see
``matchlens.operators.row_ids``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.functions.names import col
from matchlens.sources.schemas import MATCH_HEADER, match_schema


# A match row takes some 250 bytes as text, so files hold about 128 MB.
ROWS_PER_FILE = 500_000


class MatchLayoutError(ValueError):
    """The match files do not have the columns the hero list requires."""


def expected_columns(hero_names: Sequence[str]) -> list[str]:
    return [*MATCH_HEADER, *hero_names]


def check_columns(columns: Sequence[str], hero_names: Sequence[str]) -> None:
    """Fail unless ``columns`` are the header columns then the hero names, in order."""
    want = expected_columns(hero_names)
    if list(columns) != want:
        extra = [c for c in columns if c not in set(want)]
        missing = [c for c in want if c not in set(columns)]
        raise MatchLayoutError(
            f"match columns differ from the hero names in id order: "
            f"{len(columns)} columns, {len(want)} expected; "
            f"unexpected {extra[:5]}, missing {missing[:5]}"
        )


def _first_file(spark: SparkSession, path: str | list[str]) -> str:
    files = sorted(spark.read.text(path).inputFiles())
    if not files:
        raise MatchLayoutError(f"no match files under {path}")
    return files[0]


def read_matches_csv(
    spark: SparkSession, path: str | list[str], hero_names: Sequence[str], header: bool = False
) -> DataFrame:
    """Read match CSV files with the declared all-text schema.

    Columns are named winner, cluster_id, game_mode, game_type, then the hero
    names in id order, whatever a header line says (``header`` only skips
    it). The width of the first line (of the first file in path order) must
    be 4 + the number of heroes. Later lines that are short are padded with
    NULLs and long ones are truncated, as the default permissive parser does.
    """
    first = _first_file(spark, path)
    width = len(spark.read.option("header", False).csv(first).columns)
    if width != len(MATCH_HEADER) + len(hero_names):
        raise MatchLayoutError(
            f"first line of {first} has {width} fields, "
            f"expected {len(MATCH_HEADER) + len(hero_names)}"
        )
    return (
        spark.read.schema(match_schema(hero_names))
        .option("header", header)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def _field_count(line: Column) -> Column:
    """Number of fields of a CSV line; separators within quotes don't count."""
    bare = F.regexp_replace(line, r'"(?:\\.|[^"\\])*+"', "")
    return F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + 1


def read_matches_of_any_version(spark: SparkSession, path: str | list[str], hero_names: Sequence[str]) -> DataFrame:
    """Read headerless match CSV files of different widths in one scan.

    New heroes get the highest ids, so files from before their release end earlier.
    Columns that a line lacks are NULL. ``fields`` is the number of fields that the
    line has; ``check_widths`` says whether all files make sense.
    """
    line, width = "__line", len(MATCH_HEADER) + len(hero_names)
    scan = (
        spark.read.schema(match_schema(hero_names).add(line, "string"))
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", line)
        .csv(path)
    )
    # The reader keeps the text of just those lines that don't have every column.
    fields = F.coalesce(_field_count(F.col(line)), F.lit(width)).cast("int").alias("fields")
    return scan.select(*[col(c) for c in expected_columns(hero_names)], fields)


def check_widths(widths: DataFrame, heroes: int) -> None:
    """Fail on files (``file``, ``fields``) with lines of different widths, without heroes or with too many."""
    least, most = len(MATCH_HEADER) + 1, len(MATCH_HEADER) + heroes
    spread = widths.groupBy("file").agg(F.min("fields").alias("least"), F.max("fields").alias("most"))
    wrong = spread.where((F.col("least") < least) | (F.col("most") > most) | (F.col("least") < F.col("most")))
    examples = [f"{r['file']}: {r['least']} to {r['most']}" for r in wrong.orderBy("file").limit(5).collect()]
    if examples:
        raise MatchLayoutError(f"lines of a match file must all have the same {least} to {most} fields, but have {examples}")


def in_files(rows: DataFrame, data: Sequence[Column], order: str = "match_id", files: int | None = None) -> DataFrame:
    """``data`` of all rows, one partition per file, so that partition order and row order are ascending ``order``.

    ``order`` holds positions without large gaps, as match ids are. So a row's file
    follows from its position, and no sample of the rows is needed to find bounds.
    Without ``files`` there is one per ``ROWS_PER_FILE`` rows.
    """
    first, last, n = rows.agg(F.min(order), F.max(order), F.count(F.lit(1))).first()
    files = files or max(1, math.ceil(n / ROWS_PER_FILE))
    width = max(1, math.ceil((last - first + 1) / files)) if n else 1
    file = F.floor((F.col(order) - F.lit(first or 0)) / F.lit(width)).cast("int")
    return rows.select(order, *data).repartitionById(files, file).sortWithinPartitions(order).drop(order)


def write_matches_csv(
    rows: DataFrame, path: str, files: int | None = None, order: str = "match_id", mode: str = "errorifexists"
) -> None:
    """Write match rows as headerless CSV files whose path order is row order.

    ``rows`` carries an ordering column (dropped on write), see ``in_files``. Rows
    become lines before they are brought in order: a line takes some 250 bytes, a
    row of 120 separate text fields eight times as much. White space is written as it
    is, and empty text and NULL are both written as an empty field.
    """
    options = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "emptyValue": "", "nullValue": ""}
    line = F.to_csv(F.struct(*[col(c) for c in rows.columns if c != order]), options).alias("value")
    in_files(rows, [line], order, files).write.mode(mode).text(path)
