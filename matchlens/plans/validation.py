"""Checks of the dimension records before curation.

Every problem that would stop curation (severity ``error``) or silently
change results (severity ``warning``) becomes one row of
(entity, check, severity, value). All checks are aggregates over the
dimension tables themselves; the match table contributes only its column
names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.plans.tables import RESERVED_HERO_NAMES, RESERVED_SKILLS, GameTables
from matchlens.sources.dimensions import bounded_collect
from matchlens.sources.matches import expected_columns

PROBLEM_COLUMNS = ("entity", "check", "severity", "value")


def _rows(df: DataFrame, entity: str, check: str, severity: str, value) -> DataFrame:
    return df.select(
        F.lit(entity).alias("entity"),
        F.lit(check).alias("check"),
        F.lit(severity).alias("severity"),
        value.cast("string").alias("value"),
    )


def _duplicates(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1).select(key)


def dimension_problems(tables: GameTables) -> DataFrame:
    """One row per problem found in heroes, lobbies and cluster records."""
    heroes, parts = tables.heroes, []
    for entity, df in (("heroes", heroes), ("lobbies", tables.lobbies), ("cluster_regions", tables.clusters)):
        parts.append(_rows(_duplicates(df, "id"), entity, "duplicate_id", "error", F.col("id")))
        parts.append(_rows(df.where(F.col("id").isNull()), entity, "null_id", "error", F.col("name")))
    parts.append(_rows(_duplicates(heroes, "name"), "heroes", "duplicate_name", "error", F.col("name")))
    parts.append(
        _rows(
            heroes.where(F.col("name").isin(*sorted(RESERVED_HERO_NAMES))).select("name").distinct(),
            "heroes",
            "reserved_name",
            "error",
            F.col("name"),
        )
    )
    tags = heroes.select(F.explode("skills").alias("skill")).where(F.col("skill").isNotNull()).distinct()
    parts.append(
        _rows(tags.where(F.col("skill").isin(*sorted(RESERVED_SKILLS))), "heroes", "reserved_name", "error", F.col("skill"))
    )
    folded = tags.groupBy(F.lower("skill").alias("folded")).agg(F.count(F.lit(1)).alias("variants"))
    clashing = tags.join(folded.where(F.col("variants") > 1), F.lower(tags["skill"]) == folded["folded"], "left_semi")
    parts.append(_rows(clashing, "heroes", "case_collision", "error", F.col("skill")))

    parts.append(_rows(heroes.where(F.col("skills").isNull()), "heroes", "null_skills", "warning", F.col("name")))
    parts.append(_rows(heroes.where(F.size("skills") == 0), "heroes", "empty_skills", "warning", F.col("name")))
    parts.append(
        _rows(
            heroes.where(F.exists("skills", lambda s: s.isNull())),
            "heroes",
            "null_skill_element",
            "warning",
            F.col("name"),
        )
    )
    nonnull = F.filter("skills", lambda s: s.isNotNull())
    parts.append(
        _rows(
            heroes.where(F.size(nonnull) > F.size(F.array_distinct(nonnull))),
            "heroes",
            "repeated_skill",
            "warning",
            F.col("name"),
        )
    )
    if not _columns_match(tables):
        parts.append(_rows(heroes.sparkSession.range(1), "heroes", "column_mismatch", "error", F.lit(None)))
    return reduce(DataFrame.unionByName, parts)


def _columns_match(tables: GameTables) -> bool:
    """Whether match columns are the header then hero names in ascending id order."""
    rows = bounded_collect(
        tables.heroes.where(F.col("id").isNotNull()).select("id", "name").orderBy("id"), "heroes"
    )
    return list(tables.matches.columns) == expected_columns([r["name"] for r in rows])
