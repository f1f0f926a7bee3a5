"""The raw game tables and the small facts every job derives from the dimensions.

``GameTables`` bundles the three dimensions with the wide match scan. The
dimension-derived facts (hero order, skill vocabulary) are collected once, with
a size cap, because they name columns and so must be known when the plan is
built. Everything that grows with the match history stays distributed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.session import tune_for_wide_rows
from matchlens.sources.dimensions import MAX_DIMENSION_ROWS, bounded_collect
from matchlens.sources.matches import MATCH_HEADER, check_columns


class DimensionError(ValueError):
    """A dimension table would stop curation or silently change results."""


# Hero names may not take the name of a fixed match column; skill tags may not
# take the name of a fixed curated hero column.
RESERVED_HERO_NAMES = frozenset(MATCH_HEADER)
RESERVED_SKILLS = frozenset({"id", "name", "localized_name"})


def checked_broadcast(df: DataFrame, what: str, limit: int = MAX_DIMENSION_ROWS) -> DataFrame:
    """Broadcast ``df`` only after counting it; beyond ``limit`` rows, join normally."""
    n = df.count()
    return F.broadcast(df) if n <= limit else df


def _repeated(df: DataFrame, key: str) -> list:
    """The first repeated keys, for a message."""
    dup = df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1).select(key)
    return [r[0] for r in dup.orderBy(key).limit(20).collect()]


# Lookups up to this many entries are inlined into the plan as literal maps.
MAX_INLINE_LOOKUP = 2_000


def checked_lookup(df: DataFrame, key: str, what: str, limit: int = MAX_DIMENSION_ROWS) -> DataFrame:
    """A lookup table that is unique on ``key``, broadcast when its size allows.

    One small job counts the rows and distinct keys: null keys match nothing and
    repeated keys would multiply fact rows in every join, so they are an error; the row count
    decides between a broadcast and an ordinary shuffled join.
    """
    stats = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(key).alias("keys"),
        F.count_distinct(key).alias("distinct_keys"),
    ).first()
    if stats["rows"] != stats["keys"]:
        raise DimensionError(f"{what}: a record has no {key}")
    if stats["keys"] != stats["distinct_keys"]:
        raise DimensionError(f"{what}: repeated {key} {_repeated(df, key)}")
    return F.broadcast(df) if stats["rows"] <= limit else df


@dataclass
class GameTables:
    """Raw heroes, lobbies, cluster records and the wide match scan."""

    heroes: DataFrame
    lobbies: DataFrame
    clusters: DataFrame
    matches: DataFrame
    lobby_offset: int = 1

    @classmethod
    def from_parquet(
        cls,
        spark: SparkSession,
        folder: str,
        matches_path: str | None = None,
        lobby_offset: int = 1,
    ) -> "GameTables":
        """Open ``heroes``, ``lobbies``, ``cluster_regions`` and ``matches`` Parquet tables.

        The session is tuned for the wide match rows (see ``matchlens.session``).
        """
        tune_for_wide_rows(spark)
        read = spark.read.parquet
        return cls(
            heroes=read(f"{folder}/heroes.parquet"),
            lobbies=read(f"{folder}/lobbies.parquet"),
            clusters=read(f"{folder}/cluster_regions.parquet"),
            matches=read(matches_path or f"{folder}/matches.parquet"),
            lobby_offset=lobby_offset,
        )

    @classmethod
    def from_raw_files(
        cls,
        spark: SparkSession,
        heroes_json: str,
        lobbies_json: str,
        regions_json: str,
        matches_csv: str,
        lobby_offset: int = 1,
    ) -> "GameTables":
        """Open the raw layout: three wrapped JSON documents and headerless match CSV files.

        The hero list (ascending id) names the CSV columns five onwards.
        """
        from matchlens.sources.dimensions import read_wrapped_json
        from matchlens.sources.matches import read_matches_csv

        tune_for_wide_rows(spark)
        heroes = read_wrapped_json(spark, heroes_json, "heroes")
        lobbies = read_wrapped_json(spark, lobbies_json, "lobbies")
        clusters = read_wrapped_json(spark, regions_json, "regions")
        names = cls(heroes, lobbies, clusters, heroes.limit(0)).hero_names
        return cls(heroes, lobbies, clusters, read_matches_csv(spark, matches_csv, names), lobby_offset)

    def with_matches(self, matches: DataFrame) -> "GameTables":
        return GameTables(self.heroes, self.lobbies, self.clusters, matches, self.lobby_offset)

    # ---- facts derived from the dimensions -------------------------------

    @cached_property
    def hero_rows(self) -> list:
        """Heroes in ascending id order as (position, id, name), validated.

        The hero list names the match columns, so it is collected (with a
        size cap); repeated ids or names and reserved names are errors.
        """
        rows = bounded_collect(self.heroes.select("id", "name").orderBy("id"), "heroes")
        if any(r["id"] is None for r in rows):
            raise DimensionError("heroes: a record has no id")
        ids = [r["id"] for r in rows if r["id"] is not None]
        names = [r["name"] for r in rows]
        if len(set(ids)) != len(ids):
            raise DimensionError(f"heroes: repeated id {sorted({i for i in ids if ids.count(i) > 1})}")
        if len(set(names)) != len(names):
            raise DimensionError(f"heroes: repeated name {sorted({n for n in names if names.count(n) > 1})}")
        reserved = sorted(RESERVED_HERO_NAMES.intersection(names))
        if reserved:
            raise DimensionError(f"heroes: names {reserved} collide with match columns")
        return [(i, r["id"], r["name"]) for i, r in enumerate(r for r in rows if r["id"] is not None)]

    @cached_property
    def hero_names(self) -> list[str]:
        """Hero names in ascending id order: the names of match columns five onwards."""
        return [name for _, _, name in self.hero_rows]

    def checked_matches(self) -> DataFrame:
        """The match scan after checking its columns against the hero order."""
        check_columns(self.matches.columns, self.hero_names)
        return self.matches

    @cached_property
    def skill_vocabulary(self) -> list[str]:
        """Distinct non-null skill tags in ascending binary order, checked for clashes."""
        tags = (
            self.heroes.select(F.explode("skills").alias("skill"))
            .where(F.col("skill").isNotNull())
            .distinct()
            .orderBy("skill")
        )
        vocab = [r[0] for r in bounded_collect(tags, "skill vocabulary")]
        folded: dict[str, list[str]] = {}
        for t in vocab:
            folded.setdefault(t.lower(), []).append(t)
        clashes = [v for v in folded.values() if len(v) > 1]
        if clashes:
            raise DimensionError(f"skills differ only by case: {clashes}")
        reserved = sorted(RESERVED_SKILLS.intersection(vocab))
        if reserved:
            raise DimensionError(f"skills {reserved} collide with hero columns")
        return vocab

    def hero_skills(self) -> DataFrame:
        """Bridge of (hero, skill): each hero's distinct non-null tags."""
        return self.heroes.select(
            F.col("name").alias("hero"),
            F.explode(F.array_distinct(F.filter("skills", lambda s: s.isNotNull()))).alias("skill"),
        )

    @cached_property
    def _lobby_rows(self) -> list | None:
        return _small_lookup_rows(self.lobbies, "lobbies")

    @cached_property
    def _cluster_rows(self) -> list | None:
        return _small_lookup_rows(self.clusters, "cluster_regions")

    @cached_property
    def _lobbies(self) -> DataFrame:
        if self._lobby_rows is not None:
            return F.broadcast(self.lobbies)
        return checked_lookup(self.lobbies, "id", "lobbies")

    @cached_property
    def _clusters(self) -> DataFrame:
        if self._cluster_rows is not None:
            return F.broadcast(self.clusters)
        return checked_lookup(self.clusters, "id", "cluster_regions")

    def lobby_of_mode(self, mode: F.Column) -> tuple[F.Column, F.Column] | None:
        """(lobby id, lobby name) for a parsed game mode, as literal map lookups.

        None when the lobby table is too large to inline (use ``lobby_lookup``).
        """
        rows = self._lobby_rows
        if rows is None:
            return None
        key = F.try_subtract(mode, F.lit(self.lobby_offset))  # null, so no lobby, where it would overflow
        ids = _literal_map([(k, k) for k, _ in rows], "bigint")
        names = _literal_map(rows, "string")
        return F.element_at(ids, key), F.element_at(names, key)

    def region_of_cluster(self, cluster_key: F.Column) -> F.Column | None:
        """Region name for a parsed cluster key as a literal map lookup, or None if too large."""
        rows = self._cluster_rows
        if rows is None:
            return None
        return F.element_at(_literal_map(rows, "string"), cluster_key)

    def lobby_lookup(self) -> DataFrame:
        """Lobby records keyed by the game mode that names them (lobby id + offset)."""
        return self._lobbies.select(
            (F.col("id") + F.lit(self.lobby_offset)).alias("__mode_key"),
            F.col("id").alias("lobby_id"),
            F.col("name").alias("lobby"),
        )

    def cluster_lookup(self) -> DataFrame:
        """Cluster records as (cluster key, region)."""
        return self._clusters.select(F.col("id").alias("__cluster_key"), F.col("name").alias("region"))

    def curated_regions(self) -> DataFrame:
        """Cluster records renamed to (cluster_id, region); names kept exactly."""
        return self._clusters.select(F.col("id").alias("cluster_id"), F.col("name").alias("region"))


def _small_lookup_rows(df: DataFrame, what: str) -> list | None:
    """(id, name) pairs of a lookup small enough to inline, checked for repeated ids.

    One job collects at most ``MAX_INLINE_LOOKUP + 1`` rows; a larger table
    returns None and is joined instead (see ``checked_lookup``).
    """
    rows = df.select("id", "name").limit(MAX_INLINE_LOOKUP + 1).collect()
    if len(rows) > MAX_INLINE_LOOKUP:
        return None
    if any(r[0] is None for r in rows):
        raise DimensionError(f"{what}: a record has no id")
    ids = [r[0] for r in rows if r[0] is not None]
    if len(set(ids)) != len(ids):
        repeated = sorted({i for i in ids if ids.count(i) > 1})
        raise DimensionError(f"{what}: repeated id {repeated}")
    return [(r[0], r[1]) for r in rows if r[0] is not None]


def _literal_map(pairs: list, value_type: str) -> F.Column:
    if not pairs:
        return F.create_map().cast(f"map<bigint,{value_type}>")
    flat = []
    for k, v in pairs:
        flat += [F.lit(k).cast("bigint"), F.lit(v).cast(value_type)]
    return F.create_map(*flat)
