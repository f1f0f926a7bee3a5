"""Curation: raw dimensions and wide match rows become four curated tables.

* ``ohe_heroes`` - id, name, localized_name, then one 0/1 column per skill tag;
* ``match_details`` - match_id, cluster_id (parsed), winner (decoded), lobby,
  for matches whose game mode names a lobby;
* ``match_hero_names`` - one row per pick: match_id, hero, team;
* ``regions`` - cluster_id, region.

Beside them, ``quarantine`` lists every match field that is no recognised code;
it removes nothing from the other tables.

Match ids are row positions (``matchlens.operators.row_ids``). The per-file
offsets are computed once and checkpointed, so all tables use the same ids. The
wide hero columns are read once: their marked cells, about ten a match, are stored
and give both the picks and the quarantined cells. Everything else comes from the
three header columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.functions.codes import decode_winner, parse_base10
from matchlens.functions.names import col
from matchlens.operators.reshape import (
    decode_marked_cells,
    decode_signed_cells,
    marked_cells,
    multi_hot_columns,
    multi_hot_vector,
    pack_columns,
)
from matchlens.operators.row_ids import with_row_position
from matchlens.plans.quality import match_cell_anomalies
from matchlens.plans.tables import GameTables
from matchlens.sources.storage import refuse_existing, stored, write_parquet

CURATED_TABLES = ("ohe_heroes", "match_details", "match_hero_names", "regions")
QUARANTINE = "quarantine"


def curated_regions(tables: GameTables) -> DataFrame:
    """Cluster records renamed to (cluster_id, region); names are kept exactly."""
    return tables.curated_regions()


def hero_skill_columns(tables: GameTables) -> DataFrame:
    """Heroes with one 0/1 int column per skill tag of the sorted vocabulary."""
    return multi_hot_columns(
        tables.heroes, "skills", tables.skill_vocabulary, ["id", "name", "localized_name"]
    )


def hero_skill_vector(tables: GameTables) -> DataFrame:
    """Heroes with ``flags``: array<int> over the sorted skill vocabulary."""
    return tables.heroes.select(
        "id", "name", "localized_name", multi_hot_vector(F.col("skills"), tables.skill_vocabulary).alias("flags")
    )


def match_rows(tables: GameTables, durable_ids: bool = False) -> DataFrame:
    """The checked match scan with ``match_id`` prepended.

    With ``durable_ids`` the small per-file offset table is checkpointed, so
    every plan built on the result uses the same, already assigned offsets.
    """
    return with_row_position(tables.checked_matches(), durable_offsets=durable_ids)


def curated_match_details(tables: GameTables, rows: DataFrame | None = None) -> DataFrame:
    """Matches whose game mode names a lobby: match_id, cluster_id, winner, lobby.

    The lobby is found by ``parsed(game_mode) = lobby id + offset``, as a
    literal map lookup when the lobby table is small and an inner join
    against the broadcast records otherwise; other matches are left out here
    but keep their picks in ``match_hero_names``.
    """
    r = rows if rows is not None else match_rows(tables)
    inline = tables.lobby_of_mode(parse_base10("game_mode"))
    if inline is not None:
        lobby_id, lobby = inline
        return r.where(lobby_id.isNotNull()).select(
            "match_id",
            parse_base10("cluster_id").alias("cluster_id"),
            decode_winner("winner").alias("winner"),
            lobby.alias("lobby"),
        )
    m = r.select(
        "match_id",
        parse_base10("cluster_id").alias("cluster_id"),
        decode_winner("winner").alias("winner"),
        parse_base10("game_mode").alias("__mode"),
    )
    lob = tables.lobby_lookup()
    return m.join(lob, m["__mode"] == lob["__mode_key"], "inner").select(
        "match_id", "cluster_id", "winner", "lobby"
    )


def decode_match_picks(tables: GameTables, rows: DataFrame | None = None) -> DataFrame:
    """One row per hero cell holding exactly '1' (radiant) or '-1' (dire)."""
    r = rows if rows is not None else match_rows(tables)
    return decode_signed_cells(r, tables.hero_names, ["match_id"])


def pack_hero_indicators(tables: GameTables, rows: DataFrame | None = None) -> DataFrame:
    """match_id and ``codes``: the hero cells as one array in hero id order."""
    r = rows if rows is not None else match_rows(tables)
    return r.select("match_id", pack_columns(tables.hero_names).alias("codes"))


def check_dimensions(tables: GameTables) -> None:
    """Fail on any error-level dimension problem before anything is written.

    The facts curation needs anyway - the hero order, the skill vocabulary
    and the lobby and cluster lookups, all collected with a size cap - are
    where repeated or missing ids, repeated or reserved names, tags that
    differ only by case and a match layout that disagrees with the heroes
    are detected, so checking costs no extra pass. ``dimension_problems``
    lists every problem, warnings included, as a report.
    """
    tables.hero_rows
    tables.skill_vocabulary
    tables.lobby_lookup()
    tables.cluster_lookup()
    tables.checked_matches()


def curate(
    spark: SparkSession,
    tables: GameTables,
    out: str,
    overwrite: bool = False,
) -> DataFrame:
    """Run curation: validate, assign match ids once, write four Parquet folders and the quarantine.

    Nothing is written if a dimension check fails or (without ``overwrite``)
    an output folder exists. Returns (table, rows) for the four curated tables.
    """
    check_dimensions(tables)
    paths = {t: f"{out.rstrip('/')}/{t}" for t in (*CURATED_TABLES, QUARANTINE)}
    refuse_existing(spark, list(paths.values()), overwrite)

    rows = match_rows(tables, durable_ids=True)
    write_parquet(hero_skill_columns(tables), paths["ohe_heroes"], overwrite)
    write_parquet(curated_regions(tables), paths["regions"], overwrite)
    write_parquet(curated_match_details(tables, rows), paths["match_details"], overwrite)
    cells = stored(marked_cells(rows, tables.hero_names, ["match_id"]), "marked-cells")
    write_parquet(decode_marked_cells(cells, tables.hero_names, ["match_id"]), paths["match_hero_names"], overwrite)
    write_parquet(match_cell_anomalies(tables, rows, cells), paths[QUARANTINE], overwrite)

    counts = [
        spark.read.parquet(paths[t]).select(F.lit(t).alias("table"), F.count(F.lit(1)).alias("rows"))
        for t in CURATED_TABLES
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def read_curated(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Open the four curated Parquet tables under ``base``."""
    return {t: spark.read.parquet(f"{base.rstrip('/')}/{t}") for t in CURATED_TABLES}


def hero_column_order(tables: GameTables) -> DataFrame:
    """(position, id, name) of heroes by ascending id, after checking the match columns."""
    tables.checked_matches()
    order = Window.orderBy("id")
    return tables.heroes.where(F.col("id").isNotNull()).select(
        (F.row_number().over(order) - 1).cast("int").alias("position"), "id", "name"
    )


def match_id_rows(tables: GameTables) -> DataFrame:
    """match_id beside the four header columns, text unchanged."""
    return match_rows(tables).select("match_id", *[col(c) for c in ("winner", "cluster_id", "game_mode", "game_type")])
