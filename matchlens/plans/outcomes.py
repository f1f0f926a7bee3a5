"""Match outcomes and pick facts straight from the wide match rows.

Every wide row already holds its winner code, cluster, game mode and all hero
cells, so a pick never has to be joined back to its match: decoding the row
and looking up the two tiny dimensions (broadcast after a size check) gives
each pick its team, the decoded winner, the lobby and the region in the same
scan stage. Aggregates over picks are then a single scan with map-side
partial aggregation, and the only shuffle carries the already-reduced groups.

Populations (kept apart on purpose):

* all picks - every match row, whatever its lobby, cluster or winner;
* detail picks - picks of rows whose game mode names a lobby;
* region picks - detail picks whose cluster is a known cluster record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions.codes import decode_winner, parse_base10
from matchlens.functions.names import col
from matchlens.operators.reshape import count_code, decode_signed_cells, pack_columns
from matchlens.plans.tables import GameTables

def match_outcomes(tables: GameTables, matches: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per match row: decoded winner, lobby and region beside the hero cells.

    ``matches`` defaults to the checked match scan; ``keep`` names extra
    columns of it to carry (for example ``match_id``). Columns:
    ``winner_code, cluster_text, game_mode_text`` (raw text), ``winner``
    (radiant, dire or draw), ``cluster_key`` and ``lobby_id`` (parsed keys),
    ``lobby`` and ``region`` (NULL when unknown), ``has_details`` (the game
    mode names a lobby), then the hero columns. Consumers pack the hero cells
    (``codes``) in the same expression that uses them, which lets Spark
    generate the explode without materialising an array per row.

    The lobby and cluster records are checked for repeated keys and, when
    small (``tables.MAX_INLINE_LOOKUP``), inlined as literal map lookups so
    the whole step is one projection with no join; larger ones are joined
    (broadcast after a size check).
    """
    m = matches if matches is not None else tables.checked_matches()
    heroes = tables.hero_names
    mode = parse_base10("game_mode")
    cluster_key = parse_base10("cluster_id")
    lobby = tables.lobby_of_mode(mode)
    region = tables.region_of_cluster(cluster_key)
    if lobby is not None and region is not None:
        # Both lookups are small enough to inline: a pure projection, no join.
        lobby_id, lobby_name = lobby
        return m.select(
            *[col(c) for c in keep],
            F.col("winner").alias("winner_code"),
            F.col("cluster_id").alias("cluster_text"),
            F.col("game_mode").alias("game_mode_text"),
            decode_winner("winner").alias("winner"),
            cluster_key.alias("cluster_key"),
            lobby_id.alias("lobby_id"),
            lobby_name.alias("lobby"),
            lobby_id.isNotNull().alias("has_details"),
            region.alias("region"),
            *[col(h) for h in heroes],
        )
    rows = m.select(
        *[col(c) for c in keep],
        F.col("winner").alias("winner_code"),
        F.col("cluster_id").alias("cluster_text"),
        F.col("game_mode").alias("game_mode_text"),
        decode_winner("winner").alias("winner"),
        cluster_key.alias("cluster_key"),
        mode.alias("__mode"),
        *[col(h) for h in heroes],
    )
    lobbies = tables.lobby_lookup()
    clusters = tables.cluster_lookup()
    joined = rows.join(lobbies, rows["__mode"] == lobbies["__mode_key"], "left").join(
        clusters, rows["cluster_key"] == clusters["__cluster_key"], "left"
    )
    return joined.select(
        *[col(c) for c in keep],
        "winner_code",
        "cluster_text",
        "game_mode_text",
        "winner",
        "cluster_key",
        "lobby_id",
        "lobby",
        F.col("lobby_id").isNotNull().alias("has_details"),
        "region",
        *[col(h) for h in heroes],
    )


def codes(tables: GameTables) -> F.Column:
    """The hero cells of a match row packed into one array, in hero id order."""
    return pack_columns(tables.hero_names)


def with_team_sizes(outcomes: DataFrame, tables: GameTables) -> DataFrame:
    """Add radiant_size and dire_size: hero cells exactly '1' and exactly '-1'."""
    return outcomes.select(
        "*",
        count_code(codes(tables), "1").alias("radiant_size"),
        count_code(codes(tables), "-1").alias("dire_size"),
    )


def outcome_picks(tables: GameTables, outcomes: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per pick with its match's outcome: ``keep``, outcome columns, hero, team, won.

    ``won`` is true when the match has details and the pick's team is the
    decoded winner (draws have no winning pick).
    """
    o = outcomes if outcomes is not None else match_outcomes(tables, keep=keep)
    carried = (*keep, "winner", "lobby", "has_details", "region", "cluster_key")
    picks = decode_signed_cells(o, tables.hero_names, carried)
    return picks.select(
        "*", (F.col("has_details") & (F.col("team") == F.col("winner"))).alias("won")
    )


def pick_cube(picks: DataFrame) -> DataFrame:
    """Pick counts by (hero, team, has_details, won, lobby, region).

    The grouping keys are all dimension-bounded, so this aggregate is small
    (heroes x teams x lobbies x regions at most) whatever the number of
    matches; Spark reduces it map-side before the one shuffle.
    """
    return picks.groupBy("hero", "team", "has_details", "won", "lobby", "region").agg(
        F.count(F.lit(1)).alias("n")
    )


def pick_counts(tables: GameTables) -> DataFrame:
    """Picks by (hero, team) over all match rows; reads nothing but the hero columns."""
    picks = decode_signed_cells(tables.checked_matches(), tables.hero_names, [])
    return picks.groupBy("hero", "team").agg(F.count(F.lit(1)).alias("n"))


def raw_pick_cube(tables: GameTables) -> DataFrame:
    """``pick_cube`` computed from the raw match rows in one scan."""
    return pick_cube(outcome_picks(tables))
