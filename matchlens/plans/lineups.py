"""Team-level analyses: lineups, drafts, skill carriers, hero pairs and matchups.

A *lineup* is the set of heroes one team picked in one match; a *draft* is
the ordered pair (radiant lineup, dire lineup). Lineups are carried as
hero bit masks (``matchlens.operators.team_masks``), so grouping,
counting and distinct-estimation run on fixed-size keys and the hero names
are spelled out only for the few rows that are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions.codes import DIRE, RADIANT, win_rate
from matchlens.operators.ranking import top_k
from matchlens.operators.reshape import pack_columns
from matchlens.operators.team_masks import (
    in_label_order,
    mask_names,
    mask_overlap,
    mask_ranks,
    pair_counts,
    with_team_masks,
)
from matchlens.plans.outcomes import match_outcomes
from matchlens.plans.tables import GameTables, checked_broadcast
from matchlens.sources.dimensions import bounded_collect

# Relative standard deviation asked of the distinct-count sketches (HyperLogLog++).
DISTINCT_RSD = 0.01


def team_masks(tables: GameTables, keep: tuple[str, ...] = ("winner", "has_details", "lobby", "region")) -> DataFrame:
    """Per match row: ``keep`` outcome columns and both teams' hero masks and sizes."""
    o = (match_outcomes(tables) if keep else tables.checked_matches()).select(*keep, pack_columns(tables.hero_names).alias("__codes"))
    return with_team_masks(o, "__codes", len(tables.hero_names), list(keep))


def teams(masks: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """One row per team with at least one pick: ``keep``, team, bits, size.

    Both sides come out of one pass over ``masks`` (an inline of a two-element
    array), so the scan and the mask encoding run once.
    """
    sides = F.array(
        *[
            F.struct(
                F.lit(side).alias("team"),
                F.col(f"{side}_bits").alias("bits"),
                F.col(f"{side}_size").alias("size"),
            )
            for side in (RADIANT, DIRE)
        ]
    )
    return masks.select(*keep, F.inline(sides)).where(F.col("size") > 0)


def most_common_lineups(tables: GameTables, k: int = 10) -> DataFrame:
    """The ``k`` most frequent lineups over all match rows, either team.

    Lineups are counted on their masks; names are spelled out for the rows
    that reach the cut, and ties at the cut go to the lower lineup text.
    """
    masks = team_masks(tables, keep=())
    counts = teams(masks, ()).groupBy("bits").agg(F.count(F.lit(1)).alias("occurrences"))
    # Every lineup tied with the k-th count may still win the tie-break by
    # name, so all of them are named. A scalar subquery gives the k-th count;
    # it aggregates exactly like ``counts``, so Spark reuses that exchange
    # instead of scanning twice.
    kth = counts.orderBy(F.desc("occurrences")).limit(k).agg(F.min("occurrences")).scalar()
    contenders = counts.where(F.col("occurrences") >= kth)
    named = contenders.select(
        mask_names(F.col("bits"), tables.hero_names).alias("lineup"),
        mask_overlap(F.col("bits"), range(len(tables.hero_names))).alias("team_size"),
        F.col("occurrences").cast("bigint").alias("occurrences"),
    )
    return top_k(named, "occurrences", ["lineup"], k)


def approx_distinct_lineups(tables: GameTables, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct lineups per region (teams of detail matches with a known cluster)."""
    masks = team_masks(tables, keep=("has_details", "region"))
    t = teams(masks.where(F.col("has_details") & F.col("region").isNotNull()), ("region",))
    return t.groupBy("region").agg(
        F.approx_count_distinct("bits", rsd).cast("double").alias("distinct_lineups")
    )


def approx_distinct_drafts(tables: GameTables, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct drafts (radiant lineup, dire lineup) per lobby name."""
    masks = team_masks(tables, keep=("has_details", "lobby"))
    draft = F.struct("radiant_bits", "dire_bits")
    return (
        masks.where(F.col("has_details"))
        .groupBy("lobby")
        .agg(F.approx_count_distinct(draft, rsd).cast("double").alias("distinct_drafts"))
    )


def skill_count_win_rates(tables: GameTables) -> DataFrame:
    """Side win rate by number of the side's heroes carrying each skill tag.

    Every detail match has two sides, even one without picks. A side's
    carriers of a tag are ``bit_count(side_mask & tag_mask)``; one row per
    (side, tag) is generated from a literal array of tags, then counted.
    """
    vocab = tables.skill_vocabulary
    position = {name: i for i, name in enumerate(tables.hero_names)}
    carriers = {s: [] for s in vocab}
    for r in bounded_collect(tables.hero_skills(), "hero skills"):
        if r["hero"] in position:
            carriers[r["skill"]].append(position[r["hero"]])
    masks = team_masks(tables, keep=("winner", "has_details")).where(F.col("has_details"))
    per_side_skill = []
    for side in (RADIANT, DIRE):
        bits = F.col(f"{side}_bits")
        won = F.col("winner") == F.lit(side)
        per_side_skill += [
            F.struct(won.alias("won"), F.lit(s).alias("skill"), mask_overlap(bits, carriers[s]).alias("carriers"))
            for s in vocab
        ]
    # Both sides and every tag in one pass: an inline of 2 x tags structs per match.
    sides = masks.select(F.inline(F.array(*per_side_skill)))
    return (
        sides.groupBy("skill", "carriers")
        .agg(
            F.count(F.lit(1)).alias("sides"),
            F.sum(F.col("won").cast("int")).cast("bigint").alias("wins"),
        )
        .select("skill", "carriers", "sides", "wins", win_rate("wins", "sides").alias("win_rate"))
    )


def frequent_hero_combos(tables: GameTables, one_in: int = 1000, least_size: int = 3) -> DataFrame:
    """Sets of ``least_size`` or more heroes that at least one team in ``one_in`` contains.

    Columns: combo, size, teams, wins, win_rate and lift (how much more often than
    if heroes were picked independently). Sets grow by one hero at a time: a team
    passes on only those of its sets that are frequent, as no other can become
    part of a frequent one. Each step counts in every task before its shuffle, and
    joins the frequent sets, whose number depends on ``one_in`` and not on the
    number of matches.
    """
    names = [tables.hero_names[i] for i in in_label_order(tables.hero_names)]
    masks = team_masks(tables, keep=("winner", "has_details")).where("has_details")
    won = F.sum((F.col("team") == F.col("winner")).cast("long"))
    lineups = teams(masks, ("winner",)).groupBy("bits").agg(F.count(F.lit(1)).alias("n"), won.alias("won"))
    lineups = lineups.select("n", "won", mask_ranks(F.col("bits"), tables.hero_names).alias("rest")).checkpoint()
    total = lineups.agg(F.sum("n")).first()[0] or 0

    grown = lineups.withColumn("chosen", F.array().cast("array<int>"))
    levels = []
    while True:
        grown = grown.select("n", "won", "chosen", "rest", F.posexplode("rest").alias("at", "hero")).select(
            "n",
            "won",
            F.concat("chosen", F.array("hero")).alias("chosen"),
            F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"),
        )
        counts = grown.groupBy("chosen").agg(F.sum("n").alias("teams"), F.sum("won").alias("wins"))
        levels.append(counts.where(F.col("teams") * one_in >= total).checkpoint())
        if levels[-1].isEmpty():
            break
        grown = grown.join(checked_broadcast(levels[-1].select("chosen"), "frequent sets"), "chosen", "left_semi")

    share = dict.fromkeys(range(len(names)), 0.0) | {r["chosen"][0]: r["teams"] / total for r in levels[0].collect()}
    shares = F.array(*[F.lit(share[i]) for i in range(len(names))]).cast("array<double>")
    labels = F.array(*[F.lit(n) for n in names]).cast("array<string>")
    found = levels[-1]
    for level in levels[least_size - 1 : -1]:
        found = found.unionByName(level)
    by_chance = F.aggregate("chosen", F.lit(1.0), lambda product, i: product * F.get(shares, i))
    return found.select(
        F.array_join(F.transform("chosen", lambda i: F.get(labels, i)), ",").alias("combo"),
        F.size("chosen").alias("size"),
        "teams",
        "wins",
        win_rate("wins", "teams").alias("win_rate"),
        (F.col("teams") / F.lit(total) / by_chance).alias("lift"),
    )


def hero_pairs(tables: GameTables, matches: DataFrame | None = None) -> DataFrame:
    """Pair counts (``team_masks.pair_counts``) over matches with details, with hero names.

    Columns: hero_a, hero_b, their positions a and b, then the four counts.
    """
    o = match_outcomes(tables, matches=matches).where(F.col("has_details"))
    packed = o.select(
        pack_columns(tables.hero_names).alias("__codes"),
        (F.col("winner") == F.lit(RADIANT)).alias("__rw"),
        (F.col("winner") == F.lit(DIRE)).alias("__dw"),
    )
    counts = pair_counts(packed, "__codes", len(tables.hero_names), "__rw", "__dw")
    names = F.array(*[F.lit(n) for n in tables.hero_names])
    return counts.select(
        F.get(names, F.col("a")).alias("hero_a"), F.get(names, F.col("b")).alias("hero_b"), *counts.columns
    )


def hero_pair_synergy(pairs: DataFrame) -> DataFrame:
    """Unordered same-team pairs (hero_a < hero_b): games, wins, win rate."""
    return pairs.where((F.col("same_games") > 0) & (F.col("hero_a") < F.col("hero_b"))).select(
        "hero_a",
        "hero_b",
        F.col("same_games").alias("games"),
        F.col("same_wins").alias("wins"),
        win_rate("same_wins", "same_games").alias("win_rate"),
    )


def hero_matchups(pairs: DataFrame) -> DataFrame:
    """Ordered opposite-team pairs: games, wins of the first hero, win rate."""
    return pairs.where(F.col("cross_games") > 0).select(
        F.col("hero_a").alias("hero"),
        F.col("hero_b").alias("opponent"),
        F.col("cross_games").alias("games"),
        F.col("cross_wins").alias("wins"),
        win_rate("cross_wins", "cross_games").alias("win_rate"),
    )
