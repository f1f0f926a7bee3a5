"""Hero embeddings and next-pick recommendation.

* ``hero_embeddings`` - a vector per hero learned by implicit-feedback ALS
  (Spark MLlib) on the hero-by-hero table of same-team games. A pair's
  strength is the positive pointwise mutual information of playing together
  plus that of winning together, so raw popularity does not dominate: heroes
  that are picked together, and win together, more often than chance get
  nearby vectors, which serves similarity search and role clustering.
* ``recommend_next_pick`` - for a partial draft (own side's heroes, enemy
  heroes), rank the heroes still available by the win-model weight for the
  side plus the average smoothed log-odds of winning alongside each own hero
  and against each enemy hero. Drafts are scored in Arrow batches with the
  small (heroes x heroes) pair tables shipped to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens.functions.codes import RADIANT
from matchlens.sources.dimensions import bounded_collect

EMBEDDING_RANK = 8
RECOMMENDATIONS = 5


def hero_embeddings(
    spark: SparkSession, pairs: DataFrame, hero_names: Sequence[str], rank: int = EMBEDDING_RANK, seed: int = 7
) -> DataFrame:
    """(hero, embedding array<double>) for every hero; never co-picked heroes get zeros."""
    ratings = _ppmi(pairs, "same_games").join(_ppmi(pairs, "same_wins"), ["user", "item"], "full").select(
        "user", "item", (F.coalesce("r_same_games", F.lit(0.0)) + F.coalesce("r_same_wins", F.lit(0.0))).cast("float").alias("rating")
    ).where(F.col("rating") > 0)
    als = ALS(
        rank=rank,
        maxIter=15,
        regParam=0.05,
        implicitPrefs=True,
        alpha=1.0,
        userCol="user",
        itemCol="item",
        ratingCol="rating",
        seed=seed,
        coldStartStrategy="nan",
    )
    model = als.fit(ratings)
    heroes = spark.createDataFrame(list(enumerate(hero_names)), "id int, hero string")
    factors = model.userFactors
    zero = F.array_repeat(F.lit(0.0), rank)
    return heroes.join(factors, "id", "left").select(
        "hero", F.coalesce(F.col("features").cast("array<double>"), zero).alias("embedding")
    )


def _ppmi(pairs: DataFrame, count: str) -> DataFrame:
    """(user, item, r_<count>): positive pointwise mutual information of a pair count."""
    from pyspark.sql import Window

    c = pairs.where(F.col(count) > 0).select(F.col("a").alias("user"), F.col("b").alias("item"), F.col(count).cast("double").alias("n"))
    row = F.sum("n").over(Window.partitionBy("user"))
    col_ = F.sum("n").over(Window.partitionBy("item"))
    # One row per hero pair (dimension-bounded), so the grand total is one small window.
    total = F.sum("n").over(Window.partitionBy())
    pmi = F.log(F.col("n") * total / (row * col_))
    return c.select("user", "item", F.greatest(pmi, F.lit(0.0)).alias(f"r_{count}"))


def _log_odds(wins: np.ndarray, games: np.ndarray) -> np.ndarray:
    return np.log((wins + 1.0) / (games - wins + 1.0))


def pair_tables(pairs: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(synergy, matchup) log-odds matrices from the pair counts (heroes x heroes rows at most)."""
    syn = np.zeros((width, width))
    mat = np.zeros((width, width))
    for r in bounded_collect(pairs.select("a", "b", "same_games", "same_wins", "cross_games", "cross_wins"), "hero pairs", width * width):
        if r["same_games"]:
            syn[r["a"], r["b"]] = _log_odds(r["same_wins"], r["same_games"])
        if r["cross_games"]:
            mat[r["a"], r["b"]] = _log_odds(r["cross_wins"], r["cross_games"])
    return syn, mat


def recommend_next_pick(
    drafts: DataFrame,
    hero_names: Sequence[str],
    weights: np.ndarray,
    synergy: np.ndarray,
    matchup: np.ndarray,
    k: int = RECOMMENDATIONS,
) -> DataFrame:
    """Top ``k`` available heroes per draft.

    ``drafts`` has draft_id (bigint), side ('radiant' or 'dire'), own and
    enemy (array<int> hero positions). ``weights`` are win-model weights
    (positive favours radiant). Output: draft_id, side, rank, hero, score.
    """
    width = len(hero_names)
    k = min(k, width)
    names = np.array(hero_names, dtype=object)
    out = pa.schema(
        [("draft_id", pa.int64()), ("side", pa.string()), ("rank", pa.int32()), ("hero", pa.string()), ("score", pa.float64())]
    )

    def masks(col: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        n = len(col)
        m = np.zeros((n, width))
        lengths = col.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        rows = np.repeat(np.arange(n), lengths)
        m[rows, col.flatten().to_numpy(zero_copy_only=False)] = 1.0
        return m, np.maximum(lengths, 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            own, n_own = masks(b.column("own"))
            enemy, n_enemy = masks(b.column("enemy"))
            sign = np.where(np.array(b.column("side").to_pylist()) == "radiant", 1.0, -1.0)
            s = sign[:, None] * weights[None, :] + (own @ synergy) / n_own[:, None] + (enemy @ matchup.T) / n_enemy[:, None]
            s[(own + enemy) > 0] = -np.inf
            top = np.argsort(-s, axis=1, kind="stable")[:, :k]
            n = len(b)
            rows = np.repeat(np.arange(n), k)
            picked = top.reshape(-1)
            vals = s[rows, picked]
            keep = np.isfinite(vals)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(b.column("draft_id").to_numpy(zero_copy_only=False)[rows][keep]),
                    pa.array(np.array(b.column("side").to_pylist(), dtype=object)[rows][keep]),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), n)[keep]),
                    pa.array(names[picked][keep]),
                    pa.array(vals[keep]),
                ],
                schema=out,
            )

    schema = T.StructType(
        [
            T.StructField("draft_id", T.LongType()),
            T.StructField("side", T.StringType()),
            T.StructField("rank", T.IntegerType()),
            T.StructField("hero", T.StringType()),
            T.StructField("score", T.DoubleType()),
        ]
    )
    return drafts.select("draft_id", "side", "own", "enemy").mapInArrow(score, schema)


def open_drafts(drafts: DataFrame, hero_names: list[str]) -> DataFrame:
    """Drafts given as hero names per team, as positions of the side to pick and of the other.

    Null lists count as empty; nulls, repeats and names that no hero has are left out.
    """
    known = F.array(*[F.lit(n) for n in hero_names]).cast("array<string>")

    def positions(team: str) -> Column:
        chosen = F.coalesce(F.array_intersect(team, known), F.array().cast("array<string>"))
        return F.transform(chosen, lambda h: (F.array_position(known, h) - 1).cast("int"))

    radiant_picks = F.col("side") == F.lit(RADIANT)
    return drafts.select(
        "draft_id",
        "side",
        F.when(radiant_picks, positions("radiant")).otherwise(positions("dire")).alias("own"),
        F.when(radiant_picks, positions("dire")).otherwise(positions("radiant")).alias("enemy"),
    )
