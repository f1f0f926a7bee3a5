"""Toxicity scores by gradient-boosted trees over dense features of the text.

The features are rates of insults from a lexicon, of insults close to a word of
address, of words that hide an insult behind digits or signs, of capitals and of
punctuation. The lexicon joins a short built-in list with words that labelled
toxic texts use and clean ones do not. Trees are fitted with Spark's MLlib, and
their scores become probabilities by isotonic regression on labelled rows that
the trees have not seen.

Odd input: null and empty texts have all rates 0 and get the score of such texts;
labels of 0 and 1 only are learnt from, and where one of them is missing every text
gets the share of toxic labels; repeated rows score alike; an empty table gives an
empty result. Other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.durable import durable
from matchlens.llm.text_features import texts_of

INSULTS = ("bastard", "dumb", "fool", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "worthless")
ADDRESS = {"you", "your", "you're", "u", "du", "dich", "dir", "tu", "toi", "te", "vous", "usted", "tú", "ti"}
#: Digits and signs written for letters.
DISGUISE = str.maketrans("013457@$!|", "oieastasii")
WORD = re.compile(r"[^\W_](?:[\w@$!|*'’-]*[^\W_])?")
HIDDEN = re.compile(r"[^\W\d_]*[0-9@$!|*][\w@$!|*]*[^\W_]")
NEAR = 5
FEATURES = ["insult_rate", "insult_kinds", "insult_near_address", "address_rate", "hidden_rate", "capital_rate", "mark_rate", "sign_rate", "log_length"]
LEXICON_WORDS = 200
MINING_ROWS = 20_000
CANDIDATES = 20_000
LEAST_CALIBRATED = 10


def _usable(labels: DataFrame) -> DataFrame:
    return labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))


def lexicon(docs: DataFrame, labels: DataFrame, most: int = LEXICON_WORDS, sample_rows: int = MINING_ROWS) -> frozenset[str]:
    """The built-in insults and up to ``most`` words typical of toxic texts.

    Mined from about ``sample_rows`` labelled texts, read whole. A word must be in one toxic text of 250 at least, thirty times as often
    as in clean ones, and follow five different words there: copies of one text
    repeat their words too, but always after the same ones.
    """
    toxic, clean = _usable(labels).agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    if not toxic:
        return frozenset(INSULTS)
    cut = min(1.0, sample_rows / (toxic + clean))
    sampled = F.pmod(F.xxhash64("doc_id", F.lit("lexicon")), F.lit(1 << 20)) < cut * (1 << 20)
    rows = durable(docs.select("doc_id", "text").where(sampled).join(_usable(labels).where(sampled), "doc_id").select("text", "toxic"))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[str, list[int]] = {}
            for part, texts in texts_of(batch):
                for text, label in zip(texts, part.column("toxic").to_pylist()):
                    for word in set(WORD.findall(text.lower())):
                        seen.setdefault(word, [0, 0])[label] += 1
            words = list(seen)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array([seen[w][0] for w in words], pa.int64()), pa.array([seen[w][1] for w in words], pa.int64())],
                ["word", "clean", "toxic"],
            )

    totals = rows.mapInArrow(counts, "word string, clean bigint, toxic bigint").groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    n_toxic, n_clean = max(1.0, toxic * cut), max(1.0, clean * cut)
    often = (F.col("toxic") >= 5) & (F.col("toxic") / n_toxic >= 0.004)
    typical = F.col("toxic") / n_toxic >= 30 * (F.col("clean") + 0.5) / n_clean
    candidates = frozenset(r["word"] for r in totals.where(often & typical).orderBy(F.desc("toxic"), "word").limit(CANDIDATES).collect())

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs: set[tuple[str, str]] = set()
            for _, texts in texts_of(batch):
                for text in texts:
                    words = WORD.findall(text.lower())
                    pairs.update((w, before) for before, w in zip(words, words[1:]) if w in candidates)
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.string()) for i in (0, 1)], ["word", "before"])

    pairs = rows.where("toxic = 1").mapInArrow(contexts, "word string, before string").distinct()
    found = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where("n >= 5").orderBy(F.desc("n"), "word").limit(most)
    return frozenset(INSULTS) | {r["word"] for r in found.collect()}


def measure(text: str, insults: frozenset[str]) -> list[float]:
    """The features of one text, in the order of ``FEATURES``."""
    lower = text.lower()
    words = WORD.findall(lower)
    n, length = max(1, len(words)), max(1, len(text))
    hits = [] if insults.isdisjoint(words) else [i for i, w in enumerate(words) if w in insults]
    address = [] if ADDRESS.isdisjoint(words) else [i for i, w in enumerate(words) if w in ADDRESS]
    near = 0
    if hits and address:
        after = np.searchsorted(address, hits)
        spots = np.array([-(10**9), *address, 10**9])
        near = int((np.minimum(np.array(hits) - spots[after], spots[after + 1] - np.array(hits)) <= NEAR).sum())
    hidden = sum(w.translate(DISGUISE) in insults or ("*" in w and len(w) > 3 and _masked(w, insults)) for w in HIDDEN.findall(lower))
    raw = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=128)
    marks, signs = raw[33] + raw[63], raw[[35, 36, 37, 38, 42, 64, 124]].sum()
    kinds = len({words[i] for i in hits})
    return [100 * len(hits) / n, kinds, near, 100 * len(address) / n, 100 * hidden / n, raw[65:91].sum() / length, marks / length, signs / length, float(np.log1p(length))]


def _masked(word: str, insults: frozenset[str]) -> bool:
    pattern = re.compile(re.escape(word).replace(r"\*", "."))
    return any(pattern.fullmatch(i) for i in insults)


def features(docs: DataFrame, insults: frozenset[str]) -> DataFrame:
    """``doc_id`` and ``features`` for every whole text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in texts_of(batch):
                values = pa.array([measure(t, insults) for t in texts], pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), values], ["doc_id", "features"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {key}, features array<double>")


@dataclass
class ToxicityModel:
    """Fitted trees, and the steps that turn their scores into probabilities. Without trees the first probability holds for all."""

    trees: GBTClassificationModel | None
    raw: np.ndarray
    probability: np.ndarray


def fit(
    measured: DataFrame, labels: DataFrame, trees: int = 12, depth: int = 3, least_calibrated: int = LEAST_CALIBRATED
) -> ToxicityModel:
    """Learn from the features of all labelled texts; a fifth of them, by a hash of the key, only calibrates.

    With fewer than ``least_calibrated`` rows of either label in that fifth, the
    trees' own probabilities stand. Rows with one tree score enter the calibration
    as one weighted point, so its size is that of the trees, not of the labels.
    """
    folded = measured.join(_usable(labels), "doc_id").withColumn("_fold", F.pmod(F.xxhash64("doc_id", F.lit("folds")), F.lit(5)))
    vectors = durable(folded).select(array_to_vector("features").alias("features"), F.col("toxic").cast("double").alias("toxic"), "_fold")
    share, kinds = vectors.agg(F.coalesce(F.avg("toxic"), F.lit(0.0)), F.count_distinct(F.when(F.col("_fold") > 0, F.col("toxic")))).first()
    if kinds < 2:
        return ToxicityModel(None, np.array([0.0]), np.array([share]))
    model = GBTClassifier(labelCol="toxic", maxIter=trees, maxDepth=depth, seed=1, maxBins=64).fit(vectors.where("_fold > 0"))
    held = model.transform(vectors.where("_fold = 0")).select(vector_to_array("probability")[1].alias("raw"), "toxic")
    if held.groupBy("toxic").count().where(F.col("count") >= least_calibrated).count() < 2:
        return ToxicityModel(model, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    points = held.groupBy("raw").agg(F.avg("toxic").alias("toxic"), F.count(F.lit(1)).cast("double").alias("weight"))
    steps = IsotonicRegression(featuresCol="raw", labelCol="toxic", weightCol="weight").fit(points)
    return ToxicityModel(model, steps.boundaries.toArray(), steps.predictions.toArray())


def predict(measured: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` for every text: the probability that it is toxic.

    Between calibration steps the score is interpolated; the trees' own score has a
    small share, so that texts on one step keep their order.
    """
    if model.trees is None:
        return measured.select("doc_id", F.lit(float(model.probability[0])).alias("score"))
    vectors = measured.select("doc_id", array_to_vector("features").alias("features"))
    raw = model.trees.transform(vectors).select("doc_id", vector_to_array("probability")[1].alias("raw"))
    level = F.lit(float(model.probability[0]))
    points = list(zip(model.raw.tolist(), model.probability.tolist()))
    for (x0, y0), (x1, y1) in zip(points, points[1:]):
        between = F.lit(y0) if x1 <= x0 else F.lit(y0) + (F.col("raw") - x0) * ((y1 - y0) / (x1 - x0))
        level = F.when(F.col("raw") >= x0, F.least(F.lit(max(y0, y1)), between)).otherwise(level)
    return raw.select("doc_id", (0.98 * F.greatest(F.lit(0.0), F.least(F.lit(1.0), level)) + 0.02 * F.col("raw")).alias("score"))


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores for all texts of ``docs`` by a model learnt from those that ``labels`` marks. Each text is read once for both."""
    measured = durable(features(docs, lexicon(docs, labels)))
    return predict(measured, fit(measured, labels))
