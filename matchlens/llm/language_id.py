"""Language identification in two steps: the family, then the language within it.

Texts become profiles of hashed letter runs. Linear support vector machines first
tell language families apart, one against the rest. Within a family there is one
machine for each pair of languages, so close relatives are compared only with each
other, and the language that wins most of its pairs is taken. The machines are fitted on a bounded sample of labelled texts, each read whole, and
are small enough to travel with every task.

Odd input: null texts and texts without a letter are ``und`` with score 0; rows
without a label are not learnt from; with a single known language every text with
letters gets it, and with none every text is ``und``. Repeated rows get equal answers, an empty table gives an
empty result, and columns other than the key and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.text_features import gram_profile, texts_of

#: Families of common language codes; any other code is a family of its own.
FAMILIES = {
    "germanic": "af da de en is nb nl nn no sv",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr uz",
    "semitic": "ar he mt",
    "indic": "bn gu hi mr ne pa ur",
}
FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
SAMPLE_ROWS = 4000
SIZE_BITS = 12


def fit_machines(x: np.ndarray, labels: np.ndarray, names: list[str], cost: float = 20.0, steps: int = 150) -> np.ndarray:
    """One linear machine per name against the rest: squared hinge loss by accelerated gradient steps."""
    sign = np.where(labels[:, None] == np.array(names)[None, :], 1.0, -1.0).astype(np.float32)
    weight = np.where(sign > 0, 0.5 / np.maximum(1, (sign > 0).sum(0)), 0.5 / np.maximum(1, (sign < 0).sum(0))).astype(np.float32)
    x1 = np.hstack([x, np.ones((len(x), 1), np.float32)])
    w = np.zeros((x1.shape[1], len(names)), np.float32)
    ahead, rate = w, 1.0 / (1.0 / cost + 4.0)
    for i in range(steps):
        short = np.maximum(0, 1 - sign * (x1 @ ahead))
        new = ahead - rate * (ahead / cost / 100 - 2 * (x1.T @ (weight * sign * short)))
        ahead, w = new + (i / (i + 3)) * (new - w), new
    return w


@dataclass
class LanguageModel:
    """Machines of the families, and of the pairs of languages in each family."""

    families: list[str]
    family_weights: np.ndarray
    languages: dict[str, tuple[list[str], np.ndarray]]

    def predict(self, text: str) -> tuple[str, float]:
        """The language and a score from 0 to 1: the product of both steps' shares."""
        if not self.families or not regex.search(r"\p{L}", text):
            return "und", 0.0
        x = np.append(gram_profile(text, SIZE_BITS), np.float32(1))
        family, share = _best(self.families, self.family_weights, x)
        language, within = _winner(*self.languages[family], x)
        return language, share * within


def _best(names: list[str], weights: np.ndarray, x: np.ndarray) -> tuple[str, float]:
    margins = x @ weights
    shares = np.exp(3 * (margins - margins.max()))
    return names[int(margins.argmax())], float(1 / shares.sum())


def _winner(names: list[str], weights: np.ndarray, x: np.ndarray) -> tuple[str, float]:
    """The name that wins most of its pairs, among equals the one with the largest sum of margins."""
    (one, other), margins = np.triu_indices(len(names), 1), x @ weights
    sums = np.bincount(one, margins, len(names)) - np.bincount(other, margins, len(names))
    wins = np.bincount(np.where(margins >= 0, one, other), minlength=len(names))
    best = max(range(len(names)), key=lambda i: (wins[i], sums[i]))
    return names[best], float(1 / np.exp(3 * (sums - sums[best])).sum())


def fit(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from at most ``sample_rows`` of the rows of (doc_id, text, lang), an equal part of each language.

    The sample is chosen by a hash of the key, so reruns learn the same.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.empty((0, 0), np.float32), {})
    each = max(1, sample_rows // len(counts))
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, F.lit(each / n)).otherwise(share)
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 20)) < share * (1 << 20)).drop("doc_id")

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in texts_of(batch):
                rows = [gram_profile(t, SIZE_BITS).astype(np.float16).tobytes() for t in texts]
                yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array(rows, pa.binary())], ["lang", "profile"])

    table = chosen.mapInArrow(profiles, "lang string, profile binary").limit(2 * sample_rows).toPandas()
    x = np.stack([np.frombuffer(p, np.float16) for p in table["profile"]]).astype(np.float32)
    langs = table["lang"].to_numpy(str)
    family = np.array([FAMILY.get(v, v) for v in langs])
    families = sorted(set(family))
    within = {}
    for f in families:
        names = sorted(set(langs[family == f]))
        pairs = [(a, np.isin(langs, (a, b))) for a, b in combinations(names, 2)]
        within[f] = (names, np.hstack([np.empty((x.shape[1] + 1, 0), np.float32), *(fit_machines(x[own], langs[own], [a]) for a, own in pairs)]))
    return LanguageModel(families, fit_machines(x, family, families), within)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every whole text; only the text is an input of the prediction."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in texts_of(batch):
                found = [model.predict(t) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                    ["doc_id", "lang_pred", "score"],
                )

    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
