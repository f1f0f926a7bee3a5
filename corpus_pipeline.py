"""From raw documents to packed token sequences for training.

Toxic documents go, one document of each group of near copies stays, personal
data is replaced, sources are mixed to their target weights, and the mix is
packed into sequences. Each stage reads what its predecessor stored, so a run can
be continued after any of them.

Every stage takes (spark, docs, folder) and all but the last return the columns
of the documents. Rows without a text pass through as empty documents, an empty
table stays empty, and columns that a stage does not know are kept, whatever their
names. Rows without a key are never removed; the mix takes all of them as often as
the one it wants most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm import mixing, packing, surrogates, toxicity
from matchlens.llm.durable import durable, nearby, stored
from matchlens.llm.near_texts import near_duplicates

SURROGATE_KEY = "matchlens"


def _joined(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """``docs`` with (``left_semi``) or without (``left_anti``) the rows of the given keys."""
    found = nearby(keys.select(F.col("doc_id").alias("_key")).distinct())
    return docs.join(found, docs["doc_id"] == found["_key"], how)


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely clean than toxic, by a model learnt from the folder's labels."""
    scored = toxicity.score(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _joined(docs, scored.where("score >= 0.5"), "left_anti")


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the least id of each group of near copies; rows that repeat an id become one."""
    left = _joined(docs, near_duplicates(docs).where("doc_id <> component_id"), "left_anti")
    repeated = durable(docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    if repeated.isEmpty():
        return left
    return _joined(left, repeated, "left_anti").union(_joined(left, repeated, "left_semi").dropDuplicates(["doc_id"]))


def replace_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with surrogates for personal data, and lengths to match."""
    replaced = surrogates.replace(docs, SURROGATE_KEY)
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else replaced


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    taken = mixing.mix(docs).where("copies > 0").groupBy(F.col("doc_id").alias("key")).agg(F.max("copies").alias("copies"))
    rows = docs.select(F.struct("*").alias("row")).join(nearby(taken), F.col("row.doc_id").eqNullSafe(F.col("key")))
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix in as few token sequences as possible: one row per piece of a document."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_copies),
    ("private_data", replace_private_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
