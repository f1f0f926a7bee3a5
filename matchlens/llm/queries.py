"""Each operator applied to a folder of tables, with its production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm import language_id, language_model, lexical_search, mixing, packing, quality_ledger, shards, surrogates, toxicity, warc, whitening
from matchlens.llm.durable import shared_folder
from matchlens.llm.near_texts import near_duplicates
from matchlens.llm.near_vectors import near_vectors


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failure bits and the current policy's verdict for every document."""
    entries = quality_ledger.ledger(_documents(spark, folder))
    base = quality_ledger.rejected(quality_ledger.POLICIES["base"])
    kept = ~quality_ledger.rejected(quality_ledger.POLICIES["v1"])
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return entries.select(*first, base.alias("base_failed"), kept.alias("kept"), "failed", "n_lines", "n_capitals", "n_shouts")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    mixed = mixing.mix(_documents(spark, folder))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "finish")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes; there is no shard to grow into under this law."""
    placed = shards.shard(_documents(spark, folder), n_shards=8)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """All texts with personal data replaced by surrogates, and the number of replacements."""
    docs = _documents(spark, folder).select("doc_id", "text")
    return surrogates.replace(docs, key="matchlens", count="n_replaced")


def _fold(folds: int):
    """A document's fold: the checksum of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text, learnt from the labelled documents outside the held-out fold."""
    docs = _documents(spark, folder)
    model = language_id.fit(docs.where(_fold(4) != 2))
    return language_id.identify(docs, model).select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each text is toxic, learnt from labels outside the held-out fold."""
    docs = _documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(_fold(5) != 0)
    scored = toxicity.score(docs, labels)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces of at most 2048 tokens and their places in as few sequences as possible."""
    return packing.pack(_documents(spark, folder))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of vectors with the same label and a cosine of 0.93 or more."""
    found = near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80% of their four-word shingles, and the one to keep of each."""
    found = near_duplicates(_documents(spark, folder), words=4)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every text under a model learnt from the documents outside the held-out fold."""
    scored = language_model.score(_documents(spark, folder), _fold(7) != 2)
    return scored.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as web archives and read back: what each record holds, or which one it repeats."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    archives = warc.write_archives(pages, warc.new_folder(shared_folder(spark)))
    records = warc.read_archives(archives, payloads=False)
    key, response = warc.page_key(F.col("record_id")).alias("page_id"), warc.page_key(F.col("refers_to")).alias("refers_to")
    return records.select(key, "payload_bytes", "payload_digest", "record_type", response, "url", "offset", "problem")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of every vector on the four widest components of all, scaled to unit variance."""
    white = whitening.whiten(spark.read.parquet(f"{folder}/embeddings.parquet"), components=4)
    exact = white.withColumnRenamed("deviation", "exact_deviation").withColumn("deviation", F.col("exact_deviation").try_cast("long"))
    return exact.select("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error", "exact_deviation")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return lexical_search.search(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), k=10)
