"""Every text operator and pipeline stage on rows with nulls, repeats, very long texts and clashing column names.

All rows are made up for these tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from matchlens.llm import language_id, language_model, mixing, near_texts, packing, quality_ledger, shards, surrogates, toxicity
from matchlens.llm.near_vectors import near_vectors

#: The columns of documents, and more that carry names the operators use themselves.
SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, "
    "_text string, _found string, _copies string, _copy string, _gone string, _row string, size string, label string, score string, node string, component_id string"
)
EXTRA = ("clash",) * 11
PROSE = "The river runs past the old mill and the people of the village meet there on warm evenings to talk about the harvest {}."


def _row(key, text, lang="en", source="s1"):
    return (key, text, lang, source, None if text is None else len(text), *EXTRA)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, repeated rows and keys, ties, blanks, and a text of a million characters."""
    texts = [
        _row(1, PROSE.format("mail ann@site.test")),
        _row(2, PROSE.format("mail ann@site.test")),
        _row(3, None),
        _row(4, ""),
        _row(5, " \t\n"),
        _row(6, "long " * 200_000),
        _row(7, "Ein kurzer Satz, der für sich allein steht.", "de", None),
        _row(7, "Ein kurzer Satz, der für sich allein steht.", "de", None),
        _row(None, "A row without a key tells of winter, snow and a frozen lake.", None, "s2"),
        (None,) * 16,
    ]
    return spark.createDataFrame(texts, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(odd):
    return odd.limit(0).cache()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1), (2, 0), (7, None), (None, 1)], "doc_id bigint, toxic int")


OPERATORS = {
    "ledger": lambda docs, labels: quality_ledger.ledger(docs),
    "near_texts": lambda docs, labels: near_texts.near_duplicates(docs),
    "shards": lambda docs, labels: shards.shard(docs, n_shards=4),
    "languages": lambda docs, labels: language_id.identify(docs, language_id.fit(docs)),
    "packing": lambda docs, labels: packing.pack(docs, os.environ["TOKENIZER_DIR"]).where("piece = 0"),
    "surrogates": lambda docs, labels: surrogates.replace(docs, "key", count="n_replaced"),
    "toxicity": lambda docs, labels: toxicity.score(docs, labels),
    "mixing": lambda docs, labels: mixing.mix(docs),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_return_every_row(name, odd, empty, labels):
    assert OPERATORS[name](odd, labels).count() == odd.count()
    assert OPERATORS[name](empty, labels.limit(0)).count() == 0


def test_text_scores_keep_every_row_apart(odd, empty):
    scored = language_model.score(odd, F.col("doc_id") % 2 == 0)
    expected = [(r["doc_id"] or 0, len((r["text"] or "").split()) + 1) for r in odd.collect()]
    assert sorted((r["doc_id"] or 0, r["n_tokens"]) for r in scored.collect()) == sorted(expected)
    assert language_model.score(empty, F.lit(True)).count() == 0


def test_vectors_with_odd_components_and_columns(spark):
    rows = [(1, [1.0, 0.0], 1, "clash"), (1, [1.0, 0.0], 1, "clash"), (2, [], 1, None), (3, [float("nan"), 1.0], 1, None), (None, None, None, None)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int, slots string")
    found = near_vectors(vectors).collect()
    assert sorted(r["n_links"] for r in found) == [0, 0, 0, 1, 1]
    assert near_vectors(vectors.limit(0)).count() == 0


def test_surrogates_leave_other_columns_alone(odd):
    before = odd.where("doc_id = 1").first()
    after = surrogates.replace(odd, "key").where("doc_id = 1").first()
    assert after["text"] != before["text"] and after.asDict() | {"text": before["text"]} == before.asDict()


@pytest.fixture(scope="module")
def folder(labels, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    labels.write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_the_columns_of_documents(name, stage, spark, odd, empty, folder):
    kept = stage(spark, odd, folder)
    assert kept.schema.simpleString() == odd.schema.simpleString()
    assert kept.where("_copies = 'clash' AND _row = 'clash'").count() > 0
    assert stage(spark, empty, folder).count() == 0


def test_near_copies_leave_one_document_of_each_group(spark, odd, folder):
    kept = corpus_pipeline.remove_near_copies(spark, odd, folder)
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 0, 1, 3, 4, 5, 6, 7]


def test_mix_repeats_whole_documents(spark, odd, folder):
    mixed = {r["doc_id"]: r["count"] for r in corpus_pipeline.mix_sources(spark, odd, folder).groupBy("doc_id").count().collect()}
    assert None in mixed and max(mixed.values()) <= 4


def test_pipeline_runs_from_documents_to_sequences(spark, folder, odd):
    odd.write.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder).groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()
    assert packed and all(r["n"] <= 2048 for r in packed)
