"""Ranked search against scores computed document by document. Texts are made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from matchlens.llm import lexical_search, queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def _words(text):
    return Counter(WORD.findall((text or "").translate(LOWER)))


def _expected(docs, asked, k=10):
    """(item_id, rank, doc_id, score) of the ``k`` best documents, by direct computation."""
    texts = [(i, w) for i, w in ((i, _words(t)) for i, t in docs) if w]
    n_docs, n_words = len(texts), sum(sum(w.values()) for _, w in texts)
    known, found = Counter(w for _, words in texts for w in words), set()
    for item, text in asked:
        scores = []
        for key, words in texts:
            long = 100 - 75 + 75 * sum(words.values()) * n_docs // n_words
            score = 0
            for word, times in _words(text).items():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * known[word] + 1)))
                score += times * weight * (1_000_000_000 * words[word] // (1000 * words[word] + 8 * long))
            scores.append((-score, key))
        found |= {(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)}
    return found


def _got(df):
    return {(r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in df.collect()}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    words = [f"w{i}" for i in range(300)] + ["über", "ÄRGER", "x9"]
    prose = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=rng.randint(1, 80))) for _ in range(400)]
    return list(enumerate([*prose, prose[0], prose[0], "W1, w1; W2-w2!", None, "", " .\n", "w5 " * 100_000]))


ASKED = [(1, "W3 w250 über, ärger"), (2, "w1 w1 w1 w77"), (3, "nowhere"), (4, None), (5, "w299 w298 w297 x9 w1 w0"), (5, "w299 w298 w297 x9 w1 w0"), (None, "w5")]


@pytest.mark.parametrize("small", [False, True])
def test_best_documents_equal_a_full_scan(spark, texts, monkeypatch, small):
    if small:  # many segments, blocks, query blocks and starting scores from a sample
        for name, value in {"SEGMENT_DOCS": 60, "SAMPLE_DOCS": 50, "BLOCK": 4, "BLOCKS_AT_ONCE": 2, "SUMMARY_WORDS": 500, "QUERY_BYTES": 60}.items():
            monkeypatch.setattr(lexical_search, name, value)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts], "doc_id bigint, text string, words string").repartition(3)
    asked = spark.createDataFrame(ASKED, "item_id int, text string")
    assert _got(lexical_search.search(docs, asked)) == _expected(texts, ASKED)


def test_blocks_that_cannot_reach_the_best_are_passed_over(spark, monkeypatch):
    opened = []
    scores = lexical_search.Segment._scores
    monkeypatch.setattr(lexical_search.Segment, "_scores", lambda self, docs: opened.append(len(docs)) or scores(self, docs))
    texts = [f"rare common {'common ' * (i % 5)}" if i < 12 else "common other" for i in range(5000)]
    asked = lexical_search._asked([b"rare common"])
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": [t.encode() for t in texts]})
    index = list(lexical_search._indexed(asked.numbers)(iter([batch])))
    weights = lexical_search.np.array([6000, 1])
    found = list(lexical_search._ranked(asked, lexical_search.Scale(weights, 5000, 11_000), {}, 10)(iter(index)))
    assert found[0].num_rows == 10 and sum(opened) == 12


def test_empty_tables_and_unknown_keys(spark):
    docs = spark.createDataFrame([(None, "one two"), (3, "one two"), (3, "one two")], "doc_id bigint, text string")
    asked = spark.createDataFrame([(1, "one")], "item_id int, text string")
    ranked = lexical_search.search(docs.union(docs.limit(0)), asked).collect()
    assert [(r["rank"], r["doc_id"]) for r in sorted(ranked, key=lambda r: r["rank"])] == [(1, 3), (2, 3), (3, None)]
    assert lexical_search.search(docs.limit(0), asked).count() == lexical_search.search(docs, asked.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["small_folder", "odd_folder"])
def test_query_ranks_every_item(spark, request, tables):
    folder = request.getfixturevalue(tables)
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    asked = {(r["item_id"], r["text"]) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    assert _got(queries.ranked_documents(spark, folder)) == _expected(docs, asked)
