"""Shards: even bytes, target sizes and hot groups. All rows are made up for these tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from matchlens.llm import shards


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(8)
    rows = [(i, "x" * int(rng.paretovariate(1.2) * 20), rng.choice(["en", "de", None]), "hot" if i % 3 else f"s{i % 7}") for i in range(3000)]
    rows += [(None, "same", "en", "hot")] * 1000 + [(5000, "y" * 60_000, "en", "hot")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").repartition(4).cache()


def _sizes(placed):
    found = defaultdict(list)
    for r in placed.collect():
        found[r["shard"]].append(r["size"])
    assert sorted(found) == list(range(len(found)))
    return list(found.values())


def test_shards_hold_nearly_equal_bytes(docs):
    sizes = [sum(s) for s in _sizes(shards.shard(docs, n_shards=4))]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 2 * 60_001


def test_no_shard_exceeds_the_target_unless_one_document_does(docs):
    sizes = _sizes(shards.shard(docs, target_bytes=30_000))
    assert all(sum(s) <= 30_000 or len(s) == 1 for s in sizes)
    assert sum(map(len, sizes)) == docs.count() and len(sizes) <= 4 * sum(map(sum, sizes)) // 30_000


def test_other_numbers_of_shards_are_refused(docs):
    for wrong in ({"n_shards": 5}, {"n_shards": 0}, {}, {"n_shards": 2, "target_bytes": 9}):
        with pytest.raises(ValueError):
            shards.shard(docs, **wrong)
