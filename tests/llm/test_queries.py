"""Whole query results over the sample tables, against direct computations."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from matchlens.llm import queries

FOLDERS = pytest.mark.parametrize("tables", ["small_folder", "odd_folder"])
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture()
def folder(request, tables):
    return request.getfixturevalue(tables)


def documents(spark, folder):
    return {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def by_id(df):
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


@FOLDERS
def test_quality_measurements(spark, folder):
    docs, got = documents(spark, folder), by_id(queries.quality_rules(spark, folder))
    assert got.keys() == docs.keys()
    for i, doc in docs.items():
        text = doc["text"] or ""
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        times = Counter(windows)
        repeated = len({k + n for k, w in enumerate(windows) if times[w] > 1 for n in range(5)})
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 10 or 100 * repeated > 20 * len(words)
        own = got[i]
        measured = [own[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")]
        assert measured == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed], i
        assert not (failed and own["kept"])


@FOLDERS
def test_mix_targets_and_totals(spark, folder):
    docs, got = documents(spark, folder), by_id(queries.source_mix(spark, folder))
    sizes, taken = defaultdict(int), defaultdict(int)
    for i, doc in docs.items():
        assert got[i]["size"] == len(WORD.findall(doc["text"] or "")) and got[i]["taken"] in (0, got[i]["size"], 2 * got[i]["size"])
        sizes[doc["source"]] += got[i]["size"]
        taken[doc["source"]] += got[i]["taken"]
    named = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(named)}
    target, budget = {}, 1.5 * sum(sizes.values())
    while len(target) < len(named):  # fill the sources that their share exceeds, then share the rest again
        waiting = [s for s in named if s not in target]
        share = (budget - sum(target.values())) / sum(weight[s] for s in waiting)
        full = [s for s in waiting if share * weight[s] > 2 * sizes[s]]
        target |= {s: 2.0 * sizes[s] for s in full} if full else {s: share * weight[s] for s in waiting}
    longest = max(r["size"] for r in got.values())
    for i, doc in docs.items():
        assert got[i]["source_size"] == sizes[doc["source"]]
        assert got[i]["target"] == pytest.approx(target[doc["source"]])
    assert all(abs(taken[s] - target[s]) <= 2 * longest for s in named)


@FOLDERS
def test_packed_pieces_hold_the_tokens_of_every_document(spark, folder):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    docs, pieces, sequences = documents(spark, folder), defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, folder).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces.keys() == docs.keys()
    for i, doc in docs.items():
        ids = np.array([*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted(pieces[i], key=lambda r: r["piece"])
        edges = np.cumsum([0, *(r["length"] for r in own)])
        assert edges[-1] == len(ids) and [r["piece"] for r in own] == list(range(len(own)))
        assert all(r["length"] == 2048 for r in own[1:]) and own[0]["length"] <= 2048
        assert [r["start"] for r in own] == edges[:-1].tolist()
        assert [r["ids_crc32"] for r in own] == [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(edges, edges[1:])]
    for placed in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(placed))])
        assert [at for at, _ in sorted(placed)] == ends[:-1].tolist() and ends[-1] <= 2048


@FOLDERS
def test_kept_documents_and_vectors_stand_for_their_groups(spark, folder):
    for found, key in ((queries.near_duplicate_texts(spark, folder), "doc_id"), (queries.near_duplicate_vectors(spark, folder), "vec_id")):
        rows = found.collect()
        kept = {r[key] for r in rows if r["kept"]}
        assert kept == {r["component_id"] for r in rows} and all(r["kept"] == (r[key] == r["component_id"]) for r in rows)


def test_held_out_folds_and_predictions(spark, small_folder):
    docs = documents(spark, small_folder)
    results = {4: queries.languages, 5: queries.toxic_documents, 7: queries.text_scores}
    for folds, query in results.items():
        got = by_id(query(spark, small_folder))
        assert got.keys() == docs.keys()
        assert all(r["held_out"] == (fold(i, folds) == (0 if folds == 5 else 2)) for i, r in got.items())
        if folds == 5:
            assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in got.values())
