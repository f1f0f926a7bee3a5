"""Text operators against direct computations on small rows made up for these tests."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlens.llm import language_id, language_model, mixing, near_texts, packing, quality_ledger, shards, surrogates, toxicity
from matchlens.llm.near_vectors import near_vectors
from matchlens.llm.ngram_trie import EliasFano, Trie

SCHEMA = "doc_id bigint, text string, lang string, source string, _text string, node string"


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with copies, near copies, repeated lines, nulls and blanks, and columns with clashing names."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(60)]
    texts += [texts[0], texts[1], texts[2] + " more", "A b\nA b\n \n" + texts[3], None, "", " \t\n", "x " * 5000, "one two"]
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_ledger_counts(docs, empty):
    got = rows(quality_ledger.ledger(docs))
    for r in docs.collect():
        words = (r["text"] or "").split()
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
        lines = [line for line in (r["text"] or "").split("\n") if line.split()]
        own = got[r["doc_id"]]
        assert (own["n_words"], own["n_repeat_words"], own["n_dup_lines"]) == (len(words), len(covered), len(lines) - len(set(lines)))
    report = {r["rule"]: r for r in quality_ledger.ablation(quality_ledger.ledger(docs), quality_ledger.POLICIES["base"]).collect()}
    assert report["few_words"]["n_failed"] == sum(r["n_words"] < 10 for r in got.values())
    assert quality_ledger.ledger(empty).count() == 0


def test_near_texts_match_all_pairs(docs, empty, monkeypatch):
    monkeypatch.setattr(near_texts, "CHUNK_SETS", 2)
    got = rows(near_texts.near_duplicates(docs, words=4))
    sets = {}
    for r in docs.collect():
        w = (r["text"] or "").lower().split()
        sets[r["doc_id"]] = {tuple(w[i : i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set())
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    assert {i: r["component_id"] for i, r in got.items()} == least
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert near_texts.near_duplicates(empty).count() == 0


def test_near_vectors_count_links(spark):
    copies = [([1.0, 0.0, 0.1, 0.0], 1)] * 3 + [([1.0, 0.05, 0.1, 0.0], 1), ([1.0, 0.0, 0.1, 0.0], 2), ([0.0, 0.0, 0.0, 0.0], 1), (None, 1), ([1.0, None, 0.0, 0.0], 1), ([1.0, 0.0, 0.1, 0.0], None)]
    df = spark.createDataFrame([(i, v, label) for i, (v, label) in enumerate(copies)], "vec_id bigint, embedding array<float>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(df).collect()}
    assert got == {0: (3, 0), 1: (3, 0), 2: (3, 0), 3: (3, 0), 4: (0, 4), 5: (0, 5), 6: (0, 6), 7: (0, 7), 8: (0, 8)}


def test_shards_are_even_and_gapless(docs, empty):
    placed = shards.shard(docs, n_shards=4).collect()
    assert len(placed) == docs.count() and {r["shard"] for r in placed} <= set(range(4))
    for s in range(4):
        slots = sorted(r["slot"] for r in placed if r["shard"] == s)
        assert slots == list(range(len(slots)))
    assert shards.shard(empty, n_shards=4).count() == 0


def test_mix_meets_targets(docs, empty):
    got = mixing.mix(docs).collect()
    total, largest = sum(r["size"] for r in got), max(r["size"] for r in got)
    assert abs(sum(r["size"] * r["copies"] for r in got) - 1.5 * total) <= 2 * largest
    assert all(r["copies"] <= 2 and r["target"] <= 2 * r["source_size"] for r in got)
    assert mixing.mix(empty).count() == 0


def test_surrogates_keep_kind_and_identity(spark, empty):
    # Addresses, numbers and names are made up for this test.
    texts = ["Write to ann@site.test or ANN@SITE.TEST, +1 (212) 555-0100.", "ann@site.test, 10.1.2.3, 4111 1111 1111 1111", "Frau Muster, version 2.0.", None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {i: r["text"] for i, r in rows(surrogates.replace(df, "key")).items()}
    first = got[1].split(",")[0]
    assert first != "ann@site.test" and first in got[0] and first.upper() in got[0]
    assert "+1 (" in got[0] and "555-0100" not in got[0]
    card = [int(c) for c in got[1].split(", ")[2] if c.isdigit()][::-1]
    assert len(card) == 16 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(card)) % 10 == 0
    assert got[2].startswith("Frau ") and "Muster" not in got[2] and got[2].endswith(", version 2.0.") and (got[3], got[4]) == (None, "")


def test_phone_numbers_in_common_formats(spark):
    # All numbers are made up for this test.
    phones = ["555.123.4567", "555 123 4567", "5551234567", "030 12345678", "0171 1234567", "020 7946 0958", "01 23 45 67 89"]
    others = ["1700000000", "8000000000", "$5551234567", "3.5551234567", "0306406152", "01-02-2024", "01 02 2024", "123 456 789", "2 555 123", "12345678", "55512345678"]
    df = spark.createDataFrame(list(enumerate(f"Take {n}, please." for n in phones + others)), "doc_id bigint, text string")
    got = rows(surrogates.replace(df, "key", count="n"))
    assert [got[i]["n"] for i in range(len(got))] == [1] * len(phones) + [0] * len(others)
    digits = lambda text: "".join(c for c in text if c.isdigit())
    assert digits(got[0]["text"]) == digits(got[1]["text"]) == digits(got[2]["text"]) != "5551234567"
    assert all(len(digits(got[i]["text"])) == len(digits(n)) for i, n in enumerate(phones))


def test_packing_places_every_token_once(docs):
    from matchlens.llm.tokens import Encoder

    encoder = Encoder(os.environ["TOKENIZER_DIR"])
    got = packing.pack(docs, length=64).collect()
    expected = {r["doc_id"]: len(encoder.encode(r["text"] or "")) + 1 for r in docs.collect()}
    by_doc, ends = Counter(), {}
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0) and r["offset"] + r["length"] <= 64
        ends[r["sequence_id"]] = r["offset"] + r["length"]
        by_doc[r["doc_id"]] += r["length"]
    assert by_doc == expected and len(ends) <= math.ceil(sum(expected.values()) / 64) + 2


def direct_scores(texts, learnt):
    """Base score and score of each text by plain counting; a context passes on its number of different successors."""
    words = [["^", "^", *(t or "").lower().split(), "$"] for t in texts]
    triples = Counter(t for w, own in zip(words, learnt) if own for t in zip(w, w[1:], w[2:]))
    one, two, after = Counter(), Counter(), {}
    for (a, b, c), n in triples.items():
        one[c] += n
        two[b, c] += n
        after.setdefault((a, b), {})[c] = n
    for (b, c), n in two.items():
        after.setdefault((b,), {})[c] = n
    total = sum(one.values()) + len(one) + 1

    def chance(context, word):
        if not context:
            return (one[word] + 1) / total
        seen = after.get(context, {})
        shorter = chance(context[1:], word)
        return (seen.get(word, 0) + len(seen) * shorter) / (sum(seen.values()) + len(seen)) if seen else shorter

    steps = [list(zip(w, w[1:], w[2:])) for w in words]
    return [(sum(math.log10(chance((), c)) for _, _, c in s), sum(math.log10(chance((a, b), c)) for a, b, c in s)) for s in steps]


@pytest.mark.parametrize("frequent", [1 << 17, 64])
def test_scores_match_direct_sums(docs, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent)
    got, texts = rows(language_model.score(docs, F.col("doc_id") % 3 != 0)), {r["doc_id"]: r["text"] for r in docs.collect()}
    for i, (base, own) in zip(texts, direct_scores(texts.values(), [i % 3 != 0 for i in texts])):
        assert math.isclose(got[i]["base_score"], base, rel_tol=1e-9) and math.isclose(got[i]["score"], own, rel_tol=1e-3, abs_tol=1e-3)


def test_single_pointers_are_read_from_their_compressed_form():
    rng = np.random.default_rng(3)
    for values in ([0], [0, 0, 0], [5], np.cumsum(rng.integers(0, 9, 5000)), np.cumsum(rng.integers(0, 2, 999)), np.cumsum(rng.integers(0, 10**5, 700))):
        values, places = np.asarray(values), rng.integers(0, len(values), 300)
        assert (EliasFano(values)[places] == values[places]).all()


def test_trie_searches_the_successors_of_a_context():
    rng = np.random.default_rng(5)
    context, before, word = np.unique(rng.integers(0, [9, 7, 20], (900, 3)), axis=0).T
    n, shares = rng.integers(1, 5, len(word)), np.full(20, 0.05)
    trie = Trie(10, context, before, word, n, shares[word])
    every = np.stack([v.ravel() for v in np.mgrid[0:10, 0:8, 0:20]])
    chances = 10 ** trie.lookup(*every, shares[every[2]]).reshape(10, 8, 20)
    assert np.allclose(chances.sum(2), 1, atol=1e-3) and np.allclose(chances[9], 0.05)
    c, b = 3, 2
    one, two = (np.bincount(word[m], n[m], 20) for m in (context == c, (context == c) & (before == b)))
    shorter = (one + (one > 0).sum() * 0.05) / (one.sum() + (one > 0).sum())
    assert np.allclose(chances[c, b], (two + (two > 0).sum() * shorter) / (two.sum() + (two > 0).sum()), rtol=3e-3)  # two logs of half precision


def test_frequent_pairs_are_spread_over_shards(spark, docs, monkeypatch):
    repeated = spark.createDataFrame([(100 + i, "the " * 50) for i in range(200)], "doc_id bigint, text string")
    texts = docs.where("doc_id < 60").select("doc_id", "text").union(repeated).coalesce(2).cache()
    learn, dealt = F.col("doc_id") % 3 != 0, {}
    whole = rows(language_model.score(texts, learn))

    def watched(df, group, by_group=language_model.by_group):
        dealt[group] = df
        return by_group(df, group)

    monkeypatch.setattr(language_model, "SHARD_TOKENS", 1000)
    monkeypatch.setattr(language_model, "by_group", watched)
    split = rows(language_model.score(texts, learn))
    sizes = [r["n"] for r in dealt["shard"].where("row IS NOT NULL").groupBy("shard").agg((F.sum(F.length("row")) / 2).alias("n")).collect()]
    assert len(sizes) > 5 and max(sizes) < 2500 < 200 * 49
    assert split.keys() == whole.keys()
    for i, r in whole.items():
        assert (r["n_tokens"], r["n_known"]) == (split[i]["n_tokens"], split[i]["n_known"])
        assert math.isclose(r["base_score"], split[i]["base_score"], rel_tol=1e-9)
        assert math.isclose(r["score"], split[i]["score"], rel_tol=1e-9, abs_tol=1e-6)


@pytest.mark.parametrize("tokens", [40, 300])
def test_scores_do_not_depend_on_the_size_of_shards(docs, monkeypatch, tokens):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", tokens)
    some = docs.where("doc_id < 60").cache()
    got, texts = rows(language_model.score(some, F.col("doc_id") % 3 != 0)), {r["doc_id"]: r["text"] for r in some.collect()}
    for i, (base, own) in zip(texts, direct_scores(texts.values(), [i % 3 != 0 for i in texts])):
        assert math.isclose(got[i]["base_score"], base, rel_tol=1e-9) and math.isclose(got[i]["score"], own, rel_tol=1e-3, abs_tol=1e-3)


def test_chances_after_a_split_word_add_up_to_one():
    rng, classes = np.random.default_rng(8), 50
    shares = np.r_[0, np.full(classes, 1 / classes)]
    seen = np.minimum(rng.geometric(0.1, 3000), classes).astype(np.uint64)
    counts, parts = np.bincount(np.r_[seen, np.uint64(0)].astype(np.int64), minlength=classes + 1), np.ones(classes + 1, np.int64)
    parts[1], counts[1] = 6, len(seen)
    none, codes = np.empty(0, np.int64), np.empty(0, np.uint64)
    known = language_model.Vocabulary(codes, none, counts, shares, parts, codes, none, none, codes, none)
    after = np.bincount(seen.astype(np.int64), minlength=classes + 1)
    kinds = np.flatnonzero(after)
    followers = [[np.int64(1).tobytes(), language_model._packed(kinds), after[kinds].tobytes()]]
    asked = np.arange(1, classes + 1, dtype=np.uint64)
    here = seen[::6]  # other shards hold what follows the word elsewhere
    own = np.r_[here, asked]
    learn, earlier = np.arange(len(own)) < len(here), np.full(len(own), 4, np.uint64)
    logs = language_model._context_logs(np.ones(len(own), np.uint64), earlier, own, learn, known, followers)
    chances = 10 ** (logs[~learn] + np.log10(1 / classes))
    assert len(chances) == classes and math.isclose(chances.sum(), 1, rel_tol=2e-3)
    pairs = np.bincount(here.astype(np.int64), minlength=classes + 1)[1:]
    shorter = (after[1:] + len(kinds) / classes) / (len(seen) + len(kinds))
    assert np.allclose(chances, (pairs + (pairs > 0).sum() * shorter) / (len(here) + (pairs > 0).sum()), rtol=5e-3)


def test_close_languages_are_told_apart_in_pairs(spark):
    # Made-up words stand for four related languages.
    rng, words = random.Random(4), {"es": "el gato niño", "fr": "le chat garçon", "it": "il gatto bambino", "pt": "o gato menino"}
    texts = [(i, " ".join(rng.choices(words[lang].split(), k=12)), lang) for i, lang in enumerate(list(words) * 10)]
    df = spark.createDataFrame(texts, "doc_id bigint, text string, lang string")
    model = language_id.fit(df)
    names, machines = model.languages["romance"]
    assert names == sorted(words) and machines.shape[1] == 6
    assert {i: r["lang_pred"] for i, r in rows(language_id.identify(df, model)).items()} == {i: lang for i, _, lang in texts}


def test_held_out_languages_and_toxicity(spark, small_folder):
    docs, held = spark.read.parquet(f"{small_folder}/documents.parquet"), F.col("doc_id") % 4 == 1
    found = language_id.identify(docs, language_id.fit(docs.where(~held))).join(docs.select("doc_id", "lang"), "doc_id").where(held)
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count()
    labels = spark.read.parquet(f"{small_folder}/labels.parquet")
    scores = toxicity.score(docs, labels).join(labels, "doc_id").groupBy("toxic").agg(F.avg("score")).collect()
    means = dict(tuple(r) for r in scores)
    assert means[1] > means[0] + 0.3
