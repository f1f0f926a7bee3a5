"""Multi-hot encodings and packed cells against direct computation on collected rows."""

from __future__ import annotations

import pyarrow.parquet as pq

from matchlens import catalog


def _heroes(folder):
    return pq.read_table(f"{folder}/heroes.parquet").to_pylist()


def _vocab(heroes):
    return sorted({s for h in heroes for s in (h["skills"] or []) if s is not None})


def test_skill_columns_and_vector(spark, odd_folder):
    heroes = _heroes(odd_folder)
    vocab = _vocab(heroes)
    cols = catalog.hero_skill_columns(spark, odd_folder)
    assert cols.columns == ["id", "name", "localized_name", *vocab]
    expected = {h["id"]: [int(s in (h["skills"] or [])) for s in vocab] for h in heroes}
    for r in cols.collect():
        assert [r[s] for s in vocab] == expected[r["id"]]
    for r in catalog.hero_skill_vector(spark, odd_folder).collect():
        assert r["flags"] == expected[r["id"]]


def test_packed_cells_follow_hero_id_order(spark, small_folder):
    heroes = sorted(_heroes(small_folder), key=lambda h: h["id"])
    matches = pq.read_table(f"{small_folder}/matches.parquet").to_pylist()
    got = {r["match_id"]: r["codes"] for r in catalog.pack_hero_indicators(spark, small_folder).collect()}
    assert len(got) == len(matches)
    for i in (0, 1, len(matches) // 2, len(matches) - 1):
        assert got[i] == [matches[i][h["name"]] for h in heroes]
