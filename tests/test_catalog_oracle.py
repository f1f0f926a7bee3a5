"""Each named analysis equals its DuckDB statement on the sample and odd tables."""

from __future__ import annotations

import pytest

from matchlens import catalog
from tests.helpers import assert_same

ORDERED = {
    "most_picked_heroes",
    "most_picked_heroes_radiant",
    "most_picked_heroes_dire",
    "heroes_in_most_wins",
    "hero_win_rates",
    "most_picked_skills",
    "skills_in_most_wins",
    "skill_win_rates",
    "regions_with_most_plays",
    "top_heroes_per_region",
}

CASES = [name for name in catalog.SQL_STATEMENTS]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_matches_sql_statement(spark, request, name, which):
    folder = request.getfixturevalue(which)
    df = getattr(catalog, name)(spark, folder)
    assert_same(df, catalog.SQL_STATEMENTS[name], folder, ordered=name in ORDERED)
