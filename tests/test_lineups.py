"""Lineup analyses against brute force, also with more heroes than one or two mask words hold."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

from matchlens.plans import lineups
from matchlens.plans.tables import GameTables

N_HEROES = 130


def _tables(spark, picks):
    """Matches between named teams: (radiant positions, dire positions, winner code)."""
    names = [f"h{i:03d}" for i in range(N_HEROES)]
    heroes = spark.createDataFrame([(i, n, n, ["x"]) for i, n in enumerate(names)], "id long, name string, localized_name string, skills array<string>")
    rows = [(w, "1", "1", "1", *["1" if i in r else "-1" if i in d else "0" for i in range(N_HEROES)]) for r, d, w in picks]
    schema = ", ".join(f"{c} string" for c in ("winner", "cluster_id", "game_mode", "game_type", *names))
    lookup = spark.createDataFrame([(0, "a"), (1, "b")], "id long, name string")
    return GameTables(heroes, lookup, lookup, spark.createDataFrame(rows, schema))


PICKS = [
    ({0, 63, 64, 127, 129}, {1, 2, 3, 4, 128}, "1"),
    ({0, 63, 64, 127, 129}, {5, 6, 7}, "-1"),
    ({1, 2, 3, 9}, {0, 64, 129, 10, 11, 12}, "-1"),
    (set(), {8}, "0"),
]


def test_lineups_of_many_heroes(spark):
    top = lineups.most_common_lineups(_tables(spark, PICKS), k=1).first()
    assert (top["lineup"], top["team_size"], top["occurrences"]) == ("h000,h063,h064,h127,h129", 5, 2)


def test_frequent_combos_equal_brute_force(spark):
    teams = [(sorted(t), w == code) for r, d, w in PICKS for t, code in ((r, "1"), (d, "-1")) if t]
    single, count, wins = Counter(), Counter(), Counter()
    for team, won in teams:
        single.update(team)
        for size in range(3, len(team) + 1):
            for c in combinations(team, size):
                count[c] += 1
                wins[c] += won
    want = {}
    for c, n in count.items():
        if n * 4 >= len(teams):
            chance = math.prod(single[i] / len(teams) for i in c)
            want[",".join(f"h{i:03d}" for i in c)] = (len(c), n, wins[c], 100 * wins[c] / n, n / len(teams) / chance)
    got = {r["combo"]: tuple(r)[1:] for r in lineups.frequent_hero_combos(_tables(spark, PICKS), one_in=4).collect()}
    assert got.keys() == want.keys() and len(got) > 10
    for combo, row in want.items():
        assert all(math.isclose(a, b) for a, b in zip(got[combo], row))


def test_no_teams_no_combos(spark):
    assert lineups.frequent_hero_combos(_tables(spark, [(set(), set(), "1")])).count() == 0
