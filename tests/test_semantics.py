"""Edge cases of codes, keys, ids, dimension checks and storage."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from matchlens.functions.codes import decode_winner, parse_base10
from matchlens.operators import row_ids
from matchlens.operators.ranking import top_k, top_k_per_group
from matchlens.operators.reshape import decode_signed_cells, multi_hot_columns
from matchlens.operators.row_ids import with_row_position
from matchlens.plans import curation
from matchlens.plans.tables import DimensionError, GameTables
from matchlens.plans.validation import dimension_problems
from matchlens.sources.matches import MatchLayoutError, read_matches_csv
from matchlens.sources.storage import OutputExists, write_parquet


def test_winner_codes_match_exactly(spark):
    df = spark.createDataFrame([("1",), ("-1",), ("+1",), (" 1",), ("0",), ("",), (None,)], "w string")
    got = [r[0] for r in df.select(decode_winner("w")).collect()]
    assert got == ["radiant", "dire", "draw", "draw", "draw", "draw", "draw"]


def test_base10_keys(spark):
    df = spark.createDataFrame([(" 2",), ("2.0",), ("x",), ("",), (None,), ("+5",), ("-3",), ("\t7 ",)], "t string")
    got = [r[0] for r in df.select(parse_base10("t")).collect()]
    assert got == [2, None, None, None, None, 5, -3, 7]


def test_only_exact_cells_are_picks(spark):
    df = spark.createDataFrame([("1", "-1", "1.0", " -1", "2", None, "0")], "a string, b string, c string, d string, e string, f string, g string")
    got = sorted(tuple(r) for r in decode_signed_cells(df, list("abcdefg"), []).collect())
    assert got == [("a", "radiant"), ("b", "dire")]


def test_positions_ignore_partitioning_and_keep_repeats(spark, scratch):
    rows = [(str(i % 3), "x") for i in range(500)]
    df = spark.createDataFrame(rows, "winner string, cluster_id string")
    for i, part in enumerate(range(0, 500, 125)):
        spark.createDataFrame(rows[part:part + 125], df.schema).coalesce(1).write.parquet(f"{scratch}/f{i}")
    os.makedirs(f"{scratch}/all")
    for i in range(4):
        for name in os.listdir(f"{scratch}/f{i}"):
            if name.endswith(".parquet"):
                os.link(f"{scratch}/f{i}/{name}", f"{scratch}/all/part-{i:03d}.parquet")
    expected = [(i, r[0]) for i, r in enumerate(rows)]
    for max_bytes in ("1k", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", max_bytes)
        got = with_row_position(spark.read.parquet(f"{scratch}/all")).select("match_id", "winner").collect()
        assert sorted(tuple(r) for r in got) == expected
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_csv_positions_follow_path_and_line_order(spark, scratch):
    os.makedirs(f"{scratch}/csv")
    lines = [f"{i % 2},{i}" for i in range(300)]
    for i in range(3):
        with open(f"{scratch}/csv/part-{i}.csv", "w") as f:
            f.write("\n".join(lines[i * 100:(i + 1) * 100]) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    scan = spark.read.schema("winner string, cluster_id string").csv(f"{scratch}/csv")
    got = with_row_position(scan).select("match_id", "cluster_id").collect()
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r[0], int(r[1])) for r in got) == [(i, i) for i in range(300)]


def test_csv_first_line_width_is_checked(spark, scratch):
    os.makedirs(f"{scratch}/m")
    with open(f"{scratch}/m/a.csv", "w") as f:
        f.write("1,11,1,2,1\n")
    with pytest.raises(MatchLayoutError):
        read_matches_csv(spark, f"{scratch}/m", ["ash", "birch"])


def _dims(spark, heroes):
    h = spark.createDataFrame(heroes, "id bigint, name string, localized_name string, skills array<string>")
    lob = spark.createDataFrame([(0, "Public")], "id bigint, name string")
    clu = spark.createDataFrame([(11, "North")], "id bigint, name string")
    names = [r[1] for r in sorted(heroes, key=lambda r: r[0])]
    m = spark.createDataFrame([("1", "11", "1", "2", *["1"] * len(names))], ", ".join(f"`{c}` string" for c in ["winner", "cluster_id", "game_mode", "game_type", *names]))
    return GameTables(h, lob, clu, m)


@pytest.mark.parametrize(
    "heroes,check",
    [
        ([(1, "a", "A", ["x"]), (1, "b", "B", ["y"])], "duplicate_id"),
        ([(1, "a", "A", ["x"]), (2, "a", "B", ["y"])], "duplicate_name"),
        ([(1, "winner", "A", ["x"])], "reserved_name"),
        ([(1, "a", "A", ["name"])], "reserved_name"),
        ([(1, "a", "A", ["Carry"]), (2, "b", "B", ["carry"])], "case_collision"),
    ],
)
def test_dimension_errors_stop_curation(spark, scratch, heroes, check):
    t = _dims(spark, heroes)
    problems = {r["check"] for r in dimension_problems(t).where(F.col("severity") == "error").collect()}
    assert check in problems
    with pytest.raises(DimensionError):
        curation.curate(spark, t, f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def test_skill_names_with_dots_and_spaces(spark):
    h = spark.createDataFrame([(1, "a", "A", ["a.b", "Lane Support", None]), (2, "b", "B", None)], "id bigint, name string, localized_name string, skills array<string>")
    out = multi_hot_columns(h, "skills", ["Lane Support", "a.b"], ["id"])
    assert out.columns == ["id", "Lane Support", "a.b"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, 1, 1), (2, 0, 0)]


def test_warnings_only_on_clean_but_untidy_heroes(spark):
    t = _dims(spark, [(1, "a", "A", None), (2, "b", "B", []), (3, "c", "C", ["x", None]), (4, "d", "D", ["y", "y"])])
    got = sorted((r["check"], r["severity"], r["value"]) for r in dimension_problems(t).collect())
    assert got == [
        ("empty_skills", "warning", "b"),
        ("null_skill_element", "warning", "c"),
        ("null_skills", "warning", "a"),
        ("repeated_skill", "warning", "d"),
    ]


def test_refuses_existing_output(spark, scratch):
    df = spark.range(3)
    write_parquet(df, f"{scratch}/p")
    with pytest.raises(Exception):
        write_parquet(spark.range(5), f"{scratch}/p")
    assert spark.read.parquet(f"{scratch}/p").count() == 3
    write_parquet(spark.range(5), f"{scratch}/p", overwrite=True)
    assert spark.read.parquet(f"{scratch}/p").count() == 5
    t = _dims(spark, [(1, "a", "A", ["x"])])
    t.matches.write.parquet(f"{scratch}/m")
    t = t.with_matches(spark.read.parquet(f"{scratch}/m"))
    curation.curate(spark, t, f"{scratch}/c")
    with pytest.raises(OutputExists):
        curation.curate(spark, t, f"{scratch}/c")


def test_ties_at_cut_and_within_groups(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 5), ("d", 1)], "hero string, n long")
    assert [r[0] for r in top_k(df, "n", ["hero"], 2).collect()] == ["a", "b"]
    g = spark.createDataFrame([("r", "b", 5), ("r", "a", 5), ("r", "c", 4), ("s", "x", 1)], "region string, hero string, n long")
    got = sorted((r["region"], r["hero"], r["rank"]) for r in top_k_per_group(g, ["region"], "n", 1).collect())
    assert got == [("r", "a", 1), ("r", "b", 1), ("s", "x", 1)]


def test_extreme_game_modes_have_no_lobby(spark, small_folder):
    tables = GameTables.from_parquet(spark, small_folder)
    two = tables.matches.limit(2).withColumn("game_mode", F.lit("-9223372036854775808"))
    high = tables.matches.limit(2).withColumn("game_mode", F.lit("9223372036854775807"))
    rows = spark.createDataFrame(two.union(high).collect(), tables.matches.schema)
    modes = rows.select(parse_base10("game_mode").alias("mode"))
    found, _ = tables.lobby_of_mode(F.col("mode"))
    assert [r[0] for r in modes.select(found).collect()] == [None] * 4


def test_csv_positions_survive_another_split(spark, scratch):
    with open(f"{scratch}/lines.csv", "w") as f:
        f.writelines(f"{i}\n" for i in range(3000))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    placed = with_row_position(spark.read.schema("line string").csv(f"{scratch}/lines.csv"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    got = sorted((r["match_id"], int(r["line"])) for r in placed.collect())
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(i, i) for i in range(3000)]


def test_positions_of_wide_rows_need_no_join(spark, scratch, monkeypatch):
    spark.range(100).repartition(5).write.parquet(f"{scratch}/parts")
    scan = spark.read.parquet(f"{scratch}/parts")
    placed = with_row_position(scan)
    assert "Join" not in placed._jdf.queryExecution().optimizedPlan().toString()
    monkeypatch.setattr(row_ids, "MAX_INLINE_PARTS", 0)
    joined = with_row_position(scan)
    assert "Join" in joined._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(placed.collect()) == sorted(joined.collect())
    assert sorted(r["match_id"] for r in placed.collect()) == list(range(100))
