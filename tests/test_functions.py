import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from seedsight.functions.keys import team_season_key
from seedsight.functions.labels import importance_tier
from seedsight.functions.numeric import round_half_even
from seedsight.functions.seeds import is_valid_seed_code, seed_number, seed_region
from seedsight.operators.outcomes import flag_upsets
from seedsight.operators.profile import compare_cohorts, histograms
from seedsight.operators.sequencing import label_rounds


def test_seed_codes(spark):
    # made-up seed codes, including malformed ones
    df = spark.createDataFrame([("W01",), ("X16a",), ("Wxx",), (" W05",), ("w05",), ("Y17",), (None,),
                                ("Z05\n",)], "Seed string")
    rows = df.select(is_valid_seed_code("Seed").alias("ok"), seed_number("Seed").alias("n"),
                     seed_region("Seed").alias("r")).collect()
    assert [r.ok for r in rows] == [True, True, False, False, False, False, False, False]
    assert (rows[0].n, rows[0].r) == (1, "W")
    assert (rows[1].n, rows[1].r) == (16, "X")


def test_team_season_key(spark):
    df = spark.createDataFrame([("Virginia", 2025), (None, 2025)], "n string, Season bigint")
    assert [r[0] for r in df.select(team_season_key("n")).collect()] == ["Virginia_2025", None]


def test_flag_upsets(spark):
    df = spark.createDataFrame([(12, 5), (9, 8), (10, 8), (1, 16), (None, 3)], "WSeed bigint, LSeed bigint")
    got = [(r.SeedDiff, r.Upset) for r in flag_upsets(df).collect()]
    assert got == [(7, 1), (1, 0), (2, 1), (15, 0), (None, 0)]


@pytest.mark.parametrize("n,expected", [(63, {"Championship": 1, "R64": 32}),
                                        (64, {"Play-In": 1}), (66, {"First Four": 3}),
                                        (67, {"First Four": 4}), (65, {"Unknown": 65})])
def test_rounds(spark, n, expected):
    df = spark.createDataFrame([(1, 1, i, i) for i in range(n)], "CompID bigint, Season bigint, DayNum bigint, SourceOrder bigint")
    counts = {r.Round: r["count"] for r in label_rounds(df, ["CompID", "Season"], ["DayNum", "SourceOrder"])
              .groupBy("Round").count().collect()}
    for k, v in expected.items():
        assert counts.get(k) == v
    if n != 65:
        assert counts["Championship"] == 1 and counts["F4"] == 2 and counts["E8"] == 4


def test_round_half_even(spark):
    df = spark.createDataFrame([(1.015,), (0.125,), (2.5,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [round(1.015, 2), 0.12, 2.5]


def test_importance_tier(spark):
    df = spark.createDataFrame([(0.8,), (0.4,), (0.39,), (None,)], "v double")
    assert [r[0] for r in df.select(importance_tier(F.col("v"))).collect()] == ["primary", "secondary", "minor", "minor"]


def test_cohort_comparison_values(spark):
    df = spark.createDataFrame([Row(Upset=1, f=float(v)) for v in (1, 2, 3, 10)] + [Row(Upset=0, f=5.0)])
    r = compare_cohorts(df, ["f"]).collect()[0]
    assert r.Upset_Mean == 4 and r.Upset_Median == 2.5
    assert r.Upset_Std == pytest.approx(4.0825, abs=1e-4)
    assert r.NonUpset_Std is None and r.Mean_Diff == -1


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0, 3.0), (10.0, 3.0)], "a double, c double")
    rows = {(r.feature, r.bin): r["count"] for r in histograms(df, ["a", "c"]).collect()}
    assert rows[("a", 1)] == 1 and rows[("a", 20)] == 1
    assert sum(v for (f, _), v in rows.items() if f == "a") == 2
    assert rows[("c", 11)] == 2


def test_gapless_sequence_is_ordered_and_partition_free(spark):
    from seedsight.operators.sequencing import gapless_sequence
    # made-up keys: a hot season holding most rows, ties broken by the last column
    rows = [(2010 if i % 3 else 2000 + i % 7, i % 5, 10_000 - i) for i in range(3000)]
    df = spark.createDataFrame(rows, "Season bigint, DayNum bigint, SourceOrder bigint")
    expected = sorted(rows)
    for parts in (1, 7):
        got = gapless_sequence(df.repartition(parts), ["Season", "DayNum", "SourceOrder"], "id") \
            .orderBy("id").collect()
        assert [r.id for r in got] == list(range(1, len(rows) + 1))
        assert [(r.Season, r.DayNum, r.SourceOrder) for r in got] == expected


def test_oversized_group_is_unknown(spark):
    df = spark.createDataFrame([(1, 1, i // 10, i) for i in range(500)],
                               "CompID bigint, Season bigint, DayNum bigint, SourceOrder bigint")
    rounds = {r.Round for r in label_rounds(df, ["CompID", "Season"], ["DayNum", "SourceOrder"]).collect()}
    assert rounds == {"Unknown"}


def test_selection_helpers(spark):
    from seedsight.operators.selection import filter_seasons, preview, project, select_features
    df = spark.createDataFrame([(s, s * 2) for s in (2009, 2010, 2024, 2025)], "Season bigint, Diff_x bigint")
    assert [r.Season for r in filter_seasons(df, 2010, 2025).orderBy("Season").collect()] == [2010, 2024]
    assert project(df, ["Diff_x"], prefix="W_").columns == ["W_Diff_x"]
    assert select_features(df) == ["Diff_x"]
    assert [r.Season for r in preview(df, ["Season"], 2).collect()] == [2009, 2010]


def test_mapping_table_and_views(spark, sf0001):
    import os
    from seedsight.operators.names import canonicalize
    from seedsight.sources.tables import mapping_table, register_tables
    # made-up names
    m = mapping_table(spark, {"Kent": "Kent St."})
    df = spark.createDataFrame([("Kent",), ("Duke",), (None,)], "n string")
    assert [r.n for r in canonicalize(df, ["n"], m).collect()] == ["Kent St.", "Duke", None]
    register_tables(spark, {"seeds_view": os.path.join(sf0001, "tourney_seeds.parquet")})
    assert spark.sql("SELECT count(*) FROM seeds_view").first()[0] > 0
