"""Landed folders as stream input, single-run writes and the split of large groups."""

from __future__ import annotations

import glob

from seedsight.operators.sequencing import label_rounds


def test_games_of_an_oversized_tournament_are_spread(spark):
    games = spark.createDataFrame([(1, 2020, i) for i in range(500)], "CompID long, Season long, SourceOrder long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        labelled = label_rounds(games, ["CompID", "Season"], ["SourceOrder"])
        plan = labelled._jdf.queryExecution().executedPlan().toString()
        assert {r.Round for r in labelled.select("Round").distinct().collect()} == {"Unknown"}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    window, join = plan.index("Window"), plan.index("SortMergeJoin")
    assert "_spread" in plan[window:join].split("Exchange", 1)[1]
