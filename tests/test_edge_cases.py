"""Cases with expected results written out: missing columns, warnings,
constant columns and clusterings of a few rows."""

from __future__ import annotations

import logging

import numpy as np
import pytest

from seedsight.features import CLUSTER_FEATURES
from seedsight.operators.profile import correlations
from seedsight.operators.schema_checks import MissingColumnsError
from seedsight.plans import archetypes, audits, clean
from seedsight.sources.tables import read_table


@pytest.mark.parametrize("table, column", [("ratings", "RankLuck"), ("four_factors", "DTO_Pct"),
                                           ("height", "Bench"), ("teams", "Arena")])
def test_missing_column_is_an_error(spark, sf0001, tmp_path, table, column):
    read_table(spark, sf0001, table).drop(column).write.parquet(str(tmp_path / f"{table}.parquet"))
    with pytest.raises(MissingColumnsError, match=column):
        read_table(spark, str(tmp_path), table)


def test_every_unmatched_name_is_logged(spark, caplog):
    audit = spark.range(60).selectExpr("'name' AS level", "concat('team ', id) AS value")
    with caplog.at_level(logging.WARNING, logger="seedsight"):
        assert audits.warn_unmatched(audit) == 60
    assert len([r for r in caplog.records if "lacks name" in r.getMessage()]) == 60


def test_every_unknown_format_is_logged(spark, caplog):
    games = spark.range(60).selectExpr("id AS CompID", "2010 AS Season")
    with caplog.at_level(logging.WARNING):
        assert clean.warn_unknown_formats(games) == 60


def test_constant_column_has_no_correlation(spark):
    rows = [(float(x), 1.1, float(x * x % 7)) for x in range(196)]
    frame = spark.createDataFrame(rows, "a double, b double, c double").repartition(4)
    r = {(x.a, x.b): x.r for x in correlations(frame, ["a", "b", "c"]).collect()}
    assert all(r[pair] is None for pair in r if "b" in pair)
    a, _, c = np.array(rows).T
    assert r["a", "c"] == pytest.approx(np.corrcoef(a, c)[0, 1])


@pytest.mark.parametrize("n", [1, 2, 3, 4])
def test_few_equal_rows_keep_their_own_clusters(spark, n):
    rows = [(i, 5, *(float(i // 2) for _ in CLUSTER_FEATURES if _ != "SeedDiff")) for i in range(n)]
    names = [c for c in CLUSTER_FEATURES if c != "SeedDiff"]
    frame = spark.createDataFrame(rows, "GameID long, SeedDiff long, " + ", ".join(f"{c} double" for c in names))
    found = archetypes.fit_fixed_start(frame).assignment.orderBy("GameID").collect()
    assert [(r.GameID, r.Cluster) for r in found] == [(i, i) for i in range(n)]
