"""Gain/lift, ROC and AUC on the worked example with tied scores."""

from __future__ import annotations

import pytest

from cohortlab.operators import evaluation as ev

SCORES = [0.9, 0.8, 0.8, 0.7, 0.6, 0.5, 0.4, 0.4, 0.2, 0.1]
LABELS = [1, 1, 0, 1, 0, 1, 0, 0, 0, 0]


@pytest.fixture()
def scored(spark):
    df = spark.createDataFrame([(i, "m", l, s) for i, (s, l) in enumerate(zip(SCORES, LABELS))],
                               "item_id long, model string, engaged int, p_1 double")
    return ev.scored_rows(df)


def test_gain_lift_ten_groups(scored):
    rows = sorted(ev.gain_lift(scored, ["model"], 10).collect(), key=lambda r: r["grp"])
    assert [r["n"] for r in rows] == [1, 0, 2, 1, 1, 1, 2, 0, 1, 1]
    assert [r["events"] for r in rows] == [1, 0, 1, 1, 0, 1, 0, 0, 0, 0]
    assert [round(r["cum_lift"], 4) for r in rows] == [2.5, 2.5, 1.6667, 1.875, 1.5, 1.6667, 1.25,
                                                         1.25, 1.1111, 1.0]
    assert [round(r["best_cum_lift"], 4) for r in rows] == [2.5, 2.5, 2.5, 2.5, 2.0, 1.6667, 1.25,
                                                              1.25, 1.1111, 1.0]
    assert rows[-1]["cum_pct_captured"] == pytest.approx(100.0)


def test_roc_and_optimal_cutpoints(scored):
    roc = ev.roc_table(scored, ["model"])
    pts = {r["cutpoint"]: r for r in ev.roc_metrics(roc.where("not origin")).collect()}
    assert (pts[0.7]["tp"], pts[0.7]["fp"]) == (3, 1)
    assert pts[0.7]["correct"] == pytest.approx(0.8)
    assert pts[0.7]["distance"] == pytest.approx(0.3005, abs=1e-4)
    assert pts[0.7]["youden"] == pytest.approx(0.5833, abs=1e-4)
    best = {(r["criterion"], r["cutpoint"]) for r in ev.optimal_cutpoints(roc, ["model"]).collect()}
    assert ("correct", 0.7) in best and ("correct", 0.5) in best
    assert ("youden", 0.5) in best and ("distance", 0.7) in best
    assert ("sens_spec_gap", 0.7) in best and ("sens_spec_gap", 0.6) in best


def test_auc_with_ties(scored):
    auc = ev.auc_from_counts(ev.score_counts(scored, ["model"]), ["model"]).first()
    assert auc["auc"] == pytest.approx(0.854167, abs=1e-6)
