"""Reporting points of ROC curves against plain loops, and neighbour values against a window."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlab.operators.ranking import with_neighbours
from cohortlab.operators.roc_points import spaced_points
from cohortlab.plans import scoring_reports as sr

from .sql_compare import assert_same, run_sql

SAME = 1e-9


def curve_points(scores: pd.DataFrame) -> pd.DataFrame:
    """ROC points of one model's rows, by ascending cutpoint."""
    points = scores.groupby("cut").agg(n=("ev", "size"), e=("ev", "sum")).iloc[::-1].cumsum().iloc[::-1]
    events, rest = scores.ev.sum(), len(scores) - scores.ev.sum()
    return pd.DataFrame({"cut": points.index, "se": points.e.values / events, "fp": (points.n - points.e).values / rest})


def corners(p: pd.DataFrame) -> set[float]:
    youden, kept, anchor = p.se - p.fp, set(), 1.0
    slope = lambda i, j: None if abs(p.fp[i] - p.fp[j]) <= SAME else (p.se[i] - p.se[j]) / (p.fp[i] - p.fp[j])
    full = max(i for i in p.index if p.se[i] >= 1 - SAME)
    for i in p.index:
        low = slope(i, i - 1) if i > 0 else None
        high = slope(i, i + 1) if i + 1 < len(p) else None
        turn = low is not None and (high is None or (abs(high - low) > SAME and abs(high) > SAME))
        far = p.se[i] <= anchor - 0.05 + SAME and youden[i] / youden.max() > 0.5 + SAME
        if youden[i] >= youden.max() - SAME or i == full or (turn and far):
            kept.add(p.cut[i])
            anchor = p.se[i]
    return kept


def spaced(p: pd.DataFrame, skip: set[float]) -> set[float]:
    walk = p.sort_values(["fp", "cut"])
    anchor, kept = walk.fp.iloc[0], set()
    for cut, fp in zip(walk.cut, walk.fp):
        if cut not in skip and fp - anchor >= 0.1 - SAME:
            kept.add(cut)
            anchor = fp
    return kept


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_label_report_equals_loops(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = run_sql(folder, sr.SCORED_ROWS_SQL)
    rows["cut"] = [float(Decimal(str(p)).quantize(Decimal("0.01"), ROUND_HALF_UP)) for p in rows.p_1]
    want = {}
    for model, part in rows.groupby("model"):
        if part.ev.nunique() < 2:
            continue
        points = curve_points(part)
        corner = corners(points)
        for rule, cuts in (("corner", corner), ("spaced", spaced(points, corner))):
            for cut in cuts:
                at = part[part.cut == cut]
                segments = at.segment.dropna()
                want[model, cut] = (rule, f"{at.item_id.min()}/{segments.max()[:5] if len(segments) else ''}")
    got = sr.roc_label_report(spark, folder).toPandas()
    assert {(r.model, r.cutpoint): (r.rule, r.label) for r in got.itertuples()} == want and len(got) == len(want)


def test_points_spaced_along_any_variable(spark):
    rng = random.Random(5)
    rows = [(curve, i, rng.random() * 3) for curve in ("a", "b", None) for i in range(300)] + [("c", 1, 0.0)]
    want = set()
    for curve in {r[0] for r in rows}:
        anchor = None
        for _, i, x in sorted((r for r in rows if r[0] == curve), key=lambda r: (r[2], r[1])):
            if anchor is None or x - anchor >= 0.4:
                want.add((curve, i))
                anchor = x
    points = spark.createDataFrame(rows, "curve string, i int, x double")
    got = spaced_points(points, ["curve"], "x", 0.4, ["x", "i"])
    assert {(r.curve, r.i) for r in got.collect()} == want
    assert spaced_points(points.limit(0), ["curve"], "x", 0.4).count() == 0


def test_neighbours_equal_a_window(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["a", None]), rng.choice([None, *range(9)]), i, rng.choice([None, 1.5, 2.5])) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, x int, i int, v double")
    window = Window.partitionBy("g").orderBy("x", "i")
    want = df.withColumns({"prev_v": F.lag("v").over(window), "next_v": F.lead("v").over(window)})
    assert_same(with_neighbours(df, ["g"], ["x", "i"], ["v"]).toPandas(), want.toPandas())


def test_percentile_series_agree_with_the_report(spark, sf001):
    series = sr.gain_lift_curves_by_percentile(spark, sf001).toPandas()
    table = run_sql(sf001, sr.GAIN_LIFT_REPORT_SQL)
    assert len(series) == 7 * len(table) and set(series.x[series.grp == 1]) == {"100-95"} and set(series.x[series.grp == 20]) == {"5-0"}
    wide = series.pivot(index=["model", "grp"], columns="metric", values="model_value").reset_index().merge(table, on=["model", "grp"], suffixes=("", "_t"))
    for metric in ("cum_pct_response", "cum_pct_captured", "cum_lift", "gain"):
        assert wide[metric].tolist() == pytest.approx(wide[f"{metric}_t"].tolist())
    totals = wide.groupby("model")
    assert totals.pct_captured.sum().tolist() == pytest.approx([100.0] * totals.ngroups)
    best = series[series.metric == "cum_pct_captured"]
    assert (best.best >= best.model_value - 1e-9).all()
