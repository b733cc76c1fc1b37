"""Properties: results equal plain-Python references and do not depend on how the
input is partitioned; edge cases of empty, constant, tied and one-class input."""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortlab.operators import evaluation as ev
from cohortlab.operators import matching as mt
from cohortlab.operators import profile
from cohortlab.operators.ranking import exact_percentiles, row_positions

values = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(-3, 3)), min_size=1,
                  max_size=40)
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def percentile_ref(xs, q: Fraction):
    xs = sorted(xs)
    n = len(xs)
    j = (n * q.numerator) // q.denominator
    if (n * q.numerator) % q.denominator == 0:
        return (xs[j - 1] + xs[j]) / 2 if j >= 1 else xs[0]
    return xs[j]


@SETTINGS
@given(values)
def test_percentiles_and_positions_match_python(spark, rows):
    data = [(i, g, float(v)) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, g string, v double")
    for parts in (1, 5):
        d = df.repartition(parts)
        got = {r["g"]: r["q"] for r in exact_percentiles(d, ["g"], "v", {"q": Fraction(1, 4)}).collect()}
        pdf = pd.DataFrame(data, columns=["id", "g", "v"])
        for g, grp in pdf.groupby("g", dropna=False):
            key = None if pd.isna(g) else g
            assert got[key] == pytest.approx(percentile_ref(grp.v.tolist(), Fraction(1, 4)))
        pos = {r["id"]: r["pos"] for r in row_positions(d, ["g"], ["v", "id"]).collect()}
        pdf["pos"] = pdf.sort_values(["v", "id"]).groupby("g", dropna=False).cumcount() + 1
        assert pos == dict(zip(pdf.id, pdf.pos))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(0, 5)), min_size=2, max_size=40))
def test_gain_lift_independent_of_partitioning(spark, rows):
    data = [(i, "m", y, s / 5.0) for i, (y, s) in enumerate(rows)]
    df = ev.scored_rows(spark.createDataFrame(data, "item_id long, model string, engaged int, p_1 double"))
    a = ev.gain_lift(df.repartition(1), ["model"], 10).orderBy("grp").toPandas()
    b = ev.gain_lift(df.repartition(7), ["model"], 10).orderBy("grp").toPandas()
    pd.testing.assert_frame_equal(a, b)
    assert a.n.sum() == len(rows) and a.cum_n.iloc[-1] == len(rows)


def test_exact_match_independent_of_partitioning(spark):
    rows = [(i, i % 3 == 0 and 1 or 0, f"s{i % 4}") for i in range(60)]
    df = spark.createDataFrame(rows, "id long, arm int, key string")
    a = sorted(r["id"] for r in mt.exact_match(df.repartition(1), "id", "arm", ["key"]).collect())
    b = sorted(r["id"] for r in mt.exact_match(df.repartition(9), "id", "arm", ["key"]).collect())
    assert a == b


def test_edge_cases(spark):
    empty = spark.createDataFrame([], "x double, y double, s string")
    rep = {r["variable"]: r for r in profile.missing_report(empty).collect()}
    assert rep["x"]["ttlcnt"] == 0 and rep["x"]["miss_perc"] is None
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (None, 4.0)], "x double, y double")
    corr = profile.correlate_with(const, ["y"], ["x"]).first()
    assert corr["corr"] is None
    tied = ev.scored_rows(spark.createDataFrame([(i, "m", i % 2, 0.5) for i in range(10)],
                                                "item_id long, model string, engaged int, p_1 double"))
    gl = ev.gain_lift(tied, ["model"], 10).orderBy("grp").collect()
    assert sum(r["n"] for r in gl) == 10 and sum(1 for r in gl if r["n"] > 0) == 1
    one_class = ev.scored_rows(spark.createDataFrame([(i, "m", 0, i / 10) for i in range(5)],
                                                     "item_id long, model string, engaged int, p_1 double"))
    roc = ev.roc_table(one_class, ["model"]).where(~F.col("origin")).collect()
    assert all(r["sensitivity"] is None for r in roc)
    auc = ev.auc_from_counts(ev.score_counts(one_class, ["model"]), ["model"]).first()
    assert auc["auc"] is None
    one_arm = spark.createDataFrame([(i, 0, "s") for i in range(5)], "id long, arm int, key string")
    assert mt.exact_match(one_arm, "id", "arm", ["key"]).count() == 0


def test_curve_axes(spark):
    df = ev.scored_rows(spark.createDataFrame([(i, "m", i % 2, i / 10) for i in range(10)],
                                              "item_id long, model string, engaged int, p_1 double"))
    t = ev.gain_lift(df, ["model"], 10)
    xs = {a: sorted({r["x"] for r in ev.gain_lift_curves(t, ["model"], 10, a).collect()})
          for a in ("depth", "group", "percentile")}
    assert xs["group"] == [float(g) for g in range(1, 11)]
    assert xs["depth"] == [10.0 * g for g in range(1, 11)]
    assert xs["percentile"] == [10.0 * g for g in range(1, 11)]
