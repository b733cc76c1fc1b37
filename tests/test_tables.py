"""General table operators on small hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlab.operators import tables as tb


@pytest.fixture()
def rows(spark):
    data = [(1, "a", 3.0), (2, "a", 1.0), (3, "a", 2.0), (4, "b", 5.0), (5, None, 7.0), (6, None, 6.0)]
    return spark.createDataFrame(data, "id long, g string, x double")


def test_first_last_and_sequence(rows):
    first = {r["g"]: r["id"] for r in tb.first_in_group(rows, ["g"], ["x"]).collect()}
    last = {r["g"]: r["id"] for r in tb.first_in_group(rows, ["g"], ["x"], last=True).collect()}
    assert first == {"a": 2, "b": 4, None: 6} and last == {"a": 1, "b": 4, None: 5}
    seq = {r["id"]: r["seq"] for r in tb.sequence_in_group(rows, ["g"], ["x"]).collect()}
    assert seq == {2: 1, 3: 2, 1: 3, 4: 1, 6: 1, 5: 2}


def test_quota_topk_and_group_stats(rows):
    q = rows.withColumn("quota", F.lit(2))
    kept = {r["id"] for r in tb.take_quota(q, ["g"], ["x"], "quota").collect()}
    assert kept == {2, 3, 4, 5, 6}
    top = {r["id"] for r in tb.top_k(rows, ["g"], [F.col("x").desc()], 1).collect()}
    assert top == {1, 4, 5}
    stat = {r["id"]: r["n"] for r in tb.with_group_stat(rows, ["g"], {"n": F.count("*")}).collect()}
    assert stat == {1: 3, 2: 3, 3: 3, 4: 1, 5: 2, 6: 2}


def test_random_order_is_stable_across_partitionings(rows):
    a = {r["id"]: r["priority"] for r in tb.random_order(rows, "id", 7).collect()}
    b = {r["id"]: r["priority"] for r in tb.random_order(rows.repartition(5), "id", 7).collect()}
    assert a == b and len(set(a.values())) == len(a)


def test_running_total_and_deltas(rows):
    rt = {r["id"]: r["cum_x"] for r in tb.running_total(rows, ["id"], ["x"]).collect()}
    assert rt[6] == 24.0 and rt[1] == 3.0
    nd = {r["id"]: r for r in tb.neighbour_delta(rows, ["id"], ["x"], slope_of=("x", "id")).collect()}
    assert nd[2]["prev_x"] == 3.0 and nd[2]["next_x"] == 2.0 and nd[2]["slope"] == -2.0


def test_merge_overlay_and_totals(spark):
    left = spark.createDataFrame([(1, 10.0, "p"), (2, 20.0, "q")], "k int, v double, t string")
    right = spark.createDataFrame([(2, 99.0), (3, 30.0)], "k int, v double")
    m = {r["k"]: (r["v"], r["t"]) for r in tb.merge_overlay(left, right, ["k"]).collect()}
    assert m == {1: (10.0, "p"), 2: (99.0, "q"), 3: (30.0, None)}
    tot = tb.with_totals(left, {"all_v": F.sum("v")}).collect()
    assert {r["all_v"] for r in tot} == {30.0}
    s = {(r["t"], r["is_total"]): r["n"] for r in
         tb.summary_with_total(left, ["t"], {"n": F.count("*")}).collect()}
    assert s == {("p", False): 1, ("q", False): 1, (None, True): 2}


def test_delete_if_keeps_null_tests(rows):
    out = {r["id"] for r in tb.delete_if(rows, F.col("g") == "a").collect()}
    assert out == {4, 5, 6}


def test_greedy_options(spark, sf001):
    from cohortlab.plans import member_matching as mm
    subjects = mm.greedy_subjects(spark, sf001)
    spec = mm.DistanceSpec(metric="euclidean", transform="standardize", calipers=(0.5, 0.5))
    m = mm.greedy_matches(subjects, 2, spec, case_seed=11, control_seed=5).toPandas()
    assert m["control_id"].is_unique and (m["distance"] >= 0).all()
    with pytest.raises(ValueError):
        mm.DistanceSpec(weights=(1.0, -1.0)).validate(subjects.columns)


def test_quantile_groups_and_theta_join(spark):
    from cohortlab.operators.evaluation import quantile_groups
    scores = [0.9, 0.8, 0.8, 0.7, 0.6, 0.5, 0.4, 0.4, 0.2, 0.1]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(scores)], "id long, p double")
    got = [r["grp"] for r in quantile_groups(df, [], "p", 10).orderBy("id").collect()]
    assert got == [1, 3, 3, 4, 5, 6, 7, 7, 9, 10]
    a = spark.createDataFrame([(1, "x", 5), (2, "x", 1)], "i int, k string, t int")
    b = spark.createDataFrame([(7, "x", 3)], "j int, k2 string, u int")
    out = tb.theta_join(a, b, [("k", "k2")], a["t"] > b["u"]).collect()
    assert [(r["i"], r["j"]) for r in out] == [(1, 7)]
    with pytest.raises(ValueError):
        tb.theta_join(a, b, [], a["t"] > b["u"])


def test_crosstab3_percents(spark):
    rows = [("s", "a", "x"), ("s", "a", "y"), ("s", "b", "x"), (None, "a", "x"), (None, "a", "x")]
    df = spark.createDataFrame(rows, "s string, r string, c string")
    out = {(r["stratum"], r["row_value"], r["col_value"]): r
           for r in tb.crosstab3(df, F.col("s"), F.col("r"), F.col("c")).collect()}
    cell = out[("s", "a", "x")]
    assert cell["count"] == 1 and cell["percent"] == pytest.approx(100 / 3)
    assert cell["row_percent"] == pytest.approx(50.0) and cell["col_percent"] == pytest.approx(50.0)
    assert out[(None, "a", "x")]["percent"] == 100.0
