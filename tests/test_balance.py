"""Balance tests on small worked examples."""

from __future__ import annotations

import math
import statistics
from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlab.functions import stats
from cohortlab.operators import balance as bt
from cohortlab.operators import ranking
from cohortlab.operators.ranking import exact_percentiles
from cohortlab.plans import balance_reports as br


def long_frame(spark, groups: dict[int, list[float]]):
    rows = [(i, g, "x", float(v)) for g, vals in groups.items() for i, v in enumerate(vals)]
    rows = [(g * 1000 + i, g, var, v) for i, g, var, v in rows]
    return spark.createDataFrame(rows, "member_id long, treatment_group int, variable string, value double")


def test_rank_sum_worked_example(spark):
    df = long_frame(spark, {1: [1, 2, 2, 5], 0: [2, 4, 6, 7, 8]})
    r = bt.rank_sum_test(df, ["variable"], "treatment_group", 1).first()
    assert (r["n_small"], r["n_large"], r["w"], r["expected"]) == (4, 5, 13.0, 20.0)
    assert r["variance"] == pytest.approx(16.111111, abs=1e-6)
    assert r["z"] == pytest.approx(-1.619387, abs=1e-6)
    assert r["p_two"] == pytest.approx(0.105364, abs=1e-5)
    assert r["kw_h"] == pytest.approx(3.041379, abs=1e-6)


def test_exact_rank_sum_worked_example(spark):
    p_one, p_two, w = stats.exact_rank_sum([1, 3, 3, 6, 3, 5, 7, 8, 9], [True] * 4 + [False] * 5)
    assert w == 13 and p_one == pytest.approx(7 / 126) and p_two == pytest.approx(14 / 126)
    df = long_frame(spark, {1: [1, 2, 2, 5], 0: [2, 4, 6, 7, 8]}).withColumn("stratum", F.lit("m1"))
    r = bt.exact_rank_sum_test(df, ["stratum", "variable"], "treatment_group", 1).first()
    assert r["n"] == 9 and r["w"] == 13.0
    assert r["p_one"] == pytest.approx(7 / 126) and r["p_two"] == pytest.approx(14 / 126)


def test_exact_rank_sum_ranks_each_small_group_in_one_piece(spark):
    rows = [(k, i % 2, float(v)) for k in ("a", "b", None) for i, v in enumerate([3, 3, 1, 2, 5, 2])]
    rows += [("one side", 1, 1.0), ("one side", 1, 2.0), ("a", 1, None)] + [("too many", i % 2, float(i)) for i in range(31)]
    df = spark.createDataFrame(rows, "stratum string, treatment_group int, value double")
    tested = bt.exact_rank_sum_test(df, ["stratum"], "treatment_group", 1)
    assert {(r["stratum"], r["n"], r["w"]) for r in tested.collect()} == {("a", 6, 9.5), ("b", 6, 9.5), (None, 6, 9.5)}
    assert "percentile_approx" not in tested._jdf.queryExecution().toString()


@pytest.mark.parametrize("whole_rows", [100_000, 4])
def test_percentiles_of_many_groups_sort_each_once(spark, monkeypatch, whole_rows):
    monkeypatch.setattr(ranking, "WHOLE_GROUP_ROWS", whole_rows)
    groups = {0.25: [4, 1, 1, 9], 0.5: [7, 7, 7, 8, 2, 2, 30], None: [5, None, 6], 0.0: [1, 2, 3, 4, 5, 10], 0.75: [3], 1.0: [None]}
    rows = [(-0.0 if k == 0.0 and i % 2 else k, "x", v) for k, values in groups.items() for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "score double, name string, value long")
    found = exact_percentiles(df, ["score", "name"], "value", {"q1": Fraction(1, 4), "med": 0.5}, bounded_groups=False)
    assert {r["score"]: (r["name"], r["q1"], r["med"]) for r in found.collect()} == {
        0.25: ("x", 1.0, 2.5), 0.5: ("x", 2.0, 7.0), None: ("x", 5.0, 5.5), 0.0: ("x", 2.0, 3.5), 0.75: ("x", 3.0, 3.0)}
    ran = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert ("percentile_approx" in ran) == (whole_rows == 4)


def test_chi_square_and_fisher_worked_example(spark):
    cells = spark.createDataFrame([(10, 20, 30, 40)], "a long, b long, c long, d long")
    r = bt.chi_square(cells, []).first()
    assert r["pearson"] == pytest.approx(0.793651, abs=1e-6)
    assert r["p_pearson"] == pytest.approx(0.372998, abs=1e-5)
    assert r["adjusted"] == pytest.approx(0.446429, abs=1e-6)
    assert r["lr"] == pytest.approx(0.804349, abs=1e-6)
    f = bt.fisher_exact(cells, []).first()
    assert f["p_two"] == pytest.approx(0.504476, abs=1e-6)
    assert f["p_left"] + f["p_right"] >= 1.0


def test_fisher_tails_against_direct_sum():
    a, b, c, d = 3, 7, 9, 2
    n, r1, c1 = a + b + c + d, a + b, a + c

    def pmf(x):
        return math.comb(r1, x) * math.comb(n - r1, c1 - x) / math.comb(n, c1)

    xs = range(max(0, r1 + c1 - n), min(r1, c1) + 1)
    left = sum(pmf(x) for x in xs if x <= a)
    two = sum(pmf(x) for x in xs if pmf(x) <= pmf(a) * (1 + 1e-7))
    got = stats.hypergeometric_tails(a, b, c, d)
    assert got[0] == pytest.approx(left) and got[2] == pytest.approx(two)


def test_lower_quartile_averages_at_jump(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 9)], "value double")
    r = exact_percentiles(df, [], "value", {"q1": Fraction(1, 4), "med": Fraction(1, 2)}).first()
    assert r["q1"] == 2.5 and r["med"] == 4.5


def test_normal_functions_accuracy(spark):
    ps = [1e-6, 0.01, 0.02425, 0.3, 0.5, 0.8, 0.975, 0.999999]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = df.select(stats.normal_quantile(F.col("p")).alias("q"),
                    stats.normal_cdf(stats.normal_quantile(F.col("p"))).alias("c")).collect()
    nd = statistics.NormalDist()
    for p, r in zip(ps, got):
        assert r["q"] == pytest.approx(nd.inv_cdf(p), rel=1e-8, abs=1e-8)
        assert r["c"] == pytest.approx(p, rel=2e-7, abs=1e-12)


def test_student_t_two_sided():
    assert stats.student_t_two_sided(2.0, 10) == pytest.approx(0.07338803, abs=1e-7)
    assert stats.student_t_two_sided(0.0, 5) == pytest.approx(1.0)


def test_univariate_sample_moments(spark):
    vals = [2.0, 3.0, 3.0, 5.0, 9.0, 10.0]
    df = long_frame(spark, {1: vals})
    r = bt.univariate(df.drop("member_id"), ["treatment_group", "variable"]).first()
    n, m = len(vals), sum(vals) / len(vals)
    sd = statistics.stdev(vals)
    skew = n / ((n - 1) * (n - 2)) * sum(((x - m) / sd) ** 3 for x in vals)
    kurt = (n * (n + 1) / ((n - 1) * (n - 2) * (n - 3)) * sum(((x - m) / sd) ** 4 for x in vals)
            - 3 * (n - 1) ** 2 / ((n - 2) * (n - 3)))
    assert r["skewness"] == pytest.approx(skew) and r["kurtosis"] == pytest.approx(kurt)
    assert r["mode"] == 3.0 and r["q1"] == 3.0 and r["median"] == 4.0 and r["q3"] == 9.0


def test_shapiro_wilk_on_normal_and_skewed_samples(spark):
    nd = statistics.NormalDist()
    normal = [nd.inv_cdf((i - 0.5) / 40) for i in range(1, 41)]
    skewed = [math.exp(3 * x) for x in normal]
    df = long_frame(spark, {0: normal, 1: skewed})
    out = {r["treatment_group"]: r for r in
           bt.normality_tests(df, ["treatment_group", "variable"], "member_id").collect()}
    assert out[0]["shapiro_w"] > 0.98 and out[0]["p_shapiro"] > 0.5
    assert out[1]["shapiro_w"] < 0.7 and out[1]["p_shapiro"] < 0.001
    assert out[1]["ad_a2"] > out[0]["ad_a2"] and out[1]["ks_d"] > out[0]["ks_d"]


def test_location_tests_signed_rank(spark):
    gaps = [1.0, -2.0, 3.0, 0.0, 3.0]
    df = spark.createDataFrame([("x", g) for g in gaps], "variable string, value double")
    r = bt.location_tests(df, ["variable"]).first()
    # Non-zero |gaps| 1, 2, 3, 3 have mid-ranks 1, 2, 3.5, 3.5; positives sum 8; n0 = 4.
    assert r["m"] == 1.0 and r["s"] == pytest.approx(8 - 4 * 5 / 4)
    assert r["n"] == 5 and r["p_t"] is not None


def test_extremes_and_their_normal_line(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        long = br.cohort_long(spark, folder).toPandas().dropna(subset=["value"])
        want = {}
        for (group, variable), part in long.groupby(["treatment_group", "variable"]):
            part, n = part.sort_values(["value", "member_id"]), len(part)
            for i, (member, value) in enumerate(zip(part.member_id, part.value), 1):
                z = statistics.NormalDist().inv_cdf((i - 0.375) / (n + 0.25))
                row = (member, value, part.value.mean() + part.value.std() * z if n > 1 else None)
                want |= {(group, variable, side, i): row for side, ends in (("low", i <= 5), ("high", i > n - 5)) if ends}
        got = br.covariate_extremes(spark, folder).toPandas()
        assert len(got) == len(want)
        for r in got.itertuples():
            member, value, fitted = want[r.treatment_group, r.variable, r.side, r.i]
            assert (r.member_id, r.value) == (member, value) and (r.fitted == pytest.approx(fitted, abs=1e-6) if fitted is not None else pd.isna(r.fitted))
