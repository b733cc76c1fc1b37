"""Balance tests between matched groups.

Inputs are long tables ``(by..., variable, value)``, built with
:func:`cohortlab.operators.profile.to_long`, so one job covers many variables
and groups. Everything ordered (ranks, order statistics) goes through counts
per distinct value and the bucketed prefix sums; statistics are sums over
rows, aggregated per group. Only the final few rows per variable reach
Python, for the Student t and hypergeometric tails.
"""

from __future__ import annotations

import math
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.stats import (
    chi2_1_sf, exact_rank_sum, hypergeometric_tails, normal_cdf, normal_quantile,
    normal_two_sided_p, student_t_two_sided,
)
from cohortlab.operators.ranking import (
    exact_percentiles, group_key, row_positions, value_counts, with_midranks,
)
from cohortlab.session import ship_package

QUARTILES = {"q1": Fraction(1, 4), "median": Fraction(1, 2), "q3": Fraction(3, 4)}


def _join_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner",
               small_right: bool = True) -> DataFrame:
    lk = left.withColumn("_jk", group_key(keys))
    rk = right.withColumn("_jk", group_key(keys)).drop(*keys)
    return lk.join(F.broadcast(rk) if small_right else rk, "_jk", how).drop("_jk")


def univariate(long: DataFrame, keys: list[str]) -> DataFrame:
    """Moments (sample forms), mode, extremes and quartiles per key group.

    Skewness and kurtosis are the bias-corrected sample forms, converted from
    Spark's population moments.
    """
    v = F.col("value")
    base = long.groupBy(*keys).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd"),
        F.var_samp(v).alias("variance"), F.skewness(v).alias("_g1"), F.kurtosis(v).alias("_g2"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    n = F.col("n").cast("double")
    sd = F.col("sd")
    skew = F.when((n >= 3) & (sd > 0), F.sqrt(n * (n - 1.0)) / (n - 2.0) * F.col("_g1"))
    # Sample excess kurtosis from the population excess g2.
    kurt = F.when((n >= 4) & (sd > 0),
                  (n - 1.0) / ((n - 2.0) * (n - 3.0)) * ((n + 1.0) * F.col("_g2") + 6.0))
    counts = value_counts(long, keys, "value")
    mode = counts.groupBy(*keys).agg(
        F.min(F.struct((-F.col("_c")).alias("negc"), F.col("value"))).alias("_m")).select(
        *keys, F.col("_m.value").alias("mode"))
    q = exact_percentiles(long, keys, "value", QUARTILES)
    out = _join_keys(_join_keys(base, mode, keys, "left"), q, keys, "left")
    return out.select(
        *keys, F.col("n").cast("long"), "mean", "sd", "variance",
        F.try_divide(sd, F.sqrt(n)).alias("stderr"),
        F.try_divide(100.0 * sd, F.col("mean")).alias("cv"),
        skew.alias("skewness"), kurt.alias("kurtosis"), "mode", "min", "max",
        (F.col("max") - F.col("min")).alias("range"), "q1", "median", "q3",
        (F.col("q3") - F.col("q1")).alias("iqr"))


_t_schema = T.DoubleType()


def location_tests(gaps: DataFrame, keys: list[str]) -> DataFrame:
    """One-sample t, sign and signed-rank statistics of ``value`` against zero."""
    ship_package(gaps.sparkSession)
    v = F.col("value")
    base = gaps.groupBy(*keys).agg(
        F.count(v).alias("n"), F.avg(v).alias("_mean"), F.stddev_samp(v).alias("_sd"),
        F.count_if(v > 0).alias("_pos"), F.count_if(v < 0).alias("_neg"))
    nz = gaps.where(v != 0).withColumn("_abs", F.abs(v)).withColumn(
        "_is_pos", (v > 0).cast("long"))
    counts = value_counts(nz, keys, "_abs", {"_p": F.sum("_is_pos")})
    ranks = with_midranks(counts, keys, "_abs")
    sr = ranks.groupBy(*keys).agg(F.sum(F.col("midrank") * F.col("_p")).alias("_rpos"),
                                  F.sum("_c").alias("_n0"))
    j = _join_keys(base, sr, keys, "left")
    n = F.col("n").cast("double")
    t = F.when((n >= 2) & (F.col("_sd") > 0), F.col("_mean") / (F.col("_sd") / F.sqrt(n)))
    n0 = F.coalesce(F.col("_n0"), F.lit(0)).cast("double")
    out = j.select(*keys, F.col("n").cast("long"), t.alias("t"), (n - 1.0).alias("_df"),
                   ((F.col("_pos") - F.col("_neg")) / 2.0).alias("m"),
                   (F.coalesce(F.col("_rpos"), F.lit(0.0)) - n0 * (n0 + 1.0) / 4.0).alias("s"))

    @F.pandas_udf(_t_schema)
    def t_p(t: pd.Series, df: pd.Series) -> pd.Series:
        return pd.Series([student_t_two_sided(None if pd.isna(a) else float(a),
                                              None if pd.isna(b) else float(b))
                          for a, b in zip(t, df)], dtype="float64")

    return out.select(*keys, "n", "t", t_p(F.col("t"), F.col("_df")).alias("p_t"), "m", "s")


def _positions(long: DataFrame, keys: list[str], tiebreak: str) -> DataFrame:
    """Adds ``i`` (1..n in ascending value, ties by ``tiebreak``) and the group size ``n``."""
    vals = long.where(F.col("value").isNotNull())
    pos = row_positions(vals, keys, ["value", tiebreak], name="i")
    sizes = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return _join_keys(pos, sizes, keys)


def qq_points(long: DataFrame, keys: list[str], tiebreak: str) -> DataFrame:
    """Sorted values against normal quantiles at ``(i - 3/8) / (n + 1/4)``."""
    p = _positions(long, keys, tiebreak)
    return p.select(*keys, F.col("i").cast("long"), "value", normal_quantile(
        (F.col("i") - 0.375) / (F.col("n") + 0.25)).alias("normal_quantile"))


def extremes(long: DataFrame, keys: list[str], tiebreak: str, k: int = 5) -> DataFrame:
    """The ``k`` lowest and ``k`` highest values of each group, beside the normal line of its Q-Q plot.

    ``i`` is the position in ascending order. ``fitted`` is what a normal distribution with the group's mean and sample
    deviation has there; null for a single value. Small groups have values on both sides.
    """
    place = _positions(long, keys, tiebreak)
    spread = long.where(F.col("value").isNotNull()).groupBy(*keys).agg(F.avg("value").alias("_mean"), F.stddev_samp("value").alias("_sd"))
    sides = F.filter(F.array(F.when(F.col("i") <= k, "low"), F.when(F.col("i") > F.col("n") - k, "high")), lambda side: side.isNotNull())
    ends = _join_keys(place.where((F.col("i") <= k) | (F.col("i") > F.col("n") - k)), spread, keys)
    line = F.col("_mean") + F.col("_sd") * normal_quantile((F.col("i") - 0.375) / (F.col("n") + 0.25))
    return ends.select(*keys, F.explode(sides).alias("side"), F.col("i").cast("long").alias("i"), tiebreak, "value",
                       F.when(F.col("n") > 1, line).alias("fitted"))


# Royston (1992) polynomial corrections of the two extreme Shapiro-Wilk coefficients in u = 1/sqrt(n).
SW_POLY_LAST = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
SW_POLY_SECOND = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]


def _poly(x: Column, coeffs_low_first: list[float]) -> Column:
    acc = F.lit(0.0)
    for i, c in enumerate(coeffs_low_first):
        acc = acc + F.lit(c) * F.pow(x, F.lit(float(i)))
    return acc


def normality_tests(long: DataFrame, keys: list[str], tiebreak: str) -> DataFrame:
    """Shapiro-Wilk W (Royston's coefficients and p-value), Kolmogorov-Smirnov D,
    Cramer-von Mises W^2 and Anderson-Darling A^2 against a normal law with the
    sample mean and SD, per key group. The EDF tests' p-values use Stephens'
    modified statistics for estimated parameters."""
    p = _positions(long, keys, tiebreak)
    mom = long.where(F.col("value").isNotNull()).groupBy(*keys).agg(
        F.avg("value").alias("_mu"), F.stddev_samp("value").alias("_sd"))
    p = _join_keys(p, mom, keys)
    n = F.col("n").cast("double")
    i = F.col("i").cast("double")
    z = (F.col("value") - F.col("_mu")) / F.col("_sd")
    cdf, sf = normal_cdf(z), normal_cdf(-z)
    m = normal_quantile((i - 0.375) / (n + 0.25))
    rows = p.select("*", cdf.alias("_F"), sf.alias("_S"), m.alias("_m"))
    agg = rows.groupBy(*keys).agg(
        F.first("n").alias("n"), F.sum(F.col("_m") * F.col("_m")).alias("_mm"),
        F.max(F.col("i") / F.col("n") - F.col("_F")).alias("_dplus"),
        F.max(F.col("_F") - (F.col("i") - 1.0) / F.col("n")).alias("_dminus"),
        F.sum(F.pow(F.col("_F") - (2.0 * F.col("i") - 1.0) / (2.0 * F.col("n")), 2)).alias("_cvm"),
        F.sum((2.0 * F.col("i") - 1.0) * F.log(F.greatest(F.col("_F"), F.lit(1e-300)))
              + (2.0 * (F.col("n") - F.col("i")) + 1.0)
              * F.log(F.greatest(F.col("_S"), F.lit(1e-300)))).alias("_ads"),
        F.sum(F.pow(F.col("value") - F.col("_mu"), 2)).alias("_ss"))
    u = F.lit(1.0) / F.sqrt(F.col("n").cast("double"))
    mn = normal_quantile((F.col("n") - 0.375) / (F.col("n") + 0.25))
    mn1 = normal_quantile((F.col("n") - 1.375) / (F.col("n") + 0.25))
    an = mn / F.sqrt(F.col("_mm")) + _poly(u, SW_POLY_LAST)
    an1 = mn1 / F.sqrt(F.col("_mm")) + _poly(u, SW_POLY_SECOND)
    big = F.col("n") > 5
    phi = F.when(big, (F.col("_mm") - 2 * mn * mn - 2 * mn1 * mn1) / (1 - 2 * an * an - 2 * an1 * an1)) \
           .otherwise((F.col("_mm") - 2 * mn * mn) / (1 - 2 * an * an))
    coef = agg.select(*keys, an.alias("_an"), an1.alias("_an1"), phi.alias("_phi"))
    r2 = _join_keys(rows, coef, keys)
    ii, nn = F.col("i"), F.col("n")
    a_i = (F.when(ii == nn, F.col("_an")).when(ii == 1, -F.col("_an"))
            .when(big & (ii == nn - 1), F.col("_an1")).when(big & (ii == 2), -F.col("_an1"))
            .otherwise(F.col("_m") / F.sqrt(F.col("_phi"))))
    a_n3 = F.lit(math.sqrt(0.5))
    a_i = F.when(nn == 3, F.when(ii == 1, -a_n3).when(ii == 3, a_n3).otherwise(0.0)).otherwise(a_i)
    wsum = r2.groupBy(*keys).agg(F.sum(a_i * F.col("value")).alias("_ax"))
    res = _join_keys(agg, wsum, keys)
    nd = F.col("n").cast("double")
    W = F.when((nd >= 3) & (F.col("_ss") > 0),
               F.least(F.lit(1.0), F.col("_ax") * F.col("_ax") / F.col("_ss")))
    ln_n = F.log(nd)
    gamma = 0.459 * nd - 2.273
    small_w = -F.log(gamma - F.log(1.0 - W))
    small_mu = 0.5440 - 0.39978 * nd + 0.025054 * nd * nd - 0.0006714 * nd * nd * nd
    small_s = F.exp(1.3822 - 0.77857 * nd + 0.062767 * nd * nd - 0.0020322 * nd * nd * nd)
    big_mu = -1.5861 - 0.31082 * ln_n - 0.083751 * ln_n * ln_n + 0.0038915 * ln_n * ln_n * ln_n
    big_s = F.exp(-0.4803 - 0.082676 * ln_n + 0.0030302 * ln_n * ln_n)
    zsw = F.when(nd <= 11, (small_w - small_mu) / small_s).otherwise(
        (F.log(1.0 - W) - big_mu) / big_s)
    p3 = F.greatest(F.lit(0.0), 6.0 / math.pi * (F.asin(F.sqrt(W)) - F.asin(F.sqrt(F.lit(0.75)))))
    p_sw = F.when(W.isNull(), None).when(W >= 1.0, F.lit(1.0)).when(nd == 3, p3).otherwise(
        normal_cdf(-zsw))
    D = F.greatest("_dplus", "_dminus")
    cvm = F.col("_cvm") + 1.0 / (12.0 * nd)
    ad = -nd - F.col("_ads") / nd
    cvm_mod = cvm * (1.0 + 0.5 / nd)
    ad_mod = ad * (1.0 + 0.75 / nd + 2.25 / (nd * nd))
    p_cvm = (F.when(cvm_mod < 0.0275, 1.0 - F.exp(-13.953 + 775.5 * cvm_mod - 12542.61 * cvm_mod * cvm_mod))
              .when(cvm_mod < 0.051, 1.0 - F.exp(-5.903 + 179.546 * cvm_mod - 1515.29 * cvm_mod * cvm_mod))
              .when(cvm_mod < 0.092, F.exp(0.886 - 31.62 * cvm_mod + 10.897 * cvm_mod * cvm_mod))
              .when(cvm_mod < 1.0, F.exp(1.111 - 34.242 * cvm_mod + 12.832 * cvm_mod * cvm_mod))
              .otherwise(F.exp(-20.299 - 8.578 * (cvm_mod - 1.0))))  # goes on along the tangent
    p_ad = (F.when(ad_mod < 0.2, 1.0 - F.exp(-13.436 + 101.14 * ad_mod - 223.73 * ad_mod * ad_mod))
             .when(ad_mod < 0.34, 1.0 - F.exp(-8.318 + 42.796 * ad_mod - 59.938 * ad_mod * ad_mod))
             .when(ad_mod < 0.6, F.exp(0.9177 - 4.279 * ad_mod - 1.38 * ad_mod * ad_mod))
             .when(ad_mod < 10.0, F.exp(1.2937 - 5.709 * ad_mod + 0.0186 * ad_mod * ad_mod))
             .otherwise(F.exp(-53.9363 - 5.337 * (ad_mod - 10.0))))
    valid = (nd >= 3) & (F.col("_ss") > 0)

    def clamp(c: Column) -> Column:
        return F.greatest(F.lit(0.0), F.least(F.lit(1.0), c))

    return res.select(
        *keys, F.col("n").cast("long"), W.alias("shapiro_w"), F.when(valid, p_sw).alias("p_shapiro"),
        F.when(valid, D).alias("ks_d"), F.when(valid, cvm).alias("cvm_w2"),
        F.when(valid, clamp(p_cvm)).alias("p_cvm"), F.when(valid, ad).alias("ad_a2"),
        F.when(valid, clamp(p_ad)).alias("p_ad"))


def rank_sum_test(long: DataFrame, keys: list[str], group_col: str, small_label) -> DataFrame:
    """Wilcoxon rank-sum (tie-corrected, continuity-corrected z) and Kruskal-Wallis H.

    ``long`` holds ``group_col`` with two labels; W is the rank sum of the group
    with fewer values, ``small_label`` winning on equal sizes.
    """
    vals = long.where(F.col("value").isNotNull())
    g = F.col(group_col)
    counts = value_counts(vals, keys, "value", {"_cs": F.count_if(g == small_label)})
    ranks = with_midranks(counts, keys, "value")
    N = F.col("_N").cast("double")
    tot = ranks.groupBy(*keys).agg(F.sum("_c").alias("_N"), F.sum("_cs").alias("_ns"),
                                   F.sum(F.col("midrank") * F.col("_cs")).alias("_rs"),
                                   F.sum(F.col("midrank") * F.col("_c")).alias("_rall"))
    dev = ranks.join(F.broadcast(tot.select(*keys, "_N")), keys) if keys else ranks.crossJoin(
        tot.select("_N"))
    dev = dev.groupBy(*keys).agg(F.sum(F.col("_c") * F.pow(F.col("midrank") - (N + 1.0) / 2.0, 2))
                                 .alias("_ssr"))
    j = _join_keys(tot, dev, keys)
    ns = F.col("_ns").cast("double")
    nl = N - ns
    small_is_flag = ns <= nl
    n_small = F.when(small_is_flag, ns).otherwise(nl)
    n_large = F.when(small_is_flag, nl).otherwise(ns)
    rs_other = F.col("_rall") - F.col("_rs")
    w = F.when(small_is_flag, F.col("_rs")).otherwise(rs_other)
    expected = n_small * (N + 1.0) / 2.0
    variance = F.try_divide(n_small * n_large * F.col("_ssr"), N * (N - 1.0))
    diff = w - expected
    corr = F.when(diff > 0, diff - 0.5).when(diff < 0, diff + 0.5).otherwise(0.0)
    z = F.when(variance > 0, corr / F.sqrt(variance))
    mean_s = F.try_divide(F.col("_rs"), ns)
    mean_o = F.try_divide(rs_other, nl)
    centre = (N + 1.0) / 2.0
    h = F.try_divide((N - 1.0) * (ns * F.pow(mean_s - centre, 2) + nl * F.pow(mean_o - centre, 2)),
                     F.col("_ssr"))
    return j.select(*keys, n_small.cast("long").alias("n_small"),
                    n_large.cast("long").alias("n_large"), w.alias("w"), expected.alias("expected"),
                    variance.alias("variance"), z.alias("z"), normal_two_sided_p(z).alias("p_two"),
                    h.alias("kw_h"))


def exact_rank_sum_test(long: DataFrame, keys: list[str], group_col: str, small_label,
                        max_n: int = 30) -> DataFrame:
    """Exact rank-sum p-values per key group of at most ``max_n`` values with both groups.

    Groups are filtered by size in Spark first, so each Python task holds at most
    ``max_n`` rows.
    """
    ship_package(long.sparkSession)
    vals = long.where(F.col("value").isNotNull())
    g = F.col(group_col)
    sizes = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                    F.count_if(g == small_label).alias("_ns"))
    ok = sizes.where((F.col("_n") <= max_n) & (F.col("_ns") > 0) & (F.col("_ns") < F.col("_n")))
    sel = _join_keys(vals, ok.select(*keys), keys, small_right=False)
    counts = value_counts(sel, keys, "value", {"_cs": F.count_if(g == small_label)})
    ranks = with_midranks(counts, keys, "value", cuts=[]).select(*keys, "midrank", "_c", "_cs")
    key_fields = [ranks.schema[k] for k in keys]
    schema = T.StructType(key_fields + [
        T.StructField("n", T.LongType()), T.StructField("w", T.DoubleType()),
        T.StructField("p_one", T.DoubleType()), T.StructField("p_two", T.DoubleType())])

    def run(key, pdf):
        r, flag = [], []
        for mr, c, cs in zip(pdf["midrank"], pdf["_c"], pdf["_cs"]):
            r += [float(mr)] * int(c)
            flag += [True] * int(cs) + [False] * int(c - cs)
        n, ns = len(r), sum(flag)
        use_flag = ns <= n - ns
        chosen = flag if use_flag else [not f for f in flag]
        p_one, p_two, w = exact_rank_sum(r, chosen)
        return pd.DataFrame([list(key) + [n, w, p_one, p_two]],
                            columns=[f.name for f in schema.fields])

    return ranks.groupBy(*keys).applyInPandas(run, schema)


def two_by_two(df: DataFrame, keys: list[str], row: Column, col: Column, row_values, col_values
               ) -> DataFrame:
    """Cells a, b, c, d of a 2x2 table per key group (row 1 x col 1 is a)."""
    (r0, r1), (c0, c1) = row_values, col_values
    return df.groupBy(*keys).agg(
        F.count_if((row == r0) & (col == c0)).cast("long").alias("a"),
        F.count_if((row == r0) & (col == c1)).cast("long").alias("b"),
        F.count_if((row == r1) & (col == c0)).cast("long").alias("c"),
        F.count_if((row == r1) & (col == c1)).cast("long").alias("d"))


def chi_square(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Pearson, likelihood-ratio, continuity-adjusted and Mantel-Haenszel chi-square
    statistics with 1-df p-values, phi, contingency coefficient and Cramer's V."""
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    n = a + b + c + d
    r1, r2, c1, c2 = a + b, c + d, a + c, b + d
    obs_exp = [(a, r1 * c1 / n), (b, r1 * c2 / n), (c, r2 * c1 / n), (d, r2 * c2 / n)]
    ok = (r1 > 0) & (r2 > 0) & (c1 > 0) & (c2 > 0)
    pearson = None
    adjusted = None
    lr = None
    for o, e in obs_exp:
        p_term = (o - e) * (o - e) / e
        a_term = F.pow(F.greatest(F.lit(0.0), F.abs(o - e) - 0.5), 2) / e
        l_term = F.when(o > 0, o * F.log(o / e)).otherwise(0.0)
        pearson = p_term if pearson is None else pearson + p_term
        adjusted = a_term if adjusted is None else adjusted + a_term
        lr = l_term if lr is None else lr + l_term
    pearson = F.when(ok, pearson)
    adjusted = F.when(ok, adjusted)
    lr = F.when(ok, 2.0 * lr)
    phi = F.when(ok, (a * d - b * c) / F.sqrt(r1 * r2 * c1 * c2))
    mh = F.when(ok & (n > 1), (n - 1.0) * phi * phi)
    return cells.select(
        *keys, n.cast("long").alias("n"), pearson.alias("pearson"), chi2_1_sf(pearson).alias("p_pearson"),
        lr.alias("lr"), chi2_1_sf(lr).alias("p_lr"), adjusted.alias("adjusted"),
        chi2_1_sf(adjusted).alias("p_adjusted"), mh.alias("mh"), chi2_1_sf(mh).alias("p_mh"),
        phi.alias("phi"), F.sqrt(pearson / (pearson + n)).alias("contingency"),
        F.abs(phi).alias("cramers_v"))


_fisher_type = T.StructType([T.StructField("p_left", T.DoubleType()),
                             T.StructField("p_right", T.DoubleType()),
                             T.StructField("p_two", T.DoubleType())])


def fisher_exact(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Fisher's exact p-values of each 2x2 table (one row per key group)."""
    ship_package(cells.sparkSession)

    @F.pandas_udf(_fisher_type)
    def tails(a: pd.Series, b: pd.Series, c: pd.Series, d: pd.Series) -> pd.DataFrame:
        rows = [hypergeometric_tails(int(w), int(x), int(y), int(z)) for w, x, y, z in zip(a, b, c, d)]
        return pd.DataFrame(rows, columns=["p_left", "p_right", "p_two"])

    t = cells.select("*", tails("a", "b", "c", "d").alias("_t"))
    return t.select(*keys, "a", "b", "c", "d", "_t.p_left", "_t.p_right", "_t.p_two")


def standardized_differences(long: DataFrame, keys: list[str], group_col: str, treated, control
                             ) -> DataFrame:
    """Means, SDs and standardized mean difference (treated minus control over the
    pooled SD) per key group."""
    g = F.col(group_col)
    v = F.col("value")
    agg = long.groupBy(*keys).agg(
        F.count(F.when(g == treated, v)).alias("n_treated"),
        F.count(F.when(g == control, v)).alias("n_control"),
        F.avg(F.when(g == treated, v)).alias("mean_treated"),
        F.avg(F.when(g == control, v)).alias("mean_control"),
        F.stddev_samp(F.when(g == treated, v)).alias("sd_treated"),
        F.stddev_samp(F.when(g == control, v)).alias("sd_control"))
    pooled = F.sqrt((F.pow("sd_treated", 2) + F.pow("sd_control", 2)) / 2.0)
    return agg.select("*", F.try_divide(F.col("mean_treated") - F.col("mean_control"), pooled)
                      .alias("std_diff"))
