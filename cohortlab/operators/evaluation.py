"""Classifier evaluation: gain and lift, ROC statistics, cutpoints, AUC.

Every measure is computed from counts per distinct score within each curve
(``by`` columns such as model and segment), so the row-level input is reduced
by one partial aggregation before any ordered work. Running totals use the
bucketed prefix sums of :mod:`cohortlab.operators.ranking`.

The ``by`` columns are a small set of labels (models, segments), so per-curve
totals are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import col
from cohortlab.operators.ranking import group_key, prefix_sums
from cohortlab.session import materialize

ORIGIN_CUTPOINT = 1.0

# Criteria of a cutpoint and whether the best value is the largest.
CRITERIA_DIRECTIONS = {
    "correct": "max",
    "distance": "min",
    "youden": "max",
    "sens_spec_gap": "min",
    "efficiency": "max",
    "cost": "max",
    "mct": "min",
}


def scored_rows(df: DataFrame, score: str = "p_1", label: str = "engaged",
                event: int = 1) -> DataFrame:
    """Rows with a score; ``label`` becomes 0/1 with a missing response a non-event."""
    return (df.where(F.col(score).isNotNull())
              .withColumn("_event", F.when(F.col(label) == event, 1).otherwise(0).cast("int")))


def check_two_levels(df: DataFrame, label: str) -> None:
    """Raise ValueError unless the response has exactly two non-null levels."""
    levels = df.where(F.col(label).isNotNull()).select(label).distinct().limit(3).count()
    if levels != 2:
        raise ValueError(f"response {label} must have exactly two non-missing levels, found {levels}")


def rounded_score(score: Column | str, unit: str) -> Column:
    """The score to the nearest multiple of ``unit``, a decimal such as "0.01"; halves go up."""
    size = F.lit(unit).cast("decimal(20,15)")
    return (F.round(col(score).cast("decimal(20,15)") / size) * size).cast("double")


def score_counts(scored: DataFrame, by: list[str], score: str = "p_1") -> DataFrame:
    """Rows ``n`` and events ``e`` per curve and distinct score.

    The counts feed several branches (running sums, totals, boundaries), so they
    are computed once and stored; they are as small as the number of distinct
    scores per curve.
    """
    return materialize(scored.groupBy(*by, score).agg(
        F.count(F.lit(1)).alias("n"), F.sum("_event").cast("long").alias("e")))


def _totals(counts: DataFrame, by: list[str]) -> DataFrame:
    return counts.groupBy(*by).agg(F.sum("n").alias("tot_n"), F.sum("e").alias("tot_e"))


def _join_groups(left: DataFrame, right: DataFrame, by: list[str], how: str = "inner",
                 broadcast_right: bool = True) -> DataFrame:
    """Join on the ``by`` columns with nulls equal, keeping the left's ``by`` columns."""
    lk = left.withColumn("_jg", group_key(by))
    rk = right.withColumn("_jg", group_key(by)).drop(*by)
    if broadcast_right:
        rk = F.broadcast(rk)
    return lk.join(rk, "_jg", how).drop("_jg")


def label_score_counts(df: DataFrame, by: list[str], label: str, score: str = "p_1") -> DataFrame:
    """Rows per curve, score and label value (nulls included), stored once: enough to
    check the label's levels and to derive :func:`score_counts` without another pass."""
    return materialize(df.groupBy(*by, score, label).agg(F.count(F.lit(1)).alias("_rows")))


def check_label_levels(counts: DataFrame, label: str) -> None:
    """Raise ValueError unless ``label`` has exactly two non-null levels in the counts."""
    levels = counts.where(F.col(label).isNotNull()).select(label).distinct().limit(3).count()
    if levels != 2:
        raise ValueError(f"response {label} must have exactly two non-missing levels, found {levels}")


def counts_from_labels(counts: DataFrame, by: list[str], label: str, score: str = "p_1",
                       event: int = 1) -> DataFrame:
    """:func:`score_counts` from label-by-score counts: rows with a score; a missing
    label counts as a non-event."""
    return counts.where(F.col(score).isNotNull()).groupBy(*by, score).agg(
        F.sum("_rows").cast("long").alias("n"),
        F.sum(F.when(F.col(label) == event, F.col("_rows")).otherwise(0)).cast("long").alias("e"))


def gain_lift(scored: DataFrame, by: list[str], groups: int = 20, score: str = "p_1",
              counts: DataFrame | None = None) -> DataFrame:
    """Gain and lift per score group, group 1 holding the highest scores.

    A row's group is ``G - floor(midrank * G / (N + 1))`` with ``midrank`` its
    ascending mid-rank within the curve, so ties share a group; groups emptied
    by ties are kept with zero counts. Best-possible columns assume the events
    are the top-scored rows. ``counts`` (from :func:`score_counts`) may be given
    instead of recomputing them from ``scored``.
    """
    if groups < 2:
        raise ValueError("groups must be at least 2")
    counts = counts if counts is not None else score_counts(scored, by, score)
    ps = prefix_sums(counts, by, [score], ["n"])
    tot = _totals(counts, by)
    ranked = _join_groups(ps, tot, by)
    g = groups
    grp = F.expr(f"{g} - ((2 * (cum_n - n) + n + 1) * {g}) div (2 * (tot_n + 1))").cast("int")
    per_group = ranked.withColumn("grp", grp).groupBy(*by, "grp").agg(
        F.sum("n").alias("n"), F.sum("e").alias("events"))
    frame = tot.select(*by, "tot_n", "tot_e", F.explode(F.sequence(F.lit(1), F.lit(g))).alias("grp"))
    fk = frame.withColumn("_jg", group_key(by))
    pk = per_group.withColumn("_jg", group_key(by)).drop(*by)
    full = (fk.join(pk, ["_jg", "grp"], "left").drop("_jg")
              .withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
              .withColumn("events", F.coalesce("events", F.lit(0)).cast("long")))
    w = Window.partitionBy(*by).orderBy("grp").rowsBetween(Window.unboundedPreceding, 0)
    full = (full.withColumn("cum_n", F.sum("n").over(w).cast("long"))
                .withColumn("cum_events", F.sum("events").over(w).cast("long")))
    n_, e_, cn, ce = (F.col(c).cast("double") for c in ("n", "events", "cum_n", "cum_events"))
    N, E = F.col("tot_n").cast("double"), F.col("tot_e").cast("double")
    overall = F.when(E > 0, 100.0 * E / N)
    best_ce = F.least(F.col("cum_n"), F.col("tot_e"))
    w_prev = Window.partitionBy(*by).orderBy("grp")
    best_prev = F.coalesce(F.lag(best_ce, 1).over(w_prev), F.lit(0))
    cum_pct_response = F.when(cn > 0, 100.0 * ce / cn).otherwise(0.0)
    cum_lift = F.try_divide(cum_pct_response, overall)
    best_cum_pct_response = F.when(cn > 0, 100.0 * best_ce / cn)
    best_cum_lift = F.try_divide(best_cum_pct_response, overall)
    out = full.select(
        *by, "grp", "n", "events", "cum_n", "cum_events",
        F.when(n_ > 0, 100.0 * e_ / n_).otherwise(0.0).alias("pct_response"),
        cum_pct_response.alias("cum_pct_response"),
        F.when(E > 0, 100.0 * ce / E).alias("pct_captured_cum_raw"),
        F.when(E > 0, 100.0 * e_ / E).alias("pct_captured"),
        cum_lift.alias("cum_lift"),
        F.try_divide(F.when(n_ > 0, 100.0 * e_ / n_).otherwise(0.0), overall).alias("lift"),
        (100.0 * F.abs(cum_lift - 1.0)).alias("gain"),
        (100.0 * cn / N).alias("base_cum_captured"),
        (100.0 * n_ / N).alias("base_pct_captured"),
        F.when(N > 0, 100.0 * E / N).alias("base_pct_response"),
        best_ce.cast("long").alias("best_cum_events"),
        (best_ce - best_prev).cast("long").alias("best_events"),
        best_cum_pct_response.alias("best_cum_pct_response"),
        F.when(E > 0, 100.0 * best_ce / E).alias("best_cum_pct_captured"),
        best_cum_lift.alias("best_cum_lift"),
        F.when(n_ > 0, 100.0 * (best_ce - best_prev) / n_).alias("best_pct_response"),
        (100.0 * F.abs(best_cum_lift - 1.0)).alias("best_gain"),
        "tot_n", "tot_e",
    ).withColumnRenamed("pct_captured_cum_raw", "cum_pct_captured")
    return out


def gain_lift_curves(table: DataFrame, by: list[str], groups: int, x_axis: str = "depth"
                     ) -> DataFrame:
    """Chart series: one row per metric and group with model, random and best values.

    ``x`` is the depth ``100 * grp / G`` (default), the group number (``group``) or
    the upper percentile ``100 - 100 * (grp - 1) / G`` (``percentile``).
    """
    if x_axis == "depth":
        x = 100.0 * F.col("grp") / F.lit(groups)
    elif x_axis == "group":
        x = F.col("grp").cast("double")
    elif x_axis == "percentile":
        x = 100.0 - 100.0 * (F.col("grp") - 1) / F.lit(groups)
    else:
        raise ValueError("x_axis must be depth, group or percentile")
    series = [
        ("pct_response", F.col("pct_response"), F.col("base_pct_response"), F.col("best_pct_response")),
        ("cum_pct_response", F.col("cum_pct_response"), F.col("base_pct_response"),
         F.col("best_cum_pct_response")),
        ("cum_pct_captured", F.col("cum_pct_captured"), F.col("base_cum_captured"),
         F.col("best_cum_pct_captured")),
        ("cum_lift", F.col("cum_lift"), F.lit(1.0), F.col("best_cum_lift")),
        ("gain", F.col("gain"), F.lit(0.0), F.col("best_gain")),
    ]
    structs = [F.struct(F.lit(name).alias("metric"), m.cast("double").alias("model"),
                        b.cast("double").alias("baseline"), best.cast("double").alias("best"))
               for name, m, b, best in series]
    reserved = {"metric", "x", "model", "baseline", "best"}
    keys = [F.col(b).alias(f"{b}_name" if b in reserved else b) for b in by]
    names = [f"{b}_name" if b in reserved else b for b in by]
    return table.select(
        *keys, x.alias("x"),
        F.inline(F.array(*structs))).select(*names, "metric", "x", "model", "baseline", "best")


def percentile_series(table: DataFrame, by: list[str], groups: int) -> DataFrame:
    """All seven chart series of a :func:`gain_lift` table, beside the percentile range of each group ('100-95').

    One row per series and group with the values of the model, of random order and of the best order.
    """
    overall = F.when(F.col("tot_e") > 0, F.col("base_pct_response"))
    best = F.coalesce("best_pct_response", F.lit(0.0))
    series = {
        "pct_response": ("pct_response", "base_pct_response", best),
        "cum_pct_response": ("cum_pct_response", "base_pct_response", "best_cum_pct_response"),
        "pct_captured": ("pct_captured", "base_pct_captured", F.when(F.col("tot_e") > 0, 100.0 * F.col("best_events") / F.col("tot_e"))),
        "cum_pct_captured": ("cum_pct_captured", "base_cum_captured", "best_cum_pct_captured"),
        "lift": ("lift", F.lit(1.0), F.try_divide(best, overall)),
        "cum_lift": ("cum_lift", F.lit(1.0), "best_cum_lift"),
        "gain": ("gain", F.lit(0.0), "best_gain"),
    }
    rows = [F.struct(F.lit(name).alias("metric"), *[col(v).cast("double").alias(c) for c, v in zip(("model_value", "baseline", "best"), values)])
            for name, values in series.items()]
    bound = lambda below: F.regexp_replace(F.round(100 - 100 * below / F.lit(groups), 2).cast("string"), r"\.0$", "")
    label = F.concat_ws("-", bound(F.col("grp") - 1), bound(F.col("grp")))
    return table.select(*by, "grp", label.alias("x"), F.inline(F.array(*rows))).select(
        *by, "metric", "grp", "x", "model_value", "baseline", "best")


def roc_table(scored: DataFrame, by: list[str], score: str = "p_1",
              with_origin: bool = True) -> DataFrame:
    """Confusion counts at every distinct score; ``score >= cutpoint`` predicts the event.

    The origin point (cutpoint 1, nothing predicted) is added with ``origin`` true.
    """
    counts = score_counts(scored, by, score)
    ps = prefix_sums(counts, by, [score], ["n", "e"], descending=True)
    tot = _totals(counts, by)
    j = _join_groups(ps, tot, by)
    tp = F.col("cum_e")
    fp = F.col("cum_n") - F.col("cum_e")
    pts = j.select(
        *by, F.col(score).cast("double").alias("cutpoint"), F.lit(False).alias("origin"),
        tp.cast("long").alias("tp"), fp.cast("long").alias("fp"),
        (F.col("tot_n") - F.col("tot_e") - fp).cast("long").alias("tn"),
        (F.col("tot_e") - tp).cast("long").alias("fn"),
        F.try_divide(tp.cast("double"), F.col("tot_e").cast("double")).alias("sensitivity"),
        F.try_divide(fp.cast("double"), (F.col("tot_n") - F.col("tot_e")).cast("double")).alias("one_minus_spec"),
    )
    if not with_origin:
        return pts
    origin = tot.select(
        *by, F.lit(ORIGIN_CUTPOINT).alias("cutpoint"), F.lit(True).alias("origin"),
        F.lit(0).cast("long").alias("tp"), F.lit(0).cast("long").alias("fp"),
        (F.col("tot_n") - F.col("tot_e")).cast("long").alias("tn"), F.col("tot_e").cast("long").alias("fn"),
        F.lit(0.0).alias("sensitivity"), F.lit(0.0).alias("one_minus_spec"))
    return pts.unionByName(origin)


def roc_metrics(roc: DataFrame) -> DataFrame:
    """Specificity, predictive values, error rates and the four distance-type criteria."""
    se = F.col("sensitivity")
    sp = 1.0 - F.col("one_minus_spec")
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    fdr = F.coalesce(F.try_divide(fp, fp + tp), F.lit(0.0))
    fomr = F.coalesce(F.try_divide(fn, fn + tn), F.lit(0.0))
    return roc.select(
        "*", sp.alias("specificity"), fdr.alias("fdr"), fomr.alias("fomr"),
        (1.0 - fdr).alias("ppv"), (1.0 - fomr).alias("npv"),
        F.try_divide(tp + tn, n).alias("correct"),
        F.sqrt((1.0 - se) * (1.0 - se) + (1.0 - sp) * (1.0 - sp)).alias("distance"),
        (se + sp - 1.0).alias("youden"),
        F.abs(se - sp).alias("sens_spec_gap"),
    )


def scenario_terms(se: Column, sp: Column, p: Column, r: Column) -> tuple[Column, Column, Column]:
    """Efficiency, cost and misclassification cost term at prevalence p, cost ratio r."""
    eff = p * se + (1.0 - p) * sp
    cost = se - F.try_divide((1.0 - sp) * r * (1.0 - p), p)
    mct = F.try_divide(p * (1.0 - se), r) + (1.0 - p) * (1.0 - sp)
    return eff, cost, mct


def roc_scenarios(roc: DataFrame, prevalences: list[float], cost_ratios: list[float]) -> DataFrame:
    """One row per cutpoint and (prevalence, cost ratio) scenario."""
    for p in prevalences:
        if not 0.0 <= p <= 1.0:
            raise ValueError("prevalences must lie in [0, 1]")
    grid = F.array(*[F.struct(F.lit(float(p)).alias("prevalence"), F.lit(float(r)).alias("cost_ratio"))
                     for p in prevalences for r in cost_ratios])
    x = roc.select("*", F.inline(grid))
    se = F.col("sensitivity")
    sp = 1.0 - F.col("one_minus_spec")
    eff, cost, mct = scenario_terms(se, sp, F.col("prevalence"), F.col("cost_ratio"))
    return x.select("*", eff.alias("efficiency"), cost.alias("cost"), mct.alias("mct"))


def best_rows(df: DataFrame, by: list[str], criteria: dict[str, str], tol: float = 1e-12,
              keep: list[str] | None = None) -> DataFrame:
    """Rows within ``tol`` of the best value of each criterion within ``by``; ties all kept.

    Returns ``by``, ``criterion``, ``value`` and the ``keep`` columns.
    """
    keep = keep or ["cutpoint"]
    long = df.select(*by, *keep, F.explode(F.array(*[
        F.struct(F.lit(c).alias("criterion"), F.col(c).cast("double").alias("value"))
        for c in criteria])).alias("_cv")).select(*by, *keep, "_cv.criterion", "_cv.value")
    long = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    best = long.groupBy(*by, "criterion").agg(
        F.max("value").alias("_max"), F.min("value").alias("_min"))
    sign = F.create_map(*[x for c, d in criteria.items() for x in (F.lit(c), F.lit(d))])
    lk = long.withColumn("_jg", group_key(by))
    bk = F.broadcast(best.withColumn("_jg", group_key(by)).drop(*by))
    j = lk.join(bk, ["_jg", "criterion"]).drop("_jg")
    is_best = F.when(sign[F.col("criterion")] == "max", F.col("value") >= F.col("_max") - tol) \
               .otherwise(F.col("value") <= F.col("_min") + tol)
    return j.where(is_best).select(*by, "criterion", *keep, "value")


def optimal_cutpoints(roc: DataFrame, by: list[str], prevalence: Column | None = None,
                      cost_ratio: float = 1.0, tol: float = 1e-12,
                      keep: list[str] | None = None) -> DataFrame:
    """Best cutpoints under the seven criteria at one prevalence and cost ratio.

    ``prevalence`` defaults to the observed one, ``E / N``. The origin point is
    never a candidate.
    """
    pts = roc_metrics(roc.where(~F.col("origin")))
    if prevalence is None:
        prevalence = F.try_divide((F.col("tp") + F.col("fn")).cast("double"),
                                  (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).cast("double"))
    se = F.col("sensitivity")
    sp = F.col("specificity")
    eff, cost, mct = scenario_terms(se, sp, prevalence, F.lit(float(cost_ratio)))
    pts = pts.select("*", eff.alias("efficiency"), cost.alias("cost"), mct.alias("mct"))
    return best_rows(pts, by, CRITERIA_DIRECTIONS, tol, keep=keep or ["cutpoint"])


def scenario_cutpoints(scen: DataFrame, by: list[str], tol: float = 1e-12) -> DataFrame:
    """Best cutpoints for efficiency, cost and mct within each scenario."""
    crit = {"efficiency": "max", "cost": "max", "mct": "min"}
    return best_rows(scen, by + ["prevalence", "cost_ratio"], crit, tol)


def representative_values(scored: DataFrame, by: list[str], score: str, text_col: str,
                          charlen: int = 5) -> DataFrame:
    """Per curve and cutpoint: the smallest non-null text value, cut to ``charlen``."""
    return scored.groupBy(*by, score).agg(
        F.substring(F.min(text_col), 1, charlen).alias("seg"))


def criteria_by(roc: DataFrame, reps: DataFrame, by: list[str], score: str = "p_1") -> DataFrame:
    """Best value of each distance-type criterion among cutpoints sharing ``x``."""
    pts = roc_metrics(roc.where(~F.col("origin")))
    r = reps.withColumnRenamed(score, "cutpoint").withColumnRenamed("seg", "x")
    j = pts.join(r, by + ["cutpoint"], "left") if by else pts.join(r, ["cutpoint"], "left")
    return j.groupBy(*by, "x").agg(
        F.count(F.lit(1)).alias("cutpoints"),
        F.max("correct").alias("max_correct"), F.min("distance").alias("min_distance"),
        F.max("youden").alias("max_youden"), F.min("sens_spec_gap").alias("min_sens_spec_gap"))


def auc_from_counts(counts: DataFrame, by: list[str], score: str = "p_1") -> DataFrame:
    """Area under the ROC curve from counts per distinct score; ties count one half."""
    c = counts.withColumn("ne", F.col("n") - F.col("e"))
    ps = prefix_sums(c, by, [score], ["ne"])
    contrib = F.col("e").cast("double") * (F.col("cum_ne") - F.col("ne") + 0.5 * F.col("ne"))
    agg = ps.groupBy(*by).agg(F.sum("e").alias("n_events"), F.sum("ne").alias("n_nonevents"),
                              F.sum(contrib).alias("_u"))
    return agg.select(*by, F.col("n_events").cast("long"), F.col("n_nonevents").cast("long"),
                      F.when((F.col("n_events") > 0) & (F.col("n_nonevents") > 0),
                             F.col("_u") / (F.col("n_events").cast("double") * F.col("n_nonevents").cast("double")))
                      .alias("auc"))


def accuracy_table(df: DataFrame, by: list[str], label: str, predicted: str) -> DataFrame:
    """Percent correct and confusion counts of actual ``label`` against ``predicted``."""
    y, p = F.col(label), F.col(predicted)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        (100.0 * F.avg(F.when(y == p, 1.0).otherwise(0.0))).alias("accuracy"),
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 1) & (p == 0)).alias("fn"))


def approx_deciles(scored: DataFrame, by: list[str], score: str = "p_1", groups: int = 10,
                   accuracy: int = 10000) -> DataFrame:
    """Response table per score group from approximate boundaries, for very large curves.

    Boundary k is the score at descending rank about ``k N / groups``, with rank
    error at most ``N / accuracy``. Group 1 holds scores above the first boundary.
    """
    probs = [1.0 - k / groups for k in range(1, groups)]
    bounds = scored.groupBy(*by).agg(F.percentile_approx(score, probs, accuracy).alias("_bq"))
    j = _join_groups(scored, bounds, by)
    grp = F.lit(groups)
    for k in range(groups - 1, 0, -1):
        grp = F.when(F.col(score) > F.col("_bq")[k - 1], F.lit(k)).otherwise(grp)
    per = j.withColumn("decile", grp.cast("int")).groupBy(*by, "decile").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_event").cast("long").alias("events"))
    frame = bounds.select(*by, F.explode(F.sequence(F.lit(1), F.lit(groups))).alias("decile"))
    fk = frame.withColumn("_jg", group_key(by))
    pk = per.withColumn("_jg", group_key(by)).drop(*by)
    full = fk.join(pk, ["_jg", "decile"], "left").drop("_jg")
    n = F.coalesce("n", F.lit(0)).cast("long")
    ev = F.coalesce("events", F.lit(0)).cast("long")
    return full.select(*by, "decile", n.alias("n"), ev.alias("events"),
                       F.when(n > 0, 100.0 * ev / n).otherwise(0.0).alias("pct_response"))


def quantile_groups(df: DataFrame, by: list[str], score: str, groups: int,
                    name: str = "grp") -> DataFrame:
    """Adds each row's score group ``G - floor(midrank * G / (N + 1))`` within ``by``:
    group 1 holds the highest scores and tied scores share a group. Ranks come from
    counts per distinct score, joined back to the rows on (``by``, score)."""
    counts = materialize(df.where(F.col(score).isNotNull()).groupBy(*by, score).agg(
        F.count(F.lit(1)).alias("n")))
    ps = prefix_sums(counts, by, [score], ["n"])
    tot = counts.groupBy(*by).agg(F.sum("n").alias("tot_n"))
    ranked = _join_groups(ps, tot, by)
    g = groups
    grp = F.expr(f"{g} - ((2 * (cum_n - n) + n + 1) * {g}) div (2 * (tot_n + 1))").cast("int")
    per_score = ranked.select(*[F.col(b).alias(f"_k_{b}") for b in by], F.col(score).alias("_s"),
                              grp.alias(name))
    cond = [F.col(b).eqNullSafe(F.col(f"_k_{b}")) for b in by] + [F.col(score) == F.col("_s")]
    return df.join(per_score, cond, "left").drop(*[f"_k_{b}" for b in by], "_s")
