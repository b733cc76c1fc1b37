"""Evaluation jobs over the stored model scores.

Input is the ``scores`` table: one row per item and model (exact repeats are
dropped), an observed 0/1 response ``engaged`` and an event probability
``p_1``. Rows without a score drop out; a missing response counts as a
non-event. Each model is its own curve.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import evaluation as ev
from cohortlab.operators.ranking import group_key
from cohortlab.operators.roc_points import corner_points, spaced_points
from cohortlab.session import job_table, materialize
from cohortlab.sources.tables import read_distinct, write_table

PRIMARY_MODEL = "resp_logit_v3"
CHALLENGER_MODEL = "resp_gbm_v1"
SCENARIO_PREVALENCES = [0.1, 0.25, 0.5]
SCENARIO_COST_RATIOS = [0.5, 1.0, 2.0]


def load_scored(spark: SparkSession, table_dir: str, model: str | None = None,
                columns: tuple[str, ...] = ("model", "p_1", "engaged")) -> DataFrame:
    """Deduplicated score rows with a score, optionally of one model, plus ``_event``.

    Rows equal in item_id and model are copies, so the model and score filters run
    on the scan, before the repeats are removed."""
    where = F.col("p_1").isNotNull()
    if model is not None:
        where = where & (F.col("model") == model)
    df = read_distinct(spark, table_dir, "scores", ["item_id", *columns], where)
    return ev.scored_rows(df)


_GAIN_LIFT_TABLE_COLUMNS = [
    "grp", "n", "events", "cum_n", "cum_events", "pct_response", "cum_pct_response",
    "cum_pct_captured", "cum_lift", "gain", "base_cum_captured", "best_cum_events", "best_cum_lift",
]


def gain_lift_table(spark: SparkSession, table_dir: str, groups: int = 20) -> DataFrame:
    """Gain and lift in 20 score groups for the primary response model."""
    scored = load_scored(spark, table_dir, PRIMARY_MODEL)
    return ev.gain_lift(scored, ["model"], groups).select(*_GAIN_LIFT_TABLE_COLUMNS)


def gain_lift_curves(spark: SparkSession, table_dir: str, groups: int = 20) -> DataFrame:
    """Chart series of gain and lift against depth for the primary model."""
    scored = load_scored(spark, table_dir, PRIMARY_MODEL)
    table = ev.gain_lift(scored, ["model"], groups)
    return ev.gain_lift_curves(table, [], groups)


def gain_lift_curves_by_percentile(spark: SparkSession, table_dir: str, groups: int = 20) -> DataFrame:
    """All gain and lift chart series of every model against the percentile range of its score groups."""
    table = ev.gain_lift(load_scored(spark, table_dir), ["model"], groups)
    return ev.percentile_series(table, ["model"], groups)


_REPORT_COLUMNS = [
    "model", "grp", "n", "events", "cum_n", "cum_events", "cum_pct_response",
    "cum_pct_captured", "cum_lift", "gain", "best_cum_lift",
]


def gain_lift_report(spark: SparkSession, table_dir: str, groups: int = 20) -> DataFrame:
    """Gain and lift table of every model, with its chart series, written for reporting.

    Checks that the response has exactly two levels, then writes the table
    and the series; returns the table.
    """
    raw = read_distinct(spark, table_dir, "scores", ["item_id", "model", "engaged", "p_1"])
    labelled = ev.label_score_counts(raw, ["model"], "engaged")
    ev.check_label_levels(labelled, "engaged")
    counts = ev.counts_from_labels(labelled, ["model"], "engaged")
    table = ev.gain_lift(None, ["model"], groups, counts=counts)
    write_table(table, job_table(spark, table_dir, "gain_lift/table"))
    stored = spark.read.parquet(job_table(spark, table_dir, "gain_lift/table"))
    write_table(ev.gain_lift_curves(stored, ["model"], groups), job_table(spark, table_dir, "gain_lift/series"))
    return stored.select(*_REPORT_COLUMNS)


def gain_lift_by_segment(spark: SparkSession, table_dir: str, groups: int = 10) -> DataFrame:
    """Decile lift of every model within every customer segment, in one job."""
    scored = load_scored(spark, table_dir, None, ("model", "segment", "p_1", "engaged"))
    t = ev.gain_lift(scored, ["model", "segment"], groups)
    return t.select("model", "segment", "grp", "n", "events", "cum_lift")


def _primary_roc(spark: SparkSession, table_dir: str) -> DataFrame:
    return ev.roc_table(load_scored(spark, table_dir, PRIMARY_MODEL), ["model"])


def roc_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Confusion counts and rates at every distinct score of the primary model."""
    return _primary_roc(spark, table_dir).select(
        "cutpoint", "origin", "tp", "fp", "tn", "fn", "sensitivity", "one_minus_spec")


def roc_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Classification criteria at every cutpoint of the primary model's ROC table."""
    m = ev.roc_metrics(_primary_roc(spark, table_dir).where(~F.col("origin")))
    return m.select("cutpoint", "specificity", "fdr", "fomr", "ppv", "npv", "correct",
                    "distance", "youden", "sens_spec_gap")


def roc_scenarios(spark: SparkSession, table_dir: str) -> DataFrame:
    """Efficiency, cost and mct at every cutpoint under the prevalence and cost grid."""
    roc = _primary_roc(spark, table_dir).where(~F.col("origin"))
    s = ev.roc_scenarios(roc, SCENARIO_PREVALENCES, SCENARIO_COST_RATIOS)
    return s.select("cutpoint", "prevalence", "cost_ratio", "efficiency", "cost", "mct")


def optimal_cutpoints(spark: SparkSession, table_dir: str) -> DataFrame:
    """Best cutpoints of the primary model under seven criteria, all ties kept."""
    best = ev.optimal_cutpoints(_primary_roc(spark, table_dir), ["model"])
    return best.select("criterion", "cutpoint", "value")


def scenario_cutpoints(spark: SparkSession, table_dir: str) -> DataFrame:
    """Best efficiency, cost and mct cutpoints within each scenario."""
    roc = _primary_roc(spark, table_dir).where(~F.col("origin"))
    s = ev.roc_scenarios(roc, SCENARIO_PREVALENCES, SCENARIO_COST_RATIOS)
    return ev.scenario_cutpoints(s, ["model"]).select(
        "prevalence", "cost_ratio", "criterion", "cutpoint", "value")


def criteria_by_predictor(spark: SparkSession, table_dir: str) -> DataFrame:
    """Best criteria among cutpoints sharing a representative segment."""
    scored = load_scored(spark, table_dir, PRIMARY_MODEL, ("model", "segment", "p_1", "engaged"))
    roc = ev.roc_table(scored, ["model"])
    reps = ev.representative_values(scored, ["model"], "p_1", "segment")
    return ev.criteria_by(roc, reps, ["model"]).drop("model")


def cutpoint_labels(spark: SparkSession, table_dir: str) -> DataFrame:
    """A readable label per cutpoint: median item id and representative segment."""
    from cohortlab.operators.ranking import exact_percentiles

    scored = load_scored(spark, table_dir, PRIMARY_MODEL, ("model", "segment", "p_1", "engaged"))
    med = exact_percentiles(scored, ["p_1"], "item_id", {"item_med": 0.5}, bounded_groups=False)
    reps = ev.representative_values(scored, [], "p_1", "segment")
    j = med.join(reps, "p_1", "inner")
    m = F.col("item_med")
    shown = F.when(m == F.floor(m), F.floor(m).cast("long").cast("string")) \
             .otherwise(F.format_string("%.1f", m))
    return j.select(F.col("p_1").alias("cutpoint"), "item_med", "seg",
                    F.concat(shown, F.lit("/"), F.coalesce("seg", F.lit(""))).alias("label"))


def thin_roc(spark: SparkSession, table_dir: str) -> DataFrame:
    """Corner points of the primary model's ROC curve worth reporting."""
    return corner_points(_primary_roc(spark, table_dir), ["model"]).drop("model")


def thin_roc_by_variable(spark: SparkSession, table_dir: str, min_gap: float = 0.05) -> DataFrame:
    """ROC points of the primary model spaced at least ``min_gap`` apart in cutpoint."""
    points = _primary_roc(spark, table_dir).where(~F.col("origin"))
    return spaced_points(points, ["model"], "cutpoint", min_gap).select("cutpoint", "sensitivity", "one_minus_spec")


def roc_label_report(spark: SparkSession, table_dir: str, unit: str = "0.01", gap: float = 0.1) -> DataFrame:
    """Labelled points for the ROC chart of every model, from scores rounded to ``unit``.

    Marks the curve's corners and, between them, points at least ``gap`` apart in false positive rate. A label names
    the smallest item and the last segment, cut to 5 characters, of the cutpoint's rows.
    """
    scored = load_scored(spark, table_dir, None, ("model", "segment", "p_1", "engaged")).withColumn("p_1", ev.rounded_score("p_1", unit))
    points = ev.roc_table(scored, ["model"], with_origin=False).withColumn("origin", F.lit(False))
    points = materialize(points.where("sensitivity IS NOT NULL AND one_minus_spec IS NOT NULL"))
    same = 1e-9
    corners = materialize(corner_points(points, ["model"], tolerance=same).select("model", "cutpoint", F.lit(True).alias("corner")))
    marked = points.withColumn("curve", group_key(["model"])).join(
        corners.select(group_key(["model"]).alias("curve"), "cutpoint", "corner"), ["curve", "cutpoint"], "left").drop("curve")
    apart = spaced_points(marked, ["model"], "one_minus_spec", gap, ["one_minus_spec", "cutpoint"], F.min("one_minus_spec"), same,
                          F.col("corner").isNull())
    kept = marked.where("corner").withColumn("rule", F.lit("corner")).unionByName(apart.withColumn("rule", F.lit("spaced")))
    names = scored.groupBy(group_key(["model"]).alias("curve"), F.col("p_1").alias("cutpoint")).agg(
        F.concat(F.min("item_id").cast("string"), F.lit("/"), F.coalesce(F.substring(F.max("segment"), 1, 5), F.lit(""))).alias("label"))
    return kept.withColumn("curve", group_key(["model"])).join(names, ["curve", "cutpoint"]).select(
        "model", "cutpoint", "sensitivity", "one_minus_spec", "rule", "label")


def roc_cutpoint_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """ROC statistics, criteria, scenario cutpoints and thinned curves of every model.

    Writes the ROC table (with origin points), the criteria per cutpoint and
    scenario, and the thinned curves; returns the optimal cutpoints per model
    and criterion with their sensitivity and specificity.
    """
    scored = load_scored(spark, table_dir)
    write_table(ev.roc_table(scored, ["model"]), job_table(spark, table_dir, "roc/table"))
    roc = spark.read.parquet(job_table(spark, table_dir, "roc/table"))
    pts = roc.where(~F.col("origin"))
    write_table(ev.roc_metrics(pts), job_table(spark, table_dir, "roc/criteria"))
    scen = ev.roc_scenarios(pts, SCENARIO_PREVALENCES, SCENARIO_COST_RATIOS)
    write_table(scen, job_table(spark, table_dir, "roc/scenarios"))
    write_table(ev.scenario_cutpoints(scen, ["model"]), job_table(spark, table_dir, "roc/scenario_cutpoints"))
    write_table(corner_points(roc, ["model"]), job_table(spark, table_dir, "roc/thinned"))
    best = ev.optimal_cutpoints(roc, ["model"], keep=["cutpoint", "sensitivity", "specificity"])
    return best.select("model", "criterion", "cutpoint", "value", "sensitivity", "specificity")


def compare_model_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """The primary and challenger scores side by side for every primary-scored item."""
    s = read_distinct(spark, table_dir, "scores", ["item_id", "model", "engaged", "p_1"],
                      F.col("model").isin(PRIMARY_MODEL, CHALLENGER_MODEL))
    primary = s.where(F.col("model") == PRIMARY_MODEL).select(
        "item_id", F.col("engaged").alias("label"), F.col("p_1").alias("p_logit"))
    other = s.where(F.col("model") == CHALLENGER_MODEL).select("item_id", F.col("p_1").alias("p_gbm"))
    return primary.join(other, "item_id", "left")


def classification_accuracy(spark: SparkSession, table_dir: str, threshold: float = 0.5
                            ) -> DataFrame:
    """Percent correct and confusion counts of each model at the threshold."""
    s = read_distinct(spark, table_dir, "scores", ["item_id", "model", "engaged", "p_1"])
    s = s.where(F.col("p_1").isNotNull() & F.col("engaged").isNotNull()).withColumn(
        "_pred", F.when(F.col("p_1") >= threshold, 1).otherwise(0))
    return ev.accuracy_table(s, ["model"], "engaged", "_pred")


def roc_auc_by_model(spark: SparkSession, table_dir: str) -> DataFrame:
    """Area under the ROC curve of each model and segment, and of each model overall."""
    scored = load_scored(spark, table_dir, None, ("model", "segment", "p_1", "engaged"))
    per_segment = ev.score_counts(scored, ["model", "segment"]).withColumn("_level", F.lit(1))
    overall = (ev.score_counts(scored, ["model"]).withColumn("segment", F.lit("ALL"))
               .withColumn("_level", F.lit(2)).select(*per_segment.columns))
    auc = ev.auc_from_counts(per_segment.unionByName(overall), ["model", "_level", "segment"])
    return auc.select("model", "segment", "n_events", "n_nonevents", "auc")


def approx_gain_lift_deciles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Decile response table of each model from approximate score boundaries."""
    scored = load_scored(spark, table_dir)
    return ev.approx_deciles(scored, ["model"]).select("model", "decile", "n", "events",
                                                       "pct_response")


# --------------------------------------------------------------------------- reference SQL
# Plain-SQL statements of the evaluation jobs that SQL can state, for testing.

SCORED_ROWS_SQL = """
SELECT item_id, model, segment, p_1, CASE WHEN engaged = 1 THEN 1 ELSE 0 END AS ev
FROM (SELECT DISTINCT ON (item_id, model) * FROM scores) WHERE p_1 IS NOT NULL
"""

GAIN_LIFT_TABLE_SQL = f"""
WITH s AS (SELECT * FROM ({SCORED_ROWS_SQL}) WHERE model = 'resp_logit_v3'),
r AS (SELECT *, rank() OVER (ORDER BY p_1) + (count(*) OVER (PARTITION BY p_1) - 1) / 2.0 AS mr,
             count(*) OVER () AS nn, sum(ev) OVER () AS ee FROM s),
g AS (SELECT CAST(20 - floor(mr * 20 / (nn + 1)) AS INTEGER) AS grp, count(*) AS n, sum(ev) AS events
      FROM r GROUP BY 1),
t AS (SELECT count(*) AS nn, sum(ev) AS ee FROM s),
f AS (SELECT grp, coalesce(n, 0) AS n, coalesce(events, 0) AS events FROM range(1, 21) x(grp)
      LEFT JOIN g USING (grp)),
c AS (SELECT f.*, sum(n) OVER (ORDER BY grp) AS cum_n, sum(events) OVER (ORDER BY grp) AS cum_events,
             t.nn, t.ee FROM f, t)
SELECT grp, CAST(n AS BIGINT) AS n, CAST(events AS BIGINT) AS events, CAST(cum_n AS BIGINT) AS cum_n,
       CAST(cum_events AS BIGINT) AS cum_events,
       CASE WHEN n > 0 THEN 100.0 * events / n ELSE 0.0 END AS pct_response,
       CASE WHEN cum_n > 0 THEN 100.0 * cum_events / cum_n ELSE 0.0 END AS cum_pct_response,
       CASE WHEN ee > 0 THEN 100.0 * cum_events / ee END AS cum_pct_captured,
       CASE WHEN ee > 0 THEN (CASE WHEN cum_n > 0 THEN 100.0 * cum_events / cum_n ELSE 0.0 END)
                             / (100.0 * ee / nn) END AS cum_lift,
       CASE WHEN ee > 0 THEN 100.0 * abs((CASE WHEN cum_n > 0 THEN 100.0 * cum_events / cum_n ELSE 0.0 END)
                                         / (100.0 * ee / nn) - 1) END AS gain,
       100.0 * cum_n / nn AS base_cum_captured,
       CAST(least(cum_n, ee) AS BIGINT) AS best_cum_events,
       CASE WHEN cum_n > 0 AND ee > 0 THEN (100.0 * least(cum_n, ee) / cum_n) / (100.0 * ee / nn) END
         AS best_cum_lift
FROM c
"""

ROC_TABLE_SQL = f"""
WITH s AS (SELECT * FROM ({SCORED_ROWS_SQL}) WHERE model = 'resp_logit_v3'),
t AS (SELECT count(*) AS nn, sum(ev) AS ee FROM s),
v AS (SELECT p_1, count(*) AS n, sum(ev) AS e FROM s GROUP BY p_1),
c AS (SELECT p_1, sum(e) OVER (ORDER BY p_1 DESC) AS tp, sum(n - e) OVER (ORDER BY p_1 DESC) AS fp FROM v)
SELECT CAST(p_1 AS DOUBLE) AS cutpoint, false AS origin, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CAST(nn - ee - fp AS BIGINT) AS tn, CAST(ee - tp AS BIGINT) AS fn,
       CASE WHEN ee > 0 THEN tp / ee END AS sensitivity,
       CASE WHEN nn - ee > 0 THEN fp / (nn - ee) END AS one_minus_spec
FROM c, t
UNION ALL
SELECT 1.0, true, 0, 0, CAST(nn - ee AS BIGINT), CAST(ee AS BIGINT), 0.0, 0.0 FROM t
"""

CLASSIFICATION_ACCURACY_SQL = """
WITH s AS (SELECT model, engaged AS y, CASE WHEN p_1 >= 0.5 THEN 1 ELSE 0 END AS p
           FROM (SELECT DISTINCT ON (item_id, model) * FROM scores)
           WHERE p_1 IS NOT NULL AND engaged IS NOT NULL)
SELECT model, CAST(count(*) AS BIGINT) AS n, 100.0 * avg(CASE WHEN y = p THEN 1.0 ELSE 0.0 END) AS accuracy,
       CAST(count(*) FILTER (WHERE y = 1 AND p = 1) AS BIGINT) AS tp,
       CAST(count(*) FILTER (WHERE y = 0 AND p = 1) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE y = 0 AND p = 0) AS BIGINT) AS tn,
       CAST(count(*) FILTER (WHERE y = 1 AND p = 0) AS BIGINT) AS fn
FROM s GROUP BY model
"""

COMPARE_MODEL_SCORES_SQL = """
WITH s AS (SELECT DISTINCT ON (item_id, model) * FROM scores)
SELECT a.item_id, a.engaged AS label, a.p_1 AS p_logit, b.p_1 AS p_gbm
FROM s a LEFT JOIN s b ON a.item_id = b.item_id AND b.model = 'resp_gbm_v1'
WHERE a.model = 'resp_logit_v3'
"""

ROC_AUC_SQL = f"""
WITH s AS ({SCORED_ROWS_SQL}),
x AS (SELECT model, segment, p_1, ev FROM s UNION ALL SELECT model, 'ALL', p_1, ev FROM s),
r AS (SELECT model, segment, ev, rank() OVER w + (count(*) OVER (PARTITION BY model, segment, p_1) - 1) / 2.0 AS mr
      FROM x WINDOW w AS (PARTITION BY model, segment ORDER BY p_1))
SELECT model, segment, CAST(sum(ev) AS BIGINT) AS n_events, CAST(count(*) - sum(ev) AS BIGINT) AS n_nonevents,
       CASE WHEN sum(ev) > 0 AND count(*) - sum(ev) > 0
            THEN (sum(mr) FILTER (WHERE ev = 1) - sum(ev) * (sum(ev) + 1) / 2.0)
                 / (sum(ev) * (count(*) - sum(ev))) END AS auc
FROM r GROUP BY model, segment
"""

ROC_CRITERIA_SQL = f"""
WITH r AS (SELECT * FROM ({ROC_TABLE_SQL}) WHERE NOT origin),
m AS (SELECT *, sensitivity AS se, 1 - one_minus_spec AS sp, tp + fp + tn + fn AS nn,
             CASE WHEN fp + tp > 0 THEN fp / (fp + tp) ELSE 0.0 END AS fdr_,
             CASE WHEN fn + tn > 0 THEN fn / (fn + tn) ELSE 0.0 END AS fomr_ FROM r)
SELECT cutpoint, sp AS specificity, fdr_ AS fdr, fomr_ AS fomr, 1 - fdr_ AS ppv, 1 - fomr_ AS npv,
       (tp + tn) / nn AS correct, sqrt((1 - se) ^ 2 + (1 - sp) ^ 2) AS distance, se + sp - 1 AS youden,
       abs(se - sp) AS sens_spec_gap
FROM m
"""

ROC_SCENARIO_GRID_SQL = f"""
WITH r AS (SELECT cutpoint, sensitivity AS se, 1 - one_minus_spec AS sp FROM ({ROC_TABLE_SQL}) WHERE NOT origin),
g AS (SELECT p, c FROM (VALUES (0.1), (0.25), (0.5)) a(p), (VALUES (0.5), (1.0), (2.0)) b(c))
SELECT cutpoint, p AS prevalence, c AS cost_ratio, p * se + (1 - p) * sp AS efficiency,
       se - (1 - sp) * c * (1 - p) / p AS cost, p * (1 - se) / c + (1 - p) * (1 - sp) AS mct
FROM r, g
"""

_LONG_CRITERIA = """
SELECT cutpoint, 'correct' AS criterion, correct AS value, 1 AS hi FROM x
UNION ALL SELECT cutpoint, 'distance', distance, 0 FROM x
UNION ALL SELECT cutpoint, 'youden', youden, 1 FROM x
UNION ALL SELECT cutpoint, 'sens_spec_gap', sens_spec_gap, 0 FROM x
UNION ALL SELECT cutpoint, 'efficiency', efficiency, 1 FROM x
UNION ALL SELECT cutpoint, 'cost', cost, 1 FROM x
UNION ALL SELECT cutpoint, 'mct', mct, 0 FROM x
"""

OPTIMAL_CUTPOINTS_SQL = f"""
WITH r AS (SELECT * FROM ({ROC_TABLE_SQL}) WHERE NOT origin),
c AS ({ROC_CRITERIA_SQL}),
x AS (SELECT c.*, pr.p * r.sensitivity + (1 - pr.p) * c.specificity AS efficiency,
             r.sensitivity - (1 - c.specificity) * (1 - pr.p) / pr.p AS cost,
             pr.p * (1 - r.sensitivity) + (1 - pr.p) * (1 - c.specificity) AS mct
      FROM c JOIN r USING (cutpoint),
           (SELECT (tp + fn) / (tp + fp + tn + fn) AS p FROM r LIMIT 1) pr),
l AS ({_LONG_CRITERIA}),
b AS (SELECT criterion, max(value) AS mx, min(value) AS mn FROM l GROUP BY 1)
SELECT l.criterion, l.cutpoint, l.value FROM l JOIN b USING (criterion)
WHERE (l.hi = 1 AND l.value >= b.mx - 1e-12) OR (l.hi = 0 AND l.value <= b.mn + 1e-12)
"""

SCENARIO_CUTPOINTS_SQL = f"""
WITH s AS ({ROC_SCENARIO_GRID_SQL}),
l AS (SELECT prevalence, cost_ratio, cutpoint, 'efficiency' AS criterion, efficiency AS value, 1 AS hi FROM s
      UNION ALL SELECT prevalence, cost_ratio, cutpoint, 'cost', cost, 1 FROM s
      UNION ALL SELECT prevalence, cost_ratio, cutpoint, 'mct', mct, 0 FROM s),
b AS (SELECT prevalence, cost_ratio, criterion, max(value) AS mx, min(value) AS mn FROM l GROUP BY 1, 2, 3)
SELECT l.prevalence, l.cost_ratio, l.criterion, l.cutpoint, l.value
FROM l JOIN b USING (prevalence, cost_ratio, criterion)
WHERE (l.hi = 1 AND l.value >= b.mx - 1e-12) OR (l.hi = 0 AND l.value <= b.mn + 1e-12)
"""


def _gain_lift_groups_sql(groups: int, by: str) -> str:
    """Rows per group (empty groups kept) within each ``by`` population, with running sums."""
    return f"""
WITH s AS ({SCORED_ROWS_SQL}),
r AS (SELECT {by}, ev, rank() OVER (PARTITION BY {by} ORDER BY p_1)
             + (count(*) OVER (PARTITION BY {by}, p_1) - 1) / 2.0 AS mr,
             count(*) OVER (PARTITION BY {by}) AS nn FROM s),
g AS (SELECT {by}, CAST({groups} - floor(mr * {groups} / (nn + 1)) AS INTEGER) AS grp, count(*) AS n,
             sum(ev) AS events FROM r GROUP BY ALL),
t AS (SELECT {by}, count(*) AS nn, sum(ev) AS ee FROM s GROUP BY ALL),
f AS (SELECT t.*, x.grp, coalesce(g.n, 0) AS n, coalesce(g.events, 0) AS events
      FROM t CROSS JOIN range(1, {groups + 1}) x(grp) LEFT JOIN g
        ON {" AND ".join(f"g.{c.strip()} IS NOT DISTINCT FROM t.{c.strip()}" for c in by.split(","))}
       AND g.grp = x.grp)
SELECT *, sum(n) OVER (PARTITION BY {by} ORDER BY grp) AS cum_n,
       sum(events) OVER (PARTITION BY {by} ORDER BY grp) AS cum_events FROM f
"""


GAIN_LIFT_BY_SEGMENT_SQL = f"""
SELECT model, segment, grp, CAST(n AS BIGINT) AS n, CAST(events AS BIGINT) AS events,
       CASE WHEN ee > 0 THEN (CASE WHEN cum_n > 0 THEN 100.0 * cum_events / cum_n ELSE 0.0 END)
                             / (100.0 * ee / nn) END AS cum_lift
FROM ({_gain_lift_groups_sql(10, "model, segment")})
"""

GAIN_LIFT_REPORT_SQL = f"""
SELECT model, grp, CAST(n AS BIGINT) AS n, CAST(events AS BIGINT) AS events, CAST(cum_n AS BIGINT) AS cum_n,
       CAST(cum_events AS BIGINT) AS cum_events,
       CASE WHEN cum_n > 0 THEN 100.0 * cum_events / cum_n ELSE 0.0 END AS cum_pct_response,
       CASE WHEN ee > 0 THEN 100.0 * cum_events / ee END AS cum_pct_captured,
       CASE WHEN ee > 0 THEN (CASE WHEN cum_n > 0 THEN 100.0 * cum_events / cum_n ELSE 0.0 END)
                             / (100.0 * ee / nn) END AS cum_lift,
       CASE WHEN ee > 0 THEN 100.0 * abs((CASE WHEN cum_n > 0 THEN 100.0 * cum_events / cum_n ELSE 0.0 END)
                                         / (100.0 * ee / nn) - 1) END AS gain,
       CASE WHEN cum_n > 0 AND ee > 0 THEN (100.0 * least(cum_n, ee) / cum_n) / (100.0 * ee / nn) END
         AS best_cum_lift
FROM ({_gain_lift_groups_sql(20, "model")})
"""

GAIN_LIFT_CURVES_SQL = f"""
WITH t AS ({GAIN_LIFT_TABLE_SQL}),
b AS (SELECT *, coalesce(lag(best_cum_events) OVER (ORDER BY grp), 0) AS best_prev,
             (SELECT count(*) FROM ({SCORED_ROWS_SQL}) WHERE model = 'resp_logit_v3') AS nn,
             (SELECT sum(ev) FROM ({SCORED_ROWS_SQL}) WHERE model = 'resp_logit_v3') AS ee FROM t)
SELECT 'pct_response' AS metric, 100.0 * grp / 20 AS x, pct_response AS model,
       CASE WHEN nn > 0 THEN 100.0 * ee / nn END AS baseline,
       CASE WHEN n > 0 THEN 100.0 * (best_cum_events - best_prev) / n END AS best FROM b
UNION ALL SELECT 'cum_pct_response', 100.0 * grp / 20, cum_pct_response,
       CASE WHEN nn > 0 THEN 100.0 * ee / nn END,
       CASE WHEN cum_n > 0 THEN 100.0 * best_cum_events / cum_n END FROM b
UNION ALL SELECT 'cum_pct_captured', 100.0 * grp / 20, cum_pct_captured, base_cum_captured,
       CASE WHEN ee > 0 THEN 100.0 * best_cum_events / ee END FROM b
UNION ALL SELECT 'cum_lift', 100.0 * grp / 20, cum_lift, 1.0, best_cum_lift FROM b
UNION ALL SELECT 'gain', 100.0 * grp / 20, gain, 0.0, 100.0 * abs(best_cum_lift - 1) FROM b
"""

CRITERIA_BY_SEGMENT_SQL = f"""
WITH c AS ({ROC_CRITERIA_SQL}),
x AS (SELECT p_1 AS cutpoint, substr(min(segment), 1, 5) AS x
      FROM ({SCORED_ROWS_SQL}) WHERE model = 'resp_logit_v3' GROUP BY p_1)
SELECT x.x, CAST(count(*) AS BIGINT) AS cutpoints, max(correct) AS max_correct, min(distance) AS min_distance,
       max(youden) AS max_youden, min(sens_spec_gap) AS min_sens_spec_gap
FROM c LEFT JOIN x USING (cutpoint) GROUP BY x.x
"""

CUTPOINT_LABELS_SQL = f"""
WITH s AS (SELECT * FROM ({SCORED_ROWS_SQL}) WHERE model = 'resp_logit_v3'),
m AS (SELECT p_1 AS cutpoint, CAST(median(item_id) AS DOUBLE) AS item_med,
             substr(min(segment), 1, 5) AS seg FROM s GROUP BY p_1)
SELECT cutpoint, item_med, seg,
       CASE WHEN item_med = floor(item_med) THEN CAST(CAST(item_med AS BIGINT) AS VARCHAR)
            ELSE printf('%.1f', item_med) END || '/' || coalesce(seg, '') AS label
FROM m
"""

ROC_CUTPOINT_REPORT_SQL = f"""
WITH s AS ({SCORED_ROWS_SQL}),
t AS (SELECT model, count(*) AS nn, sum(ev) AS ee FROM s GROUP BY model),
v AS (SELECT model, p_1, count(*) AS n, sum(ev) AS e FROM s GROUP BY model, p_1),
c AS (SELECT model, p_1 AS cutpoint, sum(e) OVER w AS tp, sum(n - e) OVER w AS fp FROM v
      WINDOW w AS (PARTITION BY model ORDER BY p_1 DESC)),
m AS (SELECT c.model, cutpoint, tp / ee AS se, 1 - fp / (nn - ee) AS sp, (tp + (nn - ee - fp)) / nn AS correct,
             ee / nn AS p FROM c JOIN t USING (model)),
x AS (SELECT model, cutpoint, se, sp, correct, sqrt((1 - se) ^ 2 + (1 - sp) ^ 2) AS distance,
             se + sp - 1 AS youden, abs(se - sp) AS sens_spec_gap, p * se + (1 - p) * sp AS efficiency,
             se - (1 - sp) * (1 - p) / p AS cost, p * (1 - se) + (1 - p) * (1 - sp) AS mct FROM m),
l AS (SELECT model, cutpoint, se, sp, 'correct' AS criterion, correct AS value, 1 AS hi FROM x
      UNION ALL SELECT model, cutpoint, se, sp, 'distance', distance, 0 FROM x
      UNION ALL SELECT model, cutpoint, se, sp, 'youden', youden, 1 FROM x
      UNION ALL SELECT model, cutpoint, se, sp, 'sens_spec_gap', sens_spec_gap, 0 FROM x
      UNION ALL SELECT model, cutpoint, se, sp, 'efficiency', efficiency, 1 FROM x
      UNION ALL SELECT model, cutpoint, se, sp, 'cost', cost, 1 FROM x
      UNION ALL SELECT model, cutpoint, se, sp, 'mct', mct, 0 FROM x),
b AS (SELECT model, criterion, max(value) AS mx, min(value) AS mn FROM l WHERE value IS NOT NULL
      AND NOT isnan(value) GROUP BY 1, 2)
SELECT l.model, l.criterion, CAST(l.cutpoint AS DOUBLE) AS cutpoint, l.value, l.se AS sensitivity,
       l.sp AS specificity
FROM l JOIN b USING (model, criterion)
WHERE (l.hi = 1 AND l.value >= b.mx - 1e-12) OR (l.hi = 0 AND l.value <= b.mn + 1e-12)
"""
