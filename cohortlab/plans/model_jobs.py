"""Model jobs on the stored design matrices: parsing with quarantine, ridge
logistic regression (loss, fit, scoring, learning curves, split comparison)
and the 194-98-2 sigmoid network (loss, fit, scoring).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import models as md
from cohortlab.operators.ranking import row_positions
from cohortlab.session import job_table, materialize
from cohortlab.sources.matrix import MATRIX_WIDTHS, parsed_matrix, quarantine_invalid
from cohortlab.sources.tables import export_text, read_distinct, write_table

LOGISTIC = "lr97"
NETWORK = "nn194"
LOGISTIC_L2 = 1.0
NETWORK_L2 = 0.9
NETWORK_HIDDEN = 98
NETWORK_OUTPUTS = 2
NETWORK_SEED = 20190701
CURVE_SIZES = [10, 20, 50, 100, 200, 500, 1000, 2000]
OTHER_MODEL = "resp_gbm_v1"


def design_matrix_parse(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every distinct matrix line parsed into id, label and features; invalid lines
    are written with their text to a quarantine table."""
    parsed = parsed_matrix(spark, table_dir)
    quarantine_invalid(parsed, job_table(spark, table_dir, "matrix/quarantine"))
    return parsed.select("line_id", "dataset", "split", "item_id", "label", "features", "valid")


def matrix_rows(spark: SparkSession, table_dir: str, dataset: str, splits: list[str] | None = None
                ) -> DataFrame:
    """Valid parsed rows of one dataset, optionally of some splits, stored once so that
    fitting and every evaluation branch read them without parsing again."""
    p = parsed_matrix(spark, table_dir, dataset).where(F.col("valid"))
    if splits:
        p = p.where(F.col("split").isin(*splits))
    return materialize(p.select("line_id", "split", "item_id", "label", "features"))


# --------------------------------------------------------------------------- logistic

def logistic_loss(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ridge loss and gradient on the training rows at intercept 0, weights 0.01."""
    train = matrix_rows(spark, table_dir, LOGISTIC, ["train"])
    w = [0.0] + [0.01] * MATRIX_WIDTHS[LOGISTIC]
    loss, grad, _ = md.logistic_loss_gradient(train, w, LOGISTIC_L2)
    return spark.createDataFrame([(j, float(g), float(loss)) for j, g in enumerate(grad)],
                                 "j int, grad double, loss double")


def fitted_logistic(spark: SparkSession, table_dir: str) -> md.LogisticModel:
    train = matrix_rows(spark, table_dir, LOGISTIC, ["train"])
    model = md.fit_logistic(train, LOGISTIC_L2, MATRIX_WIDTHS[LOGISTIC])
    model.feature_names = [f"f{j}" for j in range(1, MATRIX_WIDTHS[LOGISTIC] + 1)]
    return model


def model_path(spark: SparkSession, table_dir: str) -> str:
    return job_table(spark, table_dir, "models/logistic")


def fit_logistic(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ridge logistic regression (penalty 1) on the training rows; weights stored."""
    model = fitted_logistic(spark, table_dir)
    md.save_logistic(spark, model, model_path(spark, table_dir))
    return spark.read.parquet(model_path(spark, table_dir)).select("j", "weight", "converged")


def stored_logistic(spark: SparkSession, table_dir: str) -> md.LogisticModel:
    """The stored logistic model, fitted and stored first when there is none."""
    from cohortlab.sources.tables import read_if_exists
    if read_if_exists(spark, model_path(spark, table_dir)) is None:
        md.save_logistic(spark, fitted_logistic(spark, table_dir), model_path(spark, table_dir))
    return md.load_logistic(spark, model_path(spark, table_dir), MATRIX_WIDTHS[LOGISTIC])


def scored_rows(rows: DataFrame, model: md.LogisticModel, threshold: float = 0.5) -> DataFrame:
    p = model.score()
    return rows.select("line_id", "split", "item_id", "label", p.alias("probability"),
                       F.when(p >= threshold, 1).otherwise(0).alias("predicted"))


def score_logistic(spark: SparkSession, table_dir: str) -> DataFrame:
    """Validation and test rows scored by the fitted model; test probabilities exported."""
    model = fitted_logistic(spark, table_dir)
    md.save_logistic(spark, model, model_path(spark, table_dir))
    scored = scored_rows(matrix_rows(spark, table_dir, LOGISTIC, ["valid", "test"]), model)
    export_text(scored.where(F.col("split") == "test"),
                job_table(spark, table_dir, "exports/logistic_test_probabilities"),
                ["item_id", "probability"])
    return scored


def compare_splits(spark: SparkSession, table_dir: str) -> DataFrame:
    """Unpenalized loss and accuracy of the stored model on each split."""
    model = stored_logistic(spark, table_dir)
    rows = matrix_rows(spark, table_dir, LOGISTIC)
    return md.evaluate_logistic(rows, {0: model.weights}, None, ["split"]).select(
        "split", F.col("n").cast("long"), "log_loss", "accuracy")


PENALTIES = [0.1, 0.3, 1.0, 3.0, 10.0, 30.0, 100.0, 300.0, 1000.0]


def logistic_penalty_selection(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ridge logistic fits under several penalties; the one with the least validation loss is stored and tested.

    Equal losses go to the larger penalty. Test rows are read after the choice only. Lines that can't be parsed are quarantined.
    """
    quarantine_invalid(parsed_matrix(spark, table_dir, LOGISTIC), job_table(spark, table_dir, "logistic_penalty_selection/quarantine"))
    rows = matrix_rows(spark, table_dir, LOGISTIC)
    fits = md.fit_logistic_many(rows.where("split = 'train'"), None, dict(enumerate(PENALTIES)), MATRIX_WIDTHS[LOGISTIC])
    weights = {k: m.weights for k, m in fits.items()}
    each = rows.where("split IN ('train', 'valid')").select("*", F.explode(F.array(*map(F.lit, fits))).alias("fit"))
    found = {(r["fit"], r["split"]): r for r in md.evaluate_logistic(each, weights, "fit", ["fit", "split"]).collect()}
    loss = lambda k, split: found[k, split]["log_loss"] if (k, split) in found else None
    tried = [k for k in fits if loss(k, "valid") is not None]
    best = min(tried, key=lambda k: (loss(k, "valid"), -PENALTIES[k]), default=None)
    test = None
    if best is not None:
        fits[best].feature_names = [f"f{j}" for j in range(1, MATRIX_WIDTHS[LOGISTIC] + 1)]
        md.save_logistic(spark, fits[best], job_table(spark, table_dir, "logistic_penalty_selection/model"))
        test = md.evaluate_logistic(rows.where("split = 'test'"), {0: weights[best]}, None, []).first()
    report = [(PENALTIES[k], loss(k, "train"), loss(k, "valid"), found[k, "valid"]["accuracy"] if k in tried else None, k == best,
               test["log_loss"] if k == best else None, test["accuracy"] if k == best else None) for k in fits]
    return spark.createDataFrame(report, "penalty double, train_loss double, valid_loss double, valid_accuracy double, "
                                         "chosen boolean, test_loss double, test_accuracy double")


def logistic_fit_score_export(spark: SparkSession, table_dir: str) -> DataFrame:
    """Parse with quarantine, fit, store the model, export test probabilities and
    report rows, accuracy and loss per split."""
    parsed = parsed_matrix(spark, table_dir, LOGISTIC)
    quarantine_invalid(parsed, job_table(spark, table_dir, "matrix/quarantine_lr97"))
    model = fitted_logistic(spark, table_dir)
    md.save_logistic(spark, model, model_path(spark, table_dir))
    rows = matrix_rows(spark, table_dir, LOGISTIC)
    export_text(scored_rows(rows.where(F.col("split") == "test"), model),
                job_table(spark, table_dir, "exports/logistic_test_probabilities"),
                ["item_id", "probability"])
    return md.evaluate_logistic(rows, {0: model.weights}, None, ["split"]).select(
        "split", F.col("n").cast("long"), "accuracy", "log_loss")


def model_comparison_scoring(spark: SparkSession, table_dir: str) -> DataFrame:
    """Test rows scored by the fitted model beside the other model's stored score."""
    model = fitted_logistic(spark, table_dir)
    md.save_logistic(spark, model, model_path(spark, table_dir))
    test = matrix_rows(spark, table_dir, LOGISTIC, ["test"])
    scored = test.select("line_id", "item_id", "label", model.score().alias("p_logit"))
    other = read_distinct(spark, table_dir, "scores", ["item_id", "model", "p_1"],
                          F.col("model") == OTHER_MODEL).select(
        "item_id", F.col("p_1").alias("p_other"))
    out = scored.join(other, "item_id", "left").select("line_id", "item_id", "label", "p_logit",
                                                       "p_other")
    path = job_table(spark, table_dir, "model_comparison/scores")
    write_table(out, path)
    return spark.read.parquet(path)


def logistic_test_gain_lift(spark: SparkSession, table_dir: str, groups: int = 10) -> DataFrame:
    """Decile gain and lift of the fitted logistic model on the test rows: the fitted
    probabilities are evaluated like any stored score list."""
    from cohortlab.operators import evaluation as ev
    model = fitted_logistic(spark, table_dir)
    test = matrix_rows(spark, table_dir, LOGISTIC, ["test"])
    scored = test.select("line_id", F.lit("logistic").alias("model"),
                         F.col("label").alias("engaged"), model.score().alias("p_1"))
    table = ev.gain_lift(ev.scored_rows(scored), ["model"], groups)
    return table.select("grp", "n", "events", "cum_n", "cum_events", "cum_pct_response",
                        "cum_pct_captured", "cum_lift", "gain", "best_cum_lift")


def curve_models(spark: SparkSession, table_dir: str) -> tuple[DataFrame, DataFrame, dict]:
    """Training prefixes tagged by size, validation rows, and the fitted model per size."""
    train = matrix_rows(spark, table_dir, LOGISTIC, ["train"])
    m = train.count()
    sizes = sorted({s for s in CURVE_SIZES if s <= m} | ({m} if m else set()))
    pos = row_positions(train, [], ["line_id"], name="_pos")
    size_arr = F.array(*[F.lit(s) for s in sizes])
    tagged = pos.withColumn("_k", F.explode(F.filter(size_arr, lambda s: s >= F.col("_pos"))))
    models = md.fit_logistic_many(tagged, "_k", {s: LOGISTIC_L2 for s in sizes},
                                  MATRIX_WIDTHS[LOGISTIC])
    valid = matrix_rows(spark, table_dir, LOGISTIC, ["valid"]).withColumn("_k", F.explode(size_arr))
    return tagged, valid, models


def learning_curves(spark: SparkSession, table_dir: str) -> tuple[DataFrame, dict]:
    tagged, valid, models = curve_models(spark, table_dir)
    weights = {k: v.weights for k, v in models.items()}
    tr = md.evaluate_logistic(tagged, weights, "_k", ["_k"]).select(
        F.col("_k").cast("long").alias("size"), F.col("log_loss").alias("train_loss"),
        F.col("accuracy").alias("train_accuracy"))
    va = md.evaluate_logistic(valid, weights, "_k", ["_k"]).select(
        F.col("_k").cast("long").alias("size"), F.col("log_loss").alias("valid_loss"),
        F.col("accuracy").alias("valid_accuracy"))
    return tr.join(va, "size", "left"), models


def learning_curve_loss(spark: SparkSession, table_dir: str) -> DataFrame:
    """Training-prefix and validation log loss by training size."""
    curves, _ = learning_curves(spark, table_dir)
    return curves.select("size", "train_loss", "valid_loss")


def learning_curve_accuracy(spark: SparkSession, table_dir: str) -> DataFrame:
    """Training-prefix and validation accuracy by training size."""
    curves, _ = learning_curves(spark, table_dir)
    return curves.select("size", "train_accuracy", "valid_accuracy")


def logistic_diagnosis_curves(spark: SparkSession, table_dir: str) -> DataFrame:
    """Learning curves of loss and accuracy; writes the curve table and stores the
    full-size model; invalid lines are quarantined."""
    parsed = parsed_matrix(spark, table_dir, LOGISTIC)
    quarantine_invalid(parsed, job_table(spark, table_dir, "matrix/quarantine_lr97"))
    curves, models = learning_curves(spark, table_dir)
    path = job_table(spark, table_dir, "logistic_diagnosis/curves")
    write_table(curves, path)
    if models:
        full = models[max(models)]
        full.feature_names = [f"f{j}" for j in range(1, MATRIX_WIDTHS[LOGISTIC] + 1)]
        md.save_logistic(spark, full, job_table(spark, table_dir, "logistic_diagnosis/full_model"))
    return spark.read.parquet(path).select("size", "train_loss", "valid_loss", "train_accuracy",
                                           "valid_accuracy")


# --------------------------------------------------------------------------- network

def fixed_network(n_in: int = 194, n_hidden: int = NETWORK_HIDDEN, n_out: int = NETWORK_OUTPUTS
                  ) -> md.NetworkModel:
    """Deterministic fixed weights: W1[u][i] = 0.01((u + 2i) mod 7 - 3) and
    W2[k][u] = 0.1((k + u) mod 5 - 2), column 0 the bias."""
    u, i = np.meshgrid(np.arange(n_hidden), np.arange(n_in + 1), indexing="ij")
    w1 = 0.01 * (((u + 2 * i) % 7) - 3)
    k, h = np.meshgrid(np.arange(n_out), np.arange(n_hidden + 1), indexing="ij")
    w2 = 0.1 * (((k + h) % 5) - 2)
    return md.NetworkModel(w1.astype(float), w2.astype(float))


def network_loss(spark: SparkSession, table_dir: str) -> DataFrame:
    """Regularized cross-entropy of the network at the reference weights."""
    train = matrix_rows(spark, table_dir, NETWORK, ["train"])
    loss, _, m = md.network_objective(train, fixed_network(), NETWORK_L2, with_grad=False)
    return spark.createDataFrame([(m, float(loss))], "m bigint, loss double")


def score_network(spark: SparkSession, table_dir: str) -> DataFrame:
    """All valid rows scored by the stored fixed-weight network: both outputs and class."""
    path = job_table(spark, table_dir, "models/network_fixed")
    md.save_network(spark, fixed_network(), path)
    model = md.load_network(spark, path)
    rows = matrix_rows(spark, table_dir, NETWORK)
    return md.score_network(rows, model, ["line_id", "split", "item_id", "label"])


def trained_network(spark: SparkSession, table_dir: str, max_iter: int = 400
                    ) -> md.NetworkModel:
    train = matrix_rows(spark, table_dir, NETWORK, ["train"])
    valid = matrix_rows(spark, table_dir, NETWORK, ["valid"])
    model, _, _ = md.fit_network(train, MATRIX_WIDTHS[NETWORK], NETWORK_HIDDEN, NETWORK_OUTPUTS,
                                 NETWORK_L2, max_iter=max_iter, seed=NETWORK_SEED, valid=valid)
    return model


def fit_network(spark: SparkSession, table_dir: str) -> DataFrame:
    """Train the network from seeded random weights; store the weights and export
    (item_id, label, output 1, output 2) for the test rows."""
    model = trained_network(spark, table_dir)
    path = job_table(spark, table_dir, "models/network")
    md.save_network(spark, model, path)
    test = matrix_rows(spark, table_dir, NETWORK, ["test"])
    export_text(md.score_network(test, model, ["item_id", "label"]),
                job_table(spark, table_dir, "exports/network_test_outputs"),
                ["item_id", "label", "out1", "out2"])
    return spark.read.parquet(path)


def network_fit_score_export(spark: SparkSession, table_dir: str) -> DataFrame:
    """Train the network, store it, export test outputs and report per-split accuracy
    and mean cross-entropy."""
    parsed = parsed_matrix(spark, table_dir, NETWORK)
    quarantine_invalid(parsed, job_table(spark, table_dir, "matrix/quarantine_nn194"))
    model = trained_network(spark, table_dir)
    md.save_network(spark, model, job_table(spark, table_dir, "models/network"))
    rows = matrix_rows(spark, table_dir, NETWORK)
    scored = md.score_network(rows, model, ["split", "item_id", "label"])
    export_text(scored.where(F.col("split") == "test"),
                job_table(spark, table_dir, "exports/network_test_outputs"),
                ["item_id", "label", "out1", "out2"])
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        (100.0 * F.avg(F.when(F.col("predicted") == F.col("label"), 1.0).otherwise(0.0)))
        .alias("accuracy"))


# --------------------------------------------------------------------------- reference SQL

PARSED_MATRIX_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) line_id, dataset, split, line FROM matrix_lines),
f AS (SELECT *, list_transform(string_split(line, ','), lambda x: trim(x)) AS raw FROM l),
g AS (SELECT *, CASE WHEN raw[-1] = '' THEN raw[1:len(raw) - 1] ELSE raw END AS fields FROM f),
h AS (SELECT *, list_transform(fields, lambda x: TRY_CAST(x AS DOUBLE)) AS nums,
             CASE dataset WHEN 'lr97' THEN 97 WHEN 'nn194' THEN 194 END AS w FROM g),
v AS (SELECT *, coalesce(len(nums) = w + 2
                         AND list_bool_and(list_transform(nums, lambda x: x IS NOT NULL AND isfinite(x)))
                         AND nums[2] IN (0.0, 1.0), false) AS valid FROM h)
SELECT line_id, dataset, split, CASE WHEN valid THEN CAST(nums[1] AS BIGINT) END AS item_id,
       CASE WHEN valid THEN CAST(nums[2] AS INTEGER) END AS label,
       CASE WHEN valid THEN nums[3:] END AS features, valid
FROM v
"""

LOGISTIC_LOSS_AT_START_SQL = f"""
WITH t AS (SELECT * FROM ({PARSED_MATRIX_SQL}) WHERE valid AND dataset = 'lr97' AND split = 'train'),
z AS (SELECT line_id, label, features, 0.01 * list_sum(features) AS z FROM t),
h AS (SELECT *, 1 / (1 + exp(-z)) AS h FROM z),
m AS (SELECT count(*) AS m, sum(greatest(z, 0) + ln(1 + exp(-abs(z))) - label * z) AS ll,
             sum(h - label) AS g0 FROM h),
g AS (SELECT j, sum((h - label) * x) AS g FROM
        (SELECT h, label, unnest(features) AS x, generate_subscripts(features, 1) AS j FROM h) GROUP BY j),
loss AS (SELECT ll / m + 1.0 / (2 * m) * 97 * 0.0001 AS loss, m, g0 FROM m)
SELECT 0 AS j, g0 / m AS grad, loss FROM loss
UNION ALL
SELECT CAST(g.j AS INTEGER), g.g / loss.m + 0.01 / loss.m, loss.loss FROM g, loss
"""

_NN_ROWS = f"SELECT * FROM ({PARSED_MATRIX_SQL}) WHERE valid AND dataset = 'nn194'"

_NN_OUTPUT_TERMS = """
x AS (SELECT line_id, 0 AS i, 1.0 AS v FROM t
      UNION ALL SELECT line_id, r.i, features[r.i] FROM t, range(1, 195) r(i)),
h AS (SELECT x.line_id, u.u, 1 / (1 + exp(-sum(0.01 * (((u.u + 2 * x.i) % 7) - 3) * x.v))) AS a
      FROM x, range(0, 98) u(u) GROUP BY 1, 2),
o AS (SELECT h.line_id, k.k, 0.1 * ((k.k % 5) - 2) + sum(0.1 * (((k.k + h.u + 1) % 5) - 2) * h.a) AS z
      FROM h, range(0, 2) k(k) GROUP BY 1, 2)
"""

FIXED_NETWORK_SCORES_SQL = f"""
WITH t AS ({_NN_ROWS}),
{_NN_OUTPUT_TERMS}
SELECT t.line_id, t.split, t.item_id, t.label, 1 / (1 + exp(-o1.z)) AS out1, 1 / (1 + exp(-o2.z)) AS out2,
       CAST(CASE WHEN o1.z >= o2.z THEN 0 ELSE 1 END AS INTEGER) AS predicted
FROM t JOIN o o1 ON o1.line_id = t.line_id AND o1.k = 0 JOIN o o2 ON o2.line_id = t.line_id AND o2.k = 1
"""

FIXED_NETWORK_LOSS_SQL = f"""
WITH t AS (SELECT * FROM ({_NN_ROWS}) WHERE split = 'train'),
{_NN_OUTPUT_TERMS},
ce AS (SELECT sum(greatest(o.z, 0) + ln(1 + exp(-abs(o.z))) - CASE WHEN o.k = t.label THEN o.z ELSE 0 END) AS s
       FROM o JOIN t USING (line_id)),
pen AS (SELECT (SELECT sum((0.01 * (((u + 2 * i) % 7) - 3)) ^ 2) FROM range(0, 98) a(u), range(1, 195) b(i))
             + (SELECT sum((0.1 * (((k + j) % 5) - 2)) ^ 2) FROM range(0, 2) a(k), range(1, 99) b(j)) AS w2),
m AS (SELECT count(*) AS m FROM t)
SELECT CAST(m AS BIGINT) AS m, s / m + 0.9 / (2 * m) * w2 AS loss FROM ce, pen, m
"""
