"""Logistic and network training against NumPy references and finite differences."""

from __future__ import annotations

import numpy as np
import pytest

from cohortlab.operators import models as md
from cohortlab.plans import model_jobs as mj


def small_matrix(spark, n=60, p=4, seed=3):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, p))
    y = (X @ rng.normal(size=p) + rng.normal(size=n) > 0).astype(int)
    df = spark.createDataFrame([(i, int(y[i]), [float(v) for v in X[i]]) for i in range(n)],
                               "line_id long, label int, features array<double>")
    return df, X, y


def numpy_ridge_newton(X, y, l2, iters=50):
    m, p = X.shape
    A = np.column_stack([np.ones(m), X])
    w = np.zeros(p + 1)
    pen = np.full(p + 1, l2 / m)
    pen[0] = 0
    for _ in range(iters):
        h = 1 / (1 + np.exp(-A @ w))
        g = A.T @ (h - y) / m + pen * w
        H = (A * (h * (1 - h))[:, None]).T @ A / m + np.diag(pen)
        w -= np.linalg.solve(H, g)
    return w


def test_fit_logistic_matches_numpy_newton(spark):
    df, X, y = small_matrix(spark)
    model = md.fit_logistic(df, 1.0, X.shape[1])
    assert np.allclose(model.weights, numpy_ridge_newton(X, y, 1.0), atol=1e-8)
    assert model.converged


def test_loss_gradient_matches_finite_differences(spark):
    df, X, y = small_matrix(spark, n=30, p=3)
    w = [0.1, -0.2, 0.3, 0.05]
    loss, grad, m = md.logistic_loss_gradient(df, w, 1.0)
    assert m == 30
    eps = 1e-6
    for j in range(len(w)):
        up = list(w)
        dn = list(w)
        up[j] += eps
        dn[j] -= eps
        num = (md.logistic_loss_gradient(df, up, 1.0)[0] - md.logistic_loss_gradient(df, dn, 1.0)[0]) / (2 * eps)
        assert grad[j] == pytest.approx(num, abs=1e-6)


def test_fit_many_equals_separate_fits(spark):
    df, X, y = small_matrix(spark, n=50)
    from pyspark.sql import functions as F
    tagged = df.withColumn("_k", F.explode(F.filter(F.array(F.lit(20), F.lit(50)),
                                                    lambda s: s > F.col("line_id"))))
    models = md.fit_logistic_many(tagged, "_k", {20: 1.0, 50: 1.0}, X.shape[1])
    assert np.allclose(models[20].weights, numpy_ridge_newton(X[:20], y[:20], 1.0), atol=1e-7)
    assert np.allclose(models[50].weights, numpy_ridge_newton(X, y, 1.0), atol=1e-7)


def test_network_gradient_matches_finite_differences(spark):
    df, X, y = small_matrix(spark, n=25, p=3)
    model = md.random_network(3, 4, 2, seed=5)
    loss, grad, _ = md.network_objective(df, model, 0.9)
    v = model.flat()
    eps = 1e-6
    for idx in [0, 3, 7, 15, len(v) - 1]:
        up, dn = v.copy(), v.copy()
        up[idx] += eps
        dn[idx] -= eps
        fu = md.network_objective(df, md.NetworkModel.unflat(up, 3, 4, 2), 0.9, False)[0]
        fd = md.network_objective(df, md.NetworkModel.unflat(dn, 3, 4, 2), 0.9, False)[0]
        assert grad[idx] == pytest.approx((fu - fd) / (2 * eps), abs=1e-6)


def test_network_loss_matches_numpy(spark):
    df, X, y = small_matrix(spark, n=20, p=5)
    model = mj.fixed_network(5, 6, 2)
    loss, _, m = md.network_objective(df, model, 0.9, False)
    _, out = md.network_forward(X, model)
    Y = md.one_hot(y, 2)
    ce = -(Y * np.log(out) + (1 - Y) * np.log(1 - out)).sum() / m
    reg = 0.9 / (2 * m) * ((model.w1[:, 1:] ** 2).sum() + (model.w2[:, 1:] ** 2).sum())
    assert loss == pytest.approx(ce + reg)


def test_fit_network_lowers_objective(spark):
    df, X, y = small_matrix(spark, n=40, p=3)
    zero = md.NetworkModel(np.zeros((4, 4)), np.zeros((2, 5)))
    base = md.network_objective(df, zero, 0.9, False)[0]
    model, f, _ = md.fit_network(df, 3, 4, 2, 0.9, max_iter=30, seed=1)
    assert f < base


def test_stored_model_checks_width(spark, tmp_path):
    model = md.LogisticModel([0.0, 1.0, 2.0], 2, 1.0)
    md.save_logistic(spark, model, str(tmp_path / "m"))
    assert md.load_logistic(spark, str(tmp_path / "m"), 2).weights == [0.0, 1.0, 2.0]
    with pytest.raises(ValueError):
        md.load_logistic(spark, str(tmp_path / "m"), 3)


def test_trained_network_beats_zero_weights_and_majority(spark, sf001):
    model = mj.trained_network(spark, sf001)
    assert model.w1.shape == (98, 195) and model.w2.shape == (2, 99)
    train = mj.matrix_rows(spark, sf001, "nn194", ["train"])
    zero = md.NetworkModel(np.zeros((98, 195)), np.zeros((2, 99)))
    assert (md.network_objective(train, model, 0.9, False)[0]
            < md.network_objective(train, zero, 0.9, False)[0])
    valid = mj.matrix_rows(spark, sf001, "nn194", ["valid"]).toPandas()
    share = valid.label.mean()
    acc = md.network_accuracy(mj.matrix_rows(spark, sf001, "nn194", ["valid"]), model)
    assert acc >= max(share, 1 - share)


def test_scoring_and_split_comparison_match_numpy(spark, sf001):
    model = mj.stored_logistic(spark, sf001)
    w = np.asarray(model.weights)
    rows = mj.matrix_rows(spark, sf001, "lr97").toPandas()
    X = np.column_stack([np.ones(len(rows)), np.stack(rows.features.to_numpy())])
    z = X @ w
    p = 1 / (1 + np.exp(-z))
    rows["p"], rows["pred"] = p, (p >= 0.5).astype(int)
    rows["ll"] = np.maximum(z, 0) + np.log1p(np.exp(-np.abs(z))) - rows.label * z
    got = {r["split"]: r for r in mj.compare_splits(spark, sf001).collect()}
    for split, g in rows.groupby("split"):
        assert got[split]["n"] == len(g)
        assert got[split]["log_loss"] == pytest.approx(g.ll.mean(), rel=1e-9)
        assert got[split]["accuracy"] == pytest.approx(100 * (g.pred == g.label).mean())
    scored = mj.score_logistic(spark, sf001).toPandas().set_index("line_id")
    ref = rows.set_index("line_id").loc[scored.index]
    assert np.allclose(scored.probability, ref.p, rtol=1e-9)
    assert (scored.predicted == ref.pred).all()


def test_learning_curve_matches_numpy_prefix_fits(spark, sf001):
    train = mj.matrix_rows(spark, sf001, "lr97", ["train"]).toPandas().sort_values("line_id")
    valid = mj.matrix_rows(spark, sf001, "lr97", ["valid"]).toPandas()
    curve = {r["size"]: r for r in mj.learning_curve_loss(spark, sf001).collect()}
    Xv = np.column_stack([np.ones(len(valid)), np.stack(valid.features.to_numpy())])

    def mean_loss(A, y, w):
        z = A @ w
        return float(np.mean(np.maximum(z, 0) + np.log1p(np.exp(-np.abs(z))) - y * z))

    for s in (10, 50, len(train)):
        if s not in curve:
            continue
        X = np.stack(train.features.to_numpy()[:s])
        y = train.label.to_numpy()[:s].astype(float)
        w = numpy_ridge_newton(X, y, 1.0, iters=100)
        A = np.column_stack([np.ones(s), X])
        assert curve[s]["train_loss"] == pytest.approx(mean_loss(A, y, w), abs=1e-6)
        assert curve[s]["valid_loss"] == pytest.approx(mean_loss(Xv, valid.label.to_numpy(), w), abs=1e-6)


def test_penalty_is_chosen_on_validation_rows(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        got = mj.logistic_penalty_selection(spark, folder).toPandas().sort_values("penalty").reset_index(drop=True)
        assert got.penalty.tolist() == mj.PENALTIES and got.train_loss.is_monotonic_increasing
        best = got[got.chosen]
        assert len(best) == 1 and best.valid_loss.iloc[0] == got.valid_loss.min()
        assert got.test_loss.notna().tolist() == got.chosen.tolist() == got.test_accuracy.notna().tolist()
    train = mj.matrix_rows(spark, sf001, mj.LOGISTIC, ["train"])
    fits = md.fit_logistic_many(train, None, {0: 1.0, 1: 30.0}, mj.MATRIX_WIDTHS[mj.LOGISTIC])
    assert fits[1].weights == pytest.approx(md.fit_logistic(train, 30.0, mj.MATRIX_WIDTHS[mj.LOGISTIC]).weights, abs=1e-7)
