"""Model training and scoring on design matrices ``(features array<double>, label)``.

* Ridge logistic regression: loss and gradient are Spark SQL aggregates; the
  fit is Newton's method, where each step is one distributed aggregate of the
  gradient and Hessian (NumPy per Arrow batch inside ``mapInPandas``) and the
  small linear solve happens on the driver. Several models (for example every
  training size of a learning curve) are fitted together: each row is tagged
  with the models it belongs to and one aggregate per step serves them all.
* A one-hidden-layer sigmoid network: the objective and gradient are summed
  over partitions the same way, and the driver runs L-BFGS on the weights.

Only model-sized vectors (never rows) travel to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.columns import dot
from cohortlab.session import ship_package


# --------------------------------------------------------------------------- logistic

def softplus(z: Column) -> Column:
    """log(1 + exp(z)) without overflow."""
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


def linear_score(weights: list[float], features: str = "features") -> Column:
    """``w_0 + sum_j w_j x_j`` with literal weights (intercept first)."""
    return F.lit(float(weights[0])) + dot(F.col(features), [float(w) for w in weights[1:]])


def log_loss_term(z: Column, y: Column) -> Column:
    """``-y ln h - (1 - y) ln(1 - h)`` with ``h = sigmoid(z)``, computed stably."""
    return softplus(z) - y.cast("double") * z


def probability(z: Column) -> Column:
    zc = F.greatest(F.least(z, F.lit(700.0)), F.lit(-700.0))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-zc))


def logistic_loss_gradient(df: DataFrame, weights: list[float], l2: float,
                           features: str = "features", label: str = "label"
                           ) -> tuple[float, list[float], int]:
    """Ridge logistic loss ``mean log loss + l2/(2m) sum_{j>=1} w_j^2`` and its gradient.

    The loss is one aggregate; the gradient sums ``(h - y) x_j`` per position
    ``j`` after ``posexplode`` (partially aggregated before the shuffle).
    Returns (loss, gradient, m).
    """
    z = linear_score(weights, features)
    scored = df.select(F.col(features).alias("_x"), F.col(label).cast("double").alias("_y"),
                       z.alias("_z"))
    tot = scored.agg(F.count(F.lit(1)).alias("m"), F.sum(log_loss_term(F.col("_z"), F.col("_y")))
                     .alias("ll"), F.sum(probability(F.col("_z")) - F.col("_y")).alias("g0")).first()
    m = int(tot["m"])
    if m == 0:
        raise ValueError("no training rows")
    grad_rows = (scored.select((probability(F.col("_z")) - F.col("_y")).alias("_r"),
                               F.posexplode("_x").alias("_j", "_v"))
                 .groupBy("_j").agg(F.sum(F.col("_r") * F.col("_v")).alias("_g")).collect())
    g = [0.0] * len(weights)
    g[0] = tot["g0"] / m
    for r in grad_rows:
        g[int(r["_j"]) + 1] = r["_g"] / m + l2 * weights[int(r["_j"]) + 1] / m
    w = np.asarray(weights[1:], dtype=float)
    loss = tot["ll"] / m + l2 / (2.0 * m) * float(w @ w)
    return float(loss), g, m


@dataclass
class LogisticModel:
    """Fitted ridge logistic weights (intercept first) and the feature width."""
    weights: list[float]
    n_features: int
    l2: float
    converged: bool = False
    iterations: int = 0
    m: int = 0
    feature_names: list[str] = field(default_factory=list)

    def score(self, features: str = "features") -> Column:
        return probability(linear_score(self.weights, features))


_NEWTON_OUT = T.StructType([T.StructField("_k", T.LongType()), T.StructField("_i", T.IntegerType()),
                            T.StructField("_v", T.DoubleType())])


def _newton_partials(weights: dict[int, np.ndarray], p: int):
    """mapInPandas body: per model key, gradient and Hessian sums of the log loss,
    the loss sum and the row count, as long rows (key, index, value)."""
    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            X = np.column_stack([np.ones(len(pdf)), np.stack(pdf["features"].to_numpy())])
            y = pdf["label"].to_numpy(dtype=float)
            keys = pdf["_k"].to_numpy() if "_k" in pdf else None
            for k in weights if keys is None else np.unique(keys):
                sel = np.full(len(pdf), True) if keys is None else keys == k
                Xk, yk = X[sel], y[sel]
                z = Xk @ weights[int(k)]
                h = 1.0 / (1.0 + np.exp(-np.clip(z, -700, 700)))
                g = Xk.T @ (h - yk)
                H = (Xk * (h * (1 - h))[:, None]).T @ Xk
                ll = float(np.sum(np.maximum(z, 0) + np.log1p(np.exp(-np.abs(z))) - yk * z))
                vals = np.concatenate([g, H.ravel(), [ll, float(sel.sum())]])
                yield pd.DataFrame({"_k": np.full(len(vals), int(k), dtype=np.int64),
                                    "_i": np.arange(len(vals), dtype=np.int32), "_v": vals})
    return run


def fit_logistic_many(df: DataFrame, key: str | None, l2: dict[int, float], n_features: int,
                      max_iter: int = 400, tol: float = 1e-10, features: str = "features",
                      label: str = "label") -> dict[int, LogisticModel]:
    """Newton fits of ridge logistic models, one per value of integer column ``key``; without a key, each on all rows.

    Model ``k`` minimizes ``mean log loss + l2[k]/(2 m_k) sum_{j>=1} w_j^2`` over
    its rows. Each step is one aggregate for all models; converged models stop
    taking steps. A model is marked converged when its largest absolute gradient
    entry is below ``1e-5``.
    """
    ship_package(df.sparkSession)
    p = n_features + 1
    keys = [] if key is None else [F.col(key).cast("long").alias("_k")]
    data = df.select(*keys, F.col(features).alias("features"), F.col(label).cast("double").alias("label")).persist()
    try:
        w = {k: np.zeros(p) for k in l2}
        done: dict[int, bool] = {k: False for k in l2}
        info: dict[int, tuple[int, float, int]] = {}
        for it in range(1, max_iter + 1):
            active = {k: v for k, v in w.items() if not done[k]}
            if not active:
                break
            rows = data if key is None else data.where(F.col("_k").isin(list(active)))
            part = rows.mapInPandas(_newton_partials(active, p), _NEWTON_OUT)
            sums = part.groupBy("_k", "_i").agg(F.sum("_v").alias("_v")).collect()
            acc: dict[int, np.ndarray] = {k: np.zeros(p + p * p + 2) for k in active}
            for r in sums:
                acc[int(r["_k"])][int(r["_i"])] = r["_v"]
            for k, vec in acc.items():
                m = vec[-1]
                if m == 0:
                    done[k] = True
                    info[k] = (it, float("nan"), 0)
                    continue
                pen = np.full(p, l2[k] / m)
                pen[0] = 0.0
                g = vec[:p] / m + pen * w[k]
                H = vec[p:p + p * p].reshape(p, p) / m + np.diag(pen)
                step = np.linalg.solve(H + 1e-12 * np.eye(p), g)
                w[k] = w[k] - step
                if np.max(np.abs(step)) < tol or np.max(np.abs(g)) < tol:
                    done[k] = True
                info[k] = (it, float(np.max(np.abs(g))), int(m))
        models = {}
        for k in l2:
            it, gradient, m = info.get(k, (0, float("nan"), 0))
            models[k] = LogisticModel(list(map(float, w[k])), n_features, l2[k], gradient < 1e-5, it, m)
        return models
    finally:
        data.unpersist()


def fit_logistic(df: DataFrame, l2: float, n_features: int, max_iter: int = 400,
                 features: str = "features", label: str = "label") -> LogisticModel:
    """Ridge logistic regression on all rows of ``df`` (see :func:`fit_logistic_many`);
    the convergence flag comes from the gradient at the solution."""
    model = fit_logistic_many(df.withColumn("_one", F.lit(0)), "_one", {0: l2}, n_features,
                              max_iter, features=features, label=label)[0]
    _, grad, m = logistic_loss_gradient(df, model.weights, l2, features, label)
    model.converged = max(abs(x) for x in grad) < 1e-5
    model.m = m
    return model


def evaluate_logistic(df: DataFrame, models: dict[int, list[float]], key: str | None,
                      by: list[str], threshold: float = 0.5, features: str = "features",
                      label: str = "label") -> DataFrame:
    """Unpenalized mean log loss and percent correct of each model, per ``by`` group.

    With ``key`` each row is scored by its own model; without, ``models`` holds
    one model. The weights are literals in the plan, so scoring stays JVM-side.
    """
    if key is None:
        (wt,) = models.values()
        z = linear_score(wt, features)
    else:
        z = None
        for k, wt in models.items():
            s = linear_score(wt, features)
            z = F.when(F.col(key) == k, s) if z is None else z.when(F.col(key) == k, s)
    y = F.col(label).cast("double")
    pred = F.when(probability(z) >= threshold, 1.0).otherwise(0.0)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(log_loss_term(z, y)).alias("log_loss"),
        (100.0 * F.avg(F.when(pred == y, 1.0).otherwise(0.0))).alias("accuracy"))


def save_logistic(spark: SparkSession, model: LogisticModel, path: str) -> None:
    """Stores the weights as rows ``(j, weight, feature, n_features, l2, converged)``."""
    names = model.feature_names or [f"x{j}" for j in range(1, model.n_features + 1)]
    rows = [(j, float(w), "intercept" if j == 0 else names[j - 1], model.n_features,
             float(model.l2), bool(model.converged)) for j, w in enumerate(model.weights)]
    schema = "j int, weight double, feature string, n_features int, l2 double, converged boolean"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)


def load_logistic(spark: SparkSession, path: str, expected_features: int | None = None
                  ) -> LogisticModel:
    """Reads a stored model; fails when its feature count differs from ``expected_features``."""
    rows = spark.read.parquet(path).orderBy("j").collect()
    if not rows:
        raise ValueError(f"no model stored at {path}")
    n = int(rows[0]["n_features"])
    if expected_features is not None and n != expected_features:
        raise ValueError(f"stored model has {n} features, data has {expected_features}")
    if len(rows) != n + 1:
        raise ValueError(f"stored model at {path} is incomplete")
    return LogisticModel([float(r["weight"]) for r in rows], n, float(rows[0]["l2"]),
                         bool(rows[0]["converged"]),
                         feature_names=[r["feature"] for r in rows[1:]])


# --------------------------------------------------------------------------- network

@dataclass
class NetworkModel:
    """Two sigmoid layers: ``w1`` is hidden x (inputs + 1), ``w2`` outputs x (hidden + 1);
    column 0 of each multiplies a bias input of 1."""
    w1: np.ndarray
    w2: np.ndarray

    @property
    def shape(self) -> tuple[int, int, int]:
        return self.w1.shape[1] - 1, self.w1.shape[0], self.w2.shape[0]

    def flat(self) -> np.ndarray:
        return np.concatenate([self.w1.ravel(), self.w2.ravel()])

    @staticmethod
    def unflat(v: np.ndarray, n_in: int, n_hidden: int, n_out: int) -> "NetworkModel":
        k = n_hidden * (n_in + 1)
        return NetworkModel(v[:k].reshape(n_hidden, n_in + 1).copy(),
                            v[k:].reshape(n_out, n_hidden + 1).copy())


def _sig(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -700, 700)))


def network_forward(X: np.ndarray, model: NetworkModel) -> tuple[np.ndarray, np.ndarray]:
    a1 = np.column_stack([np.ones(len(X)), X])
    hid = _sig(a1 @ model.w1.T)
    a2 = np.column_stack([np.ones(len(X)), hid])
    return hid, _sig(a2 @ model.w2.T)


def one_hot(labels: np.ndarray, n_out: int) -> np.ndarray:
    """Target rows: label 0 is (1, 0), label 1 is (0, 1)."""
    Y = np.zeros((len(labels), n_out))
    Y[np.arange(len(labels)), labels.astype(int)] = 1.0
    return Y


def _network_partials(model: NetworkModel, with_grad: bool):
    n_par = model.w1.size + model.w2.size

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            X = np.stack(pdf["features"].to_numpy())
            y = pdf["label"].to_numpy(dtype=int)
            Y = one_hot(y, model.w2.shape[0])
            a1 = np.column_stack([np.ones(len(X)), X])
            hid = _sig(a1 @ model.w1.T)
            a2 = np.column_stack([np.ones(len(X)), hid])
            z2 = a2 @ model.w2.T
            out = _sig(z2)
            ll = float(np.sum(np.maximum(z2, 0) + np.log1p(np.exp(-np.abs(z2))) - Y * z2))
            vals = [ll, float(len(X))]
            if with_grad:
                d2 = out - Y
                g2 = d2.T @ a2
                d1 = (d2 @ model.w2[:, 1:]) * hid * (1 - hid)
                g1 = d1.T @ a1
                vals = vals + list(np.concatenate([g1.ravel(), g2.ravel()]))
            arr = np.asarray(vals)
            yield pd.DataFrame({"_i": np.arange(len(arr), dtype=np.int32), "_v": arr})
    return run, n_par


_NET_OUT = T.StructType([T.StructField("_i", T.IntegerType()), T.StructField("_v", T.DoubleType())])


def network_objective(df: DataFrame, model: NetworkModel, l2: float, with_grad: bool = True
                      ) -> tuple[float, np.ndarray | None, int]:
    """Mean (over rows) of the summed output cross-entropy plus ``l2/(2m)`` times the
    squared non-bias weights, and its gradient. One distributed aggregate."""
    ship_package(df.sparkSession)
    run, n_par = _network_partials(model, with_grad)
    part = df.select("features", "label").mapInPandas(run, _NET_OUT)
    rows = part.groupBy("_i").agg(F.sum("_v").alias("_v")).collect()
    vec = np.zeros(2 + (n_par if with_grad else 0))
    for r in rows:
        vec[int(r["_i"])] = r["_v"]
    m = int(vec[1])
    if m == 0:
        raise ValueError("no training rows")
    w1nb, w2nb = model.w1[:, 1:], model.w2[:, 1:]
    loss = vec[0] / m + l2 / (2.0 * m) * (float(np.sum(w1nb ** 2)) + float(np.sum(w2nb ** 2)))
    if not with_grad:
        return loss, None, m
    grad = vec[2:] / m
    reg = NetworkModel(np.column_stack([np.zeros(len(model.w1)), w1nb]),
                       np.column_stack([np.zeros(len(model.w2)), w2nb])).flat()
    return loss, grad + l2 / m * reg, m


def random_network(n_in: int, n_hidden: int, n_out: int, seed: int) -> NetworkModel:
    """Uniform weights in +-sqrt(6)/sqrt(fan_in + fan_out) per layer, seeded."""
    rng = np.random.default_rng(seed)
    e1 = math.sqrt(6.0) / math.sqrt(n_in + n_hidden)
    e2 = math.sqrt(6.0) / math.sqrt(n_hidden + n_out)
    return NetworkModel(rng.uniform(-e1, e1, (n_hidden, n_in + 1)),
                        rng.uniform(-e2, e2, (n_out, n_hidden + 1)))


def network_accuracy(df: DataFrame, model: NetworkModel) -> float | None:
    """Share of rows whose predicted class (larger output, class 0 on ties) is the label."""
    scored = score_network(df.select("features", "label"), model, ["label"])
    r = scored.agg(F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("a")).first()
    return None if r is None or r["a"] is None else float(r["a"])


def fit_network(df: DataFrame, n_in: int, n_hidden: int, n_out: int, l2: float,
                max_iter: int = 400, seed: int = 0, tol: float = 1e-9, history: int = 10,
                valid: DataFrame | None = None, eval_every: int = 5, patience: int = 10
                ) -> tuple[NetworkModel, float, int]:
    """L-BFGS with a backtracking line search on :func:`network_objective`.

    The training rows are cached for the run; every objective evaluation is one
    Spark job. With ``valid`` rows, training stops early: every ``eval_every``
    iterations the validation accuracy is measured, the best iterate (highest
    accuracy, then lowest objective) among those whose objective is below the
    all-zero weights' objective is kept, and training ends after ``patience``
    measurements without improvement. Returns the model, its objective and the
    iterations used.
    """
    data = df.select("features", "label").persist()
    vdata = valid.select("features", "label").persist() if valid is not None else None
    try:
        model = random_network(n_in, n_hidden, n_out, seed)
        x = model.flat()

        def fg(v):
            f, g, _ = network_objective(data, NetworkModel.unflat(v, n_in, n_hidden, n_out), l2)
            return f, g

        zero_obj = None
        best = None
        stale = 0
        if vdata is not None:
            zero = NetworkModel(np.zeros_like(model.w1), np.zeros_like(model.w2))
            zero_obj = network_objective(data, zero, l2, with_grad=False)[0]
        f, g = fg(x)
        s_hist, y_hist = [], []
        it = 0
        for it in range(1, max_iter + 1):
            q = g.copy()
            alphas = []
            for s, y in reversed(list(zip(s_hist, y_hist))):
                a = (s @ q) / (y @ s)
                alphas.append(a)
                q = q - a * y
            if y_hist:
                q = q * ((s_hist[-1] @ y_hist[-1]) / (y_hist[-1] @ y_hist[-1]))
            for (s, y), a in zip(zip(s_hist, y_hist), reversed(alphas)):
                b = (y @ q) / (y @ s)
                q = q + s * (a - b)
            d = -q
            slope = g @ d
            if slope >= 0:
                d, slope = -g, -(g @ g)
                s_hist, y_hist = [], []
            step = 1.0 if y_hist else min(1.0, 1.0 / max(1e-12, float(np.max(np.abs(g)))))
            while True:
                xn = x + step * d
                fn, gn = fg(xn)
                if fn <= f + 1e-4 * step * slope or step < 1e-10:
                    break
                step *= 0.5
            s, y = xn - x, gn - g
            if y @ s > 1e-12:
                s_hist.append(s)
                y_hist.append(y)
                if len(s_hist) > history:
                    s_hist.pop(0)
                    y_hist.pop(0)
            done = abs(f - fn) <= tol * max(1.0, abs(f))
            x, f, g = xn, fn, gn
            if vdata is not None and (it % eval_every == 0 or done or it == max_iter) \
                    and f < zero_obj:
                acc = network_accuracy(vdata, NetworkModel.unflat(x, n_in, n_hidden, n_out))
                score = (-1.0 if acc is None else acc, -f)
                if best is None or score > best[0]:
                    best, stale = (score, x.copy(), f, it), 0
                else:
                    stale += 1
                if stale >= patience:
                    break
            if done or float(np.max(np.abs(g))) < 1e-8:
                break
        if best is not None:
            _, x, f, it = best
        return NetworkModel.unflat(x, n_in, n_hidden, n_out), float(f), it
    finally:
        data.unpersist()
        if vdata is not None:
            vdata.unpersist()


_SCORE_COLS = [T.StructField("out1", T.DoubleType()), T.StructField("out2", T.DoubleType()),
               T.StructField("predicted", T.IntegerType())]


def score_network(df: DataFrame, model: NetworkModel, keep: list[str]) -> DataFrame:
    """Both sigmoid outputs and the predicted class (0 when out1 >= out2) per row."""
    ship_package(df.sparkSession)
    schema = T.StructType([df.schema[c] for c in keep] + _SCORE_COLS)

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            _, out = network_forward(np.stack(pdf["features"].to_numpy()), model)
            res = pdf[keep].copy()
            res["out1"] = out[:, 0]
            res["out2"] = out[:, 1]
            res["predicted"] = np.where(out[:, 0] >= out[:, 1], 0, 1).astype("int32")
            yield res

    return df.select(*dict.fromkeys([*keep, "features"])).mapInPandas(run, schema)


def save_network(spark: SparkSession, model: NetworkModel, path: str) -> None:
    """Stores the weights as rows ``(layer, unit, input, weight)``."""
    network_frame(spark, model).coalesce(1).write.mode("overwrite").parquet(path)


def load_network(spark: SparkSession, path: str) -> NetworkModel:
    rows = spark.read.parquet(path).collect()
    l1 = [r for r in rows if r["layer"] == 1]
    l2 = [r for r in rows if r["layer"] == 2]
    w1 = np.zeros((max(r["unit"] for r in l1) + 1, max(r["input"] for r in l1) + 1))
    w2 = np.zeros((max(r["unit"] for r in l2) + 1, max(r["input"] for r in l2) + 1))
    for r in l1:
        w1[r["unit"], r["input"]] = r["weight"]
    for r in l2:
        w2[r["unit"], r["input"]] = r["weight"]
    return NetworkModel(w1, w2)


def network_frame(spark: SparkSession, model: NetworkModel) -> DataFrame:
    rows = [(1, u, i, float(model.w1[u, i])) for u in range(model.w1.shape[0])
            for i in range(model.w1.shape[1])]
    rows += [(2, k, u, float(model.w2[k, u])) for k in range(model.w2.shape[0])
             for u in range(model.w2.shape[1])]
    return spark.createDataFrame(rows, "layer int, unit int, input int, weight double")
