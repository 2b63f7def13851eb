"""A two-branch rating network over genre multi-hot inputs, trained data-parallel, and its attributions.

Model: the user input and the item input each pass their own dense layer of
``width`` ReLU units; the two hidden vectors feed one linear output.  Loss is
mean squared error, optimizer Adam.

Training is local SGD with parameter averaging: every epoch the current
weights are broadcast, each partition of the (hash-partitioned, sorted)
training rows runs Adam over its own rows in mini-batches of ``batch_size``
from those weights, and the driver averages the returned weights by row
count, and the optimizer's moments with them.  An epoch is one Spark job whose
result is one such state per partition, so no training row leaves its executor.
Shuffles inside a partition are seeded by ``(seed, epoch, partition)``, so the
same seed and partition count give the same model.

Attribution is the rescale rule for one hidden layer, which is exact here:
for a row ``x`` and a background row ``b``, hidden unit ``h`` has secant slope
``m_h = (relu(z_h(x)) - relu(z_h(b))) / (z_h(x) - z_h(b))`` (its gradient when
the two coincide), and feature ``j`` gets ``sum_h v_h m_h W_jh (x_j - b_j)``;
averaged over the background, the contributions of a row add up to its
prediction minus the mean background prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Shapes:
    """Layout of the flat weight vector: W1, b1 (user), W2, b2 (item), v1, v2, c."""

    def __init__(self, n_in: int, width: int):
        self.n, self.h = n_in, width
        sizes = [("W1", n_in * width), ("b1", width), ("W2", n_in * width), ("b2", width),
                 ("v1", width), ("v2", width), ("c", 1)]
        self.slices, start = {}, 0
        for name, size in sizes:
            self.slices[name] = slice(start, start + size)
            start += size
        self.size = start

    def unpack(self, w: np.ndarray) -> dict[str, np.ndarray]:
        p = {k: w[s] for k, s in self.slices.items()}
        p["W1"] = p["W1"].reshape(self.n, self.h)
        p["W2"] = p["W2"].reshape(self.n, self.h)
        return p

    def pack(self, p: dict[str, np.ndarray]) -> np.ndarray:
        return np.concatenate([np.ravel(p[k]) for k in self.slices])


def init_weights(shapes: Shapes, seed: int, mean: float) -> np.ndarray:
    rng = np.random.default_rng(seed)
    lim = np.sqrt(6.0 / (shapes.n + shapes.h))
    olim = np.sqrt(6.0 / (2 * shapes.h + 1))
    p = {"W1": rng.uniform(-lim, lim, (shapes.n, shapes.h)), "b1": np.zeros(shapes.h),
         "W2": rng.uniform(-lim, lim, (shapes.n, shapes.h)), "b2": np.zeros(shapes.h),
         "v1": rng.uniform(-olim, olim, shapes.h), "v2": rng.uniform(-olim, olim, shapes.h),
         "c": np.array([mean])}
    return shapes.pack(p)


def forward(p: dict, xu: np.ndarray, xi: np.ndarray):
    zu = xu @ p["W1"] + p["b1"]
    zi = xi @ p["W2"] + p["b2"]
    hu, hi = np.maximum(zu, 0), np.maximum(zi, 0)
    return hu @ p["v1"] + hi @ p["v2"] + p["c"][0], (zu, zi, hu, hi)


def gradients(p: dict, xu: np.ndarray, xi: np.ndarray, y: np.ndarray) -> dict:
    pred, (zu, zi, hu, hi) = forward(p, xu, xi)
    d = 2.0 * (pred - y) / len(y)
    du = np.outer(d, p["v1"]) * (zu > 0)
    di = np.outer(d, p["v2"]) * (zi > 0)
    return {"W1": xu.T @ du, "b1": du.sum(0), "W2": xi.T @ di, "b2": di.sum(0),
            "v1": hu.T @ d, "v2": hi.T @ d, "c": np.array([d.sum()])}


def _stack(col: pd.Series) -> np.ndarray:
    return np.vstack(col.to_numpy()).astype(np.float64) if len(col) else np.zeros((0, 0))


class Adam(NamedTuple):
    """Weights with the moments and the step count of the optimizer."""

    weights: np.ndarray
    mean: np.ndarray
    square: np.ndarray
    steps: int = 0

    def step(self, gradient: np.ndarray, lr: float) -> Adam:
        t = self.steps + 1
        m = 0.9 * self.mean + 0.1 * gradient
        v = 0.999 * self.square + 0.001 * gradient * gradient
        return Adam(self.weights - lr * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-7), m, v, t)


def train_epoch(rows: DataFrame, state: Adam, shapes: Shapes, epoch: int, seed: int,
                batch_size: int, lr: float) -> Adam:
    """One epoch of local Adam per partition, averaged by row count."""
    bc = rows.sparkSession.sparkContext.broadcast(tuple(state))
    n, h = shapes.n, shapes.h

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches), ignore_index=True)
        if pdf.empty:
            return
        sh, local = Shapes(n, h), Adam(*bc.value)
        xu, xi, y = _stack(pdf["xu"]), _stack(pdf["xi"]), pdf["rating"].to_numpy(np.float64)
        order = np.random.default_rng([seed, epoch, TaskContext.get().partitionId()]).permutation(len(y))
        for s0 in range(0, len(y), batch_size):
            idx = order[s0:s0 + batch_size]
            local = local.step(sh.pack(gradients(sh.unpack(local.weights), xu[idx], xi[idx], y[idx])), lr)
        yield pd.DataFrame({"n": [len(y)], "steps": [local.steps], "state": [np.concatenate(local[:3]).tolist()]})

    parts = rows.mapInPandas(run, "n long, steps long, state array<double>").collect()
    if not parts:
        return state
    mean = sum(np.array(r["state"]) * r["n"] for r in parts) / sum(r["n"] for r in parts)
    return Adam(*np.split(mean, 3), max(r["steps"] for r in parts))


def predict(rows: DataFrame, weights: np.ndarray, shapes: Shapes) -> DataFrame:
    """``rows`` with a ``prediction`` column; weights are broadcast, rows scored per Arrow batch."""
    bc = rows.sparkSession.sparkContext.broadcast(weights)
    n, h = shapes.n, shapes.h
    schema = T.StructType(rows.schema.fields + [T.StructField("prediction", T.DoubleType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        p = Shapes(n, h).unpack(bc.value)
        for pdf in batches:
            if pdf.empty:
                continue
            pred, _ = forward(p, _stack(pdf["xu"]), _stack(pdf["xi"]))
            yield pdf.assign(prediction=pred)

    return rows.mapInPandas(run, schema)


def attributions(rows: DataFrame, background: np.ndarray, weights: np.ndarray, shapes: Shapes,
                 features: list[str], id_cols: list[str]) -> DataFrame:
    """``(*id_cols, feature, phi)`` for every row; ``background`` is ``(B, 2n)`` user then item inputs."""
    spark = rows.sparkSession
    bc = spark.sparkContext.broadcast((weights, background))
    n, h = shapes.n, shapes.h
    fields = [rows.schema[c] for c in id_cols]
    schema = T.StructType(fields + [T.StructField("feature", T.StringType()),
                                    T.StructField("phi", T.DoubleType())])

    def branch(x, b, W, bias, v):
        """Contributions of one branch for rows ``x`` (R, n) against background ``b`` (B, n)."""
        zx = x @ W + bias                                   # (R, h)
        zb = b @ W + bias                                   # (B, h)
        dz = zx[:, None, :] - zb[None, :, :]                # (R, B, h)
        dr = np.maximum(zx, 0)[:, None, :] - np.maximum(zb, 0)[None, :, :]
        grad = np.broadcast_to((zx > 0).astype(float)[:, None, :], dz.shape)
        close = np.abs(dz) <= 1e-12
        slope = np.where(close, grad, dr / np.where(close, 1.0, dz))
        coef = slope * v[None, None, :]                     # (R, B, h)
        # phi[r, j] = mean_b sum_h coef[r, b, h] W[j, h] (x[r, j] - b[b, j])
        proj = coef @ W.T                                   # (R, B, n)
        return (proj * (x[:, None, :] - b[None, :, :])).mean(axis=1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        w, bg = bc.value
        p = Shapes(n, h).unpack(w)
        step = max(1, 2_000_000 // max(1, len(bg) * max(h, 2 * n)))
        for pdf in batches:
            for s0 in range(0, len(pdf), step):
                part = pdf.iloc[s0:s0 + step]
                if part.empty:
                    continue
                xu, xi = _stack(part["xu"]), _stack(part["xi"])
                phi = np.concatenate([branch(xu, bg[:, :n], p["W1"], p["b1"], p["v1"]),
                                      branch(xi, bg[:, n:], p["W2"], p["b2"], p["v2"])], axis=1)
                out = pd.DataFrame({"feature": np.tile(np.array(features, dtype=object), len(part)),
                                    "phi": phi.ravel()})
                for c in id_cols:
                    out[c] = np.repeat(part[c].to_numpy(), len(features))
                yield out[id_cols + ["feature", "phi"]]

    return rows.mapInPandas(run, schema)


def features_frame(ratings: DataFrame, item_vec: DataFrame, user_vec: DataFrame) -> DataFrame:
    """Rows ``(user_id, movie_id, rating, xu, xi)``; a user without a profile gets zeros."""
    width = len(item_vec.select("xi").first()["xi"])
    zero = F.array_repeat(F.lit(0.0), width)
    return (ratings.join(item_vec, "movie_id", "left").join(user_vec, "user_id", "left")
            .select("user_id", "movie_id", "rating",
                    F.coalesce("xu", zero).alias("xu"), F.coalesce("xi", zero).alias("xi")))


def user_inputs(train: DataFrame, item_vec: DataFrame) -> DataFrame:
    """``(user_id, xu)``: rating-weighted mean of the item inputs over the user's training rows."""
    width = len(item_vec.select("xi").first()["xi"])
    j = train.join(item_vec, "movie_id")
    sums = j.groupBy("user_id").agg(
        F.sum("rating").alias("tot"),
        *[F.sum(F.col("rating") * F.col("xi")[i]).alias(f"s{i}") for i in range(width)])
    return sums.select("user_id", F.array(*[
        F.when(F.col("tot") != 0, F.col(f"s{i}") / F.col("tot")).otherwise(F.lit(0.0))
        for i in range(width)]).alias("xu"))
