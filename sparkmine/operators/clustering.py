"""Center-based clustering over point vectors: validation, assignment, seeding, objective.

Points are rows ``(point_id, features ARRAY<DOUBLE>)``; distance is squared
Euclidean.  Centers are always input points and are never moved.

The center list is the only thing that travels to the executors: it is
inlined into the plan as an array literal, so assignment is a narrow map over
the points with no shuffle and no join.  Its size is ``k * dim`` doubles and is
checked against ``MAX_CENTER_VALUES`` before it is inlined.  Each seeding round
is one scan of the (cached) points in ``mapInPandas``: the chosen centers are
broadcast, every task computes its points' distances with NumPy (summed in
the same order as the Spark expression) and returns its single best
candidate, so one row per task reaches the driver.  Every round recomputes
the distance to all chosen centers from the points themselves, so the plan
does not grow with the number of rounds and a lost executor recomputes only
its own split.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.functions.hashing import uniform

# Upper bound on the doubles of the inlined center list (k * dim).
MAX_CENTER_VALUES = 2_000_000

BAD_REASONS = ("null_features", "bad_width", "bad_value")


def point_problem(features: Column, width: int) -> Column:
    """The first reason a feature vector is unusable, or NULL when it is usable."""
    bad_value = F.exists(features, lambda x: x.isNull() | F.isnan(x)
                         | (x == F.lit(float("inf"))) | (x == F.lit(float("-inf"))))
    return (F.when(features.isNull(), F.lit("null_features"))
            .when(F.size(features) != width, F.lit("bad_width"))
            .when(bad_value, F.lit("bad_value")))


def split_points(points: DataFrame, width: int = 58) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: usable rows unchanged, and the others with their reason."""
    tagged = points.withColumn("reason", point_problem(F.col("features"), width))
    clean = tagged.where(F.col("reason").isNull()).select("point_id", "features")
    bad = tagged.where(F.col("reason").isNotNull()).select("point_id", "features", "reason")
    return clean, bad


def sq_dist(features: Column, center: Column) -> Column:
    """Squared Euclidean distance between two equal-length arrays, summed left to right."""
    diffs = F.zip_with(features, center, lambda a, b: (a - b) * (a - b))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)


def _centers_literal(centers: list[tuple[int, list[float]]]) -> Column:
    size = sum(len(v) for _, v in centers)
    if size > MAX_CENTER_VALUES:
        raise ValueError(f"{size} center values exceed the inline limit {MAX_CENTER_VALUES}")
    return F.array(*[F.struct(F.lit(int(cid)).cast("bigint").alias("id"),
                              F.array(*[F.lit(float(x)) for x in vec]).alias("v"))
                     for cid, vec in centers])


def nearest(features: Column, centers: list[tuple[int, list[float]]]) -> Column:
    """``struct(key, center_id, dist)`` of the nearest center.

    ``key`` is the distance rounded to 9 decimals, so distances equal after
    rounding tie and go to the lower center id.
    """
    lit_centers = _centers_literal(centers)
    cands = F.transform(lit_centers, lambda c: F.struct(
        F.round(sq_dist(features, c["v"]), 9).alias("key"),
        c["id"].alias("center_id"),
        sq_dist(features, c["v"]).alias("dist")))
    return F.array_min(cands)


def center_vectors(points: DataFrame, center_ids: list[int]) -> list[tuple[int, list[float]]]:
    """``(point_id, features)`` of the listed centers, in id order; repeats listed once."""
    ids = sorted({int(i) for i in center_ids})
    rows = points.where(F.col("point_id").isin(ids)).select("point_id", "features").collect()
    found = {r["point_id"]: list(r["features"]) for r in rows}
    missing = [i for i in ids if i not in found]
    if missing:
        raise ValueError(f"centers not among the points: {missing[:10]}")
    return [(i, found[i]) for i in ids]


def assign(points: DataFrame, centers: list[tuple[int, list[float]]]) -> DataFrame:
    """``(point_id, center_id, dist)`` of every point to its nearest center; a narrow map."""
    best = nearest(F.col("features"), centers)
    return (points.select("point_id", best.alias("b"))
            .select("point_id", F.col("b.center_id").alias("center_id"),
                    F.col("b.dist").alias("dist")))


def objective(points: DataFrame, centers: list[tuple[int, list[float]]]) -> DataFrame:
    """One row ``(k, n, objective)``: the mean squared distance to the nearest center."""
    a = assign(points, centers)
    return a.agg(F.lit(len(centers)).cast("int").alias("k"),
                 F.count(F.lit(1)).alias("n"),
                 F.avg("dist").alias("objective"))


def _seq_sq_dist(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Squared distances of the rows of ``x`` to ``c``, summed left to right like ``sq_dist``."""
    acc = np.zeros(len(x))
    for j in range(x.shape[1]):
        diff = x[:, j] - c[j]
        acc = acc + diff * diff
    return acc


def _round_best(points: DataFrame, centers: list[list[float]], mode: str, round_no: int,
                seed: int,
                weight: str | None = None) -> dict | None:
    """The winning point of one seeding round, as ``{point_id, d, features}``.

    Each task computes every point's distance to the chosen centers (broadcast)
    and returns only its own best candidate, so one row per task reaches the
    driver.  ``mode`` is ``far`` (largest distance, ties to the lowest id) or
    ``race`` (smallest ``-ln(u)/d`` over points with ``d > 0``; ``u`` is the
    seeded draw of the round, computed in the JVM), with ``d`` times the
    column ``weight`` if one is named.
    """
    bc = points.sparkSession.sparkContext.broadcast(np.array(centers, dtype=np.float64))
    src = points.select("point_id", "features", (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("w"))
    if mode == "race":
        src = src.withColumn("u", uniform(seed, F.lit(round_no), F.col("point_id")))
    else:
        src = src.withColumn("u", F.lit(0.0))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cs = bc.value
        best = None
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["features"].to_numpy())
            ids = pdf["point_id"].to_numpy()
            d = np.min(np.vstack([_seq_sq_dist(x, c) for c in cs]), axis=0)
            if mode == "far":
                key = -np.round(d, 9)
                ok = np.ones(len(d), dtype=bool)
            else:
                ok = d > 0
                key = np.where(ok, -np.log(pdf["u"].to_numpy()) / np.where(ok, d * pdf["w"].to_numpy(), 1.0), np.inf)
            if not ok.any():
                continue
            idx = np.flatnonzero(ok)
            i = idx[np.lexsort((ids[idx], key[idx]))[0]]
            cand = (float(key[i]), int(ids[i]), float(d[i]), x[i].tolist())
            if best is None or cand[:2] < best[:2]:
                best = cand
        if best is not None:
            yield pd.DataFrame({"key": [best[0]], "point_id": [best[1]], "d": [best[2]],
                                "features": [best[3]]})

    rows = src.mapInPandas(run, "key double, point_id long, d double, features array<double>").collect()
    if not rows:
        return None
    r = min(rows, key=lambda r: (r["key"], r["point_id"]))
    return {"point_id": r["point_id"], "d": r["d"], "features": list(r["features"])}


def _pick(df: DataFrame, order: list[Column]) -> dict | None:
    row = df.orderBy(*order).limit(1).collect()
    return row[0].asDict() if row else None


def kcenter(points: DataFrame, k: int = 10, first: int | None = None) -> list[dict]:
    """Farthest-first traversal; returns ``[{center_no, point_id, chosen_dist, features}]``.

    The first center is ``first`` or the lowest point id.  Each next center is
    the point farthest from the chosen ones, ties (after rounding to 9
    decimals) to the lowest id.  Stops early once every distance is 0.
    """
    if first is None:
        start = _pick(points.select("point_id", "features"), [F.col("point_id")])
    else:
        start = _pick(points.where(F.col("point_id") == F.lit(first))
                      .select("point_id", "features"), [F.col("point_id")])
    if start is None:
        return []
    chosen = [{"center_no": 1, "point_id": start["point_id"], "chosen_dist": None,
               "features": list(start["features"])}]
    while len(chosen) < k:
        nxt = _round_best(points, [c["features"] for c in chosen], "far", len(chosen), 0)
        if nxt is None or nxt["d"] <= 0.0:
            break
        chosen.append({"center_no": len(chosen) + 1, "point_id": nxt["point_id"],
                       "chosen_dist": nxt["d"], "features": nxt["features"]})
    return chosen


def kmeanspp(points: DataFrame, k: int = 10, seed: int = 42, weight: str | None = None) -> list[dict]:
    """k-means++ seeding; returns ``[{center_no, point_id, chosen_dist, features}]``.

    The first center is the point with the lowest seeded uniform draw.  Round
    ``i`` draws the point minimizing ``-ln(u_i) / d``, where ``u_i`` is a seeded
    draw of ``(seed, i, point_id)`` and ``d`` its squared distance to the
    chosen centers: an exponential race that picks each point with
    probability ``d / sum(d)``.  Points at distance 0 never win, so no two
    identical vectors become centers; seeding stops when all are at 0.
    With a column ``weight`` (positive), a point counts as so many.
    """
    u0 = uniform(seed, F.lit(0), F.col("point_id"))
    if weight:
        u0 = -F.log(u0) / F.col(weight)
    start = _pick(points.select("point_id", "features", u0.alias("u")),
                  [F.col("u"), F.col("point_id")])
    if start is None:
        return []
    chosen = [{"center_no": 1, "point_id": start["point_id"], "chosen_dist": None,
               "features": list(start["features"])}]
    while len(chosen) < k:
        nxt = _round_best(points, [c["features"] for c in chosen], "race", len(chosen), seed, weight)
        if nxt is None:
            break
        chosen.append({"center_no": len(chosen) + 1, "point_id": nxt["point_id"],
                       "chosen_dist": nxt["d"], "features": nxt["features"]})
    return chosen


def _cluster_sums(points: DataFrame, centers: np.ndarray) -> np.ndarray:
    """Per center a row of its points' number, summed distance and summed coordinates.

    Each task adds up its own points, and Spark adds up the tasks, so the
    driver gets one number per center and coordinate.
    """
    bc = points.sparkSession.sparkContext.broadcast(centers)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(bc.value), bc.value.shape[1] + 2))
        for pdf in batches:
            if len(pdf):
                x = np.vstack(pdf["features"].to_numpy())
                d = np.column_stack([_seq_sq_dist(x, c) for c in bc.value])
                own = np.round(d, 9).argmin(axis=1)
                np.add.at(total, own, np.column_stack([np.ones(len(x)), d[np.arange(len(x)), own], x]))
        yield pd.DataFrame({"center": np.arange(len(total)), "sums": total.tolist()})

    rows = (points.select("features").mapInPandas(run, "center int, sums array<double>")
            .select("center", F.posexplode("sums").alias("place", "part"))
            .groupBy("center", "place").agg(F.sum("part").alias("total")).collect())
    out = np.zeros((len(centers), centers.shape[1] + 2))
    for r in rows:
        out[r["center"], r["place"]] = r["total"]
    return out


def kmeans(points: DataFrame, centers: list[list[float]], tolerance: float = 1e-4) -> list[list[float]]:
    """Move ``centers`` to the means of their nearest points until that no longer helps.

    Ties go to the earlier center; a center without points stays.  The result
    are the first centers whose mean squared distance another round would
    lower by no more than ``tolerance`` of itself.
    """
    now, before, held = np.array(centers, dtype=np.float64), None, np.inf
    while len(now):
        sums = _cluster_sums(points, now)
        objective = sums[:, 1].sum() / max(1.0, sums[:, 0].sum())
        if before is not None and held - objective <= tolerance * held:
            return before.tolist()
        before, held = now, objective
        now = np.where(sums[:, :1] > 0, sums[:, 2:] / np.maximum(sums[:, :1], 1), now)
    return []


def centers_frame(points: DataFrame, chosen: list[dict]) -> DataFrame:
    """``(center_no, point_id, chosen_dist)`` of a seeding, read back from the points.

    The rows are the chosen points themselves (selected by id), so the
    result stays a plan over the point table.
    """
    numbers = {c["point_id"]: (c["center_no"], c["chosen_dist"]) for c in chosen}
    if not numbers:
        return points.where(F.lit(False)).select(
            F.lit(None).cast("int").alias("center_no"), "point_id",
            F.lit(None).cast("double").alias("chosen_dist"))
    no_map = F.create_map(*[x for pid, (no, _) in numbers.items()
                            for x in (F.lit(pid).cast("bigint"), F.lit(no))])
    dist_map = F.create_map(*[x for pid, (_, dd) in numbers.items()
                              for x in (F.lit(pid).cast("bigint"), F.lit(dd).cast("double"))])
    return (points.where(F.col("point_id").isin(list(numbers)))
            .select(no_map[F.col("point_id")].cast("int").alias("center_no"), "point_id",
                    dist_map[F.col("point_id")].alias("chosen_dist")))
