import math

import numpy as np
from pyspark.sql import types as T

from sparkmine.operators import clustering as C
from sparkmine.plans import cluster_jobs

SCHEMA = T.StructType([T.StructField("point_id", T.LongType()),
                       T.StructField("features", T.ArrayType(T.DoubleType()))])


def _points(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(1, 61):
        rows.append((i, [float(x) for x in rng.integers(0, 20, size=3)]))
    # repeated vectors under new ids
    rows.append((61, rows[0][1]))
    rows.append((62, rows[5][1]))
    return spark.createDataFrame(rows, SCHEMA), {pid: np.array(v) for pid, v in rows}


def _brute_kcenter(vecs, k, first):
    ids = sorted(vecs)
    chosen = [first]
    dists = []
    while len(chosen) < k:
        best = None
        for i in ids:
            d = min(float(np.sum((vecs[i] - vecs[c]) ** 2)) for c in chosen)
            key = (-round(d, 9), i)
            if best is None or key < best[0]:
                best = (key, i, d)
        if best[2] == 0:
            break
        chosen.append(best[1])
        dists.append(best[2])
    return chosen, dists


def test_split_points_reasons(spark):
    # made-up rows covering each defect
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]),
            (6, [float("inf"), 0.0]), (7, [1.0, 2.0])]
    df = spark.createDataFrame(rows, SCHEMA)
    clean, bad = C.split_points(df, width=2)
    assert sorted(r.point_id for r in clean.collect()) == [1, 7]
    reasons = {r.point_id: r.reason for r in bad.collect()}
    assert reasons == {2: "null_features", 3: "bad_width", 4: "bad_value", 5: "bad_value",
                       6: "bad_value"}


def test_kcenter_matches_brute_force(spark):
    df, vecs = _points(spark)
    got = C.kcenter(df, 8)
    want_ids, want_d = _brute_kcenter(vecs, 8, 1)
    assert [c["point_id"] for c in got] == want_ids
    assert all(math.isclose(a["chosen_dist"], b, rel_tol=1e-12) for a, b in zip(got[1:], want_d))
    assert all(a >= b for a, b in zip(want_d, want_d[1:]))


def test_assign_and_objective(spark):
    df, vecs = _points(spark)
    centers = [3, 10, 61, 1]
    cs = C.center_vectors(df, centers)
    got = {r.point_id: (r.center_id, r.dist) for r in C.assign(df, cs).collect()}
    total = 0.0
    for pid, v in vecs.items():
        best = min((round(float(np.sum((v - vecs[c]) ** 2)), 9), c) for c in sorted(set(centers)))
        assert got[pid][0] == best[1]
        assert math.isclose(got[pid][1], best[0], abs_tol=1e-9)
        total += best[0]
    # point 61 repeats point 1's vector, so it goes to center 1
    assert got[61] == (1, 0.0)
    obj = C.objective(df, cs).collect()[0]
    assert obj.k == 4 and obj.n == len(vecs)
    assert math.isclose(obj.objective, total / len(vecs), rel_tol=1e-12)


def test_kmeanspp_laws(spark):
    df, vecs = _points(spark)
    a = C.kmeanspp(df, 10, seed=5)
    b = C.kmeanspp(df.repartition(3), 10, seed=5)
    assert [c["point_id"] for c in a] == [c["point_id"] for c in b]
    assert a[0]["chosen_dist"] is None
    assert all(c["chosen_dist"] > 0 for c in a[1:])
    seen = {tuple(vecs[c["point_id"]]) for c in a}
    assert len(seen) == len(a) == 10


def test_kmeanspp_stops_when_all_points_are_centers(spark):
    rows = [(1, [0.0]), (2, [0.0]), (3, [1.0])]
    df = spark.createDataFrame(rows, SCHEMA)
    got = C.kmeanspp(df, 5, seed=1)
    assert len(got) == 2


def test_comparison_job_objective_matches_centers(spark, sf001):
    res = cluster_jobs.clustering_comparison_job(spark, sf001, k=3, coreset_size=6).collect()
    assert sorted({r.method for r in res}) == ["coreset", "kmeanspp"]
    pts = cluster_jobs.clean_points(spark, sf001)
    for method in ("coreset", "kmeanspp"):
        ids = [r.point_id for r in res if r.method == method]
        assert len(ids) == 3
        want = C.objective(pts, C.center_vectors(pts, ids)).collect()[0].objective
        assert all(math.isclose(r.objective, want, rel_tol=1e-12) for r in res if r.method == method)


def test_seedings_match_sql(spark, sf001):
    from tests.oracle import assert_same
    assert_same(cluster_jobs.kcenter(spark, sf001), cluster_jobs.KCENTER_SQL, sf001)
    assert_same(cluster_jobs.kmeanspp(spark, sf001), cluster_jobs.KMEANSPP_SQL, sf001)
    assert_same(cluster_jobs.clustering_comparison_job(spark, sf001), cluster_jobs.COMPARISON_SQL, sf001)


def test_kmeans_settles_at_the_means(spark):
    rng = np.random.default_rng(2)
    x = np.concatenate([rng.normal(m, 0.1, (40, 2)) for m in ((0, 0), (5, 5), (0, 5))])
    points = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "point_id long, features array<double>")
    centers = C.kmeans(points, [x[0].tolist(), x[45].tolist(), x[50].tolist(), [99.0, 99.0]])
    assert centers[3] == [99.0, 99.0]  # no point is near it

    def step(cs):
        d = ((x[:, None] - np.array(cs)) ** 2).sum(-1)
        return d.min(1).mean(), [x[d.argmin(1) == k].mean(0) if (d.argmin(1) == k).any() else c for k, c in enumerate(cs)]

    objective, moved = step(centers)
    assert objective - step(moved)[0] <= 1e-4 * objective < 1e-4 * step([x[0], x[45], x[50]])[0]
    assert C.kmeans(points.limit(0), []) == []


def test_kmeans_jobs_keep_their_laws(spark, sf001):
    clusters = cluster_jobs.kmeans_job(spark, sf001).orderBy("cluster_no").collect()
    points = cluster_jobs.clean_points(spark, sf001)
    assert [c.cluster_no for c in clusters] == list(range(1, len(clusters) + 1))
    found = C.objective(points, [(c.cluster_no, c.center) for c in clusters]).first()
    seeds = [(c["point_id"], c["features"]) for c in C.kmeanspp(points)]
    assert sum(c.n for c in clusters) == found.n
    assert math.isclose(sum(c.n * c.mean_dist for c in clusters if c.n) / found.n, found.objective, rel_tol=1e-9)
    assert found.objective <= C.objective(points, seeds).first().objective

    core = cluster_jobs.coreset_kmeans_objective(spark, sf001).collect()
    assert sum(r.weight for r in core) == found.n
    for place in ("weighted_no", "unweighted_no"):
        assert sorted(r[place] for r in core if r[place]) == list(range(1, 11))
    assert core == cluster_jobs.coreset_kmeans_objective(spark, sf001).collect()
