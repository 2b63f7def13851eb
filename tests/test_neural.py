import numpy as np
from pyspark.sql import Row

from sparkmine.operators import neural as N
from sparkmine.plans import neural_jobs


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    sh = N.Shapes(4, 5)
    w = rng.normal(size=sh.size)
    xu, xi = rng.random((6, 4)), rng.integers(0, 2, (6, 4)).astype(float)
    y = rng.random(6) * 5

    def loss(vec):
        pred, _ = N.forward(sh.unpack(vec), xu, xi)
        return float(np.mean((pred - y) ** 2))

    g = sh.pack(N.gradients(sh.unpack(w), xu, xi, y))
    eps = 1e-6
    for i in rng.choice(sh.size, 20, replace=False):
        d = np.zeros(sh.size)
        d[i] = eps
        assert abs((loss(w + d) - loss(w - d)) / (2 * eps) - g[i]) < 1e-5


def test_attributions_sum_to_prediction_minus_background_mean(spark):
    rng = np.random.default_rng(5)
    sh = N.Shapes(3, 4)
    w = rng.normal(size=sh.size)
    bg = rng.integers(0, 2, (7, 6)).astype(float)
    bg[0] = [1, 0, 1, 0, 1, 1]
    rows = [Row(user_id=i, movie_id=10 + i, xu=[float(x) for x in rng.random(3)],
                xi=[float(x) for x in rng.integers(0, 2, 3)]) for i in range(5)]
    # a row equal to a background row in every feature
    rows.append(Row(user_id=99, movie_id=99, xu=[1.0, 0.0, 1.0], xi=[0.0, 1.0, 1.0]))
    df = spark.createDataFrame(rows)
    feats = ["user:a", "user:b", "user:c", "item:a", "item:b", "item:c"]
    phi = N.attributions(df, bg, w, sh, feats, ["user_id", "movie_id"]).collect()
    p = sh.unpack(w)
    bg_pred, _ = N.forward(p, bg[:, :3], bg[:, 3:])
    for r in rows:
        pred, _ = N.forward(p, np.array([r.xu]), np.array([r.xi]))
        total = sum(x.phi for x in phi if x.user_id == r.user_id)
        assert abs(total - (pred[0] - bg_pred.mean())) < 1e-6
    assert len(phi) == len(rows) * len(feats)


def test_feature_equal_everywhere_contributes_zero(spark):
    rng = np.random.default_rng(8)
    sh = N.Shapes(2, 3)
    w = rng.normal(size=sh.size)
    bg = np.array([[1.0, 0.0, 0.0, 1.0], [1.0, 1.0, 0.0, 0.0]])
    df = spark.createDataFrame([Row(user_id=1, movie_id=2, xu=[1.0, 0.5], xi=[0.0, 1.0])])
    phi = {r.feature: r.phi for r in N.attributions(df, bg, w, sh, ["u0", "u1", "i0", "i1"],
                                                    ["user_id", "movie_id"]).collect()}
    assert phi["u0"] == 0.0 and phi["i0"] == 0.0


def test_model_beats_the_mean_and_does_not_depend_on_partitions(spark, sf001):
    rows, vocab = neural_jobs.prepare(spark, sf001)
    rows = rows.persist()
    trained = [neural_jobs.train_model(rows.repartition(n), len(vocab), epochs=2, shard_rows=4000)[0] for n in (3, 8)]
    assert np.array_equal(*trained)
    rows.unpersist()
    report = neural_jobs.neural_rating_job(spark, sf001).first()
    assert report.test_rmse <= 0.98 * report.baseline_rmse
