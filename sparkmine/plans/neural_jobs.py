"""The neural rating model: training and held-out evaluation, and feature attributions."""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.functions.hashing import uniform
from sparkmine.operators import neural as N
from sparkmine.operators.factorization import holdout_split
from sparkmine.operators.recommend import multi_hot
from sparkmine.plans.rec_jobs import clean_ratings
from sparkmine.session import scratch_path
from sparkmine.sources.sinks import write_table
from sparkmine.sources.tables import read_table

DEFAULT_SEED = 42


def prepare(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED, val_share: float = 0.2):
    """``(rows, vocab)``: every clean rating with ``xu``, ``xi``, ``is_test`` and ``is_val``."""
    split = holdout_split(clean_ratings(spark, base_dir), seed)
    mh, vocab = multi_hot(read_table(spark, base_dir, "movies"))
    item_vec = mh.select("movie_id", F.transform("multi_hot", lambda x: x.cast("double")).alias("xi"))
    train = split.where(~F.col("is_test"))
    user_vec = N.user_inputs(train, item_vec)
    rows = (N.features_frame(split, item_vec, user_vec)
            .join(split.select("user_id", "movie_id", "is_test"), ["user_id", "movie_id"])
            .withColumn("is_val", ~F.col("is_test")
                        & (uniform(seed, F.lit("val"), F.col("user_id"), F.col("movie_id")) < val_share)))
    return rows, vocab


def train_model(rows: DataFrame, n_in: int, width: int = 32, epochs: int = 10, batch_size: int = 32,
                lr: float = 0.005, seed: int = DEFAULT_SEED, shard_rows: int = 50_000):
    """Train on the non-test, non-validation rows; returns ``(weights, shapes, val_loss)``.

    The rows are split by their ids into shards of about ``shard_rows``, one
    per task, so the model depends on the data and not on the cluster.
    """
    chosen = rows.where(~F.col("is_test") & ~F.col("is_val")).select("user_id", "movie_id", "rating", "xu", "xi")
    shards = max(1, -(-chosen.count() // shard_rows))
    fit = (chosen.repartition(shards, "user_id", "movie_id").sortWithinPartitions("user_id", "movie_id")
           .persist(StorageLevel.MEMORY_AND_DISK))
    mean = fit.agg(F.avg("rating")).first()[0] or 0.0
    shapes = N.Shapes(n_in, width)
    w = N.init_weights(shapes, seed, mean)
    state = N.Adam(w, np.zeros_like(w), np.zeros_like(w))
    for epoch in range(epochs):
        state = N.train_epoch(fit, state, shapes, epoch, seed, batch_size, lr)
    w = state.weights
    val = N.predict(rows.where(F.col("is_val")).select("user_id", "movie_id", "rating", "xu", "xi"), w, shapes)
    val_loss = val.agg(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).first()[0]
    fit.unpersist()
    return w, shapes, val_loss


def neural_rating_job(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED, epochs: int = 10,
                      width: int = 32, batch_size: int = 32, lr: float = 0.005,
                      output_dir: str | None = None) -> DataFrame:
    """Train the two-branch model; write weights and test predictions; report RMSE against the mean."""
    rows, vocab = prepare(spark, base_dir, seed)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    w, shapes, val_loss = train_model(rows, len(vocab), width, epochs, batch_size, lr, seed)
    out = output_dir or scratch_path(spark, "neural")
    layout = [(name, int(s.start), [float(x) for x in w[s]]) for name, s in shapes.slices.items()]
    spark.createDataFrame(layout, "layer string, offset int, weights array<double>").write.mode(
        "overwrite").parquet(f"{out}/weights")
    test = rows.where(F.col("is_test")).select("user_id", "movie_id", "rating", "xu", "xi")
    write_table(N.predict(test, w, shapes).select("user_id", "movie_id", "rating", "prediction"),
                f"{out}/test_predictions")
    pred = spark.read.parquet(f"{out}/test_predictions")
    train = rows.where(~F.col("is_test"))
    mean = train.agg(F.avg("rating")).scalar()
    return pred.agg(
        train.agg(F.count(F.lit(1))).scalar().alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        F.lit(float(val_loss) if val_loss is not None else None).cast("double").alias("val_loss"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("test_rmse"),
        F.sqrt(F.avg(F.pow(F.col("rating") - mean, 2))).alias("baseline_rmse"))


def _seeded_first(df: DataFrame, seed: int, tag: str, n: int) -> DataFrame:
    key = uniform(seed, F.lit(tag), F.col("user_id"), F.col("movie_id"))
    return df.withColumn("_k", key).orderBy("_k", "user_id", "movie_id").limit(n).drop("_k")


def feature_attributions(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED, background: int = 100,
                         explained: int | None = 10, epochs: int = 10, width: int = 32, batch_size: int = 32,
                         lr: float = 0.005, output_dir: str | None = None) -> DataFrame:
    """Contribution ``phi`` of every feature to the model's prediction for each explained rating.

    ``explained`` seeded test rows are explained (all test rows when None);
    the background is ``background`` seeded training rows.
    """
    rows, vocab = prepare(spark, base_dir, seed)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    w, shapes, _ = train_model(rows, len(vocab), width, epochs, batch_size, lr, seed)
    bg_rows = _seeded_first(rows.where(~F.col("is_test")), seed, "background", background).collect()
    bg = np.array([list(r["xu"]) + list(r["xi"]) for r in bg_rows], dtype=np.float64)
    test = rows.where(F.col("is_test"))
    target = test if explained is None else _seeded_first(test, seed, "explain", explained)
    features = [f"user:{t}" for t in vocab] + [f"item:{t}" for t in vocab]
    phi = N.attributions(target.select("user_id", "movie_id", "xu", "xi"), bg, w, shapes, features,
                         ["user_id", "movie_id"])
    out = output_dir or scratch_path(spark, "attribution")
    write_table(phi, f"{out}/contributions")
    rows.unpersist()
    return spark.read.parquet(f"{out}/contributions")


def attribution_job(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED, background: int = 100,
                    explained: int | None = 10, epochs: int = 10, width: int = 32, batch_size: int = 32,
                    lr: float = 0.005, output_dir: str | None = None) -> DataFrame:
    """Features ranked by the mean absolute value of their contributions (see ``feature_attributions``)."""
    out = output_dir or scratch_path(spark, "attribution")
    contrib = feature_attributions(spark, base_dir, seed, background, explained, epochs, width, batch_size, lr, out)
    summary = contrib.groupBy("feature").agg(F.avg(F.abs("phi")).alias("mean_abs"))
    ranked = summary.select("feature", "mean_abs", F.row_number().over(
        Window.orderBy(F.col("mean_abs").desc(), "feature"))
        .cast("int").alias("rank"))
    write_table(ranked, f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")
