"""A spam filter for messages described by numbers, scored by models that have not seen them."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_folds(messages: DataFrame, folds: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` from 1, drawn by the ``inputs`` alone, so that copies share a fold."""
    plain = F.transform("inputs", lambda x: F.when(x == 0, 0.0).otherwise(x))
    return messages.withColumn("fold", (F.pmod(F.xxhash64(F.lit(seed), plain), F.lit(folds)) + 1).cast("int"))


def _vectors(messages: DataFrame) -> DataFrame:
    """Frequencies and run lengths spread over many sizes; their logarithms suit a linear model."""
    return messages.withColumn("vector", array_to_vector(F.transform(
        "inputs", lambda x: F.when(x == 0, 0.0).otherwise(F.signum(x) * F.log1p(F.abs(x))))))


def train_filter(messages: DataFrame, strength: float = 0.003) -> LogisticRegressionModel | None:
    """Logistic regression of ``is_spam`` on ``inputs``; None without messages."""
    if messages.isEmpty():
        return None
    labelled = _vectors(messages).withColumn("label", F.col("is_spam").cast("double"))
    return LogisticRegression(featuresCol="vector", regParam=strength).fit(labelled)


def spam_probability(model: LogisticRegressionModel | None, messages: DataFrame) -> DataFrame:
    """``messages`` with ``probability``, the predicted chance of spam; one half without a model."""
    if model is None:
        return messages.withColumn("probability", F.lit(0.5))
    scored = model.transform(_vectors(messages))
    return scored.select(*messages.columns, vector_to_array("probability")[1].alias("probability"))


def held_out_scores(messages: DataFrame) -> DataFrame:
    """Every message scored by a model trained on the other folds only."""
    folds = sorted(r["fold"] for r in messages.select("fold").distinct().collect())
    scored = [spam_probability(train_filter(messages.where(F.col("fold") != k)), messages.where(F.col("fold") == k)) for k in folds]
    return reduce(DataFrame.union, scored) if scored else messages.withColumn("probability", F.lit(0.5))
