"""Films that many users like together, and the rules that follow."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.session import saved


def liked_together(ratings: DataFrame, like_threshold: float = 4.0, min_users: int = 10, min_percent: int = 2) -> DataFrame:
    """``(liked, movie_id, n, confidence, lift)``: one row per frequent set of films and film in it.

    A set is frequent if ``min_users`` users and ``min_percent`` % of all who like
    any film like the whole of it.  ``liked`` holds the set's other films, ``n``
    its users, ``confidence`` the share of those who like the others, and ``lift``
    compares that with the share of all users who like the film.  Sets of any size
    come from Spark's parallel FP-growth, which deals the films over the tasks.
    """
    films = saved(ratings.where(F.col("rating") >= like_threshold).groupBy("user_id")
                  .agg(F.collect_set("movie_id").alias("items")).select("items"), "liked")
    users = films.count()
    least = max(min_users, -(-users * min_percent // 100))
    if users < least or not users:
        return ratings.sparkSession.createDataFrame([], "liked array<bigint>, movie_id bigint, n bigint, confidence double, lift double")
    # Half a user less than the bound, so that rounding of the share cannot move it.
    sets = saved(FPGrowth(minSupport=(least - 0.5) / users, minConfidence=1.0).fit(films).freqItemsets
                 .select(F.array_sort("items").alias("items"), F.col("freq").alias("n")), "sets")
    rules = (sets.where(F.size("items") > 1).select("items", "n", F.explode("items").alias("movie_id"))
             .select(F.array_remove("items", F.col("movie_id")).alias("liked"), "movie_id", "n"))
    alone = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("movie_id"), F.col("n").alias("fans"))
    return (rules.join(sets.toDF("liked", "others"), "liked").join(alone, "movie_id")
            .select("liked", "movie_id", "n", (F.col("n") / F.col("others")).alias("confidence"),
                    (F.col("n") / F.col("others") / (F.col("fans") / F.lit(users))).alias("lift")))
