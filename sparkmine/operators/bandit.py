"""Training rows for a bandit recommender: what was known at a request, and what the user rated next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _liked_tags(versions: DataFrame, requests: DataFrame, tags: DataFrame, like_threshold: float) -> DataFrame:
    """``(request_id, liked_tags)`` for requests at whose time the user liked a film with a tag.

    Per user and tag, the films liked at any time are counted along the
    time line, which leaves a few spans in which the tag is liked at all.
    Requests are joined with these spans, not with the user's ratings.
    """
    liked = versions.where(F.col("rating") >= like_threshold).join(tags, "movie_id")
    steps = (liked.select("user_id", "tag", "t", F.lit(1).alias("step"))
             .union(liked.where("until is not null").select("user_id", "tag", "until", F.lit(-1)))
             .groupBy("user_id", "tag", "t").agg(F.sum("step").alias("step")))
    line = Window.partitionBy("user_id", "tag").orderBy("t")
    turns = (steps.withColumn("on", F.sum("step").over(line) > 0)
             .withColumn("was", F.lag("on", 1, False).over(line)).where("on <> was"))
    spans = turns.withColumn("end", F.lead("t").over(line)).where("on").select("user_id", "tag", F.col("t").alias("start"), "end")
    return (requests.join(spans, "user_id").where("start <= t and (end is null or t < end)")
            .groupBy("request_id").agg(F.array_sort(F.collect_set("tag")).alias("liked_tags")))


def training_rows(requests: DataFrame, ratings: DataFrame, tags: DataFrame, like_threshold: float = 4.0) -> DataFrame:
    """State, action and reward of every serve request.

    ``ratings`` are all valid ratings with a time, superseded ones included;
    ``tags`` is ``(movie_id, tag)``.  A rating at or before the request belongs
    to the state, in which each film counts by its latest rating; the first
    later one is the action and its reward.  Requests and ratings are sorted
    into one time line per user, so running sums replace a join of every
    request with every rating of its user.
    """
    film = Window.partitionBy("user_id", "movie_id").orderBy("t")
    versions = (ratings.where("ts is not null").groupBy("user_id", "movie_id", (F.col("ts") * 1_000_000).alias("t"))
                .agg(F.max("rating").alias("rating"))
                .withColumn("before", F.lag("rating").over(film)).withColumn("until", F.lead("t").over(film)))
    asked = requests.select("request_id", "user_id", F.unix_micros("requested_at").alias("t"))
    events = (versions.select("user_id", "t", "movie_id", "rating", F.col("before").isNull().cast("long").alias("films"),
                              (F.col("rating") - F.coalesce("before", F.lit(0.0))).alias("change"))
              .unionByName(asked, allowMissingColumns=True).withColumn("asks", F.col("request_id").isNotNull()))
    onward = Window.partitionBy("user_id").orderBy("t", "asks").rowsBetween(Window.unboundedPreceding, 0)
    back = (Window.partitionBy("user_id").orderBy(F.desc("t"), F.desc("asks"), F.desc("movie_id"))
            .rowsBetween(Window.unboundedPreceding, 0))
    rated = F.when(~F.col("asks"), F.struct("movie_id", "rating"))
    rows = (events.withColumn("n_films", F.coalesce(F.sum("films").over(onward), F.lit(0)))
            .withColumn("total", F.sum("change").over(onward))
            .withColumn("next", F.last(rated, ignorenulls=True).over(back)).where("asks"))
    return (rows.join(_liked_tags(versions, asked, tags, like_threshold), "request_id", "left")
            .select("request_id", "user_id", "n_films", F.when(F.col("n_films") > 0, F.col("total") / F.col("n_films")).alias("mean_rating"),
                    F.coalesce("liked_tags", F.array().cast("array<string>")).alias("liked_tags"),
                    F.col("next.movie_id").alias("next_movie_id"), F.col("next.rating").alias("next_rating")))
