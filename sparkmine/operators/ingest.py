"""Validation and upsert of raw ratings, and parsing of the film catalogue.

Ratings are kept in two layers.  ``versions`` holds every distinct good row
ever seen; ``clean`` is derived from it with one row per ``(user_id,
movie_id)``: the latest version (NULL ``ts`` oldest, equal ``ts`` to the higher
rating) and the number of versions.  Because ``versions`` is a set and
``clean`` is a pure aggregate of it, merging batches in any order, or the
same batch twice, gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RATING_SCALE = [x / 2 for x in range(1, 11)]  # 0.5, 1.0, ..., 5.0
RATING_REASONS = ("null_rating", "off_scale", "unknown_movie")


def rating_problem(rating: Column, known_movie: Column) -> Column:
    """The first reason a rating row is unusable, or NULL when it is usable."""
    return (F.when(rating.isNull(), F.lit("null_rating"))
            .when(~rating.isin(RATING_SCALE), F.lit("off_scale"))
            .when(~known_movie, F.lit("unknown_movie")))


def split_ratings(ratings: DataFrame, movies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, quarantine)``; every input row lands in exactly one of them.

    The catalogue's ids are joined as a distinct key set, so the join never
    multiplies rating rows; the planner broadcasts it when it is small.
    """
    ids = movies.select(F.col("movie_id").alias("_known_id")).distinct()
    tagged = (ratings.join(ids, ratings["movie_id"] == ids["_known_id"], "left")
              .withColumn("reason", rating_problem(F.col("rating"), F.col("_known_id").isNotNull()))
              .drop("_known_id"))
    cols = ["user_id", "movie_id", "rating", "ts"]
    good = tagged.where(F.col("reason").isNull()).select(*cols)
    bad = tagged.where(F.col("reason").isNotNull()).select(*cols, "reason")
    return good, bad


def merge_versions(existing: DataFrame | None, good: DataFrame) -> DataFrame:
    """The set union of stored versions and new good rows (exact repeats count once)."""
    cols = ["user_id", "movie_id", "rating", "ts"]
    rows = good.select(*cols) if existing is None else existing.select(*cols).unionByName(good.select(*cols))
    return rows.distinct()


def latest_ratings(versions: DataFrame) -> DataFrame:
    """One row per ``(user_id, movie_id)``: the winning version and the number of distinct versions.

    ``versions`` may hold exact repeats; they count once.  The winner is the
    maximum of ``(ts is not null, ts, rating)``.  Both aggregates are keyed by
    the pair, so the plan has a single shuffle on ``(user_id, movie_id)``, with
    partial aggregation before it.
    """
    key = F.struct(F.col("ts").isNotNull().alias("has_ts"), F.coalesce("ts", F.lit(0)).alias("t"),
                   F.col("rating").alias("r"), F.col("ts").alias("ts"))
    return (versions.groupBy("user_id", "movie_id")
            .agg(F.max(key).alias("w"),
                 F.count_distinct(F.struct("rating", "ts")).alias("n_versions"))
            .select("user_id", "movie_id", F.col("w.r").alias("rating"), F.col("w.ts").alias("ts"),
                    "n_versions"))


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def clean_catalogue(movies: DataFrame) -> DataFrame:
    """``(movie_id, title, year, tags, canonical_id)`` for every catalogue row.

    ``canonical_id`` is the lowest id sharing the exact trimmed title, found
    with an aggregate per title joined back (a repeated title is a skewed key;
    the aggregate side holds one row per title).
    """
    title = _trim(F.col("title"))
    year = F.regexp_extract(title, r"\((\d{4})\)$", 1)
    parts = F.transform(F.split(F.col("genres"), r"\|"), lambda p: _trim(p))
    tags = F.array_sort(F.array_distinct(F.filter(parts, lambda p: p != F.lit(""))))
    base = movies.select("movie_id", title.alias("title"),
                         F.when(year != "", year.cast("int")).alias("year"),
                         F.when(F.col("genres").isNotNull(), tags).alias("tags"))
    canon = base.groupBy("title").agg(F.min("movie_id").alias("canonical_id"))
    return base.join(canon, "title", "left").select("movie_id", "title", "year", "tags", "canonical_id")


def genre_tags(genres: Column, trim: bool = True) -> Column:
    """Tags of a genres string split at ``|``, empty parts dropped.

    With ``trim`` parts are trimmed, kept once and sorted by UTF-8 bytes (the
    explanation form); without it they are kept as written (the multi-hot form).
    """
    parts = F.split(genres, r"\|")
    if trim:
        parts = F.transform(parts, lambda p: _trim(p))
        return F.array_sort(F.array_distinct(F.filter(parts, lambda p: p != F.lit(""))))
    return F.array_distinct(F.filter(parts, lambda p: p != F.lit("")))
