"""Content-based and neighbourhood recommenders, explanations, multi-hot tags and a bandit policy.

Inputs are the clean ratings ``(user_id, movie_id, rating)`` (one per pair)
and the raw catalogue ``(movie_id, title, genres)``.  Every top-k breaks ties
by id after rounding scores, and every random step is a seeded hash of ids,
so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.functions.hashing import uniform
from sparkmine.functions.stopwords import SPARK_ENGLISH_STOP_WORDS
from sparkmine.operators.ingest import genre_tags
from sparkmine.operators.similarity import cosine_neighbors, top_k_dense
from sparkmine.operators.tfidf import tfidf
from sparkmine.operators.util import top_k_per_group


def genre_terms(genres, stop_words: list[str] | None = None):
    """Genre words: ``|`` as a space, lower case, runs of 2+ letters, digits or ``_``, stop words out."""
    stop = SPARK_ENGLISH_STOP_WORDS if stop_words is None else stop_words
    text = F.lower(F.regexp_replace(genres, r"\|", " "))
    toks = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}_]{2,}"), 0)
    return F.filter(toks, lambda t: ~F.array_contains(F.lit(stop), t))


def item_tfidf(movies: DataFrame) -> DataFrame:
    """``(movie_id, term, weight)``: unit-length genre TF-IDF with smoothed idf plus one."""
    vec = tfidf(movies, "movie_id", genre_terms(F.col("genres")), scheme="smooth_plus_one")
    return vec.select("movie_id", "term", "weight")


def user_profiles(ratings: DataFrame, item_vectors: DataFrame) -> DataFrame:
    """``(user_id, term, weight)``: sum of rating x item weight over the user's rating total."""
    total = ratings.groupBy("user_id").agg(F.sum("rating").alias("total"))
    num = (ratings.join(item_vectors, "movie_id")
           .groupBy("user_id", "term").agg(F.sum(F.col("rating") * F.col("weight")).alias("s")))
    return (num.join(total, "user_id").where(F.col("s") != 0)
            .select("user_id", "term", (F.col("s") / F.col("total")).alias("weight")))


def similar_items(movies: DataFrame, item_vectors: DataFrame, title: str, top_n: int = 5) -> DataFrame:
    """``(rank, movie_id, title, genres, cosine)`` of the films closest to the named one.

    The target id enters as a scalar subquery; the other films are ranked by
    a global top-n (per-partition top-n, then one merge).
    """
    trimmed = F.regexp_replace(F.col("title"), r"^\s+|\s+$", "")
    target = movies.where(trimmed == F.lit(title.strip())).agg(F.min("movie_id")).scalar()
    tv = item_vectors.where(F.col("movie_id") == target).select("term", F.col("weight").alias("tw"))
    dots = (item_vectors.join(tv, "term")
            .groupBy("movie_id").agg(F.sum(F.col("weight") * F.col("tw")).alias("cosine")))
    scored = (movies.where(F.col("movie_id") != target)
              .join(dots, "movie_id", "left")
              .select("movie_id", "title", "genres", F.coalesce("cosine", F.lit(0.0)).alias("cosine")))
    order = [F.round("cosine", 9).desc(), F.col("movie_id")]
    top = scored.orderBy(*order).limit(top_n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "movie_id", "title", "genres", "cosine")


def dense_vectors(sparse: DataFrame, id_col: str, vocabulary: list[str]) -> DataFrame:
    """``(id, vec)``: term weights laid out over a fixed vocabulary, 0 for absent terms."""
    pos = F.create_map(*[x for i, t in enumerate(vocabulary) for x in (F.lit(t), F.lit(i))])
    packed = (sparse.groupBy(id_col)
              .agg(F.map_from_entries(F.collect_list(F.struct(pos[F.col("term")], "weight"))).alias("m")))
    return packed.select(F.col(id_col), F.transform(
        F.sequence(F.lit(0), F.lit(len(vocabulary) - 1)),
        lambda i: F.coalesce(F.col("m")[i], F.lit(0.0))).alias("vec"))


def content_inputs(ratings: DataFrame, movies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(user vectors, item vectors)``, dense over the genre vocabulary.

    Every film is an item (films without terms get a zero vector and score 0)
    and every rating user has a profile (zero when the profile is empty).
    """
    items = item_tfidf(movies)
    profiles = user_profiles(ratings, items)
    vocab = sorted(r["term"] for r in items.select("term").distinct().collect())
    zero = F.array_repeat(F.lit(0.0), len(vocab))
    all_items = (movies.select("movie_id").join(dense_vectors(items, "movie_id", vocab), "movie_id", "left")
                 .select("movie_id", F.coalesce("vec", zero).alias("vec")))
    user_vec = (ratings.select("user_id").distinct()
                .join(dense_vectors(profiles, "user_id", vocab), "user_id", "left")
                .select("user_id", F.coalesce("vec", zero).alias("vec")))
    return user_vec, all_items


def content_recommendations(ratings: DataFrame, movies: DataFrame, top_n: int = 5) -> DataFrame:
    """``(user_id, rank, movie_id, title, score)``: films closest by cosine to each user's profile.

    Profiles and item vectors are laid out densely over the genre vocabulary
    (a few dozen words; its size is checked where the item matrix is
    broadcast) and scored with NumPy per slice of users.  Rated films stay
    eligible.
    """
    user_vec, all_items = content_inputs(ratings, movies)
    top = top_k_dense(user_vec, all_items, top_n, cosine=True)
    return (top.join(movies.select("movie_id", "title"), "movie_id", "left")
            .select("user_id", "rank", "movie_id", "title", "score"))


def hybrid_recommendations(ratings: DataFrame, movies: DataFrame, cf_scores: DataFrame,
                           alpha: float = 0.5, cf_scale: float = 1.0, top_n: int = 5) -> DataFrame:
    """``(user_id, rank, movie_id, content, cf, hybrid)`` over the user's unrated films.

    ``hybrid = alpha * content + (1 - alpha) * cf / cf_scale``, a missing cf
    counting 0.  Each user's cf scores travel with the user's row (at most
    one per film), so the blend is computed next to the content cosine.
    """
    user_vec, all_items = content_inputs(ratings, movies)
    rated = ratings.groupBy("user_id").agg(F.collect_list("movie_id").alias("exclude"))
    cf = cf_scores.groupBy("user_id").agg(F.collect_list("movie_id").alias("extra_ids"),
                                          F.collect_list("score").alias("extra_vals"))
    users = user_vec.join(rated, "user_id", "left").join(cf, "user_id", "left")
    top = top_k_dense(users, all_items, top_n, cosine=True, alpha=alpha, cf_scale=cf_scale)
    return top.select("user_id", "rank", "movie_id", "content",
                      F.coalesce("cf", F.lit(0.0)).alias("cf"), F.col("score").alias("hybrid"))


def explain_content(recs: DataFrame, ratings: DataFrame, movies: DataFrame,
                    like_threshold: float = 4.0) -> DataFrame:
    """Each recommendation with the film's tags, the tags shared with films the user liked, and a sentence."""
    tags = movies.select("movie_id", genre_tags(F.col("genres")).alias("tags"))
    liked = (ratings.where(F.col("rating") >= like_threshold).join(tags, "movie_id")
             .select("user_id", F.explode("tags").alias("tag")).distinct()
             .groupBy("user_id").agg(F.collect_set("tag").alias("liked")))
    j = (recs.join(tags, "movie_id", "left").join(liked, "user_id", "left")
         .withColumn("tags", F.coalesce("tags", F.array().cast("array<string>")))
         .withColumn("shared_tags", F.array_sort(F.array_intersect(
             "tags", F.coalesce("liked", F.array().cast("array<string>"))))))
    sentence = (F.when(F.size("shared_tags") > 0,
                       F.concat(F.lit("Recommended because you liked films tagged "),
                                F.array_join("shared_tags", ", "), F.lit(".")))
                .when(F.size("tags") > 0,
                      F.concat(F.lit("Recommended for its tags "), F.array_join("tags", ", "), F.lit(".")))
                .otherwise(F.lit("Recommended as close to your profile; the film has no tags.")))
    return j.select("user_id", "rank", "movie_id", "tags", "shared_tags", sentence.alias("explanation"))


def user_neighbors(ratings: DataFrame, k: int = 10, block_size: int | None = None) -> DataFrame:
    """``(user_id, rank, neighbor_id, sim)`` by cosine of raw rating rows."""
    return cosine_neighbors(ratings, "user_id", "movie_id", "rating", k, block_size)


def item_neighbors(ratings: DataFrame, k: int = 10, block_size: int | None = None) -> DataFrame:
    """``(movie_id, rank, neighbor_id, sim)`` by cosine of rating columns."""
    return cosine_neighbors(ratings, "movie_id", "user_id", "rating", k, block_size)


def _weighted_ratings(near: DataFrame, own: DataFrame, sim: str) -> DataFrame:
    """``(user_id, movie_id, rating, num, den, contributors)`` of every film that a user rated or has evidence on.

    Each row of ``near`` is a user with ``movie_ids``, an amount for each of
    these films and one ``factor`` for all; ``sim`` says which of ``amount``
    and ``factor`` is the similarity, the other is the rating.  ``own`` has
    the user's own ratings as ``amounts`` and no ``factor``.  The lists are
    spread out only after they have been dealt by user, so a shuffle carries
    two numbers per user, film and neighbour.
    """
    parts = int(near.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near, own = near.withColumn("own", F.lit(False)), own.withColumn("own", F.lit(True)).withColumn("factor", F.lit(None).cast("double"))
    rows = (near.unionByName(own).repartition(parts, "user_id")
            .select("user_id", "own", "factor", F.inline(F.arrays_zip("movie_ids", "amounts")))
            .withColumnsRenamed({"movie_ids": "movie_id", "amounts": "amount"}))
    weight = F.when(~F.col("own"), F.col(sim))
    return rows.groupBy("user_id", "movie_id").agg(
        F.max(F.when(F.col("own"), F.col("amount"))).alias("rating"),
        F.sum(F.col("factor") * F.col("amount")).alias("num"), F.sum(weight).alias("den"),
        F.count(weight).cast("int").alias("contributors"))


def _film_lists(rows: DataFrame, by: str, amount: str) -> DataFrame:
    """``(by, movie_ids, amounts)``: the films of each ``by`` and, in the same order, their amounts."""
    films = F.collect_list(F.struct("movie_id", F.col(amount).cast("double").alias("amount")))
    return (rows.groupBy(by).agg(films.alias("films"))
            .select(by, F.col("films.movie_id").alias("movie_ids"), F.col("films.amount").alias("amounts")))


def _evidence_of_users(ratings: DataFrame, neighbors: DataFrame) -> DataFrame:
    """``_weighted_ratings`` of the films that the user's neighbours rated."""
    own = _film_lists(ratings, "user_id", "rating")
    near = (neighbors.select("user_id", "neighbor_id", F.col("sim").cast("double").alias("factor"))
            .join(own.withColumnRenamed("user_id", "neighbor_id"), "neighbor_id").drop("neighbor_id"))
    return _weighted_ratings(near, own, "factor")


def _evidence_of_films(ratings: DataFrame, neighbors: DataFrame) -> DataFrame:
    """``_weighted_ratings`` of the films that have a neighbour among the user's films."""
    rated = ratings.select("user_id", F.col("movie_id").alias("neighbor_id"), F.col("rating").cast("double").alias("factor"))
    near = _film_lists(neighbors, "neighbor_id", "sim").join(rated, "neighbor_id").drop("neighbor_id")
    own = ratings.select("user_id", F.array("movie_id").alias("movie_ids"), F.array(F.col("rating").cast("double")).alias("amounts"))
    return _weighted_ratings(near, own, "amount")


def _predictions(evidence: DataFrame, neighbors: DataFrame, of: str, unrated: str) -> DataFrame:
    """Each known rating with its prediction; ``zero`` divides by all neighbours of ``of``, raters or not."""
    if unrated not in ("skip", "zero"):
        raise ValueError("unrated must be 'skip' or 'zero'")
    out = evidence.where(F.col("rating").isNotNull())
    if unrated == "zero":
        out = out.join(neighbors.groupBy(of).agg(F.sum("sim").alias("all_sim")), of, "left")
        pred = F.when(F.col("all_sim") > 0, F.coalesce("num", F.lit(0.0)) / F.col("all_sim")).otherwise(F.lit(0.0))
    else:
        pred = F.when(F.col("den") > 0, F.col("num") / F.col("den"))
    return out.select("user_id", "movie_id", "rating", pred.alias("prediction"), "contributors")


def _unrated_scores(evidence: DataFrame) -> DataFrame:
    return (evidence.where(F.col("rating").isNull())
            .select("user_id", "movie_id", (F.col("num") / F.col("den")).alias("score"), "contributors"))


def predict_user_cf(ratings: DataFrame, neighbors: DataFrame, unrated: str = "skip") -> DataFrame:
    """Each known rating predicted from the user's neighbours who rated the film."""
    return _predictions(_evidence_of_users(ratings, neighbors), neighbors, "user_id", unrated)


def predict_item_cf(ratings: DataFrame, neighbors: DataFrame, unrated: str = "skip") -> DataFrame:
    """Each known rating predicted from the user's ratings of the film's neighbours."""
    return _predictions(_evidence_of_films(ratings, neighbors), neighbors, "movie_id", unrated)


def user_cf_scores(ratings: DataFrame, neighbors: DataFrame) -> DataFrame:
    """``(user_id, movie_id, score, contributors)`` for films neighbours rated and the user did not."""
    return _unrated_scores(_evidence_of_users(ratings, neighbors))


def item_cf_scores(ratings: DataFrame, neighbors: DataFrame) -> DataFrame:
    """``(user_id, movie_id, score, contributors)`` for unrated films with a neighbour the user rated."""
    return _unrated_scores(_evidence_of_films(ratings, neighbors))


def rank_scores(scores: DataFrame, movies: DataFrame, top_n: int = 5, places: int = 9) -> DataFrame:
    """``(user_id, rank, movie_id, title, score)``: the best ``top_n`` scores per user."""
    top = top_k_per_group(scores, ["user_id"], [F.round("score", places).desc(), F.col("movie_id")], top_n)
    return (top.join(movies.select("movie_id", "title"), "movie_id", "left")
            .select("user_id", F.col("rank").cast("int").alias("rank"), "movie_id", "title", "score"))


def explain_user_cf(recs: DataFrame, ratings: DataFrame, neighbors: DataFrame) -> DataFrame:
    """The neighbours behind each user-based recommendation and their share of ``sum(sim x rating)``."""
    other = ratings.select(F.col("user_id").alias("neighbor_id"), "movie_id", F.col("rating"))
    rows = (recs.select("user_id", "movie_id")
            .join(neighbors.select("user_id", "neighbor_id", "sim"), "user_id")
            .join(other, ["neighbor_id", "movie_id"]))
    w = Window.partitionBy("user_id", "movie_id")
    share = F.col("sim") * F.col("rating") / F.sum(F.col("sim") * F.col("rating")).over(w)
    return rows.select("user_id", "movie_id", "neighbor_id", "sim", "rating", share.alias("share"))


def multi_hot(movies: DataFrame) -> tuple[DataFrame, list[str]]:
    """``(movie_id, multi_hot)`` over the sorted tag vocabulary, and the vocabulary.

    The vocabulary (distinct genre tags) is collected to the driver: it is
    the set of genre names of the catalogue, and it is also the model's input
    width, so it must be small.
    """
    tags = movies.select("movie_id", genre_tags(F.col("genres"), trim=False).alias("tags"))
    vocab = sorted((r["tag"] for r in tags.select(F.explode("tags").alias("tag")).distinct().collect()),
                   key=lambda s: s.encode("utf-8"))
    vec = F.transform(F.array(*[F.lit(t) for t in vocab]) if vocab else F.array().cast("array<string>"),
                      lambda t: F.array_contains(F.coalesce("tags", F.array().cast("array<string>")), t).cast("int"))
    return tags.select("movie_id", vec.alias("multi_hot")), vocab


def epsilon_greedy(requests: DataFrame, ratings: DataFrame, movies: DataFrame,
                   epsilon: float = 0.1, seed: int = 42) -> DataFrame:
    """``(request_id, user_id, movie_id, explored)``: one film per request.

    The best arm (highest mean clean rating, ties to the lowest id) enters as
    a scalar subquery.  Exploring requests pick arm ``floor(u * n)`` of the
    arms numbered 0..n-1 in id order; the numbering comes from a distributed
    sort and ``zipWithIndex``, so no single task sees every arm.
    """
    spark = requests.sparkSession
    rewards = ratings.groupBy("movie_id").agg(F.avg("rating").alias("reward"))
    arms = movies.select("movie_id").distinct()
    best = (arms.join(rewards, "movie_id").orderBy(F.col("reward").desc(), F.col("movie_id"))
            .limit(1).select("movie_id"))
    numbered = spark.createDataFrame(
        arms.orderBy("movie_id").rdd.zipWithIndex().map(lambda x: (x[1], x[0][0])),
        "arm_no bigint, arm_id bigint")
    n_arms = arms.select(F.count(F.lit(1)).cast("double")).scalar()
    u = uniform(seed, F.lit("explore"), F.col("request_id"))
    u2 = uniform(seed, F.lit("arm"), F.col("request_id"))
    req = requests.select("request_id", "user_id", (u < F.lit(epsilon)).alias("explored"),
                          F.floor(u2 * n_arms).cast("bigint").alias("arm_no"))
    joined = req.join(numbered, "arm_no", "left")
    chosen = F.when(F.col("explored"), F.col("arm_id")).otherwise(best.scalar())
    return joined.select("request_id", "user_id", chosen.alias("movie_id"), "explored")
