"""Rating and catalogue ingest, and the recommender jobs built on the clean ratings."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators import factorization as MF
from sparkmine.operators import ingest as I
from sparkmine.functions.hashing import uniform_sql
from sparkmine.functions.stopwords import SPARK_ENGLISH_STOP_WORDS, sql_list
from sparkmine.operators import recommend as R
from sparkmine.operators.rules import liked_together
from sparkmine.session import scratch_path
from sparkmine.sources.sinks import write_table
from sparkmine.sources.tables import read_table
from sparkmine.streaming.generations import GenerationTable

DEFAULT_SEED = 42

# The latest valid rating of every (user, film): on-scale, known film, exact repeats once.
CLEAN_RATINGS_SQL = """
SELECT user_id, movie_id, rating, ts, n_versions FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, movie_id) AS n_versions
  FROM (SELECT DISTINCT r.user_id, r.movie_id, r.rating, r.ts FROM ratings r
        WHERE r.rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
          AND r.movie_id IN (SELECT movie_id FROM movies)))
WHERE rn = 1
"""

# Clean catalogue rows.
CATALOGUE_SQL = r"""
WITH b AS (SELECT movie_id, regexp_replace(title, '^\s+|\s+$', '', 'g') AS title, genres FROM movies)
SELECT movie_id, title,
       CAST(nullif(regexp_extract(title, '\((\d{4})\)$', 1), '') AS INTEGER) AS year,
       CASE WHEN genres IS NOT NULL THEN list_sort(list_distinct(list_filter(
            list_transform(string_split(genres, '|'), lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g')),
            lambda p: p <> ''))) END AS tags,
       min(movie_id) OVER (PARTITION BY title) AS canonical_id
FROM b
"""

# Raw ratings with their film's catalogue row.
RATINGS_WITH_ITEMS_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.ts, m.title, m.genres FROM ratings r JOIN movies m USING (movie_id)
"""

# Unit-length genre TF-IDF with smoothed idf plus one.
ITEM_TFIDF_SQL = f"""
WITH t AS (SELECT movie_id, unnest(list_filter(regexp_extract_all(lower(replace(genres, '|', ' ')),
                 '[\\p{{L}}\\p{{N}}_]{{2,}}'), lambda w: NOT list_contains({sql_list(SPARK_ENGLISH_STOP_WORDS)}, w))) AS term
           FROM movies),
c AS (SELECT movie_id, term, count(*) AS cnt FROM t GROUP BY ALL),
d AS (SELECT term, count(*) AS df FROM c GROUP BY term),
n AS (SELECT count(*)::DOUBLE AS n FROM movies),
raw AS (SELECT c.movie_id, c.term, c.cnt * (ln((n.n + 1) / (d.df + 1)) + 1) AS raw FROM c JOIN d USING (term), n)
SELECT movie_id, term, CASE WHEN nrm > 0 THEN raw / nrm ELSE 0 END AS weight
FROM (SELECT *, sqrt(sum(raw * raw) OVER (PARTITION BY movie_id)) AS nrm FROM raw)
"""

# Rating-weighted genre profiles.
USER_PROFILES_SQL = f"""
WITH r AS ({CLEAN_RATINGS_SQL}), v AS ({ITEM_TFIDF_SQL}),
tot AS (SELECT user_id, sum(rating) AS tot FROM r GROUP BY user_id),
s AS (SELECT r.user_id, v.term, sum(r.rating * v.weight) AS s FROM r JOIN v USING (movie_id) GROUP BY ALL)
SELECT s.user_id, s.term, s.s / tot.tot AS weight FROM s JOIN tot USING (user_id) WHERE s.s <> 0
"""

# Films closest by genre cosine to the lowest-id film's title.
SIMILAR_ITEMS_SQL = f"""
WITH v AS ({ITEM_TFIDF_SQL}),
tt AS (SELECT regexp_replace(title, '^\\s+|\\s+$', '', 'g') AS t FROM movies ORDER BY movie_id LIMIT 1),
tgt AS (SELECT min(movie_id) AS id FROM movies WHERE regexp_replace(title, '^\\s+|\\s+$', '', 'g') = (SELECT t FROM tt)),
dots AS (SELECT a.movie_id, sum(a.weight * b.weight) AS cosine FROM v a JOIN v b ON a.term = b.term
         WHERE b.movie_id = (SELECT id FROM tgt) GROUP BY a.movie_id),
s AS (SELECT m.movie_id, m.title, m.genres, coalesce(d.cosine, 0.0) AS cosine FROM movies m
      LEFT JOIN dots d USING (movie_id) WHERE m.movie_id <> (SELECT id FROM tgt))
SELECT CAST(rank AS INTEGER) AS rank, movie_id, title, genres, cosine FROM (
  SELECT *, row_number() OVER (ORDER BY round(cosine, 9) DESC, movie_id) AS rank FROM s) WHERE rank <= 5
"""

# Seeded 80/20 split of the clean ratings.
HOLDOUT_SQL = f"""
SELECT user_id, movie_id, rating,
       (((('0x' || substr(md5('{DEFAULT_SEED}|' || user_id || '|' || movie_id), 1, 8))::UBIGINT) + 0.5)
        / 4294967296.0) < 0.2 AS is_test
FROM ({CLEAN_RATINGS_SQL})
"""

# Held-out RMSE of mean plus user bias plus film bias, clipped to [1, 5].
BIAS_BASELINE_SQL = f"""
WITH s AS ({HOLDOUT_SQL}), tr AS (SELECT * FROM s WHERE NOT is_test), te AS (SELECT * FROM s WHERE is_test),
mu AS (SELECT avg(rating) AS mu FROM tr),
ub AS (SELECT user_id, avg(rating - (SELECT mu FROM mu)) AS bu FROM tr GROUP BY user_id),
ib AS (SELECT tr.movie_id, avg(rating - (SELECT mu FROM mu) - ub.bu) AS bi FROM tr JOIN ub USING (user_id) GROUP BY tr.movie_id),
p AS (SELECT te.rating, least(greatest((SELECT mu FROM mu) + coalesce(ub.bu, 0) + coalesce(ib.bi, 0), 1.0), 5.0) AS pred
      FROM te LEFT JOIN ub USING (user_id) LEFT JOIN ib USING (movie_id))
SELECT count(*) AS test_rows, sqrt(avg((rating - pred) * (rating - pred))) AS rmse FROM p
"""


def _neighbors_sql(entity: str, key: str, out: str, k: int = 10) -> str:
    return f"""
WITH r AS ({CLEAN_RATINGS_SQL}),
nrm AS (SELECT {entity} AS id, sqrt(sum(rating * rating)) AS n FROM r GROUP BY {entity}),
d AS (SELECT a.{entity} AS id, b.{entity} AS nb, sum(a.rating * b.rating) AS dot
      FROM r a JOIN r b ON a.{key} = b.{key} AND a.{entity} <> b.{entity} GROUP BY ALL),
s AS (SELECT d.id, d.nb, d.dot / (x.n * y.n) AS sim FROM d JOIN nrm x ON x.id = d.id JOIN nrm y ON y.id = d.nb)
SELECT id AS {entity}, CAST(rank AS INTEGER) AS rank, nb AS {out}, sim FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY round(sim, 9) DESC, nb) AS rank FROM s WHERE sim > 0)
WHERE rank <= {k}
"""


# Ten most similar other users / films by raw-rating cosine.
USER_NEIGHBORS_SQL = _neighbors_sql("user_id", "movie_id", "neighbor_id")
ITEM_NEIGHBORS_SQL = _neighbors_sql("movie_id", "user_id", "neighbor_id")

# Each known rating predicted from the user's neighbours who rated the film.
PREDICT_USER_CF_SQL = f"""
WITH r AS ({CLEAN_RATINGS_SQL}), nb AS ({USER_NEIGHBORS_SQL}),
c AS (SELECT r.user_id, r.movie_id, sum(nb.sim * o.rating) AS num, sum(nb.sim) AS den, count(*) AS k
      FROM r JOIN nb USING (user_id) JOIN r o ON o.user_id = nb.neighbor_id AND o.movie_id = r.movie_id GROUP BY ALL)
SELECT r.user_id, r.movie_id, r.rating, CASE WHEN c.den > 0 THEN c.num / c.den END AS prediction,
       CAST(coalesce(c.k, 0) AS INTEGER) AS contributors
FROM r LEFT JOIN c USING (user_id, movie_id)
"""

# Each known rating predicted from the user's ratings of the film's neighbours.
PREDICT_ITEM_CF_SQL = f"""
WITH r AS ({CLEAN_RATINGS_SQL}), nb AS ({ITEM_NEIGHBORS_SQL}),
c AS (SELECT r.user_id, r.movie_id, sum(nb.sim * o.rating) AS num, sum(nb.sim) AS den, count(*) AS k
      FROM r JOIN nb USING (movie_id) JOIN r o ON o.movie_id = nb.neighbor_id AND o.user_id = r.user_id GROUP BY ALL)
SELECT r.user_id, r.movie_id, r.rating, CASE WHEN c.den > 0 THEN c.num / c.den END AS prediction,
       CAST(coalesce(c.k, 0) AS INTEGER) AS contributors
FROM r LEFT JOIN c USING (user_id, movie_id)
"""

# Five unrated films per user from the neighbours' ratings.
USER_CF_RECS_SQL = f"""
WITH r AS ({CLEAN_RATINGS_SQL}), nb AS ({USER_NEIGHBORS_SQL}),
sc AS (SELECT nb.user_id, o.movie_id, sum(nb.sim * o.rating) / sum(nb.sim) AS score
       FROM nb JOIN r o ON o.user_id = nb.neighbor_id GROUP BY ALL),
c AS (SELECT * FROM sc WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.user_id = sc.user_id AND r.movie_id = sc.movie_id))
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, title, score FROM (
  SELECT c.*, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS rank FROM c)
LEFT JOIN movies USING (movie_id) WHERE rank <= 5
"""

# Five unrated films per user from the user's ratings of each film's neighbours.
ITEM_CF_RECS_SQL = f"""
WITH r AS ({CLEAN_RATINGS_SQL}), nb AS ({ITEM_NEIGHBORS_SQL}),
sc AS (SELECT o.user_id, nb.movie_id, sum(nb.sim * o.rating) / sum(nb.sim) AS score
       FROM r o JOIN nb ON o.movie_id = nb.neighbor_id GROUP BY ALL),
c AS (SELECT * FROM sc WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.user_id = sc.user_id AND r.movie_id = sc.movie_id))
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, title, score FROM (
  SELECT c.*, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS rank FROM c)
LEFT JOIN movies USING (movie_id) WHERE rank <= 5
"""

# Cosine of every rating user's genre profile with every film's genre vector.
CONTENT_SCORES_SQL = f"""
WITH r AS ({CLEAN_RATINGS_SQL}), v AS ({ITEM_TFIDF_SQL}), p AS ({USER_PROFILES_SQL}),
pn AS (SELECT user_id, sqrt(sum(weight * weight)) AS n FROM p GROUP BY user_id),
vn AS (SELECT movie_id, sqrt(sum(weight * weight)) AS n FROM v GROUP BY movie_id),
d AS (SELECT p.user_id, v.movie_id, sum(p.weight * v.weight) AS dot FROM p JOIN v USING (term) GROUP BY ALL),
u AS (SELECT DISTINCT user_id FROM r)
SELECT u.user_id, m.movie_id, m.title,
       CASE WHEN pn.n > 0 AND vn.n > 0 THEN coalesce(d.dot, 0) / (pn.n * vn.n) ELSE 0.0 END AS score
FROM u CROSS JOIN movies m LEFT JOIN pn ON pn.user_id = u.user_id LEFT JOIN vn ON vn.movie_id = m.movie_id
LEFT JOIN d ON d.user_id = u.user_id AND d.movie_id = m.movie_id
"""

# Five films per user closest by cosine to the user's genre profile, rated ones included.
CONTENT_RECS_SQL = f"""
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, title, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS rank
  FROM ({CONTENT_SCORES_SQL}))
WHERE rank <= 5
"""

# Content recommendations with the film's tags and the tags shared with films rated 4 or more.
EXPLANATION_TAGS_SQL = f"""
WITH rec AS ({CONTENT_RECS_SQL}), r AS ({CLEAN_RATINGS_SQL}),
t AS (SELECT movie_id, list_sort(list_distinct(list_filter(list_transform(string_split(genres, '|'),
             lambda p: regexp_replace(p, '^\\s+|\\s+$', '', 'g')), lambda p: p <> ''))) AS tags FROM movies),
liked AS (SELECT r.user_id, list(DISTINCT tag) AS liked FROM r JOIN (SELECT movie_id, unnest(tags) AS tag FROM t) x
          USING (movie_id) WHERE r.rating >= 4.0 GROUP BY r.user_id)
SELECT rec.user_id, rec.rank, rec.movie_id, coalesce(t.tags, []) AS tags,
       list_sort(list_filter(coalesce(t.tags, []), lambda x: list_contains(coalesce(liked.liked, []), x))) AS shared_tags
FROM rec LEFT JOIN t USING (movie_id) LEFT JOIN liked USING (user_id)
"""

# Blend of content cosine and item-based score over each user's unrated films, alpha 0.5.
HYBRID_SQL = f"""
WITH r AS ({CLEAN_RATINGS_SQL}), nb AS ({ITEM_NEIGHBORS_SQL}), c AS ({CONTENT_SCORES_SQL}),
cf AS (SELECT o.user_id, nb.movie_id, sum(nb.sim * o.rating) / sum(nb.sim) AS cf
       FROM r o JOIN nb ON o.movie_id = nb.neighbor_id GROUP BY ALL),
h AS (SELECT c.user_id, c.movie_id, c.score AS content, coalesce(cf.cf, 0.0) AS cf,
             0.5 * c.score + 0.5 * coalesce(cf.cf, 0.0) AS hybrid
      FROM c LEFT JOIN cf USING (user_id, movie_id)
      WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.user_id = c.user_id AND r.movie_id = c.movie_id))
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, content, cf, hybrid FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(hybrid, 9) DESC, movie_id) AS rank FROM h)
WHERE rank <= 5
"""

# The neighbours behind each user-based recommendation and their shares.
EXPLAIN_BY_NEIGHBORS_SQL = f"""
WITH r AS ({CLEAN_RATINGS_SQL}), nb AS ({USER_NEIGHBORS_SQL}), rec AS ({USER_CF_RECS_SQL}),
x AS (SELECT rec.user_id, rec.movie_id, nb.neighbor_id, nb.sim, o.rating
      FROM rec JOIN nb USING (user_id) JOIN r o ON o.user_id = nb.neighbor_id AND o.movie_id = rec.movie_id)
SELECT user_id, movie_id, neighbor_id, sim, rating,
       sim * rating / sum(sim * rating) OVER (PARTITION BY user_id, movie_id) AS share FROM x
"""

# Genre tags as a 0/1 vector over the sorted tag vocabulary.
MULTI_HOT_SQL = """
WITH t AS (SELECT movie_id, list_distinct(list_filter(string_split(genres, '|'), lambda p: p <> '')) AS tags FROM movies),
voc AS (SELECT list_sort(list(DISTINCT tag)) AS v FROM (SELECT unnest(tags) AS tag FROM t))
SELECT movie_id, list_transform((SELECT v FROM voc), lambda x: CAST(list_contains(coalesce(tags, []), x) AS INTEGER)) AS multi_hot
FROM t
"""

# One film per serve request: the best-rewarded film, or with probability 0.1 a uniform arm.
BANDIT_SQL = f"""
WITH rw AS (SELECT movie_id, avg(rating) AS reward FROM ({CLEAN_RATINGS_SQL}) GROUP BY movie_id),
best AS (SELECT movie_id FROM rw ORDER BY reward DESC, movie_id LIMIT 1),
arms AS (SELECT movie_id AS arm_id, row_number() OVER (ORDER BY movie_id) - 1 AS arm_no
         FROM (SELECT DISTINCT movie_id FROM movies)),
n AS (SELECT count(*)::DOUBLE AS n FROM arms),
q AS (SELECT request_id, user_id, {uniform_sql(DEFAULT_SEED, "'explore'", 'request_id')} < 0.1 AS explored,
             CAST(floor({uniform_sql(DEFAULT_SEED, "'arm'", 'request_id')} * (SELECT n FROM n)) AS BIGINT) AS arm_no
      FROM serve_requests)
SELECT request_id, user_id, CASE WHEN explored THEN arm_id ELSE (SELECT movie_id FROM best) END AS movie_id, explored
FROM q LEFT JOIN arms USING (arm_no)
"""

# Ratings of the ten most-rated films for every rating user, 0 where unrated.
RATING_MATRIX_SQL = f"""
WITH r AS ({CLEAN_RATINGS_SQL}),
f AS (SELECT movie_id, row_number() OVER (ORDER BY count(*) DESC, movie_id) AS pos FROM r GROUP BY movie_id
      QUALIFY pos <= 10),
u AS (SELECT DISTINCT user_id FROM r)
SELECT u.user_id, list(coalesce(r.rating, 0.0) ORDER BY f.pos) AS ratings
FROM u CROSS JOIN f LEFT JOIN r ON r.user_id = u.user_id AND r.movie_id = f.movie_id GROUP BY u.user_id
"""

# Mean clean rating and rater count of every rated film.
REWARDS_SQL = f"""
SELECT movie_id, count(*) AS n, avg(rating) AS reward FROM ({CLEAN_RATINGS_SQL}) GROUP BY movie_id
"""

# Ratings, raters, films, mean rating and share of the year's ratings per genre and calendar year.
GENRE_TRENDS_SQL = f"""
WITH r AS (SELECT *, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year FROM ({CLEAN_RATINGS_SQL}) WHERE ts IS NOT NULL),
y AS (SELECT year, count(*) AS total FROM r GROUP BY year),
g AS (SELECT movie_id, unnest(tags) AS genre FROM ({CATALOGUE_SQL}))
SELECT genre, year, count(*) AS ratings, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS films,
       avg(rating) AS mean_rating, count(*) / any_value(total) AS share
FROM r JOIN g USING (movie_id) JOIN y USING (year) GROUP BY genre, year
"""


def _movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "movies")


def clean_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest valid rating of each ``(user_id, movie_id)``, cached for reuse within a job."""
    good, _ = I.split_ratings(read_table(spark, base_dir, "ratings"), _movies(spark, base_dir))
    return I.latest_ratings(good).persist(StorageLevel.MEMORY_AND_DISK)


def run_ratings_ingest(spark: SparkSession, raw: DataFrame, movies: DataFrame, table_dir: str) -> DataFrame:
    """Merge one batch of raw ratings into the tables under ``table_dir``.

    ``versions`` (every distinct good row) is rewritten as the union of the
    stored versions and the batch, ``clean`` is recomputed from it, and bad
    rows are added to ``quarantine`` (rows quarantined before are not added
    twice).  The three tables form one new generation, marked committed only
    after all are written, so a failed run leaves the previous one current.
    """
    good, bad = I.split_ratings(raw, movies)
    tables = GenerationTable(spark, table_dir)
    gens = tables.committed()
    current = tables.gen_path(gens[-1]) if gens else None
    existing = spark.read.parquet(f"{current}/versions") if current else None
    old_bad = spark.read.parquet(f"{current}/quarantine") if current else None
    gen = gens[-1] + 1 if gens else 1
    path = tables.gen_path(gen)
    write_table(I.merge_versions(existing, good), f"{path}/versions")
    write_table(I.latest_ratings(spark.read.parquet(f"{path}/versions")), f"{path}/clean")
    quarantine = bad if old_bad is None else old_bad.unionByName(bad)
    write_table(quarantine.distinct(), f"{path}/quarantine")
    tables.mark(gen)
    return spark.read.parquet(f"{path}/clean")


def ratings_ingest_job(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Validate the raw ratings, quarantine bad rows and upsert the rest into the clean table."""
    out = table_dir or scratch_path(spark, "ratings")
    return run_ratings_ingest(spark, read_table(spark, base_dir, "ratings"), _movies(spark, base_dir), out)


def catalogue_ingest_job(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse the catalogue into ``(movie_id, title, year, tags, canonical_id)`` and write it."""
    out = output_dir or scratch_path(spark, "catalogue")
    write_table(I.clean_catalogue(_movies(spark, base_dir)), out)
    return spark.read.parquet(out)


def ratings_with_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw rating with its film's title and genres; unknown films dropped."""
    return (read_table(spark, base_dir, "ratings")
            .join(_movies(spark, base_dir), "movie_id")
            .select("user_id", "movie_id", "rating", "ts", "title", "genres"))


def item_tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit-length genre TF-IDF of every film."""
    return R.item_tfidf(_movies(spark, base_dir))


def similar_items(spark: SparkSession, base_dir: str, title: str | None = None, top_n: int = 5) -> DataFrame:
    """Films closest by genre cosine to the named film (by default the lowest-id film)."""
    movies = _movies(spark, base_dir)
    if title is None:
        title = movies.orderBy("movie_id").select("title").first()["title"]
    return R.similar_items(movies, R.item_tfidf(movies), title, top_n)


def user_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating-weighted genre profile of every user."""
    return R.user_profiles(clean_ratings(spark, base_dir), R.item_tfidf(_movies(spark, base_dir)))


def content_recommendation_job(spark: SparkSession, base_dir: str, top_n: int = 5,
                               output_dir: str | None = None) -> DataFrame:
    """Five films per user closest to the user's genre profile; written as a table."""
    recs = R.content_recommendations(clean_ratings(spark, base_dir), _movies(spark, base_dir), top_n)
    out = output_dir or scratch_path(spark, "content-recs")
    write_table(recs, out)
    return spark.read.parquet(out)


def recommendation_explanation_job(spark: SparkSession, base_dir: str, like_threshold: float = 4.0) -> DataFrame:
    """Content recommendations with the film's tags and the tags shared with films the user liked."""
    ratings = clean_ratings(spark, base_dir)
    movies = _movies(spark, base_dir)
    recs = R.content_recommendations(ratings, movies)
    return R.explain_content(recs, ratings, movies, like_threshold)


def rating_matrix(spark: SparkSession, base_dir: str, films: list[int] | None = None) -> DataFrame:
    """``(user_id, ratings)``: each user's ratings of the stated films, 0 where unrated.

    By default the films are the ten with the most raters.
    """
    ratings = clean_ratings(spark, base_dir)
    if films is None:
        films = [r["movie_id"] for r in ratings.groupBy("movie_id").count()
                 .orderBy(F.col("count").desc(), "movie_id").limit(10).collect()]
    sub = (ratings.where(F.col("movie_id").isin(films)).groupBy("user_id")
           .agg(F.map_from_entries(F.collect_list(F.struct("movie_id", "rating"))).alias("m")))
    vec = F.array(*[F.coalesce(F.col("m")[F.lit(f).cast("bigint")], F.lit(0.0)) for f in films])
    return (ratings.select("user_id").distinct().join(sub, "user_id", "left")
            .select("user_id", vec.alias("ratings")))


def user_neighbors(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Ten most similar other users of every user."""
    return R.user_neighbors(clean_ratings(spark, base_dir), k)


def predict_user_cf(spark: SparkSession, base_dir: str, k: int = 10, unrated: str = "skip") -> DataFrame:
    """Each known rating predicted from the user's nearest users."""
    ratings = clean_ratings(spark, base_dir)
    return R.predict_user_cf(ratings, R.user_neighbors(ratings, k), unrated)


def _user_cf_recs(ratings: DataFrame, movies: DataFrame, k: int, top_n: int):
    nb = R.user_neighbors(ratings, k).persist(StorageLevel.MEMORY_AND_DISK)
    return R.rank_scores(R.user_cf_scores(ratings, nb), movies, top_n), nb


def user_cf_recommendation_job(spark: SparkSession, base_dir: str, k: int = 10, top_n: int = 5) -> DataFrame:
    """Five unrated films per user predicted from the ten most similar users."""
    recs, _ = _user_cf_recs(clean_ratings(spark, base_dir), _movies(spark, base_dir), k, top_n)
    return recs


def explain_by_neighbors(spark: SparkSession, base_dir: str, k: int = 10, top_n: int = 5) -> DataFrame:
    """The neighbours behind each user-based recommendation and their shares of its score."""
    ratings = clean_ratings(spark, base_dir)
    recs, nb = _user_cf_recs(ratings, _movies(spark, base_dir), k, top_n)
    return R.explain_user_cf(recs, ratings, nb)


def item_neighbors(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Ten most similar other films of every film."""
    return R.item_neighbors(clean_ratings(spark, base_dir), k)


def predict_item_cf(spark: SparkSession, base_dir: str, k: int = 10, unrated: str = "skip") -> DataFrame:
    """Each known rating predicted from the user's ratings of the film's nearest films."""
    ratings = clean_ratings(spark, base_dir)
    return R.predict_item_cf(ratings, R.item_neighbors(ratings, k), unrated)


def item_cf_recommendation_job(spark: SparkSession, base_dir: str, k: int = 10, top_n: int = 5) -> DataFrame:
    """Five unrated films per user predicted from the user's ratings of similar films."""
    ratings = clean_ratings(spark, base_dir)
    scores = R.item_cf_scores(ratings, R.item_neighbors(ratings, k))
    return R.rank_scores(scores, _movies(spark, base_dir), top_n)


def hybrid_recommendation_job(spark: SparkSession, base_dir: str, alpha: float = 0.5, cf_scale: float = 1.0,
                              k: int = 10, top_n: int = 5) -> DataFrame:
    """Five unrated films per user by blending content cosine and item-based score."""
    ratings = clean_ratings(spark, base_dir)
    cf = R.item_cf_scores(ratings, R.item_neighbors(ratings, k))
    return R.hybrid_recommendations(ratings, _movies(spark, base_dir), cf, alpha, cf_scale, top_n)


def holdout_split(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded 80/20 split of the clean ratings."""
    return MF.holdout_split(clean_ratings(spark, base_dir), seed)


def bias_baseline_rmse(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED,
                       scale: tuple[float, float] | None = (1.0, 5.0)) -> DataFrame:
    """Held-out RMSE of ``mu + b_u + b_i`` on the seeded split."""
    split = MF.holdout_split(clean_ratings(spark, base_dir), seed)
    train = split.where(~F.col("is_test"))
    mu, ub, ib = MF.fit_biases(train)
    return MF.rmse(MF.bias_predictions(split.where(F.col("is_test")), mu, ub, ib, scale))


def factorization_evaluation_job(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED,
                                 rank: int = 20, max_iter: int = 15, reg: float = 0.1,
                                 scale: tuple[float, float] | None = (1.0, 5.0),
                                 output_dir: str | None = None) -> DataFrame:
    """Fit a biased factorization on 80% of the ratings; report held-out and baseline RMSE.

    The split, the biases and the factors are written under ``output_dir``.
    """
    out = output_dir or scratch_path(spark, "factorization")
    write_table(MF.holdout_split(clean_ratings(spark, base_dir), seed), f"{out}/split")
    split = spark.read.parquet(f"{out}/split")
    train, test = split.where(~F.col("is_test")), split.where(F.col("is_test"))
    mu, ub, ib, users, films = MF.fit_factorization(train, rank, max_iter, reg, seed)
    write_table(mu, f"{out}/mean")
    write_table(ub, f"{out}/user_bias")
    write_table(ib, f"{out}/film_bias")
    write_table(users, f"{out}/user_factors")
    write_table(films, f"{out}/film_factors")
    pred = MF.factorization_predictions(test, mu, ub, ib, spark.read.parquet(f"{out}/user_factors"),
                                        spark.read.parquet(f"{out}/film_factors"), scale)
    base = test.select("rating", mu.scalar().alias("prediction"))
    return (MF.rmse(pred).select("test_rows", "rmse")
            .withColumn("baseline_rmse", MF.rmse(base).select("rmse").scalar()))


def multi_hot_tags(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """0/1 genre vector of every film over the sorted tag vocabulary; the vocabulary is written."""
    vec, vocab = R.multi_hot(_movies(spark, base_dir))
    out = output_dir or scratch_path(spark, "multi-hot")
    spark.createDataFrame(list(enumerate(vocab)), "position int, tag string").write.mode(
        "overwrite").parquet(f"{out}/vocabulary")
    return vec


def bandit_serving_job(spark: SparkSession, base_dir: str, epsilon: float = 0.1, seed: int = DEFAULT_SEED,
                       output_dir: str | None = None) -> DataFrame:
    """One film per serve request by epsilon-greedy choice over mean ratings; written as a table."""
    served = R.epsilon_greedy(read_table(spark, base_dir, "serve_requests"), clean_ratings(spark, base_dir),
                              _movies(spark, base_dir), epsilon, seed)
    out = output_dir or scratch_path(spark, "served")
    write_table(served, out)
    return spark.read.parquet(out)


def _svd(spark: SparkSession, base_dir: str, k: int, output_dir: str | None):
    ratings = clean_ratings(spark, base_dir)
    sigma, user, film = MF.truncated_svd(ratings, k)
    out = output_dir or scratch_path(spark, "svd")
    write_table(user, f"{out}/user_factors")
    write_table(film, f"{out}/film_factors")
    spark.createDataFrame([(i + 1, s) for i, s in enumerate(sigma)], "idx int, sigma double").write.mode(
        "overwrite").parquet(f"{out}/sigma")
    return (ratings, sigma, spark.read.parquet(f"{out}/user_factors"),
            spark.read.parquet(f"{out}/film_factors"), out)


def truncated_svd(spark: SparkSession, base_dir: str, k: int = 20, output_dir: str | None = None) -> DataFrame:
    """``(idx, sigma)``: the ``k`` largest singular values, 0 past the matrix's rank."""
    _, sigma, _, _, out = _svd(spark, base_dir, k, output_dir)
    found = spark.read.parquet(f"{out}/sigma")
    idx = spark.range(1, k + 1).select(F.col("id").cast("int").alias("idx"))
    return (idx.join(found, "idx", "left")
            .select("idx", F.coalesce("sigma", F.lit(0.0)).alias("sigma")))


def svd_scores(spark: SparkSession, base_dir: str, k: int = 20, output_dir: str | None = None) -> DataFrame:
    """The rank-``k`` reconstruction at every known rating."""
    ratings, sigma, user, film, _ = _svd(spark, base_dir, k, output_dir)
    return MF.svd_scores(ratings, sigma, user, film)


def svd_recommendation_job(spark: SparkSession, base_dir: str, k: int = 20, top_n: int = 5,
                           output_dir: str | None = None) -> DataFrame:
    """Five unrated films per user by the rank-``k`` reconstruction."""
    ratings, sigma, user, film, _ = _svd(spark, base_dir, k, output_dir)
    top = MF.svd_recommendations(ratings, sigma, user, film, top_n)
    return (top.join(_movies(spark, base_dir).select("movie_id", "title"), "movie_id", "left")
            .select("user_id", "rank", "movie_id", "title", "score"))


def genre_trends_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audience of every genre per calendar year (UTC): ratings, raters, films, mean rating and share of the year's ratings.

    A rating counts once for each genre of its film; ratings without a time are left out.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("ts") / 86400).cast("int"))
    dated = clean_ratings(spark, base_dir).where("ts is not null").select("user_id", "movie_id", "rating", F.year(day).alias("year"))
    totals = dated.groupBy("year").agg(F.count(F.lit(1)).alias("total"))
    genres = _movies(spark, base_dir).select("movie_id", F.explode(I.genre_tags(F.col("genres"))).alias("genre"))
    return (dated.join(genres, "movie_id").groupBy("genre", "year")
            .agg(F.count(F.lit(1)).alias("ratings"), F.count_distinct("user_id").alias("users"),
                 F.count_distinct("movie_id").alias("films"), F.avg("rating").alias("mean_rating"))
            .join(totals, "year")
            .select("genre", "year", "ratings", "users", "films", "mean_rating", (F.col("ratings") / F.col("total")).alias("share")))


def film_rules_job(spark: SparkSession, base_dir: str, like_threshold: float = 4.0, min_users: int = 10,
                   min_percent: int = 2) -> DataFrame:
    """Sets of films that many users like together, and the rules "who likes these also likes that"."""
    return liked_together(clean_ratings(spark, base_dir), like_threshold, min_users, min_percent)
