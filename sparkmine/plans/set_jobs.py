"""Shingling, exact and MinHash set similarity, LSH and their accuracy experiments."""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.hashing import MERSENNE_31, minhash_coefficients
from sparkmine.functions.text import char_shingles, lower_strip, word_shingles, words
from sparkmine.operators import sets as S
from sparkmine.operators.graph import connected_components
from sparkmine.operators.util import exact_fraction, spread
from sparkmine.session import saved
from sparkmine.sources.tables import read_table

DEFAULT_SEED = 42
SHINGLE_KINDS = {"char2": ("char", 2), "char3": ("char", 3), "word2": ("word", 2)}

# Distinct films of every user, whatever the rating.
USER_MOVIE_SETS_SQL = """
SELECT user_id, list_sort(list(DISTINCT movie_id)) AS movies, count(DISTINCT movie_id)::BIGINT AS n
FROM ratings GROUP BY user_id
"""

# Brute-force exact Jaccard self-join at 0.5.
JACCARD_JOIN_SQL = """
WITH s AS (SELECT DISTINCT user_id, movie_id FROM ratings),
n AS (SELECT user_id, count(*) AS n FROM s GROUP BY user_id),
c AS (SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS common
      FROM s a JOIN s b ON a.movie_id = b.movie_id AND a.user_id < b.user_id GROUP BY ALL)
SELECT user_a, user_b, common::BIGINT AS common, common / (na.n + nb.n - common) AS jaccard
FROM c JOIN n na ON na.user_id = user_a JOIN n nb ON nb.user_id = user_b
WHERE common * 2 >= na.n + nb.n - common
"""


def _set_minhash_sql(t: int, seed: int, modulus: int = MERSENNE_31) -> str:
    coeffs = minhash_coefficients(t, seed, modulus)
    values = ", ".join(f"({i}, {a}, {b})" for i, (a, b) in enumerate(coeffs))
    return f"""
WITH s AS (SELECT DISTINCT user_id, movie_id FROM ratings),
c(i, a, b) AS (VALUES {values}),
m AS (SELECT s.user_id, c.i, min((c.a * (s.movie_id % {modulus}) + c.b) % {modulus}) AS v
      FROM s, c GROUP BY ALL)
SELECT user_id, list(v ORDER BY i) AS signature FROM m GROUP BY user_id
"""


# MinHash signatures of the user film sets, 100 seeded functions.
SET_MINHASH_SQL = _set_minhash_sql(100, DEFAULT_SEED)

# Pairs of users whose 100-long signatures agree on at least half of their positions.
MINHASH_JOIN_SQL = f"""
WITH g AS ({SET_MINHASH_SQL}),
p AS (SELECT a.user_id AS user_a, b.user_id AS user_b,
             list_sum(list_transform(range(1, 101), lambda k: CASE WHEN a.signature[k] = b.signature[k] THEN 1 ELSE 0 END)) AS k
      FROM g a JOIN g b ON a.user_id < b.user_id)
SELECT user_a, user_b, k / 100 AS estimate FROM p WHERE k * 2 >= 100
"""

# LSH candidates: 20 bands of 5 rows over the 100-long signatures.
LSH_CANDIDATES_SQL = f"""
WITH g AS ({SET_MINHASH_SQL}),
b AS (SELECT user_id, j, signature[j * 5 + 1 : j * 5 + 5] AS key FROM g, range(0, 20) r(j))
SELECT x.user_id AS user_a, y.user_id AS user_b, count(*)::INTEGER AS bands
FROM b x JOIN b y ON x.j = y.j AND x.key = y.key AND x.user_id < y.user_id GROUP BY ALL
"""

# Banding candidates (40 bands of 5 rows over 200 signatures) verified at exact Jaccard 0.6.
SIMILAR_USERS_LSH_SQL = f"""
WITH g AS ({_set_minhash_sql(200, DEFAULT_SEED)}),
b AS (SELECT user_id, j, signature[j * 5 + 1 : j * 5 + 5] AS key FROM g, range(0, 40) r(j)),
c AS (SELECT DISTINCT x.user_id AS user_a, y.user_id AS user_b
      FROM b x JOIN b y ON x.j = y.j AND x.key = y.key AND x.user_id < y.user_id),
s AS (SELECT DISTINCT user_id, movie_id FROM ratings),
n AS (SELECT user_id, count(*) AS n FROM s GROUP BY user_id),
k AS (SELECT c.user_a, c.user_b, count(*) AS common FROM c
      JOIN s sa ON sa.user_id = c.user_a JOIN s sb ON sb.user_id = c.user_b AND sb.movie_id = sa.movie_id
      GROUP BY ALL)
SELECT user_a, user_b, common / (na.n + nb.n - common) AS jaccard
FROM k JOIN n na ON na.user_id = user_a JOIN n nb ON nb.user_id = user_b
WHERE common * 5 >= (na.n + nb.n - common) * 3
"""

# Expected LSH recall of the Jaccard 0.5 pairs for b = 20, r = 8.
LSH_CAPTURE_SQL = f"""
WITH p AS ({JACCARD_JOIN_SQL})
SELECT 20 AS b, 8 AS r, count(*)::BIGINT AS pairs,
       avg(1 - pow(1 - pow(jaccard, 8), 20)) AS expected_recall, pow(1 / 20, 1 / 8) AS s_star
FROM p
"""


def _ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ratings").select("user_id", "movie_id")


def _user_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.entity_sets(_ratings(spark, base_dir), "user_id", "movie_id")


def user_movie_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct films rated by every user, sorted, with the set size."""
    return _user_sets(spark, base_dir).select("user_id", F.col("elems").alias("movies"), "n")


def jaccard_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    return (S.jaccard_join(sets, threshold, id_col="user_id")
            .select(F.col("a").alias("user_a"), F.col("b").alias("user_b"), "common", "jaccard"))


def jaccard_join(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Exact Jaccard self-join of the user film sets."""
    return jaccard_pairs(_user_sets(spark, base_dir), threshold)


def _user_signatures(spark: SparkSession, base_dir: str, t: int, seed: int,
                     modulus: int = MERSENNE_31) -> DataFrame:
    coeffs = minhash_coefficients(t, seed, modulus)
    return S.set_minhash(_user_sets(spark, base_dir), coeffs, "user_id", modulus)


def set_minhash(spark: SparkSession, base_dir: str, t: int = 100, seed: int = DEFAULT_SEED,
                modulus: int = MERSENNE_31) -> DataFrame:
    """MinHash signature of every user's film set (``modulus=2039`` is the classroom setting)."""
    return _user_signatures(spark, base_dir, t, seed, modulus)


def minhash_join(spark: SparkSession, base_dir: str, t: int = 100, threshold: float = 0.5,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """User pairs whose signatures agree on at least ``threshold`` of the positions."""
    sig = _user_signatures(spark, base_dir, t, seed)
    return (S.minhash_join(sig, t, threshold, "user_id")
            .select(F.col("a").alias("user_a"), F.col("b").alias("user_b"), "estimate"))


def lsh_candidates(spark: SparkSession, base_dir: str, r: int = 5, b: int = 20,
                   seed: int = DEFAULT_SEED) -> DataFrame:
    """Unverified banding candidates: pairs equal on all ``r`` rows of at least one of ``b`` bands."""
    sig = _user_signatures(spark, base_dir, r * b, seed)
    return (S.band_candidates(sig, S.lsh_bands(r * b, r), "user_id")
            .select(F.col("a").alias("user_a"), F.col("b").alias("user_b"), "bands"))


def lsh_capture_probability(spark: SparkSession, base_dir: str,
                            settings: list[tuple[int, int]] | None = None,
                            threshold: float = 0.5) -> DataFrame:
    """Expected share of the exact pairs that ``b`` bands of ``r`` rows would find."""
    settings = settings or [(20, 8)]
    pairs = jaccard_pairs(_user_sets(spark, base_dir), threshold)
    cfg = spark.createDataFrame([(int(b), int(r)) for b, r in settings], "b int, r int")
    spec = F.array(*[F.struct(F.lit(int(b)).alias("b"), F.lit(int(r)).alias("r")) for b, r in settings])
    per = (pairs.select("jaccard", F.explode(spec).alias("c"))
           .select(F.col("c.b").alias("b"), F.col("c.r").alias("r"),
                   (F.lit(1.0) - F.pow(F.lit(1.0) - F.pow("jaccard", F.col("c.r")), F.col("c.b"))).alias("p"))
           .groupBy("b", "r").agg(F.count(F.lit(1)).alias("pairs"), F.avg("p").alias("expected_recall")))
    return (cfg.join(per, ["b", "r"], "left")
            .select("b", "r", F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
                    "expected_recall",
                    F.pow(F.lit(1.0) / F.col("b"), F.lit(1.0) / F.col("r")).alias("s_star")))


def similar_users_lsh(spark: SparkSession, base_dir: str, threshold: float = 0.6, r: int = 5,
                      b: int = 40, seed: int = DEFAULT_SEED) -> DataFrame:
    """Approximate Jaccard self-join: banding candidates verified exactly."""
    sets = _user_sets(spark, base_dir).persist()
    sig = S.set_minhash(sets, minhash_coefficients(r * b, seed), "user_id")
    cand = S.band_candidates(sig, S.lsh_bands(r * b, r), "user_id").select("a", "b")
    p, q = exact_fraction(threshold)
    return (S.verify_pairs(cand, sets, "user_id", p, q)
            .select(F.col("a").alias("user_a"), F.col("b").alias("user_b"), "jaccard"))


def _config_signatures(sets: DataFrame, configs: list[tuple[int, int]], seed: int,
                       modulus: int) -> DataFrame:
    """Signatures for several ``(t, run)`` configurations in one pass over the sets."""
    all_coeffs, spans = [], []
    for t, run in configs:
        c = minhash_coefficients(t, seed, modulus, salt=f"t{t}-run{run}")
        spans.append((t, run, len(all_coeffs), t))
        all_coeffs += c
    sig = S.set_minhash(sets, all_coeffs, "user_id", modulus)
    spec = F.array(*[F.struct(F.lit(t).alias("t"), F.lit(run).alias("run"),
                              F.lit(start + 1).alias("s"), F.lit(ln).alias("l"))
                     for t, run, start, ln in spans])
    return (sig.select("user_id", "signature", F.explode(spec).alias("c"))
            .select(F.col("c.t").alias("t"), F.col("c.run").alias("run"), "user_id",
                    F.slice("signature", F.col("c.s"), F.col("c.l")).alias("signature")))


def _errors(found: DataFrame, exact: DataFrame, keys: list[str]) -> DataFrame:
    """False positives and negatives per configuration from one full outer join."""
    f = found.select(*keys, "a", "b", F.lit(True).alias("in_found"))
    e = exact.select(*keys, "a", "b", F.lit(True).alias("in_exact"))
    j = f.join(e, [*keys, "a", "b"], "full_outer")
    return j.groupBy(*keys).agg(
        F.count_if(F.col("in_found").isNotNull() & F.col("in_exact").isNull()).alias("fp"),
        F.count_if(F.col("in_found").isNull() & F.col("in_exact").isNotNull()).alias("fn"))


def user_minhash_experiment_job(spark: SparkSession, base_dir: str, ts: tuple[int, ...] = (50, 100, 200),
                                runs: int = 5, threshold: float = 0.5, seed: int = DEFAULT_SEED,
                                modulus: int = MERSENNE_31) -> DataFrame:
    """Mean false positives and negatives of MinHash estimation against the exact join, per ``t``.

    All ``len(ts) * runs`` signatures are computed in one pass and carried
    as key columns through the joins; the exact pairs are computed once.
    """
    sets = _user_sets(spark, base_dir).persist()
    exact = S.jaccard_join(sets, threshold, "user_id").select("a", "b").persist()
    configs = [(t, r) for t in ts for r in range(runs)]
    sig = _config_signatures(sets, configs, seed, modulus).persist()
    found = None
    for t in ts:
        est = S.minhash_join(sig.where(F.col("t") == t), t, threshold, "user_id", ["t", "run"])
        found = est if found is None else found.unionByName(est)
    cfg = spark.createDataFrame(configs, "t int, run int")
    exact_cfg = exact.select(
        F.explode(F.array(*[F.struct(F.lit(t).alias("t"), F.lit(r).alias("run")) for t, r in configs])).alias("c"),
        "a", "b").select("c.t", "c.run", "a", "b")
    err = _errors(found.select("t", "run", "a", "b"), exact_cfg, ["t", "run"])
    n_exact = exact.count()
    per_run = cfg.join(err, ["t", "run"], "left").fillna(0, ["fp", "fn"])
    return (per_run.groupBy("t").agg(F.count(F.lit(1)).cast("int").alias("runs"),
                                     F.avg("fp").alias("mean_fp"), F.avg("fn").alias("mean_fn"))
            .select("t", "runs", F.lit(n_exact).cast("bigint").alias("exact_pairs"), "mean_fp", "mean_fn"))


LSH_SETTINGS = [(50, 5, 10), (100, 5, 20), (200, 5, 40), (200, 10, 20)]


def lsh_experiment_job(spark: SparkSession, base_dir: str, settings=None, runs: int = 5,
                       threshold: float = 0.6, seed: int = DEFAULT_SEED,
                       modulus: int = MERSENNE_31) -> DataFrame:
    """Mean false positives and negatives of unverified LSH candidates, per ``(t, r, b)``.

    Users with the same films have the same signatures, so each distinct set
    is compared once and its pairs count for all users who have it.
    """
    settings = settings or LSH_SETTINGS
    sets = saved(S.distinct_sets(_user_sets(spark, base_dir), "user_id"), "film-sets")
    copies = sets.where("copies > 1").select("user_id", "copies")

    def weighted(pairs: DataFrame) -> DataFrame:
        x, y = (copies.select(F.col("user_id").alias(side), F.col("copies").alias(f"of_{side}")) for side in "ab")
        return (pairs.join(x, "a", "left").join(y, "b", "left")
                .withColumn("pairs", F.coalesce("of_a", F.lit(1)) * F.coalesce("of_b", F.lit(1))).drop("of_a", "of_b"))

    exact = saved(weighted(S.jaccard_join(sets, threshold, "user_id").select("a", "b")), "exact-pairs")
    equal = sets.agg(F.coalesce(F.sum(F.expr("copies * (copies - 1) div 2")), F.lit(0))).first()[0]
    different = exact.agg(F.coalesce(F.sum("pairs"), F.lit(0))).first()[0]
    per_run = None
    for i, (t, r, b) in enumerate(settings):
        coeffs = [c for run in range(runs) for c in minhash_coefficients(t, seed, modulus, salt=f"lsh{i}-run{run}")]
        bands = [(run, run * t + start, length) for run in range(runs) for start, length in S.lsh_bands(t, r)]
        found = weighted(S.band_collisions(S.set_minhash(sets, coeffs, "user_id", modulus), bands, "user_id"))
        hits = (found.join(exact.select("a", "b", F.lit(True).alias("is_exact")), ["a", "b"], "left").groupBy("run")
                .agg(F.sum("pairs").alias("found"), F.sum(F.when(F.col("is_exact"), F.col("pairs"))).alias("right")))
        hits = hits.select(F.lit(i).alias("cfg"), "run", "found", F.coalesce("right", F.lit(0)).alias("right"))
        per_run = hits if per_run is None else per_run.unionByName(hits)
    cfg = spark.createDataFrame([(i, run, *settings[i]) for i in range(len(settings)) for run in range(runs)],
                                "cfg int, run int, t int, r int, b int")
    per_run = cfg.join(per_run, ["cfg", "run"], "left").fillna(0, ["found", "right"])
    return (per_run.groupBy("t", "r", "b")
            .agg(F.count(F.lit(1)).cast("int").alias("runs"), F.avg(F.col("found") - F.col("right")).alias("mean_fp"),
                 F.avg(F.lit(different) - F.col("right")).alias("mean_fn"))
            .select("t", "r", "b", "runs", F.lit(equal + different).cast("bigint").alias("exact_pairs"), "mean_fp", "mean_fn"))


def _clean_books(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased, stripped text of every book, with its words computed once."""
    books = spread(read_table(spark, base_dir, "books"))
    clean = books.select("book_id", lower_strip("text").alias("text"))
    return clean.select("book_id", "text", words("text").alias("words"))


def _shingle_col(kind: str):
    how, k = SHINGLE_KINDS[kind]
    return (lambda c: char_shingles(c, k)) if how == "char" else (lambda c: word_shingles("words", k))


def shingle_sets(books: DataFrame, kinds=("char2", "char3", "word2")) -> DataFrame:
    """One row per book with an array column of distinct shingles for each kind."""
    return books.select("book_id", *[_shingle_col(k)(F.col("text")).alias(k) for k in kinds])


def book_shingles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct character 2-grams, 3-grams and word 2-grams of every book, one row each."""
    sets = shingle_sets(_clean_books(spark, base_dir))
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("g")) for k in SHINGLE_KINDS])
    return (sets.select("book_id", F.explode(kinds).alias("x"))
            .select("book_id", F.col("x.kind").alias("kind"), F.explode("x.g").alias("shingle")))


def _jaccard_block(kinds):
    def fn(left: pd.DataFrame, right: pd.DataFrame, same: bool) -> Iterator[pd.DataFrame]:
        i, j, a, b = S.pair_ids(left["book_id"], right["book_id"], same)
        for k in kinds:
            yield pd.DataFrame({"book_a": a, "book_b": b, "kind": k, "jaccard": S.pair_jaccard(left[k], right[k], i, j)})
    return fn


def shingle_similarity_job(spark: SparkSession, base_dir: str, block_size: int | None = None) -> DataFrame:
    """Exact Jaccard of every unordered book pair under char 2-, char 3- and word 2-grams.

    The result has one row per pair and kind by definition, so it is built
    block pair by block pair (see ``all_pairs_by_blocks``).  Shingles are
    compared by 64-bit hashes; among 100 million different ones, the chance
    that any two share a hash is below one in 3,000.
    """
    kinds = list(SHINGLE_KINDS)
    sets = shingle_sets(_clean_books(spark, base_dir), kinds)
    hashed = sets.select("book_id", *[F.coalesce(F.transform(k, lambda g: F.xxhash64(g)), F.array().cast("array<long>")).alias(k) for k in kinds])
    return S.all_pairs_by_blocks(hashed, "book_id", _jaccard_block(kinds),
                                 "book_a long, book_b long, kind string, jaccard double", block_size)


def _text_signatures(books: DataFrame, kind: str, coeffs, modulus: int) -> DataFrame:
    g = _shingle_col(kind)(F.col("text"))
    hashed = F.transform(S.hashed_shingles(g), lambda h: F.pmod(h, F.lit(modulus)))
    sig = S.minhash_udf(coeffs, modulus)
    # Empty sets get a NULL signature and are dropped after the UDF, so no
    # filter on the shingle expression is pushed down to the scan.
    return (books.select("book_id", g.alias("shingles"), hashed.alias("h"))
            .select("book_id", "shingles", sig(F.col("h")).alias("signature"))
            .where(F.col("signature").isNotNull()))


def text_minhash(spark: SparkSession, base_dir: str, t: int = 600, seed: int = DEFAULT_SEED,
                 modulus: int = MERSENNE_31, coeffs=None) -> DataFrame:
    """MinHash signature of every book's character 3-gram set (``h`` = first 32 bits of MD5)."""
    coeffs = coeffs or minhash_coefficients(t, seed, modulus, salt="text")
    return _text_signatures(_clean_books(spark, base_dir), "char3", coeffs, modulus).select(
        "book_id", "signature")


ACCURACY_TS = (20, 60, 150, 300, 600)


def _accuracy_block(ts):
    def fn(left: pd.DataFrame, right: pd.DataFrame, same: bool) -> Iterator[pd.DataFrame]:
        i, j, a, b = S.pair_ids(left["book_id"], right["book_id"], same)
        exact = S.pair_jaccard(left["shingles"], right["shingles"], i, j)
        x, y = (np.stack(side["signature"].to_list(), axis=1) for side in (left, right))
        equal = np.zeros((len(left), len(right)), dtype=np.int32)
        for t in range(1, max(ts) + 1):
            equal += x[t - 1][:, None] == y[t - 1]
            if t in ts:
                yield pd.DataFrame({"book_a": a, "book_b": b, "t": t, "estimate": equal[i, j] / t, "exact": exact})
    return fn


def minhash_accuracy_job(spark: SparkSession, base_dir: str, ts: tuple[int, ...] = ACCURACY_TS,
                         seed: int = DEFAULT_SEED, modulus: int = MERSENNE_31,
                         block_size: int | None = None) -> DataFrame:
    """MinHash estimate next to the exact char 3-gram Jaccard for every book pair and ``t``.

    One signature of ``max(ts)`` positions is computed per book; the
    estimate for each ``t`` uses its prefix.
    """
    coeffs = minhash_coefficients(max(ts), seed, modulus, salt="text")
    sig = _text_signatures(_clean_books(spark, base_dir), "char3", coeffs, modulus)
    sig = sig.select("book_id", F.transform("shingles", lambda g: F.xxhash64(g)).alias("shingles"), F.col("signature").cast("array<int>").alias("signature"))
    return S.all_pairs_by_blocks(sig, "book_id", _accuracy_block(ts),
                                 "book_a long, book_b long, t int, estimate double, exact double",
                                 block_size)


def near_duplicate_books(spark: SparkSession, base_dir: str, threshold: float = 0.8,
                         r: int = 5, b: int = 20, seed: int = DEFAULT_SEED) -> DataFrame:
    """Book pairs whose word 2-gram Jaccard reaches ``threshold``, found by MinHash banding.

    With ``b = 20`` bands of ``r = 5`` rows a pair at 0.8 is a candidate with
    probability ``1 - (1 - 0.8^5)^20 > 0.999``; identical sets always are.
    Candidates are verified exactly, so no reported pair is below the
    threshold.  ``group_id`` is the lowest book id connected through reported pairs.
    """
    coeffs = minhash_coefficients(r * b, seed, MERSENNE_31, salt="near-dup")
    sig = _text_signatures(_clean_books(spark, base_dir), "word2", coeffs, MERSENNE_31).persist()
    cand = S.band_candidates(sig.select("book_id", "signature"), S.lsh_bands(r * b, r), "book_id")
    sets = sig.select("book_id", F.col("shingles").alias("elems"), F.size("shingles").cast("bigint").alias("n"))
    p, q = exact_fraction(threshold)
    pairs = S.verify_pairs(cand.select("a", "b"), sets, "book_id", p, q).persist()
    groups = connected_components(pairs.select("a", "b"))
    return (pairs.join(groups.select(F.col("node").alias("a"), "group_id"), "a")
            .select(F.col("a").alias("book_a"), F.col("b").alias("book_b"), "jaccard", "group_id"))
