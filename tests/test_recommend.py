import math
import os

import numpy as np
import pandas as pd
from pyspark.sql import Row
from pyspark.sql import functions as F
from sparkmine.operators import ingest as I
from sparkmine.operators import recommend as R
from sparkmine.operators import similarity
from sparkmine.operators.util import dense_ids
from sparkmine.plans import rec_jobs
from tests.oracle import assert_same

RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint"
MOVIE_SCHEMA = "movie_id bigint, title string, genres string"


def test_ratings_ingest_matches_sql(spark, sf001):
    assert assert_same(rec_jobs.ratings_ingest_job(spark, sf001), rec_jobs.CLEAN_RATINGS_SQL, sf001) > 0


def test_neighbourhood_queries_match_sql(spark, sf001):
    assert_same(rec_jobs.user_neighbors(spark, sf001), rec_jobs.USER_NEIGHBORS_SQL, sf001)
    assert_same(rec_jobs.item_cf_recommendation_job(spark, sf001), rec_jobs.ITEM_CF_RECS_SQL, sf001)


def test_content_recommendations_match_sql(spark, sf001):
    assert_same(rec_jobs.content_recommendation_job(spark, sf001), rec_jobs.CONTENT_RECS_SQL, sf001)


def test_odd_rows_validation_and_winner(spark):
    # made-up ratings covering every defect and the winner rule
    movies = spark.createDataFrame([(1, " A (1999) ", "Drama|Sci-Fi"), (2, "A (1999)", "(no genres listed)")],
                                   MOVIE_SCHEMA)
    raw = spark.createDataFrame([
        (1, 1, 4.0, 10), (1, 1, 4.0, 10), (1, 1, 3.0, None), (1, 1, 2.0, 10), (1, 1, 5.0, 9),
        (2, 1, None, 5), (2, 1, 3.7, 5), (2, 9, 3.0, 5), (2, 2, 1.0, None), (2, 2, 0.5, None)],
        RATING_SCHEMA)
    good, bad = I.split_ratings(raw, movies)
    assert good.count() + bad.count() == raw.count()
    assert sorted(r.reason for r in bad.collect()) == ["null_rating", "off_scale", "unknown_movie"]
    clean = {(r.user_id, r.movie_id): (r.rating, r.ts, r.n_versions)
             for r in I.latest_ratings(I.merge_versions(None, good)).collect()}
    assert clean == {(1, 1): (4.0, 10, 4), (2, 2): (1.0, None, 2)}
    cat = {r.movie_id: r for r in I.clean_catalogue(movies).collect()}
    assert cat[1].title == "A (1999)" and cat[1].year == 1999 and cat[1].canonical_id == 1
    assert cat[2].canonical_id == 1 and cat[2].tags == ["(no genres listed)"]


def test_merging_batches_in_any_order_gives_the_same_table(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    raw = rec_jobs.read_table(spark, base, "ratings")
    movies = rec_jobs.read_table(spark, base, "movies")
    a, b = raw.randomSplit([0.5, 0.5], seed=3)
    g_a, _ = I.split_ratings(a, movies)
    g_b, _ = I.split_ratings(b, movies)
    g_all, _ = I.split_ratings(raw, movies)
    one = I.latest_ratings(I.merge_versions(I.merge_versions(None, g_b), g_a))
    whole = I.latest_ratings(I.merge_versions(None, g_all))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, whole.collect()))


def _small_ratings(spark):
    rng = np.random.default_rng(11)
    rows = []
    for u in range(1, 13):
        for m in rng.choice(np.arange(1, 16), size=rng.integers(2, 9), replace=False):
            rows.append((u, int(m), float(rng.integers(1, 11)) / 2, 0))
    return spark.createDataFrame(rows, RATING_SCHEMA)


def test_neighbors_match_brute_force_and_are_symmetric(spark):
    r = _small_ratings(spark)
    vec = {}
    for x in r.collect():
        vec.setdefault(x.user_id, {})[x.movie_id] = x.rating
    got = {(x.user_id, x.neighbor_id): x.sim for x in R.user_neighbors(r, k=3, block_size=4).collect()}
    for u, a in vec.items():
        sims = []
        for v, b in vec.items():
            if u == v:
                continue
            dot = sum(a[m] * b[m] for m in a if m in b)
            s = dot / (math.sqrt(sum(x * x for x in a.values())) * math.sqrt(sum(x * x for x in b.values())))
            if s > 0:
                sims.append((-round(s, 9), v, s))
        for _, v, s in sorted(sims)[:3]:
            assert math.isclose(got[(u, v)], s, rel_tol=1e-12)
        assert sum(1 for key in got if key[0] == u) == min(3, len(sims))


def test_predictions_skip_and_zero(spark):
    r = _small_ratings(spark)
    nb = R.user_neighbors(r, k=3, block_size=4)
    skip = {(x.user_id, x.movie_id): x for x in R.predict_user_cf(r, nb, "skip").collect()}
    zero = {(x.user_id, x.movie_id): x for x in R.predict_user_cf(r, nb, "zero").collect()}
    for key, s in skip.items():
        z = zero[key]
        if s.contributors == 0:
            assert s.prediction is None and z.prediction == 0.0
        else:
            assert z.prediction <= s.prediction + 1e-12


def test_evidence_of_users_and_films(spark):
    ratings = spark.createDataFrame([(1, 10, 4.0), (1, 11, 2.0), (2, 10, 5.0), (2, 12, 1.0), (3, 12, 3.0)],
                                    "user_id long, movie_id long, rating double")
    users = spark.createDataFrame([(1, 2, 0.5), (1, 3, 0.25)], "user_id long, neighbor_id long, sim double")
    films = spark.createDataFrame([(12, 10, 0.5), (12, 11, 0.25), (10, 11, 1.0)], "movie_id long, neighbor_id long, sim double")
    scores = lambda df: {(r.user_id, r.movie_id): (r.score, r.contributors) for r in df.collect()}
    assert scores(R.user_cf_scores(ratings, users)) == {(1, 12): (1.25 / 0.75, 2)}
    assert scores(R.item_cf_scores(ratings, films)) == {(1, 12): (2.5 / 0.75, 2)}
    known = {(r.user_id, r.movie_id): (r.prediction, r.contributors) for r in R.predict_item_cf(ratings, films).collect()}
    assert known == {(1, 10): (2.0, 1), (1, 11): (None, 0), (2, 10): (None, 0), (2, 12): (5.0, 1), (3, 12): (None, 0)}
    # what is sent per user, film and neighbour: two plain numbers
    assert [t for _, t in R._film_lists(ratings, "user_id", "rating").dtypes] == ["bigint", "array<bigint>", "array<double>"]


def test_hybrid_alpha_one_follows_content_order(spark, sf001):
    ratings = rec_jobs.clean_ratings(spark, sf001)
    movies = rec_jobs.read_table(spark, sf001, "movies")
    cf = R.item_cf_scores(ratings, R.item_neighbors(ratings))
    hyb = R.hybrid_recommendations(ratings, movies, cf, alpha=1.0)
    for row in hyb.limit(50).collect():
        assert math.isclose(row.hybrid, row.content, abs_tol=1e-12)


def test_bandit_laws(spark, sf001):
    served = rec_jobs.bandit_serving_job(spark, sf001)
    again = rec_jobs.bandit_serving_job(spark, sf001)
    rows = served.collect()
    n = len(rows)
    assert n == served.select("request_id").distinct().count()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again.collect()))
    ratings = rec_jobs.clean_ratings(spark, sf001)
    best = (ratings.groupBy("movie_id").agg(F.avg("rating").alias("r"))
            .orderBy(F.col("r").desc(), "movie_id").first().movie_id)
    assert all(x.movie_id == best for x in rows if not x.explored)
    share = sum(x.explored for x in rows) / n
    assert abs(share - 0.1) <= 4 * math.sqrt(0.09 / n) + 0.002


def test_factorization_beats_baseline(spark, sf001):
    out = rec_jobs.factorization_evaluation_job(spark, sf001).first()
    assert out.rmse <= 0.85 * out.baseline_rmse
    assert 0.18 <= out.test_rows / rec_jobs.clean_ratings(spark, sf001).count() <= 0.22


def test_explanations_share_liked_tags(spark):
    movies = spark.createDataFrame([(1, "A", "Drama|War"), (2, "B", "War|Comedy"), (3, "C", "Horror")],
                                   MOVIE_SCHEMA)
    ratings = spark.createDataFrame([(1, 1, 4.5, 0), (1, 3, 2.0, 0)], RATING_SCHEMA)
    recs = spark.createDataFrame([Row(user_id=1, rank=1, movie_id=2), Row(user_id=1, rank=2, movie_id=3)])
    got = {x.movie_id: x for x in R.explain_content(recs, ratings, movies).collect()}
    assert got[2].tags == ["Comedy", "War"] and got[2].shared_tags == ["War"]
    assert got[3].shared_tags == [] and "Horror" in got[3].explanation


def test_explanation_tags_match_sql(spark, sf001):
    got = rec_jobs.recommendation_explanation_job(spark, sf001)
    assert_same(got.drop("explanation"), rec_jobs.EXPLANATION_TAGS_SQL, sf001)
    assert got.where(F.col("explanation").isNull() | (F.col("explanation") == "")).count() == 0


def test_hybrid_matches_sql(spark, sf001):
    assert_same(rec_jobs.hybrid_recommendation_job(spark, sf001), rec_jobs.HYBRID_SQL, sf001)


def test_ingest_rerun_and_batches(spark, data_dir, tmp_out):
    base = os.path.join(data_dir, "odd")
    raw = rec_jobs.read_table(spark, base, "ratings")
    movies = rec_jobs.read_table(spark, base, "movies")
    a, b = raw.randomSplit([0.6, 0.4], seed=5)
    one = rec_jobs.run_ratings_ingest(spark, raw, movies, f"{tmp_out}/one")
    again = rec_jobs.run_ratings_ingest(spark, raw, movies, f"{tmp_out}/one")
    rec_jobs.run_ratings_ingest(spark, b, movies, f"{tmp_out}/two")
    two = rec_jobs.run_ratings_ingest(spark, a, movies, f"{tmp_out}/two")
    want = sorted(map(tuple, one.collect()))
    assert sorted(map(tuple, again.collect())) == want
    assert sorted(map(tuple, two.collect())) == want


def test_block_products_equal_a_dense_product(monkeypatch):
    monkeypatch.setattr(similarity, "DENSE_KEYS", 2)
    monkeypatch.setattr(similarity, "SPARSE_PRODUCTS", 5)
    rng = np.random.default_rng(4)
    sides = []
    for ids in (20, 13):
        full = rng.random((ids, 30)) * (rng.random((ids, 30)) < np.linspace(0, 0.9, 30))
        row, key = np.nonzero(full)
        order = rng.permutation(len(row))
        sides.append((full[np.unique(row)], pd.DataFrame({"id": row, "key": key * 10 ** 12, "value": full[row, key]}).iloc[order]))
    (a, left), (b, right) = sides
    lid, rid, products = similarity._block_products(left, right)
    assert lid.tolist() == sorted(set(left["id"])) and rid.tolist() == sorted(set(right["id"]))
    np.testing.assert_allclose(products, a @ b.T)
    assert not similarity._block_products(left, right.assign(key=-1))[2].any()


def test_dense_ids_are_ranks(spark):
    ids = [7, -3, 2 ** 60, 7, None, 0]
    found = dense_ids(spark.createDataFrame([(i,) for i in ids], "id long"), "id", "n").collect()
    assert sorted(map(tuple, found)) == [(-3, 0), (0, 1), (7, 2), (2 ** 60, 3)]


def test_genre_trends_match_sql(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")  # years are UTC in any session
    try:
        assert_same(rec_jobs.genre_trends_job(spark, sf001), rec_jobs.GENRE_TRENDS_SQL, sf001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_neighbors_of_large_blocks_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similarity, "MAX_BLOCK_ENTRIES", 400)
    rng = np.random.default_rng(8)
    full = np.round(rng.random((150, 40)) * 10) / 2 * (rng.random((150, 40)) < np.linspace(0.02, 0.6, 40))
    full[100:120] = full[0]  # ties
    full[140:, 1:] = 0
    rows = spark.createDataFrame([(int(u), int(m), float(full[u, m]), 0) for u, m in zip(*np.nonzero(full))], RATING_SCHEMA)
    got = {}
    for x in R.user_neighbors(rows, k=4).orderBy("user_id", "rank").collect():
        got.setdefault(x.user_id, []).append((x.neighbor_id, round(x.sim, 9)))
    norm = np.linalg.norm(full, axis=1)
    sims = np.divide(full @ full.T, np.outer(norm, norm), out=np.zeros((150, 150)), where=np.outer(norm, norm) > 0)
    np.fill_diagonal(sims, 0)
    for u in range(150):
        best = sorted((-round(s, 9), v) for v, s in enumerate(sims[u]) if s > 0)[:4]
        assert got.get(u, []) == [(v, -s) for s, v in best]


def test_blocks_of_users_grow_with_the_users():
    assert similarity.block_size_for(400_000, 16_000_000, 12) > 40_000
    assert similarity.block_size_for(400_000, 400_000_000, 12) == 2_000  # vectors of 1,000 entries
    assert similarity.block_size_for(100, 1_000, 12) == 256


def test_items_with_one_vector_are_scored_once(spark, monkeypatch):
    rng = np.random.default_rng(3)
    kinds = rng.integers(0, 3, (6, 4)).astype(float)
    vecs = {i + 100: kinds[rng.integers(6)].tolist() for i in range(60)}
    users = []
    for u in range(25):
        extra = sorted(int(x) for x in rng.choice(60, 7, replace=False) + 100)
        users.append((u, rng.integers(0, 3, 4).astype(float).tolist(),
                      sorted(int(x) for x in rng.choice(60, 30, replace=False) + 100), extra, rng.random(7).round(1).tolist()))
    table = spark.createDataFrame(users, "user_id long, vec array<double>, exclude array<long>, extra_ids array<long>, extra_vals array<double>")
    items = spark.createDataFrame(list(vecs.items()), "movie_id long, vec array<double>")
    sizes = []
    score = similarity._score_chunk
    monkeypatch.setattr(similarity, "_score_chunk", lambda users, vectors, *rest: sizes.append(len(vectors)) or score(users, vectors, *rest))
    for alpha, columns in ((0.5, table.columns), (None, ["user_id", "vec", "exclude"]), (None, ["user_id", "vec"])):
        got = {}
        for x in similarity.top_k_dense(table.select(columns), items, 4, alpha=alpha).orderBy("user_id", "rank").collect():
            got.setdefault(x.user_id, []).append((-round(x.score, 9), x.movie_id))
        for u, vec, exclude, ids, values in users:
            second = dict(zip(ids, values))
            total = {i: np.dot(vec, v) if alpha is None else alpha * np.dot(vec, v) + (1 - alpha) * second.get(i, 0) for i, v in vecs.items()}
            assert got[u] == sorted((-round(t, 9), i) for i, t in total.items() if "exclude" not in columns or i not in exclude)[:4]
    assert max(sizes) <= 6
