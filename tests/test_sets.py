import itertools
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Row

from sparkmine.functions.hashing import minhash_coefficients
from sparkmine.operators import sets as S
from sparkmine.plans import set_jobs
from tests.oracle import assert_same


def _brute(sets, threshold):
    out = {}
    for (a, x), (b, y) in itertools.combinations(sorted(sets.items()), 2):
        inter = len(x & y)
        if inter and Fraction(inter, len(x | y)) >= Fraction(str(threshold)):
            out[(a, b)] = inter
    return out


def test_jaccard_join_equals_brute_force(spark):
    raw = {1: {1, 2, 3, 4}, 2: {1, 2, 3, 5}, 3: {1, 2}, 4: {9}, 5: {9}, 6: {1, 2, 3, 4},
           7: set(range(10, 30)), 8: set(range(10, 20)), 9: {4, 5}}
    rows = [Row(id=k, e=e) for k, v in raw.items() for e in v] + [Row(id=1, e=1)]
    sets = S.entity_sets(spark.createDataFrame(rows), "id", "e")
    for th in (0.5, 0.6, 0.25, 1.0):
        got = {(r.a, r.b): r.common for r in S.jaccard_join(sets, th, "id").collect()}
        assert got == _brute(raw, th), th
    # a pair exactly at the threshold is kept: |{10..19}| / |{10..29}| = 0.5
    assert (7, 8) in {(r.a, r.b) for r in S.jaccard_join(sets, 0.5, "id").collect()}


def test_common_elements_make_few_candidates(spark):
    """Element 0 is in every set, but no two sets are alike."""
    pairs = spark.range(1, 401).selectExpr("id", "explode(array(0, id, id + 1000)) AS e")
    sets = S.entity_sets(pairs.union(spark.createDataFrame([(401, 0), (402, 0)], "id long, e long")), "id", "e")
    assert [tuple(r) for r in S.jaccard_candidates(sets, 1, 2, "id").collect()] == [(401, 402)]


def test_set_join_of_random_sets_equals_brute_force(spark):
    rng = np.random.default_rng(11)
    raw = {k: set((rng.random(int(rng.integers(1, 9 if k % 3 else 60))) ** 3 * 40).astype(int).tolist()) for k in range(220)}
    sets = S.entity_sets(spark.createDataFrame([(k, e) for k, v in raw.items() for e in v], "id long, e long"), "id", "e")
    for th in (0.5, 0.6, 0.35, 0.05):
        assert {(r.a, r.b): r.common for r in S.jaccard_join(sets, th, "id").collect()} == _brute(raw, th), th


def test_user_set_queries_match_sql(spark, sf001):
    assert_same(set_jobs.user_movie_sets(spark, sf001), set_jobs.USER_MOVIE_SETS_SQL, sf001)
    assert_same(set_jobs.jaccard_join(spark, sf001), set_jobs.JACCARD_JOIN_SQL, sf001)
    assert_same(set_jobs.set_minhash(spark, sf001), set_jobs.SET_MINHASH_SQL, sf001)
    assert_same(set_jobs.minhash_join(spark, sf001), set_jobs.MINHASH_JOIN_SQL, sf001)
    assert_same(set_jobs.lsh_candidates(spark, sf001), set_jobs.LSH_CANDIDATES_SQL, sf001)
    assert_same(set_jobs.lsh_capture_probability(spark, sf001), set_jobs.LSH_CAPTURE_SQL, sf001)


def test_minhash_small_modulus_and_equal_sets(spark):
    coeffs = minhash_coefficients(16, 7, 2039)
    df = spark.createDataFrame([Row(id=1, e=5000), Row(id=1, e=3), Row(id=2, e=3), Row(id=2, e=5000),
                                Row(id=3, e=17)])
    sets = S.entity_sets(df, "id", "e")
    sig = {r.id: r.signature for r in S.set_minhash(sets, coeffs, "id", 2039).collect()}
    assert sig[1] == sig[2] and all(0 <= v < 2039 for v in sig[3])
    a, b = coeffs[0]
    assert sig[3][0] == (a * (17 % 2039) + b) % 2039
    pairs = {(r.a, r.b): r.estimate for r in S.minhash_join(
        S.set_minhash(sets, coeffs, "id", 2039), 16, 0.5, "id").collect()}
    assert pairs[(1, 2)] == 1.0


def test_lsh_equal_sets_collide_in_all_bands(spark):
    df = spark.createDataFrame([Row(id=i, e=e) for i in (1, 2) for e in range(40)])
    sig = S.set_minhash(S.entity_sets(df, "id", "e"), minhash_coefficients(20, 1), "id")
    cand = S.band_candidates(sig, S.lsh_bands(20, 5), "id").collect()
    assert [(r.a, r.b, r.bands) for r in cand] == [(1, 2, 4)]


def test_band_collisions_are_counted_for_all_copies(spark, tmp_out):
    """Made-up users, several with the same films: errors equal those of all pairs, and no side of the join is broadcast."""
    rng = np.random.default_rng(8)
    raw = {k: tuple(sorted(set(rng.integers(0, 14, size=1 + k % 6).tolist()))) for k in range(60)}
    ratings = spark.createDataFrame([(u, m, 4.0, 1) for u, films in raw.items() for m in films], "user_id long, movie_id long, rating double, ts long")
    ratings.write.parquet(f"{tmp_out}/ratings.parquet")
    exact = set(_brute({k: set(v) for k, v in raw.items()}, 0.6))
    sets = S.entity_sets(ratings, "user_id", "movie_id")
    wrong, missed = [], []
    for run in range(2):
        sig = S.set_minhash(sets, minhash_coefficients(12, 42, salt=f"lsh0-run{run}"), "user_id")
        found = {(r.a, r.b) for r in S.band_candidates(sig, S.lsh_bands(12, 3), "user_id").collect()}
        rows = S.band_collisions(sig, [(7, *band) for band in S.lsh_bands(12, 3)], "user_id")
        assert sorted(map(tuple, rows.collect())) == sorted((7, a, b) for a, b in found)
        assert "SortMergeJoin" in rows._jdf.queryExecution().executedPlan().toString()
        wrong.append(len(found - exact))
        missed.append(len(exact - found))
    row, = set_jobs.lsh_experiment_job(spark, tmp_out, settings=[(12, 3, 4)], runs=2).collect()
    assert tuple(row) == (12, 3, 4, 2, len(exact), sum(wrong) / 2, sum(missed) / 2)


def test_signature_join_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 6, size=(60, 24))
    near = base[:40].copy()
    near[rng.random(near.shape) < 0.45] = 7  # around the threshold of half the positions
    signatures = np.concatenate([base, near, np.repeat(base[:1], 30, axis=0)]).tolist()
    df = spark.createDataFrame([(k, s) for k, s in enumerate(signatures)], "id long, signature array<long>")
    for threshold in (0.5, 0.25, 1.0):
        want = {}
        for (a, x), (b, y) in itertools.combinations(enumerate(signatures), 2):
            k = sum(u == v for u, v in zip(x, y))
            if k >= threshold * 24:
                want[(a, b)] = k / 24
        rows = S.minhash_join(df, 24, threshold).collect()
        assert len(rows) == len(want) and {(r.a, r.b): r.estimate for r in rows} == want, threshold


def test_signature_join_compares_few_pairs(spark, sf001):
    sig = set_jobs.set_minhash(spark, sf001).withColumnRenamed("user_id", "id")
    n = sig.count()
    assert S.signature_candidates(sig, 100, 50, []).count() < n * (n - 1) / 2 / 20


def test_shingle_similarity_matches_python(spark):
    texts = {1: "  The cat sat\r\n", 2: "the cat sat", 3: "dog", 4: "", 5: "Καλή μέρα 😀 cat"}
    books = spark.createDataFrame([Row(book_id=k, file_name=str(k), text=v) for k, v in texts.items()])
    clean = books.select("book_id", set_jobs.lower_strip("text").alias("text"))
    clean = clean.select("book_id", "text", set_jobs.words("text").alias("words"))
    sets = {r.book_id: r for r in set_jobs.shingle_sets(clean).collect()}

    def py(t, kind):
        t = t.lower().strip()
        if kind == "word2":
            w = t.split()
            return {w[i] + " " + w[i + 1] for i in range(len(w) - 1)}
        k = int(kind[-1])
        return {t[i:i + k] for i in range(len(t) - k + 1)}

    for k, t in texts.items():
        for kind in ("char2", "char3", "word2"):
            assert set(sets[k][kind]) == py(t, kind), (k, kind)
    rows = S.all_pairs_by_blocks(
        set_jobs.shingle_sets(clean), "book_id", set_jobs._jaccard_block(["char3"]),
        "book_a long, book_b long, kind string, jaccard double", block_size=2).collect()
    got = {(r.book_a, r.book_b): r.jaccard for r in rows}
    assert len(got) == 10 and got[(1, 2)] == 1.0 and got[(3, 4)] == 0.0


def test_pair_jaccard_equals_brute_force():
    rng = np.random.default_rng(5)
    raw = {k: set(rng.integers(0, 12, size=k % 7).tolist()) for k in range(20)}
    frame = pd.DataFrame({"book_id": list(raw), "g": [np.array(sorted(v), dtype=np.int64) for v in raw.values()]})
    i, j, a, b = S.pair_ids(frame["book_id"], frame["book_id"], True)
    for x, y, jaccard in zip(a, b, S.pair_jaccard(frame["g"], frame["g"], i, j)):
        assert jaccard == (len(raw[x] & raw[y]) / len(raw[x] | raw[y]) if raw[x] and raw[y] else 0.0)
    assert len(a) == 190


def test_pair_blocks_stay_few(spark):
    """Each item is sent once per block, so blocks must not be small; within them every pair is met once."""
    def sizes(left, right, same):
        yield pd.DataFrame({"sent": [len(left) if same else 0], "pairs": [len(S.pair_ids(left["k"], right["k"], same)[0])]})

    items = spark.range(1500).withColumnRenamed("id", "k")
    for block_size in (None, 1500):  # several blocks of one tile, one block of two tiles
        pairs = S.all_pairs_by_blocks(items, "k", sizes, "sent long, pairs long", block_size)
        assert pairs.agg({"pairs": "sum"}).first()[0] == 1500 * 1499 // 2 and pairs.count() <= 10
