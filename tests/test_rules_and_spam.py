import math
import random
from itertools import combinations

from pyspark.sql import functions as F

from sparkmine.operators.rules import liked_together
from sparkmine.operators.spam import held_out_scores, with_folds
from sparkmine.plans import cluster_jobs


def test_film_rules_equal_brute_force(spark):
    # made-up tastes: four films liked together by many, others at random
    rng = random.Random(11)
    likes = {u: {m for m in range(8) if rng.random() < 0.25} | ({1, 2, 3, 4} if u % 4 == 0 else set()) for u in range(60)}
    fans = {s: sum(s <= own for own in map(frozenset, likes.values())) for k in range(1, 9) for s in map(frozenset, combinations(range(8), k))}
    users = sum(map(bool, likes.values()))
    want = {(tuple(sorted(s - {m})), m): (n, n / fans[s - {m}], n / fans[s - {m}] / (fans[frozenset([m])] / users))
            for s, n in fans.items() if len(s) > 1 and n >= 6 and 100 * n >= 12 * users for m in s}
    rows = [(u, m, 4.0) for u, own in likes.items() for m in own] + [(99, 1, 3.5), (98, 2, 1.0)]
    got = liked_together(spark.createDataFrame(rows, "user_id long, movie_id long, rating double"), 4.0, 6, 12)
    found = {(tuple(r.liked), r.movie_id): tuple(r)[2:] for r in got.collect()}
    assert found.keys() == want.keys() and max(len(s) for s, _ in found) >= 3
    assert all(math.isclose(a, b) for key in want for a, b in zip(found[key], want[key]))
    assert liked_together(got.sparkSession.createDataFrame([], "user_id long, movie_id long, rating double")).isEmpty()


def test_spam_scores_beat_the_overall_share(spark, sf001, tmp_out):
    rows = cluster_jobs.spam_filter_job(spark, sf001, output_dir=tmp_out).collect()
    loss = lambda pairs: -sum(math.log(p if spam else 1 - p) for spam, p in pairs) / len(rows)
    share = sum(r.is_spam for r in rows) / len(rows)
    ratio = loss([(r.is_spam, min(max(r.probability, 0.001), 0.999)) for r in rows]) / loss([(r.is_spam, share) for r in rows])
    assert ratio <= 0.35
    assert {r.fold for r in rows} == {1, 2, 3, 4, 5}
    assert spark.read.parquet(f"{tmp_out}/verdicts").agg(F.sum("count")).first()[0] == len(rows)


def test_flags_of_a_fold_do_not_change_its_scores(spark):
    # made-up messages of two inputs; 0.0 and -0.0 are the same input
    rng = random.Random(2)
    rows = [(i, [float(i % 7), rng.choice([0.0, -0.0, 1.0])], i % 7 > 3) for i in range(200)]
    messages = with_folds(spark.createDataFrame(rows, "point_id long, inputs array<double>, is_spam boolean"))
    before = {r.point_id: (tuple(r.inputs), r.fold, r.probability) for r in held_out_scores(messages).collect()}
    assert len({(inputs, fold, p) for inputs, fold, p in before.values()}) == len({inputs for inputs, _, _ in before.values()})
    one = next(fold for _, fold, _ in before.values())
    turned = messages.withColumn("is_spam", F.when(F.col("fold") == one, ~F.col("is_spam")).otherwise(F.col("is_spam")))
    after = {r.point_id: r.probability for r in held_out_scores(turned).where(F.col("fold") == one).collect()}
    assert after and all(math.isclose(p, before[i][2], rel_tol=1e-9) for i, p in after.items())
    assert held_out_scores(messages.limit(0)).isEmpty()
