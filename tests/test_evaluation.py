import random
from datetime import datetime, timezone

from pyspark.sql import functions as F

from sparkmine.operators.bandit import training_rows

PAIR = "user_id long, movie_id long"
RATING = f"{PAIR}, rating double"


def test_training_rows_equal_brute_force(spark):
    # made-up ratings and requests at few moments, so that times tie and films are rated again
    rng = random.Random(3)
    ratings = [(rng.randrange(4), rng.randrange(5), rng.choice([1.0, 3.0, 4.0, 5.0]), rng.randrange(12)) for _ in range(120)]
    requests = [(i, rng.randrange(6), rng.randrange(-1, 13)) for i in range(80)]
    tags = {0: ["b"], 1: ["a", "b"], 2: ["a"], 3: [], 4: ["Z"]}
    want = {}
    for request, user, at in requests:
        latest = {m: r for _, m, r in sorted((t, m, r) for u, m, r, t in ratings if u == user and t <= at)}
        later = min(((t, m, -r) for u, m, r, t in ratings if u == user and t > at), default=(None, None, None))
        want[request] = (user, len(latest), sum(latest.values()) / len(latest) if latest else None,
                         sorted({tag for m, r in latest.items() if r >= 4 for tag in tags[m]}), later[1], later[2] and -later[2])
    asked = spark.createDataFrame([(i, u, datetime.fromtimestamp(t, timezone.utc)) for i, u, t in requests],
                                  "request_id long, user_id long, requested_at timestamp")
    got = training_rows(asked, spark.createDataFrame(ratings, f"{RATING}, ts long"),
                        spark.createDataFrame([(m, t) for m, ts in tags.items() for t in ts], "movie_id long, tag string"))
    assert {r.request_id: tuple(r)[1:] for r in got.collect()} == want
    assert got.where(F.col("liked_tags").isNull()).isEmpty()
