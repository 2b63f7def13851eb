"""Point validation and clustering jobs: k-center, k-means++ seeding, assignment, objective."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.hashing import uniform, uniform_sql
from sparkmine.operators import clustering as C
from sparkmine.operators.spam import held_out_scores, train_filter, with_folds
from sparkmine.operators.util import spread
from sparkmine.session import saved, scratch_path
from sparkmine.sources.sinks import write_table
from sparkmine.sources.tables import read_table

DEFAULT_SEED = 42
POINT_WIDTH = 58

# Usable point rows: 58 values, none NULL, NaN or infinite.
CLEAN_POINTS_SQL = f"""
SELECT point_id, features FROM points
WHERE features IS NOT NULL AND len(features) = {POINT_WIDTH}
  AND NOT list_bool_or(list_transform(features, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
"""


def _dist_sql(a: str, b: str) -> str:
    """Squared distance of two lists, summed left to right."""
    return (f"list_reduce(list_transform(generate_series(1, len({a})), "
            f"lambda j: ({a}[j] - {b}[j]) * ({a}[j] - {b}[j])), lambda acc, x: acc + x)")


def seeding_sql(prefix: str, src: str, k: int, mode: str, first_order: str, seed: int = DEFAULT_SEED) -> list[str]:
    """CTEs ``{prefix}c1 .. {prefix}ck`` and ``{prefix}centers`` of one seeding over the CTE ``src``.

    ``mode`` is ``far`` (farthest-first) or ``race`` (k-means++ by the
    exponential race); ``first_order`` orders ``src`` to pick the first center.
    """
    parts = [f"{prefix}c1 AS MATERIALIZED (SELECT 1 AS center_no, point_id, features, NULL::DOUBLE AS chosen_dist "
             f"FROM {src} ORDER BY {first_order} LIMIT 1)",
             f"{prefix}d1 AS MATERIALIZED (SELECT p.point_id, p.features, "
             f"{_dist_sql('p.features', 'c.features')} AS d FROM {src} p, {prefix}c1 c)"]
    for i in range(2, k + 1):
        if mode == "far":
            order = "round(d, 9) DESC, point_id"
        else:
            order = f"-ln({uniform_sql(seed, str(i - 1), 'point_id')}) / d, point_id"
        parts.append(f"{prefix}c{i} AS MATERIALIZED (SELECT {i} AS center_no, point_id, features, d AS chosen_dist "
                     f"FROM {prefix}d{i - 1} WHERE d > 0 ORDER BY {order} LIMIT 1)")
        parts.append(f"{prefix}d{i} AS MATERIALIZED (SELECT p.point_id, p.features, "
                     f"least(p.d, {_dist_sql('p.features', 'c.features')}) AS d "
                     f"FROM {prefix}d{i - 1} p, {prefix}c{i} c)")
    union = " UNION ALL ".join(f"SELECT center_no, point_id, features, chosen_dist FROM {prefix}c{i}"
                               for i in range(1, k + 1))
    parts.append(f"{prefix}centers AS ({union})")
    return parts


def _nearest_sql(centers: str) -> str:
    d = _dist_sql("p.features", "c.features")
    return f"""(SELECT point_id, center_id, dist FROM (
  SELECT p.point_id, c.point_id AS center_id, {d} AS dist,
         row_number() OVER (PARTITION BY p.point_id ORDER BY round({d}, 9), c.point_id) AS rn
  FROM pts p, {centers} c) WHERE rn = 1)"""


def kcenter_sql(k: int = 10) -> str:
    """Farthest-first traversal from the lowest point id, as a chain of CTEs, one per round."""
    parts = [f"pts AS MATERIALIZED ({CLEAN_POINTS_SQL})"] + seeding_sql("", "pts", k, "far", "point_id")
    return "WITH " + ",\n".join(parts) + "\n"


def kmeanspp_sql(k: int = 10, seed: int = DEFAULT_SEED) -> str:
    """Seeded k-means++ seeding over all points, as a chain of CTEs."""
    first = f"{uniform_sql(seed, '0', 'point_id')}, point_id"
    parts = [f"pts AS MATERIALIZED ({CLEAN_POINTS_SQL})"] + seeding_sql("", "pts", k, "race", first, seed)
    return "WITH " + ",\n".join(parts) + "\n"


def comparison_sql(k: int = 10, coreset_size: int = 20, seed: int = DEFAULT_SEED) -> str:
    """k-means++ on a farthest-first coreset against k-means++ on all points, with objectives."""
    first_pp = f"{uniform_sql(seed, '0', 'point_id')}, point_id"
    parts = ([f"pts AS MATERIALIZED ({CLEAN_POINTS_SQL})"]
             + seeding_sql("k_", "pts", coreset_size, "far", f"{uniform_sql(seed, 'point_id')}, point_id")
             + ["core AS MATERIALIZED (SELECT point_id, features FROM k_centers)"]
             + seeding_sql("a_", "core", k, "race", first_pp, seed)
             + seeding_sql("b_", "pts", k, "race", first_pp, seed))
    return "WITH " + ",\n".join(parts) + f"""
SELECT 'coreset' AS method, center_no, point_id,
       (SELECT avg(dist) FROM {_nearest_sql('a_centers')}) AS objective FROM a_centers
UNION ALL
SELECT 'kmeanspp', center_no, point_id, (SELECT avg(dist) FROM {_nearest_sql('b_centers')}) FROM b_centers
"""


# The ten farthest-first centers.
KCENTER_SQL = kcenter_sql(10) + "SELECT center_no, point_id, chosen_dist FROM centers"

# Every point's nearest farthest-first center, ties to the lower center id.
NEAREST_CENTER_SQL = kcenter_sql(10) + "SELECT * FROM " + _nearest_sql("centers")

# Seeded k-means++ centers.
KMEANSPP_SQL = kmeanspp_sql(10) + "SELECT center_no, point_id, chosen_dist FROM centers"

# Every point's nearest k-means++ center.
CLUSTER_ASSIGNMENT_SQL = kmeanspp_sql(10) + "SELECT * FROM " + _nearest_sql("centers")

# Coreset against all-points k-means++ seeding.
COMPARISON_SQL = comparison_sql()

# Mean squared distance to the nearest farthest-first center.
KMEANS_OBJECTIVE_SQL = f"""
WITH a AS ({NEAREST_CENTER_SQL})
SELECT CAST(count(DISTINCT center_id) AS INTEGER) AS k, count(*) AS n, avg(dist) AS objective FROM a
"""


def clean_points(spark: SparkSession, base_dir: str, width: int = POINT_WIDTH) -> DataFrame:
    """The usable point rows, cached because the seeding jobs scan them once per round."""
    clean, _ = C.split_points(read_table(spark, base_dir, "points"), width)
    return spread(clean).persist(StorageLevel.MEMORY_AND_DISK)


def run_points_ingest(spark: SparkSession, points: DataFrame, output_dir: str,
                      width: int = POINT_WIDTH) -> DataFrame:
    """Write ``clean`` and ``quarantine`` tables under ``output_dir`` and return the clean one.

    Both are overwritten, so a re-run gives the same tables.
    """
    clean, bad = C.split_points(points, width)
    write_table(clean, f"{output_dir}/clean")
    write_table(bad, f"{output_dir}/quarantine")
    return spark.read.parquet(f"{output_dir}/clean")


def points_ingest_job(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate the point vectors, quarantine unusable rows and write the clean point table."""
    out = output_dir or scratch_path(spark, "points-ingest")
    return run_points_ingest(spark, read_table(spark, base_dir, "points"), out)


def _default_centers(points: DataFrame) -> list[int]:
    return [c["point_id"] for c in C.kcenter(points, 10)]


def nearest_center(spark: SparkSession, base_dir: str, centers: list[int] | None = None) -> DataFrame:
    """Every clean point's nearest center and squared distance.

    ``centers`` lists point ids; by default they are the ten farthest-first
    centers of the points.
    """
    pts = clean_points(spark, base_dir)
    ids = centers if centers is not None else _default_centers(pts)
    return C.assign(pts, C.center_vectors(pts, ids))


def kcenter(spark: SparkSession, base_dir: str, k: int = 10, first: int | None = None) -> DataFrame:
    """Farthest-first traversal: ``(center_no, point_id, chosen_dist)``."""
    pts = clean_points(spark, base_dir)
    return C.centers_frame(pts, C.kcenter(pts, k, first))


def kmeanspp(spark: SparkSession, base_dir: str, k: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded k-means++ seeding: ``(center_no, point_id, chosen_dist)``."""
    pts = clean_points(spark, base_dir)
    return C.centers_frame(pts, C.kmeanspp(pts, k, seed))


def kmeans_objective(spark: SparkSession, base_dir: str, centers: list[int] | None = None) -> DataFrame:
    """Mean squared distance of the clean points to their nearest listed center."""
    pts = clean_points(spark, base_dir)
    ids = centers if centers is not None else _default_centers(pts)
    return C.objective(pts, C.center_vectors(pts, ids))


def coreset_first(points: DataFrame, seed: int) -> int | None:
    """The point with the lowest seeded hash of its id."""
    row = (points.select("point_id", uniform(seed, F.col("point_id")).alias("u"))
           .orderBy("u", "point_id").limit(1).collect())
    return row[0]["point_id"] if row else None


def clustering_comparison_job(spark: SparkSession, base_dir: str, k: int = 10,
                              coreset_size: int = 20, seed: int = DEFAULT_SEED) -> DataFrame:
    """k-means++ seeding on all points against k-means++ on a farthest-first coreset.

    ``(method, center_no, point_id, objective)``; the objective is the mean
    squared distance of all points to the method's centers.
    """
    pts = clean_points(spark, base_dir)
    first = coreset_first(pts, seed)
    core = C.kcenter(pts, coreset_size, first) if first is not None else []
    core_pts = pts.where(F.col("point_id").isin([c["point_id"] for c in core]))
    methods = {"coreset": C.kmeanspp(core_pts, k, seed), "kmeanspp": C.kmeanspp(pts, k, seed)}
    parts = []
    for method, chosen in methods.items():
        cs = [(c["point_id"], c["features"]) for c in chosen]
        obj = (C.objective(pts, cs).select("objective").scalar() if cs
               else F.lit(None).cast("double"))
        parts.append(C.centers_frame(pts, chosen).select(
            F.lit(method).alias("method"), "center_no", "point_id", obj.alias("objective")))
    return parts[0].unionByName(parts[1])


def cluster_assignment_job(spark: SparkSession, base_dir: str, k: int = 10, seed: int = DEFAULT_SEED,
                           output_dir: str | None = None) -> DataFrame:
    """Seed ``k`` centers by k-means++, assign every point, write assignments and cluster sizes."""
    pts = clean_points(spark, base_dir)
    chosen = C.kmeanspp(pts, k, seed)
    assigned = C.assign(pts, [(c["point_id"], c["features"]) for c in chosen])
    out = output_dir or scratch_path(spark, "cluster-assignment")
    write_table(assigned, f"{out}/assignment")
    table = spark.read.parquet(f"{out}/assignment")
    sizes = table.groupBy("center_id").agg(F.count(F.lit(1)).alias("n"),
                                           F.avg("dist").alias("mean_dist"))
    write_table(sizes, f"{out}/cluster_sizes")
    return table


def kmeans_job(spark: SparkSession, base_dir: str, k: int = 10, seed: int = DEFAULT_SEED,
               output_dir: str | None = None) -> DataFrame:
    """Cluster all points by k-means from k-means++ seeds; write the assignment ``(point_id, cluster_no)``.

    Returns ``(cluster_no, center, n, mean_dist)``, one row per settled center.
    """
    pts = clean_points(spark, base_dir)
    centers = list(enumerate(C.kmeans(pts, [c["features"] for c in C.kmeanspp(pts, k, seed)]), 1))
    out = output_dir or scratch_path(spark, "kmeans")
    found = spark.createDataFrame(centers, "cluster_no int, center array<double>")
    if not centers:
        return found.select("*", F.lit(0).cast("bigint").alias("n"), F.lit(None).cast("double").alias("mean_dist"))
    write_table(C.assign(pts, centers).select("point_id", F.col("center_id").cast("int").alias("cluster_no"), "dist"), f"{out}/assignment")
    sizes = (spark.read.parquet(f"{out}/assignment").groupBy("cluster_no")
             .agg(F.count(F.lit(1)).alias("n"), F.avg("dist").alias("mean_dist")))
    return (found.join(sizes, "cluster_no", "left")
            .select("cluster_no", "center", F.coalesce("n", F.lit(0)).alias("n"), "mean_dist"))


def coreset_kmeans_objective(spark: SparkSession, base_dir: str, k: int = 10, coreset_size: int = 20,
                             seed: int = DEFAULT_SEED) -> DataFrame:
    """k-means++ on a farthest-first coreset, with and without weighing each coreset point by the points near it.

    One row per coreset point with its weight, its place in either draw, and
    the mean squared distance of all points to each draw.
    """
    pts = clean_points(spark, base_dir)
    core = C.kcenter(pts, coreset_size)
    schema = ("coreset_no int, point_id bigint, weight bigint, weighted_no int, unweighted_no int, "
              "weighted_objective double, unweighted_objective double")
    if not core:
        return spark.createDataFrame([], schema)
    near = C.assign(pts, [(c["point_id"], c["features"]) for c in core])
    weights = {r["center_id"]: r["count"] for r in near.groupBy("center_id").count().collect()}
    points = spark.createDataFrame([(c["point_id"], c["features"], weights[c["point_id"]]) for c in core if c["point_id"] in weights],
                                   "point_id bigint, features array<double>, weight bigint")
    places, objectives = [], []
    for weight in ("weight", None):
        drawn = C.kmeanspp(points, k, seed, weight)
        places.append({c["point_id"]: c["center_no"] for c in drawn})
        objectives.append(C.objective(pts, [(c["point_id"], c["features"]) for c in drawn]).first()["objective"])
    return spark.createDataFrame([(c["center_no"], c["point_id"], weights.get(c["point_id"], 0), *(p.get(c["point_id"]) for p in places), *objectives)
                                  for c in core], schema)


def spam_filter_job(spark: SparkSession, base_dir: str, folds: int = 5, seed: int = DEFAULT_SEED,
                    output_dir: str | None = None) -> DataFrame:
    """The chance of spam of every flagged e-mail, by a model that has seen neither it nor a copy of it.

    The last value of a point is its spam flag, the others are the inputs.  The
    model trained on all points is written to ``model`` below the output
    folder, the counts of right and wrong verdicts to ``verdicts``.
    """
    out = output_dir or scratch_path(spark, "spam-filter")
    clean, _ = C.split_points(read_table(spark, base_dir, "points"), POINT_WIDTH)
    flag = F.col("features")[POINT_WIDTH - 1]
    messages = saved(with_folds(clean.where(flag.isin(0.0, 1.0))
                                .select("point_id", F.slice("features", 1, POINT_WIDTH - 1).alias("inputs"), (flag == 1).alias("is_spam")),
                                folds, seed), "messages")
    scores = saved(held_out_scores(messages).select("point_id", "fold", "is_spam", "probability"), "scores")
    model = train_filter(messages)
    if model is not None:
        model.write().overwrite().save(f"{out}/model")
    write_table(scores.groupBy("is_spam", (F.col("probability") >= 0.5).alias("judged_spam")).count(), f"{out}/verdicts")
    return scores
