"""Small plan helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.session import saved


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a DataFrame whose scan gave fewer partitions than the cluster has cores.

    A large input already arrives in many splits and is returned unchanged, so
    this adds a shuffle only where a few unsplittable files would otherwise
    leave most cores idle during heavy per-row work.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order`` and number them 1..k.

    Spark plans this as a per-group limit before the window (WindowGroupLimit),
    so each task keeps only ``k`` rows per group in memory.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))


def exact_fraction(threshold: float) -> tuple[int, int]:
    """``threshold`` as a fraction ``p/q`` so similarity tests compare integers exactly."""
    from fractions import Fraction
    f = Fraction(str(threshold)).limit_denominator(10 ** 6)
    return f.numerator, f.denominator


def dense_ids(df: DataFrame, id_col: str, number_col: str) -> DataFrame:
    """``(id_col, number_col)``: the distinct ids numbered 0, 1, 2 ... in ascending order; null is left out.

    Ids are sorted by range, so no task holds them all; only the partitions'
    row counts are added up.
    """
    ids = saved(df.select(id_col).dropna().distinct().repartitionByRange(id_col).sortWithinPartitions(id_col)
                .withColumn("_at", F.monotonically_increasing_id()), "ids")
    part = F.shiftright("_at", 33).alias("_part")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ids.groupBy(part).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
              .select("_part", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift")))
    return (ids.select(id_col, "_at", part).join(starts, "_part")
            .select(id_col, (F.col("_at") + F.col("_shift")).alias(number_col)))
