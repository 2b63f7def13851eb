"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a random order, up to ``repeats``
times over.  A copy of a document finishes at the words that its queue has
served by then, divided by the source's weight.  The mix is all copies in the
order of that time, cut where the budget of words is spent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.session import saved

#: A queue is summed in so many parts, so that no source is the work of one task.
PARTS = 1024


def source_targets(sources: DataFrame, weights: Sequence[float], repeats: int, share: float) -> DataFrame:
    """Add ``weight`` and ``target`` to rows of ``(queue, source_size)``, one per source.

    The weights are dealt to the sources in the order of ``queue`` and repeat.
    The budget is ``share`` of all words.  A target stops at ``repeats`` times
    its source's size, and the others share by weight what it leaves.
    """
    every = Window.orderBy("queue").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = (F.row_number().over(Window.orderBy("queue")) - 1) % len(weights)
    by_need = Window.orderBy(F.col("most") / F.col("weight"), "queue")
    filled = F.coalesce(F.sum("most").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sharing = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    # The time at which the budget is spent if the sources before this one are used up and no other.
    return (sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
            .withColumn("most", repeats * F.col("source_size"))
            .withColumn("budget", share * F.sum("source_size").over(every))
            .withColumn("time", (F.col("budget") - filled) / sharing)
            .withColumn("time", F.max(F.when(F.col("time") * F.col("weight") <= F.col("most"), F.col("time"))).over(every))
            .withColumn("target", F.least(F.col("most").cast("double"),
                                          F.coalesce(F.col("time") * F.col("weight"), F.col("most").cast("double"))))
            .select("queue", "source_size", "weight", "target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = (5, 2, 1), repeats: int = 3, share: float = 1.0,
                seed: int = 0) -> DataFrame:
    """How often the mix takes each document: ``(id, size, source_size, target, copies, taken)``.

    ``size`` counts words (longest runs without space and ``\\t`` to ``\\r``),
    ``taken`` is ``copies * size``.  Sources stand in code point order, those
    without a name last, as one source.  Null, empty and blank texts have size
    0 and are never taken.  Documents stay whole, so a source's words come as
    near to its target as its documents allow.  The order in a queue is drawn
    from id, size and ``seed``: rows alike in both are interchangeable, and
    reruns agree.
    """
    named = F.when(F.col(source_col).isNull(), "1").otherwise(F.concat(F.lit("0"), F.col(source_col).cast("string")))
    sizes = saved(docs.select(F.col(id_col).alias("id"), named.alias("queue"),
                              F.coalesce(F.regexp_count(text_col, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long").alias("size"))
                  .withColumn("draw", F.xxhash64(F.lit(seed), "id", "size"))
                  .withColumn("part", F.pmod("draw", F.lit(PARTS))), "sizes")
    parts = sizes.groupBy("queue", "part").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0))).drop("words")
    sources = source_targets(parts.groupBy("queue").agg(F.sum("words").alias("source_size")), weights, repeats, share)
    in_part = Window.partitionBy("queue", "part").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = saved(sizes.withColumn("served", F.sum("size").over(in_part))
                   .join(starts.join(sources, "queue"), ["queue", "part"])
                   .withColumn("finish", F.transform(
                       F.sequence(F.lit(0), F.lit(repeats - 1)),
                       lambda k: (k * F.col("source_size") + F.col("start") + F.col("served")) / F.col("weight")))
                   .select("id", "size", "source_size", "target", "finish"), "queued")

    line = saved(queued.where("size > 0").select("size", F.explode("finish").alias("finish"))
                 .repartitionByRange("finish").withColumn("stretch", F.spark_partition_id()), "line")
    stretches = (line.groupBy("stretch").agg(F.sum("size").alias("words"), F.max("finish").alias("last"))
                 .withColumn("by_then", F.sum("words").over(Window.orderBy("stretch"))))
    budget = queued.agg(F.sum("size") * share).first()[0] or 0
    inside = (line.join(stretches.where((F.col("by_then") > budget) & (F.col("by_then") - F.col("words") <= budget)), "stretch")
              .withColumn("spent", F.col("by_then") - F.col("words")
                          + F.sum("size").over(Window.partitionBy("stretch").orderBy("finish"))))
    ends = (inside.where(F.col("spent") <= budget).select("finish")
            .union(stretches.where(F.col("by_then") <= budget).select("last")))
    end = ends.agg(F.max("finish")).first()[0]
    copies = F.size(F.filter("finish", lambda t: t <= F.lit(end))) if end is not None else F.lit(0)
    return (queued.withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0))
            .select("id", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).cast("long").alias("taken")))
