"""Benchmark passages in training documents, found by spaced seeds.

A seed is a mask over consecutive words: words at ignored places may differ.
Documents and benchmark items that share a seed's hash are laid over each
other at that place, and the words that agree are counted.  Short items have
seeds of adjacent words, so few that some always lie between the changed ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.session import saved

#: Places that count, for items of a whole window.
MASKS = ((0, 1, 2, 4, 7, 9), (0, 2, 3, 5, 8, 9))
#: Shorter items have seeds of so many adjacent words at most.
ADJACENT = 4
#: Items of fewer words must agree in all of them.
CHANGEABLE = 10
#: A table of at most so many rows (40 bytes each) is sent to every executor; a larger one is shuffled.
SMALL_ROWS = 1 << 20


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[ \t-\r]+"), "")


def _seeds(table: DataFrame, masks: list[tuple[int, ...]]) -> DataFrame:
    """``(key, place, mask, seed)`` for every mask at every place of ``words``, also where it reaches beyond the end; rows without words leave nulls."""
    def masked(number: int, mask: tuple[int, ...]) -> Column:
        return F.transform("codes", lambda code, i: F.xxhash64(F.lit(number), code, *[F.get("codes", i + k) for k in mask[1:]]))
    # Filters here, or an explode that drops empty arrays, would make Spark compute the arrays twice.
    return (table.select("key", F.transform("words", lambda w: F.xxhash64(w)).alias("codes"))
            .select("key", F.size("codes").alias("places"), F.concat(*[masked(*m) for m in enumerate(masks)]).alias("seeds"))
            .select("key", "places", F.posexplode_outer("seeds").alias("at", "seed"))
            .select("key", F.expr("at % nullif(places, 0)").alias("place"), F.expr("at div nullif(places, 0)").alias("mask"), "seed"))


def _small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= SMALL_ROWS else table


def row_key(id_col: str, text_col: str) -> Column:
    """Names a row by its id and text; rows alike in both share it."""
    return F.xxhash64(F.lit(0), id_col, text_col)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = 30,
                       percent: int = 80) -> DataFrame:
    """``(key, id, item_id, overlap)``: documents that hold ``percent``/100 or more of a benchmark passage.

    A passage is any ``window`` consecutive words of an item, or the whole item
    if it is shorter; ``overlap`` is the largest share of its words found at
    their places.  Lower-case forms of words are compared.  Items of fewer than
    ten words must be found whole; null and empty texts match nothing.  Rows alike in id and text give one
    row per item.
    """
    spark = docs.sparkSession
    size = F.size("item")
    needed = F.when(size < CHANGEABLE, 100).otherwise(percent)
    # Changed words cut an item into one piece more than there are; the longest is at least this long.
    piece = F.expr("size(item) div (size(item) * (100 - needed) div 100 + 1)")
    items = saved(benchmark.select(F.col(item_col).alias("item_id"), _words(item_text_col).alias("item")).where(size > 0)
                  .withColumn("needed", needed)
                  .withColumn("adjacent", F.when(size < window, F.greatest(F.lit(1), F.least(F.lit(ADJACENT), piece))).otherwise(0).cast("int"))
                  .withColumn("key", F.monotonically_increasing_id()), "items")
    kinds = sorted(r[0] for r in items.select("adjacent").distinct().collect())
    masks = [(kind, mask) for kind in kinds for mask in ([tuple(range(kind))] if kind else MASKS)]
    spans = spark.createDataFrame([(n, kind, mask[-1] + 1) for n, (kind, mask) in enumerate(masks)], "mask long, adjacent int, span int")
    masks = [mask for _, mask in masks] or list(MASKS)
    seeds = saved(_seeds(items.withColumnRenamed("item", "words"), masks).join(F.broadcast(spans), "mask")
                  .join(items.select("key", "adjacent", size.alias("size")), ["key", "adjacent"])
                  .where(F.col("place") + F.col("span") <= F.col("size")).select("key", "place", "seed").distinct(), "seeds")
    rows = docs.select(row_key(id_col, text_col).alias("key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    hits = saved(_seeds(rows.select("key", _words("text").alias("words")), masks)
                 .join(_small(seeds.select(F.col("key").alias("item_key"), F.col("place").alias("item_place"), "seed")), "seed")
                 .select("key", "item_key", (F.col("place") - F.col("item_place")).alias("shift")).distinct(), "hits")

    length = F.least(F.size("item"), F.lit(window))
    agree = F.transform("item", lambda word, i: (F.coalesce(F.get("words", i + F.col("shift")), F.lit("")) == word).cast("int"))
    shares = F.transform(F.sequence(F.lit(1), F.size("item") - F.col("length") + 1),
                         lambda start: F.aggregate(F.slice("agree", start, F.col("length")), F.lit(0), lambda a, b: a + b))
    # Stored first, as an expression used inside a lambda is computed anew for every element.
    by_row = hits.groupBy("key").agg(F.collect_list(F.struct("item_key", "shift")).alias("hits"))
    laid = saved(rows.join(F.broadcast(by_row) if hits.count() <= SMALL_ROWS else by_row, "key")
                 .select("key", "id", "hits", _words("text").alias("words")), "laid")
    return (laid.select("key", "id", "words", F.inline("hits"))
            .join(items.select(F.col("key").alias("item_key"), "item_id", "item", "needed"), "item_key")
            .withColumn("length", length).withColumn("agree", agree)
            .select("key", "id", "item_id", "needed", (F.array_max(shares) / F.col("length")).alias("overlap"))
            .where(F.col("overlap") * 100 >= F.col("needed"))
            .groupBy("key", "id", "item_id").agg(F.max("overlap").alias("overlap")))
