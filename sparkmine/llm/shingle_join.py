"""Exact Jaccard self-join of documents on word shingles, by vertical partitioning.

All shingles stand in one global order, rarer ones first.  Two sets that reach
the threshold share a shingle in their first places of that order, which gives
the candidates.  The order is then cut into fragments; each candidate pair gets
its overlap counted fragment by fragment, and the counts are summed per pair.

Equal sets are one node throughout.  Within a list of sets that share a
shingle, all are first compared with a few leaders; what the links found so
far connect needs no further comparison, so a large group of near copies costs
a few comparisons per member.  Members still apart are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.words import mix, ngrams, slices, word_hashes
from sparkmine.operators.graph import connected_components
from sparkmine.session import saved

#: The order rests on counts of shingles in so many buckets; the table has this fixed size.
BUCKETS = 1 << 18
#: Bits of the filter that picks the rows to read again: 1 MB, whatever the input.
FILTER_BITS = 1 << 23


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Distinct shingle hashes of each text, ascending; the whole sequence if it is shorter."""
    for _, part in slices(texts):
        hashes, bounds = word_hashes(part)
        grams = ngrams(hashes, words)
        for start, stop in zip(bounds[:-1], bounds[1:]):
            if stop - start >= words:
                yield np.unique(grams[start:stop - words + 1])
            else:
                yield ngrams(hashes[start:stop], stop - start) if stop > start else grams[:0]


def _bucket(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(46)).astype(np.int64)


def _count_buckets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, part in slices(batch.column(0)):
                counts += np.bincount(_bucket(np.concatenate([*_sets(part, words)])), minlength=BUCKETS)
        used = np.flatnonzero(counts)
        for k in range(0, len(used), 1 << 16):
            part = used[k:k + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(counts[part])], ["bucket", "n"])
    return run


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([*arrays, np.empty(0, np.uint64)]).view(np.int64))


def _print(tokens: np.ndarray) -> bytes:
    """128-bit fingerprint of a set."""
    return mix(tokens).sum(dtype=np.uint64).tobytes() + mix(~tokens).sum(dtype=np.uint64).tobytes()


def _first_places(words: int, percent: int, counts):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, firsts = [], [], []
            for tokens in _sets(batch.column(1), words):
                n = len(tokens)
                order = np.lexsort((tokens, counts.value[_bucket(tokens)]))
                sizes.append(n)
                prints.append(_print(tokens))
                firsts.append(tokens[order[:n - -(-percent * n // 100) + 1]])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), _lists(firsts)],
                ["id", "n", "print", "first"])
    return run


def _fragments(words: int, counts, pivots: np.ndarray):
    """The set of each text, cut at the pivots of the global order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, numbers, parts = [], [], []
            for tokens in _sets(batch.column(0), words):
                at = np.searchsorted(pivots, counts.value[_bucket(tokens)])
                for k in np.unique(at):
                    prints.append(_print(tokens)), numbers.append(k), parts.append(tokens[at == k])
            yield pa.RecordBatch.from_arrays(
                [pa.array(prints, pa.binary()), pa.array(numbers, pa.int32()), _lists(parts)],
                ["print", "fragment", "tokens"])
    return run


def _with_ids_of(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` whose id is in ``wanted``, and some others, without a shuffle of the texts.

    The ids set bits of a filter, kept as rows of 4 kB that every executor gets.
    """
    bit = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    bits = (wanted.select(F.bitmap_bucket_number(bit).alias("part"), F.bitmap_bit_position(bit).alias("at"))
            .groupBy("part").agg(F.bitmap_construct_agg("at").alias("bits")))
    byte = F.conv(F.hex(F.expr("substring(bits, cast(at div 8 as int) + 1, 1)")), 16, 10).cast("int")
    return (rows.withColumn("part", F.bitmap_bucket_number(bit)).withColumn("at", F.bitmap_bit_position(bit))
            .join(F.broadcast(bits), "part").where(F.getbit(byte, (F.col("at") % 8).cast("int")) == 1)
            .select(*rows.columns))


def _may_reach(percent: int, a: str, b: str) -> Column:
    """Whether two sets can share enough: by their sizes, and by the places of a shared shingle."""
    sizes = F.col(f"{a}.n") + F.col(f"{b}.n")
    need = F.ceil(percent * sizes / (100 + percent) - 1e-9)
    return ((F.col(f"{a}.place") <= F.col(f"{a}.n") - need) & (F.col(f"{b}.place") <= F.col(f"{b}.n") - need)
            & (F.least(f"{a}.n", f"{b}.n") >= need))


def _pair(a: str, b: str) -> list[Column]:
    return [F.least(f"{a}.node", f"{b}.node").alias("a"), F.greatest(f"{a}.node", f"{b}.node").alias("b")]


def shingle_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                   percent: int = 80, fragments: int = 8, leaders: int = 1) -> DataFrame:
    """Sizes of the documents' shingle sets, and their groups by Jaccard of ``percent``/100 or more.

    Returns ``(id, n_shingles, component_id)`` for every row: ``component_id``
    is the lowest id that links reach, the row's own included.  No link between
    different sets is missed.  Ids are whole numbers; repeated ids stay separate
    rows, and a null id counts only where its group has no other.  A text of
    fewer than ``words`` words is one shingle; null texts and texts without
    words have size 0 and link with nothing.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    table = (rows.select("text").mapInArrow(_count_buckets(words), "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(BUCKETS, np.int64)
    counts[table["bucket"].to_numpy()] = table["n"].to_numpy()
    levels = np.sort(counts)
    pivots = np.unique(levels[np.searchsorted(np.cumsum(levels), levels.sum() * np.arange(1, fragments) / fragments)])
    counts = spark.sparkContext.broadcast(counts)

    sets = saved(rows.mapInArrow(_first_places(words, percent, counts),
                                 "id long, n long, print binary, first array<long>"), "sets")
    nodes = saved(sets.where("n > 0").groupBy("print")
                  .agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("first").alias("first"))
                  .withColumn("node", F.monotonically_increasing_id()), "nodes")
    places = nodes.select("node", "n", F.posexplode("first").alias("place", "token"))
    lists = places.groupBy("token").count().where("count > 1").select("token")
    shared = saved(places.join(lists, "token"), "shared")

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs that reach the threshold; overlaps are counted by fragment and summed."""
        sizes = nodes.select("node", "n")
        near = saved(nodes.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node")
                     .select("node", "print", "id"), "near")
        cut = saved(_with_ids_of(rows, near).select("text")
                    .mapInArrow(_fragments(words, counts, pivots), "print binary, fragment int, tokens array<long>")
                    .join(near.select("node", "print"), "print")
                    .groupBy("print", "fragment").agg(F.first("node").alias("node"), F.first("tokens").alias("tokens")), "fragments")
        overlap = (pairs.join(cut.select(F.col("node").alias("a"), "fragment", F.col("tokens").alias("ta")), "a")
                   .join(cut.select(F.col("node").alias("b"), "fragment", F.col("tokens").alias("tb")), ["b", "fragment"])
                   .select("a", "b", F.size(F.array_intersect("ta", "tb")).alias("part"))
                   .groupBy("a", "b").agg(F.sum("part").alias("both")))
        return (overlap.join(sizes.toDF("a", "na"), "a").join(sizes.toDF("b", "nb"), "b")
                .where(100 * F.col("both") >= percent * (F.col("na") + F.col("nb") - F.col("both"))).select("a", "b"))

    stars = []
    for turn in range(leaders):
        first = shared.groupBy("token").agg(
            F.min(F.struct(F.xxhash64(F.lit(turn), "node").alias("p"), "node", "n", "place")).alias("l"))
        stars.append(shared.alias("x").join(first.select("token", "l.*").alias("l"), "token")
                     .where((F.col("x.node") != F.col("l.node")) & _may_reach(percent, "x", "l"))
                     .select(*_pair("x", "l")))
    tried = stars[0]
    for more in stars[1:]:
        tried = tried.union(more)
    tried = saved(tried.distinct(), "tried")
    links = saved(linked(tried), "links")
    group = connected_components(links).withColumnRenamed("group_id", "g")

    members = shared.join(group, "node", "left").withColumn("g", F.coalesce("g", "node"))
    members = saved(members, "members")
    apart = (members.groupBy("token").agg(F.min("g").alias("low"), F.max("g").alias("high"), F.mode("g").alias("main"))
             .where("low <> high"))
    rest = saved(members.join(apart, "token").where("g <> main").alias("x").join(members.alias("y"), "token")
            .where((F.col("x.g") != F.col("y.g")) & _may_reach(percent, "x", "y")).select(*_pair("x", "y")).distinct()
            .join(tried, ["a", "b"], "left_anti"), "rest")
    links = links.union(saved(linked(rest), "links"))
    group = connected_components(links).withColumnRenamed("group_id", "g")

    named = (nodes.select("node", "print", "id").join(group, "node", "left")
             .withColumn("g", F.coalesce("g", "node")))
    lowest = named.groupBy("g").agg(F.min("id").alias("component_id"))
    return (sets.select("id", "n", "print").join(named.join(lowest, "g").select("print", "component_id"), "print", "left")
            .select("id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))
