"""Set similarity: exact Jaccard joins, MinHash signatures, LSH banding and their error sweeps.

Sets are kept as sorted arrays, one row per set.  Similarity joins never
compare all pairs: the exact joins index only the rarest elements of each set
(Bayardo, Ma and Srikant 2007) or signature, and the approximate one bands of
positions.  All verify candidates exactly.  Signatures are computed with
NumPy inside Arrow-batched Pandas UDFs, one set per row.
"""

from __future__ import annotations

import math
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmine.functions.hashing import MERSENNE_31, md5_u32
from sparkmine.operators.similarity import common_elements
from sparkmine.operators.util import exact_fraction
from sparkmine.session import saved


def entity_sets(df: DataFrame, id_col: str, elem_col: str) -> DataFrame:
    """Distinct elements of every id as a sorted array, with its size ``n``."""
    return (df.groupBy(id_col).agg(F.sort_array(F.collect_set(elem_col)).alias("elems"))
            .withColumn("n", F.size("elems").cast("bigint")))


# 64-bit words of a set's sketch.
SKETCH_WORDS = 4


def _sketch(elems: Column) -> list[Column]:
    """A bitmap of the hashed elements, in ``SKETCH_WORDS`` words."""
    def word(i: int) -> Column:
        def add(bits: Column, e: Column) -> Column:
            h = F.xxhash64(e)
            bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(h, 8).bitwiseAND(63).cast("int"))
            return bits.bitwiseOR(F.when(F.pmod(h, F.lit(SKETCH_WORDS)) == i, bit).otherwise(F.lit(0).cast("long")))
        return F.aggregate(elems, F.lit(0).cast("long"), add)

    return [word(i).alias(f"w{i}") for i in range(SKETCH_WORDS)]


def jaccard_candidates(sets: DataFrame, p: int, q: int, id_col: str) -> DataFrame:
    """Pairs ``a < b`` of sets that can have ``|A & B| / |A | B| >= p / q``; no such pair is missed.

    Such a pair has ``(p + q) * common >= p * (n_a + n_b)``.  Elements are
    ordered by global frequency, rarest first.  The first element that a pair
    shares leaves at most ``n - pos`` common ones, which bounds the size of
    the other set; so the larger set looks for smaller ones by element and
    class of size, and an element that many sets hold joins few of them.
    Where the sketches of two sets differ, each bit stands for an element that
    only one of them has; pairs that differ too much never become rows.
    """
    long = sets.where(F.col("n") > 0).select(id_col, F.explode("elems").alias("e"))
    freq = long.groupBy("e").agg(F.count(F.lit(1)).alias("f"))
    ordered = (long.join(freq, "e").groupBy(id_col).agg(F.sort_array(F.collect_list(F.struct("f", "e"))).alias("cells"))
               .select(F.col(id_col).alias("id"), F.size("cells").cast("long").alias("n"), F.col("cells.e").alias("elems")))
    words = [f"w{i}" for i in range(SKETCH_WORDS)]
    first = F.slice("elems", F.lit(1), (F.col("n") - F.ceil(F.col("n") * p / q) + 1).cast("int"))
    places = (ordered.select("id", "n", *_sketch(F.col("elems")), first.alias("first"))
              .select("id", "n", *words, F.posexplode("first").alias("pos", "e")).withColumn("rest", F.col("n") - F.col("pos")))
    size_class = lambda n: F.floor(F.log2(n) * 2).cast("int")
    least = F.ceil(F.col("n") * p / q)
    most = F.least("n", F.floor(F.col("rest") * (p + q) / p) - F.col("n"))
    large = (places.where(most >= least)
             .select("*", F.explode(F.sequence(size_class(least), size_class(most))).alias("class")).alias("x"))
    small = places.where(F.col("rest") * (p + q) >= F.col("n") * (2 * p)).withColumn("class", size_class(F.col("n"))).alias("y")
    x, y = ({c: F.col(f"{side}.{c}") for c in ("id", "n", "rest", "e", "class", *words)} for side in "xy")
    total = x["n"] + y["n"]
    differ = sum(F.bit_count(x[w].bitwiseXOR(y[w])) for w in words)
    return (large.join(small, (x["e"] == y["e"]) & (x["class"] == y["class"])
                       & ((y["n"] < x["n"]) | ((y["n"] == x["n"]) & (y["id"] < x["id"])))
                       & (F.least(x["rest"], y["rest"]) * (p + q) >= total * p) & ((total - differ) * (p + q) >= total * (2 * p)))
            .select(F.least(x["id"], y["id"]).alias("a"), F.greatest(x["id"], y["id"]).alias("b"))
            .repartition(int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "a", "b").distinct())


def jaccard_join(sets: DataFrame, threshold: float = 0.5, id_col: str = "id") -> DataFrame:
    """Every pair ``a < b`` of non-empty sets with ``|A & B| / |A | B| >= threshold``.

    ``sets`` has ``(id, elems, n)``.  The candidates are verified exactly with
    integer arithmetic, so a pair exactly at the threshold is kept.
    """
    p, q = exact_fraction(threshold)
    if p <= 0:
        raise ValueError("threshold must be positive")
    return verify_pairs(jaccard_candidates(sets, p, q, id_col), sets, id_col, p, q)


def verify_pairs(cand: DataFrame, sets: DataFrame, id_col: str, p: int, q: int) -> DataFrame:
    """Exact Jaccard of candidate pairs ``(a, b)``; keep those with ``common/union >= p/q``."""
    sa = sets.select(F.col(id_col).alias("a"), F.col("elems").alias("ea"), F.col("n").alias("na"))
    sb = sets.select(F.col(id_col).alias("b"), F.col("elems").alias("eb"), F.col("n").alias("nb"))
    common = F.size(F.array_intersect("ea", "eb")).cast("bigint")
    j = (cand.join(sa, "a").join(sb, "b")
         .select("a", "b", common.alias("common"), "na", "nb"))
    union = F.col("na") + F.col("nb") - F.col("common")
    return (j.where((F.col("common") > 0) & (F.col("common") * F.lit(q) >= union * F.lit(p)))
            .select("a", "b", "common", (F.col("common") / union).alias("jaccard")))


def _coeff_arrays(coeffs: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    a = np.array([c[0] for c in coeffs], dtype=np.int64)
    b = np.array([c[1] for c in coeffs], dtype=np.int64)
    return a, b


def _remainder(values: np.ndarray, modulus: int) -> np.ndarray:
    """``values % modulus`` of values below ``2^62``; by ``2^31 - 1`` it takes no division."""
    if modulus != MERSENNE_31:
        return values % modulus
    for _ in range(2):
        values = (values & MERSENNE_31) + (values >> 31)
    values[values == MERSENNE_31] = 0
    return values


def minhash_udf(coeffs: list[tuple[int, int]], modulus: int = MERSENNE_31):
    """A Pandas UDF: array of non-negative integers -> MinHash signature.

    ``signature[i] = min_x (a_i * (x mod m) + b_i) mod m`` in exact 64-bit
    integer arithmetic (``a_i, x < 2^31``).  An empty set gives NULL.
    """
    if modulus > 2 ** 31:
        raise ValueError("modulus must be at most 2^31 so products fit in 64 bits")
    a, b = _coeff_arrays(coeffs)

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def signature(sets: pd.Series) -> pd.Series:
        out = []
        for s in sets:
            if s is None or len(s) == 0:
                out.append(None)
                continue
            x = np.asarray(s, dtype=np.int64) % modulus
            best = np.full(a.shape[0], np.iinfo(np.int64).max, dtype=np.int64)
            for start in range(0, x.shape[0], 4096):
                vals = _remainder(x[start:start + 4096, None] * a + b, modulus)
                np.minimum(best, vals.min(axis=0), out=best)
            out.append(best)
        return pd.Series(out)

    # Marked nondeterministic only so the optimizer neither runs it twice nor
    # pushes filters on its output below a repartition; its result depends
    # on its input alone.
    return signature.asNondeterministic()


def set_minhash(sets: DataFrame, coeffs: list[tuple[int, int]], id_col: str = "id",
                modulus: int = MERSENNE_31) -> DataFrame:
    """MinHash signature of every non-empty set of integer ids."""
    sig = minhash_udf(coeffs, modulus)
    return (sets.where(F.size("elems") > 0)
            .select(id_col, sig(F.col("elems")).alias("signature")))


def hashed_shingles(shingles: Column) -> Column:
    """Shingle strings -> their portable 32-bit MD5 hashes."""
    return F.transform(shingles, lambda g: md5_u32(g))


def _bands(sig: DataFrame, id_col: str, bands: list[tuple[int, int]],
           keys: list[str]) -> DataFrame:
    """Explode signatures into ``(band, key)`` rows; ``bands`` lists ``(start, length)``."""
    spec = F.array(*[F.struct(F.lit(i).alias("j"), F.lit(s + 1).alias("s"), F.lit(ln).alias("l"))
                     for i, (s, ln) in enumerate(bands)])
    return (sig.select(*keys, id_col, "signature", F.explode(spec).alias("bd"))
            .select(*keys, id_col, F.col("bd.j").alias("band"),
                    F.slice("signature", F.col("bd.s"), F.col("bd.l")).alias("key")))


def band_candidates(sig: DataFrame, bands: list[tuple[int, int]], id_col: str = "id",
                    extra_keys: list[str] | None = None) -> DataFrame:
    """Pairs ``a < b`` equal on all positions of at least one band, with the number of such bands."""
    keys = extra_keys or []
    rows = _bands(sig.select(*keys, id_col, "signature"), id_col, bands, keys)
    left = rows.select(*keys, F.col(id_col).alias("a"), "band", "key")
    right = rows.select(*keys, F.col(id_col).alias("b"), "band", "key")
    return (left.join(right, [*keys, "band", "key"]).where(F.col("a") < F.col("b"))
            .groupBy(*keys, "a", "b").agg(F.count(F.lit(1)).cast("int").alias("bands")))


def distinct_sets(sets: DataFrame, id_col: str) -> DataFrame:
    """Non-empty sets, each once: its lowest id, ``elems``, ``n`` and ``copies``, the number of ids that have it."""
    return (sets.where(F.size("elems") > 0).groupBy("elems")
            .agg(F.min(id_col).alias(id_col), F.count(F.lit(1)).alias("copies"))
            .select(id_col, "elems", F.size("elems").cast("bigint").alias("n"), "copies"))


def band_collisions(sig: DataFrame, spans: list[tuple[int, int, int]], id_col: str = "id") -> DataFrame:
    """``(run, a, b)``, each once: pairs ``a < b`` equal on all positions of at least one band of a run.

    ``spans`` lists ``(run, start, length)`` of every band.  A band travels as a
    64-bit hash, so what is sent does not depend on the length of signatures;
    among a million ids, the chance that two different bands meet is below
    one in ten million for each band.
    """
    spec = F.array(*[F.struct(F.lit(s + 1).alias("s"), F.lit(n).alias("n")) for _, s, n in spans])
    runs = F.array(*[F.lit(run) for run, _, _ in spans])
    keys = saved(sig.select(id_col, F.transform(spec, lambda x: F.xxhash64(F.slice("signature", x["s"], x["n"]))).alias("keys")), "bands")
    rows = keys.select(id_col, F.posexplode("keys").alias("band", "key"))
    # Files of packed bands look small enough to broadcast; their rows are not.
    pairs = (rows.withColumnRenamed(id_col, "a").hint("merge").join(rows.withColumnRenamed(id_col, "b"), ["band", "key"])
             .where("a < b"))
    return pairs.select(F.get(runs, F.col("band")).alias("run"), "a", "b").distinct()


def lsh_bands(t: int, r: int) -> list[tuple[int, int]]:
    """``t / r`` consecutive bands of ``r`` positions."""
    if t % r:
        raise ValueError("t must equal r * b")
    return [(j * r, r) for j in range(t // r)]


def equal_positions(sa: Column, sb: Column) -> Column:
    """Number of positions where two equal-length arrays agree."""
    return F.aggregate(F.zip_with(sa, sb, lambda x, y: F.when(x == y, 1).otherwise(0)),
                       F.lit(0), lambda acc, v: acc + v)


# Shared rare positions that make a pair of signatures a candidate.
SHARED = 8


def _rare_positions(sig: DataFrame, keys: list[str], n: int) -> DataFrame:
    """``(keys, id, place, value)``: the ``n`` positions of each signature whose values the fewest others hold there.

    Values that no other signature holds count among the ``n`` but are left
    out, since no pair can share them.
    """
    cells = sig.select(*keys, "id", F.posexplode("signature").alias("place", "value"))
    held = cells.groupBy(*keys, "place", "value").agg(F.count(F.lit(1)).alias("held"))
    rarest = Window.partitionBy(*keys, "id").orderBy("held", "place")
    return (cells.join(held, [*keys, "place", "value"]).withColumn("nth", F.row_number().over(rarest))
            .where((F.col("nth") <= n) & (F.col("held") > 1)).select(*keys, "id", "place", "value"))


def signature_candidates(sig: DataFrame, t: int, min_equal: int, keys: list[str]) -> DataFrame:
    """Pairs ``(a, b)`` of signatures that can agree on ``min_equal`` of ``t`` positions.

    A signature is a set of ``t`` cells, its positions with their values.  All
    cells stand in one order, rarer ones first.  If two sets share ``min_equal``
    cells, at least ``s`` of these are among the first ``t - min_equal + s`` of
    both, so only those are joined and pairs with fewer in common are dropped.
    """
    shared = min(SHARED, min_equal)
    rare = _rare_positions(sig, keys, t - min_equal + shared)
    return (rare.withColumnRenamed("id", "a").join(rare.withColumnRenamed("id", "b"), [*keys, "place", "value"])
            .where("a < b").groupBy(*keys, "a", "b").agg(F.count(F.lit(1)).alias("shared"))
            .where(F.col("shared") >= shared).drop("shared"))


def minhash_join(sig: DataFrame, t: int, threshold: float = 0.5, id_col: str = "id",
                 extra_keys: list[str] | None = None) -> DataFrame:
    """Every pair ``a < b`` whose signatures agree on ``k`` positions with ``k / t >= threshold``.

    Exact: ``signature_candidates`` misses no pair, and each candidate's equal
    positions are counted.  Equal signatures are compared once and stand for
    all of their ids.
    """
    p, q = exact_fraction(threshold)
    keys = extra_keys or []
    one = saved(sig.groupBy(*keys, "signature").agg(F.min(id_col).alias("id")), "signatures")
    members = (sig.select(*keys, "signature", F.col(id_col).alias("member")).join(one, [*keys, "signature"])
               .select(*keys, "id", "member"))
    cand = signature_candidates(one, t, max(1, -(-t * p // q)), keys)
    sa = one.select(*keys, F.col("id").alias("a"), F.col("signature").alias("sa"))
    sb = one.select(*keys, F.col("id").alias("b"), F.col("signature").alias("sb"))
    near = (cand.join(sa, [*keys, "a"]).join(sb, [*keys, "b"])
            .select(*keys, "a", "b", equal_positions(F.col("sa"), F.col("sb")).alias("k"))
            .where(F.col("k") * F.lit(q) >= F.lit(t * p)))
    pairs = near.union(one.select(*keys, F.col("id").alias("a"), F.col("id").alias("b"), F.lit(t).alias("k")))
    x, y = (members.select(*keys, F.col("id").alias(side), F.col("member").alias(f"of_{side}")) for side in "ab")
    return (pairs.join(x, [*keys, "a"]).join(y, [*keys, "b"])
            .where((F.col("a") != F.col("b")) | (F.col("of_a") < F.col("of_b")))
            .select(*keys, F.least("of_a", "of_b").alias("a"), F.greatest("of_a", "of_b").alias("b"),
                    (F.col("k") / F.lit(float(t))).alias("estimate")))


# Most items of a block, and the items of each side that are compared at once.
BLOCK_ITEMS, TILE_ITEMS = 5_000, 1_024


def all_pairs_by_blocks(items: DataFrame, id_col: str, pair_fn, schema: str | T.StructType,
                        block_size: int | None = None) -> DataFrame:
    """Apply ``pair_fn`` to every unordered pair of items, one block pair per task.

    Items are hashed into blocks, by default just enough to keep every core
    busy and each block within ``BLOCK_ITEMS``.  Every item is sent to each
    block pair ``(i, j), i <= j`` that contains its block, so the data shipped
    grows with ``n * blocks``; a task compares its two blocks a tile at a time
    and hands on each tile's results at once.  ``pair_fn(left, right, same)``
    gets two pandas frames (the same frame when ``same``) and yields frames
    of results for the pairs given by ``pair_ids``.  For outputs that hold
    one row per pair by definition.
    """
    n = items.count()
    cores = items.sparkSession.sparkContext.defaultParallelism
    nb = max(1, -(-n // (block_size or BLOCK_ITEMS)))
    if block_size is None:
        nb = max(nb, min(-(-n // 64), math.isqrt(2 * cores) + 1))
    x = items.withColumn("_blk", F.pmod(F.xxhash64(F.col(id_col)), F.lit(nb)).cast("int"))
    rep = (x.withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(nb - 1))))
           .withColumn("_bi", F.least("_blk", "_other"))
           .withColumn("_bj", F.greatest("_blk", "_other"))
           .drop("_other"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(batches, ignore_index=True)
        tiles = lambda block: [block.iloc[i:i + TILE_ITEMS] for i in range(0, len(block), TILE_ITEMS)]
        bi, bj = int(pdf["_bi"].iloc[0]), int(pdf["_bj"].iloc[0])
        rows = tiles(pdf[pdf["_blk"] == bi])
        cols = rows if bi == bj else tiles(pdf[pdf["_blk"] == bj])
        for i, left in enumerate(rows):
            for right in cols[i:] if bi == bj else cols:
                yield from pair_fn(left, right, left is right)

    return rep.repartition(nb * (nb + 1), "_bi", "_bj").groupBy("_bi", "_bj").applyInPandas(run, schema)


def pair_ids(left: pd.Series, right: pd.Series, same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(i, j, a, b)`` for the pairs of two tiles: row ``i`` of ``left``, row ``j`` of
    ``right``, and their ids ordered so that ``a < b``.  Results must be symmetric."""
    x, y = left.to_numpy(), right.to_numpy()
    differ = x[:, None] != y
    i, j = np.nonzero(np.triu(differ) if same else differ)
    return i, j, np.minimum(x[i], y[j]), np.maximum(x[i], y[j])


def pair_jaccard(left: pd.Series, right: pd.Series, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Jaccard similarity of set ``i`` of ``left`` and set ``j`` of ``right``; 0 when either is empty."""
    common = common_elements(left, right)[i, j]
    union = left.map(len).to_numpy()[i] + right.map(len).to_numpy()[j] - common
    return np.divide(common, union, out=np.zeros(len(common)), where=union > 0)
