"""Exact top-k cosine neighbours and dense top-k scoring, without emitting all pairs as rows.

Two patterns cover the recommenders' quadratic steps:

* ``cosine_neighbors``: the k most similar other ids of every id, over
  sparse vectors given as ``(id, key, value)`` rows.  Ids are hashed into a
  few large blocks and every vector is sent, as one row, to each block pair
  that holds its block.  A task multiplies its two blocks with NumPy a tile
  at a time and keeps only its top-k per id, so what is sent depends on the
  number of blocks and what a task holds on the size of a tile.
* ``top_k_dense``: the k best items per user for a dot-product or cosine
  score over dense vectors.  Items with the same vector are scored once.  The
  distinct vectors are broadcast in chunks whose size is checked against
  ``MAX_ITEM_VALUES``; users are scored in ``mapInPandas`` a slice at a time,
  and the per-chunk top-k lists are merged with a window top-k.
"""

from __future__ import annotations

import math
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.operators.util import top_k_per_group
from sparkmine.session import saved

# Most doubles of item vectors broadcast at once.
MAX_ITEM_VALUES = 4_000_000
# Most doubles of one user-by-item score slice held by a task.
MAX_SLICE_VALUES = 4_000_000
# Bounds of what two blocks multiply at once: 32 MB a matrix, and about 200 MB for the products of less common keys.
DENSE_KEYS = 2_048
SPARSE_PRODUCTS = 4_000_000


def _reaching(scores: np.ndarray, k: int, places: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of all scores from ``least`` on that can be among the top ``k`` of their row.

    The columns are dealt into groups; the ``k``-th largest of the groups'
    maxima is a score that ``k`` columns reach, so lower ones are left out.
    """
    n, width = scores.shape
    bound = np.full(n, least)
    groups = min(8 * k, width)
    if groups >= k and n:
        tops = scores[:, :width - width % groups].reshape(n, -1, groups).max(axis=1)
        np.maximum(bound, np.partition(tops, groups - k, axis=1)[:, groups - k] - 10.0 ** -places, out=bound)
    # A transposed matrix is searched in the order in which it lies in memory.
    if scores.flags.c_contiguous:
        return np.nonzero(scores >= bound[:, None])
    return np.nonzero(scores.T >= bound)[::-1]


def _first(ids: np.ndarray, others: np.ndarray, scores: np.ndarray, k: int, places: int) -> np.ndarray:
    """Places of the ``k`` best rows of each id, ties (after rounding) to the lower other id."""
    order = np.lexsort((others, -np.round(scores, places), ids))
    ids = ids[order]
    first = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1))
    return order[np.arange(len(ids)) - np.repeat(first, np.diff(first, append=len(ids))) < k]


def _nearest(sims: np.ndarray, row_ids: np.ndarray, col_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row id, column id, similarity)`` of the ``k`` highest positive similarities of each row."""
    row, col = _reaching(sims, k, 9, np.nextafter(0.0, 1.0))
    found = row_ids[row], col_ids[col], sims[row, col]
    best = _first(*found, k, 9)
    return tuple(x[best] for x in found)


def _block_products(left: pd.DataFrame, right: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(left ids, right ids, dot products)`` of two blocks of sparse rows.

    Keys that many ids of both blocks have are multiplied as dense matrices,
    ``DENSE_KEYS`` at a time; for the others only the pairs that share a key
    are multiplied, ``SPARSE_PRODUCTS`` at a time.
    """
    lid, linv = np.unique(left["id"].to_numpy(), return_inverse=True)
    rid, rinv = np.unique(right["id"].to_numpy(), return_inverse=True)
    prod = np.zeros((len(lid), len(rid)))
    keys = np.intersect1d(left["key"].to_numpy(), right["key"].to_numpy())
    if not len(keys):
        return lid, rid, prod

    def by_key(side: pd.DataFrame, inv: np.ndarray) -> tuple[np.ndarray, ...]:
        own = side["key"].to_numpy()
        at = np.searchsorted(keys, own)
        known = np.flatnonzero(keys[np.minimum(at, len(keys) - 1)] == own)
        known = known[np.argsort(at[known], kind="stable")]
        count = np.bincount(at[known], minlength=len(keys))
        return at[known], inv[known], side["value"].to_numpy()[known], count, np.cumsum(count) - count

    lk, lr, lv, ln, lstart = by_key(left, linv)
    rk, rr, rv, rn, rstart = by_key(right, rinv)
    pairs = ln * rn
    dense = np.flatnonzero(pairs * 512 >= prod.size)
    for c0 in range(0, len(dense), DENSE_KEYS):
        column = np.full(len(keys), -1)
        column[dense[c0:c0 + DENSE_KEYS]] = np.arange(len(dense[c0:c0 + DENSE_KEYS]))
        ld, rd = (np.zeros((len(ids), column.max() + 1)) for ids in (lid, rid))
        for d, k, r, v in ((ld, lk, lr, lv), (rd, rk, rr, rv)):
            here = column[k] >= 0
            d[r[here], column[k[here]]] = v[here]
        prod += ld @ rd.T
    pairs[dense] = 0
    ends = np.cumsum(pairs)
    k0 = 0
    while k0 < len(keys) and ends[-1] > (done := ends[k0 - 1] if k0 else 0):
        k1 = max(k0 + 1, int(np.searchsorted(ends, done + SPARSE_PRODUCTS, side="right")))
        n = pairs[k0:k1]
        key = np.repeat(np.arange(k0, k1), n)
        nth = np.arange(len(key)) - np.repeat(np.cumsum(n) - n, n)
        i, j = lstart[key] + nth // rn[key], rstart[key] + nth % rn[key]
        prod += np.bincount(lr[i] * len(rid) + rr[j], lv[i] * rv[j], prod.size).reshape(prod.shape)
        k0 = k1
    return lid, rid, prod


def common_elements(left: pd.Series, right: pd.Series) -> np.ndarray:
    """The number of elements that each set of ``left`` shares with each set of ``right``."""
    def cells(sets: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"id": np.repeat(np.arange(len(sets)), sets.map(len).to_numpy()),
                             "key": np.concatenate(sets.to_list()), "value": 1.0})

    common = np.zeros((len(left), len(right)))
    rows, cols, shared = _block_products(cells(left), cells(right))
    common[np.ix_(rows, cols)] = shared
    return common


# Bounds of a block: its ids, and the entries of their vectors (16 bytes each).
MIN_BLOCK, MAX_BLOCK, MAX_BLOCK_ENTRIES = 256, 65_536, 2_000_000
# Ids of each side that a task compares at once: a tile of similarities takes 128 MB.
TILE = 4_096


def block_size_for(n_ids: int, n_entries: int, parallelism: int) -> int:
    """Ids per block so that the ``nb (nb + 1) / 2`` block pairs keep every core busy.

    ``nb`` is about ``sqrt(8 * parallelism)``, or more where blocks would
    exceed ``MAX_BLOCK`` ids or ``MAX_BLOCK_ENTRIES`` entries.  Each vector is
    sent to ``nb`` block pairs, so larger blocks send less.
    """
    target = max(1, int(math.sqrt(8 * max(1, parallelism))))
    most = min(MAX_BLOCK, MAX_BLOCK_ENTRIES * n_ids // max(1, n_entries))
    return max(1, min(most, max(MIN_BLOCK, math.ceil(n_ids / target))))


def _tiles(block: pd.DataFrame) -> list[pd.DataFrame]:
    """The vectors of a block, at unit length, as ``(id, key, value)`` rows, ``TILE`` ids at a time."""
    tiles = []
    for i in range(0, len(block), TILE):
        part = block.iloc[i:i + TILE]
        size = part["keys"].map(len).to_numpy()
        tiles.append(pd.DataFrame({"id": np.repeat(part["id"].to_numpy(), size), "key": np.concatenate(part["keys"].to_list()),
                                   "value": np.concatenate(part["values"].to_list()) / np.repeat(part["norm"].to_numpy(), size)}))
    return tiles


def _block_neighbors(left: pd.DataFrame, right: pd.DataFrame | None, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest of two blocks of vectors to each other, or of one block to itself."""
    rows, cols = _tiles(left), _tiles(right) if right is not None else None
    best = [np.array([], dtype=t) for t in (np.int64, np.int64, np.float64)]
    for i, a in enumerate(rows):
        found = [best]
        for b in rows[i:] if cols is None else cols:
            aid, bid, sims = _block_products(a, b)
            if a is b:
                np.fill_diagonal(sims, 0.0)
            else:
                found.append(_nearest(sims.T, bid, aid, k))
            found.append(_nearest(sims, aid, bid, k))
        found = [np.concatenate(x) for x in zip(*found)]
        kept = _first(*found, k, 9)
        best = [x[kept] for x in found]
    return best


def cosine_neighbors(entries: DataFrame, id_col: str, key_col: str, value_col: str,
                     k: int = 10, block_size: int | None = None, neighbor_col: str = "neighbor_id"
                     ) -> DataFrame:
    """``(id, rank, neighbor, sim)``: the ``k`` other ids of highest cosine ``> 0``.

    Cosine uses each id's norm over all of its keys, with no centering; one
    value per ``(id, key)`` is expected.  Ties (rounded to 9 places) go to the
    lower neighbour id.  ``block_size`` defaults to ``block_size_for``.
    """
    cell = F.struct(F.col(key_col).cast("long").alias("key"), F.col(value_col).cast("double").alias("value"))
    vectors = (entries.where(F.col(id_col).isNotNull() & F.col(key_col).isNotNull() & (F.col(value_col) != 0))
               .groupBy(F.col(id_col).cast("long").alias("id")).agg(F.collect_list(cell).alias("cells")))
    norm = F.sqrt(F.aggregate("cells", F.lit(0.0), lambda total, c: total + c["value"] * c["value"]))
    vectors = saved(vectors.select("id", F.col("cells.key").alias("keys"), F.col("cells.value").alias("values"), norm.alias("norm")), "vectors")
    n_ids, n_entries = vectors.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("keys")), F.lit(0))).first()
    size = block_size or block_size_for(n_ids, n_entries, entries.sparkSession.sparkContext.defaultParallelism)
    nb = max(1, math.ceil(n_ids / size))
    rows = (vectors.withColumn("_blk", F.pmod(F.xxhash64("id"), F.lit(nb)).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(nb - 1))))
            .select("id", "keys", "values", "norm", "_blk",
                    F.least("_blk", "_other").alias("_bi"), F.greatest("_blk", "_other").alias("_bj")))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        bi, bj = int(pdf["_bi"].iloc[0]), int(pdf["_bj"].iloc[0])
        left, right = pdf[pdf["_blk"] == bi], pdf[pdf["_blk"] == bj] if bi != bj else None
        ids, others, sims = _block_neighbors(left, right, k)
        return pd.DataFrame({"id": ids, "nb": others, "sim": np.minimum(sims, 1.0)})

    cand = rows.repartition(nb * (nb + 1), "_bi", "_bj").groupBy("_bi", "_bj").applyInPandas(run, "id long, nb long, sim double")
    top = top_k_per_group(cand, ["id"], [F.round("sim", 9).desc(), F.col("nb")], k)
    return top.select(F.col("id").alias(id_col), F.col("rank").cast("int").alias("rank"),
                      F.col("nb").alias(neighbor_col), "sim")


def _locate(lists: pd.Series, order: np.ndarray, sorted_ids: np.ndarray,
            values: pd.Series | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers, item places and values of the ids in per-row lists that are items of the chunk."""
    lens = np.array([0 if x is None else len(x) for x in lists], dtype=np.int64)
    if lens.sum() == 0:
        empty = np.array([], dtype=np.int64)
        return empty, empty, np.array([], dtype=np.float64)
    flat = np.concatenate([np.asarray(x, dtype=np.int64) for x in lists if x is not None and len(x)])
    rows = np.repeat(np.arange(len(lists)), lens)
    vals = (np.concatenate([np.asarray(x, dtype=np.float64) for x in values if x is not None and len(x)])
            if values is not None else np.zeros(len(flat)))
    at = np.clip(np.searchsorted(sorted_ids, flat), 0, len(sorted_ids) - 1)
    hit = sorted_ids[at] == flat
    return rows[hit], order[at[hit]], vals[hit]


def _score_chunk(users: DataFrame, vectors: np.ndarray, items: np.ndarray, sizes: np.ndarray, k: int,
                 cosine: bool, places: int, alpha: float | None, cf_scale: float) -> DataFrame:
    """Each user's ``k`` best of the items; the first ``sizes[0]`` of them have ``vectors[0]``, and so on.

    Items with a second score are scored one by one.  Of the others with one
    vector, the lowest ids stand for all.
    """
    bc = users.sparkSession.sparkContext.broadcast((vectors, items, sizes))
    has_excl = "exclude" in users.columns
    has_extra = "extra_ids" in users.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mat, ids, size = bc.value
        norms = np.linalg.norm(mat, axis=1)
        start, group = np.cumsum(size) - size, np.repeat(np.arange(len(size)), size)
        order = np.argsort(ids, kind="stable")
        sorted_ids = ids[order]
        weight = 1.0 if alpha is None else alpha
        step = max(1, MAX_SLICE_VALUES // len(size))
        for pdf in batches:
            for s0 in range(0, len(pdf), step):
                part = pdf.iloc[s0:s0 + step]
                uvec = np.vstack(part["vec"].to_numpy())
                content = uvec @ mat.T
                if cosine:
                    den = np.outer(np.linalg.norm(uvec, axis=1), norms)
                    content = np.divide(content, den, out=np.zeros_like(content), where=den > 0)
                none = np.array([], dtype=np.int64)
                out_row, out_at, _ = _locate(part["exclude"], order, sorted_ids) if has_excl else (none, none, none)
                row2, at2, cf = (_locate(part["extra_ids"], order, sorted_ids, part["extra_vals"]) if has_extra
                                 else (none, none, np.array([], dtype=np.float64)))
                excluded = out_row * len(ids) + out_at
                usable = ~np.isin(row2 * len(ids) + at2, excluded)
                row2, at2, cf = row2[usable], at2[usable], cf[usable]
                # Items taken out of their group: excluded ones and those with a second score.
                taken = np.unique(np.concatenate([excluded, row2 * len(ids) + at2]))
                gone = np.zeros(content.shape, dtype=np.int64) if len(taken) else None
                score = weight * content
                if gone is not None:
                    np.add.at(gone, (taken // len(ids), group[taken % len(ids)]), 1)
                    score[gone >= size] = -np.inf
                row, g = _reaching(score, k, places, np.finfo(np.float64).min)
                if gone is None:
                    best = _first(row, ids[start[g]], score[row, g], k, places)
                    row, g = row[best], g[best]
                n = np.minimum(size[g], k + (0 if gone is None else gone[row, g]))
                at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(start[g], n)
                row = np.repeat(row, n)
                left = ~np.isin(row * len(ids) + at, taken)
                row, at = np.concatenate([row[left], row2]), np.concatenate([at[left], at2])
                cf = np.concatenate([np.full(left.sum(), np.nan), cf])
                own = content[row, group[at]]
                total = own if alpha is None else alpha * own + (1 - alpha) * np.nan_to_num(cf) / cf_scale
                best = _first(row, ids[at], total, k, places)
                yield pd.DataFrame({"user_id": part["user_id"].to_numpy()[row[best]], "movie_id": ids[at[best]],
                                    "score": total[best], "content": own[best], "cf": cf[best]})

    return users.mapInPandas(run, "user_id long, movie_id long, score double, content double, cf double")


def top_k_dense(users: DataFrame, items: DataFrame, k: int = 5, cosine: bool = False,
                places: int = 9, alpha: float | None = None, cf_scale: float = 1.0) -> DataFrame:
    """``(user_id, rank, movie_id, score, content, cf)``: each user's ``k`` best items.

    ``users`` has ``user_id`` and ``vec`` (ARRAY<DOUBLE>), optionally ``exclude``
    (item ids never returned) and ``extra_ids``/``extra_vals`` (a sparse second
    score).  ``items`` has ``movie_id`` and ``vec`` of the same width.  The
    score is the dot product (or cosine), or with ``alpha`` the blend
    ``alpha * content + (1 - alpha) * extra / cf_scale``.  Ties (rounded to
    ``places``) go to the lower item id.
    """
    groups = saved(items.groupBy("vec").agg(F.sort_array(F.collect_list("movie_id")).alias("ids")), "item-vectors")
    n_groups, dim = groups.agg(F.count(F.lit(1)), F.max(F.size("vec"))).first()
    if not n_groups:
        raise ValueError("no items to score")
    n_chunks = math.ceil(n_groups * max(1, dim) / MAX_ITEM_VALUES)
    parts = []
    for c in range(n_chunks):
        rows = groups.where(F.pmod(F.xxhash64("vec"), F.lit(n_chunks)) == c).toArrow()
        if rows.num_rows:
            vec, ids = (rows[name].combine_chunks() for name in ("vec", "ids"))
            parts.append(_score_chunk(users, vec.flatten().to_numpy().reshape(len(vec), dim), ids.flatten().to_numpy(),
                                      np.diff(ids.offsets.to_numpy()).astype(np.int64), k, cosine, places, alpha, cf_scale))
    cand = parts[0]
    for p in parts[1:]:
        cand = cand.unionByName(p)
    cand = top_k_per_group(cand, ["user_id"], [F.round("score", places).desc(), F.col("movie_id")], k)
    return cand.select("user_id", F.col("rank").cast("int").alias("rank"), "movie_id",
                       "score", "content", "cf")
