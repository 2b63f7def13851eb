"""Near duplicates among embeddings: hierarchical navigable small-world graphs, one per shard.

A graph's layers hold ever fewer of its vectors, each linked to near and
diverse others.  A search descends the layers and keeps a beam of the best
vectors met.  Many searches run side by side as array operations.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.operators.graph import connected_components
from sparkmine.session import saved

#: Vectors in a shard, about.
SHARD = 8192
LINKS, BEAM, SIDE_BY_SIDE = 16, 32, 512
#: Each layer holds this share of the one below.
THINNING = 16


class SmallWorld:
    """Graph over unit vectors; a layer is the first so many of them and their links (-1: none)."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None):
        self.vectors = vectors
        if layers is None:
            self.layers, size = [], len(vectors)
            while not self.layers or size > LINKS:
                self.layers.append(np.full((size, LINKS), -1, np.int32))
                size //= THINNING
            done = 1
            while done < len(vectors):
                done = self._insert(done, min(len(vectors), 2 * done, done + SIDE_BY_SIDE))

    def _diverse(self, of: np.ndarray, found: np.ndarray, near: np.ndarray) -> np.ndarray:
        """The ``LINKS`` best of ``found`` (best first): first those nearer to the vector than to any taken before."""
        vectors = self.vectors[found]
        among = vectors @ vectors.transpose(0, 2, 1)
        valid = (found >= 0) & (found != of[:, None])
        taken = np.zeros(found.shape, bool)
        for k in range(found.shape[1]):
            closest = np.where(taken, among[:, k], -2).max(1)
            taken[:, k] = valid[:, k] & (near[:, k] > closest) & (taken.sum(1) < LINKS)
        order = np.argsort(np.where(taken, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :LINKS]
        out = np.where(np.take_along_axis(valid, order, 1), np.take_along_axis(found, order, 1), -1)
        return np.pad(out, ((0, 0), (0, LINKS - out.shape[1])), constant_values=-1).astype(np.int32)

    def _insert(self, start: int, stop: int) -> int:
        for level in range(len(self.layers)):
            links = self.layers[level]
            new = np.arange(start, min(stop, len(links)))
            if not len(new):
                break
            found, near = self.search(self.vectors[new], BEAM, level, start)
            own = self.vectors[new] @ self.vectors[new].T
            best = np.argsort(-own, axis=1)[:, :LINKS + 1]
            found, near = np.hstack([found, new[best]]), np.hstack([near, np.take_along_axis(own, best, 1)])
            order = np.argsort(-near, axis=1)
            links[new] = self._diverse(new, np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1))
            # Links back: each target keeps the best of its old and new ones.
            target, source = links[new].ravel(), np.repeat(new, LINKS)
            target, source = target[target >= 0], source[target >= 0]
            near = np.einsum("ij,ij->i", self.vectors[target], self.vectors[source])
            order = np.lexsort((-near, target))
            target, source = target[order], source[order]
            to, first, count = np.unique(target, return_index=True, return_counts=True)
            place = np.arange(len(target)) - np.repeat(first, count)
            more = np.full((len(to), LINKS), -1)
            fits = place < LINKS
            more[np.repeat(np.arange(len(to)), count)[fits], place[fits]] = source[fits]
            more[(more[:, :, None] == links[to][:, None, :]).any(2)] = -1
            found = np.hstack([links[to], more])
            near = np.where(found >= 0, np.einsum("ijk,ik->ij", self.vectors[found], self.vectors[to]), -2)
            order = np.argsort(-near, axis=1)
            links[to] = self._diverse(to, np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1))
        return stop

    def search(self, queries: np.ndarray, beam: int, level: int = 0, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``beam`` best vectors met for each query, best first; -1 and -2 where fewer."""
        size = size or len(self.vectors)
        entry = np.zeros((len(queries), 1), np.int64)
        for upper in range(len(self.layers) - 1, level, -1):
            entry = self._walk(queries, entry, self.layers[upper], 4, size)[0][:, :1]
        return self._walk(queries, entry, self.layers[level], beam, size)

    def _walk(self, queries, entry, links, beam, size):
        rows = np.arange(len(queries))
        seen = np.zeros((len(queries), size + 1), bool)  # the last column stands for no vector
        seen[:, size] = True
        found = np.full((len(queries), beam), -1)
        near = np.full((len(queries), beam), -2.0, np.float32)
        found[:, :1], near[:, 0] = entry, np.einsum("ij,ij->i", queries, self.vectors[entry[:, 0]])
        seen[rows, entry[:, 0]] = True
        fresh = found >= 0
        while len(rows := np.flatnonzero(fresh.any(1))):
            next_ = np.argsort(np.where(fresh[rows], -near[rows], 3), axis=1)[:, :4]
            valid = np.take_along_axis(fresh[rows], next_, 1)
            fresh[rows[:, None], next_] = False
            step = np.where(valid[:, :, None], links[found[rows[:, None], next_]], -1).reshape(len(rows), -1)
            step = np.sort(np.where((step < 0) | (step >= size), size, step), axis=1)
            step[:, 1:][step[:, 1:] == step[:, :-1]] = size
            step[seen[rows[:, None], step]] = size
            seen[rows[:, None], step] = True
            some = step < size
            cosine = np.full(step.shape, -2.0, np.float32)
            at, column = np.nonzero(some)
            cosine[at, column] = np.einsum("ij,ij->i", self.vectors[step[at, column]], queries[rows[at]])
            both, values = np.hstack([found[rows], np.where(some, step, -1)]), np.hstack([near[rows], cosine])
            order = np.argsort(-values, axis=1)[:, :beam]
            found[rows], near[rows] = np.take_along_axis(both, order, 1), np.take_along_axis(values, order, 1)
            fresh[rows] = np.take_along_axis(np.hstack([fresh[rows], some]), order, 1)
        return found, near

    def above(self, queries: np.ndarray, least: float, recall: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, place) with a cosine of about ``least`` or more.

        The beam widens until it finds ``recall`` of the nearest vectors above
        ``least`` in an audit of every 16th query against all vectors; where a
        whole beam is above ``least``, it widens further.
        """
        audit = queries[::16]
        true = np.concatenate([(audit[k:k + 256] @ self.vectors.T).max(1) for k in range(0, len(audit), 256)])
        audit, true = audit[true >= least], true[true >= least]
        beam = BEAM
        while len(audit) and beam < len(self.vectors) and (self.search(audit, beam)[1][:, 0] >= true - 1e-5).mean() < recall:
            beam *= 2
        left, pairs = np.arange(len(queries)), []
        while len(left):
            wider = []
            together = max(1, min(SIDE_BY_SIDE, (1 << 17) // beam))
            for k in range(0, len(left), together):
                part = left[k:k + together]
                found, near = self.search(queries[part], min(beam, len(self.vectors)))
                full = (near[:, -1] >= least) & (beam < len(self.vectors))
                wider.append(part[full])
                at, column = np.nonzero((near >= least) & ~full[:, None])
                pairs.append((part[at], found[at, column]))
            left, beam = np.concatenate(wider), beam * 4
        return tuple(map(np.concatenate, zip(*pairs))) if pairs else (np.empty(0, int), np.empty(0, int))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("draw")
    exact = np.stack(rows["vector"]).astype(np.float64)
    graph, file = SmallWorld(_unit(exact).astype(np.float32)), io.BytesIO()
    np.savez(file, *graph.layers, ids=rows["id"].to_numpy(), copies=rows["copies"].to_numpy(), exact=exact)
    return pd.DataFrame({"shard": rows["shard"].iloc[:1], "graph": [file.getvalue()]})


def _roots(one: np.ndarray, other: np.ndarray, size: int) -> np.ndarray:
    """Lowest place reachable from each place."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[one], root[other])
        new = root.copy()
        for end in (one, other):
            np.minimum.at(new, end, low)
            np.minimum.at(new, root[end], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _link(least: float, recall: float):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        sides = []
        for data in rows.sort_values("shard")["graph"]:
            file = np.load(io.BytesIO(data))
            unit = _unit(file["exact"])
            layers = [file[f"arr_{k}"] for k in range(len(file.files) - 3)]
            world = SmallWorld(unit.astype(np.float32), layers)
            world.layers = layers
            sides.append((file["ids"], file["copies"], unit, world))
        (ids, copies, unit, world), (ids2, copies2, unit2, world2) = sides[0], sides[-1]
        a, b = world2.above(world.vectors, least - 1e-5, recall)
        d, c = world.above(world2.vectors, least - 1e-5, recall) if len(sides) > 1 else (b, a)
        one, other = np.divmod(np.unique(np.concatenate([a * len(ids2) + b, c * len(ids2) + d])), len(ids2))
        if len(sides) == 1:
            pairs = np.unique(np.concatenate([one * len(ids) + other, other * len(ids) + one]))
            one, other = np.divmod(pairs, len(ids))
        good = np.concatenate([np.einsum("ij,ij->i", unit[one[k:k + 65536]], unit2[other[k:k + 65536]]) >= least
                               for k in range(0, len(one), 65536)] or [np.empty(0, bool)])
        good &= (len(sides) > 1) | (one != other)
        one, other = one[good], other[good]
        links = np.bincount(one, copies2[other], len(ids))
        if len(sides) > 1:
            links = np.concatenate([links, np.bincount(other, copies[one], len(ids2))])
            ids, other = np.concatenate([ids, ids2]), other + len(ids)
        root = _roots(one, other, len(ids))
        return pd.DataFrame({"id": ids, "links": links.astype(np.int64), "root": ids[root]})[links > 0]
    return run


def embedding_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.9,
                     recall: float = 0.98) -> DataFrame:
    """``(id, n_links, component_id, kept)`` of every vector, by cosine of ``least`` or more in double precision.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the lowest id that links reach, and ``kept`` marks the row of that id.
    Vectors of one table have one length.  Those that are null, zero or hold a
    null or non-finite number link with nothing, nor do rows without an id.
    Equal vectors are searched once.  Every vector is searched in every shard.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    sound = (F.col("id").isNotNull() & F.coalesce(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
             & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False)))
    same = saved(rows.where(sound).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                 .withColumn("draw", F.xxhash64("vector")), "vectors")
    shards = -(-same.count() // SHARD)
    graphs = saved(same.withColumn("shard", F.pmod(F.shiftright("draw", 20), F.lit(max(shards, 1)))).groupBy("shard")
                   .applyInPandas(_build, "shard long, graph binary"), "graphs")
    numbers = F.sequence(F.lit(0).cast("long"), F.lit(max(shards, 1) - 1).cast("long"))
    pairs = graphs.withColumn("with", F.explode(numbers)).select(
        "shard", "graph", F.least("shard", "with").alias("a"), F.greatest("shard", "with").alias("b"))
    links = saved(pairs.groupBy("a", "b").applyInPandas(_link(least, recall), "id long, links long, root long"), "links")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(links.where("id <> root"), "id", "root")
    named = (same.join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("group_id", "id").alias("component_id")))
    return (rows.where(sound).join(named, "vector").select("id", "n_links", "component_id")
            .union(rows.where(~sound).select("id", F.lit(0).cast("long"), "id"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))))
