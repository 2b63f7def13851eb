"""A Merkle manifest of a dataset, with a proof for every row.

Rows become leaves of one tree per group; the groups' roots are the leaves of a
tree above them.  Trees are built in blocks of consecutive nodes, several levels
at a time.  Proofs are made as octopus multiproofs: the leaves of a block list
the few nodes that they lack together, fetch each of them once, derive the
inner nodes that they share, and expand a proof for each leaf on the spot.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.session import saved

#: A block holds 2 ** BLOCK consecutive nodes of a level, and the levels built from them.
BLOCK = 10
NODES = "tree long, level int, position long, digest string"


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 over the columns' values: ``-`` for null, else the number of UTF-8 bytes, ``:`` and the value."""
    values = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*values), 256)


def folded(leaf: Column, proof: Column, turns: Column) -> Column:
    """The root that ``leaf`` leads to: at each level its sibling joins it, on the left where the bit of ``turns`` is 1."""
    pair = lambda at, sibling: F.when(at["turns"] % 2 == 1, F.concat(sibling, at["digest"])).otherwise(F.concat(at["digest"], sibling))
    return F.aggregate(proof, F.struct(leaf.alias("digest"), turns.cast("long").alias("turns")),
                       lambda at, sibling: F.struct(F.sha2(pair(at, sibling), 256).alias("digest"), F.shiftright(at["turns"], 1).alias("turns")),
                       lambda at: at["digest"])


def _numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add ``position``, a row's place in its group from 0, and ``n``, the rows of the group.

    A large group spreads over many partitions; only their row counts meet.
    """
    line = saved(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                 .withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)), "sorted")
    whole = Window.partitionBy(group)
    parts = line.groupBy(group, "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    starts = saved(parts.withColumn("n", F.sum("rows").over(whole))
                   .withColumn("shift", F.sum("rows").over(whole.orderBy("part")) - F.col("rows") - F.col("first"))
                   .select(group, "part", "n", "shift"), "starts")
    return line.join(starts, [group, "part"]).withColumn("position", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _above(digests: Sequence[str]) -> list[str]:
    return [sha256("".join(digests[k:k + 2]).encode()).hexdigest() for k in range(0, len(digests), 2)]


def _climb(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
    """The nodes up to ``BLOCK`` levels above consecutive nodes of one level."""
    block = block.sort_by("position")
    width, level, position = (block.column(name)[0].as_py() for name in ("width", "level", "position"))
    digests, rows = block.column("digest").to_pylist(), []
    for _ in range(BLOCK):
        if width == 1:
            break
        digests, width, level, position = _above(digests), (width + 1) // 2, level + 1, position // 2
        rows += [(level, position + k, digest) for k, digest in enumerate(digests)]
    levels, positions, digests = zip(*rows)
    return pa.table({"tree": pa.array([key[0].as_py()] * len(rows), pa.int64()), "level": pa.array(levels, pa.int32()),
                     "position": pa.array(positions, pa.int64()), "digest": pa.array(digests, pa.string())})


def _grow(leaves: DataFrame) -> DataFrame:
    """All nodes of the trees over ``leaves``, as ``NODES``."""
    sizes = leaves.groupBy("tree").agg(F.max("n").alias("n"))
    here = leaves.select("tree", F.lit(0).alias("level"), "position", "digest", "n")
    nodes, level, most = here.drop("n"), 0, leaves.agg(F.max("n")).first()[0] or 0
    while (most - 1) >> level > 0:
        grown = saved(here.withColumn("width", F.shiftright(F.col("n") - 1, level) + 1).where("width > 1").drop("n")
                      .groupBy("tree", F.shiftright("position", BLOCK).alias("block")).applyInArrow(_climb, NODES), "nodes")
        nodes, level = nodes.union(grown), level + BLOCK
        here = grown.where(F.col("level") == level).join(sizes, "tree")
    return nodes


def _roots(nodes: DataFrame) -> DataFrame:
    return nodes.where("position = 0").groupBy("tree").agg(F.max_by("digest", "level").alias("root"))


def _lacking(key: tuple[pa.Scalar, ...], leaves: pa.Table) -> pa.Table:
    """Coordinates of the fewest nodes that, with these leaves, give every sibling on their ways up."""
    known, width, level = np.unique(leaves.column("position").to_numpy()), leaves.column("n")[0].as_py(), 0
    levels, positions = [], []
    while width > 1:
        lacking = np.setdiff1d(known ^ 1, known)
        lacking = lacking[lacking < width]
        levels += [level] * len(lacking)
        positions += lacking.tolist()
        known, width, level = np.unique(known >> 1), (width + 1) // 2, level + 1
    same = lambda scalar: pa.array([scalar.as_py()] * len(levels), pa.int64())
    return pa.table({"tree": same(key[0]), "block": same(key[1]), "level": pa.array(levels, pa.int32()), "position": pa.array(positions, pa.int64())})


def _expand(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """Each leaf's siblings from its level upwards; empty where a node stands alone."""
    at, width, level = leaves.column("position").to_pylist(), leaves.column("n")[0].as_py() if len(leaves) else 1, 0
    known = dict(zip(at, leaves.column("digest").to_pylist()))
    given: dict[int, dict[int, str]] = {}
    for where, position, digest in zip(*(fetched.column(name).to_pylist() for name in ("level", "position", "sibling"))):
        given.setdefault(where, {})[position] = digest
    siblings = []
    while width > 1:
        known |= given.get(level, {})
        siblings.append([known.get(k ^ 1, "") for k in at])
        known = {k: sha256((known[2 * k] + known.get(2 * k + 1, "")).encode()).hexdigest() for k in {k >> 1 for k in known}}
        at, width, level = [k >> 1 for k in at], (width + 1) // 2, level + 1
    proofs = [list(proof) for proof in zip(*siblings)] if siblings else [[] for _ in at]
    return leaves.select(["id", "tree", "position", "digest"]).append_column("proof", pa.array(proofs, pa.list_(pa.string())))


def multiproofs(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``proof`` to leaves of ``(id, tree, position, digest, n)``, which may be any part of the trees' leaves."""
    blocks = leaves.withColumn("block", F.shiftright("position", BLOCK))
    lacking = saved(blocks.select("tree", "block", "position", "n").groupBy("tree", "block")
                    .applyInArrow(_lacking, "tree long, block long, level int, position long"), "lacking")
    fetched = lacking.join(nodes.select("tree", "level", "position", F.col("digest").alias("sibling")), ["tree", "level", "position"])
    kind = leaves.schema["id"].dataType.simpleString()
    return (blocks.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block"))
            .applyInArrow(_expand, f"id {kind}, tree long, position long, digest string, proof array<string>"))


def merkle_proofs(leaves: DataFrame, id_col: str = "doc_id", group_col: str = "lang", leaf_col: str = "leaf") -> DataFrame:
    """``(id, leaf, subroot, root, proof, turns)`` of every row.

    The leaves of a group stand in the order of their ids, those without an id
    first, equal ids by their digests.  Two neighbours become the SHA-256 of
    their hexadecimal digests; a node without a neighbour is hashed alone.  The
    groups' roots, ordered by the bytes of their names, null first, are joined
    likewise.  ``folded(leaf, proof, turns)`` gives the root again.
    """
    name = F.when(F.col(group_col).isNull(), "0").otherwise(F.concat(F.lit("1"), F.col(group_col).cast("string")))
    rows = _numbered(leaves.select(F.col(id_col).alias("id"), name.alias("name"), F.col(leaf_col).alias("digest")), "name", ["id", "digest"])
    groups = _numbered(rows.where("position = 0").select(F.lit(0).alias("all"), "name"), "all", ["name"])
    trees = saved(groups.select("name", F.col("position").alias("tree"), F.col("n").alias("trees")), "trees")
    rows = saved(rows.join(trees.select("name", "tree"), "name").drop("name"), "leaves")
    nodes = _grow(rows)
    subroots = saved(_roots(nodes).join(trees, "tree")
                     .select(F.col("tree").alias("id"), F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"),
                             F.col("root").alias("digest"), F.col("trees").alias("n")), "subroots")
    top = _grow(subroots)
    above = saved(multiproofs(subroots, top).join(_roots(top), "tree")
                  .select(F.col("id").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("proof").alias("above")), "above")
    turns = F.expr("position + shiftleft(tree, size(proof))")
    return (multiproofs(rows, nodes).join(above, "tree")
            .select("id", F.col("digest").alias("leaf"), "subroot", "root", F.concat("proof", "above").alias("proof"), turns.alias("turns")))
