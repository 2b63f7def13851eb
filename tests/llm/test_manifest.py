"""Merkle proofs against trees built in a plain loop, on made-up rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sparkmine.llm import manifest
from sparkmine.llm.manifest import folded, leaf_digest, merkle_proofs


def joined(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([joined(*out[-1][k:k + 2]) for k in range(0, len(out[-1]), 2)])
    return out


def siblings(tree, k):
    out = []
    for level in tree[:-1]:
        out.append(level[k ^ 1] if k ^ 1 < len(level) else "")
        k //= 2
    return out


def test_leaf_digest(spark):
    row = spark.createDataFrame([(7, None, "é:")], "a long, b string, c string").select(leaf_digest(F.col("a"), F.col("b"), F.col("c"))).first()
    assert row[0] == joined("1:7", "-", "3:é:")


@pytest.mark.parametrize("block", [1, 3, 10])
def test_proofs_equal_plain_trees(spark, monkeypatch, block):
    monkeypatch.setattr(manifest, "BLOCK", block)
    groups = {None: 1, "": 2, "de": 5, "en": 37, "é": 16}
    rows = [(None if k == 0 else k % 30, name, joined(str(name), str(k))) for name, n in groups.items() for k in range(n)]
    leaves = spark.createDataFrame(rows + rows[-1:], "doc_id long, lang string, leaf string").withColumn("position", F.lit("clash"))
    found = merkle_proofs(leaves).withColumn("folded", folded(F.col("leaf"), F.col("proof"), F.col("turns"))).collect()

    trees = {}
    for k, name, leaf in rows + rows[-1:]:
        trees.setdefault(name, []).append((k is not None, k or 0, leaf))
    order = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    trees = [levels([leaf for *_, leaf in sorted(trees[name])]) for name in order]
    top = levels([tree[-1][0] for tree in trees])
    want = [(leaf, tree[-1][0], top[-1][0], siblings(tree, k) + siblings(top, at))
            for at, tree in enumerate(trees) for k, leaf in enumerate(tree[0])]
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in found) == sorted(want)
    assert all(r.folded == r.root for r in found)


def test_proofs_of_some_leaves(spark):
    tree = levels([joined(str(k)) for k in range(21)])
    rows = [(k, 0, k, leaf, 21) for k, leaf in enumerate(tree[0])]
    leaves = spark.createDataFrame(rows, "id long, tree long, position long, digest string, n long")
    found = manifest.multiproofs(leaves.where("id in (0, 1, 9, 20)"), manifest._grow(leaves)).collect()
    assert {r.id: r.proof for r in found} == {k: siblings(tree, k) for k in (0, 1, 9, 20)}


def test_changed_row_is_found_and_no_rows_are_no_error(spark):
    leaves = spark.createDataFrame([(1, "en", joined("a")), (2, "en", joined("b"))], "doc_id long, lang string, leaf string")
    proofs = merkle_proofs(leaves)
    assert proofs.where(folded(F.lit(joined("forged")), F.col("proof"), F.col("turns")) == F.col("root")).count() == 0
    assert merkle_proofs(leaves.limit(0)).collect() == []
