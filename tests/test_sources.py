"""Readers of plain files, on made-up lines."""

from sparkmine.sources.tables import read_vectors


def test_point_ids_do_not_depend_on_the_splits(spark, tmp_path):
    for k, n in enumerate((40, 0, 300)):
        (tmp_path / f"part-{k}.csv").write_text("".join(f"{k}, {line}\n" + "\n" * (line % 3 == 0) for line in range(n)))
    want = [[k, line] for k, n in ((0, 40), (2, 300)) for line in range(n)]
    splits = set()
    for size in ("64", "1000", "1m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        points = read_vectors(spark, str(tmp_path))
        splits.add(spark.read.text(str(tmp_path)).rdd.getNumPartitions())
        assert [r.features for r in sorted(points.collect())] == want
        assert sorted(r.point_id for r in points.collect()) == list(range(340))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len(splits) > 1
