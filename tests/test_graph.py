from pyspark.sql import functions as F

from sparkmine.operators import graph as g


def test_pagerank_resumes_with_the_same_result(spark, tmp_out):
    # a small made-up graph with a dangling node, a self-loop and a repeated edge
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4), (2, 2), (1, 2)], "src bigint, dst bigint")
    state = f"{tmp_out}/state"
    g.pagerank(edges, state, rounds=7)
    resumed = {r.node: r.rank for r in g.pagerank(edges, state, rounds=15).collect()}
    fresh = {r.node: r.rank for r in g.pagerank(edges, f"{tmp_out}/fresh", rounds=15).collect()}
    assert resumed.keys() == fresh.keys() == {1, 2, 3, 4}
    assert all(abs(resumed[k] - fresh[k]) < 1e-15 for k in fresh)
    assert abs(sum(fresh.values()) - 1.0) < 1e-12


def test_pagerank_starts_afresh_for_another_graph_or_beta(spark, tmp_out):
    first = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4)], "src bigint, dst bigint")
    other = spark.createDataFrame([(5, 6), (6, 7), (7, 5), (7, 8)], "src bigint, dst bigint")
    ranks = lambda edges, state, beta: {r.node: r.rank for r in g.pagerank(edges, f"{tmp_out}/{state}", beta, 5).collect()}
    before = ranks(first, "state", 0.8)
    assert ranks(first, "state", 0.5) == ranks(first, "fresh", 0.5) != before
    assert ranks(other, "state", 0.8).keys() == {5, 6, 7, 8}


def test_degrees_of_influence_edges(spark):
    edges = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "c")], "influencer string, influenced string")
    got = {r.author: (r.out_degree, r.in_degree) for r in g.degrees(edges).collect()}
    assert got == {"a": (2, 0), "b": (1, 1), "c": (0, 2)}


def test_long_chains_are_one_group(spark):
    from sparkmine.operators.graph import connected_components
    chain = spark.range(300).selectExpr("id as a", "id + 1 as b").union(spark.sql("select 900L, 901L union all select 5L, 5L"))
    groups = {r.node: r.group_id for r in connected_components(chain).collect()}
    assert groups == {**dict.fromkeys(range(301), 0), 900: 900, 901: 900}


def test_comment_lines_make_no_edge(spark, tmp_out):
    from sparkmine.sources.tables import read_edges
    with open(f"{tmp_out}/edges.txt", "w") as file:
        file.write("# Nodes: 100 Edges: 950\n1\t2\n1 2\n 3  4 \n5\n6 7 8\n")
    assert sorted(tuple(r) for r in read_edges(spark, f"{tmp_out}/edges.txt").collect()) == [(1, 2), (3, 4)]


def test_regions_around_the_core(spark):
    # made-up links: core 10-11-12, a chain into it, a smaller group after it, a side branch, a loop and a pair apart
    links = [(10, 11), (11, 12), (12, 10), (12, 10), (1, 2), (2, 3), (3, 10), (12, 20), (20, 21), (21, 20), (1, 30), (40, 40), (50, 51)]
    frame = lambda rows: spark.createDataFrame(rows, "src long, dst long")
    got = {r.node: tuple(r)[1:] for r in g.link_structure(frame(links)).collect()}
    assert got == {**{n: (10, 3, "core") for n in (10, 11, 12)}, **{n: (n, 1, "in") for n in (1, 2, 3)},
                   **{n: (20, 2, "out") for n in (20, 21)}, 30: (30, 1, "side"), **{n: (n, 1, "apart") for n in (40, 50, 51)}}
    swapped = {r.node: tuple(r)[1:] for r in g.link_structure(frame([(b, a) for a, b in links])).collect()}
    turn = {"in": "out", "out": "in"}
    assert swapped == {n: (i, size, turn.get(region, region)) for n, (i, size, region) in got.items()}
    assert g.link_structure(frame([])).isEmpty()


def test_influence_edges_come_once_without_gathering_them(spark):
    # made-up authors; several pairs meet in more than one year, one work is repeated
    works = [("a", 1900), ("a", 1903), ("a", 1950), ("b", 1902), ("b", 1904), ("b", 1951), ("b", 1951), ("c", 1909), ("d", None), (None, 1900)]
    edges = g.influence_edges(spark.createDataFrame(works, "author string, year int"))
    known = [(x, y) for x, y in works if x and y]
    want = {(x, y) for x, p in known for y, q in known if x != y and 0 <= q - p <= 5}
    assert sorted(map(tuple, edges.collect())) == sorted(want)
    plan = edges._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan[:plan.index("Join")]
