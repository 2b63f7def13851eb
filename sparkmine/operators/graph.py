"""Graphs: the author influence network, link-graph cleaning, degrees and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.session import checkpoint_root, saved


def influence_edges(author_years: DataFrame, window: int = 5) -> DataFrame:
    """Distinct ``(influencer, influenced)`` pairs of different authors with works
    ``0 <= y2 - y1 <= window`` years apart; works of the same year link both ways.

    The band condition is turned into an equi-join: every author is expanded
    to the years that the author's works can influence and joined on the year
    to the authors with works then, so Spark plans a hash join instead of a
    nested loop.  A pair that meets in several years is kept in the first of
    them only, so the edges are never gathered to remove repeats.
    """
    years = (author_years.where(F.col("author").isNotNull() & F.col("year").isNotNull())
             .groupBy("author").agg(F.sort_array(F.collect_set("year")).alias("years")))
    reach = F.array_distinct(F.flatten(F.transform("years", lambda y: F.sequence(y, y + F.lit(window)))))
    # ``since`` begins the unbroken run of years around ``y``; the years before it are looked up only where needed.
    since = F.array_min(F.filter("reach", lambda x, i: x - i == F.col("y") - F.col("nth")))
    parts = int(author_years.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    src = (years.select(F.col("author").alias("influencer"), reach.alias("reach"))
           .select("influencer", "reach", F.posexplode("reach").alias("nth", "y"))
           .select("influencer", "reach", "y", since.alias("since")).repartition(parts))
    dst = (years.select(F.col("author").alias("influenced"), "years", F.posexplode("years").alias("nth", "y"))
           .select("influenced", "y", F.slice("years", F.lit(1), F.col("nth")).alias("before"),
                   F.when(F.col("nth") > 0, F.get("years", F.col("nth") - 1)).alias("last")))
    first = F.col("last").isNull() | ((F.col("last") < F.col("since")) & ~F.arrays_overlap("reach", "before"))
    return (src.join(dst, "y").where((F.col("influencer") != F.col("influenced")) & first)
            .select("influencer", "influenced"))


def degrees(edges: DataFrame, src: str = "influencer", dst: str = "influenced",
            node: str = "author") -> DataFrame:
    """Out- and in-degree of every node on at least one edge (0 when it has none of a kind)."""
    out = edges.groupBy(F.col(src).alias(node)).agg(F.count(F.lit(1)).alias("out_degree"))
    inn = edges.groupBy(F.col(dst).alias(node)).agg(F.count(F.lit(1)).alias("in_degree"))
    return (out.join(inn, node, "full_outer")
            .select(node, F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
                    F.coalesce("in_degree", F.lit(0)).alias("in_degree")))


def top_degrees(deg: DataFrame, k: int = 5, node: str = "author") -> DataFrame:
    """The ``k`` highest out-degrees and the ``k`` highest in-degrees, ties by node.

    Each side is a distributed top-k (TakeOrderedAndProject), never a full sort.
    """
    sides = []
    for side, c in (("out", "out_degree"), ("in", "in_degree")):
        top = (deg.where(F.col(c) > 0).orderBy(F.col(c).desc(), F.col(node).asc()).limit(k)
               .select(F.lit(side).alias("side"), F.col(node), F.col(c).alias("degree")))
        sides.append(top)
    both = sides[0].unionByName(sides[1])
    from pyspark.sql import Window
    w = Window.partitionBy("side").orderBy(F.col("degree").desc(), F.col(node).asc())
    return both.select("side", F.row_number().over(w).cast("int").alias("position"),
                       node, "degree")


def clean_links(links: DataFrame) -> DataFrame:
    """Distinct directed edges; repeats removed, self-loops kept."""
    return links.select("src", "dst").distinct()


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Sorted distinct out-neighbours and out-degree of every node with outgoing edges."""
    return (edges.select("src", "dst").distinct().groupBy("src")
            .agg(F.sort_array(F.collect_list("dst")).alias("dsts"),
                 F.count(F.lit(1)).alias("outdeg")))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def pagerank(edges: DataFrame, state_dir: str, beta: float = 0.8, rounds: int = 40,
             src: str = "src", dst: str = "dst", partitions: int | None = None,
             save_every: int = 1) -> DataFrame:
    """PageRank over the distinct edges; nodes are all endpoints.

    Ranks start at ``1/N``.  Each round sets
    ``r(v) = (1 - beta)/N + beta * (sum_{u->v} r(u)/outdeg(u) + D/N)``,
    with ``D`` the total rank of nodes without outgoing edges, spread evenly.

    Edges are cached hash-partitioned by source with their ``1/outdeg``
    weight, so a round shuffles only the rank vector and the
    map-side-combined contributions.  Ranks of the rounds in between are cached; every
    ``save_every`` rounds (and the last) they are written below ``state_dir``,
    which cuts the lineage and lets a stopped job resume from the last saved
    round with the same result.  Rounds are kept apart by graph and ``beta``,
    so a changed graph or ``beta`` starts afresh.
    """
    spark = edges.sparkSession
    e = saved(edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct(), "edges")
    nparts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    outdeg = e.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    weighted = (e.join(outdeg, "src")
                .select("src", "dst", (F.lit(1.0) / F.col("outdeg")).alias("w"))
                .repartition(nparts, "src").persist())
    graph = e.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("src", "dst")).alias("bits")).first()
    state = f"{state_dir.rstrip('/')}/edges={graph['n']}-{graph['bits']}/beta={beta}"

    def rpath(i: int) -> str:
        return f"{state}/round={i:04d}"

    start = -1
    for i in range(rounds, -1, -1):
        if _exists(spark, rpath(i) + "/_SUCCESS"):
            start = i
            break
    if start < 0:
        nodes = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
        has_out = outdeg.select(F.col("src").alias("node"), F.lit(False).alias("dangling"))
        nodes = (nodes.join(has_out, "node", "left")
                 .select("node", F.coalesce("dangling", F.lit(True)).alias("dangling")))
        n = nodes.count()
        init = nodes.select("node", "dangling", F.lit(1.0 / n if n else 0.0).alias("rank"),
                            F.lit(n).cast("bigint").alias("n_nodes"))
        init.write.mode("overwrite").parquet(rpath(0))
        start = 0
    schema = f"node {e.schema['src'].dataType.simpleString()}, dangling boolean, rank double, n_nodes bigint"
    prev = spark.read.schema(schema).parquet(rpath(start))
    n = prev.select("n_nodes").first()[0]
    cached = []
    for i in range(start + 1, rounds + 1):
        # D, the rank held by dangling nodes, enters as a scalar subquery, so a
        # round needs no driver round trip; cached rounds run in one job chain.
        dmass = prev.agg(F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))),
                                    F.lit(0.0))).scalar()
        contrib = (prev.select("node", "rank").join(weighted, F.col("node") == F.col("src"))
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("w")).alias("c")))
        nxt = (prev.select("node", "dangling", "n_nodes")
               .join(contrib, F.col("node") == F.col("dst"), "left")
               .select("node", "dangling",
                       (F.lit((1.0 - beta) / n)
                        + F.lit(beta) * (F.coalesce(F.col("c"), F.lit(0.0)) + dmass / F.lit(float(n))))
                       .alias("rank"),
                       "n_nodes"))
        if i % save_every == 0 or i == rounds:
            nxt.write.mode("overwrite").parquet(rpath(i))
            prev = spark.read.schema(schema).parquet(rpath(i))
            for old in cached:
                old.unpersist()
            cached = []
        else:
            prev = nxt.persist()
            cached.append(prev)
    for old in cached:
        old.unpersist()
    weighted.unpersist()
    return spark.read.schema(schema).parquet(rpath(rounds)).select("node", "rank")


def rank_extremes(ranks: DataFrame, k: int = 5, node: str = "node") -> DataFrame:
    """The ``k`` highest and ``k`` lowest ranks, position 1..k from the extreme inward, ties by node."""
    top = (ranks.orderBy(F.col("rank").desc(), F.col(node).asc()).limit(k)
           .select(F.lit("top").alias("side"), node, "rank"))
    bottom = (ranks.orderBy(F.col("rank").asc(), F.col(node).asc()).limit(k)
              .select(F.lit("bottom").alias("side"), node, "rank"))
    from pyspark.sql import Window
    both = top.unionByName(bottom)
    order = F.when(F.col("side") == "top", -F.col("rank")).otherwise(F.col("rank"))
    w = Window.partitionBy("side").orderBy(order, F.col(node).asc())
    return both.select("side", F.row_number().over(w).cast("int").alias("position"), node, "rank")


def connected_components(pairs: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, group_id)``: the lowest node id connected to each node through ``pairs``.

    Each round every node moves to the neighbour (or itself) of the lowest
    random priority, and links are rewritten between the nodes moved to.  Fresh
    priorities per round shrink chains and stars alike by a constant share, so
    the rounds grow with the logarithm of the longest path.  They end when no
    link is left.  Pairs with a null end connect nothing.
    """
    links = saved(pairs.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v").distinct(), "links")
    groups = saved(pairs.select(F.explode(F.array(a, b)).alias("node")).dropna().distinct()
                   .withColumn("group", F.col("node")), "groups")
    turn = 0
    while not links.isEmpty():
        turn += 1
        both = links.union(links.select("v", "u"))
        priority = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("p"), F.col(c).alias("to"))
        moves = saved(both.groupBy("u").agg(F.min(priority("v")).alias("m"))
                      .select("u", F.least("m", priority("u"))["to"].alias("to")), "moves")
        groups = saved(groups.join(moves.withColumnRenamed("u", "group"), "group", "left")
                       .select("node", F.coalesce("to", "group").alias("group")), "groups")
        links = saved(links.join(moves.withColumnRenamed("to", "nu"), "u")
                      .join(moves.select(F.col("u").alias("v"), F.col("to").alias("nv")), "v")
                      .select(F.least("nu", "nv").alias("u"), F.greatest("nu", "nv").alias("v"))
                      .where("u <> v").distinct(), "links")
    lowest = groups.groupBy("group").agg(F.min("node").alias("group_id"))
    return groups.join(lowest, "group").select("node", "group_id")


def reachable(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """The distinct nodes that links ``(src, dst)`` lead to from ``seeds`` (a column ``node``), these included.

    Each step follows the links of the nodes found last, so every link is
    used once; the steps are as many as the longest of the shortest paths.
    """
    last = known = saved(seeds.select("node").distinct(), "reached")
    steps = 0
    while not last.isEmpty():
        last = saved(last.join(edges, F.col("node") == F.col("src")).select(F.col("dst").alias("node")).distinct()
                     .join(known, "node", "left_anti"), "reached")
        known = known.union(last)
        steps += 1
        if steps % 16 == 0:  # keeps the plan short on long paths
            known = saved(known, "reached")
    return known


def strong_groups(edges: DataFrame) -> DataFrame:
    """``(node, group_id, group_size)``: nodes that reach each other along directed links, named by the lowest.

    The nodes are split again and again.  In each part one well-linked node is
    taken: what it reaches and is reached by is its group, and every other
    group lies wholly among the nodes reached, those reaching it, or the
    rest.  These become the parts of the next turn, all worked on at once.
    Nodes without a link in or out within their part are groups of their own.
    """
    nodes = saved(edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct(), "nodes")
    links = saved(edges.select("src", "dst").where("src <> dst").distinct(), "links")
    parts = nodes.withColumn("part", F.lit(0).cast("long"))
    found = None
    while not links.isEmpty():
        ways = lambda end: links.groupBy(F.col(end).alias("node")).agg(F.count(F.lit(1)).alias(end))
        active = saved(parts.join(ways("src"), "node").join(ways("dst"), "node")
                       .select("node", "part", F.least("src", "dst").alias("ways")), "active")
        links = saved(links.join(active.select(F.col("node").alias("src")), "src", "left_semi")
                      .join(active.select(F.col("node").alias("dst")), "dst", "left_semi").select("src", "dst"), "links")
        chosen = saved(active.groupBy("part").agg(F.max(F.struct("ways", "node"))["node"].alias("node")), "chosen")
        ahead = reachable(links, chosen).withColumn("ahead", F.lit(True))
        behind = reachable(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")), chosen).withColumn("behind", F.lit(True))
        sides = saved(active.join(ahead, "node", "left").join(behind, "node", "left"), "sides")
        group = (sides.where("ahead and behind").select("node", "part")
                 .join(chosen.select("part", F.col("node").alias("root")), "part").select("node", "root"))
        found = group if found is None else found.union(group)
        parts = saved(sides.where("ahead is null or behind is null")
                      .select("node", F.xxhash64("part", F.col("ahead").isNull(), F.col("behind").isNull()).alias("part")), "parts")
        links = saved(links.join(parts.toDF("src", "a"), "src").join(parts.toDF("dst", "b"), "dst").where("a = b").select("src", "dst"), "links")
    named = nodes.withColumn("root", F.col("node")) if found is None else (
        nodes.join(found, "node", "left").select("node", F.coalesce("root", "node").alias("root")))
    groups = named.groupBy("root").agg(F.min("node").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return named.join(groups, "root").select("node", "group_id", "group_size")


def link_structure(edges: DataFrame) -> DataFrame:
    """``(node, group_id, group_size, region)``: strongly connected groups, and where they stand to the largest.

    ``region`` is ``core`` for the largest group (ties: lowest id), ``in`` for nodes
    that lead to it, ``out`` for nodes that it leads to, ``side`` for nodes joined
    to it only when directions are ignored, and ``apart`` for all others.
    """
    groups = saved(strong_groups(edges), "groups")
    largest = groups.orderBy(F.desc("group_size"), "group_id").limit(1).select("group_id")
    core = saved(groups.join(largest, "group_id", "left_semi").select("node"), "core")
    links = saved(edges.select("src", "dst").where("src <> dst").distinct(), "links")
    out = reachable(links, core).withColumn("out", F.lit(True))
    into = reachable(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")), core).withColumn("into", F.lit(True))
    joined = saved(connected_components(links, "src", "dst"), "joined")
    near = joined.join(joined.join(core, "node", "left_semi").select("group_id").distinct(), "group_id", "left_semi").select("node", F.lit(True).alias("near"))
    region = (F.when(F.col("into") & F.col("out"), "core").when(F.col("into"), "in").when(F.col("out"), "out")
              .when(F.col("near"), "side").otherwise("apart"))
    return (groups.join(out, "node", "left").join(into, "node", "left").join(near, "node", "left")
            .select("node", "group_id", "group_size", region.alias("region")))
