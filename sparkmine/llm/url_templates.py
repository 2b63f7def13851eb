"""URL verdicts from host rules, and from path templates where no rule fits.

Per host, the segments of paths form a tree.  Segments merge into a wildcard
where their pages are judged like those of their siblings; one judged clearly
otherwise, or not at all, stays by name.  A template is blocked by the share of
blocked pages among those that rules judge, smoothed by the same tree over all
hosts, so a segment without judged pages takes the share it has elsewhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.session import saved

#: (verdict, host, start of the path)
RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/"))
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _fits(host: str, path: str) -> Column:
    return ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)


def _smoothed(paths: DataFrame, tree: str) -> DataFrame:
    """Move ``blocked`` towards the share of blocked pages of each template, the more of them are judged."""
    shares = paths.groupBy(tree, "template").agg(F.sum("judged").alias("in_all"), F.sum("bad").alias("bad_in_all"))
    weight = 2
    return (paths.join(shares, [tree, "template"])
            .withColumn("blocked", (F.col("bad_in_all") + weight * F.col("blocked")) / (F.col("in_all") + weight))
            .drop("in_all", "bad_in_all"))


def _templates(paths: DataFrame, tree: str, depth: int, by_level: bool) -> DataFrame:
    """Add ``template`` to paths and smooth ``blocked``, at the end or also by each shorter template.

    Each value of ``tree`` has a tree of its own.
    """
    sums = [F.sum("n").alias("n"), F.sum("judged").alias("judged"), F.sum("bad").alias("bad")]
    paths = paths.withColumn("template", F.lit(""))
    for level in range(depth):
        paths = paths.withColumn("segment", F.coalesce(F.get("segments", F.lit(level)), F.lit("")))
        nodes = paths.groupBy(tree, "template", "segment").agg(*sums)
        above = nodes.groupBy(tree, "template").agg(*[F.sum(c).alias(f"all_{c}") for c in ("n", "judged", "bad")])
        share, mean = F.try_divide("bad", "judged"), (F.col("all_bad") + 1) / (F.col("all_judged") + 2)
        unlike = F.abs(share - mean) > 2 * F.sqrt(F.try_divide(mean * (1 - mean), "judged"))
        # Where no sibling is judged either, a wildcard mixes no verdicts.
        apart = (F.col("all_judged") > 0) & F.when(F.col("judged") == 0, True).otherwise(unlike)
        named = (nodes.join(above, [tree, "template"]).where((F.col("segment") == "") | apart)
                 .select(tree, "template", "segment", F.col("segment").alias("name")))
        paths = (paths.join(named, [tree, "template", "segment"], "left")
                 .withColumn("template", F.concat("template", F.lit("/"), F.coalesce("name", F.lit("*"))))
                 .drop("name", "segment"))
        if by_level or level == depth - 1:
            paths = _smoothed(saved(paths, "templates"), tree)
    return paths


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: Sequence[tuple[str, str, str]] = RULES,
               depth: int = 3) -> DataFrame:
    """``(id, host, path, rule, verdict, template, blocked)`` of every page.

    A rule fits its host and all subdomains where the path starts as the
    rule's; the longest wins.  Without a rule the verdict is that of the page's
    template over ``depth`` segments, the last of which holds the rest of the
    path: ``block`` if more than half is blocked, ``allow`` without evidence.
    Null URLs and those without ``://`` have an empty host and path.
    """
    url = F.coalesce(url_col, F.lit(""))
    part = lambda group: F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group)
    rule = verdict = F.lit(None).cast("string")
    for name, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        rule = F.when(_fits(host, path), host + path).otherwise(rule)
        verdict = F.when(_fits(host, path), name).otherwise(verdict)
    judged = saved(pages.select(F.col(id_col).alias("id"), F.translate(part(1), _UPPER, _LOWER).alias("host"), part(2).alias("path"))
                   .withColumn("rule", rule).withColumn("by_rule", verdict), "judged")
    paths = (judged.groupBy("host", "path").agg(F.count("*").alias("n"), F.count("by_rule").alias("judged"),
                                                F.count_if(F.col("by_rule") == "block").alias("bad"))
             .withColumn("segments", F.split(F.regexp_replace("path", "^/", ""), "/", depth)).withColumn("everywhere", F.lit(0)))
    overall = judged.agg(F.count_if(F.col("by_rule") == "block"), F.count("by_rule")).first()
    # The overall share alone blocks nothing: that takes judged pages of the same template.
    start = F.lit(min(0.5, (overall[0] + 1) / (overall[1] + 2)))
    general = _templates(paths.withColumn("blocked", start), "everywhere", depth, by_level=True)
    found = _templates(general, "host", depth, by_level=False).select("host", "path", "template", "blocked")
    return (judged.join(found, ["host", "path"])
            .select("id", "host", "path", "rule",
                    F.coalesce("by_rule", F.when(F.col("blocked") > 0.5, "block").otherwise("allow")).alias("verdict"),
                    "template", "blocked"))
