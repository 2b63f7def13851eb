"""TF-IDF in three weighting schemes, document similarity and positional search.

All schemes share one plan: explode terms, count per ``(doc, term)``, count
documents per term, join, then scale.  ``N`` counts every document row,
empty ones included, and enters as a scalar subquery so the plan stays lazy.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.functions.text import search_terms

# Weight of a term count ``c`` in a document, given ``n`` documents and the
# term's document frequency ``df`` (and the document's term count ``len``).
SCHEMES = ("smooth", "smooth_plus_one", "search")


def term_counts(docs: DataFrame, id_col: str, terms: Column) -> DataFrame:
    """``(id, term, count)`` for every distinct term of every document."""
    return (docs.select(F.col(id_col), F.explode(terms).alias("term"))
            .groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("count")))


def tfidf(docs: DataFrame, id_col: str, terms: Column, scheme: str = "smooth") -> DataFrame:
    """TF-IDF weight of every ``(id, term)``.

    * ``smooth``: ``count * ln((N+1)/(df+1))``, scaled to unit length.
    * ``smooth_plus_one``: ``count * (ln((N+1)/(df+1)) + 1)``, scaled to unit length.
    * ``search``: ``count/len * ln(N/(df+1))``, not scaled; also returns ``tf`` and ``idf``.

    A vector whose norm is 0 stays 0.
    """
    if scheme not in SCHEMES:
        raise ValueError(f"unknown scheme {scheme!r}")
    n_docs = docs.agg(F.count(F.lit(1)).cast("double")).scalar()
    counts = term_counts(docs, id_col, terms)
    df = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    j = counts.join(df, "term")
    if scheme == "search":
        length = Window.partitionBy(id_col)
        tf = F.col("count") / F.sum("count").over(length)
        idf = F.ln(n_docs / (F.col("df") + F.lit(1.0)))
        return j.select(id_col, "term", tf.alias("tf"), idf.alias("idf")).withColumn(
            "tfidf", F.col("tf") * F.col("idf"))
    idf = F.ln((n_docs + F.lit(1.0)) / (F.col("df") + F.lit(1.0)))
    if scheme == "smooth_plus_one":
        idf = idf + F.lit(1.0)
    raw = j.select(id_col, "term", (F.col("count") * idf).alias("raw"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(id_col)))
    return raw.select(id_col, "term",
                      F.when(norm > 0, F.col("raw") / norm).otherwise(F.lit(0.0)).alias("weight"))


def cosine_to_target(docs: DataFrame, vectors: DataFrame, id_col: str,
                     target_id: Column) -> DataFrame:
    """Cosine of every document but the target to the target's unit vector.

    ``target_id`` is a scalar (usually a scalar subquery); NULL, an unknown
    target, gives no rows.  Only the target's own terms are joined, so the work grows with the corpus, not with its square;
    documents sharing no term score 0.
    """
    tvec = vectors.where(F.col(id_col) == target_id).select("term", F.col("weight").alias("tw"))
    dots = (vectors.join(tvec, "term")
            .groupBy(id_col).agg(F.sum(F.col("weight") * F.col("tw")).alias("dot")))
    others = docs.where(F.col(id_col) != target_id)
    return (others.join(dots, id_col, "left")
            .select(id_col, *[c for c in docs.columns if c != id_col],
                    F.coalesce("dot", F.lit(0.0)).alias("cosine")))


def search_index(books: DataFrame, id_col: str = "book_id", text_col: str = "text") -> DataFrame:
    """Every occurrence of every search term: ``(term, id, pos)``, positions from 0."""
    return books.select(id_col, F.posexplode(search_terms(text_col)).alias("pos", "term")).select(
        "term", id_col, F.col("pos").cast("int").alias("pos"))


def phrase_hits(index: DataFrame, phrases: DataFrame, id_col: str = "book_id") -> DataFrame:
    """``(terms, id, hits, first_pos)``: the places where a phrase's terms stand in order, side by side.

    ``phrases`` has one column ``terms`` (ARRAY<STRING>), each phrase once.
    The index is dealt by document once.  From every position the runs of
    terms as long as some phrase are then looked up among the phrases, so a
    term that many phrases share costs no more than another.
    """
    lengths = [r["m"] for r in phrases.select(F.size("terms").alias("m")).where("m > 0").distinct().collect()] or [1]
    words = index.where(F.col(id_col).isNotNull()).select(id_col, "pos", "term").repartition(id_col).distinct()
    ahead = Window.partitionBy(id_col).orderBy("pos").rowsBetween(0, max(lengths) - 1)
    runs = (words.select(id_col, "pos", F.collect_list("term").over(ahead).alias("run"))
            .select(id_col, "pos", F.explode(F.array(*[F.when(F.size("run") >= m, F.slice("run", 1, m)) for m in lengths])).alias("terms")))
    return (runs.join(F.broadcast(phrases), "terms")
            .groupBy("terms", id_col).agg(F.count(F.lit(1)).alias("hits"), F.min("pos").cast("int").alias("first_pos")))


def rank_by_score(weights: DataFrame, queries: DataFrame, docs: DataFrame, group: str, id_col: str,
                  blocks: int | None = None) -> DataFrame:
    """``(group, id, score, rank)``: every document for every query, by the summed weights of the query's terms.

    ``queries`` has ``group`` and ``terms``; repeated terms count again.  Ranks
    run from 1 by score (rounded to 9 places) descending, ties by id.  The
    queries are dealt into ``blocks``, by default two per core.  Each gets the
    document ids and the weights of its own terms once, and builds one query's
    rows at a time, so the rows of the result are never moved or sorted.
    """
    blocks = blocks or 2 * weights.sparkSession.sparkContext.defaultParallelism
    asked = queries.select(F.pmod(F.xxhash64(group), F.lit(blocks)).cast("int").alias("blk"), group, "terms")
    part = F.pmod(F.xxhash64(id_col), F.lit(64))
    ids = docs.groupBy(part.alias("part")).agg(F.collect_list(id_col).alias("ids"))
    none = F.lit(None)
    rows = (asked.select("blk", none.cast("string").alias("term"), F.array(group).alias("ids"), none.cast("array<double>").alias("weights"), "terms")
            .unionByName(ids.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("blk"), "ids"), allowMissingColumns=True)
            .unionByName(weights.join(asked.select("blk", F.explode("terms").alias("term")).distinct(), "term")
                         .groupBy("blk", "term", part).agg(F.collect_list(F.struct(id_col, "tfidf")).alias("w"))
                         .select("blk", "term", F.col(f"w.{id_col}").alias("ids"), F.col("w.tfidf").alias("weights")), allowMissingColumns=True))

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(batches, ignore_index=True)
        is_query, is_weight = pdf["terms"].notna(), pdf["term"].notna()
        lists = pdf.loc[~is_query & ~is_weight, "ids"].to_list()
        if not lists:
            return
        docs = np.sort(np.concatenate(lists))
        places = {}
        for term, own, weight in pdf.loc[is_weight, ["term", "ids", "weights"]].itertuples(index=False):
            places.setdefault(term, []).append((own, weight))
        # Rows of a repeated document all get its score.
        distinct, of = np.unique(docs, return_inverse=True)
        places = {term: (np.searchsorted(distinct, np.concatenate([x for x, _ in own])), np.concatenate([w for _, w in own]))
                  for term, own in places.items()}
        asked = pd.DataFrame({"query": pdf.loc[is_query, "ids"].str[0].astype("int64"), "terms": pdf.loc[is_query, "terms"]})
        for query, same in asked.groupby("query")["terms"]:
            score = np.zeros(len(distinct))
            for term in (t for terms in same for t in terms):
                if term in places:
                    at, weight = places[term]
                    score[at] += weight
            own, found = np.repeat(docs, len(same)), np.repeat(score[of], len(same))
            order = np.argsort(-np.round(found, 9), kind="stable")
            yield pd.DataFrame({group: query, id_col: own[order], "score": found[order], "rank": np.arange(1, len(own) + 1, dtype=np.int32)})

    return rows.repartition(2 * blocks, "blk").groupBy("blk").applyInPandas(rank, f"{group} long, {id_col} long, score double, rank int")
