from pyspark.sql import Row

from sparkmine.operators import tfidf as tf
from sparkmine.functions.text import search_terms


def test_search_terms_edge_cases(spark):
    df = spark.createDataFrame([Row(t="The class IS a Glass's s, über-cats!"), Row(t="")])
    got = [r[0] for r in df.select(search_terms("t")).collect()]
    assert got[0] == ["cla", "gla", "", "", "über", "cat"]
    assert got[1] == []


def test_term_weights_sum(spark):
    books = spark.createDataFrame([Row(book_id=1, text="a b b"), Row(book_id=2, text="b c"),
                                   Row(book_id=3, text="")])
    w = tf.tfidf(books, "book_id", search_terms("text"), "search")
    tf_sums = {r[0]: r[1] for r in w.groupBy("book_id").sum("tf").collect()}
    assert all(abs(v - 1) < 1e-12 for v in tf_sums.values()) and 3 not in tf_sums


def test_phrases_overlap_and_need_every_repeat(spark):
    texts = spark.createDataFrame([(1, "red red red fox"), (2, "red fox red"), (3, "blue")], "book_id long, text string")
    phrases = spark.createDataFrame([(["red", "red"],), (["red", "fox"],), (["red", "owl"],), (["blue"],)], "terms array<string>")
    found = tf.phrase_hits(tf.search_index(texts), phrases).collect()
    assert sorted((*r.terms, r.book_id, r.hits, r.first_pos) for r in found) == [
        ("blue", 3, 1, 0), ("red", "fox", 1, 1, 2), ("red", "fox", 2, 1, 0), ("red", "red", 1, 2, 0)]


def test_phrases_read_the_index_once(spark):
    texts = spark.createDataFrame([(1, "red fox"), (2, "blue owl red fox")], "book_id long, text string")
    phrases = spark.createDataFrame([(["red", "fox"],), (["owl"],)], "terms array<string>")
    hits = tf.phrase_hits(tf.search_index(texts), phrases)
    assert hits._jdf.queryExecution().optimizedPlan().toString().count("posexplode(") == 1
    assert sorted((r.book_id, r.first_pos) for r in hits.collect()) == [(1, 0), (2, 1), (2, 2)]
