"""Spelling variants against a comparison of all pairs, on made-up words."""

import random

from pyspark.sql import functions as F

from sparkmine.llm.spelling import count_words, letter_runs, near_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def vocabulary():
    draw = random.Random(5)
    words = {"".join(draw.choices("abé", k=draw.randint(1, 9))): draw.choice([1, 2, 3, 30, 300, 5000]) for _ in range(400)}
    return words | {"aaaaaaa": 10, "aaaaaaaa": 100, "aaaaaaaaa": 1000, "z" * 3000: 5, "z" * 2999: 50, "\U0001d41a\U0001d41a": 4, "\U0001d41ax": 40}


def test_variants_equal_all_pairs(spark):
    words = vocabulary()
    near = {a: [b for b in words if one_edit(a, b)] for a in words}
    best = {a: min(others, key=lambda b: (-words[b], b)) for a, others in near.items() if others}
    form = {a: b for a, b in best.items() if words[b] >= 10 * words[a]}

    def root(a):
        return root(form[a]) if a in form else a

    rows = spark.createDataFrame([*words.items(), (None, 3), ("", 2)], "word string, n int").withColumn("near", F.lit("clash"))
    found = {r.word: tuple(r)[1:] for r in spelling_variants(rows).collect()}
    assert found.pop(None) == (None, None, 3, 0, None)
    assert found.pop("") == (None, "", 2, 0, None)
    assert found == {a: (form.get(a), root(a), words[a], len(near[a]), words.get(form.get(a))) for a in words}
    assert root("aaaaaaa") == "aaaaaaaaa"


def test_each_pair_comes_once_each_way(spark):
    rows = near_words(spark.createDataFrame(list(vocabulary().items()), "word string, n long")).select("word", "other").collect()
    assert len(rows) == len(set(rows))
    assert {(b, a) for a, b in rows} == {(a, b) for a, b in rows}


def test_words_are_longest_runs_of_letters(spark):
    texts = spark.createDataFrame([("Don't SHOUT, Élan-vital naïve_x9y",), (None,), ("",), ("12 34",)], "text string")
    assert [r[0] for r in texts.select(letter_runs(F.col("text"), 2)).collect()] == [["don", "shout", "Élan", "vital", "naïve"], [], [], []]
    counted = texts.select(F.explode(letter_runs(F.col("text"))).alias("word")).union(texts.select(F.lit("shout")))
    assert count_words(counted, 5, 2).collect() == [("shout", 5)]


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
