"""Groups the spelling variants of a vocabulary: words one edit apart, led by the far more frequent one.

Letters are hashed to a few symbols.  Words one edit apart then have reduced
words that are equal or one edit apart, and these are found by an equality join:
the one-edit neighbourhood of every reduced word against the reduced
vocabulary.  Each pair is verified on the words themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.words import lower_ascii, mix
from sparkmine.session import saved

#: Letters: A-Z, a-z and the accented ones of Latin-1.
LETTERS = "A-Za-z\\u00C0-\\u00FF"
_STEP = 0x9E3779B97F4A7C15


def letter_runs(text: Column, least: int = 1) -> Column:
    """All longest runs of ``least`` letters or more, A-Z as a-z; null has none."""
    runs = F.regexp_extract_all(text, F.lit(f"([{LETTERS}]{{{least},}})"), F.lit(1))
    return F.transform(F.coalesce(runs, F.array().cast("array<string>")), lower_ascii)


def count_words(words: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """``(word, n)`` of the words of that many characters and occurrences or more."""
    return (words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least_count))


def _neighbourhoods(symbols: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per word a hash of its reduced word, and of the neighbours that a partner can have.

    These are the word itself, one symbol less, and one symbol replaced by a
    higher one.  The rest of the neighbourhood, one symbol more or a lower one,
    is the same pairs seen from the partner.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            lengths = np.array([len(word) for word in words], np.int64)
            starts = np.cumsum(lengths) - lengths
            letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64) % np.uint64(symbols) + np.uint64(1)
            for length in np.unique(lengths[lengths > 0]):
                rows = np.flatnonzero(lengths == length)
                reduced = letters[starts[rows, None] + np.arange(length)]
                powers = np.array([pow(_STEP, k, 1 << 64) for k in range(length)], np.uint64)
                terms = reduced * powers
                before = np.cumsum(terms, axis=1) - terms
                whole = before[:, -1:] + terms[:, -1:]
                less = before + (whole - before - terms) * np.uint64(pow(_STEP, -1, 1 << 64))
                # Of equal symbols in a row, leaving out the last stands for leaving out any.
                distinct = np.concatenate([reduced[:, :-1] != reduced[:, 1:], np.ones((len(rows), 1), bool)], axis=1)
                keys, valid = [whole, less], [np.ones((len(rows), 1), bool), distinct]
                for symbol in range(2, symbols + 1):
                    keys.append(whole + (np.uint64(symbol) - reduced) * powers)
                    valid.append(reduced < symbol)
                keys, valid = np.concatenate(keys, axis=1), np.concatenate(valid, axis=1)
                ends = np.concatenate([[0], np.cumsum(valid.sum(axis=1))]).astype(np.int32)
                picked = pa.array(rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("word").take(picked), batch.column("n").take(picked), pa.array(mix(whole[:, 0]).view(np.int64)),
                     pa.ListArray.from_arrays(ends, pa.array(mix(keys[valid]).view(np.int64)))], ["word", "n", "reduced", "near"])
    return run


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Every pair of words that differ by one inserted, deleted or replaced character: ``(word, n, other, other_n)``, both ways round.

    The number of symbols follows the vocabulary's size, so that a reduced
    word of seven letters stands for about one word at any size.
    """
    symbols = max(2, int(np.ceil(vocabulary.count() ** (1 / 7))))
    reduced = saved(vocabulary.select("word", F.col("n").cast("long").alias("n"))
                    .mapInArrow(_neighbourhoods(symbols), "word string, n long, reduced long, near array<long>"), "reduced")
    ours = reduced.select("word", "n", F.posexplode("near").alias("place", "key"))
    others = reduced.select(F.col("reduced").alias("key"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    # Equal reduced words meet from both sides; one is enough.
    pairs = ours.join(others, "key").where(((F.col("place") > 0) | (F.col("word") < F.col("other"))) & (F.levenshtein("word", "other", 1) == 1))
    both = F.array(F.struct("word", "n", "other", "other_n"),
                   F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    return pairs.select(F.inline(both))


def spelling_variants(vocabulary: DataFrame, ratio: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every row of a vocabulary ``(word, n)`` of distinct words.

    ``form`` is the most frequent of the ``n_near`` words that are one edit
    away, the first in code-point order if several are, provided that it
    occurs ``ratio`` times as often or more.  ``root`` follows the forms to the
    last one.  A word without a form is its own root.  Null and empty words have no others near them.
    """
    vocabulary = saved(vocabulary.select("word", F.col("n").cast("long").alias("n")), "vocabulary")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = near_words(vocabulary.where("word <> ''")).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    enough = -F.col("best.less") >= ratio * F.col("n")
    known = saved(vocabulary.join(near, "word", "left")
                  .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                          F.when(enough, F.col("best.other")).alias("form"), F.when(enough, -F.col("best.less")).alias("form_n")), "forms")
    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    moved = True
    while moved:  # each pass doubles the steps that a root is away
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        moved = not roots.where("moved").isEmpty()
        roots = roots.drop("moved")
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
