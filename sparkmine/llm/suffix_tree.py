"""Language-model scores of texts by a probabilistic suffix tree over words.

The tree's states are contexts of the last words.  A context becomes a state if
it occurs often enough to count and some word follows it clearly more often than
it follows the context without its first word.  A state lists the words seen
often enough behind it; for all others it hands the rest of its probability to
the next shorter state.  The root has the smoothed frequencies of all words.

What a state changes in a text's score is a sum over the word sequences in the
text, so the model is a table of weights by sequence, which texts are joined to.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.words import mix, slices, word_hashes
from sparkmine.session import saved

#: Texts are counted so many bytes at a time.
TOGETHER = 1 << 22
END = np.uint64(1)
#: Words with this share of all tokens are sent to every task, a million at most; others are joined.
FREQUENT = 1e-6
#: The same for weights of sequences, five million at most for each length.
FREQUENT_SEQUENCE = 2e-7
#: Contexts, and words listed behind them, occur so often in training, whatever its size.
LEAST = 10
#: How many times likelier than after the shorter context a listed word must be to keep a state.
RATIO = 1.5
DISCOUNT = 0.5
#: Size of the filters that pick sequences worth counting or joining; 16 MB each, and what they let pass too much costs time only.
BITS = 27
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Table(NamedTuple):
    """Values by 64-bit key, in key order."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> Table:
        order = np.argsort(keys)
        return cls(keys[order], values[order])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values, and whether each key is there."""
        if not len(self.keys):
            return np.zeros(len(keys)), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.values[at], self.keys[at] == keys


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All tokens, an end after each text, and each text's range."""
    words, bounds = word_hashes(texts)
    bounds = bounds + np.arange(len(bounds))
    out = np.full(bounds[-1], END)
    own = np.ones(len(out), bool)
    own[bounds[1:] - 1] = False
    out[own] = words
    return out, bounds


def _longer(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    """Hash of a sequence from that of all but its last token; a single token is its own hash."""
    return mix(before * _STEP + token)


def _filter(keys: DataFrame) -> np.ndarray:
    """Bits of the hashes in the only column of ``keys``."""
    key = keys.columns[0]
    parts = (keys.select(F.shiftrightunsigned(key, 64 - BITS + 15).alias("part"),
                         F.shiftrightunsigned(key, 64 - BITS).bitwiseAND(F.lit((1 << 15) - 1)).alias("at"))
             .groupBy("part").agg(F.bitmap_construct_agg("at").alias("bits")).toArrow())
    out = np.zeros((1 << (BITS - 15), 1 << 12), np.uint8)
    for part, bits in zip(parts["part"].to_pylist(), parts["bits"].to_pylist()):
        out[part] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys >> np.uint64(64 - BITS)
    return (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _sequences(tokens: np.ndarray, bounds: np.ndarray, common: np.ndarray, known: int, longest: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each length from 1 to ``longest``, the starts of sequences within one text, and their hashes without and with the last token.

    Those holding a sequence of up to ``known`` tokens that is not in the filter ``common`` are left out.
    """
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(tokens))
    at, before, whole = np.arange(len(tokens)), np.zeros(len(tokens), np.uint64), tokens
    yield at, before, whole
    for n in range(1, longest):
        if n <= known:
            keep = _passes(common, whole)
            at, whole = at[keep], whole[keep]
        found = np.zeros(len(tokens) + 1, bool)
        found[at] = True
        more = (left[at] > n) & found[at + 1]
        at, before = at[more], whole[more]
        whole = _longer(before, tokens[at + n])
        yield at, before, whole


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, part in slices(batch.column(0), TOGETHER):
            tokens, bounds = _tokens(part)
            learn = np.repeat(batch.column(1).slice(row, len(part)).to_numpy(zero_copy_only=False), np.diff(bounds))
            keys, which, n = np.unique(tokens, return_inverse=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(n), pa.array(np.bincount(which, learn, len(keys)).astype(np.int64))],
                ["token", "n_all", "n"])


def _count_sequences(common, known: int):
    """Counts of sequences of more than ``known`` tokens and up to twice as many, by context and last token."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in slices(batch.column(0), TOGETHER):
                tokens, bounds = _tokens(part)
                for length, (at, before, whole) in enumerate(_sequences(tokens, bounds, common.value, known, 2 * known), 1):
                    if length > known:
                        _, first, n = np.unique(whole, return_index=True, return_counts=True)
                        columns = before[first], tokens[at[first] + length - 1]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(n), length, np.int32)), *[pa.array(c.view(np.int64)) for c in columns], pa.array(n)],
                            ["length", "context", "token", "n"])
    return run


def _name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the hash of each sequence and of its end, the sequence without its first token."""
    for batch in batches:
        context, token, end = [batch[c].to_numpy().view(np.uint64) for c in ("context", "token", "context_end")]
        # The end of a single token is empty and has the hash 0.
        ends = np.where(end == 0, token, _longer(end, token))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_longer(context, token).view(np.int64)), pa.array(ends.view(np.int64))],
                                         [*batch.schema.names, "sequence", "end"])


def _states(counted: DataFrame, shorter: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sequences with their probability in the tree, and the weights of the states that end before their last token.

    ``shorter`` has the sequences one token shorter, of which ``counted``'s are continuations.
    """
    schema = "context long, token long, n long, total long, context_end long"
    known = shorter.select(F.col("sequence").alias("context"), F.col("n").alias("total"), F.col("end").alias("context_end"))
    named = (counted.join(known, "context").select(*[c.split()[0] for c in schema.split(", ")])
             .mapInArrow(_name, f"{schema}, sequence long, end long"))
    rows = saved(named.join(shorter.select(F.col("sequence").alias("end"), F.col("chance").alias("above")), "end")
                 .withColumn("seen", (F.col("n") - DISCOUNT) / F.col("total")), "continued")
    least = lambda left: F.greatest(1 - F.sum(left), F.lit(1e-9))
    states = saved(rows.groupBy("context").agg(F.max(F.col("seen") / F.col("above")).alias("ratio"), F.first("total").alias("total"),
                                               F.log10(least("seen") / least("above")).alias("rest"))
                   .where(F.col("ratio") >= RATIO).drop("ratio"), "states")
    rows = saved(rows.join(states.select("context", "rest"), "context", "left"), "sequences")
    weights = (states.select(F.col("context").alias("sequence"), F.col("total").alias("n"), F.col("rest").alias("weight"))
               .union(rows.where("rest is not null").select("sequence", "n", F.log10(F.col("seen") / F.col("above")) - F.col("rest"))))
    return rows.select("sequence", "end", "n", F.when(F.col("rest").isNull(), F.col("above")).otherwise(F.col("seen")).alias("chance")), weights


def _score(words, known, common, depth: int, weights, joined):
    """Sums over each text, and the words and sequences whose values are joined."""
    def lists(rows: np.ndarray, keys: np.ndarray, n: int) -> pa.Array:
        ends = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=n))]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, keys[np.argsort(rows, kind="stable")].view(np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in slices(batch.column(1), TOGETHER):
                tokens, bounds = _tokens(part)
                rows = np.repeat(np.arange(len(part)), np.diff(bounds))
                root, frequent = words.value.find(tokens)
                seen = known.value.find(tokens)[1]
                base = np.bincount(rows, np.where(frequent, root, 0.0), len(part))
                score, places, keys = base.copy(), [], []
                for at, _, whole in _sequences(tokens, bounds, common.value, depth, depth + 1):
                    weight, there = weights.value.find(whole)
                    score += np.bincount(rows[at[there]], weight[there], len(part))
                    rest = ~there & _passes(joined.value, whole)
                    places.append(rows[at[rest]])
                    keys.append(whole[rest])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(part)), pa.array(np.diff(bounds)),
                     pa.array(np.bincount(rows, seen, len(part)).astype(np.int64)), pa.array(base), pa.array(score),
                     lists(rows[~frequent], tokens[~frequent], len(part)), lists(np.concatenate(places), np.concatenate(keys), len(part))],
                    ["id", "n_tokens", "n_known", "base_score", "score", "rare", "sequences"])
    return run


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                depth: int = 7) -> DataFrame:
    """``(id, n_tokens, n_known, train_tokens, base_score, score)`` of every document.

    Tokens are lower-cased words and one end per text; a null text is an end
    alone.  The tree learns from all rows where ``training`` holds.
    ``base_score`` is the log10 probability under the root, where a word seen c
    times has (c + 1) / (train_tokens + distinct words + 1); ``score`` that
    under the tree.  Without training rows every word counts as new.  Contexts
    have up to ``depth`` words.
    """
    spark = docs.sparkSession
    send = spark.sparkContext.broadcast
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("learn"))
    counts = saved(rows.select("text", "learn").mapInArrow(_count_words, "token long, n_all long, n long")
                   .groupBy("token").agg(F.sum("n_all").alias("n_all"), F.sum("n").alias("n")), "words")
    all_tokens, size, distinct = counts.agg(F.sum("n_all"), F.sum("n"), F.count_if(F.col("n") > 0)).first()
    size = size or 0
    frequent = counts.where(F.col("n_all") >= FREQUENT * (all_tokens or 0)).select("token", "n").toArrow()
    keys, n = frequent["token"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    words = Table.of(keys, np.log10((n + 1) / (size + distinct + 1)))

    learned = rows.where("learn").select("text")
    chance = (F.col("n") + 1) / F.lit(float(size + distinct + 1))
    shorter = counts.where(F.col("n") >= LEAST).select(F.col("token").alias("sequence"), F.lit(0).cast("long").alias("end"), "n",
                                                       chance.alias("chance"))
    common, tables = _filter(shorter.select("sequence")), []
    counted, known = None, 1
    while len(tables) < depth:
        length = len(tables) + 2
        if length > known:
            known = length - 1
            counted = saved(learned.mapInArrow(_count_sequences(send(common), known), "length int, context long, token long, n long")
                            .groupBy("length", "context", "token").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST), "sequences")
            known *= 2
        shorter, weights = _states(counted.where(F.col("length") == length), shorter)
        if shorter.isEmpty():
            break
        common |= _filter(shorter.select("sequence"))
        tables.append(weights)
    none = spark.createDataFrame([], "sequence long, n long, weight double")
    weights = saved(reduce(DataFrame.union, tables, none).groupBy("sequence").agg(F.max("n").alias("n"), F.sum("weight").alias("weight")), "weights")
    often = F.col("n") >= FREQUENT_SEQUENCE * size
    sent = weights.where(often).select("sequence", "weight").toArrow()
    heavy = Table.of(sent["sequence"].to_numpy().view(np.uint64), sent["weight"].to_numpy())
    light = weights.where(~often).select("sequence", "weight")

    seen = Table.of(keys[n > 0], np.ones((n > 0).sum()))
    parts = saved(rows.select("id", "text").mapInArrow(
        _score(send(words), send(seen), send(common), len(tables), send(heavy), send(_filter(light.select("sequence")))),
        f"id {dict(rows.dtypes)['id']}, n_tokens long, n_known long, base_score double, score double, rare array<long>, sequences array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = (parts.select("row", F.explode("rare").alias("token")).join(counts.select("token", "n"), "token")
            .groupBy("row").agg(F.count_if(F.col("n") > 0).alias("more"), F.sum(F.log10(chance)).alias("rest")))
    changes = (parts.select("row", F.explode("sequences").alias("sequence")).join(light, "sequence")
               .groupBy("row").agg(F.sum("weight").alias("change")))
    rest = F.coalesce("rest", F.lit(0.0))
    return (parts.drop("rare", "sequences").join(rare, "row", "left").join(changes, "row", "left")
            .select("id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
                    F.lit(size).cast("long").alias("train_tokens"), (F.col("base_score") + rest).alias("base_score"),
                    (F.col("score") + rest + F.coalesce("change", F.lit(0.0))).alias("score")))
