"""Language identification by unigram pieces, summed over all segmentations.

A fixed public vocabulary gives the pieces; labelled documents give each
language's probability of each piece.  The probability of a word is the sum
over every way to cut it into pieces, by the forward algorithm.  A text is the
product of its words.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.words import slices, words_of

UNKNOWN = "und"
#: Texts are scored so many bytes at a time, each distinct word once.
TOGETHER = 1 << 19
LONGEST = 48
#: Chance of a byte that no piece covers.
UNCOVERED = 1e-6
_FACTOR = 0x9E3779B97F4A7C15


def _vocabulary(model: bytes):
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_proto=model)


def _count_pieces(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, counts = _vocabulary(model.value), Counter()
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts.update((lang, piece) for piece in vocabulary.encode(text.lower()))
        langs, pieces = zip(*counts) if counts else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(pieces, pa.int64()),
                                          pa.array(counts.values(), pa.int64())], ["lang", "piece", "n"])
    return run


class PieceModel:
    """Piece probabilities by language, ready for many words at once.

    Pieces are UTF-8 bytes, with a space for the mark of a word's start.
    """

    def __init__(self, pieces: dict[bytes, np.ndarray], languages: int):
        self.languages = languages
        self.longest = max(map(len, pieces), default=0)
        keys = np.array([self._key(piece) for piece in pieces], np.uint64)
        order = np.argsort(keys)
        self.keys, self.chances = keys[order], np.array([*pieces.values()]).reshape(len(keys), languages)[order]
        self.filled = np.zeros(1 << 20, bool)
        self.filled[self.keys >> np.uint64(44)] = True

    @staticmethod
    def _key(piece: bytes) -> int:
        key = 0
        for byte in piece:
            key = (key + byte + 1) * _FACTOR % (1 << 64)
        return key

    def _matches(self, data: np.ndarray, left: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length: where pieces of it start, and which; ``left`` counts the bytes to the word's end."""
        key = np.zeros(len(data), np.uint64)
        for length in range(1, self.longest + 1):
            key = (key[:len(data) - length + 1] + data[length - 1:] + np.uint64(1)) * np.uint64(_FACTOR)
            at = np.flatnonzero(self.filled[key >> np.uint64(44)] & (left[:len(key)] >= length))
            row = np.minimum(np.searchsorted(self.keys, key[at]), len(self.keys) - 1)
            same = self.keys[row] == key[at]
            yield length, at[same], row[same]

    def score(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log probability of words in every language, summed over all segmentations.

        Words of more than ``LONGEST`` bytes are scored in parts.
        """
        parts = -(-lengths // LONGEST)
        first = np.cumsum(parts) - parts
        place = (np.arange(parts.sum()) - np.repeat(first, parts)) * LONGEST
        begin = np.repeat(starts, parts) + place
        size = np.minimum(np.repeat(lengths, parts) - place, LONGEST) + 1
        base = np.cumsum(size) - size
        offset = np.arange(size.sum()) - np.repeat(base, size)
        flat = data[np.maximum(np.repeat(begin, size) + offset - 1, 0)].astype(np.uint64)
        flat[base] = ord(" ")
        left = np.repeat(size, size) - offset

        node = np.arange(len(flat)) + np.repeat(np.arange(len(size)), size)  # a word has one node more than bytes
        found = [(offset[at] + length, np.full(len(at), length), node[at], row) for length, at, row in self._matches(flat, left)]
        end, length, start, row = map(np.concatenate, zip(*found)) if found else [np.empty(0, np.int64)] * 4
        step = end * (self.longest + 1) + length
        order = np.argsort(step, kind="stable")
        start, row, length = start[order], row[order], length[order]
        cuts = np.searchsorted(step[order], np.arange((LONGEST + 2) * (self.longest + 1) + 1))
        sums = np.zeros((len(flat) + len(size), self.languages))
        root = base + np.arange(len(size))
        sums[root] = 1
        for reach in range(1, int(size.max()) + 1):
            alive = root[size >= reach] + reach
            sums[alive] = sums[alive - 1] * UNCOVERED
            for k in range(reach * (self.longest + 1) + 1, (reach + 1) * (self.longest + 1)):
                if cuts[k] < cuts[k + 1]:
                    s = slice(cuts[k], cuts[k + 1])
                    sums[start[s] + length[s]] += sums[start[s]] * self.chances[row[s]]
        return np.add.reduceat(np.log(sums[root + size]), first)


def _predict(langs: list[str], model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sure = [], []
            for _, texts in slices(pc.utf8_lower(batch.column(1)), TOGETHER):
                words = words_of(texts)
                total = np.zeros((len(texts), len(langs)))
                if langs and len(words.hashes):
                    _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
                    scores = model.value.score(words.data, words.starts[first], words.lengths()[first])
                    full = np.flatnonzero(np.diff(words.bounds))
                    total[full] = np.add.reduceat(scores[which], words.bounds[full])
                lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False) & bool(langs)
                best = total.argmax(1) if langs else np.zeros(len(texts), int)
                share = 1 / np.exp(total - total.max(1, initial=-np.inf, keepdims=True)).sum(1) if langs else 0 * best
                found += [langs[k] if ok else UNKNOWN for k, ok in zip(best, lettered)]
                sure.append(np.where(lettered, share, 0.0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.string()), pa.array(np.concatenate([*sure, []]), pa.float64())],
                ["id", "lang_pred", "score"])
    return run


def identify_languages(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", sample_docs: int = 2000, vocabulary_file: str | None = None) -> DataFrame:
    """``(id, lang_pred, score)`` of every document.

    Piece counts come from about ``sample_docs`` documents of each language,
    drawn by hash from those where ``training`` holds and text and language are
    known.  ``score`` is the share of the predicted language in the probability
    of the text under all languages.  Null texts and texts without a letter are
    ``und`` with score 0, as are all if no labelled document exists.  The
    vocabulary is by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    with open(vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
                        training.alias("training"))
    labelled = named.where("training and text is not null and lang is not null")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    langs = sorted(sizes)
    if langs:
        shares = F.create_map(*[F.lit(x) for lang in langs for x in (lang, min(1.0, sample_docs / sizes[lang]))])
        draw = F.pmod(F.xxhash64("id", F.length("text")), F.lit(1 << 30)) / float(1 << 30)
        counts = (labelled.where(draw < shares[F.col("lang")]).select("lang", "text")
                  .mapInArrow(_count_pieces(spark.sparkContext.broadcast(model)), "lang string, piece long, n long")
                  .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas())
        vocabulary = _vocabulary(model)
        table = np.zeros((vocabulary.get_piece_size(), len(langs)))
        table[counts["piece"].to_numpy(int), counts["lang"].map(langs.index).to_numpy(int)] = counts["n"]
        seen = np.flatnonzero(table.any(1))
        chances = (table + 0.1) / (table + 0.1).sum(0)
        pieces = {vocabulary.id_to_piece(k).replace("▁", " ").encode(): chances[k] for k in seen.tolist()
                  if not (vocabulary.is_control(k) or vocabulary.is_unknown(k) or vocabulary.is_byte(k))}
    else:
        pieces = {}
    return named.select("id", "text").mapInArrow(_predict(langs, spark.sparkContext.broadcast(PieceModel(pieces, len(langs)))),
                                                 f"id {dict(named.dtypes)['id']}, lang_pred string, score double")
