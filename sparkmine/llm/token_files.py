"""Token-id files: all ids of a corpus in one row of numbers, with compact document boundaries.

The files are a Parquet folder whose rows are segments, in order of ``shard``
and ``segment``.  A segment holds the ids of consecutive documents as
little-endian unsigned integers of ``width`` bytes, and two Elias-Fano lists:
the documents' end offsets in the segment, and their ids less the lowest.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A segment closes at so many ids; one longer document is a segment of its own.
SEGMENT_IDS = 1 << 19
#: A task remembers the ids of so many words.
KNOWN_WORDS = 1 << 19
_SELECT = 256


class EliasFano:
    """A non-decreasing list of whole numbers: low bits as they are, high bits in unary.

    The place of every 256th number in the unary part is kept, so ``select``
    reads one number without decoding those before it.
    """

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes, places: bytes):
        self.count, self.low_bits, self.low, self.high, self.places = count, low_bits, low, high, places

    @classmethod
    def of(cls, numbers: np.ndarray) -> EliasFano:
        numbers = numbers.astype(np.uint64)
        count = len(numbers)
        low_bits = max(0, int(numbers[-1] // count).bit_length() - 1) if count else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits((numbers[:, None] >> shifts & np.uint64(1)).astype(np.uint8), bitorder="little")
        ones = (numbers >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        high = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
        high[ones] = 1
        return cls(count, low_bits, low.tobytes(), np.packbits(high, bitorder="little").tobytes(),
                   ones[::_SELECT].astype("<u4").tobytes())

    def to_bytes(self) -> bytes:
        sizes = struct.pack("<5I", self.count, self.low_bits, len(self.low), len(self.high), len(self.places))
        return sizes + self.low + self.high + self.places

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, low_bits, *sizes = struct.unpack_from("<5I", data)
        a, b, c = np.cumsum(sizes) + 20
        return cls(count, low_bits, data[20:a], data[a:b], data[b:c])

    def select(self, i: int) -> int:
        """The number at place ``i``."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        one = struct.unpack_from("<I", self.places, i // _SELECT * 4)[0]
        left, byte = i % _SELECT, one // 8
        bits = self.high[byte] >> one % 8 << one % 8
        while bits.bit_count() <= left:
            left -= bits.bit_count()
            byte += 1
            bits = self.high[byte]
        for _ in range(left):
            bits &= bits - 1
        high = byte * 8 + (bits & -bits).bit_length() - 1 - i
        start = i * self.low_bits
        word = int.from_bytes(self.low[start // 8:(start + self.low_bits + 7) // 8], "little")
        return high << self.low_bits | word >> start % 8 & (1 << self.low_bits) - 1

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        high = (ones - np.arange(self.count)).astype(np.uint64) << np.uint64(self.low_bits)
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little", count=self.count * self.low_bits)
        shifts = np.arange(self.low_bits, dtype=np.uint64)
        return high + (bits.reshape(self.count, self.low_bits).astype(np.uint64) << shifts).sum(1, dtype=np.uint64)


def _byte_letters() -> dict[int, str]:
    """The letters that byte-level vocabularies write for bytes: visible ones stay, others follow from U+0100."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(256 + k) for k, b in enumerate(hidden)}


class _Pieces(dict):
    """Ids of lower-case runs of letters or of marks, as the vocabulary merges them."""

    letters = _byte_letters()

    def __init__(self, tokenizer, kind: str):
        self.model, self.kind = tokenizer.model, kind

    def __missing__(self, piece: str) -> bytes:
        ids = [t.id for t in self.model.tokenize(piece.encode().decode("latin-1").translate(self.letters))]
        self[piece] = found = np.array(ids, self.kind).tobytes()
        return found


class WordIds(dict):
    """Ids of words (bytes without white space) under a tokenizer that drops white space and merges nothing across it.

    Words of Latin letters, with marks behind them or not, go straight to the
    tokenizer's merges; all others take its whole way.
    """

    plain = re.compile("([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([!-/:-@\\[-`{-~]*)")

    def __init__(self, tokenizer, kind: str):
        self.tokenizer, self.kind, self.pieces = tokenizer, kind, _Pieces(tokenizer, kind)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
            self.pieces.clear()
        text = word.decode()
        if found := self.plain.fullmatch(text):
            letters, marks = found.groups()
            ids = self.pieces[letters.lower()] + (self.pieces[marks] if marks else b"")
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()
        self[word] = ids
        return ids


def _segments(vocabulary: str, end_id: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        from tokenizers import Tokenizer
        words = WordIds(Tokenizer.from_str(vocabulary.value), f"<u{width}")
        end = int(end_id).to_bytes(width, "little")
        shard, segment, names, parts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def closed() -> pa.RecordBatch:
            known = np.array([n for n in names if n is not None], np.int64)
            lowest = int(known[0]) if len(known) else 0
            ends = np.cumsum([len(p) // width for p in parts])
            values = [shard, segment, len(parts), int(ends[-1]), len(parts) - len(known), lowest, width,
                      EliasFano.of(known - lowest).to_bytes(), EliasFano.of(ends).to_bytes(), b"".join(parts)]
            return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], [c.split()[0] for c in COLUMNS.split(", ")])

        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = b"".join(map(words.__getitem__, (text.as_py() or "").encode().split())) + end
                if parts and size + len(ids) > SEGMENT_IDS * width:
                    yield closed()
                    segment, names, parts, size = segment + 1, [], [], 0
                names.append(name), parts.append(ids)
                size += len(ids)
        if parts:
            yield closed()
    return run


COLUMNS = ("shard long, segment long, n_docs long, n_ids long, n_unnamed long, lowest long, width long, "
           "names binary, ends binary, ids binary")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the token ids of all documents to the folder ``path``, in ascending order of their ids.

    ``end_id`` follows each document.  The tokenizer (by default
    ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``) must drop white
    space and merge nothing across it.  Null and blank texts are the end id
    alone; documents with a null id come first; repeated ids stay apart, side
    by side.  An empty table makes an empty folder of files.
    """
    from tokenizers import Tokenizer
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    width = 2 if max(Tokenizer.from_str(vocabulary).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(_segments(docs.sparkSession.sparkContext.broadcast(vocabulary), end_id, width), COLUMNS)
     .write.parquet(path))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ends = EliasFano.from_bytes(row["ends"]).all().astype(np.int64)
            starts = np.concatenate([[0], ends[:-1]])
            names = EliasFano.from_bytes(row["names"]).all().astype(np.int64) + row["lowest"]
            ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([None] * row["n_unnamed"] + names.tolist(), pa.int64()), pa.array(starts + row["start"]),
                 pa.array(ends - starts), pa.array(sums, pa.int64())], ["id", "start", "n_tokens", "ids_crc32"])


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """``(id, start, n_tokens, ids_crc32)`` of every document in a folder of token files.

    ``start`` counts the ids of all documents before it in the whole folder;
    the checksum is taken over the ids as little-endian 32-bit numbers.
    """
    files = spark.read.schema(COLUMNS).parquet(path)
    before = Window.orderBy("shard", "segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("shard", "segment", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    return (files.drop("n_docs", "n_ids").join(starts, ["shard", "segment"])
            .mapInArrow(_documents, "id long, start long, n_tokens long, ids_crc32 long"))
