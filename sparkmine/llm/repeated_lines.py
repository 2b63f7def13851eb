"""Lines that repeat across documents, dropped from all but the first that holds them.

Every line is a 128-bit hash.  The hashes are range-partitioned and sorted with
their documents and positions, so one pass over a partition sees each line's
first document before the others.  A line that many documents share spreads
over several partitions; each reports what it found at its edges, and these few
rows settle which document came first.  The result is a compressed bitmap of
the lines to keep per document, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmine.llm.words import lower_ascii
from sparkmine.session import saved

BLANKS = " \t\n\x0b\f\r"
FOUND = "high long, low long, id long, row long, n_lines int, line int, edge boolean"


def _row(id_col: str, text_col: str) -> Column:
    """Tells apart documents of one id; rows alike in id and text share it."""
    return F.xxhash64(F.lit(2), F.col(id_col).cast("long"), text_col)


def _line_hashes(docs: DataFrame, id_col: str, text_col: str, least: int) -> DataFrame:
    """One row per line whose key has ``least`` characters or more."""
    key = lower_ascii(F.btrim(F.col("value"), F.lit(BLANKS)))
    return (docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-1 << 63)).alias("id"), _row(id_col, text_col).alias("row"),
                        F.split(text_col, "\n").alias("lines"))
            .select("id", "row", F.size("lines").alias("n_lines"), F.posexplode("lines").alias("line", "value"))
            .withColumn("key", key).where(F.char_length("key") >= least)
            .select(F.xxhash64(F.lit(0), "key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"), "id", "row", "n_lines", "line"))


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted lines, those outside the first document of their key.

    The partition's first key may have begun in an earlier partition: its lines
    in the first document seen here are returned too, with ``edge`` set.  So is
    a row without ``line`` for the document that the last key began with.
    """
    names = ["high", "low", "id", "row", "n_lines", "line"]
    opening = last = first = None
    for batch in batches:
        if not len(batch):
            continue
        high, low, ids = (batch.column(name).to_numpy() for name in names[:3])
        new = np.ones(len(high), bool)
        new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        new[0] = last != (high[0], low[0])
        opening = opening or (high[0], low[0])
        firsts = np.concatenate([[0 if first is None else first], ids[new]]).astype(np.int64)[np.cumsum(new)]
        edge = (ids == firsts) & (high == opening[0]) & (low == opening[1])
        last, first = (high[-1], low[-1]), firsts[-1]
        picked = np.flatnonzero(edge | (ids != firsts))
        yield pa.RecordBatch.from_arrays([batch.column(name).take(pa.array(picked)) for name in names] + [pa.array(edge[picked])], [*names, "edge"])
    if last is not None:
        yield pa.RecordBatch.from_pydict({"high": [last[0]], "low": [last[1]], "id": [first], "row": [None], "n_lines": [None], "line": [None], "edge": [True]},
                                         pa.schema([*[(name, pa.int64()) for name in names[:4]], ("n_lines", pa.int32()), ("line", pa.int32()), ("edge", pa.bool_())]))


@F.pandas_udf(T.BinaryType())
def _bitmap(dropped: pd.Series, n_lines: pd.Series) -> pd.Series:
    def pack(lines: np.ndarray, n: int) -> bytes:
        keep = np.ones(n, bool)
        keep[lines] = False
        return zlib.compress(np.packbits(keep).tobytes())
    return pd.Series([pack(lines, n) for lines, n in zip(dropped, n_lines)], dtype=object)


@F.pandas_udf(T.StringType())
def _kept(texts: pd.Series, bitmaps: pd.Series) -> pd.Series:
    def apply(text: str, bitmap: bytes) -> str:
        lines = text.split("\n")
        keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), count=len(lines))
        return "\n".join([line for line, stays in zip(lines, keep) if stays])
    return pd.Series([None if text is None else apply(text, bitmap) for text, bitmap in zip(texts, bitmaps)], dtype=object)


def line_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 10) -> DataFrame:
    """``(row, n_dropped, keep)`` for every document that loses lines.

    A line's key is the line without white space (space, ``\\t`` to ``\\r``) at
    its ends, A-Z as a-z.  Keys of ``least`` characters or more stay only in
    the document of smallest id that holds them, there as often as they occur.
    ``keep`` has a bit per line, 1 if it stays, packed and compressed by zlib.
    ``row`` names the document by id and text.  Rows of one id count as one
    document, and so do those without an id, which come before all others.
    """
    order = ["high", "low", "id", "row", "line"]
    lines = saved(_line_hashes(docs, id_col, text_col, least), "lines")
    found = saved(lines.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_repeats, FOUND), "repeats")
    first = F.min("id").over(Window.partitionBy("high", "low"))
    settled = found.where("edge").withColumn("first", first).where("line is not null and id > first")
    dropped = found.where("not edge").unionByName(settled.drop("first"))
    return (dropped.groupBy("row").agg(F.collect_set("line").alias("lines"), F.first("n_lines").alias("n_lines"))
            .select("row", F.size("lines").alias("n_dropped"), _bitmap("lines", "n_lines").alias("keep")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 10) -> DataFrame:
    """``(id, n_lines, n_dropped, text)``: every document without the lines that an earlier one holds.

    See ``line_bitmaps`` for what repeats.  A null text counts as an empty one, which is one empty line.
    """
    bitmaps = saved(line_bitmaps(docs, id_col, text_col, least), "bitmaps")
    text = F.coalesce("text", F.lit(""))
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), _row(id_col, text_col).alias("row"))
            .join(bitmaps, "row", "left")
            .select("id", (F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
                    F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
                    F.coalesce(_kept(F.when(F.col("keep").isNotNull(), F.col("text")), "keep"), text).alias("text")))
