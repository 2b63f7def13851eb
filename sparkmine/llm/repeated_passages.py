"""Passages that repeat across documents, by a sparse suffix array over words.

Only suffixes at content-selected places are kept: where a short word sequence
has the lowest hash of its surroundings, so equal passages keep equal places.
Suffixes that start alike are sorted, each is compared with the nearest one of
another document on either side, and each match is extended to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.llm.words import ngrams, slices, word_hashes
from sparkmine.session import saved

#: Words whose hash selects a place.
ANCHOR = 5
#: Places in the filter of suffix starts that occur more than once; its size is fixed.
FILTER = 1 << 23


def _suffixes(texts: pa.Array, half: int) -> Iterator[tuple[int, np.ndarray, ...]]:
    """Kept suffixes of each slice: first row, words, bounds, rows, places and hashes of their first ``half`` words."""
    for row, part in slices(texts):
        words, bounds = word_hashes(part)
        starts = ngrams(words, half)
        anchors = ngrams(words, ANCHOR)
        if len(anchors) <= half:
            continue
        lowest = np.lib.stride_tricks.sliding_window_view(anchors, half + 1).argmin(1)
        rows = np.repeat(np.arange(len(part)), np.diff(bounds))
        first = np.arange(len(lowest))
        places = np.unique((first + lowest)[rows[first] == rows[first + half + ANCHOR - 1]])
        places = places[places + half <= bounds[rows[places] + 1]]
        yield row, words, bounds, rows[places], places, starts[places]


def _starts(half: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, starts in _suffixes(batch.column(0), half):
                keys, n = np.unique(starts, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])
    return run


def _in_context(half: int, wanted):
    """Suffixes that may occur again, with ``half`` words before (nearest first) and after their start, 16 bits each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words, bounds, rows, places, starts in _suffixes(batch.column(1), half):
                keep = wanted.value[starts >> np.uint64(41)]
                rows, places, starts = rows[keep], places[keep], starts[keep]
                marks = (words >> np.uint64(48)).astype(">u2")
                near = np.arange(half)
                sides = [marks[np.clip(places[:, None] + step, 0, len(marks) - 1)] for step in (near + half, -1 - near)]
                after, before = [pa.array([x.tobytes() for x in side], pa.binary()) for side in sides]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(starts.view(np.int64)), after, before, batch.column(0).take(pa.array(rows + row)),
                     pa.array(places - bounds[rows]), pa.array(np.diff(bounds)[rows])], [c.split()[0] for c in CONTEXT.split(", ")])
    return run


CONTEXT = "key long, after binary, before binary, id long, place long, n_words long"
MATCH = "doc long, start long, stop long, other long"


def _compare(half: int, least: int):
    """Matches of sorted suffixes with the nearest ones of other documents, and the suffixes at a task's edges.

    Those are its first and last run of one document, which lack a neighbour
    here, and the suffix next to each, which other tasks may lack.
    """
    schema = pa.schema([(c.split()[0], pa.binary() if c.endswith("binary") else pa.int64()) for c in f"{MATCH}, {CONTEXT}".split(", ")])

    def rows_of(columns: dict) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)) for f in schema], schema=schema)

    def edges(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        for batch in rows.to_batches():
            yield rows_of(dict(zip(batch.schema.names, batch.columns)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, first_run = None, True
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch]).combine_chunks()
            new = rows.num_rows - batch.num_rows
            key, ids, place, size = [rows[c].to_numpy() for c in ("key", "id", "place", "n_words")]
            runs = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (ids[1:] != ids[:-1])]))
            if first_run:
                first_run = len(runs) == 1
                yield from edges(rows.slice(new, (len(key) if first_run else runs[1] + 1) - new))
            lengths = np.diff(np.append(runs, len(key)))
            before, behind = np.repeat(runs - 1, lengths), np.repeat(runs + lengths, lengths)
            # Pairs whose later suffix is held were compared with an earlier batch.
            up, down = np.flatnonzero((before >= 0) & (np.arange(len(key)) >= new)), np.flatnonzero((behind < len(key)) & (behind >= new))
            one, other = np.concatenate([up, down]), np.concatenate([before[up], behind[down]])
            alike = (key[one] == key[other]) & (ids[one] != ids[other])
            one, other = one[alike], other[alike]
            reach = []
            for side, room in (("after", size - place - half), ("before", place)):
                marks = np.frombuffer(b"".join(rows[side].to_pylist()), np.uint16).reshape(-1, half)
                agree = np.logical_and.accumulate(marks[one] == marks[other], axis=1).sum(1)
                reach.append(np.minimum(agree, np.minimum(room[one], room[other])))
            right, left = reach
            long = half + right + left >= least
            start, stop = place[one] - left, place[one] + half + right
            yield rows_of({"doc": pa.array(ids[one][long]), "start": pa.array(start[long]),
                           "stop": pa.array(stop[long]), "other": pa.array(ids[other][long])})
            held = rows.slice(max(runs[-1] - 1, 0))
        if held is not None:
            yield from edges(held)
    return run


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 50) -> DataFrame:
    """``(id, start_word, end_word, other_id)``: passages of ``least`` words or more that another document has too.

    Words count from 0, ``end_word`` is the first behind the passage, and
    ``other_id`` the lowest id seen next to it in the suffix order.  Matches
    that touch are one passage.  Rows of one id are one document, and repeats
    within it don't count; rows with a null id are left out.  Null, empty and
    shorter texts have no passages.
    """
    spark = docs.sparkSession
    half = least // 2
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    again = (rows.select("text").mapInArrow(_starts(half), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
             .where("n > 1").select(F.shiftrightunsigned("key", 41).alias("bit")).distinct().toArrow())
    wanted = np.zeros(FILTER, bool)
    wanted[again["bit"].to_numpy()] = True
    order = ["key", "after", "before", "id", "place"]
    suffixes = saved(rows.mapInArrow(_in_context(half, spark.sparkContext.broadcast(wanted)), CONTEXT), "suffixes")
    compare = lambda line: line.sortWithinPartitions(*order).mapInArrow(_compare(half, least), f"{MATCH}, {CONTEXT}")
    inside = saved(compare(suffixes.repartitionByRange(*order)), "matches")
    edges = inside.where("key is not null").select(*suffixes.columns).distinct().coalesce(1)
    matches = inside.union(compare(edges)).where("doc is not null").groupBy("doc", "start", "stop").agg(F.min("other").alias("other"))

    by_start = Window.partitionBy("doc").orderBy("start", "stop")
    reached = F.max("stop").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    return (matches.withColumn("new", (F.col("start") > F.coalesce(reached, F.lit(-1))).cast("int"))
            .withColumn("passage", F.sum("new").over(by_start))
            .groupBy(F.col("doc").alias("id"), "passage")
            .agg(F.min("start").alias("start_word"), F.max("stop").alias("end_word"), F.min("other").alias("other_id"))
            .drop("passage"))
