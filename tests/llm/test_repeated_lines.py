"""Lines dropped from later documents against a plain loop, on made-up texts."""

import pytest
from pyspark.sql import functions as F

from sparkmine.llm.repeated_lines import drop_repeated_lines

BLANKS = " \t\n\x0b\f\r"


def expected(rows, least=10):
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(BLANKS))
    split = [(-1 << 63 if k is None else k, k, (text or "").split("\n")) for k, text in rows]
    first = {}
    for order, _, lines in split:
        for line in lines:
            first[key(line)] = min(order, first.get(key(line), order))
    out = []
    for order, k, lines in split:
        kept = [line for line in lines if len(key(line)) < least or first[key(line)] == order]
        out.append((k, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


ROWS = [
    (3, "A line that repeats\nshort\nonly here, once"),
    (1, "\t a LINE that repeats \r\nshort\nA line that repeats"),
    (2, "a line that repeats"),
    (2, "another text of the same id\na line that repeats\n"),
    (7, "Überall gleich\nüberall gleich\nÜBERALL GLEICH"),
    (8, "Überall gleich\n\n\nonly here, twice\nonly here, twice"),
    (9, None), (10, ""), (11, "\n"), (12, " \n" * 3),
    (None, "no id, but a line that many hold"), (None, "no id, but a line that many hold\nmore of it"), (13, "no id, but a line that many hold"),
    (14, "word " * 40_000 + "\na line that repeats"),
    (15, "exact copy of a row"), (15, "exact copy of a row"),
]


@pytest.mark.parametrize("partitions", [1, 7])
def test_lines_equal_a_plain_loop(spark, partitions):
    # The same line in 300 documents spreads over several sorted partitions.
    rows = ROWS + [(100 + k, f"a line that everyone holds\nown line number {k}") for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("clash")).repartition(partitions)
    found = [tuple(r) for r in drop_repeated_lines(docs).select("id", "n_lines", "n_dropped", "text").collect()]
    assert sorted(found, key=repr) == expected(rows)


def test_no_documents(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
