"""Writers for reports and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_counts(counts: DataFrame, path: str, key: str = "word", value: str = "n") -> None:
    """Write ``key<TAB>count`` lines, sorted by the UTF-8 bytes of the key.

    Spark compares strings by their UTF-8 bytes, so a range-partitioned global
    sort gives byte order across the part files, read in name order.  The
    text writer is used because the CSV writer would quote keys holding
    quotes or separators.
    """
    (counts.orderBy(F.col(key).cast("binary"))
     .select(F.concat_ws("\t", F.col(key), F.col(value).cast("string")).alias("value"))
     .write.mode("overwrite").text(path))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a result table as Parquet."""
    df.write.mode(mode).parquet(path)


def write_rank_report(report: DataFrame, path: str) -> None:
    """Write a small ranked report (side, position, id, score) as one CSV file with a header.

    The report is bounded (a top-k and a bottom-k), so one output file is safe.
    """
    report.coalesce(1).write.mode("overwrite").option("header", "true").csv(path)
