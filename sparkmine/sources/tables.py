"""Readers with explicit schemas.

Every table is read with a declared schema, never an inferred one, so a
changed or corrupted file fails loudly instead of silently changing types.
Parquet scans keep Catalyst's column pruning and filter pushdown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "text_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("value", T.StringType()),
    ]),
    "books": T.StructType([
        T.StructField("book_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("text", T.StringType()),
    ]),
    "dated_works": T.StructType([
        T.StructField("work_id", T.LongType()),
        T.StructField("text", T.StringType()),
    ]),
    "links": T.StructType([
        T.StructField("src", T.LongType()),
        T.StructField("dst", T.LongType()),
    ]),
    "movies": T.StructType([
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]),
    "ratings": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]),
    "points": T.StructType([
        T.StructField("point_id", T.LongType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
    ]),
    "search_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("query_text", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]),
    "serve_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with the table's declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def read_text_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """One row per line of every plain-text file under ``path`` (column ``value``).

    ``file_name`` is carried from the file metadata so that reports can be
    traced back to their source files.  By default a line ends at ``\n``,
    ``\r\n`` or ``\r``; with ``line_sep`` only at that string, so a carriage
    return before it stays part of the line.
    """
    reader = spark.read if line_sep is None else spark.read.option("lineSep", line_sep)
    return (reader.text(path)
            .select(F.col("_metadata.file_path").alias("file_name"), "value"))


def read_documents(spark: SparkSession, path: str, lower: bool = False,
                   strip: bool = False) -> DataFrame:
    """One row per file under ``path``: ``(file_name, text)``.

    Spark's whole-text reader skips empty files.  File paths in the metadata
    are URL-encoded; they are decoded here so that they match what a user
    typed.
    """
    df = (spark.read.text(path, wholetext=True)
          .select(F.url_decode(F.col("_metadata.file_path")).alias("file_name"),
                  F.col("value").alias("text")))
    if lower:
        df = df.withColumn("text", F.lower("text"))
    if strip:
        df = df.withColumn("text", F.regexp_replace(
            "text", r"^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", ""))
    return df


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV table with a header line and double-quoted fields."""
    return (spark.read.schema(schema)
            .option("header", "true").option("quote", '"').option("escape", '"')
            .option("multiLine", "false").option("mode", "PERMISSIVE")
            .csv(path))


def read_interactions(spark: SparkSession, path: str) -> DataFrame:
    """A headerless tab-separated file of ``user_id, movie_id, rating, ts``."""
    return spark.read.schema(SCHEMAS["ratings"]).option("sep", "\t").csv(path)


def read_vectors(spark: SparkSession, path: str) -> DataFrame:
    """One point per comma-separated line; every column is a coordinate.

    ``point_id`` numbers the lines that are not blank from 0, by file path and
    place in the file.  It does not depend on how Spark splits the files: each
    split's lines are counted first, and the counts added up in file order.
    """
    lines = (spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
             .where(F.trim("value") != "").withColumn("at", F.monotonically_increasing_id()))
    before = Window.orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (lines.groupBy("file", "start").agg(F.min("at").alias("first"), F.count("*").alias("n"))
              .select("file", "start", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    return lines.join(shifts, ["file", "start"]).select(
        (F.col("at") + F.col("shift")).alias("point_id"),
        F.transform(F.split(F.trim("value"), r"\s*,\s*"),
                    lambda x: x.try_cast("double")).alias("features"))


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """Lines of exactly two whitespace-separated whole numbers, one edge each; repeats and other lines dropped."""
    ends = [F.regexp_extract("value", r"^\s*(-?\d+)\s+(-?\d+)\s*$", k).try_cast("bigint").alias(name)
            for k, name in ((1, "src"), (2, "dst"))]
    return (spark.read.text(path).select(*ends).where("src is not null and dst is not null")
            .distinct())
