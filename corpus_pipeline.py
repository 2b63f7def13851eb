"""From raw documents to token files: five stages, each stored before the next one reads it.

A stage takes ``(spark, docs, base_dir)``.  All but the last return the columns
of ``docs``.  Rows alike in all columns stand for each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.decontamination import benchmark_overlaps, row_key
from sparkmine.llm.language import UNKNOWN, identify_languages
from sparkmine.llm.mixing import mix_sources
from sparkmine.llm.shingle_join import shingle_groups
from sparkmine.llm.token_files import read_token_index, write_token_files
from sparkmine.session import saved, scratch_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents whose text is null or has no letter, so that no language can be told.

    If no document is labelled, no language can be learned and all stay.
    """
    if docs.where("lang is not null and text is not null").isEmpty():
        return docs
    keyed = docs.select(row_key("doc_id", "text").alias("key"), "text", "lang")
    unknown = saved(identify_languages(keyed, F.col("lang").isNotNull(), id_col="key")
                    .where(F.col("lang_pred") == UNKNOWN).select(F.col("id").alias("key")).distinct(), "unknown")
    return (docs.select(row_key("doc_id", "text").alias("key"), F.struct(*docs.columns).alias("doc"))
            .join(unknown, "key", "left_anti").select("doc.*"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and of documents alike in id and text."""
    keyed = docs.select(row_key("doc_id", "text").alias("key"), F.struct(*docs.columns).alias("doc"))
    groups = shingle_groups(keyed.select("key", "doc.text"), id_col="key")
    copies = groups.where("id <> component_id").select(F.col("id").alias("key"))
    return keyed.join(copies, "key", "left_anti").dropDuplicates(["key"]).select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    leaks = saved(benchmark_overlaps(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet")).select("key").distinct(), "leaks")
    return (docs.select(row_key("doc_id", "text").alias("key"), F.struct(*docs.columns).alias("doc"))
            .join(leaks, "key", "left_anti").select("doc.*"))


def mix_by_source(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources' words come to their targets."""
    keyed = docs.select(F.xxhash64(*docs.columns).alias("key"), F.struct(*docs.columns).alias("doc"))
    taken = (mix_sources(keyed.select("key", "doc.text", "doc.source"), id_col="key")
             .groupBy(F.col("id").alias("key")).agg(F.sum("copies").alias("copies")).where("copies > 0"))
    return (keyed.dropDuplicates(["key"]).join(taken, "key")
            .select(F.explode(F.array_repeat("doc", F.col("copies").cast("int"))).alias("doc")).select("doc.*"))


def write_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Write token files below the checkpoint folder and return where each document stands in them."""
    path = scratch_path(spark, "tokens")
    write_token_files(docs, path)
    return read_token_index(spark, path).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_by_source),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name)
    return docs
