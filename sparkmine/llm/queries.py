"""The operators over the corpus tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.decontamination import benchmark_overlaps
from sparkmine.llm.language import identify_languages
from sparkmine.llm.licenses import license_notices
from sparkmine.llm.mixing import mix_sources
from sparkmine.llm.repeated_lines import drop_repeated_lines
from sparkmine.llm.repeated_passages import repeated_passages
from sparkmine.llm.shingle_join import shingle_groups
from sparkmine.llm.small_world import embedding_groups
from sparkmine.llm.suffix_tree import score_texts
from sparkmine.llm.token_files import read_token_index, write_token_files
from sparkmine.llm.url_templates import judge_urls
from sparkmine.session import scratch_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words taken from each document so that the sources weigh 5, 2, 1 in turn, each repeated three times at most."""
    return mix_sources(_table(spark, base_dir, "documents")).withColumnRenamed("id", "doc_id")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles reach a Jaccard similarity of 0.8."""
    return shingle_groups(_table(spark, base_dir, "documents")).withColumnRenamed("id", "doc_id")


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token ids of all documents and read back where each stands, with a checksum."""
    path = scratch_path(spark, "tokens")
    write_token_files(_table(spark, base_dir, "documents"), path)
    return read_token_index(spark, path).withColumnRenamed("id", "doc_id")


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices, identifier tags and their labels in every document."""
    return license_notices(_table(spark, base_dir, "documents")).withColumnRenamed("id", "doc_id")


def _fold(parts: int) -> Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts


def language_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    found = identify_languages(docs.withColumn("key", F.struct("doc_id", (_fold(4) == 2).alias("held_out"))),
                               _fold(4) != 2, id_col="key")
    return found.select("id.doc_id", "id.held_out", "lang_pred", "score")


def passages_in_other_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words or more that repeat across documents."""
    return repeated_passages(_table(spark, base_dir, "documents")).withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the items they come from."""
    found = benchmark_overlaps(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "item_id", "overlap")


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings whose cosine reaches 0.9."""
    return embedding_groups(_table(spark, base_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages to allow or block by their URLs."""
    return judge_urls(_table(spark, base_dir, "pages")).withColumnRenamed("id", "page_id")


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under a language model learned from six sevenths of them."""
    docs = _table(spark, base_dir, "documents").withColumn("key", F.struct("doc_id", (_fold(7) == 2).alias("held_out")))
    found = score_texts(docs, _fold(7) != 2, id_col="key")
    return found.select("id.doc_id", "id.held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def lines_kept(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that each document loses to an earlier one that holds them too, with a digest of what it keeps."""
    found = drop_repeated_lines(_table(spark, base_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
