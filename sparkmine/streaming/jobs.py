"""Streaming jobs over files arriving in a folder.

Each job reads its source with ``readStream`` (new files become new
micro-batches), keeps its state in a checkpoint folder and writes its result
table through ``foreachBatch`` into a ``GenerationTable``, so the table can
be stopped and restarted at any point without losing or doubling rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators import ingest as I
from sparkmine.operators.text import word_count
from sparkmine.operators.util import top_k_per_group
from sparkmine.sources.tables import SCHEMAS
from sparkmine.streaming.generations import GenerationTable


def read_stream(spark: SparkSession, source_dir: str, table: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing under ``source_dir`` as a stream with the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_word_counts(lines: DataFrame, table_root: str, checkpoint: str, trigger: dict | None = None):
    """Start the running token count; returns the streaming query.

    The count is a stateful streaming aggregate (state in the checkpoint);
    in update mode each batch emits the new totals of the tokens it touched,
    which replace those tokens' rows in the table.
    """
    counts = word_count(lines)
    table = GenerationTable(lines.sparkSession, table_root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        gen = batch_id + 1
        if not table.is_committed(gen):
            table.upsert(batch.select("word", "n"), ["word"], gen)

    return (counts.writeStream.outputMode("update").foreachBatch(sink)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def ratings_batch(spark: SparkSession, batch: DataFrame, batch_id: int, movies: DataFrame,
                  root: str, with_rewards: bool = False,
                  tables: tuple[GenerationTable, GenerationTable] | None = None) -> None:
    """Validate one batch of raw ratings and merge it into the tables under ``root``.

    * ``versions/batch-<id>``: the batch's distinct good rows (rewritten on replay);
    * ``quarantine/batch-<id>``: its bad rows with their reason;
    * ``clean``: for every key the batch touched, the winner over all stored
      versions of that key replaces the key's row;
    * ``rewards`` (optional): mean clean rating and rater count of every
      film the batch touched.
    """
    clean, rewards = tables or (GenerationTable(spark, f"{root}/clean"), GenerationTable(spark, f"{root}/rewards"))
    gen = batch_id + 1
    if clean.is_committed(gen) and (not with_rewards or rewards.is_committed(gen)):
        return
    good, bad = I.split_ratings(batch, movies)
    good.distinct().write.mode("overwrite").parquet(f"{root}/versions/batch-{batch_id:010d}")
    bad.write.mode("overwrite").parquet(f"{root}/quarantine/batch-{batch_id:010d}")
    fresh = spark.read.parquet(f"{root}/versions/batch-{batch_id:010d}")
    touched = fresh.select("user_id", "movie_id").distinct()
    versions = (spark.read.schema(SCHEMAS["ratings"]).option("recursiveFileLookup", "true")
                .parquet(f"{root}/versions"))
    winners = I.latest_ratings(I.merge_versions(None, versions.join(touched, ["user_id", "movie_id"], "left_semi")))
    if not clean.is_committed(gen):
        clean.upsert(winners, ["user_id", "movie_id"], gen)
    if with_rewards:
        films = touched.select("movie_id").distinct()
        current = clean.read()
        agg = (current.join(films, "movie_id", "left_semi").groupBy("movie_id")
               .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("reward")))
        rewards.upsert(agg, ["movie_id"], gen)


def start_ratings_upsert(ratings: DataFrame, movies: DataFrame, root: str, checkpoint: str,
                         with_rewards: bool = False, trigger: dict | None = None):
    """Start merging a stream of raw ratings into the clean table (and rewards); returns the query."""
    spark = ratings.sparkSession
    tables = (GenerationTable(spark, f"{root}/clean"), GenerationTable(spark, f"{root}/rewards"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        ratings_batch(spark, batch, batch_id, movies, root, with_rewards, tables)

    return (ratings.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def charts_batch(spark: SparkSession, batch: DataFrame, batch_id: int, movies: DataFrame, root: str,
                 charts: GenerationTable, top_n: int = 10) -> None:
    """Add one batch of raw ratings to the weekly charts under ``root``.

    ``raters/batch-<id>`` keeps who rated which film in which week.  The weeks that
    the batch touches, however old, are counted again over all batches.
    """
    gen = batch_id + 1
    if charts.is_committed(gen):
        return
    good, _ = I.split_ratings(batch, movies)
    day = F.floor(F.col("ts") / 86400).cast("int")
    monday = F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))  # day 0 was a Thursday
    (good.where("ts is not null").select(monday.alias("week"), "movie_id", "user_id").distinct()
     .write.mode("overwrite").parquet(f"{root}/raters/batch-{batch_id:010d}"))
    schema = "week date, movie_id bigint, user_id bigint"
    weeks = spark.read.schema(schema).parquet(f"{root}/raters/batch-{batch_id:010d}").select("week").distinct()
    raters = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(f"{root}/raters")
    counts = (raters.join(weeks, "week", "left_semi").distinct().groupBy("week", "movie_id").agg(F.count(F.lit(1)).alias("raters")))
    top = top_k_per_group(counts, ["week"], [F.desc("raters"), F.col("movie_id")], top_n, "position")
    charts.upsert(top.select("week", F.col("position").cast("int").alias("position"), "movie_id", "raters"), ["week"], gen)


def start_film_charts(ratings: DataFrame, movies: DataFrame, root: str, checkpoint: str, top_n: int = 10,
                      trigger: dict | None = None):
    """Start the weekly charts of the most rated films; returns the query."""
    spark = ratings.sparkSession
    charts = GenerationTable(spark, f"{root}/charts")

    def sink(batch: DataFrame, batch_id: int) -> None:
        charts_batch(spark, batch, batch_id, movies, root, charts, top_n)

    return (ratings.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
