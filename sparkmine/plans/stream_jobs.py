"""Streaming jobs run to completion over the files present: token counts, rating upserts, rewards.

Each function starts its stream with an ``availableNow`` trigger, waits for
it to consume every file present, and returns the result table.  Running it
again with the same ``state_dir`` resumes from the checkpoint and consumes
only files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmine.session import scratch_path
from sparkmine.sources.tables import read_table
from sparkmine.streaming import jobs as S
from sparkmine.streaming.generations import GenerationTable

# The ten films with most raters of every week from Monday on.
FILM_CHARTS_SQL = """
WITH g AS (SELECT DISTINCT CAST(date_trunc('week', make_timestamp(ts * 1000000)) AS DATE) AS week, movie_id, user_id FROM ratings
           WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
             AND movie_id IN (SELECT movie_id FROM movies) AND ts IS NOT NULL),
c AS (SELECT week, movie_id, count(*) AS raters FROM g GROUP BY ALL)
SELECT week, CAST(row_number() OVER (PARTITION BY week ORDER BY raters DESC, movie_id) AS INTEGER) AS position, movie_id, raters
FROM c QUALIFY position <= 10
"""


def _table_files(base_dir: str, name: str) -> str:
    """A pattern for a table stored as one file or as a folder; a stream takes a plain path for folders only."""
    return f"{base_dir}/{name}.parque[t]"


def run_streaming_word_count(spark: SparkSession, source_dir: str, state_dir: str,
                             file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume the text-line files under ``source_dir``; return the running counts ``(word, n)``."""
    lines = S.read_stream(spark, source_dir, "text_lines", file_glob, max_files_per_trigger).select("value")
    S.start_word_counts(lines, f"{state_dir}/counts", f"{state_dir}/checkpoint").awaitTermination()
    return GenerationTable(spark, f"{state_dir}/counts").read()


def streaming_word_count(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running token counts over ``text_lines`` read as a stream."""
    state = state_dir or scratch_path(spark, "stream-word-count")
    return run_streaming_word_count(spark, _table_files(base_dir, "text_lines"), state)


def run_ratings_stream(spark: SparkSession, source_dir: str, movies: DataFrame, state_dir: str,
                       with_rewards: bool = False, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> GenerationTable:
    """Consume the rating files under ``source_dir`` into the tables under ``state_dir``."""
    ratings = S.read_stream(spark, source_dir, "ratings", file_glob, max_files_per_trigger)
    S.start_ratings_upsert(ratings, movies, f"{state_dir}/tables", f"{state_dir}/checkpoint",
                           with_rewards).awaitTermination()
    return GenerationTable(spark, f"{state_dir}/tables/{'rewards' if with_rewards else 'clean'}")


def ratings_stream_upsert(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """The clean ratings table maintained from ``ratings`` read as a stream."""
    state = state_dir or scratch_path(spark, "stream-ratings")
    table = run_ratings_stream(spark, _table_files(base_dir, "ratings"), read_table(spark, base_dir, "movies"), state)
    return table.read().select("user_id", "movie_id", "rating", "ts", "n_versions")


def bandit_reward_stream(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per-film reward table ``(movie_id, n, reward)`` maintained from ``ratings`` read as a stream."""
    state = state_dir or scratch_path(spark, "stream-rewards")
    table = run_ratings_stream(spark, _table_files(base_dir, "ratings"), read_table(spark, base_dir, "movies"), state,
                               with_rewards=True)
    return table.read().select("movie_id", "n", "reward")


def run_film_charts(spark: SparkSession, source_dir: str, movies: DataFrame, state_dir: str, top_n: int = 10,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume the rating files under ``source_dir``; return the weekly charts as they then stand."""
    ratings = S.read_stream(spark, source_dir, "ratings", max_files_per_trigger=max_files_per_trigger)
    S.start_film_charts(ratings, movies, f"{state_dir}/tables", f"{state_dir}/checkpoint", top_n).awaitTermination()
    return GenerationTable(spark, f"{state_dir}/tables/charts").read()


def film_charts_stream(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """The ten most rated films of every week, kept from ``ratings`` read as a stream."""
    state = state_dir or scratch_path(spark, "stream-charts")
    return run_film_charts(spark, _table_files(base_dir, "ratings"), read_table(spark, base_dir, "movies"), state)
