import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from sparkmine.operators import ingest as I
from sparkmine.plans import stream_jobs, text_jobs
from sparkmine.streaming.generations import GenerationTable
from sparkmine.sources.tables import read_table


def _split_files(df, out_dir, parts, order_col):
    """Write ``df`` as ``parts`` files, newest rows first, so later files carry older rows."""
    ranked = df.withColumn("_p", F.ntile(parts).over(
        Window.orderBy(F.col(order_col).desc_nulls_last())))
    for p in range(1, parts + 1):
        (ranked.where(F.col("_p") == p).drop("_p").coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(out_dir, f"part-{p:03d}")))
    return [os.path.join(out_dir, f"part-{p:03d}") for p in range(1, parts + 1)]


def _landing(parts_written, landing, upto):
    import shutil
    for src in parts_written[:upto]:
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                dst = os.path.join(landing, f"{os.path.basename(src)}-{name}")
                if not os.path.exists(dst):
                    shutil.copy(os.path.join(src, name), dst)


def test_ratings_stream_restart_equals_batch(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    raw = read_table(spark, base, "ratings")
    movies = read_table(spark, base, "movies")
    work = tempfile.mkdtemp(prefix="stream-src-")
    parts = _split_files(raw, os.path.join(work, "staged"), 4, "ts")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    state = tempfile.mkdtemp(prefix="stream-state-")
    _landing(parts, landing, 2)
    stream_jobs.run_ratings_stream(spark, landing, movies, state, with_rewards=True, max_files_per_trigger=1)
    _landing(parts, landing, 4)
    table = stream_jobs.run_ratings_stream(spark, landing, movies, state, with_rewards=True,
                                           max_files_per_trigger=1)
    # a third run with no new files changes nothing
    again = stream_jobs.run_ratings_stream(spark, landing, movies, state, with_rewards=True)
    good, _ = I.split_ratings(raw, movies)
    want = I.latest_ratings(I.merge_versions(None, good))
    clean = GenerationTable(spark, f"{state}/tables/clean").read()
    assert sorted(map(tuple, clean.collect())) == sorted(map(tuple, want.collect()))
    rewards = {r.movie_id: (r.n, round(r.reward, 9)) for r in table.read().collect()}
    want_r = {r.movie_id: (r.n, round(r.reward, 9)) for r in want.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("reward")).collect()}
    assert rewards == want_r
    assert again.read().count() == len(want_r)


def test_streaming_word_count_restart_equals_batch(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    lines = read_table(spark, base, "text_lines")
    work = tempfile.mkdtemp(prefix="stream-src-")
    parts = _split_files(lines, os.path.join(work, "staged"), 3, "line_id")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    state = tempfile.mkdtemp(prefix="stream-state-")
    _landing(parts, landing, 1)
    stream_jobs.run_streaming_word_count(spark, landing, state, max_files_per_trigger=1)
    _landing(parts, landing, 3)
    got = stream_jobs.run_streaming_word_count(spark, landing, state, max_files_per_trigger=1)
    want = text_jobs.word_count_job(spark, base)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    # each run keeps at most the two newest generations it wrote itself
    gens = [n for n in os.listdir(f"{state}/counts") if n.startswith("gen-")]
    assert 1 <= len(gens) <= 4


def test_streams_read_tables_stored_as_folders(spark, data_dir, tmp_out):
    base = os.path.join(data_dir, "odd")
    for name in ("ratings", "movies"):
        read_table(spark, base, name).repartition(3).write.parquet(f"{tmp_out}/{name}.parquet")
    folder, file = [stream_jobs.ratings_stream_upsert(spark, d).select("user_id", "movie_id", "ts", "rating") for d in (tmp_out, base)]
    assert folder.count() == file.count() > 0
    assert folder.exceptAll(file).isEmpty()


def test_film_charts_take_late_ratings_in_any_order(spark, data_dir, tmp_out):
    from tests.oracle import assert_same
    base = os.path.join(data_dir, "odd")
    movies = read_table(spark, base, "movies")
    parts = _split_files(read_table(spark, base, "ratings"), os.path.join(tmp_out, "staged"), 3, "ts")
    landing = os.path.join(tmp_out, "landing")
    os.makedirs(landing)
    for upto in (1, 3, 3):  # stopped after one file, then started again, then without a new file
        _landing(parts, landing, upto)
        charts = stream_jobs.run_film_charts(spark, landing, movies, f"{tmp_out}/state", max_files_per_trigger=1)
    assert assert_same(charts, stream_jobs.FILM_CHARTS_SQL, base) > 0
