from sparkmine.plans import text_jobs


def test_tokens_of_lines(spark, tmp_out):
    rows = [(1, "c/a.txt", "Oh,  my\tOh"), (2, "c/a.txt", "  "), (3, "c/a.txt", None), (4, "c/b.txt", "d\u00e9j\u00e0 vu\r")]
    spark.createDataFrame(rows, "line_id long, file_name string, value string").write.parquet(f"{tmp_out}/text_lines.parquet")
    got = sorted(tuple(r) for r in text_jobs.line_tokens(spark, tmp_out).collect())
    assert got == [(1, 0, "Oh,"), (1, 1, "my"), (1, 2, "Oh"), (4, 0, "d\u00e9j\u00e0"), (4, 1, "vu")]
