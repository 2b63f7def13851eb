import os

from pyspark.sql import Row

from sparkmine.operators import text as ops
from sparkmine.plans import text_jobs
from tests.oracle import assert_same


def test_word_count_matches_sql(spark, sf001):
    assert assert_same(text_jobs.word_count_job(spark, sf001), text_jobs.WORD_COUNT_SQL, sf001) > 0


def test_word_count_stripped_matches_sql(spark, sf001):
    assert_same(text_jobs.word_count_stripped(spark, sf001), text_jobs.WORD_COUNT_STRIPPED_SQL, sf001)


def test_word_count_odd_rows(spark):
    lines = spark.createDataFrame(
        [("It’s a  dog's\tlife\r",), ("",), ("   ",), ("Dog dog DOG",), ("a-b ¿qué?",)], "value string")
    got = {r.word: r.n for r in ops.word_count(lines).collect()}
    assert got == {"It’s": 1, "a": 1, "dog's": 1, "life": 1, "Dog": 1, "dog": 1, "DOG": 1,
                   "a-b": 1, "¿qué?": 1}
    stripped = {r.word: r.n for r in ops.word_count(lines, strip_punct=True).collect()}
    assert stripped == {"Its": 1, "a": 1, "dogs": 1, "life": 1, "Dog": 1, "dog": 1, "DOG": 1,
                        "ab": 1, "qué": 1}


def test_word_count_report_sorted_by_bytes(spark, tmp_out):
    src = os.path.join(tmp_out, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w", encoding="utf-8") as f:
        f.write("b a B\nÉ z a\n")
    out = os.path.join(tmp_out, "report")
    text_jobs.run_word_count_job(spark, src, out)
    lines = []
    for name in sorted(os.listdir(out)):
        if name.startswith("part-"):
            with open(os.path.join(out, name), encoding="utf-8") as f:
                lines += f.read().splitlines()
    assert lines == ["B\t1", "a\t2", "b\t1", "z\t1", "É\t1"]


def test_book_metadata_matches_sql(spark, sf001):
    assert_same(text_jobs.book_metadata_job(spark, sf001), text_jobs.BOOK_METADATA_SQL, sf001)
    assert_same(text_jobs.documents_per_year(spark, sf001), text_jobs.DOCUMENTS_PER_YEAR_SQL, sf001)
    assert_same(text_jobs.average_title_length(spark, sf001), text_jobs.AVERAGE_TITLE_LENGTH_SQL, sf001)


def test_header_fields_edge_cases(spark):
    books = spark.createDataFrame([
        Row(book_id=1, file_name="a", text="Title: Tender is the Night \r\nRelease Date: Mar, 1999 [x 2004]\r\n\r\nbody"),
        Row(book_id=2, file_name="b", text="Title:\nLanguage: English\n"),
        Row(book_id=3, file_name="c", text="no header\nTitle:\t Second  Title\t\n"),
        Row(book_id=4, file_name="d", text=""),
    ])
    got = {r.book_id: r for r in ops.header_fields(books).collect()}
    assert got[1].title == "Tender is the Night" and got[1].year == 1999
    assert got[1].release_date == "Mar, 1999 [x 2004]"
    assert got[2].title is None and got[2].language == "English" and got[2].year is None
    assert got[3].title == "Second  Title"
    assert got[4].title is None
    avg = ops.average_title_length(ops.header_fields(books)).collect()[0]
    assert avg.n_titles == 2 and avg.mean_length == (19 + 13) / 2


def test_author_year_patterns(spark):
    works = spark.createDataFrame([
        Row(work_id=1, text="The Great Gatsby by F. Scott Fitzgerald. Released: 1925"),
        Row(work_id=2, text="Lullaby of Rugby by Jane  Doe. Released: unknown"),
        Row(work_id=3, text="Stand by Me by Ann Lee. Released: 1999"),
        Row(work_id=4, text="No author here. Released: 2001"),
        Row(work_id=5, text=None),
        Row(work_id=6, text="Title by Someone"),
    ])
    got = {r.work_id: (r.author, r.year) for r in ops.author_year(works).collect()}
    assert got[1] == ("F. Scott Fitzgerald", 1925)
    assert got[2] == ("Jane  Doe", None)
    assert got[3] == ("Ann Lee", 1999)
    assert got[4] == (None, 2001)
    assert got[5] == (None, None)
    assert got[6] == (None, None)
    legacy = {r.work_id: r.author for r in
              ops.author_year(works, author_pattern=ops.LEGACY_AUTHOR_PATTERN).collect()}
    assert legacy[1] == "by F. Scott Fitzgerald"


def test_collocations_match_sql(spark, sf001):
    assert_same(text_jobs.collocation_job(spark, sf001), text_jobs.COLLOCATIONS_SQL, sf001)


def test_neighbouring_words_skip_dropped_tokens_but_not_lines(spark):
    from sparkmine.operators.text import collocations
    lines = spark.createDataFrame([("New - York!",)] * 5 + [("york new",), (None,), ("",), ("new",), ("york",)] + [(f"a{i} b{i}",) for i in range(50)], "value string")
    assert [tuple(r)[:5] for r in collocations(lines).collect()] == [("new", "york", 5, 5, 5)]
