"""Token counts and book metadata jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.text import whitespace_tokens
from sparkmine.operators import text as ops
from sparkmine.operators.util import spread
from sparkmine.sources.sinks import write_counts, write_table
from sparkmine.sources.tables import read_documents, read_table, read_text_lines

# Token counts over all lines, for DuckDB over the same tables.
WORD_COUNT_SQL = r"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word
"""

# Token counts after removing Unicode punctuation from each token.
WORD_COUNT_STRIPPED_SQL = r"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT regexp_replace(t, '\p{P}', '', 'g') AS word
      FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS t FROM text_lines))
WHERE word <> ''
GROUP BY word
"""

# Neighbouring words that meet more often than chance explains, by log-likelihood ratio.
COLLOCATIONS_SQL = r"""
WITH l AS (SELECT list_filter(list_transform(regexp_extract_all(value, '[^ \t\n\r\f]+'),
                  lambda t: lower(regexp_replace(t, '\p{P}', '', 'g'))), lambda t: t <> '') AS w FROM text_lines),
p AS (SELECT w[i] AS word_a, w[i + 1] AS word_b FROM (SELECT w, unnest(range(1, len(w))) AS i FROM l)),
c AS (SELECT word_a, word_b, count(*) AS n FROM p GROUP BY ALL),
t AS (SELECT word_a, word_b, n, CAST(sum(n) OVER (PARTITION BY word_a) AS BIGINT) AS n_a,
             CAST(sum(n) OVER (PARTITION BY word_b) AS BIGINT) AS n_b, CAST(sum(n) OVER () AS DOUBLE) AS m FROM c),
s AS (SELECT *, 2 * list_sum(list_transform([[n, n_a, n_b], [n_a - n, n_a, m - n_b], [n_b - n, m - n_a, n_b],
                                             [m - n_a - n_b + n, m - n_a, m - n_b]],
                             lambda x: CASE WHEN x[1] > 0 THEN x[1] * ln(x[1] * m / (x[2] * x[3])) ELSE 0 END)) AS score FROM t)
SELECT word_a, word_b, n, n_a, n_b, score FROM s WHERE n >= 5 AND n > n_a * n_b / m AND score >= 10.83
"""

_FIELD_SQL = r"""nullif(regexp_replace(regexp_extract(text, '(?m)^{label}:[ \t]*([^\n]*)', 1), '\s+$', ''), '')"""

# Header fields of every book.
BOOK_METADATA_SQL = f"""
SELECT book_id, file_name, title, release_date, language, encoding,
       CAST(nullif(regexp_extract(release_date, '([0-9]{{4}})', 1), '') AS INTEGER) AS year
FROM (SELECT book_id, file_name,
             {_FIELD_SQL.format(label='Title')} AS title,
             {_FIELD_SQL.format(label='Release Date')} AS release_date,
             {_FIELD_SQL.format(label='Language')} AS language,
             {_FIELD_SQL.format(label='Character set encoding')} AS encoding
      FROM books)
"""

# Books per release year, NULL year included.
DOCUMENTS_PER_YEAR_SQL = f"""
SELECT year, count(*)::BIGINT AS n FROM ({BOOK_METADATA_SQL}) GROUP BY year
"""

# Number and mean code-point length of the non-NULL titles.
AVERAGE_TITLE_LENGTH_SQL = f"""
SELECT count(title)::BIGINT AS n_titles, avg(length(title))::DOUBLE AS mean_length
FROM ({BOOK_METADATA_SQL})
"""


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, "text_lines").select("value"))


def line_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every whitespace token of ``text_lines`` with its line and its place there, from 0."""
    lines = spread(read_table(spark, base_dir, "text_lines").select("line_id", "value"))
    return lines.select("line_id", F.posexplode(whitespace_tokens("value")).alias("position", "token"))


def word_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every whitespace token over all lines of ``text_lines``."""
    return ops.word_count(_lines(spark, base_dir))


def word_count_stripped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts with punctuation removed inside each token."""
    return ops.word_count(_lines(spark, base_dir), strip_punct=True)


def collocation_job(spark: SparkSession, base_dir: str, min_count: int = 5, min_score: float = 10.83) -> DataFrame:
    """Word pairs that stand side by side in ``text_lines`` clearly more often than chance explains."""
    return ops.collocations(_lines(spark, base_dir), min_count=min_count, min_score=min_score)


def _read_lines_any(spark: SparkSession, path: str) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("value")
    return read_text_lines(spark, path).select("value")


def run_word_count_job(spark: SparkSession, input_path: str, output_path: str,
                       strip_punct: bool = False) -> DataFrame:
    """Count tokens of all lines under ``input_path`` and write a ``word<TAB>n`` report.

    ``input_path`` is a folder or glob of plain-text files, or a Parquet
    table with a ``value`` column.  The report is sorted by the UTF-8 bytes
    of the word, with no header and no quoting.
    """
    counts = ops.word_count(spread(_read_lines_any(spark, input_path)), strip_punct=strip_punct)
    write_counts(counts, output_path)
    return counts


def _books(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "books")


def book_metadata_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title, release date, language, encoding and year of every book."""
    return ops.header_fields(_books(spark, base_dir))


def documents_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Books per release year, NULL as its own group."""
    return ops.documents_per_year(ops.header_fields(_books(spark, base_dir)))


def average_title_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean title length in characters over the books with a title."""
    return ops.average_title_length(ops.header_fields(_books(spark, base_dir)))


def run_book_metadata_job(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Extract the header fields of every book and write the three result tables.

    ``input_path`` is a folder or glob with one text file per book, or the
    Parquet ``books`` table.  Writes ``fields``, ``per_year`` and
    ``title_length`` below ``output_dir``.
    """
    if input_path.rstrip("/").endswith(".parquet"):
        books = spark.read.parquet(input_path).select("book_id", "file_name", "text")
    else:
        docs = read_documents(spark, input_path)
        books = docs.select(F.xxhash64("file_name").alias("book_id"), "file_name", "text")
    fields = ops.header_fields(books)
    out = output_dir.rstrip("/")
    write_table(fields, f"{out}/fields")
    fields = spark.read.parquet(f"{out}/fields")
    write_table(ops.documents_per_year(fields), f"{out}/per_year")
    write_table(ops.average_title_length(fields), f"{out}/title_length")
    return fields
