"""Text statistics: token counts, book header fields, dated-work parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.functions.text import strip_punctuation, whitespace_tokens
from sparkmine.session import saved


def tokens(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """One row per whitespace token of every line (column ``word``)."""
    return lines.select(F.explode(whitespace_tokens(text_col)).alias("word"))


def word_count(lines: DataFrame, text_col: str = "value",
               strip_punct: bool = False) -> DataFrame:
    """Occurrences of every whitespace token: ``(word, n)``.

    With ``strip_punct`` every Unicode punctuation character is removed from
    each token first and tokens that become empty are dropped.  Spark plans a
    partial count before the shuffle, so a very common token costs one row
    per task, not one row per occurrence.
    """
    t = tokens(lines, text_col)
    if strip_punct:
        t = t.select(strip_punctuation("word").alias("word")).where(F.col("word") != "")
    return t.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def collocations(lines: DataFrame, text_col: str = "value", min_count: int = 5, min_score: float = 10.83) -> DataFrame:
    """Neighbouring words of a line that meet clearly more often than chance explains.

    Words are tokens without punctuation, in lower case.  ``n`` counts the
    places of a pair, ``n_a`` and ``n_b`` the pairs that begin with its first
    and end with its second word.  ``score`` is the log-likelihood ratio of that
    two-by-two table; 10.83 corresponds to a chance of one in a thousand.
    Pairs are counted before anything is joined, so a common word
    costs one row per distinct partner.
    """
    words = F.filter(F.transform(whitespace_tokens(text_col), lambda t: F.lower(strip_punctuation(t))), lambda t: t != "")
    ordered = lines.select(words.alias("w")).where(F.size("w") > 1)
    pairs = ordered.select(F.explode(F.arrays_zip(F.slice("w", 1, F.size("w") - 1).alias("a"),
                                                  F.slice("w", 2, F.size("w") - 1).alias("b"))).alias("p"))
    counts = saved(pairs.groupBy(F.col("p.a").alias("word_a"), F.col("p.b").alias("word_b")).agg(F.count(F.lit(1)).alias("n")), "pairs")
    total = counts.agg(F.sum("n").cast("double")).scalar()
    seen = (counts.where(F.col("n") >= min_count)
            .join(counts.groupBy("word_a").agg(F.sum("n").alias("n_a")), "word_a")
            .join(counts.groupBy("word_b").agg(F.sum("n").alias("n_b")), "word_b").withColumn("all", total))

    def cell(observed: str, row: str, column: str) -> F.Column:
        seen_there = F.expr(observed).cast("double")
        return F.when(seen_there > 0, seen_there * F.log(seen_there * F.col("all") / (F.expr(row).cast("double") * F.expr(column)))).otherwise(0.0)

    score = 2 * (cell("n", "n_a", "n_b") + cell("n_a - n", "n_a", "all - n_b") + cell("n_b - n", "all - n_a", "n_b")
                 + cell("all - n_a - n_b + n", "all - n_a", "all - n_b"))
    return (seen.where(F.col("n") > F.col("n_a").cast("double") * F.col("n_b") / F.col("all")).withColumn("score", score)
            .where(F.col("score") >= min_score).select("word_a", "word_b", "n", "n_a", "n_b", "score"))


HEADER_LABELS = {
    "title": "Title",
    "release_date": "Release Date",
    "language": "Language",
    "encoding": "Character set encoding",
}


def header_field(text_col: str, label: str) -> F.Column:
    """Rest of the first line that starts with ``label:``; NULL when missing or blank.

    Lines end at LF only (UNIX_LINES), so a CR before the LF is trailing white
    space and is stripped; a blank field never runs into the next line.
    """
    import re
    pat = rf"(?md)^{re.escape(label)}:[ \t]*(.*)$"
    raw = F.regexp_extract(F.col(text_col), pat, 1)
    val = F.regexp_replace(raw, r"(?U)[\s\x1c-\x1f]+$", "")
    return F.when(val != "", val)


def year_of(date_col: F.Column) -> F.Column:
    """The first four consecutive ASCII digits as INT, else NULL."""
    y = F.regexp_extract(date_col, r"([0-9]{4})", 1)
    return F.when(y != "", y.cast("int"))


def header_fields(books: DataFrame, text_col: str = "text",
                  labels: dict[str, str] | None = None) -> DataFrame:
    """Title, release date, language and encoding of every book, plus the release year."""
    labels = labels or HEADER_LABELS
    fields = [header_field(text_col, lab).alias(name) for name, lab in labels.items()]
    out = books.select("book_id", "file_name", *fields)
    if "release_date" in labels:
        out = out.withColumn("year", year_of(F.col("release_date")))
    return out


def documents_per_year(fields: DataFrame) -> DataFrame:
    """Books per release year; books without a year form the NULL group."""
    return fields.groupBy("year").agg(F.count(F.lit(1)).alias("n"))


def average_title_length(fields: DataFrame) -> DataFrame:
    """Number of non-NULL titles and their mean length in code points."""
    return fields.agg(F.count("title").alias("n_titles"),
                      F.avg(F.char_length("title")).alias("mean_length"))


# Author: the text after the last word "by " that is followed later by ". Released:",
# up to the nearest ". Released:".  "Lullaby" and "Rugby" never split.
AUTHOR_PATTERN = r"^.*(?<![\p{L}\p{N}_])by (.+?)\. Released:"
# The older pattern: the first "by " anywhere, then word characters, dots and
# white space up to a final dot.  It splits "Gatsby" and is kept selectable.
LEGACY_AUTHOR_PATTERN = r"by ([\w\.\s]+)\."


def author_year(works: DataFrame, text_col: str = "text",
                author_pattern: str = AUTHOR_PATTERN) -> DataFrame:
    """Author and release year of every ``TITLE by AUTHOR. Released: YYYY`` line.

    The year is the four characters after the first ``Released: `` when they
    are four ASCII digits, else NULL.  A line without an author match gives a
    NULL author.
    """
    text = F.col(text_col)
    a = F.regexp_extract(text, author_pattern, 1)
    pos = F.instr(text, "Released: ")
    four = text.substr(pos + F.lit(10), F.lit(4))
    year = F.when((pos > 0) & four.rlike(r"^[0-9]{4}$"), four.cast("int"))
    return works.select("work_id", F.when(a != "", a).alias("author"), year.alias("year"))
