"""Tokenizers and text normalizers as JVM-side Column expressions.

All of them are built from Spark's regular-expression and higher-order array
functions, so they run inside whole-stage code generation with no Python
round trip.  ``WS`` is Unicode white space as Python's ``str.split`` sees it:
the Unicode White_Space property plus the four ASCII separators 0x1c-0x1f.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkmine.functions.stopwords import SEARCH_STOP_WORDS, SPARK_ENGLISH_STOP_WORDS

WS = r"\s\x1c-\x1f"
# Characters that separate the tokens of a word count: space, tab, LF, CR, FF.
COUNT_SEPARATORS = r" \t\n\r\f"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(text: Column | str) -> Column:
    """Maximal runs of characters other than space, tab, LF, CR and FF; case and punctuation kept."""
    return F.regexp_extract_all(_col(text), F.lit(f"[^{COUNT_SEPARATORS}]+"), 0)


def strip_punctuation(token: Column | str) -> Column:
    """Remove every character of a Unicode punctuation category (Pc Pd Ps Pe Pi Pf Po)."""
    return F.regexp_replace(_col(token), r"\p{P}", "")


def lower_strip(text: Column | str) -> Column:
    """Unicode lower case, then leading and trailing white space removed."""
    return F.regexp_replace(F.lower(_col(text)), rf"(?U)^[{WS}]+|[{WS}]+$", "")


def words(text: Column | str) -> Column:
    """Maximal runs of non-white-space characters."""
    return F.regexp_extract_all(_col(text), F.lit(rf"(?U)[^{WS}]+"), 0)


def content_tokens(text: Column | str, stop_words: list[str] | None = None) -> Column:
    """Lower-case, split at every white-space character, drop empty tokens and stop words.

    Punctuation stays part of a token.  The default stop list is Spark ML's
    English list.
    """
    stop = SPARK_ENGLISH_STOP_WORDS if stop_words is None else stop_words
    toks = F.regexp_extract_all(F.lower(_col(text)), F.lit(rf"(?U)[^{WS}]+"), 0)
    return F.filter(toks, lambda t: ~F.array_contains(F.lit(stop), t))


def search_terms(text: Column | str, stop_words: list[str] | None = None) -> Column:
    """Terms of the positional search index, in text order.

    Lower-case; every character that is not a Unicode letter, digit,
    underscore or white space becomes a space; split at white space; drop the
    stop words; then remove every trailing ``s`` (``class`` gives ``cla`` and
    ``s`` gives the empty term, which is kept).
    """
    stop = SEARCH_STOP_WORDS if stop_words is None else stop_words
    cleaned = F.regexp_replace(F.lower(_col(text)), rf"(?U)[^\p{{L}}\p{{N}}_{WS}]", " ")
    toks = F.regexp_extract_all(cleaned, F.lit(rf"(?U)[^{WS}]+"), 0)
    kept = F.filter(toks, lambda t: ~F.array_contains(F.lit(stop), t))
    return F.transform(kept, lambda t: F.regexp_replace(t, "s+$", ""))


def char_shingles(text: Column | str, k: int) -> Column:
    """Distinct runs of ``k`` consecutive code points, white space included.

    A lookahead captures each run; the trailing ``.`` moves one whole code
    point on, so surrogate pairs are never split.  Texts shorter than ``k``
    give an empty array.
    """
    return F.array_distinct(
        F.regexp_extract_all(_col(text), F.lit(f"(?s)(?=(.{{{k}}})).") , 1))


def word_shingles(word_array: Column | str, k: int = 2) -> Column:
    """Distinct runs of ``k`` consecutive words joined by one space.

    ``word_array`` must be an array column that is already computed (for
    example ``words(text)`` selected under a name), so the lambda below reads
    it instead of re-running the tokenizer for every position.
    """
    w = _col(word_array)
    if k == 1:
        return F.array_distinct(w)
    n = F.size(w)
    grams = F.transform(
        F.sequence(F.lit(1), n - k + 1),
        lambda i: F.array_join(F.slice(w, i, k), " "))
    return F.when(n >= k, F.array_distinct(grams)).otherwise(F.array().cast("array<string>"))
