"""Licence notices and identifier tags in whole texts.

One Aho-Corasick automaton finds all notice phrases in the words of a text.
Where it meets an identifier tag, the licence expression behind the tag is read
by a shunting-yard parser and evaluated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that count as places of a notice, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Further phrases, which add labels only.
MORE_PHRASES = {
    "affero general public license": "agpl", "lesser general public license": "lgpl", "apache license": "apache",
    "bsd license": "bsd", "cc by nc": "cc-by-nc", "cc by nd": "cc-by-nd", "cc by sa": "cc-by-sa", "cc0": "cc0",
    "creative commons attribution": "cc-by", "isc license": "isc", "mit license": "mit",
    "mozilla public license": "mpl", "public domain": "public-domain",
}
TAG = "spdx license identifier"
#: Licence identifiers of the public SPDX licence list (spdx.org/licenses), without their versions.
IDENTIFIERS = frozenset("""
0bsd aal afl agpl aladdin apache apl apsl artistic beerware blueoak bsd bsl busl bzip2 cal catosl cc-by cc-by-nc
cc-by-nc-nd cc-by-nc-sa cc-by-nd cc-by-sa cc-pddc cc0 cddl cdla-permissive cdla-sharing cecill cecill-b cecill-c
cern-ohl cern-ohl-p cern-ohl-s cern-ohl-w cpal cpl curl ecl efl elastic epl eupl fsfap ftl gfdl gpl hpnd icu ijg
imagemagick intel ipa ipl isc json lgpl lgpllr libpng liliq-p liliq-r lpl lppl mit mit-cmu mpl ms-pl ms-rl mulanpsl
naist ncsa netcdf ngpl nposl ntp odbl odc-by ofl ogl-uk openssl osl pddl php postgresql psf python qpl rpl rpsl rscpl
ruby sgi-b simpl sissl sleepycat sspl tcl unicode-dfs unicode unlicense upl vim w3c watcom wtfpl x11 xnet zlib zpl
""".split())
#: How sure each kind of evidence is.
SURE = {"tag": 0.95, "phrase": 0.8, "reserved": 0.5}
#: What a choice avoids, the first first.
STRICT = ("agpl", "gpl", "lgpl", "mpl", "cc-by-nc", "cc-by-nd", "cc-by-sa")

_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: A tag, and what stands before the expression's first part on the line.
_TAGGED = re.compile(r"spdx-license-identifier:[^A-Za-z0-9()\r\n]*", re.IGNORECASE)
_PART = re.compile(r"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?)")
#: A version, and what qualifies it, as in ``-2.0-only`` or ``-3-clause``.
_VERSION = re.compile(r"-v?\d+(\.\d+)*[a-z]?(-.*)?$")
_BINDS = {"or": 1, "and": 2, "with": 3}


def _beginning(text: str, start: int) -> list[str]:
    """Parts of the longest valid expression that begins at ``start``."""
    parts, valid, opened, operand = [], 0, 0, False
    while part := _PART.match(text, start):
        name, start = part[1].lower(), part.end()
        if operand != (name == ")" or name in _BINDS) or name == ")" and not opened:
            break
        opened += (name == "(") - (name == ")")
        operand = name != "(" and name not in _BINDS
        parts.append(name)
        if operand and not opened:
            valid = len(parts)
    return parts[:valid]


def _label(name: str) -> frozenset[str]:
    """The identifier without its version, if it is a known one."""
    stem = _VERSION.sub("", name.rstrip("+"))
    return frozenset([stem] if stem in IDENTIFIERS else [])


def evaluate(text: str, start: int = 0) -> frozenset[str]:
    """Labels that the licence expression at ``start`` puts on its user.

    ``and`` joins both sides, ``or`` takes the less strict side (the left one
    if alike), ``with`` keeps the licence that it excepts from.  Versions are
    left out of labels.  Names that are no known licence give no label, and
    ``or`` then takes the other side.  The expression ends where the text can't
    continue it; without a valid beginning there is no label.
    """
    values: list[frozenset[str]] = []
    waiting: list[str] = []

    def apply(operator: str) -> None:
        right, left = values.pop(), values.pop()
        rank = lambda side: [not side, *(label in side for label in STRICT)]
        values.append(left | right if operator == "and" else left if operator == "with" else min(left, right, key=rank))

    for name in _beginning(text, start):
        if name == "(":
            waiting.append(name)
        elif name == ")":
            while waiting[-1] != "(":
                apply(waiting.pop())
            waiting.pop()
        elif name in _BINDS:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[name]:
                apply(waiting.pop())
            waiting.append(name)
        else:
            values.append(_label(name))
    while waiting:
        apply(waiting.pop())
    return values[0] if values else frozenset()


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from ahocorasick import Automaton
    phrases = Automaton()
    for phrase in {**BASE_PHRASES, **MORE_PHRASES, TAG: "tag"}:
        phrases.add_word(f" {phrase} ", phrase)
    phrases.make_automaton()
    for batch in batches:
        rows = []
        for text in batch.column(1):
            text = text.as_py() or ""
            words = text.encode().translate(_WORDS).split()
            line = f" {b' '.join(words).decode('latin-1')} "
            places, base, labels, doubt = [], set(), set(), 1.0
            at = word = 0
            for end, phrase in phrases.iter(line):
                if phrase in BASE_PHRASES:
                    start = end - len(phrase) - 1
                    word += line.count(" ", at, start) - line.count(" ", start, at)
                    at = start
                    places.append(word)
                    base.add(BASE_PHRASES[phrase])
                if phrase == TAG:
                    found = frozenset().union(*[evaluate(text, tag.end()) for tag in _TAGGED.finditer(text)])
                    doubt *= 1 - SURE["tag"] * bool(found)
                    labels |= found
                else:
                    label = BASE_PHRASES.get(phrase) or MORE_PHRASES[phrase]
                    doubt *= 1 - SURE.get(label, SURE["phrase"])
                    labels.add(label)
            rows.append((len(words), len(places), min(places, default=None), max(places, default=None),
                         ",".join(sorted(base)), ",".join(sorted(labels | base)), 1 - doubt))
        columns = list(zip(*rows)) or [()] * 7
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
            ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices of every document.

    Words are runs of ASCII letters and digits and of all other characters
    beyond ASCII, A-Z lower-cased.  ``n_base`` counts the places of the base
    phrases, overlapping ones too; ``first_word`` and ``last_word`` are the
    smallest and largest word where one starts.  ``labels`` adds those of
    further phrases and of expressions behind identifier tags.  ``score`` rises
    with the evidence, from 0 without any.  A null text counts as empty:
    counts 0, places null, labels empty.
    """
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_scan, "id long, n_words long, n_base long, first_word long, last_word long, "
                               "base_labels string, labels string, score double"))
