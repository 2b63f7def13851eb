"""Each operator against a brute-force version, a round trip or stated cases, on small made-up rows."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sparkmine.llm import decontamination, licenses, queries
from sparkmine.llm.language import identify_languages
from sparkmine.llm.mixing import mix_sources
from sparkmine.llm.repeated_passages import repeated_passages
from sparkmine.llm.shingle_join import shingle_groups
from sparkmine.llm.small_world import embedding_groups
from sparkmine.llm.suffix_tree import score_texts
from sparkmine.llm.token_files import EliasFano, read_token_index, write_token_files
from sparkmine.llm.url_templates import judge_urls

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=4)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Distinct texts, copies, near copies, a shared passage, and odd rows."""
    texts = [" ".join(words(k, 120)) for k in range(12)]
    near = texts[0].split()
    near[60] = "changed"
    shared = " ".join(words(99, 60))
    texts += [texts[0].upper(), " ".join(near), texts[1], f"{texts[2]} {shared}", f"{texts[3]} {shared}", None, "", " \t ", "two words", "Two  words"]
    rows = [(k, text, "en", ("a", "b", None)[k % 3], 0) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[4], (None, "no id here at all", None, None, None)], DOCS)


def jaccard(one, other):
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
            for w in ((t or "").lower().split() for t in (one, other))]
    return len(sets[0] & sets[1]) / max(1, len(sets[0] | sets[1]))


def test_shingle_groups_equal_brute_force(docs):
    rows = [r for r in docs.distinct().collect() if r.doc_id is not None]
    group = {r.doc_id: r.doc_id for r in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                if jaccard(a.text, b.text) >= 0.8:
                    group[b.doc_id] = min(group[a.doc_id], group[b.doc_id])
    found = shingle_groups(docs).collect()
    assert len(found) == docs.count()
    assert {r.id: r.component_id for r in found if r.id is not None} == group


def test_passages_repeat_across_documents(docs):
    found = repeated_passages(docs).collect()
    assert {r.id for r in found} == {0, 1, 12, 13, 14, 15, 16, 2, 3}
    assert {(r.start_word, r.end_word) for r in found if r.id == 15} == {(0, 180)}


@pytest.mark.parametrize("batch", [3, 10000])
def test_every_copy_of_a_passage_is_found(spark, batch):
    """One document holds the passage eight times, the other once."""
    passage = words(50, 60)
    many = [word for k in range(8) for word in passage + words(60 + k, 30)]
    table = spark.createDataFrame([(1, " ".join(many)), (2, " ".join(passage))], "doc_id long, text string")
    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = {(r.id, r.start_word, r.end_word) for r in repeated_passages(table).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", usual)
    assert found == {(2, 0, 60)} | {(1, 90 * k, 90 * k + 60) for k in range(8)}


def test_mix_comes_near_targets(spark):
    rows = [(k, "w " * (1 + k % 50), ("a", "b", "c", None)[min(3, k % 10)]) for k in range(3000)]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    for (size, target), part in found.groupby(["source_size", "target"]):
        assert target <= 3 * size and abs(part.taken.sum() - target) <= 100
    assert found.groupby("target").size().size == 4 and abs(found.taken.sum() - found["size"].sum()) <= 50
    again = mix_sources(spark.createDataFrame(rows[::-1], "doc_id long, text string, source string")).toPandas()
    assert sorted(zip(found.id, found.taken)) == sorted(zip(again.id, again.taken))


def test_substitutions_do_not_hide_a_benchmark_item(spark):
    item = words(5, 30)
    leak = [*words(6, 20), *item[:13], "other", *item[14:], *words(7, 9)]
    table = spark.createDataFrame([(1, " ".join(leak)), (2, " ".join(words(8, 60))), (3, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item)), (8, "short"), (9, None)], "item_id long, text string")
    assert [(r.id, r.item_id) for r in decontamination.benchmark_overlaps(table, bench).collect()] == [(1, 7)]


def test_short_benchmark_items_are_found_however_their_words_change(spark):
    """All ways to change two of ten words, and items too short for changes."""
    item, tiny = words(5, 10), words(9, 4)
    changed = [[*item[:a], "x", *item[a + 1:b], "y", *item[b + 1:]] for b in range(10) for a in range(b)]
    texts = [" ".join([*words(6, 20), *text, *words(7, 9)]) for text in [*changed, tiny, [*tiny[:3], "x"]]]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(tiny)), (9, "")], "item_id long, text string")
    found = sorted((r.id, r.item_id) for r in decontamination.benchmark_overlaps(table, bench).collect())
    assert found == [*[(k, 7) for k in range(45)], (45, 8)]


@pytest.mark.parametrize("expression, labels", [
    ("MIT", {"mit"}), ("GPL-3.0-only OR MIT", {"mit"}), ("(MIT OR GPL-2.0) AND Apache-2.0", {"mit", "apache"}),
    ("GPL-2.0 WITH Classpath-exception-2.0", {"gpl"}), ("(MIT", set()), ("AND", set()), ("", set()),
    ("MIT -->", {"mit"}), ("MIT Copyright 2020", {"mit"}), ("MIT OR", {"mit"}), ("(MIT) AND ISC. And more", {"mit", "isc"}),
    ("see LICENSE file", set()), ("NOASSERTION", set()), ("X11", {"x11"}), ("CC0-1.0", {"cc0"}), ("unheard-of OR GPL-3.0+", {"gpl"})])
def test_licence_expressions(expression, labels):
    assert licenses.evaluate(expression) == labels


def test_licence_places(spark):
    text = "All rights\nreserved. CC-BY cc by; SPDX-License-Identifier: MIT"  # made up for the test
    row, none = licenses.license_notices(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("id").collect()
    assert (row.n_words, row.n_base, row.first_word, row.last_word) == (11, 3, 0, 5)
    assert (row.base_labels, row.labels) == ("cc-by,reserved", "cc-by,mit,reserved")
    assert (none.n_words, none.first_word, none.labels, none.score) == (0, None, "", 0.0)


def test_base_notices_equal_brute_force(spark):
    draw = random.Random(4)
    parts = ["cc", "by", "CC-BY", "general", "General Public License", "public", "license", "all", "ALL rights", "reserved", "é", "x1", "."]
    texts = [draw.choice([" ", "\n", "-"]).join(draw.choices(parts, k=k)) for k in range(120)]  # made up for the test
    found = licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    phrases = {tuple(phrase.split()): label for phrase, label in licenses.BASE_PHRASES.items()}
    for row in found.collect():
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.id]))
        hits = [(k, label) for k in range(len(own)) for phrase, label in phrases.items() if tuple(own[k:k + len(phrase)]) == phrase]
        assert (row.n_words, row.n_base, row.base_labels) == (len(own), len(hits), ",".join(sorted({label for _, label in hits})))
        assert (row.first_word, row.last_word) == ((hits[0][0], hits[-1][0]) if hits else (None, None))
    assert licenses.license_notices(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_tags_within_a_line(spark):
    text = "<!-- SPDX-License-Identifier: MIT --> x SPDX-License-Identifier: Apache-2.0 Copyright 2020"  # made up for the test
    assert licenses.license_notices(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().labels == "apache,mit"


def test_elias_fano_round_trip():
    numbers = np.sort(np.random.default_rng(0).integers(0, 1 << 40, 3000))
    packed = EliasFano.from_bytes(EliasFano.of(numbers).to_bytes())
    assert (packed.all() == numbers).all() and [packed.select(k) for k in range(0, 3000, 7)] == numbers[::7].tolist()
    assert len(EliasFano.of(np.empty(0)).all()) == 0


def test_token_files_round_trip(spark, docs, tmp_out):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    odd = spark.createDataFrame([(50, "Don't  İstanbul ΣΑΣ été x 12,5 don't'", None, None, None)], DOCS)
    write_token_files(docs.union(odd), f"{tmp_out}/t")
    found = read_token_index(spark, f"{tmp_out}/t").orderBy("start").collect()
    want = []
    for row in docs.union(odd).collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [2]
        want.append((row.doc_id, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    assert sorted(((r.id, r.n_tokens, r.ids_crc32) for r in found), key=str) == sorted(want, key=str)
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()


def test_embedding_groups_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(150, 16))
    vectors = np.concatenate([base, base[:40] + draw.normal(size=(40, 16)) * 0.2, base[:5]])
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    found = {r.id: r for r in embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    assert [found[k].n_links for k in range(len(vectors))] == (near.sum(1) - 1).tolist()
    assert all(found[k].component_id == k and found[k].n_links == 0 for k in (900, 901, 902))


def test_urls(spark):
    urls = ["http://A.example.com/en/1?x", "https://www.example.com/en/2", "http://x.net/es/3#t", "no scheme", None, "http://com"]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("id").collect()
    assert [(r.host, r.path, r.rule) for r in found] == [
        ("a.example.com", "/en/1", "example.com/en/"), ("www.example.com", "/en/2", "www.example.com/en/"),
        ("x.net", "/es/3", "net/es/"), ("", "", None), ("", "", None), ("com", "", None)]
    assert [r.verdict for r in found[:3]] == ["block", "allow", "block"]


def test_pages_without_evidence_are_allowed_and_long_paths_told_apart(spark):
    long = [f"http://x.net/{part}/a/b/{end}" for part in ("es", "fr") for end in ("c", "d/e") for _ in range(30)]
    urls = [*long, None, "no scheme", "http://h.org", "http://h.org/new/page", "http://h.org/es/a/b/d/e"]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("id").collect()
    assert {r.verdict for r in rows[:120]} == {"block"} and [r.verdict for r in rows[120:124]] == ["allow"] * 4
    assert rows[124].verdict == "block"  # every judged page below the same path elsewhere is blocked
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).isEmpty()


def test_unjudged_branches_take_their_verdict_from_other_hosts(spark):
    paths = [("x.net", part) for part in ("es", "fr", "de")] + [("x.com", part) for part in ("es", "fr", "de", "en")]
    urls = [f"http://{host}/{part}/{k}" for host, part in paths for k in range(20)]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).where("rule is null").collect()
    assert len(found) == 20 and {r.verdict for r in found} == {"allow"}


def test_languages_and_scores_on_held_out_documents(spark, sf001):
    found = queries.language_predictions(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    scores = queries.text_scores(spark, sf001).where("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    assert scores[1] > scores[0]


def test_scores_learn_rare_and_long_contexts(spark):
    """Twelve sightings in 200,000 words teach what follows a word, and four words tell two continuations apart."""
    draw = random.Random(1)
    texts = [" ".join("".join(draw.choices("abcdefgh", k=3)) for _ in range(1000)) for _ in range(200)]
    texts += ["rare pair"] * 12 + ["one x y z left", "two x y z right"] * 12
    asked = ["rare pair", "pair rare", "one x y z left", "one x y z right"]
    table = spark.createDataFrame(list(enumerate(texts + asked)), "doc_id long, text string")
    found = {r.id - len(texts): r for r in score_texts(table, F.col("doc_id") < len(texts)).where(F.col("id") >= len(texts)).collect()}
    assert found[0].score > found[0].base_score + 3 and found[0].score > found[1].score + 3
    assert found[2].score > found[3].score + 1


def test_odd_and_empty_tables(spark, docs):
    none = identify_languages(docs, F.lit(False)).select("lang_pred").distinct().collect()
    assert [r.lang_pred for r in none] == ["und"]
    empty = docs.limit(0)
    assert score_texts(docs, F.lit(False)).count() == docs.count()
    for run in (shingle_groups, repeated_passages, mix_sources, lambda d: score_texts(d, F.lit(True))):
        assert run(empty).count() == 0


def test_pipeline_keeps_clean_documents(spark, docs):
    known = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert known.columns == docs.columns and known.count() == docs.count() - 3
    kept = corpus_pipeline.keep_one_of_each_group(spark, known, "")
    assert kept.count() == 12 + 2 + 1 + 1  # distinct texts, those with the shared passage, two words, the row without id
