"""Corpus operators against brute force on small made-up tables with odd rows."""

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tessera.llm.archives import read_archives, url_key, write_archives
from tessera.llm.contamination import find_leaks
from tessera.llm.language_model import score_texts
from tessera.llm.licenses import TEMPLATES, Automaton, find_licenses
from tessera.llm.near_duplicates import similar_groups
from tessera.llm.pages import main_text
from tessera.llm.passages import remove_repeats
from tessera.llm.quality import judge
from tessera.llm.tokens import NOT_ALNUM, words_of
from tessera.llm.toxicity import score_toxicity

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Random texts, near and exact copies of them, shared passages, and odd cases."""
    draw = random.Random(11)
    words = [f"w{i}" for i in range(400)] + ["é", "Über", "漢字"]
    texts: list[str | None] = [" ".join(draw.choices(words, k=draw.choice([3, 40, 120, 300]))) for _ in range(40)]
    for source in range(8):
        copy = texts[source].split()
        copy[len(copy) // 2] = "changed"
        texts += [" ".join(copy), texts[source]]
    passage = " ".join(draw.choices(words, k=25))
    texts += [f"{texts[i]}\n{passage}\n{passage} tail{i}" for i in range(5)]
    return [*texts, None, "", " \n\t ", "one", "ONE", "same " * 90, "x" * 20_000, "long words " * 5_000]


@pytest.fixture(scope="module")
def documents(spark):
    # Extra columns named like the operators' own must do no harm.
    rows = [(i * 3, text, "row", 1) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id bigint, text string, id string, n_words int").repartition(3)


def by_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


def test_groups_equal_all_pairs(documents):
    texts = {row.doc_id: WORDS.findall((row.text or "").lower()) for row in documents.collect()}
    sets = {i: {tuple(w[k: k + 2]) for k in range(max(1, len(w) - 1))} if w else set() for i, w in texts.items()}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = by_id(similar_groups(documents))
    assert {i: (row.n_shingles, row.component_id, row.kept) for i, row in got.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_removed_words_are_those_of_earlier_windows(documents):
    got, seen = by_id(remove_repeats(documents)), set()
    for row in sorted(documents.collect()):
        words = WORDS.findall(row.text or "")
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at: at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        kept = [word for at, word in enumerate(words) if at not in gone]
        found = got[row.doc_id]
        assert (found.n_words, found.n_removed) == (len(words), len(gone))
        assert found.kept_sha256 == hashlib.sha256(" ".join(kept).encode()).hexdigest()
        assert WORDS.findall(found.text or "") == kept and (found.text is None) == (row.text is None)


def test_statistics_and_verdicts(documents):
    got = by_id(judge(documents))
    for row in documents.collect():
        words, text, found = WORDS.findall(row.text or ""), row.text or "", got[row.doc_id]
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {at + k for at in range(len(words) - 2) if runs[tuple(words[at: at + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        assert (found.n_words, found.n_dup_lines, found.n_repeat_words) == (len(words), len(lines) - len(set(lines)), len(repeated))
        failed = len(words) < 50 or 2 * len(repeated) > len(words)
        assert found.base_failed == failed and not (failed and found.kept)


def test_leaks_are_found_whole_and_changed(spark):
    draw = random.Random(4)
    items = [[f"q{draw.randrange(3000)}" for _ in range(size)] for size in (16, 30, 59)]
    near = items[2][:1] + ["other"] + items[2][2:]
    texts = [" ".join(["before", *items[0], "after"]).upper(), "a b " + ", ".join(near), " ".join(items[1][:15]), "short item", "a short item", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    asked = spark.createDataFrame([*enumerate(" ".join(x) for x in items), (7, "Short item!"), (8, None)], "item_id bigint, text string")
    assert {(row.doc_id, row.item_id) for row in find_leaks(docs, asked).collect()} == {(0, 0), (1, 2), (3, 7)}
    assert find_leaks(docs, asked.limit(0)).count() == 0 and find_leaks(docs.limit(0), asked).count() == 0


def test_license_phrases_and_templates(spark):
    keys = lambda text: words_of(pa.array([text]), NOT_ALNUM, lower=True).key
    automaton = Automaton("under [the] {2} license")
    assert [automaton.accepts(keys(x)) for x in ("under the gnu license", "under a b license", "under license", "under a b c license")] == [True, True, False, False]
    texts = ["Released under the MIT License. Again: under the MIT license", "GNU General Public License",
             "This work is licensed under the GNU General Public License, version 3.", None, ""]
    got = by_id(find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    assert (got[0].n_base, got[0].first_word, got[0].last_word, got[0].base_labels) == (2, 1, 6, "mit")
    assert [got[i].labels for i in range(1, 5)] == ["", "gpl", "", ""] and got[3].first_word is None


def filled_in(template: str) -> str:
    """A text that the template describes, without its optional parts."""
    while "[" in template:
        template = re.sub(r"\[[^\[\]]*\]", "", template)
    return " ".join(re.sub(r"\{\d+\}", "Someone", template).upper().split())


def test_whole_license_texts_are_found_and_cut_ones_are_not(spark):
    whole = [(label, filled_in(template)) for label, some in TEMPLATES.items() for template in some]
    texts = [f"Copyright 2020. {text}. The end." for _, text in whole] + [text.rsplit(" ", 1)[0] for _, text in whole]
    got = by_id(find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    assert [label in got[i].labels.split(",") for i, (label, _) in enumerate(whole)] == [True] * len(whole)
    cut = {label for i, (label, _) in enumerate(whole, len(whole)) if label in got[i].labels.split(",")}
    assert cut <= {"apache-2", "cc-by-nc"}  # what is left of these still holds a phrase or notice
    notice = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
              "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.")
    assert find_licenses(spark.createDataFrame([(1, notice)], "doc_id bigint, text string")).first().labels == "gpl"


def test_language_model_beats_word_counts_on_held_out_texts(spark):
    draw = random.Random(2)
    kinds = [[f"{kind}{i}" for i in range(60)] for kind in "abc"]
    texts = [" ".join(draw.choices(kinds[i % 3], k=80)) for i in range(300)] + [None, "", "never seen"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = score_texts(docs, docs.doc_id % 5 != 0).toPandas().set_index("doc_id")
    held_out = got[got.held_out]
    assert held_out.score.sum() > held_out.base_score.sum() and (got.score < 0).all()
    assert got.n_tokens[300] == got.n_tokens[301] == 1 and got.n_known[302] == 3


def test_toxic_words_are_learned_from_labels(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(200)]
    # "insult1" to "insult3" are made up for the test.
    rows = [(i, " ".join(draw.choices(words, k=60) + ([f"insult{i % 3 + 1}"] if i % 4 == 0 else []))) for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None), (401, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id bigint, toxic int")
    got = by_id(score_toxicity(docs, labels, docs.doc_id % 5 != 0))
    wrong = [i for i, _ in rows if got[i].predicted != int(i % 4 == 0)]
    assert len(wrong) <= 8 and got[400].predicted == got[401].predicted == 0
    assert by_id(score_toxicity(docs, labels.limit(0), docs.doc_id % 5 != 0))[0].predicted == 0


def test_main_text_leaves_out_what_stands_around():
    page = ("<html><head><title>t</title></head><body><nav>Menu</nav><div class='cookie-notice'>We use cookies.</div>"
            "<article><h1>A &amp; B</h1><p>First,\n  <b>bold</b><br>line.<p>Short.<div class='comments'>Me too.</div>"
            "<script>var x='</p>';</script></article><footer>End</footer>")
    assert main_text(page) == "A & B\n\nFirst, bold line.\n\nShort."
    assert main_text(None) == main_text("") == main_text("<nav>only a menu</nav>") == ""


def test_archives_give_every_page_back(spark, workdir):
    html = ["<p>" + "x" * 200, "<p>" + "x" * 200, "small", "small", None, "é" * 100]
    pages = spark.createDataFrame([(i + 1, f"http://b.example.org/p/{i}?q=1" if i else None, x) for i, x in enumerate(html)],
                                  "page_id bigint, url string, html string")
    blocks = write_archives(pages, workdir)
    got = {row.page_id: row for row in read_archives(blocks, workdir).collect()}
    for i, x in enumerate(html):
        payload, row = (x or "").encode(), got[i + 1]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert row.payload is None if i == 1 else bytes(row.payload) == payload
    assert (got[2].record_type, got[2].refers_to, got[1].record_type, got[4].record_type) == ("revisit", 1, "response", "response")
    found = read_archives(blocks, workdir, url_key("http://b.example.org/p/3?q=1")).collect()
    assert [row.page_id for row in found] == [4]
    assert write_archives(pages.limit(0), workdir).count() == 0
