"""Page text by path scores, record headers, and the forward recursion; pages and texts are made up."""

import glob
import gzip

import numpy as np
import pytest

from tessera.llm.archives import write_archives
from tessera.llm.language_model import OWN_WORDS, STATES, Model, log_likelihoods, score_texts
from tessera.llm.pages import main_text

LONG = "A long sentence, with commas, that says what the article is about."


@pytest.mark.parametrize("page, text", [
    (f"<html><head><title>t</title><body><p>{LONG}</p></html>", [LONG]),
    (f"<title>t</title><p>{LONG}", [LONG]),
    (f"<article><div class='side-effects'><p>{LONG}</p></div><p>Rare.</p></article>", [LONG, "Rare."]),
    (f"<div class='related-posts'><p>{LONG}</p></div><div><p>Main. {LONG}</p></div>", [f"Main. {LONG}"]),
    (f"<body><div><p>{LONG}</p><p>{LONG}</p></div><div><ul><li><a href=1>One</a><li><a href=2>Two</a></ul></div>", [LONG, LONG]),
    (f"<article><p>{LONG}</p><ul><li><a href=1>Read this next</a></ul></article>", [LONG]),
    (f"<main><h1>Title</h1><div><p>{LONG}</p><p>See <a href=1>this</a>.</p></div></main>", ["Title", LONG, "See this."]),
    ("<ul><li><a href=1>Only</a><li><a href=2>links</a></ul>", [])])
def test_path_scores_choose_the_article(page, text):
    assert main_text(page) == "\n\n".join(text)


def test_records_have_all_mandatory_headers(spark, workdir):
    pages = spark.createDataFrame([(1, "http://a.example/", "x" * 200), (2, "http://b.example/", "x" * 200)], "page_id bigint, url string, html string")
    write_archives(pages, workdir).count()
    files = [gzip.open(path).read() for path in glob.glob(f"{workdir}/**/*.warc.gz", recursive=True)]
    records = [record for file in files for record in file.split(b"WARC/1.1\r\n")[1:]]
    assert len(records) == 2
    for record in records:
        names = {line.split(b":")[0] for line in record.split(b"\r\n\r\n")[0].split(b"\r\n")}
        assert {b"WARC-Record-ID", b"Content-Length", b"WARC-Date", b"WARC-Type"} <= names


def test_likelihoods_equal_a_plain_forward_recursion():
    draw = np.random.default_rng(4)
    emit, move, start = draw.dirichlet(np.ones(OWN_WORDS + 1), STATES).T, draw.dirichlet(np.ones(STATES), STATES), draw.dirichlet(np.ones(STATES))
    first = np.array([0, 1, 70, 70, 270])
    rows = draw.integers(0, OWN_WORDS + 1, 270)
    expected = []
    for a, b in zip(first, first[1:]):
        total, now = 0.0, start
        for at in range(a, b):
            now = (now if at == a else now @ move) * emit[rows[at]]
            total, now = total + np.log10(now.sum()), now / now.sum()
        expected.append(total)
    found = log_likelihoods(Model(emit=emit, move=move, start=start), rows, first)
    assert np.allclose(found, expected)


def test_training_texts_without_a_word(spark):
    docs = spark.createDataFrame([(0, None), (1, ""), (2, "never seen words")], "doc_id bigint, text string")
    got = {row.doc_id: row for row in score_texts(docs, docs.doc_id < 2).collect()}
    assert [got[i].n_tokens for i in range(3)] == [1, 1, 4] and all(row.score < 1e-9 for row in got.values())
    assert score_texts(docs.limit(0), docs.doc_id < 2).count() == 0
