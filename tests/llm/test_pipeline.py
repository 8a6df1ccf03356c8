"""Every stage of the corpus pipeline on small made-up documents, with null ids, repeated rows and empty tables."""

import os
import random

import pytest

import corpus_pipeline as pipeline
from tessera.llm.storage import stored

if "TOKENIZER_DIR" not in os.environ:
    pytest.skip("TOKENIZER_DIR names no tokenizer folder", allow_module_level=True)

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def case(spark, tmp_path_factory):
    draw = random.Random(12)
    words = ["".join(draw.choices("abcdefghij", k=draw.randrange(3, 9))) for _ in range(3000)]
    prose = lambda size: " ".join(draw.choices(words, k=size)) + "."
    item, passage = prose(40), prose(60)
    first = prose(200)
    near = first.split()
    near[100] = "changed"
    texts = {1: first, 2: " ".join(near), 3: first, 4: prose(150), 5: f"{prose(100)} {passage}", 6: f"{prose(100)} {passage}",
             7: f"{prose(90)} {item} {prose(90)}", 8: "too short", 9: "", 10: None}
    rows = [(i, text, "en", "made up", len(text or "")) for i, text in texts.items()]
    rows += [rows[3], rows[3], (None, prose(120), "en", None, None)]
    tables = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{tables}/benchmark.parquet")
    return spark.createDataFrame(rows, COLUMNS).repartition(3), tables


def ids(df):
    return sorted((row.doc_id is None, row.doc_id or 0) for row in df.select("doc_id").collect())


def test_stages_keep_what_they_should(spark, case):
    docs, tables = case
    kept = {}
    for name, stage in pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), name)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = ids(docs)
    unnamed = (True, 0)
    numbered = lambda *numbers: [(False, i) for i in numbers]
    assert kept["quality_rules"] == [*numbered(1, 2, 3, 4, 4, 4, 5, 6, 7), unnamed]
    assert kept["near_duplicates"] == kept["repeated_passages"] == [*numbered(1, 4, 5, 6, 7), unnamed]
    assert kept["benchmark_leaks"] == [*numbered(1, 4, 5, 6), unnamed]
    lengths = {row.doc_id: len(row.text.split()) for row in docs.collect()}
    assert (lengths[5], lengths[6]) == (160, 100)
    packed = pipeline.pack_sequences(spark, docs, tables)
    assert ids(packed.select("doc_id").distinct()) == kept["benchmark_leaks"]


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_stages_accept_an_empty_table(spark, case, name, stage):
    docs, tables = case
    assert stage(spark, docs.limit(0), tables).count() == 0
