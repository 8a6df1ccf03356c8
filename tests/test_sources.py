import glob
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.sources.delimited import read_csv_text, read_csv_typed, read_number_line
from tessera.sources.json_arrays import read_json_array
from tessera.sources.sinks import export_json_array


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_number_line_positions_and_spaces(spark, workdir):
    _write(workdir + "/n/a.txt", " 50,  70 ,110,   90  ,1e2\n")
    got = [(r.pos, r.v) for r in read_number_line(spark, workdir + "/n").orderBy("pos").collect()]
    assert got == [(1, 50.0), (2, 70.0), (3, 110.0), (4, 90.0), (5, 100.0)]


def test_number_line_continues_across_lines(spark, workdir):
    _write(workdir + "/m/a.txt", "1, 2\n3 ,4,5\n")
    got = [(r.pos, r.v) for r in read_number_line(spark, workdir + "/m").orderBy("pos").collect()]
    assert got == [(1, 1.0), (2, 2.0), (3, 3.0), (4, 4.0), (5, 5.0)]


@pytest.mark.parametrize("text", ["1,,2\n", "1, x ,2\n"])
def test_number_line_rejects_bad_pieces(spark, workdir, text):
    # made-up broken lines for the test: an empty piece and a word among numbers
    _write(workdir + "/bad/a.txt", text)
    with pytest.raises(Exception):
        read_number_line(spark, workdir + "/bad").collect()


def test_csv_tokens_become_null_before_typing(spark, workdir):
    # made-up rows for the test: tokens, a quoted comma, a quoted line break, kept spaces
    _write(workdir + "/c/a.csv",
           'age,native-country,note\n'
           'NA,United-States,"a, b"\n'
           '41,?,"two\nlines"\n'
           ',N/A, padded \n'
           '#N/A,None,"say ""hi"""\n')
    schema = StructType([StructField("age", LongType()), StructField("native_country", StringType()),
                         StructField("note", StringType())])
    rows = read_csv_typed(spark, workdir + "/c", schema,
                          rename=lambda c: c.replace("-", "_")).collect()
    assert sorted((tuple(r) for r in rows), key=repr) == sorted([
        (None, "United-States", "a, b"), (41, "?", "two\nlines"), (None, None, " padded "),
        (None, None, 'say "hi"')], key=repr)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_many_tasks_read_a_large_csv_file(spark, workdir, cut_files, end):
    # made-up rows for the test: quoted line breaks and commas, doubled and stray quotes, an empty line
    texts = ['"a, b"', f'"one{end}{end}two, ""x"""', '5" pipe', "", '""', f'"{end}"', " padded ", f'",{end}1,"']
    want = ["a, b", 'one\n\ntwo, "x"', '5" pipe', None, None, "\n", " padded ", ",\n1,"]
    lines = [f"{i},{texts[i % 8]},é" for i in range(2000)]
    _write(workdir + "/large/a.csv", end.join(['id,"te\nxt",last' if end == "\n" else "id,text,last", *lines[:900], "", *lines[900:]]))
    _write(workdir + "/large/small.csv", end.join(["id,text,last", "2000,b,c"]))
    rows = read_csv_text(spark, workdir + "/large")
    assert rows.where("id < 2000").select(F.spark_partition_id()).distinct().count() > 1
    got = sorted((int(r[0]), r[1], r[2]) for r in rows.collect())
    assert got == [(i, want[i % 8], "é") for i in range(2000)] + [(2000, "b", "c")]


def test_only_the_missing_value_tokens_become_null(spark, workdir):
    # made-up values for the test: near-misses of the tokens stay text
    _write(workdir + "/t/a.csv", "x\n-nan\nNa\n NA\n?\n#NA\nNone\n")
    schema = StructType([StructField("x", StringType())])
    got = [r.x for r in read_csv_typed(spark, workdir + "/t", schema).collect()]
    assert got == ["-nan", "Na", " NA", "?", "#NA", None]


@pytest.mark.parametrize("text", [
    "", "{}", '{"id": 1}', "null", '[{"id": 1}] [{"id": 2}]', '[{"id": 1}] x', '[{"id": 1}], [{"id": 2}]',
    '[{"id": 1}], "rows": []', '[{"id": 1}] ] [', '[{"id": 1}] } {', '[{"id": 1}', '[{"id": "x"}]'])
def test_anything_but_one_json_array_fails(spark, workdir, text):
    # made-up broken files for the test
    _write(workdir + "/j/a.json", text)
    with pytest.raises(Exception):
        read_json_array(spark, workdir + "/j", StructType([StructField("id", LongType())])).collect()


def test_json_array_with_byte_order_mark_and_line_breaks(spark, workdir):
    _write(workdir + "/k/a.json", '\ufeff \n[{"id": 1, "more": [1]},\n{"name": "a"}]\n')
    _write(workdir + "/k/b.json", "[]")
    schema = StructType([StructField("id", LongType()), StructField("name", StringType())])
    rows = read_json_array(spark, workdir + "/k", schema).collect()
    assert [tuple(r) for r in rows] == [(1, None), (None, "a")]


ODD_OBJECTS = [{"id": 1, "name": 'a "quoted" } brace { and \\'}, {"id": 2}, {"name": "\\\\"}, {"id": 3, "deep": {"x": [{"y": "}{"}, {}]}, "name": "end"},
               {"id": None, "name": "ключ\n\t "}, {"id": 5, "name": "{" * 50}]


@pytest.mark.parametrize("indent", [None, 2])
@pytest.mark.parametrize("block", [None, 64])
def test_json_arrays_with_braces_in_texts_and_nested_objects(spark, workdir, indent, block):
    objects = ODD_OBJECTS * 7
    for name, some in (("a", objects), ("b", objects[:1]), ("c", [])):
        with open(f"{workdir}/{name}.json", "w", encoding="utf-8-sig" if name == "b" else "utf-8") as file:
            json.dump(some, file, indent=indent, ensure_ascii=bool(indent))
    # Small blocks make several tasks read one file.
    if block:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        rows = read_json_array(spark, workdir, StructType.fromDDL("id bigint, name string")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    key = lambda pair: (str(pair[0]), str(pair[1]))
    assert sorted(map(tuple, rows), key=key) == sorted([(x.get("id"), x.get("name")) for x in objects + objects[:1]], key=key)


@pytest.mark.parametrize("text", ['{"id": 1}', '[{"id": 1}] [{"id": 2}]', '[{"id": 1}]}', '[{"id": 1}', '[{"id": 1}, {"id": 2', '[{"id": 1}] x',
                                  '[{"id": 1} {"id": 2}]', '[{"id": 1},]', '[1, 2]', " ", '[{"id": 1}}]', '"[{}]"', '[{"id": "]}'])
def test_arrays_cut_short_or_followed_by_more_fail(spark, workdir, text):
    with open(f"{workdir}/x.json", "w") as file:
        file.write(text)
    with pytest.raises(Exception, match="not one JSON array|MALFORMED"):
        read_json_array(spark, workdir, StructType.fromDDL("id bigint")).collect()


def test_an_object_may_reach_over_several_chunks_of_a_file(spark, workdir, monkeypatch):
    monkeypatch.setattr("tessera.sources.json_arrays.CHUNK_BITS", 1)
    objects = ODD_OBJECTS * 3 + [{"id": 9, "deep": [{"x": i, "y": "}\"{"} for i in range(20)], "name": "long"}] * 2
    with open(f"{workdir}/a.json", "w") as file:
        json.dump(objects, file)
    rows = read_json_array(spark, workdir, StructType.fromDDL("id bigint, name string")).collect()
    key = lambda pair: (str(pair[0]), str(pair[1]))
    assert sorted(map(tuple, rows), key=key) == sorted([(x.get("id"), x.get("name")) for x in objects], key=key)


def test_a_large_frame_becomes_several_json_arrays_in_order(spark, workdir):
    rows = spark.range(1000).selectExpr("999 - id as id", "if(id % 7 = 0, null, concat('a \"name\" ', id)) as name")
    export_json_array(rows, workdir + "/n", order=["id"], rows_per_file=300)
    files = [json.load(open(name)) for name in sorted(glob.glob(workdir + "/n/part-*"))]
    assert len(files) == 4 and max(map(len, files)) < 600
    assert [row["id"] for file in files for row in file] == list(range(1000))
    assert read_json_array(spark, workdir + "/n", rows.schema).exceptAll(rows).isEmpty()
