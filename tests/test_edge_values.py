"""Values at the edge of what the exports, the number reader and the matrix product take."""

import pytest

from tessera.operators.arrays import diagonal_product
from tessera.sources.delimited import read_number_line
from tessera.sources.sinks import export_json_object, export_xml, read_json_object, read_xml

# Made up for the test: names with line separators, quotes and surrounding spaces.
NAMES = ["plain", "  padded ", "a b", "c\u0085d", 'quo"te', "new\nline"]


def test_json_object_keeps_odd_keys(spark, workdir):
    rows = spark.createDataFrame([(name, i) for i, name in enumerate(NAMES)], "k string, v int")
    export_json_object(rows, "k", "v", f"{workdir}/object")
    got = read_json_object(spark, f"{workdir}/object").collect()
    assert {row.key: row.value for row in got} == {name: str(i) for i, name in enumerate(NAMES)}


def test_xml_keeps_surrounding_spaces(spark, workdir):
    rows = spark.createDataFrame([("  padded ",), ("plain",)], "name string")
    export_xml(rows, f"{workdir}/xml", "rows", "row")
    assert {row.name for row in read_xml(spark, f"{workdir}/xml", "row", rows.schema).collect()} == {"  padded ", "plain"}


@pytest.mark.parametrize("text", ["1, 1d", "2f", "NaN", "Infinity"])
def test_numbers_with_letters_fail(spark, workdir, text):
    with open(f"{workdir}/line", "w") as file:
        file.write(text)
    with pytest.raises(Exception, match="not a number"):
        read_number_line(spark, f"{workdir}/line").collect()


def test_overflowing_product_is_null_and_empty_one_is_1(spark):
    rows = spark.createDataFrame([("big", i, 10**18, 10**18, 10**18) for i in range(3)] + [("zero", 0, 0, 0, 0)], "g string, i int, a long, b long, c long")
    got = {row.g: row.diagonal_product for row in diagonal_product(rows, ["g"], ["i"], ["a", "b", "c"]).collect()}
    assert got == {"big": None, "zero": 1}
