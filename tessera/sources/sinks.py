"""Writers and their readers: document collections, JSON objects and arrays, XML."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def append_documents(df: DataFrame, collection: str) -> None:
    """Append one JSON document per row (JSON Lines) to the collection folder.

    Nulls are left out of a document. The partition order of ``df`` is kept in
    the file names, so a sorted frame is written in sort order.
    """
    df.write.mode("append").option("ignoreNullFields", True).json(collection)


def _write_enclosed(members: DataFrame, sort_key: Column, opening: str, closing: str,
                    path: str) -> None:
    """Write ``members`` (column ``_m``) as one text file: a line for ``opening``, one per
    member in ``sort_key`` order with a comma before all but the first, one for ``closing``.

    One file needs one writer, so the lines stream through one sorted partition;
    there a line's position is its ``monotonically_increasing_id``.
    """
    edges = members.sparkSession.createDataFrame([(0, opening), (2, closing)], "_part int, _m string")
    lines = (members.select(F.lit(1).alias("_part"), sort_key.alias("_key"), "_m")
             .unionByName(edges, allowMissingColumns=True)
             .repartition(1).sortWithinPartitions("_part", "_key")
             .withColumn("_i", F.monotonically_increasing_id()))
    comma = F.when((F.col("_part") == 1) & (F.col("_i") > 1), ",").otherwise("")
    lines.select(F.concat(comma, "_m").alias("value")).write.mode("overwrite").text(path)


def export_json_object(pairs: DataFrame, key: str, value: str, path: str) -> None:
    """Write ``(key, value)`` rows as one JSON object in one file.

    Keys must be distinct and non-null. Members are written in key order as text
    lines, so the writer never holds the whole object in memory; values keep
    their JSON type (a count is written as a plain integer).
    """
    member = F.regexp_extract(F.to_json(F.create_map(F.col(key).cast("string"), F.col(value))),
                              r"(?s)^\{(.*)\}$", 1)
    _write_enclosed(pairs.select(F.col(key).cast("string").alias("_k"), member.alias("_m")),
                    F.col("_k"), "{", "}", path)


def read_json_object(spark, path: str) -> DataFrame:
    """Read a file of ``export_json_object`` back as ``(key, value)`` rows, each value
    as its JSON text (a string keeps its quotes, a count is a plain integer).

    The file has one member per line, so a large one is read by many tasks."""
    member = F.concat(F.lit("{"), F.ltrim(F.col("value"), F.lit(",")), F.lit("}"))
    entries = (spark.read.text(path).where(~F.col("value").isin("{", "}"))
               .select(F.explode(F.from_json(member, "map<string,variant>", {"mode": "FAILFAST"})).alias("key", "v")))
    return entries.select("key", F.to_json("v").alias("value"))


def export_xml(df: DataFrame, path: str, root: str, row: str) -> None:
    """Write one XML document: a ``root`` element with one ``row`` element per row.

    Columns become child elements named after them; null values are left out.
    Text is escaped by the writer. One partition makes one document.
    """
    (df.repartition(1).write.mode("overwrite").format("xml")
     .option("rootTag", root).option("rowTag", row).save(path))


def read_xml(spark, path: str, row: str, schema) -> DataFrame:
    return (spark.read.format("xml").option("rowTag", row)
            .option("ignoreSurroundingSpaces", False).schema(schema).load(path))


def _one_array(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's objects as the lines of one JSON array."""
    lead = "["
    for batch in batches:
        if batch.num_rows:
            marks = pa.array([lead] + [","] * (batch.num_rows - 1))
            yield pa.RecordBatch.from_arrays([pc.binary_join_element_wise(marks, batch.column(0).cast(pa.string()), "")], ["value"])
            lead = ","
    yield pa.RecordBatch.from_arrays([pa.array(["]" if lead == "," else "[]"])], ["value"])


def export_json_array(df: DataFrame, path: str, order: Sequence[str] | None = None,
                      rows_per_file: int | None = None) -> None:
    """Write ``df`` as one file holding one JSON array of objects (nulls left out).

    ``order`` fixes the element order (default: the columns); elements equal in
    ``order`` may come in any order among themselves.

    One file has one writer. With ``rows_per_file``, a frame of more rows becomes several
    files, written side by side: each one array of about so many objects, in order.
    """
    order = list(order or df.columns)
    doc = F.to_json(F.struct(*df.columns),
                    {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
                     "ignoreNullFields": "true"})
    rows = df.select(*order, doc.alias("_m"))
    files = -(-df.count() // rows_per_file) if rows_per_file else 1
    if files > 1:
        (rows.repartitionByRange(files, *order).sortWithinPartitions(*order).select("_m")
         .mapInArrow(_one_array, "value string").write.mode("overwrite").text(path))
    else:
        _write_enclosed(rows, F.struct(*[F.col(c) for c in order]), "[", "]", path)
