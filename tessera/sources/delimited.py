"""Delimited text readers: CSV with missing-value tokens, and lines of numbers.

CSV files with quoted line breaks must be read with ``multiLine``, which makes
each file one split. Files too large for one task are cut into records first.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators.cleaning import nullify_tokens
from tessera.sources.csv_records import csv_records

# Missing-value tokens: a field holding exactly one of these texts reads as null.
NA_TOKENS = ["", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None", "<NA>", "#N/A"]


#: CSV files of more bytes are read by many tasks each. Spark's readers give a task as much by default.
LARGE_FILE_BYTES = 128 * 1024 ** 2
_CSV_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false", "mode": "FAILFAST"}


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with every column read as text, exactly as written.

    Quoted fields may hold the delimiter, doubled quotes and line breaks; white
    space is kept. Unquoted empty fields read as null. Rows of a file of more than
    ``LARGE_FILE_BYTES`` come in any order, and its lines must end in a line feed.
    """
    whole = (spark.read.options(**_CSV_OPTIONS).option("header", True).option("multiLine", True)
             .option("inferSchema", False).csv(path))
    size = F.col("_metadata.file_size")
    if spark.read.format("binaryFile").load(path).where(size > LARGE_FILE_BYTES).select("path").isEmpty():
        return whole
    fields = ", ".join(f"_{i} string" for i in range(len(whole.columns)))
    rows = csv_records(spark, path, LARGE_FILE_BYTES).select(F.from_csv("record", fields, _CSV_OPTIONS).alias("row"))
    return whole.where(size <= LARGE_FILE_BYTES).union(rows.select("row.*"))


def read_csv_typed(spark: SparkSession, path: str, schema: StructType,
                   tokens: list[str] | None = None, rename=None) -> DataFrame:
    """Read a header CSV, null the missing-value tokens, then cast to ``schema``.

    Tokens are applied to the text before typing, so ``NA`` in a number column is
    null rather than a failed cast. ``rename`` maps file column names to schema
    names (for example hyphens to underscores); columns are matched by name.
    """
    tokens = NA_TOKENS if tokens is None else tokens
    raw = read_csv_text(spark, path)
    if rename is not None:
        raw = raw.toDF(*[rename(c) for c in raw.columns])
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV lacks columns {missing}")
    return raw.select(*[
        nullify_tokens(F.col(f"`{f.name}`"), tokens).cast(f.dataType).alias(f.name)
        for f in schema.fields])


#: Digits with an optional sign, point and exponent: no "NaN", and no type letter as in "1d".
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def read_number_line(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Numbers separated by ``sep`` with stray spaces, as ``(pos, v double)``.

    ``pos`` is the 1-based position in the input, counting along each line and
    then on to the next line. A piece that is empty after trimming or not a
    number fails the job, whatever the session's ANSI setting.

    Positions are assigned like ``zipWithIndex``: numbers are counted per line,
    lines are offset within their input partition (a window over one partition's
    lines), and partitions are offset by a running sum over one row per
    partition, so no task ever sees more than one partition.
    """
    lines = (spark.read.text(path)
             .withColumn("_line", F.monotonically_increasing_id())
             .withColumn("_part", F.shiftright("_line", 33)))
    pieces = lines.select("_part", "_line", F.posexplode(F.split("value", re.escape(sep))))
    trimmed = F.trim(F.col("col"))
    number = F.when(trimmed.rlike(PLAIN_NUMBER), trimmed.try_cast("double"))
    checked = (F.when(trimmed == F.lit(""), F.raise_error(F.lit("empty number in line")))
               .when(number.isNull(), F.raise_error(F.concat(F.lit("not a number: "), trimmed)))
               .otherwise(number))
    vals = pieces.select("_part", "_line", "pos", checked.cast("double").alias("v"))
    per_line = vals.groupBy("_part", "_line").agg(F.count(F.lit(1)).alias("_n"))
    in_part = Window.partitionBy("_part").orderBy("_line").rowsBetween(
        Window.unboundedPreceding, -1)
    line_off = per_line.select("_part", "_line", "_n",
                               F.coalesce(F.sum("_n").over(in_part), F.lit(0)).alias("_loff"))
    parts = line_off.groupBy("_part").agg(F.sum("_n").alias("_pn"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    part_off = parts.select("_part", F.coalesce(F.sum("_pn").over(before), F.lit(0)).alias("_poff"))
    offsets = line_off.join(part_off, "_part").select(
        "_line", (F.col("_poff") + F.col("_loff")).alias("_off"))
    return (vals.join(offsets, "_line")
            .select((F.col("_off") + F.col("pos") + 1).cast("bigint").alias("pos"), "v"))
