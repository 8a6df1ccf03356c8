"""Records of large CSV files, cut at the line breaks that stand outside quotes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tessera.session import scratch_dir

#: Lines of a file that are followed one after another: 2 to the power of this, at most.
CHUNK_BITS = 14
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
#: A line that ends inside a quoted field. A quote opens a field only where the field begins.
_ENDS_QUOTED = rf'^(?:(?:{_QUOTED}"(?:[^",][^,]*+)?+|[^",][^,]*+)?+,)*+{_QUOTED}\z'
_START = Window.unboundedPreceding


def _follow(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Add what the rows before each one do to the state "inside quotes" (0 or 1).

    ``if_out`` and ``if_in`` are the states after a row that begins outside or inside quotes.
    Rows where they are equal fix the state (``fixed``); others keep or flip it (``flips``).
    """
    flip = F.when((F.col("if_out") == 1) & (F.col("if_in") == 0), 1).otherwise(0)
    return (rows.withColumn("flips", F.sum(flip).over(window.rowsBetween(_START, 0)))
            .withColumn("fixed", F.when(F.col("if_out") == F.col("if_in"), (F.col("if_out") + F.col("flips")) % 2))
            .withColumn("fixed", F.last("fixed", True).over(window.rowsBetween(_START, -1)))
            .withColumn("flips", F.col("flips") - flip))


def _state(entry: int | Column) -> Column:
    """The state before a row of ``_follow``, if its window began in the state ``entry``."""
    entry = F.lit(entry) if isinstance(entry, int) else entry
    return (F.coalesce("fixed", entry) + F.col("flips")) % 2


def csv_records(spark: SparkSession, path: str, larger_than: int) -> DataFrame:
    """The records of the files of more than ``larger_than`` bytes as ``record``, without headers
    and empty lines.

    Many tasks read a file, line by line. Whether a line break ends a record depends on all
    lines before it: that is followed inside chunks of lines, and over a whole file only from
    chunk to chunk. The lines are stored once under the session's checkpoint folder.
    """
    lines = spark.read.option("lineSep", "\n").text(path).where(F.col("_metadata.file_size") > larger_than).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    lines = lines.select(
        "file", "block", F.shiftright("at", CHUNK_BITS).alias("chunk"), "at", "line",
        F.rlike("line", F.lit(_ENDS_QUOTED)).cast("int").alias("if_out"),
        F.rlike(F.concat(F.lit('"'), "line"), F.lit(_ENDS_QUOTED)).cast("int").alias("if_in"))
    # Places depend on how the files were split, so they are fixed once.
    folder = scratch_dir(spark, "csv-lines")
    lines.write.parquet(folder)
    lines = spark.read.schema(lines.schema).parquet(folder)

    chunk = ["file", "block", "chunk"]
    here, file = Window.partitionBy(*chunk).orderBy("at"), Window.partitionBy("file").orderBy("block", "chunk")
    after = [F.when(_state(entry) == 0, F.col("if_out")).otherwise(F.col("if_in")) for entry in (0, 1)]
    chunks = _follow(lines.drop("line"), here).groupBy(*chunk).agg(
        F.max_by(after[0], "at").alias("if_out"), F.max_by(after[1], "at").alias("if_in"), F.min("at").alias("first"),
        *[F.max(F.when(_state(entry) == 0, F.col("at"))).alias(f"begun_{entry}") for entry in (0, 1)])
    begun = F.when(F.col("entry") == 0, F.col("begun_0")).otherwise(F.col("begun_1"))
    chunks = _follow(chunks, file).withColumn("entry", _state(0)).select(
        *chunk, "entry", F.last(begun, True).over(file.rowsBetween(_START, -1)).alias("begun_before"),
        F.first("first").over(file.rowsBetween(_START, 0)).alias("header"))
    # The first line break of a file tells how its lines end.
    first = lines.where("block = 0").join(F.broadcast(chunks.select("file", F.col("header").alias("at")).distinct()), ["file", "at"])
    alone = F.concat("file", F.lit(" is too large for lines that end in a carriage return alone"))
    ends = first.select("file", F.when(F.rlike("line", F.lit(r"\r(?!\z)")), F.raise_error(alone).cast("boolean"))
                        .otherwise(F.endswith("line", F.lit("\r"))).alias("returns"))

    begins = F.last(F.when(_state(F.col("entry")) == 0, F.col("at")), True).over(here.rowsBetween(_START, 0))
    text = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("block", "at", "line"))), lambda part: part["line"]), "\n")
    records = (_follow(lines.join(F.broadcast(chunks), chunk), here)
               .withColumn("begun", F.coalesce(begins, "begun_before")).where(F.col("begun") != F.col("header"))
               .groupBy("file", "begun").agg(text.alias("record")).join(F.broadcast(ends), "file"))
    # As in files read whole, a carriage return before a line feed goes if it is part of the line break.
    record = F.when(F.col("returns"), F.regexp_replace("record", r"\r(\n|\z)", "$1")).otherwise(F.col("record"))
    return records.select(record.alias("record")).where("record != ''")
