"""Files holding one JSON array of objects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.session import scratch_dir

_OPTIONS = {"mode": "FAILFAST", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
#: Pieces of a file that are added up together: 2 to the power of this, at most.
CHUNK_BITS = 16


def _reject_empty_files(spark: SparkSession, path: str) -> None:
    """Raise if a file has no bytes: Spark's readers leave such files out of every plan."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for found in files.globStatus(folder) or []:
        for file in files.listStatus(found.getPath()):
            if file.isFile() and not file.getLen() and not file.getPath().getName().startswith(("_", ".")):
                raise ValueError(f"{file.getPath()} is not one JSON array: it is empty")


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The files' texts cut at every "}", each piece with how deep in objects it begins and
    the first piece of its element.

    Whether a "}" or "{" counts depends on whether it stands in a string, which the number
    of quotes before it in the file tells. Sums run inside chunks of pieces; only one row per
    chunk is added up over a whole file.
    """
    pieces = spark.read.option("lineSep", "}").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_size").alias("size"), F.monotonically_increasing_id().alias("at"), F.col("value").alias("piece"))
    # Without escaped characters, quotes only open and close strings.
    bare = F.when(F.contains("piece", F.lit("\\")), F.regexp_replace("piece", r"(?s)\\.", "")).otherwise(F.col("piece"))

    def count(text: Column, mark: str) -> Column:
        return F.length(text) - F.length(F.replace(text, F.lit(mark), F.lit("")))

    def opened(text: Column) -> Column:
        return count(F.regexp_replace(text, '"[^"]*(?:"|$)', ""), "{")
    pieces = pieces.withColumn("bare", bare).select(
        "file", "block", "size", "at", F.shiftright("at", CHUNK_BITS).alias("chunk"), "piece", count(F.col("bare"), '"').alias("quotes"),
        opened(F.col("bare")).alias("opened"), opened(F.regexp_replace("bare", '^[^"]*"?', "")).alias("opened_after_string"))
    # Places depend on how the files were split, so they are fixed once.
    folder = scratch_dir(spark, "json-pieces")
    pieces.write.parquet(folder)
    pieces = spark.read.schema(pieces.schema).parquet(folder)

    chunk = ["file", "block", "chunk"]
    here, file = Window.partitionBy(*chunk).orderBy("at"), Window.partitionBy("file").orderBy("block", "chunk")
    start, end = Window.unboundedPreceding, Window.unboundedFollowing
    earlier = file.rowsBetween(start, -1)

    def before(name: str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(name).over(window.rowsBetween(start, -1)), F.lit(0))
    quotes = pieces.groupBy(*chunk).agg(F.sum("quotes").alias("in_chunk")).select(*chunk, before("in_chunk", file).alias("quotes_before"))
    closed = F.when(F.col("in_string") == (F.col("quotes") % 2 == 1), 1).otherwise(0)
    pieces = (pieces.join(F.broadcast(quotes), chunk)
              .withColumn("in_string", (F.col("quotes_before") + before("quotes", here)) % 2 == 1)
              .withColumn("change", F.when(F.col("in_string"), F.col("opened_after_string")).otherwise(F.col("opened")) - closed)
              .withColumn("rise", before("change", here)))
    # An element begins where the depth is 0, its least: at a chunk's least rise, if anywhere.
    least = F.max(F.when(~F.col("in_string"), F.struct((-F.col("rise")).alias("fall"), "at")))
    chunks = (pieces.groupBy(*chunk).agg(F.sum("change").alias("in_chunk"), F.min("at").alias("first"), least.alias("least"),
                                         F.sum(F.octet_length("piece") + 1).alias("bytes"))
              .withColumn("depth_before", before("in_chunk", file))
              .withColumn("begun", F.when(F.col("least.fall") >= F.col("depth_before"), F.col("least.at")))
              .select(*chunk, "depth_before", F.last("begun", True).over(earlier).alias("begun_before"),
                      F.first("first").over(file.rowsBetween(start, end)).alias("first_element"),
                      F.last("begun", True).over(file.rowsBetween(start, end)).alias("last_element"),
                      F.sum("bytes").over(file.rowsBetween(start, end)).alias("bytes")))
    begins = F.when((F.col("depth") <= 0) & ~F.col("in_string"), F.col("at"))
    return (pieces.join(F.broadcast(chunks), chunk)
            .withColumn("depth", F.col("depth_before") + F.col("rise"))
            .withColumn("element", F.coalesce(F.last(begins, True).over(here.rowsBetween(start, 0)), "begun_before")))


def read_json_array(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Objects of a JSON array file as typed rows, fields matched by name.

    Extra keys are ignored, a missing key or JSON null gives null. A file that is not
    exactly one JSON array of objects fails the job: an empty file, a single object, a
    second array or any text after the first.

    Files of any size are read, in pieces by many tasks, and no more than one object is
    held as a text. The pieces are stored once under the session's checkpoint folder.
    """
    _reject_empty_files(spark, path)
    pieces = F.transform(F.sort_array(F.collect_list(F.struct("block", "at", "piece"))), lambda part: part["piece"])
    elements = (_pieces(spark, path).groupBy("file", "element", "first_element", "last_element", (F.col("size") - F.col("bytes")).alias("left"))
                .agg(F.array_join(pieces, "}").alias("text"), F.min("depth").alias("depth")).sortWithinPartitions("file", "element"))
    # What stands before an object, and after the last one. A byte order mark may begin the file.
    space, first = r"[ \t\r\n]*", F.col("element") == F.col("first_element")
    begins = F.when(first, F.rlike("text", F.lit(rf"^\x{{FEFF}}?{space}\[{space}\{{"))).otherwise(F.rlike("text", F.lit(rf"^{space},{space}\{{")))
    ends = F.when(first, F.rlike("text", F.lit(rf"^\x{{FEFF}}?{space}\[{space}\]{space}$"))).otherwise(F.rlike("text", F.lit(rf"^{space}\]{space}$")))
    is_last = F.col("element") == F.col("last_element")
    # Each piece but the last had a "}" after it; readers drop a byte order mark of three bytes.
    right = F.when(is_last, ends).otherwise(begins) & (F.col("depth") >= 0) & F.col("left").isin(-1, 2)
    checked = F.when(right, ~is_last).otherwise(F.raise_error(F.concat("file", F.lit(" is not one JSON array"))))
    text = F.concat(F.regexp_replace("text", r"^[^{]*", ""), F.lit("}"))
    return elements.where(checked).select(F.from_json(text, schema, _OPTIONS).alias("row")).select("row.*")
