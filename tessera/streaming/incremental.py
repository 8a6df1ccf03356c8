"""Incremental raw -> stage -> master promotion with Structured Streaming.

The raw table is a Parquet folder that daily loads append to in batch. Each hop
reads its source as an append-only file stream and writes the next table with
the Parquet file sink, so:

* the stream's checkpoint remembers which source files were consumed, and a
  rerun with nothing new adds nothing;
* the file sink commits each micro-batch once through its ``_spark_metadata``
  log, so a hop stopped half way and restarted neither loses nor repeats rows;
* readers of stage and master see only committed files.

Stage and master must only be written through their hop: a batch append into a
sink folder is not in the sink's log and would stay invisible.

All tables of one load chain live in a generation folder ``<root>/gen-NNNNNN``
together with their checkpoints. A reset creates the next generation and marks
it ready only when its tables exist, so tables and promotion state are replaced
together and the previous generation is never half-overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.sources.generations import file_system, next_generation


def change_stream(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Rows appended to a Parquet table since the consuming query last ran."""
    return spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(table)


def promote_increment(spark: SparkSession, source: str, target: str, checkpoint: str,
                      schema: StructType, columns: Sequence[str] | None = None) -> None:
    """Append the source rows not yet promoted to ``target`` and record them.

    Columns are selected by name (``columns`` or the schema's). Runs as one
    available-now trigger: everything pending is moved, then the query stops.
    """
    cols = list(columns or [f.name for f in schema.fields])
    query = (change_stream(spark, source, schema)
             .select(*[F.col(f"`{c}`") for c in cols])
             .writeStream
             .format("parquet")
             .outputMode("append")
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start(target))
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def promote_continuously(spark: SparkSession, source: str, target: str, checkpoint: str,
                         schema: StructType, columns: Sequence[str] | None = None,
                         every: str = "1 minute"):
    """Keep promoting new source rows to ``target``, checking every ``every``.

    Same exactly-once guarantees as ``promote_increment``; returns the running
    ``StreamingQuery`` for the caller to monitor and stop.
    """
    cols = list(columns or [f.name for f in schema.fields])
    return (change_stream(spark, source, schema)
            .select(*[F.col(f"`{c}`") for c in cols])
            .writeStream
            .format("parquet")
            .outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(processingTime=every)
            .start(target))


def create_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty typed Parquet table (no-op if the folder already exists)."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def create_table_like(spark: SparkSession, path: str, source: str) -> None:
    """Create an empty table with the schema of the table at ``source``."""
    spark.read.parquet(source).limit(0).write.mode("ignore").parquet(path)


def bulk_append(df: DataFrame, path: str, schema: StructType) -> None:
    """Append ``df`` to a table, columns matched by name and cast to ``schema``."""
    df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields]) \
        .write.mode("append").parquet(path)


def append_once(df: DataFrame, path: str, schema: StructType, mark: str) -> None:
    """Append ``df`` to a table as its part ``mark``, unless the table has that part.

    The part is written beside the table and moved in at once, so a stopped load
    leaves nothing in the table and can be repeated.
    """
    fs, part = file_system(df.sparkSession, f"{path}/load-{mark}")
    if fs.exists(part):
        return
    made = f"{path}-loading/{uuid.uuid4().hex}"
    bulk_append(df, made, schema)
    if not fs.rename(file_system(df.sparkSession, made)[1], part):
        raise OSError(f"could not move {made} to {part.toString()}")


# --------------------------------------------------------------------------- generations

def new_generation(spark: SparkSession, root: str, schema: StructType,
                   tiers: Sequence[str]) -> str:
    """Create the next generation with empty ``tiers`` tables; ``mark_ready`` makes it current."""
    path = next_generation(spark, root)
    first = f"{path}/{tiers[0]}"
    create_table(spark, first, schema)
    for tier in tiers[1:]:
        create_table_like(spark, f"{path}/{tier}", first)
    return path
