"""App review scores in sliding windows, kept up to date while reviews arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

_FIGURES = ["reviews", "low_scores", "mean_score"]
_RESULT = "app_id string, window_start timestamp_ntz, reviews bigint, low_scores bigint, mean_score double, batch bigint"


def rating_windows(reviews: DataFrame) -> DataFrame:
    """Reviews, low scores (1 and 2) and mean score of each app in windows of seven days.

    A window starts at every midnight. ``reviews`` is a stream or a table read from
    Parquet files. Rows need an app, a score and a real time. Repeats of a review_id with
    equal app, time and score count once; rows without an id all count, so they are told
    apart by their place in the files.
    """
    place = F.when(F.col("review_id").isNull(), F.struct("_metadata.file_path", "_metadata.row_index"))
    counted = (reviews.select("review_id", "app_id", "at", "score", place.alias("place"),
                              F.expr("try_to_timestamp(at, 'yyyy-MM-dd HH:mm:ss')").cast("timestamp_ntz").alias("time"))
               .where("app_id is not null and score is not null and time is not null")
               .dropDuplicates(["review_id", "app_id", "at", "score", "place"]))
    return (counted.groupBy("app_id", F.window("time", "7 days", "1 day").alias("window"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("score") <= 2).alias("low_scores"), F.avg("score").alias("mean_score"))
            .select("app_id", F.col("window.start").alias("window_start"), *_FIGURES))


def watch_ratings(spark: SparkSession, reviews: str, schema: StructType, store: str, every: str | None = None) -> StreamingQuery:
    """Update the windows under ``store`` with the reviews not yet read from the folder ``reviews``.

    With ``every`` (such as "1 minute") the query goes on until it is stopped; otherwise it
    ends when all pending reviews are in. Reviews seen and running sums are kept in the
    state store under ``store``, without a time limit, so late reviews count in full and a
    restart counts none twice. For many reviews, set
    ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider, which keeps
    state on disk.
    """
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(reviews)

    def write(changed: DataFrame, batch: int) -> None:
        # A batch that is repeated after a failure writes equal rows again, which readers see as one.
        changed.withColumn("batch", F.lit(batch).cast("bigint")).write.mode("append").parquet(f"{store}/windows")

    writer = rating_windows(stream).writeStream.outputMode("update").option("checkpointLocation", f"{store}/checkpoint").foreachBatch(write)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def current_windows(spark: SparkSession, store: str) -> DataFrame:
    """Each window's newest figures, one row per app and window."""
    written = spark.read.schema(_RESULT).parquet(f"{store}/windows")
    newest = written.groupBy("app_id", "window_start").agg(F.max(F.struct("batch", *_FIGURES)).alias("newest"))
    return newest.select("app_id", "window_start", *[f"newest.{name}" for name in _FIGURES])


RATING_WINDOWS_SQL = """
with r as (
  select app_id, score, try_strptime("at", '%Y-%m-%d %H:%M:%S')::timestamp as time
  from (select distinct review_id, app_id, "at", score from app_reviews where review_id is not null
        union all select review_id, app_id, "at", score from app_reviews where review_id is null)
  where app_id is not null and score is not null)
select app_id, (date_trunc('day', time) - n * interval 1 day)::timestamp as window_start, count(*)::bigint as reviews,
       count(*) filter (where score in (1, 2))::bigint as low_scores, avg(score) as mean_score
from r, range(7) days(n) where time is not null group by all
"""
