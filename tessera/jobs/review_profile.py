"""A profile of each app's reviews that grows load by load.

The stored profile holds sketches, not reviews: a HyperLogLog sketch of the review ids and
a KLL sketch of the thumbs-up counts. Sketches of two loads merge into that of both, so
earlier loads are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.generations import current_generation, mark_ready, next_generation

#: 2**14 registers estimate distinct counts with a standard error of 0.8 %.
ID_SKETCH_BITS = 14
#: Ranks are off by less than 0.5 % of all values in 99 of 100 sketches.
RANK_SKETCH_SIZE = 1000


def profile_load(reviews: DataFrame) -> DataFrame:
    """The profile of one load: a row count and two sketches per app."""
    return (reviews.where(F.col("app_id").isNotNull()).groupBy("app_id").agg(
        F.count(F.lit(1)).alias("scraped_rows"),
        F.hll_sketch_agg("review_id", ID_SKETCH_BITS).alias("ids"),
        F.kll_sketch_agg_bigint("thumbs_up_count", RANK_SKETCH_SIZE).alias("thumbs")))


def add_load(spark: SparkSession, reviews: DataFrame, store: str) -> None:
    """Merge one load into the profile under ``store``.

    The merged profile becomes current when it is whole; a stopped run changes nothing.
    The load is read once, and the stored profile has one row per app.
    """
    profile, before = profile_load(reviews), current_generation(spark, store)
    if before:
        profile = (spark.read.parquet(before).unionByName(profile).groupBy("app_id").agg(
            F.sum("scraped_rows").alias("scraped_rows"),
            F.hll_union_agg("ids").alias("ids"),
            F.kll_merge_agg_bigint("thumbs", RANK_SKETCH_SIZE).alias("thumbs")))
    made = next_generation(spark, store)
    profile.write.parquet(made)
    mark_ready(spark, made)


def read_profile(spark: SparkSession, store: str) -> DataFrame:
    """Per app: rows seen, estimated distinct reviews, and about the median and 90th percentile of thumbs-up counts.

    The percentiles are counts that occur, and null for an app without any.
    """
    current = current_generation(spark, store)
    if current is None:
        raise ValueError(f"no profile is stored under {store}")
    known = F.kll_sketch_get_n_bigint("thumbs") > 0
    quantiles = {f"p{round(100 * q)}": F.when(known, F.kll_sketch_get_quantile_bigint("thumbs", F.lit(q))) for q in (0.5, 0.9)}
    return spark.read.parquet(current).select(
        "app_id", "scraped_rows", F.hll_sketch_estimate("ids").alias("reviews"), *[value.alias(name) for name, value in quantiles.items()])
