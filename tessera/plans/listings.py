"""App store listings: tiered ingest of the daily listing CSV and listing analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, StringType, StructField, StructType

from tessera.operators import history
from tessera.operators.arrays import multiset_difference
from tessera.operators.cleaning import nullify_tokens, uppercase_columns
from tessera.session import materialize
from tessera.sources.delimited import NA_TOKENS, read_csv_text
from tessera.sources.generations import current_generation, file_mark, mark_ready
from tessera.streaming.incremental import append_once, new_generation, promote_increment

_TEXT, _NUM, _DBL = StringType(), DecimalType(38, 0), DoubleType()

# The shared schema of the raw, stage and master listing tables.
LISTING_SCHEMA = StructType([
    StructField("_ID", _TEXT), StructField("IOS_APP_ID", _NUM), StructField("TITLE", _TEXT),
    StructField("DEVELOPER_NAME", _TEXT), StructField("DEVELOPER_IOS_ID", _DBL),
    StructField("IOS_STORE_URL", _TEXT), StructField("SELLER_OFFICIAL_WEBSITE", _TEXT),
    StructField("AGE_RATING", _TEXT), StructField("TOTAL_AVERAGE_RATING", _DBL),
    StructField("TOTAL_NUMBER_OF_RATINGS", _DBL), StructField("AVERAGE_RATING_FOR_VERSION", _DBL),
    StructField("NUMBER_OF_RATINGS_FOR_VERSION", _NUM),
    StructField("ORIGINAL_RELEASE_DATE", _TEXT), StructField("CURRENT_VERSION_RELEASE_DATE", _TEXT),
    StructField("PRICE_USD", _DBL), StructField("PRIMARY_GENRE", _TEXT),
    StructField("ALL_GENRES", _TEXT), StructField("LANGUAGES", _TEXT),
    StructField("DESCRIPTION", _TEXT),
])
LISTING_COLUMNS = [f.name for f in LISTING_SCHEMA.fields]
TIERS = ("raw", "stage", "master")


def typed_listings(df: DataFrame) -> DataFrame:
    """Upper-case the column names and cast to the shared schema, by name."""
    up = uppercase_columns(df)
    return up.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name)
                       for f in LISTING_SCHEMA.fields])


TYPED_LISTINGS_SQL = """
select _id as "_ID", ios_app_id::decimal(38,0) as "IOS_APP_ID", title as "TITLE",
       developer_name as "DEVELOPER_NAME", developer_ios_id as "DEVELOPER_IOS_ID",
       ios_store_url as "IOS_STORE_URL", seller_official_website as "SELLER_OFFICIAL_WEBSITE",
       age_rating as "AGE_RATING", total_average_rating as "TOTAL_AVERAGE_RATING",
       total_number_of_ratings as "TOTAL_NUMBER_OF_RATINGS",
       average_rating_for_version as "AVERAGE_RATING_FOR_VERSION",
       number_of_ratings_for_version::decimal(38,0) as "NUMBER_OF_RATINGS_FOR_VERSION",
       original_release_date as "ORIGINAL_RELEASE_DATE",
       current_version_release_date as "CURRENT_VERSION_RELEASE_DATE", price_usd as "PRICE_USD",
       primary_genre as "PRIMARY_GENRE", all_genres as "ALL_GENRES", languages as "LANGUAGES",
       description as "DESCRIPTION"
from app_listings
"""


def read_listing_csv(spark: SparkSession, path: str) -> DataFrame:
    """The daily listing CSV: header names upper-cased, missing-value tokens to null,
    values cast to the shared schema."""
    raw = uppercase_columns(read_csv_text(spark, path))
    return raw.select(*[nullify_tokens(F.col(f"`{f.name}`"), NA_TOKENS).cast(f.dataType)
                        .alias(f.name) for f in LISTING_SCHEMA.fields])


def tiered_ingest(spark: SparkSession, csv_path: str | None, root: str,
                  reset: bool = True) -> DataFrame:
    """Daily listing load: CSV -> raw (batch append) -> stage -> master (streams).

    ``reset=True`` starts a new generation (empty tables, empty promotion state),
    so master then holds exactly this file's rows. ``reset=False`` continues the
    current generation: only rows not yet promoted move on, and a run with
    ``csv_path=None`` just finishes any pending promotion. Returns master.

    A file that the generation already holds adds nothing. A new generation becomes
    current after its last step, so a failed reset leaves the old tables in place.
    """
    gen = current_generation(spark, root)
    fresh = reset or gen is None
    if fresh:
        gen = new_generation(spark, root, LISTING_SCHEMA, TIERS)
    if csv_path is not None:
        append_once(read_listing_csv(spark, csv_path), f"{gen}/raw", LISTING_SCHEMA, file_mark(spark, csv_path))
    for src, dst in zip(TIERS, TIERS[1:]):
        promote_increment(spark, f"{gen}/{src}", f"{gen}/{dst}",
                          f"{gen}/_checkpoints/{dst}", LISTING_SCHEMA, LISTING_COLUMNS)
    if fresh:
        mark_ready(spark, gen)
    return read_tier(spark, root, "master")


def read_tier(spark: SparkSession, root: str, tier: str) -> DataFrame:
    gen = current_generation(spark, root)
    if gen is None:
        raise ValueError(f"no listing tables under {root}")
    return spark.read.schema(LISTING_SCHEMA).option("recursiveFileLookup", True).parquet(f"{gen}/{tier}")


# --------------------------------------------------------------------------- analyses

def json_lines_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write one JSON document per row, then read the documents back with the
    frame's own schema. Nulls are left out of the documents."""
    df.write.mode("errorifexists").option("ignoreNullFields", True).json(path)
    return df.sparkSession.read.schema(df.schema).option("mode", "FAILFAST").json(path)


def tables_match(a: DataFrame, b: DataFrame, by: str = "ios_app_id") -> DataFrame:
    """Per ``by`` value (null is one value): row counts of ``a`` and ``b`` and
    whether both hold the same rows with the same multiplicities."""
    diff = multiset_difference(a, b.select(*a.columns), [by])
    return diff.select(by, "rows_a", "rows_b", "equal")


def language_set(col: F.Column) -> F.Column:
    """Comma-separated codes as a set: parts trimmed of spaces, empty parts dropped."""
    parts = F.transform(F.split(col, ","), lambda p: F.trim(p))
    return F.array_distinct(F.filter(parts, lambda p: p != F.lit("")))


def sharing_language_with_all(listings: DataFrame, developer: DataFrame) -> DataFrame:
    """``_id`` of listings whose language set meets the set of every listing in B.

    B is the listings of the developer named in the one-row frame ``developer``
    that have a non-empty language set; when B is empty every listing qualifies.
    Only distinct sets are compared, by an exact division with bitmaps that never
    pairs listings with B's sets.
    """
    with_set = listings.select("_id", "developer_name",
                               F.array_sort(language_set(F.col("languages"))).alias("_a"))
    b_sets = (with_set.join(developer.select(F.col("developer_name").alias("_dev")),
                            F.col("developer_name") == F.col("_dev"), "left_semi")
              .where(F.size("_a") > 0).select(F.col("_a").alias("_b")).distinct())
    # the sets' ids feed several branches, so they are fixed once
    b_sets = materialize(b_sets.withColumn("_bid", F.monotonically_increasing_id() + 1))
    met = _meets_all_sets(with_set.where(F.size("_a") > 0).select("_a").distinct(), b_sets)
    empty = b_sets.agg((F.count(F.lit(1)) == 0).alias("_empty"))
    return (with_set.join(met.withColumn("_met", F.lit(True)), "_a", "left")
            .crossJoin(F.broadcast(empty)).where("_met or _empty").select("_id"))


def _meets_all_sets(a_sets: DataFrame, ids: DataFrame) -> DataFrame:
    """The sets ``_a`` that share an element with every set ``_b``.

    B's sets have ids (``_bid``, from 1), grouped into buckets of 32768 ids. For each (code, bucket)
    a bitmap marks the sets of B in that bucket that contain the code. A set of A
    meets every set of a bucket when the OR of its codes' bitmaps has as many bits
    as the bucket has sets, and it qualifies when that holds in every bucket.
    The work grows with (codes of A) x (buckets per code), not with |A| x |B|.
    """
    bucket = F.bitmap_bucket_number("_bid").alias("_bucket")
    code_maps = (ids.select("_bid", F.explode("_b").alias("_code"))
                 .groupBy("_code", bucket)
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_bid")).alias("_map")))
    population = ids.groupBy(bucket).agg(F.count(F.lit(1)).alias("_pop"))
    buckets = population.agg(F.count(F.lit(1)).alias("_buckets"))
    hits = (a_sets.select("_a", F.explode("_a").alias("_code"))
            .join(code_maps, "_code")
            .groupBy("_a", "_bucket")
            .agg(F.bitmap_count(F.bitmap_or_agg("_map")).alias("_hit")))
    full = (hits.join(population, "_bucket").where(F.col("_hit") == F.col("_pop"))
            .groupBy("_a").agg(F.count(F.lit(1)).alias("_full")))
    return (full.crossJoin(F.broadcast(buckets))
            .where(F.col("_full") == F.col("_buckets")).select("_a"))


def first_developer(listings: DataFrame) -> DataFrame:
    """One-row frame: the developer_name of the smallest ``_id`` with a developer."""
    return (listings.where(F.col("developer_name").isNotNull())
            .orderBy(F.asc("_id")).limit(1).select("developer_name"))


SHARING_LANGUAGE_WITH_ALL_SQL = """
with l as (
  select _id, developer_name,
         list_distinct(list_filter(
           list_transform(string_split(languages, ','), lambda x: trim(x, ' ')),
           lambda x: x <> '')) as s
  from app_listings),
dev as (select developer_name from app_listings where developer_name is not null
        order by _id limit 1),
b as (select s from l where developer_name = (select developer_name from dev)
      and len(s) > 0)
select l._id from l
where (select count(*) from b) = 0
   or (l.s is not null and not exists (select 1 from b where not list_has_any(l.s, b.s)))
"""


def rating_changed(listings: DataFrame) -> DataFrame:
    a, v = F.col("total_average_rating"), F.col("average_rating_for_version")
    return (listings.where(a.isNotNull() & v.isNotNull() & (a != v))
            .select("_id", "total_average_rating", "average_rating_for_version"))


RATING_CHANGED_SQL = """
select _id, total_average_rating, average_rating_for_version from app_listings
where total_average_rating is not null and average_rating_for_version is not null
  and total_average_rating <> average_rating_for_version
"""


LISTING_COLUMNS_LOWER = [c.lower() for c in LISTING_COLUMNS]


def current_listing_per_app(listings: DataFrame) -> DataFrame:
    """The current listing of each app: latest current_version_release_date (ISO
    text, so text order is time order), then the largest ``_id``.

    Re-listings of an app supersede earlier ones. The pick is a ``max`` over a
    struct led by the ordering columns, aggregated partially per task.
    """
    rest = [c for c in LISTING_COLUMNS_LOWER
            if c not in ("ios_app_id", "current_version_release_date", "_id")]
    best = (listings.groupBy("ios_app_id")
            .agg(F.max(F.struct("current_version_release_date", "_id", *rest)).alias("_b")))
    return best.select(*[F.col("ios_app_id") if c == "ios_app_id" else F.col(f"_b.{c}").alias(c)
                         for c in LISTING_COLUMNS_LOWER])


CURRENT_LISTING_PER_APP_SQL = """
select * exclude (rn) from (
  select *, row_number() over (partition by ios_app_id
    order by current_version_release_date desc nulls last, _id desc nulls last) as rn
  from app_listings) where rn = 1
"""


def listing_history(listings: DataFrame, parts: int | None = None) -> DataFrame:
    """Every version of each app's store entry, and which columns changed since the one before.

    An app's listings go from oldest to newest as in ``current_listing_per_app``. A
    listing that differs from the one before it in any column but ``_id`` opens a version.
    """
    found = history.versions(listings, "ios_app_id", [F.col("current_version_release_date"), F.col("_id")], "_id", parts)
    return found.select("ios_app_id", "version", F.col("first_key").alias("first_id"), F.col("last_key").alias("last_id"),
                        F.col("rows").alias("listings"), "changed", "is_current")


_COMPARED = [c for c in LISTING_COLUMNS_LOWER if c not in ("_id", "ios_app_id")]

LISTING_HISTORY_SQL = f"""
with o as (
  select *, row_number() over w as place, {", ".join(f"lag({c}) over w as old_{c}" for c in _COMPARED)}
  from app_listings window w as (partition by ios_app_id order by current_version_release_date nulls first, _id)),
c as (
  select *, case when place = 1 then [] else list_filter(
    [{", ".join(f"case when {c} is distinct from old_{c} then '{c}' end" for c in _COMPARED)}], lambda x: x is not null) end as changed from o),
v as (select *, count(*) filter (where place = 1 or len(changed) > 0) over (partition by ios_app_id order by place) as version from c)
select ios_app_id, version::bigint as version, arg_min(_id, place) as first_id, arg_max(_id, place) as last_id,
       count(*)::bigint as listings, arg_min(changed, place) as changed,
       version = max(max(version)) over (partition by ios_app_id) as is_current
from v group by ios_app_id, version
"""
