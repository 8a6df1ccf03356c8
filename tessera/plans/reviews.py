"""Scraped app store review analyses.

The review feed is dirty: all-null rows, exact repeats, re-scraped rows with a
higher thumbs count, late rows, and one app holding a large share of all rows.
Per-app sequence work therefore goes through the range-segmented operators in
``tessera.operators.sequences`` rather than one window per app.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.functions.dates import day_start
from tessera.functions.text import code_points, strip_symbols, utf16_units
from tessera.operators import cleaning, sequences, stats
from tessera.operators.sequences import with_tiebreak

REVIEW_SCHEMA = StructType([
    StructField("review_id", StringType()),
    StructField("app_id", StringType()),
    StructField("user_name", StringType()),
    StructField("user_image", StringType()),
    StructField("content", StringType()),
    StructField("score", LongType()),
    StructField("thumbs_up_count", LongType()),
    StructField("review_created_version", StringType()),
    StructField("at", StringType()),
    StructField("reply_content", StringType()),
    StructField("replied_at", StringType()),
])

REVIEW_COLUMNS = [f.name for f in REVIEW_SCHEMA.fields]

def sequence_order() -> list[F.Column]:
    """Order of a review sequence within an app: time text, then id, then thumbs count."""
    return [F.col("at").asc_nulls_first(), F.col("review_id").asc_nulls_first(),
            F.col("thumbs_up_count").asc_nulls_first()]


def clean_reviews(reviews: DataFrame, ordered: bool = True) -> DataFrame:
    """Drop all-null rows, fill text nulls with '-', order by ``at``, strip symbols.

    The steps run in that order, so a missing content becomes '-' and then ''.
    Consumers that do not depend on row order (counts, top-k, filters) pass
    ``ordered=False`` and skip the global sort, which costs a range shuffle.
    """
    filled = fill_reviews(reviews)
    if ordered:
        # the id splits a run of rows sharing one ``at`` value across range partitions
        filled = (with_tiebreak(filled).orderBy(F.col("at").asc(), F.col("_tie"))
                  .drop("_tie"))
    return filled.withColumn("content", strip_symbols("content"))


# DuckDB form of the cleaning: the same character class, applied globally.
_KEPT = r"\p{L}\p{N}_\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}.,?!"

CLEANED_REVIEWS_SQL = f"""
select coalesce(review_id, '-') as review_id, coalesce(app_id, '-') as app_id,
       coalesce(user_name, '-') as user_name, coalesce(user_image, '-') as user_image,
       regexp_replace(coalesce(content, '-'), '[^{_KEPT}]', '', 'g') as content,
       score, thumbs_up_count,
       coalesce(review_created_version, '-') as review_created_version, coalesce("at", '-') as "at",
       coalesce(reply_content, '-') as reply_content, coalesce(replied_at, '-') as replied_at
from app_reviews
where not (review_id is null and app_id is null and user_name is null and user_image is null
           and content is null and score is null and thumbs_up_count is null
           and review_created_version is null and "at" is null and reply_content is null
           and replied_at is null)
"""


def fill_reviews(reviews: DataFrame) -> DataFrame:
    """The first two cleaning steps: drop all-null rows, fill text nulls with '-'."""
    return cleaning.fill_missing(cleaning.drop_empty_rows(reviews.select(*REVIEW_COLUMNS)), "-")


def top_reviews(reviews: DataFrame, k: int = 5) -> DataFrame:
    """The k cleaned reviews with the most thumbs-up (nulls last, then review_id).

    Symbol stripping only changes ``content``, which plays no part in the order,
    so it runs on the k selected rows instead of the whole table.
    """
    top = (fill_reviews(reviews)
           .orderBy(F.col("thumbs_up_count").desc_nulls_last(), F.col("review_id").asc())
           .limit(k))
    return top.select("review_id", "app_id", strip_symbols("content").alias("content"),
                      "score", "thumbs_up_count", "at")


TOP_REVIEWS_SQL = f"""
select review_id, app_id, content, score, thumbs_up_count, "at" from ({CLEANED_REVIEWS_SQL}) c
order by thumbs_up_count desc nulls last, review_id limit 5
"""


def short_reviews(cleaned: DataFrame, n: int = 5) -> DataFrame:
    return (cleaned.withColumn("content_length", code_points("content"))
            .where(F.col("content_length") < n)
            .select("review_id", "app_id", "content", "content_length"))


SHORT_REVIEWS_SQL = f"""
select review_id, app_id, content, length(content)::int as content_length
from ({CLEANED_REVIEWS_SQL}) c where length(content) < 5
"""


def average_thumbs_by_day(reviews: DataFrame) -> DataFrame:
    return (reviews.select(day_start("at").alias("day"), "thumbs_up_count")
            .where(F.col("day").isNotNull())
            .groupBy("day")
            .agg(F.avg("thumbs_up_count").alias("avg_thumbs"),
                 F.count(F.lit(1)).alias("reviews")))


AVERAGE_THUMBS_BY_DAY_SQL = """
select date_trunc('day', try_strptime("at", '%Y-%m-%d %H:%M:%S'))::timestamp as day,
       avg(thumbs_up_count) as avg_thumbs, count(*)::bigint as reviews
from app_reviews where try_strptime("at", '%Y-%m-%d %H:%M:%S') is not null
group by day
"""


def average_thumbs_by_exact_time(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("at").agg(F.avg("thumbs_up_count").alias("avg_thumbs"))


AVERAGE_THUMBS_BY_EXACT_TIME_SQL = f"""
select "at", avg(thumbs_up_count) as avg_thumbs from ({CLEANED_REVIEWS_SQL}) c group by "at"
"""


def review_text_lengths(reviews: DataFrame) -> DataFrame:
    return (reviews.where(F.col("content").isNotNull())
            .select("review_id", code_points("content").alias("chars"),
                    utf16_units("content").alias("utf16_units")))


REVIEW_TEXT_LENGTHS_SQL = r"""
select review_id, length(content)::int as chars,
       (length(content)
        + length(regexp_replace(content, '[^\x{10000}-\x{10FFFF}]', '', 'g')))::int as utf16_units
from app_reviews where content is not null
"""


def review_dedup(reviews: DataFrame) -> DataFrame:
    """Exact repeated rows removed; nulls compare equal. Partial aggregation
    collapses copies within each task before the shuffle."""
    return reviews.select(*REVIEW_COLUMNS).distinct()


REVIEW_DEDUP_SQL = "select distinct * from app_reviews"


def thumbs_max_after_zero(reviews: DataFrame, parts: int | None = None) -> DataFrame:
    rows = reviews.where(F.col("app_id").isNotNull() & F.col("at").isNotNull()
                         & F.col("thumbs_up_count").isNotNull())
    return sequences.max_after_zero(rows, ["app_id"], sequence_order(), "thumbs_up_count", parts)


THUMBS_MAX_AFTER_ZERO_SQL = """
with s as (
  select app_id, thumbs_up_count as v,
         lag(thumbs_up_count) over (partition by app_id
           order by "at", review_id nulls first, thumbs_up_count) as prev
  from app_reviews
  where app_id is not null and "at" is not null and thumbs_up_count is not null)
select app_id, max(case when prev = 0 then v end) as max_after_zero from s group by app_id
"""


def score_run_lengths(reviews: DataFrame, parts: int | None = None) -> DataFrame:
    rows = reviews.where(F.col("app_id").isNotNull() & F.col("at").isNotNull()
                         & F.col("score").isNotNull())
    order = [*sequence_order(), F.col("score").asc()]
    return sequences.run_length_encode(rows, ["app_id"], order, "score", parts)


SCORE_RUN_LENGTHS_SQL = """
with s as (
  select app_id, score,
         row_number() over w as rn, lag(score) over w as prev
  from app_reviews
  where app_id is not null and "at" is not null and score is not null
  window w as (partition by app_id order by "at", review_id nulls first,
               thumbs_up_count nulls first, score)),
t as (
  select *, sum(case when prev is null or prev <> score then 1 else 0 end)
              over (partition by app_id order by rn rows unbounded preceding) as run
  from s)
select app_id, run::bigint as run, score, count(*)::bigint as length
from t group by app_id, run, score
"""


def score_frequencies(reviews: DataFrame) -> DataFrame:
    counted = stats.value_counts(reviews, ["app_id", "score"], first_of="at")
    return counted.select("app_id", "score", F.col("count").alias("reviews"),
                          F.col("first_at"))


SCORE_FREQUENCIES_SQL = """
select app_id, score, count(*)::bigint as reviews, min("at") as first_at
from app_reviews where app_id is not null and score is not null group by app_id, score
"""


def thumbs_percentiles_by_app(reviews: DataFrame) -> DataFrame:
    """Exact quantiles per app. An app's counts are ranked range by range, so they never meet in one task."""
    found = stats.exact_quantiles_by_rank(reviews.where(F.col("app_id").isNotNull()), ["app_id"], "thumbs_up_count", [0.5, 0.9, 0.99])
    return found.groupBy("app_id", "n").agg(
        *[F.max(F.when(F.col("q") == q, F.col("value"))).alias(name) for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))])


THUMBS_PERCENTILES_BY_APP_SQL = """
select app_id, count(*)::bigint as n, quantile_cont(thumbs_up_count, 0.5) as p50,
       quantile_cont(thumbs_up_count, 0.9) as p90, quantile_cont(thumbs_up_count, 0.99) as p99
from app_reviews where app_id is not null and thumbs_up_count is not null group by app_id
"""


def approx_thumbs_percentiles_by_app(reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per-app quantiles from a bounded-size sketch; each is an actual value whose
    rank is within n / accuracy of the target."""
    q = stats.approx_quantiles("thumbs_up_count", [0.5, 0.9, 0.99], accuracy)
    return (reviews.where(F.col("app_id").isNotNull() & F.col("thumbs_up_count").isNotNull())
            .groupBy("app_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("app_id", "n", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"),
                    F.col("_q")[2].cast("bigint").alias("p99")))


def latest_scrape(reviews: DataFrame) -> DataFrame:
    """One row per review_id: the re-scrape with the highest thumbs-up count.

    Ties are broken by the remaining columns (largest first), so the choice is
    deterministic. Rows without a review_id are kept as they are. The pick is a
    ``max`` over a struct led by the thumbs count, which aggregates partially, so
    a review scraped many times costs one partial row per task.
    """
    rest = [c for c in REVIEW_COLUMNS if c not in ("review_id", "thumbs_up_count")]
    keyed = reviews.where(F.col("review_id").isNotNull())
    best = (keyed.groupBy("review_id")
            .agg(F.max(F.struct("thumbs_up_count", *rest)).alias("_best"))
            .select("review_id", *[F.col(f"_best.{c}").alias(c)
                                   for c in ["thumbs_up_count", *rest]]))
    unkeyed = reviews.where(F.col("review_id").isNull()).select(*REVIEW_COLUMNS)
    return best.select(*REVIEW_COLUMNS).unionByName(unkeyed)


_REST_DESC = ", ".join(f'"{c}" desc nulls last' for c in REVIEW_COLUMNS
                       if c not in ("review_id", "thumbs_up_count"))

LATEST_SCRAPE_SQL = f"""
select * exclude (rn) from (
  select *, row_number() over (partition by review_id
                               order by thumbs_up_count desc nulls last, {_REST_DESC}) as rn
  from app_reviews where review_id is not null) where rn = 1
union all
select * from app_reviews where review_id is null
"""


def complaint_words(reviews: DataFrame, k: int = 10) -> DataFrame:
    """For each app the ``k`` words whose share of its bad reviews (score 1 or 2) most exceeds that of the others.

    Of re-scraped reviews the latest counts. Words are runs of letters, numbers and '_' in
    the cleaned content, in lower case, and count once per review. Within an app shares
    compare as whole numbers, so rounding decides no tie; ties go by word.
    """
    rated = latest_scrape(reviews).where("app_id is not null and score is not null").select(
        "app_id", (F.col("score") <= 2).alias("bad"), F.lower(strip_symbols("content")).alias("content"))
    totals = rated.groupBy("app_id").agg(F.count_if("bad").alias("all_bad"), F.count_if(~F.col("bad")).alias("all_other"))
    words = rated.select("app_id", "bad", F.explode(F.array_distinct(F.regexp_extract_all("content", F.lit(r"[\p{L}\p{N}_]+"), F.lit(0)))).alias("word"))
    held = words.groupBy("app_id", "word").agg(F.count_if("bad").alias("in_bad"), F.count_if(~F.col("bad")).alias("in_other"))
    gap = F.col("in_bad").cast("decimal(19,0)") * F.col("all_other") - F.col("in_other").cast("decimal(19,0)") * F.col("all_bad")
    order = Window.partitionBy("app_id").orderBy(F.desc("gap"), "word")
    return (held.join(totals, "app_id").withColumn("gap", gap).where("gap > 0")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("app_id", "rank", "word", (F.col("in_bad") / F.col("all_bad")).alias("bad_share"),
                    (F.col("in_other") / F.col("all_other")).alias("other_share")))


COMPLAINT_WORDS_SQL = f"""
with r as (
  select row_number() over () as n, app_id, score <= 2 as bad, lower(regexp_replace(content, '[^{_KEPT}]', '', 'g')) as content
  from ({LATEST_SCRAPE_SQL}) where app_id is not null and score is not null),
t as (select app_id, count(*) filter (where bad) as all_bad, count(*) filter (where not bad) as all_other from r group by all),
w as (select distinct n, app_id, bad, unnest(regexp_extract_all(content, '[\\p{{L}}\\p{{N}}_]+')) as word from r),
h as (select app_id, word, count(*) filter (where bad) as in_bad, count(*) filter (where not bad) as in_other from w group by all),
g as (select *, in_bad::hugeint * all_other - in_other::hugeint * all_bad as gap from h join t using (app_id))
select app_id, row_number() over (partition by app_id order by gap desc, word)::int as rank, word,
       in_bad / all_bad as bad_share, in_other / all_other as other_share
from g where gap > 0 qualify rank <= 10
"""
