"""Rental revenue and customer retention by calendar month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _month(column: str) -> Column:
    return F.trunc(column, "month")


def _months_between(first: str, last: str) -> Column:
    return (F.year(last) - F.year(first)) * 12 + F.month(last) - F.month(first)


def customer_retention(rental: DataFrame) -> DataFrame:
    """How many customers of each first-rental month rent again in every later month.

    One row per cohort and month up to the table's latest: customers is the cohort's size,
    active those who rented in that month, and share their part.
    """
    months = rental.select("customer_id", _month("rental_date").alias("month")).distinct()
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("customers"))
    latest = rental.agg(_month(F.max("rental_date")).alias("latest"))
    grid = (sizes.crossJoin(F.broadcast(latest))
            .select("cohort", "customers", F.explode(F.sequence(F.lit(0), _months_between("cohort", "latest"))).alias("months_later")))
    active = (months.join(first, "customer_id").groupBy("cohort", _months_between("cohort", "month").alias("months_later"))
              .agg(F.count(F.lit(1)).alias("active")))
    return (grid.join(active, ["cohort", "months_later"], "left").withColumn("active", F.coalesce("active", F.lit(0)))
            .select("cohort", "months_later", "customers", "active", (F.col("active") / F.col("customers")).alias("share")))


CUSTOMER_RETENTION_SQL = """
with m as (select distinct customer_id, date_trunc('month', rental_date)::date as month from rental),
f as (select customer_id, min(month) as cohort from m group by all),
s as (select cohort, count(*) as customers from f group by all),
g as (select cohort, customers, unnest(range(0, date_diff('month', cohort, (select max(month) from m)) + 1)) as months_later from s),
a as (select cohort, date_diff('month', cohort, month) as months_later, count(*) as active from m join f using (customer_id) group by all)
select cohort, months_later::int as months_later, customers::bigint as customers, coalesce(active, 0)::bigint as active,
       coalesce(active, 0) / customers as share
from g left join a using (cohort, months_later)
"""


def store_revenue_report(rental: DataFrame, inventory: DataFrame, film: DataFrame, category: DataFrame) -> DataFrame:
    """Rentals and payments of every month, by store and category, by store, and in all.

    Subtotals have a null category_id, and the total a null store_id too. They count all
    their rentals, those without a known film (or copy) included. Every member has a row
    for every month from the first rental's to the last one's, next to what was paid twelve
    months earlier. Rentals are summed per copy and month before they are joined.
    """
    span = rental.agg(_month(F.min("rental_date")).alias("first"), _month(F.max("rental_date")).alias("last")).where("first is not null")
    months = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    stores = inventory.select("store_id").distinct()
    parts = stores.crossJoin(category.select("category_id").distinct()).withColumn("level", F.lit(0))
    members = (parts.unionByName(stores.withColumn("level", F.lit(1)), allowMissingColumns=True)
               .unionByName(rental.sparkSession.range(1).select(F.lit(2).alias("level")), allowMissingColumns=True))

    per_copy = rental.groupBy(_month("rental_date").alias("month"), "inventory_id").agg(
        F.count(F.lit(1)).alias("rentals"), F.sum("amount").alias("paid"))
    facts = (per_copy.join(inventory.select("inventory_id", "store_id", "film_id"), "inventory_id", "left")
             .join(film.select("film_id", "category_id"), "film_id", "left")
             .groupBy("month", "store_id", "category_id").agg(F.sum("rentals").alias("rentals"), F.sum("paid").alias("paid")))
    # Each fact counts in its category, its store and the total.
    keys = F.array(F.struct(F.lit(0).alias("level"), "store_id", "category_id"),
                   F.struct(F.lit(1).alias("level"), "store_id", F.lit(None).cast("bigint").alias("category_id")),
                   F.struct(F.lit(2).alias("level"), F.lit(None).cast("bigint").alias("store_id"), F.lit(None).cast("bigint").alias("category_id")))
    sums = (facts.select("month", "rentals", "paid", F.inline(keys)).groupBy("month", "level", "store_id", "category_id")
            .agg(F.sum("rentals").alias("rentals"), F.sum("paid").alias("paid")))

    grid = members.crossJoin(months).alias("g")
    same = [F.col(f"g.{name}").eqNullSafe(F.col(f"s.{name}")) for name in ("month", "level", "store_id", "category_id")]
    filled = grid.join(sums.alias("s"), same, "left").select(
        "g.month", "g.level", "g.store_id", "g.category_id", F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
        F.coalesce("paid", F.lit(0)).cast("decimal(15,2)").alias("paid"))
    own_months = Window.partitionBy("level", "store_id", "category_id").orderBy("month")
    return filled.withColumn("paid_year_before", F.lag("paid", 12).over(own_months)).drop("level")


STORE_REVENUE_REPORT_SQL = """
with r as (
  select date_trunc('month', r.rental_date)::date as month, i.store_id, f.category_id, r.amount
  from rental r left join inventory i using (inventory_id) left join film f using (film_id)),
m as (select unnest(range(min(month)::timestamp, max(month)::timestamp + interval 1 day, interval 1 month))::date as month from r),
s as (select distinct store_id from inventory),
g as (
  select month, 0 as level, store_id, category_id from m, s, (select distinct category_id from category)
  union all select month, 1, store_id, null from m, s union all select month, 2, null, null from m),
t as (
  select g.*, count(r.month)::bigint as rentals, coalesce(sum(r.amount), 0)::decimal(15,2) as paid
  from g left join r on g.month = r.month and (level = 2 or g.store_id = r.store_id) and (level > 0 or g.category_id = r.category_id)
  group by all)
select month, store_id, category_id, rentals, paid,
       lag(paid, 12) over (partition by level, store_id, category_id order by month) as paid_year_before
from t
"""
