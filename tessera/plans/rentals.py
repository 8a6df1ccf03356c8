"""Rental reports that need every rental: the joined fact table and sold-out times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.dates import seconds_between

FACT_COLUMNS = ["rental_id", "rental_date", "return_date", "rental_seconds", "amount",
                "inventory_id", "store_id", "film_id", "title", "category_id", "category",
                "customer_id", "city"]


def link_rentals(rental: DataFrame, inventory: DataFrame, film: DataFrame, category: DataFrame,
                 store_customer: DataFrame) -> DataFrame:
    """Every rental once, with its copy, film, category and customer where they exist.

    ``missing`` names the first link that leads nowhere (copy, film, customer), or is
    null. A missing category or city is no broken link. All but ``rental`` are keyed by
    a unique id, so no join adds rows, and a customer or copy with very many rentals is
    split by adaptive execution.
    """
    copies = inventory.select("inventory_id", "store_id", "film_id", F.lit(True).alias("_copy"))
    films = (film.select("film_id", "title", "category_id", F.lit(True).alias("_film"))
             .join(category.select("category_id", F.col("name").alias("category")), "category_id", "left"))
    customers = store_customer.select("customer_id", "city", F.lit(True).alias("_customer"))
    missing = (F.when(F.col("_copy").isNull(), "copy").when(F.col("_film").isNull(), "film")
               .when(F.col("_customer").isNull(), "customer"))
    return (rental.join(copies, "inventory_id", "left").join(films, "film_id", "left")
            .join(customers, "customer_id", "left")
            .withColumn("rental_seconds", seconds_between("rental_date", "return_date"))
            .withColumn("missing", missing).drop("_copy", "_film", "_customer"))


RENTAL_FACTS_SQL = """
select r.rental_id, r.rental_date, r.return_date,
       trunc(epoch_us(r.return_date) / 1e6 - epoch_us(r.rental_date) / 1e6)::bigint as rental_seconds,
       r.amount, r.inventory_id, i.store_id, f.film_id, f.title, f.category_id, c.name as category,
       r.customer_id, s.city
from rental r join inventory i on r.inventory_id = i.inventory_id join film f on i.film_id = f.film_id
join store_customer s on r.customer_id = s.customer_id left join category c on f.category_id = c.category_id
"""


def film_sold_out_time(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Per store and film: its copies, the most out at one moment, and the seconds all were out.

    A rental runs from rental_date to just before return_date, or to the latest time in
    the rental table while not returned. Overlapping rentals of one copy count once;
    rentals of unknown copies, or that end no later than they start, don't count.

    Rentals are cut at month ends and each month is added up by itself, so a film with
    very many rentals is spread over as many tasks as it has months.
    """
    latest = rental.agg(F.max(F.greatest("rental_date", "return_date")).alias("_latest"))
    month = F.expr("interval 1 month")
    first, last = (F.date_trunc("month", c).cast("timestamp_ntz") for c in ("_from", "_to"))
    out = (rental.crossJoin(F.broadcast(latest))
           .select("inventory_id", F.col("rental_date").alias("_from"),
                   F.coalesce("return_date", "_latest").alias("_to"))
           .where(F.col("_to") > F.col("_from"))
           .withColumn("_month", F.explode(F.sequence(first, last, month)))
           .select("inventory_id", "_month", F.greatest("_from", "_month").alias("_from"),
                   F.least("_to", F.col("_month") + month).alias("_to"))
           .where(F.col("_to") > F.col("_from")))

    # Join the overlapping rentals of one copy into one stretch.
    by_copy = Window.partitionBy("inventory_id", "_month").orderBy("_from", "_to")
    before = F.max("_to").over(by_copy.rowsBetween(Window.unboundedPreceding, -1))
    stretches = (out.withColumn("_new", F.coalesce(F.col("_from") > before, F.lit(True)).cast("int"))
                 .withColumn("_stretch", F.sum("_new").over(by_copy.rowsBetween(Window.unboundedPreceding, 0)))
                 .groupBy("inventory_id", "_month", "_stretch")
                 .agg(F.min("_from").alias("_from"), F.max("_to").alias("_to")))

    film = ["store_id", "film_id"]
    copies = inventory.groupBy(*film).agg(F.count(F.lit(1)).alias("copies"))
    changes = (stretches.join(inventory.select("inventory_id", *film), "inventory_id")
               .select(*film, "_month", F.inline(F.array(
                   F.struct(F.col("_from").alias("_at"), F.lit(1).alias("_change")),
                   F.struct(F.col("_to").alias("_at"), F.lit(-1).alias("_change")))))
               .groupBy(*film, "_month", "_at").agg(F.sum("_change").alias("_change")))
    by_film = Window.partitionBy(*film, "_month").orderBy("_at")
    levels = changes.select(*film, F.sum("_change").over(by_film).alias("_out"),
                            F.timestamp_diff("MICROSECOND", F.col("_at"), F.lead("_at").over(by_film)).alias("_us"))
    found = (levels.groupBy(*film, "_out").agg(F.sum("_us").alias("_us"))
             .join(copies, film, "right").groupBy(*film, "copies")
             .agg(F.max("_out").alias("max_out"),
                  F.sum(F.when(F.col("_out") == F.col("copies"), F.col("_us"))).alias("_us")))
    return found.select(*film, "copies", F.coalesce("max_out", F.lit(0)).cast("bigint").alias("max_out"),
                        F.coalesce(F.expr("_us div 1000000"), F.lit(0)).cast("bigint").alias("sold_out_seconds"))


FILM_SOLD_OUT_TIME_SQL = """
with latest as (select max(greatest(rental_date, return_date)) as t from rental),
rented as (select i.store_id, i.film_id, i.inventory_id, r.rental_date as s,
                  coalesce(r.return_date, latest.t) as e
           from rental r join inventory i on r.inventory_id = i.inventory_id cross join latest
           where coalesce(r.return_date, latest.t) > r.rental_date),
moments as (select store_id, film_id, s as t from rented union select store_id, film_id, e from rented),
steps as (select *, lead(t) over (partition by store_id, film_id order by t) as next from moments),
levels as (select m.store_id, m.film_id, m.t, m.next, count(distinct r.inventory_id) as n
           from steps m left join rented r on r.store_id = m.store_id and r.film_id = m.film_id
             and r.s <= m.t and m.t < r.e
           group by all),
copies as (select store_id, film_id, count(*) as copies from inventory group by all)
select c.store_id, c.film_id, c.copies, coalesce(max(l.n), 0)::bigint as max_out,
       (coalesce(sum(case when l.n = c.copies then epoch_us(l.next) - epoch_us(l.t) end), 0)
        // 1000000)::bigint as sold_out_seconds
from copies c left join levels l on l.store_id = c.store_id and l.film_id = c.film_id
group by c.store_id, c.film_id, c.copies
"""


def customer_rental_sprees(rental: DataFrame, gap_seconds: int = 604_800) -> DataFrame:
    """Each customer's runs of rentals with at most ``gap_seconds`` (seven days) between neighbours.

    One row per run: its first and last rental, how many there were and what was paid
    (null if no amount is known).
    """
    spree = F.session_window("rental_date", f"{gap_seconds} seconds")
    return (rental.groupBy("customer_id", spree.alias("spree"))
            .agg(F.min("rental_date").alias("first_rental"), F.max("rental_date").alias("last_rental"),
                 F.count(F.lit(1)).alias("rentals"), F.sum("amount").cast("decimal(15,2)").alias("paid"))
            .drop("spree"))


CUSTOMER_RENTAL_SPREES_SQL = """
with o as (
  select *, lag(rental_date) over (partition by customer_id order by rental_date) as before from rental),
n as (
  select *, count(*) filter (where before is null or rental_date > before + interval 604800 seconds)
              over (partition by customer_id order by rental_date) as spree from o)
select customer_id, min(rental_date) as first_rental, max(rental_date) as last_rental,
       count(*)::bigint as rentals, sum(amount)::decimal(15,2) as paid
from n group by customer_id, spree
"""
