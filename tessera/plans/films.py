"""Film rental store analyses.

Every function takes the store's tables as DataFrames and returns a DataFrame.
Large fact tables (``rental``, ``film_actor``) are aggregated down to the grain
of the next join before they are joined, so the shuffles carry one row per key
rather than one row per event. Join strategies are left to Spark: adaptive
execution broadcasts a side only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a sort-merge join.
The ``*_SQL`` constants state each result in DuckDB SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.dates import seconds_between
from tessera.functions.vectors import euclidean_distance
from tessera.operators.arrays import cartesian_product
from tessera.operators.stats import top_k_with_ties

# The five film ratings, as stored.
FILM_RATINGS = ["G", "PG", "PG-13", "R", "NC-17"]

CHILDREN_CATEGORY_ID = 3


# --------------------------------------------------------------------------- links

def actor_film_links(film_actor: DataFrame, film: DataFrame) -> DataFrame:
    """Distinct (actor_id, film_id) pairs whose film exists, with the film's other columns."""
    links = film_actor.select("actor_id", "film_id").dropDuplicates(["actor_id", "film_id"])
    return links.join(film, "film_id")


def rentals_per_inventory(rental: DataFrame) -> DataFrame:
    """Rental count and paid amount per copy: the rental table at inventory grain."""
    return rental.groupBy("inventory_id").agg(
        F.count(F.lit(1)).alias("rentals"), F.sum("amount").alias("paid"))


def rentals_per_film(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    per_copy = rentals_per_inventory(rental)
    copies = inventory.select("inventory_id", "film_id")
    return (per_copy.join(copies, "inventory_id")
            .groupBy("film_id")
            .agg(F.sum("rentals").alias("rentals"), F.sum("paid").alias("paid")))


# --------------------------------------------------------------------------- queries

def films_per_category(category: DataFrame, film: DataFrame) -> DataFrame:
    counts = (film.where(F.col("category_id").isNotNull())
              .groupBy("category_id").agg(F.count(F.lit(1)).alias("films")))
    return (counts.join(category.select("category_id", "name"), "category_id")
            .select("category_id", "name", "films")
            .orderBy(F.desc("films"), F.asc("category_id")))


FILMS_PER_CATEGORY_SQL = """
select c.category_id, c.name, count(*)::bigint as films
from film f join category c on f.category_id = c.category_id
group by c.category_id, c.name
order by films desc, c.category_id
"""


def top_actors_by_rental_duration(actor: DataFrame, film_actor: DataFrame, film: DataFrame,
                                  k: int = 10) -> DataFrame:
    totals = (actor_film_links(film_actor, film.select("film_id", "rental_duration"))
              .groupBy("actor_id")
              .agg(F.sum("rental_duration").cast("bigint").alias("total_rental_duration")))
    return (totals.join(actor.select("actor_id", "first_name", "last_name"), "actor_id")
            .select("actor_id", "first_name", "last_name", "total_rental_duration")
            .orderBy(F.desc_nulls_last("total_rental_duration"), F.asc("actor_id"))
            .limit(k))


TOP_ACTORS_BY_RENTAL_DURATION_SQL = """
with links as (
  select distinct fa.actor_id, fa.film_id from film_actor fa
  where fa.actor_id in (select actor_id from actor) and fa.film_id in (select film_id from film))
select a.actor_id, a.first_name, a.last_name,
       sum(f.rental_duration)::bigint as total_rental_duration
from links l join film f on l.film_id = f.film_id join actor a on a.actor_id = l.actor_id
group by a.actor_id, a.first_name, a.last_name
order by total_rental_duration desc nulls last, a.actor_id
limit 10
"""


def top_actors_by_rentals(actor: DataFrame, film_actor: DataFrame, film: DataFrame,
                          inventory: DataFrame, rental: DataFrame, k: int = 10) -> DataFrame:
    links = actor_film_links(film_actor, film.select("film_id"))
    per_film = rentals_per_film(rental, inventory).select("film_id", "rentals")
    totals = (links.join(per_film, "film_id")
              .groupBy("actor_id").agg(F.sum("rentals").cast("bigint").alias("rentals")))
    return (totals.join(actor.select("actor_id", "first_name", "last_name"), "actor_id")
            .select("actor_id", "first_name", "last_name", "rentals")
            .orderBy(F.desc("rentals"), F.asc("actor_id"))
            .limit(k))


TOP_ACTORS_BY_RENTALS_SQL = """
with links as (
  select distinct fa.actor_id, fa.film_id from film_actor fa
  where fa.actor_id in (select actor_id from actor) and fa.film_id in (select film_id from film))
select a.actor_id, a.first_name, a.last_name, count(*)::bigint as rentals
from links l
join inventory i on i.film_id = l.film_id
join rental r on r.inventory_id = i.inventory_id
join actor a on a.actor_id = l.actor_id
group by a.actor_id, a.first_name, a.last_name
order by rentals desc, a.actor_id
limit 10
"""


def top_category_by_rental_rate(category: DataFrame, film: DataFrame) -> DataFrame:
    totals = (film.where(F.col("category_id").isNotNull())
              .groupBy("category_id").agg(F.sum("rental_rate").alias("total_rental_rate")))
    return (totals.join(category.select("category_id", "name"), "category_id")
            .select("category_id", "name",
                    F.col("total_rental_rate").cast("decimal(14,2)").alias("total_rental_rate"))
            .orderBy(F.desc_nulls_last("total_rental_rate"), F.asc("category_id"))
            .limit(1))


TOP_CATEGORY_BY_RENTAL_RATE_SQL = """
select c.category_id, c.name, sum(f.rental_rate)::decimal(14,2) as total_rental_rate
from film f join category c on f.category_id = c.category_id
group by c.category_id, c.name
order by total_rental_rate desc nulls last, c.category_id
limit 1
"""


def top_category_by_payments(category: DataFrame, film: DataFrame, inventory: DataFrame,
                             rental: DataFrame) -> DataFrame:
    per_film = rentals_per_film(rental, inventory).select("film_id", "rentals", "paid")
    per_category = (per_film.join(film.select("film_id", "category_id"), "film_id")
                    .groupBy("category_id").agg(F.sum("paid").alias("paid")))
    return (per_category.join(category.select("category_id", "name"), "category_id")
            .select("category_id", "name", F.col("paid").cast("decimal(15,2)").alias("paid"))
            .orderBy(F.desc_nulls_last("paid"), F.asc("category_id"))
            .limit(1))


TOP_CATEGORY_BY_PAYMENTS_SQL = """
select c.category_id, c.name, sum(r.amount)::decimal(15,2) as paid
from rental r
join inventory i on r.inventory_id = i.inventory_id
join film f on i.film_id = f.film_id
join category c on f.category_id = c.category_id
group by c.category_id, c.name
order by paid desc nulls last, c.category_id
limit 1
"""


def films_not_in_inventory(film: DataFrame, inventory: DataFrame) -> DataFrame:
    return (film.select("film_id", "title")
            .join(inventory.select("film_id"), "film_id", "left_anti")
            .orderBy("title", "film_id"))


FILMS_NOT_IN_INVENTORY_SQL = """
select film_id, title from film
where film_id not in (select film_id from inventory where film_id is not null)
order by title, film_id
"""


def top_actors_in_category(actor: DataFrame, film_actor: DataFrame, film: DataFrame,
                           category: DataFrame, category_id: int = CHILDREN_CATEGORY_ID,
                           k: int = 3, dense: bool = False) -> DataFrame:
    """Actors with the most films in one category, keeping ties.

    ``dense=False`` keeps actors ranked at most ``k`` with gaps (everyone tied with
    the k-th row); ``dense=True`` keeps the ``k`` largest distinct counts.
    """
    in_category = (film.where(F.col("category_id") == F.lit(category_id))
                   .join(category.select("category_id"), "category_id", "left_semi")
                   .select("film_id"))
    counts = (actor_film_links(film_actor, in_category)
              .groupBy("actor_id").agg(F.count(F.lit(1)).alias("films"))
              .join(actor.select("actor_id", "first_name", "last_name"), "actor_id"))
    return (top_k_with_ties(counts, "films", k, dense=dense)
            .select("actor_id", "first_name", "last_name", "films")
            .orderBy(F.desc("films"), F.asc("actor_id")))


_ACTOR_CATEGORY_COUNTS_SQL = """
with links as (
  select distinct fa.actor_id, fa.film_id from film_actor fa
  where fa.actor_id in (select actor_id from actor) and fa.film_id in (select film_id from film)),
counts as (
  select l.actor_id, count(*)::bigint as films
  from links l join film f on l.film_id = f.film_id
  where f.category_id = 3 and f.category_id in (select category_id from category)
  group by l.actor_id)
"""

TOP_ACTORS_IN_CATEGORY_SQL = _ACTOR_CATEGORY_COUNTS_SQL + """
select a.actor_id, a.first_name, a.last_name, c.films
from (select *, rank() over (order by films desc) as rk from counts) c
join actor a on a.actor_id = c.actor_id
where c.rk <= 3
order by c.films desc, a.actor_id
"""

TOP_ACTORS_IN_CATEGORY_DENSE_SQL = _ACTOR_CATEGORY_COUNTS_SQL + """
select a.actor_id, a.first_name, a.last_name, c.films
from (select *, dense_rank() over (order by films desc) as rk from counts) c
join actor a on a.actor_id = c.actor_id
where c.rk <= 3
order by c.films desc, a.actor_id
"""


def city_customer_activity(store_customer: DataFrame) -> DataFrame:
    return (store_customer.where(F.col("city").isNotNull())
            .groupBy("city")
            .agg(F.count_if(F.col("active") == 1).alias("active"),
                 F.count_if(F.col("active") == 0).alias("inactive"))
            .orderBy(F.desc("inactive"), F.asc("city")))


CITY_CUSTOMER_ACTIVITY_SQL = """
select city, count(*) filter (where active = 1)::bigint as active,
       count(*) filter (where active = 0)::bigint as inactive
from store_customer where city is not null
group by city order by inactive desc, city
"""


def customer_rental_time(rental: DataFrame) -> DataFrame:
    seconds = seconds_between("rental_date", "return_date")
    return rental.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count("return_date").alias("returned"),
        F.sum(seconds).cast("bigint").alias("rental_seconds"))


CUSTOMER_RENTAL_TIME_SQL = """
select customer_id, count(*)::bigint as rentals, count(return_date)::bigint as returned,
       sum(date_sub('second', rental_date, return_date))::bigint as rental_seconds
from rental group by customer_id
"""


def city_groups(city: F.Column) -> F.Column:
    """Group labels of a city: 'a_start' (first character exactly 'a') and 'has_hyphen'."""
    return F.filter(
        F.array(F.when(city.startswith("a"), F.lit("a_start")),
                F.when(F.instr(city, "-") > 0, F.lit("has_hyphen"))),
        lambda g: g.isNotNull())


def _rental_time_by_customer(rental: DataFrame) -> DataFrame:
    return customer_rental_time(rental).select("customer_id", "rental_seconds")


def _rental_time_by_city(rental: DataFrame, store_customer: DataFrame) -> DataFrame:
    """Rental seconds per city with its group labels; customers pre-aggregated first."""
    customers = (store_customer.where(F.col("city").isNotNull())
                 .select("customer_id", "city"))
    return (_rental_time_by_customer(rental).join(customers, "customer_id")
            .groupBy("city").agg(F.sum("rental_seconds").cast("bigint").alias("rental_seconds"))
            .withColumn("groups", city_groups(F.col("city"))))


def city_rental_time(rental: DataFrame, store_customer: DataFrame) -> DataFrame:
    """Rental time of cities in either group, each city once."""
    return (_rental_time_by_city(rental, store_customer)
            .where(F.size("groups") > 0)
            .select("city", "rental_seconds"))


_CITY_TIME_SQL = """
with per_city as (
  select c.city, sum(date_sub('second', r.rental_date, r.return_date))::bigint as rental_seconds
  from rental r join store_customer c on r.customer_id = c.customer_id
  where c.city is not null group by c.city)
"""

CITY_RENTAL_TIME_SQL = _CITY_TIME_SQL + """
select city, rental_seconds from per_city
where starts_with(city, 'a') or contains(city, '-')
"""


def city_rental_time_all(rental: DataFrame, store_customer: DataFrame) -> DataFrame:
    """Both groups' lists stacked: a city in both groups appears twice."""
    return (_rental_time_by_city(rental, store_customer)
            .select("city", "rental_seconds", F.explode("groups").alias("city_group"))
            .select("city", "rental_seconds"))


CITY_RENTAL_TIME_ALL_SQL = _CITY_TIME_SQL + """
select city, rental_seconds from per_city where starts_with(city, 'a')
union all
select city, rental_seconds from per_city where contains(city, '-')
"""


def top_category_by_city_group(rental: DataFrame, store_customer: DataFrame,
                               inventory: DataFrame, film: DataFrame,
                               category: DataFrame) -> DataFrame:
    returned = (rental.where(F.col("return_date").isNotNull())
                .select("customer_id", "inventory_id", seconds_between("rental_date", "return_date").alias("secs")))
    customers = (store_customer.where(F.col("city").isNotNull())
                 .select("customer_id", F.explode(city_groups(F.col("city"))).alias("city_group")))
    per_copy = (returned.join(customers, "customer_id")
                .groupBy("city_group", "inventory_id").agg(F.sum("secs").alias("secs")))
    per_category = (per_copy
                    .join(inventory.select("inventory_id", "film_id"), "inventory_id")
                    .join(film.select("film_id", "category_id"), "film_id")
                    .groupBy("city_group", "category_id")
                    .agg(F.sum("secs").cast("bigint").alias("rental_seconds"))
                    .join(category.select("category_id", "name"), "category_id"))
    # A group has one row per category by now.
    place = F.rank().over(Window.partitionBy("city_group").orderBy(F.desc("rental_seconds")))
    return (per_category.withColumn("_place", place).where("_place = 1")
            .select("city_group", "category_id", "name", "rental_seconds"))


TOP_CATEGORY_BY_CITY_GROUP_SQL = """
with r as (
  select r.*, c.city from rental r join store_customer c on r.customer_id = c.customer_id
  where c.city is not null and r.return_date is not null),
g as (
  select 'a_start' as city_group, * from r where starts_with(city, 'a')
  union all
  select 'has_hyphen' as city_group, * from r where contains(city, '-')),
per as (
  select g.city_group, cat.category_id, cat.name,
         sum(date_sub('second', g.rental_date, g.return_date))::bigint as rental_seconds
  from g join inventory i on g.inventory_id = i.inventory_id
  join film f on i.film_id = f.film_id join category cat on f.category_id = cat.category_id
  group by g.city_group, cat.category_id, cat.name)
select city_group, category_id, name, rental_seconds from per p
where rental_seconds = (select max(rental_seconds) from per q where q.city_group = p.city_group)
"""


def rating_category_store_grid(category: DataFrame, film: DataFrame, inventory: DataFrame,
                               rental: DataFrame, ratings: list[str] | None = None) -> DataFrame:
    """Rental counts for every (category, rating, store), zero where none occurred.

    The grid is the cartesian product of the categories, the rating list and the
    distinct stores; counts are aggregated to (film, store) grain before meeting the
    film table.
    """
    spark = category.sparkSession
    ratings = ratings or FILM_RATINGS
    per_copy = rentals_per_inventory(rental).select("inventory_id", "rentals")
    per_film_store = (per_copy.join(inventory.select("inventory_id", "film_id", "store_id"),
                                    "inventory_id")
                      .groupBy("film_id", "store_id").agg(F.sum("rentals").alias("rentals")))
    counts = (per_film_store.join(film.select("film_id", "category_id", "rating"), "film_id")
              .groupBy("category_id", "rating", "store_id")
              .agg(F.sum("rentals").alias("rentals")))
    dimensions = {"category_id": category.select("category_id").distinct(),
                  "rating": spark.createDataFrame([(r,) for r in ratings], "rating string"),
                  "store_id": inventory.where(F.col("store_id").isNotNull()).select("store_id").distinct()}
    vectors = [values.select(F.col(name).alias("pos"), F.col(name).alias("v")) for name, values in dimensions.items()]
    grid = cartesian_product(*vectors).drop("idx").toDF(*dimensions)
    return (grid.join(counts, ["category_id", "rating", "store_id"], "left")
            .select("category_id", "rating", "store_id",
                    F.coalesce(F.col("rentals"), F.lit(0)).cast("bigint").alias("rentals")))


RATING_CATEGORY_STORE_GRID_SQL = """
with grid as (
  select c.category_id, rt.rating, s.store_id
  from (select distinct category_id from category) c
  cross join (select unnest(['G', 'PG', 'PG-13', 'R', 'NC-17']) as rating) rt
  cross join (select distinct store_id from inventory where store_id is not null) s),
counts as (
  select f.category_id, f.rating, i.store_id, count(*) as n
  from rental r join inventory i on r.inventory_id = i.inventory_id
  join film f on i.film_id = f.film_id
  group by f.category_id, f.rating, i.store_id)
select g.category_id, g.rating, g.store_id, coalesce(c.n, 0)::bigint as rentals
from grid g left join counts c
  on g.category_id = c.category_id and g.rating = c.rating and g.store_id = c.store_id
"""


FEATURE_COLUMNS = ["length", "rental_duration", "rental_rate", "replacement_cost"]


def film_feature_distance(film: DataFrame, probe_ids: list[int]) -> DataFrame:
    """Distance from every film to each probe film on the four numeric features.

    The probes' vectors are broadcast, so the |films| x |probes| output is produced
    without shuffling the film table.
    """
    features = [F.col(c).cast("double") for c in FEATURE_COLUMNS]
    complete = F.lit(True)
    for c in FEATURE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    vectors = film.where(complete).select("film_id", F.array(*features).alias("vec"))
    probes = (vectors.where(F.col("film_id").isin(probe_ids))
              .select(F.col("film_id").alias("y_film_id"), F.col("vec").alias("y_vec")))
    return (vectors.crossJoin(F.broadcast(probes))
            .select(F.col("film_id").alias("x_film_id"), "y_film_id",
                    euclidean_distance(F.col("vec"), F.col("y_vec")).alias("distance")))


FILM_FEATURE_DISTANCE_SQL = """
with v as (
  select film_id, length::double as a, rental_duration::double as b,
         rental_rate::double as c, replacement_cost::double as d
  from film where length is not null and rental_duration is not null
    and rental_rate is not null and replacement_cost is not null),
p as (select * from v where film_id in (select film_id from film order by film_id limit 20))
select v.film_id as x_film_id, p.film_id as y_film_id,
       sqrt((v.a-p.a)^2 + (v.b-p.b)^2 + (v.c-p.c)^2 + (v.d-p.d)^2) as distance
from v cross join p
"""


def overdue_rentals(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Per customer: returned rentals kept longer than the film's rental duration.

    A rental is overdue when return_date - rental_date exceeds rental_duration
    days; rentals not returned, or whose copy or film is unknown, are not judged.
    One row per customer with at least one judged rental: judged, overdue, and
    overdue_seconds (time beyond the allowed duration, summed over overdue rentals).
    The copy -> duration map is one row per copy, joined to the rentals once.
    """
    allowed = (inventory.select("inventory_id", "film_id")
               .join(film.select("film_id", "rental_duration"), "film_id")
               .select("inventory_id", (F.col("rental_duration") * 86400).alias("_allowed")))
    kept = seconds_between("rental_date", "return_date")
    judged = (rental.where(F.col("return_date").isNotNull())
              .join(allowed, "inventory_id")
              .select("customer_id", (kept - F.col("_allowed")).alias("_late")))
    return judged.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("judged"),
        F.count_if(F.col("_late") > 0).alias("overdue"),
        F.sum(F.when(F.col("_late") > 0, F.col("_late"))).cast("bigint").alias("overdue_seconds"))


OVERDUE_RENTALS_SQL = """
with j as (
  select r.customer_id,
         date_sub('second', r.rental_date, r.return_date) - f.rental_duration * 86400 as late
  from rental r join inventory i on r.inventory_id = i.inventory_id
  join film f on i.film_id = f.film_id
  where r.return_date is not null)
select customer_id, count(*)::bigint as judged, count(*) filter (where late > 0)::bigint as overdue,
       sum(case when late > 0 then late end)::bigint as overdue_seconds
from j group by customer_id
"""
