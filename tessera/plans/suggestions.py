"""What to offer next: films rented by the same customers, films alike, actors who worked together."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.neighbours import nearest_rows
from tessera.session import materialize

#: Films of one customer that one task pairs with all the customer's films.
PAIRED_FILMS = 1024
#: Pairs of films, in either order, that a task should count.
TASK_PAIRS = 1 << 20


def film_pairs(rental: DataFrame, inventory: DataFrame, paired_films: int = PAIRED_FILMS, task_pairs: int = TASK_PAIRS) -> DataFrame:
    """(film_id, other_film_id, customers) for films that share a customer, the smaller id first.

    A customer of n films has n * n / 2 pairs. They are made in blocks of films, so a
    customer who rented everything is spread over many tasks, and are counted within each
    task before they meet. Few rentals make many pairs, so the number of tasks follows the
    pairs (``task_pairs`` each), not the size of the tables.
    """
    rented = materialize(rental.select("customer_id", "inventory_id").join(inventory.select("inventory_id", "film_id"), "inventory_id")
                         .select("customer_id", "film_id").distinct())
    films = rented.groupBy("customer_id").agg(F.count(F.lit(1)).alias("films")).where("films > 1")
    tasks = ceil((films.agg(F.sum(F.col("films").cast("double") ** 2)).first()[0] or 1) / task_pairs)
    blocks = films.select("customer_id", F.ceil(F.col("films") / paired_films).cast("int").alias("blocks"))
    several = rented.join(blocks, "customer_id")
    left = several.select("customer_id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "film_id")
    right = several.select("customer_id", F.pmod(F.xxhash64("film_id"), F.col("blocks")).cast("int").alias("block"),
                           F.col("film_id").alias("other_film_id"))
    task = F.pmod(F.xxhash64("customer_id", "block"), F.lit(tasks)).cast("int")
    together = (left.unionByName(right, allowMissingColumns=True).withColumn("task", task).repartitionById(tasks, "task")
                .groupBy("task", "customer_id", "block")
                .agg(F.collect_list("film_id").alias("films"), F.collect_list("other_film_id").alias("others")))
    counted = (together.select("task", "others", F.explode("films").alias("film_id"))
               .select("task", "film_id", F.explode("others").alias("other_film_id")).where("film_id < other_film_id")
               .groupBy("task", "film_id", "other_film_id").agg(F.count(F.lit(1)).alias("customers")))
    return (counted.repartition(tasks, "film_id", "other_film_id")
            .groupBy("film_id", "other_film_id").agg(F.sum("customers").alias("customers")))


def films_rented_together(rental: DataFrame, inventory: DataFrame, k: int = 5, paired_films: int = PAIRED_FILMS) -> DataFrame:
    """For each film the ``k`` other films that most of its customers also rented.

    Renting a film again changes nothing; ties go to the smaller other_film_id. Every
    task keeps only its first k rows of a film before they meet.
    """
    pairs = film_pairs(rental, inventory, paired_films)
    both = pairs.select("customers", F.inline(F.array(
        F.struct("film_id", "other_film_id"), F.struct(F.col("other_film_id").alias("film_id"), F.col("film_id").alias("other_film_id")))))
    order = Window.partitionBy("film_id").orderBy(F.desc("customers"), "other_film_id")
    return (both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("film_id", "rank", "other_film_id", "customers"))


FILMS_RENTED_TOGETHER_SQL = """
with rented as (select distinct r.customer_id, i.film_id from rental r join inventory i using (inventory_id)),
pairs as (
  select a.film_id, b.film_id as other_film_id, count(*)::bigint as customers
  from rented a join rented b on a.customer_id = b.customer_id and a.film_id <> b.film_id group by all)
select film_id, row_number() over (partition by film_id order by customers desc, other_film_id)::int as rank,
       other_film_id, customers
from pairs qualify rank <= 5
"""


def nearest_films(film: DataFrame, k: int = 5) -> DataFrame:
    """For each film the ``k`` films most like it in length, rental duration, rate and replacement cost.

    Distances are compared in whole cents, so rounding decides no tie; ties go to the
    smaller other_film_id. Films with a null among the four take no part.
    """
    features = [F.col(name) * 100 for name in ("length", "rental_duration", "rental_rate", "replacement_cost")]
    return nearest_rows(film, "film_id", features, k).select(
        "film_id", "rank", F.col("other").alias("other_film_id"), F.sqrt(F.col("squared") / 10000.0).alias("distance"))


NEAREST_FILMS_SQL = """
with v as (select film_id, [(x * 100)::bigint for x in [length, rental_duration, rental_rate, replacement_cost]] as p
           from film where length is not null and rental_duration is not null
             and rental_rate is not null and replacement_cost is not null),
d as (select a.film_id, b.film_id as other_film_id,
             (a.p[1]-b.p[1])**2 + (a.p[2]-b.p[2])**2 + (a.p[3]-b.p[3])**2 + (a.p[4]-b.p[4])**2 as squared
      from v a join v b on a.film_id <> b.film_id)
select film_id, row_number() over (partition by film_id order by squared, other_film_id)::int as rank,
       other_film_id, sqrt(squared / 10000.0) as distance
from d qualify rank <= 5
"""


def actor_distance(actor: DataFrame, film_actor: DataFrame, film: DataFrame, start: int | None = None) -> DataFrame:
    """How many shared films lead from actor ``start`` (the largest id if not given) to each actor.

    ``steps`` is 0 for the start itself and null where nothing leads. A start that isn't
    in ``actor`` raises. Each pass visits the films of the actors reached last, and their
    casts; films and actors seen before are left out, so every link is followed twice at
    most. The number of passes is the longest distance.
    """
    if start is None:
        start = actor.agg(F.max("actor_id")).first()[0]
        if start is None:
            return actor.select("actor_id", "first_name", "last_name", F.lit(None).cast("int").alias("steps"))
    elif actor.where(F.col("actor_id") == start).isEmpty():
        raise ValueError(f"no actor has the id {start}")
    links = materialize(film_actor.select("actor_id", "film_id").distinct()
                        .join(actor.select("actor_id"), "actor_id", "left_semi").join(film.select("film_id"), "film_id", "left_semi"))
    newest = actor.where(F.col("actor_id") == start).select("actor_id", F.lit(0).alias("steps")).distinct()
    reached, watched, steps = newest, links.select("film_id").limit(0), 0
    while not newest.isEmpty():
        steps += 1
        films = materialize(links.join(newest, "actor_id", "left_semi").select("film_id").distinct().join(watched, "film_id", "left_anti"))
        newest = materialize(links.join(films, "film_id", "left_semi").select("actor_id").distinct()
                             .join(reached, "actor_id", "left_anti").withColumn("steps", F.lit(steps)))
        # One stored table each, so that the plan doesn't grow with the distance.
        reached, watched = materialize(reached.unionByName(newest)), materialize(watched.unionByName(films))
    return actor.join(reached, "actor_id", "left").select("actor_id", "first_name", "last_name", "steps")


ACTOR_DISTANCE_SQL = """
with recursive links as (
  select distinct actor_id, film_id from film_actor
  where actor_id in (select actor_id from actor) and film_id in (select film_id from film)),
steps_to as (
  select max(actor_id) as actor_id, 0 as steps from actor
  union
  select b.actor_id, s.steps + 1 from steps_to s join links a on a.actor_id = s.actor_id
  join links b on b.film_id = a.film_id where s.steps < 12)
select a.actor_id, a.first_name, a.last_name, min(s.steps)::int as steps
from actor a left join steps_to s on s.actor_id = a.actor_id group by all
"""
