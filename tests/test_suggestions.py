"""Film suggestions, actor distances and rental sprees against SQL and brute force."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.sqlcheck import assert_same
from tessera.jobs import films as jobs
from tessera.operators.neighbours import nearest_points, nearest_rows
from tessera.plans import rentals, suggestions
from tessera.sources.tables import read_table


@pytest.mark.parametrize("job, sql", [
    (jobs.films_rented_together, suggestions.FILMS_RENTED_TOGETHER_SQL),
    (jobs.nearest_films, suggestions.NEAREST_FILMS_SQL),
    (jobs.actor_distance, suggestions.ACTOR_DISTANCE_SQL),
    (jobs.customer_rental_sprees, rentals.CUSTOMER_RENTAL_SPREES_SQL)])
def test_jobs_match_sql(spark, sf001, odd, job, sql):
    for tables in (sf001, odd):
        assert_same(job(spark, tables), tables, sql)


def test_films_of_a_customer_who_rented_everything(spark):
    draw = random.Random(3)
    films = {0: set(range(60)), **{customer: set(draw.sample(range(60), draw.randrange(6))) for customer in range(1, 40)}}
    rental = spark.createDataFrame([(c, film + 100) for c, held in films.items() for film in held for _ in range(draw.choice([1, 2]))] + [(5, 999)],
                                   "customer_id bigint, inventory_id bigint")
    inventory = spark.createDataFrame([(film + 100, film) for film in range(60)], "inventory_id bigint, film_id bigint")
    expected = []
    for film in range(60):
        shared = sorted((-sum(film in held and other in held for held in films.values()), other) for other in range(60) if other != film)
        expected += [(film, rank, other, -count) for rank, (count, other) in enumerate(shared[:5], 1) if count]
    got = suggestions.films_rented_together(rental, inventory, paired_films=7)
    assert sorted(map(tuple, got.collect())) == expected


def test_tasks_follow_the_pairs_of_films(spark):
    """A few rentals that make many pairs are counted by many tasks."""
    rental = spark.createDataFrame([(c, film) for c in range(20) for film in range(c % 2, 40, 2)], "customer_id bigint, inventory_id bigint")
    inventory = spark.createDataFrame([(film, film) for film in range(40)], "inventory_id bigint, film_id bigint")
    pairs = suggestions.film_pairs(rental, inventory, task_pairs=1000)
    assert pairs.rdd.getNumPartitions() == 8  # 20 customers of 20 films
    assert sorted(map(tuple, pairs.collect())) == [(a, b, 10) for a in range(40) for b in range(a + 2, 40, 2)]


@pytest.mark.parametrize("cell_points", [4, 64])
def test_nearest_rows_equal_all_pairs(spark, monkeypatch, cell_points):
    monkeypatch.setattr(nearest_points, "__defaults__", (cell_points,))
    draw = random.Random(9)
    rows = [(i, draw.choice([0, draw.randrange(40), draw.randrange(4000)]), draw.randrange(-3, 3)) for i in range(150)]
    rows += [(200 + i, 7, 1) for i in range(12)] + [(300, 10**6, 10**6), (301, None, 1)]
    got = nearest_rows(spark.createDataFrame(rows, "id bigint, x int, y int"), "id", [F.col("x"), F.col("y")], 3)
    expected = []
    for i, x, y in rows:
        near = sorted(((x - u) ** 2 + (y - v) ** 2, j) for j, u, v in rows if j != i and u is not None) if x is not None else []
        expected += [(i, rank, j, squared) for rank, (squared, j) in enumerate(near[:3], 1)]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_nearest_rows_with_few_candidates(spark):
    rows = spark.createDataFrame([(1, 5), (2, 8)], "id bigint, x int")
    assert sorted(map(tuple, nearest_rows(rows, "id", [F.col("x")], 5).collect())) == [(1, 1, 2, 9), (2, 1, 1, 9)]
    assert nearest_rows(rows.limit(0), "id", [F.col("x")], 5).count() == 0


def test_nearest_points_compares_few_pairs(spark):
    draw = random.Random(2)
    points = {(draw.randrange(10**6), draw.randrange(10**6)) for _ in range(4000)}
    frame = spark.createDataFrame([(list(point), [i]) for i, point in enumerate(sorted(points))], "point array<bigint>, ids array<bigint>")
    near, pairs = nearest_points(frame, 2, 6)
    assert near.count() == 6 * len(points)
    assert pairs.count() < len(points) ** 2 / 10


def test_actor_distance_along_a_chain_and_unknown_start(spark):
    actor = spark.createDataFrame([(i, "A", "B") for i in range(8)], "actor_id bigint, first_name string, last_name string")
    # Films 0 to 5 link neighbours; actor 7 is alone, actor 9 and film 99 are unknown.
    cast = spark.createDataFrame([(i + d, i) for i in range(6) for d in (0, 1)] + [(0, 0), (7, 99), (9, 0)], "actor_id bigint, film_id bigint")
    film = spark.createDataFrame([(i,) for i in range(6)], "film_id bigint")
    got = suggestions.actor_distance(actor, cast, film, start=0)
    assert {row.actor_id: row.steps for row in got.collect()} == {**{i: i for i in range(7)}, 7: None}
    with pytest.raises(ValueError, match="42"):
        suggestions.actor_distance(actor, cast, film, start=42)


def test_sprees_hold_rentals_exactly_seven_days_apart(spark):
    start, week, tick = dt.datetime(2024, 1, 1), dt.timedelta(days=7), dt.timedelta(microseconds=1)
    times = [start, start, start + week, start + 2 * week + tick]
    rental = spark.createDataFrame([(1, t, None) for t in times], "customer_id bigint, rental_date timestamp_ntz, amount decimal(5,2)")
    assert sorted(map(tuple, rentals.customer_rental_sprees(rental).collect())) == [
        (1, start, start + week, 3, None), (1, times[3], times[3], 1, None)]


def test_film_tables_are_read_by_the_columns_needed(spark, sf001):
    plan = rentals.customer_rental_sprees(read_table(spark, sf001, "rental"))._jdf.queryExecution().executedPlan().toString()
    assert "staff_id" not in plan
