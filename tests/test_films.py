import pytest

from tessera.jobs import films as jobs
from tessera.plans import films as plan
from tessera.plans import rentals

from .sqlcheck import assert_same

CASES = [
    ("films_per_category", plan.FILMS_PER_CATEGORY_SQL, True),
    ("top_actors_by_rental_duration", plan.TOP_ACTORS_BY_RENTAL_DURATION_SQL, True),
    ("top_actors_by_rentals", plan.TOP_ACTORS_BY_RENTALS_SQL, True),
    ("top_category_by_rental_rate", plan.TOP_CATEGORY_BY_RENTAL_RATE_SQL, True),
    ("top_category_by_payments", plan.TOP_CATEGORY_BY_PAYMENTS_SQL, True),
    ("films_not_in_inventory", plan.FILMS_NOT_IN_INVENTORY_SQL, True),
    ("top_actors_in_category", plan.TOP_ACTORS_IN_CATEGORY_SQL, True),
    ("top_actors_in_category_dense", plan.TOP_ACTORS_IN_CATEGORY_DENSE_SQL, True),
    ("city_customer_activity", plan.CITY_CUSTOMER_ACTIVITY_SQL, True),
    ("customer_rental_time", plan.CUSTOMER_RENTAL_TIME_SQL, False),
    ("city_rental_time", plan.CITY_RENTAL_TIME_SQL, False),
    ("city_rental_time_all", plan.CITY_RENTAL_TIME_ALL_SQL, False),
    ("top_category_by_city_group", plan.TOP_CATEGORY_BY_CITY_GROUP_SQL, False),
    ("rating_category_store_grid", plan.RATING_CATEGORY_STORE_GRID_SQL, False),
    ("film_feature_distance", plan.FILM_FEATURE_DISTANCE_SQL, False),
    ("overdue_rentals", plan.OVERDUE_RENTALS_SQL, False),
    ("rental_fact_build", rentals.RENTAL_FACTS_SQL, False),
    ("film_sold_out_time", rentals.FILM_SOLD_OUT_TIME_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_film_query_matches_sql(spark, request, folder, name, sql, ordered):
    tables_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same(df, tables_dir, sql, ordered=ordered)


def test_city_group_winner_ignores_unknown_categories(spark):
    import datetime as dt
    # made-up store rows for the test: the busiest film has no known category
    category = spark.createDataFrame([(1, "Known")], "category_id long, name string")
    film = spark.createDataFrame([(10, 1), (11, 99), (12, None)], "film_id long, category_id long")
    inventory = spark.createDataFrame([(100, 10), (101, 11), (102, 12)], "inventory_id long, film_id long")
    customers = spark.createDataFrame([(7, "a-town")], "customer_id long, city string")
    t0 = dt.datetime(2021, 1, 1)
    rental = spark.createDataFrame(
        [(7, 100, t0, t0 + dt.timedelta(hours=1)), (7, 101, t0, t0 + dt.timedelta(days=9)),
         (7, 102, t0, t0 + dt.timedelta(days=8))],
        "customer_id long, inventory_id long, rental_date timestamp_ntz, return_date timestamp_ntz")
    got = sorted(tuple(r) for r in plan.top_category_by_city_group(
        rental, customers, inventory, film, category).collect())
    assert got == [("a_start", 1, "Known", 3600), ("has_hyphen", 1, "Known", 3600)]


def test_every_rental_lands_in_one_table(spark, odd, workdir):
    facts = jobs.rental_fact_build(spark, odd, workdir + "/t")
    aside = spark.read.parquet(workdir + "/t/set_aside")
    rental = spark.read.parquet(odd + "/rental.parquet")
    both = facts.select("rental_id").unionAll(aside.select("rental_id"))
    assert both.exceptAll(rental.select("rental_id")).count() == 0 and both.count() == rental.count()
    assert aside.columns == [*rental.columns, "missing"]


def test_sold_out_time_over_months_and_overlaps(spark):
    import datetime as dt
    # made-up rentals for the test: copy 1 overlaps itself and runs over a month's end,
    # copy 2 leaves when copy 1 is back, copy 3 is never rented, copy 9 is unknown
    inventory = spark.createDataFrame([(1, 5, 1), (2, 5, 1), (3, 6, 1), (4, 7, 1)],
                                      "inventory_id long, film_id long, store_id long")
    day = lambda m, d, h=0: dt.datetime(2021, m, d, h)
    rental = spark.createDataFrame(
        [(1, day(1, 30), day(2, 2)), (1, day(2, 1), day(2, 3)), (2, day(2, 3), day(2, 5)),
         (2, day(1, 31), day(2, 1)), (4, day(2, 4), None), (9, day(1, 1), day(2, 5, 1)), (4, day(2, 2), day(2, 1))],
        "inventory_id long, rental_date timestamp_ntz, return_date timestamp_ntz")
    got = sorted(tuple(r) for r in rentals.film_sold_out_time(inventory, rental).collect())
    assert got == [(1, 5, 2, 2, 86400), (1, 6, 1, 0, 0), (1, 7, 1, 1, 90000)]
