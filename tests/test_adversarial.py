"""Every film and dorm query against its SQL on tables with injected odd rows.

The injected rows are made up for the test: dangling references, null and
repeated keys, null or empty cities, returns before rentals, duplicate links.
"""

import datetime as dt
import os
from decimal import Decimal
import shutil

import pytest
from pyspark.sql import functions as F

from tessera.jobs import films as film_jobs
from tessera.jobs import rooms as room_jobs
from tessera.plans import films as film_plan
from tessera.plans import rooms as room_plan
from tessera.sources.tables import read_table

from .sqlcheck import assert_same

T0 = dt.datetime(2022, 3, 1, 10, 0, 0)


def _extend(spark, base, name, rows, folder):
    df = read_table(spark, base, name)
    extra = spark.createDataFrame(rows, df.schema) if rows else None
    out = df.unionByName(extra) if extra is not None else df
    out.write.parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def adversarial(spark, tmp_path_factory):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    folder = str(tmp_path_factory.mktemp("adversarial"))
    film = read_table(spark, base, "film").first()
    row = film.asDict()
    films = [
        {**row, "film_id": 9_000_001, "title": "Orphan category", "category_id": 99},
        {**row, "film_id": 9_000_002, "title": "No category", "category_id": None, "length": None},
        {**row, "film_id": 9_000_003, "title": "Children extra", "category_id": 3},
    ]
    _extend(spark, base, "film", [tuple(f.values()) for f in films], folder)
    _extend(spark, base, "category", [], folder)
    _extend(spark, base, "actor", [(8_000_001, "Solo", "Actor", T0)], folder)
    _extend(spark, base, "film_actor", [
        (8_000_001, 9_000_003, T0), (8_000_001, 9_000_003, T0),   # a repeated link
        (8_000_001, 9_000_001, T0), (7_777_777, 9_000_003, T0),   # unknown actor
        (8_000_001, 1_234_567_890, T0)], folder)                   # unknown film
    _extend(spark, base, "inventory", [
        (6_000_001, 9_000_001, 1, T0), (6_000_002, 9_000_002, 2, T0),
        (6_000_003, 9_000_003, 1, T0), (6_000_004, 4_444_444_444, 1, T0)], folder)
    cust = read_table(spark, base, "store_customer").first().asDict()
    customers = [
        {**cust, "customer_id": 5_000_001, "city": None},
        {**cust, "customer_id": 5_000_002, "city": ""},
        {**cust, "customer_id": 5_000_003, "city": "a-both", "active": 0},
        {**cust, "customer_id": 5_000_004, "city": "Abc", "active": 2},
    ]
    _extend(spark, base, "store_customer", [tuple(c.values()) for c in customers], folder)
    h = dt.timedelta(hours=1)
    _extend(spark, base, "rental", [
        (4_000_001, T0, 6_000_001, 5_000_003, T0 + 5 * h, 1, None, T0),
        (4_000_002, T0, 6_000_002, 5_000_003, None, 1, Decimal("1.5"), T0),
        (4_000_003, T0, 6_000_003, 5_000_003, T0 - h, 1, Decimal("2.25"), T0),       # returned early
        (4_000_004, T0, 6_000_004, 5_000_001, T0 + h, 1, Decimal("3.0"), T0),        # copy of no film
        (4_000_005, T0, 6_999_999, 5_000_002, T0 + h, 1, Decimal("4.0"), T0),        # unknown copy
        (4_000_006, T0, 6_000_003, 5_999_999, T0 + 2 * h, 1, Decimal("5.0"), T0),    # unknown customer
    ], folder)
    _extend(spark, base, "rooms", [(3_000_001, None), (3_000_001, "Annex B"), (3_000_002, "Annex C"),
                                   (3_000_002, "Annex C")], folder)
    _extend(spark, base, "students", [
        (2_000_001, "x", 3_000_001, "f", dt.datetime(2000, 2, 29, 8)),
        (2_000_002, "y", 3_000_001, "M", dt.datetime(1999, 12, 31, 23, 59)),
        (2_000_003, "z", 3_000_001, "F", None),
        (2_000_004, "w", 3_000_002, None, dt.datetime(2001, 7, 31)),
        (2_000_005, "v", 9_999_999, "M", dt.datetime(2002, 1, 1)),
        (2_000_005, "v", None, "M", dt.datetime(2002, 1, 1))], folder)
    yield folder
    shutil.rmtree(folder, ignore_errors=True)


FILM_CASES = [
    ("films_per_category", film_plan.FILMS_PER_CATEGORY_SQL, True),
    ("top_actors_by_rental_duration", film_plan.TOP_ACTORS_BY_RENTAL_DURATION_SQL, True),
    ("top_actors_by_rentals", film_plan.TOP_ACTORS_BY_RENTALS_SQL, True),
    ("top_category_by_rental_rate", film_plan.TOP_CATEGORY_BY_RENTAL_RATE_SQL, True),
    ("top_category_by_payments", film_plan.TOP_CATEGORY_BY_PAYMENTS_SQL, True),
    ("films_not_in_inventory", film_plan.FILMS_NOT_IN_INVENTORY_SQL, True),
    ("top_actors_in_category", film_plan.TOP_ACTORS_IN_CATEGORY_SQL, True),
    ("top_actors_in_category_dense", film_plan.TOP_ACTORS_IN_CATEGORY_DENSE_SQL, True),
    ("city_customer_activity", film_plan.CITY_CUSTOMER_ACTIVITY_SQL, True),
    ("customer_rental_time", film_plan.CUSTOMER_RENTAL_TIME_SQL, False),
    ("city_rental_time", film_plan.CITY_RENTAL_TIME_SQL, False),
    ("city_rental_time_all", film_plan.CITY_RENTAL_TIME_ALL_SQL, False),
    ("top_category_by_city_group", film_plan.TOP_CATEGORY_BY_CITY_GROUP_SQL, False),
    ("rating_category_store_grid", film_plan.RATING_CATEGORY_STORE_GRID_SQL, False),
    ("film_feature_distance", film_plan.FILM_FEATURE_DISTANCE_SQL, False),
    ("overdue_rentals", film_plan.OVERDUE_RENTALS_SQL, False),
]

ROOM_CASES = [
    ("room_occupancy", room_plan.ROOM_OCCUPANCY_SQL, False),
    ("youngest_rooms", room_plan.YOUNGEST_ROOMS_SQL, True),
    ("widest_age_gap_rooms", room_plan.WIDEST_AGE_GAP_ROOMS_SQL, True),
    ("mixed_sex_rooms", room_plan.MIXED_SEX_ROOMS_SQL, False),
    ("student_ages", room_plan.STUDENT_AGES_SQL, False),
    ("room_constraint_check", room_plan.ROOM_CONSTRAINT_CHECK_SQL, False),
    ("room_report_json_export", room_plan.ROOM_REPORT_JSON_EXPORT_SQL, False),
    ("room_cascade_delete", room_plan.ROOM_CASCADE_DELETE_SQL, False),
    ("room_report_xml_export", room_plan.MIXED_SEX_ROOMS_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", FILM_CASES, ids=[c[0] for c in FILM_CASES])
def test_film_queries_on_odd_rows(spark, adversarial, name, sql, ordered):
    assert_same(getattr(film_jobs, name)(spark, adversarial), adversarial, sql, ordered=ordered)


@pytest.mark.parametrize("name,sql,ordered", ROOM_CASES, ids=[c[0] for c in ROOM_CASES])
def test_room_queries_on_odd_rows(spark, adversarial, name, sql, ordered):
    assert_same(getattr(room_jobs, name)(spark, adversarial), adversarial, sql, ordered=ordered)


@pytest.fixture(scope="module")
def adversarial_more(spark, tmp_path_factory):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    folder = str(tmp_path_factory.mktemp("adversarial_more"))
    hot = "com.example.hot"
    reviews = [
        ("gp:1", hot, "u", None, "ok", 5, 0, None, "2021-01-01 00:00:00", None, None),
        ("gp:1", hot, "u", None, "ok", 4, 0, None, "2021-01-01 00:00:00", None, None),  # tie, other score
        (None, hot, "u", None, "🙂🙂", 3, 7, None, "2021-01-01 00:00:00", None, None),
        ("gp:2", hot, "u", None, "", 3, 0, None, "2021-01-02 00:00:00", None, None),
        ("gp:3", hot, "u", None, "x", 3, 9, None, "not a time", None, None),
        ("gp:4", hot, "u", None, "Ünïcödé", 1, None, None, "2021-01-03 00:00:00", None, None),
        ("gp:5", "solo", None, None, None, None, 0, None, "2020-05-05 05:05:05", None, None),
        (None,) * 11, (None,) * 11,
    ]
    _extend(spark, base, "app_reviews", reviews, folder)
    c = read_table(spark, base, "census").first().asDict()
    census = []
    for age in (1, 35, 36, 70, 71, 100, 101, None):
        census.append({**c, "age": age, "salary": ">50K"})
    census.append({**c, "age": 50, "salary": None, "hours_per_week": None})
    census.append({**c, "occupation": None, "native_country": "?", "sex": "male"})
    _extend(spark, base, "census", [tuple(r.values()) for r in census], folder)
    lrow = read_table(spark, base, "app_listings").first().asDict()
    listings = [
        {**lrow, "_id": "ffffffffffffffffffffff01", "languages": None},
        {**lrow, "_id": "ffffffffffffffffffffff02", "languages": " , ,"},
        {**lrow, "_id": "ffffffffffffffffffffff03", "languages": "EN,EN, FR ",
         "total_average_rating": 4.0, "average_rating_for_version": 4.0},
        {**lrow, "_id": "ffffffffffffffffffffff0a", "ios_app_id": None},
    ]
    _extend(spark, base, "app_listings", [tuple(r.values()) for r in listings], folder)
    yield folder
    shutil.rmtree(folder, ignore_errors=True)


def _more_cases():
    from tessera.plans import census as census_plan
    from tessera.plans import listings as listing_plan
    from tessera.plans import reviews as review_plan
    from tessera.jobs import census as census_jobs
    from tessera.jobs import listings as listing_jobs
    from tessera.jobs import reviews as review_jobs
    cases = [(review_jobs, n, getattr(review_plan, s)) for n, s in [
        ("short_reviews", "SHORT_REVIEWS_SQL"), ("average_thumbs_by_day", "AVERAGE_THUMBS_BY_DAY_SQL"),
        ("average_thumbs_by_exact_time", "AVERAGE_THUMBS_BY_EXACT_TIME_SQL"),
        ("review_text_lengths", "REVIEW_TEXT_LENGTHS_SQL"), ("review_dedup", "REVIEW_DEDUP_SQL"),
        ("thumbs_max_after_zero", "THUMBS_MAX_AFTER_ZERO_SQL"),
        ("score_run_lengths", "SCORE_RUN_LENGTHS_SQL"), ("score_frequencies", "SCORE_FREQUENCIES_SQL"),
        ("thumbs_percentiles_by_app", "THUMBS_PERCENTILES_BY_APP_SQL"),
        ("review_latest_scrape", "LATEST_SCRAPE_SQL")]]
    cases += [(census_jobs, n, getattr(census_plan, s)) for n, s in [
        ("census_sex_counts", "SEX_COUNTS_SQL"), ("census_age_groups", "AGE_GROUPS_SQL"),
        ("census_high_earners_by_age_group", "HIGH_EARNERS_BY_AGE_GROUP_SQL"),
        ("census_top_age_group", "TOP_AGE_GROUP_SQL"), ("census_max_hours", "MAX_HOURS_SQL"),
        ("census_hours_by_country", "HOURS_BY_COUNTRY_SQL"),
        ("census_filter_occupations", "FILTER_OCCUPATIONS_SQL"),
        ("census_age_describe_by_sex", "AGE_DESCRIBE_BY_SEX_SQL"),
        ("census_age_describe_by_race", "AGE_DESCRIBE_BY_RACE_SQL"),
        ("census_marital_earnings", "MARITAL_EARNINGS_SQL")]]
    cases += [(listing_jobs, n, getattr(listing_plan, s)) for n, s in [
        ("listings_rating_changed", "RATING_CHANGED_SQL"),
        ("listings_sharing_language_with_all", "SHARING_LANGUAGE_WITH_ALL_SQL"),
        ("listing_current_per_app", "CURRENT_LISTING_PER_APP_SQL")]]
    return cases


MORE = _more_cases()


@pytest.mark.parametrize("mod,name,sql", MORE, ids=[c[1] for c in MORE])
def test_more_queries_on_odd_rows(spark, adversarial_more, mod, name, sql):
    assert_same(getattr(mod, name)(spark, adversarial_more), adversarial_more, sql)
