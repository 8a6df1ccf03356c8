"""Monthly revenue, retention, complaint words and weighted census figures."""

import datetime as dt

import pytest

from tests.sqlcheck import assert_same
from tessera.jobs import census, films, reviews
from tessera.plans import census as census_plan
from tessera.plans import revenue
from tessera.plans import reviews as review_plan


@pytest.mark.parametrize("job, sql", [
    (films.customer_retention, revenue.CUSTOMER_RETENTION_SQL),
    (films.store_revenue_report, revenue.STORE_REVENUE_REPORT_SQL),
    (reviews.review_complaint_words, review_plan.COMPLAINT_WORDS_SQL),
    (census.census_population_estimate, census_plan.POPULATION_ESTIMATE_SQL)])
def test_jobs_match_sql(spark, sf001, odd, job, sql):
    for tables in (sf001, odd):
        assert_same(job(spark, tables), tables, sql)


def test_months_without_rentals_are_kept(spark):
    day = lambda year, month: dt.datetime(year, month, 15)
    rental = spark.createDataFrame([(1, 10, day(2023, 1), 2.0), (1, 10, day(2024, 1), 3.0), (2, 99, day(2023, 3), None)],
                                   "customer_id bigint, inventory_id bigint, rental_date timestamp_ntz, amount double")
    rental = rental.withColumn("amount", rental.amount.cast("decimal(5,2)"))
    inventory = spark.createDataFrame([(10, 1, 7)], "inventory_id bigint, store_id bigint, film_id bigint")
    film, category = spark.createDataFrame([(7, None)], "film_id bigint, category_id bigint"), spark.createDataFrame([(3,)], "category_id bigint")
    rows = {(row.month, row.store_id, row.category_id): (row.rentals, row.paid, row.paid_year_before)
            for row in revenue.store_revenue_report(rental, inventory, film, category).collect()}
    assert len(rows) == 3 * 13
    assert rows[dt.date(2024, 1, 1), 1, None] == (1, 3, 2) and rows[dt.date(2024, 1, 1), 1, 3] == (0, 0, 0)
    assert rows[dt.date(2023, 3, 1), None, None] == (1, 0, None) and rows[dt.date(2023, 3, 1), 1, None] == (0, 0, None)
    kept = {(row.cohort.month, row.months_later): (row.customers, row.active) for row in revenue.customer_retention(rental).collect()}
    assert len(kept) == 13 + 11 and kept[1, 12] == (1, 1) and kept[1, 5] == (1, 0) and kept[3, 0] == (1, 1)
    assert revenue.customer_retention(rental.limit(0)).count() == revenue.store_revenue_report(rental.limit(0), inventory, film, category).count() == 0
