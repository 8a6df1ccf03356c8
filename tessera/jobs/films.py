"""Film rental store jobs over the stored tables in ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import films as plan
from tessera.plans import rentals as rentals_plan
from tessera.plans import revenue, suggestions
from tessera.session import materialize, scratch_dir
from tessera.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def films_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.films_per_category(_t(spark, tables_dir, "category"), _t(spark, tables_dir, "film"))


def top_actors_by_rental_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.top_actors_by_rental_duration(
        _t(spark, tables_dir, "actor"), _t(spark, tables_dir, "film_actor"),
        _t(spark, tables_dir, "film"))


def top_actors_by_rentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.top_actors_by_rentals(
        _t(spark, tables_dir, "actor"), _t(spark, tables_dir, "film_actor"),
        _t(spark, tables_dir, "film"), _t(spark, tables_dir, "inventory"),
        _t(spark, tables_dir, "rental"))


def top_category_by_rental_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.top_category_by_rental_rate(_t(spark, tables_dir, "category"),
                                            _t(spark, tables_dir, "film"))


def top_category_by_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.top_category_by_payments(
        _t(spark, tables_dir, "category"), _t(spark, tables_dir, "film"),
        _t(spark, tables_dir, "inventory"), _t(spark, tables_dir, "rental"))


def films_not_in_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.films_not_in_inventory(_t(spark, tables_dir, "film"),
                                       _t(spark, tables_dir, "inventory"))


def top_actors_in_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.top_actors_in_category(
        _t(spark, tables_dir, "actor"), _t(spark, tables_dir, "film_actor"),
        _t(spark, tables_dir, "film"), _t(spark, tables_dir, "category"))


def top_actors_in_category_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.top_actors_in_category(
        _t(spark, tables_dir, "actor"), _t(spark, tables_dir, "film_actor"),
        _t(spark, tables_dir, "film"), _t(spark, tables_dir, "category"), dense=True)


def city_customer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.city_customer_activity(_t(spark, tables_dir, "store_customer"))


def customer_rental_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.customer_rental_time(_t(spark, tables_dir, "rental"))


def city_rental_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.city_rental_time(_t(spark, tables_dir, "rental"),
                                 _t(spark, tables_dir, "store_customer"))


def city_rental_time_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.city_rental_time_all(_t(spark, tables_dir, "rental"),
                                     _t(spark, tables_dir, "store_customer"))


def top_category_by_city_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.top_category_by_city_group(
        _t(spark, tables_dir, "rental"), _t(spark, tables_dir, "store_customer"),
        _t(spark, tables_dir, "inventory"), _t(spark, tables_dir, "film"),
        _t(spark, tables_dir, "category"))


def rating_category_store_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.rating_category_store_grid(
        _t(spark, tables_dir, "category"), _t(spark, tables_dir, "film"),
        _t(spark, tables_dir, "inventory"), _t(spark, tables_dir, "rental"))


def film_feature_distance(spark: SparkSession, tables_dir: str, probes: int = 20) -> DataFrame:
    """Distances to the ``probes`` films with the smallest ids."""
    film = _t(spark, tables_dir, "film")
    probe_ids = [row.film_id for row in film.select("film_id").orderBy(F.asc("film_id")).limit(probes).collect()]
    return plan.film_feature_distance(film, probe_ids)


def overdue_rentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.overdue_rentals(_t(spark, tables_dir, "rental"), _t(spark, tables_dir, "inventory"),
                                _t(spark, tables_dir, "film"))


def rental_fact_build(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write ``facts`` (rentals with film, category, store and city) and ``set_aside`` (rentals
    with a broken link, and which one) under ``target``; returns the facts."""
    target = target or scratch_dir(spark, "rental-facts")
    rental = _t(spark, tables_dir, "rental")
    # Both tables come from one pass over the joins.
    linked = materialize(rentals_plan.link_rentals(
        rental, _t(spark, tables_dir, "inventory"), _t(spark, tables_dir, "film"),
        _t(spark, tables_dir, "category"), _t(spark, tables_dir, "store_customer")))
    linked.where("missing is null").select(rentals_plan.FACT_COLUMNS).write.parquet(f"{target}/facts")
    linked.where("missing is not null").select(*rental.columns, "missing").write.parquet(f"{target}/set_aside")
    return spark.read.parquet(f"{target}/facts")


def film_sold_out_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rentals_plan.film_sold_out_time(_t(spark, tables_dir, "inventory"), _t(spark, tables_dir, "rental"))


def customer_rental_sprees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rentals_plan.customer_rental_sprees(_t(spark, tables_dir, "rental"))


def films_rented_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suggestions.films_rented_together(_t(spark, tables_dir, "rental"), _t(spark, tables_dir, "inventory"))


def nearest_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suggestions.nearest_films(_t(spark, tables_dir, "film"))


def actor_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances from the actor with the largest id."""
    return suggestions.actor_distance(_t(spark, tables_dir, "actor"), _t(spark, tables_dir, "film_actor"), _t(spark, tables_dir, "film"))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.customer_retention(_t(spark, tables_dir, "rental"))


def store_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.store_revenue_report(*[_t(spark, tables_dir, name) for name in ("rental", "inventory", "film", "category")])
