"""Census jobs over the stored ``census`` table, and the census CSV reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.plans import census as plan
from tessera.plans.income_model import income_model
from tessera.sources.delimited import read_csv_typed
from tessera.sources.tables import read_table

_INTEGERS = set(plan.INTEGER_COLUMNS)

CENSUS_SCHEMA = StructType([
    StructField(c, LongType() if c in _INTEGERS else StringType()) for c in plan.CENSUS_COLUMNS])


def read_census_csv(spark: SparkSession, path: str) -> DataFrame:
    """Census CSV with hyphenated header names and missing-value tokens, typed."""
    return read_csv_typed(spark, path, CENSUS_SCHEMA, rename=lambda c: c.replace("-", "_"))


def _census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "census")


def census_sex_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.sex_counts(_census(spark, tables_dir))


def census_mean_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.mean_age(_census(spark, tables_dir), "Male")


def census_country_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.country_share(_census(spark, tables_dir), "United-States")


def census_age_by_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.age_by_salary(_census(spark, tables_dir))


def census_high_earners_educated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.high_earners_educated(_census(spark, tables_dir), 11)


def census_age_describe_by_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.age_describe(_census(spark, tables_dir), "race")


def census_age_describe_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.age_describe(_census(spark, tables_dir), "sex")


def census_max_age_by_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.max_age_by_race(_census(spark, tables_dir), "Asian-Pac-Islander")


def census_marital_earnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.marital_earnings(_census(spark, tables_dir))


def census_max_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.max_hours(_census(spark, tables_dir))


def census_hours_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.hours_by_country(_census(spark, tables_dir))


def census_age_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.age_groups(_census(spark, tables_dir))


def census_high_earners_by_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.high_earners_by_age_group(_census(spark, tables_dir))


def census_top_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.top_age_group(_census(spark, tables_dir))


def census_occupation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.occupation_counts(_census(spark, tables_dir))


def census_filter_occupations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.filter_occupations(_census(spark, tables_dir), 40, 5)


def diagonal_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.census_diagonal_product(_census(spark, tables_dir), "race")


def census_income_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return income_model(_census(spark, tables_dir))


def census_population_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.population_estimate(_census(spark, tables_dir))
