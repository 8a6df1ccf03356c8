"""Income census analyses: one person per row, no key column.

Repeated rows are real observations and are always counted. Group keys that are
null are dropped, like a data frame ``groupby`` would. Fixed label sets (the
marital groups and age groups) are built as small literal frames and
left-joined to the counts, so empty groups still show up as zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import cleaning, stats
from tessera.operators.arrays import diagonal_product

HIGH_SALARY = ">50K"

# Age group labels and their right-closed bounds: (1, 35], (35, 70], (70, 100].
AGE_GROUP_EDGES = [1, 35, 70, 100]
AGE_GROUP_LABELS = ["young", "adult", "retiree"]

# Integer columns of the census table, in table order.
INTEGER_COLUMNS = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss",
                   "hours_per_week"]

CENSUS_COLUMNS = ["age", "workclass", "fnlwgt", "education", "education_num",
                  "marital_status", "occupation", "relationship", "race", "sex",
                  "capital_gain", "capital_loss", "hours_per_week", "native_country",
                  "salary"]


def _is_high() -> F.Column:
    return F.coalesce(F.col("salary") == F.lit(HIGH_SALARY), F.lit(False))


def sex_counts(census: DataFrame) -> DataFrame:
    return (stats.value_counts(census, ["sex"]).withColumnRenamed("count", "people")
            .orderBy(F.desc("people"), F.asc("sex")))


SEX_COUNTS_SQL = """
select sex, count(*)::bigint as people from census where sex is not null
group by sex order by people desc, sex
"""


def mean_age(census: DataFrame, sex: str = "Male") -> DataFrame:
    return census.where(F.col("sex") == F.lit(sex)).agg(F.avg("age").alias("mean_age"))


MEAN_AGE_SQL = "select avg(age) as mean_age from census where sex = 'Male'"


def country_share(census: DataFrame, country: str = "United-States") -> DataFrame:
    present = F.col("native_country").isNotNull()
    return census.agg(
        stats.share_where(F.col("native_country") == F.lit(country), present).alias("share"))


COUNTRY_SHARE_SQL = """
select (count(*) filter (where native_country = 'United-States'))::double
       / nullif(count(native_country), 0) as share from census
"""


def age_by_salary(census: DataFrame) -> DataFrame:
    return (census.where(F.col("salary").isNotNull()).groupBy("salary")
            .agg(F.avg("age").alias("mean_age"), F.stddev_samp("age").alias("std_age")))


AGE_BY_SALARY_SQL = """
select salary, avg(age) as mean_age, stddev_samp(age) as std_age
from census where salary is not null group by salary
"""


def high_earners_educated(census: DataFrame, min_level: int = 11) -> DataFrame:
    high = census.where(F.col("salary") == F.lit(HIGH_SALARY))
    ok = F.coalesce(F.col("education_num") >= F.lit(min_level), F.lit(True))
    return (stats.all_satisfy(high, ok)
            .select(F.col("all_ok").alias("all_educated"), "violators"))


HIGH_EARNERS_EDUCATED_SQL = """
select count(*) filter (where education_num < 11) = 0 as all_educated,
       count(*) filter (where education_num < 11)::bigint as violators
from census where salary = '>50K'
"""


def age_describe(census: DataFrame, by: str) -> DataFrame:
    return stats.group_describe(census, by, "age")


def _describe_sql(by: str) -> str:
    return f"""
select {by}, count(age)::bigint as age_count, avg(age) as mean, stddev_samp(age) as std,
       min(age) as min, quantile_cont(age, 0.25) as p25, quantile_cont(age, 0.5) as p50,
       quantile_cont(age, 0.75) as p75, max(age) as max
from census where {by} is not null group by {by}
"""


AGE_DESCRIBE_BY_RACE_SQL = _describe_sql("race")
AGE_DESCRIBE_BY_SEX_SQL = _describe_sql("sex")


def max_age_by_race(census: DataFrame, race: str = "Asian-Pac-Islander",
                    sex: str | None = None) -> DataFrame:
    rows = census.where(F.col("race") == F.lit(race))
    if sex is not None:
        rows = rows.where(F.col("sex") == F.lit(sex))
    return (rows.agg(F.max("age").alias("max_age"))
            .where(F.col("max_age").isNotNull())
            .select(F.lit(race).alias("race"), "max_age"))


MAX_AGE_BY_RACE_SQL = """
select 'Asian-Pac-Islander' as race, max(age) as max_age from census
where race = 'Asian-Pac-Islander' having max(age) is not null
"""


def marital_earnings(census: DataFrame, sex: str | None = None) -> DataFrame:
    spark = census.sparkSession
    rows = census.where(F.col("marital_status").isNotNull())
    if sex is not None:
        rows = rows.where(F.col("sex") == F.lit(sex))
    group = F.when(F.col("marital_status").contains("Married"), F.lit("married")) \
        .otherwise(F.lit("unmarried"))
    counts = (rows.groupBy(group.alias("marital_group"))
              .agg(F.count(F.lit(1)).alias("people"), F.count_if(_is_high()).alias("high")))
    labels = spark.createDataFrame([("married",), ("unmarried",)], "marital_group string")
    return (labels.join(counts, "marital_group", "left")
            .select("marital_group",
                    F.coalesce("people", F.lit(0)).cast("bigint").alias("people"),
                    F.coalesce("high", F.lit(0)).cast("bigint").alias("high_earners"))
            .withColumn("share", F.try_divide(F.col("high_earners").cast("double"),
                                              F.col("people"))))


MARITAL_EARNINGS_SQL = """
with l as (select unnest(['married', 'unmarried']) as marital_group),
c as (
  select case when contains(marital_status, 'Married') then 'married' else 'unmarried' end as g,
         count(*) as people, count(*) filter (where salary = '>50K') as high
  from census where marital_status is not null group by g)
select l.marital_group, coalesce(c.people, 0)::bigint as people,
       coalesce(c.high, 0)::bigint as high_earners,
       coalesce(c.high, 0)::double / nullif(coalesce(c.people, 0), 0) as share
from l left join c on l.marital_group = c.g
"""


def max_hours(census: DataFrame) -> DataFrame:
    """The longest week, its workers and their percent of high earners.

    Rows are first counted per distinct hours value (at most a few hundred), so
    the maximum and its counts come from a tiny aggregate, not a second pass.
    """
    spark = census.sparkSession
    per_hours = (census.where(F.col("hours_per_week").isNotNull())
                 .groupBy("hours_per_week")
                 .agg(F.count(F.lit(1)).alias("workers"), F.count_if(_is_high()).alias("high")))
    top = (per_hours.orderBy(F.desc("hours_per_week")).limit(1)
           .withColumn("_k", F.lit(1)))
    one = spark.range(1).select(F.lit(1).alias("_k"))
    return (one.join(top, "_k", "left")
            .select(F.col("hours_per_week").alias("max_hours"),
                    F.coalesce("workers", F.lit(0)).cast("bigint").alias("workers"),
                    F.try_divide(100.0 * F.col("high"), F.col("workers")).alias("percent_high")))


MAX_HOURS_SQL = """
with m as (select max(hours_per_week) as mh from census)
select m.mh as max_hours,
       (select count(*) from census where hours_per_week = m.mh)::bigint as workers,
       100.0 * (select count(*) from census where hours_per_week = m.mh and salary = '>50K')
       / nullif((select count(*) from census where hours_per_week = m.mh), 0) as percent_high
from m
"""


def hours_by_country(census: DataFrame) -> DataFrame:
    return (census.where(F.col("native_country").isNotNull())
            .groupBy("native_country", _is_high().alias("is_high"))
            .agg(F.avg("hours_per_week").alias("mean_hours")))


HOURS_BY_COUNTRY_SQL = """
select native_country, coalesce(salary = '>50K', false) as is_high,
       avg(hours_per_week) as mean_hours
from census where native_country is not null group by all
"""


def age_group(col: F.Column) -> F.Column:
    return cleaning.bin_column(col, AGE_GROUP_EDGES, AGE_GROUP_LABELS)


def age_groups(census: DataFrame) -> DataFrame:
    return census.select(*CENSUS_COLUMNS, age_group(F.col("age")).alias("age_group"))


AGE_GROUPS_SQL = """
select *, case when age > 1 and age <= 35 then 'young' when age > 35 and age <= 70 then 'adult'
               when age > 70 and age <= 100 then 'retiree' end as age_group
from census
"""


def high_earners_by_age_group(census: DataFrame) -> DataFrame:
    spark = census.sparkSession
    counts = (census.where(F.col("salary") == F.lit(HIGH_SALARY))
              .groupBy(age_group(F.col("age")).alias("age_group"))
              .agg(F.count(F.lit(1)).alias("n")))
    labels = spark.createDataFrame([(g,) for g in AGE_GROUP_LABELS], "age_group string")
    return (labels.join(counts, "age_group", "left")
            .select("age_group", F.coalesce("n", F.lit(0)).cast("bigint").alias("high_earners")))


HIGH_EARNERS_BY_AGE_GROUP_SQL = """
with l as (select unnest(['young', 'adult', 'retiree']) as age_group),
c as (select case when age > 1 and age <= 35 then 'young' when age > 35 and age <= 70 then 'adult'
                  when age > 70 and age <= 100 then 'retiree' end as g, count(*) as n
      from census where salary = '>50K' group by g)
select l.age_group, coalesce(c.n, 0)::bigint as high_earners from l left join c on l.age_group = c.g
"""


def top_age_group(census: DataFrame) -> DataFrame:
    return cleaning.rows_at_max(high_earners_by_age_group(census), "high_earners")


TOP_AGE_GROUP_SQL = """
with t as (""" + HIGH_EARNERS_BY_AGE_GROUP_SQL + """)
select * from t where high_earners = (select max(high_earners) from t)
"""


def occupation_counts(census: DataFrame) -> DataFrame:
    return stats.value_counts(census, ["occupation"]).withColumnRenamed("count", "people")


OCCUPATION_COUNTS_SQL = """
select occupation, count(*)::bigint as people from census
where occupation is not null group by occupation
"""


def filter_occupations(census: DataFrame, max_age: float = 40, min_hours: float = 5) -> DataFrame:
    passes = (F.col("mean_age") <= F.lit(max_age)) & (F.col("min_hours") > F.lit(min_hours))
    return cleaning.filter_groups(census, "occupation", passes,
                                  F.avg("age").alias("mean_age"),
                                  F.min("hours_per_week").alias("min_hours"))


FILTER_OCCUPATIONS_SQL = """
select * from census where occupation in (
  select occupation from census where occupation is not null group by occupation
  having avg(age) <= 40 and min(hours_per_week) > 5)
"""


def census_diagonal_product(census: DataFrame, by: str = "race") -> DataFrame:
    """Each race's records as an integer matrix over the six integer columns.

    Matrix rows are the race's records ordered by their integer columns (nulls
    last); the result is the product of that matrix's non-zero diagonal.
    """
    order = [F.col(c).asc_nulls_last() for c in INTEGER_COLUMNS]
    return diagonal_product(census.where(F.col(by).isNotNull()), [by], order, INTEGER_COLUMNS)


def population_estimate(census: DataFrame) -> DataFrame:
    """People and high earners in the population, for each sex, race and education and all subtotals.

    A record stands for ``fnlwgt`` people. Subtotals have null in the columns they sum
    over. Records without a weight or salary are left out.
    """
    known = census.where("fnlwgt is not null and salary is not null")
    people, rich = F.sum("fnlwgt"), F.sum(F.when(_is_high(), F.col("fnlwgt")).otherwise(0))
    return known.cube("sex", "race", "education").agg(
        F.count(F.lit(1)).alias("records"), people.alias("people"), rich.alias("high_earners"), F.try_divide(rich, people).alias("share"))


POPULATION_ESTIMATE_SQL = """
select sex, race, education, count(*)::bigint as records, sum(fnlwgt)::bigint as people,
       coalesce(sum(fnlwgt) filter (where salary = '>50K'), 0)::bigint as high_earners,
       coalesce(sum(fnlwgt) filter (where salary = '>50K'), 0) / nullif(sum(fnlwgt), 0) as share
from census where fnlwgt is not null and salary is not null group by cube (sex, race, education)
"""
