"""Profiles and element-wise rewrites of one numeric column.

Applied by the jobs to film lengths and rental durations; every function takes
the frame and the column name, so any numeric column works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import cleaning, stats


def distribution_profile(df: DataFrame, col: str, threshold: float = 60) -> DataFrame:
    return stats.distribution_profile(df, col, threshold)


DISTRIBUTION_PROFILE_SQL = """
select count(length)::bigint as n, avg(length) as mean, avg(length) - 60 as gap,
       quantile_cont(length, 0.5) as median, stddev_pop(length) as std_pop,
       100.0 * count(*) filter (where length > 60) / nullif(count(length), 0) as percent_above
from film where length is not null
"""


def first_percentile_above(df: DataFrame, col: str, threshold: float = 60) -> DataFrame:
    return stats.first_percentile_above(df, col, threshold)


# The 101 whole percentiles as fractions 0.00 .. 1.00, for the SQL statement below.
_PERCENT_FRACTIONS = ", ".join(f"{p / 100:.2f}" for p in range(101))

FIRST_PERCENTILE_ABOVE_SQL = f"""
with a as (select quantile_cont(length, [{_PERCENT_FRACTIONS}]) as qs
           from film where length is not null),
q as (select unnest(range(0, 101)) as p, unnest(qs) as v from a)
select min(p)::int as percentile, arg_min(v, p) as value from q where v > 60
"""


def negate_between(df: DataFrame, key: str, col: str, lo: float = 3, hi: float = 8) -> DataFrame:
    return df.select(key, col, cleaning.negate_between(F.col(col), lo, hi).alias("adjusted"))


NEGATE_BETWEEN_SQL = """
select film_id, rental_duration,
       case when rental_duration > 3 and rental_duration < 8 then -rental_duration
            else rental_duration end as adjusted
from film
"""


def replace_max(df: DataFrame, key: str, col: str, value=0) -> DataFrame:
    return cleaning.replace_max(df.select(key, col), col, value, out="adjusted")


REPLACE_MAX_SQL = """
select film_id, length, case when length = (select max(length) from film) then 0 else length end
       as adjusted from film
"""
