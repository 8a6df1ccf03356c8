import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.jobs import census as jobs
from tessera.jobs import numeric as numeric_jobs
from tessera.operators.arrays import diagonal_product
from tessera.plans import census as plan
from tessera.plans import numeric as numeric_plan

from .sqlcheck import assert_same

CASES = [
    ("census_sex_counts", plan.SEX_COUNTS_SQL, True),
    ("census_mean_age", plan.MEAN_AGE_SQL, False),
    ("census_country_share", plan.COUNTRY_SHARE_SQL, False),
    ("census_age_by_salary", plan.AGE_BY_SALARY_SQL, False),
    ("census_high_earners_educated", plan.HIGH_EARNERS_EDUCATED_SQL, False),
    ("census_age_describe_by_race", plan.AGE_DESCRIBE_BY_RACE_SQL, False),
    ("census_age_describe_by_sex", plan.AGE_DESCRIBE_BY_SEX_SQL, False),
    ("census_max_age_by_race", plan.MAX_AGE_BY_RACE_SQL, False),
    ("census_marital_earnings", plan.MARITAL_EARNINGS_SQL, False),
    ("census_max_hours", plan.MAX_HOURS_SQL, False),
    ("census_hours_by_country", plan.HOURS_BY_COUNTRY_SQL, False),
    ("census_age_groups", plan.AGE_GROUPS_SQL, False),
    ("census_high_earners_by_age_group", plan.HIGH_EARNERS_BY_AGE_GROUP_SQL, False),
    ("census_top_age_group", plan.TOP_AGE_GROUP_SQL, False),
    ("census_occupation_counts", plan.OCCUPATION_COUNTS_SQL, False),
    ("census_filter_occupations", plan.FILTER_OCCUPATIONS_SQL, False),
]

NUMERIC = [
    ("distribution_profile", numeric_plan.DISTRIBUTION_PROFILE_SQL),
    ("first_percentile_above", numeric_plan.FIRST_PERCENTILE_ABOVE_SQL),
    ("negate_between", numeric_plan.NEGATE_BETWEEN_SQL),
    ("replace_max", numeric_plan.REPLACE_MAX_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_census_query_matches_sql(spark, request, folder, name, sql, ordered):
    tables_dir = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, tables_dir), tables_dir, sql, ordered=ordered)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", NUMERIC, ids=[c[0] for c in NUMERIC])
def test_numeric_query_matches_sql(spark, request, folder, name, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same(getattr(numeric_jobs, name)(spark, tables_dir), tables_dir, sql)


def test_first_percentile_worked_example(spark):
    df = spark.createDataFrame([(v,) for v in [10, 20, 30, 40, 50]], "x long")
    row = numeric_plan.first_percentile_above(df, "x", 25).collect()[0]
    assert row.percentile == 38 and row.value == pytest.approx(25.2)


def test_first_percentile_none_above(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3]], "x long")
    row = numeric_plan.first_percentile_above(df, "x", 25).collect()[0]
    assert row.percentile is None and row.value is None


def test_profile_of_numbers_worked_out_by_hand(spark):
    rows = [(float(v),) for v in [40, 80, 80, 80, 80, 100, 100, 100, 120, 120]]
    df = spark.createDataFrame(rows, "x double")
    p = numeric_plan.distribution_profile(df, "x", 60).collect()[0]
    assert (p.n, p.mean, p.median, p.percent_above) == (10, 90, 90, pytest.approx(90))
    assert p.std_pop == pytest.approx(500 ** 0.5)
    assert numeric_plan.first_percentile_above(df, "x", 60).collect()[0].percentile == 6


def _numpy_diag(rows):
    m = np.array(rows, dtype=object)
    k = min(m.shape)
    prod = 1
    for i in range(k):
        v = m[i, i]
        if v is not None and v != 0:
            prod *= int(v)
    return prod


def test_diagonal_product_worked_example(spark):
    rows = [[7, 1, 5], [8, 0, 6], [9, 2, -2], [1, 1, 1]]
    df = spark.createDataFrame([(0, i, *r) for i, r in enumerate(rows)], "g int, i int, a long, b long, c long")
    out = diagonal_product(df, ["g"], ["i"], ["a", "b", "c"]).collect()[0]
    assert int(out.diagonal_product) == -14 and out.rows == 4 and out.columns == 3


def test_diagonal_product_against_brute_force(spark):
    rng = np.random.default_rng(7)
    data, expected = [], {}
    for g in range(6):
        nrows = int(rng.integers(1, 7))
        rows = rng.integers(-3, 4, size=(nrows, 4)).tolist()
        if g == 5:
            rows[0][0] = None  # a null element on the diagonal is skipped
        expected[g] = _numpy_diag(rows)
        data += [(g, i, *r) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, "g int, i int, a long, b long, c long, d long")
    got = {r.g: int(r.diagonal_product)
           for r in diagonal_product(df, ["g"], ["i"], ["a", "b", "c", "d"]).collect()}
    assert got == expected


def test_census_diagonal_product_runs(spark, sf001):
    out = jobs.diagonal_product(spark, sf001)
    assert out.count() == out.select("race").distinct().count() > 0
    assert out.where(F.col("diagonal_product").isNull()).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_optional_sex_filters(spark, request, folder):
    from tessera.sources.tables import read_table
    from .sqlcheck import duck
    tables_dir = request.getfixturevalue(folder)
    census = read_table(spark, tables_dir, "census")
    got = {r.marital_group: (r.people, r.high_earners)
           for r in plan.marital_earnings(census, sex="Male").collect()}
    rows = duck(tables_dir, """
        select g, (count(*))::bigint, (count(*) filter (where salary = '>50K'))::bigint from (
          select case when contains(marital_status, 'Married') then 'married' else 'unmarried' end g,
                 salary from census where marital_status is not null and sex = 'Male') group by g""")
    want = {g: (people, high) for g, people, high in rows}
    for g in ("married", "unmarried"):
        assert got[g] == want.get(g, (0, 0))
    oldest = plan.max_age_by_race(census, "White", sex="Female").collect()
    want_age = duck(tables_dir, "select max(age) from census where race = 'White' and sex = 'Female'")[0][0]
    assert (oldest[0].max_age if oldest else None) == want_age


def test_income_model_is_the_optimum(spark, sf001):
    import numpy as np

    from tessera.plans.income_model import CATEGORIES, NUMBERS, PENALTY
    odds = {(r.feature, r.value): r.odds for r in jobs.census_income_model(spark, sf001).collect()}
    rows = spark.read.parquet(sf001 + "/census.parquet").toPandas().dropna(subset=[*NUMBERS, *CATEGORIES])
    rows = rows[rows.salary.isin([">50K", "<=50K"])]
    columns = {(c, ""): (rows[c] - rows[c].mean()) / rows[c].std() for c in NUMBERS}
    columns |= {(c, v): rows[c] == v for c in CATEGORIES for v in rows[c].unique()}
    assert set(odds) == {*columns, ("intercept", "")}
    x = np.array([np.asarray(v, float) for v in columns.values()]).T
    w = np.log([odds[key] for key in columns])
    miss = 1 / (1 + np.exp(-(x @ w + np.log(odds["intercept", ""])))) - (rows.salary == ">50K")
    # At the minimum every slope is zero.
    assert np.abs(x.T @ miss / len(rows) + 2 * PENALTY * w).max() < 1e-5 and abs(miss.mean()) < 1e-5


def test_income_model_needs_two_classes(spark, sf001):
    from tessera.plans.income_model import income_model
    assert income_model(spark.read.parquet(sf001 + "/census.parquet").where("salary = '>50K'")).count() == 0
