import datetime as dt
import itertools
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.dates import age_in_days, calendar_age, day_start
from tessera.functions.text import strip_symbols, utf16_units, code_points
from tessera.operators import cleaning, stats
from tessera.operators.arrays import cartesian_product, drop_constant_rows, multiset_difference


def test_calendar_age_borrows_a_month(spark):
    df = spark.createDataFrame([(dt.datetime(2000, 2, 29, 13, 5),), (dt.datetime(2001, 7, 31),),
                                (dt.datetime(2022, 7, 28),)], "b timestamp_ntz")
    m, d = calendar_age(F.col("b"), dt.date(2022, 7, 28))
    rows = df.select(m.alias("m"), d.alias("d"), age_in_days(m, d).alias("a")).collect()
    # 2000-02-29 -> 2022-07-28: 268 months, day 28 < 29 borrows Feb 2000 (29 days)
    assert (rows[0].m, rows[0].d) == (12 * 22 + 5 - 1, 28 - 29 + 29)
    assert (rows[1].m, rows[1].d) == (12 * 21 + 0 - 1, 28 - 31 + 31)
    assert (rows[2].m, rows[2].d, rows[2].a) == (0, 0, 0)


def test_day_start_and_unreadable(spark):
    df = spark.createDataFrame([("2021-03-04 05:06:07",), ("garbage",), (None,)], "t string")
    got = [r.d for r in df.select(day_start("t").alias("d")).collect()]
    assert got == [dt.datetime(2021, 3, 4), None, None]


def test_strip_symbols_and_lengths(spark):
    # made-up review texts for the test
    texts = ["Hi 👍🏽 there!", "café-au-lait #1", "a b\tc\x85", "x́y", "😀"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select(strip_symbols("t").alias("s"), code_points("t").alias("c"),
                    utf16_units("t").alias("u")).collect()
    assert [r.s for r in out] == ["Hi  there!", "caféaulait 1", "a b\tc\x85", "xy", ""]
    assert [r.c for r in out] == [len(t) for t in texts]
    assert [r.u for r in out] == [len(t.encode("utf-16-le")) // 2 for t in texts]


def test_bin_column_right_closed(spark):
    df = spark.createDataFrame([(a,) for a in [None, 0, 1, 2, 35, 36, 70, 71, 100, 101]], "a long")
    lab = cleaning.bin_column(F.col("a"), [1, 35, 70, 100], ["young", "adult", "retiree"])
    got = [r.g for r in df.select(lab.alias("g")).collect()]
    assert got == [None, None, None, "young", "young", "adult", "adult", "retiree", "retiree", None]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(-5, 5), min_size=0, max_size=30), st.integers(1, 6),
       st.booleans())
def test_top_k_with_ties_against_brute_force(spark, values, k, dense):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    got = sorted(r.id for r in stats.top_k_with_ties(df, "v", k, dense).collect())
    if dense:
        keep = set(sorted(set(values), reverse=True)[:k])
        want = sorted(i for i, v in enumerate(values) if v in keep)
    else:
        want = sorted(i for i, v in enumerate(values)
                      if sum(1 for w in values if w > v) < k)
    assert got == want


def test_rows_at_max_and_replace_max(spark):
    df = spark.createDataFrame([(1, 5), (2, 7), (3, 7), (4, None)], "id long, x long")
    assert sorted(r.id for r in cleaning.rows_at_max(df, "x").collect()) == [2, 3]
    got = {r.id: r.adjusted for r in cleaning.replace_max(df, "x", 0).collect()}
    assert got == {1: 5, 2: 0, 3: 0, 4: None}


def test_cartesian_product_order(spark):
    vecs = [spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "pos long, v long")
            for vals in ([9, 3], [5, 5, 8], [0, 1])]
    rows = sorted(cartesian_product(*vecs).collect(), key=lambda r: r.idx)
    assert [(r.c0, r.c1, r.c2) for r in rows] == list(itertools.product([9, 3], [5, 5, 8], [0, 1]))
    assert [r.idx for r in rows] == list(range(12))


def test_drop_constant_rows(spark):
    df = spark.createDataFrame([([5, 8],), ([6, 6, 6, 6],), ([0],)], "v array<long>")
    assert [r.v for r in drop_constant_rows(df, "v").collect()] == [[5, 8]]


def test_multiset_difference(spark):
    a = spark.createDataFrame([(0, 7), (0, 7), (0, 3), (1, None)], "g long, x long")
    b = spark.createDataFrame([(0, 7), (0, 3), (0, 7), (1, None), (1, None)], "g long, x long")
    got = {r.g: (r.rows_a, r.rows_b, r.equal) for r in multiset_difference(a, b, ["g"]).collect()}
    assert got == {0: (3, 3, True), 1: (1, 2, False)}


def test_python_and_spark_agree_on_symbol_class_for_common_text(spark):
    # made-up mixed-script text for the test
    text = "Ünïcödé – текст, 中文! ok? #tag @user 12.5% ™ _under_"
    pattern = re.compile(r"[^\w\s.,?!]")
    want = pattern.sub("", text)
    got = spark.createDataFrame([(text,)], "t string").select(strip_symbols("t").alias("s")).first().s
    assert got == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(0, 99))),
                min_size=1, max_size=40))
def test_group_describe_against_pandas(spark, rows):
    import numpy as np
    import pandas as pd
    df = spark.createDataFrame(rows, "g string, x long")
    got = {r.g: r for r in stats.group_describe(df, "g", "x").collect()}
    pdf = pd.DataFrame(rows, columns=["g", "x"]).dropna(subset=["g"])
    assert set(got) == set(pdf["g"])
    for g, part in pdf.groupby("g"):
        vals = part["x"].dropna().astype(float).to_numpy()
        r = got[g]
        assert r.x_count == len(vals)
        if len(vals):
            assert r.mean == pytest.approx(vals.mean())
            assert r.p25 == pytest.approx(np.percentile(vals, 25))
            assert r.p50 == pytest.approx(np.percentile(vals, 50))
            assert r.p75 == pytest.approx(np.percentile(vals, 75))
            assert (r.min, r.max) == (vals.min(), vals.max())
            if len(vals) > 1:
                assert r.std == pytest.approx(vals.std(ddof=1))
            else:
                assert r.std is None
        else:
            assert r.mean is None and r.p50 is None


def test_pairwise_distance_against_numpy(spark):
    import numpy as np
    from tessera.functions.vectors import euclidean_distance
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(7, 4)), rng.normal(size=(3, 4))
    xs = spark.createDataFrame([(i, [float(v) for v in r]) for i, r in enumerate(x)], "i int, a array<double>")
    ys = spark.createDataFrame([(j, [float(v) for v in r]) for j, r in enumerate(y)], "j int, b array<double>")
    got = {(r.i, r.j): r.d for r in xs.crossJoin(ys).select(
        "i", "j", euclidean_distance(F.col("a"), F.col("b")).alias("d")).collect()}
    want = np.sqrt(((x[:, None, :] - y[None, :, :]) ** 2).sum(-1))
    for (i, j), d in got.items():
        assert d == pytest.approx(want[i, j]) and d >= 0


def test_shuffle_partitions_for():
    from tessera.session import shuffle_partitions_for
    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(100 * 1024 ** 4) == 409600
    assert shuffle_partitions_for(256 * 1024 ** 2 + 1) == 8
    assert shuffle_partitions_for(10 * 256 * 1024 ** 2 + 1, minimum=1) == 11


def _py_calendar_age(birth: dt.date, as_of: dt.date) -> tuple[int, int]:
    import calendar
    borrow = 1 if as_of.day < birth.day else 0
    months = 12 * (as_of.year - birth.year) + (as_of.month - birth.month) - borrow
    days = as_of.day - birth.day + borrow * calendar.monthrange(birth.year, birth.month)[1]
    return months, days


@settings(max_examples=10, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1960, 1, 1), max_value=dt.date(2022, 7, 28)),
                min_size=1, max_size=30),
       st.sampled_from([dt.date(2022, 7, 28), dt.date(2024, 2, 29), dt.date(2023, 3, 1)]))
def test_calendar_age_against_python(spark, births, as_of):
    births = births + [dt.date(2000, 2, 29), dt.date(2001, 1, 31)]
    df = spark.createDataFrame([(dt.datetime.combine(b, dt.time(23, 59)),) for b in births],
                               "b timestamp_ntz")
    m, d = calendar_age(F.col("b"), as_of)
    got = [(r.m, r.d) for r in df.select(m.alias("m"), d.alias("d")).collect()]
    assert got == [_py_calendar_age(b, as_of) for b in births]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.one_of(st.none(), st.integers(0, 3))), max_size=25),
       st.lists(st.tuples(st.integers(0, 2), st.one_of(st.none(), st.integers(0, 3))), max_size=25))
def test_multiset_difference_against_counter(spark, a_rows, b_rows):
    from collections import Counter
    schema = "g long, x long"
    a = spark.createDataFrame(a_rows, schema)
    b = spark.createDataFrame(b_rows, schema)
    got = {r.g: (r.rows_a, r.rows_b, r.equal) for r in multiset_difference(a, b, ["g"]).collect()}
    want = {}
    for g in {r[0] for r in a_rows} | {r[0] for r in b_rows}:
        ca = Counter(r for r in a_rows if r[0] == g)
        cb = Counter(r for r in b_rows if r[0] == g)
        want[g] = (sum(ca.values()), sum(cb.values()), ca == cb)
    assert got == want


@pytest.mark.parametrize("parts", [1, 5])
def test_exact_quantiles_by_rank_against_numpy(spark, parts):
    import numpy as np
    rng = np.random.default_rng(parts)
    data = [("hot", float(v)) for v in rng.normal(size=3000).round(3)]
    data += [("dup", 1.0)] * 50 + [("dup", 2.0)] * 3 + [("one", 7.0)]
    data += [("nulls", None), ("nulls", 4.0)]
    df = spark.createDataFrame(data, "g string, x double")
    qs = [0.0, 0.25, 0.5, 0.9, 0.99, 1.0]
    got = {(r.g, r.q): (r.n, r.value) for r in stats.exact_quantiles_by_rank(df, ["g"], "x", qs, parts).collect()}
    for g in ("hot", "dup", "one", "nulls"):
        vals = np.array([v for k, v in data if k == g and v is not None])
        for q in qs:
            n, v = got[(g, q)]
            assert n == len(vals) and v == pytest.approx(np.quantile(vals, q))
