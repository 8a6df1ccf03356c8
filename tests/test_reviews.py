import random

import pytest
from pyspark.sql import functions as F

from tessera.jobs import reviews as jobs
from tessera.operators import sequences
from tessera.plans import reviews as plan

from .sqlcheck import assert_same, duck

CASES = [
    ("short_reviews", plan.SHORT_REVIEWS_SQL),
    ("average_thumbs_by_day", plan.AVERAGE_THUMBS_BY_DAY_SQL),
    ("average_thumbs_by_exact_time", plan.AVERAGE_THUMBS_BY_EXACT_TIME_SQL),
    ("review_text_lengths", plan.REVIEW_TEXT_LENGTHS_SQL),
    ("review_dedup", plan.REVIEW_DEDUP_SQL),
    ("thumbs_max_after_zero", plan.THUMBS_MAX_AFTER_ZERO_SQL),
    ("score_run_lengths", plan.SCORE_RUN_LENGTHS_SQL),
    ("score_frequencies", plan.SCORE_FREQUENCIES_SQL),
    ("thumbs_percentiles_by_app", plan.THUMBS_PERCENTILES_BY_APP_SQL),
    ("review_latest_scrape", plan.LATEST_SCRAPE_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_review_query_matches_sql(spark, request, folder, name, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cleaned_reviews_match_sql_and_are_ordered(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    cleaned = jobs._cleaned(spark, tables_dir, ordered=True)
    assert_same(cleaned, tables_dir, plan.CLEANED_REVIEWS_SQL)
    ats = [r.at for r in cleaned.select("at").collect()]
    assert ats == sorted(ats)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_top_reviews(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = [tuple(r) for r in jobs.top_reviews(spark, tables_dir).collect()]
    want = duck(tables_dir, f"""
        select review_id, app_id, content, score, thumbs_up_count, "at"
        from ({plan.CLEANED_REVIEWS_SQL}) c
        order by thumbs_up_count desc nulls last, review_id limit 5""")
    assert [(r[0], r[4]) for r in got] == [(r[0], r[4]) for r in want]


def test_cleaning_steps_on_odd_rows(spark):
    # made-up reviews for the test: emoji with joiner, Cyrillic, '#', a null content, 'NA'
    rows = [
        ("r1", "a", None, None, "Hi 👩‍💻 #great-app!", 5, 3, None, "2020-01-02 00:00:00", None, None),
        ("r2", "a", None, None, None, 1, 0, None, "2020-01-01 00:00:00", None, None),
        ("r3", "a", None, None, "Привет, мир?", 2, None, None, "2019-05-05 10:00:00", None, None),
        ("r4", "a", None, None, "NA", 3, 1, None, None, None, None),
        (None,) * 11,
    ]
    df = spark.createDataFrame(rows, plan.REVIEW_SCHEMA)
    out = plan.clean_reviews(df).collect()
    assert [r.review_id for r in out] == ["r4", "r3", "r2", "r1"]
    by_id = {r.review_id: r for r in out}
    assert by_id["r1"].content == "Hi  greatapp!"
    assert by_id["r2"].content == "" and by_id["r2"].user_name == "-"
    assert by_id["r3"].content == "Привет, мир?"
    assert by_id["r4"].at == "-" and by_id["r4"].content == "NA"
    assert by_id["r3"].thumbs_up_count is None
    short = plan.short_reviews(plan.clean_reviews(df), 5).collect()
    assert sorted(r.review_id for r in short) == ["r2", "r4"]


def _brute_runs(values):
    runs = []
    for v in values:
        if runs and runs[-1][0] == v:
            runs[-1][1] += 1
        else:
            runs.append([v, 1])
    return runs


def _brute_after_zero(values):
    c = [b for a, b in zip(values, values[1:]) if a == 0]
    return max(c) if c else None


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_sequence_operators_against_brute_force(spark, parts):
    rng = random.Random(parts)
    data, seqs = [], {}
    for g in ["hot", "b", "c", "d"]:
        n = 400 if g == "hot" else rng.randint(1, 12)
        vals = [rng.choice([0, 0, 1, 2, 2, 3]) for _ in range(n)]
        if g == "d":
            vals = [5] * n  # one long run, no zero
        seqs[g] = vals
        data += [(g, i, v) for i, v in enumerate(vals)]
    rng.shuffle(data)
    df = spark.createDataFrame(data, "g string, pos long, v long")
    rle = sequences.run_length_encode(df, ["g"], ["pos"], "v", parts).collect()
    got = {}
    for r in sorted(rle, key=lambda r: (r.g, r.run)):
        got.setdefault(r.g, []).append([r.v, r.length])
    assert got == {g: _brute_runs(v) for g, v in seqs.items()}
    for g in got:
        runs = sorted((r.run for r in rle if r.g == g))
        assert runs == list(range(1, len(runs) + 1))
    maz = {r.g: r.max_after_zero
           for r in sequences.max_after_zero(df, ["g"], ["pos"], "v", parts).collect()}
    assert maz == {g: _brute_after_zero(v) for g, v in seqs.items()}


def test_worked_sequence_examples(spark):
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate([0, 4, 9, 0, 8, 0])],
                               "g int, pos int, v long")
    assert sequences.max_after_zero(df, ["g"], ["pos"], "v", 4).collect()[0].max_after_zero == 8
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate([7, 7, 4, 4, 4, 4, 1])],
                               "g int, pos int, v long")
    runs = sorted(sequences.run_length_encode(df, ["g"], ["pos"], "v", 3).collect(),
                  key=lambda r: r.run)
    assert [(r.v, r.length) for r in runs] == [(7, 2), (4, 4), (1, 1)]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate([1, 1, 2, 1])],
                               "g int, pos int, v long")
    runs = sorted(sequences.run_length_encode(df, ["g"], ["pos"], "v", 2).collect(),
                  key=lambda r: r.run)
    assert [(r.v, r.length) for r in runs] == [(1, 2), (2, 1), (1, 1)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_percentiles_within_rank_bounds(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    approx = {r.app_id: r for r in jobs.approx_thumbs_percentiles_by_app(spark, tables_dir).collect()}
    values = {}
    for app, v in duck(tables_dir, "select app_id, thumbs_up_count from app_reviews "
                                   "where app_id is not null and thumbs_up_count is not null"):
        values.setdefault(app, []).append(v)
    assert set(approx) == set(values)
    for app, vals in values.items():
        n = len(vals)
        row = approx[app]
        assert row.n == n
        for q, got in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert got in vals
            le = sum(1 for v in vals if v <= got)
            lt = sum(1 for v in vals if v < got)
            assert le >= q * n - 0.01 * n and lt <= q * n + 0.01 * n


def test_exact_copies_are_split_across_segments(spark):
    rows = [("hot", 5, 1)] * 300 + [("hot", 6, 0), ("hot", 7, 4), ("cold", 1, 0), ("cold", 2, 9)]
    df = spark.createDataFrame(rows, "g string, pos long, v long").repartition(4)
    segs = sequences.segment(df, ["g"], ["pos"], "v", 8)
    assert segs.where("g = 'hot' and pos = 5").select("_seg").distinct().count() > 1
    runs = sorted((r.g, r.run, r.v, r.length) for r in
                  sequences.run_length_encode(df, ["g"], ["pos"], "v", 8).collect())
    assert runs == [("cold", 1, 0, 1), ("cold", 2, 9, 1),
                    ("hot", 1, 1, 300), ("hot", 2, 0, 1), ("hot", 3, 4, 1)]
    maz = {r.g: r.max_after_zero for r in sequences.max_after_zero(df, ["g"], ["pos"], "v", 8).collect()}
    assert maz == {"hot": 4, "cold": 9}


def test_review_load_appends_each_run(spark, sf001, workdir):
    from tessera.sources.tables import read_table
    reviews = read_table(spark, sf001, "app_reviews")
    (reviews.repartition(3).write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(workdir + "/csv"))
    first = jobs.load_reviews(spark, workdir + "/csv", workdir + "/coll", load_id="one")
    ats = [r.at for r in first.select("at").collect()]
    assert ats == sorted(ats)
    cleaned = plan.clean_reviews(reviews, ordered=False)
    assert first.exceptAll(cleaned).count() == 0 and cleaned.exceptAll(first).count() == 0
    jobs.load_reviews(spark, workdir + "/csv", workdir + "/coll", load_id="two")
    coll = spark.read.json(workdir + "/coll")
    assert sorted(r.load for r in coll.select("load").distinct().collect()) == ["one", "two"]
    assert coll.count() == 2 * cleaned.count()


def test_review_load_of_one_large_file(spark, sf001, workdir, cut_files):
    from tessera.sources.tables import read_table
    reviews = read_table(spark, sf001, "app_reviews").limit(1000).coalesce(1).cache()
    (reviews.write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(workdir + "/csv"))
    assert jobs.read_reviews_csv(spark, workdir + "/csv").select(F.spark_partition_id()).distinct().count() > 1
    loaded, want = jobs.load_reviews(spark, workdir + "/csv", workdir + "/coll"), plan.clean_reviews(reviews, ordered=False)
    assert loaded.exceptAll(want).isEmpty() and want.exceptAll(loaded).isEmpty()


def test_runs_are_consistent_without_exchange_reuse(spark):
    rng = random.Random(11)
    seqs = {g: [rng.choice([0, 1, 1, 2]) for _ in range(150)] for g in ("a", "b")}
    rows = [(g, i, v) for g, vals in seqs.items() for i, v in enumerate(vals)]
    rows += [("a", 5, seqs["a"][5])] * 40  # copies tied on the whole order key
    df = spark.createDataFrame(rows, "g string, pos long, v long").repartition(7, "v")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = sorted((r.g, r.run, r.v, r.length) for r in
                     sequences.run_length_encode(df, ["g"], ["pos"], "v", 6).collect())
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
    seqs["a"] = seqs["a"][:6] + [seqs["a"][5]] * 40 + seqs["a"][6:]
    want = []
    for g, vals in seqs.items():
        for i, (v, n) in enumerate(_brute_runs(vals), start=1):
            want.append((g, i, v, n))
    assert got == sorted(want)
