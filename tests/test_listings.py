import pytest
from pyspark.sql import functions as F

from tessera.jobs import listings as jobs
from tessera.plans import listings as plan
from tessera.sources.tables import read_table
from tessera.sources.generations import current_generation
from tessera.streaming.incremental import promote_increment

from .sqlcheck import assert_same, duck, norm_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", [
    ("listings_rating_changed", plan.RATING_CHANGED_SQL),
    ("listings_sharing_language_with_all", plan.SHARING_LANGUAGE_WITH_ALL_SQL),
    ("listing_json_lines", "select * from app_listings"),
    ("listing_current_per_app", plan.CURRENT_LISTING_PER_APP_SQL),
], ids=["rating_changed", "sharing_language", "json_lines", "current_per_app"])
def test_listing_query_matches_sql(spark, request, folder, name, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, tables_dir), tables_dir, sql)


def test_json_lines_round_trip_is_exact(spark, sf001, workdir):
    src = read_table(spark, sf001, "app_listings")
    back = plan.json_lines_round_trip(src, workdir + "/j")
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_language_division_small_cases(spark):
    # made-up listings for the test
    rows = [("1", "d", "EN, FR"), ("2", "d", "DE"), ("3", "x", "EN,DE"), ("4", "x", "FR"),
            ("5", "x", None), ("6", "x", " , "), ("7", "d", "")]
    df = spark.createDataFrame(rows, "_id string, developer_name string, languages string")
    dev = spark.createDataFrame([("d",)], "developer_name string")
    assert [r._id for r in plan.sharing_language_with_all(df, dev).collect()] == ["3"]
    nobody = spark.createDataFrame([("zz",)], "developer_name string")
    assert plan.sharing_language_with_all(df, nobody).count() == 7


def test_promotion_is_exactly_once_across_restarts(spark, sf001, workdir):
    listings = plan.typed_listings(read_table(spark, sf001, "app_listings"))
    first = listings.where(F.col("IOS_APP_ID") % 2 == 0)
    second = listings.where(F.col("IOS_APP_ID") % 2 != 0)
    src, dst, ck = workdir + "/src", workdir + "/dst", workdir + "/ck"
    first.write.parquet(src)
    for _ in range(2):
        promote_increment(spark, src, dst, ck, plan.LISTING_SCHEMA)
    assert spark.read.schema(plan.LISTING_SCHEMA).parquet(dst).count() == first.count()
    second.write.mode("append").parquet(src)
    promote_increment(spark, src, dst, ck, plan.LISTING_SCHEMA)
    promote_increment(spark, src, dst, ck, plan.LISTING_SCHEMA)
    out = spark.read.schema(plan.LISTING_SCHEMA).parquet(dst)
    assert out.exceptAll(listings).count() == 0 and listings.exceptAll(out).count() == 0


def test_tiered_ingest_reset_replaces_everything(spark, sf001, workdir):
    listings = read_table(spark, sf001, "app_listings")
    a = listings.where(F.col("ios_app_id") % 3 == 0)
    b = listings.where(F.col("ios_app_id") % 3 != 0)
    root = workdir + "/tiers"
    paths = []
    for i, part in enumerate((a, b)):
        p = f"{workdir}/csv{i}"
        (part.repartition(1).write.option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(p))
        paths.append(p)
    for _ in range(2):  # the same file again adds nothing
        assert plan.tiered_ingest(spark, paths[0], root, reset=False).count() == a.count()
    gen1 = current_generation(spark, root)
    with pytest.raises(Exception):
        plan.tiered_ingest(spark, workdir + "/missing", root, reset=True)
    assert current_generation(spark, root) == gen1
    m = plan.tiered_ingest(spark, paths[1], root, reset=False)
    assert m.count() == listings.count()
    m = plan.tiered_ingest(spark, None, root, reset=False)
    assert m.count() == listings.count()
    for tier in plan.TIERS:
        assert plan.read_tier(spark, root, tier).count() == listings.count()
    m = plan.tiered_ingest(spark, paths[1], root, reset=True)
    assert current_generation(spark, root) != gen1
    assert m.count() == b.count()
    for tier in plan.TIERS:
        assert plan.read_tier(spark, root, tier).count() == b.count()


def test_bitmap_division_against_brute_force(spark):
    import random
    from tessera.plans.listings import _meets_all_sets
    rng = random.Random(5)
    codes = ["EN", "FR", "DE", "ES", "IT", "JA", "ZH"]
    a = {tuple(sorted(rng.sample(codes, rng.randint(1, 4)))) for _ in range(60)}
    b = {tuple(sorted(rng.sample(codes, rng.randint(1, 3)))) for _ in range(25)}
    a_df = spark.createDataFrame([(list(x),) for x in a], "_a array<string>").repartition(3)
    b_df = spark.createDataFrame([(i, list(x)) for i, x in enumerate(sorted(b), 1)], "_bid long, _b array<string>")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = {tuple(r._a) for r in _meets_all_sets(a_df, b_df).collect()}
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
    want = {x for x in a if all(set(x) & set(y) for y in b)}
    assert got == want


def _csv(df, path):
    (df.repartition(2).write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def test_tiered_ingest_of_one_large_file(spark, sf001, workdir, cut_files):
    listings = read_table(spark, sf001, "app_listings")
    path = _csv(listings.coalesce(1), workdir + "/large")
    assert plan.read_listing_csv(spark, path).select(F.spark_partition_id()).distinct().count() > 2
    master, want = plan.tiered_ingest(spark, path, workdir + "/tiers"), plan.typed_listings(listings)
    assert master.exceptAll(want).isEmpty() and want.exceptAll(master).isEmpty()


def test_large_files_arrive_one_after_another(spark, sf001, workdir, cut_files):
    listings = read_table(spark, sf001, "app_listings")
    odd, root = F.col("ios_app_id") % 2 == 1, workdir + "/tiers"
    for name, rows in (("a", listings.where(odd)), ("b", listings.where(~odd))):
        path = _csv(rows.coalesce(1), f"{workdir}/{name}")
        assert plan.read_listing_csv(spark, path).select(F.spark_partition_id()).distinct().count() > 2
        master = plan.tiered_ingest(spark, path, root, reset=False)
    want = plan.typed_listings(listings.where(odd | ~odd))
    assert master.exceptAll(want).isEmpty() and want.exceptAll(master).isEmpty()


def test_tiered_ingest_resumes_after_a_stop(spark, sf001, workdir):
    from tessera.streaming.incremental import bulk_append
    listings = read_table(spark, sf001, "app_listings")
    a = listings.where(F.col("ios_app_id") % 2 == 0)
    b = listings.where(F.col("ios_app_id") % 2 != 0)
    root = workdir + "/tiers"
    plan.tiered_ingest(spark, _csv(a, workdir + "/a"), root, reset=False)
    gen = current_generation(spark, root)
    # a run stopped right after appending its file to raw
    bulk_append(plan.read_listing_csv(spark, _csv(b, workdir + "/b")), f"{gen}/raw",
                plan.LISTING_SCHEMA)
    # ... and its restart stopped after the stage hop
    promote_increment(spark, f"{gen}/raw", f"{gen}/stage", f"{gen}/_checkpoints/stage",
                      plan.LISTING_SCHEMA, plan.LISTING_COLUMNS)
    master = plan.tiered_ingest(spark, None, root, reset=False)
    want = plan.typed_listings(listings)
    assert master.exceptAll(want).count() == 0 and want.exceptAll(master).count() == 0
    again = plan.tiered_ingest(spark, None, root, reset=False)
    assert again.count() == listings.count()
    for tier in plan.TIERS:
        t = plan.read_tier(spark, root, tier)
        assert t.exceptAll(want).count() == 0 and want.exceptAll(t).count() == 0


def test_listing_csv_upper_cases_and_nulls_tokens(spark, workdir):
    import os
    cols = [c.lower() for c in plan.LISTING_COLUMNS]
    # made-up listing rows for the test; the second holds missing-value tokens
    row1 = ["abc1", "123456789012", "My, App", "Dev", "1.5E9", "https://x", "", "4+", "4.5",
            "1000", "4.25", "12", "2020-01-01T00:00:00Z", "2021-01-01T00:00:00Z", "0.99",
            "Games", "['Games', 'Music']", "EN, FR", '"quoted"\nline']
    row2 = ["abc2", "7", "NA", "N/A", "NaN", "u", "null", "", "", "", "", "", "", "", "", "",
            "", "", ""]
    def esc(v):
        return '"' + v.replace('"', '""') + '"' if any(ch in v for ch in ',"\n') else v
    os.makedirs(workdir + "/l")
    with open(workdir + "/l/a.csv", "w", encoding="utf-8") as f:
        f.write(",".join(cols) + "\n")
        for r in (row1, row2):
            f.write(",".join(esc(v) for v in r) + "\n")
    rows = {r["_ID"]: r for r in plan.read_listing_csv(spark, workdir + "/l").collect()}
    a, b = rows["abc1"], rows["abc2"]
    assert str(a["IOS_APP_ID"]) == "123456789012" and a["DEVELOPER_IOS_ID"] == 1.5e9
    assert a["TITLE"] == "My, App" and a["DESCRIPTION"] == '"quoted"\nline'
    assert a["SELLER_OFFICIAL_WEBSITE"] is None and a["NUMBER_OF_RATINGS_FOR_VERSION"] == 12
    assert b["TITLE"] is None and b["DEVELOPER_NAME"] is None and b["DEVELOPER_IOS_ID"] is None
    assert b["AGE_RATING"] is None and b["IOS_STORE_URL"] == "u"


def test_continuous_promotion_picks_up_later_appends(spark, sf001, workdir):
    from tessera.streaming.incremental import promote_continuously
    listings = plan.typed_listings(read_table(spark, sf001, "app_listings"))
    src, dst, ck = workdir + "/src", workdir + "/dst", workdir + "/ck"
    listings.where(F.col("IOS_APP_ID") % 2 == 0).write.parquet(src)
    q = promote_continuously(spark, src, dst, ck, plan.LISTING_SCHEMA, every="1 second")
    try:
        q.processAllAvailable()
        listings.where(F.col("IOS_APP_ID") % 2 != 0).write.mode("append").parquet(src)
        q.processAllAvailable()
    finally:
        q.stop()
    out = spark.read.schema(plan.LISTING_SCHEMA).parquet(dst)
    assert out.exceptAll(listings).count() == 0 and listings.exceptAll(out).count() == 0
