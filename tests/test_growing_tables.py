"""Tables that change over time: listing history, rating windows, keyed merges, review profiles."""

import datetime as dt
import glob
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.sqlcheck import assert_same, duck, norm_rows
from tessera.jobs import listings as listing_jobs
from tessera.jobs import reviews as review_jobs
from tessera.jobs.review_profile import add_load, read_profile
from tessera.operators.history import versions
from tessera.plans.listings import LISTING_HISTORY_SQL, current_listing_per_app
from tessera.sources import keyed_table
from tessera.sources.keyed_table import create_keyed_table, data_files, merge_changes, read_keyed_table
from tessera.sources.tables import read_table
from tessera.streaming.ratings import RATING_WINDOWS_SQL, current_windows, watch_ratings


def test_listing_history_matches_sql_and_ends_with_the_current_listing(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_same(listing_jobs.app_listing_history(spark, tables), tables, LISTING_HISTORY_SQL)
    last = listing_jobs.app_listing_history(spark, sf001).where("is_current").select("ios_app_id", F.col("last_id").alias("_id"))
    current = current_listing_per_app(read_table(spark, sf001, "app_listings")).select("ios_app_id", "_id")
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, current.collect()))


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_versions_across_ranges(spark, parts):
    draw = random.Random(parts)
    rows = [(draw.choice([1, 1, 1, 2, 3]), i, draw.choice(["a", "a", None]), draw.choice([1.0, 1.0, None])) for i in range(200)]
    expected = []
    for group in {row[0] for row in rows}:
        made, before = [], None
        for _, key, *values in sorted(row for row in rows if row[0] == group):
            changed = [name for name, old, new in zip("xy", before or values, values) if old != new]
            if before is None or changed:
                made.append([group, len(made) + 1, key, key, 0, changed])
            made[-1][3:5] = key, made[-1][4] + 1
            before = values
        expected += [(*version, version is made[-1]) for version in made]
    frame = spark.createDataFrame(rows, "g int, k int, x string, y double")
    got = [tuple(row) for row in versions(frame, "g", [F.col("k")], "k", parts).collect()]
    assert sorted(got) == sorted(expected)


def test_rating_windows_match_sql(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_same(review_jobs.app_rating_watch_stream(spark, tables), tables, RATING_WINDOWS_SQL)


def test_rating_windows_after_restarts_and_late_reviews(spark, workdir):
    # Reviews made up for the test: a re-scrape, an edited score, late rows, rows without an id.
    columns = "review_id string, app_id string, at string, score bigint"
    loads = [[("a", "x", "2024-03-05 10:00:00", 1), ("b", "x", "2024-03-06 23:59:59", 5), (None, "x", "2024-03-05 10:00:00", 2)],
             [("a", "x", "2024-03-05 10:00:00", 1), ("a", "x", "2024-03-05 10:00:00", 4), (None, "x", "2024-03-05 10:00:00", 2)],
             [("c", "x", "2019-01-01 00:00:00", 3), ("d", "y", "not a time", 3), ("e", None, "2024-03-05 10:00:00", 3)]]
    tables, store = f"{workdir}/tables", f"{workdir}/store"
    for load in [*loads, []]:
        frame = spark.createDataFrame(load, columns)
        frame.coalesce(1).write.mode("append").parquet(f"{tables}/app_reviews")
        watch_ratings(spark, f"{tables}/app_reviews", frame.schema, store).awaitTermination()
    watch_ratings(spark, f"{tables}/app_reviews", frame.schema, store).awaitTermination()
    expected = duck(tables, RATING_WINDOWS_SQL.replace("from app_reviews", f"from read_parquet('{tables}/app_reviews/*.parquet')"))
    got = current_windows(spark, store).collect()
    assert norm_rows(got) == norm_rows(expected)
    assert {row.reviews for row in got if row.window_start == dt.datetime(2024, 3, 5)} == {5}


@pytest.fixture
def table(spark, workdir):
    rows = spark.range(1000).select("id", F.concat(F.lit("n"), "id").alias("name"))
    create_keyed_table(rows, f"{workdir}/t", "id", files=8)
    return f"{workdir}/t"


def contents(spark, table):
    return {row.id: row.name for row in read_keyed_table(spark, table).collect()}


def test_merge_rewrites_only_files_with_changed_keys(spark, table):
    changes = spark.createDataFrame([("upsert", 5, None), ("delete", 6, "x"), ("upsert", 2000, "new"), ("delete", 3000, None)],
                                    "op string, id bigint, name string")
    before = data_files(spark, table)
    stamps = {file: os.stat(f"{table}/{file}").st_mtime_ns for file in before}
    expected = {**{i: f"n{i}" for i in range(1000) if i != 6}, 5: None, 2000: "new"}
    for _ in range(2):
        merge_changes(changes, table, "id")
        assert contents(spark, table) == expected
    assert len(before) > 2 and len(set(before) & set(data_files(spark, table))) == len(before) - 1
    assert stamps == {file: os.stat(f"{table}/{file}").st_mtime_ns for file in before}


@pytest.mark.parametrize("rows", [[("upsert", 5, "a"), ("delete", 5, None)], [("upsert", None, "a")], [("replace", 1, "a")], [(None, 1, "a")]])
def test_merge_refuses_unclear_changes(spark, table, rows):
    with pytest.raises(ValueError):
        merge_changes(spark.createDataFrame(rows, "op string, id bigint, name string"), table, "id")
    assert len(contents(spark, table)) == 1000 and len(glob.glob(f"{table}/versions/0*")) == 1


def test_stopped_merge_leaves_the_old_table(spark, table, monkeypatch):
    def stop(*_):
        raise KeyboardInterrupt
    changes = spark.createDataFrame([("upsert", 5, "other")], "op string, id bigint, name string")
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(keyed_table, "_publish", stop)
        merge_changes(changes, table, "id")
    assert contents(spark, table)[5] == "n5"
    merge_changes(changes, table, "id")
    assert contents(spark, table)[5] == "other"


def test_deleting_every_row_leaves_an_empty_table(spark, table):
    merge_changes(spark.range(1000).select(F.lit("delete").alias("op"), "id", F.lit("x").alias("name")), table, "id")
    assert contents(spark, table) == {}
    merge_changes(spark.createDataFrame([("upsert", 1, "back")], "op string, id bigint, name string"), table, "id")
    assert contents(spark, table) == {1: "back"}


def test_profile_after_three_loads_is_near_a_full_recount(spark, sf001, workdir):
    reviews = read_table(spark, sf001, "app_reviews")
    # Loads by time, so that they differ from each other.
    for load in (F.col("at") < "2020", (F.col("at") >= "2020") & (F.col("at") < "2023"), F.col("at").isNull() | (F.col("at") >= "2023")):
        add_load(spark, reviews.where(load), workdir)
    ids, thumbs, rows = defaultdict(set), defaultdict(list), defaultdict(int)
    for row in reviews.where("app_id is not null").select("app_id", "review_id", "thumbs_up_count").collect():
        rows[row.app_id] += 1
        ids[row.app_id] |= {row.review_id} - {None}
        thumbs[row.app_id] += [] if row.thumbs_up_count is None else [row.thumbs_up_count]
    got = {row.app_id: row for row in read_profile(spark, workdir).collect()}
    assert {app: row.scraped_rows for app, row in got.items()} == rows
    for app, row in got.items():
        assert abs(row.reviews - len(ids[app])) <= max(1, 0.05 * len(ids[app]))
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            counts, n = thumbs[app], len(thumbs[app])
            assert value in counts
            assert sum(x <= value for x in counts) >= (q - 0.02) * n and sum(x < value for x in counts) <= (q + 0.02) * n


def test_profile_of_apps_without_figures(spark, workdir):
    reviews = spark.createDataFrame([("x", None, None), (None, "a", 1)], "app_id string, review_id string, thumbs_up_count bigint")
    for _ in range(2):
        add_load(spark, reviews, workdir)
    assert [tuple(row) for row in read_profile(spark, workdir).collect()] == [("x", 2, 0, None, None)]
