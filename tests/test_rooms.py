import datetime as dt
import glob
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.jobs import rooms as jobs
from tessera.plans import rooms as plan
from tessera.sources.sinks import export_json_array
from tessera.sources.tables import read_table

from .sqlcheck import assert_same, duck, norm_rows

CASES = [
    ("room_occupancy", plan.ROOM_OCCUPANCY_SQL, False),
    ("youngest_rooms", plan.YOUNGEST_ROOMS_SQL, True),
    ("widest_age_gap_rooms", plan.WIDEST_AGE_GAP_ROOMS_SQL, True),
    ("mixed_sex_rooms", plan.MIXED_SEX_ROOMS_SQL, False),
    ("student_ages", plan.STUDENT_AGES_SQL, False),
    ("room_constraint_check", plan.ROOM_CONSTRAINT_CHECK_SQL, False),
    ("room_report_json_export", plan.ROOM_REPORT_JSON_EXPORT_SQL, False),
    ("room_cascade_delete", plan.ROOM_CASCADE_DELETE_SQL, False),
    ("room_clustered_write", "select * from students", False),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_room_query_matches_sql(spark, request, folder, name, sql, ordered):
    tables_dir = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, tables_dir), tables_dir, sql, ordered=ordered)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_xml_export_round_trips_report(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = jobs.room_report_xml_export(spark, tables_dir)
    assert_same(got, tables_dir, plan.MIXED_SEX_ROOMS_SQL)


def test_xml_export_escapes_and_omits_nulls(spark, workdir):
    # made-up room names for the test, with markup characters
    rooms = spark.createDataFrame([(1, "A & <B> ü"), (2, None)], plan.ROOMS_SCHEMA)
    students = spark.createDataFrame([(10, "s", 1, "M", None), (11, "t", 2, "F", None)],
                                     plan.STUDENTS_SCHEMA)
    out = jobs.export_report(spark, rooms, students, "occupancy", "xml", workdir + "/x")
    assert sorted(tuple(r) for r in out.collect()) == [(1, "A & <B> ü", 1), (2, None, 1)]
    text = open(glob.glob(workdir + "/x/*.xml")[0], encoding="utf-8").read()
    assert "&amp;" in text and text.count("<rooms>") == 1


def test_json_export_keeps_largest_room_id_for_shared_names(spark, workdir):
    rooms = spark.createDataFrame([(1, "Same"), (2, "Same"), (3, None)], plan.ROOMS_SCHEMA)
    students = spark.createDataFrame(
        [(10, "a", 1, "M", None), (11, "b", 2, "F", None), (12, "c", 2, "F", None),
         (13, "d", 3, "M", None)], plan.STUDENTS_SCHEMA)
    out = jobs.export_report(spark, rooms, students, "occupancy", "json", workdir + "/j")
    assert sorted(tuple(r) for r in out.collect()) == [("Same", "2"), ("null", "1")]
    import json
    text = "".join(open(f).read() for f in glob.glob(workdir + "/j/part-*"))
    assert json.loads(text) == {"Same": 2, "null": 1}


def test_unknown_report_or_format_fails(spark, sf001, workdir):
    with pytest.raises(ValueError):
        jobs.room_report_json_export(spark, sf001, report="nope")
    rooms = read_table(spark, sf001, "rooms")
    students = read_table(spark, sf001, "students")
    with pytest.raises(ValueError):
        jobs.export_report(spark, rooms, students, "occupancy", "yaml", workdir + "/y")
    assert not os.path.exists(workdir + "/y")


def test_clustered_write_layout(spark, sf001, workdir):
    from tessera.operators.tables import clustered_write
    clustered_write(read_table(spark, sf001, "students"), workdir + "/c/students",
                    ["room", "birthday", "sex"], files=8)
    ranges = []
    for f in sorted(glob.glob(workdir + "/c/students/*.parquet")):
        t = pq.read_table(f).to_pandas()
        if len(t) == 0:
            continue
        keys = list(zip(t["room"].fillna(-2**63).tolist(), t["birthday"].astype("int64").tolist()))
        assert keys == sorted(keys)
        ranges.append((t["room"].min(skipna=True), t["room"].max(skipna=True)))
    assert len(ranges) > 1
    los = sorted(r for r in ranges)
    for (lo1, hi1), (lo2, hi2) in zip(los, los[1:]):
        assert hi1 < lo2


def _write_arrays(spark, rooms, students, folder):
    export_json_array(rooms, folder + "/rooms")
    export_json_array(students, folder + "/students")
    return folder + "/rooms", folder + "/students"


def test_json_array_load_round_trip_with_odd_objects(spark, workdir):
    # made-up objects for the test: an extra key, a missing key, a JSON null
    os.makedirs(workdir + "/r")
    with open(workdir + "/r/rooms.json", "w") as f:
        f.write('[{"id": 1, "name": "A", "extra": 5}, {"id": 2}, {"id": null, "name": " B "},'
                ' {"id": 1, "name": "A", "extra": 5}]')
    os.makedirs(workdir + "/s")
    with open(workdir + "/s/students.json", "w") as f:
        f.write('[{"id": 7, "name": "x", "room": 1, "sex": "F",'
                ' "birthday": "2000-02-29T10:11:12"}]')
    rows = jobs.room_files_as_rows(spark, workdir + "/r", workdir + "/s").collect()
    assert len(rows) == 5
    got = sorted(((r.source, r.id, r.name) for r in rows if r.source == "rooms"), key=repr)
    assert got == sorted([("rooms", 1, "A"), ("rooms", 2, None), ("rooms", None, " B "),
                          ("rooms", 1, "A")], key=repr)
    s = [r for r in rows if r.source == "students"][0]
    assert str(s.birthday) == "2000-02-29 10:11:12"


def test_json_array_load_rejects_non_array(spark, workdir):
    # made-up files for the test: an object instead of an array, and a cut-off array
    os.makedirs(workdir + "/bad")
    with open(workdir + "/bad/rooms.json", "w") as f:
        f.write('{"id": 1, "name": "A"}')
    with pytest.raises(Exception, match="not one JSON array"):
        jobs.load_room_files(spark, workdir + "/bad", workdir + "/bad")[0].collect()
    os.makedirs(workdir + "/broken")
    with open(workdir + "/broken/rooms.json", "w") as f:
        f.write('[{"id": 1, "name": "A"}, {"id": ')
    with pytest.raises(Exception):
        jobs.load_room_files(spark, workdir + "/broken", workdir + "/broken")[0].collect()


def test_full_refresh_rejects_and_keeps_old_tables(spark, odd, workdir):
    store = workdir + "/store"
    old_rooms = spark.createDataFrame([(1, "Old")], plan.ROOMS_SCHEMA)
    old_students = spark.createDataFrame([(5, "s", 1, "M", dt.datetime(2001, 2, 3))],
                                         plan.STUDENTS_SCHEMA)
    ok = jobs.full_refresh(spark, old_rooms, old_students, store).collect()
    assert all(r.loaded for r in ok)
    bad = jobs.full_refresh(spark, read_table(spark, odd, "rooms"),
                            read_table(spark, odd, "students"), store).collect()
    assert not any(r.loaded for r in bad) and sum(r.violations for r in bad) > 0
    assert [tuple(r) for r in jobs.stored_table(spark, store, "rooms").collect()] == [(1, "Old")]
    assert jobs.stored_table(spark, store, "students").count() == 1
    new = jobs.full_refresh(spark, spark.createDataFrame([(2, "New"), (3, "Newer")], plan.ROOMS_SCHEMA),
                            old_students.withColumn("room", F.lit(2).cast("bigint")), store).collect()
    assert all(r.loaded for r in new)
    assert sorted(r.id for r in jobs.stored_table(spark, store, "rooms").collect()) == [2, 3]


def test_report_run_end_to_end(spark, sf001, workdir):
    rooms = read_table(spark, sf001, "rooms")
    students = read_table(spark, sf001, "students")
    good_rooms = (rooms.where(F.col("name").isNotNull() & (F.length("name") <= 30))
                  .join(rooms.groupBy("id").count().where("count = 1").select("id"), "id"))
    good_students = (students.dropna()
                     .where((F.length("name") <= 100) & (F.length("sex") == 1))
                     .join(students.groupBy("id").count().where("count = 1").select("id"), "id")
                     .join(good_rooms.select(F.col("id").alias("room")), "room")
                     .select(*students.columns))
    r, s = _write_arrays(spark, good_rooms, good_students, workdir + "/in")
    out = jobs.room_report_run(spark, r, s, workdir + "/store", workdir + "/out")
    want = plan.report_pairs("occupancy", plan.room_occupancy(good_rooms, good_students))
    assert norm_rows([tuple(x) for x in out.collect()]) == norm_rows(
        [(x.key, str(x.value)) for x in want.collect()])
    bad_r, bad_s = _write_arrays(spark, rooms, students, workdir + "/bad")
    with pytest.raises(ValueError):
        jobs.room_report_run(spark, bad_r, bad_s, workdir + "/store2", workdir + "/out2")
    assert not os.path.exists(workdir + "/store2")


def test_json_exports_of_empty_frames(spark, workdir):
    import json
    empty = spark.createDataFrame([], "key string, value long")
    from tessera.sources.sinks import export_json_object
    export_json_object(empty, "key", "value", workdir + "/e")
    text = "".join(open(f).read() for f in glob.glob(workdir + "/e/part-*"))
    assert json.loads(text) == {}
    export_json_array(spark.createDataFrame([], plan.ROOMS_SCHEMA), workdir + "/a")
    text = "".join(open(f).read() for f in glob.glob(workdir + "/a/part-*"))
    assert json.loads(text) == []


def test_json_export_of_text_values_and_odd_keys(spark, workdir):
    import json
    # made-up room names for the test: a quote, a backslash, non-ASCII, a line break
    rooms = spark.createDataFrame([(1, 'A "quoted" room'), (2, "Zimmer ü\\n"), (3, "two\nlines")],
                                  plan.ROOMS_SCHEMA)
    students = spark.createDataFrame([(10, "a", 1, "M", None), (11, "b", 2, "F", None),
                                      (12, "c", 3, "F", None)], plan.STUDENTS_SCHEMA)
    out = jobs.export_report(spark, rooms, students, "mixed_sex_rooms", "json", workdir + "/m")
    assert out.count() == 0
    out = jobs.export_report(spark, rooms, students, "occupancy", "json", workdir + "/o")
    got = {r.key: json.loads(r.value) for r in out.collect()}
    assert got == {'A "quoted" room': 1, "Zimmer ü\\n": 1, "two\nlines": 1}
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(workdir + "/o/part-*"))
    assert json.loads(text) == got


def test_json_array_export_with_null_sort_keys(spark, workdir):
    import json
    rows = spark.createDataFrame([(None, "a"), (None, "b"), (2, None)], plan.ROOMS_SCHEMA)
    export_json_array(rows, workdir + "/n", order=["id"])
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(workdir + "/n/part-*"))
    docs = json.loads(text)
    assert sorted(json.dumps(d, sort_keys=True) for d in docs) == sorted(
        json.dumps(d, sort_keys=True) for d in [{"name": "a"}, {"name": "b"}, {"id": 2}])


def test_each_report_exports_its_own_pairs(spark, workdir):
    # Rooms made up for the test: a shared name, a shared id, a missing name.
    rooms = spark.createDataFrame([(1, "North"), (2, "North"), (3, "East"), (3, "West"), (4, None)], plan.ROOMS_SCHEMA)
    born = [(1, "2000-01-01"), (1, "2000-03-01"), (2, "2001-01-01"), (2, "2001-01-02"), (3, "1999-05-05"), (3, "2002-05-05"), (4, "2003-01-01"), (4, "2003-01-03")]
    students = spark.createDataFrame([(i, "s", room, "FM"[i % 2], dt.datetime.fromisoformat(day)) for i, (room, day) in enumerate(born)], plan.STUDENTS_SCHEMA)
    ages = {row.room_name or "null": row.avg_age_days for row in plan.youngest_rooms(rooms, students).orderBy("room_id").collect()}
    day = 86_400
    expected = {
        "occupancy": {"North": 2, "East": 2, "West": 2, "null": 2},
        "youngest_rooms": ages,
        "widest_age_gap_rooms": {"North": day, "East": 1096 * day, "West": 1096 * day, "null": 2 * day},
        "mixed_sex_rooms": {"1": "North", "2": "North", "3": "West", "4": None}}
    for report, pairs in expected.items():
        got = jobs.export_report(spark, rooms, students, report, "json", f"{workdir}/{report}").collect()
        assert {row.key: json.loads(row.value) for row in got} == pairs
