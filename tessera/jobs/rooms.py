"""Dormitory jobs: reports over stored tables, exports, validation and refresh.

Jobs that write (exports, clustered copies, survivors of a delete) put their
output in a fresh folder under the session's ``spark.checkpoint.dir`` unless a
target is given, and return the rows read back from what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.tables import clustered_write
from tessera.plans import rooms as plan
from tessera.session import materialize, scratch_dir
from tessera.sources.generations import current_generation, mark_ready, next_generation
from tessera.sources.json_arrays import read_json_array
from tessera.sources.sinks import export_json_object, export_xml, read_json_object, read_xml
from tessera.sources.tables import read_table

EXPORT_FORMATS = ("json", "xml")


def _rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rooms")


def _students(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "students")


def room_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.room_occupancy(_rooms(spark, tables_dir), _students(spark, tables_dir))


def youngest_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.youngest_rooms(_rooms(spark, tables_dir), _students(spark, tables_dir))


def widest_age_gap_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.widest_age_gap_rooms(_rooms(spark, tables_dir), _students(spark, tables_dir))


def mixed_sex_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.mixed_sex_rooms(_rooms(spark, tables_dir), _students(spark, tables_dir))


def student_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.student_ages(_students(spark, tables_dir))


def room_constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.room_constraint_check(_rooms(spark, tables_dir), _students(spark, tables_dir))


# --------------------------------------------------------------------------- exports

def export_report(spark: SparkSession, rooms: DataFrame, students: DataFrame, report: str,
                  fmt: str, path: str) -> DataFrame:
    """Run ``report`` and export it to ``path`` as one JSON object or one XML document.

    Returns what was written, read back: (key, value) pairs for JSON, the report
    rows for XML. An unknown report or format raises before anything is written.
    """
    if fmt not in EXPORT_FORMATS:
        raise ValueError(f"unknown export format {fmt!r}; choose one of {EXPORT_FORMATS}")
    result = plan.run_report(report, rooms, students)
    if fmt == "json":
        export_json_object(plan.report_pairs(report, result), "key", "value", path)
        return read_json_object(spark, path)
    export_xml(result, path, root="rooms", row="room")
    return read_xml(spark, path, "room", result.schema)


def room_report_json_export(spark: SparkSession, tables_dir: str, report: str = "occupancy",
                            path: str | None = None) -> DataFrame:
    path = path or scratch_dir(spark, "room-report-json")
    return export_report(spark, _rooms(spark, tables_dir), _students(spark, tables_dir),
                         report, "json", path)


def room_report_xml_export(spark: SparkSession, tables_dir: str,
                           report: str = "mixed_sex_rooms", path: str | None = None) -> DataFrame:
    path = path or scratch_dir(spark, "room-report-xml")
    return export_report(spark, _rooms(spark, tables_dir), _students(spark, tables_dir),
                         report, "xml", path)


# --------------------------------------------------------------------------- maintenance

def room_cascade_delete(spark: SparkSession, tables_dir: str, prefix: str = "Annex",
                        target: str | None = None) -> DataFrame:
    """Write surviving rooms and students as new tables; return the surviving students."""
    target = target or scratch_dir(spark, "room-cascade")
    rooms, students = plan.cascade_delete_rooms(_rooms(spark, tables_dir),
                                                _students(spark, tables_dir), prefix)
    rooms.write.mode("errorifexists").parquet(f"{target}/rooms")
    students.write.mode("errorifexists").parquet(f"{target}/students")
    return spark.read.parquet(f"{target}/students")


def room_clustered_write(spark: SparkSession, tables_dir: str,
                         target: str | None = None) -> DataFrame:
    """Store students clustered by (room, birthday, sex) and rooms by id."""
    target = target or scratch_dir(spark, "room-clustered")
    clustered_write(_students(spark, tables_dir), f"{target}/students", ["room", "birthday", "sex"])
    clustered_write(_rooms(spark, tables_dir), f"{target}/rooms", ["id"])
    return spark.read.parquet(f"{target}/students")


def _row_count(df: DataFrame, table: str) -> DataFrame:
    """A (rule, violations)-shaped row holding a table's row count under its name."""
    return df.agg(F.lit(table).alias("rule"), F.count(F.lit(1)).alias("violations"))


def full_refresh(spark: SparkSession, rooms: DataFrame, students: DataFrame,
                 store: str) -> DataFrame:
    """Validate incoming rooms and students; if every rule holds, replace the stored
    rooms and then the stored students; otherwise write nothing.

    Both tables go into a new generation folder of ``store`` that becomes current
    only after both are written, so a rejected or interrupted load leaves the
    previous tables in place and one table is never replaced alone. Returns one
    row per table: rows_in, violations (sum of its rules) and loaded. The 13 rule
    counts and the two row counts are one tiny result, collected in one job before
    any write.
    """
    # The checks and the writes read both tables several times; their source is read once.
    rooms, students = materialize(rooms), materialize(students)
    sizes_df = _row_count(rooms, "rooms").unionByName(_row_count(students, "students"))
    collected = plan.room_constraint_check(rooms, students).unionByName(sizes_df).collect()
    sizes = {r.rule: r.violations for r in collected if r.rule in ("rooms", "students")}
    checks = {r.rule: r.violations for r in collected if r.rule not in ("rooms", "students")}
    per_table = {t: sum(v for k, v in checks.items() if k.startswith(t + "_"))
                 for t in ("rooms", "students")}
    loaded = all(v == 0 for v in checks.values())
    if loaded:
        gen = next_generation(spark, store)
        rooms.write.mode("errorifexists").parquet(f"{gen}/rooms")
        students.write.mode("errorifexists").parquet(f"{gen}/students")
        mark_ready(spark, gen)
    return spark.createDataFrame(
        [(t, sizes[t], per_table[t], loaded) for t in ("rooms", "students")],
        "table_name string, rows_in bigint, violations bigint, loaded boolean")


def stored_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """The current stored ``rooms`` or ``students`` table of a store."""
    gen = current_generation(spark, store)
    if gen is None:
        raise ValueError(f"nothing stored under {store}")
    return spark.read.parquet(f"{gen}/{name}")


def load_room_files(spark: SparkSession, rooms_path: str,
                    students_path: str) -> tuple[DataFrame, DataFrame]:
    """Read the rooms and students JSON array files with their fixed schemas."""
    return (read_json_array(spark, rooms_path, plan.ROOMS_SCHEMA),
            read_json_array(spark, students_path, plan.STUDENTS_SCHEMA))


def room_files_as_rows(spark: SparkSession, rooms_path: str, students_path: str) -> DataFrame:
    """Both files' objects as one table with a ``source`` column."""
    rooms, students = load_room_files(spark, rooms_path, students_path)
    r = rooms.select(F.lit("rooms").alias("source"), "id", "name",
                     F.lit(None).cast("bigint").alias("room"),
                     F.lit(None).cast("string").alias("sex"),
                     F.lit(None).cast("timestamp_ntz").alias("birthday"))
    s = students.select(F.lit("students").alias("source"), "id", "name", "room", "sex", "birthday")
    return r.unionByName(s)


def room_report_run(spark: SparkSession, rooms_path: str, students_path: str, store: str,
                    out: str, report: str = "occupancy", fmt: str = "json") -> DataFrame:
    """Whole report run: load both files, validate, replace the stored tables, run the
    report over them and export it. Any broken rule fails the run before a write."""
    if fmt not in EXPORT_FORMATS:
        raise ValueError(f"unknown export format {fmt!r}; choose one of {EXPORT_FORMATS}")
    if report not in plan.REPORTS:
        raise ValueError(f"unknown report {report!r}; choose one of {sorted(plan.REPORTS)}")
    rooms, students = load_room_files(spark, rooms_path, students_path)
    summary = full_refresh(spark, rooms, students, store).collect()
    if not all(r.loaded for r in summary):
        raise ValueError("load rejected: " + ", ".join(
            f"{r.table_name} has {r.violations} violations" for r in summary))
    stored_rooms = stored_table(spark, store, "rooms")
    stored_students = stored_table(spark, store, "students")
    return export_report(spark, stored_rooms, stored_students, report, fmt, out)
