"""Student dormitory: room reports, load validation, refresh, exports.

A room is a distinct (id, name) pair of the rooms table; a student belongs to
every pair whose id equals the student's room. Students are aggregated per room
id first (one partial row per task for a crowded room) and only the per-room
results meet the rooms table, so the join carries one row per room.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from tessera.functions.dates import age_in_days, calendar_age
from tessera.operators.tables import ForeignKey, TableRules, cascade_delete, constraint_check

AS_OF = dt.date(2022, 7, 28)

ROOMS_SCHEMA = StructType([StructField("id", LongType()), StructField("name", StringType())])
STUDENTS_SCHEMA = StructType([
    StructField("id", LongType()), StructField("name", StringType()),
    StructField("room", LongType()), StructField("sex", StringType()),
    StructField("birthday", TimestampNTZType())])

# Declared constraints of the two tables: keys, NOT NULL columns, lengths, reference.
ROOM_RULES = [
    TableRules("rooms", "id", not_null=["id", "name"], max_length={"name": 30}),
    TableRules("students", "id", not_null=["id", "name", "room", "sex", "birthday"],
               max_length={"name": 100}, exact_length={"sex": 1}),
]
ROOM_FKS = [ForeignKey("students", "room", "rooms", "id")]


def room_pairs(rooms: DataFrame) -> DataFrame:
    return rooms.select(F.col("id").alias("room_id"), F.col("name").alias("room_name")).distinct()


def _with_rooms(per_room: DataFrame, rooms: DataFrame) -> DataFrame:
    """Join per-room-id results to every distinct (id, name) pair of that id."""
    return per_room.join(room_pairs(rooms), "room_id")


def room_occupancy(rooms: DataFrame, students: DataFrame) -> DataFrame:
    per_room = (students.where(F.col("room").isNotNull())
                .groupBy(F.col("room").alias("room_id"))
                .agg(F.count(F.lit(1)).alias("students")))
    return _with_rooms(per_room, rooms).select("room_id", "room_name", "students")


ROOM_OCCUPANCY_SQL = """
select r.id as room_id, r.name as room_name, count(*)::bigint as students
from (select distinct id, name from rooms) r join students s on s.room = r.id
group by r.id, r.name
"""


def student_ages(students: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    months, days = calendar_age(F.col("birthday"), as_of)
    return (students.where(F.col("birthday").isNotNull())
            .select("id", months.alias("months"), days.alias("days"))
            .withColumn("age_days", age_in_days(F.col("months"), F.col("days"))))


_AGE_SQL = """
  (case when day(date '2022-07-28') < day(s.birthday::date) then 1 else 0 end)
"""

STUDENT_AGES_SQL = f"""
select id, months::int as months, days::int as days, (30 * months + days)::int as age_days from (
  select s.id,
         12 * (2022 - year(s.birthday)) + (7 - month(s.birthday)) - {_AGE_SQL} as months,
         (28 - day(s.birthday)) + {_AGE_SQL} * day(last_day(s.birthday::date)) as days
  from students s where s.birthday is not null)
"""


def youngest_rooms(rooms: DataFrame, students: DataFrame, as_of: dt.date = AS_OF,
                   k: int = 5) -> DataFrame:
    ages = student_ages(students.where(F.col("room").isNotNull()).select(
        F.col("room").alias("id"), "birthday"), as_of)
    per_room = (ages.groupBy(F.col("id").alias("room_id"))
                .agg(F.avg("age_days").alias("avg_age_days")))
    return (_with_rooms(per_room, rooms)
            .orderBy(F.asc("avg_age_days"), F.asc("room_id"), F.col("room_name").asc_nulls_last())
            .limit(k)
            .select("room_id", "room_name", "avg_age_days"))


YOUNGEST_ROOMS_SQL = f"""
with a as ({STUDENT_AGES_SQL.replace("select s.id,", "select s.room as id,")})
select r.id as room_id, r.name as room_name, avg(a.age_days) as avg_age_days
from (select distinct id, name from rooms) r join a on a.id = r.id
group by r.id, r.name
order by avg_age_days, room_id, room_name nulls last limit 5
"""


def widest_age_gap_rooms(rooms: DataFrame, students: DataFrame, k: int = 5) -> DataFrame:
    per_room = (students.where(F.col("room").isNotNull() & F.col("birthday").isNotNull())
                .groupBy(F.col("room").alias("room_id"))
                .agg(F.timestamp_diff("SECOND", F.min("birthday"), F.max("birthday"))
                     .cast("bigint").alias("span_seconds")))
    return (_with_rooms(per_room, rooms)
            .orderBy(F.desc("span_seconds"), F.asc("room_id"), F.col("room_name").asc_nulls_last())
            .limit(k)
            .select("room_id", "room_name", "span_seconds"))


WIDEST_AGE_GAP_ROOMS_SQL = """
select r.id as room_id, r.name as room_name,
       date_sub('second', min(s.birthday), max(s.birthday))::bigint as span_seconds
from (select distinct id, name from rooms) r join students s on s.room = r.id
where s.birthday is not null
group by r.id, r.name
order by span_seconds desc, room_id, room_name nulls last limit 5
"""


def mixed_sex_rooms(rooms: DataFrame, students: DataFrame) -> DataFrame:
    per_room = (students.where(F.col("room").isNotNull() & F.col("sex").isNotNull())
                .select(F.col("room").alias("room_id"), "sex").distinct()
                .groupBy("room_id").agg(F.count(F.lit(1)).alias("_sexes"))
                .where(F.col("_sexes") == 2))
    return _with_rooms(per_room, rooms).select("room_id", "room_name")


MIXED_SEX_ROOMS_SQL = """
select r.id as room_id, r.name as room_name
from (select distinct id, name from rooms) r join students s on s.room = r.id
group by r.id, r.name having count(distinct s.sex) = 2
"""

REPORTS = {
    "occupancy": room_occupancy,
    "youngest_rooms": youngest_rooms,
    "widest_age_gap_rooms": widest_age_gap_rooms,
    "mixed_sex_rooms": mixed_sex_rooms,
}


def run_report(report: str, rooms: DataFrame, students: DataFrame) -> DataFrame:
    if report not in REPORTS:
        raise ValueError(f"unknown report {report!r}; choose one of {sorted(REPORTS)}")
    return REPORTS[report](rooms, students)


# The columns that a report exports as keys and values.
EXPORTED_PAIRS = {
    "occupancy": ("room_name", "students"),
    "youngest_rooms": ("room_name", "avg_age_days"),
    "widest_age_gap_rooms": ("room_name", "span_seconds"),
    "mixed_sex_rooms": ("room_id", "room_name"),
}


def report_pairs(report: str, result: DataFrame) -> DataFrame:
    """The (key, value) pairs a report exports, one per distinct key.

    Rows sharing a key keep the value of the row with the largest room_id, then the
    largest room_name; a null key becomes the text 'null'.
    """
    key, value = EXPORTED_PAIRS[report]
    k = F.coalesce(F.col(key).cast("string"), F.lit("null"))
    return (result.groupBy(k.alias("key"))
            .agg(F.max_by(F.col(value), F.struct("room_id", "room_name")).alias("value")))


ROOM_REPORT_JSON_EXPORT_SQL = """
select coalesce(room_name, 'null') as key, arg_max(students, room_id)::varchar as value
from (""" + ROOM_OCCUPANCY_SQL + """) o group by key
"""


def room_constraint_check(rooms: DataFrame, students: DataFrame) -> DataFrame:
    return constraint_check({"rooms": rooms, "students": students}, ROOM_RULES, ROOM_FKS)


ROOM_CONSTRAINT_CHECK_SQL = """
select 'rooms_id_null' as rule, count(*) filter (where id is null)::bigint as violations from rooms
union all select 'rooms_name_null', count(*) filter (where name is null) from rooms
union all select 'rooms_name_too_long', count(*) filter (where length(name) > 30) from rooms
union all select 'rooms_id_repeated', coalesce(sum(n), 0)::bigint from
  (select count(*) as n from rooms where id is not null group by id having count(*) >= 2)
union all select 'students_id_null', count(*) filter (where id is null) from students
union all select 'students_name_null', count(*) filter (where name is null) from students
union all select 'students_name_too_long', count(*) filter (where length(name) > 100) from students
union all select 'students_room_null', count(*) filter (where room is null) from students
union all select 'students_sex_null', count(*) filter (where sex is null) from students
union all select 'students_sex_bad_length', count(*) filter (where length(sex) <> 1) from students
union all select 'students_birthday_null', count(*) filter (where birthday is null) from students
union all select 'students_id_repeated', coalesce(sum(n), 0)::bigint from
  (select count(*) as n from students where id is not null group by id having count(*) >= 2)
union all select 'students_room_orphan', count(*) from students s
  where s.room is not null and not exists (select 1 from rooms r where r.id = s.room)
"""


def cascade_delete_rooms(rooms: DataFrame, students: DataFrame,
                         prefix: str = "Annex") -> tuple[DataFrame, DataFrame]:
    """Delete rooms whose name starts with ``prefix`` and all their students."""
    return cascade_delete(rooms, "id", students, "room", F.col("name").startswith(prefix))


ROOM_CASCADE_DELETE_SQL = """
select * from students s
where s.room is null or s.room not in (select id from rooms where starts_with(name, 'Annex')
                                        and id is not null)
"""
