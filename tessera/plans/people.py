"""Jobs over the people files: JSON lines and comma-delimited text, bound to the
person record (name string, age bigint), and simple queries over them.

The tables hold the raw files one line per row (``file, line_no, line``).
Lines that do not fit the record are quarantined with their file and line
number rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.tables import bind_schema, describe_schema
from tessera.session import run_folder
from tessera.sinks.files import write_new_parquet
from tessera.sources.delimited import parse_delimited, parse_typed_people, runtime_schema
from tessera.sources.json_lines import infer_json_schema, parse_json_lines
from tessera.sources.quarantine import write_split
from tessera.sources.tables import read_table

# The person record type.
PERSON = T.StructType([T.StructField("name", T.StringType(), True), T.StructField("age", T.LongType(), True)])

LINE_KEY = ("file", "line_no")

# The person record preceded by the source line it came from.
LINED_PERSON = T.StructType(
    [T.StructField("file", T.StringType(), True), T.StructField("line_no", T.LongType(), True), *PERSON.fields]
)


def _lines(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return read_table(spark, folder, table, ["file", "line_no", "line"])


def load_people_json(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """People JSON lines bound to the person record, registered as session view ``people``.

    With ``quarantine`` (a new folder) the lines are parsed once and stored
    there split by verdict (``_ok=false`` is the quarantine); the result is read
    back from the accepted side. Result columns: file, line_no, name, age.
    """
    parsed = parse_json_lines(_lines(spark, folder, "people_json"), PERSON)
    if quarantine:
        parsed = write_split(parsed, quarantine, LINE_KEY, PERSON.fieldNames())
    people = bind_schema(parsed.accepted, LINED_PERSON)
    people.createOrReplaceTempView("people")
    return people


def people_json_table(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted people: file, line_no, name, age; rejected lines go to a quarantine folder."""
    return load_people_json(spark, folder, quarantine=run_folder(spark, "people-json"))


def people_json_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank people lines that are not person objects: file, line_no, line."""
    return parse_json_lines(_lines(spark, folder, "people_json"), PERSON).rejected


def people_names(spark: SparkSession, folder: str) -> DataFrame:
    load_people_json(spark, folder)
    return spark.sql("SELECT name FROM people")


def people_age_plus_one(spark: SparkSession, folder: str) -> DataFrame:
    load_people_json(spark, folder)
    # The largest age wraps around to the smallest, as 64-bit integers do on the JVM.
    return spark.sql("SELECT name, CASE WHEN age = 9223372036854775807 THEN bigint('-9223372036854775808') "
                     "ELSE age + 1 END AS age_plus_one FROM people")


def people_older_than_21(spark: SparkSession, folder: str) -> DataFrame:
    load_people_json(spark, folder)
    return spark.sql("SELECT name, age FROM people WHERE age > 21")


def people_count_by_age(spark: SparkSession, folder: str) -> DataFrame:
    load_people_json(spark, folder)
    return spark.sql("SELECT age, count(*) AS count FROM people GROUP BY age")


def people_global_view_query(spark: SparkSession, folder: str) -> DataFrame:
    """Publish people as global view ``people`` and read it from a new session.

    The new session shares the global views but not the session views.
    Re-running replaces the global view.
    """
    people = load_people_json(spark, folder).select("name", "age")
    people.createOrReplaceGlobalTempView("people")
    other = spark.newSession()
    return other.sql("SELECT name, age FROM global_temp.people")


def people_json_inferred_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Schema Spark's JSON reader infers from all raw people lines, without a declared schema.

    The stored lines are written back as a JSON-lines text folder and read with
    ``spark.read.json``: fields sorted by name, integers as bigint, conflicting
    types widened (a number quoted on some lines makes the field a string), and
    ``_corrupt_record`` present when some line is not JSON. One row per field:
    column_name, data_type, nullable.
    """
    target = run_folder(spark, "people-json-lines")
    _lines(spark, folder, "people_json").select("line").write.mode("errorifexists").text(target)
    return describe_schema(spark, spark.read.json(target).schema)


def people_json_merged_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The merged VARIANT schema of every people JSON line, with document and corrupt counts."""
    return infer_json_schema(_lines(spark, folder, "people_json"))


def load_people_text(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """People text lines under the run-time schema ``name age`` (both strings), view ``people``.

    With ``quarantine`` the lines are split once into accepted rows and short
    lines, stored there by verdict, and read back.
    """
    schema = runtime_schema("name age")
    parsed = parse_delimited(_lines(spark, folder, "people_text"), schema, trimmed=("age",))
    if quarantine:
        parsed = write_split(parsed, quarantine, LINE_KEY, schema.fieldNames())
    parsed.accepted.createOrReplaceTempView("people")
    return parsed.accepted


def people_text_table(spark: SparkSession, folder: str) -> DataFrame:
    """People text lines as strings, selected through SQL: file, line_no, name, age."""
    load_people_text(spark, folder, quarantine=run_folder(spark, "people-text"))
    return spark.sql("SELECT * FROM people")


def people_text_typed(spark: SparkSession, folder: str) -> DataFrame:
    """People text lines with an integer age: file, line_no, name, age (bigint)."""
    parsed = parse_typed_people(_lines(spark, folder, "people_text"))
    return write_split(parsed, run_folder(spark, "people-text-typed"), LINE_KEY, ["name", "age"]).accepted


def people_text_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """People text lines without a name and integer age: file, line_no, line."""
    return parse_typed_people(_lines(spark, folder, "people_text")).rejected


def people_sources_compare(spark: SparkSession, folder: str) -> DataFrame:
    """People by name and age in either source: name, age, json_rows, text_rows.

    Shows people that one source lacks or repeats. Names compare exactly; a
    missing name or age equals only another missing one. Both sources are counted
    in one grouping with partial sums, so no join meets missing keys.
    """
    json = load_people_json(spark, folder).select("name", "age", F.lit(1).alias("j"), F.lit(0).alias("t"))
    text = parse_typed_people(_lines(spark, folder, "people_text")).accepted.select(
        "name", "age", F.lit(0).alias("j"), F.lit(1).alias("t"))
    return json.unionByName(text).groupBy("name", "age").agg(F.sum("j").alias("json_rows"), F.sum("t").alias("text_rows"))


def user_profiles_parquet_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Copy user_profiles to a new Parquet folder and read the copy back."""
    target = run_folder(spark, "user-profiles-copy")
    write_new_parquet(read_table(spark, folder, "user_profiles"), target)
    return spark.read.parquet(target)


# Expected results as SQL (DuckDB) for the jobs above, over views named like the tables.

_PERSON_LINES = """
WITH lines AS (
  SELECT file, line_no, line, CASE WHEN json_valid(line) THEN line END AS j
  FROM people_json
  WHERE trim(line, ' ' || chr(9) || chr(10) || chr(13)) <> ''
), objects AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS obj FROM lines
), typed AS (
  SELECT *,
         CASE WHEN obj THEN json_type(j, '$.name') END AS name_t,
         CASE WHEN obj THEN json_type(j, '$.age') END AS age_t,
         CASE WHEN obj THEN json_extract(j, '$.age')::VARCHAR END AS age_text
  FROM objects
), checked AS (
  SELECT *, coalesce(obj AND (name_t IS NULL OR name_t IN ('VARCHAR', 'NULL'))
         AND (age_t IS NULL OR age_t = 'NULL'
              OR (age_t IN ('BIGINT', 'UBIGINT') AND TRY_CAST(age_text AS BIGINT) IS NOT NULL)), false) AS ok
  FROM typed
)
"""

PEOPLE_JSON_TABLE_SQL = _PERSON_LINES + """
SELECT file, line_no, json_extract_string(j, '$.name') AS name, TRY_CAST(age_text AS BIGINT) AS age
FROM checked WHERE ok
"""

PEOPLE_JSON_REJECTS_SQL = _PERSON_LINES + "SELECT file, line_no, line FROM checked WHERE NOT ok"

PEOPLE_NAMES_SQL = f"SELECT name FROM ({PEOPLE_JSON_TABLE_SQL})"
PEOPLE_AGE_PLUS_ONE_SQL = f"SELECT name, (age::HUGEINT + 1 - CASE WHEN age = 9223372036854775807 THEN 18446744073709551616::HUGEINT ELSE 0 END)::BIGINT AS age_plus_one FROM ({PEOPLE_JSON_TABLE_SQL})"
PEOPLE_OLDER_THAN_21_SQL = f"SELECT name, age FROM ({PEOPLE_JSON_TABLE_SQL}) WHERE age > 21"
PEOPLE_COUNT_BY_AGE_SQL = f"SELECT age, count(*)::BIGINT AS count FROM ({PEOPLE_JSON_TABLE_SQL}) GROUP BY age"
PEOPLE_GLOBAL_VIEW_QUERY_SQL = f"SELECT name, age FROM ({PEOPLE_JSON_TABLE_SQL})"

_TEXT_FIELDS = """
WITH f AS (
  SELECT file, line_no, line,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ','), ',') END AS parts
  FROM people_text
), g AS (
  SELECT *, regexp_replace(parts[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS age_text FROM f
)
"""

PEOPLE_TEXT_TABLE_SQL = _TEXT_FIELDS + """
SELECT file, line_no, parts[1] AS name, age_text AS age FROM g WHERE len(parts) >= 2
"""

_TYPED_OK = ("len(parts) >= 2 AND regexp_full_match(age_text, '[+-]?[0-9]+') "
             "AND TRY_CAST(age_text AS INTEGER) IS NOT NULL")

PEOPLE_TEXT_TYPED_SQL = _TEXT_FIELDS + f"""
SELECT file, line_no, parts[1] AS name, TRY_CAST(age_text AS INTEGER)::BIGINT AS age FROM g WHERE {_TYPED_OK}
"""

PEOPLE_TEXT_REJECTS_SQL = _TEXT_FIELDS + f"""
SELECT file, line_no, line FROM g WHERE NOT coalesce({_TYPED_OK}, false)
"""

USER_PROFILES_PARQUET_COPY_SQL = "SELECT * FROM user_profiles"

PEOPLE_SOURCES_COMPARE_SQL = f"""
SELECT name, age, count(*) FILTER (WHERE s = 'json')::BIGINT AS json_rows, count(*) FILTER (WHERE s = 'text')::BIGINT AS text_rows
FROM (SELECT name, age, 'json' AS s FROM ({PEOPLE_JSON_TABLE_SQL})
      UNION ALL SELECT name, age, 'text' FROM ({PEOPLE_TEXT_TYPED_SQL})) GROUP BY name, age
"""
