"""Small hand-made tables run through the registered jobs end to end."""

import datetime as dt
import math
import os

import pytest

from tessera.plans import messages, people, streams
from tests.helpers import rows

LINES = "file string, line_no bigint, line string"


def _folder(spark, scratch, tables):
    os.makedirs(scratch, exist_ok=True)
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    return scratch


@pytest.fixture
def people_folder(spark, scratch):
    # Made-up people for the test; the third has the largest age a 64-bit integer holds.
    lines = ['{"name":"Olwen","age":52}', '{"name":"Tarik"}', '{"name":"Piet","age":9223372036854775807}', '{"name":"Suvi","age":8}']
    text = ["Olwen, 52", "Olwen, 52", "Ngozi, 33"]
    return _folder(spark, f"{scratch}/people", {
        "people_json": ([("people.json", i + 1, line) for i, line in enumerate(lines)], LINES),
        "people_text": ([("people.txt", i + 1, line) for i, line in enumerate(text)], LINES)})


def test_people_queries(spark, people_folder):
    largest = 2**63 - 1
    everyone = [("Olwen", 52), ("Piet", largest), ("Suvi", 8), ("Tarik", None)]
    assert rows(people.people_names(spark, people_folder)) == [(name,) for name, _ in everyone]
    assert rows(people.people_age_plus_one(spark, people_folder)) == [
        ("Olwen", 53), ("Piet", -(2**63)), ("Suvi", 9), ("Tarik", None)]
    assert rows(people.people_older_than_21(spark, people_folder)) == [("Olwen", 52), ("Piet", largest)]
    assert {tuple(r) for r in people.people_count_by_age(spark, people_folder).collect()} == {
        (8, 1), (52, 1), (largest, 1), (None, 1)}
    assert rows(people.people_global_view_query(spark, people_folder)) == everyone
    inferred = {r.column_name: r.data_type for r in people.people_json_inferred_schema(spark, people_folder).collect()}
    assert inferred == {"age": "bigint", "name": "string"}


def test_people_sources_compare(spark, people_folder):
    assert {tuple(r) for r in people.people_sources_compare(spark, people_folder).collect()} == {
        ("Olwen", 52, 1, 2), ("Ngozi", 33, 0, 1), ("Tarik", None, 1, 0), ("Piet", 2**63 - 1, 1, 0), ("Suvi", 8, 1, 0)}


@pytest.fixture
def employee_folder(spark, scratch):
    # Made-up salary records for the test.
    data = [("ann", 10), ("ann", 15), ("bo", 20), ("bo", None), ("cy", None), ("di", 20)]
    lines = [f'{{"name":"{n}","salary":{"null" if s is None else s}}}' for n, s in data]
    return _folder(spark, f"{scratch}/employees", {
        "employee_json": ([("employees.json", i + 1, line) for i, line in enumerate(lines)], LINES)})


def test_route_totals_with_empty_route(spark, scratch):
    ts = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    keyed = [("t", 0, i, k, "1,a", ts) for i, k in enumerate(["tb1", "tb1", "TB1", "other", None])]
    folder = _folder(spark, f"{scratch}/routes", {
        "keyed_messages": (keyed, "topic string, part int, msg_offset bigint, key string, value string, ts timestamp"),
        "tmp_records": ([(1, "a"), (2, None)], "id int, word string"),
    })
    assert rows(messages.route_totals_union(spark, folder)) == [("tb1", 2), ("tb2", 0), ("tmp", 2)]
    assert rows(streams.routed_stream_sql_to_db(spark, folder)) == [
        (dt.datetime(2026, 3, 2), "tb1", 2), (dt.datetime(2026, 3, 2), "tb2", 0), (dt.datetime(2026, 3, 2), "tmp", 2)]


def test_parse_records_stores_its_rejects(spark, scratch):
    ts = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    keyed = [("t", 0, i, "tb1", value, ts) for i, value in enumerate(["4,w", "x,y", None, "plain"])]
    folder = _folder(spark, f"{scratch}/records", {
        "keyed_messages": (keyed, "topic string, part int, msg_offset bigint, key string, value string, ts timestamp")})
    records = messages.parse_records(spark, folder)
    assert {(r.msg_offset, r.id, r.word) for r in records.collect()} == {(0, 4, "w"), (3, 1, "plain")}
    stored = records.inputFiles()[0].rpartition("/_ok=")[0]
    rejects = spark.read.parquet(stored).where("not _ok")
    assert {(r.msg_offset, r.value) for r in rejects.collect()} == {(1, "x,y"), (2, None)}
