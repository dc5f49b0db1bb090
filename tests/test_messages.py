import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.sql import functions as F

from tessera.operators import messages as msg
from tessera.operators.words import count_words, tokenize
from tests.helpers import rows

KEYED = "topic string, part int, msg_offset bigint, key string, value string"

# Payload -> (id, word), or None when the payload cannot be parsed.
PAYLOADS = [
    ("3,word17", (3, "word17")),
    ("plain", (1, "plain")),
    ("1,a,b", (1, "1,a,b")),
    ("5,", (1, "5,")),
    ("5,a,,", (5, "a")),
    ("5,,a", (1, "5,,a")),
    ("5, a", (5, " a")),
    ("+7,w", (7, "w")),
    ("", (1, "")),
    (",", (1, ",")),
    (",a", None),
    ("x,y", None),
    (" 5,a", None),
    ("2147483648,w", None),
    ("٣,w", None),
    (None, None),
]


def _keyed(spark, payloads, key="tb1"):
    return spark.createDataFrame([("t", 0, i, key, v) for i, (v, _) in enumerate(payloads)], KEYED)


def test_parse_records_and_rejects(spark):
    routed = msg.route_by_key(_keyed(spark, PAYLOADS))
    parsed = {r.msg_offset: (r.id, r.word) for r in msg.parse_records(routed).collect()}
    rejected = {r.msg_offset for r in msg.record_rejects(routed).collect()}
    for i, (_, want) in enumerate(PAYLOADS):
        if want is None:
            assert i in rejected and i not in parsed
        else:
            assert parsed[i] == want and i not in rejected


def test_strict_parsing_fails_even_for_counts(spark):
    routed = msg.route_by_key(_keyed(spark, [("1,a", 0), ("x,y", 0)]))
    with pytest.raises((SparkRuntimeException, PythonException)):
        msg.parse_records_strict(routed).count()
    ok = msg.route_by_key(_keyed(spark, [("1,a", 0), ("b", 0)]))
    assert msg.parse_records_strict(ok).count() == 2


def test_routing_is_exact(spark):
    keys = ["tb1", "tb1", "TB1", "tb1 ", "Tb2", "tb2", "", None, "other"]
    df = spark.createDataFrame([("t", 0, i, k, "1,a") for i, k in enumerate(keys)], KEYED)
    got = rows(msg.route_by_key(df).select("route", "msg_offset"))
    assert got == [("tb1", 0), ("tb1", 1), ("tb2", 5)]


def test_route_filter_reaches_parquet_scan(spark, scratch):
    path = f"{scratch}/keyed"
    _keyed(spark, PAYLOADS).write.parquet(path)
    plan = msg.route_by_key(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(key, [tb1,tb2])" in plan or "In(key" in plan


def test_word_count_and_tokenize(spark):
    df = spark.createDataFrame([("a b a",), ("a  b",), ("",), ("   ",), (None,), ("a\tb",), ("a b",)], "value string")
    assert rows(count_words(df)) == [("", 2), ("a", 4), ("a\tb", 1), ("b", 3)]
    toks = tokenize(spark.createDataFrame([(1, " x y ")], "id int, value string"), keep=("id",))
    assert rows(toks) == [(1, 0, ""), (1, 1, "x"), (1, 2, "y")]


def test_word_count_skewed_word_is_combined_before_shuffle(spark):
    df = spark.range(20000).select(F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(
        F.concat(F.lit("w"), F.col("id").cast("string"))).alias("value")).repartition(8)
    counts = count_words(df)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan
    assert dict((w, n) for w, n in counts.filter("word = 'hot'").collect()) == {"hot": 6667}


def test_encode_keyed_records_rejects_null_fields(spark):
    df = spark.createDataFrame([(1, "a"), (-2, "b"), (3, None), (None, "c")], "id int, word string")
    messages, rejected = msg.encode_keyed_records(df, "tmp")
    assert rows(messages) == [("tmp", "-2,b"), ("tmp", "1,a")]
    assert rejected.count() == 2


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-(2**31), 2**31 - 1),
                          st.text(alphabet=st.characters(blacklist_characters=",", blacklist_categories=("Cs",)),
                                  min_size=1, max_size=6)), min_size=1, max_size=15))
def test_encoding_then_routing_and_parsing_round_trips(spark, records):
    df = spark.createDataFrame(records, "id int, word string")
    messages, _ = msg.encode_keyed_records(df, "tmp")
    as_stream = messages.select(F.lit("t").alias("topic"), F.lit(0).alias("part"),
                                F.lit(0).cast("bigint").alias("msg_offset"), "key", "value")
    back = msg.parse_records(msg.route_by_key(as_stream, routes=("tmp",)))
    assert sorted((r.id, r.word) for r in back.collect()) == sorted(records)


def test_encode_text_messages_law(spark):
    lines = ["a b", "a  b  ", "  lead", "", "   ", "x\ty"]
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file string, line_no bigint, line string")
    enc = msg.encode_text_messages(df)
    values = {r.line_no: r.value for r in enc.collect()}
    assert values == {0: "a b", 1: "a  b", 2: "  lead", 3: "", 4: "", 5: "x\ty"}
    # Re-tokenising gives the same tokens for every line that has tokens; an all-space
    # line has none, and its empty value reads back as one empty word.
    again = tokenize(enc.filter("line_no != 4").withColumnRenamed("value", "v"), "v", keep=("line_no",))
    first = tokenize(df.filter("line_no != 4"), "line", keep=("line_no",))
    assert rows(again) == rows(first)


def _split_dropping_trailing(s, sep):
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _parse_plain(value):
    """The record rule in plain Python: None means the payload is rejected."""
    import re

    if value is None:
        return None
    fields = _split_dropping_trailing(value, ",")
    if len(fields) != 2:
        return (1, value)
    if re.fullmatch(r"[+-]?[0-9]+", fields[0]) and -(2**31) <= int(fields[0]) < 2**31:
        return (int(fields[0]), fields[1])
    return None


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=",+-0129ab ٣", max_size=12),
                          st.from_regex(r"[+-]?[0-9]{1,12},[a-z]{0,3},?", fullmatch=True)),
                min_size=1, max_size=25))
def test_parsing_matches_plain_rule(spark, values):
    df = spark.createDataFrame([("t", 0, i, "tb2", v) for i, v in enumerate(values)], KEYED)
    routed = msg.route_by_key(df)
    got = {r.msg_offset: (r.id, r.word) for r in msg.parse_records(routed).collect()}
    rejected = {r.msg_offset for r in msg.record_rejects(routed).collect()}
    for i, v in enumerate(values):
        want = _parse_plain(v)
        if want is None:
            assert i in rejected and i not in got, v
        else:
            assert got.get(i) == want, v
