import contextlib
import io
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tessera.sinks.jdbc import JdbcTarget
from tessera.sinks.messages import BrokerTopic, publish
from tessera.sources.streams import kafka_options, normalise_kafka, parse_topics, security_options
from tessera.sources.tables import register_stored_table
from tessera.streaming.sinks import console_preview


def test_topics_are_deduplicated_in_order():
    assert parse_topics("a, b,a,,c") == ["a", "b", "c"]
    with pytest.raises(ValueError):
        parse_topics(" , ")


def test_kafka_options():
    direct = kafka_options("b1:9092,b2:9092", "lines-eu,lines-us,lines-eu", security_protocol="PLAINTEXTSASL")
    assert direct["subscribe"] == "lines-eu,lines-us"
    assert direct["kafka.security.protocol"] == "SASL_PLAINTEXT"
    assert direct["startingOffsets"] == "latest" and "kafka.group.id" not in direct
    group = kafka_options("b:1", ["t"], group_id="g1", readers=4, starting_offsets="earliest")
    assert group["kafka.group.id"] == "g1" and group["minPartitions"] == "4"
    assert security_options(None) == {}


def test_normalise_kafka_rows(spark):
    raw = spark.createDataFrame(
        [(bytearray(b"tb1"), bytearray("3,wörd".encode()), "records", 2, 17, None)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    row = normalise_kafka(raw).first()
    assert (row.topic, row.part, row.msg_offset, row.key, row.value) == ("records", 2, 17, "tb1", "3,wörd")


def test_jdbc_and_broker_options():
    # Made-up connection settings for the test.
    target = JdbcTarget("jdbc:mysql://db.example:3306/stats", "wordcount", user="u", password="p",
                        batch_size=500, max_connections=4)
    opts = target.options()
    assert opts["dbtable"] == "wordcount" and opts["batchsize"] == "500" and opts["numPartitions"] == "4"
    topic = BrokerTopic("b:9092", "records", security_protocol="plaintextsasl")
    assert topic.options() == {"kafka.bootstrap.servers": "b:9092", "topic": "records",
                               "kafka.security.protocol": "SASL_PLAINTEXT"}


def test_publish_to_folder_refuses_existing(spark, scratch):
    msgs = spark.createDataFrame([("tmp", "1,a")], "key string, value string")
    publish(msgs, f"{scratch}/topic")
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/topic").collect()] == [("tmp", "1,a")]
    with pytest.raises(AnalysisException):
        publish(msgs, f"{scratch}/topic")


def test_console_preview_shows_ten_rows(spark):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        console_preview(10)(spark.range(25).select(F.col("id").alias("word")), 3)
    text = out.getvalue()
    assert "batch 3" in text and "only showing top 10 rows" in text


def test_schema_preview(spark):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        spark.createDataFrame([("a", 1)], "name string, age bigint").printSchema()
    assert "|-- age: long" in out.getvalue()


def test_stored_table_is_resolved_by_name_and_repointed(spark, scratch):
    empty, two = f"{scratch}/empty", f"{scratch}/two"
    spark.createDataFrame([], "id int, word string").write.parquet(empty)
    spark.createDataFrame([(1, "a"), (1, "a")], "id int, word string").write.parquet(two)
    register_stored_table(spark, "tmp_lookup_test", empty)
    assert spark.sql("SELECT count(*) AS total FROM tmp_lookup_test").first().total == 0
    register_stored_table(spark, "tmp_lookup_test", two)
    assert spark.sql("SELECT count(*) AS total FROM tmp_lookup_test").first().total == 2
    assert os.path.isdir(empty)


def test_global_view_is_seen_by_a_new_session_but_session_views_are_not(spark):
    df = spark.createDataFrame([("a", 1)], "name string, age bigint")
    df.createOrReplaceTempView("people_local_test")
    df.createOrReplaceGlobalTempView("people_global_test")
    df.createOrReplaceGlobalTempView("people_global_test")
    other = spark.newSession()
    assert other.sql("SELECT count(*) FROM global_temp.people_global_test").first()[0] == 1
    with pytest.raises(AnalysisException):
        other.sql("SELECT * FROM people_local_test").collect()
