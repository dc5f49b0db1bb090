import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions import is_strict_int, jvm_split, jvm_trim, strict_int, tokens


def _split_all(spark, values, sep):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    out = df.select("i", jvm_split("v", sep).alias("p")).collect()
    return {r.i: r.p for r in out}


TOKEN_CASES = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("   ", []),
    ("a\tb\nc", ["a\tb\nc"]),
    (None, None),
]


def test_tokens_follow_jvm_split(spark):
    got = _split_all(spark, [v for v, _ in TOKEN_CASES], " ")
    assert [got[i] for i in range(len(TOKEN_CASES))] == [want for _, want in TOKEN_CASES]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=" ,ab\t", max_size=8), min_size=1, max_size=20))
def test_split_matches_jvm_pattern_split(spark, values):
    jvm = spark.sparkContext._jvm
    for sep in (" ", ","):
        got = _split_all(spark, values, sep)
        pattern = jvm.java.util.regex.Pattern.compile(sep)
        for i, v in enumerate(values):
            assert got[i] == list(pattern.split(v)), (v, sep)


def test_jvm_trim_removes_controls_and_spaces(spark):
    df = spark.createDataFrame([("\t 7 \r",), ("\x00x\x1f",), ("  ",), (None,), ("a b",)], "s string")
    assert [r[0] for r in df.select(jvm_trim("s")).collect()] == ["7", "x", "", None, "a b"]


def test_strict_int(spark):
    values = ["7", "+7", "-0", "007", " 7", "7 ", "2147483647", "2147483648", "-2147483648", "1.0", "",
              "٣", "x", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [tuple(r) for r in df.select(strict_int("s"), is_strict_int("s")).collect()]
    assert got == [(7, True), (7, True), (0, True), (7, True), (None, False), (None, False),
                   (2147483647, True), (None, False), (-2147483648, True), (None, False), (None, False),
                   (None, False), (None, False), (None, False)]


# Buckets of 2^20 for these terms under 32-bit MurmurHash3 (x86, seed 42, per-byte tail mixing).
KNOWN_BUCKETS = {"0.0": 646707, "0.1": 486009, "0.2": 617253, "9.0": 301766, "9.1": 684502, "9.2": 303787,
                 "a": 489554, "b": 817345, "c": 28698, "é": 983286, "größe": 904590}


def _murmur3_bytes(data: bytes, seed: int = 42) -> int:
    """Plain-Python MurmurHash3 x86_32 where each tail byte is sign-extended and mixed as a block."""
    mask = 0xFFFFFFFF

    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & mask

    def mix_k1(k1):
        k1 = (k1 * 0xCC9E2D51) & mask
        return (rotl(k1, 15) * 0x1B873593) & mask

    def mix_h1(h1, k1):
        h1 = rotl(h1 ^ k1, 13)
        return (h1 * 5 + 0xE6546B64) & mask

    h1 = seed
    aligned = len(data) - len(data) % 4
    for i in range(0, aligned, 4):
        h1 = mix_h1(h1, mix_k1(int.from_bytes(data[i:i + 4], "little")))
    for b in data[aligned:]:
        h1 = mix_h1(h1, mix_k1((b - 256 if b > 127 else b) & mask))
    h1 ^= len(data)
    h1 ^= h1 >> 16
    h1 = (h1 * 0x85EBCA6B) & mask
    h1 ^= h1 >> 13
    h1 = (h1 * 0xC2B2AE35) & mask
    h1 ^= h1 >> 16
    return h1 - (1 << 32) if h1 & 0x80000000 else h1


def test_tokens_column_is_native(spark):
    df = spark.createDataFrame([("a b",)], "v string")
    plan = df.select(F.explode(tokens("v"))).select("col")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
