import datetime as dt
import random

import pytest

from tessera.operators.arrival import arrival_lateness, lateness_histogram

SCHEMA = "topic string, part int, msg_offset bigint, ts timestamp"


def _rows(seed=7):
    rng = random.Random(seed)
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    out = []
    for topic, part in [("a", 0), ("a", 1), ("b", 0)]:
        t = 0.0
        for offset in range(40):
            t += rng.random() * 5
            ts = t - (rng.random() * 300 if rng.random() < 0.2 else 0)
            row = (topic, part, offset, base + dt.timedelta(seconds=ts))
            out.append(row)
            if rng.random() < 0.1:
                out.append(row)
    return out


def _brute_force(rows):
    late = []
    for topic, part, offset, ts in rows:
        earlier = [r[3] for r in rows if r[0] == topic and r[1] == part and r[2] < offset]
        gap = (max(earlier) - ts).total_seconds() if earlier else 0
        late.append((topic, max(0, round(gap * 1_000_000))))
    return sorted(late)


@pytest.mark.parametrize("block", [1, 3, 7, 1000])
def test_lateness_matches_brute_force(spark, block):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.topic, r.late_us) for r in arrival_lateness(df, block).collect())
    assert got == _brute_force(rows)


def test_histogram_buckets(spark):
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    secs = [100, 99.5, 98, 97, 90, 85, 200, 3]
    rows = [("t", 0, i, base + dt.timedelta(seconds=s)) for i, s in enumerate(secs)]
    got = {r.late_seconds: r.rows for r in lateness_histogram(spark.createDataFrame(rows, SCHEMA), 2).collect()}
    # Lateness in seconds: 0, 0.5, 2, 3, 10, 15, 0, 197.
    assert got == {0: 2, 1: 1, 2: 1, 4: 1, 16: 2, 256: 1}
