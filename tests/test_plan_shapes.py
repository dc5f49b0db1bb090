"""Physical plan properties the jobs rely on for scale."""

import os

import pytest

from tessera.operators.windows import pane_counts, sliding_from_panes
from tessera.plans import messages, people


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    """The adaptive plan after the DataFrame itself has run."""
    df.collect()
    return _plan(df)


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job", [messages.word_count, messages.key_counts, messages.parse_records,
                                 messages.route_word_counts])
def test_native_jobs_run_no_python(spark, folder, job):
    plan = _plan(job(spark, folder))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_word_count_reads_only_the_value_column(spark, folder):
    plan = _plan(messages.word_count(spark, folder))
    assert "ReadSchema: struct<value:string>" in plan
    assert "partial_count" in plan


def test_json_lines_are_parsed_once(spark, folder):
    plan = _plan(people.people_json_rejects(spark, folder))
    assert plan.count("from_json(") == 1


def test_sliding_windows_shuffle_pane_rows_once(spark):
    df = spark.range(2000).selectExpr("timestamp_seconds(id * 7) AS ts", "concat('w', id % 13) AS word")
    windows = sliding_from_panes(pane_counts(df, ["word"], 10), ["word"], 600, 10)
    plan = _plan(windows)
    # One exchange to build panes, one to route panes to window buckets; none after the expansion.
    assert plan.count("Exchange hashpartitioning") == 2


def test_lateness_running_max_is_per_block(spark, folder):
    from tessera.plans import streams

    plan = _plan(streams.message_lateness(spark, folder))
    # The row-level window (a range frame over offsets) is partitioned by block, so no
    # task holds a whole topic partition; only the small per-block table uses (topic, part).
    starts = [i for i in range(len(plan)) if plan.startswith("RangeFrame", i)]
    assert starts
    for i in starts:
        spec = plan[plan.rfind("windowspecdefinition(", 0, i):i]
        assert "_block" in spec
