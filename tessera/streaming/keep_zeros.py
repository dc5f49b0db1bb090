"""Live sliding word counts where a word, once seen, keeps reporting 0.

Per word the state holds the pane counts still inside some window to be
emitted (at most one window's worth of panes) and the next window end to emit.
Whenever the event-time watermark passes window ends, the word emits one row per
passed end, including ends whose window is now empty. An event-time timeout set
to the next end wakes words that receive no new rows. State grows with the
number of distinct words, by design: every word stays in the output.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.streaming.word_counts import words_of

OUTPUT_SCHEMA = "window_end timestamp, word string, number bigint"
STATE_SCHEMA = "panes array<bigint>, counts array<bigint>, next_end bigint"
MICROS = 1_000_000


def _emitter(window_seconds: int, slide_seconds: int):
    width, slide = window_seconds * MICROS, slide_seconds * MICROS

    def emit(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (word,) = key
        if state.exists:
            panes, counts, next_end = state.get
            held = dict(zip(panes, counts))
        else:
            held, next_end = {}, None
        if not state.hasTimedOut:
            for batch in batches:
                micros = batch["ts"].astype("int64") // 1000
                for pane, n in (micros - micros % slide).value_counts().items():
                    held[int(pane)] = held.get(int(pane), 0) + int(n)
            if held and next_end is None:
                next_end = min(held) + slide
        watermark = state.getCurrentWatermarkMs() * 1000
        rows = []
        if next_end is not None:
            while next_end <= watermark:
                total = sum(n for pane, n in held.items() if next_end - width <= pane < next_end)
                rows.append((next_end, word, total))
                next_end += slide
            held = {pane: n for pane, n in held.items() if pane >= next_end - width}
            ordered = sorted(held)
            state.update((ordered, [held[p] for p in ordered], next_end))
            state.setTimeoutTimestamp(next_end // 1000)
        if rows:
            out = pd.DataFrame(rows, columns=["end", "word", "number"])
            yield pd.DataFrame({
                "window_end": pd.to_datetime(out["end"], unit="us", utc=True),
                "word": out["word"],
                "number": out["number"].astype("int64"),
            })

    return emit


def keep_zero_counts(messages: DataFrame, delay: str = "1 minute", window_seconds: int = 600,
                     slide_seconds: int = 10) -> DataFrame:
    """The streaming DataFrame of (window_end, word, number) rows, zeros included."""
    words = words_of(messages.select("ts", "value").withWatermark("ts", delay))
    return words.groupBy("word").applyInPandasWithState(
        _emitter(window_seconds, slide_seconds), OUTPUT_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def start_keep_zeros_word_count(
    messages: DataFrame, path: str, checkpoint: str, delay: str = "1 minute", window_seconds: int = 600,
    slide_seconds: int = 10, trigger: dict | None = None,
) -> StreamingQuery:
    """Append the rows of :func:`keep_zero_counts` to a Parquet folder (exactly once)."""
    return (
        keep_zero_counts(messages, delay, window_seconds, slide_seconds)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": f"{slide_seconds} seconds"}))
        .start()
    )
