"""Epoch-aligned intervals, panes and sliding windows over event time.

A sliding window of length W advancing by S (W a multiple of S) is the sum of
the W/S panes of length S before its end. Counting panes first and then adding
pane counts into windows costs one row per (pane, key) instead of W/S rows per
input row, and pane counts from separate micro-batches simply add up. A row with
time ``t`` falls in pane ``p = floor(t / S) * S`` and counts in the windows
ending at ``p + S, p + 2S, ..., p + W``; window ``E`` covers ``[E - W, E)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


def _floor_multiple(micros: Column, width: int) -> Column:
    """Largest multiple of ``width`` not above ``micros`` (exact integer arithmetic)."""
    return micros - F.pmod(micros, F.lit(width))


def interval_start(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` holding ``ts``."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(_floor_multiple(F.unix_micros(t), seconds * MICROS))


def pane_counts(
    df: DataFrame, keys: Sequence[str], pane_seconds: int = 10, ts_col: str = "ts", count_col: str = "number",
    weight_col: str | None = None,
) -> DataFrame:
    """Rows (or the sum of ``weight_col``) per pane and key: pane_start, keys..., count."""
    value = F.sum(weight_col) if weight_col else F.count(F.lit(1))
    return df.groupBy(interval_start(ts_col, pane_seconds).alias("pane_start"), *keys).agg(value.alias(count_col))


def sliding_from_panes(
    panes: DataFrame, keys: Sequence[str], window_seconds: int = 600, slide_seconds: int = 10,
    count_col: str = "number", out_col: str | None = None,
) -> DataFrame:
    """Window counts from pane counts: window_end, keys..., count.

    Only windows holding at least one row appear. Pane counts for the same pane
    and key may be split over several rows (for example one per micro-batch).

    Window ends are grouped into buckets one window long. A pane feeds window
    ends in at most two buckets, so each pane row is shuffled at most twice,
    partitioned by (keys, bucket); the expansion into window ends and the sum
    then run inside each partition without a second shuffle. A key that holds
    a large share of the rows is still spread over its time buckets.
    """
    if window_seconds % slide_seconds:
        raise ValueError("window length must be a multiple of the slide")
    steps = window_seconds // slide_seconds
    slide_us, window_us = slide_seconds * MICROS, window_seconds * MICROS
    pane_us = F.unix_micros("pane_start")
    first_bucket = _floor_multiple(pane_us + F.lit(slide_us), window_us)
    last_bucket = _floor_multiple(pane_us + F.lit(window_us), window_us)
    # The work after this shuffle is up to ``steps`` times its input, so the
    # partition count is fixed to the configured shuffle parallelism instead of
    # letting adaptive execution merge partitions by their (small) input size.
    parallelism = int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    routed = panes.select(
        pane_us.alias("_pane"), *keys, count_col,
        F.explode(F.array_distinct(F.array(first_bucket, last_bucket))).alias("_bucket"),
    ).repartition(parallelism, *keys, "_bucket")
    # Steps k with end = pane + k * slide inside [bucket, bucket + window); all values are slide multiples.
    k_lo = F.greatest(F.lit(1), ((F.col("_bucket") - F.col("_pane")) / F.lit(slide_us)).cast("int"))
    k_hi = F.least(F.lit(steps), ((F.col("_bucket") + F.lit(window_us) - F.col("_pane")) / F.lit(slide_us)).cast("int") - 1)
    expanded = routed.select(
        *keys, "_bucket", count_col,
        F.explode(F.sequence(F.col("_pane") + k_lo * F.lit(slide_us), F.col("_pane") + k_hi * F.lit(slide_us),
                             F.lit(slide_us))).alias("_end"),
    )
    summed = expanded.groupBy(*keys, "_bucket", "_end").agg(F.sum(count_col).alias(out_col or count_col))
    return summed.select(F.timestamp_micros("_end").alias("window_end"), *keys, out_col or count_col)


def keep_zero_windows(
    panes: DataFrame, keys: Sequence[str], window_seconds: int = 600, slide_seconds: int = 10,
    count_col: str = "number",
) -> DataFrame:
    """Window counts where a key, once seen, stays in every later window with 0.

    For each key: every window end from its first non-empty window to the last
    window end holding any row at all. The output grows with keys times elapsed
    slides. The last pane is one scalar, fetched once.
    """
    last_pane = panes.agg(F.max(F.unix_micros("pane_start"))).first()[0]
    counts = sliding_from_panes(panes, keys, window_seconds, slide_seconds, count_col)
    if last_pane is None:
        return counts
    # One small row per key fans out into every later window end: fix the partition
    # count so the fan-out is spread over the configured parallelism.
    parallelism = int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = panes.groupBy(*keys).agg(F.min("pane_start").alias("_first")).repartition(parallelism, *keys)
    slide = F.make_dt_interval(secs=F.lit(slide_seconds))
    stop = F.timestamp_micros(F.lit(last_pane + window_seconds * MICROS))
    grid = first.select(*keys, F.explode(F.sequence(F.col("_first") + slide, stop, slide)).alias("window_end"))
    return grid.join(counts, ["window_end", *keys], "left").select(
        "window_end", *keys, F.coalesce(F.col(count_col), F.lit(0).cast("bigint")).alias(count_col)
    )


def _levels(panes: DataFrame, keys: Sequence[str], effects: dict[str, dict[int, int]], count_col: str,
            sources: dict[str, str] | None = None) -> DataFrame:
    """Sums that change at few window ends, one row for each change: keys..., _end, sums..., _next.

    ``effects`` tells for each sum how many microseconds after a pane's start its
    count is added (1) or taken away (-1); ``sources`` names the pane column of a sum
    that does not add up ``count_col``. ``_next`` is the end at which a sum
    changes again, null after the last change. A key has a few rows a pane, however
    many messages it stands in, so its rows grow with time only.
    """
    shifts = sorted({x for effect in effects.values() for x in effect})
    moves = F.array(*[F.struct((F.unix_micros("pane_start") + x).alias("_end"), *[
        (F.col((sources or {}).get(name, count_col)) * effect.get(x, 0)).alias(name) for name, effect in effects.items()]) for x in shifts])
    # What follows is many times its shuffled input, so the partition count stays as configured.
    parallelism = int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = panes.repartition(parallelism, *keys).select(*keys, F.inline(moves))
    changes = dealt.groupBy(*keys, "_end").agg(*[F.sum(x).alias(x) for x in effects])
    changes = changes.where(" OR ".join(f"{x} <> 0" for x in effects))
    order = Window.partitionBy(*keys).orderBy("_end")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(*keys, "_end", *[F.sum(x).over(so_far).alias(x) for x in effects], F.lead("_end").over(order).alias("_next"))


def window_stretches(
    panes: DataFrame, keys: Sequence[str], window_seconds: int = 600, slide_seconds: int = 10, count_col: str = "number",
) -> DataFrame:
    """Sliding window counts as stretches of time: keys..., from_end, to_end, count.

    The count of a key is the same at every window end from ``from_end`` to
    ``to_end``. A key stays with count 0 after it has left the window, up to the
    last window end that holds any row. The output grows with the changes of the
    counts; :func:`keep_zero_windows` gives the same counts one window end a row.
    """
    slide, window = slide_seconds * MICROS, window_seconds * MICROS
    last_pane = panes.agg(F.max(F.unix_micros("pane_start"))).first()[0] or 0
    levels = _levels(panes, keys, {count_col: {slide: 1, window + slide: -1}}, count_col)
    last = F.lit(last_pane + window)
    levels = levels.where(F.col("_end") <= last)
    return levels.select(*keys, F.timestamp_micros("_end").alias("from_end"),
                         F.timestamp_micros(F.least(F.col("_next") - slide, last)).alias("to_end"), count_col)


def changed_windows(
    panes: DataFrame, keys: Sequence[str], new_col: str, window_seconds: int = 600, slide_seconds: int = 10,
    count_col: str = "number",
) -> DataFrame:
    """Counts of the windows that hold a pane marked in ``new_col``: window_end, keys..., count, stretch.

    Windows of one key and count follow one another. The first of such a stretch
    tells where it ends and how far its windows lie apart (``stretch``: last_end,
    slide_micros; null in the others), so a reader that needs no single windows
    takes these rows alone (:func:`windows_of_stretches`).
    """
    slide, effect = slide_seconds * MICROS, {slide_seconds * MICROS: 1, (window_seconds + slide_seconds) * MICROS: -1}
    marked = panes.withColumn("_new", F.when(F.col(new_col), F.col(count_col)).otherwise(0))
    levels = _levels(marked, keys, {count_col: effect, "_new": effect}, count_col, {"_new": "_new"}).where("_new > 0")
    last = F.col("_next") - slide
    each = levels.select(*keys, count_col, "_end", last.alias("_last"), F.explode(F.sequence("_end", last, F.lit(slide))).alias("_at"))
    stretch = F.struct(F.timestamp_micros("_last").alias("last_end"), F.lit(slide).cast("bigint").alias("slide_micros"))
    return each.select(F.timestamp_micros("_at").alias("window_end"), *keys, count_col,
                       F.when(F.col("_at") == F.col("_end"), stretch).alias("stretch"))


def windows_of_stretches(emitted: DataFrame, keys: Sequence[str], version_col: str, count_col: str = "number") -> DataFrame:
    """Window counts from the rows of :func:`changed_windows`, the highest ``version_col`` of each: window_end, keys..., count.

    Only stretches are shuffled. They are taken apart into windows where they arrive.
    """
    parallelism = int(emitted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stretches = emitted.where("stretch IS NOT NULL").select(*keys, count_col, version_col, "window_end", "stretch")
    ends = F.sequence(F.unix_micros("window_end"), F.unix_micros("stretch.last_end"), F.col("stretch.slide_micros"))
    each = stretches.repartition(parallelism, *keys).select(*keys, count_col, version_col, F.explode(ends).alias("_end"))
    latest = each.groupBy(*keys, "_end").agg(F.max_by(count_col, version_col).alias(count_col))
    return latest.select(F.timestamp_micros("_end").alias("window_end"), *keys, count_col)


def closed_windows(
    panes: DataFrame, keys: Sequence[str], after: int | None, until: int, window: int, slide: int, count_col: str = "number",
) -> DataFrame:
    """Counts of the windows that end later than ``after`` and not later than ``until``: window_end, keys..., count.

    All times are microseconds, ``after`` and ``until`` window ends. ``panes`` must
    hold every pane of these windows.
    """
    levels = _levels(panes, keys, {count_col: {slide: 1, window + slide: -1}}, count_col).where(F.col(count_col) > 0)
    first = F.col("_end") if after is None else F.greatest("_end", F.lit(after + slide))
    spans = levels.select(*keys, count_col, first.alias("_first"), F.least(F.col("_next") - slide, F.lit(until)).alias("_last"))
    each = spans.where("_first <= _last").select(*keys, count_col, F.explode(F.sequence("_first", "_last", F.lit(slide))).alias("_end"))
    return each.select(F.timestamp_micros("_end").alias("window_end"), *keys, count_col)


def rising_most(
    panes: DataFrame, keys: Sequence[str], top: int = 10, window_seconds: int = 600, slide_seconds: int = 10,
    count_col: str = "number",
) -> DataFrame:
    """The keys whose count rose most against the window before: window_end, rank, keys..., count, previous.

    ``previous`` is the count over the window that ends where this one begins. Only
    keys that rose are ranked, by their rise and then by the keys in ascending
    order. Both windows come from one set of panes. Every task cuts the keys of a
    window end down to ``top`` before they are shuffled to be ranked.
    """
    slide, window = slide_seconds * MICROS, window_seconds * MICROS
    levels = _levels(panes, keys, {count_col: {slide: 1, window + slide: -1},
                                   "previous": {window + slide: 1, 2 * window + slide: -1}}, count_col)
    ends = F.sequence(F.col("_end"), F.col("_next") - slide, F.lit(slide))
    risen = levels.where(F.col(count_col) > F.col("previous")).select(*keys, count_col, "previous", F.explode(ends).alias("_end"))
    order = Window.partitionBy("_end").orderBy((F.col("previous") - F.col(count_col)).asc(), *keys)
    ranked = risen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(F.timestamp_micros("_end").alias("window_end"), "rank", *keys, count_col, "previous")


def fill_intervals(
    results: DataFrame, labels: Sequence[str], interval_seconds: int, start_col: str = "batch_start",
    label_col: str = "tb", value_col: str = "total", constant_labels: Sequence[str] = (),
) -> DataFrame:
    """Add the missing intervals between the first and last ``start_col`` of ``results``.

    Every interval gets one row per label: counts for ``labels`` default to 0;
    labels in ``constant_labels`` take their value from any reported interval.
    The first and last start are fetched (two numbers) and the grid between them
    is a distributed range, however long it is.
    """
    micros = F.unix_micros(start_col)
    first, last = results.agg(F.min(micros), F.max(micros)).first()
    step = interval_seconds * MICROS
    stop = (first, first) if first is None else (first, last + step)
    grid = results.sparkSession.range(stop[0] or 0, stop[1] or 0, step).select(F.timestamp_micros("id").alias(start_col))
    all_labels = [*labels, *constant_labels]
    cells = grid.select(start_col, F.explode(F.array(*[F.lit(x) for x in all_labels])).alias(label_col))
    constants = results.filter(F.col(label_col).isin(list(constant_labels))).groupBy(label_col).agg(
        F.max(value_col).alias("_const")
    ) if constant_labels else None
    filled = cells.join(results, [start_col, label_col], "left")
    value = F.col(value_col)
    if constants is not None:
        filled = filled.join(F.broadcast(constants), label_col, "left")
        value = F.coalesce(value, F.col("_const"))
    return filled.select(start_col, label_col, F.coalesce(value, F.lit(0).cast("bigint")).alias(value_col))
