"""Counter rates and gauge values for time series.

A series is a DataFrame of samples with the series key columns ``by``, a timestamp ``ts`` and a
``reading``. Exact duplicates are removed, as are null, NaN and infinite readings. Counters are
monotonically increasing, so a reading below the previous one indicates a reset to zero.

No function here processes an entire series in one task. Those with a fixed lookback split the
series into time buckets that overlap by that lookback; the others use a ``Timeline``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    pmod,
    regr_slope,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from quayside.functions.casts import is_finite
from quayside.functions.times import (
    EPOCH,
    HOUR,
    MICROS_PER_SECOND,
    floor_timestamp,
    floor_to_multiple,
    from_micros,
    timedelta_to_micros,
    micros_between,
    timestamp_literal,
    seconds_between,
    to_micros,
)
from quayside.operators.ordered import Timeline, last_seen

# Bucket size in lookbacks. One in this many samples is duplicated into the next bucket.
_LOOKBACKS_PER_BUCKET = 15


@dataclass(frozen=True)
class TimeGrid:
    """Timestamps every ``step`` from ``start`` through ``end``; epoch-aligned without ``start``."""

    step: timedelta
    start: datetime | None = None
    end: datetime | None = None

    def reaching(self, samples: DataFrame, lookback: timedelta) -> DataFrame:
        """Filter samples to the grid's time range, extended backward by ``lookback``."""
        if self.start:
            samples = samples.filter(
                col("ts") >= timestamp_literal(self.start - lookback)
            )
        return (
            samples.filter(col("ts") <= timestamp_literal(self.end))
            if self.end
            else samples
        )

    def times_between(self, lower: Column, upper: Column) -> Column:
        """Explode to one row per grid time in ``[lower, upper]`` within the row's time bucket."""
        step = timedelta_to_micros(self.step)
        origin = timedelta_to_micros((self.start or EPOCH) - EPOCH)
        lower = greatest(lower, "first_at")
        upper = least(upper, "last_at")
        lower = lower + pmod(origin - lower, lit(step))
        if self.start:
            lower = greatest(lower, lit(origin))
        if self.end:
            upper = least(upper, lit(timedelta_to_micros(self.end - EPOCH)))
        return explode(when(lower <= upper, sequence(lower, upper, lit(step))))


def clean_samples(samples: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the distinct samples that have a finite reading."""
    return (
        samples.filter(is_finite(col("reading")))
        .select(*by, "ts", "reading")
        .distinct()
    )


def rise(previous: Column, current: Column) -> Column:
    """Return the reset-adjusted counter increase between two readings; null if either is null."""
    return when(current < previous, current).otherwise(current - previous)


def _assign_time_buckets(
    samples: DataFrame, by: Sequence[str], lookback: timedelta
) -> DataFrame:
    """Add the time ``at`` in microseconds and inclusive bucket bounds ``first_at`` and ``last_at``.

    A sample is also duplicated into the next bucket if it falls within that bucket's lookback.
    """
    lookback_micros = timedelta_to_micros(lookback)
    bucket_micros = lookback_micros * _LOOKBACKS_PER_BUCKET
    at = col("at")
    bucket_starts = sequence(
        floor_to_multiple(at, bucket_micros),
        floor_to_multiple(at + lookback_micros, bucket_micros),
        lit(bucket_micros),
    )
    return (
        clean_samples(samples, by)
        .select(*by, "reading", to_micros(col("ts")).alias("at"))
        .withColumn("first_at", explode(bucket_starts))
        .withColumn("last_at", col("first_at") + (bucket_micros - 1))
    )


def trailing_rate(
    samples: DataFrame, by: Sequence[str], window: timedelta
) -> DataFrame:
    """Compute the ``samples`` count and counter ``rate`` over each sample's trailing window.

    The rate is the increase per second between the window's first and last sample, or null for a
    single sample. A sliding frame would re-aggregate the whole window for every row. Instead, time
    is split into window-sized blocks, so each window is a suffix of one block plus a prefix of the
    next, and both can be computed as running sums.
    """
    window_micros = timedelta_to_micros(window)
    at = col("at")
    reading = col("reading")
    block = col("block")
    # Ordering by block is redundant, but lets both windows share one sort.
    bucket_window = Window.partitionBy(*by, "first_at").orderBy(block, at)
    block_window = Window.partitionBy(*by, "first_at", block)
    running_frame = Window.unboundedPreceding, Window.currentRow
    prefix_window = block_window.orderBy(at).rowsBetween(*running_frame)
    suffix_window = block_window.orderBy(at.desc()).rowsBetween(*running_frame)
    delta = rise(lag(reading).over(bucket_window), reading)
    in_block_delta = when(lag(at).over(bucket_window) >= block, delta)
    increases_df = (
        _assign_time_buckets(samples, by, window)
        .withColumn("block", floor_to_multiple(at, window_micros))
        .withColumns(
            {
                "place": row_number().over(bucket_window).cast("bigint"),
                "from_previous": in_block_delta,
                "to_next": rise(reading, lead(reading).over(bucket_window)),
            }
        )
        .withColumn("in_block", F.sum("from_previous").over(prefix_window))
        .withColumn("onward", F.sum("to_next").over(suffix_window))
    )
    # The window's first sample is the successor of the last sample before the window.
    sample_struct = struct("at", "place", "onward")
    time_window = Window.partitionBy(*by, "first_at").orderBy(at)
    expired_window = time_window.rangeBetween(
        Window.unboundedPreceding, -window_micros - 1
    )
    first_sample = coalesce(
        last("successor").over(expired_window), first(sample_struct).over(time_window)
    )
    increase = expr("coalesce(in_block, 0) + if(first.at < block, first.onward, 0)")
    return (
        increases_df.withColumn("successor", lead(sample_struct).over(time_window))
        .withColumn("first", first_sample)
        .filter("at >= first_at")
        .select(
            *by,
            from_micros(at).alias("ts"),
            expr("place - first.place + 1").alias("samples"),
            try_divide(increase, expr("at - first.at") / MICROS_PER_SECOND).alias(
                "rate"
            ),
        )
    )


def grid_rate(
    samples: DataFrame,
    by: Sequence[str],
    window: timedelta,
    grid: TimeGrid,
    extrapolate: bool = False,
) -> DataFrame:
    """Compute the counter ``rate`` at each ``grid_ts`` whose inclusive window has 2+ samples.

    By default this is the increase per second between the window's first and last sample. With
    ``extrapolate``, the increase is extrapolated to the window boundaries, as dashboards show it.
    """
    window_micros = timedelta_to_micros(window)
    at = col("at")
    reading = col("reading")
    grid_at = col("grid_at")
    bucket_window = Window.partitionBy(*by, "first_at").orderBy(at)
    previous_in_window = coalesce(
        col("previous_at") >= grid_at - window_micros, lit(False)
    )
    # Including the bucket in the grouping key avoids shuffling the exploded rows.
    window_stats_df = (
        _assign_time_buckets(grid.reaching(samples, window), by, window)
        .withColumns(
            {
                "previous_at": lag(at).over(bucket_window),
                "rise": rise(lag(reading).over(bucket_window), reading),
            }
        )
        .withColumn("grid_at", grid.times_between(at, at + window_micros))
        .groupBy(*by, "first_at", grid_at)
        .agg(
            count_if(previous_in_window).alias("steps"),
            F.sum(when(previous_in_window, col("rise"))).alias("increase"),
            F.max(when(~previous_in_window, reading)).alias("first_reading"),
            (F.min(at) - (grid_at - window_micros)).alias("head"),
            (F.max(at) - F.min(at)).alias("span"),
            (grid_at - F.max(at)).alias("tail"),
        )
        .filter("steps > 0")
    )
    rate = col("increase") / (col("span") / MICROS_PER_SECOND)
    if extrapolate:
        rate = rate * _extrapolated_span() / window_micros
    return window_stats_df.select(
        *by, from_micros(grid_at).alias("grid_ts"), rate.alias("rate")
    )


def _extrapolated_span() -> Column:
    """Return the duration a series covers within its window after extrapolation.

    If the gap to a boundary is at least 1.1 average sample intervals, the series probably started
    or stopped there and is extended by only half an interval. It is never extrapolated below zero.
    """

    def extrapolate_gap(gap: str) -> Column:
        return expr(f"if({gap} * steps * 10 >= span * 11, span / steps / 2, {gap})")

    is_increasing = expr("increase > 0 AND first_reading >= 0")
    duration_to_zero = when(is_increasing, expr("first_reading * span / increase"))
    return (
        col("span")
        + least(extrapolate_gap("head"), duration_to_zero)
        + extrapolate_gap("tail")
    )


def period_rate(samples: DataFrame, by: Sequence[str], period: timedelta) -> DataFrame:
    """Compute the ``samples`` count and first-to-last-sample ``rate`` per ``period_start``."""
    period_window = Window.partitionBy(*by, "period_start").orderBy("ts")
    reading = col("reading")
    return (
        clean_samples(samples, by)
        .withColumn("period_start", floor_timestamp(col("ts"), period))
        .withColumn("rise", rise(lag(reading).over(period_window), reading))
        .groupBy(*by, "period_start")
        .agg(
            count("*").alias("samples"),
            try_divide(F.sum("rise"), seconds_between(F.min("ts"), F.max("ts"))).alias(
                "rate"
            ),
        )
    )


def with_counter_increases(samples: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each sample's increase ``rise`` and reset flag ``restarted`` (unbounded lookback)."""
    reading = col("reading")
    previous = col("_previous")
    timeline = Timeline.of(clean_samples(samples, by), by, ["ts"], sample_from=samples)
    return timeline.forward(_previous=last_seen(reading)).rows.select(
        *by,
        "ts",
        rise(previous, reading).alias("rise"),
        (reading < previous).alias("restarted"),
    )


def grid_gauge(
    samples: DataFrame, by: Sequence[str], lookback: timedelta, grid: TimeGrid
) -> DataFrame:
    """Return a gauge's latest ``reading`` at each ``grid_ts``, unless older than ``lookback``."""
    at = col("at")
    next_at = lead(at).over(Window.partitionBy(*by, "first_at").orderBy(at))
    return (
        _assign_time_buckets(grid.reaching(samples, lookback), by, lookback)
        .withColumn(
            "valid_until", least(next_at - 1, at + timedelta_to_micros(lookback))
        )
        .withColumn("grid_at", grid.times_between(at, col("valid_until")))
        .select(*by, from_micros(col("grid_at")).alias("grid_ts"), "reading")
    )


def fit_linear_trend(
    samples: DataFrame, by: Sequence[str], horizon: timedelta
) -> DataFrame:
    """Fit a least-squares line to each series with at least two ``samples``.

    ``per_hour`` is the slope and ``forecast`` is the prediction ``horizon`` after the last sample.
    """
    # Measuring time from the latest sample keeps the sums of squares small, preserving precision.
    origin = samples.select(F.max("ts")).scalar()
    at, reading = col("at"), col("reading")
    slope = regr_slope(reading, at)
    forecast_offset = F.max(at) - avg(at) + timedelta_to_micros(horizon)
    return (
        clean_samples(samples, by)
        .withColumn("at", micros_between(origin, col("ts")))
        .groupBy(*by)
        .agg(
            count("*").alias("samples"),
            (slope * timedelta_to_micros(HOUR)).alias("per_hour"),
            (avg(reading) + slope * forecast_offset).alias("forecast"),
        )
        .filter("samples > 1")
    )
