"""Streaming sinks that incrementally maintain tables derived from metric samples.

Late-arriving samples update previously computed results. Each batch reads and rewrites only the
partitions that its samples can affect.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, lit

from quayside.frames import join_null_safe, union_all
from quayside.functions.casts import is_finite
from quayside.functions.times import (
    date_id,
    floor_timestamp,
    timestamp_literal,
    seconds_between,
)
from quayside.operators.ordered import Timeline, running_max
from quayside.operators.series import period_rate, clean_samples
from quayside.scratch import staged
from quayside.sources.tables import Layout
from quayside.sources.warehouse import Warehouse


class PeriodRateSink:
    """Maintain per-period counter rates, as computed by ``period_rate``, in the table ``name``.

    A late sample can reveal a counter reset between two existing samples, so rates cannot be
    updated from aggregates alone. Samples are stored in hourly partitions, and the periods
    affected by each batch are recomputed.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, by: Sequence[str], period: timedelta
    ):
        self.rates = warehouse.table(name)
        self.samples = warehouse.table(f"{name}_samples")
        self.by = list(by)
        self.period = period

    def apply(self, samples: DataFrame, token: str) -> None:
        if self.rates.has_applied(token):
            return
        hour_id = date_id("period_start").cast("bigint") * 100 + hour("period_start")
        period_start = floor_timestamp(col("ts"), self.period)
        samples = clean_samples(samples, self.by).withColumn(
            "period_start", period_start
        )
        samples = samples.withColumn("hour_id", hour_id)
        if not self.samples.exists:
            self.samples.create(samples.schema, Layout(partition_by="hour_id"))
        if not self.samples.has_applied(token):
            self.samples.append(samples, {"token": token})

        join_keys = [*self.by, "period_start"]
        hours = self.samples.partitions(newest=True)
        affected_keys = self.samples.read_newest().select(*join_keys).distinct()
        affected_samples = join_null_safe(
            self.samples.read(hours), affected_keys, join_keys, "left_semi"
        )
        updated_rates = period_rate(affected_samples, self.by, self.period).withColumn(
            "hour_id", hour_id
        )
        if not self.rates.exists:
            self.rates.create(updated_rates.schema, Layout(partition_by="hour_id"))
        unchanged_rates = join_null_safe(
            self.rates.read(hours), affected_keys, join_keys, "left_anti"
        )
        self.rates.overwrite(
            union_all([unchanged_rates, updated_rates]), hours, {"token": token}
        )

    def read(self) -> DataFrame:
        return self.rates.read().drop("hour_id")


class SampleGapSink:
    """Track each series' sample gaps longer than ``tolerance`` in the table ``name``.

    Samples are not stored: a sample inside a known gap splits it, and any other has no effect.
    To support this, the open-ended intervals before a series' first sample and after its last
    are also stored as gaps. The table is partitioned by gap end date.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, by: Sequence[str], tolerance: timedelta
    ):
        self.silences = warehouse.table(name)
        self.by = list(by)
        self.tolerance = tolerance

    def apply(self, samples: DataFrame, token: str) -> None:
        if self.silences.has_applied(token):
            return
        # A tolerance-sized bucket cannot contain a gap, so its min and max timestamps suffice.
        spans = (
            samples.filter(is_finite(col("reading")))
            .groupBy(*self.by, floor_timestamp(col("ts"), self.tolerance).alias("span"))
            .agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
            .drop("span")
        )
        with staged(spans) as sample_spans:
            if not self.silences.exists:
                schema = self._never_heard(sample_spans).schema
                self.silences.create(schema, Layout(partition_by="end_day"))
            first_day = sample_spans.agg(date_id(F.min("first"))).first()[0]
            if first_day is None:
                return
            days = [day for day in self.silences.partitions() if int(day) >= first_day]
            stored_gaps = self.silences.read(days)
            known_series = stored_gaps.filter(
                col("gap_end") == timestamp_literal(datetime.max)
            ).select(*self.by)
            new_gaps = join_null_safe(
                self._never_heard(sample_spans), known_series, self.by, "left_anti"
            )
            remaining_gaps = self._split(
                union_all([stored_gaps, new_gaps]), sample_spans, stored_gaps
            )
            self.silences.overwrite(remaining_gaps, days, {"token": token})

    def read(self) -> DataFrame:
        """Return the gaps between samples, with their duration in ``gap_seconds``."""
        start, end = col("gap_start"), col("gap_end")
        is_bounded = (start > timestamp_literal(datetime.min)) & (
            end < timestamp_literal(datetime.max)
        )
        gaps = self.silences.read().filter(is_bounded)
        return gaps.select(
            *self.by, start, end, seconds_between(start, end).alias("gap_seconds")
        )

    def _never_heard(self, sample_spans: DataFrame) -> DataFrame:
        """Return one initial, unbounded gap for each series."""
        gap_bounds = {
            "gap_start": timestamp_literal(datetime.min),
            "gap_end": timestamp_literal(datetime.max),
        }
        series = sample_spans.select(*self.by).distinct()
        return series.withColumns(gap_bounds).withColumn("end_day", date_id("gap_end"))

    def _split(
        self, gaps: DataFrame, sample_spans: DataFrame, stored_gaps: DataFrame
    ) -> DataFrame:
        """Subtract ``sample_spans`` from ``gaps``, keeping intervals longer than the tolerance."""

        def union_spans_with_endpoints(df: DataFrame) -> DataFrame:
            endpoints = (
                "stack(2, gap_start, gap_start, gap_end, gap_end, gap_end, NULL)"
            )
            return union_all(
                [
                    sample_spans,
                    df.selectExpr(*self.by, f"{endpoints} AS (first, last, opens)"),
                ]
            )

        timeline = Timeline.of(
            union_spans_with_endpoints(gaps),
            self.by,
            ["first", "last"],
            sample_from=union_spans_with_endpoints(stored_gaps),
        )
        candidate_gaps = timeline.forward(
            gap_start=running_max(col("last")), silent_until=running_max(col("opens"))
        ).rows.withColumnRenamed("first", "gap_end")
        start, end = col("gap_start"), col("gap_end")
        is_gap = (end <= col("silent_until")) & (end - start > lit(self.tolerance))
        return candidate_gaps.filter(is_gap).select(
            *self.by, start, end, date_id(end).alias("end_day")
        )
