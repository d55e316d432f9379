"""CPU and memory metrics for the warehouse's containers."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_if, lit

from quayside.frames import union_all
from quayside.functions.times import HOUR, MINUTE, SECOND, floor_timestamp
from quayside.jobs.app import CPU_METRIC, LOAD_TIME, MEMORY_METRIC
from quayside.operators import series
from quayside.sources.datasets import read_table
from quayside.sources.warehouse import Warehouse

CONTAINER_KEY = ["container_id"]
SERVICES = ("warehouse", "scheduler-db", "scheduler", "cli")
BYTES_PER_MEGABYTE = 1_000_000

# A dashboard stops showing a gauge that has not been scraped for this long.
STALE_AFTER = 5 * MINUTE


def _split_cpu_and_memory(samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    metric = col("metric")
    return samples.filter(metric == CPU_METRIC), samples.filter(metric == MEMORY_METRIC)


def _to_megabytes(value: Column, name: str) -> Column:
    return (value / BYTES_PER_MEGABYTE).alias(name)


def monitor_dashboard(
    spark: SparkSession,
    data_dir: str,
    services: Sequence[str] = SERVICES,
    end: datetime = LOAD_TIME,
    span: timedelta = HOUR,
    step: timedelta = 5 * SECOND,
) -> DataFrame:
    """Return the services' CPU rate and memory at every ``step`` of the ``span`` up to ``end``."""
    samples = read_table(spark, data_dir, "metric_samples")
    cpu, memory = _split_cpu_and_memory(
        samples.filter(col("container_name").isin(*services))
    )
    grid = series.TimeGrid(step, end - span, end)
    rates = series.grid_rate(cpu, CONTAINER_KEY, MINUTE, grid).withColumnRenamed(
        "rate", "cpu_rate"
    )
    gauges = series.grid_gauge(memory, CONTAINER_KEY, STALE_AFTER, grid)
    join_keys = [*CONTAINER_KEY, "grid_ts"]
    metrics = rates.join(gauges, join_keys, "full")
    return metrics.select(
        *join_keys, "cpu_rate", _to_megabytes(col("reading"), "memory_mb")
    )


def cpu_counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the CPU rate over a trailing one-minute window at every sample."""
    cpu, _ = _split_cpu_and_memory(read_table(spark, data_dir, "metric_samples"))
    return series.trailing_rate(cpu, CONTAINER_KEY, MINUTE).withColumnRenamed(
        "rate", "cpu_rate"
    )


def cpu_rate_extrapolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the CPU rate at every whole minute, extrapolated to the window boundaries."""
    cpu, _ = _split_cpu_and_memory(read_table(spark, data_dir, "metric_samples"))
    rates = series.grid_rate(
        cpu, CONTAINER_KEY, MINUTE, series.TimeGrid(MINUTE), extrapolate=True
    )
    return rates.withColumnsRenamed({"grid_ts": "window_end", "rate": "cpu_rate"})


def memory_gauge_mb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid memory samples in megabytes."""
    _, memory = _split_cpu_and_memory(read_table(spark, data_dir, "metric_samples"))
    return series.clean_samples(memory, [*CONTAINER_KEY, "container_name"]).select(
        *CONTAINER_KEY,
        "ts",
        "container_name",
        _to_megabytes(col("reading"), "memory_mb"),
    )


def container_usage_hourly(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store each container's CPU seconds, restarts and memory per hour, and return the table."""
    cpu, memory = _split_cpu_and_memory(read_table(spark, data_dir, "metric_samples"))
    hourly = (
        union_all(
            [
                series.with_counter_increases(cpu, CONTAINER_KEY),
                series.clean_samples(memory, CONTAINER_KEY),
            ]
        )
        .groupBy(*CONTAINER_KEY, floor_timestamp(col("ts"), HOUR).alias("hour_start"))
        .agg(
            coalesce(F.sum("rise"), lit(0.0)).alias("cpu_seconds"),
            count_if("restarted").alias("restarts"),
            _to_megabytes(avg("reading"), "mean_memory_mb"),
            _to_megabytes(F.max("reading"), "peak_memory_mb"),
        )
    )
    return (
        (warehouse or Warehouse.scratch(spark)).store("container_hours", hourly).read()
    )


def memory_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each container's memory trend and forecast usage one hour after its last sample."""
    _, memory = _split_cpu_and_memory(read_table(spark, data_dir, "metric_samples"))
    return series.fit_linear_trend(memory, CONTAINER_KEY, HOUR).select(
        *CONTAINER_KEY,
        "samples",
        _to_megabytes(col("per_hour"), "mb_per_hour"),
        _to_megabytes(col("forecast"), "forecast_mb"),
    )
