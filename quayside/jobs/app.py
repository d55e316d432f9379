"""Booking application table helpers, schemas and fixed timestamps shared by the jobs."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from quayside.functions.times import timestamp_literal, month_id
from quayside.operators.changes import filter_by_source_table
from quayside.operators.freshness import FreshnessCheck
from quayside.sources.datasets import read_table, get_table_path
from quayside.sources.warehouse import Warehouse

PLACE_FIELDS = "account_id bigint, zone_code string, longitude double, latitude double, is_secret boolean"
VISIT_FIELDS = "account_id bigint, place_id bigint, ts timestamp_ntz, status string, amount decimal(12,2)"

CPU_METRIC = "container_cpu_usage_seconds_total"
MEMORY_METRIC = "container_memory_rss"

MONEY_TOTAL_TYPE = "decimal(22,2)"

# The input data covers March 2024, so jobs use these fixed values instead of the current time.
SNAPSHOT_TIME = datetime(2024, 3, 1)
LOAD_TIME = datetime(2024, 3, 29)
FRESHNESS = FreshnessCheck(
    datetime(2024, 3, 30), timedelta(hours=12), timedelta(hours=48)
)


def register_input_tables(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None, *table_names: str
) -> Warehouse:
    """Register input tables by name and return the warehouse, creating a scratch one if needed."""
    warehouse = warehouse or Warehouse.scratch(spark)
    for name in table_names:
        warehouse.link(name, get_table_path(data_dir, name))
    return warehouse


def read_source_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> dict[str, DataFrame]:
    """Read the application's tables, keyed by their qualified names in the change feed."""
    return {
        f"public.{name}": read_table(spark, data_dir, f"src_{name}")
        for name in table_names
    }


def read_table_changes(
    spark: SparkSession, data_dir: str, source_table: str
) -> DataFrame:
    """Read all change events for one source table."""
    return filter_by_source_table(
        read_table(spark, data_dir, "change_feed"), source_table
    )


def split_by_time(
    df: DataFrame, column: str, cutoff: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those before ``cutoff`` and the rest, which includes null timestamps."""
    is_before = col(column) < timestamp_literal(cutoff)
    return df.filter(is_before), df.filter(~is_before | col(column).isNull())


def sum_amounts(amount: Column | str) -> Column:
    """Sum the amounts, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL_TYPE)


def with_month_id(visits: DataFrame) -> DataFrame:
    """Add the ``month_id`` partition column, using 0 for visits with a null timestamp."""
    return visits.withColumn("month_id", coalesce(month_id("ts"), lit(0)))
