"""Jobs that read and maintain the versioned log of account profiles."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from quayside.functions.times import timestamp_literal, month_id
from quayside.jobs.app import LOAD_TIME, MONEY_TOTAL_TYPE
from quayside.operators import versions
from quayside.operators.joins import as_of_join
from quayside.plans.maintenance import compact_log, soft_delete
from quayside.schema.specs import Versioning
from quayside.sources.datasets import read_table
from quayside.sources.tables import Layout
from quayside.sources.warehouse import Warehouse

NESTED_COLUMNS = ("tags", "settings")


def _read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "replica_profiles")


def current_state_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each profile, excluding deleted profiles."""
    return versions.get_current_state(_read_profiles(spark, data_dir)).drop(
        "_is_deleted"
    )


def current_state_with_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's latest version, tombstones included, as of January 31 and now."""
    log = _read_profiles(spark, data_dir).drop(*NESTED_COLUMNS)
    as_of_filters = {
        "january": col("_synced_at") < timestamp_literal("2024-02-01"),
        "latest": lit(True),
    }
    return versions.get_latest_versions_by_subset(log, "as_of", as_of_filters)


def current_state_last_inserted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's last inserted row, flagged as stale if a higher version exists."""
    log = _read_profiles(spark, data_dir).drop(*NESTED_COLUMNS)
    by_arrival = Versioning(version=None, is_deleted=None, tie_break=("_version",))
    latest = versions.get_latest_versions(log, by_arrival, highest=F.max("_version"))
    return latest.withColumn("is_stale", col("highest") > col("_version")).drop(
        "highest"
    )


def current_state_composite_key(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return live profiles per (id, country), with null keys allowed and with them quarantined."""
    log = _read_profiles(spark, data_dir)
    key = ("id", "country")
    strict = Versioning(key)
    lenient = Versioning(key, allow_nullable_key=True)
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.store("profiles_quarantine", versions.find_null_key_rows(log, strict))
    live_profiles = versions.get_current_state(log, lenient, columns=["tier", "credit"])
    # Rejecting null keys doesn't affect other keys, so one deduplication covers both settings.
    settings = when(versions.has_valid_key(strict), lit([True, False])).otherwise(
        lit([True])
    )
    allow_nullable_key = explode(settings).alias("allow_nullable_key")
    return live_profiles.select(allow_nullable_key, *key, "tier", "credit", "_version")


def state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each profile's country and tier."""
    periods = versions.history(
        _read_profiles(spark, data_dir), ["country", "tier"], ["updated_at"]
    )
    return periods.withColumnRenamed("updated_at", "started_at")


def state_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live profile counts, seats and credit by tier, as known at the end of each day."""
    totals = versions.compute_daily_totals(
        _read_profiles(spark, data_dir),
        by=["tier"],
        sums={"seats": col("seats"), "credit": col("credit")},
        first_day=date(2024, 1, 1),
        last_day=date(2024, 3, 28),
    )
    credit = col("credit").cast(MONEY_TOTAL_TYPE)
    return totals.withColumnRenamed("live_rows", "profiles").withColumn(
        "credit", credit
    )


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each visit to its account's profile version as of the visit timestamp."""
    visits = read_table(spark, data_dir, "src_visits").select("id", "account_id", "ts")
    profiles = versions.prune_columns(
        _read_profiles(spark, data_dir), ["updated_at", "tier", "country"]
    )
    profiles = profiles.withColumnsRenamed({"id": "account_id", "updated_at": "ts"})
    joined = as_of_join(
        visits, profiles, ["account_id"], "ts", ["_version", "_synced_at"]
    )
    match = col("match")
    is_live = match["_is_deleted"] == 0
    return joined.select(
        *visits.columns,
        when(is_live, "live")
        .when(~is_live, "deleted")
        .otherwise("none")
        .alias("profile_state"),
        "match._version",
        *[when(is_live, match[name]).alias(name) for name in ("tier", "country")],
    )


def log_compaction(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Partition the log by month, compact months before March to one row per id, and return it."""
    warehouse = warehouse or Warehouse.scratch(spark)
    profiles = _read_profiles(spark, data_dir).withColumn(
        "synced_month", month_id("_synced_at")
    )
    log = warehouse.store("profiles", profiles, Layout(partition_by="synced_month"))
    compact_log(log, [month for month in log.partitions() if int(month) < 202403])
    return log.read().drop(*NESTED_COLUMNS, "synced_month")


def delete_by_tombstone(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Soft-delete the live trial profiles in a stored log, and return each id's latest version."""
    log = (warehouse or Warehouse.scratch(spark)).store(
        "profiles", _read_profiles(spark, data_dir)
    )
    soft_delete(log, col("tier") == "trial", LOAD_TIME)
    profiles = log.read().select("id", "tier", "_version", "_is_deleted", "_synced_at")
    return versions.get_latest_versions(profiles, log_rows=count("*"))
