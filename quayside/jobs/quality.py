"""Data tests, freshness checks, pre-load checks and data profiling."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit

from quayside.frames import union_with_label, union_all
from quayside.functions.times import micros_between
from quayside.jobs.app import FRESHNESS
from quayside.operators import estimates
from quayside.operators.changes import filter_by_source_table
from quayside.operators.freshness import FreshnessCheck
from quayside.operators.quality import DataTest, check_rows_exist
from quayside.operators.reconcile import compare_membership
from quayside.plans.checks import run_tests, store_failing_rows
from quayside.sources.datasets import read_table
from quayside.sources.warehouse import Warehouse

ACCEPTED_STATUSES = {"values": ["booked", "done", "cancelled", "missed"]}
ACCEPTED_RETURN_FLAGS = {"values": ["A", "N", "R"]}
ACCOUNT_RELATIONSHIP = {"to": "src_accounts", "field": "id"}
PLACE_RELATIONSHIP = {"to": "src_places", "field": "id"}
ORDER_RELATIONSHIP = {"to": "orders", "field": "o_orderkey"}

SOURCE_TESTS = [
    DataTest("visits_account_not_null", "not_null", "src_visits", "account_id"),
    DataTest("visits_ts_not_null", "not_null", "src_visits", "ts"),
    DataTest("accounts_id_unique", "unique", "src_accounts", "id"),
    DataTest("accounts_username_unique", "unique", "src_accounts", "username"),
    DataTest("accounts_email_unique", "unique", "src_accounts", "email"),
    DataTest(
        "visits_status_accepted",
        "accepted_values",
        "src_visits",
        "status",
        ACCEPTED_STATUSES,
    ),
    DataTest(
        "visits_account_exists",
        "relationships",
        "src_visits",
        "account_id",
        ACCOUNT_RELATIONSHIP,
    ),
    DataTest(
        "visits_place_exists",
        "relationships",
        "src_visits",
        "place_id",
        PLACE_RELATIONSHIP,
    ),
    DataTest(
        "places_latitude_range",
        "range",
        "src_places",
        "latitude",
        {"min": -90, "max": 90},
    ),
]

ORDER_LINE_TESTS = [
    DataTest("line_key_unique", "unique", "lineitem", ["l_orderkey", "l_linenumber"]),
    DataTest(
        "order_exists", "relationships", "lineitem", "l_orderkey", ORDER_RELATIONSHIP
    ),
    DataTest(
        "shipped_after_order",
        "related_expression",
        "lineitem",
        "l_orderkey",
        {**ORDER_RELATIONSHIP, "holds": "l_shipdate >= related.o_orderdate"},
    ),
    DataTest(
        "flag_accepted",
        "accepted_values",
        "lineitem",
        "l_returnflag",
        ACCEPTED_RETURN_FLAGS,
    ),
]


def project_data_tests(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the source data tests, and return each test's failure count and status."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return run_tests(
        warehouse, SOURCE_TESTS, partial(read_table, spark, data_dir)
    ).results


def data_test_failing_rows(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the order lines that fail each test, and count them per test and order."""
    warehouse = warehouse or Warehouse.scratch(spark)
    tables = store_failing_rows(
        warehouse, ORDER_LINE_TESTS, partial(read_table, spark, data_dir)
    )
    failures = union_with_label(
        "test_name", {name: table.read() for name, table in tables.items()}
    )
    return failures.groupBy("test_name", "l_orderkey").agg(
        count("*").alias("failing_rows")
    )


def source_freshness(
    spark: SparkSession, data_dir: str, freshness: FreshnessCheck = FRESHNESS
) -> DataFrame:
    """Check the freshness of the profiles, the visits and each table in the change feed."""
    feed_name = concat(lit("feed:"), "source_table")
    sources = [
        ("replica_profiles", "replica_profiles", "_synced_at"),
        ("src_visits", "src_visits", "modified_at"),
        ("change_feed", feed_name, "received_at"),
    ]
    return union_all(
        freshness.of(read_table(spark, data_dir, table), name, loaded_at)
        for table, name, loaded_at in sources
    )


def existence_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five pre-load checks, each reporting whether any matching row exists."""
    visits = read_table(spark, data_dir, "src_visits")
    changes = read_table(spark, data_dir, "change_feed")
    accounts = read_table(spark, data_dir, "src_accounts").selectExpr(
        "id AS account_id"
    )
    visitors = visits.select("account_id").filter("account_id IS NOT NULL")
    checks = {
        "any_visit": visits,
        "negative_amount": visits.filter("amount < 0"),
        "orphan_visit": compare_membership(visitors, accounts).filter("NOT in_right"),
        "private_change": filter_by_source_table(changes, "private.accounts"),
        "coupon_change": filter_by_source_table(changes, "public.coupons"),
    }
    return check_rows_exist(spark, checks)


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct changed keys per table, by day and overall."""
    commit_date = col("commit_ts").cast("date")
    changes = read_table(spark, data_dir, "change_feed").withColumn(
        "commit_date", commit_date
    )
    counts = estimates.estimate_distinct_with_total(
        changes,
        by=["source_table"],
        period="commit_date",
        value="row_id",
        name="changed_keys",
    )
    return counts.withColumnRenamed("row_count", "deliveries")


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 commit-to-capture lag per table."""
    lag = micros_between(col("commit_ts"), col("received_at")).alias("lag")
    lags = (
        read_table(spark, data_dir, "change_feed")
        .select("source_table", "lsn", lag)
        .distinct()
    )
    quantiles = {"p50_micros": 0.5, "p95_micros": 0.95, "p99_micros": 0.99}
    return lags.groupBy("source_table").agg(
        count("*").alias("changes"),
        *estimates.approx_percentiles(col("lag"), quantiles),
        F.max("lag").alias("max_micros"),
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys that each account for at least 0.1% of change feed deliveries."""
    changes = read_table(spark, data_dir, "change_feed")
    hot_keys = estimates.find_frequent_keys(
        changes, ["source_table", "row_id"], one_in=1000
    )
    return hot_keys.withColumnRenamed("row_count", "deliveries")


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and approximate distinct counts for every column of the three source tables."""
    profiles = {
        name: estimates.profile_columns(read_table(spark, data_dir, name))
        for name in ("src_accounts", "src_places", "src_visits")
    }
    return union_with_label("table_name", profiles)
