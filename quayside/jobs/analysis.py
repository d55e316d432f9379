"""Analytical jobs on the warehouse: ad hoc SQL, reports, joins, cubes and sorted listings."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    grouping,
    grouping_id,
    isnull,
    when,
)

from quayside.functions.masks import static_mask
from quayside.functions.times import date_id, month_id
from quayside.jobs.app import MONEY_TOTAL_TYPE, register_input_tables
from quayside.operators.joins import full_outer_join
from quayside.operators.ordered import with_global_row_number
from quayside.operators.reconcile import compute_set_operations
from quayside.operators.versions import get_current_state
from quayside.schema.specs import Versioning
from quayside.sources.datasets import read_table
from quayside.sources.warehouse import Name, Warehouse, export

LIVE_PROFILES_SQL = """
    SELECT id, winner.tier, winner.seats
    FROM (
        SELECT id, max(struct(_version, _synced_at, _is_deleted, tier, seats)) AS winner
        FROM replica_profiles
        GROUP BY id
    )
    WHERE winner._is_deleted = 0
"""

ACCOUNT_ACTIVITY_SQL = """
    WITH visiting AS (
        SELECT account_id AS id, count(*) AS visits,
               sum(amount) FILTER (WHERE status = 'done') AS revenue
        FROM src_visits
        GROUP BY account_id
    ),
    owning AS (
        SELECT account_id AS id, count(*) AS places FROM src_places GROUP BY account_id
    )
    SELECT country, tier,
           count(*) AS accounts,
           coalesce(sum(seats), 0) AS seats,
           coalesce(sum(places), 0) AS places,
           coalesce(sum(visits), 0) AS visits,
           CAST(coalesce(sum(revenue), 0) AS decimal(22, 2)) AS revenue
    FROM src_accounts
    LEFT JOIN live_profiles USING (id)
    LEFT JOIN visiting USING (id)
    LEFT JOIN owning USING (id)
    GROUP BY country, tier
"""

VISIT_REPORT_SQL = """
    SELECT *
    FROM IDENTIFIER(:table)
    WHERE array_contains(:statuses, status) AND ts >= :start AND amount >= :least_amount
"""


def adhoc_statement(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    statement: str = ACCOUNT_ACTIVITY_SQL,
) -> DataFrame:
    """Run a SQL statement on the source tables and ``live_profiles`` view, and store the result.

    The default statement totals accounts, seats, places, visits and revenue per country and tier.
    """
    input_tables = ("src_accounts", "src_places", "src_visits", "replica_profiles")
    warehouse = register_input_tables(spark, data_dir, warehouse, *input_tables)
    warehouse.create_view("live_profiles", LIVE_PROFILES_SQL)
    return warehouse.store("adhoc_result", warehouse.sql(statement)).read()


def parameter_report_export(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the visit report with typed parameters, export it, and return the exported rows."""
    warehouse = register_input_tables(spark, data_dir, warehouse, "src_visits")
    parameters = {
        "table": Name("src_visits"),
        # Parameters are bound as values, so the SQL injection string is only matched literally.
        "statuses": ["done", "missed", "x' or '1'='1"],
        "start": datetime(2023, 11, 1),
        "least_amount": Decimal("10.00"),
    }
    report = warehouse.sql(
        VISIT_REPORT_SQL, parameters, ["id", "account_id", "ts", "status", "amount"]
    )
    return export(report, f"{warehouse.root}/_exports/visit_report")


def latest_live_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest order, unless pending, with a masked name and a date key.

    Orders are treated as row versions keyed by customer, with status ``P`` as the delete flag.
    """
    orders = read_table(spark, data_dir, "orders").select(
        "o_custkey",
        "o_orderkey",
        "o_totalprice",
        date_id("o_orderdate").alias("date_id"),
        col("o_orderstatus").eqNullSafe("P").cast("tinyint").alias("pending"),
    )
    versioning = Versioning(
        ("o_custkey",), "o_orderkey", is_deleted="pending", synced_at=None
    )
    customers = read_table(spark, data_dir, "customer").select(
        col("c_custkey").alias("o_custkey"),
        static_mask(col("c_name")).alias("c_name"),
        "c_mktsegment",
    )
    return (
        get_current_state(orders, versioning)
        .drop("pending")
        .join(customers, "o_custkey", "left")
    )


def outer_join_all_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join places to their owners' profile deletions, labeling each row's join side."""
    places = read_table(spark, data_dir, "src_places")
    deletions = read_table(spark, data_dir, "replica_profiles").filter(
        "_is_deleted = 1"
    )
    joined = full_outer_join(
        places.selectExpr("id AS place_id", "account_id", "zone_code"),
        deletions.selectExpr("id AS profile_id", "_version", "seats"),
        "account_id",
        "profile_id",
    )
    join_side = when(isnull("profile_id"), "left").when(isnull("place_id"), "right")
    return joined.select(join_side.otherwise("both").alias("side"), "*")


def subtotal_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of visits by country, status and month; ``rolled_up`` is the grouping ID."""
    countries = read_table(spark, data_dir, "src_accounts").selectExpr(
        "id account_id", "country"
    )
    visits = read_table(spark, data_dir, "src_visits")
    # Pre-aggregate as far as possible, because a cube replicates each row per grouping set.
    per_account = visits.groupBy(
        "account_id", "status", month_id("ts").alias("month_id")
    ).agg(count("*").alias("visits"), F.sum("amount").alias("amount"))
    grouping_sets = [["status", "month_id"], ["status"], ["month_id"], []]
    per_country = (
        per_account.join(countries, "account_id", "left")
        .groupingSets(
            [["country", *cols] for cols in grouping_sets],
            "country",
            "status",
            "month_id",
        )
        .agg(
            grouping_id().alias("within"),
            F.sum("visits").alias("visits"),
            count_distinct("account_id").alias("accounts"),
            F.sum("amount").alias("amount"),
        )
    )
    # Each account has one country, so distinct account counts are additive across countries.
    group_cols = ["within", "status", "month_id"]
    return (
        per_country.groupingSets(
            [["country", *group_cols], group_cols], "country", *group_cols
        )
        .agg(
            (grouping("country") * 4 + col("within")).cast("int").alias("rolled_up"),
            *[F.sum(name).alias(name) for name in ("visits", "accounts")],
            F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("amount"),
        )
        .select(
            "rolled_up", "country", "status", "month_id", "visits", "accounts", "amount"
        )
    )


def date_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's date key in the warehouse format and the source's six-digit format."""
    return read_table(spark, data_dir, "src_visits").select(
        "id",
        date_id("ts").alias("date_id"),
        date_id("ts", "yymmdd").alias("short_date_id"),
    )


def sorted_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign visits a global row number by status, descending amount, time and id, nulls last."""
    visits = read_table(spark, data_dir, "src_visits").select(
        "id", "status", "amount", "ts"
    )
    order_by = [
        asc_nulls_last("status"),
        desc_nulls_last("amount"),
        asc_nulls_last("ts"),
        "id",
    ]
    return with_global_row_number(visits, order_by, "row_no").select(
        "id", "row_no", "status", "amount", "ts"
    )


def key_set_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute set operations between the account IDs with visits and those with a profile."""
    visitor_ids = read_table(spark, data_dir, "src_visits").selectExpr(
        "account_id AS id"
    )
    profile_ids = read_table(spark, data_dir, "replica_profiles").select("id")
    return compute_set_operations(visitor_ids, profile_ids, "visitors", "profiles")
