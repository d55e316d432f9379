"""Model jobs: views, tables, contracts, retries, full refreshes and a source-to-mart pipeline."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr, lit, when

from quayside.frames import literal_rows, union_all
from quayside.functions.masks import static_mask
from quayside.functions.times import date_id, timestamp_literal, month_id
from quayside.jobs.app import (
    MONEY_TOTAL_TYPE,
    SNAPSHOT_TIME,
    sum_amounts,
    read_source_tables,
    split_by_time,
    register_input_tables,
)
from quayside.jobs.replication import app_mirror, destination
from quayside.operators.quality import DataTest
from quayside.plans.batches import RangeBatches
from quayside.plans.checks import run_tests
from quayside.plans.models import Model, Run, build
from quayside.plans.registry import export_schemas
from quayside.plans.runs import run_models
from quayside.schema.specs import TableSpec
from quayside.sources.datasets import read_table, get_table_path
from quayside.sources.tables import Layout, Table
from quayside.sources.warehouse import Warehouse
from quayside.streaming.mirror import run_mirror


def dim_profiles(run: Run) -> DataFrame:
    """Mask each profile's tier and add a date key. Incremental runs read only new versions."""
    profiles = run.ref("stg_profiles")
    if run.is_incremental:
        profiles = run.new_rows("synced_profiles").select(profiles.columns)
    return profiles.withColumns(
        {"tier": static_mask(col("tier")), "date_id": date_id("updated_at")}
    )


def mart_profiles(run: Run) -> DataFrame:
    """Aggregate profile counts, seats and credit by country, tier, day and last-write run id."""
    return (
        run.ref("dim_profiles")
        .groupBy("country", "tier", "date_id", "_run_id")
        .agg(
            count("*").alias("profiles"),
            coalesce(F.sum("seats"), lit(0)).alias("seats"),
            sum_amounts("credit").alias("credit"),
        )
    )


SYNCED_PROFILES_SQL = """
    SELECT * FROM replica_profiles
    WHERE :synced_before IS NULL OR _synced_at < CAST(:synced_before AS timestamp_ntz)
"""

STG_PROFILES_SQL = """
    SELECT id, country, tier, seats, credit, updated_at, _version, _synced_at, _is_deleted
    FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY _version DESC, _synced_at DESC) AS n
        FROM synced_profiles
    )
    WHERE n = 1
"""

PROFILE_MODELS = [
    Model("stg_profiles", STG_PROFILES_SQL, tags=["staging"]),
    Model(
        "dim_profiles",
        dim_profiles,
        "incremental",
        depends_on=["stg_profiles"],
        strategy="merge",
        unique_key=["id"],
        layout=Layout.by_key("id"),
        cursor="_synced_at",
        cursor_source="synced_profiles",
        version=["_version", "_synced_at"],
        deleted="_is_deleted",
        stamp_run_id=True,
    ),
    Model("mart_profiles", mart_profiles, "table", depends_on=["dim_profiles"]),
]


def model_run_scheduled(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the profile models after January, after February and with no cutoff; return the mart."""
    warehouse = register_input_tables(spark, data_dir, warehouse, "replica_profiles")
    for cutoff in ("2024-02-01", "2024-03-01", None):
        warehouse.create_view(
            "synced_profiles", SYNCED_PROFILES_SQL, {"synced_before": cutoff}
        )
        run_models(warehouse, PROFILE_MODELS).raise_for_errors()
    return warehouse.read("mart_profiles")


def model_run_fail_fast_retry(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run a DAG whose fact model's contract rejects null accounts, then fix that model and retry.

    Returns each model's status, row count and total amount after each attempt.
    """
    warehouse = register_input_tables(spark, data_dir, warehouse, "src_visits")
    columns = {
        "id": "Int64",
        "account_id": "Int64",
        "amount": "Nullable(Decimal(12, 2))",
    }
    staging = Model("stg_visits", "SELECT * FROM src_visits", "table")
    fact = Model(
        "fct_visits",
        "SELECT id, account_id, amount FROM stg_visits",
        "table",
        depends_on=["stg_visits"],
        columns=TableSpec.of("fct_visits", columns),
        enforce_contract=True,
    )
    fixed_fact = replace(
        fact, definition=f"{fact.definition} WHERE account_id IS NOT NULL"
    )
    totals = Model(
        "agg_accounts",
        "SELECT account_id, sum(amount) AS amount FROM fct_visits GROUP BY account_id",
        "table",
        depends_on=["fct_visits"],
    )
    reports = []
    for attempt, fact_model in enumerate((fact, fixed_fact), start=1):
        for record in run_models(
            warehouse, [staging, fact_model, totals], retry=attempt > 1
        ).records:
            outcome = {
                "attempt": attempt,
                "model_name": record.model_name,
                "status": record.status,
            }
            labels = [lit(value).alias(name) for name, value in outcome.items()]
            reports.append(
                _summarize_table(warehouse.table(record.model_name)).select(
                    *labels, "*"
                )
            )
    return union_all(reports)


def _summarize_table(table: Table) -> DataFrame:
    if not table.exists:
        return literal_rows(
            table.spark, [(None, None)], f"row_count bigint, amount {MONEY_TOTAL_TYPE}"
        )
    return table.read().agg(
        count("*").alias("row_count"), sum_amounts("amount").alias("amount")
    )


def _group_by_place_month(visits: DataFrame) -> GroupedData:
    return visits.groupBy("place_id", month_id("ts").alias("month_id"))


def all_visits_until_january(run: Run) -> DataFrame:
    """Count visits of any status modified before February (the initial monthly model)."""
    visits = run.ref("src_visits").filter(
        col("modified_at") < timestamp_literal("2024-02-01")
    )
    return _group_by_place_month(visits).agg(count("*").alias("visits"))


def completed_visits(run: Run) -> DataFrame:
    """Aggregate completed visits, distinct accounts and amounts (the revised monthly model)."""
    return _group_by_place_month(run.ref("src_visits").filter("status = 'done'")).agg(
        count("*").alias("visits"),
        count_distinct("account_id").alias("accounts"),
        sum_amounts("amount").alias("amount"),
    )


def model_full_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the monthly model per place, change its definition, and run a full refresh."""
    warehouse = register_input_tables(spark, data_dir, warehouse, "src_visits")
    model = Model(
        "place_months",
        all_visits_until_january,
        "incremental",
        strategy="merge",
        unique_key=["place_id", "month_id"],
    )
    run_models(warehouse, [model]).raise_for_errors()
    revised_model = replace(model, definition=completed_visits)
    run_models(warehouse, [revised_model], full_refresh=True).raise_for_errors()
    return warehouse.read(model.name)


def model_schema_export(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export two versions of a project's model schemas, and return the schema registry."""
    warehouse = register_input_tables(
        spark, data_dir, warehouse, "src_accounts", "src_places", "src_visits"
    )
    v1_statements = {
        "dim_accounts": "SELECT id, password FROM src_accounts",
        "old_accounts": "SELECT id, email FROM src_accounts",
    }
    v2_statements = {
        "dim_accounts": "SELECT id, username, age, modified_at FROM src_accounts",
        "dim_places": "SELECT id, longitude, latitude, is_secret FROM src_places",
        "fct_visits": "SELECT id, account_id, ts, status, amount FROM src_visits",
    }
    for statements in (v1_statements, v2_statements):
        models = [
            Model(name, statement, "table") for name, statement in statements.items()
        ]
        registry = export_schemas(warehouse, models, list(statements), threads=4)
    return registry.read()


OPEN_PLACES_SQL = """
    SELECT id, zone_code, longitude, latitude, date_id(modified_at) AS date_id
    FROM places
    WHERE NOT is_secret
"""


def view_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create a view of non-secret places, append to its base table, and query the view."""
    warehouse = warehouse or Warehouse.scratch(spark)
    old, new = split_by_time(
        read_table(spark, data_dir, "src_places"), "modified_at", "2023-07-01"
    )
    places = warehouse.store("places", old)
    build(Model("open_places", OPEN_PLACES_SQL), Run(warehouse))
    places.append(new)
    return warehouse.read("open_places")


def daily_visits(run: Run) -> DataFrame:
    """Aggregate visit counts and amounts by day and status."""
    return (
        run.ref("src_visits")
        .groupBy(col("ts").cast("date").alias("visit_date"), "status")
        .agg(count("*").alias("visits"), sum_amounts("amount").alias("amount"))
    )


def range_batched_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the daily visit totals in 30-day batches, writing each batch separately."""
    warehouse = register_input_tables(spark, data_dir, warehouse, "src_visits")
    start, end = date(2023, 9, 1), date(2024, 2, 20)
    batches = RangeBatches("ts", start, end, timedelta(days=30), source="src_visits")
    model = Model("daily_visits", daily_visits, "batched", batches=batches)
    run_models(warehouse, [model]).raise_for_errors()
    return warehouse.read(model.name)


def daily_revenue(run: Run) -> DataFrame:
    """Aggregate visits, visitors and revenue by day and country from current replica rows."""
    accounts = run.ref("accounts_current").selectExpr(
        "id AS account_id", "country", "1 AS known"
    )
    paid_amount = F.sum(when(col("status") == "done", col("amount")))
    # Pre-aggregate to one row per account and day so that hot accounts don't skew the join.
    account_days = (
        run.ref("visits_current")
        .groupBy("account_id", date_id("ts").alias("date_id"))
        .agg(count("*").alias("visits"), paid_amount.alias("paid"))
    )
    orphan_visits = expr("if(account_id IS NOT NULL AND known IS NULL, visits, 0)")
    return (
        account_days.join(accounts, "account_id", "left")
        .groupBy("date_id", "country")
        .agg(
            F.sum("visits").alias("visits"),
            count("account_id").alias("accounts"),
            F.sum(orphan_visits).alias("orphan_visits"),
            sum_amounts("paid").alias("revenue"),
        )
    )


def warehouse_source_to_mart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replicate accounts and visits, build the daily revenue mart, and test its unique key."""
    warehouse = warehouse or Warehouse.scratch(spark)
    destinations = [
        destination("accounts", "country"),
        destination("visits", "account_id", "ts", "status", "amount"),
    ]
    sources = read_source_tables(spark, data_dir, "accounts", "visits")
    config = app_mirror(destinations)
    feed_path = get_table_path(data_dir, "change_feed")
    run_mirror(
        warehouse, config, destinations, sources, feed_path, SNAPSHOT_TIME
    ).create_views()
    mart = Model("daily_revenue", daily_revenue, "table")
    run_models(warehouse, [mart]).raise_for_errors()
    key_test = DataTest(
        "daily_revenue_key", "unique_key", mart.name, ["date_id", "country"]
    )
    run_tests(warehouse, [key_test]).raise_for_failures()
    return warehouse.read(mart.name)
