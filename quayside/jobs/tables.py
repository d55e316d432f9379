"""Table jobs: write modes, layouts, id assignment, deletes and reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, lit, struct

from quayside.frames import union_with_label
from quayside.functions.times import timestamp_literal
from quayside.jobs.app import sum_amounts, split_by_time, with_month_id
from quayside.operators.columns import project_columns
from quayside.operators.reconcile import plan_command, sync_action
from quayside.operators.versions import get_current_state
from quayside.plans.loads import append_with_sequential_ids, write_table
from quayside.plans.maintenance import delete_rows, sync_table
from quayside.session import run_in_parallel
from quayside.sources.datasets import read_table
from quayside.sources.tables import Layout
from quayside.sources.warehouse import Warehouse


def table_write_modes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write new places to an existing table in each write mode, and to a missing table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    old, new = split_by_time(
        read_table(spark, data_dir, "src_places"), "modified_at", "2023-07-01"
    )

    def run_case(case: str) -> tuple[str, DataFrame]:
        table = warehouse.table(f"places_{case}")
        if case != "keep_absent":
            table.replace(old.select("id", "zone_code"))
        write_table(
            table,
            new.select("id", "zone_code", "is_secret"),
            case.removesuffix("_absent"),
        )
        return case, table.read()

    cases = ("keep", "replace", "truncate", "keep_absent")
    return union_with_label("write_mode", dict(run_in_parallel(spark, run_case, cases)))


def sorted_table_layout(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store visits partitioned by month and sorted by account, then aggregate by both."""
    layout = Layout(partition_by="month_id", sort_by=("account_id", "ts", "id"))
    visits = with_month_id(read_table(spark, data_dir, "src_visits"))
    stored_visits = (
        (warehouse or Warehouse.scratch(spark)).store("visits", visits, layout).read()
    )
    sort_key = struct(col("ts").isNull(), "ts", "id")
    return stored_visits.groupBy("month_id", "account_id").agg(
        count("*").alias("row_count"),
        F.min(sort_key)["id"].alias("first_id"),
        F.max(sort_key)["id"].alias("last_id"),
        sum_amounts("amount").alias("amount"),
    )


def delete_where(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Delete visits before October 2023 and cancelled or refunded 2023 visits; return the rest."""
    visits = with_month_id(read_table(spark, data_dir, "src_visits"))
    warehouse = warehouse or Warehouse.scratch(spark)
    table = warehouse.store(
        "visits", visits, Layout(partition_by="month_id", gather=True)
    )
    ts = col("ts")
    is_voided = (col("status") == "cancelled") | (col("amount") < 0)
    delete_rows(
        table,
        (ts < timestamp_literal("2023-10-01"))
        | ((ts < timestamp_literal("2024-01-01")) & is_voided),
    )
    return table.read().select("id", "account_id", "ts", "status", "amount")


def copy_with_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sandbox copy of all profile versions, with public column names and no credit."""
    return project_columns(
        read_table(spark, data_dir, "replica_profiles"),
        include=[
            "id",
            "country",
            "tier",
            "credit",
            "_synced_at",
            "_is_deleted",
            "_version",
        ],
        exclude=["credit"],
        public_names=True,
        renames={"country": "country_code"},
        overrides={"tier": "sandbox", "copied_from": "replica_profiles"},
    )


def assign_unique_ids(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append visits in two loads, assigning sequential ids ordered by load, then timestamp."""
    target = (warehouse or Warehouse.scratch(spark)).table("numbered_visits")
    loads = split_by_time(
        read_table(spark, data_dir, "src_visits"), "modified_at", "2024-02-01"
    )
    for load_number, visits in enumerate(loads, start=1):
        df = visits.select("id", "ts", lit(load_number).alias("load_no"))
        append_with_sequential_ids(target, df, [asc_nulls_last("ts"), "id"])
    return target.read().drop("ts")


def reconcile_sync(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Sync the live profiles' stored countries from the source accounts, and return the plan."""
    existing = get_current_state(
        read_table(spark, data_dir, "replica_profiles"), columns=["country"]
    )
    desired = read_table(spark, data_dir, "src_accounts").select("id", "country")
    warehouse = warehouse or Warehouse.scratch(spark)
    table = warehouse.store("account_countries", existing.select("id", "country"))
    return sync_table(table, desired, ["id"], prune=True).select(
        "id",
        col("action").alias("sync_action"),
        sync_action(prune=False).alias("action_without_prune"),
        col("desired.country").alias("desired_country"),
        col("existing.country").alias("existing_country"),
    )


def reconcile_selected_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan bulk account commands: deploy, delete and pause place owners; resume one country."""
    accounts = read_table(spark, data_dir, "src_accounts")
    owners = (
        read_table(spark, data_dir, "src_places")
        .selectExpr("account_id AS id")
        .dropna()
    )
    country_accounts = accounts.filter("country = 'XA'").select("id")
    selections = {
        "deploy": owners,
        "delete": owners,
        "pause": owners,
        "resume": country_accounts,
    }
    plans = {
        command: plan_command(command, selected_ids, accounts.select("id"))
        for command, selected_ids in selections.items()
    }
    return union_with_label("command", plans)
