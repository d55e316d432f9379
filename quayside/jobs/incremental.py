"""Jobs that update models incrementally instead of running a full refresh."""

import logging
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from quayside.errors import SchemaChangeError
from quayside.frames import join_null_safe, union_with_label
from quayside.functions.times import date_id, timestamp_literal
from quayside.jobs.app import (
    MONEY_TOTAL_TYPE,
    SNAPSHOT_TIME,
    VISIT_FIELDS,
    read_table_changes,
    sum_amounts,
    split_by_time,
    register_input_tables,
    with_month_id,
)
from quayside.operators.changes import is_delete, build_versioned_log
from quayside.operators.versions import (
    get_current_state,
    filter_synced_before,
    with_version_metadata,
)
from quayside.plans import incremental
from quayside.plans.ledger import Ledger, LiveTotals, sync_from_replica
from quayside.plans.models import Model, Run
from quayside.plans.runs import run_models
from quayside.plans.snapshots import take_snapshot
from quayside.session import run_in_parallel
from quayside.sources.datasets import read_table
from quayside.sources.tables import Layout
from quayside.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CHANGE_ARCHIVE = Model(
    "change_archive",
    """
    SELECT lsn, source_table, op, row_id, received_at
    FROM change_feed
    WHERE :received_before IS NULL OR received_at < :received_before
    """,
    "incremental",
    cursor="received_at",
    stamp_run_id=True,
)


def incremental_append(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Archive the change feed in four runs, each appending only newly received changes."""
    warehouse = register_input_tables(spark, data_dir, warehouse, "change_feed")
    for cutoff in (datetime(2024, 3, 10), datetime(2024, 3, 20), None, None):
        result = run_models(
            warehouse, [CHANGE_ARCHIVE], variables={"received_before": cutoff}
        )
        result.raise_for_errors()
    return warehouse.read(CHANGE_ARCHIVE.name)


def incremental_merge(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert inserted and updated visits into the stored table and label each row's origin."""
    upserts = read_table_changes(spark, data_dir, "public.visits").filter(~is_delete())
    batch = build_versioned_log(upserts, VISIT_FIELDS).drop("_synced_at", "_is_deleted")
    visits = read_table(spark, data_dir, "src_visits").withColumn(
        "_version", expr("0L")
    )
    warehouse = warehouse or Warehouse.scratch(spark)
    table = warehouse.store("visits", visits.select(batch.columns), Layout.by_key("id"))
    existing_keys = table.read().selectExpr("id", "'updated' AS origin")
    incremental.merge(table, batch, key=["id"], order=["_version"])
    unchanged = table.read().filter("_version = 0").withColumn("origin", lit("kept"))
    merged = table.read().filter("_version > 0").join(existing_keys, "id", "left")
    return unchanged.unionByName(merged.fillna("inserted", "origin")).drop("_version")


def account_days(run: Run) -> DataFrame:
    """Compute daily totals for every account with a visit modified within the run's period."""
    visits = run.ref("src_visits")
    since = run.variables["since"]
    until = run.variables["until"]
    if until:
        visits, _ = split_by_time(visits, "modified_at", until)
    if since:
        _, modified = split_by_time(visits, "modified_at", since)
        affected_accounts = modified.select("account_id").distinct()
        visits = join_null_safe(visits, affected_accounts, ["account_id"], "left_semi")
    return visits.groupBy("account_id", date_id("ts").alias("date_id")).agg(
        count("*").alias("visits"), sum_amounts("amount").alias("amount")
    )


def incremental_delete_insert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build daily account totals through January, then delete+insert accounts modified since."""
    warehouse = register_input_tables(spark, data_dir, warehouse, "src_visits")
    model = Model(
        "account_days",
        account_days,
        "incremental",
        strategy="delete_insert",
        unique_key=["account_id"],
        layout=Layout.by_key("account_id"),
        stamp_run_id=True,
    )
    for since, until in pairwise([None, "2024-02-01", None]):
        period = {"since": since, "until": until}
        run_models(warehouse, [model], variables=period).raise_for_errors()
    return warehouse.read(model.name)


VISITS_AS_OF_SQL = """
    SELECT * FROM src_visits
    WHERE :before IS NULL OR modified_at IS NULL OR modified_at < CAST(:before AS timestamp_ntz)
"""

# Pre-aggregate visits by place, day and account before exploding them into seven windows. This
# reduces skew by distributing a high-volume place across its days and accounts.
PLACE_WEEKS = Model(
    "place_weeks",
    """
    WITH visits AS (
        SELECT place_id, ts, date(ts) AS day, account_id, amount, modified_at
        FROM seen_visits
        WHERE place_id IS NOT NULL AND ts IS NOT NULL
    ),
    new_days AS (
        SELECT DISTINCT place_id, day
        FROM visits
        WHERE NOT :is_incremental
           OR modified_at > CAST(:cursor AS timestamp_ntz)
           OR :cursor IS NULL AND modified_at IS NOT NULL
    ),
    affected AS (
        SELECT DISTINCT place_id, explode(sequence(day, day + 6)) AS visit_date FROM new_days
    ),
    needed AS (
        SELECT DISTINCT place_id, explode(sequence(day - 6, day + 6)) AS day FROM new_days
    ),
    account_days AS (
        SELECT place_id, day, account_id, count(*) AS visits, sum(amount) AS amount
        FROM visits SEMI JOIN needed USING (place_id, day)
        WHERE ts >= (SELECT CAST(min(day) - 6 AS timestamp_ntz) FROM new_days)
        GROUP BY place_id, day, account_id
    ),
    account_weeks AS (
        SELECT place_id, visit_date, account_id, sum(visits) AS visits, sum(amount) AS amount,
               bool_or(day = visit_date) AS came_that_day
        FROM (SELECT *, explode(sequence(day, day + 6)) AS visit_date FROM account_days)
        GROUP BY place_id, visit_date, account_id
    ),
    weeks AS (
        SELECT place_id, visit_date, sum(visits) AS visits_7d, count(account_id) AS accounts_7d,
               CAST(coalesce(sum(amount), 0) AS decimal(22, 2)) AS amount_7d
        FROM account_weeks
        GROUP BY place_id, visit_date
        HAVING bool_or(came_that_day)
    )
    SELECT *, month_id(CAST(visit_date AS timestamp_ntz)) AS month_id
    FROM weeks SEMI JOIN affected USING (place_id, visit_date)
    """,
    "incremental",
    strategy="merge",
    unique_key=["place_id", "visit_date", "month_id"],
    layout=Layout(partition_by="month_id", gather=True),
    cursor="modified_at",
    cursor_source="seen_visits",
    stamp_run_id=True,
)


def incremental_rolling_window(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally update each place's rolling seven-day metrics over three runs.

    Each run rewrites only the dates whose window contains a new visit, however late it arrived.
    """
    warehouse = register_input_tables(spark, data_dir, warehouse, "src_visits")
    for cutoff in ("2024-02-01", "2024-02-29", None):
        warehouse.create_view("seen_visits", VISITS_AS_OF_SQL, {"before": cutoff})
        run_models(warehouse, [PLACE_WEEKS]).raise_for_errors()
    return warehouse.read(PLACE_WEEKS.name).drop("month_id")


def incremental_from_replica(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Sync live profiles from the replica over four runs and return each run's outcome per id."""
    warehouse = warehouse or Warehouse.scratch(spark)
    target = warehouse.table("live_profiles")
    ledger = Ledger(warehouse.table("live_profiles_ledger"))
    profiles = read_table(spark, data_dir, "replica_profiles")
    outcomes_by_run = {
        run_no: sync_from_replica(
            target, ledger, filter_synced_before(profiles, cutoff)
        )
        for run_no, cutoff in enumerate(
            ("2024-01-15", "2024-02-01", "2024-03-01", None), start=1
        )
    }
    return union_with_label("run_no", outcomes_by_run)


def incremental_partition_overwrite(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store visits partitioned by month, then overwrite partitions with recent completed visits."""
    visits = with_month_id(read_table(spark, data_dir, "src_visits"))
    visits = visits.select(
        "id", "month_id", "ts", "status", "amount", lit(1).alias("_run_id")
    )
    warehouse = warehouse or Warehouse.scratch(spark)
    table = warehouse.store(
        "visits", visits, Layout(partition_by="month_id", gather=True)
    )
    _, recent = split_by_time(visits.filter("status = 'done'"), "ts", "2024-01-15")
    incremental.insert_overwrite(table, recent.withColumn("_run_id", lit(2)))
    return table.read()


def incremental_aggregate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate visits per place, apply two change batches, and return totals after each run."""
    warehouse = warehouse or Warehouse.scratch(spark)
    totals = LiveTotals(
        warehouse.table("place_totals"),
        Ledger(warehouse.table("place_totals_ledger")),
        by=["place_id"],
        count="visits",
        sums={"amount": MONEY_TOTAL_TYPE},
    )
    snapshot = with_version_metadata(
        read_table(spark, data_dir, "src_visits"), timestamp_literal(SNAPSHOT_TIME)
    )
    change_batches = split_by_time(
        read_table_changes(spark, data_dir, "public.visits"),
        "received_at",
        "2024-03-15",
    )
    versioned_batches = [
        build_versioned_log(batch, "place_id bigint, amount decimal(12,2)")
        for batch in change_batches
    ]
    totals_by_run = {}
    for run_no, versions in enumerate([snapshot, *versioned_batches]):
        totals.apply(versions, f"run {run_no}")
        totals_by_run[run_no] = totals.read()
    return union_with_label("run_no", totals_by_run)


def schema_change_policies(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append accounts with ``country`` in place of ``age`` under each schema change policy."""
    warehouse = warehouse or Warehouse.scratch(spark)
    old_accounts, new_accounts = split_by_time(
        read_table(spark, data_dir, "src_accounts"), "modified_at", "2024-01-01"
    )

    def append_with_policy(policy: str) -> tuple[str, DataFrame]:
        table = warehouse.store(
            f"accounts_{policy}", old_accounts.select("id", "username", "age")
        )
        try:
            incremental.append(
                table, new_accounts.select("id", "username", "country"), policy
            )
        except SchemaChangeError as error:
            log.warning("batch refused: %s", error)
        return policy, table.read().withColumn(
            "table_columns", lit(",".join(table.schema.names))
        )

    results_by_policy = dict(
        run_in_parallel(spark, append_with_policy, incremental.SCHEMA_CHANGE_POLICIES)
    )
    return union_with_label("policy_name", results_by_policy).select(
        "policy_name", "id", "username", "age", "country", "table_columns"
    )


def snapshot_model_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of live profiles' country and tier from mid-month snapshots."""
    history = (warehouse or Warehouse.scratch(spark)).table("profile_history")
    profiles = read_table(spark, data_dir, "replica_profiles")
    tracked_cols = ["country", "tier"]
    for snapshot_time in (
        datetime(2024, 1, 15),
        datetime(2024, 2, 15),
        datetime(2024, 3, 15),
    ):
        live_profiles = get_current_state(
            filter_synced_before(profiles, snapshot_time), columns=tracked_cols
        )
        take_snapshot(
            history, live_profiles.select("id", *tracked_cols), ["id"], snapshot_time
        )
    return history.read().select("id", "valid_from", "valid_to", *tracked_cols)
