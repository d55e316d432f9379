"""Streaming jobs that maintain their results incrementally.

Each job processes the available input files in micro-batches, then stops. Rerunning it with the
same warehouse resumes from the checkpoint and processes only new files.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.functions.masks import static_mask
from quayside.functions.times import MINUTE, SECOND, date_id
from quayside.jobs.app import CPU_METRIC, MONEY_TOTAL_TYPE
from quayside.operators.changes import filter_by_source_table, with_payload
from quayside.operators.joins import lookup_join
from quayside.plans.ledger import Ledger, LiveTotals
from quayside.sources.datasets import read_table, get_table_path
from quayside.sources.warehouse import Warehouse
from quayside.streaming.change_sinks import (
    CurrentRowsSink,
    HourlyLagSink,
    append_idempotent,
)
from quayside.streaming.feeds import (
    MAX_BATCH_BYTES,
    catch_up,
    get_checkpoint_dir,
    read_feed,
)
from quayside.streaming.metric_sinks import PeriodRateSink, SampleGapSink

# Three scrape intervals.
SCRAPE_TOLERANCE = 15 * SECOND


@dataclass(frozen=True)
class Feed:
    """File source settings: an optional input ``folder`` override and the micro-batch size."""

    folder: str | None = None
    batch_bytes: int = MAX_BATCH_BYTES

    def read(
        self, spark: SparkSession, data_dir: str, table: str, columns: list[str]
    ) -> DataFrame:
        path = self.folder or get_table_path(data_dir, table)
        schema = spark.read.parquet(path).select(columns).schema
        return read_feed(spark, path, schema, self.batch_bytes)


def stream_current_state(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Maintain the current payload of every live row across all source tables."""
    warehouse = warehouse or Warehouse.scratch(spark)
    name = "current_rows"
    columns = [
        "received_at",
        "source_table",
        "row_id",
        "lsn",
        "commit_ts",
        "op",
        "new_row",
    ]
    changes = feed.read(spark, data_dir, "change_feed", columns)
    catch_up(
        changes,
        CurrentRowsSink(warehouse, name).apply,
        get_checkpoint_dir(warehouse, name),
    )
    return warehouse.read(name)


def stream_live_totals(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Maintain live profile counts, seats and credit per country and tier."""
    warehouse = warehouse or Warehouse.scratch(spark)
    name = "profile_totals"
    totals = LiveTotals(
        warehouse.table(name),
        Ledger(warehouse.table(f"{name}_ledger")),
        by=["country", "tier"],
        count="profiles",
        sums={"seats": "bigint", "credit": MONEY_TOTAL_TYPE},
        buckets=4,
    )
    columns = ["_synced_at", "id", "_version", "_is_deleted", *totals.by, *totals.sums]
    versions = feed.read(spark, data_dir, "replica_profiles", columns)
    catch_up(versions, totals.apply, get_checkpoint_dir(warehouse, name))
    return totals.read()


def stream_replication_lag(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Track change counts, delete counts and capture lag per source table and hour."""
    warehouse = warehouse or Warehouse.scratch(spark)
    name = "replication_hours"
    sink = HourlyLagSink(warehouse, name)
    columns = ["received_at", "source_table", "lsn", "commit_ts", "op"]
    changes = feed.read(spark, data_dir, "change_feed", columns)
    catch_up(changes, sink.apply, get_checkpoint_dir(warehouse, name))
    return sink.read()


def stream_masked_enrichment(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Deduplicate new visits and enrich them with the account's country and masked username."""
    warehouse, name = warehouse or Warehouse.scratch(spark), "new_visits"
    accounts = read_table(spark, data_dir, "src_accounts").select(
        col("id").alias("account_id"),
        "country",
        static_mask(col("username")).alias("username"),
    )
    columns = ["received_at", "source_table", "row_id", "lsn", "op", "new_row"]
    changes = feed.read(spark, data_dir, "change_feed", columns)
    inserts = filter_by_source_table(changes, "public.visits").filter("op = 'I'")
    visits = (
        with_payload(
            inserts, "account_id bigint, ts timestamp_ntz, amount decimal(12,2)"
        )
        .filter("payload IS NOT NULL")
        .withColumns({"visit_id": col("row_id"), "date_id": date_id("payload.ts")})
        .select(
            "lsn",
            "received_at",
            "visit_id",
            "payload.account_id",
            "date_id",
            "payload.amount",
        )
    )

    def write_batch(batch: DataFrame, token: str) -> None:
        def enrich(new_visits: DataFrame) -> DataFrame:
            return lookup_join(new_visits, accounts, ["account_id"], sample_from=batch)

        append_idempotent(warehouse.table(name), batch, token, enrich)

    catch_up(visits, write_batch, get_checkpoint_dir(warehouse, name))
    return warehouse.read(name).select(
        "lsn", "visit_id", "account_id", "date_id", "amount", "country", "username"
    )


def stream_cpu_rate(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Compute each container's CPU rate in one-minute windows."""
    warehouse = warehouse or Warehouse.scratch(spark)
    name = "cpu_minutes"
    sink = PeriodRateSink(warehouse, name, ["container_id"], MINUTE)
    columns = ["ts", "container_id", "metric", "reading"]
    samples = feed.read(spark, data_dir, "metric_samples", columns)
    cpu = samples.filter(col("metric") == CPU_METRIC).drop("metric")
    catch_up(cpu, sink.apply, get_checkpoint_dir(warehouse, name))
    return sink.read().withColumnsRenamed(
        {"period_start": "minute_start", "rate": "cpu_rate"}
    )


def stream_scrape_gaps(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Detect gaps in which a container reported no valid sample for any metric."""
    warehouse = warehouse or Warehouse.scratch(spark)
    name = "scrape_gaps"
    sink = SampleGapSink(warehouse, name, ["container_id"], SCRAPE_TOLERANCE)
    columns = ["ts", "container_id", "reading"]
    samples = feed.read(spark, data_dir, "metric_samples", columns)
    catch_up(samples, sink.apply, get_checkpoint_dir(warehouse, name))
    return sink.read()
