"""Jobs that route, repair and monitor the change data capture (CDC) feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, coalesce, col, count, lit

from quayside.frames import union_all
from quayside.functions.times import timestamp_literal
from quayside.jobs.app import FRESHNESS, PLACE_FIELDS, SNAPSHOT_TIME, read_table_changes
from quayside.operators import feed_health, routing
from quayside.operators.changes import (
    to_versioned_rows,
    build_before_images,
    changed_columns,
    fill_unchanged_values,
    parse_valid_changes,
    is_rejected_by_identity,
)
from quayside.operators.lineage import resolve_final_keys
from quayside.operators.versions import (
    is_live,
    with_version_metadata,
    get_latest_versions_by_subset,
)
from quayside.sources.datasets import read_table
from quayside.sources.tables import Layout
from quayside.sources.warehouse import Warehouse

PUBLICATIONS = {
    "core": ["public.accounts", '"public"."places"', "app.public.visits"],
    "restricted": ["private.accounts", "accounts", "public.accounts"],
}


def change_route(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store each change under every destination of its table, keeping only declared fields."""
    input_tables = ("change_feed", "mirror_mappings", "declared_columns")
    routed = routing.route_changes(
        *(read_table(spark, data_dir, name) for name in input_tables)
    )
    warehouse = warehouse or Warehouse.scratch(spark)
    target = warehouse.store(
        "routed_changes", routed, Layout(partition_by="destination")
    )
    return target.read().drop("new_row").fillna({"destination": ""})


def change_publication_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes included in each publication."""
    feed = read_table(spark, data_dir, "change_feed")
    changes = feed.select("lsn", "source_table", "op", "row_id").distinct()
    return routing.join_publications(changes, PUBLICATIONS)


def change_unroutable(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine unroutable changes and count routing outcomes per source table."""
    input_tables = (
        "change_feed",
        "mirror_mappings",
        "source_columns",
        "declared_columns",
    )
    changes, *config = (read_table(spark, data_dir, name) for name in input_tables)
    warehouse = warehouse or Warehouse.scratch(spark)
    quarantined = warehouse.store(
        "change_quarantine", routing.find_unroutable_changes(changes, *config)
    ).read()
    # Any change not quarantined was routed, so the payloads need not be parsed again.
    lsns = changes.select("lsn", "source_table").dropDuplicates(["lsn"])
    outcomes = lsns.join(quarantined.select("lsn", "reason"), "lsn", "left")
    outcome = coalesce("reason", lit("routed")).alias("outcome")
    return outcomes.groupBy("source_table", outcome).agg(
        count("*").alias("changes"),
        F.min("lsn").alias("first_lsn"),
        F.max("lsn").alias("last_lsn"),
    )


def change_before_image(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build before images of places for each replica identity and quarantine rejected changes."""
    place_changes = read_table_changes(spark, data_dir, "public.places")
    before_images = build_before_images(
        place_changes,
        identities=["default", "index", "full", "nothing"],
        fields="zone_code string, longitude double, latitude double",
        index=["zone_code"],
    )
    rejected = place_changes.filter(is_rejected_by_identity(lit("nothing"))).distinct()
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.store(
        "change_quarantine", rejected.withColumn("reason", lit("no_replica_identity"))
    )
    return before_images


def change_identity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source table's replica identity with the before images its changes contain."""
    return feed_health.summarize_identity_usage(
        read_table(spark, data_dir, "change_feed"),
        read_table(spark, data_dir, "source_columns"),
    )


def change_key_update_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live places with and without deleting the old key on a primary key update."""
    places = read_table(spark, data_dir, "src_places").select("id", "zone_code")
    snapshot = with_version_metadata(places, timestamp_literal(SNAPSHOT_TIME))
    parsed = parse_valid_changes(
        read_table_changes(spark, data_dir, "public.places"), "zone_code string"
    )
    values = {"zone_code": col("payload.zone_code"), "as_sent": lit(True)}
    versions = to_versioned_rows(parsed, values, honour_key_updates=True)
    # Tombstones generated for old keys have no values, so only they have a null as_sent.
    version_log = union_all([snapshot.withColumn("as_sent", lit(True)), versions])
    latest = get_latest_versions_by_subset(
        version_log, "honour_key_updates", {True: lit(True), False: col("as_sent")}
    )
    return latest.filter(is_live()).select(
        "honour_key_updates", "id", "zone_code", "_version"
    )


def change_unchanged_value_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill ``bio`` in account changes, since updates omit it when it is unchanged."""
    accounts = read_table(spark, data_dir, "src_accounts")
    return fill_unchanged_values(
        read_table_changes(spark, data_dir, "public.accounts"), accounts, "bio"
    )


def change_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's payload fields, when first seen and whether in the source catalog."""
    return feed_health.summarize_field_usage(
        read_table(spark, data_dir, "change_feed"),
        read_table(spark, data_dir, "source_columns"),
    )


def change_column_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns changed by each place update and flag whether any are replicated."""
    updates = changed_columns(
        read_table_changes(spark, data_dir, "public.places"), PLACE_FIELDS
    )
    replicated_cols = lit(["id", "longitude", "latitude"])
    return updates.withColumn(
        "affects_replica", arrays_overlap("changed_columns", replicated_cols)
    )


def change_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving changes that would overwrite newer ones if applied in arrival order."""
    return feed_health.find_late_arrivals(read_table(spark, data_dir, "change_feed"))


def change_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag volume spikes and drops in March's fourth week, using the first three as a baseline."""
    return feed_health.detect_volume_anomalies(
        read_table(spark, data_dir, "change_feed"),
        learn_from=date(2024, 3, 1),
        score_from=date(2024, 3, 22),
        score_to=date(2024, 3, 28),
    )


def replication_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report change volume, key count, deleted ratio, log position and lag per source table."""
    return feed_health.summarize_table_status(
        read_table(spark, data_dir, "change_feed"), FRESHNESS
    )


def key_change_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each changed primary key to its final value, for repairing stale references."""
    return resolve_final_keys(read_table(spark, data_dir, "change_feed"))
