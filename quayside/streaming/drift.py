"""Detect and repair drift between replicas and their source tables."""

from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
)

from quayside.frames import union_with_label, literal_rows, alias_columns
from quayside.functions.text import names_where
from quayside.functions.times import utc_now
from quayside.operators.versions import is_live
from quayside.streaming.mirror import Mirror, SourceTables
from quayside.streaming.replicas import Replica

DRIFT_KINDS = ("missing", "surplus", "stale")
REPORT_SCHEMA = "destination string, source_rows bigint, missing bigint, surplus bigint, stale bigint"


@dataclass(frozen=True)
class DriftResult:
    """The drifted ``keys`` and a ``report`` of source row and drift counts per destination."""

    keys: DataFrame
    report: DataFrame


def check_drift(mirror: Mirror, sources: SourceTables) -> DriftResult:
    """Compare all of a mirror's replicas with the current ``sources`` without modifying either.

    Results are stored in ``<mirror>_drift`` and ``<mirror>_drift_report``. Report metrics are
    collected while the keys are written, so a source with no invalid rows is read only once.
    """
    warehouse = mirror.warehouse
    replicas = mirror.replicas
    mirror.config.validate(
        sources, {name: replica.declared for name, replica in replicas.items()}
    )
    source_dfs = {
        name: sources[replica.mapping.source_table]
        for name, replica in replicas.items()
    }
    scan_metrics = {}
    comparison_metrics = {}
    drift_dfs = {}
    for name, replica in replicas.items():
        scan_metrics[name], comparison_metrics[name] = Observation(), Observation()
        source_df = source_dfs[name].observe(
            scan_metrics[name], count("*").alias("source_rows")
        )
        drift_dfs[name] = find_drifted_keys(
            replica, source_df, comparison_metrics[name]
        )
    keys_df = warehouse.store(
        f"{mirror.config.name}_drift", union_with_label("destination", drift_dfs)
    ).read()

    def build_report_row(name: str) -> tuple:
        counts = comparison_metrics[name].get
        row_count = counts["source_rows"]
        # The comparison omits rejected rows and the scan double-counts retried tasks, so the
        # counts are exact if they agree. A scan that emits no rows may report no count at all.
        if not row_count or row_count != scan_metrics[name].get["source_rows"]:
            row_count = source_dfs[name].count()
        return name, row_count, *(counts[kind] for kind in DRIFT_KINDS)

    report_df = literal_rows(
        warehouse.spark, map(build_report_row, replicas), REPORT_SCHEMA
    ).coalesce(1)
    return DriftResult(
        keys_df, warehouse.store(f"{mirror.config.name}_drift_report", report_df).read()
    )


def repair_drift(
    mirror: Mirror,
    sources: SourceTables,
    position: int,
    run_time: datetime | None = None,
) -> DriftResult:
    """Stop a mirror, append a corrected version of each drifted key, and return the detected drift.

    Unlike a resync, this preserves history and writes only the differences. ``sources`` must
    include all changes before the log ``position``, which versions the repairs and must not match
    any change's position. Late changes therefore cannot undo a repair, while newer ones supersede
    it. Keys the stream has already advanced past ``position`` are skipped, so reruns are safe.
    """
    mirror.stop()
    drift = check_drift(mirror, sources)
    run_time = run_time or utc_now()
    for name, replica in mirror.replicas.items():
        is_behind = coalesce(replica.versioning.version, lit(0)) < position
        keys_df = drift.keys.filter((col("destination") == name) & is_behind).select(
            replica.key
        )
        if not keys_df.isEmpty():
            replica.mend(
                keys_df, sources[replica.mapping.source_table], position, run_time
            )
    return drift


def find_drifted_keys(
    replica: Replica, source_df: DataFrame, observation: Observation | None = None
) -> DataFrame:
    """Return the keys that are ``missing``, ``surplus`` or ``stale`` in a replica.

    Each key includes its ``differing_columns`` and latest version. The source is first cast to the
    replica's types, so rows the mirror would reject are not reported as missing. ``observation``
    records the number of ``source_rows`` compared and the count of each kind of drift.
    """
    key_cols = replica.key
    version_col = replica.versioning.version
    expected_df = replica.snapshot_rows(source_df, utc_now())
    value_cols = [name for name in expected_df.columns if name not in key_cols]
    expected_df = expected_df.select(
        struct(*key_cols).alias("key"), struct("*").alias("wanted")
    )
    live_row = when(
        is_live(replica.versioning), struct(version_col, *value_cols)
    ).alias("live")
    actual_df = replica.newest().select(
        struct(*key_cols).alias("key"), live_row, version_col
    )

    in_both = isnotnull("wanted") & isnotnull("live")
    mismatches = {
        c: in_both & ~col("wanted")[c].eqNullSafe(col("live")[c]) for c in value_cols
    }
    drift_kind = (
        when(reduce(or_, mismatches.values(), lit(False)), "stale")
        .when(~in_both & isnotnull("wanted"), "missing")
        .when(~in_both & isnotnull("live"), "surplus")
    )
    joined_df = expected_df.join(actual_df, "key", "full").withColumn(
        "drift", drift_kind
    )
    if observation is not None:
        drift_counts = {kind: count_if(col("drift") == kind) for kind in DRIFT_KINDS}
        joined_df = joined_df.observe(
            observation,
            count("wanted").alias("source_rows"),
            *alias_columns(drift_counts),
        )
    drift_df = joined_df.filter("drift IS NOT NULL")
    return drift_df.select(
        "key.*",
        "drift",
        names_where(mismatches).alias("differing_columns"),
        version_col,
    )
