"""Health reports for the CDC stream: ordering, field usage, volume and lag."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    lit,
    map_entries,
    map_from_entries,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    timestamp_add,
    transform_values,
    when,
)

from quayside.errors import ConfigError
from quayside.functions.text import qualified_table_name
from quayside.functions.times import micros_between, timestamp_literal
from quayside.operators.changes import (
    decode_replica_identity,
    is_delete,
    with_raw_fields,
)
from quayside.operators.freshness import FreshnessCheck
from quayside.operators.ordered import Timeline, running_max, running_min


def find_late_arrivals(changes: DataFrame) -> DataFrame:
    """Return the changes that arrived after a newer change to the same row.

    ``overtaken_by`` is the highest LSN that arrived earlier, and ``late_micros`` is the time since
    the first newer change arrived. A running minimum and maximum avoid pairwise comparisons.
    """
    row_key = ["row_id", "source_table"]
    lsn = col("lsn")
    received_at = col("received_at")
    # Duplicates do not affect a running min or max, so only the few late rows are deduplicated.
    # Until then the input partition ID breaks ties, so a timeline can split long runs of duplicates.
    raw = changes.select(*row_key, lsn, received_at).withColumn(
        "_task", spark_partition_id()
    )
    in_log_order = Timeline.of(raw, row_key, ["lsn", "_task"])
    arrivals = in_log_order.backward(_first_newer=running_min(received_at))
    # Break arrival time ties by ascending LSN, so simultaneous arrivals never mark each other late.
    in_arrival_order = arrivals.reordered(
        ["received_at", "lsn", "_task"], sample_from=raw
    )
    arrivals = in_arrival_order.forward(overtaken_by=running_max(lsn)).rows
    late_micros = micros_between(col("_first_newer"), received_at).alias("late_micros")
    late_df = arrivals.filter("overtaken_by > lsn")
    return late_df.select(
        "lsn", "source_table", "row_id", "overtaken_by", late_micros
    ).distinct()


def summarize_field_usage(changes: DataFrame, source_columns: DataFrame) -> DataFrame:
    """Report counts, first and last seen times, and ``in_catalog`` per table and payload field."""
    is_null = transform_values("sent", lambda _, value: value.isNull())
    # Payloads have few distinct shapes, so pre-aggregate by shape before exploding the fields.
    shapes = (
        with_raw_fields(changes)
        .groupBy("source_table", map_entries(is_null).alias("shape"))
        .agg(
            count_distinct("lsn").alias("changes"),
            F.min("commit_ts").alias("first_seen"),
            F.max("commit_ts").alias("last_seen"),
        )
    )
    # Append a null sentinel field to every shape; its count is the table total.
    fields = (
        shapes.withColumn("field", explode(expr("concat(shape, array(NULL))")))
        .groupBy("source_table", col("field.key").alias("field_name"))
        .agg(
            F.sum("changes").alias("changes"),
            expr("sum(if(field.value, changes, 0))").alias("null_values"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    total = F.max("changes").over(Window.partitionBy("source_table"))
    catalog = source_columns.select(
        qualified_table_name("schema_name", "table_name").alias("source_table"),
        col("column_name").alias("field_name"),
        lit(True).alias("in_catalog"),
    ).distinct()
    return (
        fields.withColumn("absent", total - col("changes"))
        .filter("field_name IS NOT NULL")
        .join(catalog, ["source_table", "field_name"], "left")
        .fillna({"in_catalog": False})
        .select(
            "source_table",
            "field_name",
            "changes",
            "null_values",
            "absent",
            "first_seen",
            "last_seen",
            "in_catalog",
        )
    )


def summarize_identity_usage(
    changes: DataFrame, source_columns: DataFrame
) -> DataFrame:
    """Report each catalog table's replica identity and how many changes include old values."""
    counts = (
        changes.filter("op IN ('U', 'D')")
        .selectExpr(
            "source_table",
            "lsn",
            "isnotnull(old_id) AS id",
            "isnotnull(old_row) AS row",
        )
        .distinct()
        .groupBy("source_table")
        .agg(
            count("*").alias("changes"),
            count_if("id").alias("with_old_id"),
            count_if("row").alias("with_old_row"),
        )
    )
    tables = source_columns.select(
        "schema_name", "table_name", "identity_code"
    ).distinct()
    return (
        tables.withColumn(
            "replica_identity", decode_replica_identity(col("identity_code"))
        )
        .withColumn("source_table", qualified_table_name("schema_name", "table_name"))
        .join(counts, "source_table", "left")
        .drop("source_table")
        .fillna(0)
    )


def summarize_table_status(changes: DataFrame, freshness: FreshnessCheck) -> DataFrame:
    """Report volume, key count, deleted fraction, latest LSN, sync lag and freshness per table."""
    per_change = changes.groupBy(
        "source_table", "row_id", "lsn", "op", "received_at"
    ).count()
    per_key = per_change.groupBy("source_table", "row_id").agg(
        F.sum("count").alias("deliveries"),
        count("*").alias("changes"),
        F.max("lsn").alias("lsn"),
        F.max(when(is_delete(), col("lsn"))).alias("last_delete"),
        F.max("received_at").alias("received_at"),
    )
    deleted_keys = count_if(col("last_delete") == col("lsn"))
    last_synced_at = F.max("received_at")
    return per_key.groupBy("source_table").agg(
        F.sum("deliveries").alias("deliveries"),
        F.sum("changes").alias("changes"),
        count("*").alias("key_count"),
        deleted_keys.alias("deleted_keys"),
        (deleted_keys / count("*")).alias("deleted_share"),
        F.max("lsn").alias("max_version"),
        last_synced_at.alias("last_synced_at"),
        freshness.age_seconds(last_synced_at).alias("lag_seconds"),
        freshness.status(last_synced_at).alias("status"),
    )


def detect_volume_anomalies(
    changes: DataFrame,
    learn_from: date,
    score_from: date,
    score_to: date,
    sigmas: float = 3.0,
) -> DataFrame:
    """Flag anomalous hourly change counts per table from ``score_from`` through ``score_to``.

    The preceding days, starting at ``learn_from``, give the baseline mean (``expected``) and
    standard deviation (``spread``) for each hour of the day. A count more than ``sigmas`` standard
    deviations above or below the mean is a ``burst`` or a ``stall``. The threshold uses a standard
    deviation of at least 1, so single changes do not trigger alerts on low-volume tables.
    """
    baseline_days = (score_from - learn_from).days
    if baseline_days < 2 or score_to < score_from:
        raise ConfigError(
            "volume anomalies need two days to learn from and one to score"
        )
    scored_hours = (score_to + timedelta(days=1) - score_from).days * 24
    hour = datediff("commit_ts", lit(score_from)) * 24 + F.hour("commit_ts")
    # Hours are offsets from the first scored hour; those outside both periods are grouped as null.
    hourly = changes.groupBy(
        "source_table",
        when(hour.between(-24 * baseline_days, scored_hours - 1), hour).alias("hour"),
    ).agg(count_distinct("lsn").alias("changes"))
    hourly_entry = when(col("hour").isNotNull(), struct("hour", "changes"))
    tables = hourly.groupBy("source_table").agg(
        map_from_entries(collect_list(hourly_entry)).alias("counts")
    )
    scored = tables.withColumn("hour", explode(sequence(lit(0), lit(scored_hours - 1))))
    baseline = f"transform(sequence(1, {baseline_days}), day -> coalesce(counts[hour % 24 - 24 * day], 0))"
    sum_of_squares = (
        "aggregate(learned, 0D, (total, count) -> total + pow(count - expected, 2))"
    )
    margin = sigmas * greatest("spread", lit(1.0))
    verdict = (
        when(col("changes") > col("expected") + margin, "burst")
        .when(col("changes") < col("expected") - margin, "stall")
        .otherwise("normal")
    )
    return (
        scored.selectExpr(
            "*", "coalesce(counts[hour], 0) AS changes", f"{baseline} AS learned"
        )
        .withColumn(
            "expected", expr("aggregate(learned, 0L, (a, b) -> a + b)") / baseline_days
        )
        .withColumn("spread", sqrt(expr(sum_of_squares) / (baseline_days - 1)))
        .select(
            "source_table",
            timestamp_add("HOUR", col("hour"), timestamp_literal(score_from)).alias(
                "hour_start"
            ),
            "changes",
            "expected",
            "spread",
            verdict.alias("verdict"),
        )
    )
