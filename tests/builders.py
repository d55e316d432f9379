"""Helpers for building test data."""

import json
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, raise_error, when

LOG_SCHEMA = "id bigint, value int, _version bigint, _is_deleted tinyint, _synced_at timestamp_ntz"


def day(day_of_month: int) -> datetime:
    """Return midnight on the given day of March 2024."""
    return datetime(2024, 3, day_of_month)


def second(offset: float) -> datetime:
    """Return the timestamp ``offset`` seconds after the start of March 2024."""
    return day(1) + timedelta(seconds=offset)


def change(
    lsn, op, row_id, row=None, *, old_id=None, table="public.users", received=1
) -> tuple:
    """Build a CDC record that arrived on day ``received``. The new ``row`` is a dict or string."""
    payload = json.dumps(row) if isinstance(row, dict) else row
    return lsn, lsn, day(1), day(received), table, op, row_id, old_id, payload, None


def with_failure_at(df: DataFrame, row_id: int) -> DataFrame:
    """Inject a failure into the task that processes ``row_id``."""
    id_or_error = when(col("id") == row_id, raise_error("task lost")).otherwise(
        col("id")
    )
    return df.repartition(3).withColumn("id", id_or_error)
