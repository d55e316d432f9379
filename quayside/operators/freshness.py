"""Source freshness checks based on the latest load timestamp."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from quayside.frames import column
from quayside.functions.times import timestamp_literal, seconds_between


@dataclass(frozen=True)
class FreshnessCheck:
    """A freshness check with a reference time and warning and error age thresholds."""

    check_time: datetime
    warn_after: timedelta
    error_after: timedelta

    def age_seconds(self, loaded_at: Column) -> Column:
        """Return the seconds from ``loaded_at`` to the check time, negative for a future load."""
        return seconds_between(loaded_at, timestamp_literal(self.check_time))

    def status(self, loaded_at: Column) -> Column:
        """Return ``pass``, ``warn`` or ``error``. A source that was never loaded is an error."""
        within_error_threshold = loaded_at >= timestamp_literal(
            self.check_time - self.error_after
        )
        within_warn_threshold = loaded_at >= timestamp_literal(
            self.check_time - self.warn_after
        )
        status = when(within_error_threshold & within_warn_threshold, "pass").when(
            within_error_threshold, "warn"
        )
        return status.otherwise("error")

    def of(
        self, df: DataFrame, source_name: str | Column, loaded_at_col: str
    ) -> DataFrame:
        """Compute freshness for one source, or per source if ``source_name`` is a Column."""
        last_loaded_at = F.max(column(loaded_at_col))
        metrics = [
            last_loaded_at.alias("last_loaded_at"),
            self.age_seconds(last_loaded_at).alias("age_seconds"),
            self.status(last_loaded_at).alias("status"),
        ]
        if isinstance(source_name, str):
            return df.select(lit(source_name).alias("source_name"), *metrics)
        return df.groupBy(source_name.alias("source_name")).agg(*metrics)
