"""The audit table, with one record per model per run."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql.functions import col

from quayside.frames import collect_metadata, literal_rows
from quayside.sources.tables import Table
from quayside.sources.warehouse import Warehouse

AUDIT_TABLE = "audit_runs"
AUDIT_SCHEMA = (
    "run_id int, model_name string, status string, started_at timestamp_ntz, "
    "ended_at timestamp_ntz, rows_written bigint, error string"
)


class AuditRecord(NamedTuple):
    """The outcome of one model in a run. ``status`` is success, error, skipped or reused."""

    run_id: int
    model_name: str
    status: str
    started_at: datetime
    ended_at: datetime
    rows_written: int | None = None
    error: str | None = None


@dataclass(frozen=True)
class AuditLog:
    """A warehouse's audit table."""

    table: Table

    @classmethod
    def open(cls, warehouse: Warehouse) -> "AuditLog":
        """Open the audit table, creating it if it does not exist."""
        table = warehouse.table(AUDIT_TABLE)
        if not table.exists:
            table.create(AUDIT_SCHEMA)
        return cls(table)

    @property
    def last_run_id(self) -> int:
        """The ID of the latest run, or 0 before the first run."""
        return self.table.properties.get("last_run_id", 0)

    def start_run(self) -> int:
        """Allocate the next run ID. It is never reused, even if this run crashes."""
        run_id = self.last_run_id + 1
        self.table.set_properties({"last_run_id": run_id})
        return run_id

    def append(self, records: Sequence[AuditRecord]) -> None:
        if records:
            self.table.append(
                literal_rows(self.table.spark, records, AUDIT_SCHEMA).coalesce(1)
            )

    def finished_models(self, run_id: int) -> set[str]:
        """Return the names of the models that a retry of the given run can skip."""
        is_finished = (col("run_id") == run_id) & col("status").isin(
            "success", "reused"
        )
        names_df = self.table.read().filter(is_finished).select("model_name")
        return {row.model_name for row in collect_metadata(names_df, "models")}
