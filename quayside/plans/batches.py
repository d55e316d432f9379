"""Build a large model in batches, so that a failure only requires rebuilding one batch."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from quayside.errors import ConfigError
from quayside.frames import column
from quayside.functions.times import literal
from quayside.sources.tables import AuditCallback, Layout, Table

Bound = date | int


@dataclass(frozen=True)
class BatchRange:
    """One batch's range, from ``start`` (inclusive) to ``end`` (exclusive), numbered from 1."""

    number: int
    column: str
    start: Bound
    end: Bound
    source: str | None = None

    @property
    def contains(self) -> Column:
        value = column(self.column)
        return (value >= literal(self.start)) & (value < literal(self.end))


@dataclass(frozen=True)
class RangeBatches:
    """A time or integer ``column`` range split into batches of ``size``; the last may be smaller.

    ``source`` names the one input that ``Run.ref`` filters to the batch. Others are read in full.
    """

    column: str
    start: Bound
    end: Bound
    size: timedelta | int
    source: str | None = None

    def __post_init__(self):
        if self.start + self.size <= self.start:
            raise ConfigError("the batch size must be positive")

    def __iter__(self) -> Iterator[BatchRange]:
        batch_no, start = 1, self.start
        while start < self.end:
            yield BatchRange(
                batch_no,
                self.column,
                start,
                min(start + self.size, self.end),
                self.source,
            )
            batch_no, start = batch_no + 1, start + self.size


def build_missing_batches(
    table: Table,
    batches: RangeBatches,
    build: Callable[[BatchRange], DataFrame],
    audit: AuditCallback | None = None,
) -> list[BatchRange]:
    """Write ``build(batch)`` to its own partition for each batch missing from the table.

    Rows are tagged with ``batch_no``, ``batch_start`` and ``batch_end``. The table records the
    bounds of each completed batch, so an interrupted build resumes where it stopped, and a batch
    whose bounds have changed is rebuilt. Returns the batches that were built.
    """
    expected_bounds = {
        str(b.number): f"{b.column} from {b.start} to {b.end}" for b in batches
    }
    built_batches = []
    for batch in batches:
        completed_bounds = table.properties.get("slices", {})
        valid_bounds = dict(completed_bounds.items() & expected_bounds.items())
        batch_no = str(batch.number)
        if batch_no in valid_bounds and valid_bounds == completed_bounds:
            continue
        batch_df = build(batch).withColumns(
            {
                "batch_no": lit(batch.number),
                "batch_start": literal(batch.start),
                "batch_end": literal(batch.end),
            }
        )
        properties = {"slices": {**valid_bounds, batch_no: expected_bounds[batch_no]}}
        if completed_bounds:
            table.overwrite(
                batch_df,
                [batch_no, *completed_bounds.keys() - valid_bounds.keys()],
                properties,
                audit,
            )
        else:
            table.replace(batch_df, Layout(partition_by="batch_no"), properties, audit)
        built_batches.append(batch)
    return built_batches
