"""Configuration for a mirror, which replicates source tables into the warehouse."""

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from quayside.errors import ConfigError
from quayside.operators.changes import REPLICA_IDENTITIES
from quayside.operators.columns import undeclared
from quayside.schema.identifiers import destination_table, source_table
from quayside.schema.specs import TableSpec


@dataclass(frozen=True)
class TableMapping:
    """A mapping from a source table to its destination.

    ``key`` is the column populated from a change's ``row_id``. It is the replica's primary key
    unless the destination declares its own. ``snapshot_position`` is the LSN of the snapshot.

    Source columns that the destination does not declare are dropped. ``exclude`` lists additional
    columns to drop, which matters for columns added to the source later.

    ``long_columns`` are omitted from updates when unchanged, so the replica retains their last
    received value. ``unbounded_numerics`` are arbitrary-precision numbers sent as strings.
    """

    source: str
    destination: str
    key: str = "id"
    exclude: Sequence[str] = ()
    replica_identity: str = "default"
    long_columns: Sequence[str] = ()
    unbounded_numerics: Sequence[str] = ()
    snapshot_position: int = 0

    @property
    def source_table(self) -> str:
        return source_table(self.source)

    @property
    def destination_table(self) -> str:
        return destination_table(self.destination)

    def key_in(self, spec: TableSpec) -> list[str]:
        """Return the replica's primary key columns."""
        return spec.key or [self.key]

    def undeclared_in(self, spec: TableSpec) -> list[str]:
        """Return columns referenced by this mapping but missing from the destination spec."""
        referenced_cols = [
            *self.key_in(spec),
            *self.long_columns,
            *self.unbounded_numerics,
        ]
        return undeclared(referenced_cols, spec.names)


@dataclass(frozen=True)
class MirrorConfig:
    """Table mappings and replication settings for a mirror."""

    name: str
    mappings: Sequence[TableMapping]
    publication: Sequence[str] | None = (
        None  # tables to stream changes for; defaults to all
    )

    do_initial_snapshot: bool = True
    initial_snapshot_only: bool = False
    resync: bool = False
    snapshot_rows_per_partition: int = 1_000_000
    snapshot_workers: int = 4
    snapshot_tables_in_parallel: int = 2

    max_batch_size: int = (
        1_000_000  # in changes; a batch reads whole files, and at least one
    )
    bytes_per_change: int = (
        40  # estimate; feed files report their size but not their row count
    )
    flush_interval: timedelta = timedelta(seconds=60)
    compact_after: int | None = None  # in batches; by default every version is retained

    soft_delete_column: str = "_is_deleted"
    synced_at_column: str = "_synced_at"
    honour_key_updates: bool = False  # a primary key update deletes the old key
    keep_nulls: bool = (
        True  # if False, fill nulls in non-nullable columns with defaults
    )
    add_new_columns: bool = (
        False  # schema evolution: add new source fields as string columns
    )
    unbounded_numerics_as_text: bool = (
        False  # if False, use decimal(38,18) and quarantine overflow
    )

    @property
    def streamed_tables(self) -> list[str]:
        """The source tables that are both mapped and published."""
        mapped = {mapping.source_table for mapping in self.mappings}
        published = (
            mapped if self.publication is None else map(source_table, self.publication)
        )
        return sorted(mapped.intersection(published))

    def validate(
        self, sources: Collection[str] | None, table_specs: Mapping[str, TableSpec]
    ) -> None:
        """Raise one error for all invalid mappings. Skip source checks if ``sources`` is None."""
        errors = [] if self.mappings else ["it maps no table"]
        for mapping in self.mappings:
            try:
                if sources is not None and mapping.source_table not in sources:
                    errors.append(f"the source {mapping.source} was not found")
                if mapping.destination_table not in table_specs:
                    errors.append(
                        f"the destination {mapping.destination} is not declared"
                    )
                elif missing_cols := mapping.undeclared_in(
                    table_specs[mapping.destination_table]
                ):
                    errors.append(
                        f"{mapping.destination} does not declare the columns {missing_cols}"
                    )
            except ConfigError as error:
                errors.append(str(error))
            if mapping.replica_identity not in REPLICA_IDENTITIES.values():
                errors.append(
                    f"{mapping.source} has the unknown identity {mapping.replica_identity!r}"
                )
        if not errors:
            destination_counts = Counter(
                mapping.destination_table for mapping in self.mappings
            )
            errors = [
                f"{name} has several sources"
                for name, count in destination_counts.items()
                if count > 1
            ]
        if errors:
            raise ConfigError(f"mirror {self.name}: {'; '.join(errors)}")
