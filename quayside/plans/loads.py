"""Table loading: write modes, schema contracts, batch validation, defaults, IDs and seeds."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, struct, when

from quayside.errors import ConfigError
from quayside.frames import align_to_schema
from quayside.operators.conform import conform_to_spec, fill_defaults
from quayside.operators.joins import lookup_join
from quayside.operators.ordered import with_global_row_number
from quayside.operators.versions import latest
from quayside.plans.audit import AuditLog
from quayside.schema.specs import TableSpec
from quayside.scratch import materialize, staged
from quayside.session import run_in_parallel
from quayside.sources.seeds import Seed, parse_lines, read_lines
from quayside.sources.tables import Layout, Table
from quayside.sources.warehouse import Warehouse

WRITE_MODES = ("keep", "replace", "truncate", "append")


def write_table(
    table: Table, df: DataFrame, if_exists: str = "keep", layout: Layout = Layout()
) -> None:
    """Create the table from ``df``, or apply the ``if_exists`` write mode if it already exists.

    ``keep`` leaves the table unchanged, ``replace`` overwrites its data and schema, ``truncate``
    overwrites its data but preserves its schema, and ``append`` adds the rows.
    """
    if if_exists not in WRITE_MODES:
        raise ConfigError(f"unknown write mode {if_exists!r}")
    if if_exists == "replace" or not table.exists:
        table.replace(df, layout)
    elif if_exists == "truncate":
        table.overwrite(align_to_schema(df, table.schema))
    elif if_exists == "append":
        table.append(df)


def load_conforming(
    df: DataFrame,
    spec: TableSpec,
    target: Table,
    quarantine: Table | None = None,
    token: str | None = None,
) -> None:
    """Append rows that conform to ``spec`` to ``target``, and invalid rows to ``quarantine``.

    Without a quarantine table, any invalid row fails the load and nothing is written. ``token`` is
    an idempotency key: tables that have already applied it are skipped. By default it is derived
    from the input files and the target's state, so a partially completed load is safe to retry.
    """
    validation = conform_to_spec(df, spec)
    load_number = target.properties.get("loads", 0) + 1
    input_hash = sha256("\n".join(sorted(df.inputFiles())).encode()).hexdigest()
    properties = {
        "token": token or f"{target.name} {load_number} {input_hash}",
        "loads": load_number,
    }

    def write_idempotently(table: Table, output_df: DataFrame) -> None:
        if not table.exists:
            table.replace(output_df, properties=properties)
        elif not table.has_applied(properties["token"]):
            table.append(output_df, properties)

    if quarantine is None:
        validation.enforce()
        write_idempotently(target, validation.accepted())
        return
    # Cast and validate in a single scan so that each row is written to exactly one table.
    with staged(validation.sorted_out()) as classified_df:
        for table, struct_col in ((quarantine, "rejected"), (target, "accepted")):
            write_idempotently(
                table,
                classified_df.filter(isnotnull(struct_col)).select(f"{struct_col}.*"),
            )


def append_valid_batches(
    target: Table, df: DataFrame, spec: TableSpec, batch_col: str, record_col: str
) -> DataFrame:
    """Append each batch whose rows all conform to ``spec``. Any invalid row rejects its batch.

    Returns each batch's ``outcome``, ``rows_offered``, ``bad_rows`` and ``first_bad_record``. Uses
    a single aggregation and a single write, regardless of the number of batches.
    """
    validation = conform_to_spec(df, spec)
    flagged_df = validation.rows.select(
        batch_col, record_col, (~validation.conforms).alias("_bad")
    )
    invalid_count = count_if("_bad")
    summary_df = materialize(
        flagged_df.groupBy(batch_col).agg(
            when(invalid_count == 0, "committed")
            .otherwise("rolled_back")
            .alias("outcome"),
            count("*").alias("rows_offered"),
            invalid_count.alias("bad_rows"),
            F.min(when(col("_bad"), col(record_col))).alias("first_bad_record"),
        )
    )
    rejected_batches_df = summary_df.filter("bad_rows > 0").select(
        struct(batch_col).alias("_batch")
    )
    typed_df = validation.typed(struct(batch_col).alias("_batch"))
    valid_df = lookup_join(typed_df, rejected_batches_df, ["_batch"], "left_anti").drop(
        "_batch"
    )
    write_table(target, valid_df, "append")
    return summary_df


def load_with_defaults(
    target: Table,
    df: DataFrame,
    spec: TableSpec,
    run_time: datetime,
    keep_nulls: bool = False,
) -> None:
    """Append the declared columns, filling disallowed nulls with defaults unless ``keep_nulls``."""
    spec.require_in(df.columns)
    df = align_to_schema(df, spec.schema)
    write_table(
        target, df if keep_nulls else fill_defaults(df, spec, run_time), "append"
    )


def get_next_id(table: Table, id_col: str) -> int:
    """Return the maximum of ``id_col`` plus one, or 1 if the table is empty or does not exist."""
    max_id = table.highest(id_col) if table.exists else None
    return int(max_id or 0) + 1


def append_with_sequential_ids(
    target: Table,
    df: DataFrame,
    order_by: Sequence[Column | str],
    id_col: str = "unique_id",
) -> None:
    """Append rows with sequential IDs in ``order_by`` order, starting after the current maximum."""
    write_table(
        target,
        with_global_row_number(df, order_by, id_col, start=get_next_id(target, id_col)),
        "append",
    )


def load_seed(warehouse: Warehouse, seed: Seed, lines: DataFrame | str) -> Table:
    """Overwrite a seed's table with the valid ``lines``, and ``<name>_rejected`` with the rest.

    ``lines`` is a directory of delimited files or a DataFrame returned by ``read_lines``. If the
    seed has a unique key, valid lines are deduplicated on it, keeping the highest ``line_id``.
    """
    if isinstance(lines, str):
        lines = read_lines(warehouse.spark, lines)
    parsed_df = parse_lines(lines, seed)
    valid_df = parsed_df.filter("reason IS NULL").select(
        "row.*", col("line_id").alias("_line_id")
    )
    if seed.unique_key:
        valid_df = latest(valid_df, seed.unique_key, ["_line_id"])
    rejected_df = parsed_df.filter("reason IS NOT NULL").select(
        "file_name", "line_no", "line_text", "reason"
    )
    outputs = {
        f"{seed.name}_rejected": rejected_df,
        seed.name: valid_df.drop("_line_id"),
    }
    run_in_parallel(
        warehouse.spark, lambda name: warehouse.store(name, outputs[name]), outputs
    )
    return warehouse.table(seed.name)


def refresh_project(
    warehouse: Warehouse, seeds: Iterable[tuple[Seed, DataFrame | str]]
) -> None:
    """Prepare a warehouse for model runs by creating its audit table and loading the seeds."""
    AuditLog.open(warehouse)
    for seed, lines in seeds:
        load_seed(warehouse, seed, lines)
