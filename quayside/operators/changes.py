"""Parse the source's change data capture (CDC) stream and convert changes to versioned rows.

Each change stores its after image as JSON text in ``new_row``. ``lsn`` is its position in the
source log and defines the order of changes; a redelivered change has the same ``lsn``.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    map_contains_key,
    struct,
    when,
)
from pyspark.sql.types import StructType

from quayside.frames import as_schema, column, spread, union_all, with_expensive_column
from quayside.functions.json_text import (
    is_json_object,
    parse_json_struct,
    parse_json_map,
)
from quayside.functions.text import names_where
from quayside.operators.ordered import Timeline, last_seen
from quayside.operators.versions import REPLICA_VERSIONING, with_version_metadata
from quayside.schema.specs import Versioning

CHANGE_SCHEMA = (
    "lsn bigint, tx_id bigint, commit_ts timestamp_ntz, received_at timestamp_ntz, "
    "source_table string, op string, row_id bigint, old_id bigint, new_row string, old_row string"
)

# The row image to store: the before image for deletes, otherwise the after image.
ROW_IMAGE = "if(op = 'D', old_row, new_row)"

# The source catalog's codes for a table's replica identity.
REPLICA_IDENTITIES = {"d": "default", "n": "nothing", "f": "full", "i": "index"}


def is_delete() -> Column:
    """Return whether a change is a delete."""
    return expr("op = 'D'")


def is_key_update() -> Column:
    """Return whether a change updates the primary key."""
    return expr("op = 'U' AND old_id IS NOT NULL AND old_id <> row_id")


def is_valid_change() -> Column:
    """Return whether a change can be applied. Deletes need only a key; others need ``new_row``."""
    return is_delete() | is_json_object(col("new_row"))


def decode_replica_identity(code: Column) -> Column:
    """Map a replica identity code to its name, or null if the code is unknown."""
    return coalesce(
        *[when(code == key, name) for key, name in REPLICA_IDENTITIES.items()]
    )


def filter_by_source_table(changes: DataFrame, source_table: str) -> DataFrame:
    """Return the changes for one ``schema.table``."""
    return changes.filter(col("source_table") == source_table)


def with_payload(
    changes: DataFrame, fields: StructType | str, json_expr: str = "new_row"
) -> DataFrame:
    """Parse ``fields`` from the JSON object in ``json_expr`` into ``payload``; null if malformed."""
    payload = parse_json_struct(expr(json_expr), as_schema(fields))
    return with_expensive_column(spread(changes), "payload", payload)


def parse_valid_changes(changes: DataFrame, fields: StructType | str) -> DataFrame:
    """Return valid changes, with the ``fields`` of their row image parsed into ``payload``."""
    return with_payload(changes, fields, ROW_IMAGE).filter(
        "op = 'D' OR payload IS NOT NULL"
    )


def get_payload_fields(fields: StructType | str) -> dict[str, Column]:
    """Map each name in ``fields`` to its value in the ``payload`` column."""
    return {name: col("payload")[name] for name in as_schema(fields).names}


def with_raw_fields(changes: DataFrame) -> DataFrame:
    """Parse ``new_row`` into the string map ``sent``, dropping changes that cannot be parsed."""
    parsed = with_expensive_column(
        spread(changes), "sent", parse_json_map(col("new_row"))
    )
    return parsed.filter("sent IS NOT NULL")


def to_versioned_rows(
    parsed: DataFrame,
    values: dict[str, Column],
    versioning: Versioning = REPLICA_VERSIONING,
    honour_key_updates: bool = False,
    key: Mapping[str, tuple[Column, Column]] | None = None,
) -> DataFrame:
    """Convert parsed changes to versioned log rows, using ``lsn`` as the version.

    ``key`` maps each key column to its new value and, if sent, its old value. It defaults to a
    single column using ``row_id`` and ``old_id``. A key update produces a version of the new key.
    It also emits a tombstone for the old key only if ``honour_key_updates`` is set.
    """
    key = key or {versioning.key[0]: (col("row_id"), col("old_id"))}
    is_old_key = lit(False)
    if honour_key_updates:
        key_changed = (col("op") == "U") & reduce(
            or_, [old != new for new, old in key.values()]
        )
        old_key_flags = when(key_changed, lit([False, True])).otherwise(lit([False]))
        parsed, is_old_key = parsed.withColumn(
            "_gives_up", explode(old_key_flags)
        ), col("_gives_up")
    df = parsed.select(
        *[
            coalesce(when(is_old_key, old), new).alias(name)
            for name, (new, old) in key.items()
        ],
        *[when(~is_old_key, value).alias(name) for name, value in values.items()],
        struct("received_at", "lsn", (is_old_key | is_delete()).alias("deletes")).alias(
            "_change"
        ),
    )
    change = col("_change")
    versioned = with_version_metadata(
        df, change["received_at"], change["lsn"], change["deletes"], versioning
    )
    return versioned.drop("_change")


def build_versioned_log(
    changes: DataFrame, fields: StructType | str, honour_key_updates: bool = False
) -> DataFrame:
    """Build a versioned log from one table's changes, skipping malformed changes."""
    valid_df = parse_valid_changes(changes, fields)
    return to_versioned_rows(
        valid_df, get_payload_fields(fields), honour_key_updates=honour_key_updates
    )


def is_rejected_by_identity(identity: Column) -> Column:
    """Flag updates and deletes under replica identity ``nothing``, which cannot identify a row."""
    return identity.eqNullSafe("nothing") & col("op").isin("U", "D")


def build_before_images(
    changes: DataFrame,
    identities: Sequence[str],
    fields: StructType | str,
    index: Sequence[str],
) -> DataFrame:
    """Build the before image of each update and delete under each of ``identities``.

    ``default`` includes the old key, ``index`` adds the fields in ``index``, and ``full`` includes
    all fields. Under ``nothing``, the change is not ``accepted``.
    """
    parsed = with_payload(changes.filter(col("op").isin("U", "D")), fields, "old_row")
    old_values = {"id": coalesce("old_id", "row_id"), **get_payload_fields(fields)}
    images = parsed.select(
        "lsn",
        "op",
        *[value.alias(f"before_{name}") for name, value in old_values.items()],
    ).distinct()
    identity = col("identity_policy")
    accepted = ~is_rejected_by_identity(identity)

    def get_before_value(name: str) -> Column:
        is_included = (
            identity.isin("full", "index") if name in index else identity == "full"
        )
        value = when(
            accepted if name == "id" else is_included, column(f"before_{name}")
        )
        return value.alias(f"before_{name}")

    return images.withColumn("identity_policy", explode(lit(list(identities)))).select(
        identity,
        "lsn",
        "op",
        accepted.alias("accepted"),
        *map(get_before_value, old_values),
    )


def changed_columns(
    changes: DataFrame, fields: StructType | str, key: str = "id"
) -> DataFrame:
    """List which of ``key`` and ``fields`` changed in each update that has both row images."""
    fields = as_schema(fields)
    updates = with_payload(changes.filter("op = 'U' AND old_row IS NOT NULL"), fields)
    updates = with_expensive_column(
        updates, "before", parse_json_struct(col("old_row"), fields)
    )
    is_changed = {key: is_key_update()}
    for name, value in get_payload_fields(fields).items():
        is_changed[name] = ~value.eqNullSafe(col("before")[name])
    return (
        updates.filter("payload IS NOT NULL AND before IS NOT NULL")
        .select("lsn", "row_id", names_where(is_changed).alias("changed_columns"))
        .distinct()
    )


def fill_unchanged_values(
    changes: DataFrame, snapshot: DataFrame, field: str, key: str = "id"
) -> DataFrame:
    """Forward-fill a large value that updates omit when it is unchanged.

    Each insert and update gets ``field`` and its ``origin``: the ``change`` itself, the row's
    latest ``earlier`` change that includes the field, the ``snapshot``, or else ``unknown``. An
    explicit null is treated as a value, not as missing.
    """
    has_field = map_contains_key("sent", field)
    value = col("sent")[field].try_cast(snapshot.schema[field].dataType)

    def with_origin(field_value: Column, origin: str) -> Column:
        return struct(field_value.alias(field), lit(origin).alias("origin"))

    upserts = changes.filter(~is_delete())
    change_values = (
        with_raw_fields(upserts)
        .select(
            "row_id",
            "lsn",
            when(has_field, with_origin(value, "earlier")).alias("_known"),
        )
        .distinct()
    )
    # Snapshot rows have a null lsn, so they sort first in each key's timeline.
    snapshot_values = snapshot.select(
        column(key).alias("row_id"),
        with_origin(column(field), "snapshot").alias("_known"),
    )
    timeline = Timeline.of(
        union_all([change_values, snapshot_values]),
        ["row_id"],
        ["lsn"],
        sample_from=upserts,
    )
    current_value = col("_known").withField("origin", lit("change"))
    return (
        timeline.forward(_carried=last_seen(col("_known")))
        .rows.filter("lsn IS NOT NULL")
        .withColumn(
            "_found",
            coalesce(current_value, "_carried", with_origin(lit(None), "unknown")),
        )
        .select("lsn", "row_id", "_found.*")
    )
