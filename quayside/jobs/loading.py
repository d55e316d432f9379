"""Jobs that load untyped and manually maintained data into declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, map_entries, sort_array, struct

from quayside.functions.casts import to_bounded_decimal
from quayside.functions.json_text import to_json_string
from quayside.jobs.app import LOAD_TIME
from quayside.operators.conform import RUN_TIME, conform_to_spec
from quayside.plans.loads import (
    append_valid_batches,
    load_conforming,
    load_with_defaults,
    refresh_project,
)
from quayside.schema.specs import TableSpec
from quayside.sources.datasets import SourceTable, read_source, read_table
from quayside.sources.seeds import Seed
from quayside.sources.warehouse import Warehouse

GRADE_ENUM_TYPE = "Enum8('low' = 1, 'mid' = 2, 'high' = 3)"

SOURCES = [
    SourceTable(
        source="app",
        stored_as="src_accounts",
        spec=TableSpec.of(
            "accounts",
            {
                "id": "Int64",
                "age": "Nullable(UInt8)",
                "username": "Nullable(String)",
                "modified_at": "Nullable(DateTime)",
            },
        ),
    )
]

ZONES = Seed(
    name="zones",
    column_types="zone_code string NOT NULL, zone_name string, country string, "
    "tax_rate decimal(5,2), valid_from date",
    delimiter=";",
    unique_key=["zone_code"],
    formats={"tax_rate": r"[0-9]{1,3}(\.[0-9]{1,2})?"},
    by_header=False,
)


def _read_landing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_rows")


def _build_records_spec(**columns: str) -> TableSpec:
    return TableSpec.of("records", {"record_id": "Int64", **columns})


def declared_source_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read accounts with their declared schema; out-of-range values become null."""
    return read_source(spark, data_dir, SOURCES, "app", "accounts")


def conform_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast strings to unsigned and signed integer types, and list the failed casts."""
    bit_widths = (8, 16, 32, 64)
    spec = _build_records_spec(
        **{f"u{bits}": f"Nullable(UInt{bits})" for bits in bit_widths},
        **{f"i{bits}": f"Nullable(Int{bits})" for bits in bit_widths},
    )
    conformed = conform_to_spec(_read_landing_rows(spark, data_dir), spec)
    return conformed.typed(conformed.refused)


def conform_scalars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast strings to float, decimal, boolean, date, timestamp, UUID and enum; null if invalid."""
    spec = _build_records_spec(
        f32="Nullable(Float32)",
        f64="Nullable(Float64)",
        price="Nullable(Decimal(10, 2))",
        flag="Nullable(Boolean)",
        born_on="Nullable(Date32)",
        seen_at="Nullable(DateTime64(9))",
        uuid="Nullable(UUID)",
        grade=f"Nullable({GRADE_ENUM_TYPE})",
    )
    return conform_to_spec(_read_landing_rows(spark, data_dir), spec).typed()


def conform_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON strings into an array and key-sorted map entries, and list the failed casts."""
    spec = _build_records_spec(
        scores="Array(Nullable(Int32))", attrs="Map(String, Nullable(Int64))"
    )
    conformed = conform_to_spec(_read_landing_rows(spark, data_dir), spec)
    entries = sort_array(map_entries("attrs"))
    keys = entries["key"].alias("attr_keys")
    values = entries["value"].alias("attr_values")
    return conformed.typed(conformed.refused).select(
        "record_id", "scores", keys, values, "refused"
    )


def conform_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load records that match the schema, quarantine the rest, and report each destination."""
    spec = _build_records_spec(
        u8="UInt8",
        i32="Int32",
        grade=GRADE_ENUM_TYPE,
        label="String",
        uuid="Nullable(UUID)",
    )
    warehouse = warehouse or Warehouse.scratch(spark)
    target = warehouse.table("records")
    quarantine = warehouse.table("records_quarantine")
    load_conforming(_read_landing_rows(spark, data_dir), spec, target, quarantine)
    empty_reasons = "CAST(array() AS array<string>) AS reasons"
    loaded = target.read().selectExpr(
        "record_id", "'target' AS stored_in", empty_reasons
    )
    return loaded.union(
        quarantine.read().selectExpr("record_id", "'quarantine'", "reasons")
    )


def append_all_or_nothing(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append only fully valid batches, and report each batch's result and stored totals."""
    spec = _build_records_spec(batch_id="Int64", u8="UInt8", label="String")
    target = (warehouse or Warehouse.scratch(spark)).table("records")
    batch_results = append_valid_batches(
        target, _read_landing_rows(spark, data_dir), spec, "batch_id", "record_id"
    )
    measures = count("*").alias("rows_stored"), F.sum("u8").alias("u8_sum")
    stored_totals = target.read().groupBy("batch_id").agg(*measures)
    return batch_results.join(stored_totals, "batch_id", "left").fillna(
        0, ["rows_stored", "u8_sum"]
    )


def fill_null_defaults(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    keep_nulls: bool = False,
) -> DataFrame:
    """Load all profile versions into a table without nullable columns, and return it."""
    spec = TableSpec.of(
        "profiles",
        {
            "id": "Int64",
            "_version": "Int64",
            "country": "String",
            "tier": {"data_type": "String", "default": "free"},
            "seats": "Int32",
            "credit": "Decimal(12, 2)",
            "tags": "Array(String)",
            "locale": "String",
            "alerts": "Boolean",
            "updated_at": {"data_type": "DateTime64(6)", "default": RUN_TIME},
        },
    )
    profiles = read_table(spark, data_dir, "replica_profiles").select("*", "settings.*")
    target = (warehouse or Warehouse.scratch(spark)).table(spec.name)
    load_with_defaults(target, profiles, spec, LOAD_TIME, keep_nulls)
    return target.read()


def unbounded_numeric_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account balance as text and as a max-precision decimal, with the cast outcome."""
    value, outcome = to_bounded_decimal(col("balance"))
    return read_table(spark, data_dir, "src_accounts").select(
        "id",
        col("balance").alias("balance_text"),
        value.alias("balance_decimal"),
        outcome.alias("outcome"),
    )


def json_string_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each profile version's country and nested values as JSON strings."""
    key_cols = ["id", "_version", "_synced_at"]
    profile = struct("tier", "seats", "tags", "settings").alias("profile")
    df = read_table(spark, data_dir, "replica_profiles").select(
        *key_cols, "country", profile
    )
    json_cols = [
        to_json_string(col(name), df.schema[name].dataType).alias(f"{name}_json")
        for name in ("country", "profile")
    ]
    return df.distinct().select(*key_cols, *json_cols)


def project_refresh_seed_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh the project, which loads the zone seed files, and return the zones."""
    warehouse = warehouse or Warehouse.scratch(spark)
    refresh_project(warehouse, [(ZONES, read_table(spark, data_dir, "lookup_lines"))])
    return warehouse.read(ZONES.name)
