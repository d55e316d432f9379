"""Jobs that generate production-scale synthetic tables for testing models."""

from pyspark.sql import DataFrame, SparkSession

from quayside.jobs.app import SNAPSHOT_TIME
from quayside.operators.factories import generate_rows, generate_versions
from quayside.plans.loads import get_next_id, write_table
from quayside.schema.specs import TableSpec
from quayside.sources.datasets import read_table
from quayside.sources.warehouse import Warehouse

SAMPLES = TableSpec.of(
    "samples",
    {
        "id": "Int64",
        "quantity": "UInt8",
        "ratio": "Float64",
        "flag": "Boolean",
        "born_on": "Date32",
        "label": "String",
        "uuid": "UUID",
        "note": "Nullable(String)",
        "country": "String",
        "_is_deleted": "Int8",
        "_synced_at": "DateTime64(9)",
        "_version": "Int64",
    },
)


def factory_fill_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    seed: int = 0,
) -> DataFrame:
    """Append one synthetic row per real visit to a declared table, and return the table."""
    table = (warehouse or Warehouse.scratch(spark)).table(SAMPLES.name)
    row_count = read_table(spark, data_dir, "src_visits").count()
    synthetic_rows = generate_rows(
        spark,
        SAMPLES,
        row_count,
        SNAPSHOT_TIME,
        seed,
        {"country": "XA"},
        first_id=get_next_id(table, "id"),
    )
    write_table(table, synthetic_rows, "append")
    return table.read()


def factory_change_log(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Generate five synthetic versions of each place, with a 10% tombstone rate."""
    ranges = {"longitude": (-180.0, 180.0), "latitude": (-90.0, 90.0)}
    keys = read_table(spark, data_dir, "src_places").select("id")
    version_log = generate_versions(
        keys, ranges, 5, delete_rate=0.1, run_time=SNAPSHOT_TIME, seed=seed
    )
    return version_log.select(
        "id", "version_no", "_version", "_is_deleted", *ranges, "_synced_at"
    )
