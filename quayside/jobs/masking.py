"""Jobs that publish personal data with sensitive columns masked."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substring_index, when
from pyspark.sql.types import DataType

from quayside.frames import union_with_label, literal_rows
from quayside.functions.masks import static_mask
from quayside.functions.times import date_id
from quayside.operators.joins import lookup_join
from quayside.operators.masking import (
    apply_masking,
    build_masked_models,
    register_policy,
)
from quayside.schema.specs import ColumnSpec, TableSpec
from quayside.sources.datasets import read_table_specs, read_table
from quayside.sources.tables import Layout
from quayside.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MASKED_ACCOUNTS = TableSpec(
    "accounts_masked",
    (
        ColumnSpec("id", "Int64"),
        ColumnSpec("username", "Nullable(String)", masking_policy="full_mask"),
        ColumnSpec("bio", "Nullable(String)", masking_policy="full_mask"),
        ColumnSpec("password", "Nullable(String)", masking_policy="static_mask"),
        ColumnSpec("email", "Nullable(String)", masking_policy="static_mask"),
        ColumnSpec("age", "Nullable(Int16)", masking_policy="null_mask"),
        ColumnSpec(
            "modified_at", "Nullable(DateTime64(6))", masking_policy="null_mask"
        ),
        ColumnSpec("country", "Nullable(String)"),
    ),
)
ACCOUNT_MODELS = ("accounts_support", "accounts_public", "accounts_draft")
PII_COLUMNS = ("username", "email", "bio")


def domain_mask(address: Column, data_type: DataType) -> Column:
    """Mask an email address up to its last ``@``, or the entire value if it has no ``@``."""
    domain = concat(lit("@"), substring_index(address, "@", -1))
    unmasked_suffix = when(address.contains("@"), domain).when(address.isNotNull(), "")
    return concat(lit("***"), unmasked_suffix)


def mask_by_policy(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply the declared masking policies to accounts, then store and return the result."""
    accounts = read_table(spark, data_dir, "src_accounts").select(MASKED_ACCOUNTS.names)
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.store(
        MASKED_ACCOUNTS.name, apply_masking(accounts, MASKED_ACCOUNTS)
    ).read()


def mask_from_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PII values as each account model exposes them; log and skip misconfigured models."""
    register_policy("domain_mask", domain_mask)
    declarations = read_table(spark, data_dir, "declared_columns").filter(
        col("table_name").isin(*ACCOUNT_MODELS) & col("column_name").isin(*PII_COLUMNS)
    )
    key_spec = ColumnSpec("id", "Int64")
    specs = [
        TableSpec(spec.name, (key_spec, *spec.columns))
        for spec in read_table_specs(declarations)
    ]
    models, errors = build_masked_models(
        read_table(spark, data_dir, "src_accounts"), specs
    )
    for name, error in errors.items():
        log.warning("the model %s was not built: %s", name, error)
    if not models:
        schema = "model_name string, column_name string, id bigint, masked string"
        return literal_rows(spark, [], schema)
    unpivoted = {
        name: df.unpivot("id", None, "column_name", "masked")
        for name, df in models.items()
    }
    return union_with_label("model_name", unpivoted).select(
        "model_name", "column_name", "id", "masked"
    )


def masked_fact_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store visit facts joined to accounts and places, masking emails and secret coordinates."""
    visits = read_table(spark, data_dir, "src_visits").select(
        "id", date_id("ts").alias("date_id"), "amount", "account_id", "place_id"
    )
    accounts = read_table(spark, data_dir, "src_accounts").select(
        col("id").alias("account_id"),
        lit(True).alias("has_account"),
        "country",
        static_mask(col("email")).alias("email"),
    )
    places = read_table(spark, data_dir, "src_places").select(
        col("id").alias("place_id"),
        lit(True).alias("has_place"),
        "zone_code",
        *[
            when(~col("is_secret"), col(name)).alias(name)
            for name in ("longitude", "latitude")
        ],
    )
    visits_with_accounts = lookup_join(visits, accounts, ["account_id"])
    fact = (
        lookup_join(visits_with_accounts, places, ["place_id"], sample_from=visits)
        .drop("account_id", "place_id")
        .fillna(False, ["has_account", "has_place"])
    )
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.store("fct_visits", fact, Layout(sort_by=("date_id", "id"))).read()
