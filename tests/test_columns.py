"""Tests for column selection, renaming and masking."""

import pytest
from pyspark.sql.functions import left, lit

from quayside.errors import ConfigError
from quayside.functions.masks import null_mask
from quayside.jobs.masking import MASKED_ACCOUNTS, mask_by_policy
from quayside.operators.columns import project_columns, undeclared
from quayside.operators.masking import (
    apply_masking,
    build_masked_models,
    register_policy,
)
from quayside.schema.specs import ColumnSpec, TableSpec
from tests.compare import assert_rows, collect_sorted_rows

SAMPLE_STRINGS = [None, "", "a b\n", "e\u0301😀"]


def make_spec_with_masking_policy(policy: str | None, name: str = "t") -> TableSpec:
    return TableSpec(name, (ColumnSpec("value", "String", masking_policy=policy),))


def initial_mask(value, data_type):
    return left(value, lit(1))


def test_undeclared_columns_are_sorted_and_ignore_metadata_columns():
    source = ["id", "username", "password", "age", "modified_at"]
    assert undeclared(source, ["id", "username", "_version"]) == [
        "age",
        "modified_at",
        "password",
    ]


def test_exclusions_and_overrides_take_precedence(frame):
    df = frame([(1, 2, 3, None)], "a int, b int, __c int, d string")
    projected_df = project_columns(
        df, ["a", "b", "__c", "d"], ["b"], True, {"a": "x"}, {"d": "!", "e": 5}
    )
    assert projected_df.columns == ["x", "c", "d", "e"]
    assert_rows(projected_df, [(1, 3, "!", 5)])


def test_rejects_duplicate_output_column_names(frame):
    with pytest.raises(ConfigError, match="one name"):
        project_columns(frame([], "version int, _Version int"), public_names=True)


@pytest.mark.parametrize(
    ("policy", "masked"),
    [
        (None, SAMPLE_STRINGS),
        ("", SAMPLE_STRINGS),
        ("full_mask", [None, "", "****", "***"]),
        ("static_mask", [None, *["********"] * 3]),
        ("null_mask", [None] * 4),
        ("initial_mask", [None, "", "a", "e"]),
    ],
)
def test_masking_policy_produces_expected_values(frame, policy, masked):
    register_policy("initial_mask", initial_mask)
    masked_df = apply_masking(
        frame([(text,) for text in SAMPLE_STRINGS], "value string"),
        make_spec_with_masking_policy(policy),
    )
    assert masked_df.dtypes == [("value", "string")]
    assert [row.value for row in masked_df.collect()] == masked


@pytest.mark.parametrize(
    ("schema", "policy", "complaint"),
    [
        ("value int", "static_mask", "needs a text column"),
        ("value string", "Full_Mask", "unknown masking policies"),
        ("value string, secret string", None, "secret"),
    ],
)
def test_rejects_invalid_masking_spec(frame, schema, policy, complaint):
    with pytest.raises(ConfigError, match=complaint):
        apply_masking(frame([], schema), make_spec_with_masking_policy(policy))


def test_rejects_policy_redefinition():
    with pytest.raises(ConfigError):
        register_policy("full_mask", null_mask)


def test_failed_model_is_reported_without_blocking_other_models(frame):
    specs = [
        make_spec_with_masking_policy("blur", "bad"),
        make_spec_with_masking_policy("full_mask", "good"),
    ]
    models, errors = build_masked_models(frame([("ab",)], "value string"), specs)
    assert list(models) == ["good"] and "blur" in errors["bad"]


def test_masking_is_idempotent(spark, hostile_dir, warehouse):
    mask_by_policy(spark, hostile_dir, warehouse)
    stored_df = spark.read.parquet(*warehouse.table(MASKED_ACCOUNTS.name).folders())
    assert_rows(
        apply_masking(stored_df, MASKED_ACCOUNTS), collect_sorted_rows(stored_df)
    )
