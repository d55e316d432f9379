"""Data profiling that shuffles fixed-size sketches instead of every distinct value."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from quayside.frames import column, is_scalar

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard errors.
_SKETCH_BITS = 14
_BUCKETS_PER_FREQUENT_KEY = 16


def _build_distinct_sketch(value: Column) -> Column:
    """Build a mergeable HyperLogLog sketch of non-null values, hashed to support any scalar type."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _SKETCH_BITS)


def estimate_distinct_with_total(
    df: DataFrame, by: Sequence[str], period: str, value: str, name: str
) -> DataFrame:
    """Compute the exact ``row_count`` and approximate distinct count per group and ``period``.

    Each group also gets a total row with a null period, computed by merging its sketches.
    """
    sketches = df.groupBy(*by, period).agg(
        count("*").alias("row_count"),
        _build_distinct_sketch(column(value)).alias("sketch"),
    )
    return sketches.groupingSets([[*by, period], by], *by, period).agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias(name),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row and null counts and approximate distinct counts per column in one scan."""
    profiles = []
    for field in df.schema:
        value = column(field.name)
        if not is_scalar(field.dataType):
            value = to_json(value)
        profile = struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            hll_sketch_estimate(_build_distinct_sketch(value)).alias("distinct_count"),
        )
        profiles.append(profile)
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def approx_percentiles(
    value: Column, quantiles: Mapping[str, float], rank_error: float = 0.0005
) -> list[Column]:
    """Return aggregates for the named quantiles. They share one sketch, so they are monotonic."""
    estimates = percentile_approx(
        value, list(quantiles.values()), round(1 / rank_error)
    )
    return [estimates[i].alias(name) for i, name in enumerate(quantiles)]


def find_frequent_keys(df: DataFrame, key: Sequence[str], one_in: int) -> DataFrame:
    """Return the keys that account for at least ``1 / one_in`` of rows, with their ``row_count``.

    The first scan counts rows in a fixed number of hash buckets. A frequent key must fall in a
    frequent bucket, and at most one bucket in sixteen can be frequent. The second scan counts
    only the keys in those buckets, so the result is exact regardless of row order.
    """
    bucket = pmod(xxhash64(*key), lit(one_in * _BUCKETS_PER_FREQUENT_KEY))
    sizes = df.groupBy(bucket.alias("bucket")).count().toArrow().to_pydict()
    total = sum(sizes["count"])
    frequent_buckets = [
        i for i, size in zip(sizes["bucket"], sizes["count"]) if size * one_in >= total
    ]
    return (
        df.filter(bucket.isin(frequent_buckets))
        .groupBy(*key)
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") * one_in >= total)
    )
