"""Order-dependent operations that avoid processing a whole hot key or table in a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    collect_list,
    count,
    desc,
    get,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from quayside.frames import join_null_safe, literal_rows
from quayside.operators.skew import HotKeys, estimate_hot_keys
from quayside.scratch import materialize

_SAMPLES_PER_SPLIT = 16


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding rows in scan order, excluding the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[
        [Column, Column], Column
    ]  # merges partial results: (nearer, farther)
    order_matters: bool = False


def last_seen(value: Column) -> RunningAggregate:
    """Return an aggregate for the last non-null value of the preceding rows in scan order."""
    return RunningAggregate(
        value, lambda col: last(col, ignorenulls=True), coalesce, order_matters=True
    )


def running_max(value: Column) -> RunningAggregate:
    """Return an aggregate for the maximum over the preceding rows in scan order."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    """Return an aggregate for the minimum over the preceding rows in scan order."""
    return RunningAggregate(value, F.min, least)


def running_sum(value: Column) -> RunningAggregate:
    """Return an aggregate for the sum over the preceding rows in scan order."""
    return RunningAggregate(value, F.sum, lambda a, b: coalesce(a + b, a, b))


@dataclass(frozen=True)
class Timeline:
    """Rows totally ordered within each key, for computing running aggregates.

    This is a skew-resistant ``Window.partitionBy(key).orderBy(order)``. Each hot key is
    range-partitioned into evenly sized splits. Each split is scanned independently and combined
    with a one-row aggregate of the preceding splits. Without hot keys, a plain window is used.
    """

    cut_rows: DataFrame
    key: Sequence[str]
    order: Sequence[str]
    hot: HotKeys | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key_cols: Sequence[str],
        order_cols: Sequence[str],
        sample_from: DataFrame | None = None,
    ) -> "Timeline":
        """Build a timeline from ``df``, ordered ascending with nulls first.

        Hot keys are detected on ``sample_from``, which defaults to ``df``. Prefer passing the raw
        table, before any parsing or deduplication, because it is cheaper to scan.
        """
        sample_from = df if sample_from is None else sample_from
        hot_keys = estimate_hot_keys(sample_from, key_cols)
        return cls(df, key_cols, order_cols, hot_keys).reordered(
            order_cols, sample_from
        )

    def reordered(
        self, order_cols: Sequence[str], sample_from: DataFrame
    ) -> "Timeline":
        """Return a timeline with the same rows and hot keys, ordered by ``order_cols``."""
        df = (
            _split_hot_keys(self.rows, sample_from, self.hot, order_cols)
            if self.is_cut
            else self.rows
        )
        return replace(self, cut_rows=df, order=order_cols)

    @property
    def is_cut(self) -> bool:
        return self.hot is not None

    @property
    def rows(self) -> DataFrame:
        return self.cut_rows.drop("_hot", "_piece")

    def forward(self, **aggregates: RunningAggregate) -> "Timeline":
        """Add a column for each aggregate over the key's earlier rows; null on its first row."""
        return self._scan(aggregates, asc, max_by)

    def backward(self, **aggregates: RunningAggregate) -> "Timeline":
        """Add a column for each aggregate over the key's later rows; null on its last row."""
        return self._scan(aggregates, desc, min_by)

    def _scan(
        self,
        aggregates: dict[str, RunningAggregate],
        direction: Callable,
        last_by: Callable,
    ):
        def build_preceding_window(
            partition_cols: Sequence[str], order_cols: Sequence[str]
        ):
            window = Window.partitionBy(*partition_cols).orderBy(
                *map(direction, order_cols)
            )
            return window.rowsBetween(Window.unboundedPreceding, -1)

        split_cols = [*self.key, "_hot", "_piece"] if self.is_cut else self.key
        split_window = build_preceding_window(split_cols, self.order)
        df = self.cut_rows
        if self.is_cut:
            # The window and the partial aggregates read the same rows. Materialize them, or each
            # scan would double the query plan.
            values = struct(
                *[agg.value.alias(name) for name, agg in aggregates.items()]
            )
            df = materialize(df.withColumn("_values", values))
            stored_values = F.col("_values")
            aggregates = {
                name: replace(agg, value=stored_values[name])
                for name, agg in aggregates.items()
            }
        scanned_df = df.withColumns(
            {
                name: agg.aggregate(agg.value).over(split_window)
                for name, agg in aggregates.items()
            }
        )
        if not self.is_cut:
            return replace(self, cut_rows=scanned_df)

        def aggregate_split(agg: RunningAggregate) -> Column:
            if agg.order_matters:
                return last_by(
                    agg.value, when(agg.value.isNotNull(), struct(*self.order))
                )
            return agg.aggregate(agg.value)

        partials_df = (
            df.filter("_hot")
            .groupBy(*split_cols)
            .agg(
                *[aggregate_split(agg).alias(name) for name, agg in aggregates.items()]
            )
        )
        carry_window = build_preceding_window(self.key, ["_piece"])
        carry_cols = [
            agg.aggregate(F.col(name)).over(carry_window).alias(name)
            for name, agg in aggregates.items()
        ]
        # Safe to broadcast: one row per hot key split, at most about MAX_SPLITS + MAX_HOT_KEYS.
        carry_df = broadcast(
            partials_df.select(*split_cols, struct(*carry_cols).alias("_carry"))
        )
        combined_df = join_null_safe(
            scanned_df, carry_df, split_cols, "left"
        ).withColumns(
            {
                name: agg.combine(F.col(name), F.col("_carry")[name])
                for name, agg in aggregates.items()
            }
        )
        return replace(self, cut_rows=combined_df.drop("_carry", "_values"))


def _split_hot_keys(
    df: DataFrame, sample_from: DataFrame, hot_keys: HotKeys, order_cols: Sequence[str]
) -> DataFrame:
    """Add the ``_hot`` flag and the split index ``_piece``.

    The index is non-decreasing in each key's sort order, and is 0 for keys that are not hot.
    """
    sort_key = struct(*order_cols)
    stride = min(_SAMPLES_PER_SPLIT, hot_keys.piece_rows)
    sample_df = sample_from.select(*hot_keys.key, *order_cols).sample(
        stride / hot_keys.piece_rows, seed=1
    )
    sorted_samples = sort_array(collect_list(sort_key))
    boundaries_df = (
        hot_keys.mark(sample_df, how="left_semi")
        .groupBy(*hot_keys.key)
        .agg(
            F.filter(sorted_samples, lambda _, index: index % stride == 0).alias(
                "_borders"
            )
        )
    )
    # Collect the sampled boundaries so that every scan and task retry sees the same splits.
    boundaries_arrow = boundaries_df.toArrow()
    max_boundaries = (
        pc.max(pc.list_value_length(boundaries_arrow["_borders"])).as_py() or 0
    )
    boundaries_df = broadcast(
        df.sparkSession.createDataFrame(boundaries_arrow, boundaries_df.schema)
    )

    # Count the boundaries at or before each row by binary search, with one projection per step.
    # Never filter on the result, and only use it in null-safe joins: otherwise Spark would inline
    # each step twice into the next.
    split_index = F.col("_piece")
    df = join_null_safe(df, boundaries_df, hot_keys.key, "left")
    df = df.withColumns({"_hot": F.col("_borders").isNotNull(), "_piece": lit(0)})
    for step in (2**bit for bit in reversed(range(max_boundaries.bit_length()))):
        reached_boundary = get("_borders", split_index + (step - 1)) <= sort_key
        df = df.withColumn(
            "_piece", split_index + when(reached_boundary, step).otherwise(0)
        )
    return df.drop("_borders")


def with_global_row_number(
    df: DataFrame, order_cols: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers ordered by ``order_cols``, beginning at ``start``.

    Rows are range-partitioned, numbered within each partition, then offset by the sizes of the
    preceding partitions. The numbered rows are materialized first, because Spark picks different
    range boundaries each time it executes the plan.
    """
    numbered_df = materialize(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    # Safe to collect: one row per shuffle partition.
    partition_stats = sorted(
        numbered_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    partition_starts = accumulate(
        (size for _, _, size in partition_stats), initial=start
    )
    offsets = [
        (partition_id, first - min_id)
        for (partition_id, min_id, _), first in zip(partition_stats, partition_starts)
    ]
    offsets_df = literal_rows(df.sparkSession, offsets, "_range int, _shift bigint")
    return (
        numbered_df.join(broadcast(offsets_df), "_range")
        .withColumn(output_col, F.col("_serial") + F.col("_shift"))
        .drop("_range", "_serial", "_shift")
    )
