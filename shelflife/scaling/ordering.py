"""Running aggregates over groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.scaling.joins import union_all
from shelflife.sources.scratch import materialize_observing

Aggregate = Callable[[str], Column]

_SLICE, _IS_CARRY = "_slice", "_is_carry"


def with_preceding_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: tuple[Aggregate, Column],
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group. They are null for a group's first row.

    A plain window would sort an entire group in one task. Instead, the rows are split into balanced range
    partitions, so a large group can span several. Each partition is then windowed independently, starting
    with a carry row that aggregates the group's preceding partitions. The partitioned data is materialized
    so that both steps use the same partition boundaries.

    Args:
        by: The grouping columns.
        order: A total ordering within each group.
        aggregates: Maps each new column to an aggregate function and the value to aggregate. The function
            must be able to combine its own partial results (`F.sum`, `F.min` or `F.max`).
    """
    partitioned_df, metrics = materialize_observing(
        df.repartitionByRange(*by, *order).withColumn(_SLICE, F.spark_partition_id()),
        last=F.max(_SLICE),
    )
    partitioned_df = partitioned_df.withColumns(
        {name: value for name, (_, value) in aggregates.items()}
    )

    def aggregate_preceding(
        input_df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> DataFrame:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return input_df.withColumns(
            {
                name: agg_fn(name).over(window)
                for name, (agg_fn, _) in aggregates.items()
            }
        )

    n_partitions = (metrics["last"] or 0) + 1
    if n_partitions == 1:
        return aggregate_preceding(partitioned_df, [*by, _SLICE], order).drop(_SLICE)

    partial_aggs = (
        agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()
    )
    carry_df = aggregate_preceding(
        partitioned_df.groupBy(*by, _SLICE).agg(*partial_aggs), by, [_SLICE]
    )
    combined_df = union_all(
        partitioned_df,
        carry_df.dropna("all", subset=list(aggregates)).withColumn(
            _IS_CARRY, F.lit(True)
        ),
    )
    # Repartition by ID to give each range its own task; hash partitioning could put two in the same task.
    combined_df = combined_df.repartitionById(n_partitions, _SLICE)
    return (
        aggregate_preceding(
            combined_df, [*by, _SLICE], [F.asc_nulls_last(_IS_CARRY), *order]
        )
        .filter(F.isnull(_IS_CARRY))
        .drop(_SLICE, _IS_CARRY)
    )
