"""Skew-resistant window operations that avoid processing an entire group in a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillrank.functions.ranks import get_range_bucket
from tillrank.storage import materialize

# An aggregate function (``F.sum``, ``F.min`` or ``F.max``) and its input column.
Measure = tuple[Callable[[str], Column], Column]


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``k`` rows per group by ``order``, numbered from 1 in ``rank_column``.

    Spark limits each group to ``k`` rows per partition before the shuffle, as long as ``k``
    is at most ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000).
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= k)


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Column,
    measures: Mapping[str, Measure],
    *,
    block: Column | None = None,
    include_current: bool = True,
    overall: bool = False,
) -> DataFrame:
    """Add running sums, minima or maxima within each group, ordered by ``order``.

    Equivalent to a window from the start of the group to the current row, but avoids sorting an
    entire group (or the entire table if ``by`` is empty) in one task. The sort key is split into
    blocks, and only one partial aggregate per block goes through the group-level window. Each
    block then starts from a seed row containing the aggregate of all preceding blocks.

    Args:
        df: The input. It is read twice and should be cheap to compute.
        by: The grouping columns.
        order: An ascending sort key that is non-null and unique within a group.
        measures: Output column names mapped to their aggregate function and input column.
        block: A block id that is non-decreasing in ``order``. The default suits numeric keys.
        include_current: Whether the window frame includes the current row.
        overall: Also add each measure over its entire group, as ``<name>_overall``.
    """
    block_keys = [*by, "_block"]
    with_blocks = df.withColumns(
        {
            "_order": order,
            "_block": get_range_bucket(order) if block is None else block,
            **{name: column for name, (_, column) in measures.items()},
        }
    )
    aggregates = {name: agg_func(name) for name, (agg_func, _) in measures.items()}
    overall_aggs = {
        f"{name}_overall": column for name, column in aggregates.items() if overall
    }

    group_window = Window.partitionBy(*by)
    preceding_blocks = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seed_rows = (
        with_blocks.groupBy(*block_keys)
        .agg(*(column.alias(name) for name, column in aggregates.items()))
        .select(
            *block_keys,
            *(
                column.over(preceding_blocks).alias(name)
                for name, column in aggregates.items()
            ),
            *(
                column.over(group_window).alias(name)
                for name, column in overall_aggs.items()
            ),
        )
    )

    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(F.asc_nulls_first("_order"))
        .rowsBetween(
            Window.unboundedPreceding, Window.currentRow if include_current else -1
        )
    )
    output_aggs = {**aggregates, **{name: F.first(name) for name in overall_aggs}}
    return (
        with_blocks.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {name: column.over(running_window) for name, column in output_aggs.items()}
        )
        .filter(F.col("_order").isNotNull())
        .drop("_order", "_block")
    )


def with_global_running_aggregates(
    df: DataFrame, order: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Apply :func:`with_running_aggregates` to an entire table.

    The ``order`` columns can be of any type but must form a unique key. The blocks are range
    partitions of roughly equal size, whose boundaries Spark finds by sampling the sort key.
    Each measure is also added over all rows, as ``<name>_overall``.
    """
    partitioned = df.repartitionByRange(*order).withColumn(
        "_range", F.spark_partition_id()
    )
    materialized = materialize(partitioned, "ranges")
    totals = with_running_aggregates(
        materialized,
        [],
        F.struct(*order),
        measures,
        block=F.col("_range"),
        overall=True,
    )
    return totals.drop("_range")


def coarse_block_id(row_number: Column) -> Column:
    """Bucket row numbers or offsets into large blocks, so small groups usually fit in one."""
    return F.shiftright(row_number, 18)


def with_lag(
    df: DataFrame, by: Sequence[str], order: Column, value_column: str, lag_column: str
) -> DataFrame:
    """Add the previous row's ``value_column`` within each group as ``lag_column``.

    This is a skew-resistant ``lag``. ``order`` must be a row number.
    """
    latest_value = (
        F.max,
        F.struct(order.alias("position"), F.col(value_column).alias("value")),
    )
    lagged = with_running_aggregates(
        df,
        by,
        order,
        {lag_column: latest_value},
        block=coarse_block_id(order),
        include_current=False,
    )
    return lagged.withColumn(lag_column, F.col(lag_column)["value"])
