"""Distributed exact quantiles that avoid collecting all values on a single node.

The quantile for probability p is the value at ascending rank ceil(p * n) among n non-null values.

Spark's built-in exact quantiles (``percentile_disc``, ``approxQuantile`` with zero error) keep
every distinct value in one buffer. This module first builds a histogram to locate the bins that
contain the target ranks, then processes only the values in those bins.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillrank.functions.ranks import as_fraction, get_range_bucket, ceil_share
from tillrank.storage import materialize

# The first histogram uses log-scale bins about 3% wide: under 50,000 for all doubles, and under a
# thousand for any realistic metric. Later passes split a bin into equal-width sub-bins.
_BINS_PER_E_FOLD = 32
_BINS_PER_SPLIT = 8192


class _Bin(NamedTuple):
    """A histogram bin of ``size`` values in ``[low, high]``, starting at rank ``below + 1``."""

    column: str
    low: float = -math.inf
    high: float = math.inf
    below: int = 0
    size: int = 0

    def holds(self, rank: int) -> bool:
        return self.below < rank <= self.below + self.size


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute exact quantiles per column as floats, omitting columns with no non-null values.

    Each pass over ``df``, which should be materialized, narrows every target rank to one histogram
    bin, until that bin contains a single distinct value. Two passes are typical, and the histogram
    size doesn't depend on the row count.
    """
    targets = []
    for bins in _split_bins(df, [_Bin(column) for column in columns]).values():
        count = sum(bin_.size for bin_ in bins)
        ranks = (math.ceil(as_fraction(p) * count) for p in probabilities)
        targets += [(rank, bin_) for rank in ranks for bin_ in bins if bin_.holds(rank)]

    while unresolved_bins := sorted(
        {bin_ for _, bin_ in targets if bin_.low < bin_.high}
    ):
        sub_bins = _split_bins(df, unresolved_bins)
        targets = [
            (rank, sub_bin)
            for rank, bin_ in targets
            for sub_bin in sub_bins.get(bin_, [bin_])
            if sub_bin.holds(rank)
        ]

    quantiles: dict[str, list[float]] = {}
    for _, bin_ in targets:
        quantiles.setdefault(bin_.column, []).append(bin_.low)
    return quantiles


def _split_bins(df: DataFrame, bins: Sequence[_Bin]) -> dict[_Bin, list[_Bin]]:
    """Split each bin into non-empty sub-bins in ascending order, using one pass over ``df``."""
    stack_args = []
    for bin_index, (column, low, high, _, _) in enumerate(bins):
        value_expr = f"double(`{column}`)"
        if math.isinf(low):
            sub_bin_expr = (
                f"signum({value_expr}) * log1p(abs({value_expr})) * {_BINS_PER_E_FOLD}"
            )
        else:
            scaled_expr = (
                f"({value_expr} - {low!r}D) / {high - low!r}D * {_BINS_PER_SPLIT}"
            )
            sub_bin_expr = (
                f"if({value_expr} BETWEEN {low!r}D AND {high!r}D, {scaled_expr}, NULL)"
            )
        stack_args.append(f"{bin_index}, floor({sub_bin_expr}), {value_expr}")

    histogram = (
        df.selectExpr(
            f"stack({len(bins)}, {', '.join(stack_args)}) AS (bin, part, value)"
        )
        .filter("part IS NOT NULL")
        .groupBy("bin", "part")
        .agg(F.min("value"), F.max("value"), F.count("*"))
    )
    sub_bins: dict[_Bin, list[_Bin]] = {parent: [] for parent in bins}
    for bin_index, _, low, high, size in sorted(histogram.collect()):
        parent = bins[bin_index]
        siblings = sub_bins[parent]
        rank_offset = (
            siblings[-1].below + siblings[-1].size if siblings else parent.below
        )
        siblings.append(_Bin(parent.column, low, high, rank_offset, size))
    return sub_bins


def group_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, float],
    *,
    few_groups: bool = False,
    step: float = 0.01,
) -> DataFrame:
    """Compute exact quantiles per group, for any number of groups of any size.

    Args:
        df: The input. With ``few_groups`` it is read twice and should be materialized.
        by: The grouping columns, which must not contain nulls.
        value_column: The name of a numeric column.
        probabilities: Output column names mapped to quantile probabilities in (0, 1].
        few_groups: Set only if the number of groups doesn't grow with the data. The target
            blocks, at most one per group and probability, are then broadcast, and only the values
            in those blocks are shuffled.
        step: The typical minimum gap between distinct values. It only affects performance.

    Returns:
        One row per group with a non-null value: ``by``, ``value_count`` and a column per quantile.
    """
    ranks = {
        name: ceil_share(F.col("value_count"), p) for name, p in probabilities.items()
    }
    values = df.filter(F.col(value_column).isNotNull()).select(
        *by,
        value_column,
        get_range_bucket(F.col(value_column), step).alias("block"),
        F.lit(1).alias("weight"),
    )
    if few_groups:
        target_blocks = F.broadcast(
            _find_quantile_blocks(values, by, list(ranks.values()))
        )
        candidates = _merge_duplicate_values(values.join(target_blocks, [*by, "block"]))
    else:
        counts = materialize(_merge_duplicate_values(values), "value-counts")
        candidates = counts.join(
            _find_quantile_blocks(counts, by, list(ranks.values())), [*by, "block"]
        )

    # Each group is now reduced to the distinct values of a few blocks, so the window and the
    # aggregation can share one shuffle.
    block_window = Window.partitionBy(*by, "block").orderBy(value_column)
    ranked = candidates.repartition(*by).withColumn(
        "rank", F.col("rows_before") + F.sum("weight").over(block_window)
    )
    return ranked.groupBy(*by, "value_count").agg(
        *(
            F.min(F.when(F.col("rank") >= rank, F.col(value_column))).alias(name)
            for name, rank in ranks.items()
        )
    )


def _merge_duplicate_values(values: DataFrame) -> DataFrame:
    keys = [column for column in values.columns if column != "weight"]
    return values.groupBy(*keys).agg(F.sum("weight").alias("weight"))


def _find_quantile_blocks(
    values: DataFrame, by: Sequence[str], ranks: Sequence[Column]
) -> DataFrame:
    """Return the blocks containing a target rank, with their group size and preceding row count."""
    group_window = Window.partitionBy(*by)
    rows_before = F.col("rows_before")
    block_size = F.col("weight")
    return (
        _merge_duplicate_values(values.select(*by, "block", "weight"))
        .withColumns(
            {
                "rows_before": F.sum(block_size).over(group_window.orderBy("block"))
                - block_size,
                "value_count": F.sum(block_size).over(group_window),
            }
        )
        .filter(
            F.exists(
                F.array(*ranks),
                lambda rank: rank.between(rows_before + 1, rows_before + block_size),
            )
        )
        .drop("weight")
    )
