"""Mix sources into a single training order with time-varying proportions."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillrank.llm.corpus import (
    WORD_PATTERN,
    bind_once,
    materialize_stage,
    merge_result_columns,
)
from tillrank.operators.ordered import with_global_running_aggregates
from tillrank.session import get_shuffle_partitions

# Maps a source's name and zero-based index (code point order, null last) to its weights at two or
# more evenly spaced points in training (knots). Weights are linearly interpolated between knots.
Schedule = Callable[[Column, Column], Column]


def named_schedules(
    weights: Mapping[str | None, Sequence[float]], default: Sequence[float] = (1, 1)
) -> Schedule:
    """Build a schedule that looks up weights by source name, falling back to ``default``."""
    curves = {name: _knots_to_column(knots) for name, knots in weights.items()}
    default_curve = _knots_to_column(default)
    return lambda source, _: F.coalesce(
        *(F.when(source.eqNullSafe(name), curve) for name, curve in curves.items()),
        default_curve,
    )


def rotating_schedules(weights: Sequence[Sequence[float]]) -> Schedule:
    """Build a schedule that assigns the weight curves to sources in round-robin order."""
    curves = F.array(*map(_knots_to_column, weights))
    return lambda _, source_index: curves[(source_index % len(weights)).cast("int")]


def word_count(text: Column | str = "text") -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def mix_curriculum(
    docs: DataFrame,
    schedule: Schedule,
    *,
    budget: float = 1.0,
    max_epochs: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample documents according to a mixing schedule and sort the copies into training order.

    A source's weight is the integral of its schedule. A total of ``budget`` times the corpus size is
    allocated to sources by weight. Each source is capped at ``max_epochs`` times its own size, and
    the excess is redistributed to the others. Each source's documents are read in a seeded random
    order, repeated every epoch, and a copy is selected if its midpoint is within the source's target.
    Documents are never split, so a source misses its target by at most half a document. A copy's
    position is the point in training at which the source's cumulative demand reaches its midpoint.

    A null source is treated as a regular source. Documents of size 0 and sources of weight 0 are
    never selected. Duplicate rows count as separate documents.

    Args:
        docs: DataFrame with ``doc_id``, ``source`` and, unless ``size`` is given, ``text``.
        size: Token count of each document. Defaults to the word count.

    Returns:
        One row per copy with ``epoch`` and ``position`` (0 to 1), ordered by position, followed by
        one row per unselected document with both set to null. All rows have ``size``,
        ``source_size``, the source's ``target`` and the document's number of ``copies``.
    """
    sort_hash = F.xxhash64(F.lit(seed), "doc_id", *(["text"] if size is None else []))
    block_bits = math.ceil(math.log2(16 * get_shuffle_partitions(docs.sparkSession)))
    hashed_docs = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")).alias("stream"),
        F.greatest(word_count() if size is None else size.cast("long"), F.lit(0)).alias(
            "size"
        ),
        sort_hash.alias("draw"),
        F.shiftright(sort_hash, 64 - block_bits).alias("block"),
    )

    # Split each source into blocks so that its single window partition only processes block totals.
    block_sizes = materialize_stage(
        hashed_docs.groupBy("stream", "block").agg(F.sum("size").alias("size")),
        "mix-blocks",
    )
    source_targets = _compute_source_targets(block_sizes, schedule, budget, max_epochs)
    block_offsets = block_sizes.select(
        "stream", "block", _sum_preceding_sizes(["stream"], ["block"]).alias("opening")
    ).join(source_targets, "stream")
    offset = F.col("opening") + _sum_preceding_sizes(
        ["stream", "block"], ["draw", "size"]
    )
    docs_with_midpoints = hashed_docs.join(
        block_offsets, ["stream", "block"]
    ).withColumn("middle", offset + F.col("size") / 2)

    epochs_in_target = F.ceil(
        (F.col("target") - F.col("middle")) / F.col("source_size")
    )
    num_copies = F.when(
        F.col("size") > 0, F.greatest(epochs_in_target, F.lit(0))
    ).otherwise(0)
    epochs = F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1))
    target_fraction = F.try_divide(
        F.col("epoch") * F.col("source_size") + F.col("middle"), "target"
    )
    ordered_docs = (
        docs_with_midpoints.withColumn("copies", num_copies.cast("int"))
        .withColumn("epoch", F.explode_outer(epochs))
        .withColumn(
            "position",
            F.when(
                F.col("copies") > 0,
                _invert_schedule_integral(target_fraction * F.col("weight")),
            ),
        )
        .orderBy(F.asc_nulls_last("position"), "stream", "draw")
    )
    results = F.struct("size", "source_size", "target", "copies", "epoch", "position")
    return merge_result_columns(ordered_docs, results)


def _knots_to_column(knots: Sequence[float]) -> Column:
    if len(knots) < 2 or min(knots) < 0:
        raise ValueError("a schedule needs two or more weights, none of them negative")
    return F.lit([float(knot) for knot in knots])


def _sum_preceding_sizes(partition_by: list[str], order_by: list[str]) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum("size").over(window), F.lit(0))


def _compute_source_targets(
    block_sizes: DataFrame, schedule: Schedule, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size, target, schedule ``knots`` and cumulative ``demand`` at each knot."""
    source_sizes = block_sizes.groupBy("stream").agg(F.sum("size").alias("source_size"))
    indexed_sources = with_global_running_aggregates(
        source_sizes,
        ["stream"],
        {"number": (F.sum, F.lit(1)), "size": (F.sum, F.col("source_size"))},
    )
    source_name = F.when(F.col("stream") != "1", F.substr("stream", F.lit(2)))
    sources = (
        indexed_sources.withColumn("knots", schedule(source_name, F.col("number") - 1))
        .withColumn("demand", _integrate_schedule(F.col("knots")))
        .withColumn("weight", F.element_at("demand", -1))
        .withColumn("cap", F.col("source_size") * float(max_epochs))
    )

    # Water-filling: process sources in the order they would reach their caps. The remaining budget
    # per unit of remaining weight peaks at the first source that stays within its cap.
    running_totals = with_global_running_aggregates(
        sources.filter("weight > 0").withColumn(
            "supply", F.col("cap") / F.col("weight")
        ),
        ["supply", "stream"],
        {"caps": (F.sum, F.col("cap")), "weights": (F.sum, F.col("weight"))},
    )
    remaining_budget = budget * F.col("size_overall") - (F.col("caps") - F.col("cap"))
    remaining_weight = F.col("weights_overall") - F.col("weights") + F.col("weight")
    budget_per_weight = (
        running_totals.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    )
    target = F.least("cap", F.col("weight") * budget_per_weight).alias("target")
    return sources.select("stream", "source_size", "knots", "demand", "weight", target)


def _integrate_schedule(knots: Column) -> Column:
    """Integrate a schedule from the start of training to each knot using the trapezoidal rule."""

    def integrate_to_knot(knot: Column, index: Column) -> Column:
        total = F.aggregate(
            F.slice(knots, 1, index + 1), F.lit(0.0), lambda acc, x: acc + x
        )
        return (total - (knots[0] + knot) / 2) / (F.size(knots) - 1)

    return F.transform(knots, integrate_to_knot)


def _invert_schedule_integral(area: Column) -> Column:
    """Return the training position at which the row's schedule integral reaches a positive ``area``."""
    knots, demand = F.col("knots"), F.col("demand")
    num_segments = F.size(knots) - 1

    def solve_in_segment(segment: Column) -> Column:
        intercept = knots[segment]
        slope = knots[segment + 1] - knots[segment]
        remaining_area = (area - demand[segment]) * num_segments
        sqrt_discriminant = F.sqrt(
            F.greatest(intercept * intercept + 2 * slope * remaining_area, F.lit(0.0))
        )
        return (
            segment + 2 * remaining_area / (intercept + sqrt_discriminant)
        ) / num_segments

    num_preceding_knots = F.size(F.filter(demand, lambda knot_area: knot_area < area))
    return bind_once(F.least(num_preceding_knots, num_segments) - 1, solve_in_segment)
