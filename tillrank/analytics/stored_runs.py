"""Infer scoring run boundaries in the append-only score table, which has no run ID.

A run scores each customer once, so it ends just before the first row that repeats one of its
customers. Each run's start therefore depends on the previous one, which would normally require a
sequential scan in a single task. Instead, the next run start is computed in parallel for every
candidate start, and the chain from the first row is traversed by pointer doubling.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillrank.functions.ranks import get_range_bucket
from tillrank.operators.joins import lookup_join
from tillrank.operators.ordered import with_running_aggregates, coarse_block_id
from tillrank.storage import materialize


def recover_runs(stored_scores: DataFrame) -> DataFrame:
    """Return one row per run, with its ID range, row count and number of first-seen customers.

    Invalid rows are treated like any other. A row with a null customer ID never ends a run.
    """
    row_id = F.col("transaction_id")
    linked_rows = _link_previous_rows(stored_scores)
    first_start = linked_rows.agg(F.min(row_id).alias("start")).dropna()
    run_starts = materialize(
        _find_reachable_starts(
            first_start,
            _find_next_run_starts(first_start, _find_boundary_candidates(linked_rows)),
        ),
        "starts",
    )

    flagged_rows = linked_rows.join(run_starts, row_id == F.col("start"), "left")
    run_no_agg = (F.sum, F.col("start").isNotNull().cast("int"))
    return (
        with_running_aggregates(flagged_rows, [], row_id, {"run_no": run_no_agg})
        .groupBy(F.col("run_no").cast("int").alias("run_no"))
        .agg(
            F.min(row_id).alias("first_id"),
            F.max(row_id).alias("last_id"),
            F.count("*").alias("row_count"),
            F.count_if("is_new").alias("new_customers"),
        )
    )


def _link_previous_rows(stored_scores: DataFrame) -> DataFrame:
    """Add the ID of the customer's ``previous`` row and flag their first row as ``is_new``."""
    row_id = F.col("transaction_id")
    previous_id = F.col("previous")
    linked_rows = with_running_aggregates(
        stored_scores.select(row_id, "customer_id"),
        ["customer_id"],
        row_id,
        {"previous": (F.max, row_id)},
        block=coarse_block_id(row_id),
        include_current=False,
    )
    has_customer_id = F.col("customer_id").isNotNull()
    link_columns = {
        "previous": F.when(has_customer_id, previous_id),
        "is_new": has_customer_id & previous_id.isNull(),
    }
    return materialize(
        linked_rows.withColumns(link_columns).drop("customer_id"), "rows"
    )


def _find_boundary_candidates(linked_rows: DataFrame) -> DataFrame:
    """Return the repeated-customer rows that could be run boundaries.

    A row qualifies if the ID interval back to its ``previous`` row contains no other such interval.
    """
    row_id = F.col("transaction_id")
    previous_id = F.col("previous")
    repeat_rows = linked_rows.filter(previous_id.isNotNull()).select(
        row_id, previous_id
    )
    with_running_max = with_running_aggregates(
        repeat_rows, [], row_id, {"latest": (F.max, previous_id)}, include_current=False
    )
    return materialize(
        with_running_max.filter(F.isnull("latest") | (previous_id > F.col("latest"))),
        "breaks",
    )


def _find_next_run_starts(first_start: DataFrame, candidates: DataFrame) -> DataFrame:
    """Map each candidate ``start`` to its ``target``, the start of the next run.

    The target is the first row that repeats a customer seen at or after ``start``.
    """
    starts = first_start.union(candidates.select("transaction_id")).withColumn(
        "position", F.col("start")
    )
    targets = candidates.select("previous", "transaction_id").toDF("position", "offer")
    # Sort by position descending, with targets before starts on ties.
    sort_key = F.struct(F.bitwise_not("position"), F.col("offer").isNull())
    matched = with_running_aggregates(
        starts.unionByName(targets, allowMissingColumns=True),
        [],
        sort_key,
        {"target": (F.min, F.col("offer"))},
        block=-get_range_bucket(F.col("position")),
    )
    return matched.select("start", "target").dropna()


def _find_reachable_starts(first_start: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``start`` reachable from ``first_start``, in O(log n) joins for n runs."""
    jump_tables = [materialize(edges, "jumps")]
    while not jump_tables[-1].isEmpty():
        join_sides = jump_tables[-1].toDF("start", "middle"), jump_tables[-1].toDF(
            "middle", "target"
        )
        jump_tables.append(
            materialize(
                lookup_join(*join_sides, "middle").select("start", "target"), "jumps"
            )
        )

    reachable = first_start
    for jump_table in reversed(jump_tables[:-1]):
        endpoints = F.explode(F.array("start", "target")).alias("start")
        reachable = (
            reachable.join(jump_table, "start", "left").select(endpoints).dropna()
        )
    return reachable
