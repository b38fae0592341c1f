"""Reports on the append-only score table, where a higher ``transaction_id`` means a newer row.

``stored_scores`` holds the table's raw string values. The row count per customer is unbounded, so
no window in this module spans all of a customer's rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillrank.operators.ordered import (
    with_running_aggregates,
    top_k,
    coarse_block_id,
    with_lag,
)
from tillrank.operators.stored_scores import get_valid_scores
from tillrank.storage import materialize

CUSTOMER_KEY_COLUMNS = ["customer_id"]


def get_latest_scores(stored_scores: DataFrame) -> DataFrame:
    """Return each customer's latest valid row, with their previous score and valid row count."""
    valid_scores = get_valid_scores(stored_scores)
    score_counts = valid_scores.groupBy(*CUSTOMER_KEY_COLUMNS).agg(
        F.count("*").alias("times_scored")
    )
    customer_window = Window.partitionBy(*CUSTOMER_KEY_COLUMNS).orderBy(
        F.desc("transaction_id")
    )
    return (
        top_k(valid_scores, CUSTOMER_KEY_COLUMNS, [F.desc("transaction_id")], 2, "age")
        .withColumn("previous_score", F.lead("rfm_score").over(customer_window))
        .filter(F.col("age") == 1)
        .join(score_counts, CUSTOMER_KEY_COLUMNS)
        .select(
            "customer_id",
            "transaction_id",
            "purchase_date",
            "total_price",
            "rfm_score",
            "previous_score",
            "times_scored",
        )
    )


def build_score_intervals(stored_scores: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's score, with transaction IDs as bounds."""
    row_id = F.col("transaction_id")
    transitions = materialize(_get_score_transitions(stored_scores), "moves")
    score_changed = ~F.col("rfm_score").eqNullSafe(F.col("previous_score"))
    version_agg = {"version": (F.sum, score_changed.cast("int"))}
    versioned = with_running_aggregates(
        transitions,
        CUSTOMER_KEY_COLUMNS,
        row_id,
        version_agg,
        block=coarse_block_id(row_id),
    )

    # Each row counts toward its own version. A row that opens one also closes the previous one.
    version = F.col("version").cast("int")
    affected_versions = F.sequence(
        version - (score_changed & (version > 1)).cast("int"), version
    )
    is_own_version = F.col("version_no") == version
    return (
        versioned.withColumn("version_no", F.explode(affected_versions))
        .groupBy(*CUSTOMER_KEY_COLUMNS, "version_no")
        .agg(
            F.min(F.when(is_own_version, F.col("rfm_score").cast("int")))
            .cast("string")
            .alias("rfm_score"),
            F.min(row_id).alias("valid_from"),
            F.min(F.when(~is_own_version, row_id)).alias("valid_to"),
            F.count_if(is_own_version).alias("times_scored"),
        )
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def forecast_segments(stored_scores: DataFrame, steps: int = 12) -> DataFrame:
    """Forecast segment sizes after 0 to ``steps`` more scoring runs using a Markov chain.

    Transition probabilities are estimated from the table. A segment with no observed outgoing
    transitions is an absorbing state. There are at most 64 segments, so the aggregated transition
    matrix fits in a single row.
    """
    transition_counts = (
        _get_score_transitions(stored_scores)
        .groupBy(F.col("previous_score").alias("source"), "rfm_score")
        .count()
    )
    transition_counts = materialize(transition_counts, "moves")
    outflows = (
        transition_counts.groupBy("source").sum("count").toDF("rfm_score", "departed")
    )
    inflows = transition_counts.groupBy("rfm_score").agg(
        F.sum("count").alias("arrived"),
        F.collect_list(
            F.when(F.isnotnull("source"), F.struct("source", "count"))
        ).alias("moves"),
    )
    state_entry = F.struct("rfm_score", F.struct("arrived", "departed", "moves"))
    markov_chain = (
        inflows.join(outflows, "rfm_score", "left")
        .fillna({"departed": 0})
        .agg(F.map_from_entries(F.collect_list(state_entry)).alias("codes"))
    )
    states = F.col("codes")

    def apply_transitions(segment_sizes: Column) -> Column:
        def add_inflow(acc: Column, transition: Column) -> Column:
            probability = transition["count"] / states[transition["source"]]["departed"]
            return acc + segment_sizes[transition["source"]] * probability

        def compute_expected_size(segment: Column, stats: Column) -> Column:
            absorbed_count = F.when(
                stats["departed"] == 0, segment_sizes[segment]
            ).otherwise(0.0)
            return F.aggregate(F.sort_array(stats["moves"]), absorbed_count, add_inflow)

        return F.transform_values(states, compute_expected_size)

    # A segment's current size is its total inflow minus its total outflow.
    current_sizes = F.transform_values(
        states, lambda _, stats: (stats["arrived"] - stats["departed"]).cast("double")
    )
    forecast = F.aggregate(
        F.array_repeat(F.lit(0), steps),
        F.array(current_sizes),
        lambda acc, _: F.concat(acc, F.array(apply_transitions(F.element_at(acc, -1)))),
    )
    return markov_chain.select(
        F.posexplode(forecast).alias("step_no", "customers")
    ).select("step_no", F.explode("customers").alias("rfm_score", "expected_customers"))


def _get_score_transitions(stored_scores: DataFrame) -> DataFrame:
    """Return each valid row's RFM score with the customer's ``previous_score``."""
    scores = get_valid_scores(stored_scores).select(
        "customer_id", "transaction_id", "rfm_score"
    )
    return with_lag(
        scores,
        CUSTOMER_KEY_COLUMNS,
        F.col("transaction_id"),
        "rfm_score",
        "previous_score",
    )
