"""Tests for skew-handling operators, checked against pure Python reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, permutations, zip_longest

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    create_df,
    item,
    get_max_partition_rows,
    collect_sorted_rows,
    get_shuffle_write_bytes,
)
from tillrank.operators import baskets as basket_operators
from tillrank.operators import joins
from tillrank.operators.baskets import frequent_sets, build_basket_itemsets
from tillrank.operators.cooccurrence import top_companions
from tillrank.operators.joins import (
    fits_broadcast,
    lookup_join,
    partial_broadcast_join,
    filter_new_keys,
)
from tillrank.operators.ordered import (
    with_running_aggregates,
    with_global_running_aggregates,
    with_lag,
)
from tillrank.operators.quantiles import column_quantiles, group_quantiles
from tillrank.schemas import BASKET_TYPE
from tillrank.session import session_settings
from tillrank.storage import materialize

QUANTILE_PROBABILITIES = {"low": 0.25, "middle": 0.5, "high": 0.75, "top": 1.0}

_rng = random.Random(0)
DISTRIBUTIONS = {
    "single": [7.5],
    "four": [1.0, 2.0, 3.0, 4.0],
    "mostly_ties": [1.0] * 700 + [float(n) for n in range(300)],
    "signed_cents": [_rng.randrange(-(10**7), 10**7) / 100 for _ in range(1001)],
    "neighbouring_doubles": [1 + n * 2**-52 for n in range(500)] + [1 + 1e-9, 1.01],
    "all_magnitudes": [
        sign * 10.0**power for power in range(-300, 301, 7) for sign in (-1, 1)
    ],
    "zeros": [-0.0, 0.0, 0.0, 5e-324],
}


def reference_quantiles(values: list[float]) -> list[float]:
    return [
        sorted(values)[math.ceil(probability * len(values)) - 1]
        for probability in QUANTILE_PROBABILITIES.values()
    ]


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark):
    """Run a test twice: with the default broadcast threshold and with auto-broadcast disabled."""
    threshold = {"broadcast": "10MB", "shuffle": "-1"}[request.param]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        yield


def test_column_quantiles_are_exact(spark):
    columns = {**DISTRIBUTIONS, "nothing": []}
    rows = zip_longest(*columns.values())
    df = create_df(spark, rows, ", ".join(f"{name} double" for name in columns))
    expected = {
        name: reference_quantiles(values) for name, values in DISTRIBUTIONS.items()
    }
    assert (
        column_quantiles(df, list(columns), list(QUANTILE_PROBABILITIES.values()))
        == expected
    )


def test_column_quantiles_are_exact_beyond_sketch_accuracy(spark):
    row_count = 2_000_003
    df = spark.range(row_count).select(
        (F.col("id") * 7919 % row_count / 100).alias("spend")
    )
    assert column_quantiles(df, ["spend"], [0.25, 0.5]) == {"spend": [5000.0, 10000.01]}


@pytest.mark.parametrize("few_groups", [True, False])
def test_group_quantiles_are_exact(spark, few_groups):
    rows = [
        (name, value)
        for name, values in DISTRIBUTIONS.items()
        for value in [*values, None]
    ]
    df = create_df(spark, [*rows, ("nothing", None)], "name string, value double")
    result_df = group_quantiles(
        df, ["name"], "value", QUANTILE_PROBABILITIES, few_groups=few_groups
    )
    assert collect_sorted_rows(result_df) == sorted(
        (name, len(values), *reference_quantiles(values))
        for name, values in DISTRIBUTIONS.items()
    )


@pytest.fixture(scope="module")
def ledger() -> list[tuple]:
    """Return (position, key, value) rows sorted by position, including a hot key and a null key."""
    rng = random.Random(1)
    positions = sorted(rng.sample(range(-300, 3000), 600)) + [2**62, 2**62 + 1]
    keys = ["hot", "hot", "hot", None, *"abcde"]
    return [
        (position, rng.choice(keys), rng.choice([None, -2, 1, 5]))
        for position in positions
    ]


@pytest.mark.parametrize("by", [["key"], []])
def test_running_sums_match_sequential_scan(spark, ledger, by):
    totals, running_sums = {}, []
    for position, key, value in ledger:
        group = key if by else None
        if value is not None:
            totals[group] = totals.get(group, 0) + value
        running_sums.append((position, group, totals.get(group)))

    df = create_df(spark, ledger, "position bigint, key string, value int")
    result_df = with_running_aggregates(
        df, by, F.col("position"), {"sum": (F.sum, F.col("value"))}, overall=True
    )
    assert collect_sorted_rows(result_df, "position", "sum", "sum_overall") == [
        (position, running_sum, totals.get(group))
        for position, group, running_sum in running_sums
    ]


def test_lag_crosses_block_boundaries_and_preserves_nulls(spark, ledger):
    last_value_by_key, expected = {}, []
    for position, key, value in ledger:
        expected.append((position, last_value_by_key.get(key)))
        last_value_by_key[key] = value
    df = create_df(spark, ledger, "position bigint, key string, value int")
    result_df = with_lag(df, ["key"], F.col("position"), "value", "before")
    assert collect_sorted_rows(result_df, "position", "before") == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, ledger, either_join, how):
    df = create_df(spark, ledger * 2, "position bigint, key string, value int")
    labels = [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)]
    lookup_df = create_df(spark, labels, "key string, label int")
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, "key", how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_lookup_join_avoids_skew_when_table_exceeds_broadcast_threshold(spark):
    skewed_df = spark.range(80_000).select(
        "id", F.expr("if(id % 2 = 0, 0, id)").alias("key")
    )
    lookup_df = materialize(spark.range(80_000).toDF("key"), "keys")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "1KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    assert fits_broadcast(lookup_df)
    with session_settings(spark, settings):
        assert not fits_broadcast(lookup_df)
        partition_counts = Counter(
            collect_sorted_rows(
                lookup_join(skewed_df, lookup_df, "key"), F.spark_partition_id()
            )
        )
    assert partition_counts.total() == 80_000
    assert max(partition_counts.values()) < 20_000


def test_partial_broadcast_join_matches_standard_join_and_respects_threshold(
    spark, monkeypatch
):
    keys = [*range(5_000), *[*range(1_000), None] * 3]
    df = create_df(spark, enumerate(keys), "position bigint, key bigint")
    # The lookup table has missing, duplicate and null keys, and hot keys have the longest labels.
    labels_df = spark.range(5_000, numPartitions=1).selectExpr(
        "nullif(id % 4500, 7) AS key",
        "if(id < 1000, sha2(string(id), 512), '') AS label",
    )
    lookup_df = materialize(labels_df, "labels")
    key_counts_df = df.groupBy("key").count()
    original_broadcast = F.broadcast
    broadcast_dfs = []
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda broadcast_df: broadcast_dfs.append(broadcast_df)
        or original_broadcast(broadcast_df),
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        actual = collect_sorted_rows(
            partial_broadcast_join(
                df, lookup_df, "key", key_counts_df, costly_counts=True
            )
        )
        assert {
            fits_broadcast(broadcast_df)
            for broadcast_df in broadcast_dfs
            if "label" in broadcast_df.columns
        } == {True}
    assert actual == collect_sorted_rows(df.join(lookup_df, "key"))


def test_filter_new_keys_keeps_null_keys(spark, either_join):
    batch_df = create_df(spark, [("old",), ("new",), ("new",), (None,)], "key string")
    history_df = create_df(spark, [("old",), ("older",)], "key string")
    assert collect_sorted_rows(filter_new_keys(batch_df, history_df, "key")) == [
        (None,),
        ("new",),
        ("new",),
    ]


def test_filter_new_keys_avoids_full_history_shuffle_when_batch_cannot_be_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 400)
    history_df = materialize(
        spark.range(2_000_000).select(F.xxhash64("id").alias("key")), "history"
    )
    batch_df = spark.range(1_999_000, 2_001_000).select(
        "id", F.xxhash64("id").alias("key")
    )
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        new_rows = collect_sorted_rows(
            filter_new_keys(batch_df, history_df, "key"), "id"
        )
    assert new_rows == [(row_id,) for row_id in range(2_000_000, 2_001_000)]
    assert (
        0 < get_shuffle_write_bytes(spark) - shuffle_bytes_before < 8 * 2_000_000 / 50
    )


def test_global_row_numbering_avoids_skew_for_names_with_common_prefix(spark):
    names_df = spark.range(200_000).select(
        "id", F.format_string("SKU-%06d", "id").alias("name")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_global_running_aggregates(
            names_df, ["name"], {"number": (F.sum, F.lit(1))}
        )
        by_partition = numbered_df.filter("number = id + 1").groupBy(
            F.spark_partition_id().alias("task")
        )
        partition_counts = dict(collect_sorted_rows(by_partition.count())).values()
    assert sum(partition_counts) == 200_000
    assert max(partition_counts) < 100_000


def generate_baskets(seed: int) -> list[list[str]]:
    """Generate many short baskets, a few long ones, and three copies of one very long basket."""
    rng = random.Random(seed)
    short_baskets = [
        [f"p{int(rng.expovariate(0.2))}" for _ in range(rng.randrange(5))]
        for _ in range(150)
    ]
    long_baskets = [
        [f"p{n}" for n in rng.sample(range(60), rng.randrange(6, 14))]
        for _ in range(12)
    ]
    return short_baskets + long_baskets + [[f"p{n}" for n in range(15, 70)]] * 3


def create_name_sets_df(spark, baskets):
    rows = [
        ([None, *(item(1.0, name=name) for name in [None, *names])],)
        for names in baskets
    ]
    return build_basket_itemsets(
        create_df(spark, [*rows, (None,)], f"product {BASKET_TYPE}")
    )


@pytest.mark.parametrize(
    ("seed", "short_basket", "min_baskets"), [(0, 4, 2), (1, 2, 1)]
)
def test_top_companions_match_brute_force_pair_counts(
    spark, either_join, seed, short_basket, min_baskets
):
    baskets = generate_baskets(seed)
    companions_by_name = defaultdict(list)
    pair_counts = Counter(
        pair for names in baskets for pair in permutations(set(names), 2)
    )
    for (name, companion), count in pair_counts.items():
        if count >= min_baskets:
            companions_by_name[name].append((-count, companion))

    result_df = top_companions(
        create_name_sets_df(spark, baskets), 3, min_baskets, short_basket
    )
    assert collect_sorted_rows(
        result_df, "name", "companion_rank", "companion", "baskets"
    ) == sorted(
        (name, rank, companion, -negated_count)
        for name, candidates in companions_by_name.items()
        for rank, (negated_count, companion) in enumerate(
            sorted(candidates)[:3], start=1
        )
    )


def test_cooccurrence_partition_count_scales_with_number_of_pairs(spark, monkeypatch):
    monkeypatch.setattr("tillrank.session.ROWS_PER_TASK", 100, raising=False)
    baskets = generate_baskets(0)
    pair_counts = Counter(
        pair for names in baskets for pair in permutations(set(names), 2)
    )
    result_df = top_companions(
        create_name_sets_df(spark, baskets), None, 1, short_basket=20
    )
    assert collect_sorted_rows(result_df) == sorted(
        (*pair, count) for pair, count in pair_counts.items()
    )
    assert get_max_partition_rows(result_df) < 150


def test_huge_baskets_are_not_exploded_into_pairs(spark):
    """Exploding these two baskets would produce 1.8 billion pairs, too many for the test to finish."""
    names = [f"p{n:05d}" for n in range(30_000)]
    result_df = top_companions(create_name_sets_df(spark, [names, names]), 1)
    assert collect_sorted_rows(result_df.groupBy("companion", "baskets").count()) == [
        ("p00000", 2, 29_999),
        ("p00001", 2, 1),
    ]


def test_cooccurrence_is_exact_for_distinct_long_baskets_without_shuffling_pairs(spark):
    rng = random.Random(3)
    basket_item_matrix = np.zeros((20, 3000), np.float32)
    for basket in basket_item_matrix:
        basket[rng.sample(range(3000), 1000)] = 1
    cooccurrence = basket_item_matrix.T @ basket_item_matrix * (1 - np.eye(3000))
    top_indices = np.argsort(-cooccurrence, kind="stable")[:, :2]
    baskets_df = create_name_sets_df(
        spark,
        [[f"p{n:04d}" for n in np.flatnonzero(row)] for row in basket_item_matrix],
    )

    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    result_df = top_companions(baskets_df, 2)
    assert collect_sorted_rows(
        result_df, "name", "companion_rank", "companion", "baskets"
    ) == [
        (
            f"p{product_idx:04d}",
            rank + 1,
            f"p{companion_idx:04d}",
            cooccurrence[product_idx, companion_idx],
        )
        for (product_idx, rank), companion_idx in np.ndenumerate(top_indices)
        if cooccurrence[product_idx, companion_idx] >= 2
    ]
    assert (
        get_shuffle_write_bytes(spark) - shuffle_bytes_before < 20 * 1000 * 999 / 2 / 4
    )


def test_frequent_itemsets_match_brute_force_subset_counts(
    spark, either_join, monkeypatch
):
    monkeypatch.setattr(basket_operators, "_SLICE", 3)
    baskets = generate_baskets(2)[:-3] + [["a", "b", "c", "d"]] * 3
    subset_counts = Counter(
        subset
        for names in baskets
        for size in range(1, len(names) + 1)
        for subset in combinations(sorted(set(names)), size)
    )
    actual = collect_sorted_rows(frequent_sets(create_name_sets_df(spark, baskets), 3))
    assert sorted((tuple(items), count) for items, count in actual) == sorted(
        (subset, count) for subset, count in subset_counts.items() if count >= 3
    )
