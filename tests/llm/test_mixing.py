import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    records,
    split_words,
)
from tests.support import create_df
from tillrank.llm.mixing import mix_curriculum, named_schedules
from tillrank.llm.queries import build_training_mix
from tillrank.session import session_settings


def compute_redistributed_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())

    def compute_allocation(weight: int) -> float:
        return remaining_budget * weight / sum(weights.values())

    while capped_sources := [
        s for s, w in weights.items() if compute_allocation(w) > 2 * sizes[s]
    ]:
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]
    return targets | {source: compute_allocation(w) for source, w in weights.items()}


def test_targets_are_redistributed_and_met_with_whole_documents(spark):
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["B", "a", "", "é", "\U0001f642", "～", None]
    rows = [
        (n, "w " * rng.randrange(60), "en", rng.choice(sources)) for n in range(600)
    ]
    rows += [(*row, "en", "odd") for row in make_edge_case_rows()] + [
        (999, None, "en", "empty")
    ]
    sizes = {source: 0 for *_, source in rows}
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    targets = compute_redistributed_targets(sizes)

    actual = records(build_training_mix(create_documents_df(spark, rows)))
    assert sum(not row["epoch"] for row in actual) == len(rows)
    for source, target in targets.items():
        source_rows = [row for row in actual if row["source"] == source]
        sampled_size = sum(row["size"] for row in source_rows if row["copies"])
        assert abs(sampled_size - target) <= max(row["size"] for row in source_rows) / 2
        for row in source_rows:
            assert (row["size"], row["source_size"]) == (
                len(split_words(row["text"])),
                sizes[source],
            )
            assert row["target"] == pytest.approx(target)
            assert row["copies"] <= 2

    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            records(build_training_mix(create_documents_df(spark, rows[::-1])))
            == actual
        )


def test_training_order_follows_source_schedules(spark):
    sources = ["fading", "late", "steady", "unused"]
    docs = create_df(
        spark, [(n, sources[n % 4]) for n in range(4000)], "doc_id long, source string"
    )
    schedule = named_schedules({"fading": [2, 0], "late": [0, 0, 4], "unused": [0, 0]})
    actual = records(
        mix_curriculum(docs, schedule, budget=0.75, size=F.lit(1)).filter("copies > 0")
    )

    positions = [row["position"] for row in actual]
    assert positions == sorted(positions) and len(positions) == 3000
    for progress in (0.1, 0.5, 0.75, 1):
        expected = [
            2 * progress - progress**2,
            4 * max(0, progress - 0.5) ** 2,
            progress,
            0,
        ]
        seen_sources = [row["source"] for row in actual if row["position"] <= progress]
        assert [
            seen_sources.count(source) / 1000 for source in sources
        ] == pytest.approx(expected, abs=0.001)


def test_schedule_rejects_too_few_or_negative_weights(spark):
    for weights in ([1], [1, -1]):
        with pytest.raises(ValueError):
            named_schedules({"web": weights})
