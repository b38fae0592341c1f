import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    create_documents_df,
    split_lowercase_words,
    make_edge_case_rows,
    generate_text,
    records,
)
from tests.support import create_df, collect_sorted_rows
from tillrank.llm import pigeonhole
from tillrank.llm.components import connected_components
from tillrank.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    group_near_copies,
)


def reference_simhash(text: str | None) -> int:
    words = split_lowercase_words(text)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_component_roots(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_distance(fingerprints, max_distance: int):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def make_near_duplicates() -> list[str]:
    texts = [generate_text(n, 80) for n in range(30)] + [
        "Two WORDS",
        "two\nwords",
        generate_text("long", 40_000),
    ]
    for cluster_id in range(3):
        words = generate_text(("family", cluster_id), 600).split()
        for step in range(25):
            words[step * 23] = f"edit{step}"
            texts.append(" ".join(words))
    return texts


def test_fingerprints_and_groups_match_brute_force(spark):
    rows = [*enumerate(make_near_duplicates()), *make_edge_case_rows()]
    fingerprints = {text: reference_simhash(text) for _, text in rows}
    roots = find_component_roots(
        fingerprints.values(), find_pairs_within_distance(set(fingerprints.values()), 3)
    )
    assert len(set(roots.values())) < len(roots) - 20

    actual = records(group_near_copies(create_documents_df(spark, rows)))
    assert len(actual) == len(rows)
    for row in actual:
        fingerprint = fingerprints[row["text"]]
        member_ids = [
            doc_id
            for doc_id, text in rows
            if roots[fingerprints[text]] == roots[fingerprint] and doc_id is not None
        ]
        assert (row["fingerprint"], row["component_id"]) == (
            f"{fingerprint:016x}",
            min(member_ids),
        )
        assert row["is_first"] == (row["doc_id"] == min(member_ids))


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = generate_text("text", 200)
    rows = [
        (4, text, "en", "b"),
        (4, text, "en", "a"),
        (5, text.upper()),
        (None, text),
        (7, "x"),
    ]
    assert collect_sorted_rows(
        drop_near_duplicates(create_documents_df(spark, rows)), "doc_id", "source"
    ) == [
        (4, "a"),
        (7, "web"),
    ]


@pytest.mark.parametrize(("partitions", "probe_cost"), [(2, 100), (3, 0.01), (4, 0.01)])
def test_tiled_search_matches_brute_force_components_for_every_plan(
    spark, monkeypatch, partitions, probe_cost
):
    monkeypatch.setattr(pigeonhole, "partition_count", lambda *_: partitions)
    monkeypatch.setattr(pigeonhole, "PROBE_COST", probe_cost)
    rng, fingerprints = random.Random(partitions), set()
    for base_fingerprint in [-1] * 150 + [
        rng.getrandbits(64) - 2**63 for _ in range(150)
    ]:
        flip_mask = sum(1 << bit for bit in rng.sample(range(63), rng.randint(2, 5)))
        fingerprints |= {base_fingerprint, base_fingerprint ^ flip_mask}
    fingerprints_df = create_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = collect_sorted_rows(find_near_duplicate_edges(fingerprints_df, 3, tile=8))
    assert find_component_roots(fingerprints, edges) == find_component_roots(
        fingerprints, find_pairs_within_distance(fingerprints, 3)
    )


def test_allocates_valid_thresholds_with_minimum_cost():
    costs = np.random.default_rng(0).random((4, 5, 50)).cumsum(1)
    thresholds = pigeonhole.allocate_thresholds(costs)
    valid_allocations = [
        allocation for allocation in product(range(5), repeat=4) if sum(allocation) == 4
    ]
    assert (thresholds.sum(0) == 3 - 4 + 1).all()
    for query_index, query_thresholds in enumerate(thresholds.T):
        min_cost = min(
            costs[range(4), allocation, query_index].sum()
            for allocation in valid_allocations
        )
        assert costs[
            range(4), query_thresholds + 1, query_index
        ].sum() == pytest.approx(min_cost)


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(0).integers(0, 2, (500, 64)).astype(float)
    bits[:, 3::4] = bits[:, [3]]
    partitions = pigeonhole.partition_bits(bits.T @ bits, 500, 4)
    assert sorted(partitions[0]) == list(range(3, 64, 4))
    assert sorted(np.concatenate(partitions)) == list(range(64))


def test_bit_partition_count_decreases_with_corpus_size():
    assert [pigeonhole.partition_count(10**power, 3) for power in (5, 8, 10)] == [
        4,
        3,
        2,
    ]


def test_connected_components_maps_chain_and_hub_nodes_to_roots(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((1500, node) for node in range(1000, 2000, 3))]
    edges_df = create_df(
        spark, [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    actual = dict(collect_sorted_rows(connected_components(edges_df)))
    assert actual == {node: root for node, root in expected.items() if node != root}
