import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    sort_distinct_documents,
    make_edge_case_rows,
    generate_text,
    records,
)
from tillrank.llm.suffix_dedup import compute_bucket_pointers, remove_repeated_strings


def brute_force_substring_dedup(rows: list[tuple], min_length: int) -> dict:
    seen, results = set(), {}
    for doc_id, text in sort_distinct_documents(rows):
        data = text.encode()
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - min_length + 1):
            if data[offset : offset + min_length] in seen:
                removal_mask[offset : offset + min_length] = b"\1" * min_length
            seen.add(data[offset : offset + min_length])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id, text] = (
            len(data),
            sum(removal_mask),
            (b"\0" + removal_mask).count(b"\0\1"),
            kept_bytes,
        )
    return results


def assert_matches_brute_force(spark, rows, min_length, **options):
    expected = brute_force_substring_dedup(rows, min_length)
    actual = records(
        remove_repeated_strings(create_documents_df(spark, rows), min_length, **options)
    )
    assert len(actual) == len(rows)
    for row in actual:
        actual_values = (
            row["n_bytes"],
            row["n_removed"],
            row["n_spans"],
            row["kept_bytes"],
        )
        assert actual_values == expected[row["doc_id"], row["text"] or ""], row[
            "doc_id"
        ]
        assert (
            sum(span["end"] - span["start"] for span in row["removed_spans"])
            == row["n_removed"]
        )


@settings(deadline=None)
@given(
    st.text("ab", min_size=1, max_size=12),
    st.text("ab", max_size=60),
    st.integers(8, 40),
)
def test_bucket_pointers_sort_suffixes_to_given_depth(period, tail, depth):
    data = (period * 40 + tail + period * 5).encode()
    suffix_lengths = len(data) - np.arange(len(data))
    pointers = compute_bucket_pointers(
        np.frombuffer(data + bytes(7), np.uint8), suffix_lengths, depth
    )
    start_offsets = np.flatnonzero(suffix_lengths >= depth)
    windows = sorted(
        {(data[offset : offset + depth], pointers[offset]) for offset in start_offsets}
    )
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(windows, windows[1:]))


def test_duplicates_edits_and_boundary_cases_match_brute_force(spark):
    rng = random.Random(1)
    base_text = generate_text("base", 400, "fr")
    texts = [base_text, base_text, generate_text("long", 30_000)]
    for i in range(30):
        offset = rng.randrange(len(base_text))
        texts.append(base_text[:offset] + "é" * (i % 3) + base_text[offset + 1 :])
    ascii_text = generate_text("ascii", 60)
    texts += [ascii_text, *(f"<{ascii_text[7 : 7 + n]}>" for n in (99, 100, 101))]
    texts += [
        texts[2][20_000:90_000],
        "x" * 99,
        "x" * 99,
        ascii_text[:60],
        ascii_text[60:150],
    ]
    assert_matches_brute_force(spark, [*enumerate(texts), *make_edge_case_rows()], 100)


def test_exact_duplicate_in_another_partition_does_not_mask_near_duplicate(spark):
    originals = [generate_text(n, 100) for n in range(24)]
    originals_and_edits = [
        text for original in originals for text in (original, f"{original} Edited.")
    ]
    assert_matches_brute_force(
        spark, list(enumerate(originals + originals_and_edits + originals)), 100
    )


def test_splitting_skewed_anchors_preserves_results(spark):
    banner = generate_text("banner", 14)
    passage = generate_text("passage", 50)
    texts = [
        f"{generate_text(n, 9)} {banner} {generate_text(-n, 5)} {passage} {n % 7}{generate_text(n, 4)}"
        for n in range(90)
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts), *make_edge_case_rows()], 100, crowd=1
    )


@pytest.mark.parametrize("length", [12, 45])
def test_binary_alphabet_matches_brute_force(spark, length):
    rng = random.Random(length)
    fragments = ["".join(rng.choices("ab", k=length // 3)) for _ in range(5)]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(40)]
    assert_matches_brute_force(spark, list(enumerate(texts)), length, crowd=8)
