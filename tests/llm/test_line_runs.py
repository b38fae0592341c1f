import random

import pytest

from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    sort_distinct_documents,
    make_edge_case_rows,
    generate_text,
    records,
)
from tillrank.llm.line_runs import remove_repeated_line_runs


def brute_force_line_dedup(rows: list[tuple], min_lines: int, min_chars: int) -> dict:
    seen, results = set(), {}
    for doc_id, text in sort_distinct_documents(rows):
        lines = text.split("\n")
        non_blank = [
            (n, stripped)
            for n, line in enumerate(lines)
            if (stripped := line.strip(" \t\v\f\r"))
        ]
        removed_indices = set()
        for start in range(len(non_blank)):
            for stop in range(start + min_lines, len(non_blank) + 1):
                run = tuple(line for _, line in non_blank[start:stop])
                if run in seen and sum(map(len, run)) >= min_chars:
                    removed_indices.update(
                        range(non_blank[start][0], non_blank[stop - 1][0] + 1)
                    )
                seen.add(run)
        results[doc_id, text] = "\n".join(
            line for n, line in enumerate(lines) if n not in removed_indices
        )
    return results


def test_removes_only_later_duplicates_of_runs_meeting_min_length(spark):
    a, b, c, d = (generate_text(seed, 12) for seed in "abcd")
    texts = [
        f"{a}\n{b}\n{c}\nYes.\nNo.",
        f"intro\n  {a}\r\n\n{b}\n{d}\n{b}\n{c}",
        f"{a}\nown\n{c}\nown again\nYes.\nNo.",
        f"{a}\n{b}\n{c}\nYes.\nNo.",
        None,
    ]
    actual = collect_by_doc_id(
        remove_repeated_line_runs(create_documents_df(spark, texts))
    )
    expected = [texts[0], f"intro\n{d}", "own\nown again\nYes.\nNo.", "", None]
    assert [actual[n]["text"] for n in range(5)] == expected
    assert actual[1]["removed_runs"] == [{"start": 1, "end": 4}, {"start": 5, "end": 7}]
    assert (actual[1]["n_removed_lines"], actual[1]["n_runs"]) == (5, 2)


def test_single_long_line_counts_as_run(spark):
    document = generate_text("whole", 70)
    paragraph = generate_text("paragraph", 60)
    texts = [
        document,
        document,
        f"first\n{paragraph}\nlast",
        f"before\n{paragraph}\nafter",
    ]
    actual = collect_by_doc_id(
        remove_repeated_line_runs(create_documents_df(spark, texts))
    )
    assert [actual[n]["text"] for n in range(4)] == [
        document,
        "",
        texts[2],
        "before\nafter",
    ]
    assert [actual[n]["n_runs"] for n in range(4)] == [0, 1, 0, 1]


@pytest.mark.parametrize(
    ("min_lines", "min_chars", "seed_lines"), [(2, 14, 2), (11, 0, 3), (1, 6, 1)]
)
def test_overlapping_runs_match_brute_force(spark, min_lines, min_chars, seed_lines):
    rng = random.Random(min_lines)
    lines = ["a", "bb", "a ", "", "cccccc"]
    texts = ["\n".join(rng.choices(lines, [4, 4, 1, 1, 1], k=n)) for n in range(50)]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    expected = brute_force_line_dedup(rows, min_lines, min_chars)
    docs = create_documents_df(spark, rows).selectExpr("*", "text AS before")
    actual = records(remove_repeated_line_runs(docs, min_lines, min_chars, seed_lines))
    assert len(actual) == len(rows)
    assert 5 < sum(row["n_runs"] > 0 for row in actual) < len(rows)
    for row in actual:
        assert (row["text"] or "") == expected[row["doc_id"], row["before"] or ""], row[
            "doc_id"
        ]
