from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    records,
    split_words,
)
from tillrank.llm.quality import assess_quality, jensen_shannon_divergence

BASE_METRIC_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def compute_base_metrics(text: str | None) -> list:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    ]


def make_clean_rows() -> list[tuple]:
    return [
        (n, generate_text(n, 50 + 7 * n, lang), lang)
        for n, lang in enumerate(["en", "fr"] * 40)
    ]


def test_base_metrics_match_brute_force(spark):
    half_repeated = [f"u{n}" for n in range(30)] + [f"r{n}" for n in range(15)] * 2
    texts = [
        " ".join(half_repeated),
        " ".join(half_repeated[1:]),
        "a\na\n a\n\n\n \n \na",
        generate_text("long", 150_000),
    ]
    texts += ["x" * 40 + " p q " + "x" * 41 + " p q", "A b c a b c"]
    rows = [*make_clean_rows(), *enumerate(texts, 100), *make_edge_case_rows()]
    actual = records(assess_quality(create_documents_df(spark, rows)))
    assert len(actual) == len(rows)
    for row in actual:
        assert [row[name] for name in BASE_METRIC_COLUMNS] == compute_base_metrics(
            row["text"]
        ), row["doc_id"]
        assert not (row["kept"] and row["base_failed"])


def test_rejects_low_quality_text_and_keeps_prose_regardless_of_language_label(spark):
    # These texts are intentionally corrupted for the test.
    words = generate_text("junk", 150).split()
    low_quality_texts = [
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(f"{word}$$$" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(str(7919 * n) for n in range(150)),
        " ".join(
            word for word in generate_text("keywords", 900).split() if len(word) > 9
        ),
    ]
    mislabelled_rows = [
        (200, generate_text(200, 90, "fr"), "en"),
        (201, generate_text(201, 90, "fr"), None),
    ]
    mixed_language_row = (
        202,
        f"{generate_text(202, 80)} {generate_text(203, 60, 'fr')} Call 555-0100.",
        "xx",
    )
    rows = [
        *make_clean_rows(),
        *enumerate(low_quality_texts, 100),
        *mislabelled_rows,
        mixed_language_row,
    ]
    actual = collect_by_doc_id(assess_quality(create_documents_df(spark, rows)))
    assert not any(row["base_failed"] for row in actual.values())
    assert sorted(n for n, row in actual.items() if not row["kept"]) == list(
        range(100, 105)
    )
    assert [actual[n]["nearest_lang"] for n in (0, 1, 200, 201)] == [
        "en",
        "fr",
        "fr",
        "fr",
    ]


def test_applies_only_base_rules_without_reference_languages(spark):
    actual = collect_by_doc_id(
        assess_quality(
            create_documents_df(spark, [generate_text(0), "short"]).drop("lang")
        )
    )
    assert [(actual[n]["kept"], actual[n]["char_distance"]) for n in (0, 1)] == [
        (True, None),
        (False, None),
    ]


def test_jensen_shannon_divergence_ranges_from_zero_to_one_bit():
    distributions = np.array([[1, 0], [0, 1], [0.5, 0.5]])
    assert jensen_shannon_divergence(distributions, distributions[0]) == pytest.approx(
        [0, 1, 0.311278], abs=1e-6
    )
