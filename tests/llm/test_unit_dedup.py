from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    records,
)
from tillrank.llm.unit_dedup import UnitConfig, remove_repeated_units


def test_removes_duplicate_lines_ignoring_case_and_punctuation(spark):
    texts = [
        "Été: the five words here.\nYes.\nfirst",
        "🙂 own\n  ÉTÉ the  five, words here!\r\nYes.\nlast",
        "six words of its very own\nsix words of its very own",
        None,
    ]
    actual = collect_by_doc_id(remove_repeated_units(create_documents_df(spark, texts)))
    expected = [texts[0], "🙂 own\nYes.\nlast", "six words of its very own\n", None]
    assert [actual[n]["text"] for n in range(4)] == expected
    assert actual[1]["removed_spans"] == [{"start": 6, "end": 36}]
    assert (actual[1]["n_removed"], actual[1]["n_spans"]) == (30, 1)


def test_paragraph_deduplication_ignores_line_breaks(spark):
    texts = ["a b c\nd e f\n\ng h i j k", "new\n\na b\nc d e f\n \ng h i j k\nl"]
    config = UnitConfig("paragraph", passage_words=None)
    actual = collect_by_doc_id(
        remove_repeated_units(create_documents_df(spark, texts), config)
    )
    assert [actual[n]["text"] for n in range(2)] == [texts[0], "new\n\n \ng h i j k\nl"]


def test_removes_duplicate_passages_within_lines_and_preserves_unique_texts(spark):
    passages = [generate_text(("passage", n), 51) for n in range(20)]
    texts_with_passages = [
        f"{generate_text(n, 30 + n)} {passages[n % 20]} {generate_text(-1 - n, 40)}"
        for n in range(60)
    ]
    unique_texts = [generate_text(("clean", n), 300) for n in range(40)]
    rows = [*enumerate(texts_with_passages + unique_texts), *make_edge_case_rows()]
    docs_df = create_documents_df(spark, rows).selectExpr("*", "text AS before")
    actual = records(remove_repeated_units(docs_df))
    assert len(actual) == len(rows)
    for row in actual:
        doc_id = row["doc_id"]
        remaining_text = row["before"]
        for span in reversed(row["removed_spans"]):
            remaining_text = (
                remaining_text[: span["start"]] + remaining_text[span["end"] :]
            )
        assert row["text"] == remaining_text
        if doc_id in range(20, 60):
            assert (
                51 - 2 * 15
                <= len(row["before"].split()) - len(remaining_text.split())
                <= 53
            )
        elif doc_id in range(100) or doc_id in (903, 904):
            assert row["n_removed"] == 0
        elif doc_id is None:
            assert not row["text"]


def test_deduplicates_short_lines_at_frequency_threshold(spark):
    rows = [
        (n, f"{generate_text(n, 20)}\nRead more\n" + "Yes." * (n > 0))
        for n in range(10)
    ]
    # A duplicate row does not count as another occurrence, so "Yes." occurs only nine times.
    actual = collect_by_doc_id(
        remove_repeated_units(create_documents_df(spark, [*rows, rows[1]]))
    )
    expected = [rows[0][1], *(f"{generate_text(n, 20)}\nYes." for n in range(1, 10))]
    assert [actual[n]["text"] for n in range(10)] == expected
