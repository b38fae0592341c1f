import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    records,
)
from tests.support import create_df, collect_sorted_rows
from tillrank.llm import decontamination
from tillrank.llm.decontamination import (
    LeakSearchConfig,
    lcs_length,
    drop_leaks,
    find_leaks,
)
from tillrank.llm.latent import Passages, TermSpace, compute_idf, randomised_svd
from tillrank.llm.text import Texts

BENCHMARK_SCHEMA = "item_id long, text string"


def wrap_in_filler_text(seed: int, passage: str) -> str:
    return f"{generate_text(('before', seed), seed % 70)} {passage} {generate_text(('after', seed), seed % 31)}"


@given(st.text("abc", max_size=20), st.text("abc", max_size=20))
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    row = [0] * (len(right) + 1)
    for left_char in left:
        prev_row, row = row, [0]
        for i, right_char in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_char == right_char
                else max(row[-1], prev_row[i + 1])
            )
    assert lcs_length(list(left), list(right)) == row[-1]


def test_randomised_svd_approximates_exact_singular_values(spark):
    texts = [
        f"{generate_text(n % 12, 30)} {generate_text(n + 100, 10)}".encode()
        for n in range(150)
    ]
    df = create_df(spark, [(text, 1.0) for text in texts], "text binary, weight double")
    idf, count = compute_idf(df)
    passages = Passages.of(Texts(texts))
    space = TermSpace.over(passages.words, idf)
    ((_, rows),) = passages.term_rows()
    expected = np.linalg.svd(
        space.project(rows, np.eye(space.size + 1, space.size)), compute_uv=False
    )
    actual = np.linalg.norm(space.project(rows, randomised_svd(df, space, 10)), axis=0)
    assert count == 150
    assert np.allclose(actual, expected[:10], rtol=0.01)


def test_randomised_svd_respects_weights_on_large_input_with_partial_vocabulary(spark):
    texts = [
        f"{generate_text(n % 6, 30)} {generate_text(n % 500 + 100, 10)}".encode()
        for n in range(20_000)
    ]
    weights = np.array([1.0 + n % 6 for n in range(len(texts))])
    rows = [*zip(texts, weights), (None, 1.0), (b"unknown", 1.0)]
    df = create_df(spark, rows, "text binary, weight double").coalesce(1)
    passages = Passages.of(Texts(texts))
    space = TermSpace.over(passages.words[:2000], compute_idf(df)[0])
    matrix = np.zeros((len(texts), space.size + 1))
    for batch_slice, terms in passages.term_rows():
        np.put_along_axis(matrix[batch_slice], *space.vectors(terms), axis=1)
    matrix *= np.sqrt(weights)[:, None]
    expected = np.sqrt(np.linalg.eigvalsh(matrix[:, :-1].T @ matrix[:, :-1])[::-1][:6])
    actual = np.linalg.norm(
        matrix @ randomised_svd(df, space, 6, power_steps=6), axis=0
    )
    assert np.allclose(actual, expected, rtol=1e-4)


def test_latent_space_is_fitted_on_all_documents(spark, monkeypatch):
    texts = [generate_text(n, 1200) for n in range(200)]
    item = generate_text("item", 30)
    fitted_texts = []

    def svd_spy(df, *args):
        fitted_texts.extend(
            text.decode() for (text,) in collect_sorted_rows(df, "text")
        )
        return randomised_svd(df, *args)

    monkeypatch.setattr(decontamination, "randomised_svd", svd_spy)
    drop_leaks(
        create_documents_df(spark, texts),
        create_df(spark, [(0, item)], BENCHMARK_SCHEMA),
    )
    assert len(fitted_texts) == len(texts) + 1
    assert set(fitted_texts) == {*texts, item}


def test_flags_exact_and_edited_copies_but_not_clean_documents(spark):
    rng = random.Random(0)
    items = [generate_text(("item", n), 12 + n % 60) for n in range(400)]
    exact_copies = [wrap_in_filler_text(n, item) for n, item in enumerate(items)]
    edited_copies = []
    for item_id, item in enumerate(items):
        words = item.upper().replace(".", " ;").split(" ")
        for i in rng.sample(range(len(words)), len(words) // 7):
            words[i] = "changed"
        edited_copies.append(wrap_in_filler_text(item_id + 1, " ".join(words)))
    clean_texts = [generate_text(("clean", n), 500) for n in range(100)]
    rows = [
        *enumerate(exact_copies + edited_copies + clean_texts),
        *make_edge_case_rows(),
    ]
    benchmark = create_df(
        spark,
        [*enumerate(items), (0, items[0]), (500, None), (501, "one")],
        BENCHMARK_SCHEMA,
    )

    actual = records(find_leaks(create_documents_df(spark, rows), benchmark))
    leaks = {row["doc_id"]: row["leaks"] for row in actual if row["contaminated"]}
    assert len(actual) == len(rows)
    assert set(range(400)) <= set(leaks) <= set(range(800))
    assert all(
        [leak["item_id"] for leak in doc_leaks] == [n % 400]
        for n, doc_leaks in leaks.items()
    )
    assert all(leaks[n][0]["overlap"] == 1 for n in range(400))
    assert len(leaks) - 400 >= 0.97 * 400


def test_cosine_search_has_high_recall_against_exhaustive_search(spark):
    rng = random.Random(1)
    items = [generate_text(("item", n), 20 + n % 25) for n in range(300)]
    texts = []
    for item_id, item in enumerate(items):
        words = item.split()
        for i in rng.sample(range(len(words)), len(words) * (item_id % 6) // 20):
            words[i] = f"other{rng.randrange(50)}"
        texts.append(wrap_in_filler_text(item_id, " ".join(words)))
    docs = create_documents_df(spark, texts)
    benchmark = create_df(spark, enumerate(items), BENCHMARK_SCHEMA)

    def find_leak_pairs(config: LeakSearchConfig) -> set[tuple]:
        leaks_df = find_leaks(docs, benchmark, config)
        return set(
            collect_sorted_rows(leaks_df.selectExpr("doc_id", "explode(leaks.item_id)"))
        )

    cosine_pairs = find_leak_pairs(LeakSearchConfig())
    exhaustive_pairs = find_leak_pairs(LeakSearchConfig(min_cosine=-np.inf))
    assert len(exhaustive_pairs) >= len(items)
    assert cosine_pairs <= exhaustive_pairs
    assert len(cosine_pairs) >= 0.9 * len(exhaustive_pairs)


def test_flags_reworded_question_only_when_answer_is_present(spark):
    first = generate_text("clause", 12)
    second = generate_text("other clause", 12)
    benchmark = create_df(
        spark,
        [(None, f"{first} {second}", "Forty-two")],
        f"{BENCHMARK_SCHEMA}, answer string",
    )
    texts = [
        wrap_in_filler_text(9, f"{second} {first} {answer}")
        for answer in ("forty two!", "Who knows?")
    ]
    texts += [f"{generate_text(n)} Forty-two." for n in range(30)]
    actual = collect_by_doc_id(find_leaks(create_documents_df(spark, texts), benchmark))
    assert [doc_id for doc_id, row in actual.items() if row["contaminated"]] == [0]
    (leak,) = actual[0]["leaks"]
    assert (leak["item_id"], leak["answer_found"]) == (None, True)
    assert 0.5 <= leak["overlap"] < LeakSearchConfig.min_overlap


def test_searches_all_benchmark_blocks(spark):
    items = [generate_text(("item", n), 30) for n in range(9)] + [
        generate_text("long item", 400)
    ]
    excerpt = " ".join(items[-1].split()[100:180])
    texts = [
        *(wrap_in_filler_text(n, item) for n, item in enumerate([*items, excerpt])),
        generate_text("clean", 300),
    ]
    config = LeakSearchConfig(block_bytes=1500)
    clean_df = drop_leaks(
        create_documents_df(spark, texts),
        create_df(spark, enumerate(items), BENCHMARK_SCHEMA),
        config,
    )
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [(11, texts[11])]


def test_flags_stopword_only_items_and_excerpts_of_long_items(spark):
    stopword_items = ["the " * 20, "of the " * 10, "it is that a was to"]
    long_item_words = generate_text("long item", 200).split()
    excerpts = [" ".join(long_item_words[60 : 60 + size]) for size in (30, 13)]
    edited_copy = "of the of the of the changed " * 3
    texts = [
        wrap_in_filler_text(60 + n, passage)
        for n, passage in enumerate([*stopword_items, *excerpts, edited_copy])
    ]
    # Excerpts below the minimum length are not flagged, even if they continue in the next document.
    texts += [" ".join(long_item_words[i : i + 12]) for i in range(0, 120, 12)]
    texts += [generate_text(("clean", n), 300) for n in range(30)]
    benchmark = create_df(
        spark, enumerate([*stopword_items, " ".join(long_item_words)]), BENCHMARK_SCHEMA
    )
    leaks_df = find_leaks(create_documents_df(spark, texts), benchmark)
    leak_pairs = collect_sorted_rows(
        leaks_df.selectExpr("doc_id", "explode(leaks.item_id)")
    )
    assert leak_pairs == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3), (5, 1)]
