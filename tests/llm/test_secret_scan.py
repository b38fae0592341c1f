"""Tests for secret scanning. All passwords, keys and tokens here are synthetic."""

import random
import re
from string import ascii_letters, ascii_uppercase, digits

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    records,
)
from tests.support import create_df
from tillrank.llm.randomness import infer_encoding, score_randomness
from tillrank.llm.secret_scan import scan_secrets

ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERN_SPECS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
IDENTIFIER_PARTS = "get user account table index value buffer stream reader config item cache id".split()


def find_pattern_matches(text: str | None) -> list[dict]:
    spans = [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, pattern, group, min_length in SECRET_PATTERN_SPECS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span["start"])


def test_pattern_spans_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "Token",
        "api_KEY",
        "apikey",
        "secret",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
        " ",
    ]
    fragments += [
        "🙂",
        "\n",
        "AKIA",
        "EXAMPLE0",
        "abcdef012345",
        "x.y",
        "password=",
        "12345",
    ]
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(300)]
    texts += [
        "AKIA" + "A" * 15,
        "AKIA" + "A" * 16,
        "f" * 23,
        "f" * 24,
        "secret: token: abcdefg",
    ]
    texts += ["é passwd=made-up " * 20_000]
    rows = [*enumerate(texts), *make_edge_case_rows(), (0, texts[0])]
    actual = records(scan_secrets(create_documents_df(spark, rows)))
    assert len(actual) == len(rows)
    for row in actual:
        matches = [span for span in row["secrets"] if span["kind"] != "random"]
        assert matches == find_pattern_matches(row["text"]), row["doc_id"]


def test_detects_random_keys_and_ignores_identifiers(spark):
    rng = random.Random(0)
    key_formats = [(ascii_letters + digits, 24), (ascii_letters + digits + "+/", 40)]
    key_formats += [("0123456789ABCDEF", 40), (ascii_uppercase + "234567", 52)]
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet, length in key_formats * 50
    ]
    word_lists = [rng.sample(IDENTIFIER_PARTS, rng.randint(4, 7)) for _ in range(150)]
    non_secrets = [
        join(words) for words in word_lists for join in ("".join, "_".join, "/".join)
    ]
    non_secrets += ["".join(map(str.title, words)) for words in word_lists]
    non_secrets += [
        "4111111111111111",
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "aB3" * 12,
        "-" * 30,
    ]
    texts = [
        f"{generate_text(n, 20)} {token} more"
        for n, token in enumerate(keys + non_secrets)
    ]

    actual = collect_by_doc_id(scan_secrets(create_documents_df(spark, texts)))
    spans = [(row["text"], span) for row in actual.values() for span in row["secrets"]]
    detected = {text[span["start"] : span["end"]] for text, span in spans}
    assert len(detected & set(keys)) >= 0.93 * len(keys)
    assert len(detected - set(keys)) <= 0.02 * len(detected)


def test_random_token_scores_are_approximately_standard_normal(spark):
    rng = random.Random(1)
    tokens = [
        ("".join(rng.choices(ascii_letters + digits, k=64)),) for _ in range(1000)
    ]
    scores = score_randomness(F.col("token"), infer_encoding(F.col("token"))).alias(
        "scores"
    )
    table = (
        create_df(spark, tokens, "token string")
        .select(scores)
        .select("scores.*")
        .toArrow()
    )
    for name in ("symbols", "classes", "runs", "serial"):
        assert (
            abs(np.mean(table[name])) < 0.15 and 0.85 < np.std(table[name]) < 1.15
        ), name
