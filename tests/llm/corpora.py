"""Small synthetic test corpora with randomly generated text."""

import random
import re
from functools import cache
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_LANGUAGES = {
    "en": (
        "the of and to a in is it that was".split(),
        "th an ing er ou st ly re on ed".split(),
    ),
    "fr": (
        "le la de et un les des que en du".split(),
        "é eau oi ment ç ai tre è vi pa".split(),
    ),
}


@cache
def _build_vocabulary(lang: str) -> tuple[list[str], list[float]]:
    stopwords, syllables = _LANGUAGES[lang]
    rng = random.Random(lang)
    rare_words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(6000)
    ]
    words = stopwords + rare_words
    return words, list(accumulate(1 / (rank + 2) for rank in range(len(words))))


def generate_text(seed, n_words: int = 100, lang: str = "en") -> str:
    """Generate a single line of sentences with Zipf-distributed words."""
    vocabulary, cum_weights = _build_vocabulary(lang)
    words = random.Random(f"{seed}").choices(
        vocabulary, cum_weights=cum_weights, k=n_words
    )
    return " ".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    )


def create_documents_df(spark: SparkSession, texts) -> DataFrame:
    """Create a DataFrame from strings (IDs start at 0) or (id, text[, lang[, source]]) tuples."""
    rows = [
        entry if isinstance(entry, tuple) else (i, entry)
        for i, entry in enumerate(texts)
    ]
    rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or None)
        for row in rows
    ]
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


def make_edge_case_rows() -> list[tuple]:
    """Return (id, text) rows with null, empty, duplicate, tied, extreme or unusual Unicode values."""
    duplicate_text = f"{generate_text('first', 40)}\n{generate_text('second', 40)}"
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\n\r\x0b"),
        (None, duplicate_text),
        (None, None),
        (903, duplicate_text),
        (903, duplicate_text),
        (904, generate_text("one of two")),
        (904, generate_text("two of two")),
        (-(2**63), "\x00 Ünï cödé 🙂🙂 ÉCOLE\r\nécole\x85 #*$%&|<> " * 9),
        (905, "a" * 700),
        (906, "one"),
        (907, "same line\n" * 40),
    ]


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    return {row["doc_id"]: row for row in records(df)}


def sort_distinct_documents(rows: list[tuple]) -> list[tuple]:
    """Return distinct (id, text) pairs sorted by ID (nulls last), treating null text as empty."""
    distinct = {(doc_id, text or "") for doc_id, text in rows}
    return sorted(distinct, key=lambda row: (row[0] is None, row[0] or 0, row[1]))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())
