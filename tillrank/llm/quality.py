"""Quality filtering by comparing character and word distributions with per-language references."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, punctuation, whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillrank.llm.corpus import with_document_key, row_text_bytes, merge_result_columns
from tillrank.llm.tasks import CHUNK_BYTES, broadcast, map_texts, make_text_udf
from tillrank.llm.text import (
    Texts,
    WordSpans,
    chain,
    run_start_mask,
    find_sorted_indices,
    hash_windows,
)
from tillrank.operators.ordered import top_k

# Limits the broadcast of language references to about 1 MB.
MAX_LANGUAGES = 2000

# Character classes, defined by the leading byte of each character's UTF-8 encoding.
_PROSE_PUNCTUATION = ".,;:'\"()-"
_CHAR_CLASSES = {
    "lower": ascii_lowercase.encode(),
    "upper": ascii_uppercase.encode(),
    "other_letter": [*range(0xC3, 0xE2), *range(0xE3, 0xEE)],
    "digit": digits.encode(),
    "blank": whitespace.encode(),
    "mark": [*_PROSE_PUNCTUATION.encode(), 0xC2, 0xE2],
    "emphasis": b"!?",
    "symbol": [
        *(set(punctuation.encode()) - set(f"{_PROSE_PUNCTUATION}!?".encode())),
        *range(0xEE, 256),
    ],
    "control": [*range(0x09), *range(0x0E, 0x20), 0x7F],
}
_CHAR_CLASS_MATRIX = np.float64(
    [[code in codes for codes in _CHAR_CLASSES.values()] for code in range(256)]
)
_BLANK_CLASS_INDEX = list(_CHAR_CLASSES).index("blank")
_SYMBOL_BYTES = list(b"#*$%&|<>")

_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, "
    "nearest_lang string, char_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    Attributes:
        min_words: Minimum word count. Shorter documents fail, as their histograms are unreliable.
        max_repeat_percent: Maximum percentage of words covered by repeated word trigrams.
        max_char_distance: Maximum Jensen-Shannon distance (0 to 1) between the character class
            distributions of a very long document and a language. Shorter documents get extra
            tolerance for sampling noise.
        max_word_distance: The same threshold for the common word distribution. The two share one
            budget: a document that uses half of one squared threshold has half of the other left.
        common_words: Number of most frequent words per language that get their own histogram bin.
        min_reference_documents: Minimum number of documents with at least ``min_words`` words
            needed to fit a reference for a language.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.23
    max_word_distance: float = 0.33
    common_words: int = 24
    min_reference_documents: int = 5


@dataclass(frozen=True)
class LanguageReference:
    """A language's distributions over character classes and common words.

    The last bin of ``word_shares`` covers all other words.
    """

    lang: str | None
    class_shares: np.ndarray
    words: np.ndarray
    word_shares: np.ndarray


def fit_language_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> list[LanguageReference]:
    """Fit a reference for each ``lang`` value, including null, on the whole corpus.

    Character class shares are medians across documents, which makes them robust to junk documents.

    Raises:
        ValueError: If more than :data:`MAX_LANGUAGES` values of ``lang`` qualify for a reference.
    """
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    texts_df = docs.select(
        lang.cast("string").alias("lang"), F.col("text").cast("binary")
    )

    def compute_class_shares(texts: Texts, part: pa.RecordBatch):
        has_min_words = texts.words().counts >= max(1, rules.min_words)
        # Round to limit the number of distinct values that the exact median holds in memory.
        shares = _normalize_counts(
            _count_bytes(texts)[has_min_words] @ _CHAR_CLASS_MATRIX
        ).round(4)
        yield {
            "lang": part["lang"].filter(has_min_words),
            **dict(zip(_CHAR_CLASSES, shares.T)),
        }

    schema = ", ".join(["lang string", *(f"{name} double" for name in _CHAR_CLASSES)])
    medians = (
        map_texts(texts_df, compute_class_shares, schema)
        .groupBy("lang")
        .agg(
            F.count("*").alias("documents"),
            F.array(*map(F.median, _CHAR_CLASSES)).alias("shares"),
        )
        .filter(F.col("documents") >= rules.min_reference_documents)
        .orderBy(F.asc_nulls_last("lang"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(medians) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values; is it a language label?"
        )

    # The row with a null word holds the language's total word count.
    is_known_lang = F.col("lang").isNull() | F.col("lang").isin(
        [row.lang for row in medians]
    )
    word_counts_df = (
        map_texts(
            texts_df.filter(is_known_lang),
            _count_words_by_language,
            "lang string, word long, n long",
            CHUNK_BYTES,
        )
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
    )
    top_words_df = top_k(
        word_counts_df, ["lang"], [F.desc("n"), "word"], rules.common_words + 1, "place"
    )
    counts_by_lang = {}
    for row in top_words_df.collect():
        counts_by_lang.setdefault(row.lang, {})[row.word] = row.n
    return [
        _build_reference(row.lang, row.shares, counts_by_lang[row.lang])
        for row in medians
    ]


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: list[LanguageReference] | None = None,
) -> DataFrame:
    """Compute quality metrics for each document and flag whether it passes the filter.

    Each document is compared with its best-matching reference, so a wrong or null ``lang`` is
    harmless. If ``references`` is omitted, they are fitted on ``docs``. If there are none, the
    distances are null and only the base rules apply. Null or empty text fails the base rules.

    Adds:
        n_words, word_chars: Number of words (split on ASCII whitespace) and their total code points.
        n_symbols: Number of characters in ``#*$%&|<>``.
        n_dup_lines: Number of non-blank lines that duplicate an earlier line.
        n_repeat_words: Number of words covered by trigrams that occur more than once in the text.
        base_failed: Whether the text has too few words or too many repeated words.
        kept: Whether the text passes the base rules and the distance thresholds.
        nearest_lang, char_distance, word_distance: The best-matching language and distances to it.
    """
    if references is None:
        references = fit_language_references(docs, rules)
    references_bc = broadcast(docs.sparkSession, references)
    quality_udf = make_text_udf(
        lambda texts: _compute_quality_metrics(texts, references_bc.value, rules),
        _RESULT_SCHEMA,
    )
    return merge_result_columns(with_document_key(docs), quality_udf(row_text_bytes()))


def jensen_shannon_divergence(shares: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return each row's divergence from ``reference`` in bits. Its square root is the distance."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(-1)

    mixture_entropy = entropy((shares + reference) / 2)
    return np.maximum(mixture_entropy - (entropy(shares) + entropy(reference)) / 2, 0)


def _count_words_by_language(texts: Texts, part: pa.RecordBatch):
    normalized = texts.folded()
    words = normalized.words()
    hashes = normalized.word_hashes(words).view(np.int64)
    langs = part["lang"].dictionary_encode(null_encoding="encode")
    word_langs = np.repeat(langs.indices.to_numpy(), words.counts)
    for lang_idx, lang in enumerate(langs.dictionary):
        unique_hashes, counts = np.unique(
            hashes[word_langs == lang_idx], return_counts=True
        )
        yield {
            "lang": pa.repeat(lang, len(unique_hashes)),
            "word": unique_hashes,
            "n": counts,
        }
        yield {"lang": [lang.as_py()], "word": [None], "n": [counts.sum()]}


def _build_reference(
    lang: str | None, medians: list[float], counts: dict
) -> LanguageReference:
    total = counts.pop(None)
    words = sorted(counts)
    histogram = np.array(
        [*(counts[word] for word in words), total - sum(counts.values())]
    )
    return LanguageReference(
        lang,
        _normalize_counts(np.array(medians)),
        np.array(words, np.int64),
        _normalize_counts(histogram),
    )


def _compute_quality_metrics(
    texts: Texts, references: list[LanguageReference], rules: QualityRules
) -> dict:
    words = texts.words()
    byte_counts = _count_bytes(texts)
    class_counts = byte_counts @ _CHAR_CLASS_MATRIX
    repeat_counts = _count_repeated_words(texts, words)
    base_failed = (words.counts < rules.min_words) | (
        100 * repeat_counts > rules.max_repeat_percent * words.counts
    )
    matches_reference, nearest = _find_nearest_reference(
        texts, class_counts, references, rules
    )
    lines_per_doc = (
        [line for line in text.split(b"\n") if line.strip()] for text in texts.items
    )
    return {
        "n_words": words.counts,
        "word_chars": (
            class_counts.sum(1) - class_counts[:, _BLANK_CLASS_INDEX]
        ).astype(np.int64),
        "n_symbols": byte_counts[:, _SYMBOL_BYTES].sum(1),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_doc],
        "n_repeat_words": repeat_counts,
        "base_failed": base_failed,
        "kept": matches_reference & ~base_failed,
        **dict(zip(("nearest_lang", "char_distance", "word_distance"), nearest)),
    }


def _find_nearest_reference(
    texts: Texts,
    class_counts: np.ndarray,
    references: list[LanguageReference],
    rules: QualityRules,
) -> tuple[np.ndarray, list]:
    """Return a mask of texts that match a reference, and each best match's language and distances."""
    if not references:
        return np.ones(len(texts), bool), [[None] * len(texts)] * 3

    normalized = texts.folded()
    words = normalized.words()
    vocab = np.unique(np.concatenate([reference.words for reference in references]))
    vocab_indices = find_sorted_indices(
        vocab, normalized.word_hashes(words).view(np.int64)
    )
    flat_indices, counts = np.unique(
        words.owners * (len(vocab) + 1) + vocab_indices, return_counts=True
    )
    doc_indices, vocab_indices = np.divmod(flat_indices, len(vocab) + 1)

    char_results, word_results = [], []
    for reference in references:
        n_bins = len(reference.word_shares)
        bins = np.append(find_sorted_indices(reference.words, vocab), n_bins - 1)[
            vocab_indices
        ]
        word_counts = np.bincount(
            doc_indices * n_bins + bins, counts, len(texts) * n_bins
        ).reshape(-1, n_bins)
        char_results.append(
            _compare_histograms(
                class_counts, reference.class_shares, rules.max_char_distance
            )
        )
        word_results.append(
            _compare_histograms(
                word_counts, reference.word_shares, rules.max_word_distance
            )
        )

    char_distance, char_budget_used = np.moveaxis(char_results, 1, 0)
    word_distance, word_budget_used = np.moveaxis(word_results, 1, 0)
    budget_used = char_budget_used + word_budget_used
    best = budget_used.argmin(0), np.arange(len(texts))
    langs = [references[ref_idx].lang for ref_idx in best[0]]
    return budget_used[best] <= 1, [langs, char_distance[best], word_distance[best]]


def _compare_histograms(
    counts: np.ndarray, reference: np.ndarray, max_distance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each histogram's distance from ``reference`` and the fraction of its budget used."""
    divergence = jensen_shannon_divergence(_normalize_counts(counts), reference)
    # For n samples from the reference itself, 8 n ln(2) * divergence is approximately chi-squared.
    dof = len(reference) - 1
    noise_margin = (dof + 3 * np.sqrt(2 * dof)) / (
        8 * np.log(2) * np.maximum(counts.sum(1), 1)
    )
    return np.sqrt(divergence), divergence / (max_distance**2 + noise_margin)


def _count_bytes(texts: Texts) -> np.ndarray:
    return np.stack(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts.items]
    )


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    totals = counts.sum(-1, keepdims=True)
    return counts / np.where(totals > 0, totals, 1)


def _count_repeated_words(texts: Texts, words: WordSpans) -> np.ndarray:
    doc_indices = words.owners
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    trigram_hashes = chain(
        hash_windows(texts.word_hashes(words), 3)[starts], doc_indices[starts]
    )
    order = np.argsort(trigram_hashes)
    is_run_start = run_start_mask(trigram_hashes[order])
    repeated_starts = starts[order[~(is_run_start & np.roll(is_run_start, -1))]]
    is_repeated = np.zeros(len(doc_indices), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return np.bincount(doc_indices[is_repeated], minlength=len(texts))
