"""Hash-based deduplication of lines, paragraphs and passages."""

from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillrank.llm.corpus import (
    DOC_KEY_COLUMNS,
    with_document_key,
    row_text_bytes,
    materialize_stage,
    join_findings,
    merge_result_columns,
)
from tillrank.llm.tasks import flatten_lists, map_texts, make_text_udf
from tillrank.llm.text import (
    Texts,
    WordSpans,
    hash_ranges,
    run_start_mask,
    merge_ranges,
    hash_windows,
    sliding_argmin,
)
from tillrank.operators.joins import lookup_join

_UNIT_SCHEMA = "digest long, rank long, tag long, start int, end int, short boolean"
_RESULT_SCHEMA = "text string, n_removed long, n_spans long, removed_spans array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class UnitConfig:
    """Configuration for the units of text to deduplicate.

    Attributes:
        block: Whether to compare lines or paragraphs. A line with no words separates paragraphs.
        min_words: Blocks with fewer words can repeat by chance, so they are only deduplicated once
            they reach ``short_copies`` occurrences.
        passage_words: Size of the word n-grams used to catch passages pasted mid-line, which match
            no block. N-grams are selected by content and start at most this many words apart, so
            copies of a passage at least twice as long always share one, and less than one n-gram
            remains at either end. Set to None to compare blocks only.
        short_copies: Number of occurrences in the corpus at which a short block is boilerplate.
    """

    block: Literal["line", "paragraph"] = "line"
    min_words: int = 5
    passage_words: int | None = 16
    short_copies: int = 10


def remove_repeated_units(
    docs: DataFrame, units: UnitConfig = UnitConfig()
) -> DataFrame:
    """Deduplicate text units across the corpus, keeping the earliest occurrence of each.

    Units are compared by 64-bit digests of their words, ignoring Latin letter case, ASCII
    punctuation and whitespace. Within a document, the occurrence with the lowest offset is kept.
    Null texts stay null.

    Replaces ``text`` and adds:
        n_removed: The number of code points removed.
        n_spans, removed_spans: The merged removed spans, as code point offsets into the original
            text, end exclusive.
    """
    keyed_docs = with_document_key(docs)
    texts = keyed_docs.select(*DOC_KEY_COLUMNS, row_text_bytes())
    all_units = materialize_stage(
        map_texts(texts, lambda *args: _find_units(*args, units), _UNIT_SCHEMA), "units"
    )

    # Count by digest first to keep the positions of the many unique units out of a second shuffle.
    long_duplicates = (
        all_units.filter("NOT short").groupBy("digest").count().filter("count > 1")
    )
    short_counts = all_units.filter("short").distinct().groupBy("digest").count()
    duplicate_digests = long_duplicates.union(
        short_counts.filter(F.col("count") >= units.short_copies)
    ).select("digest")
    occurrences = materialize_stage(
        lookup_join(
            all_units,
            materialize_stage(duplicate_digests, "repeated-digests"),
            "digest",
            "left_semi",
        ),
        "occurrences",
    )
    first_occurrences = occurrences.groupBy("digest").agg(
        F.min(F.struct(*DOC_KEY_COLUMNS, "start")).alias("place")
    )
    duplicate_spans = (
        occurrences.join(
            first_occurrences.select("digest", "place.*"),
            ["digest", *DOC_KEY_COLUMNS, "start"],
            "anti",
        )
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.collect_set(F.struct("start", "end")).alias("cuts"))
    )
    remove_spans_udf = make_text_udf(_remove_spans, _RESULT_SCHEMA)
    return merge_result_columns(
        join_findings(keyed_docs, materialize_stage(duplicate_spans, "cuts")),
        remove_spans_udf(row_text_bytes(), F.col("cuts"), F.isnull("row.text")),
    )


def _find_units(texts: Texts, batch: pa.RecordBatch, units: UnitConfig):
    normalized = texts.folded()
    words = normalized.words()
    hashes = normalized.word_hashes(words)
    unit_groups = [_hash_blocks(texts, words, hashes, units)]
    if units.passage_words:
        unit_groups.append(_hash_passages(texts, words, hashes, units.passage_words))
    for digests, starts, ends, is_short in unit_groups:
        text_indices = np.searchsorted(texts.starts, starts, "right") - 1
        yield {
            "digest": digests.view(np.int64),
            **{name: batch[name].take(text_indices) for name in DOC_KEY_COLUMNS},
            "start": starts - texts.starts[text_indices],
            "end": np.minimum(
                ends - texts.starts[text_indices], texts.sizes[text_indices]
            ),
            "short": is_short,
        }


def _hash_blocks(texts: Texts, words: WordSpans, hashes: np.ndarray, units: UnitConfig):
    """Return each block's digest, byte range including the trailing newline, and is-short flag."""
    line_starts = np.append(0, np.flatnonzero(texts.data == 0x0A) + 1)
    line_indices = np.searchsorted(line_starts, words.starts, "right") - 1
    min_line_gap = {"line": 1, "paragraph": 2}[units.block]
    is_block_start = run_start_mask(words.owners) | (
        np.diff(line_indices, prepend=0) >= min_line_gap
    )
    first = np.flatnonzero(is_block_start)
    last = np.flatnonzero(np.roll(is_block_start, -1))
    is_short = last - first + 1 < units.min_words
    digests = hash_ranges(
        np.append(hashes, np.uint64(0)).view(np.uint8), 8 * first, 8 * last + 8
    )
    return (
        digests,
        line_starts[line_indices[first]],
        line_starts[line_indices[last] + 1],
        is_short,
    )


def _hash_passages(texts: Texts, words: WordSpans, hashes: np.ndarray, width: int):
    """Select word n-grams by winnowing and return their digests and byte ranges up to the next word."""
    digests = hash_windows(hashes, width)
    text_indices = words.owners
    min_indices = sliding_argmin(digests, width)
    selected = min_indices[
        text_indices[: len(min_indices)] == text_indices[2 * width - 2 :]
    ]
    selected = selected[run_start_mask(selected)]
    word_offsets = np.append(words.starts, len(texts.data))
    return (
        digests[selected],
        word_offsets[selected],
        word_offsets[selected + width],
        np.zeros(len(selected), bool),
    )


def _remove_spans(texts: Texts, cuts: pa.ListArray, is_null: pa.BooleanArray) -> dict:
    text_indices, values = flatten_lists(cuts)
    starts, ends = merge_ranges(
        *(texts.starts[text_indices] + column.to_numpy() for column in values.flatten())
    )
    bounds = np.searchsorted(starts, texts.starts)
    byte_spans = np.column_stack([starts, ends])

    cleaned_texts, removed_spans = [], []
    for i, text in enumerate(texts.items):
        byte_offsets = (
            (byte_spans[bounds[i] : bounds[i + 1]] - texts.starts[i]).ravel().tolist()
        )
        parts = [
            text[a:b].decode(errors="replace")
            for a, b in zip([0, *byte_offsets], [*byte_offsets, None])
        ]
        char_offsets = np.cumsum([len(part) for part in parts]).tolist()
        cleaned_texts.append("".join(parts[::2]))
        removed_spans.append(list(zip(char_offsets[::2], char_offsets[1::2])))
    return {
        "text": pa.array(
            cleaned_texts, pa.string(), mask=is_null.to_numpy(zero_copy_only=False)
        ),
        "n_removed": [
            sum(end - start for start, end in spans) for spans in removed_spans
        ],
        "n_spans": [len(spans) for spans in removed_spans],
        "removed_spans": removed_spans,
    }
