"""Exact substring deduplication using suffix bucket refinement.

A *window* is the first ``length`` bytes of a suffix. Globally sorting all suffixes would shuffle
many times the size of the corpus, so the suffix array is built in independent partitions:

1. A window's *anchor* is its minimizer, the n-gram with the lowest hash. Equal windows have equal
   anchors, so a window whose anchor occurs once is unique. This filters out most of the text.
2. Adjacent windows usually share an anchor and are shuffled together as one *segment* of text,
   partitioned by that anchor. Skewed anchors are split using longer n-grams.
3. Each task buckets its suffixes by prefix, then applies bucket pointer refinement until each
   bucket holds identical windows. The earliest suffix in a bucket is the first occurrence.

Hashes are only used to route text. Windows are compared byte for byte, so the result is exact.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillrank.llm.corpus import (
    DOC_KEY_COLUMNS,
    with_document_key,
    only_result,
    row_text_bytes,
    materialize_stage,
    join_findings,
    merge_result_columns,
)
from tillrank.llm.packing import (
    pack_arrays,
    get_shard_ids,
    iter_shard_slices,
    unpack_and_concat,
)
from tillrank.llm.tasks import (
    CHUNK_BYTES,
    flatten_lists,
    map_batches,
    map_texts,
    make_text_udf,
    rebatch_by_key,
)
from tillrank.llm.text import (
    Texts,
    chain,
    sliding_uint64_view,
    hash_ranges,
    run_start_mask,
    merge_ranges,
    concat_ranges,
    runs,
    sliding_argmin,
)
from tillrank.operators.joins import lookup_join
from tillrank.session import get_shuffle_partitions

_ANCHOR_BYTES = 32
_TEXT_BYTES_PER_SHARD = 32 << 20
_CHUNK_SIZE = 1 << 15
_WINDOW_RUNS_SCHEMA = (
    "gram long, lead int, bytes binary, rank long, tag long, start int"
)
_RESULT_SCHEMA = (
    "n_bytes long, n_removed long, n_spans long, kept_bytes binary, "
    "removed_spans array<struct<start: int, end: int>>"
)


class _WindowRuns(NamedTuple):
    """Runs of ``count`` windows from ``start`` that share an ``anchor``, as text buffer offsets."""

    owner: np.ndarray
    anchor: np.ndarray
    start: np.ndarray
    count: np.ndarray


def remove_repeated_strings(
    docs: DataFrame, length: int = 100, crowd: int = 2048
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that also occurs earlier.

    The earlier occurrence can be in a previous document or at a lower offset in the same one, even
    if the two overlap. Substrings never span documents and are always matched on the original input.

    Args:
        length: Minimum duplicate length in bytes. Must be at least 8.
        crowd: Skew threshold. N-grams with more segments are split. Does not affect the result.

    Adds:
        n_bytes, n_removed: The number of bytes in the text and the number removed.
        n_spans, removed_spans: The merged removed spans, as byte offsets, end exclusive.
        kept_bytes: The remaining text. Binary, because a span can split a multi-byte character.
    """
    if length < 8:
        raise ValueError("length must be at least 8")
    keyed_docs = with_document_key(docs)
    doc_stats = materialize_stage(
        keyed_docs.select(
            *DOC_KEY_COLUMNS,
            F.sha2(row_text_bytes(), 256).alias("digest"),
            F.length(row_text_bytes()).alias("size"),
        ).distinct(),
        "census",
    )
    total_bytes = doc_stats.agg(F.sum("size")).first()[0] or 0
    num_shards = max(
        4 * get_shuffle_partitions(docs.sparkSession),
        total_bytes // _TEXT_BYTES_PER_SHARD,
    )

    # Every window in a duplicate document is itself a duplicate, so only process the first copy.
    unique_docs = (
        doc_stats.groupBy("digest")
        .agg(F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first"))
        .select("first.*")
    )
    with only_result(docs.sparkSession, "suspects") as materialize_result:
        anchors = _find_shared_anchors(
            keyed_docs.select("tag", row_text_bytes()), length, num_shards
        )
        candidates = materialize_result(unique_docs.join(anchors, "tag", "left"))

    segments = map_texts(
        join_findings(keyed_docs, candidates)
        .filter(F.isnotnull("anchors"))
        .select(*DOC_KEY_COLUMNS, "anchors", row_text_bytes()),
        lambda texts, batch: _extract_segments(texts, batch, length),
        _WINDOW_RUNS_SCHEMA,
    )
    first_occurrences = map_batches(
        _deduplicate_and_rebucket(segments, length, crowd)
        .repartition("gram")
        .sortWithinPartitions("gram", *DOC_KEY_COLUMNS, "start"),
        lambda batches: (
            _find_first_occurrences(batch, length)
            for batch in rebatch_by_key(batches, "gram", 1024)
        ),
        "rank long, tag long, start int, count int",
    )
    first_occurrences = first_occurrences.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_list(F.struct("start", "count")).alias("fresh")
    )
    findings = materialize_stage(
        candidates.join(first_occurrences, DOC_KEY_COLUMNS, "left").withColumn(
            "first", F.lit(True)
        ),
        "findings",
    )

    remove_spans_udf = make_text_udf(
        lambda *columns: _remove_duplicate_spans(*columns, length), _RESULT_SCHEMA
    )
    return merge_result_columns(
        join_findings(keyed_docs, findings),
        remove_spans_udf(
            row_text_bytes(), F.isnull("first"), F.col("anchors"), F.col("fresh")
        ),
    )


def compute_bucket_pointers(
    data: np.ndarray, suffix_lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Return the start index of each suffix's bucket when sorted by the first ``depth`` bytes.

    Uses prefix doubling, starting from 8-byte prefixes. Each pass sorts the suffixes in a bucket by
    the just-updated pointers of the suffixes at a later offset, which doubles the sorted depth.

    Args:
        data: The byte buffer, with seven bytes of trailing padding.
        suffix_lengths: The length of each suffix. Pointers are undefined for lengths below ``depth``.
    """
    pointers = np.zeros(len(suffix_lengths), np.int64)
    suffixes = np.flatnonzero(suffix_lengths >= 8)
    keys = sliding_uint64_view(data, ">")[suffixes].astype(np.uint64)
    sorted_depth = 8
    while True:
        order = np.argsort(keys)
        suffixes = suffixes[order]
        is_bucket_start = run_start_mask(keys[order])
        old_pointers = pointers[suffixes]
        indices = np.arange(len(suffixes))
        shifts = np.maximum.accumulate(
            indices * is_bucket_start
        ) - np.maximum.accumulate(indices * run_start_mask(old_pointers))
        pointers[suffixes] = old_pointers + shifts
        offset = min(sorted_depth, depth - sorted_depth)
        if not offset:
            return pointers
        sorted_depth += offset
        suffixes = suffixes[
            ~(is_bucket_start & np.roll(is_bucket_start, -1))
            & (suffix_lengths[suffixes] >= sorted_depth)
        ]
        keys = pointers[suffixes] << 32 | pointers[suffixes + offset]


def _find_segments(texts: Texts, length: int) -> _WindowRuns:
    grams_per_window = length - min(_ANCHOR_BYTES, length) + 1
    uint64_view = sliding_uint64_view(texts.data)
    starts, anchors = [], []
    for base in range(0, len(uint64_view), _CHUNK_SIZE):
        hashes = uint64_view[
            base : base + _CHUNK_SIZE + grams_per_window - 1
        ] * np.uint64(0x9E3779B97F4A7C15)
        min_indices = sliding_argmin(hashes, grams_per_window)
        run_starts = np.flatnonzero(run_start_mask(min_indices))
        starts.append(run_starts + base)
        anchors.append(min_indices[run_starts] + np.int64(base))
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    starts = starts[run_start_mask(anchors)]
    anchors = anchors[run_start_mask(anchors)]

    # Runs can still cross text boundaries. Clip them to the valid window range of each text.
    text_indices = np.flatnonzero(texts.sizes >= length)
    low = texts.starts[:-1]
    high = texts.starts[:-1] + texts.sizes - length + 1
    first_run = np.searchsorted(starts, low[text_indices], "right") - 1
    counts = np.searchsorted(starts, high[text_indices]) - first_run
    run_indices = concat_ranges(first_run, counts)
    text_indices = np.repeat(text_indices, counts)
    start = np.maximum(starts[run_indices], low[text_indices])
    stop = np.minimum(
        np.append(starts, len(uint64_view))[run_indices + 1], high[text_indices]
    )
    return _WindowRuns(text_indices, anchors[run_indices], start, stop - start)


def _find_segments_at_anchors(
    texts: Texts, anchors: pa.ListArray, length: int
) -> _WindowRuns:
    segments = _find_segments(texts, length)
    text_indices, positions = flatten_lists(anchors)
    is_match = np.isin(
        segments.anchor, texts.starts[text_indices] + positions.to_numpy(), kind="table"
    )
    return _WindowRuns(*(column[is_match] for column in segments))


def _hash_anchors(texts: Texts, segments: _WindowRuns, length: int) -> np.ndarray:
    return hash_ranges(
        texts.data, segments.anchor, segments.anchor + min(_ANCHOR_BYTES, length)
    )


def _find_shared_anchors(df: DataFrame, length: int, num_shards: int) -> DataFrame:
    """For each distinct text, return the offsets of the ``anchors`` that also occur elsewhere."""

    def flag_shared_grams(grams, tags, positions, is_shared):
        """Deduplicate occurrences, flag repeated n-grams, and mark the first row of each n-gram."""
        order = np.argsort(chain(tags, positions))
        # An occurrence flagged in one chunk but not in another must keep its flag.
        change_masks = [
            run_start_mask(column[order])
            for column in (grams, tags, positions, is_shared)
        ]
        distinct = order[np.any(change_masks, axis=0)]
        order = distinct[np.argsort(grams[distinct])]
        is_first = run_start_mask(grams[order])
        is_shared = is_shared[order] | ~(is_first & np.roll(is_first, -1))
        return (grams[order], tags[order], positions[order], is_shared), is_first

    def partition_anchors(texts: Texts, batch: pa.RecordBatch):
        segments = _find_segments(texts, length)
        tags = batch["tag"].to_numpy().view(np.uint64)[segments.owner]
        positions = (segments.anchor - texts.starts[segments.owner]).astype(np.int32)
        grams = _hash_anchors(texts, segments, length)
        columns, is_first = flag_shared_grams(
            grams, tags, positions, np.zeros(len(tags), bool)
        )
        # An n-gram's shard needs only one occurrence per chunk. The rest are already flagged as
        # shared, so they can go to any shard.
        shard_ids = get_shard_ids(
            np.where(is_first, columns[0], chain(*columns[1:3])), num_shards
        )
        order = np.argsort(shard_ids, kind="stable")
        blocks = {
            shard: pack_arrays(*(column[order[shard_slice]] for column in columns))
            for shard, shard_slice in iter_shard_slices(shard_ids[order])
        }
        yield {"shard": list(blocks), "block": list(blocks.values())}

    def reduce_shard(blocks: pa.Table) -> pa.Table:
        (_, tags, positions, is_shared), _ = flag_shared_grams(
            *unpack_and_concat(blocks["block"])
        )
        return pa.table(
            {"tag": tags[is_shared].view(np.int64), "anchor": positions[is_shared]}
        )

    # Shard assignment depends on row order, so materialize the blocks to keep it stable.
    return (
        materialize_stage(
            map_texts(df, partition_anchors, "shard int, block binary", CHUNK_BYTES),
            "anchors",
        )
        .groupBy("shard")
        .applyInArrow(reduce_shard, "tag long, anchor int")
        .groupBy("tag")
        .agg(F.collect_set("anchor").alias("anchors"))
    )


def _extract_segments(texts: Texts, batch: pa.RecordBatch, length: int):
    segments = _find_segments_at_anchors(texts, batch["anchors"], length)
    for base in range(0, len(segments.owner), _CHUNK_SIZE):
        chunk = _WindowRuns(*(column[base : base + _CHUNK_SIZE] for column in segments))
        ends = chunk.start + chunk.count + length - 1
        yield {
            "gram": _hash_anchors(texts, chunk, length).view(np.int64),
            "lead": chunk.anchor - chunk.start,
            "bytes": [
                texts.joined[a:b] for a, b in zip(chunk.start.tolist(), ends.tolist())
            ],
            **{name: batch[name].take(chunk.owner) for name in DOC_KEY_COLUMNS},
            "start": chunk.start - texts.starts[chunk.owner],
        }


def _deduplicate_and_rebucket(
    segments: DataFrame, length: int, crowd: int, band_width: int = 16
) -> DataFrame:
    """Keep the earliest copy of each segment and split n-grams with over ``crowd`` segments."""
    deduplicated = (
        segments.groupBy("gram", "lead", "bytes")
        .agg(F.min(F.struct(*DOC_KEY_COLUMNS, "start")).alias("first"))
        .select("gram", "lead", "bytes", "first.*")
    )
    if not band_width:
        return deduplicated
    deduplicated = materialize_stage(deduplicated, "stretches")
    gram_counts = deduplicated.groupBy("gram").count()
    skewed_grams = materialize_stage(
        gram_counts.filter(F.col("count") > crowd).select("gram"), "crowded-grams"
    )
    if skewed_grams.isEmpty():
        return deduplicated
    split_segments = _split_segments_by_band(
        lookup_join(deduplicated, skewed_grams, "gram", "left_semi"), length, band_width
    )
    return lookup_join(deduplicated, skewed_grams, "gram", "left_anti").unionByName(
        _deduplicate_and_rebucket(split_segments, length, crowd, band_width // 4)
    )


def _split_segments_by_band(
    segments: DataFrame, length: int, band_width: int
) -> DataFrame:
    """Split segments by grouping their windows into bands of anchor offsets.

    The windows in a band share all but ``band_width - 1`` bytes. The shared bytes are the new n-gram.
    """
    anchor_offset = F.col("lead")
    last_window = F.length("bytes") - length
    band_ids = F.sequence(
        F.floor((anchor_offset - last_window) / band_width),
        F.floor(anchor_offset / band_width),
    )
    last_in_band = anchor_offset - F.col("number").cast("int") * band_width
    start = F.greatest(last_in_band - band_width + 1, F.lit(0))
    stop = F.least(last_in_band, last_window)
    shared_bytes = F.substring("bytes", last_in_band + 1, length - band_width + 1)
    return segments.withColumn("number", F.explode(band_ids)).select(
        F.xxhash64("gram", "number", shared_bytes).alias("gram"),
        (anchor_offset - start).alias("lead"),
        F.substring("bytes", start + 1, stop - start + length).alias("bytes"),
        *DOC_KEY_COLUMNS,
        (F.col("start") + start).alias("start"),
    )


def _find_first_occurrences(batch: pa.RecordBatch, length: int) -> dict:
    """Return runs of windows that are first in their bucket. Expects n-gram, then position order."""
    texts = Texts(batch["bytes"].to_pylist())
    row_indices = np.repeat(np.arange(len(texts)), texts.sizes + 1)
    suffix_lengths = texts.starts[row_indices + 1] - 1 - np.arange(len(row_indices))
    is_group_start = run_start_mask(batch["gram"].to_numpy())
    is_singleton = (is_group_start & np.roll(is_group_start, -1))[row_indices]

    windows = np.flatnonzero((suffix_lengths >= length) & ~is_singleton)
    buckets = compute_bucket_pointers(
        texts.data, suffix_lengths * ~is_singleton, length
    )[windows]
    is_first = (suffix_lengths >= length) & is_singleton
    is_first[windows[np.unique(buckets, return_index=True)[1]]] = True

    starts, ends = runs(is_first)
    row_indices = row_indices[starts]
    return {
        **{name: batch[name].take(row_indices) for name in DOC_KEY_COLUMNS},
        "start": batch["start"].to_numpy()[row_indices]
        + starts
        - texts.starts[row_indices],
        "count": ends - starts,
    }


def _remove_duplicate_spans(
    texts: Texts,
    is_duplicate_doc: pa.BooleanArray,
    anchors: pa.ListArray,
    first_occurrences: pa.ListArray,
    length: int,
) -> dict:
    is_duplicate_window = np.zeros(len(texts.data), bool)
    is_fully_removed = is_duplicate_doc.to_numpy(zero_copy_only=False) & (
        texts.sizes >= length
    )
    is_duplicate_window[
        concat_ranges(
            texts.starts[:-1][is_fully_removed],
            texts.sizes[is_fully_removed] - length + 1,
        )
    ] = True
    candidates = _find_segments_at_anchors(texts, anchors, length)
    is_duplicate_window[concat_ranges(candidates.start, candidates.count)] = True
    text_indices, values = flatten_lists(first_occurrences)
    starts, counts = (column.to_numpy() for column in values.flatten())
    is_duplicate_window[concat_ranges(texts.starts[text_indices] + starts, counts)] = (
        False
    )

    starts, ends = runs(is_duplicate_window)
    starts, ends = merge_ranges(starts, ends + length - 1)
    bounds = np.searchsorted(starts, texts.starts)
    byte_spans = np.column_stack([starts, ends])
    cleaned_texts, removed_spans = [], []
    for i, text in enumerate(texts.items):
        byte_offsets = (
            (byte_spans[bounds[i] : bounds[i + 1]] - texts.starts[i]).ravel().tolist()
        )
        cleaned_texts.append(
            b"".join(
                text[a:b]
                for a, b in zip([0, *byte_offsets[1::2]], [*byte_offsets[::2], None])
            )
        )
        removed_spans.append(list(zip(byte_offsets[::2], byte_offsets[1::2])))
    return {
        "n_bytes": texts.sizes,
        "n_removed": texts.sizes - [len(cleaned) for cleaned in cleaned_texts],
        "n_spans": np.diff(bounds),
        "kept_bytes": cleaned_texts,
        "removed_spans": removed_spans,
    }
