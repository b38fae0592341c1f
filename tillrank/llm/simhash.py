"""Near-duplicate clustering by the Hamming distance between SimHash fingerprints."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillrank.llm import pigeonhole
from tillrank.llm.components import connected_components
from tillrank.llm.corpus import (
    DOC_KEY_COLUMNS,
    NULL_SORT_KEY,
    with_document_key,
    row_text_bytes,
    materialize_stage,
    join_findings,
    merge_result_columns,
)
from tillrank.llm.pigeonhole import FINGERPRINT_BITS, PIECE_BITS, SearchPlan, bits_of
from tillrank.llm.tasks import (
    broadcast,
    map_batches,
    sum_arrays,
    make_text_udf,
    rebatch_by_key,
)
from tillrank.llm.text import Texts, run_start_mask, concat_ranges
from tillrank.operators.joins import lookup_join

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_PAIR_BATCH_SIZE = 1 << 19


def group_near_copies(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    keep_text: bool = True
) -> DataFrame:
    """Cluster documents into connected components of fingerprints within ``max_distance`` bits.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's
    shingles (ASCII-lowercased word n-grams joined by spaces). A text with fewer than
    ``shingle_words`` words is a single shingle. A text with no words has fingerprint 0 and is
    clustered like any other.

    Args:
        keep_text: If False, omit ``text`` from the result to avoid shuffling it.

    Adds:
        fingerprint: The SimHash as 16 hex digits.
        component_id: The cluster's minimum ``doc_id``, or null if all of its IDs are null.
        is_first: Whether this is the cluster's first document in key order.
    """
    keyed_docs = with_document_key(docs)
    members_df = _members(keyed_docs, shingle_words, max_distance)
    results = F.struct(
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.nullif(F.col("first.rank"), F.lit(NULL_SORT_KEY)).alias("component_id"),
        (F.struct(*DOC_KEY_COLUMNS) == F.col("first")).alias("is_first"),
    )
    return merge_result_columns(
        join_findings(keyed_docs, members_df, keep_text), results
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per :func:`group_near_copies` cluster: its first document in key order.

    If several rows share that ID and text, keep the one whose JSON representation sorts first.
    """
    keyed_docs = with_document_key(docs)
    members_df = _members(keyed_docs, shingle_words, max_distance)
    first_keys_df = members_df.filter(
        F.struct(*DOC_KEY_COLUMNS) == F.col("first")
    ).select(*DOC_KEY_COLUMNS)
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    return (
        keyed_docs.join(
            first_keys_df.hint("shuffle_hash"), DOC_KEY_COLUMNS, "left_semi"
        )
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.min_by("row", F.struct(tiebreaker, F.isnull("row.text"))).alias("row"))
        .select("row.*")
    )


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int, tile: int = 512
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance`` bits.

    Each fingerprint is indexed once per bit partition and probes the buckets selected by its own
    thresholds. Candidate pairs are verified in the task that generates them, which emits only a
    spanning forest of the verified pairs.

    Args:
        fingerprints_df: A materialized DataFrame of distinct values in the long column ``fingerprint``.
        tile: Approximate number of index entries and of probes per tile. Buckets with more of
            either are split into tiles to mitigate skew.
    """
    plan_bc = broadcast(
        fingerprints_df.sparkSession, _build_search_plan(fingerprints_df, max_distance)
    )

    def assign_buckets(batches):
        for values in _iter_fingerprint_arrays(batches):
            bits = bits_of(values)
            for index_buckets in plan_bc.value.homes(bits):
                yield {
                    "bucket": index_buckets,
                    "probes": np.zeros(len(index_buckets), bool),
                    "fingerprint": values,
                }
            for indices, probe_buckets in plan_bc.value.probes(bits):
                yield {
                    "bucket": probe_buckets,
                    "probes": np.ones(len(indices), bool),
                    "fingerprint": values[indices],
                }

    bucketed_df = materialize_stage(
        map_batches(
            fingerprints_df,
            assign_buckets,
            "bucket long, probes boolean, fingerprint long",
        ),
        "visits",
    )
    is_probe = F.col("probes")
    skewed_buckets_df = (
        bucketed_df.groupBy("bucket")
        .agg(
            F.ceil(F.count_if(is_probe) / tile).alias("rows"),
            F.ceil(F.count_if(~is_probe) / tile).alias("columns"),
        )
        .filter("rows > 1 OR columns > 1")
    )
    # Salt skewed buckets: replicate each probe across a row of tiles and each entry down a column.
    n_rows, n_columns = (F.greatest(axis, F.lit(1)) for axis in ("rows", "columns"))
    salt = F.pmod(
        F.xxhash64("fingerprint"), F.when(is_probe, n_rows).otherwise(n_columns)
    )
    replica_indices = F.sequence(
        F.lit(0), F.when(is_probe, n_columns).otherwise(n_rows) - 1
    )
    tile_coords = F.when(is_probe, F.array(salt, "other")).otherwise(
        F.array("other", salt)
    )
    tiles_df = (
        lookup_join(
            bucketed_df,
            materialize_stage(skewed_buckets_df, "crowded-buckets"),
            "bucket",
            "left",
        )
        .withColumn("other", F.explode(replica_indices))
        .select(
            F.xxhash64("bucket", tile_coords).alias("tile"), "probes", "fingerprint"
        )
        .repartition("tile")
        # Sort on all columns so that a retried task produces the same spanning forest.
        .sortWithinPartitions("tile", "probes", "fingerprint")
    )

    def verify_partition(batches):
        for batch in rebatch_by_key(batches, "tile", 8192):
            yield from _verify_candidate_pairs(batch, max_distance)

    return map_batches(tiles_df, verify_partition, "high long, low long")


def _members(keyed_docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each document's key, its ``fingerprint`` and its cluster's minimum key (``first``)."""
    simhash_udf = make_text_udf(
        lambda texts: _compute_fingerprints(texts, shingle_words), "fingerprint long"
    )
    fingerprints_df = keyed_docs.select(
        *DOC_KEY_COLUMNS,
        simhash_udf(row_text_bytes())["fingerprint"].alias("fingerprint")
    )
    fingerprints_df = materialize_stage(fingerprints_df.distinct(), "fingerprints")
    distinct_df = materialize_stage(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first")
        ),
        "distinct-prints",
    )
    roots_df = connected_components(
        find_near_duplicate_edges(distinct_df.select("fingerprint"), max_distance)
    )
    components_df = distinct_df.join(
        roots_df, F.col("fingerprint") == F.col("node"), "left"
    ).select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    first_keys_df = components_df.groupBy("root").agg(F.min("first").alias("first"))
    clusters_df = materialize_stage(
        components_df.drop("first").join(first_keys_df, "root").drop("root"), "groups"
    )
    return lookup_join(fingerprints_df, clusters_df, "fingerprint")


def _compute_fingerprints(texts: Texts, shingle_words: int) -> dict:
    normalized = Texts(b" ".join(text.lower().split()) for text in texts.items)
    words = normalized.words()
    bit_votes = np.zeros((len(texts), FINGERPRINT_BITS), np.int64)
    for doc_idx, (start, end) in enumerate(zip(words.bounds, words.bounds[1:])):
        last_word_offset = min(shingle_words, end - start) - 1
        starts = words.starts[start:end]
        ends = words.ends[start:end][last_word_offset:]
        for offset in range(0, len(ends), _SHINGLE_BATCH_SIZE):
            chunk = slice(offset, offset + _SHINGLE_BATCH_SIZE)
            shingle_slices = map(slice, starts[chunk].tolist(), ends[chunk].tolist())
            shingles = map(normalized.joined.__getitem__, shingle_slices)
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "u8"
            )
            bit_votes[doc_idx] += bits_of(hashes).sum(0, np.uint16) * np.int64(2) - len(
                hashes
            )
    return {"fingerprint": np.packbits(bit_votes > 0, bitorder="little").view(np.int64)}


def _iter_fingerprint_arrays(batches):
    return (batch["fingerprint"].to_numpy() for batch in batches)


def _build_search_plan(fingerprints_df: DataFrame, max_distance: int) -> SearchPlan:
    """Build a search plan with at most six histograms from statistics over all fingerprints."""
    total = fingerprints_df.count()

    def count_bit_cooccurrences(batches):
        for values in _iter_fingerprint_arrays(batches):
            bits = bits_of(values).astype(np.float64)
            yield bits.T @ bits

    partitions = pigeonhole.partition_bits(
        sum_arrays(
            fingerprints_df,
            count_bit_cooccurrences,
            (FINGERPRINT_BITS, FINGERPRINT_BITS),
        ),
        total,
        pigeonhole.partition_count(total, max_distance),
    )
    pieces = [
        piece
        for partition in partitions
        for piece in pigeonhole.split_partition(partition)
    ]

    def count_piece_values(batches):
        for bits in map(bits_of, _iter_fingerprint_arrays(batches)):
            projections = (pigeonhole.project(bits, piece) for piece in pieces)
            yield np.stack(
                [
                    np.bincount(values, minlength=1 << PIECE_BITS)
                    for values in projections
                ]
            )

    histograms = sum_arrays(
        fingerprints_df, count_piece_values, (len(pieces), 1 << PIECE_BITS)
    )
    return SearchPlan.from_histograms(max_distance, total, partitions, histograms)


def _verify_candidate_pairs(batch: pa.RecordBatch, max_distance: int):
    tiles, is_probe, values = (
        column.to_numpy(zero_copy_only=False) for column in batch.columns
    )
    queries = values[is_probe]
    entries = values[~is_probe]
    entry_starts = np.searchsorted(tiles[~is_probe], tiles[is_probe])
    counts = np.searchsorted(tiles[~is_probe], tiles[is_probe], "right") - entry_starts
    chunk_starts = np.flatnonzero(run_start_mask(np.cumsum(counts) // _PAIR_BATCH_SIZE))
    for chunk in map(slice, chunk_starts, [*chunk_starts[1:], None]):
        high = np.repeat(queries[chunk], counts[chunk])
        low = entries[concat_ranges(entry_starts[chunk], counts[chunk])]
        is_match = (low < high) & (
            np.bitwise_count((high ^ low).view(np.uint64)) <= max_distance
        )
        yield _reduce_to_star_edges(high[is_match], low[is_match])


def _reduce_to_star_edges(high: np.ndarray, low: np.ndarray) -> dict:
    """Replace the edges with one from each non-root node to the minimum node in its component."""
    nodes, edges = np.unique([high, low], return_inverse=True)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(0), edges.min(0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = roots != np.arange(len(nodes))
    return {"high": nodes[is_non_root], "low": nodes[roots[is_non_root]]}
