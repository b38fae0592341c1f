"""Finding benchmark items in documents, whether copied, edited or reworded."""

from dataclasses import dataclass
from functools import reduce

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
from tillrank.llm.latent import (
    PASSAGE_WORDS,
    NUM_TERM_BUCKETS,
    Passages,
    TermSpace,
    compute_idf,
    randomised_svd,
    to_term_ids,
)
from tillrank.llm.tasks import broadcast, map_texts
from tillrank.llm.text import Texts, find_sorted_indices, concat_ranges, hash_windows
from tillrank.operators.ordered import with_global_running_aggregates

_HITS_SCHEMA = "rank long, tag long, item_id long, overlap double, answer_found boolean"
_PROJECTION_BATCH_SIZE = 2048
_COMPARISON_BATCH_SIZE = 512


@dataclass(frozen=True)
class LeakSearchConfig:
    """How documents are searched for benchmark items.

    Attributes:
        rank: The dimensions of the latent space.
        min_cosine: The cosine that makes a candidate, as a share of that of a verbatim copy.
        min_overlap: The share of an item passage's words, in their order, that proves a leak.
        paraphrase_overlap: The share that is enough if the item's answer stands nearby, and
            ``min_overlap`` of the passage's TF-IDF weight is there in any order.
        answer_words: How many closing words stand for the answer of an item that has none.
        min_words: Shorter items would be found everywhere by chance, and aren't looked for.
        block_bytes: The benchmark text in one index. It bounds what is broadcast, together with the
            longest item; each further block costs another fit and search of the corpus.
        run_words: So many of an item's words in an unbroken run prove a leak, whatever the cosine.
    """

    rank: int = 128
    min_cosine: float = 0.45
    min_overlap: float = 0.7
    paraphrase_overlap: float = 0.35
    answer_words: int = 3
    min_words: int = 5
    block_bytes: int = 256 << 10
    run_words: int = 13


@dataclass(frozen=True)
class _BenchmarkIndex:
    """The search index for one block of benchmark items.

    Attributes:
        loadings: Each term's latent vector, scaled by its IDF.
        targets: The matrix that maps a passage's summed loadings to relative cosine similarities.
        runs: For each n-gram length, a two-row array of sorted hashes and their passage indices.
    """

    item_ids: list[int | None]
    answers: list[bytes]
    items: Passages
    space: TermSpace
    loadings: np.ndarray
    targets: np.ndarray
    runs: dict[int, np.ndarray]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    *,
    keep_text: bool = True,
) -> DataFrame:
    """Mark the documents that hold a benchmark item, or a long excerpt of one.

    All texts are cut into overlapping passages, ignoring case and punctuation, and a latent space
    is fitted on all of them. Every passage of the corpus is projected into it and compared with the
    benchmark's by cosine. Candidates are then checked by their longest common subsequence of words,
    and for the item's answer.
    Verbatim items and excerpts are also looked up by hashes, so the latent space can't lose them.

    Null and empty texts match nothing, on either side. Repeated items count once.

    Args:
        benchmark: Rows with an integer ``item_id``, a ``text`` and optionally an ``answer``.
        keep_text: False leaves ``text`` out of the result, which spares shuffling it.

    Adds:
        contaminated: Whether any item was found.
        n_items: How many were.
        leaks: Each one's id, its best share of words in order, and whether its answer was there.
    """
    documents = with_document_key(docs)
    leaks_df = _find_document_leaks(documents, benchmark, config)
    leaks = F.coalesce("leaks", F.array().cast(leaks_df.schema["leaks"].dataType))
    results = F.struct(
        F.isnotnull("leaks").alias("contaminated"),
        F.size(leaks).cast("long").alias("n_items"),
        leaks.alias("leaks"),
    )
    return merge_result_columns(join_findings(documents, leaks_df, keep_text), results)


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows that :func:`find_leaks` would flag, and return the rest unchanged."""
    documents = with_document_key(docs)
    contaminated_keys = _find_document_leaks(documents, benchmark, config).select(
        *DOC_KEY_COLUMNS
    )
    return documents.join(
        contaminated_keys.hint("shuffle_hash"), DOC_KEY_COLUMNS, "left_anti"
    ).select("row.*")


def lcs_length(words: list, other: list) -> int:
    """Return the longest common subsequence length, by the bit-parallel method of Hyyrö (2004)."""
    position_masks = {}
    for position, word in enumerate(words):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(words)) - 1
    for word in other:
        matches = unmatched & position_masks.get(word, 0)
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(words) - unmatched.bit_count()


def _find_document_leaks(
    documents: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    spark = documents.sparkSession
    texts = documents.select(*DOC_KEY_COLUMNS, row_text_bytes())
    idf, num_passages = compute_idf(texts.select("text"))

    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.filter(F.length("text") > 0).select(
        F.col("item_id").cast("long"),
        F.col("text").cast("binary"),
        answer.cast("string").cast("binary").alias("answer"),
    )
    items = with_global_running_aggregates(
        items.distinct(), items.columns, {"reach": (F.sum, F.length("text"))}
    )
    items = materialize_stage(
        items.withColumn("block", F.floor(F.col("reach") / config.block_bytes)), "items"
    )

    hits = [spark.createDataFrame([], _HITS_SCHEMA).limit(0)]
    for (block,) in items.select("block").distinct().collect():
        block_items = items.filter(F.col("block") == block)
        index = _build_index(block_items, texts, num_passages, idf, config)
        if index:
            hits.append(_search_index(texts, index, config))

    best_hits = (
        reduce(DataFrame.unionByName, hits)
        .groupBy(*DOC_KEY_COLUMNS, "item_id")
        .agg(
            F.max("overlap").alias("overlap"),
            F.bool_or("answer_found").alias("answer_found"),
        )
    )
    leaks = F.sort_array(F.collect_list(F.struct("item_id", "overlap", "answer_found")))
    return best_hits.groupBy(*DOC_KEY_COLUMNS).agg(leaks.alias("leaks"))


def _build_index(
    block: DataFrame,
    texts: DataFrame,
    num_passages: int,
    idf: np.ndarray,
    config: LeakSearchConfig,
) -> _BenchmarkIndex | None:
    table = block.select("item_id", "text", "answer").toArrow()
    items = Passages.of(Texts(table["text"].to_pylist()))
    lengths = items.ends - items.starts
    if not (lengths >= config.min_words).any():
        return None

    # The corpus supplies word co-occurrence; its total weight is half that of the benchmark.
    space = TermSpace.over(items.words, idf)
    corpus = texts.select(
        "text", F.lit(len(lengths) / 2 / max(num_passages, 1)).alias("weight")
    )
    weighted_texts = block.select("text", F.lit(1.0).alias("weight")).unionByName(
        corpus
    )
    basis = randomised_svd(weighted_texts, space, config.rank)

    # Normalize by a verbatim copy's score. A copy retains the part of the item that the latent space
    # captures, and its share of a passage is the ratio of their norms.
    latent = np.concatenate(
        [space.project(rows, basis) for _, rows in items.term_rows()]
    )
    norms = np.concatenate([space.norms(rows) for _, rows in items.term_rows()])
    verbatim_scores = np.maximum((latent**2).sum(1) * norms, 1e-9)
    targets = (latent.T * (lengths >= config.min_words) / verbatim_scores).astype(
        np.float32
    )

    answer_passages = Passages.of(Texts(table["answer"].to_pylist()))
    answers = [
        (answer if len(answer) else text[-config.answer_words :]).tobytes()
        for answer, text in zip(
            *(
                np.split(passages.words, passages.bounds[1:-1])
                for passages in (answer_passages, items)
            )
        )
    ]
    ngram_index = _index_ngrams(items, config)
    loadings = space.column_idf()[:, None] * basis[:-1]
    return _BenchmarkIndex(
        table["item_id"].to_pylist(),
        answers,
        items,
        space,
        loadings,
        targets,
        ngram_index,
    )


def _index_ngrams(items: Passages, config: LeakSearchConfig) -> dict[int, np.ndarray]:
    """Index each item's n-grams of length ``run_words``. A shorter item is a single n-gram."""
    word_counts = np.diff(items.bounds)
    eligible = np.flatnonzero(word_counts >= max(1, config.min_words))
    starts = items.bounds[eligible]
    word_counts = word_counts[eligible]
    widths = np.minimum(word_counts, config.run_words)
    ngram_index = {}
    for width in np.unique(widths).tolist():
        positions = concat_ranges(
            starts[widths == width], word_counts[widths == width] - width + 1
        )
        hashes = hash_windows(items.words, width)[positions].view(np.int64)
        ngram_index[width] = np.ascontiguousarray(
            np.unique([hashes, items.holding(positions)], axis=1)
        )
    return ngram_index


def _search_index(
    texts: DataFrame, index: _BenchmarkIndex, config: LeakSearchConfig
) -> DataFrame:
    broadcast_index = broadcast(texts.sparkSession, index)
    hits = map_texts(
        texts,
        lambda *args: _scan_batch(*args, broadcast_index.value, config),
        _HITS_SCHEMA,
    )
    hits = materialize_stage(hits, "leaks")
    broadcast_index.destroy()
    return hits


def _scan_batch(
    texts: Texts,
    batch: pa.RecordBatch,
    index: _BenchmarkIndex,
    config: LeakSearchConfig,
):
    passages, hits = Passages.of(texts), set()
    for is_verbatim, candidates in (True, _find_ngram_matches(passages, index)), (
        False,
        _find_similar_passages(passages, index, config),
    ):
        for passage, target in candidates:
            if evidence := _verify_candidate(
                passages, passage, index, target, config, is_verbatim
            ):
                item_id = index.item_ids[index.items.owners[target]]
                hits.add((passages.owners[passage], item_id, *evidence))
    if hits:
        doc_indices, *columns = map(list, zip(*hits))
        yield {
            **{name: batch[name].take(doc_indices) for name in DOC_KEY_COLUMNS},
            **dict(zip(("item_id", "overlap", "answer_found"), columns)),
        }


def _find_similar_passages(
    passages: Passages, index: _BenchmarkIndex, config: LeakSearchConfig
):
    """Yield (corpus passage, item passage) pairs whose relative cosine reaches ``min_cosine``."""
    for batch_slice, terms in passages.term_rows(_PROJECTION_BATCH_SIZE):
        latent = index.space.totals(terms, index.loadings)
        for offset in range(0, len(latent), _COMPARISON_BATCH_SIZE):
            is_similar = (
                latent[offset : offset + _COMPARISON_BATCH_SIZE] @ index.targets
                >= config.min_cosine
            )
            rows, targets = np.unravel_index(
                np.flatnonzero(is_similar), is_similar.shape
            )
            yield from zip(batch_slice.start + offset + rows, targets)


def _find_ngram_matches(passages: Passages, index: _BenchmarkIndex):
    """Yield (corpus passage, item passage) pairs that share an indexed n-gram."""
    for width, (item_hashes, targets) in index.runs.items():
        hashes = hash_windows(passages.words, width).view(np.int64)
        # Prefiltering on the low hash bits rejects most n-grams far more cheaply than binary search.
        prefilter = np.zeros(NUM_TERM_BUCKETS, bool)
        prefilter[item_hashes & (NUM_TERM_BUCKETS - 1)] = True
        positions = np.flatnonzero(prefilter.take(hashes & (NUM_TERM_BUCKETS - 1)))
        positions = positions[
            find_sorted_indices(item_hashes, hashes[positions]) < len(item_hashes)
        ]
        passage_indices = passages.holding(positions)
        within_doc = (
            positions + width <= passages.bounds[passages.owners[passage_indices] + 1]
        )
        for passage, ngram_hash in set(
            zip(passage_indices[within_doc], hashes[positions[within_doc]])
        ):
            for target in targets[
                item_hashes.searchsorted(ngram_hash) : item_hashes.searchsorted(
                    ngram_hash, "right"
                )
            ]:
                yield passage, target


def _verify_candidate(
    passages: Passages,
    passage: int,
    index: _BenchmarkIndex,
    target: int,
    config: LeakSearchConfig,
    is_verbatim: bool,
) -> tuple[float, bool] | None:
    """Return the in-order word overlap and whether the answer was found, or None if not a leak."""
    item_words = index.items.words[
        index.items.starts[target] : index.items.ends[target]
    ]
    doc_index = passages.owners[passage]
    start = max(passages.starts[passage] - PASSAGE_WORDS, passages.bounds[doc_index])
    end = min(passages.ends[passage] + PASSAGE_WORDS, passages.bounds[doc_index + 1])
    context_words = passages.words[start:end]

    # Align at the offset with the most matching IDF weight, padded by half the item's length per side.
    weights = index.space.idf[to_term_ids(item_words)]
    matches = context_words[:, None] == item_words
    context_pos, item_pos = np.nonzero(matches)
    offset = np.bincount(
        context_pos - item_pos + len(item_words), weights[item_pos], 1
    ).argmax() - len(item_words)
    window = slice(
        max(0, offset - len(item_words) // 2), offset + len(item_words) * 3 // 2
    )

    overlap = lcs_length(item_words.tolist(), context_words[window].tolist()) / len(
        item_words
    )
    answer_found = index.answers[index.items.owners[target]] in context_words.tobytes()
    has_coverage = (
        weights @ matches[window].any(0) >= config.min_overlap * weights.sum()
    )
    is_paraphrase = (
        answer_found and has_coverage and overlap >= config.paraphrase_overlap
    )
    return (
        (overlap, answer_found)
        if is_verbatim or overlap >= config.min_overlap or is_paraphrase
        else None
    )
