"""A hierarchical Pitman-Yor bigram model, fitted and applied without collecting it on one node.

In Chinese restaurant process terms, each word is the context of one restaurant, whose customers are
the tokens that follow it and whose dishes are their word types. Each of its tables is a customer in
the single parent restaurant, which has a uniform base distribution.

Counts are hash-partitioned into *shards* by word or by bigram, so even the most frequent word's
restaurant is evenly distributed. Fitting uses blocked Gibbs sampling: given a gamma variable per
restaurant and the parent's dish probabilities, all table counts can be resampled in parallel. The
bigram shards send their table counts to the word shards, which resample the parent, draw those
variables and send them back.

Tokens are words, with ASCII letters lowercased, followed by one end token, which is also the context
of a text's first word. Tokens are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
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
    unpack_arrays,
    unpack_and_concat,
)
from tillrank.llm.seating import sample_table_counts
from tillrank.llm.tasks import ddl_to_arrow_schema, map_texts
from tillrank.llm.text import Texts, chain, run_start_mask, find_sorted_indices
from tillrank.session import get_shuffle_partitions

# With this discount, the parent's mass outside its tables follows an inverse Gaussian distribution.
ROOT_DISCOUNT = 0.5

_END_TOKEN = np.uint64(0x454E44)
_CHUNK_BYTES = 6 << 20
_TEXT_BYTES_PER_SHARD = 12 << 20
# Partitions exchange blocks all-to-all, so smaller ones would cost more in messages than they save.
_MIN_PARTITION_BYTES = 2 << 20

# All data is stored and exchanged as blocks of packed arrays, addressed to a shard or a text chunk.
# Seatings are stored as *shared seats* (customers minus tables), which are mostly zero. Block kinds:
#   counts, pairs    a chunk's bigram counts for one shard, and that shard's totals
#   tally, words     the same for words, with each sample's shared seats appended to the totals
#   dishes, sums     a shard's repeated bigrams, and their shared seats summed over the samples
#   report, reply    shared seats per word, and the variables sampled for those words
#   figures          a word shard's contribution to the global totals
#   query, answer    the words or bigrams of a chunk being scored, and their counts
_BLOCKS_SCHEMA = "kind string, target int, sender int, block binary"


@dataclass(frozen=True)
class Sampling:
    """The model's priors and Gibbs sampler settings.

    Attributes:
        discount: The discount of the context restaurants, between 0 and 1.
        strength: The concentration of the context restaurants; must be positive.
        root_strength: The concentration of the parent restaurant.
        burn_in: The number of initial sweeps to discard. The chain starts with one table per dish.
        samples: The number of sweeps after burn-in, whose predictions are averaged.
    """

    discount: float = 0.8
    strength: float = 100.0
    root_strength: float = 1.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 0


@dataclass(frozen=True)
class ModelTotals:
    """Global model statistics. The parent's customer and table counts have one entry per sample."""

    sampling: Sampling
    shards: int
    tokens: int
    vocabulary: int
    root_customers: tuple[int, ...]
    root_tables: tuple[int, ...]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: each shard's word and bigram blocks, stored in the shared folder."""

    totals: ModelTotals
    blocks: DataFrame


class _Bigrams(NamedTuple):
    """The sorted distinct words and bigrams in a batch of texts, and each token's bigram index."""

    words: np.ndarray
    pairs: np.ndarray
    contexts: np.ndarray
    dishes: np.ndarray
    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "_Bigrams":
        texts = texts.lowered()
        word_spans = texts.words()
        bounds = word_spans.bounds + np.arange(len(texts) + 1)
        hashes = np.insert(
            texts.word_hashes(word_spans), word_spans.bounds[1:], _END_TOKEN
        )
        encoded = pa.array(hashes).dictionary_encode()
        words, ranks = _unique_with_inverse(encoded.dictionary.to_numpy())
        word_ids = ranks[encoded.indices.to_numpy()]
        del word_spans, hashes, encoded
        prev_word_ids = np.roll(word_ids, 1)
        pairs, tokens = _unique_with_inverse(
            chain(words[prev_word_ids], words[word_ids])
        )
        contexts, dishes = np.empty((2, len(pairs)), np.int32)
        contexts[tokens], dishes[tokens] = prev_word_ids, word_ids
        return cls(words, pairs, contexts, dishes, tokens, bounds)


def fit_language_model(
    docs: DataFrame, sampling: Sampling = Sampling()
) -> LanguageModel:
    """Count the bigrams in all texts and sample their table counts. Rows are not deduplicated.

    The model is deterministic for a given input, seed and number of shuffle partitions.
    """
    with only_result(docs.sparkSession, "language-model") as save_result:
        totals, blocks = _run_gibbs_sampler(
            docs.select(F.col("text").cast("binary")), sampling
        )
        return LanguageModel(totals, save_result(blocks))


def _run_gibbs_sampler(
    texts: DataFrame, sampling: Sampling
) -> tuple[ModelTotals, DataFrame]:
    num_shards = _choose_partition_count(texts, _TEXT_BYTES_PER_SHARD)
    partial_counts = map_texts(
        texts,
        lambda chunk, _: [_count_bigrams(chunk, num_shards)],
        _BLOCKS_SCHEMA,
        _CHUNK_BYTES,
    )
    pair_blocks = materialize_stage(
        _map_shards(
            partial_counts,
            num_shards,
            lambda *args: _merge_bigram_counts(*args, num_shards),
        ),
        "pair-counts",
    )
    word_blocks = materialize_stage(
        _map_shards(
            _filter_by_kind(pair_blocks, "tally"), num_shards, _init_vocabulary
        ),
        "vocabulary",
    )
    num_tokens, vocab_size, _, root_tables, _ = _sum_shard_stats(word_blocks)

    context_blocks, history = pair_blocks, []
    for iteration in range(sampling.burn_in + sampling.samples + 1):
        sweep = _GibbsSweep(sampling, iteration, num_shards, vocab_size, root_tables)
        input_blocks = _filter_by_kind(word_blocks, "words").union(
            _filter_by_kind(context_blocks, "report")
        )
        word_blocks = materialize_stage(
            _map_shards(input_blocks, num_shards, sweep.seat_parent), "parent-seating"
        )
        _, _, root_customers, root_tables, total_mass = _sum_shard_stats(word_blocks)
        history.append((int(root_customers), int(root_tables)))
        if not sweep.is_last:
            dish_blocks = _filter_by_kind(pair_blocks, "dishes").union(
                _filter_by_kind(context_blocks, "sums")
            )
            input_blocks = dish_blocks.union(_filter_by_kind(word_blocks, "reply"))
            resampled = _map_shards(
                input_blocks,
                num_shards,
                lambda *args: sweep.seat_contexts(*args, total_mass),
            )
            context_blocks = materialize_stage(resampled, "context-seating")

    root_samples = zip(*history[-sampling.samples :])
    totals = ModelTotals(
        sampling, num_shards, int(num_tokens), int(vocab_size), *root_samples
    )
    blocks = (
        _filter_by_kind(word_blocks, "words")
        .union(_filter_by_kind(pair_blocks, "pairs"))
        .union(_filter_by_kind(context_blocks, "sums"))
    )
    return totals, blocks


def score_documents(
    docs: DataFrame, model: LanguageModel, *, waves: int = 2, keep_text: bool = True
) -> DataFrame:
    """Score each document's full text. A null or empty text is scored as just the end token.

    Documents are hash-partitioned into chunks. Each chunk queries the shards once per distinct word
    and bigram, and is scored from the returned counts.

    Args:
        waves: The number of sequential passes to split the chunks across. Each pass reads the
            documents and the model, but needs only its share of the shuffle disk space.
        keep_text: If False, omit ``text`` from the result to avoid shuffling it again.

    Adds:
        n_tokens, n_known: The number of tokens, and how many are in the model's vocabulary.
        base_score: The log10 probability under a unigram model with add-one smoothing.
        score: The log10 probability under the model, with token probabilities averaged over samples.
        perplexity: ``10 ** (-score / n_tokens)``.
    """
    documents = with_document_key(docs)
    texts = documents.select(*DOC_KEY_COLUMNS, row_text_bytes())
    num_partitions = _choose_partition_count(texts, _CHUNK_BYTES)
    waves, chunks_per_wave = min(waves, num_partitions), math.ceil(
        num_partitions / waves
    )
    texts = texts.withColumn(
        "target",
        F.pmod(F.xxhash64(*DOC_KEY_COLUMNS), F.lit(chunks_per_wave)).cast("int"),
    )
    scores = []
    for wave in range(waves):
        with only_result(docs.sparkSession, "scores") as save_result:
            wave_texts = texts.filter(
                F.pmod(F.hash(*DOC_KEY_COLUMNS), F.lit(waves)) == wave
            )
            scores.append(
                save_result(_score_chunks(wave_texts, chunks_per_wave, model))
            )

    scored = join_findings(documents, reduce(DataFrame.union, scores), keep_text)
    perplexity = F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity")
    results = F.struct("n_tokens", "n_known", "base_score", "score", perplexity)
    return merge_result_columns(scored, results)


def _score_chunks(texts: DataFrame, num_chunks: int, model: LanguageModel) -> DataFrame:
    totals = model.totals
    arrow_schema = ddl_to_arrow_schema(_BLOCKS_SCHEMA)
    # Duplicate rows land in the same chunk, and are dropped before it is loaded into memory.
    deduplicated = texts.repartitionById(num_chunks, "target").dropDuplicates(
        ["target", *DOC_KEY_COLUMNS]
    )
    chunks = deduplicated.groupBy("target")

    def build_queries(chunk: pa.Table) -> pa.Table:
        bigrams = _Bigrams.of(Texts(chunk["text"].to_pylist()))
        blocks = [
            block
            for kind, keys in (
                ("word query", bigrams.words),
                ("pair query", bigrams.pairs),
            )
            for block in _route_to_shards(
                kind, chunk["target"][0].as_py(), totals.shards, keys
            )
        ]
        return pa.table(_blocks_to_columns(blocks), arrow_schema)

    queries = chunks.applyInArrow(build_queries, _BLOCKS_SCHEMA)
    lookup_results = materialize_stage(
        _map_shards(queries.union(model.blocks), totals.shards, _lookup_counts),
        "answers",
    )
    return chunks.cogroup(_group_by_target(lookup_results, num_chunks)).applyInArrow(
        lambda chunk, blocks: _score_chunk(chunk, _ReceivedBlocks(blocks), totals),
        "rank long, tag long, n_tokens long, n_known long, base_score double, score double",
    )


def _choose_partition_count(texts: DataFrame, max_bytes: int) -> int:
    """Choose a partition count from ``max_bytes``, adding parallelism if the input justifies it."""
    total_bytes = (
        texts.agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 64)).first()[0] or 1
    )
    parallelism = min(
        get_shuffle_partitions(texts.sparkSession), total_bytes // _MIN_PARTITION_BYTES
    )
    return max(math.ceil(total_bytes / max_bytes), parallelism)


class _ReceivedBlocks:
    """The blocks received by one target, grouped by kind and sorted by sender."""

    def __init__(self, blocks: pa.Table):
        self._by_kind = {}
        for kind, sender, block in zip(
            *(blocks[name] for name in ("kind", "sender", "block"))
        ):
            self._by_kind.setdefault(kind.as_py(), []).append((sender.as_py(), block))
        for entries in self._by_kind.values():
            entries.sort(key=lambda entry: entry[0])

    def each(self, kind: str) -> Iterable[tuple[int, list[np.ndarray]]]:
        return (
            (sender, unpack_arrays(block.as_py()))
            for sender, block in self._by_kind.get(kind, [])
        )

    def joined(self, kind: str) -> list[np.ndarray]:
        return unpack_and_concat(block for _, block in self._by_kind.get(kind, []))


def _filter_by_kind(blocks: DataFrame, kind: str) -> DataFrame:
    return blocks.filter(F.col("kind") == kind)


def _group_by_target(df: DataFrame, num_targets: int) -> GroupedData:
    """Repartition and group rows so that each target is processed by its own task."""
    return df.repartitionById(num_targets, "target").groupBy("target")


def _map_shards(blocks: DataFrame, num_shards: int, func) -> DataFrame:
    """Apply ``func(shard, received)`` to each shard and return the blocks it yields."""
    arrow_schema = ddl_to_arrow_schema(_BLOCKS_SCHEMA)

    def process_shard(group: pa.Table) -> pa.Table:
        return pa.table(
            _blocks_to_columns(
                list(func(group["target"][0].as_py(), _ReceivedBlocks(group)))
            ),
            arrow_schema,
        )

    return _group_by_target(blocks, num_shards).applyInArrow(
        process_shard, _BLOCKS_SCHEMA
    )


def _blocks_to_columns(blocks: list[tuple]) -> dict:
    names = ("kind", "target", "sender", "block")
    return {name: [block[i] for block in blocks] for i, name in enumerate(names)}


def _route_to_shards(
    kind: str, sender: int, num_shards: int, keys: np.ndarray, *values: np.ndarray
):
    """Partition sorted keys and their values, yielding one block per destination shard."""
    for shard, shard_slice in iter_shard_slices(get_shard_ids(keys, num_shards)):
        yield kind, shard, sender, pack_arrays(
            keys[shard_slice], *(column[shard_slice] for column in values)
        )


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values, and each input value's index into them."""
    order = np.argsort(values)
    values, inverse = values[order], np.empty(len(values), np.int32)
    is_first = run_start_mask(values)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return values[is_first], inverse


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(indices, values, size).astype(np.int64)


def _pack_pairs(
    words: np.ndarray, contexts: np.ndarray, dishes: np.ndarray, counts
) -> bytes:
    """Pack bigrams and their counts, dictionary-encoded against only the words they use."""
    used_ids = np.sort(np.append(contexts, dishes))
    used_ids = used_ids[run_start_mask(used_ids)]
    local_ids = np.empty(len(words), np.int32)
    local_ids[used_ids] = np.arange(len(used_ids))
    return pack_arrays(words[used_ids], local_ids[contexts], local_ids[dishes], counts)


def _count_bigrams(texts: Texts, num_shards: int) -> dict:
    bigrams = _Bigrams.of(texts)
    columns = (
        bigrams.contexts,
        bigrams.dishes,
        np.bincount(bigrams.tokens).astype(np.int32),
    )
    return _blocks_to_columns(
        [
            (
                "counts",
                shard,
                0,
                _pack_pairs(
                    bigrams.words, *(column[shard_slice] for column in columns)
                ),
            )
            for shard, shard_slice in iter_shard_slices(
                get_shard_ids(bigrams.pairs, num_shards)
            )
        ]
    )


def _merge_bigram_counts(shard: int, received: _ReceivedBlocks, num_shards: int):
    """Sum a shard's partial bigram counts. Only bigrams seen at least twice need resampling."""
    partial_counts = [
        (words[a], words[b], n) for _, (words, a, b, n) in received.each("counts")
    ]
    contexts, dishes, counts = map(np.concatenate, zip(*partial_counts))
    del partial_counts
    pairs, pair_ids = _unique_with_inverse(chain(contexts, dishes))
    counts = _sum_by_index(pair_ids, counts, len(pairs))
    source_indices = np.empty(len(pairs), np.int32)
    source_indices[pair_ids] = np.arange(len(pair_ids), dtype=np.int32)
    (context_words, contexts), (next_words, dishes) = _unique_with_inverse(
        contexts[source_indices]
    ), _unique_with_inverse(dishes[source_indices])
    words, _ = _unique_with_inverse(np.append(context_words, next_words))
    contexts = find_sorted_indices(words, context_words)[contexts]
    dishes = find_sorted_indices(words, next_words)[dishes]

    yield "pairs", shard, shard, pack_arrays(pairs, counts)
    yield from _route_to_shards(
        "tally", shard, num_shards, words, _sum_by_index(dishes, counts, len(words))
    )
    is_repeated = counts > 1
    block = _pack_pairs(
        words, contexts[is_repeated], dishes[is_repeated], counts[is_repeated]
    )
    yield "dishes", shard, shard, block
    yield "sums", shard, shard, pack_arrays(np.zeros_like(counts[is_repeated]))
    yield from _report(
        shard, num_shards, *unpack_arrays(block)[:3], counts[is_repeated] - 1
    )


def _report(
    shard: int, num_shards: int, words, contexts, dishes, shared_seats: np.ndarray
):
    """Sum each word's shared seats as a context and as a dish, and route them to its shard."""
    sums = (
        _sum_by_index(word_ids, shared_seats, len(words))
        for word_ids in (contexts, dishes)
    )
    return _route_to_shards("report", shard, num_shards, words, *sums)


def _init_vocabulary(shard: int, received: _ReceivedBlocks):
    hashes, counts = received.joined("tally")
    words, word_ids = _unique_with_inverse(hashes)
    counts = _sum_by_index(word_ids, counts, len(words))
    yield "words", shard, shard, pack_arrays(words, counts)
    yield _make_stats_block(shard, counts.sum(), len(words), 0, len(words), 0)


def _make_stats_block(shard: int, *stats: float) -> tuple:
    """Pack a shard's token and word counts, and its share of the parent's customers, tables and mass."""
    return "figures", 0, shard, np.array(stats, np.float64).tobytes()


def _sum_shard_stats(blocks: DataFrame) -> np.ndarray:
    rows = sorted(
        _filter_by_kind(blocks, "figures").select("sender", "block").collect()
    )
    return sum((np.frombuffer(row.block) for row in rows), np.zeros(5))


@dataclass(frozen=True)
class _GibbsSweep:
    """One Gibbs sweep. Draws depend only on the seed, sweep and shard, so task retries are safe."""

    sampling: Sampling
    number: int
    shards: int
    vocabulary: float
    root_tables: float

    @property
    def is_last(self) -> bool:
        return self.number == self.sampling.burn_in + self.sampling.samples

    def seat_parent(self, shard: int, received: _ReceivedBlocks):
        """Resample the parent's table counts, and draw the variables for :meth:`seat_contexts`."""
        config = self.sampling
        rng = self._random(1, shard)
        words, counts, *samples = received.joined("words")
        # Every token has one successor, so a word is a context as often as it is a dish.
        tables = counts.copy()
        customers = counts.copy()
        requesters = []
        for sender, (reported_words, context_shared, dish_shared) in received.each(
            "report"
        ):
            indices = np.searchsorted(words, reported_words)
            tables[indices] -= context_shared
            customers[indices] -= dish_shared
            requesters.append((sender, indices))

        scale = self._random(0, 0).gamma(
            config.root_strength / ROOT_DISCOUNT + self.root_tables
        )
        weight = ROOT_DISCOUNT * scale / (self.vocabulary + 1)
        root_tables = sample_table_counts(
            customers, np.full(len(words), weight), ROOT_DISCOUNT, rng
        )
        masses = rng.gamma(customers - ROOT_DISCOUNT * root_tables)
        masses += rng.wald(weight, 2 * weight**2, len(words))
        new_table_weights = config.discount * rng.gamma(
            config.strength / config.discount + tables
        )

        if self.number > config.burn_in:
            samples += [counts - tables, counts - customers, customers - root_tables]
        yield "words", shard, shard, pack_arrays(words, counts, *samples)
        yield _make_stats_block(
            shard,
            counts.sum(),
            len(words),
            customers.sum(),
            root_tables.sum(),
            masses.sum(),
        )
        for sender, indices in [] if self.is_last else requesters:
            yield "reply", sender, shard, pack_arrays(
                *np.float32([new_table_weights[indices], masses[indices]])
            )

    def seat_contexts(self, shard: int, received: _ReceivedBlocks, total_mass: float):
        """Resample each repeated bigram's table count, and accumulate shared seats after burn-in."""
        words, contexts, dishes, counts = received.joined("dishes")
        (sums,) = received.joined("sums")
        if len(counts):
            new_table_weights, masses = received.joined("reply")
            weights = (
                new_table_weights[contexts]
                * masses[dishes].astype(np.float64)
                / total_mass
            )
            tables = sample_table_counts(
                counts, weights, self.sampling.discount, self._random(2, shard)
            )
            sums += (counts - tables) * (self.number >= self.sampling.burn_in)
            yield from _report(
                shard, self.shards, words, contexts, dishes, counts - tables
            )
        yield "sums", shard, shard, pack_arrays(sums)

    def _random(self, stream_id: int, shard: int) -> np.random.Generator:
        return np.random.default_rng(
            [self.sampling.seed, self.number, stream_id, shard]
        )


def _lookup_counts(shard: int, received: _ReceivedBlocks):
    """Yield the counts for each queried key, with zeros for keys missing from the model."""
    empty_table = [np.zeros(0, np.uint64), np.zeros(0, np.int64)]
    pairs, counts = received.joined("pairs") or empty_table
    shared_seats = np.zeros_like(counts)
    for _, (sums,) in received.each("sums"):
        shared_seats[counts > 1] = sums
    lookup_tables = {
        "pair": [pairs, counts, shared_seats],
        "word": received.joined("words") or empty_table,
    }
    for kind, (keys, *columns) in lookup_tables.items():
        columns = [np.append(column, 0) for column in columns]
        for sender, (query_keys,) in received.each(f"{kind} query"):
            indices = find_sorted_indices(keys, query_keys)
            # A key seen once has only one possible seating, so its other columns are zero and omitted.
            repeated_indices = indices[columns[0][indices] > 1]
            seating_stats = np.ravel(
                [column[repeated_indices] for column in columns[1:]], "F"
            ).astype(np.int64)
            yield f"{kind} answer", sender, shard, pack_arrays(
                columns[0][indices], seating_stats
            )


def _read_lookup_results(
    received: _ReceivedBlocks, kind: str, num_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    counts, seating_stats = received.joined(kind)
    columns = np.zeros((num_columns, len(counts)))
    columns[:, counts > 1] = seating_stats.reshape(-1, num_columns).T
    return counts, columns


def _score_chunk(
    chunk: pa.Table, received: _ReceivedBlocks, totals: ModelTotals
) -> pa.Table:
    config = totals.sampling
    bigrams = _Bigrams.of(Texts(chunk["text"].to_pylist()))
    word_counts, samples = _read_lookup_results(
        received, "word answer", 3 * config.samples
    )
    pair_counts, (shared_seats,) = _read_lookup_results(received, "pair answer", 1)

    weights = pair_counts - config.discount * (
        pair_counts - shared_seats / config.samples
    )
    for sample_index, (context_shared, dish_shared, root_shared) in enumerate(
        np.split(samples, config.samples)
    ):
        customers = word_counts - dish_shared
        root_backoff_weight = (
            config.root_strength + ROOT_DISCOUNT * totals.root_tables[sample_index]
        )
        parent_probs = customers - ROOT_DISCOUNT * (customers - root_shared)
        parent_probs += root_backoff_weight / (totals.vocabulary + 1)
        parent_probs /= config.root_strength + totals.root_customers[sample_index]
        backoff_weights = (
            config.strength + config.discount * (word_counts - context_shared)
        ) / config.samples
        weights += backoff_weights[bigrams.contexts] * parent_probs[bigrams.dishes]

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values[bigrams.tokens], bigrams.bounds[:-1])

    unigram_log_probs = np.log10(
        (word_counts + 1) / (totals.tokens + totals.vocabulary + 1)
    )
    return pa.table(
        {
            **{name: chunk[name] for name in DOC_KEY_COLUMNS},
            "n_tokens": np.diff(bigrams.bounds),
            "n_known": sum_by_document(np.sign(word_counts)[bigrams.dishes]),
            "base_score": sum_by_document(unigram_log_probs[bigrams.dishes]),
            "score": sum_by_document(
                np.log10(weights / (config.strength + word_counts[bigrams.contexts]))
            ),
        }
    )
