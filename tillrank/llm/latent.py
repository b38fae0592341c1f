"""Latent semantic analysis of passages: TF-IDF weights and a distributed randomised SVD."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tillrank.llm.corpus import materialize_stage
from tillrank.llm.tasks import broadcast, map_texts, sum_arrays, iter_text_slices
from tillrank.llm.text import Texts, offsets, concat_ranges
from tillrank.storage import temporary_scratch

# Passage length in words. Consecutive passages overlap by half.
PASSAGE_WORDS = 48
# Number of hash buckets for term ids. The value itself is used as the padding id.
NUM_TERM_BUCKETS = 1 << 20

_STRIDE = PASSAGE_WORDS // 2
_PASSAGE_BATCH_SIZE = 512
_ROW_BLOCK_BATCH_SIZE = 32
_ROWS_IN_CACHE = 512
_NUM_COMMON_TERMS = 64
_OVERSAMPLING = 16


class Passages(NamedTuple):
    """Normalised word hashes for a batch of texts, split into overlapping passages."""

    words: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Passages":
        folded = texts.folded()
        words = folded.words()
        passage_counts = np.maximum((words.counts - 1) // _STRIDE, words.counts > 0)
        text_indices = np.repeat(np.arange(len(texts)), passage_counts)
        text_starts = words.bounds[text_indices]
        text_ends = words.bounds[text_indices + 1]
        # Shift the last passage of each text back so that it is full length where possible.
        ends = np.minimum(
            text_starts + _STRIDE * concat_ranges(0, passage_counts) + PASSAGE_WORDS,
            text_ends,
        )
        starts = np.maximum(ends - PASSAGE_WORDS, text_starts)
        return cls(folded.word_hashes(words), words.bounds, text_indices, starts, ends)

    def holding(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the last passage containing each position in ``words``."""
        return np.searchsorted(self.starts, positions, "right") - 1

    def term_rows(
        self, batch_size: int = _PASSAGE_BATCH_SIZE
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each batch's slice and distinct term ids per passage, padded with ``NUM_TERM_BUCKETS``."""
        term_ids = np.append(to_term_ids(self.words), np.int32(NUM_TERM_BUCKETS))
        for start in range(0, len(self.starts), batch_size):
            batch_slice = slice(start, start + batch_size)
            positions = self.starts[batch_slice, None] + np.arange(PASSAGE_WORDS)
            rows = np.sort(
                term_ids.take(
                    np.where(positions < self.ends[batch_slice, None], positions, -1)
                )
            )
            rows[:, 1:][rows[:, 1:] == rows[:, :-1]] = NUM_TERM_BUCKETS
            yield batch_slice, rows


@dataclass(frozen=True)
class TermSpace:
    """L2-normalised TF-IDF vectors with binary term frequencies, restricted to a vocabulary.

    Attributes:
        idf: The IDF weight of each term. Out-of-vocabulary terms still contribute to the norm.
        columns: The vocabulary index of each term, or ``size`` for out-of-vocabulary terms.
    """

    idf: np.ndarray
    columns: np.ndarray
    size: int

    @classmethod
    def over(cls, word_hashes: np.ndarray, idf: np.ndarray) -> "TermSpace":
        vocabulary = np.unique(to_term_ids(word_hashes))
        columns = np.full(NUM_TERM_BUCKETS + 1, len(vocabulary), np.int32)
        columns[vocabulary] = np.arange(len(vocabulary))
        return cls(idf, columns, len(vocabulary))

    def column_idf(self) -> np.ndarray:
        """Return the IDF weight of each vocabulary term."""
        return self.idf[self.columns < self.size]

    def cells(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage index and column index of each in-vocabulary term."""
        columns = self.columns.take(rows)
        in_vocabulary = np.flatnonzero(columns < self.size)
        return in_vocabulary // PASSAGE_WORDS, columns.take(in_vocabulary)

    def totals(self, rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Sum the rows of a vocabulary-indexed matrix over the terms of each passage."""
        row_indices, columns = self.cells(rows)
        return _sum_row_groups(
            matrix, columns, np.bincount(row_indices, minlength=len(rows))
        )

    def norms(self, rows: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage vector before normalisation."""
        return np.linalg.norm(self.idf.take(rows), axis=1)

    def vectors(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the column indices and values of the sparse passage vectors."""
        weights = self.idf[rows]
        return self.columns[rows], weights / np.linalg.norm(
            weights, axis=1, keepdims=True
        )

    def project(self, rows: np.ndarray, basis: np.ndarray) -> np.ndarray:
        """Project passages onto ``basis``, which has one row per vocabulary term and a final zero row."""
        columns, values = self.vectors(rows)
        projections = [
            values[start : start + 32, None]
            @ basis.take(columns[start : start + 32], axis=0)
            for start in range(0, len(rows), 32)
        ]
        return np.concatenate(projections)[:, 0]


class _RowBlock(NamedTuple):
    """A row block of the passage matrix. Each nonzero entry is the term IDF times the passage scale.

    Attributes:
        common: Column indices of the terms frequent enough that a dense product is faster.
        flags: Binary indicators of which common terms occur in each passage.
        counts: The number of remaining terms in each passage.
        columns: Column indices of the remaining terms, concatenated in passage order.
    """

    common: np.ndarray
    flags: np.ndarray
    counts: np.ndarray
    columns: np.ndarray
    scales: np.ndarray

    def gram(self, matrix: np.ndarray) -> np.ndarray:
        """Compute ``S.T @ S @ matrix``, where S is this block without IDF weighting."""
        projections = self._images(matrix, self.scales**2)
        order = self.columns.argsort(kind="stable")
        row_indices = np.repeat(np.arange(len(projections)), self.counts).take(order)
        product = _sum_row_groups(
            projections, row_indices, np.bincount(self.columns, minlength=len(matrix))
        )
        product[self.common] = self.flags.T @ projections
        return product

    def reduced_gram(self, matrix: np.ndarray) -> np.ndarray:
        """Compute ``matrix.T @ gram(matrix)`` without projecting back to term space."""
        projections = self._images(matrix, self.scales)
        return projections.T @ projections

    def _images(self, matrix: np.ndarray, scales: np.ndarray) -> np.ndarray:
        projections = _sum_row_groups(matrix, self.columns, self.counts)
        for start in range(0, len(projections), _ROWS_IN_CACHE):
            batch_slice = slice(start, start + _ROWS_IN_CACHE)
            projections[batch_slice] += self.flags[batch_slice] @ matrix[self.common]
            projections[batch_slice] *= scales[batch_slice, None]
        return projections


def to_term_ids(word_hashes: np.ndarray) -> np.ndarray:
    return (word_hashes & np.uint64(NUM_TERM_BUCKETS - 1)).astype(np.int32)


def compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's IDF over the passages of a binary ``text`` column, and the passage count."""

    def count_terms(batches):
        counts = np.zeros(NUM_TERM_BUCKETS + 1, np.int64)
        num_passages = 0
        for text_batch, _ in iter_text_slices(batches):
            for _, rows in Passages.of(text_batch).term_rows():
                np.add.at(counts, rows.ravel(), 1)
                num_passages += len(rows)
        # Reuse the padding slot to return the passage count.
        counts[NUM_TERM_BUCKETS] = num_passages
        yield counts

    counts = sum_arrays(texts, count_terms, (NUM_TERM_BUCKETS + 1,))
    idf = np.log((counts[NUM_TERM_BUCKETS] + 2) / (counts + 1)).astype(np.float32)
    idf[NUM_TERM_BUCKETS] = 0
    return idf, int(counts[NUM_TERM_BUCKETS])


def randomised_svd(
    texts: DataFrame, space: TermSpace, rank: int, power_steps: int = 2, seed: int = 0
) -> np.ndarray:
    """Compute the top right singular vectors of the passage matrix A, as a basis for ``project``.

    Uses subspace iteration (Halko et al., 2011) over all passages. The texts are read once to
    materialise A as a sparse table. In each pass, every task computes its rows' contribution to
    ``A.T @ A @ Q``, so the collected matrices have at most one row per vocabulary term.

    Args:
        texts: DataFrame with a binary ``text`` column and a ``weight`` for each text's passages.
    """
    subspace_dim = min(rank + _OVERSAMPLING, space.size)
    idf = space.column_idf()[:, None]
    common_columns = np.argsort(idf[:, 0], kind="stable")[:_NUM_COMMON_TERMS]
    subspace, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((space.size, subspace_dim))
    )
    with temporary_scratch(texts.sparkSession):
        blocks = _materialize_row_blocks(texts, space, common_columns)
        for _ in range(power_steps):
            product = _sum_block_products(
                blocks, common_columns, _RowBlock.gram, idf * subspace, subspace.shape
            )
            subspace, _ = np.linalg.qr(idf * product)
        reduced_gram = _sum_block_products(
            blocks,
            common_columns,
            _RowBlock.reduced_gram,
            idf * subspace,
            (subspace_dim, subspace_dim),
        )
    _, eigenvectors = np.linalg.eigh(reduced_gram)
    basis = subspace @ eigenvectors[:, ::-1][:, :rank]
    return np.pad(basis.astype(np.float32, order="C"), ((0, 1), (0, 0)))


def _materialize_row_blocks(
    texts: DataFrame, space: TermSpace, common_columns: np.ndarray
) -> DataFrame:
    """Materialise the passage matrix as a table with one serialised :class:`_RowBlock` per row."""
    broadcast_space = broadcast(texts.sparkSession, space)

    def encode_blocks(text_batch, table):
        term_space = broadcast_space.value
        passages = Passages.of(text_batch)
        sqrt_weights = np.sqrt(table["weight"].to_numpy())[passages.owners]
        column_to_flag = np.full(term_space.size, _NUM_COMMON_TERMS)
        column_to_flag[common_columns] = np.arange(len(common_columns))
        for batch_slice, rows in passages.term_rows():
            row_indices, columns = term_space.cells(rows)
            flag_indices = column_to_flag.take(columns)
            flags = np.zeros((len(rows), _NUM_COMMON_TERMS + 1), bool)
            flags[row_indices, flag_indices] = True
            rare_indices = np.flatnonzero(flag_indices == _NUM_COMMON_TERMS)
            fields = {
                "flags": np.packbits(flags[:, :-1], axis=1),
                "counts": np.bincount(
                    row_indices[rare_indices], minlength=len(rows)
                ).astype(np.uint8),
                "columns": columns[rare_indices].astype(
                    np.min_scalar_type(term_space.size)
                ),
                "scales": (sqrt_weights[batch_slice] / term_space.norms(rows)).astype(
                    np.float32
                ),
            }
            yield {name: [values.tobytes()] for name, values in fields.items()}

    schema = "flags binary, counts binary, columns binary, scales binary"
    blocks = materialize_stage(map_texts(texts, encode_blocks, schema), "strips")
    broadcast_space.destroy()
    return blocks


def _sum_block_products(
    blocks: DataFrame,
    common_columns: np.ndarray,
    product_fn: Callable[[_RowBlock, np.ndarray], np.ndarray],
    matrix: np.ndarray,
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum ``product_fn(block, matrix)`` over all materialised row blocks."""
    broadcast_matrix = broadcast(
        blocks.sparkSession, matrix.astype(np.float32, order="C")
    )
    dtypes = np.uint8, np.uint8, np.min_scalar_type(len(matrix)), np.float32

    def multiply_blocks(batches):
        for batch in batches:
            for start in range(0, len(batch), _ROW_BLOCK_BATCH_SIZE):
                packed_flags, *other_fields = (
                    np.frombuffer(b"".join(column.to_pylist()), dtype)
                    for column, dtype in zip(
                        batch.slice(start, _ROW_BLOCK_BATCH_SIZE).columns, dtypes
                    )
                )
                flags = np.unpackbits(packed_flags).reshape(-1, _NUM_COMMON_TERMS)[
                    :, : len(common_columns)
                ]
                yield product_fn(
                    _RowBlock(common_columns, flags.astype(np.float32), *other_fields),
                    broadcast_matrix.value,
                )

    total = sum_arrays(blocks, multiply_blocks, shape)
    broadcast_matrix.destroy()
    return total


def _sum_row_groups(
    matrix: np.ndarray, row_indices: np.ndarray, group_sizes: np.ndarray
) -> np.ndarray:
    """Sum ``matrix[row_indices]`` in consecutive groups of the given sizes.

    Groups of equal size are summed in batches, which is several times faster than ``reduceat``.
    """
    sums = np.zeros((len(group_sizes), matrix.shape[1]), matrix.dtype)
    group_starts = offsets(group_sizes)
    for size in np.unique(group_sizes[group_sizes > 0]).tolist():
        groups = np.flatnonzero(group_sizes == size)
        step = max(1, _ROWS_IN_CACHE // size)
        group_rows = row_indices[group_starts[groups] + np.arange(size)[:, None]]
        for start in range(0, len(groups), step):
            sums[groups[start : start + step]] = matrix.take(
                group_rows[:, start : start + step], axis=0
            ).sum(0)
    return sums
