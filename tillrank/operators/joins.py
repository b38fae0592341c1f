"""Join strategies for skewed keys."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillrank.session import get_shuffle_partitions
from tillrank.storage import materialize

# Keys with at least this fraction of the rows are hot, so there are at most 200. Milder skew is
# left to Spark's adaptive query execution.
HOT_KEY_FRACTION = 0.005

# Maximum number of Bloom filter words per broadcast: 32 MB, enough for four million keys.
FILTER_WORDS = 1 << 21

# A subset compresses worse than the full table, so target this fraction of the broadcast threshold.
_BROADCAST_FILL_RATIO = 0.9

# Counts are bucketed on a log scale with this many levels per doubling, so under 4,096 in total.
_LEVELS_PER_DOUBLING = 64


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    *,
    costly_rows: bool = False
) -> DataFrame:
    """Join a possibly skewed ``df`` to a materialized lookup ``table`` with few rows per key.

    The table is broadcast if its files are within ``spark.sql.autoBroadcastJoinThreshold``.
    Otherwise, an extra pass over ``df`` finds the hot keys. Their rows are salted across all
    shuffle partitions, and the table's rows for those keys are replicated for every salt value.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        costly_rows: Whether it is cheaper to materialize ``df`` than to recompute it.
    """
    if fits_broadcast(table):
        return df.join(F.broadcast(table), key, how)

    if costly_rows:
        df = materialize(df, "rows")
    hot_key_hashes = (
        df.select(F.hash(key).alias("key"))
        .freqItems(["key"], HOT_KEY_FRACTION)
        .first()[0]
    )
    is_hot = F.hash(key).isin(hot_key_hashes)
    num_salts = 4 * get_shuffle_partitions(df.sparkSession)
    # Unlike a random salt, this is deterministic across task retries.
    salt = F.pmod(F.hash(F.spark_partition_id(), *df.columns), F.lit(num_salts))
    salt_values = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    return (
        df.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
        .join(table.withColumn("_salt", F.explode(salt_values)), [key, "_salt"], how)
        .drop("_salt")
    )


def partial_broadcast_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    counts: DataFrame,
    *,
    costly_counts: bool = False
) -> DataFrame:
    """Perform an inner :func:`lookup_join` for a ``df`` with far more rows than distinct keys.

    If the table is too large to broadcast, broadcast its rows for the most frequent keys, up to the
    threshold. Only the rows of ``df`` with other keys are shuffled, and none of those keys is hot.

    Args:
        df: May be read twice, so it must be deterministic.
        counts: The row ``count`` for each ``key`` in ``df``. Does not affect the result.
        costly_counts: Whether it is cheaper to materialize ``counts`` than to recompute it.
    """
    if fits_broadcast(table):
        return lookup_join(df, table, key)

    hot_table = _materialize_hot_keys(
        table, key, materialize(counts, "counts") if costly_counts else counts
    )
    if hot_table is None:
        return lookup_join(df, hint_hash_join(table), key)
    cold_df, cold_table = (
        lookup_join(side, hot_table, key, "left_anti") for side in (df, table)
    )
    return lookup_join(df, hot_table, key).unionByName(
        cold_df.join(hint_hash_join(cold_table), key)
    )


def _materialize_hot_keys(
    table: DataFrame, key: str, counts: DataFrame
) -> DataFrame | None:
    """Materialize as much of ``table`` as can be broadcast, in descending order of ``counts``.

    Return ``None`` if the hot keys might not all fit.
    """
    tie_break = F.pmod(F.xxhash64(key), F.lit(1024)) / 1024
    count_level = F.floor(F.log2(F.col("count") + tie_break) * _LEVELS_PER_DOUBLING)
    keys_per_level = dict(
        sorted(counts.groupBy(count_level).count().collect(), reverse=True)
    )
    cumulative_keys = dict(
        zip(keys_per_level, accumulate(keys_per_level.values()), strict=True)
    )
    subset, max_keys = table, table.count()
    while not fits_broadcast(subset):
        fraction = (
            _BROADCAST_FILL_RATIO
            * _get_broadcast_threshold(subset)
            / max(_estimate_size_bytes(subset), 1)
        )
        max_keys = fraction * min(max_keys, subset.count())
        if max_keys < 1 / HOT_KEY_FRACTION:
            return None
        cutoff_level = max(
            (
                level
                for level, num_keys in cumulative_keys.items()
                if num_keys > max_keys
            ),
            default=-1,
        )
        top_keys = counts.filter(count_level > cutoff_level).select(key)
        subset = materialize(
            subset.join(F.broadcast(top_keys), key, "left_semi"), "busiest"
        )
    return subset


def fits_broadcast(table: DataFrame, num_parts: int = 1) -> bool:
    """Check if a materialized table's size estimate is within ``num_parts`` broadcast thresholds."""
    return _estimate_size_bytes(table) <= num_parts * _get_broadcast_threshold(table)


def _estimate_size_bytes(table: DataFrame) -> int:
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _get_broadcast_threshold(table: DataFrame) -> int:
    return table.sparkSession._jconf.autoBroadcastJoinThreshold()


def hint_hash_join(table: DataFrame) -> DataFrame:
    """Add a shuffle hash hint to a materialized table, so :func:`lookup_join` avoids sort spills.

    A hash table can't spill, so the hint is added only if each partition is within the broadcast
    threshold.
    """
    if fits_broadcast(table) or not fits_broadcast(
        table, get_shuffle_partitions(table.sparkSession)
    ):
        return table
    return table.hint("shuffle_hash")


def filter_new_keys(batch_df: DataFrame, history_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of a materialized ``batch_df`` whose ``key`` is not in ``history_df``.

    The history has one row per key and is much larger than the batch. A plain anti join would
    shuffle all of it for every batch. Instead, it is only scanned and prefiltered: by the batch's
    keys if those can be broadcast, and otherwise by a Bloom filter of them. The exact anti join
    then runs against only the remaining keys.
    """
    existing_keys = history_df.select(key)
    batch_keys = batch_df.select(key)
    if not fits_broadcast(existing_keys):
        if fits_broadcast(batch_keys):
            existing_keys = materialize(
                existing_keys.join(F.broadcast(batch_keys), key, "left_semi"), "seen"
            )
        else:
            existing_keys = _apply_bloom_filter(existing_keys, batch_keys, key)
    return lookup_join(batch_df, existing_keys, key, "left_anti")


def _apply_bloom_filter(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to rows matching ``keys``, with a false positive rate of about 1 in 10,000.

    Each key sets six bits in one 64-bit word, with about two keys per word. The words are stored as
    a table. A filter too large for one broadcast is applied in chunks, with one scan per chunk.
    """
    num_words = keys.count() // 2 + 1
    bit_positions = (
        F.shiftright(F.xxhash64(F.lit(1), key), 6 * i).bitwiseAND(63) for i in range(6)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    word_index = F.pmod(F.xxhash64(key), F.lit(num_words))
    mask = reduce(Column.bitwiseOR, bits)
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    matched_dfs = []
    for chunk_start in range(0, num_words, FILTER_WORDS):
        chunk_keys = keys.filter(
            word_index.between(chunk_start, chunk_start + FILTER_WORDS - 1)
        )
        bloom_filter = chunk_keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        matched_dfs.append(
            materialize(
                df.join(F.broadcast(bloom_filter), might_contain, "left_semi"), "seen"
            )
        )
    return reduce(DataFrame.union, matched_dfs)


def join_on_customer(tables: Sequence[DataFrame]) -> DataFrame:
    """Inner join tables with one row per customer on ``customer_id``."""
    return reduce(lambda left, right: left.join(right, "customer_id"), tables)
