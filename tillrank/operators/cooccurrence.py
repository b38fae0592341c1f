"""Exact top-k product co-occurrence counts for baskets of any size.

A basket of n products has about n * n / 2 pairs, so only short baskets are exploded to one row per
pair. For long baskets, the upper triangle of the co-occurrence matrix is split into tiles. Each
basket emits its row and column product indices for each tile. The tile's task counts their pairs in
a fixed-size array and emits only the top k of each row and column.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillrank.functions.ranks import integer_divide
from tillrank.operators.joins import lookup_join
from tillrank.operators.ordered import with_global_running_aggregates, top_k
from tillrank.session import estimate_num_partitions
from tillrank.storage import materialize

PAIR_COLUMNS = ["name", "companion"]

_TILE_BITS = 10
_TILE = 1 << _TILE_BITS


def top_companions(
    baskets: DataFrame, k: int | None, min_baskets: int = 2, short_basket: int = 64
) -> DataFrame:
    """Return the top ``k`` companions per ``name``, by shared ``baskets``, then by ``companion``.

    Args:
        baskets: The result of :func:`tillrank.operators.baskets.build_basket_itemsets`.
        k: If None, return all companions, without a ``companion_rank``.
        min_baskets: Minimum number of baskets in which a pair must co-occur.
        short_basket: Maximum size of a basket that is exploded into pairs. Affects speed only.
    """
    basket_size = F.array_size("names")
    pairs = materialize(
        _count_pairs(baskets.filter(basket_size.between(2, short_basket))), "pairs"
    )
    frequent_pairs = pairs.filter(F.col("baskets") >= min_baskets)
    counts = frequent_pairs.union(frequent_pairs.select("companion", "name", "baskets"))

    long_baskets = baskets.filter(basket_size > short_basket)
    basket_items = long_baskets.select("basket_id", F.explode("names").alias("name"))
    if not basket_items.isEmpty():
        # A pair pruned in its tile may remain here with a partial count, but still misses the top k.
        top_pairs, num_top_pairs = _top_long_basket_companions(
            basket_items, pairs, k, min_baskets
        )
        num_partitions = estimate_num_partitions(
            baskets.sparkSession, 2 * frequent_pairs.count() + num_top_pairs
        )
        counts = (
            _rank_companions(counts, k)
            .drop("companion_rank")
            .union(top_pairs)
            .repartition(num_partitions, *PAIR_COLUMNS)
        )
        counts = counts.groupBy(*PAIR_COLUMNS).agg(F.max("baskets").alias("baskets"))
    return _rank_companions(counts, k)


def _rank_companions(counts: DataFrame, k: int | None) -> DataFrame:
    if k is None:
        return counts
    return top_k(
        counts, ["name"], [F.desc("baskets"), "companion"], k, "companion_rank"
    )


def _count_pairs(short_baskets: DataFrame) -> DataFrame:
    """Count baskets per unordered product pair, with the two names in ascending order."""
    basket_size = F.array_size("names").cast("long")
    num_ordered_pairs = (
        short_baskets.agg(F.sum(basket_size * (basket_size - 1))).first()[0] or 0
    )
    num_partitions = estimate_num_partitions(
        short_baskets.sparkSession, num_ordered_pairs // 2
    )
    repartitioned = short_baskets.repartition(num_partitions, "basket_id")
    exploded = repartitioned.select(
        "names", F.posexplode("names").alias("position", "name")
    )
    later_names = F.slice("names", F.col("position") + 2, F.array_size("names"))
    pairs = exploded.withColumn("companion", F.explode(later_names))
    return pairs.groupBy(*PAIR_COLUMNS).agg(F.count("*").alias("baskets"))


def _top_long_basket_companions(
    basket_items: DataFrame, pairs: DataFrame, k: int | None, min_baskets: int
) -> tuple[DataFrame, int]:
    """Return the top pairs of long-basket products, counted over all baskets, and the row count."""
    names = basket_items.select("name").distinct()
    products = with_global_running_aggregates(
        names, ["name"], {"number": (F.sum, F.lit(1))}
    )
    products = materialize(products.select("name", "number"), "products")
    num_partitions = estimate_num_partitions(basket_items.sparkSession, pairs.count())
    num_bands = max(products.count() // _TILE + 1, math.isqrt(4 * num_partitions))

    def remap_pair_keys(df: DataFrame, *mapping_cols: str) -> DataFrame:
        for pair_col in PAIR_COLUMNS:
            df = lookup_join(
                df, products.select(*mapping_cols).toDF(pair_col, "new"), pair_col
            )
            df = df.withColumn(pair_col, F.col("new")).drop("new")
        return df.select(*PAIR_COLUMNS, "baskets")

    # Products are assigned to bands round-robin, which preserves name order within each band.
    index_in_band = integer_divide(F.col("number"), num_bands).cast("short")
    basket_bands = (
        lookup_join(basket_items, products, "name")
        .groupBy("basket_id", (F.col("number") % num_bands).alias("band"))
        .agg(F.collect_list(index_in_band).alias("places"))
        .groupBy("basket_id")
        .agg(F.sort_array(F.collect_list(F.struct("band", "places"))).alias("parts"))
        .select("parts", F.posexplode("parts").alias("position", "rows"))
    )
    long_basket_entries = basket_bands.select(
        "rows",
        F.explode(F.slice("parts", F.col("position") + 1, num_bands)).alias("columns"),
        F.lit(1).alias("baskets"),
    )
    pair_coords = [
        F.struct(
            (F.col(pair_col) % num_bands).alias("band"),
            F.array(integer_divide(F.col(pair_col), num_bands).cast("short")).alias(
                "places"
            ),
        )
        for pair_col in PAIR_COLUMNS
    ]
    short_basket_entries = remap_pair_keys(pairs, "name", "number").select(
        F.least(*pair_coords), F.greatest(*pair_coords), "baskets"
    )
    tile = F.col("rows.band") * num_bands + F.col("columns.band")
    tile_counter = _make_tile_counter(num_bands, _TILE if k is None else k, min_baskets)
    tile_top_pairs = (
        long_basket_entries.union(short_basket_entries)
        .select(tile, "rows.places", "columns.places", "baskets")
        .toDF("tile", "rows", "columns", "baskets")
        # The rows are few but compute-heavy. An explicit partition count prevents AQE coalescing.
        .repartition(num_partitions, "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(tile_counter, "name long, companion long, baskets long")
    )
    top_pairs = materialize(_rank_companions(tile_top_pairs, k), "winners")
    return remap_pair_keys(top_pairs, "number", "name"), top_pairs.count()


def _make_tile_counter(num_bands: int, k: int, min_baskets: int):
    """Build the ``mapInArrow`` function as a closure, so executors don't need this package."""

    def iter_cell_increments(entries: pa.RecordBatch, on_diagonal: bool):
        """Yield cell indices and their count increments in chunks of about a million."""
        rows = entries["rows"]
        columns = entries["columns"]
        entry_indices = np.repeat(np.arange(len(rows)), rows.value_lengths())
        widths = columns.value_lengths().to_numpy()[entry_indices]
        col_offsets = columns.offsets.to_numpy()[entry_indices]
        col_values = columns.values.to_numpy()
        row_starts = rows.flatten().to_numpy().astype(np.int64) << _TILE_BITS
        chunk_bounds = np.flatnonzero(np.diff(widths.cumsum() // _TILE**2)) + 1
        for chunk in np.split(np.arange(len(entry_indices)), chunk_bounds):
            pair_rows = np.repeat(chunk, widths[chunk])
            shift = col_offsets[chunk] - widths[chunk].cumsum() + widths[chunk]
            col_indices = col_values[
                np.arange(len(pair_rows)) + np.repeat(shift, widths[chunk])
            ]
            upper_triangle = (
                row_starts[pair_rows] >> _TILE_BITS < col_indices
                if on_diagonal
                else slice(None)
            )
            yield (row_starts[pair_rows] + col_indices)[upper_triangle], entries[
                "baskets"
            ].to_numpy()[entry_indices[pair_rows[upper_triangle]]]

    def emit_top_pairs(tile: int, cells: np.ndarray, counts: np.ndarray):
        cells = cells[counts >= min_baskets]
        counts = counts[counts >= min_baskets]
        pair_coords = list(
            zip(np.divmod(cells, _TILE), divmod(tile, num_bands), strict=True)
        )
        for (items, item_band), (companions, companion_band) in (
            pair_coords,
            pair_coords[::-1],
        ):
            order = np.argsort((items << 52) - (counts << _TILE_BITS) + companions)
            top_indices = order[
                items[order] != np.append(np.full(k, -1), items[order])[: len(order)]
            ]
            columns = (
                items[top_indices] * num_bands + item_band,
                companions[top_indices] * num_bands + companion_band,
                counts[top_indices],
            )
            yield pa.record_batch(list(columns), [*PAIR_COLUMNS, "baskets"])

    def count_tile_pairs(batches):
        counts, nonzero_cells, current_tile = np.zeros(_TILE**2, np.int64), [], None

        def flush_tile():
            cells = np.concatenate(nonzero_cells)
            yield from emit_top_pairs(current_tile, cells, counts[cells])
            counts[cells] = 0
            nonzero_cells.clear()

        for batch in batches:
            tiles, starts = np.unique(batch["tile"].to_numpy(), return_index=True)
            for tile, start, stop in zip(
                tiles, starts, [*starts[1:], len(batch)], strict=True
            ):
                if nonzero_cells and tile != current_tile:
                    yield from flush_tile()
                current_tile = tile
                for cells, increments in iter_cell_increments(
                    batch[start:stop], tile // num_bands == tile % num_bands
                ):
                    new_cells = np.sort(cells[counts[cells] == 0])
                    nonzero_cells.append(new_cells[np.diff(new_cells, prepend=-1) > 0])
                    np.add.at(counts, cells, increments)
        if nonzero_cells:
            yield from flush_tile()

    return count_tile_pairs
