"""Deduplicate repeated runs of lines using a suffix array over line ids.

A repeated run is covered by its *cores*: minimal sub-runs that meet the length thresholds, but would
not if their first or last line were dropped. A qualifying two-line run is always a core, so that
blank lines between the two are covered too. In the suffix array, all occurrences of a core form one
interval whose longest common prefix (LCP) is at least the core's depth (its line count). Keeping
only the first occurrence in each interval therefore deduplicates every maximal repeated run.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillrank.llm.corpus import (
    DOC_KEY_COLUMNS,
    with_document_key,
    bind_once,
    row_text,
    materialize_stage,
    join_findings,
    merge_result_columns,
)
from tillrank.operators.joins import lookup_join
from tillrank.operators.ordered import with_running_aggregates

_WHITESPACE_CHARS = " \t\x0b\x0c\r"
# Rank of the empty suffix, which sorts before all others.
_END_SENTINEL = -1
_RUN_STATE_SCHEMA = (
    "struct<depth: int, chars: long, cores: array<struct<depth: int, last_line: int>>>"
)


def remove_repeated_line_runs(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 50, seed_lines: int = 1
) -> DataFrame:
    """Remove runs of lines that also start earlier in the corpus or in the same document.

    Lines are trimmed of surrounding whitespace and compared by 64-bit hash. Blank lines don't
    break a run and are removed with the run that contains them. The first occurrence of a line is
    always kept. Null text stays null, and a text with all its lines removed becomes empty.

    Args:
        min_lines, min_chars: Minimum size of a run to remove. A line may be a whole paragraph,
            so one is enough; ``min_chars`` excludes short runs that repeat by chance.
        seed_lines: Number of lines compared in the initial sort. Doesn't affect the result.

    Replaces ``text`` and adds:
        n_removed_lines: The number of removed lines.
        n_runs, removed_runs: The count and zero-based, half-open line ranges of maximal removed runs.
    """
    keyed_docs = with_document_key(docs)
    segments = _find_duplicate_segments(keyed_docs, max(1, min_lines), min_chars)

    # Identical segments have identical suffixes, so only the first occurrence needs ranking.
    distinct_segments = (
        segments.groupBy("ids")
        .agg(F.min(F.struct(*DOC_KEY_COLUMNS, "runs")).alias("first"))
        .select("ids", "first.*")
    )
    rank_tables = _rank_suffixes(distinct_segments, seed_lines)
    first_occurrences = _find_first_occurrences(
        _with_lcp_lengths(rank_tables, seed_lines)
    )

    duplicates = (
        segments.select(*DOC_KEY_COLUMNS, F.inline("runs"))
        .select(*DOC_KEY_COLUMNS, "line", F.inline("cores"))
        .join(first_occurrences, [*DOC_KEY_COLUMNS, "line", "depth"], "left_anti")
        .select(
            *DOC_KEY_COLUMNS, F.explode(F.sequence("line", "last_line")).alias("line")
        )
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_set("line")).alias("deleted"))
    )
    removed_lines = F.coalesce("deleted", F.array().cast("array<int>"))
    return merge_result_columns(
        join_findings(keyed_docs, materialize_stage(duplicates, "copies")),
        _remove_lines(removed_lines),
    )


def _find_duplicate_segments(
    keyed_docs: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Find contiguous segments of non-unique lines. Every repeated run lies within one segment.

    ``ids`` holds the line hashes, and ``runs`` holds each line number and the ``cores`` starting there.
    """
    lines = (
        keyed_docs.select(
            *DOC_KEY_COLUMNS,
            F.posexplode(F.split(row_text(), "\n")).alias("line", "text"),
        )
        .withColumn("text", F.btrim("text", F.lit(_WHITESPACE_CHARS)))
        .filter("text != ''")
        .select(
            *DOC_KEY_COLUMNS,
            "line",
            F.xxhash64("text").alias("id"),
            F.length("text").alias("chars"),
        )
    )
    lines = materialize_stage(lines, "lines")
    repeated_ids = materialize_stage(
        lines.groupBy("id").count().filter("count > 1").select("id"), "repeated-lines"
    )

    doc_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("line")
    segments = (
        lookup_join(
            lines, repeated_ids.withColumn("repeated", F.lit(True)), "id", "left"
        )
        .dropDuplicates([*DOC_KEY_COLUMNS, "line"])
        .withColumn("segment", F.count_if(F.isnull("repeated")).over(doc_window))
        .filter("repeated")
        .groupBy(*DOC_KEY_COLUMNS, "segment")
        .agg(
            F.sort_array(F.collect_list(F.struct("line", "id", "chars"))).alias("lines")
        )
        .filter(F.size("lines") >= min_lines)
    )

    def meets_thresholds(depth: Column, chars: Column) -> Column:
        return (depth >= min_lines) & (chars >= min_chars)

    def find_cores(first: Column, index: Column) -> Column:
        def extend_run(run: Column, last: Column) -> Column:
            depth = run.depth + 1
            chars = run.chars + last.chars
            is_reducible = (depth > 2) & meets_thresholds(
                run.depth, F.least(run.chars, chars - first.chars)
            )
            core = F.struct(depth.alias("depth"), last.line.alias("last_line"))
            cores = F.when(
                meets_thresholds(depth, chars) & ~is_reducible,
                F.array_append(run.cores, core),
            )
            return F.struct(depth, chars, cores.otherwise(run.cores)).cast(
                _RUN_STATE_SCHEMA
            )

        lookahead = F.slice("lines", index + 1, max(2, min_lines, min_chars))
        run = F.aggregate(
            lookahead,
            F.struct(F.lit(0), F.lit(0), F.array()).cast(_RUN_STATE_SCHEMA),
            extend_run,
        )
        return F.struct(first.line.alias("line"), run.cores.alias("cores"))

    runs = F.transform("lines", find_cores).alias("runs")
    return materialize_stage(
        segments.select(*DOC_KEY_COLUMNS, F.col("lines.id").alias("ids"), runs),
        "segments",
    )


def _rank_suffixes(segments: DataFrame, depth: int) -> list[DataFrame]:
    """Rank segment suffixes by prefix doubling until no tied suffix has a core longer than its prefix.

    Further rounds would not change any core's interval, so the length of a repeat doesn't matter.

    Returns:
        One table per depth, mapping each distinct ``prefix`` to an order-preserving rank (``name``).
        A prefix is ``depth`` line ids in the first table, and the ranks of its two halves after that.
        The last table is the suffix array, with ties grouped in one row under their ``first`` position.
    """

    def build_suffix(run: Column, index: Column) -> Column:
        return F.struct(
            run.line.alias("line"),
            run.cores.depth.alias("depths"),
            (F.size("ids") - index).alias("length"),
            F.slice("ids", index + 1, depth).alias("prefix"),
        )

    suffixes = segments.select(
        *DOC_KEY_COLUMNS, F.inline(F.transform("runs", build_suffix))
    )
    rank_tables = []
    while True:
        suffixes = materialize_stage(suffixes, "suffixes")
        ranks = (
            suffixes.groupBy("prefix")
            .agg(
                F.min(F.struct(*DOC_KEY_COLUMNS, "line")).alias("first"),
                F.min("depths").alias("depths"),
                ((F.count("*") > 1) & (F.max(F.array_max("depths")) > depth)).alias(
                    "tied"
                ),
            )
            .repartitionByRange("prefix")
            .sortWithinPartitions("prefix")
            .withColumn("name", F.monotonically_increasing_id())
        )
        rank_tables.append(materialize_stage(ranks, "prefix-names"))
        if not rank_tables[-1].agg(F.bool_or("tied")).first()[0]:
            return rank_tables

        next_rank = F.lead("name", depth).over(
            Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("line")
        )
        rank_pair = F.array(
            "name", F.when(F.col("length") > depth, next_rank).otherwise(_END_SENTINEL)
        )
        ranked_suffixes = lookup_join(
            suffixes, rank_tables[-1].select("prefix", "name"), "prefix"
        )
        suffixes, depth = (
            ranked_suffixes.withColumn("prefix", rank_pair).drop("name"),
            2 * depth,
        )


def _with_lcp_lengths(rank_tables: list[DataFrame], seed_lines: int) -> DataFrame:
    """Return the suffix array with ``common``, each row's LCP length in lines with the previous row.

    Two distinct prefixes either differ in their first halves, or match there and differ in the
    second. Following that half down the rank tables leaves two short lists of line ids to compare.
    """

    def join_prefixes(pairs: DataFrame, ranks: DataFrame) -> DataFrame:
        for side in ("own", "other"):
            prefixes = ranks.select("name", "prefix").toDF(side, f"{side}_prefix")
            pairs = pairs.join(prefixes, side, "left")
        return pairs

    own_prefix = F.col("own_prefix")
    other_prefix = F.col("other_prefix")
    previous_row_agg = {"before": (F.max, F.struct("name", "prefix"))}
    pairs = _accumulate_in_suffix_order(
        rank_tables[-1], [], previous_row_agg, include_current=False
    ).select(
        "name",
        "first",
        "depths",
        F.lit(0).alias("common"),
        F.col("prefix").alias("own_prefix"),
        F.col("before.prefix").alias("other_prefix"),
    )
    pairs = pairs.filter(F.size("depths") > 0)
    for level in reversed(range(len(rank_tables) - 1)):
        half = F.when(own_prefix[0] == other_prefix[0], 1).otherwise(0)
        # Give resolved pairs a unique, non-matching join key to avoid skew.
        join_keys = [
            F.when(prefix[half] != _END_SENTINEL, prefix[half]).otherwise(
                _END_SENTINEL - F.col("name")
            )
            for prefix in (own_prefix, other_prefix)
        ]
        lcp_length = F.col("common") + half * (seed_lines << level)
        pairs = pairs.withColumns(
            {"common": lcp_length, "own": join_keys[0], "other": join_keys[1]}
        )
        pairs = join_prefixes(
            pairs.drop("own_prefix", "other_prefix"), rank_tables[level]
        )
    first_mismatch = F.array_position(
        F.zip_with(own_prefix, other_prefix, lambda a, b: a.eqNullSafe(b)), False
    )
    lcp_length = F.col("common") + F.coalesce(first_mismatch - 1, F.lit(0))
    return materialize_stage(
        pairs.select("name", "first", "depths", lcp_length.alias("common")),
        "suffix-array",
    )


def _find_first_occurrences(suffix_array: DataFrame) -> DataFrame:
    """Return the earliest position and ``depth`` of each interval of suffixes that share a core."""
    cores = suffix_array.withColumn("depth", F.explode("depths")).drop("depths")
    interval_start = F.when(F.col("common") < F.col("depth"), F.col("name"))
    return (
        _accumulate_in_suffix_order(
            cores, ["depth"], {"interval": (F.max, interval_start)}
        )
        .groupBy("depth", "interval")
        .agg(F.min("first").alias("first"))
        .select("first.*", "depth")
    )


def _accumulate_in_suffix_order(
    df: DataFrame, partition_by: list[str], aggregates: dict, **options
) -> DataFrame:
    # Ranks come from monotonically_increasing_id, so their upper bits hold the range partition id.
    return with_running_aggregates(
        df,
        partition_by,
        F.col("name"),
        aggregates,
        block=F.shiftright("name", 33),
        **options,
    )


def _remove_lines(removed_lines: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_lines
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    run_starts = F.filter(
        removed_lines, lambda line, i: ~F.get(removed_lines, i - 1).eqNullSafe(line - 1)
    )
    run_ends = F.filter(
        removed_lines, lambda line, i: ~F.get(removed_lines, i + 1).eqNullSafe(line + 1)
    )
    runs = F.zip_with(
        run_starts,
        run_ends,
        lambda a, b: F.struct(a.alias("start"), (b + 1).alias("end")),
    )
    text = F.when(
        F.size(removed_lines) > 0,
        bind_once(F.split("row.text", "\n"), join_remaining_lines),
    )
    return F.struct(
        text.otherwise(F.col("row.text")).alias("text"),
        F.size(removed_lines).cast("long").alias("n_removed_lines"),
        F.size(run_starts).cast("long").alias("n_runs"),
        runs.alias("removed_runs"),
    )
