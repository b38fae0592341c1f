"""Split multiline JSON array files into elements without loading whole files into memory.

The functions expect one row per line, with columns ``file``, ``value``, ``split`` and ``line``.
Together, ``split`` and ``line`` give the line's position in the file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillrank.functions.json_text import JSON_STRING_PATTERN, is_json
from tillrank.operators.joins import lookup_join
from tillrank.operators.ordered import with_running_aggregates
from tillrank.storage import materialize


def find_array_files(lines_df: DataFrame) -> DataFrame | None:
    """Return a materialized table of each ``file`` that is a single array, or None if none is.

    A file qualifies if its first line opens an array, its last line closes it, and its brackets
    balance. A JSON Lines file with malformed first and last lines could also match. To rule that
    out, a line may only start an object or array if the previous line ends in a comma, colon or
    opening bracket, as is always the case inside an array.
    """
    text = F.btrim("value", F.lit(" \t"))
    flagged_df = lines_df.filter(text != "").withColumns(
        {
            "opens": text.startswith("[") & ~is_json(text),
            "closes": text.endswith("]") & ~is_json(text),
            "unexpected": (text.startswith("{") | text.startswith("[")).cast("int")
            - (text.endswith(",") | text.endswith(":") | text.endswith("[")).cast(
                "int"
            ),
        }
    )

    def build_aggregates(order_col: str) -> list[Column]:
        return [
            F.min_by("opens", order_col).alias("opens"),
            F.max_by("closes", order_col).alias("closes"),
            F.sum("unexpected").alias("unexpected"),
        ]

    splits_df = flagged_df.groupBy("file", "split").agg(*build_aggregates("line"))
    files_df = splits_df.groupBy("file").agg(*build_aggregates("split"))
    candidates_df = files_df.filter("opens AND closes AND unexpected <= 1").select(
        "file"
    )
    candidates_df = materialize(candidates_df, "likely-arrays")
    if candidates_df.isEmpty():
        return None
    lines_by_file = lookup_join(lines_df, candidates_df, "file", "left_semi").groupBy(
        "file"
    )
    balanced_df = lines_by_file.agg(
        F.sum(_bracket_depth_delta(F.col("value"))).alias("depth")
    ).filter("depth = 0")
    return materialize(balanced_df.select("file"), "array-files")


def extract_array_elements(lines_df: DataFrame) -> DataFrame:
    """Return the JSON text of each object in the files' arrays as ``value``.

    Lines are split into fragments after every closing brace. The running bracket depth identifies
    fragments that start at the array's top level, and each is concatenated with the nested
    fragments that follow it.
    """
    fragment_pattern = F.lit(rf"(?:{JSON_STRING_PATTERN}|[^}}])*+\}}?")
    exploded = F.posexplode(F.regexp_extract_all("value", fragment_pattern, 0)).alias(
        "piece", "value"
    )
    fragments_df = materialize(
        lines_df.select("file", "split", "line", exploded).filter("value != ''"),
        "pieces",
    )

    position = F.struct("split", "line", "piece")
    block = F.struct("split", F.shiftright("line", 16))
    depth_agg = {"depth": (F.sum, _bracket_depth_delta(F.col("value")))}
    depths_df = with_running_aggregates(
        fragments_df, ["file"], position, depth_agg, block=block, include_current=False
    )
    start_agg = {"start": (F.max, F.when(F.zeroifnull("depth") <= 1, position))}
    sorted_fragments = F.sort_array(F.collect_list(F.struct(position, "value")))[
        "value"
    ]
    return (
        with_running_aggregates(
            materialize(depths_df, "depths"), ["file"], position, start_agg, block=block
        )
        .groupBy("file", "start")
        .agg(
            F.regexp_replace(
                F.array_join(sorted_fragments, "\n"), r"\A\s*[\[,]", ""
            ).alias("value")
        )
        .select("value")
    )


def _bracket_depth_delta(text: Column) -> Column:
    """Count opening minus closing brackets, ignoring those inside JSON strings."""
    without_strings = F.regexp_replace(text, JSON_STRING_PATTERN, "")
    return F.length(F.translate(without_strings, "]}", "")) - F.length(
        F.translate(without_strings, "[{", "")
    )
