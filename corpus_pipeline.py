"""Training data pipeline: filter, deduplicate, decontaminate and mix raw documents.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages but
the last preserve the input columns. Null text is treated as empty, null IDs sort last, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillrank.llm.corpus import materialize_stage, merge_result_columns
from tillrank.llm.decontamination import drop_leaks
from tillrank.llm.line_runs import remove_repeated_line_runs
from tillrank.llm.quality import assess_quality
from tillrank.llm.queries import read_corpus_table, build_training_mix
from tillrank.llm.simhash import drop_near_duplicates


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, too repetitive or match no reference language."""
    assessed_df = assess_quality(
        docs.select("doc_id", "text", "lang", F.struct("*").alias("row"))
    )
    return assessed_df.filter("kept").select("row.*")


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and drop documents left blank as a result.

    ``n_chars`` is recomputed for modified documents.
    """
    passthrough_col = F.struct("*").withField("text", F.lit("")).alias("row")
    deduped_df = remove_repeated_line_runs(
        docs.select("doc_id", "text", passthrough_col)
    )
    is_modified = F.col("n_runs") > 0
    updates = F.struct("text")
    if "n_chars" in docs.columns:
        n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars"))
        updates = updates.withField("n_chars", n_chars)
    return merge_result_columns(
        deduped_df.filter(~is_modified | F.col("text").rlike(r"\S")), updates
    )


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest row of each SimHash cluster, linking rows within Hamming distance 3."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document copy sampled for training, ordered by ``position``."""
    return build_training_mix(docs).filter("copies > 0")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", keep_one_near_copy),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = materialize_stage(stage_fn(spark, docs, sf_dir), stage_name)
    return docs
