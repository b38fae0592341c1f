"""Queries that run the corpus operators with production settings on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillrank.llm.corpus import materialize_stage
from tillrank.llm.decontamination import find_leaks
from tillrank.llm.language_model import fit_language_model, score_documents
from tillrank.llm.line_runs import remove_repeated_line_runs
from tillrank.llm.mixing import mix_curriculum, rotating_schedules, word_count
from tillrank.llm.quality import assess_quality
from tillrank.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from tillrank.llm.simhash import group_near_copies
from tillrank.llm.suffix_dedup import remove_repeated_strings
from tillrank.llm.unit_dedup import remove_repeated_units
from tillrank.llm.warc import read_archives, write_archives
from tillrank.sources.tables import repartition_for_parsing, get_table_folder
from tillrank.storage import new_scratch_folder

# Source weights at the start, middle and end of training: one schedule decays, one ramps up and one
# peaks midway. Their means are 3, 1 and 2.
SOURCE_SCHEDULES = ((4, 3, 2), (0.5, 1, 1.5), (1, 3, 1))


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> DataFrame:
    """Read the given columns (all by default) of ``documents``, ``benchmark`` or ``pages``."""
    folder = get_table_folder(spark, data_dir, table_name)
    return repartition_for_parsing(
        spark.read.parquet(folder.path).select(*columns or "*"), folder
    )


def build_training_mix(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Build a mix of 1.5x the corpus from :data:`SOURCE_SCHEDULES`, with at most two epochs."""
    schedule = rotating_schedules(SOURCE_SCHEDULES)
    return mix_curriculum(docs, schedule, budget=1.5, max_epochs=2, size=size)


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first position in the training mix."""
    docs = read_corpus_table(spark, data_dir, "documents", "doc_id", "source", "text")
    sizes_df = materialize_stage(
        docs.select("doc_id", "source", word_count().alias("size")), "sizes"
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return (
        build_training_mix(sizes_df, F.col("size"))
        .filter("epoch IS NULL OR epoch = 0")
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            "position",
        )
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document holds benchmark items, and which."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return find_leaks(
        _read_document_texts(spark, data_dir), benchmark_df, keep_text=False
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filter."""
    docs = read_corpus_table(spark, data_dir, "documents", "doc_id", "lang", "text")
    return assess_quality(docs).drop("lang", "text")


def without_repeated_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and passages, keeping first occurrences and reporting removed positions."""
    return remove_repeated_units(_read_document_texts(spark, data_dir))


def without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return removal counts and a hash of the remaining text."""
    digest = F.sha2("kept_bytes", 256).alias("kept_sha256")
    deduped_df = remove_repeated_strings(
        _read_document_texts(spark, data_dir), length=100
    )
    return deduped_df.select("doc_id", "n_bytes", "n_removed", "n_spans", digest)


def without_repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping first occurrences and reporting removed positions."""
    return remove_repeated_line_runs(_read_document_texts(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained with one of seven folds held out.

    Documents with a null ID are never held out.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    docs = _read_document_texts(spark, data_dir).withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return score_documents(docs, model, keep_text=False).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.totals.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to deduplicated WARC files and read back the record metadata."""
    pages_df = read_corpus_table(spark, data_dir, "pages", "page_id", "url", "html")
    path = new_scratch_folder(spark, "archives").path
    write_archives(pages_df.withColumn("payload", F.col("html").cast("binary")), path)
    return read_archives(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and cluster, linking at Hamming distance <= 3."""
    docs = _read_document_texts(spark, data_dir)
    return group_near_copies(docs, shingle_words=3, max_distance=3, keep_text=False)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret pattern match counts, a hash of the matches, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return scan_secrets(_read_document_texts(spark, data_dir), keep_text=False).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents", "doc_id", "text")
