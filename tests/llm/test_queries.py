"""Test every query and pipeline stage on empty, edge-case and sample tables."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    collect_by_doc_id,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    records,
)
from tests.support import create_arrow_table, create_df
from tillrank.llm import queries
from tillrank.llm.corpus import materialize_stage
from tillrank.llm.decontamination import find_leaks
from tillrank.llm.language_model import Sampling, fit_language_model, score_documents
from tillrank.llm.line_runs import remove_repeated_line_runs
from tillrank.llm.quality import assess_quality
from tillrank.llm.secret_scan import scan_secrets
from tillrank.llm.simhash import group_near_copies
from tillrank.llm.suffix_dedup import remove_repeated_strings
from tillrank.llm.unit_dedup import remove_repeated_units

BENCHMARK_TEXT = generate_text("benchmark item", 30)
BENCHMARK_SCHEMA = "item_id long, text string"
CORPUS_TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "benchmark": BENCHMARK_SCHEMA,
    "pages": "page_id long, url string, html string",
}
QUERIES = {
    queries.curriculum_mix: "doc_id size source_size target taken",
    queries.benchmark_leaks: "doc_id contaminated n_items leaks",
    queries.quality_verdicts: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words",
    queries.without_repeated_units: "doc_id text n_removed n_spans removed_spans",
    queries.without_repeated_strings: "doc_id n_bytes n_removed n_spans kept_sha256",
    queries.without_repeated_line_runs: "doc_id text n_removed_lines n_runs removed_runs",
    queries.language_model_scores: "doc_id held_out n_tokens n_known train_tokens base_score score",
    queries.archived_pages: "page_id payload_bytes payload_digest record_type refers_to",
    queries.near_copy_groups: "doc_id fingerprint component_id",
    queries.secret_findings: "doc_id n_assign n_access n_hex base_sha256 spans",
    corpus_pipeline.run: "doc_id text lang source n_chars",
}
OPERATORS = {
    "mix": lambda docs_df: queries.build_training_mix(docs_df).where(
        "epoch IS NULL OR epoch = 0"
    ),
    "leaks": lambda docs_df: find_leaks(
        docs_df,
        create_df(docs_df.sparkSession, [(1, BENCHMARK_TEXT)], BENCHMARK_SCHEMA),
    ),
    "quality": assess_quality,
    "units": remove_repeated_units,
    "strings": remove_repeated_strings,
    "line_runs": remove_repeated_line_runs,
    "model": lambda docs_df: score_documents(
        docs_df, fit_language_model(docs_df.limit(0), Sampling(burn_in=0, samples=1))
    ),
    "near_copies": group_near_copies,
    "secrets": scan_secrets,
}
# Column names that the operators use internally and in their output.
INTERNAL_COLUMNS = (
    "row rank tag results first start block draw kind cuts deleted `a.b`".split()
)
RESULT_COLUMNS = "size kept n_removed n_runs score fingerprint secrets leaks".split()


def write_corpus_tables(data_dir: Path, **rows_by_table) -> str:
    for name, schema in CORPUS_TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(rows_by_table.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def add_conflicting_columns(docs_df):
    return docs_df.selectExpr(
        "*", *(f"'mine' AS {name}" for name in INTERNAL_COLUMNS + RESULT_COLUMNS)
    )


@pytest.fixture(scope="module")
def given() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_return_empty_results(spark, tmp_path, query):
    result_df = query(spark, write_corpus_tables(tmp_path))
    expected_columns = QUERIES[query].split()
    assert result_df.columns[: len(expected_columns)] == expected_columns
    assert records(result_df) == []


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_edge_case_rows_and_conflicting_columns(spark, name):
    rows = [
        *make_edge_case_rows(),
        (1, "x" * 300_000, None, None),
        (2, "a b\n" * 8 + "c " * 200_000),
    ]
    docs_df = add_conflicting_columns(create_documents_df(spark, rows)).selectExpr(
        "*", "map(1, doc_id) AS extra"
    )
    result_df = OPERATORS[name](docs_df)
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
    assert len(set(result_df.columns)) == len(result_df.columns)
    actual = records(result_df)
    assert len(actual) == len(rows)
    assert {
        row[column.strip("`")] for row in actual for column in INTERNAL_COLUMNS
    } == {"mine"}


@pytest.mark.parametrize("query", [queries.curriculum_mix, queries.secret_findings])
def test_native_queries_avoid_python_udfs_and_cartesian_products(spark, given, query):
    plan = query(spark, str(given))._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "Cartesian")
    )


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    long_text = generate_text("long", 3000)
    boilerplate = f"{generate_text('notice', 10)}\n{generate_text('terms', 10)}"
    rows = [(n, generate_text(n, 120), "en", f"source{n % 3}") for n in range(30)]
    rows += [
        # This text is corrupted on purpose for the test.
        (30, "!! ".join(generate_text("junk", 90).upper().split())),
        (31, None),
        (32, f"{generate_text(32, 80)}\n{boilerplate}"),
        (33, f"{generate_text(33, 80)}\n{boilerplate}"),
        (34, f"{generate_text(32, 80)}\n{boilerplate}"),
        (35, long_text),
        (36, f"{long_text} Edited."),
        (37, f"{generate_text(37, 70)} {BENCHMARK_TEXT} {generate_text(-37, 9)}"),
        (None, generate_text("no id"), None, None),
        rows[0],
    ]
    data_dir = write_corpus_tables(tmp_path, benchmark=[(1, BENCHMARK_TEXT)])
    docs_df = add_conflicting_columns(create_documents_df(spark, rows))
    remaining_ids, (*filter_stages, (_, mix_stage)) = [
        row[0] for row in rows
    ], corpus_pipeline.STAGES
    for (name, apply_stage), dropped_ids in zip(
        filter_stages, [(30, 31), (34,), (36, 0), (37,)], strict=True
    ):
        result_df = materialize_stage(apply_stage(spark, docs_df, data_dir), name)
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert sorted((row["doc_id"] for row in records(docs_df)), key=str) == sorted(
            remaining_ids, key=str
        )

    retained_docs = collect_by_doc_id(docs_df)
    assert (retained_docs[33]["text"], retained_docs[33]["n_chars"]) == (
        generate_text(33, 80),
        len(generate_text(33, 80)),
    )
    assert {row[name] for row in retained_docs.values() for name in RESULT_COLUMNS} == {
        "mine"
    }
    mix_rows = records(mix_stage(spark, docs_df, data_dir))
    assert all(row["text"] == retained_docs[row["doc_id"]]["text"] for row in mix_rows)
    assert [row["position"] for row in mix_rows] == sorted(
        row["position"] for row in mix_rows
    )


def test_quality_verdicts_match_held_out_labels(spark, given):
    verdicts = collect_by_doc_id(queries.quality_verdicts(spark, str(given)))
    labels = pq.read_table(given / "labels.parquet").to_pylist()
    eval_labels = [row for row in labels if verdicts[row["doc_id"]]["n_words"] >= 50]
    correct_count = sum(
        verdicts[row["doc_id"]]["kept"] == row["quality"] for row in eval_labels
    )
    assert correct_count >= 0.98 * len(eval_labels) > 100


def test_benchmark_leaks_agree_with_brute_force_search(spark, given):
    docs, benchmark_items = (
        pq.read_table(given / f"{name}.parquet").to_pylist()
        for name in list(CORPUS_TABLE_SCHEMAS)[:2]
    )
    expected = {
        doc["doc_id"]
        for doc in docs
        if any(item["text"] in doc["text"] for item in benchmark_items)
    }
    actual = set(
        collect_by_doc_id(
            queries.benchmark_leaks(spark, str(given)).where("contaminated")
        )
    )
    assert expected and expected <= actual
    assert len(actual - expected) <= 0.2 * len(expected)
