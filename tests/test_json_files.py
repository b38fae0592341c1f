"""Tests for reading JSON directories. The malformed files are synthetic."""

import gzip
import json

from tests.support import create_df, item, collect_sorted_rows
from tillrank.plans.files import json_files_to_line_items, rfm_from_json_files
from tillrank.schemas import EXPORT_LINES_SCHEMA
from tillrank.session import session_settings
from tillrank.sources.json_files import (
    iter_field_paths,
    infer_schema,
    read_json_texts,
    read_purchase_files,
    read_records,
)


def record(number) -> dict:
    return {"transaction_id": number, "customer_id": 7, "product": [item(1.5)]}


def read_transaction_ids(spark, input_dir, **options) -> list:
    purchases_df = read_purchase_files(spark, str(input_dir), **options)
    return [txn_id for (txn_id,) in collect_sorted_rows(purchases_df, "transaction_id")]


def test_reads_mixed_json_lines_and_multiline_arrays(spark, tmp_path):
    lines = [
        json.dumps(record(1)),
        '{"cut',
        "",
        json.dumps([record(2), record(3)]),
        "[",
        "]",
    ]
    (tmp_path / "lines.json").write_text("\n".join(lines))
    (tmp_path / "older exports").mkdir()
    pretty_json = (
        "\r\n"
        + json.dumps([record(4), record(5)], indent=2).replace("\n", "\r\n")
        + "\n\n"
    )
    (tmp_path / "older exports" / "pretty [1].json").write_text(pretty_json)
    (tmp_path / "one per line.json").write_text(f"[\n{json.dumps(record(6))}\n]")
    (tmp_path / "packed.json.gz").write_bytes(
        gzip.compress(json.dumps(record(7)).encode())
    )
    (tmp_path / "empty.json").touch()
    assert read_transaction_ids(spark, tmp_path) == [1, 2, 3, 4, 5, 6, 7]


def test_detects_array_split_across_partitions(spark, tmp_path):
    (tmp_path / "pretty.json").write_text(
        json.dumps(list(map(record, range(20))), indent=2)
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert read_transaction_ids(spark, tmp_path) == list(range(20))


def test_keeps_valid_records_when_json_lines_resemble_array(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        f'[{{"cut\n{json.dumps(record(1))}\n{{"product": [{{}}]'
    )
    assert read_transaction_ids(spark, tmp_path) == [1]


def test_does_not_read_whole_file_into_single_row(spark, tmp_path):
    records = [record(txn_id) | {"note": '}], {"'} for txn_id in range(50)]
    malformed_lines = ['[{"a": [', *map(json.dumps, records), "]}]"]
    (tmp_path / "lines.json").write_text("\n".join(malformed_lines))
    array_body = ", ".join(json.dumps(purchase, indent=1) for purchase in records)
    (tmp_path / "array.json").write_text(f"[ {array_body} ]")
    assert (
        max(
            len(text)
            for (text,) in collect_sorted_rows(read_json_texts(spark, str(tmp_path)))
        )
        < 200
    )
    assert read_transaction_ids(spark, tmp_path) == sorted([*range(50)] * 2)


def test_file_plans_reassemble_array_from_unordered_lines(spark, tmp_path):
    array_lines = json.dumps([record(1), record(2)], indent=2).split("\n")
    rows = [(line_no, "pretty.json", text) for line_no, text in enumerate(array_lines)]
    rows.append((100, "lines.json", json.dumps(record(3) | {"customer_id": "b"})))
    export_df = create_df(spark, rows[::-1], EXPORT_LINES_SCHEMA).repartition(3)
    export_df.write.parquet(str(tmp_path / "export_lines.parquet"))
    items_df = json_files_to_line_items(spark, tmp_path)
    assert collect_sorted_rows(items_df, "transaction_id", "customer_id") == [
        (1, "7"),
        (2, "7"),
        (3, "b"),
    ]
    scores_df = rfm_from_json_files(spark, tmp_path)
    assert collect_sorted_rows(scores_df, "customer_id", "total_price") == [
        ("7", 3.0),
        ("b", 1.5),
    ]


def test_explicit_layout_overrides_detection(spark, tmp_path):
    (tmp_path / "pretty.json").write_text(json.dumps([record(1)], indent=2))
    assert read_transaction_ids(spark, tmp_path, layout="arrays") == [1]
    assert read_transaction_ids(spark, tmp_path, layout="lines") == []


def test_parses_quoted_and_unquoted_ids_as_bigint(spark, tmp_path):
    raw_ids = ["12", -3, 2**63, 1.0, " 4", "x", True]
    (tmp_path / "a.json").write_text(
        "\n".join(json.dumps(record(raw_id)) for raw_id in raw_ids)
    )
    assert read_transaction_ids(spark, tmp_path) == [None] * 5 + [-3, 12]


def test_infers_narrowest_schema_compatible_with_all_records(spark, tmp_path):
    lines = [
        '{"n": 1, "x": 1, "mixed": "", "void": null, "tags": [], "deep": [[{"a": true}]]}',
        '[{"n": 2, "x": 2.0, "mixed": 1, "N": {"OBJECT": 1, "a VOID `b`": 1e3}}]',
        '[{"ignored": 1}, 2]',
    ]
    (tmp_path / "a.json").write_text("\n".join(lines))
    assert dict(
        iter_field_paths(infer_schema(read_json_texts(spark, str(tmp_path))))
    ) == {
        "n": "bigint",
        "x": "double",
        "mixed": "string",
        "void": "string",
        "tags": "array",
        "tags[]": "string",
        "deep": "array",
        "deep[]": "array",
        "deep[][]": "struct",
        "deep[][].a": "boolean",
        "N": "struct",
        "N.OBJECT": "bigint",
        "N.a VOID `b`": "double",
    }


def test_reads_records_without_explicit_schema(spark, tmp_path):
    (tmp_path / "a.json").write_text(json.dumps([record(1) | {"gift": True}], indent=2))
    records_df = read_records(spark, str(tmp_path))
    assert collect_sorted_rows(
        records_df, "transaction_id", "customer_id", "gift", "product"
    ) == [(1, 7, True, [item(1.5)])]
