"""Tests for publishing feed and historical records. All feeds, keys and hosts are fictitious."""

import json
from datetime import datetime

import pytest

from tests.support import create_df, item, collect_sorted_rows
from tillrank.jobs.producer import (
    REJECTED_RESPONSES_SCHEMA,
    publish_feed,
    publish_records,
)
from tillrank.operators.messages import parse_messages
from tillrank.schemas import FEED_RESPONSES_SCHEMA, MESSAGE_FIELDS, PURCHASES_SCHEMA
from tillrank.sinks.tables import AppendTable
from tillrank.sources.feed import fetch_responses


def responses(spark, *bodies):
    metadata = (datetime(2024, 8, 20), "https://feed.example", 200)
    rows = [(response_id, *metadata, body) for response_id, body in enumerate(bodies)]
    return create_df(spark, rows, FEED_RESPONSES_SCHEMA)


def parse_json_preserving_numbers(text: bytes | str):
    """Parse JSON so that 2, 2.0 and "2" all compare unequal."""
    return json.loads(text, parse_float=lambda literal: ("fraction", float(literal)))


def test_preserves_values_and_types_of_non_id_fields(spark, topic, folder):
    payload = """
        "customer_id": "7", "number": 7, "whole": 2.0, "big": 123456789012345678901234567890,
        "nothing": null, "quoted": "[1]", "word": "null", "empty": "", "yes": true,
        "odd \\"name\\"": "line\\nbreak \\\\ \\u00e9 🌿",
        "nested": {"transaction_id": 1, "list": [2.0, 2, "2", null, {}]}
    """
    publish_feed(
        responses(spark, f'[{{"transaction_id": 5, {payload}}}]'), topic, folder / "bad"
    )
    [(key, value)] = collect_sorted_rows(topic.read(), "msg_key", "msg_value")
    assert (key, parse_json_preserving_numbers(value)) == (
        b"5",
        parse_json_preserving_numbers(f"{{{payload}}}"),
    )


def test_message_keys_are_stringified_transaction_ids(spark, topic, folder):
    body = '[{"transaction_id": "a\\"b"}, {"transaction_id": null}, {"transaction_id": 2.0}]'
    publish_feed(responses(spark, body), topic, folder / "bad")
    expected = [(None, b"{}"), (b"2.0", b"{}"), (b'a"b', b"{}")]
    assert collect_sorted_rows(topic.read(), "msg_key", "msg_value") == expected


def test_numeric_literals_are_preserved_in_values_and_normalized_in_keys(
    spark, topic, folder
):
    literals = "1.50 1e3 1e7 12345678.0 12345678901234567.89 1e400 -0.0 0.000015 0.0001 2e23 1E+16"
    literals = [*literals.split(), "-123456789012345678901234567890123456789012"]
    values = [f'{{"n":{n},"deep":[{{"n":{n}}},"{n}","\\" {n},"]}}' for n in literals]
    records = [
        f'{{"transaction_id": {n} ,{value[1:]}' for n, value in zip(literals, values)
    ]
    publish_feed(responses(spark, f"[{','.join(records)}]"), topic, folder / "bad")
    assert collect_sorted_rows(topic.read(), "msg_key", "msg_value") == sorted(
        (str(json.loads(n)).encode(), value.encode())
        for n, value in zip(literals, values)
    )


def test_duplicate_field_name_does_not_affect_other_fields(spark, topic, folder):
    body = '[{"transaction_id": 1, "customer_id": "7", "extra": {"a": 1, "a": 2}}]'
    publish_feed(responses(spark, body), topic, folder / "bad")
    assert json.loads(topic.read().first().msg_value) == {
        "customer_id": "7",
        "extra": {"a": 2},
    }


def test_quarantines_entire_response_with_any_invalid_record(spark, topic, folder):
    expected_rejections = {
        None: "no_body",
        '[{"transaction_id": 1}, {"transac': "not_json",
        '[{"transaction_id": 01}]': "not_json",
        '[{"transaction_id": 1, 2: 3}]': "not_json",
        '{"transaction_id": 1}': "not_array",
        '[{"transaction_id": 1}, "end of page"]': "not_records",
        '[{"transaction_id": 1}, {"id": 2}]': "missing_id",
    }
    publish_feed(responses(spark, "[]", *expected_rejections), topic, folder / "bad")
    assert topic.read().isEmpty()
    rejected_df = AppendTable(folder / "bad", REJECTED_RESPONSES_SCHEMA).read()
    assert (
        dict(collect_sorted_rows(rejected_df, "body", "verdict")) == expected_rejections
    )


def test_fetches_urls_once_and_records_failed_requests(spark, tmp_path):
    page_path = tmp_path / "page.json"
    missing_path = tmp_path / "missing.json"
    page_path.write_text('["grün"]', encoding="utf-8-sig")
    responses_df = fetch_responses(
        spark, [page_path.as_uri(), f"{missing_path.as_uri()}?key=made-up"]
    )
    page_path.write_text("changed after the fetch")
    assert collect_sorted_rows(responses_df, "response_id", "url", "body") == [
        (1, page_path.as_uri(), '["grün"]'),
        (2, missing_path.as_uri(), None),
    ]


def test_publish_and_parse_round_trip(spark, topic):
    purchases = [
        (
            1,
            'a "quoted" é',
            "not a date",
            [item(0.1, 2, "a\\b"), None, item(None, None, None)],
        ),
        (None, None, None, None),
        (-(2**63), "", "08/01/2024", []),
    ]
    publish_records(create_df(spark, purchases, PURCHASES_SCHEMA), topic)
    parsed_df = parse_messages(topic.read()).selectExpr(
        "bigint(transaction_key)", *MESSAGE_FIELDS
    )
    assert collect_sorted_rows(parsed_df) == collect_sorted_rows(
        create_df(spark, purchases, PURCHASES_SCHEMA)
    )
    null_key_message = topic.read().filter("msg_key IS NULL").first()
    assert json.loads(null_key_message.msg_value) == dict.fromkeys(MESSAGE_FIELDS)


def test_missing_key_column_raises_before_writing(spark, topic):
    with pytest.raises(ValueError, match="transaction_id"):
        publish_records(create_df(spark, [("a",)], "customer_id string"), topic)
    assert not topic.folder.exists()


def test_offsets_increase_across_writes(spark, topic):
    for write_id, txn_ids in [("a", [1, 1]), ("b", []), ("c", [2, 2]), ("c", [3])]:
        records_df = create_df(
            spark,
            [(txn_id, "x") for txn_id in txn_ids],
            "transaction_id int, note string",
        )
        publish_records(records_df, topic, write_id=write_id)
    keys_by_offset = dict(collect_sorted_rows(topic.read(), "msg_offset", "msg_key"))
    assert list(keys_by_offset.values()) == [b"1", b"1", b"2", b"2"]
