"""Small edge-case tables: skewed keys, large baskets, unusual strings and malformed messages.

All values, including the corrupted ones, are synthetic test data.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import create_arrow_table
from tillrank.sources.tables import TABLE_SCHEMAS

HOT_CUSTOMER_ID = "till"
EDGE_CASE_CUSTOMER_IDS = [
    None,
    "",
    " ",
    "c1 ",
    "C1",
    "7",
    "None",
    "é",
    "é",
    "🌿" * 255,
    "x" * 256,
]
EDGE_CASE_DATES = [
    *(None, "", "8/5/2024", "02/30/2024", "2024-08-05", " 08/05/2024", "08/05/2024\n"),
    *("٠٨/05/2024", "01/01/+2024", "01/01/0000", "13/01/2024"),
    *("01/01/1970", "12/31/1969", "10/10/1582", "02/29/2024", "12/31/2030"),
    *(
        "05/28/2024",
        "05/29/2024",
        "08/26/2024",
        "08/27/2024",
        "08/27/2023",
        "08/28/2023",
    ),
]
# The last two names sort differently in code point order and UTF-16 order.
EDGE_CASE_PRODUCT_NAMES = [
    None,
    "",
    " p1",
    "P1",
    'say "hi"',
    "a\\b/c",
    "a,b",
    "～",
    "🌿",
]
EDGE_CASE_PRICES = [
    None,
    0.0,
    -2.5,
    1.005,
    -1.005,
    0.285,
    0.125,
    0.004,
    2.675,
    99999.99,
]
EDGE_CASE_QUANTITIES = [None, 0, -3, 2**31 - 1]
MALFORMED_MESSAGE_VALUES = [
    None,
    b"",
    b" ",
    b"null",
    b"42",
    b"[]",
    b'"text"',
    b"{}",
    b"\xff\xfe",
    b'{"a": ',
]
MALFORMED_RESPONSE_BODIES = [
    *(
        None,
        "",
        " ",
        "[]",
        " [ ] ",
        "null",
        "7",
        '{"error": "busy"}',
        "<html>",
        "[null]",
        "[[]]",
    ),
    *(
        '[{"transaction_id": 1}',
        '[{"transaction_id": 1}, "end"]',
        '[{"Transaction_id": 1}]',
    ),
    '[{"transaction_id": "a\\"b"}, {"transaction_id": null, "x": {"transaction_id": 2}}]',
]
MALFORMED_JSON_LINES = [
    "",
    "  ",
    "{",
    "[",
    "null",
    "3",
    "[1]",
    "[]",
    '[{"channel": 1}, null]',
    "oops",
]
MALFORMED_JSON_LINES += [
    '{"product": [{}]},',
    '{"product": [{}]}, {}',
    '[{"product": [{}]}] and more',
]


class EdgeCaseDataGenerator:
    """Generates random rows that mix typical values with frequent edge cases."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.15):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < edge_case_rate
            else default
        )

    def customer(self):
        customer_id = self.mostly(
            f"c{self.random.randrange(40)}", [HOT_CUSTOMER_ID], 0.4
        )
        return self.mostly(customer_id, EDGE_CASE_CUSTOMER_IDS)

    def item(self):
        rng = self.random
        item = {
            "name": self.mostly(
                f"p{int(rng.expovariate(0.12))}", EDGE_CASE_PRODUCT_NAMES
            ),
            "price": self.mostly(rng.randrange(50, 4000) / 100, EDGE_CASE_PRICES),
            "quantity": self.mostly(rng.randrange(1, 5), EDGE_CASE_QUANTITIES, 0.05),
        }
        return self.mostly(item, [None], 0.03)

    def purchase(self) -> dict:
        purchase_date = date(2024, 8, 26) - timedelta(self.random.randrange(600))
        basket = [self.item() for _ in range(self.random.randrange(1, 5))]
        return {
            "transaction_id": self.mostly(self.random.randrange(900), [None, 7], 0.2),
            "customer_id": self.customer(),
            "purchase_date": self.mostly(
                f"{purchase_date:%m/%d/%Y}", EDGE_CASE_DATES, 0.25
            ),
            "product": self.mostly(basket, [None, []], 0.08),
        }

    def record(self) -> dict:
        """Generate a purchase that may have type mismatches and extra or missing fields."""
        record = self.purchase()
        for item in filter(None, record["product"] or []):
            item["name"] = self.mostly(item["name"], [40001, True], 0.03)
            item["price"] = self.mostly(
                item["price"], ["1.5", "NaN", "", 3, {"eur": 1}], 0.08
            )
            item["quantity"] = self.mostly(
                item["quantity"], [2.0, "2", 2**31, [1]], 0.08
            )
        basket = record["product"]
        product = {"name": "p1", "price": 2.0, "quantity": 1}
        variants = [
            json.dumps(basket),
            product,
            json.dumps(product),
            "see receipt",
            [product, 1],
            5,
        ]
        record["product"] = self.mostly(basket, variants, 0.2)
        record["customer_id"] = self.mostly(
            record["customer_id"], [7, {"id": [1, 2.0]}], 0.05
        )
        record["transaction_id"] = self.mostly(
            record["transaction_id"], ["7", "x", 1.5], 0.05
        )
        extra_fields = [
            ("coupon", 10),
            ("coupon", ""),
            ("Coupon", None),
            ("gift", True),
            ("a b", [1.0]),
        ]
        record.update(self.random.sample(extra_fields, self.mostly(0, [1, 2], 0.3)))
        record.pop(
            self.mostly(None, ["customer_id", "purchase_date", "product"], 0.05), None
        )
        return record

    def purchases(self) -> list[tuple]:
        rows = [tuple(self.purchase().values()) for _ in range(500)]
        for i in range(3):
            product_ids = self.random.sample(range(400), 300)
            basket = [
                {"name": f"p{n}", "price": 1.0, "quantity": 1} for n in product_ids
            ]
            rows += [(1000 + i, "bulk", "03/03/2024", basket)] * (1 + i % 2)
        for price in (math.nan, math.inf, -math.inf):
            rows.append(
                (
                    None,
                    "no amount",
                    None,
                    [{"name": "p1", "price": price, "quantity": 1}],
                )
            )
        return rows + self.random.sample(rows[:500], 40)

    def topic_messages(self) -> list[tuple]:
        messages = []
        for _ in range(300):
            record = self.record()
            transaction_id = record.pop("transaction_id")
            key = self.mostly(
                str(transaction_id).encode(), [None, b"\xff", b"", b"07"], 0.1
            )
            value = json.dumps(record, ensure_ascii=self.random.random() < 0.5).encode()
            messages.append((key, self.mostly(value, MALFORMED_MESSAGE_VALUES, 0.1)))
        messages += self.random.choices(messages, k=40) + [messages[0]] * 150
        self.random.shuffle(messages)

        rows, offset = [], 0
        for key, value in messages:
            offset += self.mostly(1, [1000, 10**9], 0.05)
            minutes = self.random.randrange(0, 2 * 24 * 60, 5)
            rows.append(
                (offset, datetime(2024, 8, 23) + timedelta(minutes=minutes), key, value)
            )
        # The last day has only a malformed message, so it yields no line items.
        return [
            *rows,
            (offset + 1, datetime(2024, 8, 26, 23, 59, 59, 999999), b"1", b"{"),
        ]

    def feed_responses(self) -> list[tuple]:
        bodies = [
            json.dumps(
                [self.record() for _ in range(8)], indent=self.mostly(None, [2], 0.3)
            )
            for _ in range(25)
        ]
        bodies += MALFORMED_RESPONSE_BODIES + [bodies[3]] * 10
        self.random.shuffle(bodies)
        return [
            (10 * i, datetime(2024, 8, 23, 0, i), "https://feed.example/", 200, body)
            for i, body in enumerate(bodies)
        ]

    def export_lines(self) -> list[tuple]:
        lines = [json.dumps(self.record()) for _ in range(150)] + MALFORMED_JSON_LINES
        lines += [json.dumps([self.record(), self.record()]) for _ in range(5)]
        self.random.shuffle(lines)
        file_names = ["a.json", "_b.json", "c d/é=1.json"]
        return [
            (i, self.random.choice(file_names), line) for i, line in enumerate(lines)
        ]

    def stored_scores(self) -> list[tuple]:
        edge_case_times = [
            None,
            "0000-00-00 00:00:00",
            "2024-02-30 00:00:00",
            "2024-05-17",
            "n/a",
        ]
        edge_case_times += [
            "2024-05-17 23:59:59.0",
            "2024-05-17 00:00:00.00",
            "2024-05-17 00:00:60",
        ]
        edge_case_totals = [
            None,
            "",
            "1,204.50",
            "1.23456789E7",
            "-3",
            "+3",
            ".5",
            "5.",
            "1e999",
            "NaN",
        ]
        rows, row_id = [], 2**31 - 50
        for _ in range(250):
            row_id += self.mostly(1, [2, 10**7], 0.1)
            digits, customer_id = self.random.choices("124", k=3), self.customer()
            rows.append(
                (
                    row_id,
                    customer_id and customer_id[:255],
                    self.mostly(
                        f"2024-0{self.random.randrange(1, 8)}-17 00:00:00",
                        edge_case_times,
                    ),
                    self.mostly("1225.5300000000002", edge_case_totals, 0.3),
                    *(
                        self.mostly(digit, [None, "", "5", "01", "1 "], 0.03)
                        for digit in digits
                    ),
                    self.mostly(
                        "".join(digits), [None, "", "333", "450", "1111"], 0.08
                    ),
                )
            )
        return rows

    def raw_archive(self) -> list[tuple]:
        rows = {("null", "None", "None"), ("{oops", "c1", "08/26/2024")}
        rows.add(('{"name":"p1","price":"1","quantity":1}', "c2", "08/26/2024"))
        for _ in range(150):
            _, customer_id, purchase_date, basket = self.purchase().values()
            basket_json = json.dumps(basket, separators=(",", ":"), ensure_ascii=False)
            rows.add((basket_json, str(customer_id), str(purchase_date)))
        return sorted(rows)

    def orders(self) -> list[tuple]:
        def random_timestamp() -> datetime:
            return datetime(2024, 1, 1) + timedelta(hours=self.random.randrange(5000))

        return [
            (
                key,
                self.mostly(self.random.randrange(20), [None]),
                self.mostly(random_timestamp(), [None]),
            )
            for key in range(80)
        ]

    def lineitem(self) -> list[tuple]:
        randrange = self.random.randrange
        return [
            (
                randrange(90),
                self.mostly(randrange(35), [None, 1], 0.4),
                self.mostly(2.0, [None, 0.5, -1.0]),
            )
            for _ in range(300)
        ]

    def part(self) -> list[tuple]:
        return [
            (key, self.mostly(key + 0.99, EDGE_CASE_PRICES, 0.4)) for key in range(30)
        ]


def write_tables(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> Path:
    """Write all tables as Parquet with timezone-naive timestamps. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = create_arrow_table(rows_by_table.get(name, []), schema)
        fields = [
            (
                field.with_type(pa.timestamp("us"))
                if pa.types.is_timestamp(field.type)
                else field
            )
            for field in table.schema
        ]
        pq.write_table(table.cast(pa.schema(fields)), data_dir / f"{name}.parquet")
    return data_dir


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> Path:
    generator = EdgeCaseDataGenerator(seed)
    return write_tables(
        data_dir, {name: getattr(generator, name)() for name in TABLE_SCHEMAS}
    )
