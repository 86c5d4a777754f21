"""A small edge-case dataset for the table schemas: low-cardinality keys, many collisions and boundary values.

All names, phone numbers and corrupted messages are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillflow.schema import (
    CUSTOMERS,
    CDC_TABLES,
    BACK_OFFICE_TABLES,
    ORDER_DETAILS,
    ORDER_HEADERS,
    PRODUCTS,
    STORES,
    TABLES,
    Table,
)

EPOCH = datetime(1970, 1, 1)
# Start of the hour that America/New_York skips when daylight saving time begins.
DST_GAP_START = datetime(2026, 3, 8, 2, 0)

NAMES = [
    "Lan",
    "lan",
    "Lan ",
    " Lan",
    "",
    "null",
    "\\N",
    'Say "hi", Bo',
    "a\\b",
    "Hà",
    "Hà",
    "🥐 Mo",
    "x" * 20,
]
MULTILINE_NAMES = ["two\nlines", "tab\there", "old\r\nstyle", "#hash"]
PHONES = [
    "0123456",
    "012-3456",
    "0000000",
    "123",
    "",
    "555 000 111",
    "555000111",
    "777.888.999",
    "١٢٣٤٥٦٧٨",
    "2468024",
]
STATUSES = [None, None, "paid", "done", "DONE", "", "void"]
PRODUCT_IDS = ["A", "a", "A ", "B", "C", "D", "É", "", 'q"x']
UNKNOWN_PRODUCT_IDS = ["Z", "b"]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _fields(**types: str | pa.DataType) -> list[tuple[str, pa.DataType]]:
    return [
        (name, _ARROW_TYPES.get(data_type, data_type))
        for name, data_type in types.items()
    ]


def _table_fields(table: Table) -> list[tuple[str, pa.DataType]]:
    return _fields(**{field.name: field.data_type for field in table.fields})


def _log_fields(tables: tuple[Table, ...]) -> list[tuple[str, pa.DataType]]:
    row_type = pa.struct(
        [(table.source_name, pa.struct(_table_fields(table))) for table in tables]
    )
    return _fields(
        log_file="bigint",
        log_pos="bigint",
        log_row="int",
        committed_at="timestamp_ntz",
        db_name="string",
        table_name="string",
        op="string",
        old_row=row_type,
        new_row=row_type,
    )


SCHEMAS = {
    **{table.name: _table_fields(table) for table in TABLES},
    **{
        f"{table.name}_resync": _table_fields(table)
        for table in (CUSTOMERS, STORES, PRODUCTS)
    },
    "lookups_resync": _fields(
        table_name="string",
        id="bigint",
        name="string",
        bank="string",
        updated_at="timestamp_ntz",
    ),
    "order_requests": _fields(
        request_no="bigint",
        order_id="string",
        ordered_at="timestamp_ntz",
        store_id="bigint",
        customer_id="bigint",
        payment_method_id="bigint",
        basket=pa.list_(pa.struct(_fields(product_id="string", quantity="bigint"))),
    ),
    "csv_lines": _fields(
        file_name="string", line_no="bigint", target_table="string", line_text="string"
    ),
    "binlog_rows": _log_fields(CDC_TABLES),
    "binlog_office_rows": _log_fields(BACK_OFFICE_TABLES),
    "topic_messages": _fields(
        topic="string",
        msg_partition="int",
        msg_offset="bigint",
        msg_time="timestamp_ntz",
        msg_key="string",
        msg_value="string",
    ),
}


def write_tables(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table to `folder` as Parquet. Tables missing from `rows_by_table` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, fields in SCHEMAS.items():
        schema = pa.schema(fields)
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def millis(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def payload(
    table: Table,
    op: str,
    row: tuple,
    pos: int,
    ts: datetime = DST_GAP_START,
    file_no: int = 1,
) -> dict:
    """Build a CDC message payload with `row` as the before image for deletes, or the after image otherwise."""
    image = {
        field.source_name: millis(value) if isinstance(value, datetime) else value
        for field, value in zip(table.fields, row)
    }
    source = {
        "db": "cafe",
        "table": table.source_name,
        "file": f"log-bin.{file_no:06d}",
        "pos": pos,
        "row": 0,
    }
    before, after = (image, None) if op == "d" else (None, image)
    return {
        "before": before,
        "after": after,
        "source": {**source, "ts_ms": millis(ts)},
        "op": op,
        "ts_ms": millis(ts),
    }


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def time(self, days: int = 0) -> datetime:
        """Return a timestamp near the DST gap, often offset from others by an exact multiple of a threshold."""
        day = self.pick([0, 0, 0, 1, self.random.randint(-days, days)])
        seconds = self.pick(
            [0, 120, 121, 1800, 3600, 3601, 5400, self.random.randint(0, 40_000)]
        )
        return DST_GAP_START + timedelta(
            days=day,
            seconds=seconds,
            microseconds=self.pick([0, 0, 0, 499_999, 500_000]),
        )

    def order_id(self, n_orders: int) -> str:
        return self.pick("oO") + str(self.random.randrange(n_orders))

    def customer(self, customer_id: int) -> tuple:
        return (
            customer_id,
            self.pick(NAMES + MULTILINE_NAMES),
            self.pick(PHONES),
            self.pick([None, self.time()]),
        )

    def product(self, product_id: str) -> tuple:
        price = self.pick([0, 100, 100, 250, 1_000_000])
        return (
            product_id,
            self.pick(NAMES),
            self.pick([1, 1, 2, 3, 9]),
            price,
            self.pick([None, self.time()]),
        )

    def header(self, order_id: str, days: int = 0) -> tuple:
        store_id = self.pick([1, 1, 1, 2, 3, 77])
        customer_id = self.pick([1, 1, 2, 2, 3, 4, 5, 6, 99])
        ordered_at = self.time(days)
        payment_method_id = self.pick([1, 2, 8])
        basket_size = self.pick([0, 1, 1, 2, 3])
        return (
            order_id,
            ordered_at,
            store_id,
            customer_id,
            payment_method_id,
            basket_size,
            self.pick(STATUSES),
        )

    def line(self, order_id: str) -> tuple:
        product_id = self.pick(PRODUCT_IDS + UNKNOWN_PRODUCT_IDS + ["A"] * 8)
        quantity = self.pick([1] * 8 + [2, 3, 0, -1, 2**31 - 1])
        subtotal = self.pick([100, 100, 250, 200, 0, -100, 2**31 - 1])
        return (
            order_id,
            product_id,
            quantity,
            self.pick([0, 0, 10, 100, 101, -5]),
            subtotal,
            self.sometimes(0.3),
        )

    def logged_row(self, table: Table, orders: int) -> tuple:
        row = {
            ORDER_HEADERS: lambda: self.header(self.order_id(orders)),
            ORDER_DETAILS: lambda: self.line(self.order_id(orders)),
            CUSTOMERS: lambda: self.customer(self.pick([1, 1, 1, *range(2, 16)])),
            PRODUCTS: lambda: self.product(self.pick(["A", "B", "Z"])),
        }[table]()
        return tuple(None if self.sometimes(0.04) else value for value in row)

    def request(self, request_no: int) -> tuple:
        def make_basket_item() -> dict | None:
            quantity = self.pick([1] * 20 + [2, 0, -3, 3000, 2**31, 2**62, None])
            product_id = self.pick(PRODUCT_IDS * 3 + UNKNOWN_PRODUCT_IDS + [None])
            return (
                None
                if self.sometimes(0.02)
                else {"product_id": product_id, "quantity": quantity}
            )

        order_id = self.pick(
            [self.order_id(9), "r" * 250, "r" * 251]
            + [f"r{self.random.randrange(60)}"] * 9
        )
        basket = [
            make_basket_item() for _ in range(self.pick([0, 1, 1, 1, 1, 2, 2, 3]))
        ]
        foreign_keys = (
            self.pick([1] * 9 + [77]),
            self.pick([1] * 5 + [2] * 5 + [99]),
            self.pick([1] * 15 + [8]),
        )
        values = (order_id, self.time(), *foreign_keys, basket)
        return request_no, *(
            None if self.sometimes(0.02) else value for value in values
        )

    def csv_lines(self) -> list[tuple]:
        def text() -> str:
            value = self.pick(
                [
                    *NAMES,
                    "y" * 21,
                    "🥐" * 20,
                    "z" * 60,
                    "gold",
                    "Gold",
                    "007",
                    "1.50",
                    "1.",
                ]
            )
            must_quote = "," in value or '"' in value
            return (
                '"' + value.replace('"', '""') + '"'
                if must_quote or self.sometimes(0.2)
                else value
            )

        def number() -> str:
            edge_cases = [
                "007",
                "-3",
                "+4",
                " 5",
                "6 ",
                "1.0",
                "",
                "\\N",
                '"21"',
                "٣",
                "2147483648",
                "9223372036854775808",
            ]
            return (
                self.pick(edge_cases)
                if self.sometimes(0.25)
                else str(self.random.randrange(1, 30))
            )

        def product_id() -> str:
            return self.pick(
                ["A", "N1", "N2", "n1", "N3", "N4", "N5", "L" * 250, "L" * 251]
            )

        files = {
            "b/people.csv": (
                "customers",
                "﻿id,name,phone_number,tier,updated_at",
                [number, text, text, text, text],
            ),
            "a b/é=%20.csv": (
                "customers",
                '"id",tier,name,tier,extra',
                [number, text, text, text, text],
            ),
            "b/people.csv.1": ("customers", None, [number, text, text]),
            "_header_only.csv": ("customers", "id,name,phone_number", []),
            "stores.csv": (
                "stores",
                "shop_id,shop_name,address,city,region",
                [number, text, text, text, text],
            ),
            "methods.csv": ("payment_methods", "id,,bank", [number, text, text]),
            "categories.csv": ("product_categories", "id,name", [number, text]),
            "products.csv": (
                "products",
                "id,name,category,unit_price",
                [product_id, text, number, number],
            ),
            "other.csv": (
                "suppliers",
                "id,price",
                [number, lambda: self.pick(["1.5", "2", "-0.25"])],
            ),
        }
        lines = []
        for name, (target, header, factories) in files.items():
            lines += [(name, 1, target, header)] if header else []
            for line_no in range(2, 120, 2) if factories else ():
                fields = [make() for make in factories + [text]][
                    : len(factories) + self.pick([0] * 12 + [1, -1, -9])
                ]
                lines.append(
                    (
                        name,
                        line_no,
                        target,
                        header if header and self.sometimes(0.03) else ",".join(fields),
                    )
                )
        return lines

    def log(self) -> list[tuple]:
        rows, latest_by_key = [], {}
        for n in range(700):
            table = self.pick(
                [ORDER_HEADERS] * 8
                + [ORDER_DETAILS] * 10
                + [CUSTOMERS] * 6
                + [PRODUCTS]
            )
            op = self.pick(["c"] * 5 + ["u"] * 6 + ["d"] * 2 + ["ddl"])
            new = self.logged_row(table, orders=20)
            previous = latest_by_key.get((table, new[0]))
            if previous and self.sometimes(0.3):
                new = (*previous[:-1], new[-1])
            old = (
                previous
                if previous and self.sometimes(0.8)
                else self.pick([None, self.logged_row(table, orders=20)])
            )
            latest_by_key[table, new[0]] = new
            old, new = (
                row and {table.source_name: dict(zip(table.columns, row))}
                for row in (old, new)
            )
            committed_at = DST_GAP_START + timedelta(
                seconds=n * 450 + self.pick([0, 0, 0, 1, -90_000])
            )
            database = self.pick(["cafe"] * 20 + ["cafe_test", "Cafe"])
            name = self.pick([table.source_name] * 30 + [None, "store", "orders"])
            position = (999_998 + n // 200, n % 200 // 2 * 3_000_000, n % 2)
            row = (
                *position,
                committed_at,
                database,
                name,
                op,
                None if op == "c" else old,
                None if op == "d" else new,
            )
            rows += [row] * self.pick([1] * 9 + [3])
        self.random.shuffle(rows)
        return rows

    def office_log(self) -> list[tuple]:
        """Generate back-office binlog rows whose positions overlap with those of the main binlog."""

        def make_image(table: Table) -> dict:
            values = {name: self.pick([*NAMES, None]) for name in table.data_columns}
            return {
                table.source_name: {
                    **values,
                    "id": self.pick([1, 1, 1, 2, 2, 3, 8, 77, None]),
                }
            }

        rows = []
        for n in range(0, 700, 7):
            table, op = self.pick(BACK_OFFICE_TABLES), self.pick(
                ["c", "u", "u", "u", "d", "ddl"]
            )
            position = (999_998 + n // 200, n % 200 // 2 * 3_000_000, n % 2)
            source = self.pick(["cafe"] * 9 + ["cafe_test"]), self.pick(
                [table.source_name] * 9 + ["orders"]
            )
            old = None if op == "c" else self.pick([make_image(table)] * 9 + [None])
            new = None if op == "d" else make_image(table)
            rows += [(*position, DST_GAP_START, *source, op, old, new)] * self.pick(
                [1] * 9 + [2]
            )
        self.random.shuffle(rows)
        return rows

    def message_value(self, table: Table, body: dict) -> str | None:
        image = body["before"] or body["after"]
        target = self.pick([image, image, image, body["source"], body])
        field_name = self.pick(sorted(target))
        if self.sometimes(0.15):
            target[field_name] = self.pick(
                [None, "7", 7, 1, 2, 1.5, True, [1], {"a": 1}, 2**31, 2**70, "t"]
            )
        elif self.sometimes(0.05):
            del target[field_name]
        elif self.sometimes(0.05):
            image["note"] = {"op": "d", "text": "n" * 3000}
        if self.sometimes(0.2):
            body = {"schema": {"fields": [{"field": "ghost"}]}, "payload": body}
        text = json.dumps(
            body, ensure_ascii=self.sometimes(0.5), indent=self.pick([None, 1])
        )
        escaped = text.replace(
            f'"{table.source_name}"',
            f'"\\u{ord(table.source_name[0]):04x}{table.source_name[1:]}"',
        )
        malformed = [
            None,
            "",
            " ",
            "null",
            "7",
            text[:-1],
            text[:40],
            f"[{text}]",
            text + " x",
            text + text,
            f"{text},1",
        ]
        unrelated = [
            '{"ts_ms":1}',
            '{"payload":null}',
            '{"payload":[1]}',
            text.replace('"cafe"', '"cafe_test"'),
        ]
        return (
            self.pick(malformed + unrelated)
            if self.sometimes(0.12)
            else self.pick([text] * 8 + [escaped, f"\n {text}\t"])
        )

    def messages(self) -> list[tuple]:
        records = []
        for n in range(900):
            table = self.pick(
                [ORDER_HEADERS] * 8
                + [ORDER_DETAILS] * 12
                + [CUSTOMERS] * 4
                + [PRODUCTS]
            )
            row = self.logged_row(table, orders=self.pick([3, 120]))
            op = "r" if n < 60 else self.pick(["c"] * 8 + ["u"] * 3 + ["d"])
            position = 0 if op == "r" else self.pick([n, n, n, n - 1, 0])
            body = payload(
                table, op, row, position % 300, self.time(), 999_999 + position // 300
            )
            key = self.pick([json.dumps({table.message_key: row[0]})] * 15 + [None, ""])
            topic = f"mysql.cafe.{table.source_name}"
            message = (
                topic,
                self.random.randrange(2),
                key,
                self.message_value(table, body),
            )
            records += [message] * self.pick([1] * 6 + [2])
        store_payload = payload(
            TABLES[0], "c", (5, "Cafe", "1 Way", "Town", "North", None), 5
        )
        records.append(("mysql.cafe.store", 0, '{"id":5}', json.dumps(store_payload)))
        self.random.shuffle(records)
        return [
            (
                topic,
                partition,
                n * 500,
                DST_GAP_START + timedelta(seconds=n * 20, microseconds=n),
                key,
                value,
            )
            for n, (topic, partition, key, value) in enumerate(records)
        ]


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every table. They satisfy the declared key and NOT NULL constraints, but little else."""
    generator = _EdgeCaseGenerator(seed)
    customers = [generator.customer(n) for n in (*range(1, 11), -5, 2**62)]
    order_lines = [
        generator.line(generator.order_id(generator.pick([2, 160, 160])))
        for _ in range(600)
    ]
    requests = [generator.request(n * 3) for n in range(200)]
    return {
        "stores": [
            (1, "Cafe", "12 Long Way", "Town", "North", None),
            (2, "Cafe", "3 Short St", "town", "North", DST_GAP_START),
            (3, "c" * 20, "Nowhere", "Town", "South", None),
            (4, "Idle", "7 Quay", "Port", "South", None),
        ],
        "payment_methods": [
            (1, "coins", "null", None),
            (2, "wire", "NULL", None),
            (3, "wire", "Bank", DST_GAP_START),
        ],
        "product_categories": [
            (1, "Hot", None),
            (2, "Cold", None),
            (3, "Sweet", None),
            (4, "Unused", None),
        ],
        "products": [generator.product(product_id) for product_id in PRODUCT_IDS],
        "customers": customers,
        "customers_resync": customers[:4]
        + [generator.customer(n) for n in range(7, 20)],
        "order_headers": [
            generator.header(f"{prefix}{n}", days=85)
            for n in range(1, 150)
            for prefix in "oO"
        ],
        "order_details": order_lines + order_lines[:40],
        "order_requests": requests
        + [(1000 + row[0], *row[1:]) for row in requests[:30]],
        "csv_lines": generator.csv_lines(),
        "binlog_rows": generator.log(),
        "topic_messages": generator.messages(),
        "binlog_office_rows": generator.office_log(),
        "stores_resync": [
            (1, "Cafe", "12 Long Way", "Town", "North", None),
            (2, "Cafe", "", "Town", "North", None),
        ],
        "products_resync": [
            generator.product(product_id)
            for product_id in PRODUCT_IDS[2:] + UNKNOWN_PRODUCT_IDS
        ],
        "lookups_resync": [
            ("payment_method", 1, "coins", "null", None),
            ("payment_method", 2, "wire", None, None),
            ("product_category", 1, "Hot", "ignored", None),
            ("product_category", 5, "New", None, DST_GAP_START),
            ("store", 3, "Stray", None, None),
        ],
    }
