"""Test CDC message decoding, schema drift reporting and PII erasure. All messages are synthetic."""

from __future__ import annotations

import json
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests import awkward
from tests.support import collect_sorted_rows
from tillflow.functions.times import epoch_millis
from tillflow.operators.messages import decode, image_columns
from tillflow.plans.capture.monitoring import schema_drift_report
from tillflow.plans.changes.erasure import PII_TABLES, customer_erasure
from tillflow.schema import CUSTOMERS, CDC_TABLES
from tillflow.sources.dataset import FEED_SCHEMAS, open_tables

LOGGED_TABLES_BY_SOURCE_NAME = {table.source_name: table for table in CDC_TABLES}


def to_published_row(table_name: str, images_by_table: dict | None) -> dict | None:
    row = images_by_table and images_by_table[table_name]
    return row and {
        LOGGED_TABLES_BY_SOURCE_NAME[table_name][name].source_name: (
            awkward.millis(value) if isinstance(value, datetime) else value
        )
        for name, value in row.items()
    }


def make_message_rows(*values: str | None) -> list[tuple]:
    return [
        ("t", 0, offset, awkward.DST_GAP_START, None, value)
        for offset, value in enumerate(values)
    ]


CUSTOMER_PAYLOAD = json.dumps(
    awkward.payload(CUSTOMERS, "c", (7, "Lan", "01", None), pos=4)
)


@pytest.mark.parametrize(
    ("value", "reason"),
    [
        (CUSTOMER_PAYLOAD, None),
        (CUSTOMER_PAYLOAD.replace('"name"', '"name": "x", "name"'), None),
        (CUSTOMER_PAYLOAD.replace('"Lan"', '{"deep": [1, {"a": null}]}'), None),
        (CUSTOMER_PAYLOAD.replace('"Lan"', '{"twice": 1, "twice": 2}'), None),
        (CUSTOMER_PAYLOAD.replace('"ts_ms"', '"ts_ms": "soon", "ts_ms"'), None),
        (CUSTOMER_PAYLOAD.replace('"id": 7', '"id": "7"'), "no_key"),
        (CUSTOMER_PAYLOAD.replace('"id": 7', '"id": 7.0'), "no_key"),
        (CUSTOMER_PAYLOAD.replace('"log-bin.000001"', "1.5"), "no_position"),
        (CUSTOMER_PAYLOAD.replace('"log-bin.000001"', '"000001"'), "no_position"),
        (CUSTOMER_PAYLOAD.replace('"row": 0', '"row": 2147483648'), "no_position"),
        (CUSTOMER_PAYLOAD.replace('"op": "c"', '"op": "C"'), "no_row_change"),
        (CUSTOMER_PAYLOAD.replace('"op"', '"payload": null, "op"'), "no_row_change"),
        (CUSTOMER_PAYLOAD.replace('"Lan"', "Lan"), "malformed"),
        (CUSTOMER_PAYLOAD.replace('"Lan"', "'Lan'"), "malformed"),
        (CUSTOMER_PAYLOAD.replace('"pos": 4', '"pos": NaN'), "malformed"),
        (CUSTOMER_PAYLOAD.replace('"pos": 4', '"pos": 04'), "malformed"),
        (CUSTOMER_PAYLOAD + "]", "malformed"),
        (CUSTOMER_PAYLOAD + ',"more":1', "malformed"),
    ],
)
def test_decode_accepts_only_strict_json_with_valid_types(spark, value, reason):
    decoded_df = decode(
        spark.createDataFrame(make_message_rows(value), FEED_SCHEMAS["topic_messages"]),
        columns=CUSTOMERS.columns,
    )
    assert decoded_df.first().reason == reason
    if reason is None:
        assert collect_sorted_rows(
            decoded_df.select(*image_columns(CUSTOMERS, ["id", "phone_number"]))
        ) == [(7, "01")]


def test_schema_drift_counts_duplicate_json_key_once(spark, tmp_path):
    duplicate_key_payload = CUSTOMER_PAYLOAD.replace(
        '"name"', '"note": 1, "note": null, "name"'
    )
    data_dir = awkward.write_tables(
        tmp_path,
        {"topic_messages": make_message_rows(duplicate_key_payload, CUSTOMER_PAYLOAD)},
    )
    drift_df = schema_drift_report(spark, data_dir).filter(~col("is_declared"))
    assert collect_sorted_rows(
        drift_df.select("member_name", "n_present", "n_absent")
    ) == [("note", 1, 1)]


def test_erasure_removes_pii_preserves_change_events_and_is_idempotent(spark, tmp_path):
    def make_message(op: str, customer_id: int, name: str, phone, pos: int) -> str:
        payload = awkward.payload(CUSTOMERS, op, (customer_id, name, phone, None), pos)
        return json.dumps({"schema": {"name": "Envelope"}, "payload": payload})

    delete_msg = make_message("d", 7, "Secret", 5550123, 2)
    duplicate_op_msg = make_message("u", 7, "Secret", "5550123", 1).replace(
        '"op": "u"', '"op": "u", "op": "u"'
    )
    insert_msg = make_message("c", 8, "Open", "0123", 3)
    keyed_values = [
        (7, duplicate_op_msg),
        (7, delete_msg),
        (7, delete_msg[:-20]),
        (7, None),
        (8, insert_msg),
        (8, "{"),
    ]
    msg_time = awkward.DST_GAP_START
    messages = [
        ("mysql.cafe.customers", 0, offset, msg_time, f'{{"id":{key}}}', value)
        for offset, (key, value) in enumerate(keyed_values)
    ]
    data_dir = awkward.write_tables(
        tmp_path, {"topic_messages": messages, "customers": [(7, "Secret", "5550123")]}
    )
    first_run_dir = str(tmp_path / "once")
    rerun_dir = str(tmp_path / "twice")
    assert collect_sorted_rows(
        customer_erasure(spark, data_dir, first_run_dir)
    ) == collect_sorted_rows(customer_erasure(spark, first_run_dir, rerun_dir))
    erased_tables = open_tables(spark, first_run_dir)
    rerun_tables = open_tables(spark, rerun_dir)
    assert all(
        collect_sorted_rows(erased_tables[name])
        == collect_sorted_rows(rerun_tables[name])
        for name in PII_TABLES
    )

    output_text = str(
        [
            pq.read_table(path).to_pylist()
            for path in (tmp_path / "once").rglob("*.parquet")
        ]
    )
    assert (
        "Secret" not in output_text
        and "5550123" not in output_text
        and output_text.count("Envelope") == 2
    )
    assert [
        value
        for _, value in collect_sorted_rows(
            erased_tables["topic_messages"].select("msg_offset", "msg_value")
        )
    ][2:] == [
        "",
        *(value for _, value in keyed_values[3:]),
    ]
    before_df, after_df = (
        decode(open_tables(spark, directory)["topic_messages"])
        for directory in (data_dir, first_run_dir)
    )
    assert collect_sorted_rows(
        before_df.drop("msg_value", "image")
    ) == collect_sorted_rows(after_df.drop("msg_value", "image"))
    with pytest.raises(FileExistsError):
        customer_erasure(spark, data_dir, first_run_dir)
