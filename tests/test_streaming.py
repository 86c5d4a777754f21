"""Tests that streaming results are independent of micro-batch boundaries and restarts. All messages are synthetic."""

from __future__ import annotations

import json
import os
import random
import shutil
from collections.abc import Iterator
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from tests import awkward
from tests.support import assert_matches_sql, connect_duckdb, collect_sorted_rows
from tillflow.schema import ORDER_DETAILS, ORDER_HEADERS
from tillflow.sources.dataset import FEED_SCHEMAS, open_tables
from tillflow.sources.warehouse import Transaction, Warehouse
from tillflow.statements import load_expected_sql
from tillflow.streaming import runner
from tillflow.streaming.archive import (
    ARCHIVED_DEAD_LETTERS,
    archive_messages,
    build_archive_report,
)
from tillflow.streaming.live_totals import VISITS, track_visits
from tillflow.streaming.order_flow import order_flow_end_to_end
from tillflow.streaming.readiness import (
    ALERTS,
    READY_TOPIC,
    publish_ready_orders,
    order_ready_stream,
    read_ready_notifications,
    ready_topic,
    watch_for_timeouts,
)
from tillflow.streaming.runner import read_table_stream
from tillflow.streaming.traffic import TRAFFIC, topic_traffic_stream, track_traffic

START_TIME = awkward.DST_GAP_START


def write_incremental_archives(
    folder: Path, table_names: list[str], n_steps: int
) -> Iterator[str]:
    """Write the edge-case tables, adding one file per step to each named table. Only order requests arrive in order."""
    rows = awkward.tables()
    awkward.write_tables(folder / "whole", rows)
    for name in awkward.SCHEMAS.keys() - table_names:
        (folder / f"{name}.parquet").symlink_to(folder / "whole" / f"{name}.parquet")
    for step in range(n_steps):
        for name in table_names:
            table = pq.read_table(folder / "whole" / f"{name}.parquet")
            indices = list(range(len(table)))
            if name != "order_requests":
                random.Random(0).shuffle(indices)
            step_indices = indices[
                step * len(indices) // n_steps : (step + 1) * len(indices) // n_steps
            ]
            (folder / f"{name}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                table.take(step_indices), folder / f"{name}.parquet" / f"{step}.parquet"
            )
        yield str(folder)


def header(
    order_id: str,
    pos: int,
    op: str = "c",
    size: int = 1,
    status: str | None = None,
    minutes: int = 0,
) -> dict:
    row = (order_id, START_TIME, 1, 1, 1, size, status)
    return awkward.payload(
        ORDER_HEADERS, op, row, pos, START_TIME + timedelta(minutes=minutes)
    )


def line(order_id: str, product_id: str, pos: int, minutes: int = 0) -> dict:
    row = (order_id, product_id, 1, 0, 100, 0)
    return awkward.payload(
        ORDER_DETAILS, "c", row, pos, START_TIME + timedelta(minutes=minutes)
    )


class MessageFolder:
    """A file-based streaming source that tests write messages to, one file at a time."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.offset = 0
        self.warehouse = Warehouse(spark, str(folder / "tables"))

    def deliver(self, *values: dict | str | None, at=START_TIME):
        payloads = [
            json.dumps(value) if isinstance(value, dict) else value for value in values
        ]
        rows = [
            ("t", 0, self.offset + i, at, None, payload)
            for i, payload in enumerate(payloads)
        ]
        awkward.write_tables(
            self.folder / "inbox" / str(self.offset), {"topic_messages": rows}
        )
        self.offset += len(rows)
        return self.stream()

    def stream(self):
        reader = self.spark.readStream.schema(FEED_SCHEMAS["topic_messages"]).option(
            "recursiveFileLookup", "true"
        )
        return reader.option("pathGlobFilter", "topic_messages.parquet").parquet(
            str(self.folder / "inbox")
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return MessageFolder(spark, tmp_path)


def test_modified_source_file_is_rejected_until_checkpoint_is_reset(
    spark, awkward_dir, tmp_path
):
    rows = awkward.tables()
    out_dir = str(tmp_path / "out")
    data_dir = awkward.write_tables(
        tmp_path / "in", {"topic_messages": rows["topic_messages"][:100]}
    )
    topic_traffic_stream(spark, data_dir, out_dir)
    with pytest.raises(ValueError, match="topic_messages.parquet has changed"):
        topic_traffic_stream(
            spark, awkward.write_tables(tmp_path / "in", rows), out_dir
        )
    assert Warehouse(spark, out_dir).snapshot().version == 1
    shutil.rmtree(tmp_path / "out" / runner.CHECKPOINTS_DIR)
    rebuilt_df = topic_traffic_stream(spark, data_dir, out_dir)
    assert_matches_sql(
        rebuilt_df, load_expected_sql("topic_traffic_stream"), awkward_dir
    )


def test_clock_regression_fails_stream_before_reading(inbox, monkeypatch):
    track_traffic(inbox.deliver("a"), inbox.warehouse)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="clock"):
        patch.setattr(runner, "time", SimpleNamespace(time_ns=lambda: 10**18))
        track_traffic(inbox.deliver("b"), inbox.warehouse)
    track_traffic(inbox.stream(), inbox.warehouse)
    assert collect_sorted_rows(inbox.warehouse[TRAFFIC].select("n_messages")) == [(2,)]


def test_archive_deduplicates_messages_and_reports_expired_unread_offsets(
    spark, inbox, tmp_path
):
    archive_messages(
        inbox.deliver(header("A", 1), None),
        inbox.warehouse,
        progress_dir=str(tmp_path / "progress"),
    )
    before = inbox.warehouse.snapshot()
    shutil.copytree(inbox.folder / "inbox" / "0", inbox.folder / "inbox" / "again")
    for values in (["lost"], ["{", header("B", 2)]):
        inbox.deliver(*values)
    for expired_dir in ("0", "2"):
        shutil.rmtree(inbox.folder / "inbox" / expired_dir)
    for _ in range(2):
        archive_messages(
            inbox.stream(), inbox.warehouse, progress_dir=str(tmp_path / "progress")
        )
    expired_df = (
        spark.range(3)
        .select(lit("t"), lit(0), "id")
        .toDF("topic", "msg_partition", "msg_offset")
    )
    assert collect_sorted_rows(
        build_archive_report(before, inbox.warehouse.snapshot(), expired_df)
    ) == [("t", 0, 2, 4, 2, 4, 1)]
    assert collect_sorted_rows(
        inbox.warehouse[ARCHIVED_DEAD_LETTERS].select("reason")
    ) == [("malformed",), ("tombstone",)]
    assert collect_sorted_rows(
        topic_traffic_stream(spark, inbox.warehouse.root.path).select("n_messages")
    ) == [(4,)]


def test_traffic_counts_messages_that_arrive_days_late(spark, tmp_path):
    inbox = MessageFolder(spark, tmp_path)
    for days in (9, 8, 0):
        track_traffic(
            inbox.deliver("a", None, at=START_TIME + timedelta(days=days)),
            inbox.warehouse,
        )
    assert (
        collect_sorted_rows(
            inbox.warehouse[TRAFFIC].select("n_messages", "n_tombstones", "value_bytes")
        )
        == [(2, 1, 1)] * 3
    )


@pytest.mark.parametrize("n_steps", [1, 4])
def test_ready_orders_are_published_exactly_once(spark, awkward_dir, tmp_path, n_steps):
    *_, data_dir = write_incremental_archives(tmp_path, ["topic_messages"], n_steps)
    notifications = collect_sorted_rows(
        order_ready_stream(spark, data_dir, files_per_batch=1)
    )
    expected = {
        row[0]: row
        for row in connect_duckdb(awkward_dir)
        .sql(load_expected_sql("orders_ever_ready"))
        .fetchall()
    }
    assert sorted(row[0] for row in notifications) == sorted(expected)
    for row in notifications:
        *expected_values, expect_exact_match = expected[row[0]]
        assert (
            row == tuple(expected_values)
            if expect_exact_match
            else row[1] <= row[2] <= expected_values[2]
        )


def test_order_is_published_in_the_batch_that_completes_it(inbox):
    topic = ready_topic(inbox.warehouse)
    incomplete_order = [header("C", 5, size=3), line("C", "P1", 6)]
    batches = [
        (
            [
                header("A", 1, size=2),
                line("A", "P1", 2),
                line("B", "P2", 4),
                *incomplete_order,
            ],
            [],
        ),
        ([line("A", "P1", 2), header("B", 3), line("D", "P3", 7)], [("B", 1, 100)]),
        (
            [line("A", "P2", 8), line("B", "P2", 4), header("B", 3), header("E", 9)],
            [("A", 2, 200), ("B", 1, 100)],
        ),
    ]
    for messages, expected in batches:
        publish_ready_orders(inbox.deliver(*messages), inbox.warehouse, topic)
        assert (
            collect_sorted_rows(
                read_ready_notifications(topic).select(
                    "order_id", "lines_seen", "order_total"
                )
            )
            == expected
        )
    keys = [f'{{"order_id":"{order_id}"}}' for order_id in "AB"]
    assert collect_sorted_rows(topic.read().select("topic", "msg_key")) == [
        (READY_TOPIC, key) for key in keys
    ]


def test_failure_between_publish_and_commit_does_not_duplicate_notifications(
    inbox, monkeypatch
):
    topic = ready_topic(inbox.warehouse)
    stream = inbox.deliver(header("A", 1), line("A", "P", 2), header("B", 3))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Transaction, "write_files", lambda _: 1 / 0)
        publish_ready_orders(stream, inbox.warehouse, topic)
    assert read_ready_notifications(topic).count() == 1
    publish_ready_orders(inbox.deliver(line("B", "P", 4)), inbox.warehouse, topic)
    assert collect_sorted_rows(read_ready_notifications(topic).select("order_id")) == [
        ("A",),
        ("B",),
    ]


def test_checkpoint_loss_does_not_duplicate_notifications(inbox):
    topic = ready_topic(inbox.warehouse)
    publish_ready_orders(
        inbox.deliver(header("A", 1), line("A", "P", 2), header("B", 3)),
        inbox.warehouse,
        topic,
    )
    shutil.rmtree(inbox.folder / "tables" / runner.CHECKPOINTS_DIR)
    publish_ready_orders(inbox.deliver(line("B", "P", 4)), inbox.warehouse, topic)
    assert collect_sorted_rows(read_ready_notifications(topic).select("order_id")) == [
        ("A",),
        ("B",),
    ]


def test_committed_batch_is_skipped_on_replay(
    spark, awkward_dir, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    original_commit = Warehouse._commit
    for data_dir in write_incremental_archives(
        tmp_path / "in", [ORDER_HEADERS.name], n_steps=3
    ):
        stream = read_table_stream(
            open_tables(spark, data_dir), ORDER_HEADERS.name, warehouse.root
        )
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(
                Warehouse, "_commit", lambda *args: (original_commit(*args), 1 / 0)
            )
            track_visits(stream, warehouse)
        track_visits(stream, warehouse)
    assert_matches_sql(
        warehouse[VISITS].drop("day"),
        load_expected_sql("customer_visit_stream"),
        awkward_dir,
    )


def test_late_message_retracts_alert(inbox):
    def process_and_collect_alerts(*messages):
        watch_for_timeouts(inbox.deliver(*messages), inbox.warehouse)
        return collect_sorted_rows(inbox.warehouse[ALERTS].select("order_id", "reason"))

    assert (
        process_and_collect_alerts(
            header("A", 1), line("B", "P", 2), header("X", 3, size=0, minutes=60)
        )
        == []
    )
    assert process_and_collect_alerts(header("Y", 9, size=0, minutes=61)) == [
        ("A", "lines_missing"),
        ("B", "no_header"),
    ]
    assert process_and_collect_alerts(
        line("A", "P", 4, minutes=60), header("B", 10, minutes=61)
    ) == [("B", "no_header")]


def test_order_flow_is_idempotent(spark, awkward_dir, tmp_path):
    order_flow_end_to_end(spark, awkward_dir, str(tmp_path))
    n_published = spark.read.parquet(str(tmp_path / "change_topics")).count()
    rerun_df = order_flow_end_to_end(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        rerun_df, load_expected_sql("order_flow_end_to_end"), awkward_dir
    )
    snapshot = Warehouse(spark, str(tmp_path)).snapshot()
    assert spark.read.parquet(str(tmp_path / "change_topics")).count() == n_published
    assert (
        n_published
        == snapshot[ORDER_HEADERS.name].count() + snapshot[ORDER_DETAILS.name].count()
    )


def test_order_with_negative_request_number_is_published(spark, tmp_path):
    request = (-5, "early", START_TIME, 1, 1, 1, [{"product_id": "A", "quantity": 1}])
    data_dir = awkward.write_tables(
        tmp_path, {**awkward.tables(), "order_requests": [request]}
    )
    assert collect_sorted_rows(
        order_flow_end_to_end(spark, data_dir).select("order_id")
    ) == [("early",)]
