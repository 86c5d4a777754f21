"""Test that the archiver deduplicates without sorting all scanned messages. All messages are synthetic."""

from __future__ import annotations

import pytest

from tests.awkward import EPOCH
from tests.support import collect_sorted_rows
from tillflow.operators.messages import MESSAGE_ID_COLUMNS
from tillflow.sources.dataset import FEED_SCHEMAS
from tillflow.sources.files import build_file_stream_reader
from tillflow.sources.warehouse import Warehouse
from tillflow.streaming import archive

MESSAGE_SCHEMA = FEED_SCHEMAS["topic_messages"]


@pytest.fixture
def archived(spark, tmp_path, monkeypatch):
    """Provide a function that archives messages by (topic, partition, offset) and returns the stored IDs and physical plan."""

    def run_archiver(message_ids):
        plans = []
        original_commit_batches = archive.commit_batches

        def spy_commit_batches(stream, warehouse, name, apply, *args, **kwargs):
            def spy_apply(txn, batch):
                original_stage = txn.stage

                def spy_stage(df):
                    plans.append(df._jdf.queryExecution().executedPlan().toString())
                    return original_stage(df)

                txn.stage = spy_stage
                apply(txn, batch)

            original_commit_batches(stream, warehouse, name, spy_apply, *args, **kwargs)

        monkeypatch.setattr(archive, "commit_batches", spy_commit_batches)
        input_dir = str(tmp_path / "inbox")
        warehouse = Warehouse(spark, str(tmp_path / "archive"))
        spark.createDataFrame(
            [(*message_id, EPOCH, None, "{}") for message_id in message_ids],
            MESSAGE_SCHEMA,
        ).write.parquet(input_dir)
        archive.archive_messages(
            build_file_stream_reader(spark).schema(MESSAGE_SCHEMA).parquet(input_dir),
            warehouse,
        )
        return (
            collect_sorted_rows(warehouse[archive.ARCHIVE].select(*MESSAGE_ID_COLUMNS)),
            plans[0],
        )

    return run_archiver


def edge_case_coordinates():
    message_ids = [("t", 0, offset) for offset in range(3000)] + [
        ("T", 0, 1),
        (None, 0, 1),
        ("t", None, None),
    ]
    return sorted(message_ids, key=repr)


def test_deduplicates_without_sorting_before_shuffle(archived):
    stored_ids, plan = archived(edge_case_coordinates() * 2)
    assert stored_ids == edge_case_coordinates()
    assert plan.count("Exchange") == 1 and "Sort" not in plan.partition("Exchange")[2]


def test_only_hot_keys_are_deduplicated_before_shuffle(archived):
    stored_ids, plan = archived(
        edge_case_coordinates() * 2 + [("t", None, None)] * 1500
    )
    assert stored_ids == edge_case_coordinates()
    _, regular_key_plan, hot_key_plan = plan.split("Exchange")
    assert (
        "Sort" not in regular_key_plan.partition("FileScan")[0]
        and "SortAggregate" in hot_key_plan
    )
