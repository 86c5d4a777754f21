"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.util import inheritable_thread_target

from tillflow.sources.files import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")
Stage = Callable[[DataFrame], DataFrame]

SCRATCH_DIR_CONF_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
# For large intermediate files. Slightly slower than Spark's default codec, but compresses JSON and ids much better.
HIGH_COMPRESSION_CODEC = "zstd"


def shared_folder(spark: SparkSession) -> str:
    """Return the shared scratch directory (`spark.checkpoint.dir`). Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(SCRATCH_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SCRATCH_DIR_CONF_KEY} to a folder that all executors can reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="tillflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Write `frame` to Parquet and read it back, so that it is computed only once.

    Downstream steps benefit from column pruning, and the optimizer uses the actual size to choose join strategies.
    """
    path = path or new_scratch_path(frame.sparkSession, "step")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like `materialize` whose output is deleted when the context exits."""
    staging_dir = Folder(spark, new_scratch_path(spark, "staging"))

    def stage(frame: DataFrame) -> DataFrame:
        frame.write.parquet(
            path := staging_dir / uuid.uuid4().hex, compression=HIGH_COMPRESSION_CODEC
        )
        # Read with `spark` rather than the DataFrame's own session, since stateful streaming sessions disable AQE.
        return spark.read.schema(frame.schema).parquet(path)

    try:
        yield stage
    finally:
        staging_dir.discard()


def checkpoint(frame: DataFrame) -> DataFrame:
    """Truncate the lineage of `frame` with a reliable checkpoint. Cheaper than `materialize` inside loops."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def run_with_metrics(
    frame: DataFrame, action: Callable[[DataFrame], Result], **metrics: Column
) -> tuple[Result, dict[str, Any]]:
    """Run `action` on `frame` and compute aggregates over its rows in the same pass."""
    observation = Observation()
    result = action(
        frame.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return result, observation.get


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` to each item, submitting the Spark jobs concurrently so that small jobs can use idle cores."""
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
