"""Convert a crawl with page ids in its responses from ARC to WARC, and report how each page was stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    regexp_extract,
    struct,
    when,
)

from tillflow.llm.arc import convert_to_warc
from tillflow.llm.warc import read_warc
from tillflow.operators.joins import join_many_to_one
from tillflow.scratch import materialize

# The HTTP header in which the crawler records the page id.
PAGE_ID_HEADER = "X-Page-Id"


def convert_crawl(spark: SparkSession, arc_path: str, warc_path: str) -> DataFrame:
    """Convert a crawl with `convert_to_warc`, deduplicating payloads so that the largest page id is the response.

    Returns one row per response or revisit read back from `warc_path`, with `page_id`, the `payload_bytes` and
    `payload_digest` of the full payload, `record_type`, and for revisits the original page id in `refers_to`. Empty
    payloads count as duplicates. Pages without an id get a null `page_id` and the lowest precedence. Repeated pages
    each get a row, and the first in archive order is the response. An empty crawl returns no rows.
    """
    page_id_desc = struct(_extract_page_id().isNull(), bitwise_not(_extract_page_id()))
    convert_to_warc(
        spark, arc_path, warc_path, min_revisit_bytes=0, precedence=page_id_desc
    )
    valid_df = read_warc(spark, warc_path, with_payload=False).filter(
        col("problem").isNull()
    )
    records_df = materialize(
        valid_df.filter(col("record_type").isin("response", "revisit")).select(
            _extract_page_id().alias("page_id"),
            "record_id",
            "record_type",
            "refers_to",
            "payload_bytes",
            "payload_digest",
        )
    )
    originals_df = records_df.filter(col("record_type") == "response").select(
        col("record_id").alias("refers_to"),
        struct("page_id", "payload_bytes").alias("original"),
    )
    # Responses use their own record id as the join key, which avoids skew on null keys.
    keyed_df = records_df.withColumn("refers_to", coalesce("refers_to", "record_id"))
    return join_many_to_one(keyed_df, originals_df, "refers_to").select(
        "page_id",
        "original.payload_bytes",
        "payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("original.page_id")).alias(
            "refers_to"
        ),
    )


def _extract_page_id() -> Column:
    return regexp_extract(
        col("http_headers").cast("string"), rf"{PAGE_ID_HEADER}: (-?\d+)", 1
    ).try_cast("long")
