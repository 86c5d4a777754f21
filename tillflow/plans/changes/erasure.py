"""Erase the names and phone numbers of closed accounts from the exports, the row log and the archived topics."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    flatten,
    from_json,
    lit,
    max_by,
    parse_json,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    to_variant_object,
    transform_values,
    try_parse_json,
    when,
)

from tillflow.functions.barrier import pushdown_barrier
from tillflow.functions.json_values import cast_wire_value
from tillflow.operators.events import TOPIC_PREFIX
from tillflow.operators.integrity import Tables
from tillflow.operators.joins import join_many_to_one
from tillflow.operators.messages import change_messages, decode, is_table, log_order
from tillflow.operators.row_log import (
    DATABASE,
    image,
    is_change,
    is_delete,
    position,
    extract_table_changes,
)
from tillflow.registry import job
from tillflow.schema import CUSTOMERS
from tillflow.sources.dataset import open_tables
from tillflow.sources.warehouse import Warehouse, open_output_warehouse

ERASED_PLACEHOLDER = "erased"
# Maps each PII column to the report column that lists its values.
PII_COLUMNS = {"name": "names", "phone_number": "phones"}
EXPORT_TABLES = (CUSTOMERS.name, "customers_resync")
PII_TABLES = (*EXPORT_TABLES, "binlog_rows", "topic_messages")

_CUSTOMER_TOPIC = f"{TOPIC_PREFIX}.{DATABASE}.{CUSTOMERS.source_name}"
_JSON_OBJECT_TYPE = "map<string, variant>"
_IMAGE_FIELDS = ("before", "after")


def find_closed_accounts(source: Tables) -> DataFrame:
    """Return the `id` of each customer whose latest change is a delete. Topics take precedence over the row log."""
    changes = extract_table_changes(source["binlog_rows"], CUSTOMERS)
    log_state = changes.groupBy("id").agg(max_by(is_delete(), position()).alias("was"))
    topic_state = (
        change_messages(source["topic_messages"], [CUSTOMERS])
        .groupBy(col("row_id").cast("bigint").alias("id"))
        .agg(max_by(is_delete(), log_order()).alias("now"))
    )
    return (
        log_state.join(topic_state, "id", "full")
        .filter(coalesce("now", "was"))
        .select("id")
    )


def erase_closed_accounts(source: Tables, warehouse: Warehouse) -> None:
    """Write copies of the four PII tables in one commit, replacing the PII of closed accounts with `erased`.

    All rows, positions, offsets and keys are preserved. An undecodable value under a closed account's key on the
    customer topic is replaced with an empty string. Only ids are ever staged. Raises `FileExistsError` if the warehouse
    already has any of the tables, since their earlier versions would be retained.
    """
    with warehouse.transaction() as txn:
        if existing_tables := [name for name in PII_TABLES if name in txn.before]:
            raise FileExistsError(
                f"{warehouse.root.path} has {existing_tables[0]} already: erase into a new folder"
            )
        closed_accounts = (
            txn.stage(find_closed_accounts(source))
            .toDF("account")
            .withColumn("is_closed", lit(True))
        )

        def with_closed_flag(df: DataFrame, customer_id: Column) -> DataFrame:
            return join_many_to_one(
                df.withColumn("account", customer_id),
                closed_accounts,
                "account",
                "left",
            )

        for name in EXPORT_TABLES:
            redacted = {
                column: _redact_if_closed(col(column)) for column in PII_COLUMNS
            }
            txn.append(
                name,
                with_closed_flag(source[name], col("id"))
                .withColumns(redacted)
                .select(*CUSTOMERS.columns),
            )

        log = with_closed_flag(
            source["binlog_rows"], when(is_change(CUSTOMERS), image(CUSTOMERS)["id"])
        )
        log = log.withColumns(
            {field: _redact_log_row(col(field)) for field in ("old_row", "new_row")}
        )
        txn.append("binlog_rows", log.select(*source["binlog_rows"].columns))

        messages = with_closed_flag(
            decode(source["topic_messages"]), _message_customer_id()
        )
        redacted_value = when(
            col("reason").isNull(), _redact_message(col("msg_value"))
        ).otherwise("")
        messages = messages.withColumn(
            "msg_value",
            when(col("is_closed"), redacted_value).otherwise(col("msg_value")),
        )
        txn.append("topic_messages", messages.select(*source["topic_messages"].columns))


def _redact_if_closed(value: Column) -> Column:
    return when(col("is_closed") & value.isNotNull(), ERASED_PLACEHOLDER).otherwise(
        value
    )


def _redact_log_row(row: Column) -> Column:
    for column in PII_COLUMNS:
        path = f"{CUSTOMERS.source_name}.{column}"
        row = row.withField(path, _redact_if_closed(row[CUSTOMERS.source_name][column]))
    return row


def _message_customer_id() -> Column:
    """Return a decoded message's customer id from its row image, or from its key if its non-null value is invalid."""
    key_id = regexp_extract("msg_key", r'\A\{"id":(0|-?[1-9][0-9]*)\}\z', 1).try_cast(
        "bigint"
    )
    fallback_id = when(
        (col("topic") == _CUSTOMER_TOPIC) & col("msg_value").isNotNull(), key_id
    )
    return when(col("reason").isNotNull(), fallback_id).when(
        is_table(CUSTOMERS), col("row_id").try_cast("bigint")
    )


def _transform_json_object(
    value: Column, transform: Callable[[Column, Column], Column]
) -> Column:
    """Apply `transform(name, member)` to each member of a JSON object. Non-object values are returned unchanged."""
    members = value.try_cast(_JSON_OBJECT_TYPE)
    return when(
        members.isNotNull(), to_variant_object(transform_values(members, transform))
    ).otherwise(value)


def _redact_message(json_text: Column) -> Column:
    def redact_row_field(name: Column, member: Column) -> Column:
        # A value of the wrong type decodes as null, so overwrite it with null: a numeric phone number is still PII.
        replacement = when(
            cast_wire_value(member, "variant", "string").isNotNull(),
            f'"{ERASED_PLACEHOLDER}"',
        ).otherwise("null")
        return when(name.isin(*PII_COLUMNS), parse_json(replacement)).otherwise(member)

    def redact_payload_field(name: Column, member: Column) -> Column:
        return when(
            name.isin(*_IMAGE_FIELDS), _transform_json_object(member, redact_row_field)
        ).otherwise(member)

    def redact_root_field(name: Column, member: Column) -> Column:
        return when(
            name == "payload", _transform_json_object(member, redact_payload_field)
        ).otherwise(redact_payload_field(name, member))

    # JSON with duplicate keys can't be parsed as a variant, so fall back to redacting every string under a PII key.
    pii_pattern = rf'("(?:{"|".join(PII_COLUMNS)})"\s*:\s*)"(?:[^"\\]++|\\.)*+"'
    regex_redacted = regexp_replace(json_text, pii_pattern, f'$1"{ERASED_PLACEHOLDER}"')
    return coalesce(
        to_json(_transform_json_object(try_parse_json(json_text), redact_root_field)),
        regex_redacted,
    )


def extract_pii_records(source: Tables) -> DataFrame:
    """Return each customer record in the four PII tables, with its `source`, `id` and the PII in its row images."""

    def select_pii(
        df: DataFrame, name: str, customer_id: Column, images: list[Column], convert=lit
    ) -> DataFrame:
        values = (
            array(*(convert(row[column]) for row in images)).alias(alias)
            for column, alias in PII_COLUMNS.items()
        )
        return df.select(lit(name).alias("source"), customer_id.alias("id"), *values)

    pii_dfs = [
        select_pii(source[name], name, col("id"), [struct(*PII_COLUMNS)])
        for name in EXPORT_TABLES
    ]
    log_images = [
        col(f"{field}.{CUSTOMERS.source_name}") for field in ("old_row", "new_row")
    ]
    changes = source["binlog_rows"].filter(is_change(CUSTOMERS))
    pii_dfs.append(
        select_pii(changes, "binlog_rows", image(CUSTOMERS)["id"], log_images)
    )

    row_schema = (
        "struct<" + ", ".join(f"{column}: variant" for column in PII_COLUMNS) + ">"
    )
    images_ddl = ", ".join(f"{field}: {row_schema}" for field in _IMAGE_FIELDS)
    value = from_json(
        "msg_value", f"struct<payload: struct<{images_ddl}>, {images_ddl}>"
    ).alias("value")
    messages = change_messages(source["topic_messages"], [CUSTOMERS]).select(
        "row_id", pushdown_barrier(value)
    )
    payload = coalesce(col("value.payload"), col("value").dropFields("payload"))
    pii_dfs.append(
        select_pii(
            messages,
            "topic_messages",
            col("row_id").cast("bigint"),
            [payload[field] for field in _IMAGE_FIELDS],
            lambda member: cast_wire_value(member, "variant", "string"),
        )
    )
    return reduce(DataFrame.unionByName, pii_dfs)


@job
def customer_erasure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Erase closed accounts in copies of the four tables that retain PII after a delete, and report on the copies.

    The report has one row per source and customer, with its record count and distinct names and phones. The copies are
    valid input for any job, and rerunning this job on them changes nothing. See `erase_closed_accounts`.
    """
    warehouse = open_output_warehouse(spark, out_dir)
    erase_closed_accounts(open_tables(spark, data_dir), warehouse)
    redacted_tables = warehouse.snapshot()
    # Pre-aggregate identical records so that a high-volume account has few rows to collect.
    record_counts = (
        extract_pii_records(redacted_tables)
        .groupBy("source", "id", *PII_COLUMNS.values())
        .count()
    )
    distinct_values = (
        sort_array(array_compact(array_distinct(flatten(collect_set(name))))).alias(
            name
        )
        for name in PII_COLUMNS.values()
    )
    summary = record_counts.groupBy("source", "id").agg(
        F.sum("count").alias("n_records"), *distinct_values
    )
    return summary.join(
        find_closed_accounts(redacted_tables).withColumn("is_closed", lit(True)),
        "id",
        "left",
    ).select(
        "source",
        "id",
        col("is_closed").isNotNull().alias("is_closed"),
        "n_records",
        *PII_COLUMNS.values(),
    )
