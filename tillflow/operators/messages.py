"""Decode JSON messages from the CDC topics. All operators support both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    lit,
    nullif,
    regexp_extract,
    struct,
    when,
)

from tillflow.functions.barrier import pushdown_barrier
from tillflow.functions.json_values import (
    has_member,
    mentions,
    parse_object,
    get_valid_object,
    cast_wire_value,
    wire_type,
)
from tillflow.functions.labels import first_matching_label
from tillflow.functions.times import from_epoch_millis
from tillflow.operators.row_log import (
    DATABASE,
    DELETE,
    INSERT,
    POSITION_COLUMNS,
    SNAPSHOT,
    UPDATE,
    dispatch_by_table,
    is_delete,
)
from tillflow.schema import CDC_TABLES, ORDER_DETAILS, TABLES, Table

MESSAGE_ID_COLUMNS = ("topic", "msg_partition", "msg_offset")
ROW_OPS = (SNAPSHOT, INSERT, UPDATE, DELETE)

_FIELDS = [field for table in TABLES for field in table.fields]
# The type used to parse each row image field. All tables share one schema, so each message is parsed only once.
_JSON_FIELD_TYPES = {
    field.source_name: wire_type(
        *(
            other.data_type
            for other in _FIELDS
            if other.source_name == field.source_name
        )
    )
    for field in _FIELDS
}
_SOURCE_SCHEMA = "struct<db: string, table: string, file: variant, pos: bigint, row: int, ts_ms: bigint>"


def _payload_schema(tables: Sequence[Table], columns: Sequence[str]) -> str:
    """Build the payload DDL schema, with row images pruned to the row keys of `tables` and the given `columns`."""
    selected_fields = {"product_id"}
    for table in tables:
        selected_fields.update(
            field.source_name
            for field in table.fields
            if field.name in (*table.row_key, *columns)
        )
    image_schema = (
        "struct<"
        + ", ".join(
            f"`{name}`: {_JSON_FIELD_TYPES[name]}" for name in sorted(selected_fields)
        )
        + ">"
    )
    return f"before: {image_schema}, after: {image_schema}, source: {_SOURCE_SCHEMA}, op: string"


def _parse_payload(messages_df: DataFrame, payload_schema: str) -> DataFrame:
    """Add the parsed `payload`, and `unreadable`: the reason the message could not be parsed, or null."""
    raw_json = col("msg_value")
    root = col("_root")
    message_schema = f"payload: struct<{payload_schema}>, {payload_schema}"
    is_wrapped = root["payload"].isNotNull() | has_member(raw_json, "payload")
    # Drop the parsed document immediately, or rows would have too many fields for whole-stage codegen.
    return (
        messages_df.withColumn("_parsed", parse_object(raw_json, message_schema))
        .withColumn("_root", get_valid_object(col("_parsed"), raw_json))
        .select(
            *messages_df.columns,
            when(is_wrapped, root["payload"])
            .otherwise(root.dropFields("payload"))
            .alias("payload"),
            first_matching_label(
                {"tombstone": raw_json.isNull(), "malformed": root.isNull()}
            ).alias("unreadable"),
        )
    )


def decode(
    messages_df: DataFrame,
    tables: Sequence[Table] = TABLES,
    columns: Sequence[str] = (),
    database: str = DATABASE,
) -> DataFrame:
    """Decode each message into a change event for `tables`, with a `reason` if it cannot be applied.

    Adds `table_name`, `op`, the log position, `committed_at`, the row key as `row_id` and `product_id` (empty except
    for order lines), and `image`: the before image for deletes and the after image otherwise. The image holds the row
    key and the given `columns`; read them with `image_column`. The message value may be a bare payload or wrapped in
    a schema envelope.
    """
    source = col("payload.source")
    file_number = regexp_extract(
        cast_wire_value(source["file"], "variant", "string"), r"\.([0-9]+)\z", 1
    )
    product_id = when(
        is_table(ORDER_DETAILS), image_column(ORDER_DETAILS, "product_id")
    ).otherwise("")
    parsed_df = (
        _parse_payload(messages_df, _payload_schema(tables, columns))
        .withColumns(
            {
                "op": col("payload.op"),
                "table_name": source["table"],
                "log_file": nullif(file_number, lit("")).try_cast("bigint"),
                "log_pos": source["pos"],
                "log_row": source["row"],
                "committed_at": from_epoch_millis(source["ts_ms"]),
            }
        )
        .withColumn(
            "image",
            when(is_delete(), col("payload.before")).otherwise(col("payload.after")),
        )
        .withColumns(
            {
                "row_id": dispatch_by_table(
                    lambda table: image_column(table, table.message_key).cast("string"),
                    tables,
                ),
                "product_id": product_id,
            }
        )
    )
    is_captured = (source["db"] == database) & col("table_name").isin(
        *(table.source_name for table in tables)
    )
    rejection_reason = first_matching_label(
        {
            "no_row_change": ~coalesce(col("op").isin(*ROW_OPS), lit(False)),
            "out_of_scope": ~coalesce(is_captured, lit(False)),
            "no_position": expr(
                " OR ".join(f"{name} IS NULL" for name in POSITION_COLUMNS)
            ),
            "no_key": col("row_id").isNull() | col("product_id").isNull(),
        }
    )
    reason = coalesce("unreadable", rejection_reason).alias("reason")
    event_columns = [
        "table_name",
        "op",
        *POSITION_COLUMNS,
        "committed_at",
        "row_id",
        "product_id",
        "image",
    ]
    return parsed_df.select(
        *messages_df.columns, pushdown_barrier(reason, *event_columns)
    )


def change_messages(
    messages_df: DataFrame,
    tables: Sequence[Table] = TABLES,
    columns: Sequence[str] = (),
    ops: Sequence[str] = ROW_OPS,
    database: str = DATABASE,
) -> DataFrame:
    """Return the decoded messages that apply one of `ops` to a row of `tables`, including redeliveries."""
    if len(tables) < len(TABLES):
        # Prefilter to skip parsing: a relevant message contains the table name literally or has a Unicode escape.
        raw_json = col("msg_value")
        prefilters = [
            *(mentions(raw_json, table.source_name) for table in tables),
            raw_json.contains("\\u"),
        ]
        messages_df = messages_df.filter(reduce(or_, prefilters))
    decoded_df = decode(messages_df, tables, columns, database)
    return decoded_df.filter(col("reason").isNull() & col("op").isin(*ops)).drop(
        "reason"
    )


def with_image_json(changes_df: DataFrame) -> DataFrame:
    """Add `before_json` and `after_json`: the raw row images of each change message, including unknown fields."""
    images_schema = "before: string, after: string"
    raw_images = col("_texts")
    json_columns = (
        raw_images[side].alias(f"{side}_json") for side in ("before", "after")
    )
    return (
        changes_df.withColumn(
            "_texts",
            from_json(
                "msg_value",
                f"struct<payload: struct<{images_schema}>, {images_schema}>",
            ),
        )
        .withColumn(
            "_texts", coalesce(raw_images["payload"], raw_images.dropFields("payload"))
        )
        .select(*changes_df.columns, pushdown_barrier(*json_columns))
    )


def is_table(table: Table) -> Column:
    return col("table_name") == table.source_name


def image_column(table: Table, name: str) -> Column:
    """Extract a column of `table` from a decoded message's row image, or null if it is missing or mistyped."""
    field = table[name]
    return cast_wire_value(
        col("image")[field.source_name],
        _JSON_FIELD_TYPES[field.source_name],
        field.data_type,
    ).alias(name)


def image_columns(table: Table, names: Sequence[str]) -> list[Column]:
    """Extract the named columns from the row image. They are null for messages from other tables."""
    return [
        when(is_table(table), image_column(table, name)).alias(name) for name in names
    ]


def value_columns(tables: Sequence[Table] = CDC_TABLES) -> dict[str, Table]:
    """Map each non-key column to a table that has it. Shared columns, such as `updated_at`, have the same type."""
    return {name: table for table in tables for name in table.value_columns}


def image_value_columns(tables: Sequence[Table] = CDC_TABLES) -> list[Column]:
    """Extract the `value_columns` from the row image, so one DataFrame can hold typed rows of all `tables`."""
    return [image_column(table, name) for name, table in value_columns(tables).items()]


def select_table_rows(
    changes_df: DataFrame, table: Table, *passthrough_columns: str
) -> DataFrame:
    """Select one table's rows and `passthrough_columns`. The input needs `image_value_columns` and the row key."""
    key = col("row_id").cast(table[table.message_key].data_type)
    return (
        changes_df.filter(is_table(table))
        .withColumn(table.message_key, key)
        .select(*table.columns, *passthrough_columns)
    )


def log_order() -> Column:
    """Return the sort key for decoded messages: log position, then snapshots before changes, then arrival order."""
    return struct(
        *POSITION_COLUMNS,
        (col("op") != SNAPSHOT).alias("is_change"),
        *MESSAGE_ID_COLUMNS,
    )
