"""Line-based ingestion of delivered CSV files, and CSV exports."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    left,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillflow.functions.csv_fields import (
    BYTE_ORDER_MARK,
    NULL_MARKER,
    is_multiline_end,
    is_multiline_start,
    is_multiline_continuation,
)
from tillflow.operators.joins import join_many_to_one
from tillflow.operators.sequences import Ordering
from tillflow.operators.switches import with_previous_state
from tillflow.scratch import Stage
from tillflow.sources.files import build_file_stream_reader, overwrite_export

# RFC 4180 with nothing trimmed. Spark's own defaults escape with backslashes and strip spaces on write.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "lineSep": "\n",
}
# Each file is written by one task and read by one task, so this bounds the work of both.
_ROWS_PER_FILE = 1_000_000


def _with_file_metadata(text_df: DataFrame, target_table: str) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        lit(target_table).alias("target_table"),
        col("value").alias("line_text"),
    )


def scan_files(spark: SparkSession, deliveries: Iterable[tuple[str, str]]) -> DataFrame:
    """Read raw lines from files, folders or globs, given as (target table, path) pairs. See `read_records`."""
    reader = spark.read.options(recursiveFileLookup=True, lineSep="\n")
    return reduce(
        DataFrame.unionByName,
        (_with_file_metadata(reader.text(path), table) for table, path in deliveries),
    )


def stream_files(
    spark: SparkSession, folder: str, target_table: str, files_per_batch: int
) -> DataFrame:
    """Stream the lines of files arriving in `folder`, like `scan_files`. Each micro-batch contains whole files."""
    reader = build_file_stream_reader(spark).options(
        maxFilesPerTrigger=files_per_batch, lineSep="\n"
    )
    return _with_file_metadata(reader.text(folder), target_table)


def assign_line_numbers(raw_df: DataFrame, stage: Stage) -> DataFrame:
    """Number the lines of each file and return them in the `csv_lines` schema. `stage` materializes a DataFrame.

    A large file is read by many tasks. Each numbers the lines of its own split, which are then offset by the line
    counts of the preceding splits, so the lines themselves are never sorted.
    """
    split_keys = ["target_table", "file_name", "split_start"]
    lines_df = stage(raw_df.withColumn("serial", monotonically_increasing_id()))
    split_sizes_df = lines_df.groupBy(*split_keys).agg(
        F.min("serial").alias("first_serial"), count("*").alias("n_lines")
    )
    split_order = Ordering(
        split_keys[:2], col("split_start"), shiftright("split_start", 40)
    )
    offsets_df = stage(
        split_order.sum_before(split_sizes_df, "n_before", col("n_lines"))
    )
    line_no = col("n_before") + col("serial") - col("first_serial") + 1
    return join_many_to_one(lines_df, offsets_df, split_keys).select(
        "file_name", line_no.alias("line_no"), "target_table", "line_text"
    )


def read_records(
    spark: SparkSession, deliveries: Iterable[tuple[str, str]], stage: Stage
) -> DataFrame:
    """Read CSV records from files, folders or globs, given as (target table, path) pairs. See `assemble_records`."""
    return assemble_records(scan_files(spark, deliveries), stage)


def assemble_records(raw_df: DataFrame, stage: Stage) -> DataFrame:
    """Assemble lines from `scan_files` or a `stream_files` micro-batch into records in the `csv_lines` schema.

    A record ends at an LF or CRLF outside a quoted field, and takes the number of its first line. Files remain
    splittable across tasks, and only the lines of multiline records are shuffled.
    """
    lines_df = assign_line_numbers(raw_df, stage)
    text = col("line_text")
    line_keys = ["file_name", "line_no", "target_table"]
    if not lines_df.filter(text.contains('"') & is_multiline_start(text)).isEmpty():
        multiline_df = stage(_find_multiline_records(lines_df, stage))
        fragments_df = multiline_df.withColumn(
            "line_no", explode(sequence("first_line", "last_line"))
        ).drop("last_line")
        sorted_lines = sort_array(collect_list(struct("line_no", text)))["line_text"]
        grouped = lines_df.join(fragments_df, line_keys).groupBy(
            "file_name", col("first_line").alias("line_no"), "target_table"
        )
        assembled_df = grouped.agg(array_join(sorted_lines, "\n").alias("line_text"))
        lines_df = stage(
            lines_df.join(fragments_df, line_keys, "left_anti").unionByName(
                assembled_df
            )
        )
    return lines_df.withColumn(
        "line_text",
        when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text),
    )


def _find_multiline_records(lines_df: DataFrame, stage: Stage) -> DataFrame:
    """Return the `first_line` and `last_line` of each record with a quoted line break, ignoring unmatched quotes.

    A task can't know whether its split starts inside quotes, so each line is evaluated for both states and a prefix
    scan resolves the actual one. If a line can't continue a quoted field, the field's opening quote is unmatched.
    """
    text = col("line_text")
    opens = col("opens")
    closes = col("closes")
    boundaries_df = lines_df.filter(
        text.contains('"') & ~is_multiline_continuation(text)
    ).select(
        "file_name",
        "target_table",
        "line_no",
        is_multiline_start(text).alias("opens"),
        is_multiline_end(text).alias("closes"),
    )
    transitions_df = boundaries_df.withColumns(
        {"from_off": opens, "from_on": opens & ~closes}
    )
    states_df = with_previous_state(
        transitions_df, ["file_name", "target_table"], "line_no", stage
    )
    return states_df.filter(col("was_on") & closes).select(
        "file_name",
        "target_table",
        col("previous").alias("first_line"),
        col("line_no").alias("last_line"),
    )


def write_csv(
    df: DataFrame,
    path: str,
    *,
    byte_order_mark: bool = False,
    delivery: str | None = None,
) -> None:
    """Write `df` to the folder `path` as UTF-8 CSV files, each with a header. Timestamps are truncated to seconds.

    A field is quoted if and only if it contains a comma, a quote or a line break. `byte_order_mark` starts each file
    with a BOM so that spreadsheets detect UTF-8. See `overwrite_export` for `delivery` and existing exports.
    """
    first_col, *other_cols = df.columns
    output_df = df.toDF(BYTE_ORDER_MARK * byte_order_mark + first_col, *other_cols)
    # The writer quotes a record that starts with its comment character, so use one that never occurs in text.
    writer = output_df.write.options(
        **_CSV_OPTIONS,
        emptyValue="",
        comment="\uffff",
        maxRecordsPerFile=_ROWS_PER_FILE,
    )
    overwrite_export(df.sparkSession, path, "csv", writer.csv, delivery)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a `write_csv` export. Empty fields and the null marker become null, and values may contain line breaks."""
    df = spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST").csv(
        path, schema=schema
    )
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns(
        {
            name: when(~col(name).isin("", NULL_MARKER), col(name))
            for name in string_cols
        }
    )
