"""Tests for idempotent table creation and lossless CSV load and export. All file contents are synthetic."""

from __future__ import annotations

import csv
import os
import random
import re
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests import awkward
from tests.support import collect_sorted_rows
from tillflow.operators import switches
from tillflow.operators.conform import bind_by_position
from tillflow.plans.loading.bootstrap import create_tables, schema_bootstrap
from tillflow.plans.loading.dimensions import (
    REJECTED_LINES,
    dimension_batch_load,
    load_files,
)
from tillflow.plans.loading.exports import (
    csv_export,
    export_deliveries,
    append_customer_files,
)
from tillflow.schema import CUSTOMERS, STORES, TABLES
from tillflow.scratch import materialize
from tillflow.session import settings
from tillflow.sources.csv_files import (
    assign_line_numbers,
    read_csv,
    read_records,
    scan_files,
    write_csv,
)
from tillflow.sources.files import REPLACED_MARKER
from tillflow.sources.warehouse import Warehouse
from tillflow.streaming.intake import LOAD_JOURNAL, ingest_customer_files

LOADED_AT = datetime(2026, 6, 1, 9)


def write_file(path: Path, *lines: str, end: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(end.join(lines) + end, encoding="utf-8-sig", newline="")
    return str(path)


@pytest.fixture
def warehouse(spark, tmp_path):
    tables = Warehouse(spark, str(tmp_path / "tables"))
    create_tables(tables)
    return tables


def test_create_tables_is_idempotent(spark, tmp_path):
    tables = Warehouse(spark, str(tmp_path))
    assert create_tables(tables) == {table.name: "created" for table in TABLES}
    initial_snapshot = tables.snapshot()
    assert set(create_tables(tables).values()) == {"already there"}
    assert tables.snapshot() == initial_snapshot
    fields = initial_snapshot.tables["order_details"].declaration["fields"]
    foreign_keys = [(field["parent"], field["on_delete"]) for field in fields[:2]]
    assert foreign_keys == [("order_headers", "cascade"), ("products", "cascade")]


def test_load_files_enforces_constraints_and_is_idempotent(warehouse, tmp_path):
    products_path = write_file(
        tmp_path / "products.csv",
        "id,name,category,unit_price",
        "X1,Flat White,1,100",
        "X1,Second Copy,1,200",
        'X2,"Tea, ""iced""",1,100',
        "X3,abcdefghijklmnopqrstu,1,100",
        "X4,Trà sữa,1,100,gold,extra",
        "X5,null,1,100",
        "X6,\\N,1,100",
        "X7,Bun,1,12ab",
        "X8,Bun,9,100",
        "X9,Bun",
        end="\r\n",
    )
    categories_path = write_file(tmp_path / "kinds.csv", "id,name", "1,Hot")
    input_files = [("products", products_path), ("product_categories", categories_path)]
    assert collect_sorted_rows(load_files(warehouse, input_files, LOADED_AT)) == [
        ("product_categories", 1, 0, 0, 0, 0, 0, 1),
        ("products", 5, 3, 1, 0, 1, 1, 5),
    ]
    names = ["Flat White", 'Tea, "iced"', "abcdefghijklmnopqrst", "Trà sữa", "null"]
    expected_products = [
        (f"X{n}", name, 1, 100, LOADED_AT) for n, name in enumerate(names, 1)
    ]
    expected_rejects = {
        (3, "duplicate", ()),
        (8, "invalid", ("name: null",)),
        (9, "invalid", ("unit_price: not_integer",)),
        (10, "orphan", ()),
        (11, "invalid", ("category_id: null", "unit_price: null")),
    }
    for _ in range(2):
        assert collect_sorted_rows(warehouse["products"]) == expected_products
        assert collect_sorted_rows(
            warehouse[REJECTED_LINES].select("line_no", "reason", "problems")
        ) == sorted(expected_rejects, key=repr)
        assert load_files(warehouse, input_files).agg(F.sum("n_loaded")).first()[0] == 0


def test_only_dimensions_can_be_bulk_loaded(warehouse):
    with pytest.raises(ValueError, match="order_headers"):
        load_files(warehouse, [("order_headers", "anywhere")])


def test_dimension_batch_load_is_idempotent(spark, awkward_dir, tmp_path):
    first_run, second_run = (
        collect_sorted_rows(dimension_batch_load(spark, awkward_dir, str(tmp_path)))
        for _ in range(2)
    )
    assert all(row[1] for row in first_run)
    assert [(row[1], row[-1]) for row in second_run] == [
        (0, row[-1]) for row in first_run
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    path = write_file(tmp_path / "long.csv", *map(str, range(1, 5001)))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        scan_df = scan_files(spark, [("customers", path)])
        assert scan_df.select("split_start").distinct().count() > 10
        lines_df = assign_line_numbers(scan_df, materialize)
    assert sorted(collect_sorted_rows(lines_df.select("line_no", "line_text"))) == [
        (n, str(n)) for n in range(1, 5001)
    ]


def test_bind_by_position_handles_custom_layout_and_long_fields(spark):
    line = '7,Cafe,"' + 'a""' * 50_000 + '",Town,North'
    lines_df = spark.createDataFrame([(2, line)], "line_no bigint, line_text string")
    parsed_df = bind_by_position(lines_df, STORES, ["id", None, "address", "city"])
    assert collect_sorted_rows(parsed_df.select("id", "address", "city")) == [
        ("7", 'a"' * 50_000, "Town")
    ]


def test_export_overwrites_previous_export_with_standard_csv(
    spark, small_dir, awkward_dir, tmp_path
):
    csv_export(spark, small_dir, str(tmp_path))
    exported_rows = collect_sorted_rows(
        csv_export(spark, awkward_dir, str(tmp_path)).select("id", "name")
    )
    records = []
    for path in tmp_path.glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file)
        assert header == ["id", "name", "phone_number", "updated_at"]
        records += [
            (int(row[0]), row[1] if row[1] not in ("", "\\N") else None) for row in rows
        ]
    assert sorted(records, key=repr) == exported_rows


def test_export_does_not_overwrite_directory_with_unrelated_files(
    spark, awkward_dir, tmp_path
):
    notes_path = write_file(tmp_path / "notes.txt", "keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        csv_export(spark, awkward_dir, str(tmp_path))
    assert Path(notes_path).exists()


def test_previous_export_is_preserved_on_failure_and_backed_up_on_overwrite(
    spark, tmp_path
):
    path = str(tmp_path / "export")
    write_csv(spark.range(1), path)
    with pytest.raises(PySparkException):
        write_csv(spark.range(5).select((1 / (col("id") - 3)).alias("id")), path)
    assert collect_sorted_rows(read_csv(spark, path, "id bigint")) == [(0,)]
    write_csv(spark.range(7, 8), path)
    assert collect_sorted_rows(read_csv(spark, path, "id bigint")) == [(7,)]
    [backup_dir] = (tmp_path / REPLACED_MARKER).iterdir()
    assert collect_sorted_rows(read_csv(spark, str(backup_dir), "id bigint")) == [(0,)]


def test_export_round_trips_edge_case_names(spark, tmp_path):
    special_strings = [
        "\r",
        "ends\r",
        "ends\n",
        '"',
        '""',
        " ",
        "\\",
        '\\"',
        "\ufeffa",
        "\0",
    ]
    names = [*awkward.NAMES, *awkward.MULTILINE_NAMES, *special_strings]
    customers = [(n, name, name, None) for n, name in enumerate(names)]
    exported_df = csv_export(
        spark, awkward.write_tables(tmp_path, {"customers": customers})
    )
    expected_names = [None if name in ("", "\\N") else name for name in names]
    assert sorted(collect_sorted_rows(exported_df)) == [
        (n, name, name, None) for n, name in enumerate(expected_names)
    ]


def test_customer_files_can_be_appended_in_place(spark, tmp_path):
    write_file(tmp_path / "all" / "old.csv", "id,name,phone_number", "1, Lan ,007")
    new_file = write_file(tmp_path / "new.csv", "tier,id,phone_number", "gold,1,0042")
    for n_copies in (1, 2):
        combined_df = append_customer_files(spark, str(tmp_path / "all"), [new_file])
        assert collect_sorted_rows(combined_df) == [
            ("1", " Lan ", "007", None, None),
            *[("1", None, "0042", "gold", None)] * n_copies,
        ]


def test_ingest_loads_each_file_exactly_once_across_restarts(warehouse, tmp_path):
    landing_dir = tmp_path / "drop"
    write_file(
        landing_dir / "b.csv", "id,name,phone_number", "2,Second,02", "3,Third,03"
    )
    write_file(
        landing_dir / "a.csv",
        "id,name,phone_number",
        "1,First,01",
        "2,Earlier,02",
        "x,Bad,00",
    )
    ingest_customer_files(str(landing_dir), warehouse, LOADED_AT)
    os.utime(write_file(landing_dir / "c.csv", "id,name,phone_number"), (0, 0))
    write_file(
        landing_dir / "d.csv", "id,name,phone_number", "003,Again,03", "4,Fourth,04"
    )
    for _ in range(2):
        ingest_customer_files(str(landing_dir), warehouse, LOADED_AT)
    journal = [
        (Path(name).name, *counts)
        for name, *counts in collect_sorted_rows(warehouse[LOAD_JOURNAL])
    ]
    assert journal == [
        ("a.csv", 2, 0, 1, 2),
        ("b.csv", 1, 1, 0, 3),
        ("c.csv", 0, 0, 0, 3),
        ("d.csv", 1, 1, 0, 4),
    ]
    assert collect_sorted_rows(warehouse["customers"].select("name")) == [
        ("Earlier",),
        ("First",),
        ("Fourth",),
        ("Third",),
    ]


@pytest.mark.parametrize("byte_order_mark", [True, False])
def test_multiline_values_round_trip_through_export_and_load(
    spark, warehouse, tmp_path, byte_order_mark
):
    names = [
        "two\nlines",
        "x\n9,Ghost,123\ny",
        "old\r\nstyle",
        "bare\rreturn",
        '\n"\n',
        "Hà",
        '",\n,"',
    ]
    rows = [(n, name, f"0\n{n}") for n, name in enumerate(names)]
    customers_df = spark.createDataFrame(rows, CUSTOMERS.data_columns).coalesce(1)
    export_deliveries(
        {CUSTOMERS.name: customers_df},
        [CUSTOMERS],
        str(tmp_path),
        byte_order_mark=byte_order_mark,
    )
    [exported_file] = (tmp_path / CUSTOMERS.name).glob("*.csv")
    assert exported_file.read_bytes().startswith(
        b"\xef\xbb\xbf" * byte_order_mark + b"id,name,phone_number\n"
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "40"}):
        load_files(warehouse, [(CUSTOMERS.name, str(exported_file))])
    assert collect_sorted_rows(
        warehouse[CUSTOMERS.name].drop("updated_at")
    ) == collect_sorted_rows(customers_df)


def test_unbalanced_quote_does_not_consume_following_lines(spark, tmp_path):
    lines = [
        "id,name",
        '1,O"Hara',
        "2,Bo",
        '3,"open',
        "4,Lan",
        '5,5" wide',
        '6,"a',
        'b"',
    ]
    records_df = read_records(
        spark,
        [("customers", write_file(tmp_path / "f.csv", *lines, end="\r\n"))],
        materialize,
    )
    assert collect_sorted_rows(records_df.select("line_no", "line_text")) == [
        *enumerate(lines[:6], 1),
        (7, '6,"a\r\nb"'),
    ]


def reference_parse_records(lines: list[str]) -> list[tuple[int, str]]:
    """Parse CSV records sequentially, extending each with more lines while it can still become well-formed."""
    field_pattern = r'(?:"(?:[^"]|"")*"|[^,"\n]*)'
    records, start = [], 0
    while start < len(lines):
        end = start + 1
        while end < len(lines) and re.fullmatch(
            rf'(?:{field_pattern},)*"(?:[^"]|"")*', "\n".join(lines[start:end])
        ):
            end += 1
        end = (
            end
            if re.fullmatch(
                f"(?:{field_pattern},)*{field_pattern}", "\n".join(lines[start:end])
            )
            else start + 1
        )
        records.append((start + 1, "\n".join(lines[start:end])))
        start = end
    return records


@pytest.mark.parametrize("block_bits", [4, 16], ids=["three levels", "one block"])
def test_parallel_quote_scan_matches_sequential_parser(
    spark, tmp_path, monkeypatch, block_bits
):
    monkeypatch.setattr(switches, "BLOCK_BITS", block_bits)
    rng = random.Random(0)
    sample_lines = [
        '"',
        '"',
        '",',
        ',"',
        '1,"a',
        'b",2',
        'a","b',
        '"x",y',
        'O"Hara',
        '""',
        "plain",
        "",
    ]
    files = {
        "mixed.csv": rng.choices(sample_lines, k=1500),
        "flips.csv": ['"'] * 601,
        "long.csv": ['"', *"x" * 700, '"'],
    }
    input_files = [
        ("customers", write_file(tmp_path / name, *lines))
        for name, lines in files.items()
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "900"}):
        records = collect_sorted_rows(read_records(spark, input_files, materialize))
    for name, lines in files.items():
        assert sorted(
            (n, text) for path, n, _, text in records if path.endswith(name)
        ) == reference_parse_records(lines)


def test_ingest_parses_quoted_line_breaks_without_spurious_rows(warehouse, tmp_path):
    write_file(
        tmp_path / "drop" / "a.csv",
        "id,name,phone",
        '1,"x',
        "9,Ghost,123",
        'y",01',
        "2,Bo,02",
        end="\r\n",
    )
    ingest_customer_files(str(tmp_path / "drop"), warehouse)
    assert collect_sorted_rows(warehouse["customers"].drop("updated_at")) == [
        (1, "x\r\n9,Ghost,123\r\ny", "01"),
        (2, "Bo", "02"),
    ]


def test_repeated_export_leaves_no_stale_files(spark, tmp_path):
    for name in ("Earlier", "Later"):
        customers_df = spark.createDataFrame(
            [(1, name, "0")], CUSTOMERS.data_columns
        ).coalesce(1)
        export_deliveries(
            {CUSTOMERS.name: customers_df}, [CUSTOMERS], str(tmp_path / "out")
        )
    assert [path.name for path in (tmp_path / "out").iterdir()] == [CUSTOMERS.name]
    assert [
        path.read_text().splitlines()[1] for path in (tmp_path / "out").rglob("*.csv")
    ] == ["1,Later,0"]


def test_bootstrap_creates_tables_and_reports_actual_schema_on_drift(spark, tmp_path):
    data_dir = awkward.write_tables(tmp_path / "in", {})
    pq.write_table(
        pa.table({"id": ["P"], "weight": [1.5]}), f"{data_dir}/products.parquet"
    )
    report_df = schema_bootstrap(spark, data_dir, str(tmp_path / "out")).filter(
        "table_name = 'products'"
    )
    assert collect_sorted_rows(
        report_df.select("column_name", "data_type", "max_length", "table_rows")
    ) == [
        ("id", "string", 250, 1),
        ("weight", "double", None, 1),
    ]
    stores_df = spark.read.parquet(str(tmp_path / "out" / STORES.name)).drop("part")
    assert (stores_df.columns, stores_df.count()) == (STORES.columns, 0)


def test_large_file_produces_one_journal_row(warehouse, tmp_path):
    write_file(
        tmp_path / "drop" / "long.csv",
        "id,name,phone_number",
        *(f"{n},Lan,0123" for n in range(120_000)),
    )
    ingest_customer_files(str(tmp_path / "drop"), warehouse)
    assert collect_sorted_rows(
        warehouse[LOAD_JOURNAL].select("n_loaded", "rows_after")
    ) == [(120_000, 120_000)]
