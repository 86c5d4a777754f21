"""Test the CLI commands in end-to-end operational workflows. All file contents are synthetic."""

from __future__ import annotations

import shutil
import uuid
from pathlib import Path

import pytest
from tests.support import collect_sorted_rows
from tillflow.cli import main
from tillflow.registry import get_all_jobs
from tillflow.sources.warehouse import Warehouse
from tillflow.streaming.readiness import ready_topic


def run(*args) -> None:
    assert main([str(arg) for arg in args]) == 0


def test_jobs_command_lists_all_jobs(capsys):
    run("jobs")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_jobs()
    )


def test_jobs_command_shows_job_description_and_options(capsys):
    run("jobs", "order_sample")
    description = capsys.readouterr().out
    assert description.startswith("Write a tenth")
    assert description.endswith("Options: out_dir=None, one_in=10, seed=42\n")


def test_run_command_parses_typed_options(spark, awkward_dir, tmp_path):
    run(
        "run",
        "order_generate",
        awkward_dir,
        "size=5",
        "start=2027-02-03",
        "--result",
        tmp_path / "lines",
    )
    lines_df = spark.read.parquet(str(tmp_path / "lines"))
    assert lines_df.select("order_id").distinct().count() == 5
    assert {
        ordered_at.date().isoformat()
        for ordered_at, in collect_sorted_rows(lines_df.select("ordered_at"))
    } == {"2027-02-03"}
    with pytest.raises(SystemExit, match="no option colour"):
        run("run", "order_summary", awkward_dir, "colour=red")


def test_received_files_can_be_validated_before_loading(spark, tmp_path):
    (tmp_path / "kinds.csv").write_text("id,name\n1,Hot\nx,Cold\n")
    run("receive", tmp_path / "tables", f"product_categories={tmp_path / 'kinds.csv'}")
    violations_df = get_all_jobs()["csv_line_violations"](
        spark, str(tmp_path / "tables")
    )
    assert collect_sorted_rows(
        violations_df.select("line_no", "column_name", "problem")
    ) == [(3, "id", "not_integer")]


def test_sql_commands_support_catalog_tables_and_warehouse_time_travel(
    spark, tmp_path, capsys
):
    database_args = f"cafe_{uuid.uuid4().hex}", tmp_path / "database"
    run(
        "sql",
        *database_args,
        "INSERT INTO product_category (id, name) VALUES (1, 'Hot')",
    )
    run("sql", *database_args, "SELECT concat(name, '!') FROM product_category")
    spark.catalog.setCurrentDatabase("default")
    for n_rows in (701, 702):
        Warehouse(spark, str(tmp_path / "tables")).overwrite(
            "numbers", spark.range(n_rows, numPartitions=1)
        )
    run(
        "query",
        tmp_path / "tables",
        "SELECT count(*) AS n FROM numbers",
        "--version",
        1,
    )
    run("obsolete", tmp_path / "tables", "--keep", 1)
    stdout = capsys.readouterr().out
    assert "Hot!" in stdout and "|701|" in stdout and stdout.count(".parquet") == 1


def test_capture_resumes_only_after_chunked_snapshot_completes(
    spark, awkward_dir, tmp_path
):
    (log_dir := tmp_path / "log").mkdir()
    shutil.copy(Path(awkward_dir) / "binlog_rows.parquet", log_dir)
    paths = (awkward_dir, log_dir, tmp_path / "topics")
    options = ("--chunks", 2, "--tables", "customers")
    run("snapshot", *paths, *options, "--stop-after", 1)
    with pytest.raises(RuntimeError, match="Finish the snapshot"):
        run("capture", *paths)
    run("snapshot", *paths, *options)
    n_published = spark.read.parquet(str(paths[2])).count()
    run("capture", *paths)
    assert (
        spark.read.parquet(str(paths[2]))
        .filter("topic = 'mysql.cafe.customers'")
        .count()
        == n_published
    )
