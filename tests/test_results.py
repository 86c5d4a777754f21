"""Every job with a reference SQL query returns exactly the same result as that query."""

from __future__ import annotations

import pytest

from tests import awkward
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tillflow.registry import get_all_jobs
from tillflow.session import settings
from tillflow.statements import load_expected_sql, has_sql

JOBS = get_all_jobs()
JOBS_WITH_SQL = [name for name in JOBS if has_sql(name)]


@pytest.fixture(scope="module")
def other_awkward_dir(tmp_path_factory):
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.tables(seed=2)
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, small_dir, name):
    assert_matches_sql(JOBS[name](spark, small_dir), load_expected_sql(name), small_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_rows(spark, awkward_dir, name):
    result_df = JOBS[name](spark, awkward_dir)
    assert_matches_sql(result_df, load_expected_sql(name), awkward_dir)
    assert not result_df.isEmpty()


@pytest.mark.slow
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_with_auto_broadcast_disabled(spark, other_awkward_dir, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = JOBS[name](spark, other_awkward_dir)
        assert_matches_sql(result_df, load_expected_sql(name), other_awkward_dir)
        plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "NestedLoop" not in plan
    assert "Python" not in plan


@pytest.mark.slow
@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_jobs_without_sql_return_same_rows_with_auto_broadcast_disabled(
    spark, other_awkward_dir, name
):
    def run_job() -> list[tuple]:
        # Offsets have a deterministic order, but the gaps between them can vary.
        return collect_sorted_rows(
            JOBS[name](spark, other_awkward_dir).drop("msg_offset")
        )

    expected = run_job()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(run_job(), expected)


@pytest.mark.slow
@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(spark, empty_dir, name):
    result_df = JOBS[name](spark, empty_dir)
    if has_sql(name):
        assert_matches_sql(result_df, load_expected_sql(name), empty_dir)
    else:
        assert result_df.isEmpty()
