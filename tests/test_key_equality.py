"""IDs that differ only in case or accents match under source equality, but not by default. All rows are synthetic."""

from __future__ import annotations

import re

import pytest

from tests import awkward
from tests.support import collect_sorted_rows
from tillflow.functions.equality import EXACT, SOURCE
from tillflow.operators.spellings import with_canonical_ids
from tillflow.plans.integrity.constraints import foreign_key_check
from tillflow.plans.integrity.key_repair import key_collation_repair
from tillflow.plans.orders.requests import primary_key_dedup
from tillflow.session import settings
from tillflow.sources.warehouse import Warehouse

NFD_TEXT = "cafe\N{COMBINING ACUTE ACCENT}"


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    def make_request(
        request_no: int, order_id: str | None, *products: str | None
    ) -> tuple:
        basket = [{"product_id": product, "quantity": 1} for product in products]
        return (
            request_no,
            order_id,
            awkward.EPOCH,
            1,
            1,
            1,
            [None, *basket] if basket else None,
        )

    line_keys = [
        ("a1", NFD_TEXT),
        ("A1", "STRASSE"),
        ("A1", "café "),
        ("A-1", "Straße"),
        ("New", "CAFÉ"),
    ]
    tables = {
        **awkward.tables(),
        "products": [
            (product, "Tea", 1, 100, None) for product in ("café", "CAFÉ", "Straße")
        ],
        "order_headers": [
            (order_id, awkward.EPOCH, 1, 1, 1, 1, None) for order_id in ("A1", "á1")
        ],
        "order_details": [(*key, 1, 0, 100, False) for key in line_keys],
        "order_requests": [
            make_request(1, "nëw", "Cafe", None, "x"),
            make_request(2, "New"),
            make_request(3, "a1"),
            make_request(4, None),
        ],
    }
    return awkward.write_tables(tmp_path_factory.mktemp("spellings"), tables)


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["broadcast", "shuffled"])
def test_repair_canonicalizes_foreign_keys_and_quarantines_duplicates(
    spark, data_dir, tmp_path, threshold
):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": threshold, **no_coalesce_conf}
    ):
        key_collation_repair(spark, data_dir, str(tmp_path))
    snapshot = Warehouse(spark, str(tmp_path)).snapshot()
    assert set(
        collect_sorted_rows(snapshot["order_details"].select("order_id", "product_id"))
    ) == {
        ("A1", "CAFÉ"),
        ("A1", "Straße"),
        ("A1", "café "),
        ("A-1", "Straße"),
        ("New", "CAFÉ"),
    }
    assert collect_sorted_rows(
        snapshot["order_requests"].select("request_no", "order_id", "basket")
    ) == [
        (1, "nëw", (None, ("CAFÉ", 1), (None, 1), ("x", 1))),
        (4, None, None),
    ]
    duplicates = [
        collect_sorted_rows(snapshot[f"duplicate_{name}"])
        for name in ("products", "order_headers", "order_requests")
    ]
    assert [[row[0] for row in rows] for rows in duplicates] == [
        ["café"],
        ["á1"],
        [2, 3],
    ]
    assert collect_sorted_rows(
        key_collation_repair(spark, str(tmp_path)).select("outcome").distinct()
    ) == [("kept",), ("orphan",)]


def test_exact_equality_leaves_keys_unchanged(spark, data_dir):
    outcomes_df = (
        key_collation_repair(spark, data_dir, equality=EXACT)
        .select("outcome")
        .distinct()
    )
    assert collect_sorted_rows(outcomes_df) == [("kept",), ("orphan",)]
    with pytest.raises(ValueError, match="exact or source"):
        primary_key_dedup(spark, data_dir, "loose")


def test_primary_and_foreign_key_checks_respect_equality_mode(spark, data_dir):
    def get_deduplicated_orders(**options: str) -> list[tuple]:
        return collect_sorted_rows(
            primary_key_dedup(spark, data_dir, **options).select(
                "order_id", "n_requests"
            )
        )

    def get_orphan_keys(**options: str) -> set[str]:
        return {
            row.missing_value
            for row in foreign_key_check(spark, data_dir, **options).collect()
        }

    assert get_deduplicated_orders() == [("New", 1), ("a1", 1), ("nëw", 1)]
    assert get_deduplicated_orders(equality=SOURCE) == [("a1", 1), ("nëw", 2)]
    assert get_orphan_keys() == {"A-1", "New", "café ", "a1", NFD_TEXT, "STRASSE"}
    assert get_orphan_keys(equality=SOURCE) == {"A-1", "New", "café "}


def test_canonical_ids_group_equivalent_keys_with_one_shuffle_and_sort_by_hash(spark):
    groups = [
        ["CAFÉ", NFD_TEXT, "café"],
        ["STRASSE", "Straße"],
        ["café "],
        ["AB", "a\x01b", "\uff41\uff42"],
    ]
    rows = [("product", variant, 0) for group in groups for variant in group] + [
        ("order", "cafe", None)
    ]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        canonical_df = with_canonical_ids(
            spark.createDataFrame(rows, "id_kind string, spelling string, claim int"),
            SOURCE,
        )
        plan = canonical_df._jdf.queryExecution().executedPlan().toString()
        canonical_by_variant = {
            row.spelling: row.canonical and row.canonical.spelling
            for row in canonical_df.collect()
        }
    assert canonical_by_variant == {
        "cafe": None,
        **{variant: group[0] for group in groups for variant in group},
    }
    assert (
        re.findall(r"hashpartitioning\((\w+)#\w+, \d+\)", plan) == ["_hash"]
        and plan.count("Exchange") == 1
    )
    assert re.findall(r"Sort \[(\w+)", plan) == ["_hash"]
