"""Test longest-match URL classification, including hash prefix collisions. All URLs and rules are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.samples import SCHEMAS, create_df
from tests.support import collect_sorted_rows
from tillflow.llm.url_filter import ALLOW, BLOCK, classify_urls
from tillflow.session import settings

RULES_SCHEMA = pa.schema(
    {"host": pa.string(), "path": pa.string(), "verdict": pa.string()}
)


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["broadcast", "shuffled"])
def test_verdicts_match_brute_force_despite_hash_prefix_collisions(spark, threshold):
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))
        return host, rng.choice(
            ["", "/" + "".join(rng.choices("x/y", k=rng.randint(0, 4)))]
        )

    rules = [
        (*generate_host_and_path(), rng.choice([ALLOW, BLOCK])) for _ in range(120)
    ]
    urls = [generate_host_and_path() for _ in range(400)] + [("a.b", "/x")] * 200

    def classify_brute_force(host: str, path: str) -> tuple:
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_match = max(
            matches,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2] == BLOCK),
            default=None,
        )
        return (
            (best_match[0] + best_match[1], best_match[2])
            if best_match
            else (None, "review")
        )

    pages_df = create_df(
        spark,
        [(n, f"http://{host}{path}?q") for n, (host, path) in enumerate(urls)],
        SCHEMAS["pages"],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        result_df = classify_urls(
            pages_df,
            create_df(spark, rules, RULES_SCHEMA),
            unlisted="review",
            prefix_bytes=1,
        )
        assert sorted(
            collect_sorted_rows(result_df.select("page_id", "rule", "verdict"))
        ) == [
            (page_id, *classify_brute_force(*url)) for page_id, url in enumerate(urls)
        ]


@pytest.mark.parametrize(
    "rules", [[], [(None, "/", BLOCK), ("", "", BLOCK), ("a", "/", None)]]
)
def test_all_rows_get_default_verdict_without_valid_rules(spark, rules):
    pages_df = create_df(
        spark, [(1, "http://A/x"), (1, "http://A/x"), (None, None)], SCHEMAS["pages"]
    )
    conflicting_columns_df = pages_df.withColumns(
        {"verdict": lit(1), "host": lit(2), "digest": lit(3)}
    )
    result_df = classify_urls(
        conflicting_columns_df, create_df(spark, rules, RULES_SCHEMA)
    ).select("page_id", "host", "rule", "verdict", "digest")
    assert collect_sorted_rows(result_df) == [
        (1, "a", None, ALLOW, 3),
        (1, "a", None, ALLOW, 3),
        (None, "", None, ALLOW, 3),
    ]
