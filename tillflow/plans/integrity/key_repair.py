"""Canonicalize order and product ids so that exact joins match the same rows as the source database's collation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    inline,
    lit,
    map_from_entries,
    posexplode,
    struct,
    transform,
    try_element_at,
    when,
)

from tillflow.functions.equality import SOURCE
from tillflow.functions.labels import first_matching_label
from tillflow.operators.integrity import Tables
from tillflow.operators.joins import join_many_to_one
from tillflow.operators.spellings import with_canonical_ids
from tillflow.registry import job
from tillflow.schema import ORDER_DETAILS, ORDER_HEADERS, PRODUCTS
from tillflow.sources.dataset import open_tables
from tillflow.sources.warehouse import Transaction, open_output_warehouse

ID_VARIANTS_TABLE = "id_spellings"
REQUESTS_TABLE = "order_requests"

_ORDER, _PRODUCT = "order", "product"
# Table name -> (id kind, id column), for each table with a primary id.
_PRIMARY_ID_COLUMNS = {
    PRODUCTS.name: (_PRODUCT, "id"),
    ORDER_HEADERS.name: (_ORDER, "id"),
    REQUESTS_TABLE: (_ORDER, "order_id"),
}
_TABLES_TO_REPAIR = (*_PRIMARY_ID_COLUMNS, ORDER_DETAILS.name)


def repair_keys(txn: Transaction, source: Tables, equality: str = SOURCE) -> None:
    """Write copies of products, order headers, order lines and requests with equivalent ids canonicalized.

    The canonical id is the variant that sorts first in the table that defines it. An order found only in requests uses
    the variant from its first request, except in order lines, which may only reference stored orders. Rewritten foreign
    keys are labeled `respelled`. A row whose primary id is a `duplicate` of another variant moves to
    `duplicate_<table>`. An `orphan` is left unchanged. Each variant's outcome is written to `id_spellings`.
    The repair is idempotent.
    """
    variants = txn.stage(
        _classify_id_variants(
            with_canonical_ids(_collect_id_variants(source), equality, txn.stage)
        )
    )
    txn.overwrite(ID_VARIANTS_TABLE, variants)
    non_canonical = txn.stage(
        variants.filter(col("outcome").isin("duplicate", "respelled"))
    )

    def with_canonical(df: DataFrame, name: str, kind: str, column: str) -> DataFrame:
        """Add `_canonical`: the canonical id where `column` differs from it, otherwise null."""
        id_map = non_canonical.filter(
            (col("table_name") == name) & (col("id_kind") == kind)
        )
        return join_many_to_one(
            df,
            id_map.select("spelling", "canonical_id").toDF(column, "_canonical"),
            column,
            "left",
        )

    repaired = {ORDER_DETAILS.name: source[ORDER_DETAILS.name]}
    for kind, column in ((_ORDER, "order_id"), (_PRODUCT, "product_id")):
        lines = with_canonical(
            repaired[ORDER_DETAILS.name], ORDER_DETAILS.name, kind, column
        )
        repaired[ORDER_DETAILS.name] = lines.withColumn(
            column, coalesce("_canonical", column)
        ).drop("_canonical")
    for name, (kind, column) in _PRIMARY_ID_COLUMNS.items():
        mapped = with_canonical(source[name], name, kind, column)
        is_duplicate = col("_canonical").isNotNull()
        txn.overwrite(
            f"duplicate_{name}",
            mapped.filter(is_duplicate).select(*source[name].columns),
        )
        repaired[name] = mapped.filter(~is_duplicate)

    entries = source[REQUESTS_TABLE].select(
        "request_no", posexplode("basket.product_id").alias("place", "product_id")
    )
    basket_fixes = (
        with_canonical(entries, REQUESTS_TABLE, _PRODUCT, "product_id")
        .dropna(subset="_canonical")
        .groupBy("request_no")
        .agg(
            map_from_entries(collect_set(struct("place", "_canonical"))).alias("_fixes")
        )
    )
    requests = join_many_to_one(
        repaired[REQUESTS_TABLE], txn.stage(basket_fixes), "request_no", "left"
    )
    repaired[REQUESTS_TABLE] = requests.withColumn(
        "basket", transform("basket", _repair_basket_entry)
    )
    for name, df in repaired.items():
        txn.overwrite(name, df.select(*source[name].columns))


def _repair_basket_entry(entry: Column, place: Column) -> Column:
    return entry.withField(
        "product_id", coalesce(try_element_at("_fixes", place), entry["product_id"])
    )


def _collect_id_variants(source: Tables) -> DataFrame:
    """Return one row per id variant and kind, with per-table counts in `uses`.

    Primary ids also get a `claim`, a sort key that ranks stored ids first and the rest by request number.
    """

    def select_ids(
        name: str, kind: str, variant: Column, is_primary: bool = False
    ) -> DataFrame:
        request_no = (
            col("request_no") if name == REQUESTS_TABLE else lit(None).cast("bigint")
        )
        metadata = (
            lit(name).alias("table_name"),
            lit(kind).alias("id_kind"),
            lit(is_primary).alias("is_own"),
        )
        return source[name].select(
            *metadata, variant.alias("spelling"), request_no.alias("request_no")
        )

    def aggregate_usage(name: str) -> Column:
        in_table = col("table_name") == name
        n_uses = count_if(in_table).alias("n_uses")
        is_primary = bool_or(in_table & col("is_own")).alias("is_own")
        return struct(lit(name).alias("table_name"), n_uses, is_primary)

    occurrences = [
        *(
            select_ids(name, kind, col(column), is_primary=True)
            for name, (kind, column) in _PRIMARY_ID_COLUMNS.items()
        ),
        select_ids(ORDER_DETAILS.name, _ORDER, col("order_id")),
        select_ids(ORDER_DETAILS.name, _PRODUCT, col("product_id")),
        select_ids(REQUESTS_TABLE, _PRODUCT, explode("basket.product_id")),
    ]
    # Aggregate only numbers and booleans, since min() of a struct would force a sort of all occurrences.
    is_primary = col("is_own")
    request_no = col("request_no")
    first_request = when(
        ~bool_or(is_primary & request_no.isNull()), F.min(when(is_primary, request_no))
    )
    priority = when(bool_or(is_primary), struct(first_request.alias("request_no")))
    return (
        reduce(DataFrame.union, occurrences)
        .dropna(subset="spelling")
        .groupBy("spelling", "id_kind")
        .agg(
            array(*map(aggregate_usage, _TABLES_TO_REPAIR)).alias("uses"),
            priority.alias("claim"),
        )
    )


def _classify_id_variants(variants: DataFrame) -> DataFrame:
    variants = variants.select("*", inline("uses")).filter(col("n_uses") > 0)
    is_primary = col("is_own")
    canonical = when(
        is_primary | col("canonical.claim.request_no").isNull(),
        col("canonical.spelling"),
    )
    outcome = first_matching_label(
        {
            "orphan": canonical.isNull(),
            "kept": canonical == col("spelling"),
            "duplicate": is_primary,
        },
        "respelled",
    )
    return variants.select(
        "table_name",
        "id_kind",
        "spelling",
        canonical.alias("canonical_id"),
        "n_uses",
        outcome.alias("outcome"),
    )


@job
def key_collation_repair(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    equality: str = SOURCE,
) -> DataFrame:
    """Canonicalize order and product ids that are equal under the source collation, and list each variant's outcome.

    In the source database `cf01` matches the product `CF01`. In Spark it doesn't, so its lines would be missing from
    every report. `equality` is `source` or `exact`; `exact` rewrites no ids. See `repair_keys`.
    """
    with (warehouse := open_output_warehouse(spark, out_dir)).transaction() as txn:
        repair_keys(txn, open_tables(spark, data_dir), equality)
    return warehouse[ID_VARIANTS_TABLE]
