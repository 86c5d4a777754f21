"""Referential integrity checks: foreign keys and ON DELETE rules, applied to whole tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillflow.functions.equality import EXACT
from tillflow.functions.labels import all_matching_labels
from tillflow.functions.numbers import zero_if_null
from tillflow.operators.joins import join_many_to_one
from tillflow.operators.spellings import find_id_variants
from tillflow.schema import CASCADE, RESTRICT, TABLES, Field, Table
from tillflow.scratch import materialize

Tables = Mapping[str, DataFrame]


def foreign_keys_to(parent: str, on_delete: str) -> list[tuple[Table, Field]]:
    """Return the foreign keys that reference the table `parent` with the given ON DELETE rule."""
    foreign_keys = [(table, field) for table in TABLES for field in table.foreign_keys]
    return [
        (table, field)
        for table, field in foreign_keys
        if field.parent == parent and field.on_delete == on_delete
    ]


def _with_parent_exists_flags(
    df: DataFrame, fields: Sequence[Field], parents: Tables, equality: str = EXACT
) -> DataFrame:
    """Add `_has_<column>` for each foreign key: true if its value exists in `parents`, otherwise null."""
    flagged_df = df
    for field in fields:
        parent_ids = parents[field.parent].select("id")
        if equality != EXACT and field.data_type == "string":
            parent_ids = materialize(
                find_id_variants(parent_ids, df.select(field.name), equality)
            )
        lookup_df = parent_ids.select(
            col("id").alias(field.name), lit(True).alias(f"_has_{field.name}")
        )
        flagged_df = join_many_to_one(
            flagged_df, lookup_df, field.name, "left", keys_like=df
        )
    return flagged_df


def with_dangling_keys(
    df: DataFrame, table: Table, parents: Tables, equality: str = EXACT
) -> DataFrame:
    """Add `dangling`: the sorted names of the foreign keys with no matching parent row under `equality`.

    Null foreign keys are not considered dangling.
    """
    orphan_checks = {
        key.name: col(key.name).isNotNull() & col(f"_has_{key.name}").isNull()
        for key in table.foreign_keys
    }
    dangling = all_matching_labels(orphan_checks).cast("array<string>")
    return _with_parent_exists_flags(df, table.foreign_keys, parents, equality).select(
        *df.columns, dangling.alias("dangling")
    )


def with_deleted_parents(
    df: DataFrame, table: Table, deleted_ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Add `deleted_parents`: the sorted names of the cascading foreign keys that reference a deleted row.

    `deleted_ids` maps each table name to the distinct `id`s deleted from that table.
    """
    cascade_keys = [
        key
        for key in table.foreign_keys
        if key.on_delete == CASCADE and key.parent in deleted_ids
    ]
    deleted_parents = all_matching_labels(
        {key.name: col(f"_has_{key.name}") for key in cascade_keys}
    ).cast("array<string>")
    return _with_parent_exists_flags(df, cascade_keys, deleted_ids).select(
        *df.columns, deleted_parents.alias("deleted_parents")
    )


def find_delete_blockers(tables: Tables, parent: str, ids: DataFrame) -> DataFrame:
    """For each `id` of `parent`, count the child rows that restrict its deletion and report the lowest child id."""
    references = [
        tables[table.name].select(
            col(field.name).alias("id"), col("id").cast("string").alias("child")
        )
        for table, field in foreign_keys_to(parent, RESTRICT)
    ]
    empty_references = ids.select("id", lit(None).cast("string").alias("child")).limit(
        0
    )
    child_counts = (
        reduce(DataFrame.unionByName, references, empty_references)
        .groupBy("id")
        .agg(count("*").alias("n_children"), F.min("child").alias("first_child"))
    )
    return ids.join(child_counts, "id", "left").select(
        "id",
        zero_if_null("n_children").alias("n_children"),
        "first_child",
        col("n_children").isNull().alias("can_delete"),
    )
