"""Canonicalize string IDs that are equal under a collation.

Collated comparisons are slow and are serialized across an executor's tasks. They are therefore applied only to the
distinct ID variants, and rows are matched to their variant with an exact join, no matter how skewed an ID is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when, xxhash64

from tillflow.functions.equality import collate_key
from tillflow.scratch import Stage, materialize
from tillflow.session import settings

# Without this setting, strings are hashed by their bytes regardless of collation.
_COLLATION_AWARE_HASH_CONF = {"spark.sql.legacy.collationAwareHashFunctions": "true"}


def with_canonical_ids(
    variants_df: DataFrame, equality: str, stage: Stage = materialize
) -> DataFrame:
    """Add `canonical`: the `claim` and `spelling` of the lowest-claim variant among equal IDs of one `id_kind`.

    Ties are broken by code point, and `canonical` is null if no variant has a claim. Each row is hashed once under the
    collation, then shuffled and sorted by that hash. Only variants with the same hash are compared as strings.
    """
    collated_key = collate_key("spelling", equality)
    with settings(variants_df.sparkSession, _COLLATION_AWARE_HASH_CONF):
        hashed_df = stage(
            variants_df.withColumn("_hash", xxhash64("id_kind", collated_key))
        )
    candidate = when(col("claim").isNotNull(), struct("claim", "spelling"))
    canonical = F.min(candidate).over(
        Window.partitionBy("_hash", "id_kind", collated_key)
    )
    return (
        hashed_df.repartition("_hash").withColumn("canonical", canonical).drop("_hash")
    )


def find_id_variants(
    ids_df: DataFrame, references_df: DataFrame, equality: str
) -> DataFrame:
    """Return, as `id`, the distinct references that match an ID under `equality`. Both inputs have a single column."""
    known_keys_df = ids_df.toDF("id").select(collate_key("id", equality).alias("_key"))
    return (
        references_df.toDF("id")
        .distinct()
        .join(known_keys_df, collate_key("id", equality) == col("_key"), "left_semi")
    )
