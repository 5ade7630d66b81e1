"""Entity resolution: group IDs that refer to the same product or customer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, min_by

from tillhouse.functions.text import normalize_text
from tillhouse.operators.components import (
    connected_components,
    build_shared_value_edges,
)
from tillhouse.operators.joins import lookup
from tillhouse.runtime import materialize
from tillhouse.schema import STAGED_LINES
from tillhouse.sources.tables import read_table


def _resolve_identities(
    lines: DataFrame, key: str, match_cols: Sequence[str], leader_by: str
) -> DataFrame:
    """Map each non-null ``key`` to its group's canonical ID (``leader``) and ``group_size``.

    Keys are linked if they share the same values in ``match_cols``. The canonical ID is the key that
    sorts first by ``leader_by``, which is either the key itself or the ``line_id`` of its first line.
    """
    key_attributes = materialize(
        lines.filter(isnotnull(key))
        .groupBy(key, *match_cols)
        .agg(F.min("line_id").alias("line_id"))
    )
    ids = key_attributes.groupBy(key).agg(F.min("line_id").alias("line_id"))
    components = connected_components(
        build_shared_value_edges(key_attributes, key, match_cols)
    )
    linked_ids = materialize(ids.join(components.withColumnRenamed("node", key), key))
    groups = linked_ids.groupBy("component").agg(
        min_by(key, leader_by).alias("leader"), count("*").alias("size")
    )
    resolved_ids = lookup(linked_ids, groups, ["component"], spread_by=key)
    return ids.join(resolved_ids.select(key, "leader", "size"), key, "left").selectExpr(
        key, f"coalesce(leader, {key}) AS leader", "coalesce(size, 1) AS group_size"
    )


def group_products(lines: DataFrame) -> DataFrame:
    """Group product IDs that have ever shared a name, using the smallest ID as the group ID."""
    groups = _resolve_identities(
        lines, "product_id", ["product_name"], leader_by="product_id"
    )
    return groups.withColumnRenamed("leader", "group_id")


def group_customers(lines: DataFrame) -> DataFrame:
    """Group customer IDs that have ever shared a name, city and state, using the first-seen ID as the master ID.

    Name matching ignores case and leading or trailing spaces. A matching name alone does not link IDs.
    """
    normalized = lines.withColumn("customer_name", normalize_text("customer_name"))
    groups = _resolve_identities(
        normalized,
        "customer_id",
        ["customer_name", "city", "state"],
        leader_by="line_id",
    )
    return groups.withColumnRenamed("leader", "master_id")


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group relisted and renamed products so they can be ranked as a single product."""
    return group_products(read_table(spark, data_dir, STAGED_LINES))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate customer registrations across name and location changes."""
    return group_customers(read_table(spark, data_dir, STAGED_LINES))
