"""Connected components of IDs that are transitively linked by shared values.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each iteration merges every node into the neighbour with the smallest hash, which
removes a constant fraction of the nodes in expectation regardless of graph topology. The graph therefore
shrinks geometrically and the number of iterations is logarithmic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tillhouse.operators.joins import lookup
from tillhouse.runtime import materialize


def build_shared_value_edges(
    df: DataFrame, id_col: str, shared: Sequence[str]
) -> DataFrame:
    """Build edges (``a``, ``b``) connecting IDs with equal, non-null values in all ``shared`` columns.

    Each ID is linked to the smallest ID in its group, so n IDs produce n - 1 edges rather than all pairs.
    """
    min_ids_df = (
        df.groupBy(*shared)
        .agg(F.min(id_col).alias("a"), count("*").alias("members"))
        .filter("members > 1")
    )
    return (
        lookup(df, min_ids_df, shared, spread_by=id_col)
        .selectExpr("a", f"{id_col} AS b")
        .filter("a != b")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in the edges (``a``, ``b``), identified by a representative node."""
    merge_history: list[DataFrame] = []
    edges = materialize(edges)
    while not edges.isEmpty():
        merges = _find_merge_targets(edges, seed=len(merge_history))
        merge_history.append(merges)
        edges = materialize(_contract_edges(edges, merges))

    components = edges.selectExpr("a AS node", "b AS component")
    for merges in reversed(merge_history):
        resolved_df = components.selectExpr("node AS merged", "component")
        components = lookup(
            merges, resolved_df, ["merged"], spread_by="node", how="left"
        ).selectExpr("node", "coalesce(component, merged) AS component")
    return components


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to ``merged``, the node with the smallest hash among itself and its neighbours."""
    return (
        edges.selectExpr(
            "a", "b", f"if(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b) AS lower"
        )
        .selectExpr("explode(array(a, b)) AS node", "lower")
        .groupBy("node")
        .agg(expr(f"min_by(lower, struct(xxhash64(lower, {seed}), lower)) AS merged"))
    )


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    remapped_df = edges
    for endpoint, other_endpoint in ("ab", "ba"):
        targets_df = merges.selectExpr(
            f"node AS {endpoint}", f"merged AS merged_{endpoint}"
        )
        remapped_df = lookup(
            remapped_df,
            targets_df,
            [endpoint],
            spread_by=other_endpoint,
            key_source=edges,
        )
    return (
        remapped_df.filter("merged_a != merged_b")
        .selectExpr(
            "least(merged_a, merged_b) AS a", "greatest(merged_a, merged_b) AS b"
        )
        .distinct()
    )
