"""DuckDB reference queries used to test entity resolution."""

from tillhouse.functions.expressions_sql import folded


def _transitive_closure_sql(key: str, match_exprs: dict[str, str]) -> str:
    """Build a recursive CTE of all (``id``, ``other``) pairs transitively linked by equal ``match_exprs`` values."""
    return f"""
    WITH RECURSIVE seen AS (
        SELECT DISTINCT {key} AS id, {", ".join(f"{expr} AS {alias}" for alias, expr in match_exprs.items())}
        FROM staged_lines WHERE {key} IS NOT NULL),
    links AS (SELECT DISTINCT a.id, b.id AS other FROM seen a JOIN seen b USING ({", ".join(match_exprs)})),
    reachable AS (
        SELECT id, id AS other FROM seen
        UNION SELECT r.id, l.other FROM reachable r JOIN links l ON l.id = r.other)"""


PRODUCT_IDENTITY_GROUPS = f"""
{_transitive_closure_sql("product_id", {"name": "product_name"})}
SELECT id AS product_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY id
"""

CUSTOMER_IDENTITY_GROUPS = f"""
{_transitive_closure_sql("customer_id", {"name": folded("customer_name"), "city": "city", "state": "state"})}
SELECT id AS customer_id, arg_min(other, first_line) AS master_id, count(*) AS group_size
FROM reachable
JOIN (SELECT customer_id AS other, min(line_id) AS first_line FROM staged_lines GROUP BY ALL) USING (other)
GROUP BY id
"""
