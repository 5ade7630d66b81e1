"""DuckDB reference queries that produce the expected results for the failure recovery tests."""

from tillhouse.plans.load_sql import loaded, total_sales
from tillhouse.schema import WAREHOUSE

LOAD_RESTART_AFTER_STOP = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, count(*) AS row_count,
               count(DISTINCT {table.key}) AS distinct_keys, {total_sales(table)}
        FROM ({loaded(table)})""" for table in WAREHOUSE
)

ATOMIC_LOAD_COMMIT = " UNION ALL ".join(
    f"SELECT '{phase}' AS phase, '{table.name}' AS table_name, count(*) AS row_count, {total_sales(table)} FROM {src}"
    for table in WAREHOUSE
    for phase, src in (
        ("after_failure", table.name),
        ("after_commit", f"({loaded(table)})"),
    )
)
