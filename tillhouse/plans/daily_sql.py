"""DuckDB reference query that the tests use to verify the end-to-end rebuild."""

from tillhouse.plans.clean_sql import CLEAN_ORDER_LINES
from tillhouse.plans.dashboard_sql import build_dashboard_sql
from tillhouse.plans.load_sql import offered

RAW_LINES_TO_DASHBOARD = f"""
WITH cleaned AS MATERIALIZED ({CLEAN_ORDER_LINES})
SELECT * FROM ({build_dashboard_sql(lambda table: offered(table, "cleaned"))})
"""
