"""DuckDB reference SQL that the tests use to verify the final state of the streaming dashboard."""

from tillhouse.plans.dashboard_sql import build_dashboard_sql
from tillhouse.plans.load_sql import loaded

STREAM_DASHBOARD_REFRESH = build_dashboard_sql(loaded)
