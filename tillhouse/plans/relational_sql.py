"""DuckDB reference queries that produce the expected results for the database job tests."""

from tillhouse.plans.dashboard_sql import DASHBOARD_DATASET
from tillhouse.plans.load_sql import LOAD_DIM_PRODUCT, LOAD_WAREHOUSE

DATABASE_LOAD = f"SELECT * EXCLUDE (rows_before) FROM ({LOAD_WAREHOUSE})"
DATABASE_DASHBOARD = DASHBOARD_DATASET
JDBC_WRITE = LOAD_DIM_PRODUCT
JDBC_SCAN = "SELECT * FROM fact_shipping"
