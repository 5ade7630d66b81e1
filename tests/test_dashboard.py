import pytest
from tillhouse.plans import dashboard
from tillhouse.plans.load import load_atomically
from tillhouse.schema import FACT_SALES, STAGED_LINES
from tillhouse.sources.tables import read_table


@pytest.mark.parametrize(
    "query", [dashboard.monthly_sales, dashboard.monthly_profit, dashboard.top_products]
)
def test_ordered_metrics_return_sorted_rows(spark, awkward_dir, query):
    rows = [tuple(row) for row in query(spark, awkward_dir).collect()]
    assert len(rows) > 5 and rows == sorted(rows)
