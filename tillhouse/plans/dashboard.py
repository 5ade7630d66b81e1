"""Sales dashboard: ten metrics, available individually and as a combined exported dataset.

Fact tables store only the first line of each order, so all totals here exclude subsequent lines.
``first_line_sales_loss`` measures the excluded amount.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import metrics
from tillhouse.operators.series import (
    SERIES,
    add_key_totals,
    chart_points,
    dashboard_points,
    key_totals,
    series_coverage,
)
from tillhouse.runtime import create_scratch_folder
from tillhouse.schema import FACTS
from tillhouse.sources.charts import read_charts, write_charts
from tillhouse.sources.outputs import publish_output
from tillhouse.sources.shards import merge_aggregates
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_warehouse

DASHBOARD_TOTALS = "dashboard_totals"


def export_dashboard(
    tables: Mapping[str, DataFrame], work_dir: str, view: str | None = None
) -> DataFrame:
    """Overwrite the JSON export ``dashboard`` under ``work_dir``, publish ``view`` if given, and return the points."""
    return _export(dashboard_points(tables), work_dir, view)


def refresh_dashboard(
    store: TableStore, work_dir: str, view: str | None = None
) -> DataFrame:
    """Produce the same export as ``export_dashboard``, reading only fact rows added since the last refresh.

    Totals are stored per dimension key and joined to their labels on every refresh, so late-arriving
    dimension rows are picked up. If a fact table was rewritten, the totals are fully recomputed.
    """
    with store.transaction() as txn:
        tables = txn.tables()
        last_refreshed = store.tables(txn.version.marks.get(DASHBOARD_TOTALS, 0))
        if DASHBOARD_TOTALS in tables and all(
            tables.only_appended(last_refreshed, fact.name) for fact in FACTS
        ):
            to_aggregate = tables.since(last_refreshed)
        else:
            to_aggregate = tables
            txn.version.folders[DASHBOARD_TOTALS] = []
        merge_aggregates(
            txn,
            DASHBOARD_TOTALS,
            key_totals(to_aggregate),
            ["series", "key"],
            add_key_totals,
        )
        txn.version.marks[DASHBOARD_TOTALS] = txn.version.number
    return _export(chart_points(txn.tables()[DASHBOARD_TOTALS], tables), work_dir, view)


def _export(points: DataFrame, work_dir: str, view: str | None) -> DataFrame:
    write_charts(points, SERIES, f"{work_dir}/dashboard")
    if view:
        publish_output(points.sparkSession, f"{work_dir}/dashboard", view, "json")
    return read_dashboard(points.sparkSession, work_dir)


def read_dashboard(spark: SparkSession, work_dir: str) -> DataFrame:
    """Read the chart points from the latest export under ``work_dir``."""
    return read_charts(spark, f"{work_dir}/dashboard")


def dashboard_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all ten chart series from the stored warehouse as JSON and return one row per point."""
    return export_dashboard(
        read_warehouse(spark, data_dir), create_scratch_folder(spark, "dashboard")
    )


def dashboard_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each series silently drops due to null or unmatched keys, which is why chart totals differ."""
    return series_coverage(read_warehouse(spark, data_dir))


def _read_metric_tables(
    spark: SparkSession, data_dir: str, metric: metrics.Metric
) -> dict[str, DataFrame]:
    return read_warehouse(spark, data_dir, (metric.link.fact, metric.link.dimension))


def _evaluate(spark: SparkSession, data_dir: str, metric: metrics.Metric) -> DataFrame:
    return metrics.evaluate_metric(metric, _read_metric_tables(spark, data_dir, metric))


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales by destination region, which may differ from the customer's region."""
    return _evaluate(spark, data_dir, metrics.SALES_BY_REGION)


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales by order month, sorted chronologically. Months without orders are omitted."""
    return _evaluate(spark, data_dir, metrics.MONTHLY_SALES)


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales by product category."""
    return _evaluate(spark, data_dir, metrics.SALES_BY_CATEGORY)


def quantity_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total quantity by each customer's first recorded segment."""
    return _evaluate(spark, data_dir, metrics.QUANTITY_BY_SEGMENT)


def monthly_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total profit by order month, sorted chronologically. Months without orders are omitted."""
    return _evaluate(spark, data_dir, metrics.MONTHLY_PROFIT)


def sales_by_ship_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales by ship mode."""
    return _evaluate(spark, data_dir, metrics.SALES_BY_SHIP_MODE)


def purchase_value_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total purchase value by each customer's first recorded segment."""
    return _evaluate(spark, data_dir, metrics.PURCHASE_VALUE_BY_SEGMENT)


def top_products(
    spark: SparkSession, data_dir: str, k: int = metrics.TOP_PRODUCT_COUNT
) -> DataFrame:
    """Return the top ``k`` product names by sales. Names whose sales are all null rank first."""
    return metrics.rank_products(
        _read_metric_tables(spark, data_dir, metrics.SALES_BY_PRODUCT), k
    )


def avg_delivery_time_by_ship_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average calendar interval from order date to ship date by ship mode, including negative ones."""
    return _evaluate(spark, data_dir, metrics.DELIVERY_TIME_BY_SHIP_MODE)


def avg_profit_by_ship_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average profit per order by ship mode. Modes whose profits are all null are omitted."""
    return _evaluate(spark, data_dir, metrics.PROFIT_BY_SHIP_MODE)
