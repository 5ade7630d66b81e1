"""Data marts derived from the warehouse for reporting tools."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.operators.keyed import find_new_rows
from tillhouse.operators.star import add_dimension_keys, build_table_rows
from tillhouse.runtime import cached, create_scratch_folder
from tillhouse.schema import (
    DIMENSIONS,
    FACT_SALES,
    FACT_SHIPPING,
    MEASURES,
    MONEY_TOTAL,
    STAGED_LINES,
    Table,
)
from tillhouse.sources.store import TableStore, Transaction
from tillhouse.sources.tables import read_tables, read_warehouse, write_table

MART_COLUMNS = (
    "order_id",
    "order_date",
    "year",
    "quarter",
    "weekday",
    "customer_id",
    "customer_name",
    "segment",
    "product_id",
    "product_name",
    "category",
    "sub_category",
    "region",
    "ship_mode",
    "ship_date",
    *MEASURES,
)
MONTHLY_SUMMARY = "monthly_summary"
SUMMARIZED_ORDERS = Table("folded_orders", ("order_id",))


def flatten_orders(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Denormalize the star schema into one wide row per sales fact row. Unmatched keys yield null attributes.

    Growing dimensions are joined last, ending with products and their long names, to keep rows
    narrow during the earlier shuffles.
    """
    sales = tables["fact_sales"]
    shipping = tables["fact_shipping"]
    dimension_joins = (
        ("ship_mode_id", shipping, tables["dim_shipmode"]),
        ("region_id", sales, tables["dim_region"].select("region_id", "region")),
        (
            "order_date",
            sales,
            tables["dim_date"].selectExpr(
                "date_id AS order_date", "year", "quarter", "weekday"
            ),
        ),
        (
            "customer_id",
            sales,
            tables["dim_customer"].select("customer_id", "customer_name", "segment"),
        ),
        ("product_id", sales, tables["dim_product"]),
    )
    orders = sales.join(
        shipping.select("order_id", "ship_mode_id", "ship_date"), "order_id", "left"
    )
    for join_key, fact, dimension in dimension_joins:
        orders = lookup(
            orders,
            dimension,
            [join_key],
            spread_by="order_id",
            how="left",
            key_source=fact,
        )
    return orders.selectExpr(*MART_COLUMNS)


def export_order_mart(
    tables: Mapping[str, DataFrame], work_dir: str, view: str | None = None
) -> DataFrame:
    """Overwrite ``order_mart`` under ``work_dir``, partitioned by year, and return the written table.

    Each task writes its own rows for every year, so a large year doesn't cause task skew. If ``view`` is
    given, the result is published under that name.
    """
    return write_table(
        flatten_orders(tables), f"{work_dir}/order_mart", partition_by="year", view=view
    )


def _build_summary_rows(orders: DataFrame, are_new: bool) -> DataFrame:
    return orders.filter("order_date IS NOT NULL").selectExpr(
        "trunc(order_date, 'month') AS month_start",
        "region_id",
        "1L AS order_count",
        f"{int(are_new)}L AS new_orders",
        "sales AS total_sales",
        "profit AS total_profit",
    )


def _overwrite_month_partitions(txn: Transaction, summary_rows: DataFrame) -> None:
    totals = summary_rows.groupBy("month_start", "region_id").agg(
        *(F.sum(name).alias(name) for name in ("order_count", "new_orders")),
        *(
            F.sum(name).cast(MONEY_TOTAL).alias(name)
            for name in ("total_sales", "total_profit")
        ),
    )
    one_file_per_month = totals.repartition(
        summary_rows.sparkSession.sparkContext.defaultParallelism, "month_start"
    )
    txn.replace_partitions(MONTHLY_SUMMARY, one_file_per_month, "month_start")


def build_summary(store: TableStore, sales: DataFrame) -> None:
    """Write the initial sales summary per month and region, partitioned by month."""
    with store.transaction() as txn:
        txn.create([SUMMARIZED_ORDERS])
        _overwrite_month_partitions(txn, _build_summary_rows(sales, are_new=False))


def refresh_summary(store: TableStore, new_orders: DataFrame) -> None:
    """Merge orders loaded since ``build_summary`` into the affected month partitions.

    Processed order IDs are committed in the same transaction as the partitions to prevent double counting.
    """
    with store.transaction() as txn:
        tables = txn.tables()
        incoming = new_orders.select(
            "order_id", "order_date", "region_id", "sales", "profit"
        )
        with cached(
            find_new_rows(incoming, tables[SUMMARIZED_ORDERS.name], ["order_id"])
        ) as orders:
            new_rows = _build_summary_rows(orders, are_new=True)
            affected_months = new_rows.select("month_start").distinct()
            _overwrite_month_partitions(
                txn,
                new_rows.unionByName(
                    tables[MONTHLY_SUMMARY].join(affected_months, "month_start", "semi")
                ),
            )
            txn.append(SUMMARIZED_ORDERS.name, orders.select("order_id"))


def order_mart_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as a denormalized order table partitioned by year, and return the written table."""
    tables = read_warehouse(spark, data_dir, (*DIMENSIONS, FACT_SALES, FACT_SHIPPING))
    return export_order_mart(tables, create_scratch_folder(spark, "mart"))


def refresh_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly sales summary, merge in the new orders from the staged lines, and return it."""
    sales, lines = read_tables(spark, data_dir, FACT_SALES, STAGED_LINES)
    store = TableStore(spark, create_scratch_folder(spark, "summary"))
    build_summary(store, sales)
    refresh_summary(
        store,
        find_new_rows(
            build_table_rows(add_dimension_keys(lines), FACT_SALES),
            sales,
            [FACT_SALES.key],
        ),
    )
    return store.tables()[MONTHLY_SUMMARY]
