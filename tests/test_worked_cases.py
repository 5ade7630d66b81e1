"""Report tests on small inputs with hand-computed results, covering ties, nulls, gaps and boundary values."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    ALL_TABLES,
    assert_same_rows,
    run_checks_concurrently,
    write_data_folder,
)
from tillhouse.catalog import find_queries

TABLES = {table.name: table for table in ALL_TABLES}


def day(month, day_of_month, year=2021):
    return date(year, month, day_of_month)


def rows(columns, *values):
    """Build row dicts with the given columns. Line and order IDs default to a sequence starting at 1."""
    return [
        {"line_id": n, "order_id": f"O{n}", **dict(zip(columns.split(), row))}
        for n, row in enumerate(values, 1)
    ]


def make_case(expected, predicate="true", **tables):
    return (
        expected,
        predicate,
        dict.fromkeys(ALL_TABLES, [])
        | {TABLES[name]: data for name, data in tables.items()},
    )


CASES = {
    "sales_cube": make_case(
        [
            (0, 2021, "North", None, "Home", 2, 5, None, None),
            (2, 2021, "North", None, "Home", 2, 5, None, None),
        ]
        + [(15, None, None, None, None, 2, 5, None, None)],
        "rolled_up IN (0, 2, 15)",
        fact_sales=rows(
            "order_date region_id product_id customer_id sales",
            *[
                (day(1, 1), "N", "P", customer, sales)
                for customer, sales in [("C", 5), ("C", None), ("c", 9)]
            ],
        ),
        dim_date=rows("date_id year", (day(1, 1), 2021)),
        dim_region=rows("region_id region", ("N", "North")),
        dim_product=rows("product_id", ("P",)),
        dim_customer=rows("customer_id segment", ("C", "Home")),
    ),
    "monthly_growth_by_region": make_case(
        [
            ("N", 2020, 1, 10, None, None, 10),
            ("N", 2020, 12, 20, None, None, 30),
            ("N", 2021, 1, 30, 0.5, 2.0, 30),
            ("N", 2021, 3, 0, None, None, 30),
            ("N", 2021, 4, 5, None, None, 35),
        ],
        fact_sales=rows(
            "region_id order_date sales",
            *[
                ("N", day(1, 1, 2020), 10),
                ("N", day(12, 31, 2020), 20),
                ("N", day(1, 1), 30),
                ("N", day(2, 1), None),
            ],
            *[("N", day(3, 1), 0), ("N", day(4, 1), 5), (None, day(4, 1), 9)],
        ),
    ),
    "weekday_quarter_sales": make_case(
        [(2021, "Monday", 3, -2, None, None, None)],
        fact_sales=rows(
            "order_date sales",
            (day(1, 4), 3),
            (day(1, 4), -5),
            (day(4, 5), None),
            (day(7, 5), 9),
        ),
        dim_date=rows(
            "date_id year quarter weekday",
            (day(1, 4), 2021, 1, "Monday"),
            (day(4, 5), 2021, 2, "Monday"),
        ),
    ),
    "discount_profit_by_sub_category": make_case(
        [(None, 0, 2, 1, 0, -1, None), (None, 1, 1, 1, 8, -2, -0.25)],
        fact_sales=rows(
            "product_id discount sales profit",
            ("P", 0, 4, 0),
            ("Q", 0, -4, -1),
            ("P", 1, 8, -2),
            ("P", 1, 8, None),
        ),
        dim_product=rows("product_id", ("P",), ("Q",)),
    ),
    "cross_region_sales": make_case(
        [(None, "North", 3, 2, None)],
        fact_sales=rows(
            "customer_id region_id", ("A", "N"), ("A", "N"), ("B", "N"), ("B", "n")
        ),
        dim_customer=rows("customer_id", ("A",), ("B",)),
        dim_region=rows("region_id region", ("N", "North")),
    ),
    "raw_column_profile": make_case(
        [
            ("city", 5, 5, 0, 0, None),
            ("quantity", 5, 1, 2, 3, 10),
            ("state", 5, 2, 0, 2, 3),
        ],
        "column_name IN ('city', 'quantity', 'state')",
        order_lines=rows(
            "quantity state",
            ("2.5", "😀"),
            ("2.5", "😀"),
            ("NA", " NA"),
            ("na", ""),
            ("3000000000", None),
        ),
    ),
    "narrow_measures": make_case(
        [(1, 0, 2, Decimal("-0.0001"), None), (2, 0, 2, 15, 0)],
        order_lines=rows(
            "sales quantity discount profit",
            ("0.0000499999999999999999", "2.9999999999999999999", "-.00005", "1e99"),
            ("-1e-99", "29999999999999999999e-19", " +1.5E1 ", "0e99"),
        ),
    ),
    "primary_key_violations": make_case(
        [
            ("dim_customer", "C", 2, "duplicate_key"),
            ("dim_product", None, 1, "null_key"),
        ]
        + [("fact_sales", "A", 2, "duplicate_key")],
        staged_lines=rows(
            "order_id customer_id region segment",
            *[("A", "C", "N")] * 2,
            ("a", "C", "N", "x"),
        ),
    ),
    "foreign_key_violations": make_case(
        [
            ("fact_customer_behavior", "date_id", "2021-01-02", 1),
            ("fact_sales", "customer_id", "C ", 2),
        ],
        fact_sales=rows(
            "customer_id order_date", ("C", day(1, 2)), ("C ",), ("C ",), (None,)
        ),
        fact_customer_behavior=rows("date_id", (day(1, 2),)),
        dim_customer=rows("customer_id", ("C",)),
    ),
    "fact_reconciliation": make_case(
        [
            ("O2", True, True, True, True),
            ("O3", True, True, False, True),
            ("O4", True, False, False, False),
        ],
        fact_sales=rows("sales quantity", (None, 1), (5, 1), (5, 1), (5, 1)),
        fact_customer_behavior=rows("sales quantity", (None, 1), (5, 1), (5, 2)),
        fact_shipping=rows("sales", (None,), (None,)),
    ),
    "near_duplicate_keys": make_case(
        [
            ("region", " east", "east", 1, " east"),
            ("region", "East", "east", 1, " east"),
        ]
        + [("segment", "A", "a", 1, "a"), ("segment", "a", "a", 2, "a")],
        staged_lines=rows(
            "region segment",
            ("East", "a"),
            (" east", "a"),
            ("east\t", "A"),
            ("É",),
            ("é",),
        ),
    ),
    "ignored_corrections": make_case(
        [("O2", 3, "sales,profit", 5, None)],
        fact_sales=rows("product_id sales", ("P", 5), ("P", 5), (None, 5)),
        staged_lines=rows(
            "order_id product_id sales profit",
            ("O1", "P", 6),
            ("O1", "P", 5),
            ("O2", "P", None, 1),
            ("O3", None, 6),
        ),
    ),
    "stale_dimension_attributes": make_case(
        [("dim_customer", "C", "state", "nan", "Ohio")],
        dim_customer=rows("customer_id segment state", ("C", "Home", "nan")),
        staged_lines=rows(
            "customer_id segment state",
            ("C", "Firm", "Ohio"),
            ("C", "Home"),
            ("C",),
            ("c", "Firm"),
        ),
    ),
    "first_line_sales_loss": make_case(
        [(2021, 1, 2, 1, 4, 1, 3, 0.75), (2021, 2, 1, 0, 0, 0, 0, None)],
        staged_lines=rows(
            "order_id product_id order_date sales",
            *[
                (None, "P", day(1, 1), 1),
                ("nan", "P", day(1, 1), 50),
                ("nan", "Q", day(1, 1), 3),
            ],
            (None, "R", day(2, 1), None),
        ),
    ),
    "daily_load_audit": make_case(
        [(day(1, 9), 3, 1, 2, 0, 1, 4), (day(1, 10), 1, 0, 0, 1, 0, None)],
        fact_sales=rows("order_id", ("nan",)),
        staged_lines=rows(
            "order_id received_on order_date sales",
            *[
                ("A", day(1, 9), day(1, 2), 4),
                ("B", day(1, 9), day(1, 1)),
                (None, day(1, 9), day(1, 1), 9),
            ],
            ("A", day(1, 10), day(1, 2), 9),
        ),
    ),
    "customer_rfm_scores": make_case(
        [("A", 0, 2, 5, 2, 4, 2), ("B", 0, 1, 5, 2, 1, 2), ("C", 9, 1, 0, 1, 1, 1)],
        fact_customer_behavior=rows(
            "customer_id date_id sales",
            *[
                ("A", day(1, 1), 2),
                ("A", day(1, 10), 3),
                ("B", day(1, 10), 5),
                ("C", day(1, 1)),
                ("nan", day(2, 1)),
            ],
        ),
    ),
    "customer_cohort_retention": make_case(
        [(day(1, 1), 0, 2, 2, 1.0, 3), (day(1, 1), 2, 1, 2, 0.5, None)],
        fact_customer_behavior=rows(
            "customer_id date_id sales",
            ("A", day(1, 31), 1),
            ("B", day(1, 1), 2),
            ("A", day(3, 1)),
            ("A", day(3, 2)),
        ),
    ),
    "delivery_time_percentiles": make_case(
        [(None, None, 10, 3.0, 7.0, 8.0, 8.0, 1)],
        fact_shipping=rows(
            "order_date ship_date", *((day(1, 2), day(1, n)) for n in range(1, 12))
        ),
        fact_sales=rows("", *[()] * 10),
    ),
    "open_order_backlog": make_case(
        [(day(1, 1), None, 2, 5), (day(1, 3), None, 1, 0)],
        dim_date=rows("date_id", (day(1, 1),), (day(1, 3),), (day(1, 4),)),
        fact_shipping=rows(
            "order_date ship_date sales",
            *[
                (day(1, 1), day(1, 3), 5),
                (day(1, 1, 2019), day(1, 4)),
                (day(1, 3), day(1, 3), 9),
            ],
            (day(1, 4), day(1, 1), 9),
        ),
    ),
    "top_products_per_region": make_case(
        [
            ("N", 2021, rank, name, 1 + (name == "z"), 1 + (name == "z"))
            for rank, name in enumerate(["z", None], 1)
        ]
        + [("N", 2021, rank, name, 1, 1) for rank, name in enumerate("Zabcdefg", 3)],
        dim_product=rows(
            "product_id product_name", *zip("ABCDEFGHIJKL", [*"hgfedcbaZzz", None])
        ),
        fact_sales=rows(
            "product_id region_id order_date sales",
            *((key, "N", day(1, 1), 1) for key in "ABCDEFGHIJKL"),
        ),
    ),
    "product_abc_classes": make_case(
        [
            ("P", 80, 1, 0.8, "A"),
            ("Q", 10, 2, 0.9, "B"),
            ("R", 5, 3, 0.95, "B"),
            ("S", 5, 4, 1.0, "C"),
        ],
        fact_sales=rows(
            "product_id sales",
            ("S", 5),
            ("R", 5),
            ("Q", 10),
            ("P", 80),
            ("T", 0),
            ("nan", 9),
        ),
    ),
    "rolling_product_demand": make_case(
        [
            ("P", day(1, 1), 1, 1, 5),
            ("P", day(1, 28), -3, -2, 5),
            ("P", day(1, 29), 0, -3, 0),
        ],
        fact_sales=rows(
            "product_id order_date quantity sales",
            ("P", day(1, 1), 1, 5),
            ("P", day(1, 28), -3),
            ("P", day(1, 29)),
        ),
    ),
    "customer_history": make_case(
        [
            ("C", 1, "Al", "x", day(1, 1), day(1, 4), False, 2),
            ("C", 2, "al", "x", day(1, 4), day(1, 4), False, 1),
            ("C", 3, "Al", "x", day(1, 4), None, True, 1),
        ],
        staged_lines=rows(
            "customer_id segment customer_name received_on",
            *(
                ("C", "x", name, day(1, n))
                for name, n in [("Al", 1), (None, 2), ("Al", 3), ("al", 4), ("Al", 4)]
            ),
        ),
    ),
    "dashboard_coverage": make_case(
        [("region", 1, 2, 6)],
        "series = 'region'",
        fact_sales=rows("region_id sales", ("N", 1), ("n", 2), (None, 4), ("n", None)),
        dim_region=rows("region_id", ("N",)),
    ),
}


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("cases")
    queries = find_queries()

    def check_case(name):
        expected, predicate, tables = CASES[name]
        assert_same_rows(
            queries[name](spark, write_data_folder(root / name, tables)).filter(
                predicate
            ),
            expected,
        )

    return run_checks_concurrently(request, check_case)


@pytest.mark.parametrize("name", CASES)
def test_report_matches_expected_rows(comparisons, name):
    comparisons[name].result()
