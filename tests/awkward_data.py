"""A small synthetic test dataset covering the edge cases that the schemas allow.

It has nulls in every nullable column, near-identical keys, ties, a hot key on a third of the rows, dangling
foreign keys, negative ids, and delivery dates that are out of order relative to the line ids.
"""

import csv
import random
from datetime import date, timedelta
from decimal import Decimal

from tests.support import csv_bytes
from tillhouse import schema

_EDGE_CASE_LABELS = [
    "North",
    "north",
    "North ",
    " North",
    "Süd",
    "SÜD",
    "nan",
    "None",
    "",
    "～",
    "\U0001f600",
]
_EDGE_CASE_NAMES = [
    *_EDGE_CASE_LABELS,
    'Desk, 24" oak',
    "two\nlines",
    "back\\slash",
    "x" * 5000,
    *(f"Name {n}" for n in range(400)),
]
_AMOUNTS = [
    "0",
    "10",
    "10",
    "-10",
    "0.0001",
    "19.99",
    "250.5",
    "-3.3333",
    "1234567.8912",
]
_INVALID_DATES = [
    "2/30/2021",
    "2021-01-05",
    "1/5/21",
    "1/5/2021 ",
    "1/5/2021\n",
    "13/1/2021",
    "001/5/2021",
    "N/A",
    "",
]
_EDGE_CASE_NUMBERS = [
    " 2 ",
    "+1e3",
    ".5",
    "5.",
    "3.7",
    "-3.7",
    "0.00005",
    "1,204",
    "inf",
    "1d",
    "9" * 22,
    "3e9",
    "NULL",
]


def generate_edge_case_tables(seed):
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def random_key(prefix, cardinality):
        if rng.random() < 1 / 3:
            return f"{prefix}0"
        base_key = f"{prefix}{rng.randrange(cardinality)}"
        return maybe_null(
            rng.choice([base_key] * 12 + [base_key.lower(), f"{base_key} ", "nan", ""])
        )

    def random_date():
        return date(2019, 11, 20) + timedelta(days=11 * rng.randrange(70))

    def make_typed_line(line_id):
        order_date = random_date()
        return {
            "line_id": line_id,
            "received_on": date(2022, 6, 1) + timedelta(days=61 * rng.randrange(14)),
            "order_id": random_key("O", 200),
            "order_date": order_date,
            "ship_date": order_date
            + timedelta(days=rng.choice([0, 1, 2, 2, 5, 28, 29, 31, 45, 400, -3, -62])),
            "customer_id": random_key("C", 60),
            "product_id": random_key("P", 50),
            "region": rng.choice(_EDGE_CASE_LABELS),
            **{
                name: maybe_null(rng.choice(_EDGE_CASE_NAMES))
                for name in ("customer_name", "product_name")
            },
            **{
                name: maybe_null(rng.choice(_EDGE_CASE_LABELS[:2]))
                for name in ("country", "city", "state")
            },
            **{
                name: maybe_null(rng.choice(_EDGE_CASE_LABELS))
                for name in ("ship_mode", "segment", "category", "sub_category")
            },
            **{
                name: maybe_null(Decimal(rng.choice(_AMOUNTS)))
                for name in ("sales", "discount", "profit")
            },
            "quantity": maybe_null(rng.choice([1, 1, 2, 0, -1, 2_000_000_000])),
        }

    def make_staged_line(line_id):
        row = make_typed_line(line_id)
        if rng.random() < 0.7:
            row |= {"customer_name": f"Buyer {row['customer_id']}", "segment": "North"}
            row |= {"product_name": f"Article {row['product_id']}"}
        return row

    def make_raw_line(line_id):
        row = make_typed_line(line_id)
        for name in schema.DATE_COLUMNS:
            formatted_date = rng.choice(
                [
                    f"{row[name]:%m/%d/%Y}",
                    f"{row[name].month}/{row[name].day}/{row[name].year}",
                ]
            )
            row[name] = maybe_null(
                formatted_date if rng.random() < 0.9 else rng.choice(_INVALID_DATES)
            )
        return row | {
            name: maybe_null(rng.choice(_AMOUNTS + _EDGE_CASE_NUMBERS))
            for name in schema.MEASURES
        }

    def make_order_file(file_id):
        headers = [
            *schema.ORDER_HEADERS,
            *rng.sample(["Till", "Note", "order id"], rng.randrange(3)),
        ]
        rng.shuffle(headers)
        content = csv_bytes(
            map(make_raw_line, range(rng.choice([0, 3, 20, 60]))),
            headers[1:] if file_id % 5 == 0 else headers,
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        return {
            "file_id": file_id,
            "file_name": "orders.csv",
            "received_on": random_date(),
            "content": content,
        }

    def make_dimension_rows(table, keys):
        return [
            make_typed_line(0)
            | {table.key: value, "region": maybe_null(rng.choice(_EDGE_CASE_LABELS))}
            for value in keys
        ]

    def make_stored_order(order_id):
        row = make_typed_line(0)
        order_date = maybe_null(row["order_date"])
        row |= {"order_id": order_id, "order_date": order_date, "date_id": order_date}
        return row | {
            "region_id": maybe_null(row["region"]),
            "ship_mode_id": row["ship_mode"],
        }

    def make_fact_rows(orders):
        sampled_orders = [order for order in orders if rng.random() < 0.95]
        nullable_columns = ["customer_id", "ship_date", *schema.MEASURES]
        return [
            (
                order | {rng.choice(nullable_columns): None}
                if rng.random() < 0.1
                else order
            )
            for order in sampled_orders
        ]

    files = [make_order_file(file_id) for file_id in rng.sample(range(-20, 120), 12)]
    files += [files[0] | {"file_id": 500}, files[0] | {"file_id": 501, "content": b""}]
    orders = [
        make_stored_order(order_id)
        for order_id in ["nan", *(f"O{n}" for n in range(120, 520))]
    ]
    return {
        schema.ORDER_FILES: files,
        schema.ORDER_LINES: [
            make_raw_line(line_id) for line_id in rng.sample(range(-500, 5000), 500)
        ],
        schema.STAGED_LINES: [
            make_staged_line(n * 2**50 + n % 7)
            for n in rng.sample(range(-4000, 4000), 900)
        ],
        schema.DIM_CUSTOMER: make_dimension_rows(
            schema.DIM_CUSTOMER, ["nan", "C1 ", *(f"C{n}" for n in range(45))]
        ),
        schema.DIM_PRODUCT: make_dimension_rows(
            schema.DIM_PRODUCT, ["nan", "p1", *(f"P{n}" for n in range(40))]
        ),
        schema.DIM_REGION: make_dimension_rows(
            schema.DIM_REGION, _EDGE_CASE_LABELS[:-2]
        ),
        schema.DIM_SHIPMODE: make_dimension_rows(
            schema.DIM_SHIPMODE, _EDGE_CASE_LABELS[2:]
        ),
        schema.DIM_DATE: [
            {
                "date_id": d,
                "year": d.year,
                "month": d.month,
                "quarter": (d.month + 2) // 3,
                "weekday": f"{d:%A}",
            }
            for d in sorted({random_date() for _ in range(150)})
        ],
        **{table: make_fact_rows(orders) for table in schema.FACTS},
    }
