"""Test sales reports against a pure-Python reference implementation. All sales lines are synthetic."""

from collections import defaultdict
from datetime import date

from smeltery.plans.warehouse.gold import StarSchema
from smeltery.plans.warehouse.reports import rollup_by_year_country_category
from tests.awkward import make_df, generate_rows
from tests.comparison import sort_rows, collect_sorted

COUNTRIES = {1: "Peru", 2: "Peru", 3: "peru", 4: None}
CATEGORIES = {1: "Tents", 2: "Bikes", 3: None}
FACT_SCHEMA = "order_number string, order_date date, customer_key long, product_key long, sales long, quantity int"


def total(values):
    non_null_values = [value for value in values if value is not None]
    return sum(non_null_values) if non_null_values else None


def test_rollup_counts_distinct_orders_per_group(any_size):
    order_numbers = ["A", "a ", "", None, *"BCDEFG"]
    order_dates = [date(2020, 1, 1), date(2020, 6, 1), date(2021, 1, 1), None]
    fact_rows = generate_rows(
        80,
        order_numbers,
        order_dates,
        [*COUNTRIES, None],
        [*CATEGORIES, None],
        [5, -2, None],
        [1, 3, None],
    )
    fact_rows += [
        (None, date(2022, 1, 1), 1, 1, None, None),
        ("alone", None, None, None, 1, 1),
    ]
    groups = defaultdict(list)
    for (
        order_number,
        order_date,
        customer_key,
        product_key,
        sales,
        quantity,
    ) in fact_rows:
        dimension_values = [
            order_date and order_date.year,
            COUNTRIES.get(customer_key),
            CATEGORIES.get(product_key),
        ]
        for depth in range(4):
            group_key = (depth, *dimension_values[:depth], *[None] * (3 - depth))
            groups[group_key].append(
                (order_number and order_number.rstrip(" ").upper(), sales, quantity)
            )
    expected = []
    for group_key, rows in groups.items():
        orders, sales, quantities = zip(*rows)
        expected.append(
            (
                *group_key,
                len(rows),
                len(set(orders) - {None}),
                total(sales),
                total(quantities),
            )
        )

    star = StarSchema(
        customers=make_df(
            any_size, "customer_key long, country string", COUNTRIES.items()
        ),
        products=make_df(
            any_size, "product_key long, category string", CATEGORIES.items()
        ),
        sales=make_df(any_size, FACT_SCHEMA, fact_rows),
        keyed=True,
    )
    assert collect_sorted(rollup_by_year_country_category(star)) == sort_rows(expected)
