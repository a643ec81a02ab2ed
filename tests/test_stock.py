"""Tests for stock and warehouse jobs, using small inputs and hand-calculated expected results."""

from datetime import date, datetime

import pytest

from quayside.plans.dimensions.warehouses import warehouse_dimension
from quayside.plans.stock.entries import product_stock_json
from quayside.plans.stock.live import (
    available_stock_attach,
    exclusive_stock_transfers,
    root_warehouse_stock,
)
from quayside.plans.stock.shipments import shipment_lead_time
from quayside.plans.stock.turnover import dormant_stock, stock_turnover_by_source
from quayside.plans.stock.value import four_stage_stock_value
from tests.small_tables import code_maps, header, warehouse, make_order_tables
from tests.support import collect_sorted_rows

# One physical warehouse (1), a chain of two virtual warehouses (3 -> 2 -> 1), and a cycle (4 <-> 5).
WAREHOUSES = [
    warehouse(warehouse_id, real_warehouse_id=parent_id)
    for warehouse_id, parent_id in [(1, 1), (2, 1), (3, 2), (4, 5), (5, 4)]
]


def live(sku, warehouse_id, quantity, owner=8):
    stock_fields = {
        "sku": sku,
        "warehouse_id": warehouse_id,
        "available_stock": quantity,
    }
    return {"feed": "live", "cargo_owner_id": owner, **stock_fields}


def make_four_stage_row(sku, destination, *quantities):
    stage_quantities = dict(
        zip(("purchase_qty", "hub_qty", "transit_qty", "overseas_qty"), quantities)
    )
    return {
        "feed": "four_stage",
        "sku": sku,
        "destination_warehouse": destination,
        **stage_quantities,
    }


def test_warehouse_dimension_resolves_only_direct_physical_parent(spark, source):
    folder = source(warehouses=WAREHOUSES, code_maps=code_maps(country={"US": "美国"}))
    dimension_rows = collect_sorted_rows(
        warehouse_dimension(spark, folder),
        "warehouse_id",
        "real_warehouse_name",
        "area",
    )
    assert dimension_rows == [
        (1, "W1", "美国仓"),
        (2, "W1", "美国仓"),
        (3, None, None),
        (4, None, None),
        (5, None, None),
    ]


def test_stock_rolls_up_to_root_warehouse_and_retains_unresolved_stock(spark, source):
    stock = [
        live("A", 1, 1),
        live("A", 3, 2),
        live("A", 3, 2),
        live("A", 4, 10),
        live("A", None, 20),
        live("A", 2, -5),
    ]
    totals = collect_sorted_rows(
        root_warehouse_stock(spark, source(warehouses=WAREHOUSES, stock_levels=stock))
    )
    assert totals == [("A", 1, "W1", 5, 2, 2), ("A", None, None, 30, 1, None)]


def test_transfer_lines_include_virtual_and_physical_warehouse_stock(spark, source):
    folder = source(
        warehouses=WAREHOUSES,
        plan_sheets=[
            {"sheet": "transfer", "sku": sku, "warehouse_id": 2, "warehouse_name": "W2"}
            for sku in "ABC"
        ],
        stock_levels=[
            *[live("A", 2, 1), live("A", 2, -4), live("A", 1, 9)],
            *[live("B", 2, 1)] * 2,
            live("C", 2, 5, owner=1),
        ],
    )
    assert collect_sorted_rows(
        available_stock_attach(spark, folder), "sku", "available_stock"
    ) == [("A", -3), ("B", 2), ("C", 0)]
    low_stock_rows = collect_sorted_rows(
        exclusive_stock_transfers(spark, folder), "sku", "virtual_stock", "real_stock"
    )
    assert low_stock_rows == [("A", 1, 9), ("C", 0, None)]


def test_stock_value_aggregates_by_area_without_integer_overflow(spark, source):
    max_int = 2**31 - 1
    folder = source(
        warehouses=[warehouse(1, country="DE"), warehouse(2, name="W1"), warehouse(3)],
        code_maps=code_maps(
            country={"DE": "德国", "US": "美国"}, area_patch={"W3": "捷克仓"}
        ),
        products=[{"sku": "A"}, {"sku": "B", "last_price": 0.0}],
        stock_levels=[
            *[
                make_four_stage_row("A", "W1", 100, 0, 0, -50),
                make_four_stage_row("A", "W3", 0, 0, 0, 200),
                make_four_stage_row("A", "W1", 9, 9, 9, None),
            ],
            *[
                make_four_stage_row("A", "nowhere", 1, 1, 1, 1),
                make_four_stage_row("B", "W1", max_int, max_int, 0, 0),
                make_four_stage_row("C", "W1", 1, 1, 1, 1),
            ],
        ],
    )
    values = collect_sorted_rows(
        four_stage_stock_value(spark, folder), "sku", "area", "total_qty", "total_value"
    )
    assert values == [("A", "欧洲仓", 250, 1.0), ("B", "欧洲仓", 2 * max_int, 0.0)]


def test_turnover_and_dormant_stock_count_only_sales_in_same_region(spark, source):
    orders = [
        header("just in time", "2024-11-11", sku="A", quantity=40),
        header("a day earlier", "2024-11-10", sku="B", quantity=20),
        header("elsewhere", "2024-12-01", sku="C", ship_country="DE"),
    ]
    folder = source(
        warehouses=[warehouse(1)],
        code_maps=code_maps(country={"US": "美国", "DE": "德国"}),
        products=[{"sku": sku, "last_price": 100.0} for sku in "ABC"],
        stock_levels=[make_four_stage_row(sku, "W1", 0, 0, 0, 100) for sku in "ABC"],
        **make_order_tables(*orders),
    )
    assert collect_sorted_rows(stock_turnover_by_source(spark, folder)) == [
        ("own", "美国", 3, 2, 3.0, 0.6, pytest.approx(150))
    ]
    dormant_rows = collect_sorted_rows(
        dormant_stock(spark, folder), "sku", "last_sale", "idle_days"
    )
    assert dormant_rows == [("B", date(2024, 11, 10), 61), ("C", None, None)]


def test_default_lead_time_applies_to_missing_routes_and_weeks_but_not_null_values(
    spark, source
):
    site_start_dates = [
        ("中东", day) for day in ("2024-12-30", "2024-12-29", "2024-12-22")
    ]
    site_start_dates += [("美国", "2024-12-30"), ("英国", "2024-12-30")]
    shipment = {"sheet": "shipment", "ship_method": "sea", "order_kind": "new"}
    folder = source(
        plan_sheets=[
            {**shipment, "site": site, "ship_start": datetime.fromisoformat(day)}
            for site, day in site_start_dates
        ],
        code_maps=[
            {
                "map_name": "lead_time",
                "code": "阿联酋seanew",
                "weeks": {"w2024_52": None, "w2025_01": 35},
            },
            {"map_name": "lead_time", "code": "英国seanew"},
        ],
    )
    assert collect_sorted_rows(
        shipment_lead_time(spark, folder), "row_id", "ship_week", "lead_days"
    ) == [
        (1, "2025-01周", 35),
        (2, "2024-52周", None),
        (3, "2024-51周", 90),
        (4, "2025-01周", 90),
        (5, "2025-01周", None),
    ]


def test_product_stock_uses_only_first_entry_of_valid_json_array(spark, source):
    # The malformed JSON strings are synthetic test data.
    json_by_sku = {
        "quoted": '[{"stockId": "a", "stockCount": "3", "assignedCount": -1, "onWayCount": 1.5}]',
        "later": '[{"stockCount": 0}, {"stockCount": 3}]',
        "cut off": '[{"stockCount": 3}, {"stock',
        "no array": '{"stockCount": 3}',
        "other case": '[{"STOCKCOUNT": 3}]',
        "empty": "[]",
        "extended": '[{"stockId":1,"stockCount":5}],"x":1',
        "escaped": '[{"stockId":1,"stockCount":5}],"closed":true} junk',
        "entry in a string": '["{\\"stockCount\\": 3}"]',
        "repeated key": '[{"stockId":1,"stockCount":1e7},{"a":1,"a":2},7,null]',
    }
    folder = source(
        products=[
            {"sku": sku, "product_stock_maps": raw_json}
            for sku, raw_json in json_by_sku.items()
        ]
        * 2
    )
    assert collect_sorted_rows(product_stock_json(spark, folder)) == [
        ("quoted", "a", 3, -1, None),
        ("repeated key", "1", 10**7, None, None),
    ]
