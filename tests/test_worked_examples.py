"""Test the business rules of multi-table reports on small inputs with hand-calculated expected results."""

from datetime import date, datetime

import pytest

from quayside.plans.audit.reports import restock_review
from quayside.plans.exports.enrichment import enrich_sheet
from quayside.plans.exports.extracts import profile_columns, sql_result_to_parquet
from quayside.plans.listings.campaigns import clearance_campaign_results
from quayside.plans.listings.review import listing_month_review
from quayside.plans.orders.archive import partitioned_window_scan
from quayside.plans.orders.checks import sku_sales_lookup
from quayside.plans.orders.partner import partner_market_orders
from quayside.plans.orders.rules import order_status_labels
from quayside.plans.sales.cost import fba_monthly_sales_at_cost, yearly_sku_day_sales
from quayside.plans.sales.profitable import positive_profit_sales
from quayside.plans.sales.restricted import restricted_sku_sales
from quayside.plans.sales.velocity import daily_sales_gap_fill
from quayside.plans.stock.live import exclusive_third_party_stock
from quayside.plans.stock.restocking import restock_quantities
from quayside.plans.stock.shipments import inbound_arrival_weeks
from quayside.plans.stock.value import stock_cover_days, stock_value_with_sales
from tests.small_tables import (
    code_maps,
    detail,
    header,
    profit,
    warehouse,
    make_order_tables,
)
from tests.support import collect_sorted_rows

LOCATION_CODE_MAPS = code_maps(
    country={"US": "美国", "DE": "德国", "AU": "澳大利亚", "EE": "爱沙尼亚"},
    region={"德国": "欧洲", "法国": "欧洲", "爱沙尼亚": "欧洲", "澳大利亚": "澳洲"},
)
ACCOUNTS = [{"account_id": 1, "account_name_eu": "Shop美国站"}]


def live(warehouse_id, units, owner=8):
    return {
        "sku": "S",
        "feed": "live",
        "warehouse_id": warehouse_id,
        "cargo_owner_id": owner,
        "available_stock": units,
    }


def make_four_stage_row(sku, destination, purchase_qty, overseas_qty):
    stages = {
        "purchase_qty": purchase_qty,
        "hub_qty": 0,
        "transit_qty": 0,
        "overseas_qty": overseas_qty,
    }
    return {
        "sku": sku,
        "feed": "four_stage",
        "destination_warehouse": destination,
        **stages,
    }


def listed(feed, **fields):
    return {"seller_sku": "L", "feed": feed, "account_id": 1, **fields}


def make_clearance_row(start, end):
    return listed(
        "clearance",
        adjustment_priority="负利润加快动销",
        start_time=start,
        end_time=end,
    )


def make_risk_grade_row(sku, feed, **fields):
    return {"sku": sku, "feed": feed, "risk_grade_type": "IV", "is_del": 0, **fields}


def lead_time(route, **weeks):
    return {"map_name": "lead_time", "code": route, "weeks": weeks}


def test_partner_orders_require_listed_warehouse_and_market(spark, source):
    overrides = {
        "listed": {},
        "pointed to": {"warehouse_id": 2},
        "unlisted": {"warehouse_id": 3},
        "lower case": {"platform_status": "canceled"},
        "no account": {"account_id": 0},
        "no market": {"ship_country_name": "united states"},
    }
    orders = make_order_tables(
        *(header(name, unit="partner", **fields) for name, fields in overrides.items())
    )
    orders["order_header"].append(orders["order_header"][0])
    orders["order_profit"][1]["true_profit_rate_new1"] = "0.0"
    warehouses = [
        warehouse(1, stock_type="海外仓", stock_code="2"),
        warehouse(2),
        warehouse(3),
    ]
    folder = source(
        warehouses=warehouses,
        code_maps=code_maps(market={"United States": "US"}),
        **orders,
    )
    expected = [
        ("listed", "US", "0.3"),
        ("listed", "US", "0.3"),
        ("pointed to", "US", "0.0"),
    ]
    assert (
        collect_sorted_rows(
            partner_market_orders(spark, folder), "order_id", "market", "profit_rate"
        )
        == expected
    )


def test_exclusive_stock_is_own_stock_in_enabled_third_party_warehouses(spark, source):
    warehouses = [
        warehouse(1, name="Temu host"),
        warehouse(2, name="For Temu", type="third", real_warehouse_id=1, country="DE"),
        warehouse(3, name="For TEMU", type="third"),
        warehouse(4, name="Temu closed", type="third", enabled=0),
    ]
    stock = [
        *(live(warehouse_id, 5) for warehouse_id in (1, 2, 2, 3, 4)),
        live(2, 0),
        live(2, 7, owner=1),
    ]
    result_df = exclusive_third_party_stock(
        spark, source(warehouses=warehouses, stock_levels=stock)
    )
    assert (
        collect_sorted_rows(result_df)
        == [("S", 2, 5, "For Temu", "WH2", "DE", "Temu host")] * 2
    )


def test_yearly_sales_preserve_raw_destination_codes(spark, source):
    orders = make_order_tables(
        header("A", "2023-01-01", quantity=2),
        header("B", "2023-01-01", quantity=3),
        header("C", "2023-12-31", ship_country="us", sku="T"),
        header("D", "2024-01-01"),
    )
    folder = source(
        warehouses=[warehouse(1)],
        products=[{"sku": "S", "last_price": 4.0}] * 2,
        **orders,
    )
    assert collect_sorted_rows(yearly_sku_day_sales(spark, folder)) == [
        ("S", "US", date(2023, 1, 1), "2023-01", 5, 4.0),
        ("T", "us", date(2023, 12, 31), "2023-12", 1, None),
    ]


def test_profitable_sales_stock_value_and_cover_days(spark, source):
    codes = ("us", "US", "US", "AU", "EE", "XK")
    sales = [
        header(f"O{i}", "2024-12-01", ship_country=code, quantity=7)
        for i, code in enumerate(codes)
    ]
    orders = make_order_tables(
        *sales, header("unknown", "2024-11-10", ship_country="DE", sku="T")
    )
    orders["order_profit"][1:3] = [
        profit("O1", true_profit_rate_new1="-0.1"),
        profit("O2", is_oversea=0),
    ]
    folder = source(
        code_maps=LOCATION_CODE_MAPS,
        warehouses=[warehouse(1), warehouse(2, country="AU")],
        products=[{"sku": "S", "last_price": 100.0, "develop_source": 14}],
        stock_levels=[
            make_four_stage_row("S", "W1", 30, 20),
            make_four_stage_row("S", "W2", 0, 10),
        ],
        **orders,
    )
    assert set(collect_sorted_rows(positive_profit_sales(spark, folder))) == {
        *(
            (country, "S", 7, 100.0, 700.0, "partner")
            for country in ("美国", "澳洲", "爱沙尼亚")
        ),
        ("欧洲", "T", 1, 40.0, 40.0, None),
    }
    values = collect_sorted_rows(
        stock_value_with_sales(spark, folder),
        "total_value",
        "country",
        "profitable_quantity",
    )
    assert values == [(0.1, "澳大利亚", 0), (0.5, "美国", 7)]
    cover_df = stock_cover_days(spark, folder).select(
        "sales_30d", "country", "overseas_cover_days", "total_cover_days"
    )
    # Sales velocity uses the estimated profit until a fee is billed, so all three US orders are included here.
    assert collect_sorted_rows(cover_df) == [
        (7, "澳洲", 10.0, 10.0),
        (21, "美国", 20 / 3, 50 / 3),
    ]


def test_window_scan_counts_all_rows_and_distinct_orders(spark, source):
    days = ("2024-11-10", "2024-11-11", "2024-11-11", "2025-01-10")
    headers = [
        *(header(day, day) for day in days),
        header("unpaid", payment_time=None),
        header("A", total_price=None),
    ]
    assert collect_sorted_rows(
        partitioned_window_scan(spark, source(order_header=headers))
    ) == [
        (date(2024, 11, 11), "main", 2, 1, 20.0),
        (date(2024, 12, 21), "main", 1, 1, None),
    ]


def test_default_extract_excludes_midnight_start_boundary(spark, source):
    midnight_order = header(
        "midnight", warehouse_id=323, purchase_time=datetime(2024, 4, 3)
    )
    orders = make_order_tables(
        header("noon", "2024-04-03", warehouse_id=323),
        midnight_order,
        header("elsewhere"),
    )
    orders["order_detail"] *= 2
    assert (
        collect_sorted_rows(sql_result_to_parquet(spark, source(**orders)))
        == [(1, "L", "B1", 1, datetime(2024, 4, 3, 12))] * 2
    )


def test_unknown_and_null_codes_use_fallback_labels(spark, source):
    unmapped = header(
        "B", order_status=5, order_type=None, payment_status=None, refund_status=9
    )
    assert collect_sorted_rows(
        order_status_labels(
            spark, source(order_header=[header("A", order_type=4), unmapped, unmapped])
        )
    ) == [
        ("A", "已出库", "重寄单", "已付款", "未退款"),
        ("B", "", "未知", "未付款", ""),
    ]


def test_sku_lookup_keeps_duplicate_lines_and_ignores_order_status(spark, source):
    cancelled = header("A", "2024-11-19", order_status=80, quantity=3)
    orders = make_order_tables(
        cancelled,
        header("too late", "2024-12-20"),
        header("other", "2024-12-01", sku="s"),
    )
    result_df = sku_sales_lookup(
        spark, source(**{name: rows * 2 for name, rows in orders.items()}), sku="S"
    )
    assert (
        collect_sorted_rows(result_df)
        == [("S", "A", 1, "main", date(2024, 11, 19), "US", 1, 3)] * 2
    )


def test_fba_monthly_sales_and_listing_review(spark, source):
    days = {"gain": "2024-12-01", "loss": "2024-12-31", "earlier": "2024-11-30"}
    sales = [
        header(name, day, warehouse_id=323, quantity=2) for name, day in days.items()
    ]
    feeds = [
        listed("monitor_fba", order_id="loss", net_profit=0.0, sales_amount=5.0),
        listed("traffic", asin="B1", start_time="2024-12-01", sessions=40),
        make_clearance_row("2024-12-29", ""),
    ]
    folder = source(
        account_group=ACCOUNTS,
        listing_feeds=feeds,
        plan_sheets=[{"sheet": "watch", "seller_sku": "L"}],
        products=[{"sku": "S", "last_price": 1.5}],
        **make_order_tables(*sales, header("nameless", warehouse_id=323, account_id=2)),
    )
    assert collect_sorted_rows(listing_month_review(spark, folder)) == [
        ("shop美国", "L", "B1", 2, 2, 1, 1, 40, 3)
    ]
    assert collect_sorted_rows(fba_monthly_sales_at_cost(spark, folder)) == [
        ("shop美国", "L", "B1", "S", "2024-11", 2, 1.5, 3.0),
        ("shop美国", "L", "B1", "S", "2024-12", 4, 1.5, 6.0),
    ]


def test_multiple_owners_do_not_affect_restock_review_metrics(spark, source):
    join_keys = {"sku": "S", "site": "美国"}
    sheets = [
        {"sheet": "audit", **join_keys},
        {"sheet": "block_main", "note": "slow", **join_keys},
    ]
    sheets += [
        {"sheet": "owner_regular", "note": owner, **join_keys}
        for owner in ("Ann", "Bo")
    ]
    orders = make_order_tables(
        header("A", "2025-01-04", quantity=14), header("B", "2025-01-03", quantity=70)
    )
    bans = [make_risk_grade_row("S", "platform_grade", platform_code="All")]
    folder = source(
        plan_sheets=sheets,
        code_maps=LOCATION_CODE_MAPS,
        warehouses=[warehouse(1)],
        sku_feeds=bans,
        **orders,
    )
    columns = (
        "owner",
        "block_reason",
        "mean_profit_rate",
        "daily_sales",
        "daily_sales_band",
        "ban_info",
    )
    expected = [
        (owner, "slow", 0.3, 2.0, "B.[1-2)", "All:IV") for owner in ("Ann", "Bo")
    ]
    assert collect_sorted_rows(restock_review(spark, folder), *columns) == expected


def test_gap_filled_moving_average_uses_calendar_days(spark, source):
    orders = make_order_tables(
        header("A", "2024-11-19", quantity=7), header("B", "2024-11-25", quantity=14)
    )
    filled_df = daily_sales_gap_fill(
        spark, source(code_maps=LOCATION_CODE_MAPS, warehouses=[warehouse(1)], **orders)
    )
    rows = [
        row[1:]
        for row in collect_sorted_rows(
            filled_df, "update_time", "quantity", "had_sales", "average_7d"
        )
    ]
    assert rows == [
        (7, True, 1),
        *[(0, False, 1)] * 5,
        (14, True, 3),
        *[(0, False, 2)] * 6,
        *[(0, False, 0)] * 18,
    ]


def test_arrivals_are_grouped_by_iso_week(spark, source):
    def make_row(day, site="美国", identifier="a$L$x-B1@S"):
        route = {"site": site, "ship_method": "海运", "order_kind": "常规"}
        return {
            "sheet": "shipment",
            "identifier": identifier,
            "ship_start": datetime(2024, 12, day),
            **route,
        }

    sheets = [
        make_row(23),
        make_row(29),
        make_row(30),
        make_row(23, "中东"),
        make_row(23, identifier="no sku"),
    ]
    folder = source(
        plan_sheets=sheets, code_maps=[lead_time("美国海运常规", w2024_52=7)]
    )
    assert collect_sorted_rows(inbound_arrival_weeks(spark, folder)) == [
        ("S", "美国", "2025-01周", 2, date(2024, 12, 30), date(2025, 1, 5)),
        ("S", "阿联酋", "2025-12周", 1, date(2025, 3, 23), date(2025, 3, 23)),
    ]


def test_restricted_sales_are_flagged_by_destination(spark, source):
    sku_countries = [("here", "UK"), ("here", "UK"), ("here", "??"), ("world", "WD")]
    grades = [
        make_risk_grade_row(sku, "country_grade", country_code=code)
        for sku, code in sku_countries
    ]
    grades += [
        make_risk_grade_row("ban", "platform_grade", platform_code="ALL"),
        make_risk_grade_row("S", "platform_grade", platform_code="X"),
    ]
    sales = [
        ("here", "gb"),
        ("here", "XK"),
        ("world", "XK"),
        ("ban", "UK"),
        ("S", "UK"),
    ]
    orders = make_order_tables(
        *(
            header(sku + code, sku=sku, ship_country=code, quantity=2)
            for sku, code in sales
        )
    )
    folder = source(
        sku_feeds=grades,
        code_maps=code_maps(risk_country={"UK": "英国", "WD": "全球"}),
        **orders,
    )
    assert collect_sorted_rows(restricted_sku_sales(spark, folder)) == [
        ("ban", "英国", True, False, False, 1, 2),
        ("here", "英国", False, False, True, 1, 2),
        ("world", "未知国家", False, True, False, 1, 2),
    ]


def test_restock_quantities_cover_lead_time_and_round_up_to_full_boxes(spark, source):
    skus = ("boxed", "least", "stocked", "blocked", "banned", "no product")
    packing = {
        "boxed": {"inside_number": "12", "starting_qty": "无"},
        "least": {"starting_qty": "50"},
    }
    folder = source(
        code_maps=[*LOCATION_CODE_MAPS, lead_time("德国海运常规", w2024_52=40)],
        warehouses=[warehouse(1, country="DE")],
        products=[{"sku": sku, **packing.get(sku, {})} for sku in skus[:-1]] * 2,
        stock_levels=[
            make_four_stage_row("boxed", "W1", 5, 3),
            make_four_stage_row("stocked", "W1", 0, 500),
        ],
        plan_sheets=[{"sheet": "block_extra", "sku": "blocked", "site": "法国"}],
        sku_feeds=[
            make_risk_grade_row("banned", "platform_grade", platform_code="all")
        ],
        **make_order_tables(
            *(header(sku, sku=sku, ship_country="DE", quantity=3) for sku in skus)
        ),
    )
    # Expected demand: 3/7 units per day * (40 lead time days + 10 cover days) = 21.4 units.
    assert collect_sorted_rows(
        restock_quantities(spark, folder, as_of="2024-12-24", cover_days=10)
    ) == [
        ("boxed", "欧洲", 3 / 7, 8, 40, 14, 12, 1, 24),
        ("least", "欧洲", 3 / 7, 0, 40, 22, 1, 50, 50),
        ("stocked", "欧洲", 3 / 7, 500, 40, 0, 1, 1, 0),
    ]


def test_overlapping_periods_merge_into_one_campaign(spark, source):
    periods = [
        ("12-01", "12-05"),
        ("12-02", "12-03"),
        ("12-05", "12-07"),
        ("12-08", "12-07"),
        ("12-09", "12-10"),
    ]
    feeds = [
        *(make_clearance_row(f"2024-{start}", f"2024-{end}") for start, end in periods),
        make_clearance_row("2024-12-21", None),
    ]
    feeds.append(
        listed("monitor_fbm", order_id="12-06", net_profit=-2.0, sales_amount=5.0)
    )
    orders = make_order_tables(
        *(
            header(day, f"2024-{day}")
            for day in ("11-24", "11-25", "12-01", "12-06", "12-07")
        )
    )
    orders["order_detail"] += [detail(9, "12-06", quantity=4)] * 2
    assert collect_sorted_rows(
        clearance_campaign_results(spark, source(listing_feeds=feeds, **orders))
    ) == [
        (1, "L", date(2024, 12, 1), date(2024, 12, 7), 2, 6, 1, -2.0),
        (1, "L", date(2024, 12, 9), date(2024, 12, 10), 0, 0, 0, None),
        (1, "L", date(2024, 12, 21), date(2025, 1, 10), 0, 0, 7, None),
    ]


def test_enrich_sheet_preserves_input_rows_and_columns(spark, source, tmp_path):
    feeds = [
        listed("listing", asin="B1"),
        listed("listing", asin="B2"),
        make_clearance_row("2024-12-29", ""),
    ]
    folder = source(
        account_group=ACCOUNTS,
        listing_feeds=[
            *feeds,
            listed("monitor_fba", order_id="A", net_profit=-1.0, sales_amount=4.0),
        ],
        stock_levels=[live(1, 5)],
        code_maps=[lead_time("阿联酋海运常规", w2024_52=20)],
    )
    csv_row = "S,01,中东,海运,常规,2024-12-23,shop美国,L,A,2024-12-01 10:00:00,mine"
    csv_header = "sku,warehouse_id,site,ship_method,order_kind,ship_start,account_name_eu,seller_sku,order_id"
    (tmp_path / "all.csv").write_text(
        f"{csv_header},purchase_time,route\n{csv_row}\n,x,,,,,,,,,\n", encoding="utf-8"
    )
    assert collect_sorted_rows(
        enrich_sheet(
            spark,
            folder,
            sheet=f"{tmp_path}/all.csv",
            start="2024-12-01",
            end="2025-01-01",
        )
    ) == [
        *(
            (*csv_row.split(","), 5, 20, 3, "C 2--5", -0.25, "FBA负利润订单", asin)
            for asin in ("B1", "B2")
        ),
        (None, "x", *[None] * 9, 0, 90, 0, "A 0", 99.0, "FBM正利润订单", None),
    ]

    (tmp_path / "short.csv").write_text("warehouse_id,sku\n1,S\n1,S\n")
    stock_only_df = enrich_sheet(
        spark, folder, sheet=f"{tmp_path}/short.csv", enrichments=["stock"]
    )
    assert collect_sorted_rows(stock_only_df) == [("1", "S", 5)] * 2
    with pytest.raises(ValueError, match="lacks the columns.*seller_sku"):
        enrich_sheet(
            spark, folder, sheet=f"{tmp_path}/short.csv", enrichments=["asins"]
        )


def test_profile_columns_sanitizes_names_and_counts_non_null_values(spark):
    df = spark.createDataFrame(
        [("", None), (None, None), ("b", 1)],
        "`x.supplier code` string, `采购价(元)` int",
    )
    assert collect_sorted_rows(profile_columns(df)) == [
        (1, "x.supplier code", "x_supplier_code", 2),
        (2, "采购价(元)", "采购价_元_", 1),
    ]
