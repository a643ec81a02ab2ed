"""Test listing jobs against hand-computed results, and listing families against a brute-force reference."""

from collections import defaultdict

import pytest

from quayside import SourceTables
from quayside.plans.listings.asins import listing_asin_fill, listing_families
from quayside.plans.listings.clearance import CLEARANCE_STATUS, clearance_day_features
from quayside.plans.listings.profit import order_profit_classes
from quayside.plans.listings.sales import (
    asin_channel_split,
    fba_orders_for_listings,
    fbm_orders_for_asins,
)
from quayside.plans.listings.traffic import monthly_listing_sessions
from tests.small_tables import detail, header, stock_line, make_order_tables
from tests.support import collect_sorted_rows, run_sql

ACCOUNTS = [
    {"account_id": 1, "account_name_eu": "Shop德国站"},
    {"account_id": 2, "account_name_eu": "SHOP德国"},
]


def watch(*listings, account="shop德国"):
    return [
        {"sheet": "watch", "seller_sku": listing, "account_name_eu": account}
        for listing in listings
    ]


def test_deduplicates_listings_per_order_keeping_max_quantity(spark, source, store):
    folder = source(
        account_group=ACCOUNTS,
        plan_sheets=watch("L", "L"),
        order_header=[header("A", warehouse_id=323, payment_status=0)],
        order_detail=[
            detail(1, "A", quantity=2),
            detail(2, "A", quantity=3),
            detail(3, "A", quantity=9),
        ],
        order_sku=[
            stock_line(1, "A"),
            stock_line(2, "A"),
            stock_line(2, "A", sku="T"),
            stock_line(3, "A", sku=None),
        ],
    )
    for target_store in (None, store):
        sales_df = fba_orders_for_listings(spark, folder, store=target_store)
        assert collect_sorted_rows(sales_df, "account_name_eu", "quantity") == [
            ("shop德国", 3)
        ]
    assert store.state("fba_listing_lines_20230101_20250110").row_count == 3


def test_rejects_empty_watchlist(spark, source):
    with pytest.raises(ValueError, match="empty"):
        fba_orders_for_listings(spark, source(plan_sheets=watch(None)))


def test_warehouse_or_ship_flag_marks_order_as_seller_fulfilled(spark, source, store):
    cases = {"fba": (323, 0), "both": (323, 1), "own": (1, None), "unclear": (None, 0)}
    orders = [
        header(order_id, warehouse_id=warehouse_id, is_ship_process=ship_flag)
        for order_id, (warehouse_id, ship_flag) in cases.items()
    ]
    sheets = [{"sheet": "asins", "asin": "B1"}] * 2 + watch("L")
    folder = source(
        account_group=ACCOUNTS, plan_sheets=sheets, **make_order_tables(*orders)
    )
    assert collect_sorted_rows(
        fbm_orders_for_asins(spark, folder, store=store), "order_id"
    ) == [("both",), ("own",)]
    assert store.names() == ["fbm_asin_lines_20230101_20250110"]
    assert collect_sorted_rows(asin_channel_split(spark, folder)) == [
        ("B1", "2024-12", 2, 2, 2, 2)
    ]


def test_profit_classes_fall_back_from_fba_to_fbm_monitor(spark, source):
    monitor_rows = [
        ("even", "monitor_fba", 0.0, 10.0),
        ("even", "monitor_fbm", -9.0, 10.0),
        ("no FBA rate", "monitor_fba", 5.0, 0.0),
        ("no FBA rate", "monitor_fbm", 5.0, 10.0),
        ("no FBA rate", "monitor_fbm", -1.0, 10.0),
        ("no rate", "monitor_fbm", -1.0, None),
        ("promotion", "monitor_fba", -1.0, 10.0),
    ]
    columns = ("order_id", "feed", "net_profit", "sales_amount")
    orders = [
        *map(header, ("even", "no FBA rate", "no rate", "unmonitored")),
        header("promotion", "2024-01-02"),
    ]
    feed = [{"seller_sku": "L", **dict(zip(columns, row))} for row in monitor_rows]
    folder = source(listing_feeds=feed, **make_order_tables(*orders))
    assert collect_sorted_rows(
        order_profit_classes(spark, folder),
        "order_id",
        "channel",
        "net_rate",
        "order_class",
    ) == [
        ("even", "FBA", 0.0, "FBA负利润订单"),
        ("no FBA rate", "FBM", -0.1, "FBM负利润订单"),
        ("no rate", "FBM", 99.0, "FBM正利润订单"),
        ("promotion", "FBA", -0.1, "活动日订单"),
        ("unmonitored", "非FBA且非FBM", 99.0, "FBM正利润订单"),
    ]


def test_clearance_periods_are_clipped_to_window(spark, source):
    periods = [
        ("open", 1, "2024-11-01", ""),
        ("overlapping", 1, "2024-12-10", "2024-12-13 23:59:59"),
        ("overlapping", 1, "2024-12-11", "2024-12-13"),
        ("overlapping", 2, "2024-12-28", None),
        ("unusable", 1, "2024-12-20", "2024-12-10"),
        ("unusable", 1, "2024-12-01", "soon"),
        ("unusable", 1, None, "2024-12-10"),
    ]
    columns = ("seller_sku", "account_id", "start_time", "end_time")
    feed = [
        {
            "feed": "clearance",
            "adjustment_priority": CLEARANCE_STATUS,
            **dict(zip(columns, row)),
        }
        for row in periods
    ]
    folder = source(
        account_group=ACCOUNTS,
        plan_sheets=watch("open", "overlapping", "unusable"),
        listing_feeds=feed,
    )
    actual = collect_sorted_rows(
        clearance_day_features(spark, folder), "row_id", "clearance_days", "band"
    )
    assert actual == [(1, 31, "I 30+"), (2, 5, "D 5--10"), (3, 0, "A 0")]


@pytest.mark.parametrize("job", [clearance_day_features, monthly_listing_sessions])
def test_rerun_does_not_read_feed(spark, rough_folder, store, tmp_path, job):
    tables = SourceTables(spark, rough_folder)
    tables_without_feed = SourceTables(
        spark,
        tmp_path,
        {name: tables.read(name) for name in ("account_group", "plan_sheets")},
    )
    first_run_rows = collect_sorted_rows(job(spark, tables, store=store))
    assert first_run_rows
    assert (
        collect_sorted_rows(job(spark, tables_without_feed, store=store))
        == first_run_rows
    )


def test_european_accounts_share_listings(spark, source):
    listing = {"feed": "listing", "seller_sku": "L"}
    folder = source(
        account_group=[*ACCOUNTS, {"account_id": 3, "account_name_eu": "shop法国站"}],
        plan_sheets=watch("L", account="shop欧洲") + watch("L"),
        listing_feeds=[
            {**listing, "account_id": account_id, "asin": asin}
            for account_id, asin in [(1, "B1"), (3, "B1"), (3, None)]
        ],
    )
    assert collect_sorted_rows(listing_asin_fill(spark, folder), "row_id", "asin") == [
        (1, "B1"),
        (1, None),
        (2, None),
    ]


def test_listing_families_match_breadth_first_search(spark, rough_folder):
    asins_by_listing = defaultdict(set)
    listings_by_asin = defaultdict(set)
    for row in run_sql(
        rough_folder, "FROM listing_feeds WHERE feed = 'listing' AND seller_sku <> ''"
    ).to_pylist():
        asins_by_listing[row["seller_sku"]].update([row["asin"]] if row["asin"] else [])
        listings_by_asin[row["asin"]].add(row["seller_sku"])
    expected = []
    for listing in asins_by_listing:
        family, frontier = set(), {listing}
        while frontier:
            family |= frontier
            frontier = {
                neighbor
                for member in frontier
                for asin in asins_by_listing[member]
                for neighbor in listings_by_asin[asin]
            } - family
        expected.append(
            (
                listing,
                min(family),
                len(family),
                len(set().union(*(asins_by_listing[member] for member in family))),
            )
        )
    assert collect_sorted_rows(listing_families(spark, rough_folder)) == sorted(
        expected
    )


def test_listing_families_handle_skewed_asin(spark, source, as_if_large):
    edges = [(f"L{i:03}", "common") for i in range(200)]
    edges += [("L007", "rare"), ("A", "rare"), ("B", ""), ("C", "")]
    folder = source(
        listing_feeds=[
            {"feed": "listing", "seller_sku": listing, "asin": asin}
            for listing, asin in edges
        ]
    )
    families_df = (
        listing_families(spark, folder)
        .groupBy("family", "family_listings", "family_asins")
        .count()
    )
    assert collect_sorted_rows(families_df) == [
        ("A", 201, 2, 201),
        ("B", 1, 0, 1),
        ("C", 1, 0, 1),
    ]
