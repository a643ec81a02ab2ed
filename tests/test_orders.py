"""Tests for order fact tables, their loads and data quality checks, using hand-calculated expected results."""

from collections import Counter
from datetime import date, datetime

import pytest

from quayside import DateWindow, DayTable, SourceTables, Store
from quayside.plans.orders import overseas, partner, reseller
from quayside.plans.orders.checks import approx_table_rows, order_link_check
from quayside.plans.orders.datasets import order_datasets_union
from quayside.plans.orders.fba import fba_order_fact
from quayside.plans.orders.quality import order_sync_lag, unmapped_destinations
from quayside.plans.orders.rules import valid_order_screen
from tests.small_tables import (
    code_maps,
    detail,
    header,
    profit,
    stock_line,
    warehouse,
    make_order_tables,
)
from tests.support import (
    check_jobs_concurrently,
    list_data_files,
    get_data_folder,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    settings,
    stopped_at,
)

FACT_JOBS = [
    overseas.overseas_order_fact,
    fba_order_fact,
    partner.partner_order_fact,
    reseller.reseller_order_fact,
]


def test_rejection_reason_is_first_failed_rule(spark, source):
    headers = [
        header("valid-re", platform_status="canceled"),
        header("valid-re", platform_status="canceled"),
        header("two faults", order_type=4, total_price=0.0),
        header("gap", is_intercept=None),
        header("free", total_price=-0.0),
        header("again-RE1"),
    ]
    assert collect_sorted_rows(
        valid_order_screen(spark, source(order_header=headers)),
        "order_id",
        "is_valid",
        "reason",
    ) == [
        ("again-RE1", False, "resend"),
        ("free", False, "zero_price"),
        ("gap", False, "intercepted"),
        ("two faults", False, "type"),
        ("valid-re", True, None),
    ]


def test_overseas_lines_fill_defaults_for_unmatched_rows_and_drop_rows_with_nulls(
    spark, source
):
    folder = source(
        warehouses=[warehouse(1)],
        code_maps=code_maps(country={"US": "美国"}),
        order_header=[
            header(order_id)
            for order_id in ("alone", "bundle", "bundle", "gap", "free", "unbilled")
        ],
        order_detail=[
            detail(0, "bundle"),
            detail(0, "bundle"),
            detail(2, "gap", seller_sku=None),
            detail(3, "free"),
        ],
        order_sku=[
            stock_line(0, "bundle"),
            stock_line(0, "bundle"),
            stock_line(0, "other", sku="T", quantity=2),
        ],
        order_profit=[
            *[profit("bundle", true_shipping_fee="2", true_profit_new1="-1")] * 2,
            profit("free", total_price="n/a"),
            profit("unbilled", profit_new1=None, true_profit_new1="9"),
        ],
    )
    lines_df = overseas.overseas_order_fact(spark, folder)
    assert collect_sorted_rows(
        lines_df,
        "order_id",
        "seller_sku",
        "sku",
        "sku_quantity",
        "profit",
        "profit_rate",
        "area",
    ) == [
        ("alone", "", "", 0, 0.0, 0.0, "美国仓"),
        ("bundle", "L", "S", 1, -1.0, -0.1, "美国仓"),
        ("bundle", "L", "T", 2, -1.0, -0.1, "美国仓"),
        ("free", "L", "", 0, 3.0, 0.0, "美国仓"),
        ("unbilled", "", "", 0, 0.0, 0.0, "美国仓"),
    ]


def test_empty_window_preserves_schema_and_invalid_date_raises(spark, subtests):
    def check_job(fact_job):
        empty_df = fact_job(spark, folder, start="2023-13-01", end="2024-01-01")
        assert empty_df.isEmpty()
        assert empty_df.dtypes == fact_job(spark, folder).dtypes
        with pytest.raises(ValueError, match="2023-24-01"):
            fact_job(spark, folder, start="2023-24-01")

    folder = get_data_folder("sf0.001")
    check_jobs_concurrently(subtests, FACT_JOBS, check_job)


def test_refresh_drops_partition_when_its_source_orders_are_deleted(
    spark, source, store
):
    order_dates = {
        "before": "2024-12-19",
        "kept": "2024-12-20",
        "withdrawn": "2024-12-21",
    }
    folder = source(
        warehouses=[warehouse(1)],
        **make_order_tables(
            *(header(order_id, day) for order_id, day in order_dates.items())
        ),
    )
    tables = SourceTables(spark, folder)
    overseas.overseas_order_fact(spark, tables, start="2024-12-01", store=store, run=1)
    filtered_tables = tables.replacing(
        order_header=tables.read("order_header").filter("order_id != 'withdrawn'")
    )
    overseas.overseas_order_fact(
        spark, filtered_tables, start="2024-12-20", store=store, run=2
    )
    assert collect_sorted_rows(store.read(overseas.DATASET), "order_id", "run") == [
        ("before", 1),
        ("kept", 2),
    ]
    assert set(list_data_files(store, overseas.DATASET)) == {"2024-12-19", "2024-12-20"}


def test_report_backfills_missing_partitions_in_window(spark, source, store):
    orders = [
        header("old", "2023-05-01"),
        header("loaded", "2024-12-21"),
        header("not loaded", "2024-12-19"),
    ]
    tables = SourceTables(
        spark, source(warehouses=[warehouse(1)], **make_order_tables(*orders))
    )
    overseas.overseas_order_fact(spark, tables, store=store)
    for month, expected in {
        "2023-05": [("old",)],
        "2024-12": [("loaded",), ("not loaded",)],
    }.items():
        assert (
            collect_sorted_rows(
                overseas.get_stored_overseas_lines(
                    tables, store, DateWindow.month(month)
                ),
                "order_id",
            )
            == expected
        )


def test_duplicate_headers_and_orders_without_lines_do_not_skew_partitions(
    spark, source, as_if_large
):
    orders = make_order_tables(*(header(f"P{i}", unit="partner") for i in range(600)))
    orders["order_header"] += [orders["order_header"][0]] * 300 + [
        header(f"M{i}") for i in range(600)
    ]
    tables = SourceTables(spark, source(warehouses=[warehouse(1)], **orders))
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        for unit, lines_df in {
            "partner": partner.partner_lines(tables),
            "main": overseas.overseas_lines(tables),
        }.items():
            order_ids, partition_ids = zip(
                *collect_sorted_rows(
                    lines_df.selectExpr("order_id", "spark_partition_id()")
                )
            )
            assert list(order_ids) == sorted(
                row["order_id"] for row in orders["order_header"] if row["unit"] == unit
            )
            assert max(Counter(partition_ids).values()) < len(order_ids) / 5


def test_window_id_range_is_pushed_down_to_large_line_tables(spark, as_if_large):
    tables = SourceTables(spark, get_data_folder("sf0.001"))
    plan = get_physical_plan(
        overseas.overseas_lines(tables, DateWindow.parse("2024-12-20", "2024-12-27"))
    )
    pushed_filters = " ".join(
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    for column in ("payment_time", "order_id", "order_detail_id"):
        assert f"GreaterThanOrEqual({column}," in pushed_filters
    assert "item_id" not in plan


def test_partner_load_preserves_other_orders_in_same_payment_date_partition(
    spark, source, store
):
    def make_shipped_header(order_id, day, warehouse_id):
        return header(
            order_id,
            unit="partner",
            ship_time=datetime(2024, 12, day),
            warehouse_id=warehouse_id,
        )

    orders = [
        make_shipped_header("first", 22, 1),
        make_shipped_header("own", 28, 100007),
        make_shipped_header("bare", 28, 7),
        make_shipped_header("excluded", 28, 60),
    ]
    folder = source(
        warehouses=[warehouse(1), warehouse(7, partner_type=8), warehouse(60)],
        **make_order_tables(*orders),
    )
    partner.partner_order_fact(spark, folder, end="2024-12-25", store=store, run=1)
    for _ in range(2):
        loaded_df = partner.partner_order_fact(
            spark, folder, start="2024-12-25", store=store, run=2
        )
        assert collect_sorted_rows(loaded_df, "order_id") == [("own",)]
        assert collect_sorted_rows(store.read(partner.DATASET), "order_id", "run") == [
            ("first", 1),
            ("own", 2),
        ]


def test_placeholder_rows_from_different_windows_do_not_overwrite_each_other(
    spark, source, store
):
    folder = source(
        warehouses=[warehouse(1)],
        order_header=[
            *[header("early", "2024-12-13", unit="reseller")] * 2,
            header("late", unit="reseller"),
        ],
        order_profit=[
            profit("early", profit="1"),
            profit("late", profit="2", true_profit_rate_new1="0.0"),
        ],
    )
    reseller.reseller_order_fact(spark, folder, end="2024-12-15", store=store)
    for _ in range(2):
        loaded_df = reseller.reseller_order_fact(
            spark, folder, start="2024-12-15", store=store
        )
        assert collect_sorted_rows(loaded_df, "profit") == [("2",)]
    assert collect_sorted_rows(
        store.read(reseller.DATASET), "order_id", "update_time", "profit", "profit_rate"
    ) == [
        ("", date(1970, 1, 1), "1", "0.3"),
        ("", date(1970, 1, 1), "2", "0.0"),
    ]


@pytest.mark.parametrize(
    ("owner", "method", "call", "redone"),
    [(DayTable, "upsert", 2, 1), (Store, "set_bookmark", 1, 2)],
)
def test_interrupted_backfill_resumes_after_last_completed_batch(
    spark, source, store, owner, method, call, redone
):
    orders = [
        header(
            "paid late",
            "2024-01-31",
            unit="reseller",
            payment_time=datetime(2024, 2, 1),
        ),
        header("paid at once", "2024-02-01", unit="reseller"),
        header("too new", "2024-03-01", unit="reseller"),
    ]
    tables = SourceTables(
        spark, source(warehouses=[warehouse(1)], **make_order_tables(*orders))
    )
    date_range = {"start": "2024-01-10", "end": "2024-03-25"}
    with stopped_at(owner, method, call):
        reseller.reseller_order_backfill(
            spark, tables, months_per_step=1, store=store, **date_range
        )
    assert (
        len(
            list(
                reseller.backfill_in_batches(
                    tables, store, DateWindow.parse(**date_range).whole_months(), 1
                )
            )
        )
        == redone
    )
    stored_rows = collect_sorted_rows(
        store.read(reseller.DATASET), "order_id", "update_time"
    )
    assert stored_rows == [
        ("paid at once", date(2024, 2, 1)),
        ("paid late", date(2024, 2, 1)),
    ]


def test_union_includes_all_tables_with_order_suffix(spark, source, store):
    folder = source(
        warehouses=[warehouse(1)],
        **make_order_tables(header("A", "2024-12-01", quantity=4)),
    )
    outlet_sql = "SELECT DATE '2024-12-02' AS update_time, 'B' AS order_id, '5' AS quantity, '1e-5' AS profit_rate"
    DayTable(store, "outlet_order").overwrite_partitions(outlet_sql)
    store.replace("outlet_order_notes", outlet_sql)
    lines_df = order_datasets_union(spark, folder, store=store)
    assert collect_sorted_rows(lines_df, "dataset", "units", "profit_rate") == [
        ("outlet", 5, 1e-5),
        ("overseas", 4, 0.3),
    ]


def test_link_check_reports_missing_references_per_order(spark, source):
    tables = make_order_tables(header("whole"), header("crossed"))
    tables["order_sku"][1]["order_detail_id"] = 1
    tables["order_profit"].append(profit("only profit"))
    folder = source(**{name: rows * 2 for name, rows in tables.items()})
    assert collect_sorted_rows(order_link_check(spark, folder)) == [
        ("crossed", True, True, 1, 1, 1, 1),
        ("only profit", False, True, 0, 0, 0, 0),
    ]


def test_approx_counts_are_within_tolerance_and_zero_for_empty_tables(spark, source):
    folder = get_data_folder("sf0.01")
    for table_name, row_count, order_count in approx_table_rows(
        spark, folder
    ).collect():
        (exact,) = run_sql(
            folder,
            f"SELECT count(*) AS n, count(DISTINCT order_id) AS orders FROM {table_name}",
        ).to_pylist()
        assert (row_count, order_count) == (
            exact["n"],
            pytest.approx(exact["orders"], rel=0.05),
        )
    assert (
        collect_sorted_rows(
            approx_table_rows(spark, source()), "estimated_rows", "estimated_orders"
        )
        == [(0, 0)] * 4
    )


def test_sync_lag_cumulative_share_reaches_one(spark, source):
    late_header = header("late", sync_time=datetime(2024, 12, 30))
    headers = [
        header("A"),
        header("B"),
        header("early", sync_time=datetime(2024, 12, 1)),
        late_header,
        late_header,
    ]
    assert collect_sorted_rows(order_sync_lag(spark, source(order_header=headers))) == [
        ("main", 0, 3, 0.75),
        ("main", 9, 1, 1.0),
    ]


def test_unmapped_destinations_lists_codes_dropped_by_reports(spark, source):
    headers = [
        header("A", ship_country="east"),
        *[header("B", ship_country="xk")] * 2,
        header("C", unit="partner"),
    ]
    folder = source(
        order_header=headers, code_maps=code_maps(country={"US": "美国", "XK": None})
    )
    assert collect_sorted_rows(
        unmapped_destinations(spark, folder),
        "map_name",
        "code",
        "orders",
        "total_price",
    ) == [
        ("country", "XK", 1, 10.0),
        ("market", "United States", 1, 10.0),
    ]
