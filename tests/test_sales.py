"""Test sales reports against hand-calculated results, sketches against exact values, and models on held-out sales."""

import math
from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta

import pytest

from quayside import SourceTables
from quayside.plans.orders.sql import SETTLED_OR_ESTIMATED_RATE, VALID_HEADERS
from quayside.plans.sales.cost import sales_at_cost
from quayside.plans.sales.forecast import sku_demand_forecast
from quayside.plans.sales.profitable import total_vs_profitable_sales
from quayside.plans.sales.settlement import settled_profit_model
from quayside.plans.sales.spread import (
    QUANTILES,
    approx_active_skus,
    approx_profit_rate_quantiles,
)
from quayside.plans.sales.velocity import sales_velocity
from quayside.plans.sql import parse_number_sql, within
from tests.small_tables import code_maps, header, profit, warehouse, make_order_tables
from tests.support import (
    assert_matches_sql,
    get_data_folder,
    collect_sorted_rows,
    run_sql,
)

CODE_MAPS = code_maps(
    country={"US": "美国", "DE": "德国", "EE": "爱沙尼亚"},
    region={"德国": "欧洲", "爱沙尼亚": "欧洲"},
)


def test_velocity_averages_last_seven_days_with_sales(spark, source, store, tmp_path):
    recent_orders = [
        header(f"O{day}", f"2024-12-{day:02}", quantity=day, ship_country="east")
        for day in range(2, 20, 2)
    ]
    tables = make_order_tables(
        *recent_orders,
        header("old", "2024-11-19", ship_country="ee"),
        header("cheap", "2024-12-19"),
    )
    tables["order_profit"][-1]["profit_new1"] = "2.7"
    folder = source(warehouses=[warehouse(1)], code_maps=CODE_MAPS, **tables)
    sales_velocity(spark, folder, store=store, output=f"{tmp_path}/velocity.parquet")
    report_df = spark.read.parquet(f"{tmp_path}/velocity.parquet")
    assert collect_sorted_rows(report_df) == [
        ("S", "欧洲", 0.0, 0),
        ("S", "美国", 12.0, 90),
    ]
    assert store.names("daily*") == ["daily_sales", "daily_sales_ranked_20241220"]


def test_profit_report_groups_estonia_separately_and_uses_exclusive_threshold(
    spark, source
):
    tables = make_order_tables(
        *(header(code, "2024-12-01", ship_country=code) for code in ("de", "ee", "xx"))
    )
    tables["order_profit"][0].update(total_price="100", profit_new1="16")
    folder = source(warehouses=[warehouse(1)], code_maps=CODE_MAPS, **tables)
    totals = collect_sorted_rows(
        total_vs_profitable_sales(spark, folder),
        "country",
        "quantity",
        "profitable_quantity",
    )
    assert totals == [("欧洲", 1, 0), ("爱沙尼亚", 1, 1)]


def test_sales_at_cost_uses_cost_price_of_each_business_unit(spark, source):
    orders = [
        header("main", quantity=2),
        header("resold", unit="reseller", quantity=3),
        header("at midnight", purchase_time=datetime(2024, 11, 10)),
        header("uncounted", sku="T", quantity=None),
        header("nameless", sku=None),
    ]
    products = [
        {"sku": "S", "last_price": 10.0, "new_price": 100.0, "develop_source": 22}
    ]
    tables = {name: rows * 2 for name, rows in make_order_tables(*orders).items()}
    costs = collect_sorted_rows(
        sales_at_cost(spark, source(products=products * 2, **tables))
    )
    assert costs == [("S", 320.0, "partner"), ("T", None, "own"), (None, 0.0, "own")]


def test_settlement_regression_requires_two_distinct_estimates(spark, source):
    rates = {
        "sloped": [
            ("0.1", "0.15"),
            ("0.3", "0.25"),
            ("0.2", "7"),
            ("0.9", "0.0"),
            ("0.5", "0"),
        ],
        "flat": [("0.1", "0.2"), ("0.1", "0.4"), ("0.5", None)],
        "new": [("0.5", "0"), ("1.5", "0")],
    }
    orders = [
        (f"{platform}{i}", platform, *pair)
        for platform in rates
        for i, pair in enumerate(rates[platform])
    ]
    folder = source(
        order_header=[
            header(order_id, platform_code=platform)
            for order_id, platform, *_ in orders
        ]
        * 2,
        order_profit=[
            profit(order_id, profit_rate=x, true_profit_rate_new1=y)
            for order_id, _, x, y in orders
        ]
        * 2,
    )
    assert collect_sorted_rows(
        settled_profit_model(spark, folder),
        "platform_code",
        "training_orders",
        "predicted_rate",
    ) == [
        ("flat", 2, 0.5),
        ("new", 0, 0.5),
        ("sloped", 2, pytest.approx(0.35)),
    ]


def test_approx_active_skus_are_within_tolerance_of_exact_counts(spark, rough_folder):
    sql = """
        SELECT warehouse_id, strftime(payment_time, '%Y-%m'), count(*), count(DISTINCT sku)
        FROM order_sku JOIN (SELECT DISTINCT * FROM order_header) USING (order_id)
        WHERE sku <> '' AND warehouse_id IS NOT NULL AND payment_time IS NOT NULL GROUP BY ALL ORDER BY ALL
    """
    for folder in (rough_folder, get_data_folder("sf0.1")):
        exact_rows = [tuple(row.values()) for row in run_sql(folder, sql).to_pylist()]
        expected = [
            (*row, pytest.approx(sku_count, rel=0.05, abs=2))
            for *row, sku_count in exact_rows
        ]
        assert collect_sorted_rows(approx_active_skus(spark, folder)) == expected


def test_approx_quantiles_are_observed_rates_within_rank_tolerance(spark, rough_folder):
    sql = f"""
        SELECT unit, strftime(payment_time, '%Y-%m') AS month, list(rate ORDER BY rate) AS rates
        FROM (SELECT DISTINCT order_id, {parse_number_sql(SETTLED_OR_ESTIMATED_RATE)} AS rate FROM order_profit p)
        JOIN (SELECT DISTINCT * FROM order_header) USING (order_id)
        WHERE rate IS NOT NULL AND payment_time IS NOT NULL GROUP BY ALL
    """
    for folder in (rough_folder, get_data_folder("sf0.1")):
        rates_by_group = {
            (row["unit"], row["month"]): row["rates"]
            for row in run_sql(folder, sql).to_pylist()
        }
        for row in approx_profit_rate_quantiles(spark, folder).collect():
            rates = rates_by_group.pop((row.unit, row.month))
            assert row.orders == len(rates)
            assert row.p10 <= row.p50 <= row.p90
            for column, probability in QUANTILES.items():
                ranks = range(
                    bisect_left(rates, row[column]) + 1,
                    bisect_right(rates, row[column]) + 1,
                )
                assert any(
                    abs(rank - probability * len(rates)) <= 0.01 * len(rates) + 1
                    for rank in ranks
                )
        assert not rates_by_group


def test_forecast_beats_recent_average_baseline_without_data_leakage(spark):
    folder = get_data_folder("sf0.01")
    tables = SourceTables(spark, folder)
    forecast_df = sku_demand_forecast(spark, tables)
    sql = f"""
        SELECT sku, sum(if({within("payment_time", "2024-12-04", "2025-01-01")}, quantity, 0))::BIGINT AS recent_units,
               sum(if({within("payment_time", "2025-01-01", "2025-01-15")}, quantity, 0))::BIGINT AS actual_units
        FROM (SELECT DISTINCT * FROM order_sku) JOIN (SELECT DISTINCT * FROM ({VALID_HEADERS})) USING (order_id)
        WHERE quantity > 0 AND sku <> '' GROUP BY sku HAVING min(payment_time) < DATE '2025-01-01'
    """
    assert_matches_sql(forecast_df.drop("forecast_units"), folder, sql)
    rows = forecast_df.collect()
    assert all(0 <= row.forecast_units < math.inf for row in rows)
    total_abs_error = sum(abs(row.forecast_units - row.actual_units) for row in rows)
    assert total_abs_error < sum(
        abs(row.recent_units / 2 - row.actual_units) for row in rows
    )
    history_df = (
        tables.read("order_header")
        .filter("payment_time < DATE '2025-01-01'")
        .repartition(5)
    )
    history_only_forecast_df = sku_demand_forecast(
        spark, tables.replacing(order_header=history_df)
    )
    assert collect_sorted_rows(
        history_only_forecast_df, "sku", "forecast_units"
    ) == collect_sorted_rows(forecast_df, "sku", "forecast_units")


def test_forecast_handles_sku_with_one_week_of_history(spark, source):
    days = [str(date(2024, 12, 25) + timedelta(offset)) for offset in range(21)]
    folder = source(
        **make_order_tables(*(header(day, day, quantity=100) for day in days))
    )
    ((_, recent, actual, forecast),) = collect_sorted_rows(
        sku_demand_forecast(spark, folder)
    )
    assert (recent, actual) == (700, 1400)
    assert abs(forecast - actual) <= 1.1 * abs(recent / 2 - actual) + 20


def test_forecast_projects_steady_sales_and_ignores_bulk_order_outlier(spark, source):
    weeks = [str(date(2024, 12, 31) - timedelta(weeks=offset)) for offset in range(12)]
    orders = [header(day, day, quantity=10) for day in weeks]
    orders += [
        header("bulk", weeks[5], quantity=5000),
        header("only later", "2025-01-02", sku="T"),
    ]
    assert collect_sorted_rows(
        sku_demand_forecast(spark, source(**make_order_tables(*orders)))
    ) == [("S", 40, 0, pytest.approx(20))]
