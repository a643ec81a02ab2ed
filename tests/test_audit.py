"""Tests for the audit checks, using small inputs with hand-computed expected results."""

from datetime import datetime

import pytest

from quayside import SourceTables
from quayside.plans.audit.compliance import country_infringement, platform_ban
from quayside.plans.audit.customs import customs_registration_status
from quayside.plans.audit.logistics import (
    logistics_attributes,
    required_warehouse_check,
)
from quayside.plans.audit.purchasing import product_attributes
from quayside.plans.audit.reports import AUDIT_FINDINGS, sku_site_audit
from quayside.plans.audit.restock import owner_and_restock_block, profit_rate_velocity
from quayside.plans.audit.sheet import load_audit_lines, with_findings
from quayside.sources.files import read_sheet
from tests.small_tables import code_maps, header, warehouse, make_order_tables
from tests.support import get_physical_plan, collect_sorted_rows, settings


def audit(*skus, site="德国"):
    return [{"sheet": "audit", "sku": sku, "site": site} for sku in skus]


def test_customs_status_uses_latest_registration_and_reports_failure_reason(
    spark, source
):
    def make_registration(sku, status, day, remarks="", reason=""):
        fields = {"reg_time": day and datetime(2024, 1, day), "reg_status": status}
        messages = {"message": "message", "remarks": remarks, "return_reason": reason}
        return {
            "feed": "registration",
            "sku": sku,
            "country_code": "DE",
            "company": "F",
            **fields,
            **messages,
        }

    folder = source(
        plan_sheets=audit("A", "B", "C", "D", "E", "F", site="捷克"),
        code_maps=code_maps(customs_country={"DE": "德国"}, forwarder={"德国": "F"}),
        sku_feeds=[
            *[
                make_registration("A", "1", None),
                make_registration("A", "4", 2),
                make_registration("A", "3", 2),
                make_registration("A", "1", 1),
                make_registration("A", "0", 9),
            ],
            make_registration("B", "2", 1, remarks=" ", reason="reason"),
            make_registration("C", "2", 1, reason="reason"),
            make_registration("D", "2", None),
            make_registration("E", "2", 1, remarks=None, reason="reason"),
        ],
    )
    results = dict(
        collect_sorted_rows(
            customs_registration_status(spark, folder), "sku", "reg_result"
        )
    )
    assert results == {
        "A": "待注册",
        "B": " ",
        "C": "reason",
        "D": "message",
        "E": "注册失败",
        "F": None,
    }


def test_required_area_matches_any_substring_of_attributes(spark, source):
    sku_attributes = [("A", "1"), ("A", "1"), ("A", "2"), ("A", "3"), ("B", "3")]
    areas = code_maps(attribute={"1": "非德国仓", "2": "美国仓", "3": None})
    folder = source(
        plan_sheets=[*audit("A", "B", "C"), *audit("A", site=None)],
        code_maps=[{**row, "parent_id": 66} for row in areas],
        sku_feeds=[
            {
                "feed": "attribute",
                "sku": sku,
                "attr_value_id": value_id,
                "attr_type_id": 1,
                "is_del": 0,
            }
            for sku, value_id in sku_attributes
        ],
    )
    assert collect_sorted_rows(
        required_warehouse_check(spark, folder),
        "row_id",
        "attributes",
        "has_required_area",
    ) == [
        (1, "美国仓,非德国仓", "是"),
        (2, "未知", "否"),
        (3, None, "否"),
        (4, "美国仓,非德国仓", "否"),
    ]


def test_logistics_attributes_come_from_a_single_review(spark, source):
    review = {"feed": "logistics", "sku": "A", "station_code": "de"}
    folder = source(
        plan_sheets=audit("A"),
        code_maps=code_maps(site={"de": "德国"}),
        warehouses=[warehouse(1, code="X"), warehouse(2, code="X")],
        sku_feeds=[
            {**review, "is_risk": 1, "shipping_status": 1},
            {**review, "destination_warehouse_code": "X", "is_risk": 7},
        ],
    )
    actual = collect_sorted_rows(
        logistics_attributes(spark, folder),
        "registered_warehouse",
        "risk_level",
        "shipping_review",
    )
    assert actual == [("W2", "7", None)]


def test_infringement_findings_and_reasons_have_matching_order(spark, source):
    findings = [
        ("DE", "V", "a"),
        ("DE", "III", "z"),
        ("DE", "IV", None),
        ("DE", "IV", ""),
        ("DE", "II", "x"),
    ]
    grade = {"feed": "country_grade", "sku": "A", "is_del": 0}
    folder = source(
        plan_sheets=[*audit("A"), *audit("A", site="英国")],
        code_maps=code_maps(risk_country={"DE": "德国", "WD": "全球"}),
        sku_feeds=[
            {
                **grade,
                "country_code": country,
                "risk_grade_type": level,
                "infringement": reason,
            }
            for country, level, reason in [*findings, ("WD", "V", "")]
        ],
    )
    assert collect_sorted_rows(
        country_infringement(spark, folder).drop("sku", "country")
    ) == [
        (1, "德国:3 德国:4 德国:5", "z  a", "全球侵权"),
        (2, None, None, "全球侵权"),
    ]


def test_small_sheet_filters_large_feed_with_broadcast_semi_join(spark, source):
    bans = [
        ("A", "all"),
        ("A", "ALL"),
        ("A", "all"),
        ("A", "all "),
        *((f"S{i}", "all") for i in range(9000)),
    ]
    ban = {"feed": "platform_grade", "risk_grade_type": "V", "is_del": 0}
    feed = [{**ban, "sku": sku, "platform_code": code} for sku, code in bans]
    folder = source(plan_sheets=audit("A"), sku_feeds=feed)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 20_000}):
        result = platform_ban(spark, folder)
        assert "BroadcastHashJoin LeftSemi" in get_physical_plan(result)
        assert collect_sorted_rows(result) == [(1, "A", "ALL:V all:V")]


def test_purchasing_terms_handle_zeros_and_missing_values(spark, source):
    products = [
        dict(
            sku="A",
            last_price=20.0,
            tax_rate=10.0,
            ticketed_point=50.0,
            starting_qty="无",
            is_drawback=0,
        ),
        dict(
            sku="B",
            last_price=0.0,
            tax_rate=10.0,
            ticketed_point=0.0,
            starting_qty="00",
        ),
    ]
    result = product_attributes(
        spark, source(plan_sheets=audit("A", "B", "C"), products=products * 2)
    )
    assert collect_sorted_rows(
        result,
        "sku",
        "min_refund_qty",
        "starting_qty",
        "inside_number",
        "refundable",
        "supplier_rule",
    ) == [
        ("A", 375.0, "1", "1", "否", "非强制对公"),
        ("B", None, "00", "1", "是", "非强制对公"),
        ("C", None, None, None, None, None),
    ]


def test_daily_sales_use_six_day_window_and_merge_countries_before_averaging(
    spark, source, store
):
    orders = [
        header("outside the rates", "2024-12-10", quantity=100),
        header("outside the week", "2025-01-03", quantity=100),
        header("German", "2025-01-04", quantity=3),
        header("Czech", "2025-01-09", quantity=4, warehouse_id=2),
        header("too new", "2025-01-10", quantity=100),
    ]
    tables = make_order_tables(*orders)
    tables["order_profit"][3].update(total_price="30", profit_new1="0")
    folder = source(
        plan_sheets=audit("S", "unsold"),
        warehouses=[warehouse(1, country="DE"), warehouse(2, country="CZ")],
        code_maps=code_maps(country={"DE": "德国", "CZ": "捷克"}),
        **tables,
    )
    assert collect_sorted_rows(
        profit_rate_velocity(spark, folder, store=store).drop("sku", "country")
    ) == [
        (1, pytest.approx(0.2), pytest.approx(0.12), 1.0, "A.[0-1)"),
        (2, None, None, 0.0, None),
    ]
    assert store.state("recent_overseas_lines").row_count == 4


def test_returns_every_owner_and_restock_block_combination(spark, source):
    entries = [
        ("owner_regular", "德国", "first"),
        ("owner_blind", "德国", "first"),
        ("owner_blind", "欧洲", "first"),
        ("block_main", "德国", "heavy"),
        ("block_extra", "德国", "heavy"),
        ("block_extra", "德国", None),
        ("block_extra", "欧洲", "elsewhere"),
    ]
    sheets = [
        {"sheet": sheet, "sku": "A", "site": site, "note": note}
        for sheet, site, note in entries
    ]
    result = owner_and_restock_block(spark, source(plan_sheets=audit("A") + sheets))
    assert (
        collect_sorted_rows(result, "owner", "block_reason")
        == [("first", "heavy")] * 2 + [("first", None)] * 2
    )


def test_audit_end_to_end_from_csv_to_report(spark, source, store, tmp_path):
    folder = source(
        products=[{"sku": "007", "last_price": 2.5}], warehouses=[warehouse(1)]
    )
    sheet = tmp_path / "sheet.csv"
    output = f"{tmp_path}/report.csv"
    sheet.write_text(
        "站点,SKU\r\n美东,007 (old)\r\n美西,unknown\r\n德国, \r\n", encoding="utf-8-sig"
    )
    for _ in range(2):
        sku_site_audit(spark, folder, sheet=str(sheet), output=output, store=store)
    assert collect_sorted_rows(
        read_sheet(spark, output),
        "row_id",
        "sku",
        "required_area",
        "has_required_area",
        "last_price",
    ) == [
        ("1", "007", "美国仓", "否", "2.5"),
        ("2", "unknown", "美国仓", "否", None),
    ]
    assert store.state("warehouse_dimension").row_count == 1


def test_rejects_sheet_without_site_column(spark, source, tmp_path):
    (tmp_path / "sheet.csv").write_text("sku\n007\n")
    with pytest.raises(ValueError, match="site"):
        sku_site_audit(spark, source(), sheet=f"{tmp_path}/sheet.csv")


def test_sku_level_findings_share_one_feed_scan(spark, source, as_if_large):
    tables = SourceTables(spark, source(plan_sheets=audit("S")))
    assert (
        get_physical_plan(
            with_findings(load_audit_lines(tables), tables, AUDIT_FINDINGS)
        ).count("sku_feeds.parquet")
        == 4
    )
