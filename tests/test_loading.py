"""Test that reports cover their full window regardless of prior store state, and that loads track their progress."""

from datetime import date, datetime, timedelta
from unittest.mock import patch

import pytest

from quayside import DateWindow, DayTable, SourceTables, Store
from quayside.operators.skew import HotKeys
from quayside.plans.orders import overseas, parts, partner, reseller
from quayside.plans.orders.archive import purge_days
from quayside.plans.orders.checks import ORDER_TABLES
from quayside.plans.orders.datasets import (
    BUSINESS_UNITS,
    OrderSelection,
    catch_up_orders,
    order_datasets_union,
    get_order_lines,
)
from quayside.plans.orders.revisions import (
    drifted_days,
    order_revision_summary,
    refresh_drifted_days,
)
from tests.small_tables import (
    detail,
    header,
    make_edge_case_orders,
    warehouse,
    make_order_tables,
)
from tests.support import (
    check_jobs_concurrently,
    list_data_files,
    recorded_plans,
    collect_sorted_rows,
    settings,
    get_shuffle_row_counts,
    stopped_at,
)

WINDOW = {"start": "2024-10-10", "end": "2024-10-20"}
PAID_IN_WINDOW = [
    ("bought early",),
    ("first",),
    ("last",),
    ("shipped at once",),
    ("shipped late",),
]


@pytest.fixture
def tables(spark, source):
    orders = [
        header("before", "2024-10-09"),
        header("first", "2024-10-10"),
        header("last", "2024-10-19"),
        header("shipped at once", "2024-10-15", unit="partner"),
        header(
            "shipped late", "2024-10-15", unit="partner", ship_time=datetime(2025, 3, 1)
        ),
        header(
            "bought early",
            "2024-10-15",
            unit="reseller",
            purchase_time=datetime(2024, 1, 1),
        ),
    ]
    return SourceTables(
        spark, source(warehouses=[warehouse(1)], **make_order_tables(*orders))
    )


def test_date_window_subtraction():
    def make_window(start, end):
        return DateWindow(date(2024, 1, start), date(2024, 1, end))

    excluded = [
        make_window(25, 30),
        make_window(1, 6),
        make_window(10, 12),
        make_window(11, 15),
        make_window(17, 17),
    ]
    assert make_window(5, 20).without(excluded) == [
        make_window(6, 10),
        make_window(15, 20),
    ]
    assert make_window(2, 4).without(excluded) == make_window(8, 8).without([]) == []


def test_report_is_complete_after_any_prior_load(spark, tables, subtests):
    def check_report_after(prior_job):
        store = Store.scratch(spark)
        prior_job(spark, tables, start="2024-10-01", end="2024-10-16", store=store)
        assert (
            collect_sorted_rows(
                order_datasets_union(spark, tables, store=store, **WINDOW), "order_id"
            )
            == PAID_IN_WINDOW
        )

    fact_jobs = [
        overseas.overseas_order_fact,
        partner.partner_order_fact,
        reseller.reseller_order_fact,
    ]
    check_jobs_concurrently(
        subtests, [*fact_jobs, order_datasets_union], check_report_after
    )


def test_orders_are_excluded_only_by_load_window_or_purge(spark, tables, store):
    def get_reported_order_ids(**options):
        return collect_sorted_rows(
            order_datasets_union(spark, tables, store=store, **WINDOW, **options),
            "order_id",
        )

    assert get_reported_order_ids(load_window=("2024-10-11", "2024-12-01")) == [
        ("last",),
        ("shipped at once",),
    ]
    files_before = list_data_files(store, partner.DATASET)
    purge_days(
        store=store, dataset=overseas.DATASET, start="2024-10-09", end="2024-10-11"
    )
    assert get_reported_order_ids() == [
        order for order in PAID_IN_WINDOW if order != ("first",)
    ]
    october_df = overseas.get_stored_overseas_lines(
        tables, store, DateWindow.month("2024-10")
    )
    assert collect_sorted_rows(october_df, "order_id") == [("last",)]
    overseas.overseas_order_fact(spark, tables, store=store, **WINDOW)
    assert get_reported_order_ids() == PAID_IN_WINDOW
    assert list_data_files(store, partner.DATASET) == files_before


def test_business_units_share_key_range_and_hot_key_scans(spark, tables, as_if_large):
    with patch.object(parts, "key_range", wraps=parts.key_range) as key_range_spy:
        with patch.object(HotKeys, "find", wraps=HotKeys.find) as hot_keys_spy:
            assert (
                collect_sorted_rows(
                    order_datasets_union(spark, tables, **WINDOW), "order_id"
                )
                == PAID_IN_WINDOW
            )
    # Key ranges: order IDs and listing line IDs. Hot keys: the three line tables, plus the headers
    # of the two business units where duplicates cause join fan-out.
    assert (key_range_spy.call_count, hot_keys_spy.call_count) == (2, 5)


def test_catch_up_scans_each_order_table_once_and_skips_scans_when_up_to_date(
    spark, tables, store, as_if_large
):
    for expected_scans in (1, 0):
        with settings(
            spark, {"spark.sql.maxMetadataStringLength": 1000}
        ), recorded_plans(spark) as plan_nodes:
            catch_up_orders(
                spark, tables, store=store, start="2024-01-01", end="2025-03-02"
            )
        for name in ORDER_TABLES:
            assert (
                sum(f"/{name}.parquet" in node for node in plan_nodes) == expected_scans
            )


def test_combined_load_matches_per_unit_loads_on_edge_cases(
    spark, source, store, as_if_large
):
    tables = SourceTables(
        spark, source(warehouses=[warehouse(1)], **make_edge_case_orders("2024-10-15"))
    )
    catch_up_orders(spark, tables, store=store, **WINDOW)
    for unit in BUSINESS_UNITS:
        unit_df = unit.lines(tables, DateWindow.parse(**WINDOW))
        assert (
            collect_sorted_rows(store.read(unit.dataset), *unit_df.columns)
            == collect_sorted_rows(unit_df)
            != []
        )


def test_id_range_pruning_preserves_results_on_edge_cases(spark, source, as_if_large):
    tables = SourceTables(
        spark, source(warehouses=[warehouse(1)], **make_edge_case_orders("2024-10-15"))
    )
    selection = OrderSelection(DateWindow.parse(**WINDOW))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        unpruned_rows = collect_sorted_rows(get_order_lines(tables, None, selection))
    assert {row[0] for row in unpruned_rows} == {"overseas", "partner", "reseller"}
    assert (
        collect_sorted_rows(get_order_lines(tables, None, selection)) == unpruned_rows
    )


def test_business_unit_does_not_shuffle_lines_and_profits_of_other_units(
    spark, source, as_if_large
):
    other_orders = [
        header("M1", "2024-10-15"),
        header("P1", "2024-10-15", unit="partner"),
    ]
    reseller_orders = [
        header(f"R{i}", "2024-10-15", unit="reseller") for i in range(100)
    ]
    tables = SourceTables(
        spark,
        source(
            warehouses=[warehouse(1)],
            **make_order_tables(*other_orders, *reseller_orders),
        ),
    )
    lines_df = get_order_lines(tables, None, OrderSelection(DateWindow.parse(**WINDOW)))
    # One shuffle for each of the four reseller tables, plus one to join its listing lines to the stock lines.
    assert [
        count for count in get_shuffle_row_counts(lines_df, by="order_id") if count > 1
    ] == [100] * 5


def test_staging_lines_of_hot_order_uses_skew_join(spark, source, as_if_large):
    for start_id in range(0, 8000, 2000):
        source(
            order_detail=[
                detail(line_id, "hot" if line_id % 4 else f"O{line_id}")
                for line_id in range(start_id, start_id + 2000)
            ]
        )
    tables = SourceTables(
        spark, source(order_header=[header("hot"), header("hot"), header("O4")])
    )
    config_keys = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    with settings(
        spark, {f"spark.sql.adaptive.{key}": "4k" for key in config_keys}
    ), recorded_plans(spark) as plan_nodes:
        assert (
            parts.SharedParts(tables, tables.read("order_header"))
            .listing_lines()
            .count()
            == 6001
        )
    assert any("skew=true" in node for node in plan_nodes)


def test_catch_up_loads_only_days_not_previously_loaded(spark, tables, store):
    initial_tables = tables.replacing(
        order_header=tables.read("order_header").filter("order_id != 'first'")
    )
    catch_up_orders(
        spark, initial_tables, store=store, start="2024-10-10", end="2024-10-16", run=1
    )
    with stopped_at(DayTable, "note_loaded"):
        catch_up_orders(
            spark, tables, store=store, start="2024-01-01", today="2025-03-02", run=2
        )
    assert collect_sorted_rows(
        catch_up_orders(
            spark, tables, store=store, start="2024-01-01", today="2025-03-02", run=2
        )
    ) == [
        ("overseas", date(2024, 10, 9), 2, 1, 1, 1),
        ("overseas", date(2024, 10, 19), 2, 1, 1, 1),
        ("partner", date(2024, 10, 15), 1, 1, 1, 1),
        ("partner", date(2024, 10, 15), 2, 1, 1, 1),
        ("reseller", date(2024, 10, 15), 2, 1, 1, 1),
    ]


def test_catch_up_derives_default_end_from_current_date(spark, source, store):
    days = [str(date.today() + timedelta(offset)) for offset in (-1, 1)]
    folder = source(
        warehouses=[warehouse(1)],
        **make_order_tables(*(header(day, day) for day in days)),
    )
    catch_up_orders(spark, folder, store=store, start="2024-01-01")
    assert collect_sorted_rows(store.read(overseas.DATASET), "order_id") == [(days[0],)]


def test_drifted_days_reports_days_with_changed_rows(spark, source, store):
    days = {
        "moved": "2024-12-21",
        "readdressed": "2024-12-23",
        "same": "2024-12-24",
        "cancelled": "2024-12-25",
    }
    revisions = [
        header("moved", "2024-12-22", revision_id=1),
        header("readdressed", "2024-12-23", revision_id=2, ship_country="CA"),
        header("same", "2024-12-24", revision_id=4, total_price=99.0),
        header("same", "2024-12-24", revision_id=3, order_status=80),
        header("cancelled", "2024-12-25", revision_id=5, order_status=80),
    ]
    order_tables = make_order_tables(
        *(header(order_id, day) for order_id, day in days.items()), header("bystander")
    )
    folder = source(
        warehouses=[warehouse(1)], order_revisions=revisions, **order_tables
    )
    overseas.overseas_order_fact(spark, folder, store=store)
    files_before = list_data_files(store, overseas.DATASET)
    assert collect_sorted_rows(drifted_days(spark, folder, store=store)) == [
        (date(2024, 12, 21), 2, 1, 1, 0, 1),
        (date(2024, 12, 22), 0, 1, 0, 1, 1),
        (date(2024, 12, 23), 1, 1, 1, 1, 1),
        (date(2024, 12, 25), 1, 0, 1, 0, 1),
    ]
    assert list_data_files(store, overseas.DATASET) == files_before


def test_interrupted_drift_refresh_resumes_without_rewriting_other_partitions(
    spark, source, store
):
    days = {
        "moved": "2024-12-21",
        "same": "2024-12-24",
        "cancelled": "2024-12-25",
        "purged": "2024-12-26",
    }
    revisions = [
        header("moved", "2024-12-22", revision_id=1),
        header("cancelled", revision_id=2, order_status=80),
    ]
    order_tables = make_order_tables(
        *(header(order_id, day) for order_id, day in days.items())
    )
    folder = source(
        warehouses=[warehouse(1)], order_revisions=revisions, **order_tables
    )
    overseas.overseas_order_fact(spark, folder, store=store, run=1)
    purge_days(
        store=store, dataset=overseas.DATASET, start="2024-12-26", end="2024-12-27"
    )
    files_before = list_data_files(store, overseas.DATASET)
    with stopped_at(DayTable, "drop_partitions"):
        refresh_drifted_days(spark, folder, store=store, run=2)
    remaining_days_df = refresh_drifted_days(spark, folder, store=store, run=3)
    assert collect_sorted_rows(remaining_days_df, "update_time") == [
        (date(2024, 12, 21),),
        (date(2024, 12, 25),),
    ]
    stored_rows = collect_sorted_rows(
        store.read(overseas.DATASET), "order_id", "update_time", "run"
    )
    assert stored_rows == [
        ("moved", date(2024, 12, 22), 2),
        ("same", date(2024, 12, 24), 1),
    ]
    assert (
        list_data_files(store, overseas.DATASET)["2024-12-24"]
        == files_before["2024-12-24"]
    )


def test_revision_summary_counts_changes_in_latest_revision(spark, source):
    def make_revision(order_id, revision_id, day, **fields):
        return header(
            order_id,
            "2024-12-01",
            revision_id=revision_id,
            sync_time=datetime(2024, 12, day),
            **fields,
        )

    revisions = [
        *[make_revision("cancelled", 1, 3, order_status=80)] * 2,
        make_revision("blanked", 2, 8, order_status=80, ship_country=None),
        make_revision("undone", 4, 2),
        make_revision("undone", 3, 9, order_status=80),
        make_revision("without a header", 5, 4),
    ]
    headers = [
        header(order_id, "2024-12-01")
        for order_id in ("cancelled", "cancelled", "blanked", "undone", "untouched")
    ]
    assert collect_sorted_rows(
        order_revision_summary(
            spark, source(order_header=headers, order_revisions=revisions)
        )
    ) == [
        ("main", date(2024, 12, 1), "order_status", 2, 4.5, 7),
        ("main", date(2024, 12, 1), "ship_country", 1, 7.0, 7),
    ]
