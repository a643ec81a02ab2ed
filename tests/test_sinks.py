"""Tests for named tables, partitioned datasets and reports, including recovery from interrupted writes."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quayside import DateWindow, DayTable, Store
from quayside.sinks.partitioned import NULL_PARTITION, PartitionedTable
from quayside.sinks.reports import save_report
from tests.support import (
    list_data_files,
    recorded_plans,
    collect_sorted_rows,
    stopped_at,
)


@pytest.fixture
def orders(spark):
    """Return a factory that builds a DataFrame from specs such as 'A1' (order A on January 1)."""

    def make_orders(*specs, version=1):
        rows = [
            (spec[0], version, date(2024, 1, int(spec[1:])) if spec[1:] else None)
            for spec in specs
        ]
        return spark.createDataFrame(
            rows, "order_id string, version int, update_time date"
        )

    return make_orders


@pytest.fixture
def dataset(store, orders):
    table = DayTable(store, "orders")
    table.overwrite_partitions(orders("A1", "B2", "C2", "D3", "E4", "F"))
    return table


def content(dataset):
    return {
        f"{order_id}{day.day if day else ''}": version
        for order_id, version, day in dataset.read().collect()
    }


def test_replace_supports_schema_change_and_empty_input(spark, store):
    assert store.state("t") == (False, None, None)
    assert not store.truncate("t")
    store.replace("t", spark.range(3))
    store.replace("t", "SELECT id, id * 2 AS twice FROM t WHERE id > 0")
    assert collect_sorted_rows(store.read("t")) == [(1, 2), (2, 4)]
    assert store.truncate("t")
    assert store.state("t") == (True, 0, 2)
    store.replace("t", spark.range(0))
    assert store.state("t") == (True, 0, 1)


def test_failed_replace_preserves_existing_table(spark, store):
    store.replace("t", spark.range(3))
    with pytest.raises(Exception, match="made-up failure"):
        store.replace(
            "t",
            spark.range(3).selectExpr(
                "IF(id = 2, raise_error('made-up failure'), id) AS id"
            ),
        )
    assert store.names() == ["t"]
    assert store.state("t").row_count == 3


@pytest.mark.parametrize(
    ("method", "call", "survivor"), [("_drop", 2, "old"), ("_rename", 2, "new")]
)
def test_replace_interrupted_during_swap_leaves_consistent_table(
    store, method, call, survivor
):
    store.replace("t", "SELECT 'old' AS version")
    with stopped_at(Store, method, call):
        store.replace("t", "SELECT 'new' AS version")
    assert store.names() == ["t"]
    store.append("t", "SELECT 'added' AS version")
    assert collect_sorted_rows(store.read("t")) == [("added",), (survivor,)]
    store.drop("t")
    assert not store.exists("t")


def test_csv_report_is_not_recomputed(spark, tmp_path):
    assert save_report(spark.range(2), f"{tmp_path}/report.csv").inputFiles()


def test_append_matches_columns_by_name_and_rejects_unknown_columns(store):
    store.append("t", "SELECT 'x' AS a, 'y' AS b, 1 AS c")
    store.append("t", "SELECT 'q' AS b, 'p' AS a")
    with pytest.raises(ValueError, match="extra"):
        store.append("t", "SELECT 'z' AS a, 2 AS extra")
    assert collect_sorted_rows(store.read("t")) == [("p", "q", None), ("x", "y", 1)]


def test_datasets_are_zstd_parquet_with_one_file_per_small_partition(store, dataset):
    files = list_data_files(store, "orders")
    assert set(files) == {
        "2024-01-01",
        "2024-01-02",
        "2024-01-03",
        "2024-01-04",
        NULL_PARTITION,
    }
    (file_name,) = files["2024-01-02"]
    path = Path(
        store.path("orders").removeprefix("file:"), "update_time=2024-01-02", file_name
    )
    assert pq.read_metadata(path).row_group(0).column(0).compression == "ZSTD"


def test_replace_days_drops_empty_partitions_and_preserves_files_outside_window(
    store, dataset, orders
):
    files_before = list_data_files(store, "orders")
    for _ in range(2):
        dataset.replace_days(
            DateWindow.parse("2024-01-02", "2024-01-04"), orders("G2", version=2)
        )
        assert content(dataset) == {"A1": 1, "G2": 2, "E4": 1, "F": 1}
        assert dataset.read().count() == 4
    files_after = list_data_files(store, "orders")
    assert "2024-01-03" not in files_after
    assert all(
        files_after[day] == files_before[day]
        for day in ("2024-01-01", "2024-01-04", NULL_PARTITION)
    )


def test_replace_days_drops_partitions_for_mixed_case_table_name(spark, store):
    dataset = DayTable(store, "MixedCase")
    window = DateWindow.parse("2024-01-01", "2024-01-03")
    df = spark.sql(
        "SELECT id, date_add(DATE '2024-01-01', int(id)) AS update_time FROM range(2)"
    )
    dataset.replace_days(window, df)
    dataset.replace_days(window, df.filter("id = 1"))
    assert collect_sorted_rows(dataset.read(), "id") == [(1,)]


def test_replace_days_interrupted_before_partition_drop_can_be_retried(dataset, orders):
    window = DateWindow.parse("2024-01-02", "2024-01-04")
    with stopped_at(PartitionedTable, "_drop"):
        dataset.replace_days(window, orders("G2", version=2))
    dataset.replace_days(window, orders("G2", version=2))
    assert content(dataset) == {"A1": 1, "G2": 2, "E4": 1, "F": 1}
    dataset.replace_days(window, orders())
    assert content(dataset) == {"A1": 1, "E4": 1, "F": 1}


def test_replace_days_rejects_rows_outside_window_without_modifying_table(
    store, dataset, orders
):
    files_before = list_data_files(store, "orders")
    with pytest.raises(Exception, match="outside the days"):
        dataset.replace_days(
            DateWindow.parse("2024-01-02", "2024-01-04"), orders("G2", "H4")
        )
    assert list_data_files(store, "orders") == files_before


def test_drop_days_ignores_missing_partitions(store, dataset):
    files_before = list_data_files(store, "orders")
    for _ in range(2):
        dataset.drop_days(DateWindow.parse("2023-12-01", "2024-01-03"))
    assert list_data_files(store, "orders") == {
        day: files_before[day] for day in ("2024-01-03", "2024-01-04", NULL_PARTITION)
    }


def test_upsert_moves_key_to_new_partition_and_preserves_other_rows(
    store, dataset, orders
):
    files_before = list_data_files(store, "orders")
    for _ in range(2):
        dataset.upsert(orders("B2", "B2", "D5", "F5", version=2), "order_id")
        assert content(dataset) == {
            "A1": 1,
            "B2": 2,
            "C2": 1,
            "E4": 1,
            "D5": 2,
            "F5": 2,
        }
        assert dataset.read().count() == 7
    assert all(
        list_data_files(store, "orders")[day] == files_before[day]
        for day in ("2024-01-01", "2024-01-04")
    )
    assert store.names() == ["orders"]


def test_upsert_of_new_keys_preserves_existing_rows_without_anti_join(
    spark, dataset, orders
):
    with recorded_plans(spark) as plans:
        dataset.upsert(orders("G2", "H9", "I", version=2), "order_id")
    assert content(dataset) == {
        "A1": 1,
        "B2": 1,
        "C2": 1,
        "D3": 1,
        "E4": 1,
        "F": 1,
        "G2": 2,
        "H9": 2,
        "I": 2,
    }
    assert plans and not [plan for plan in plans if "LeftAnti" in plan]


@pytest.mark.parametrize(
    ("owner", "method", "call"),
    [
        (Store, "append", 1),
        (Store, "set_bookmark", 1),
        (PartitionedTable, "_drop", 1),
        (Store, "set_bookmark", 2),
    ],
)
def test_interrupted_upsert_can_be_retried(dataset, orders, owner, method, call):
    with stopped_at(owner, method, call):
        dataset.upsert(orders("B2", "D5", version=2), "order_id")
    assert {"A1", "B2", "C2", "E4", "F"} <= set(content(dataset))
    dataset.upsert(orders("B2", "D5", version=2), "order_id")
    assert content(dataset) == {"A1": 1, "B2": 2, "C2": 1, "E4": 1, "D5": 2, "F": 1}
    assert dataset.read().count() == 6


def test_upsert_recovers_partition_lost_during_interrupted_swap(
    spark, store, dataset, orders
):
    with stopped_at(PartitionedTable, "_write"):
        dataset.upsert(orders("B2", version=2), "order_id")
    spark.sql(
        f"TRUNCATE TABLE {store.full_name('orders')} PARTITION (update_time = '2024-01-02')"
    )
    dataset.upsert(orders("G9", version=3), "order_id")
    assert content(dataset) == {
        "A1": 1,
        "B2": 2,
        "C2": 1,
        "D3": 1,
        "E4": 1,
        "F": 1,
        "G9": 3,
    }


def test_add_new_does_not_rewrite_existing_files(store, dataset, orders):
    files_before = list_data_files(store, "orders")
    dataset.add_new(orders("B2", "G2", version=2), "order_id")
    assert content(dataset) == {
        "A1": 1,
        "B2": 1,
        "C2": 1,
        "G2": 2,
        "D3": 1,
        "E4": 1,
        "F": 1,
    }
    assert all(
        files <= list_data_files(store, "orders")[day]
        for day, files in files_before.items()
    )


def test_add_new_completes_partially_written_key(dataset, orders):
    with stopped_at(Store, "set_bookmark", 2):
        dataset.add_new(orders("G2"), "order_id")
    dataset.add_new(orders("G2", "G2", "G2"), "order_id")
    assert dataset.read().filter("order_id = 'G'").count() == 3
    assert dataset.read().count() == 9


@pytest.mark.parametrize(
    ("name", "outputs"),
    [
        ("r.csv", {"r.csv"}),
        ("r.PARQUET", {"r.PARQUET"}),
        ("r", {"r.csv", "r.parquet"}),
        ("r.xlsx", {"r.csv", "r.parquet"}),
    ],
)
def test_save_report_infers_format_from_file_extension(spark, tmp_path, name, outputs):
    save_report(spark.range(2), f"{tmp_path}/new/folder/{name}")
    assert {path.name for path in (tmp_path / "new/folder").glob("[!.]*")} == outputs


def test_save_report_overwrites_previous_report_but_not_unrelated_files(
    spark, tmp_path
):
    save_report(spark.range(5), f"{tmp_path}/report.parquet")
    assert collect_sorted_rows(
        save_report(spark.range(1), f"{tmp_path}/report.parquet")
    ) == [(0,)]
    (tmp_path / "mine.csv").write_text("sku\n1\n")
    spark.range(5).write.parquet(f"{tmp_path}/theirs.parquet")
    (tmp_path / "report.parquet/notes.txt").touch()
    for name in ("mine.csv", "theirs.parquet", "report.parquet"):
        with pytest.raises(FileExistsError):
            save_report(spark.range(1), f"{tmp_path}/{name}")
    assert (tmp_path / "mine.csv").read_text() == "sku\n1\n"
    assert spark.read.parquet(f"{tmp_path}/theirs.parquet").count() == 5
