"""The streams end up with the batch result, whatever the order of arrival, the batches and the restarts."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quayside import Store
from quayside.plans.orders.overseas import DATASET, overseas_order_fact
from quayside.streaming import registrations, sql
from quayside.streaming.orders import (
    PENDING_LINES_TABLE,
    stream_daily_order_totals,
    stream_order_line_match,
    stream_order_revisions,
    stream_overseas_orders,
)
from quayside.streaming.registrations import stream_latest_registration
from tests.small_tables import (
    arrow_schema,
    detail,
    header,
    warehouse,
    make_order_tables,
)
from tests.support import (
    assert_matches_sql,
    check_jobs_concurrently,
    list_data_files,
    collect_sorted_rows,
    stopped_at,
)

STREAMS = {
    stream_overseas_orders: (["order_header"], sql.STREAM_OVERSEAS_ORDERS),
    stream_order_revisions: (["order_revisions"], sql.STREAM_ORDER_REVISIONS),
    stream_daily_order_totals: (["order_header"], sql.STREAM_DAILY_ORDER_TOTALS),
    stream_order_line_match: (
        ["order_header", "order_detail"],
        sql.STREAM_ORDER_LINE_MATCH,
    ),
    stream_latest_registration: (["sku_feeds"], sql.STREAM_LATEST_REGISTRATION),
}


def delete_last_commit(store):
    """Leave the checkpoint as a stop would between writing a batch and recording that it was written."""
    (commits,) = Path(store.path("_checkpoints").removeprefix("file:")).glob(
        "*/commits"
    )
    last = max(int(file.name) for file in commits.glob("[0-9]*"))
    for name in (str(last), f".{last}.crc"):
        (commits / name).unlink(missing_ok=True)


def test_shuffled_and_repeated_rows_over_several_runs(
    spark, rough_folder, tmp_path, subtests
):
    def check(stream):
        streamed, expected = STREAMS[stream]
        folder = tmp_path / stream.__name__
        store = Store.scratch(spark)
        arriving = [f"{name}.parquet" for name in streamed]
        shutil.copytree(rough_folder, folder, ignore=shutil.ignore_patterns(*arriving))
        for table in arriving:
            (folder / table).mkdir()

        def deliver(third):
            for table in arriving:
                pq.write_table(
                    pq.read_table(f"{rough_folder}/{table}")[third::3],
                    folder / table / f"{third}.parquet",
                )

        assert stream(spark, folder, store=store).isEmpty() == (
            stream is not stream_order_revisions
        )
        deliver(0)
        deliver(1)
        assert not stream(spark, folder, store=store, files_per_batch=1).isEmpty()
        delete_last_commit(store)
        deliver(2)
        assert_matches_sql(stream(spark, folder, store=store), rough_folder, expected)

    check_jobs_concurrently(subtests, STREAMS, check)


def test_the_order_stream_takes_over_from_the_batch_job_and_survives_a_stop(
    spark, source, store
):
    folder = source(warehouses=[warehouse(1)], **make_order_tables(header("loaded")))
    overseas_order_fact(spark, folder, store=store)
    before = list_data_files(store, DATASET)
    stream_overseas_orders(spark, folder, store=store)
    assert list_data_files(store, DATASET) == before
    source(
        **make_order_tables(
            header("same day"), header("years late", "2020-01-01"), first_detail_id=2
        )
    )
    with stopped_at(Store, "set_bookmark", 2):
        stream_overseas_orders(spark, folder, store=store)
    orders = collect_sorted_rows(
        stream_overseas_orders(spark, folder, store=store), "order_id", "sku"
    )
    assert orders == [("loaded", "S"), ("same day", "S"), ("years late", "S")]


def test_lines_that_arrive_after_their_header_replace_its_blanks(spark, source, store):
    late = make_order_tables(
        header("late", "2024-12-01", quantity=3), first_detail_id=2
    )
    source(warehouses=[warehouse(1)], **make_order_tables(header("whole")))
    folder = source(order_header=late.pop("order_header"))
    shown = ("order_id", "sku", "sku_quantity", "profit")
    assert collect_sorted_rows(
        stream_overseas_orders(spark, folder, store=store), *shown
    )[0] == ("late", "", 0, 0.0)
    other_day = list_data_files(store, DATASET)["2024-12-21"]
    source(**late)
    completed = stream_overseas_orders(spark, folder, store=store)
    assert collect_sorted_rows(completed, *shown) == [
        ("late", "S", 3, 3.0),
        ("whole", "S", 1, 3.0),
    ]
    assert list_data_files(store, DATASET)["2024-12-21"] == other_day


def test_revisions_move_and_remove_orders_and_touch_no_other_day(
    spark, source, store, as_if_large
):
    days = {"moved": "2024-12-01", "cancelled": "2024-12-02", "same": "2024-12-03"}
    folder = source(
        warehouses=[warehouse(1)],
        **make_order_tables(*(header(name, day) for name, day in days.items())),
    )
    stream_order_revisions(spark, folder, store=store)
    before = list_data_files(store, DATASET)
    newest = [
        header("moved", "2024-12-09", revision_id=7),
        header("cancelled", revision_id=8, order_status=80),
    ]
    older = [
        header("cancelled", revision_id=1),
        header("same", "2024-12-03", revision_id=2, total_price=1.0),
    ]
    for revisions in (newest, older):
        orders = stream_order_revisions(
            spark, source(order_revisions=revisions), store=store
        )
        assert collect_sorted_rows(orders, "order_id", "row_count") == [
            ("moved", 1),
            ("same", 1),
        ]
    after = list_data_files(store, DATASET)
    assert (
        set(after) == {"2024-12-03", "2024-12-09"}
        and after["2024-12-03"] == before["2024-12-03"]
    )


def test_a_line_waits_only_until_its_header_is_seen(spark, source, store, as_if_large):
    folder = source(
        order_detail=[
            detail(1, "kept"),
            detail(1, "kept"),
            detail(2, "rejected"),
            detail(3, "orphan"),
        ]
    )
    assert stream_order_line_match(spark, folder, store=store).isEmpty()
    assert store.read(PENDING_LINES_TABLE).count() == 3
    source(
        order_header=[header("kept", warehouse_id=323), header("rejected")],
        order_detail=[detail(1, "kept")],
    )
    assert collect_sorted_rows(
        stream_order_line_match(spark, folder, store=store), "order_detail_id"
    ) == [(1,)]
    assert collect_sorted_rows(store.read(PENDING_LINES_TABLE), "order_id") == [
        ("orphan",)
    ]


def test_a_small_batch_of_registrations_rewrites_no_file(spark, source, store):
    def entry(sku, status):
        return {
            "sku": str(sku),
            "feed": "registration",
            "country_code": "DE",
            "company": "F",
            "reg_status": status,
        }

    folder = source(sku_feeds=[entry(number**5, "3") for number in range(3000)])
    before = set(stream_latest_registration(spark, folder, store=store).inputFiles())
    current = stream_latest_registration(
        spark, source(sku_feeds=[entry(1, "1")]), store=store
    )
    assert before < set(store.read(registrations.TABLE).inputFiles())
    assert collect_sorted_rows(current.groupBy("reg_status").count()) == [
        ("1", 1),
        ("3", 2999),
    ]


def test_a_running_stream_sees_new_headers_and_their_new_lines(spark, source, store):
    def wait_until(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and not running.done()
            time.sleep(0.2)

    def has_taken_in_headers():
        feeds = (
            feed
            for query in spark.streams.active
            for batch in query.recentProgress
            for feed in batch.sources
        )
        return any(
            feed.numInputRows for feed in feeds if "order_header" in feed.description
        )

    folder = source(warehouses=[warehouse(1)], **make_order_tables(header("first")))
    later = make_order_tables(header("second", sku="T"), first_detail_id=2)
    with ThreadPoolExecutor() as pool:
        running = pool.submit(
            stream_overseas_orders, spark, folder, store=store, every="1 second"
        )
        try:
            wait_until(lambda: store.bookmark(DATASET, "loaded.payment_time"))
            headers = later.pop("order_header")
            source(**later)
            source(order_header=headers)
            wait_until(has_taken_in_headers)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(running.result(), "order_id", "sku") == [
        ("first", "S"),
        ("second", "T"),
    ]


def test_a_stream_reads_all_shards_and_refuses_a_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="order_header"):
        stream_daily_order_totals(spark, tmp_path)
    for shard in ("live", "2021"):
        rows = pa.Table.from_pylist([header(shard)], arrow_schema("order_header"))
        pq.write_table(rows, tmp_path / f"order_header_{shard}.parquet")
    assert collect_sorted_rows(
        stream_daily_order_totals(spark, tmp_path), "orders", "total_price"
    ) == [(2, 20.0)]
