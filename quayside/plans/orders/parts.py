"""Order child table readers and join helpers shared by the order facts and sales reports."""

from __future__ import annotations

import threading
from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.folders import materialize
from quayside.operators.joins import join_children, prefilter_by_keys
from quayside.operators.ranges import key_range, key_ranges_by, tight_key_range
from quayside.operators.sizes import is_broadcastable, scanned_bytes
from quayside.operators.skew import HotKeys
from quayside.plans.orders.rules import settled_or_estimated_rate
from quayside.sources.tables import SourceTables

Found = TypeVar("Found")

# Column holding the run ID of the load that wrote each stored order row, if the scheduler provides one.
RUN = "run"

# Materialized child tables up to this size use a shuffle hash join. Larger ones are left to adaptive query execution.
HASHED_PARTS_BYTES = 32 * 1024 * 1024


def get_unit_headers(tables: SourceTables, unit: str) -> DataFrame:
    """Return one business unit's headers from all shards, with the payment date as ``update_time``."""
    return (
        tables.read("order_header")
        .filter(F.col("unit") == unit)
        .withColumn("update_time", F.to_date("payment_time"))
    )


class OrderParts:
    """The line and profit tables, prefiltered for joining to a set of orders.

    Only headers have dates, so child tables are filtered to the orders' ID range to avoid shuffling the full history
    in a job that covers a few days. Broadcastable tables are not worth filtering. Set ``scattered`` to use one range
    per cluster of IDs, e.g. for a streaming micro-batch with late-arriving orders.

    Key ranges and hot keys require a scan, so they are computed once and memoized, even across concurrent fact builds.
    """

    def __init__(
        self, tables: SourceTables, orders: DataFrame, *, scattered: bool = False
    ) -> None:
        self._tables = tables
        self._orders = orders
        self._range_of = tight_key_range if scattered else key_range
        self._found = {}
        self._finding = threading.RLock()

    def listing_lines(self) -> DataFrame:
        """Return the listing lines, keyed by ``order_detail_id`` to match their stock lines."""
        return self._near("order_detail").withColumnsRenamed(
            {"id": "order_detail_id", "asinval": "asin"}
        )

    def stock_lines(self) -> DataFrame:
        """Return stock lines for joins whose keys include ``order_id``."""
        return self._near("order_sku")

    def stock_lines_of_listings(self) -> DataFrame:
        """Return stock lines for joins on ``order_detail_id`` alone; their order ID may differ from the listing's."""
        stock = self._tables.read("order_sku")
        if is_broadcastable(stock):
            return stock
        return stock.filter(
            self._once(
                "detail ids",
                lambda: self._range_of(self.listing_lines(), "order_detail_id"),
            )
        )

    def profits(self) -> DataFrame:
        """Return the profit rows."""
        return self._near("order_profit")

    def reported_profits(self) -> DataFrame:
        """Return ``profit`` and the settled or estimated ``profit_rate`` as raw strings from the order system."""
        return self.profits().select(
            "order_id", "profit", settled_or_estimated_rate().alias("profit_rate")
        )

    def hot_profits(self) -> HotKeys:
        """Return the skewed ``order_id`` keys in the profit rows."""
        return self._hot(self.profits, "order_id")

    def hot_listing_lines(self) -> HotKeys:
        """Return the skewed ``order_id`` keys in the listing lines."""
        return self._hot(self.listing_lines, "order_id")

    def hot_stock_lines(self) -> HotKeys:
        """Return the skewed ``order_detail_id`` keys in the stock lines."""
        return self._hot(self.stock_lines_of_listings, "order_detail_id")

    def _hot(self, get_children: Callable[[], DataFrame], key: str) -> HotKeys:
        return self._once(
            get_children.__name__,
            lambda: HotKeys.find(get_children(), key) or HotKeys(key, {}),
        )

    def _near(self, table_name: str) -> DataFrame:
        rows = self._tables.read(table_name)
        if is_broadcastable(rows):
            return rows
        in_range = self._once(
            "order ids", lambda: self._range_of(self._orders, "order_id")
        )
        return prefilter_by_keys(rows.filter(in_range), self._orders, "order_id")

    def _once(self, name: str, compute: Callable[[], Found]) -> Found:
        with self._finding:
            if name not in self._found:
                self._found[name] = compute()
            return self._found[name]


class RangedParts(OrderParts):
    """Child tables for several business units, read directly from the source and filtered by per-unit ID ranges."""

    def of_unit(self, rows: DataFrame, unit: str, key: str) -> DataFrame:
        """Prefilter a child table to the candidate rows for a join on ``key`` with one unit's orders."""
        if key != "order_id" or is_broadcastable(rows):
            return rows
        return rows.filter(self._unit_ranges().get(unit, F.lit(False)))

    def _near(self, table_name: str) -> DataFrame:
        rows = self._tables.read(table_name)
        if is_broadcastable(rows):
            return rows
        in_any_range = reduce(or_, self._unit_ranges().values(), F.lit(False))
        return prefilter_by_keys(rows.filter(in_any_range), self._orders, "order_id")

    def _unit_ranges(self) -> dict[object, Column]:
        return self._once(
            "order ids by unit", lambda: key_ranges_by(self._orders, "order_id", "unit")
        )


class SharedParts(OrderParts):
    """Child tables for several business units, materialized so that each source table is read only once.

    Rows matching an order are written to scratch space, tagged with its ``unit`` and pruned of columns that no order
    dataset needs. Hot key detection and each unit's ``UnitChildTables`` read from the materialized data.
    """

    def listing_lines(self) -> DataFrame:
        read_prefiltered = super().listing_lines
        return self._once(
            "saved listings",
            lambda: _materialize_matched_children(
                read_prefiltered().drop("asin", "item_id"), self._orders, "order_id"
            ),
        )

    def stock_lines(self) -> DataFrame:
        """Return only stock lines that match a listing line, so the join keys must include ``order_detail_id``."""
        return self.stock_lines_of_listings()

    def stock_lines_of_listings(self) -> DataFrame:
        read_prefiltered = super().stock_lines_of_listings
        return self._once(
            "saved stock",
            lambda: _materialize_matched_children(
                read_prefiltered(), self.listing_lines(), "order_detail_id"
            ),
        )

    def profits(self) -> DataFrame:
        read_prefiltered = super().profits
        return self._once(
            "saved profits",
            lambda: _materialize_matched_children(
                read_prefiltered().drop("is_oversea"), self._orders, "order_id"
            ),
        )

    def of_unit(self, rows: DataFrame, unit: str, key: str) -> DataFrame:
        """Filter a materialized child table to one unit's rows, regardless of the join ``key``."""
        return rows.filter(F.col("unit") == unit).drop("unit")


def _materialize_matched_children(
    children: DataFrame, parents: DataFrame, key: str
) -> DataFrame:
    """Materialize the child rows that match a parent, once per matching ``unit``.

    Both join inputs come directly from a shuffle, so adaptive query execution handles skew without a hot key scan.
    """
    materialized = materialize(
        children.join(parents.select(key, "unit").distinct(), key)
    )
    # Avoid broadcast joins: one task would hold the hash tables for all of a fact's joins and aggregations at once.
    return (
        materialized.hint("shuffle_hash")
        if scanned_bytes(materialized) <= HASHED_PARTS_BYTES
        else materialized
    )


class UnitChildTables(OrderParts):
    """Shared child tables filtered to one business unit, so that its joins do not shuffle other units' rows."""

    def __init__(self, shared: RangedParts | SharedParts, unit: str) -> None:
        self._shared = shared
        self._unit = unit

    def listing_lines(self) -> DataFrame:
        return self._shared.of_unit(
            self._shared.listing_lines(), self._unit, "order_id"
        )

    def stock_lines(self) -> DataFrame:
        return self._shared.of_unit(self._shared.stock_lines(), self._unit, "order_id")

    def stock_lines_of_listings(self) -> DataFrame:
        return self._shared.of_unit(
            self._shared.stock_lines_of_listings(), self._unit, "order_detail_id"
        )

    def profits(self) -> DataFrame:
        return self._shared.of_unit(self._shared.profits(), self._unit, "order_id")

    def hot_profits(self) -> HotKeys:
        return self._shared.hot_profits()

    def hot_listing_lines(self) -> HotKeys:
        return self._shared.hot_listing_lines()

    def hot_stock_lines(self) -> HotKeys:
        return self._shared.hot_stock_lines()


def join_stock_lines(
    orders: DataFrame, stock: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Return one row per order and stock line (``sku``, ``quantity``), deduplicating rows that were synced twice.

    If ``among`` is given, keep only orders whose ID appears in it. Stock lines are deduplicated after the join, when
    only the selected orders' lines remain and they are already partitioned by order.
    """
    selected_orders = orders.distinct()
    if among is not None:
        selected_orders = selected_orders.join(
            among.select("order_id").distinct(), "order_id"
        )
    return join_children(selected_orders, stock, "order_id").distinct()


def with_run_id(rows: DataFrame, run: int | None) -> DataFrame:
    """Add a column with the run ID of the load that writes the rows."""
    return rows.withColumn(RUN, F.lit(run).cast("int"))
