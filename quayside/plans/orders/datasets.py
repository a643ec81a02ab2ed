"""Load and union the order datasets of the three business units."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.folders import materialize, scratch_scope
from quayside.operators.columns import conform_to_schema, union_all
from quayside.operators.joins import join_dimension
from quayside.operators.sizes import is_broadcastable
from quayside.periods import DateWindow, Day, OptionalDay, in_any_window
from quayside.plans.orders import overseas, partner, reseller
from quayside.plans.orders.checks import ORDER_TABLES, compute_control_totals
from quayside.plans.orders.parts import (
    RUN,
    RangedParts,
    SharedParts,
    UnitChildTables,
    with_run_id,
)
from quayside.session import run_concurrently
from quayside.sinks.partitioned import DAY_COLUMN, PAYMENT_TIME_COLUMN, DayTable
from quayside.sinks.store import Store
from quayside.sources.tables import Source, SourceTables

# Any table in a store with this suffix is treated as an order dataset.
DATASET_SUFFIX = "_order"


class BusinessUnit(NamedTuple):
    """A business unit's dataset config: incremental load column, order key, quantity column and line builder."""

    name: str
    dataset: str
    loaded_by: str
    key: str
    quantity: str
    lines: Callable[..., DataFrame]


_build_reseller_sales_lines = partial(reseller.reseller_lines, fillers=False)
BUSINESS_UNITS = (
    BusinessUnit(
        "main",
        overseas.DATASET,
        PAYMENT_TIME_COLUMN,
        "order_id",
        "sku_quantity",
        overseas.overseas_lines,
    ),
    BusinessUnit(
        "partner",
        partner.DATASET,
        "ship_time",
        "order_id",
        "quantity",
        partner.partner_lines,
    ),
    BusinessUnit(
        "reseller",
        reseller.DATASET,
        "purchase_time",
        "source_order_id",
        "quantity",
        _build_reseller_sales_lines,
    ),
)
_WAREHOUSE_LOOKUPS = {
    "main": overseas.warehouses_abroad,
    "partner": partner.warehouses_abroad,
    "reseller": reseller.warehouses_abroad,
}


@dataclass(frozen=True)
class OrderSelection:
    """A report's order filter: all orders in the ``paid`` window, regardless of purchase or ship date.

    A job's ``load_window`` (start, end) narrows this to the orders that each unit's own load of that window would
    ingest, to reproduce a past report. Jobs called without any dates use ``EXAMPLE_SELECTION``, which sets both windows.
    """

    paid: DateWindow
    loaded: DateWindow | None = None

    @classmethod
    def between(
        cls, start: Day | None, end: Day | None, load_window: Sequence[str] | None
    ) -> OrderSelection:
        """Create a selection from start and end dates."""
        loaded = DateWindow.parse(*load_window) if load_window else None
        if start is None and end is None:
            return cls(EXAMPLE_SELECTION.paid, loaded or EXAMPLE_SELECTION.loaded)
        if start is None or end is None:
            raise ValueError("A window needs both its start and its end")
        return cls(DateWindow.parse(start, end), loaded)

    @classmethod
    def before(
        cls, as_of: Day | None, days: int, load_window: Sequence[str] | None
    ) -> OrderSelection:
        """Create a selection that looks back ``days`` days from an as-of date."""
        return cls.between(
            as_of and DateWindow.before(as_of, days).start, as_of, load_window
        )

    def admits(self, unit: BusinessUnit) -> Column:
        """Return the load window predicate for a unit's headers or stored rows. Always true without a load window."""
        return self.loaded.covers(unit.loaded_by) if self.loaded else F.lit(True)


EXAMPLE_SELECTION = OrderSelection(
    DateWindow.parse("2024-11-19", "2024-12-20"),
    DateWindow.parse("2024-11-01", "2025-01-10"),
)

_SHARED_COLUMNS = """
    update_time date, order_id string, sku string, ship_country string, warehouse_id bigint, quantity int,
    sku_quantity int, units int, profit_rate double, area string, real_warehouse_name string
"""


def union_datasets(
    datasets: Mapping[str, DataFrame], payment_window: DateWindow
) -> DataFrame:
    """Filter order datasets to a payment window and union them under a common schema.

    Missing columns are filled with nulls, and rates stored as strings are cast to numbers. ``units`` holds the stock
    quantity from whichever quantity column the dataset uses.
    """
    schema = StructType.fromDDL(_SHARED_COLUMNS)
    lines = union_all(
        conform_to_schema(df.filter(payment_window.covers(DAY_COLUMN)), schema).select(
            F.lit(name.removesuffix(DATASET_SUFFIX)).alias("dataset"), "*"
        )
        for name, df in datasets.items()
    )
    return lines.withColumn("units", F.coalesce("quantity", "sku_quantity"))


def _filter_overseas_headers(
    headers: DataFrame, tables: SourceTables, units: Iterable[BusinessUnit]
) -> DataFrame:
    """Keep the headers that reference one of their own unit's overseas warehouses."""
    overseas_warehouses = union_all(
        _WAREHOUSE_LOOKUPS[unit.name](tables).withColumn("unit", F.lit(unit.name))
        for unit in units
    )
    return join_dimension(
        headers, overseas_warehouses, ["unit", "warehouse_id"], "left_semi"
    )


def _make_line_builders(
    tables: SourceTables,
    unit_filters: Mapping[BusinessUnit, Column],
    *,
    read_once: bool = False,
) -> dict[BusinessUnit, Callable[[], DataFrame]]:
    """Return a function per unit that builds the order lines for the headers matching its filter.

    The builders share the scans for key ranges and hot keys. With ``read_once``, large order tables are each scanned
    once and the matching rows are materialized in scratch space.
    """
    headers = tables.read("order_header")
    conditions = (
        (F.col("unit") == unit.name) & condition
        for unit, condition in unit_filters.items()
    )
    orders = headers.filter(reduce(or_, conditions, F.lit(False)))
    if (
        read_once
        and unit_filters
        and not all(is_broadcastable(tables.read(name)) for name in ORDER_TABLES)
    ):
        headers = materialize(
            _filter_overseas_headers(orders, tables, unit_filters).drop(
                "shard", "sync_time"
            )
        )
        shared = SharedParts(tables, headers)
    else:
        shared = RangedParts(tables, orders)
    child_tables = {unit: UnitChildTables(shared, unit.name) for unit in unit_filters}
    return {
        unit: partial(
            unit.lines,
            tables.replacing(order_header=headers.filter(condition)),
            parts=child_tables[unit],
        )
        for unit, condition in unit_filters.items()
    }


def load_missing_days(
    tables: SourceTables,
    store: Store,
    window: DateWindow,
    time_column: str | None = None,
    run: int | None = None,
) -> None:
    """Backfill each dataset's unloaded days in a window, by ``time_column`` or else each unit's own load column.

    Days are marked as loaded only after the upsert, so an interrupted load is retried. Purged days are not reloaded.
    """
    datasets = {unit: DayTable(store, unit.dataset) for unit in BUSINESS_UNITS}
    missing_windows = {
        unit: dataset.unloaded(window, time_column or unit.loaded_by)
        for unit, dataset in datasets.items()
    }
    unit_filters = {
        unit: in_any_window(missing_windows[unit], time_column or unit.loaded_by)
        & ~in_any_window(dataset.purged(), PAYMENT_TIME_COLUMN)
        for unit, dataset in datasets.items()
        if missing_windows[unit] or not dataset.exists()
    }

    def load_unit(unit: BusinessUnit, build_lines: Callable[[], DataFrame]) -> None:
        datasets[unit].upsert(with_run_id(build_lines(), run), unit.key)
        datasets[unit].note_loaded(missing_windows[unit], time_column or unit.loaded_by)

    with scratch_scope():
        builders = _make_line_builders(tables, unit_filters, read_once=True)
        run_concurrently(
            tables.spark, [partial(load_unit, *builder) for builder in builders.items()]
        )


def get_order_lines(
    tables: SourceTables, store: Store | None, selection: OrderSelection
) -> DataFrame:
    """Return the selected order lines for all business units.

    With a ``store``, backfill any payment date not known to be fully loaded, then read the window's partitions.
    Without one, compute the lines directly from the source tables and write nothing.
    """
    if store is None:
        builders = _make_line_builders(
            tables,
            {
                unit: selection.paid.covers(PAYMENT_TIME_COLUMN)
                & selection.admits(unit)
                for unit in BUSINESS_UNITS
            },
        )
        datasets = {
            unit.dataset: df
            for unit, df in zip(
                builders, run_concurrently(tables.spark, builders.values())
            )
        }
    else:
        load_missing_days(tables, store, selection.paid, PAYMENT_TIME_COLUMN)
        datasets = {
            name: store.read(name) for name in store.names(f"*{DATASET_SUFFIX}")
        }
        datasets |= {
            unit.dataset: datasets[unit.dataset].filter(selection.admits(unit))
            for unit in BUSINESS_UNITS
        }
    return union_datasets(datasets, selection.paid)


def order_datasets_union(
    spark: SparkSession,
    source: Source,
    *,
    start: Day | None = None,
    end: Day | None = None,
    load_window: Sequence[str] | None = None,
    store: Store | None = None,
) -> DataFrame:
    """Union all units' stored order datasets for a date window, aligning their differing schemas."""
    selection = OrderSelection.between(start, end, load_window)
    return get_order_lines(
        SourceTables.of(spark, source), store or Store.scratch(spark), selection
    )


def catch_up_orders(
    spark: SparkSession,
    source: Source,
    *,
    store: Store,
    start: Day,
    end: OptionalDay = None,
    today: OptionalDay = None,
    run: int | None = None,
) -> DataFrame:
    """Incrementally load all units' order datasets up to an end date or today, skipping days already loaded.

    The main unit loads by payment date, the partner by ship date and the reseller by purchase date. A day without
    orders counts as loaded, and late-arriving headers for a loaded day are not picked up until a refresh. Returns
    control totals for the stored datasets by payment date and run.
    """
    window = DateWindow.parse(start, end or today or date.today())
    load_missing_days(SourceTables.of(spark, source), store, window, run=run)
    stored_lines = union_all(
        store.read(unit.dataset)
        .select(DAY_COLUMN, RUN, "order_id", F.col(unit.quantity).alias("units"))
        .withColumn("dataset", F.lit(unit.dataset.removesuffix(DATASET_SUFFIX)))
        for unit in BUSINESS_UNITS
    )
    return compute_control_totals(stored_lines, ["dataset", DAY_COLUMN, RUN], "units")
