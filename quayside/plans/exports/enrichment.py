"""Enrich user-supplied sheets with company data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.columns import require_columns
from quayside.operators.sizes import materialize_if_large
from quayside.periods import DateWindow, OptionalDay
from quayside.plans.listings.asins import with_asins
from quayside.plans.listings.clearance import (
    count_clearance_days_by_account,
    with_clearance_days,
)
from quayside.plans.listings.profit import with_profit_class
from quayside.plans.stock.live import with_available_stock
from quayside.plans.stock.shipments import with_lead_time
from quayside.sinks.reports import save_report
from quayside.sources.files import read_sheet
from quayside.sources.tables import Source, SourceTables

# Types of the non-string join keys. Values that fail the cast become null and never match.
KEY_TYPES = {
    "warehouse_id": "bigint",
    "ship_start": "timestamp_ntz",
    "purchase_time": "timestamp_ntz",
}


class Enrichment(NamedTuple):
    """An enrichment's required input columns, output columns and transformation."""

    needs: tuple[str, ...]
    adds: tuple[str, ...]
    apply: Callable[[DataFrame, SourceTables], DataFrame]


def _build_enrichments(window: DateWindow | None) -> dict[str, Enrichment]:
    def add_clearance_days(df: DataFrame, tables: SourceTables) -> DataFrame:
        if window is None:
            raise ValueError("Counting clearance days needs a start and an end")
        return with_clearance_days(
            df, count_clearance_days_by_account(tables, window), tables
        )

    def add_profit_class(df: DataFrame, tables: SourceTables) -> DataFrame:
        return with_profit_class(
            df.withColumn("purchase_date", F.to_date("purchase_time")),
            tables,
            repeated=True,
        )

    listing_keys = ("account_name_eu", "seller_sku")
    sale_keys = ("order_id", "seller_sku", "purchase_time")
    return {
        "stock": Enrichment(
            ("sku", "warehouse_id"), ("available_stock",), with_available_stock
        ),
        "lead_time": Enrichment(
            ("site", "ship_method", "order_kind", "ship_start"),
            ("lead_days",),
            with_lead_time,
        ),
        "clearance": Enrichment(
            listing_keys, ("clearance_days", "band"), add_clearance_days
        ),
        "profit_class": Enrichment(
            sale_keys, ("net_rate", "order_class"), add_profit_class
        ),
        "asins": Enrichment(listing_keys, ("asin",), with_asins),
    }


ALL_ENRICHMENTS = tuple(_build_enrichments(None))


def enrich(
    df: DataFrame,
    tables: SourceTables,
    enrichments: Sequence[str] = ALL_ENRICHMENTS,
    window: DateWindow | None = None,
) -> DataFrame:
    """Append the columns of the selected enrichments to ``df``, leaving its existing columns unchanged.

    Only ``asins`` changes the row count: it emits one row per matching ASIN. Input that is missing a required column
    or already contains an output column is rejected.
    """
    registry = _build_enrichments(window)
    if unknown := sorted(set(enrichments) - set(registry)):
        raise ValueError(
            f"There are no enrichments named {unknown}; choose from {list(registry)}"
        )
    steps = [step for name, step in registry.items() if name in enrichments]
    key_columns = list(dict.fromkeys(name for step in steps for name in step.needs))
    output_columns = [name for step in steps for name in step.adds]
    require_columns(df, key_columns, "The sheet")
    if conflicting_columns := [
        name for name in df.columns if name.lower() in output_columns
    ]:
        raise ValueError(f"The sheet already has the columns {conflicting_columns}")
    typed_keys = [
        F.col(name).try_cast(KEY_TYPES.get(name, "string")).alias(name)
        for name in key_columns
    ]
    enriched = materialize_if_large(df.select(F.struct("*").alias("own"), *typed_keys))
    for step in steps:
        enriched = step.apply(enriched, tables)
    return enriched.select("own.*", *output_columns)


def enrich_sheet(
    spark: SparkSession,
    source: Source,
    *,
    sheet: str,
    enrichments: Sequence[str] = ALL_ENRICHMENTS,
    start: OptionalDay = None,
    end: OptionalDay = None,
    schema: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Enrich an input file with stock, lead time, clearance days, profit class and ASINs, and write the result.

    Required columns: sku and warehouse_id for ``stock``; site, ship_method, order_kind and ship_start for
    ``lead_time``; order_id, seller_sku and purchase_time for ``profit_class``; account_name_eu and seller_sku for
    ``clearance`` and ``asins``. Clearance days are counted over ``[start, end)``. Without a ``schema``, the columns of
    a text file are read as strings.
    """
    window = DateWindow.parse(start, end) if start and end else None
    enriched = enrich(
        read_sheet(spark, sheet, schema),
        SourceTables.of(spark, source),
        enrichments,
        window,
    )
    return save_report(enriched, output)
