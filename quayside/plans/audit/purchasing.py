"""Purchasing terms per SKU: price, packaging, tax refund and supplier payment rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.joins import Lookup, prefilter_by_keys, map_code_to_label
from quayside.plans.audit.sheet import run_audit_step
from quayside.sources.tables import Source, SourceTables

# Minimum export tax refund worth claiming, in the currency of the purchase price.
MIN_REFUND = 500

# Placeholder values that buyers enter when a quantity does not apply.
MISSING_QUANTITY_VALUES = ("0", "无")

# Default for unlisted suppliers: payment through a company account is not required.
DEFAULT_SUPPLIER_RULE = "非强制对公"


def _quantity_or_one(name: str) -> Column:
    return (
        F.when(~F.col(name).isin(*MISSING_QUANTITY_VALUES), F.col(name))
        .otherwise("1")
        .alias(name)
    )


def purchasing_terms(tables: SourceTables, lines: DataFrame) -> Lookup:
    """Build a lookup of purchasing terms per SKU. ``min_refund_qty`` is the quantity needed to reach ``MIN_REFUND``."""
    products = prefilter_by_keys(tables.read("products"), lines, "sku").dropDuplicates(
        ["sku"]
    )
    rules = tables.code_map("supplier_rule")
    products = map_code_to_label(
        products,
        F.col("supplier_code"),
        rules,
        "supplier_rule",
        F.lit(DEFAULT_SUPPLIER_RULE),
    )
    invoice_point = F.col("ticketed_point") / 100
    min_refund_spend = F.try_divide(F.lit(MIN_REFUND), F.col("tax_rate") / 100) * (
        1 + invoice_point
    )
    length, width, height = (
        F.col(f"sample_package_{dimension}")
        for dimension in ("length", "width", "height")
    )
    terms = products.select(
        "sku",
        "product_name",
        "last_price",
        F.when(F.col("is_drawback") == 0, "否").otherwise("是").alias("refundable"),
        F.try_divide(min_refund_spend, "last_price").alias("min_refund_qty"),
        invoice_point.alias("invoice_point"),
        F.when(F.col("maintain_ticketed_point") == 0, "没有维护")
        .otherwise("有维护")
        .alias("invoice_point_kept"),
        _quantity_or_one("starting_qty"),
        _quantity_or_one("inside_number"),
        "supplier_code",
        "supplier_rule",
        "box_size",
        "box_weight",
        "outer_box_volume",
        length,
        width,
        height,
        "sample_package_weight",
        (length * width * height / 1_000_000).alias("volume_m3"),
    )
    return Lookup(terms, ["sku"])


def product_attributes(
    spark: SparkSession, source: Source, *, sheet: str | None = None
) -> DataFrame:
    """Enrich each audit line with its purchase price, packaging, tax refund threshold and supplier payment rule."""
    return run_audit_step(spark, source, sheet, [], purchasing_terms)
