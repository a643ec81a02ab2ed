"""Logistics checks for whether a SKU can be shipped to a site and stored in its warehouses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.labels import label_or_code
from quayside.operators.grouping import first_per_key, concat_distinct
from quayside.operators.joins import Lookup, join_dimension, map_code_to_label
from quayside.plans.audit.sheet import run_audit_step, read_sku_feeds
from quayside.plans.dimensions.warehouses import area_of
from quayside.sources.tables import Source, SourceTables

# The type ID and parent ID (in the attribute map) of the attributes that specify a SKU's permitted warehouse areas.
AREA_ATTRIBUTE_TYPE = 1
AREA_ATTRIBUTE_PARENT = 66

# Logistics review fields: output column -> (source column, code-to-label mapping).
REVIEW_CODES = {
    "logistics_review": ("audit_attr_status", {1: "待审核", 2: "已审核"}),
    "shipping_review": (
        "shipping_status",
        {0: "待审核", 1: "审核通过", 2: "审核不通过"},
    ),
    "risk_level": (
        "is_risk",
        {0: "未知", 1: "无风险", 2: "可能有风险", 3: "中度风险", 4: "高风险"},
    ),
    "publish_attribute": (
        "publish_attr_id",
        {
            0: "待设置",
            1: "带电订单",
            2: "敏感订单",
            3: "普货订单",
            4: "不可发",
            6: "非固体",
        },
    ),
    "inspection": ("is_inspection", {0: "未确定", 1: "不商检", 2: "商检"}),
    "fumigation": ("is_fumigating", {0: "未确定", 1: "不熏蒸", 2: "熏蒸"}),
}


def with_area_flags(feeds: DataFrame, tables: SourceTables) -> DataFrame:
    """Add ``marks_area`` and ``area_name`` to ``sku_feeds`` rows; both are null unless the row specifies an area."""
    areas = tables.read("code_maps").filter(
        f"map_name = 'attribute' AND parent_id = {AREA_ATTRIBUTE_PARENT}"
    )
    is_area_attribute = (
        f"feed = 'attribute' AND attr_type_id = {AREA_ATTRIBUTE_TYPE} AND is_del = 0"
    )
    feeds_with_code = feeds.withColumn(
        "area_code", F.when(F.expr(is_area_attribute), F.col("attr_value_id"))
    )
    area_lookup = areas.selectExpr(
        "code AS area_code", "true AS marks_area", "label AS area_name"
    )
    return join_dimension(feeds_with_code, area_lookup, "area_code")


def area_attributes() -> Column:
    """Aggregate a SKU's permitted areas into one string: 未知 (unknown) if all are unnamed, null if there are none."""
    area_names = F.when(F.count("area_name") > 0, concat_distinct("area_name", ","))
    return area_names.when(F.count("marks_area") > 0, "未知").alias("attributes")


def permitted_areas(tables: SourceTables, lines: DataFrame) -> Lookup:
    """Build a lookup of the permitted warehouse areas for each SKU."""
    sku_areas = with_area_flags(
        read_sku_feeds(tables, lines, "attribute"), tables
    ).filter("marks_area")
    return Lookup(sku_areas.groupBy("sku").agg(area_attributes()), ["sku"])


def with_area_check(lines: DataFrame) -> DataFrame:
    """Insert two columns after ``attributes``: the country's required area and whether the SKU is permitted there."""
    required_area = area_of("country")
    is_permitted = F.when(F.contains("attributes", required_area), "是").otherwise("否")
    insert_index = lines.columns.index("attributes") + 1
    new_columns = [
        required_area.alias("required_area"),
        is_permitted.alias("has_required_area"),
    ]
    return lines.select(
        *lines.columns[:insert_index], *new_columns, *lines.columns[insert_index:]
    )


def logistics_reviews(tables: SourceTables, lines: DataFrame) -> Lookup:
    """Deduplicate logistics reviews by SKU and site, keeping the first in sort order, and map their codes to labels."""
    keys = ["sku", "site"]
    columns = [
        "destination_warehouse_code",
        "company",
        *(column for column, _ in REVIEW_CODES.values()),
    ]
    reviews = map_code_to_label(
        read_sku_feeds(tables, lines, "logistics"),
        F.col("station_code"),
        tables.code_map("site"),
        "site",
    )
    deduplicated = first_per_key(
        reviews.filter("site IS NOT NULL").select(*keys, *columns), keys, columns
    )
    latest_names = (
        tables.read("warehouses")
        .groupBy("code")
        .agg(F.max_by("name", "id").alias("label"))
    )
    labelled = map_code_to_label(
        deduplicated,
        F.col("destination_warehouse_code"),
        latest_names,
        "registered_warehouse",
    )
    labels = [
        label_or_code(F.col(column), mapping).alias(name)
        for name, (column, mapping) in REVIEW_CODES.items()
    ]
    company = F.col("company").alias("logistics_company")
    return Lookup(
        labelled.select(*keys, "registered_warehouse", company, *labels), keys
    )


def required_warehouse_check(
    spark: SparkSession, source: Source, *, sheet: str | None = None
) -> DataFrame:
    """Check whether each audit line's SKU is permitted in the warehouse area of its country."""
    return with_area_check(
        run_audit_step(spark, source, sheet, ["country"], permitted_areas)
    )


def logistics_attributes(
    spark: SparkSession, source: Source, *, sheet: str | None = None
) -> DataFrame:
    """Enrich each audit line with the logistics review for its SKU and site."""
    return run_audit_step(spark, source, sheet, ["site"], logistics_reviews)
