"""The warehouse dimension: warehouses, their physical host warehouses and the areas they serve."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.grouping import first_per_key
from quayside.operators.joins import join_dimension, map_code_to_label
from quayside.sinks.store import Store
from quayside.sources.tables import Source, SourceTables

# An area name is a country name plus this suffix, which means "warehouse".
AREA_SUFFIX = "仓"

# Overseas warehouse types: third-party and company-owned.
OVERSEAS_TYPES = ("third", "overseas")


def area_of(country: Column | str) -> Column:
    """Return the warehouse area for a country, or null if the country is null."""
    return F.concat(country, F.lit(AREA_SUFFIX))


def country_of(area: Column | str) -> Column:
    """Return the country for a warehouse area."""
    return F.replace(area, F.lit(AREA_SUFFIX), F.lit(""))


def get_warehouses_with_host(tables: SourceTables) -> DataFrame:
    """Join each warehouse to its physical host, adding the host's columns as ``real_*``.

    Only physical warehouses, which reference themselves as host, can match. Hosts are not resolved recursively.
    """
    warehouses = tables.read("warehouses")
    hosts = warehouses.filter("real_warehouse_id = id").selectExpr(
        "id AS host_id",
        "id AS real_warehouse_id",
        "name AS real_warehouse_name",
        "code AS real_warehouse_code",
        "country AS real_country",
        "enabled AS real_enabled",
    )
    warehouse_attributes = warehouses.selectExpr(
        "id AS warehouse_id",
        "name AS warehouse_name",
        "code AS warehouse_code",
        "type AS warehouse_type",
        "country",
        "enabled",
        "create_time",
        "real_warehouse_id AS host_id",
    )
    return join_dimension(warehouse_attributes, hosts, "host_id").drop("host_id")


def get_enabled_warehouses_by_name(tables: SourceTables) -> DataFrame:
    """Return enabled warehouses deduplicated by name, keeping the lowest ID for each name."""
    return first_per_key(
        get_warehouses_with_host(tables).filter("enabled = 1"),
        ["warehouse_name"],
        ["warehouse_id"],
    )


def get_warehouse_areas(tables: SourceTables) -> DataFrame:
    """Return each warehouse with the country, enabled flag and area of the physical host that stores its goods."""
    labelled = map_code_to_label(
        get_warehouses_with_host(tables),
        F.col("real_country"),
        tables.code_map("country"),
        "country_name",
    )
    return labelled.select(
        "warehouse_id",
        "warehouse_name",
        "warehouse_code",
        "warehouse_type",
        "real_warehouse_id",
        "real_warehouse_name",
        "real_warehouse_code",
        F.col("real_country").alias("country"),
        F.col("real_enabled").alias("enabled"),
        "create_time",
        area_of("country_name").alias("area"),
    )


def with_warehouse_attributes(df: DataFrame, tables: SourceTables) -> DataFrame:
    """Add the warehouse name, code, type and area by joining on ``warehouse_id``. Unmatched rows get nulls."""
    new_columns = ["warehouse_name", "warehouse_code", "warehouse_type", "area"]
    return join_dimension(
        df,
        get_warehouse_areas(tables).select("warehouse_id", *new_columns),
        "warehouse_id",
    ).select(*df.columns, *new_columns)


def warehouse_dimension(
    spark: SparkSession, source: Source, *, store: Store | None = None
) -> DataFrame:
    """Build and store the warehouse dimension: each warehouse with its physical host, country and area."""
    store = store or Store.scratch(spark)
    return store.replace(
        "warehouse_dimension", get_warehouse_areas(SourceTables.of(spark, source))
    )
