"""Load and enrich the audit sheets that planners submit, with one manually entered SKU and site per line."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.labels import label_or_default
from quayside.functions.text import clean_sku
from quayside.operators.columns import require_columns
from quayside.operators.joins import (
    Lookup,
    join_lookups,
    prefilter_by_keys,
    map_code_to_label,
)
from quayside.sources.files import read_sheet
from quayside.sources.tables import Source, SourceTables

# Maps sites to their planning country. All other sites are already country names.
SITE_COUNTRIES = {
    "美东": "美国",
    "美西": "美国",
    "悉尼": "澳洲",
    "墨尔本": "澳洲",
    "捷克": "德国",
}

# Alternative headers that planners use for the two required columns.
HEADER_ALIASES = {"SKU": "sku", "站点": "site"}

# An audit step: takes the source tables and audit lines, and returns a lookup whose join keys include ``sku``.
Finding = Callable[[SourceTables, DataFrame], Lookup]


def read_audit_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a planner's file as ``row_id``, ``sku``, ``site`` and ``note``. SKUs are strings to preserve leading zeros.

    Only ``sku`` and ``site`` are required. If the ``row_id`` column is missing, generated IDs increase within each file.
    """
    sheet = read_sheet(spark, path).withColumnsRenamed(HEADER_ALIASES)
    require_columns(sheet, ["sku", "site"], f"The sheet {path}")
    row_id = (
        F.col("row_id")
        if "row_id" in sheet.columns
        else F.monotonically_increasing_id() + 1
    )
    note = F.col("note") if "note" in sheet.columns else F.lit(None)
    return sheet.select(
        row_id.cast("bigint").alias("row_id"),
        F.col("sku").cast("string"),
        F.col("site").cast("string"),
        note.cast("string").alias("note"),
    )


def load_audit_lines(tables: SourceTables, sheet: str | None = None) -> DataFrame:
    """Load audit lines, clean their SKUs, and add the country and freight forwarder. Blank SKUs are dropped.

    Reads the file at ``sheet`` if provided, otherwise the 'audit' planning sheet.
    """
    raw_lines = (
        read_audit_sheet(tables.spark, sheet) if sheet else tables.sheet("audit")
    )
    site = F.col("site")
    lines = raw_lines.select(
        "row_id",
        clean_sku("sku").alias("sku"),
        site,
        "note",
        label_or_default(site, SITE_COUNTRIES, site).alias("country"),
    )
    return map_code_to_label(
        lines.filter("sku != ''"),
        F.col("country"),
        tables.code_map("forwarder"),
        "forwarder",
    )


def read_sku_feeds(
    tables: SourceTables, lines: DataFrame, *feed_names: str
) -> DataFrame:
    """Read the given feeds from ``sku_feeds``. If the sheet is small, filter to its SKUs during the scan."""
    return prefilter_by_keys(tables.feed("sku_feeds", *feed_names), lines, "sku")


def with_findings(
    lines: DataFrame, tables: SourceTables, findings: Iterable[Finding]
) -> DataFrame:
    """Left-join each finding's lookup to the audit lines, appending columns in order. Unmatched lines get nulls."""
    lookups = [finding(tables, lines) for finding in findings]
    new_columns = [
        name
        for lookup_df, join_keys in lookups
        for name in lookup_df.columns
        if name not in join_keys
    ]
    return join_lookups(lines, lookups).select(*lines.columns, *new_columns)


def run_audit_step(
    spark: SparkSession,
    source: Source,
    sheet: str | None,
    line_columns: Iterable[str],
    *findings: Finding,
) -> DataFrame:
    """Run a subset of the audit, returning ``row_id``, ``sku``, ``line_columns`` and then the findings' columns."""
    tables = SourceTables.of(spark, source)
    return with_findings(
        load_audit_lines(tables, sheet).select("row_id", "sku", *line_columns),
        tables,
        findings,
    )


def audit_sheet_prepare(
    spark: SparkSession, source: Source, *, sheet: str | None = None
) -> DataFrame:
    """Clean the manually entered SKUs in an audit sheet, and add each line's country and freight forwarder."""
    return load_audit_lines(SourceTables.of(spark, source), sheet).drop("note")
