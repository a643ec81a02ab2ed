"""Compliance checks for infringements and sales bans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.labels import label_or_default
from quayside.operators.grouping import concat_distinct
from quayside.operators.joins import Lookup, map_code_to_label
from quayside.plans.audit.logistics import area_attributes, with_area_flags
from quayside.plans.audit.sheet import run_audit_step, read_sku_feeds
from quayside.sources.tables import Source, SourceTables

# Risk grades that prohibit a sale, mapped to the digit shown in reports.
SERIOUS_GRADES = {"III": "3", "IV": "4", "V": "5"}

# Special country values for infringements that are worldwide or have no known country.
WORLDWIDE_LABEL = "全球"
UNKNOWN_COUNTRY = "未知国家"

WORLDWIDE_FLAG = "全球侵权"


def _is_serious() -> Column:
    return (F.col("is_del") == 0) & F.col("risk_grade_type").isin(*SERIOUS_GRADES)


def _is_ban() -> Column:
    return (
        (F.col("feed") == "platform_grade")
        & _is_serious()
        & (F.lower("platform_code") == "all")
    )


def _ban_info() -> Column:
    bans = concat_distinct(
        F.when(_is_ban(), F.concat_ws(":", "platform_code", "risk_grade_type")), " "
    )
    return F.when(bans != "", bans).alias("ban_info")


def get_serious_infringements(grades: DataFrame, tables: SourceTables) -> DataFrame:
    """Return the ``sku``, ``country``, ``grade`` and ``reason`` of infringements that prohibit a sale."""
    countries = tables.code_map("risk_country")
    labelled = map_code_to_label(
        grades.filter(_is_serious()),
        F.col("country_code"),
        countries,
        "country",
        F.lit(UNKNOWN_COUNTRY),
    )
    grade = label_or_default(F.col("risk_grade_type"), SERIOUS_GRADES)
    return labelled.select(
        "sku",
        "country",
        grade.alias("grade"),
        F.coalesce("infringement", F.lit("")).alias("reason"),
    )


def filter_all_platform_bans(grades: DataFrame) -> DataFrame:
    """Filter a platform grade feed to the rows that ban a SKU on all sales platforms."""
    return grades.filter(_is_ban())


def infringements(tables: SourceTables, lines: DataFrame) -> Lookup:
    """Aggregate distinct infringements per SKU and country into grade and reason strings, in matching order.

    Rows are deduplicated before ``collect_list``, so each group holds only the values that appear in its output.
    """
    findings = get_serious_infringements(
        read_sku_feeds(tables, lines, "country_grade"), tables
    ).distinct()
    sorted_findings = F.sort_array(F.collect_list(F.struct("grade", "reason"))).alias(
        "findings"
    )
    summaries = (
        findings.groupBy("sku", "country")
        .agg(sorted_findings)
        .selectExpr(
            "sku",
            "country",
            "array_join(transform(findings, finding -> concat(country, ':', finding.grade)), ' ') AS infringement_info",
            "array_join(findings.reason, ' ') AS infringement_reasons",
        )
    )
    return Lookup(summaries, ["sku", "country"])


def worldwide_infringements(tables: SourceTables, lines: DataFrame) -> Lookup:
    """Build a lookup that flags SKUs with a serious worldwide infringement."""
    findings = get_serious_infringements(
        read_sku_feeds(tables, lines, "country_grade"), tables
    )
    flagged_skus = (
        findings.filter(F.col("country") == WORLDWIDE_LABEL).select("sku").distinct()
    )
    return Lookup(
        flagged_skus.withColumn("global_infringement", F.lit(WORLDWIDE_FLAG)), ["sku"]
    )


def platform_bans(tables: SourceTables, lines: DataFrame) -> Lookup:
    """Build a lookup of all-platform bans, concatenated into one string per SKU."""
    bans = filter_all_platform_bans(read_sku_feeds(tables, lines, "platform_grade"))
    return Lookup(bans.groupBy("sku").agg(_ban_info()), ["sku"])


def sku_wide_findings(tables: SourceTables, lines: DataFrame) -> Lookup:
    """Aggregate each SKU's permitted areas, worldwide infringement flag and bans in a single scan and shuffle."""
    feeds = read_sku_feeds(
        tables, lines, "attribute", "country_grade", "platform_grade"
    ).filter("is_del = 0")
    labelled = map_code_to_label(
        with_area_flags(feeds, tables),
        F.col("country_code"),
        tables.code_map("risk_country"),
        "country",
    )
    is_worldwide = (
        (F.col("feed") == "country_grade")
        & _is_serious()
        & (F.col("country") == WORLDWIDE_LABEL)
    )
    worldwide_flag = F.when(F.bool_or(is_worldwide), WORLDWIDE_FLAG).alias(
        "global_infringement"
    )
    findings = labelled.filter(F.col("marks_area") | is_worldwide | _is_ban())
    return Lookup(
        findings.groupBy("sku").agg(area_attributes(), worldwide_flag, _ban_info()),
        ["sku"],
    )


def country_infringement(
    spark: SparkSession, source: Source, *, sheet: str | None = None
) -> DataFrame:
    """Enrich audit lines with serious infringements by SKU and country, and flag worldwide infringements."""
    return run_audit_step(
        spark, source, sheet, ["country"], infringements, worldwide_infringements
    )


def platform_ban(
    spark: SparkSession, source: Source, *, sheet: str | None = None
) -> DataFrame:
    """Enrich each audit line with the all-platform sales bans for its SKU."""
    return run_audit_step(spark, source, sheet, [], platform_bans)
