"""Customs registration status by SKU, destination country and freight forwarder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.dates import descending_timestamp_key
from quayside.functions.labels import label_or_code
from quayside.operators.columns import drop_rows_with_nulls
from quayside.operators.grouping import first_per_key
from quayside.operators.joins import Lookup, map_code_to_label
from quayside.plans.audit.sheet import run_audit_step, read_sku_feeds
from quayside.sources.tables import Source, SourceTables

KEYS = ["sku", "country", "forwarder"]

# Labels for reg_status codes. Unsubmitted entries carry no information about the registration.
REGISTRATION_STATES = {"1": "注册成功", "2": "注册失败", "3": "待注册", "4": "注册中"}
NOT_SUBMITTED = "0"
FAILED = "2"


def get_submitted_entries(log: DataFrame, tables: SourceTables) -> DataFrame:
    """Return submitted log entries with ``country`` and ``forwarder`` labels. Unmapped codes are kept unchanged."""
    entries = drop_rows_with_nulls(
        log.filter(F.col("reg_status") != NOT_SUBMITTED), ["country_code", "company"]
    )
    country = F.col("country_code")
    company = F.col("company")
    entries = map_code_to_label(
        entries, country, tables.code_map("customs_country"), "country", default=country
    )
    return map_code_to_label(
        entries, company, tables.code_map("company"), "forwarder", default=company
    )


def get_latest_entries(entries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` and ``reg_time`` of the latest entry per SKU, country and forwarder; ``columns`` break ties."""
    return first_per_key(
        entries.select(*KEYS, *columns, "reg_time"),
        KEYS,
        [descending_timestamp_key("reg_time"), *columns],
    )


def registrations(tables: SourceTables, lines: DataFrame) -> Lookup:
    """Build a lookup of the latest registrations, including the reason for any failure.

    The reason is the first non-empty value of ``remarks``, ``return_reason`` and ``message``. A null does not count as
    empty: it means the value was lost and the later fields may be stale, so the result falls back to the status label.
    """
    entries = get_submitted_entries(
        read_sku_feeds(tables, lines, "registration"), tables
    )
    latest = get_latest_entries(
        entries, ["reg_status", "message", "remarks", "return_reason"]
    )
    state = label_or_code(F.col("reg_status"), REGISTRATION_STATES)
    result = (
        F.when(F.col("reg_status") != FAILED, state)
        .when(F.expr("remarks != ''"), F.col("remarks"))
        .when(F.expr("remarks = '' AND return_reason != ''"), F.col("return_reason"))
        .when(F.expr("remarks = '' AND return_reason = ''"), F.col("message"))
        .otherwise(state)
    )
    message = F.col("message").alias("reg_message")
    return Lookup(
        latest.select(
            *KEYS,
            message,
            state.alias("reg_state"),
            result.alias("reg_result"),
            "reg_time",
        ),
        KEYS,
    )


def customs_registration_status(
    spark: SparkSession, source: Source, *, sheet: str | None = None
) -> DataFrame:
    """Enrich each audit line with its latest customs registration and any failure reason."""
    return run_audit_step(spark, source, sheet, ["country", "forwarder"], registrations)
