"""Seller accounts and the group names used for sales and traffic reporting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import chinese_characters, replace_all
from quayside.operators.joins import join_dimension
from quayside.sources.tables import Source, SourceTables

# Marketplace sites that share one pool of listings, and the region name they roll up to.
EUROPEAN_SITES = (
    "德国",
    "法国",
    "西班牙",
    "意大利",
    "波兰",
    "荷兰",
    "土耳其",
    "比利时",
    "瑞典",
)
EUROPE = "欧洲"


def group_name(account_name: Column | str) -> Column:
    """Lowercase an account name and remove 站 (site), so that accounts in the same group share one name."""
    return replace_all(F.lower(account_name), {"站": ""})


def roll_up_european_sites(name: Column | str) -> Column:
    """Replace each European site in a group name with ``EUROPE``."""
    return F.regexp_replace(name, "|".join(EUROPEAN_SITES), EUROPE)


def account_groups(tables: SourceTables) -> DataFrame:
    """Return each ``account_id`` with its normalised group name, ``account_name_eu``."""
    return tables.read("account_group").select(
        "account_id", group_name("account_name_eu").alias("account_name_eu")
    )


def with_account_group(
    df: DataFrame, tables: SourceTables, *, required: bool = False
) -> DataFrame:
    """Add ``account_name_eu``. Rows without a group name get null, or are dropped if ``required`` is true."""
    enriched = join_dimension(df, account_groups(tables), "account_id").select(
        *df.columns, "account_name_eu"
    )
    return enriched.filter("account_name_eu IS NOT NULL") if required else enriched


def account_dimension(spark: SparkSession, source: Source) -> DataFrame:
    """Normalise seller account names to their group name, and extract the site from that name."""
    return account_groups(SourceTables.of(spark, source)).withColumn(
        "site", chinese_characters("account_name_eu")
    )
