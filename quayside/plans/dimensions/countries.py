"""Map destination codes to countries and sales planning regions."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.labels import label_or_default
from quayside.operators.joins import map_code_to_label
from quayside.sources.tables import SourceTables

# Some platforms send a depot name instead of a country code.
DEPOT_COUNTRIES = {"EAST": "US", "SYD": "AU"}


def destination_code(aliases: Mapping[str, str] = DEPOT_COUNTRIES) -> Column:
    """Uppercase ``ship_country`` and replace exact matches in ``aliases`` with their country code."""
    code = F.upper("ship_country")
    return label_or_default(code, aliases, code)


def with_region(
    df: DataFrame,
    tables: SourceTables,
    code: Column,
    rollup_exclusions: Collection[str] = (),
) -> DataFrame:
    """Add a ``country`` column holding the region for ``code``, falling back to the country if it has no region.

    Countries in ``rollup_exclusions`` keep their own name. Rows with an unknown code are dropped.
    """
    labelled = map_code_to_label(
        df, code, tables.code_map("country"), "country"
    ).filter("country IS NOT NULL")
    regions = tables.code_map("region").filter(~F.col("code").isin(*rollup_exclusions))
    return map_code_to_label(
        labelled, F.col("country"), regions, "country", default=F.col("country")
    )
