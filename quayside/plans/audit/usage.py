"""Usage counts for entries in the manually maintained code maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.columns import union_all
from quayside.plans.audit.sheet import load_audit_lines
from quayside.sources.tables import Source, SourceTables


def code_map_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the source rows matching each entry in the country, site and forwarder maps, to validate map edits.

    The maps are matched to order headers by destination, logistics reviews by station, and audit lines by country.
    """
    tables = SourceTables.of(spark, source)
    codes_by_map = {
        "country": tables.read("order_header").select(F.upper("ship_country")),
        "site": tables.feed("sku_feeds", "logistics").select("station_code"),
        "forwarder": load_audit_lines(tables).select("country"),
    }
    return union_all(
        tables.code_map(map_name)
        .join(codes.toDF("code").groupBy("code").count(), "code", "left")
        .select(
            F.lit(map_name).alias("map_name"),
            "code",
            "label",
            F.zeroifnull("count").alias("labelled_rows"),
        )
        for map_name, codes in codes_by_map.items()
    )
