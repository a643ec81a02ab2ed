"""Parse the stock entries that the partner's system stores as a JSON string on each product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.numbers import to_whole_number
from quayside.functions.text import is_whole_json
from quayside.sources.tables import Source, SourceTables

# Maps each output count column to its JSON field.
COUNT_FIELDS = {
    "stock_count": "stockCount",
    "assigned_count": "assignedCount",
    "on_way_count": "onWayCount",
}


def product_stock_json(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each product's first warehouse stock entry, keeping those with at least one positive count.

    Rows with truncated or otherwise malformed JSON are dropped, even if the first entry is complete.
    """
    products = SourceTables.of(spark, source).read("products").filter("sku != ''")
    raw_json = F.col("product_stock_maps")
    entry_schema = ", ".join(
        f"{field} string" for field in ("stockId", *COUNT_FIELDS.values())
    )
    entry = F.from_json(F.from_json(raw_json, "array<string>")[0], entry_schema)
    parsed = products.select(
        "sku",
        F.when(raw_json.rlike(r"\A\s*\[\s*\{") & is_whole_json(raw_json), entry).alias(
            "entry"
        ),
    )
    first_entries = parsed.select(
        "sku",
        F.col("entry.stockId").alias("stock_id"),
        *(
            to_whole_number(F.col(f"entry.{field}")).alias(name)
            for name, field in COUNT_FIELDS.items()
        ),
    )
    # Filter after deduplicating so that each JSON string is parsed once, rather than again for every count column.
    return first_entries.dropDuplicates(["sku"]).filter(F.greatest(*COUNT_FIELDS) > 0)
