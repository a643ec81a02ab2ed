"""Build a fuzzed copy of the source tables with extra nulls, edge-case values, duplicates and skewed keys.

All edge-case values here are synthetic test data.
"""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quayside.sources.schemas import SCHEMAS

# Source system guarantees: columns that are never null, and tables that never contain duplicate rows.
NON_NULL_COLUMNS = {
    "order_header": {"order_id", "shard", "sync_time", "unit"},
    "order_detail": {"id", "order_id"},
    "order_sku": {"order_detail_id", "order_id"},
    "order_profit": {"order_id"},
    "listing_feeds": {"feed"},
    "products": {"sku"},
    "sku_feeds": {"feed", "sku"},
    "stock_levels": {"feed", "sku"},
    "plan_sheets": {"row_id", "sheet"},
    "warehouses": {"id"},
    "account_group": {"account_id"},
    "code_maps": {"map_name", "code"},
    "order_revisions": {"revision_id", "order_id", "shard", "sync_time", "unit"},
}
TABLES_WITHOUT_DUPLICATES = {"plan_sheets", "warehouses", "account_group", "code_maps"}

# To simulate skew, each of these columns is set to a single hot key in a fraction of the rows.
SKEWED_COLUMNS = {
    "order_detail": "order_id",
    "order_sku": "order_id",
    "sku_feeds": "sku",
    "stock_levels": "sku",
}

EDGE_CASE_TEXTS = (
    "",
    " ",
    "0",
    "-0",
    " 0.5 ",
    "1e-5",
    "+.5",
    "5.",
    "NaN",
    "1e999",
    "1d",
    "无",
    'a,"b"\n\\',
    "\t(x\ny",
    "É",
)
EDGE_CASE_VALUES = {
    pa.string(): EDGE_CASE_TEXTS,
    pa.int32(): (0, -1, 1),
    pa.int64(): (0, -1, 323),
    pa.float64(): (0.0, -0.0, -2.5),
}


def write_fuzzed_copy(source: str, target: Path, seed: int, rate: float = 0.01) -> str:
    """Copy the tables, setting nullable cells to null, an edge case or another row's value, each with probability ``rate``."""
    rng = random.Random(seed)
    for name in SCHEMAS:
        table = pq.read_table(f"{source}/{name}.parquet")
        # Duplicates must stay exact copies, so deduplicate before mutating cells and add duplicates back afterwards.
        rows = list({repr(row): row for row in table.to_pylist()}.values())
        nullable_fields = [
            field for field in table.schema if field.name not in NON_NULL_COLUMNS[name]
        ]
        for row in rows:
            for field in nullable_fields:
                if rng.random() < 3 * rate:
                    edge_case_value = rng.choice(
                        EDGE_CASE_VALUES.get(field.type, [None])
                    )
                    row[field.name] = rng.choice(
                        [None, edge_case_value, rng.choice(rows)[field.name]]
                    )
        if column := SKEWED_COLUMNS.get(name):
            hot_key = rows[-len(rows) // 10][column]
            for row in rng.sample(rows, len(rows) // 5):
                row[column] = hot_key
        if name not in TABLES_WITHOUT_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10) + [rows[-len(rows) // 8]] * 20
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )
    return str(target)
