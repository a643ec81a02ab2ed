"""Builders for small source tables. Each row builder returns a complete, typical row with defaults that tests override."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quayside.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_WEEKS_TYPE = pa.struct([("w2024_52", pa.int32()), ("w2025_01", pa.int32())])


def arrow_schema(table: str) -> pa.Schema:
    fields = [
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, SCHEMAS[table].split(","))
    ]
    return pa.schema(
        [*fields, ("weeks", _WEEKS_TYPE)] if table == "code_maps" else fields
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each given table, and create any other missing source table with no rows."""
    for name in SCHEMAS:
        path = folder / f"{name}.parquet"
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            rows = tables.get(name, [])
            if name == "plan_sheets":
                rows = [
                    {"row_id": row_id, **row}
                    for row_id, row in enumerate(rows, start=1)
                ]
            schema = arrow_schema(name)
            assert all(set(row) <= set(schema.names) for row in rows)
            # Write to a temporary name and rename, so a running stream never reads a partial file.
            pq.write_table(pa.Table.from_pylist(rows, schema), path / "_new")
            (path / "_new").rename(path / f"{len(list(path.iterdir()))}.parquet")
    return str(folder)


def header(order_id: str, day: str = "2024-12-21", **changes) -> dict:
    """Build a valid order header with purchase, payment, ship and sync times at noon on ``day``."""
    noon = datetime.fromisoformat(f"{day} 12:00")
    return {
        "order_id": order_id,
        "unit": "main",
        "shard": "live",
        "platform_order_id": "1",
        "platform_code": "AMAZON",
        "account_id": 1,
        **dict.fromkeys(
            ("purchase_time", "payment_time", "ship_time", "sync_time"), noon
        ),
        "ship_country": "US",
        "ship_country_name": "United States",
        "warehouse_id": 1,
        "order_status": 60,
        "order_type": 1,
        "payment_status": 1,
        **dict.fromkeys(
            ("refund_status", "is_abnormal", "is_intercept", "is_ship_process"), 0
        ),
        "platform_status": "Shipped",
        "total_price": 10.0,
        **changes,
    }


def detail(detail_id: int, order_id: str, **changes) -> dict:
    defaults = {
        "platform_code": "AMAZON",
        "seller_sku": "L",
        "asinval": "B1",
        "quantity": 1,
        "total_price": "10",
    }
    return {"id": detail_id, "order_id": order_id, **defaults, **changes}


def stock_line(detail_id: int, order_id: str, **changes) -> dict:
    defaults = {"sku": "S", "quantity": 1, "sales_status": "on sale"}
    return {"order_detail_id": detail_id, "order_id": order_id, **defaults, **changes}


def profit(order_id: str, **changes) -> dict:
    """Build a profit row for an unsettled order."""
    estimates = {
        "total_price": "10",
        "profit_new1": "3",
        "profit": "3",
        "profit_rate": "0.3",
    }
    actuals = dict.fromkeys(
        ("true_shipping_fee", "true_profit_new1", "true_profit_rate_new1"), "0"
    )
    return {"order_id": order_id, **estimates, **actuals, "is_oversea": 1, **changes}


def warehouse(warehouse_id: int, **changes) -> dict:
    """Build a row for an enabled physical warehouse that every business unit classifies as overseas."""
    return {
        "id": warehouse_id,
        "name": f"W{warehouse_id}",
        "code": f"WH{warehouse_id}",
        "type": "overseas",
        "real_warehouse_id": warehouse_id,
        "country": "US",
        "enabled": 1,
        "partner_type": 2,
        **changes,
    }


def code_maps(**maps: dict[str, str | None]) -> list[dict]:
    return [
        {"map_name": name, "code": code, "label": label}
        for name in maps
        for code, label in maps[name].items()
    ]


def make_order_tables(
    *headers: dict, first_detail_id: int = 1
) -> dict[str, list[dict]]:
    """Build the four order tables with one line item per header. A header may also set its line's sku and quantity."""
    tables = {
        "order_header": [],
        "order_detail": [],
        "order_sku": [],
        "order_profit": [],
    }
    for detail_id, row in enumerate(map(dict, headers), start=first_detail_id):
        line_overrides = {
            name: row.pop(name) for name in ("sku", "quantity") if name in row
        }
        tables["order_header"].append(row)
        tables["order_detail"].append(detail(detail_id, row["order_id"]))
        tables["order_sku"].append(
            stock_line(detail_id, row["order_id"], **line_overrides)
        )
        tables["order_profit"].append(profit(row["order_id"]))
    return tables


def make_edge_case_orders(day: str) -> dict[str, list[dict]]:
    """Build the four order tables with synthetic duplicates, missing rows, and null or mismatched join keys in every unit."""
    tables = {
        "order_header": [],
        "order_detail": [],
        "order_sku": [],
        "order_profit": [],
    }
    for base_id, unit in ((10, "main"), (20, "partner"), (30, "reseller")):
        duplicate_id, mismatched_id, incomplete_id, no_lines_id = (
            f"{unit} {name}" for name in ("twice", "crossed", "bare", "empty")
        )
        order_ids = (
            duplicate_id,
            duplicate_id,
            mismatched_id,
            incomplete_id,
            no_lines_id,
            "in all units",
            "",
            None,
        )
        tables["order_header"] += [
            header(order_id, day, unit=unit) for order_id in order_ids
        ]
        tables["order_profit"] += [
            profit(order_id) for order_id in order_ids if order_id != incomplete_id
        ]
        shared_keys = [
            (base_id, duplicate_id),
            (base_id, duplicate_id),
            (base_id + 1, "in all units"),
            (base_id + 2, ""),
            (base_id + 3, None),
        ]
        shared_keys += [(None, incomplete_id), (99, mismatched_id)]
        tables["order_detail"] += [
            detail(*ids)
            for ids in (
                *shared_keys,
                (base_id + 4, mismatched_id),
                (base_id + 5, incomplete_id),
            )
        ]
        tables["order_sku"] += [
            stock_line(*ids)
            for ids in (*shared_keys, (base_id + 4, "zz another order"))
        ]
        tables["order_sku"] += [
            stock_line(base_id + 4, None, quantity=5),
            stock_line(base_id, duplicate_id, sku=None),
        ]
    return tables
