"""Schema-agnostic column operators. None of them triggers a shuffle."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from quayside.functions.dates import day_text
from quayside.functions.numbers import to_number

_TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)


def quoted(name: str) -> str:
    """Quote an identifier with backticks so Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(df: DataFrame, columns: Iterable[str], input_name: str) -> None:
    """Raise a ``ValueError`` listing any required ``columns`` that are missing from ``df``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(
            f"{input_name} lacks the columns {missing}; it has {df.columns}"
        )


def clean_column_names(df: DataFrame) -> DataFrame:
    """Sanitize column names, replacing each character other than a Unicode letter, digit or underscore with ``_``."""
    names = [re.sub(r"\W", "_", name) for name in df.columns]
    duplicates = [
        name
        for name, count in Counter(name.lower() for name in names).items()
        if count > 1
    ]
    if duplicates:
        raise ValueError(f"Several columns would be named {duplicates}")
    return df.toDF(*names)


def dates_to_text(df: DataFrame) -> DataFrame:
    """Format all date and timestamp columns as ``YYYY-MM-DD`` strings so spreadsheets do not reformat them."""
    temporal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, _TEMPORAL_TYPES)
    ]
    return df.withColumns({name: day_text(quoted(name)) for name in temporal_columns})


def drop_rows_with_nulls(
    df: DataFrame, subset: Iterable[str] | None = None
) -> DataFrame:
    """Drop rows with a null in any ``subset`` column (default: all). Unlike ``dropna``, the filter is pushed down."""
    return df.filter(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in subset or df.columns)
    )


def blank(data_type: DataType) -> str:
    """Return the SQL default that marks an unmatched row in the order datasets: ``''``, 0 or 1970-01-01."""
    if isinstance(data_type, StringType):
        return "''"
    value = "'1970-01-01'" if isinstance(data_type, _TEMPORAL_TYPES) else "0"
    return f"CAST({value} AS {data_type.simpleString()})"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema`` by name.

    Missing columns are filled with null. Non-numeric strings cast to a numeric type also become null.
    """
    casts = {}
    for field in df.schema:
        if field.name in schema.names and field.dataType != (
            target_type := schema[field.name].dataType
        ):
            needs_parsing = isinstance(field.dataType, StringType) and isinstance(
                target_type, FractionalType
            )
            value = F.col(quoted(field.name))
            casts[field.name] = (to_number(value) if needs_parsing else value).try_cast(
                target_type
            )
    return df.withColumns(casts).to(schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
