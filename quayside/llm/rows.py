"""Pass a caller's columns through an operator without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack_columns(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct and add ``extra_columns`` alongside it, so their names cannot collide."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def unpack_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_columns``, which replace any fields with the same name."""
    field_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in field_names), *extra_columns
    )
