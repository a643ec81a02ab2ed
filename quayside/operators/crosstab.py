"""Look up values in a wide table by row key and column name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import join_dimension


def crosstab_lookup(
    df: DataFrame,
    crosstab: DataFrame,
    row_key: Column,
    column_key: Column,
    output_col: str,
    default: object,
) -> DataFrame:
    """Set ``output_col`` to the ``crosstab`` cell at row ``row_key`` and the column named by ``column_key``.

    The first column of ``crosstab`` holds the row keys. ``default`` is used only when the row or column does not
    exist; a null cell stays null.
    """
    keyed = crosstab.withColumnRenamed(crosstab.columns[0], "_row")
    cells = keyed.unpivot("_row", None, "_heading", "_cell").withColumn(
        "_exists", F.lit(True)
    )
    joined = join_dimension(
        df.withColumns({"_row": row_key, "_heading": column_key}),
        cells,
        ["_row", "_heading"],
    )
    return joined.withColumn(
        output_col, F.when(F.col("_exists"), F.col("_cell")).otherwise(default)
    ).drop(*cells.columns)
