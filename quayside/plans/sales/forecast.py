"""Forecast each SKU's demand for the next two weeks.

The model applies exponential smoothing to the last eight weeks of sales, then subtracts a fixed number of units. This
adjustment only matters for slow-moving SKUs, whose most likely demand is below the mean and often zero. The lookback
span, decay factor and adjustment are fitted across all SKUs by backtesting on past two-week periods. The parameter
grid includes a simple four-week moving average.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce
from itertools import product
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.folders import materialize
from quayside.functions.numbers import sum_or_zero
from quayside.periods import Day, parse_day
from quayside.plans.orders.parts import join_stock_lines
from quayside.plans.orders.rules import is_valid_sale
from quayside.sources.tables import Source, SourceTables

HORIZON_WEEKS = 2
SMOOTHED_WEEKS = 8
RECENT_WEEKS = 4

# Backtest cutoffs, in weeks before the forecast date.
BACKTEST_OFFSETS = (2, 3)
HISTORY_WEEKS = SMOOTHED_WEEKS + max(BACKTEST_OFFSETS)

# Parameter grid: each week's weight relative to the next, units subtracted from the forecast, and lookback in weeks.
DECAY_FACTORS = (1.0, 0.9, 0.8, 0.6)
PEAK_TRIM_FACTORS = (0.0, 0.25, 0.5, 0.75, 1.0, 1.5)
SPANS = (RECENT_WEEKS, SMOOTHED_WEEKS)


class SmoothingParams(NamedTuple):
    """Fitted exponential smoothing parameters."""

    decay: float = DECAY_FACTORS[0]
    cut: float = PEAK_TRIM_FACTORS[0]
    span: int = SPANS[0]


def aggregate_weekly_sales(tables: SourceTables, as_of: date) -> DataFrame:
    """Return weekly units (latest first) and subsequent ``actual_units`` for each SKU sold before ``as_of``.

    ``peaks`` holds each week's largest order line quantity, and ``oldest`` is the age in weeks of the SKU's first sale.
    """
    is_before_horizon_end = F.col("payment_time") < as_of + timedelta(
        weeks=HORIZON_WEEKS
    )
    age_weeks = F.floor((F.datediff(F.lit(as_of), F.to_date("payment_time")) - 1) / 7)
    orders = (
        tables.read("order_header")
        .filter(is_valid_sale() & is_before_horizon_end)
        .select("order_id", age_weeks.alias("age"))
    )
    lines = join_stock_lines(
        orders, tables.read("order_sku").filter("quantity > 0 AND sku != ''")
    )

    def sum_units(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("quantity")))

    history = lines.groupBy("sku").agg(
        F.array(
            [sum_units(F.col("age") == week) for week in range(HISTORY_WEEKS)]
        ).alias("weeks"),
        F.array(
            [
                F.expr(f"max(IF(age = {week}, quantity, 0))")
                for week in range(HISTORY_WEEKS)
            ]
        ).alias("peaks"),
        sum_units(F.col("age") < 0).alias("actual_units"),
        F.max("age").alias("oldest"),
    )
    return history.filter("oldest >= 0")


def _get_week_columns(offset: int, num_weeks: int) -> list[Column]:
    return [F.col("weeks")[week] for week in range(offset, offset + num_weeks)]


def _build_forecast_expr(
    offset: int, decay: Column, adjustment: Column, span: Column
) -> Column:
    """Build the forecast expression as of ``offset`` weeks ago.

    Bulk orders are outliers, so the highest week is clipped towards the second highest, by at most its largest order
    line. Weeks before a SKU's first sale are excluded unless they fall within the last ``RECENT_WEEKS`` weeks.
    """
    second_highest = F.sort_array(
        F.slice("weeks", offset + 1, SMOOTHED_WEEKS), asc=False
    )[1]
    effective_span = F.least(
        span, F.greatest(F.col("oldest") - offset + 1, F.lit(RECENT_WEEKS))
    )
    weighted_sum = F.lit(0.0)
    total_weight = F.lit(0.0)
    for lag in reversed(range(SMOOTHED_WEEKS)):
        units = F.col("weeks")[offset + lag]
        in_span = (effective_span > lag).cast("int")
        clipped_units = F.least(
            units, F.greatest(second_highest, units - F.col("peaks")[offset + lag])
        )
        weighted_sum = weighted_sum * decay + in_span * clipped_units
        total_weight = total_weight * decay + in_span
    return F.greatest(
        HORIZON_WEEKS * weighted_sum / total_weight - adjustment, F.lit(0.0)
    )


def fit_smoothing_params(history: DataFrame) -> SmoothingParams:
    """Grid search for the parameters with the lowest backtest error, scoring all candidates in one pass over the SKUs.

    Errors are scaled by each SKU's expected variability so that high-volume SKUs do not dominate. They are summed as
    decimals to make the result independent of row order.
    """
    grid = product(DECAY_FACTORS, PEAK_TRIM_FACTORS, SPANS)
    candidates = [
        F.struct(
            *(
                F.lit(value).alias(name)
                for name, value in zip(SmoothingParams._fields, params)
            )
        )
        for params in grid
    ]
    errors = []
    for offset in BACKTEST_OFFSETS:
        actual_units = reduce(
            add, _get_week_columns(offset - HORIZON_WEEKS, HORIZON_WEEKS)
        )
        scale = F.sqrt(1 + reduce(add, _get_week_columns(offset, SMOOTHED_WEEKS)))
        errors.append(
            F.abs(
                _build_forecast_expr(offset, *map(F.col, SmoothingParams._fields))
                - actual_units
            )
            / scale
        )
    best = (
        history.select("*", F.inline(F.array(candidates)))
        .groupBy(*SmoothingParams._fields)
        .agg(F.sum(reduce(add, errors).cast("decimal(24, 4)")).alias("miss"))
        .orderBy("miss", F.desc("decay"), "cut", "span")
        .first()
    )
    return (
        SmoothingParams(best.decay, best.cut, best.span) if best else SmoothingParams()
    )


def sku_demand_forecast(
    spark: SparkSession, source: Source, *, as_of: Day = "2025-01-01"
) -> DataFrame:
    """Forecast each SKU's units for the two weeks from ``as_of``, alongside actuals and the prior four weeks' units.

    Sales on or after ``as_of`` are excluded from the forecast to prevent data leakage.
    """
    history = materialize(
        aggregate_weekly_sales(SourceTables.of(spark, source), parse_day(as_of))
    )
    params = fit_smoothing_params(history)
    return history.select(
        "sku",
        reduce(add, _get_week_columns(0, RECENT_WEEKS)).alias("recent_units"),
        "actual_units",
        _build_forecast_expr(0, *map(F.lit, params)).alias("forecast_units"),
    )
