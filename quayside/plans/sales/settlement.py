"""Predict an order's settled profit rate from the rate estimated when it was placed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.folders import materialize
from quayside.functions.numbers import to_number
from quayside.operators.columns import drop_rows_with_nulls
from quayside.operators.joins import join_dimension
from quayside.plans.orders.rules import is_unsettled
from quayside.sources.tables import Source, SourceTables

# Rates outside this range are outliers caused by an incorrect price or cost, and would bias the least-squares fit.
PLAUSIBLE_RATE_RANGE = (-1, 1)


def get_orders_with_rates(tables: SourceTables, profits: DataFrame) -> DataFrame:
    """Return deduplicated orders with their rates and platform, keeping those with a plausible ``estimated_rate``."""
    rates = profits.groupBy("order_id").agg(
        F.min(to_number(F.col("profit_rate"))).alias("estimated_rate"),
        F.min(to_number(F.col("true_profit_rate_new1"))).alias("settled_rate"),
    )
    platforms = drop_rows_with_nulls(
        tables.read("order_header").select("order_id", "platform_code")
    ).distinct()
    return rates.filter(F.col("estimated_rate").between(*PLAUSIBLE_RATE_RANGE)).join(
        platforms, "order_id"
    )


def fit_linear_models(settled_orders: DataFrame) -> DataFrame:
    """Fit a least-squares regression of settled rate on estimated rate for each platform.

    The coefficients are null for platforms with fewer than two distinct estimates.
    """
    settled_rate = F.col("settled_rate")
    estimated_rate = F.col("estimated_rate")
    has_distinct_estimates = F.min(estimated_rate) < F.max(estimated_rate)
    return (
        settled_orders.filter(
            settled_rate.between(*PLAUSIBLE_RATE_RANGE) & (settled_rate != 0)
        )
        .groupBy("platform_code")
        .agg(
            F.count("*").alias("training_orders"),
            F.when(
                has_distinct_estimates, F.regr_slope(settled_rate, estimated_rate)
            ).alias("slope"),
            F.when(
                has_distinct_estimates, F.regr_intercept(settled_rate, estimated_rate)
            ).alias("intercept"),
        )
    )


def settled_profit_model(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a linear model per platform on settled orders, and predict the final profit rate of unsettled orders.

    Platforms with insufficient training data fall back to the estimated rate.
    """
    tables = SourceTables.of(spark, source)
    profits = tables.read("order_profit")
    # Materialize the models so Spark knows their size and can broadcast them: the join is skewed toward one platform.
    models = materialize(
        fit_linear_models(
            get_orders_with_rates(tables, profits.filter(~is_unsettled()))
        )
    )
    unsettled_orders = join_dimension(
        get_orders_with_rates(tables, profits.filter(is_unsettled())),
        models,
        "platform_code",
    )
    return unsettled_orders.fillna(
        {"training_orders": 0, "slope": 1.0, "intercept": 0.0}
    ).selectExpr(
        "order_id",
        "platform_code",
        "estimated_rate",
        "training_orders",
        "slope",
        "intercept",
        "intercept + slope * estimated_rate AS predicted_rate",
    )
