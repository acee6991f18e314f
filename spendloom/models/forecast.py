"""Forecast monthly spend per category."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.amounts import sum_amounts, ratio, sum_doubles
from spendloom.functions.dates import month_number
from spendloom.functions.dimensions import fill_missing_dimensions
from spendloom.plans.inputs import read_valid_invoice_lines
from spendloom.sources.readers import Sources
from spendloom.sources.workspace import materialize

FIRST_FORECAST_MONTH = date(2023, 7, 1)
HALF_LIFE_MONTHS = 36


def recency_weights(num_months: int) -> np.ndarray:
    """Return exponential decay weights for the last ``num_months`` months, oldest first."""
    return 0.5 ** (np.arange(num_months)[::-1] / HALF_LIFE_MONTHS)


def forecast_market_spend(history: np.ndarray, horizon: int) -> np.ndarray:
    """Fit an exponential trend with multiplicative monthly seasonality to ``history``, and forecast ``horizon`` months.

    The fit starts at the first month with positive spend. Unobserved calendar months get the average seasonal factor.
    """
    spend = np.maximum(history, 0)[np.argmax(history > 0) :]
    months, weights = np.arange(-len(spend), 0), recency_weights(len(spend))
    rate = _estimate_monthly_growth(
        spend[12:] * weights[12:], spend[:-12] * weights[12:]
    )

    # Detrend each month to the current level. The steeper the trend, the faster the weights of older months decay.
    levels, weights = spend * weights * np.exp(
        (abs(rate) - rate) * months
    ), weights * np.exp(abs(rate) * months)
    season_levels, season_weights = (
        np.bincount(months % 12, values, 12) for values in (levels, weights)
    )
    average = np.full(12, levels.sum() / weights.sum())
    seasonal_factors = np.divide(
        season_levels, season_weights, out=average, where=season_weights > 0
    )
    return seasonal_factors[np.arange(horizon) % 12] * np.exp(rate * np.arange(horizon))


def _estimate_monthly_growth(current: np.ndarray, prior_year: np.ndarray) -> float:
    """Estimate monthly log growth, damped by squared cosine similarity to the prior year to discount sudden jumps."""
    if not current @ prior_year:
        return 0.0
    similarity = (
        current @ prior_year / np.linalg.norm(current) / np.linalg.norm(prior_year)
    ) ** 2
    return similarity * np.log(current.sum() / prior_year.sum()) / 12


def category_spend_forecast(
    spark: SparkSession,
    sources: Sources,
    first_month: date = FIRST_FORECAST_MONTH,
    horizon: int = 6,
) -> DataFrame:
    """Forecast each category's spend from ``first_month`` on, alongside actuals and the trailing 12-month average.

    Individual categories are too noisy to estimate their own seasonality, so the market-wide forecast is scaled to
    each category's level. It is fitted to monthly totals over the full history, with recent months weighted higher.
    """
    first_month = F.lit(first_month.replace(day=1))
    offset, spend = F.col("offset"), F.col("spend")
    monthly = materialize(
        read_valid_invoice_lines(spark, sources)
        .withColumn("offset", month_number("invoice_date") - month_number(first_month))
        .filter(offset < horizon)
        .groupBy(*fill_missing_dimensions("category"), "offset")
        .agg(F.sum("amount").alias("spend"))
    )
    totals = dict(
        monthly.filter(offset < 0).groupBy("offset").agg(sum_amounts(spend)).collect()
    )
    history = np.array(
        [
            max(totals.get(month, 0.0), 0.0)
            for month in range(min(totals, default=-1), 0)
        ]
    )
    market_forecast = forecast_market_spend(history, horizon)

    weighted_spend = sum_doubles(
        spend * F.pow(0.5, (-1 - offset) / HALF_LIFE_MONTHS), offset < 0
    )
    category_share = F.zeroifnull(
        ratio(weighted_spend, F.lit(float(history @ recency_weights(len(history)))))
    )
    months = [
        F.struct(
            F.add_months(first_month, step).alias("spend_month"),
            sum_amounts(spend, offset == step).alias("actual_spend"),
            (sum_amounts(spend, offset.between(-12, -1)) / 12).alias("baseline_spend"),
            (category_share * float(market_forecast[step])).alias("forecast_spend"),
        )
        for step in range(horizon)
    ]
    categories = monthly.groupBy("category").agg(
        F.min(offset).alias("offset"), F.array(*months).alias("months")
    )
    return categories.filter(offset < 0).select("category", F.inline("months"))
