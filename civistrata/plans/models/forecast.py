"""Twelve-month forecast of request counts per complaint type."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from civistrata.functions.times import to_month_index
from civistrata.plans.layers.gold import compute_gold
from civistrata.plans.models.holdout import HOLDOUT_YEAR
from civistrata.session import checkpoint_to_shared_dir

# Half-life of the exponential decay that downweights older months.
HALF_LIFE_MONTHS = 18
# Prior standard deviations, on the log scale, for a complaint type's annual growth and its annual and semiannual
# seasonality. They shrink the forecast towards a constant when the history is short or sparse.
GROWTH_PRIOR = 0.15
SEASONALITY_PRIORS = (0.3, 0.08)
# A month with at least this fraction of a typical month's requests is treated as complete.
FULL_MONTH_SHARE = 0.25
# Prevents the exponential, and sums over it, from overflowing a double.
MAX_LOG_COUNT = 300


def _month_weights(history: DataFrame) -> pd.Series:
    """Return one sample weight per observed calendar month, indexed by its offset from the start of the forecast.

    Months with very few requests citywide are downweighted, as they indicate missing data rather than low demand.
    """
    totals = pd.Series(
        dict(history.groupBy("offset").sum("count").collect()), dtype=float
    ).sort_index()
    typical = (totals**2).sum() / max(totals.sum(), 1)
    return np.minimum(totals / (FULL_MONTH_SHARE * typical), 1) * 2.0 ** (
        totals.index.to_numpy() / HALF_LIFE_MONTHS
    )


def forecast_counts(gold: DataFrame, year: int = HOLDOUT_YEAR) -> DataFrame:
    """Return the monthly ``forecast`` and actual ``count`` in ``year`` for each complaint type seen before that year.

    Fits one Poisson regression per type, with a trend and Fourier seasonality terms. Each fit uses one data point per
    observed calendar month, zero-filled where the type had no requests, so an outlier date decades in the past cannot
    skew the trend.
    """
    gold = checkpoint_to_shared_dir(gold.where(col("year") <= year))
    offset = (to_month_index() - year * 12).alias("offset")
    training = gold.where(col("year") < year).select("complaint_type", offset, "count")
    month_weights = _month_weights(training)

    def fit_and_forecast(history: pd.DataFrame) -> pd.DataFrame:
        counts = (
            history.set_index("offset")["count"]
            .reindex(month_weights.index, fill_value=0)
            .to_numpy()
        )
        years = np.concatenate([month_weights.index, np.arange(12)]) / 12
        fourier_terms = [
            trig_fn(2 * np.pi * harmonic * years)
            for harmonic in (1, 2)
            for trig_fn in (np.sin, np.cos)
        ]
        x_train, x_pred = np.split(
            np.column_stack([np.ones_like(years), years, *fourier_terms]),
            [len(month_weights)],
        )
        weights = month_weights.to_numpy() + np.finfo(float).tiny
        penalty = np.diag(
            [1e-9, *np.array([GROWTH_PRIOR, *np.repeat(SEASONALITY_PRIORS, 2)]) ** -2.0]
        )

        def predict_mean(design_matrix: np.ndarray) -> np.ndarray:
            return np.exp(np.minimum(design_matrix @ coefficients, MAX_LOG_COUNT))

        coefficients = np.zeros(x_train.shape[1])
        coefficients[0] = np.log(np.average(counts, weights=weights) + 1e-9)
        for _ in range(100):
            mean = predict_mean(x_train)
            gradient = x_train.T @ (weights * (counts - mean)) - penalty @ coefficients
            step = np.linalg.solve(
                x_train.T * (weights * mean) @ x_train + penalty, gradient
            )
            coefficients += step / max(1.0, np.abs(step).max())
            if np.abs(step).max() < 1e-8:
                break
        complaint_type = history["complaint_type"].iloc[0]
        return pd.DataFrame(
            {
                "complaint_type": complaint_type,
                "month": range(1, 13),
                "forecast": predict_mean(x_pred),
            }
        )

    schema = "complaint_type string, month int, forecast double"
    forecasts = training.groupBy("complaint_type").applyInPandas(
        fit_and_forecast, schema
    )
    return (
        forecasts.join(
            gold.where(col("year") == year), ["complaint_type", "month"], "left"
        )
        .fillna(0, ["count"])
        .select("complaint_type", "month", "count", "forecast")
    )


def monthly_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast and actual monthly counts for 2024."""
    return forecast_counts(compute_gold(spark, data_dir, "complaint_type"))
