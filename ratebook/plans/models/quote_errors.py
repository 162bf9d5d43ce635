"""Estimate the probability that a vendor row is an error.

The model uses two signals: a USD rate that deviates from the currency's neighbouring quotes, and
direct and inverse rates whose product is not 1. Each is scored as a likelihood ratio between a
heavy-tailed error distribution and normal behaviour, using parameters estimated from the rates:

* the daily market return common to all currencies,
* each currency's market exposure (beta) and idiosyncratic volatility,
* the vendor's rounding precision and error rate.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratebook.functions.numeric import array_median
from ratebook.operators.joins import skew_aware_join
from ratebook.operators.quotes import (
    currency_date_window,
    get_daily_quotes,
    with_log_returns,
)
from ratebook.schemas import RATE_KEY
from ratebook.sources import scratch

# Quotes on each side used to estimate the expected rate; their median tolerates one outlier.
_NEIGHBOURS = 3
# Minimum number of currencies with a nonzero return needed to estimate a day's market return.
_MIN_PEERS = 5
# Larger log returns may themselves be errors, so they are excluded from parameter estimation.
_MAX_ORDINARY_MOVE = 0.2
# Prior daily volatility for a currency without history, weighted as one observed return.
_PRIOR_MOVE_SIZE = 0.01
# Scale of the error distribution, in log space.
_ERROR_SCALE = 0.5
# Lower bound on the estimated rounding error between the direct and inverse rates.
_MIN_ROUNDING_ERROR = 1e-6
# Rows above this likelihood ratio count as errors when estimating the error rate.
_STRONG_LIKELIHOOD_RATIO = 1000
# 90th percentile of the absolute value of a standard normal variable.
_NORMAL_P90 = 1.645


def score_rows(rates: DataFrame) -> DataFrame:
    """Add `expected_rate`, an `error_score` from 0 to 1 and a `reason` to every row of `rates`.

    `reason` is set for scores of at least 0.5: no_key or no_rate for definite errors, otherwise
    off_trend or not_reciprocal. `expected_rate` is null if the currency has no other quote.
    """
    has_key = F.col("iso_currency").isNotNull() & F.col("rate_date").isNotNull()
    has_rates = (F.col("exch_rate_usd") > 0) & (F.col("exch_rate_per_usd") > 0)
    invalid_reason = (
        F.when(~has_key, "no_key").when(has_rates, None).otherwise("no_rate")
    )

    scored = scratch.materialize(_with_likelihood_ratios(rates), "quote-evidence")
    likelihood_ratio = (F.col("off_trend") + F.col("not_reciprocal")) / 2
    error_count, row_count = scored.agg(
        F.count_if(likelihood_ratio > _STRONG_LIKELIHOOD_RATIO),
        F.count(likelihood_ratio),
    ).first()
    # Smooth the observed error rate with a prior of one error per 100 rows.
    posterior_odds = likelihood_ratio * (
        (error_count + 1) / (row_count - error_count + 99)
    )
    anomaly_reason = F.when(
        F.col("off_trend") > F.col("not_reciprocal"), "off_trend"
    ).otherwise("not_reciprocal")
    return scored.select(
        *rates.columns,
        "expected_rate",
        F.when(invalid_reason.isNotNull(), 1.0)
        .otherwise(posterior_odds / (1 + posterior_odds))
        .alias("error_score"),
        F.coalesce(invalid_reason, F.when(posterior_odds >= 1, anomaly_reason)).alias(
            "reason"
        ),
    )


def _with_likelihood_ratios(rates: DataFrame) -> DataFrame:
    """Add `expected_rate` and the likelihood ratios `off_trend` and `not_reciprocal`."""
    log_rate = F.ln("exch_rate_usd")
    reciprocal_residual = log_rate + F.ln("exch_rate_per_usd")
    rounding_error = rates.agg(
        F.percentile_approx(F.abs(reciprocal_residual), 0.75)
    ).first()[0]

    # Use the better-fitting side: a level shift matches one side, while an error matches neither.
    before, after = F.col("before"), F.col("after")
    z_scores = [
        F.abs(log_rate - side["level"]) / side["spread"] for side in (before, after)
    ]
    best_estimate = F.when(
        before.isNull() | (z_scores[1] < z_scores[0]), after
    ).otherwise(before)
    off_trend = _error_likelihood_ratio(
        log_rate - F.col("expected.level"), F.col("expected.spread")
    )
    return (
        skew_aware_join(rates, _estimate_log_rates(rates), RATE_KEY, "left")
        .withColumn("expected", best_estimate)
        .select(
            *rates.columns,
            F.exp("expected.level").alias("expected_rate"),
            F.coalesce(off_trend, F.lit(1.0)).alias("off_trend"),
            _error_likelihood_ratio(
                reciprocal_residual,
                F.lit(max(rounding_error or 0.0, _MIN_ROUNDING_ERROR)),
            ).alias("not_reciprocal"),
        )
    )


def _estimate_log_rates(rates: DataFrame) -> DataFrame:
    """Estimate the log rate per currency and date from the quotes `before` and `after` it."""
    returns = scratch.materialize(with_log_returns(get_daily_quotes(rates)), "returns")
    currency_window = Window.partitionBy("iso_currency")
    date_window = currency_date_window()
    log_return = F.col("log_return")
    market_return = F.col("common_move")

    inlier_market_return = F.when(
        F.abs(log_return - market_return) < _MAX_ORDINARY_MOVE, market_return
    )
    beta = F.sum(log_return * inlier_market_return).over(currency_window) / (
        F.sum(inlier_market_return**2).over(currency_window) + _PRIOR_MOVE_SIZE**2
    )
    elapsed_days = F.datediff("rate_date", F.lag("rate_date").over(date_window))
    abs_residual = F.abs(
        F.col("own_level") - F.lag("own_level").over(date_window)
    ) / F.sqrt(elapsed_days)
    inlier_residual = F.when(F.col("own_move") < _MAX_ORDINARY_MOVE, F.col("own_move"))
    inlier_count = F.count(inlier_residual).over(currency_window)
    observed_volatility = F.coalesce(
        F.percentile(inlier_residual, 0.9).over(currency_window) / _NORMAL_P90,
        F.lit(0.0),
    )

    market_moves = scratch.materialize(_compute_market_moves(returns), "common-moves")
    return (
        skew_aware_join(returns, market_moves, ["rate_date"])
        .withColumn("followed", F.coalesce(beta, F.lit(0.0)) * F.col("common_level"))
        .withColumn("own_level", F.ln("rate") - F.col("followed"))
        .withColumn("own_move", abs_residual)
        .withColumn(
            "daily_spread",
            F.sqrt(
                (inlier_count * observed_volatility**2 + _PRIOR_MOVE_SIZE**2)
                / (inlier_count + 1)
            ),
        )
        .select(
            *RATE_KEY,
            _estimate_from_neighbours(date_window.rowsBetween(-_NEIGHBOURS, -1)).alias(
                "before"
            ),
            _estimate_from_neighbours(date_window.rowsBetween(1, _NEIGHBOURS)).alias(
                "after"
            ),
        )
    )


def _compute_market_moves(returns: DataFrame) -> DataFrame:
    """Compute the daily median of nonzero returns across currencies, and its cumulative sum."""
    nonzero_return = F.nullif("log_return", F.lit(0.0))
    median_return = F.when(
        F.count(nonzero_return) >= _MIN_PEERS, F.percentile_approx(nonzero_return, 0.5)
    ).otherwise(0.0)
    daily_medians = returns.groupBy("rate_date").agg(median_return.alias("common_move"))
    # Already aggregated to one row per day, so an unpartitioned window is safe.
    return daily_medians.withColumn(
        "common_level", F.sum("common_move").over(Window.orderBy("rate_date"))
    )


def _estimate_from_neighbours(window: WindowSpec) -> Column:
    """Estimate the log rate (`level`) from neighbours; `spread` grows with their distance in days."""
    log_rate = array_median(F.collect_list("own_level").over(window)) + F.col(
        "followed"
    )
    mean_gap_days = F.abs(
        F.avg(F.unix_date("rate_date")).over(window) - F.unix_date("rate_date")
    )
    scale = F.col("daily_spread") * F.sqrt(mean_gap_days)
    return F.when(
        mean_gap_days.isNotNull(),
        F.struct(log_rate.alias("level"), scale.alias("spread")),
    )


def _error_likelihood_ratio(residual: Column, noise_scale: Column) -> Column:
    """Return the likelihood ratio of error (Cauchy) to noise (Student's t, 4 d.f.) for `residual`."""
    error_density = 1 / (math.pi * _ERROR_SCALE * (1 + (residual / _ERROR_SCALE) ** 2))
    noise_density = (
        3 / (8 * noise_scale) * (1 + (residual / noise_scale) ** 2 / 4) ** -2.5
    )
    return error_density / noise_density
