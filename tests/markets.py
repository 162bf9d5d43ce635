"""Simulated exchange rates and a pandas reference implementation of log returns."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tests.helpers import rate_rows


def simulate_floating_market(
    num_currencies: int, num_days: int, seed: int = 0
) -> dict[str, np.ndarray]:
    """Simulate rates driven by a market factor, one of five bloc factors, and idiosyncratic noise."""
    rng = np.random.default_rng(seed)
    market_factor = rng.normal(0, 0.004, num_days)
    bloc_factors = rng.normal(0, 0.003, (5, num_days))
    return {
        f"C{i:03d}": np.exp(
            rng.normal(0, 2)
            + np.cumsum(
                market_factor
                + bloc_factors[i % 5]
                + rng.normal(0, rng.uniform(1, 6) / 1000, num_days)
            )
        )
        for i in range(num_currencies)
    }


def market_to_rows(market: dict[str, np.ndarray]) -> list[tuple]:
    return [row for code, rates in market.items() for row in rate_rows(code, rates)]


def reference_log_returns(rates_df: DataFrame) -> pd.Series:
    """Compute the log returns of `rates_df` in pandas, indexed by currency and date."""
    positive_rates_pdf = rates_df.toPandas().query("exch_rate_usd > 0")
    quotes = positive_rates_pdf.groupby(
        ["iso_currency", "rate_date"]
    ).exch_rate_usd.max()
    return np.log(quotes / quotes.groupby("iso_currency").shift()).dropna()
