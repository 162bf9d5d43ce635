"""Analytics queries over the vendor's full rate history."""

from pyspark.sql import DataFrame, SparkSession

from ratebook.operators.quotes import get_daily_quotes, forward_fill_daily_rates
from ratebook.plans.analytics import risk
from ratebook.plans.analytics.cross_rates import compute_cross_rates
from ratebook.plans.analytics.pegs import group_by_peg
from ratebook.plans.analytics.similarity import find_similar_currencies
from ratebook.sources.dataset import Dataset


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a rate for every calendar day, forward-filling weekends and gaps."""
    return forward_fill_daily_rates(get_daily_quotes(Dataset(spark, data_dir).rates))


def cross_rates(spark: SparkSession, data_dir: str, base: str = "CAD") -> DataFrame:
    """Return each currency's cross rates against `base` in both directions."""
    return compute_cross_rates(Dataset(spark, data_dir).rates, base)


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's daily returns and rolling volatility over the last 20 returns."""
    return risk.rolling_volatility(Dataset(spark, data_dir).rates)


def smoothed_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's exponentially weighted volatility over its full history."""
    return risk.smoothed_volatility(Dataset(spark, data_dir).rates)


def unstable_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's maximum drawdown against USD, to identify candidates for exclusion."""
    return risk.compute_max_drawdowns(Dataset(spark, data_dir).rates)


def move_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and tail quantiles of daily returns per year, as alert thresholds."""
    return risk.compute_yearly_return_quantiles(Dataset(spark, data_dir).rates)


def peg_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of currencies pegged one to one, to identify redundant codes."""
    return group_by_peg(Dataset(spark, data_dir).rates)


def similar_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's five nearest neighbours by returns, for use as proxies or hedges."""
    return find_similar_currencies(Dataset(spark, data_dir).rates)
