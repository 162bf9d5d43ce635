"""Helpers for currency codes, pair tickers and their descriptions.

CADUSD (`TO_USD`) is the price of one Canadian dollar in US dollars. USDCAD (`PER_USD`) is the
price of one US dollar in Canadian dollars. A null code or name is treated as an empty string.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

USD_CODE = "USD"
TO_USD = "to_usd"
PER_USD = "per_usd"


def to_usd_ticker(code: Column | str) -> Column:
    """Build the to-USD ticker, e.g. CADUSD for CAD."""
    return F.concat_ws("", code, F.lit(USD_CODE))


def per_usd_ticker(code: Column | str) -> Column:
    """Build the per-USD ticker, e.g. USDCAD for CAD."""
    return F.concat_ws("", F.lit(USD_CODE), code)


def to_usd_description(name: Column | str) -> Column:
    """Build the to-USD description, e.g. "Euro to USD" for Euro."""
    return F.concat_ws("", name, F.lit(f" to {USD_CODE}"))


def per_usd_description(name: Column | str) -> Column:
    """Build the per-USD description, e.g. "USD to Euro" for Euro."""
    return F.concat_ws("", F.lit(f"{USD_CODE} to "), name)


def pair_ticker(code: Column | str, direction: Column) -> Column:
    """Build the ticker for `code` in the given `direction` (`TO_USD` or `PER_USD`)."""
    return F.when(direction == TO_USD, to_usd_ticker(code)).otherwise(
        per_usd_ticker(code)
    )


def extract_currency_code(ticker: Column, direction: Column) -> Column:
    """Invert `pair_ticker`: return the code, or null if `ticker` does not match `direction`."""
    code_length = F.length(ticker) - len(USD_CODE)
    is_to_usd = (direction == TO_USD) & ticker.endswith(USD_CODE)
    is_per_usd = (direction == PER_USD) & ticker.startswith(USD_CODE)
    return F.when(is_to_usd, F.left(ticker, code_length)).when(
        is_per_usd, F.right(ticker, code_length)
    )


def leading_code(ticker: Column | str) -> Column:
    """Extract the ticker's prefix of three uppercase letters (A-Z), or null if it has none."""
    return F.regexp_substr(ticker, F.lit("^[A-Z]{3}"))


def expand_codes_to_tickers(codes: Iterable[str]) -> list[str]:
    """Return all possible catalog tickers for `codes`: the bare code, to-USD and per-USD."""
    return [
        ticker for code in codes for ticker in (code, code + USD_CODE, USD_CODE + code)
    ]
