"""Structural break detection for exchange rates.

Three detectors evaluate each quote using windows over the surrounding quotes:

* jump: a persistent level shift much larger than the currency's typical return;
* anchor change: the currency starts or stops exactly tracking another currency's returns;
* volatility change: the frequency or magnitude of rate changes shifts (likelihood ratio test).

One event often triggers several detectors, so they take precedence in the order listed.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratebook.functions.dates import count_weekdays_between
from ratebook.functions.numeric import log_ratio
from ratebook.operators.joins import skew_aware_join
from ratebook.operators.quotes import (
    currency_date_window,
    get_daily_quotes,
    with_rolling_median,
    with_log_returns,
)
from ratebook.sources import scratch

# Log deviation from the rolling median that marks a transient spike, and the window radius.
_SPIKE, _SPIKE_REACH = 0.08, 3
# Jump thresholds: minimum absolute log return, and minimum multiple of the typical return.
_JUMP, _JUMP_FACTOR = 0.1, 10
# A jump by a factor of five or more is treated as a redenomination, not a change in value.
_REDENOMINATION_LOG_THRESHOLD = math.log(5)
# Decimal places used to match returns, and the minimum number of matches for an anchor.
_SAME_MOVE_DECIMALS, _ANCHOR_MOVES = 5, 5
# Minimum share of zero returns for a currency to be considered pegged to USD.
_PEGGED_FLAT_SHARE = 0.9
# Variance of log(|X|) for a zero-mean normal variable X.
_LOG_SIZE_VARIANCE = math.pi**2 / 8


def find_breaks(
    rates: DataFrame, window_size: int = 30, min_log_likelihood_ratio: float = 15.0
) -> DataFrame:
    """Return one row per currency and `break_date`, the first date of the new regime.

    `kind` is new_anchor, anchor_lost, redenomination, devaluation, revaluation, peg_broken,
    peg_started, more_volatile or less_volatile. `rate_ratio` is that day's rate divided by the
    previous rate. The typical return, share of zero returns and anchor currency are reported both
    before and after the break.

    Args:
        window_size: Number of returns to compare on each side of a date.
        min_log_likelihood_ratio: Threshold for reporting a volatility change.
    """
    returns = scratch.materialize(
        _with_jumps(_with_window_stats(_get_despiked_returns(rates), window_size)),
        "moves",
    )
    candidates = _with_anchor_changes(_with_anchors(returns), window_size).withColumn(
        "evidence", _log_likelihood_ratio()
    )

    peak_window = currency_date_window().rowsBetween(-window_size, window_size)
    suppression_window = currency_date_window().rowsBetween(
        -_ANCHOR_MOVES, _ANCHOR_MOVES
    )
    is_jump = F.col("jumped")
    anchor_gained = F.col("anchor_gained")
    anchor_lost = F.col("anchor_lost")
    rank_key = F.struct("evidence", "rate_date")
    is_break = (
        is_jump
        | (anchor_gained & ~F.bool_or(is_jump).over(suppression_window))
        | (anchor_lost & ~F.bool_or(is_jump | anchor_gained).over(suppression_window))
        | (
            (F.col("evidence") >= min_log_likelihood_ratio)
            & (rank_key == F.max(rank_key).over(peak_window))
            & ~F.bool_or(is_jump | anchor_gained | anchor_lost).over(suppression_window)
        )
    )
    return (
        candidates.withColumn("is_break", is_break)
        .filter("is_break")
        .select(
            "iso_currency",
            F.col("rate_date").alias("break_date"),
            _classify_break().alias("kind"),
            F.exp("log_return").alias("rate_ratio"),
            _geometric_mean_move("before").alias("typical_move_before"),
            _geometric_mean_move("after").alias("typical_move_after"),
            _flat_share("before").alias("flat_share_before"),
            _flat_share("after").alias("flat_share_after"),
            "anchor_before",
            "anchor_after",
        )
    )


def _get_despiked_returns(rates: DataFrame) -> DataFrame:
    """Compute log returns after removing spikes; `size` is |return| / sqrt(elapsed weekdays)."""
    quotes_with_median = with_rolling_median(get_daily_quotes(rates), _SPIKE_REACH)
    quotes = quotes_with_median.filter(
        F.abs(log_ratio(F.col("rate"), F.col("median_rate"))) < _SPIKE
    )
    previous_date = F.lag("rate_date").over(currency_date_window())
    elapsed_weekdays = (
        count_weekdays_between(F.col("previous_date"), F.col("rate_date")) + 1
    )
    return (
        with_log_returns(quotes.withColumn("previous_date", previous_date))
        .filter(F.col("log_return").isNotNull())
        .withColumn("size", F.abs("log_return") / F.sqrt(elapsed_weekdays))
        .select("iso_currency", "rate_date", "log_return", "size")
    )


def _build_side_windows(window_size: int) -> dict[str, WindowSpec]:
    date_window = currency_date_window()
    return {
        "before": date_window.rowsBetween(-window_size, -1),
        "after": date_window.rowsBetween(0, window_size - 1),
    }


def _with_window_stats(returns: DataFrame, window_size: int) -> DataFrame:
    """Add `before` and `after` structs with the return count, nonzero count and mean log size."""
    log_size = F.ln("size")
    return returns.withColumns(
        {
            side: F.struct(
                F.count("*").over(window).alias("returns"),
                F.count(log_size).over(window).alias("moved"),
                F.avg(log_size).over(window).alias("log_size"),
            )
            for side, window in _build_side_windows(window_size).items()
        }
    )


def _with_jumps(returns: DataFrame) -> DataFrame:
    """Add the `jumped` flag and `steady_since`, the date of the latest jump or the first return."""
    typical_size = _geometric_mean_move("before") * (1 - _flat_share("before"))
    is_jump = (F.abs("log_return") >= _JUMP) & (
        F.col("size") >= _JUMP_FACTOR * typical_size
    )
    has_history = F.col("before.returns") >= _ANCHOR_MOVES
    cumulative_window = currency_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    segment_start = F.when(
        F.col("jumped") | (F.col("before.returns") == 0), F.col("rate_date")
    )
    return returns.withColumn(
        "jumped",
        F.when(has_history, is_jump).otherwise(
            F.col("size") >= _REDENOMINATION_LOG_THRESHOLD
        ),
    ).withColumn("steady_since", F.max(segment_start).over(cumulative_window))


def _with_anchors(returns: DataFrame) -> DataFrame:
    """Add `anchor`, the longest-stable currency among those with the same current and next return.

    Uses an aggregation instead of a pairwise self-join, so cost is linear in currency bloc size.
    """
    rounded_return = F.round(F.nullif("log_return", F.lit(0.0)), _SAME_MOVE_DECIMALS)
    next_return = F.lead(rounded_return).over(currency_date_window())
    join_keys = ["rate_date", "move", "next_move"]
    keyed_returns = returns.withColumns(
        {"move": rounded_return, "next_move": next_return}
    )
    bloc_anchors = (
        keyed_returns.dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("members"),
            F.min(F.struct("steady_since", "iso_currency"))["iso_currency"].alias(
                "leader"
            ),
        )
        .filter(F.col("members") > 1)
    )
    joined = skew_aware_join(
        keyed_returns, scratch.materialize(bloc_anchors, "leaders"), join_keys, "left"
    )
    return joined.select(
        *returns.columns, F.nullif("leader", "iso_currency").alias("anchor")
    )


def _with_anchor_changes(returns: DataFrame, window_size: int) -> DataFrame:
    """Add the prevailing anchor before and after each date, and flag anchor gains and losses."""
    anchor_lists = {
        f"seen_{side}": F.sort_array(F.collect_list("anchor").over(window))
        for side, window in _build_side_windows(window_size).items()
    }
    # Matching uses two consecutive returns, so the last match is two rows before the break.
    previous_anchor = F.lag("anchor", 2).over(currency_date_window())
    anchor_unchanged = (
        F.lag("anchor", 1).over(currency_date_window()).eqNullSafe(previous_anchor)
    )
    anchor_gained = (
        (F.col("anchor") == F.col("anchor_after"))
        & ~F.array_contains("seen_before", F.col("anchor"))
        & (F.col("before.returns") >= _ANCHOR_MOVES)
    )
    anchor_lost = (
        (previous_anchor == F.col("anchor_before"))
        & ~anchor_unchanged
        & ~F.array_contains("seen_after", F.col("anchor_before"))
        & (F.col("after.returns") >= 2 * _ANCHOR_MOVES)
    )
    return (
        returns.withColumns(anchor_lists)
        .withColumns(
            {
                f"anchor_{side}": _prevailing_anchor(f"seen_{side}")
                for side in _build_side_windows(window_size)
            }
        )
        .withColumns({"anchor_gained": anchor_gained, "anchor_lost": anchor_lost})
        .fillna(False, ["anchor_gained", "anchor_lost"])
        .drop(*anchor_lists)
    )


def _prevailing_anchor(anchors_col: str) -> Column:
    """Return the middle element of a sorted anchor array if it occurs often enough, else null.

    If the array has a majority element, it is always the middle one.
    """
    candidate = F.get(anchors_col, F.shiftright(F.size(anchors_col), 1))
    occurrences = F.size(anchors_col) - F.size(F.array_remove(anchors_col, candidate))
    return F.when(occurrences >= _ANCHOR_MOVES, candidate)


def _log_likelihood_ratio() -> Column:
    """Return the log likelihood ratio of two regimes versus one, by move frequency and size."""
    before, after = F.col("before"), F.col("after")
    frequency_term = (
        _binomial_log_likelihood(before["moved"], before["returns"])
        + _binomial_log_likelihood(after["moved"], after["returns"])
        - _binomial_log_likelihood(
            before["moved"] + after["moved"], before["returns"] + after["returns"]
        )
    )
    has_enough_samples = F.least(before["moved"], after["moved"]) >= 2 * _ANCHOR_MOVES
    weight = F.try_divide(
        before["moved"] * after["moved"], before["moved"] + after["moved"]
    )
    magnitude_term = (
        weight
        * (after["log_size"] - before["log_size"]) ** 2
        / (2 * _LOG_SIZE_VARIANCE)
    )
    return frequency_term + F.when(has_enough_samples, magnitude_term).otherwise(0.0)


def _binomial_log_likelihood(successes: Column, trials: Column) -> Column:
    """Return the binomial log likelihood at the maximum likelihood success probability."""
    terms = (
        count * F.ln(F.try_divide(count, trials))
        for count in (successes, trials - successes)
    )
    return sum(F.coalesce(term, F.lit(0.0)) for term in terms)


def _geometric_mean_move(side: str) -> Column:
    """Return the geometric mean size of the nonzero returns in the `side` window."""
    return F.coalesce(F.exp(f"{side}.log_size"), F.lit(0.0))


def _flat_share(side: str) -> Column:
    return 1 - F.try_divide(f"{side}.moved", f"{side}.returns")


def _classify_break() -> Column:
    volatility = {
        side: _geometric_mean_move(side) * (1 - _flat_share(side))
        for side in ("before", "after")
    }
    is_pegged = {
        side: _flat_share(side) >= _PEGGED_FLAT_SHARE for side in ("before", "after")
    }
    has_new_anchor = F.col("anchor_after").isNotNull() & ~F.equal_null(
        "anchor_before", "anchor_after"
    )
    is_jump = F.col("jumped")
    anchor_lost = F.col("anchor_lost")
    return (
        F.when(
            F.col("anchor_gained") | ((is_jump | anchor_lost) & has_new_anchor),
            "new_anchor",
        )
        .when(
            is_jump & (F.abs("log_return") >= _REDENOMINATION_LOG_THRESHOLD),
            "redenomination",
        )
        .when(is_pegged["before"] & ~is_pegged["after"], "peg_broken")
        .when(~is_pegged["before"] & is_pegged["after"], "peg_started")
        .when(
            is_jump,
            F.when(F.col("log_return") < 0, "devaluation").otherwise("revaluation"),
        )
        .when(anchor_lost, "anchor_lost")
        .when(volatility["after"] > volatility["before"], "more_volatile")
        .otherwise("less_volatile")
    )
