"""Column expressions for the price indicators and trade classifiers.

Ratios of staged (decimal) prices are taken as the division of two doubles,
each converted exactly once from its exact decimal operand, and are NULL when
the divisor is 0 or either side is NULL (``try_divide``). Classifier tests that
must be exact, such as a close equal to its moving average, compare exact
decimal or integer sums instead of rounded means.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Signal labels, in the order their rules are tried.
STRONG_BUY = "STRONG_BUY"
STRONG_SELL = "STRONG_SELL"
BULLISH_HOLD = "BULLISH_HOLD"
BEARISH_HOLD = "BEARISH_HOLD"
NEUTRAL = "NEUTRAL"

# Market capitalisation bounds; each bound belongs to the segment below it.
MEGA_CAP_ABOVE = 50_000_000_000
LARGE_CAP_ABOVE = 10_000_000_000
MID_CAP_ABOVE = 2_000_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; NULL for a 0 or NULL divisor."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def intraday_volatility(high: Column | str, low: Column | str) -> Column:
    """High-low spread relative to the low."""
    return ratio(_col(high) - _col(low), low)


def price_range_proximity(close: Column | str, high: Column | str, low: Column | str) -> Column:
    """Position of the close inside the day's range: 0 at the low, 1 at the high.

    0 when the range is empty (high = low); may leave [0, 1] when the close
    lies outside the range.
    """
    span = _col(high) - _col(low)
    return F.when(span == 0, F.lit(0.0)).otherwise(ratio(_col(close) - _col(low), span))


def avg_value_per_trade(turnover: Column | str, trades: Column | str) -> Column:
    return ratio(turnover, trades)


def alpha_vs_sector(change: Column | str, sector_change: Column | str) -> Column:
    """Stock change minus the sector's change, as a double."""
    return _col(change).cast("double") - _col(sector_change).cast("double")


def opening_gap(open_price: Column | str, prev_close: Column | str) -> Column:
    """Opening gap against the previous close, as a fraction."""
    return ratio(_col(open_price) - _col(prev_close), prev_close)


def true_range(high: Column | str, low: Column | str, prev_close: Column | str) -> Column:
    """Widest of the high-low span and the distances from the previous close.

    ``greatest`` skips NULL terms, so without a previous close it is the span.
    """
    h, lo, p = _col(high), _col(low), _col(prev_close)
    return F.greatest(h - lo, F.abs(h - p), F.abs(lo - p))


def trend_momentum_ratio(sma_short: Column | str, sma_long: Column | str) -> Column:
    return F.try_divide(_col(sma_short) - _col(sma_long), _col(sma_long))


def algorithmic_signal(above: Column, below: Column, surging: Column, alpha: Column | str) -> Column:
    """First matching rule wins; a test on NULL does not hold.

    ``above``/``below`` say whether the close is strictly above/below its
    20-row mean and ``surging`` whether volume is strictly above 1.2 times its
    20-row mean, all decided exactly by the caller.
    """
    a = _col(alpha)
    return (F.when(above & surging & (a > 0), F.lit(STRONG_BUY))
            .when(below & surging & (a < 0), F.lit(STRONG_SELL))
            .when(above, F.lit(BULLISH_HOLD))
            .when(below, F.lit(BEARISH_HOLD))
            .otherwise(F.lit(NEUTRAL)))


def market_cap_segment(cap: Column | str) -> Column:
    """Cap bucket; a NULL cap is small."""
    c = _col(cap)
    return (F.when(c > MEGA_CAP_ABOVE, F.lit("MEGA_CAP"))
            .when(c > LARGE_CAP_ABOVE, F.lit("LARGE_CAP"))
            .when(c > MID_CAP_ABOVE, F.lit("MID_CAP"))
            .otherwise(F.lit("SMALL_CAP")))


def exact_mean(total: Column, count: Column, units_per_one: int = 1) -> Column:
    """Mean from an exact windowed sum and count, as a double; NULL if empty.

    ``total`` may count in units (cents: ``units_per_one=100``); converting the
    exact sum and dividing by the unit gives the same double as converting
    the decimal sum directly.
    """
    value = total.cast("double")
    if units_per_one != 1:
        value = value / F.lit(float(units_per_one))
    return F.try_divide(value, count.cast("double"))


def sample_stddev(n: Column, sum_units: Column, sum_sq_units: Column, units_per_one: int) -> Column:
    """Sample deviation from exact integer sums of values counted in units.

    ``sum_units`` and ``sum_sq_units`` are exact sums of ``x * units_per_one``
    and of its square; the variance numerator ``n*Sxx - Sx^2`` is formed
    exactly and converted to double once. NULL below two values.
    """
    numerator = (n.cast("decimal(38,0)") * sum_sq_units - sum_units * sum_units).cast("double")
    variance = numerator / (n * (n - 1)).cast("double")
    return F.when(n >= 2, F.sqrt(variance) / F.lit(float(units_per_one)))
