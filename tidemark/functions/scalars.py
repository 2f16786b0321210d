"""Scalar expressions: dates, safe arithmetic, sentiment signs and price maths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smallest relative step of a float64; the floor for the percentage-error divisor.
MACHINE_EPSILON = 2.220446049250313e-16


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL, so that ordering, counts and filters treat it as missing."""
    c = _c(c)
    return F.when(~F.isnan(c), c)


def safe_div(a, b) -> Column:
    """a / b, NULL when either is NULL or b is 0 (never an error under ANSI mode)."""
    return F.try_divide(_c(a), _c(b))


def bar_date(bar_time) -> Column:
    """Calendar day of a bar: the first ten characters, any zone offset dropped.

    ``2019-03-05 00:00:00+05:30`` and ``2019-03-05`` are the same trading day;
    converting to UTC would move local midnights to the previous day.
    """
    return F.try_to_date(F.substring(_c(bar_time), 1, 10), "yyyy-MM-dd")


def news_date(publish_date) -> Column:
    """``yyyyMMdd`` text to a date; NULL unless it is eight digits of a real day."""
    c = _c(publish_date).cast("string")
    return F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def signed_sentiment(label, score) -> Column:
    """+score for positive, -score for negative, 0 for anything else."""
    label, score = _c(label), _c(score)
    return (F.when(label == "positive", score)
            .when(label == "negative", -score)
            .otherwise(F.lit(0.0)))


def direction_weighted_error(y, p) -> Column:
    """|y - p|, times 6 when the signs differ (0 is a sign of its own), times 2 when |y| > 0.01."""
    y, p = _c(y), _c(p)
    return (F.abs(y - p)
            * F.when(F.signum(y) != F.signum(p), F.lit(6.0)).otherwise(F.lit(1.0))
            * F.when(F.abs(y) > 0.01, F.lit(2.0)).otherwise(F.lit(1.0)))


def dynamic_lookback(ticker, volatility, fund_markers=None) -> Column:
    """Sequence length: 10 for volatile series, else 20 for fund-like names, else 15."""
    from tidemark.functions.names import FUND_NAME_MARKERS, is_fund_name
    markers = FUND_NAME_MARKERS if fund_markers is None else fund_markers
    return (F.when(_c(volatility) > 0.025, F.lit(10))
            .when(is_fund_name(_c(ticker), markers), F.lit(20))
            .otherwise(F.lit(15)))


def returns_to_price(close, log_return) -> Column:
    """Price implied by a log return on a base close."""
    return _c(close) * F.exp(_c(log_return))


def change_pct(pred, last) -> Column:
    """Percentage change from ``last`` to ``pred``."""
    return F.lit(100.0) * safe_div(_c(pred) - _c(last), _c(last))


def next_calendar_day(day) -> Column:
    """The day after, weekends included."""
    return F.date_add(_c(day), 1)
