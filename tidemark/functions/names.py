"""Ticker name tests.

The project classifies symbols by case-sensitive substrings of the ticker text
only; the asset class column is not consulted, so a fund whose symbol lacks the
markers is not fund-like, and a symbol can be both fund-like and financial.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings that mark a fund-like symbol.
FUND_NAME_MARKERS = ("ETF", "BEES")
# Substrings that mark a financial symbol.
FINANCIAL_NAME_MARKERS = ("BANK", "FIN", "HDFC", "ICICI", "AXIS")


def _contains_any(ticker: Column, markers) -> Column:
    markers = tuple(markers)
    if not markers:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [ticker.contains(m) for m in markers])


def is_fund_name(ticker: Column | str = "ticker", markers=FUND_NAME_MARKERS) -> Column:
    """True when the ticker text contains a fund marker (case-sensitive)."""
    return _contains_any(F.col(ticker) if isinstance(ticker, str) else ticker, markers)


def is_financial_name(ticker: Column | str = "ticker",
                      markers=FINANCIAL_NAME_MARKERS) -> Column:
    """True when the ticker text contains a financial marker (case-sensitive)."""
    return _contains_any(F.col(ticker) if isinstance(ticker, str) else ticker, markers)
