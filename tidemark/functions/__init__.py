"""Column -> Column helpers shared by the operators."""

from tidemark.functions.names import (FINANCIAL_NAME_MARKERS, FUND_NAME_MARKERS,
                                      is_financial_name, is_fund_name)
from tidemark.functions.scalars import (MACHINE_EPSILON, bar_date, change_pct,
                                        direction_weighted_error, dynamic_lookback,
                                        nan_to_null, news_date, next_calendar_day,
                                        returns_to_price, safe_div, signed_sentiment)

__all__ = [
    "FINANCIAL_NAME_MARKERS", "FUND_NAME_MARKERS", "MACHINE_EPSILON", "bar_date",
    "change_pct", "direction_weighted_error", "dynamic_lookback", "is_financial_name",
    "is_fund_name", "nan_to_null", "news_date", "next_calendar_day", "returns_to_price",
    "safe_div", "signed_sentiment",
]
