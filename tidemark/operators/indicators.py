"""Technical indicators per ticker over trading bars.

All windows are ``partitionBy("ticker")`` and ordered by ``(block, date)``, where
``block`` is the calendar year of the bar. Because every window (per ticker, or
per ticker and year) asks for the same sort order, Spark sorts each shuffle
partition once and evaluates all indicators over that one sort. Frames count rows,
not calendar days, and an ``n``-row statistic is NULL until ``n`` values exist.

RSI is Wilder's exponential smoothing, a recursion with no built-in window
function. It is evaluated exactly in the JVM: within a year-block, a decayed
running sum is a plain running sum of re-weighted terms; across blocks, the state
at each block end is carried by a short fold over the completed blocks. A block
holds at most 366 rows, so the re-weighting factor stays far from overflow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import is_financial_name, is_fund_name, safe_div

RSI_PERIOD = 14

BLOCK = "_block"


def _w():
    return Window.partitionBy("ticker").orderBy(BLOCK, "date")


def _rows(n: int):
    return _w().rowsBetween(-(n - 1), Window.currentRow)


def _full(n: int, value: str, expr: Column) -> Column:
    """``expr`` only when the n-row frame holds n non-null ``value``s."""
    return F.when(F.count(value).over(_rows(n)) == n, expr)


def _average(n: int) -> Column:
    """The mean of the last n closes; needs ``_seen``, the number of closes so far.

    That number tells whether the frame is full, so only the sum is formed over the frame.
    """
    before = F.coalesce(F.lag("_seen", n).over(_w()), F.lit(0))
    return F.when(F.col("_seen") - before == n, F.sum("close").over(_rows(n)) / n)


def with_blocks(bars: DataFrame) -> DataFrame:
    return bars.withColumn(BLOCK, F.year("date"))


def _log_return() -> Column:
    return F.log(safe_div(F.col("close"), F.lag("close").over(_w())))


def _with_rsi(bars: DataFrame, n: int = RSI_PERIOD) -> DataFrame:
    """Add each ticker's Wilder RSI as ``rsi``; needs ``_block`` on the frame.

    The state is folded over the completed blocks at the last row of each block only; the
    rows of the next block take it from there.
    """
    a = (n - 1.0) / n
    w, wb = _w(), Window.partitionBy("ticker", BLOCK).orderBy("date")
    running = wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def local(x: Column) -> Column:
        # sum_{j<=t in block} a^(p_t - p_j) x_j, evaluated as a running sum.
        return F.sum(x * F.pow(F.lit(1.0 / a), "_p")).over(running) * F.pow(F.lit(a), "_p")

    d = F.col("close") - F.lag("close").over(w)
    df = bars.withColumns({
        "_p": (F.row_number().over(wb) - 1).cast("double"),            # position in block
        "_m": F.count(F.lit(1)).over(Window.partitionBy("ticker", BLOCK)).cast("double"),
        "_gain": F.greatest(d, F.lit(0.0)),          # greatest skips NULL: first row -> 0
        "_loss": F.greatest(-d, F.lit(0.0)),
    })
    df = df.withColumns({"_lg": local(F.col("_gain")), "_ll": local(F.col("_loss"))})
    at_end = F.col("_p") == F.col("_m") - 1
    df = df.withColumn("_ends", F.collect_list(F.when(at_end, F.struct(
        F.col("_m").alias("m"), F.col("_lg").alias("g"), F.col("_ll").alias("l")))).over(before))
    zero = F.struct(F.lit(0.0).alias("g"), F.lit(0.0).alias("l"))
    folded = F.aggregate("_ends", zero, lambda acc, e: F.struct(
        (acc["g"] * F.pow(F.lit(a), e["m"]) + e["g"] / n).alias("g"),
        (acc["l"] * F.pow(F.lit(a), e["m"]) + e["l"] / n).alias("l")))
    df = df.withColumn("_state", F.when(at_end, folded))
    df = df.withColumn("_state", F.coalesce(F.last("_state", ignorenulls=True).over(before), zero))
    # A block-end row's state is the carried state itself; other rows add their
    # block's partial sum to the state decayed since the previous block end.
    decay = F.pow(F.lit(a), F.col("_p") + 1)
    df = df.withColumns({
        "_gs": F.when(at_end, F.col("_state.g")).otherwise(decay * F.col("_state.g") + F.col("_lg") / n),
        "_ls": F.when(at_end, F.col("_state.l")).otherwise(decay * F.col("_state.l") + F.col("_ll") / n)})
    rsi = F.when(F.col("_ls") == 0, F.lit(100.0)).otherwise(100.0 - 100.0 / (1.0 + F.col("_gs") / F.col("_ls")))
    return (df.withColumn("rsi", F.when(F.row_number().over(w) >= n, rsi))
            .drop("_p", "_m", "_gain", "_loss", "_lg", "_ll", "_ends", "_state", "_gs", "_ls"))


def add_indicators(trading: DataFrame, fund_markers=None, financial_markers=None) -> DataFrame:
    """Add every indicator column to trading bars (no rows removed).

    Columns: log_returns, sma_20 (not for fund-like names), sma_50, sma_200, rsi,
    volatility_5d, volatility_20d, momentum_5, momentum_10, price_acceleration,
    volatility_ratio, price_range, yield_curve_proxy (financial names only),
    above_sma_50, sma_distance.
    """
    fund = is_fund_name("ticker") if fund_markers is None else is_fund_name("ticker", fund_markers)
    fin = (is_financial_name("ticker") if financial_markers is None
           else is_financial_name("ticker", financial_markers))
    w = _w()
    df = _with_rsi(with_blocks(trading)).withColumn("log_returns", _log_return())
    carried_close = F.last("close", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    df = df.withColumn("_seen", F.count("close").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    df = df.withColumns({
        "sma_20": F.when(~fund, _average(20)),
        "sma_50": _average(50),
        "sma_200": _average(200),
        "volatility_5d": _full(5, "log_returns", F.stddev_samp("log_returns").over(_rows(5))),
        "volatility_20d": _full(20, "log_returns", F.stddev_samp("log_returns").over(_rows(20))),
        "_c": carried_close,
    })
    df = df.withColumns({
        "momentum_5": safe_div(F.col("_c"), F.lag("_c", 5).over(w)) - 1.0,
        "momentum_10": safe_div(F.col("_c"), F.lag("_c", 10).over(w)) - 1.0,
    })
    df = df.withColumns({
        "price_acceleration": F.col("momentum_5") - F.col("momentum_10"),
        "volatility_ratio": safe_div(F.col("volatility_5d"), F.col("volatility_20d")),
        "price_range": safe_div(F.col("high") - F.col("low"), F.col("close")),
        "yield_curve_proxy": F.when(fin, safe_div(safe_div(F.col("close"), F.col("sma_50")),
                                                  safe_div(F.col("close"), F.col("sma_200")))),
        "above_sma_50": F.when(F.col("close") > F.col("sma_50"), F.lit(1)).otherwise(F.lit(0)),
        "sma_distance": safe_div(F.col("close") - F.col("sma_50"), F.col("sma_50")),
    })
    return df.drop("_c", "_seen", BLOCK)


FEATURE_COLUMNS = [
    "ticker", "date", "open", "high", "low", "close", "volume", "log_returns", "sma_20",
    "sma_50", "sma_200", "rsi", "volatility_5d", "volatility_20d", "momentum_5",
    "momentum_10", "price_acceleration", "volatility_ratio", "price_range",
    "yield_curve_proxy", "above_sma_50", "sma_distance",
]

WARMUP_REQUIRED = ["close", "rsi", "sma_50", "log_returns"]


def build_features(trading: DataFrame) -> DataFrame:
    """Indicators for every ticker, warm-up rows dropped (close, rsi, sma_50, log_returns)."""
    df = add_indicators(trading)
    return df.dropna(subset=WARMUP_REQUIRED).select(*FEATURE_COLUMNS)


def log_returns(trading: DataFrame) -> DataFrame:
    return add_indicators(trading).select("ticker", "date", "log_returns")


def moving_averages(trading: DataFrame) -> DataFrame:
    return add_indicators(trading).select("ticker", "date", "sma_20", "sma_50", "sma_200")


def rsi(trading: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    return _with_rsi(with_blocks(trading), period).select("ticker", "date", "rsi")


def rolling_volatility(trading: DataFrame) -> DataFrame:
    return add_indicators(trading).select("ticker", "date", "volatility_5d", "volatility_20d")


def price_momentum(trading: DataFrame) -> DataFrame:
    return add_indicators(trading).select("ticker", "date", "momentum_5", "momentum_10",
                                          "price_acceleration")


def derived_ratios(trading: DataFrame) -> DataFrame:
    return add_indicators(trading).select("ticker", "date", "volatility_ratio", "price_range",
                                          "yield_curve_proxy", "above_sma_50", "sma_distance")


def latest_indicators(features: DataFrame) -> DataFrame:
    """Each ticker's newest features row: close, trend, RSI and volatility."""
    latest = F.max(F.struct("date", "close", "sma_50", "sma_200", "rsi", "volatility_20d"))
    return (features.groupBy("ticker").agg(latest.alias("k"))
            .select("ticker", "k.date", "k.close", "k.sma_50", "k.sma_200", "k.rsi",
                    "k.volatility_20d"))


def last_rows(df: DataFrame, n: int, order: str = "date") -> DataFrame:
    """Each ticker's ``n`` rows with the latest ``order`` values (all when fewer)."""
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(F.col(order).desc()))
    return df.withColumn("_rank", rank).filter(F.col("_rank") <= n).drop("_rank")


def recent_bars(features: DataFrame, n: int = 35) -> DataFrame:
    """Last ``n`` OHLC rows per ticker: the data behind a candlestick chart."""
    return last_rows(features.select("ticker", "date", "open", "high", "low", "close"), n)


def sample_series(features: DataFrame, seed: int = 42, n: int = 100) -> DataFrame:
    """One ticker chosen repeatably from ``seed``; its last ``n`` close and sma_50 values."""
    pick = (features.select("ticker").distinct()
            .agg(F.min(F.struct(F.xxhash64(F.lit(seed), "ticker").alias("h"),
                                F.col("ticker"))).alias("k"))
            .select(F.col("k.ticker").alias("ticker")))
    chosen = features.join(F.broadcast(pick), "ticker")  # one row
    return last_rows(chosen.select("ticker", "date", "close", "sma_50"), n)
