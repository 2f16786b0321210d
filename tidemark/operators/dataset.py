"""Feature rows -> labelled, split, scaled, fixed-length training sequences.

Every step is a window over ``partitionBy("ticker")`` (or ``ticker, split``), so
once the rows are hash-partitioned by ticker the whole chain (labels, split,
scaler statistics, scaling, sequence cutting) runs without another shuffle.
Per-ticker scaler statistics are window aggregates rather than a separate
aggregation joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import dynamic_lookback, is_financial_name, is_fund_name, safe_div
from tidemark.operators.indicators import FEATURE_COLUMNS

# Model inputs, in order; the last two exist only when sentiment is available.
MODEL_FEATURES = ["close", "log_returns", "rsi", "sma_50", "volatility_20d",
                  "daily_sentiment_score", "news_volume"]
SENTIMENT_FEATURES = ["daily_sentiment_score", "news_volume"]
SENTIMENT_VALUE_COLUMNS = ["daily_sentiment_score", "sentiment_volatility", "news_volume",
                           "sentiment_ma_5", "sentiment_momentum", "news_volume_ma"]

TRAIN_FRACTION = 0.85
VALIDATION_FRACTION = 0.2
MIN_ROWS = 100
# The lookback rule gives 10, 15 or 20 rows; sequence frames span the largest.
MAX_LOOKBACK = 20


def _by_date():
    return Window.partitionBy("ticker").orderBy("date")


def _whole_ticker():
    return Window.partitionBy("ticker")


def model_features(has_sentiment: bool = True) -> list[str]:
    return MODEL_FEATURES if has_sentiment else [f for f in MODEL_FEATURES
                                                 if f not in SENTIMENT_FEATURES]


def join_sentiment(features: DataFrame, sentiment: DataFrame | None) -> DataFrame:
    """Features left-joined to the daily sentiment table on the exact day.

    The sentiment side has at most one row per calendar day, so it is broadcast.
    Unmatched days get 0 for the score and the news count; the other four
    sentiment columns stay NULL.
    """
    if sentiment is None:
        return features
    joined = features.join(F.broadcast(sentiment.select("date", *SENTIMENT_VALUE_COLUMNS)),
                           "date", "left")
    return joined.withColumns({
        "daily_sentiment_score": F.coalesce("daily_sentiment_score", F.lit(0.0)),
        "news_volume": F.coalesce("news_volume", F.lit(0).cast("bigint")),
    })


def next_return_target(features: DataFrame) -> DataFrame:
    """Recompute log_returns over the given rows and label each with the next one's."""
    lr = F.log(safe_div(F.col("close"), F.lag("close").over(_by_date())))
    df = features.withColumn("log_returns", lr)
    return df.withColumn("target_log_returns", F.lead("log_returns").over(_by_date()))


def _complete(df: DataFrame, required: list[str]) -> Column:
    cond = F.lit(True)
    for c in required:
        present = F.col(c).isNotNull()
        if c == "sma_20":
            present = present | is_fund_name("ticker")
        elif c == "yield_curve_proxy":
            present = present | ~is_financial_name("ticker")
        cond = cond & present
    return cond


def labelled_rows(features: DataFrame, sentiment: DataFrame | None) -> DataFrame:
    """Features with the next-row target and, when given, sentiment; nothing dropped."""
    return join_sentiment(next_return_target(features), sentiment)


def model_rows(features: DataFrame, sentiment: DataFrame | None,
               min_rows: int = MIN_ROWS, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Complete, labelled rows per ticker with a chronological train/test split.

    A row is dropped when any bar, indicator, sentiment or target column is NULL
    (sma_20 only counts for non-fund names, yield_curve_proxy only for financial
    names), so days without news drop out. Tickers with fewer than ``min_rows``
    rows left are dropped; the first floor(0.85 n) rows of each train.
    Pass ``sentiment=None`` for a table without sentiment features.
    """
    has_sentiment = sentiment is not None
    df = labelled_rows(features, sentiment)
    required = [c for c in FEATURE_COLUMNS if c not in ("ticker", "date")]
    required += (SENTIMENT_VALUE_COLUMNS if has_sentiment else []) + ["target_log_returns"]
    df = df.filter(_complete(df, required))
    n = F.count(F.lit(1)).over(_whole_ticker())
    df = df.withColumn("_n", n).filter(F.col("_n") >= min_rows)
    split = F.when(F.row_number().over(_by_date()) <= F.floor(F.col("_n") * F.lit(train_fraction)),
                   F.lit("train")).otherwise(F.lit("test"))
    feats = model_features(has_sentiment)
    return df.withColumn("split", split).select("ticker", "date", *feats,
                                                "target_log_returns", "split")


def rows_known_that_day(features: DataFrame, daily: DataFrame, min_rows: int = MIN_ROWS,
                        train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Model rows and lookbacks in which nothing looks ahead of the row's own day.

    Sentiment is that of the same day (0 without news), with nothing filled from later
    days, and the volatility that sets the lookback comes from training rows only. Rows
    need only the model features and the target.
    """
    news = daily.select("date", "daily_sentiment_score", "news_volume")
    rows = next_return_target(features).join(F.broadcast(news), "date", "left").fillna(0, SENTIMENT_FEATURES)
    rows = rows.dropna(subset=[*MODEL_FEATURES, "target_log_returns"])
    rows = rows.withColumn("_n", F.count(F.lit(1)).over(_whole_ticker())).filter(F.col("_n") >= min_rows)
    train = F.row_number().over(_by_date()) <= F.floor(F.col("_n") * F.lit(train_fraction))
    rows = rows.withColumn("split", F.when(train, "train").otherwise("test"))
    volatility = F.stddev_samp(F.when(F.col("split") == "train", F.col("log_returns"))).over(_whole_ticker())
    return (rows.withColumn("volatility", volatility).withColumn("lookback", dynamic_lookback("ticker", "volatility"))
            .select("ticker", "date", *MODEL_FEATURES, "target_log_returns", "split", "volatility", "lookback"))


def with_lookback(rows: DataFrame) -> DataFrame:
    """Add each ticker's return volatility (all its rows) and its sequence length."""
    vol = F.stddev_samp("log_returns").over(_whole_ticker())
    return rows.withColumn("volatility", vol) \
        .withColumn("lookback", dynamic_lookback("ticker", "volatility"))


def ticker_lookback(rows: DataFrame) -> DataFrame:
    """Per ticker: sample deviation of log returns and the chosen lookback."""
    return (rows.groupBy("ticker").agg(F.stddev_samp("log_returns").alias("volatility"))
            .withColumn("lookback", dynamic_lookback("ticker", "volatility")))


def _feature_list(rows: DataFrame) -> list[str]:
    return [f for f in MODEL_FEATURES if f in rows.columns]


def _quartiles(values: Column) -> Column:
    return F.percentile(values, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))


def _robust(q: Column) -> tuple[Column, Column]:
    scale = q[2] - q[0]
    return q[1], F.when(scale == 0, F.lit(1.0)).otherwise(scale)


def fit_robust_scaler(rows: DataFrame, approximate: bool = False,
                      accuracy: int = 10000) -> DataFrame:
    """Per ticker and feature, on training rows: center = median, scale = IQR (0 -> 1).

    Exact quantiles interpolate linearly at zero-based position p(n-1); the
    approximate form uses mergeable quantile sketches with rank error at most
    n / ``accuracy``, for histories too long to hold per group.
    """
    feats = _feature_list(rows)
    train = rows.filter(F.col("split") == "train")
    aggs = []
    for f in feats:
        v = F.col(f).cast("double")
        q = (F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy) if approximate
             else _quartiles(v))
        aggs.append(q.alias(f))
    stats = train.groupBy("ticker").agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("q")) for f in feats])
    long = stats.select("ticker", F.inline(pairs))
    center, scale = _robust(F.col("q"))
    return long.select("ticker", "feature", center.alias("center"), scale.alias("scale"))


def approx_robust_scaler(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    return fit_robust_scaler(rows, approximate=True, accuracy=accuracy)


def scaled_rows(rows: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """x = ((value - center) / scale per feature), with training-row statistics.

    The statistics are window aggregates over each ticker's partition, so no
    join back is needed; test rows use the training rows' values.
    """
    feats = _feature_list(rows)
    rows = rows.withColumns({f"_q_{f}": _quartiles(
        F.when(F.col("split") == "train", F.col(f).cast("double"))).over(_whole_ticker()) for f in feats})
    cols = []
    for f in feats:
        center, scale = _robust(F.col(f"_q_{f}"))
        cols.append((F.col(f).cast("double") - center) / scale)
    keep = [c for c in ("lookback", *carry) if c in rows.columns]
    return rows.select("ticker", "date", "split", F.array(*cols).alias("x"),
                       "target_log_returns", "close", *keep)


def make_sequences(scaled: DataFrame, lookbacks: DataFrame | None = None,
                   max_lookback: int = MAX_LOOKBACK, carry: tuple[str, ...] = (),
                   through_label: bool = False) -> DataFrame:
    """Windows of the previous L scaled rows, labelled with the current row.

    With ``through_label`` a window ends on the labelled row itself, the newest one known
    when its forecast is made.

    Per ticker and split, row i (i > L) gets x = rows i-L .. i-1, oldest first; its
    own target and close are the label. Tickers without both a train and a test
    sequence are dropped. ``lookbacks`` supplies L per ticker when ``scaled``
    carries no ``lookback`` column; ``carry`` names extra columns passed through.
    """
    df = scaled if "lookback" in scaled.columns else scaled.join(
        lookbacks.select("ticker", "lookback"), "ticker")
    w = Window.partitionBy("ticker", "split").orderBy("date")
    newest = 0 if through_label else -1
    history = F.collect_list("x").over(w.rowsBetween(newest + 1 - max_lookback, newest))
    df = df.withColumn("_h", history).filter(F.size("_h") >= F.col("lookback"))
    df = df.withColumn("x", F.slice("_h", -F.col("lookback"), F.col("lookback")))
    has_train = F.max((F.col("split") == "train").cast("int")).over(_whole_ticker())
    has_test = F.max((F.col("split") == "test").cast("int")).over(_whole_ticker())
    df = df.withColumns({"_tr": has_train, "_te": has_test})
    df = df.filter((F.col("_tr") == 1) & (F.col("_te") == 1))
    return df.select("ticker", "date", "split", F.col("lookback").cast("int").alias("lookback"),
                     "x", "target_log_returns", "close", *carry)


def validation_split(sequences: DataFrame, fraction: float = VALIDATION_FRACTION) -> DataFrame:
    """First floor(0.8 m) of a ticker's m training sequences fit; the rest validate."""
    train = sequences.filter(F.col("split") == "train")
    m = F.count(F.lit(1)).over(_whole_ticker())
    fit = F.row_number().over(_by_date()) <= F.floor(m * F.lit(1.0 - fraction))
    return train.select("ticker", "date",
                        F.when(fit, F.lit("fit")).otherwise(F.lit("validate")).alias("role"))


def _scaler_arrays(scalers: DataFrame, feats: list[str]) -> DataFrame:
    order = F.array_position(F.array(*[F.lit(f) for f in feats]), F.col("feature"))
    per = (scalers.filter(F.col("feature").isin(feats))
           .groupBy("ticker").agg(F.sort_array(F.collect_list(
               F.struct(order.alias("i"), "center", "scale"))).alias("_s")))
    return per.filter(F.size("_s") == len(feats)).select(
        "ticker", F.col("_s.center").alias("_center"), F.col("_s.scale").alias("_scale"))


def latest_sequence(joined: DataFrame, scalers: DataFrame, lookbacks: DataFrame,
                    has_sentiment: bool = True) -> DataFrame:
    """Each ticker's newest scaled window for serving, ending on its latest complete row.

    ``joined`` is features joined to sentiment. Only tickers with a scaler take
    part; log_returns and volatility_20d are recomputed over their rows, rows
    missing a model feature are dropped, and the last L rows (the newest row
    included) form x. Tickers with fewer than L rows are absent.
    """
    feats = model_features(has_sentiment)
    rows = joined.join(scalers.select("ticker").distinct(), "ticker", "left_semi")
    lr = F.log(safe_div(F.col("close"), F.lag("close").over(_by_date())))
    rows = rows.withColumn("log_returns", lr)
    frame = _by_date().rowsBetween(-19, Window.currentRow)
    vol = F.when(F.count("log_returns").over(frame) == 20,
                 F.stddev_samp("log_returns").over(frame))
    rows = rows.withColumn("volatility_20d", vol).dropna(subset=feats)
    newest_first = F.row_number().over(Window.partitionBy("ticker").orderBy(F.col("date").desc()))
    rows = (rows.withColumn("_r", newest_first).filter(F.col("_r") <= MAX_LOOKBACK)
            .join(lookbacks.select("ticker", "lookback"), "ticker")
            .filter(F.col("_r") <= F.col("lookback")))
    rows = rows.join(_scaler_arrays(scalers, feats), "ticker")
    scaled = F.zip_with(F.array(*[F.col(f).cast("double") for f in feats]), F.col("_center"),
                        lambda v, c: v - c)
    scaled = F.zip_with(scaled, F.col("_scale"), lambda v, s: v / s)
    per = rows.groupBy("ticker", "lookback").agg(
        F.sort_array(F.collect_list(F.struct("date", scaled.alias("x"), "close"))).alias("_w"))
    return (per.filter(F.size("_w") == F.col("lookback"))
            .select("ticker", F.element_at("_w", -1)["date"].alias("last_date"),
                    F.element_at("_w", -1)["close"].alias("last_close"),
                    F.col("lookback").cast("int").alias("lookback"),
                    F.col("_w.x").alias("x")))


def skip_reasons(assets: DataFrame, bars: DataFrame, rows: DataFrame,
                 sequences: DataFrame) -> DataFrame:
    """Why each listed ticker gets no model: no_data, short_history, no_sequences, or NULL."""
    has_bars = bars.select("ticker").distinct().withColumn("_bars", F.lit(True))
    has_rows = rows.select("ticker").distinct().withColumn("_rows", F.lit(True))
    has_seq = sequences.select("ticker").distinct().withColumn("_seq", F.lit(True))
    df = (assets.select("ticker").join(has_bars, "ticker", "left")
          .join(has_rows, "ticker", "left").join(has_seq, "ticker", "left"))
    reason = (F.when(F.col("_bars").isNull(), F.lit("no_data"))
              .when(F.col("_rows").isNull(), F.lit("short_history"))
              .when(F.col("_seq").isNull(), F.lit("no_sequences")))
    return df.select("ticker", reason.alias("reason"))
