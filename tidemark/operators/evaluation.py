"""Blending, price errors and the direction-weighted loss, per ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import MACHINE_EPSILON, direction_weighted_error, returns_to_price
from tidemark.operators.neighbors import K_NEIGHBORS, dealt, neighbor_rows

BLEND_WEIGHT = 0.7
RECENT_PREDICTIONS = 80


def previous_return(rows: DataFrame) -> DataFrame:
    """Add ``base``: the unscaled log return of the previous row in the same split,
    i.e. the last row inside the window that ends just before the label row."""
    w = Window.partitionBy("ticker", "split").orderBy("date")
    return rows.withColumn("base", F.lag("log_returns").over(w))


def blend_predictions(neighbor_rows: DataFrame, weight: float = BLEND_WEIGHT) -> DataFrame:
    """blended = weight * base + (1 - weight) * neighbour bias, per test window.

    ``neighbor_rows`` carries the test row's ``base``, ``close`` and
    ``target_log_returns`` on each neighbour row, so this is a single
    aggregation with no join back to the sequences.
    """
    per = neighbor_rows.groupBy("ticker", "date").agg(
        F.first("base").alias("base"), F.avg("neighbor_target").alias("neighbor_bias"),
        F.first("close").alias("close"), F.first("target_log_returns").alias("target_log_returns"))
    return per.withColumn("blended", F.lit(weight) * F.col("base")
                          + F.lit(1.0 - weight) * F.col("neighbor_bias"))


def with_prices(df: DataFrame, predicted: str) -> DataFrame:
    """actual_price and pred_price from the label row's close."""
    return df.withColumns({"actual_price": returns_to_price("close", "target_log_returns"),
                           "pred_price": returns_to_price("close", predicted)})


def price_errors(df: DataFrame, actual: str = "actual_price", pred: str = "pred_price") -> DataFrame:
    """Per ticker: MAPE (percent), RMSE, MAE and R-squared of predicted prices.

    R-squared is NULL below two rows; with constant actuals it is 1 when every
    prediction is exact and 0 otherwise.
    """
    a, p = F.col(actual), F.col(pred)
    err = a - p
    agg = df.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("_n"),
        (F.lit(100.0) * F.avg(F.abs(err) / F.greatest(F.abs(a), F.lit(MACHINE_EPSILON))))
        .alias("mape"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(a) * F.count(a)).alias("_sst"))
    r2 = (F.when(F.col("_n") < 2, F.lit(None).cast("double"))
          .when(F.col("_sst") == 0, F.when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(F.lit(1.0) - F.col("_sse") / F.col("_sst")))
    return agg.select("ticker", "mape", "rmse", "mae", r2.alias("r2_score"))


def no_change_baseline(sequences: DataFrame) -> DataFrame:
    """Price errors of predicting no change over the test sequences."""
    test = sequences.filter(F.col("split") == "test")
    priced = test.withColumns({"actual_price": returns_to_price("close", "target_log_returns"),
                               "pred_price": F.col("close")})
    return price_errors(priced)


def directional_loss(df: DataFrame, y: str = "target_log_returns", p: str = "blended") -> DataFrame:
    """Per ticker, the mean direction-weighted absolute error."""
    return df.groupBy("ticker").agg(
        F.avg(direction_weighted_error(F.col(y), F.col(p))).alias("directional_loss"))


def recent_predictions(priced: DataFrame, n: int = RECENT_PREDICTIONS) -> DataFrame:
    """Last ``n`` actual and predicted prices per ticker."""
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(F.col("date").desc()))
    return (priced.withColumn("_r", rank).filter(F.col("_r") <= n)
            .select("ticker", "date", "actual_price", "pred_price"))


def trading_results(df: DataFrame, forecast: str = "blended", actual: str = "target_log_returns") -> DataFrame:
    """Per ticker, what trading on the forecasts would have earned, beside simply holding.

    The asset is held on rows whose forecast is above 0, without costs. Values are
    followed as running sums of log returns; the drawdown is the largest fall below the
    highest value so far, the start included.
    """
    gain = F.when(F.col(forecast) > 0, F.col(actual)).otherwise(0.0)
    so_far = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumn("_value", F.sum(gain).over(so_far))
    df = df.withColumn("_fall", F.greatest(F.lit(0.0), F.max("_value").over(so_far)) - F.col("_value"))
    return df.groupBy("ticker").agg(
        F.count("*").alias("test_rows"), F.count_if(F.col(forecast) > 0).alias("held_rows"),
        F.avg((F.signum(forecast) == F.signum(actual)).cast("double")).alias("hit_rate"),
        F.expm1(F.sum(gain)).alias("strategy_return"), F.expm1(F.sum(actual)).alias("holding_return"),
        (-F.expm1(-F.max("_fall"))).alias("max_drawdown"))


def portfolio_results(df: DataFrame, n: int = 10, forecast: str = "blended",
                      actual: str = "target_log_returns") -> DataFrame:
    """Per day, one portfolio that holds the ``n`` assets with the best forecasts above 0.

    Equal forecasts go to the smaller ticker. Held assets weigh the same and there are no
    costs; a day without one earns 0. ``df`` is read twice, so pass a stored table. Only the
    result, one row per day, is followed from day to day in one task.
    """
    rows = df.select("ticker", "date", F.col(forecast).alias("forecast"), F.expm1(actual).alias("gain"))
    market = rows.groupBy("date").agg(F.count("*").alias("candidates"), F.avg("gain").alias("market_return"))
    best = F.row_number().over(Window.partitionBy("date").orderBy(F.desc("forecast"), "ticker"))
    held = rows.filter("forecast > 0").withColumn("place", best).filter(F.col("place") <= n)
    held = held.groupBy("date").agg(F.sort_array(F.collect_list(F.struct("place", "ticker"))).alias("held"),
                                    F.avg("gain").alias("portfolio_return"))
    days = market.join(held, "date", "left").select(
        "date", "candidates", F.coalesce("held.ticker", F.array().cast("array<string>")).alias("holdings"),
        F.coalesce("portfolio_return", F.lit(0.0)).alias("portfolio_return"), "market_return")
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.withColumn("portfolio_value", F.product(1 + F.col("portfolio_return")).over(so_far))
    highest = F.greatest(F.lit(1.0), F.max("portfolio_value").over(so_far))
    return days.withColumn("drawdown", 1 - F.col("portfolio_value") / highest)


def tuned_blend(sequences: DataFrame, roles: DataFrame, neighbor_counts: tuple[int, ...] = (5, 10, 20, 40),
                steps: int = 10, default: tuple[int, float] = (K_NEIGHBORS, 1 - BLEND_WEIGHT)) -> DataFrame:
    """Each ticker's best neighbour count and weight of the neighbour bias, and its test error.

    ``sequences`` carry ``base``, the prediction that the bias is blended into; ``roles`` marks
    the training sequences ``fit`` or ``validate``. Every pair of a count and a weight (0 to 1
    in ``steps``) is tried on the ``validate`` sequences with neighbours among the ``fit`` ones,
    so the test period has no say in the choice. Equal errors go to the smaller weight, then
    the smaller count. Tickers with fewer ``fit`` sequences than the largest count are left out.
    ``default`` is the pair to compare with; its count must be among ``neighbor_counts``.
    """
    pairs = [(k, i / steps) for k in neighbor_counts for i in range(steps + 1)]

    def errors(rows: DataFrame, name: str) -> DataFrame:
        near = neighbor_rows(rows, max(neighbor_counts), carry=("base", "target_log_returns"))
        biases = near.groupBy("ticker", "date").agg(
            F.first("base").alias("base"), F.first("target_log_returns").alias("target"),
            *[F.avg(F.when(F.col("rank") <= k, F.col("neighbor_target"))).alias(f"bias_{k}") for k in neighbor_counts])
        tried = [F.struct(F.avg(F.abs((1 - w) * F.col("base") + w * F.col(f"bias_{k}") - F.col("target"))).alias("error"),
                          F.lit(w).alias("weight"), F.lit(k).alias("neighbors")) for k, w in pairs]
        return biases.groupBy("ticker").agg(F.array(*tried).alias(name))

    past = dealt(sequences.drop("split"), "ticker", "date").join(roles, ["ticker", "date"]).withColumn(
        "split", F.when(F.col("role") == "fit", "train").otherwise("test"))
    found = errors(past, "validation").join(errors(sequences, "test"), "ticker").withColumn("best", F.array_min("validation"))

    def test_error(k, w):
        return F.filter("test", lambda e: (e.neighbors == k) & (F.abs(e.weight - w) < 1e-9))[0].error

    return found.select("ticker", "best.neighbors", "best.weight", F.col("best.error").alias("validation_error"),
                        test_error(F.col("best.neighbors"), F.col("best.weight")).alias("test_error"),
                        test_error(*map(F.lit, default)).alias("default_test_error"))
