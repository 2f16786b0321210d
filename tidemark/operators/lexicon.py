"""Learn a sentiment lexicon from how the market moved after headlines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.dataset import TRAIN_FRACTION

WORD = r"[\p{L}\p{M}\p{N}]+"


def market_returns(rows: DataFrame) -> DataFrame:
    """Per day, the mean next return of all tickers that have one."""
    return rows.filter("target_log_returns is not null").groupBy("date").agg(F.avg("target_log_returns").alias("market_return"))


def _market_days(headlines: DataFrame, market: DataFrame, train_fraction: float) -> DataFrame:
    """Each headline ``date`` with its market ``day``, that day's headlines, return and part.

    A headline belongs to the first market day on or after its date. Everything here has at
    most one row per calendar day. ``move`` is the day's return less the mean of its part.
    """
    news = headlines.groupBy("date").agg(F.count("*").alias("n"))
    dates = news.join(market, "date", "full")
    on_or_after = Window.orderBy("date").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    dates = dates.withColumn("day", F.first(F.when(F.col("market_return").isNotNull(), F.struct("date", "market_return")),
                                            ignorenulls=True).over(on_or_after))
    dates = dates.filter("n is not null and day is not null").select("date", "n", "day.*").toDF("date", "n", "day", "market_return")
    place, everything = F.dense_rank().over(Window.orderBy("day")), Window.partitionBy(F.lit(0))
    dates = dates.withColumn("place", place)
    dates = dates.withColumn("learning", F.col("place") <= F.floor(F.lit(train_fraction) * F.max("place").over(everything)))
    days = dates.groupBy("day", "learning", "market_return").agg(F.sum("n").alias("day_headlines"))
    part = Window.partitionBy("learning")
    days = days.withColumns({
        "move": F.col("market_return") - F.avg("market_return").over(part), "part_days": F.count("*").over(part),
        "moves": F.min("market_return").over(part) < F.max("market_return").over(part)})
    days = days.withColumn("spread", F.when(F.col("moves"), F.sum(F.col("move") * F.col("move")).over(part)))
    return dates.select("date", "day").join(days.drop("market_return", "moves"), "day")


def _correlation(part: Column) -> Column:
    """Pearson correlation of a word's daily share with the market's moves over one part.

    Only days with the word have a row. The others have a share of 0, and are added to the
    mean and deviation in closed form.
    """
    share, move = F.when(part, F.col("share")), F.when(part, F.col("move"))
    seen, n = F.count(share), F.max(F.when(part, F.col("part_days")))
    squares = F.var_pop(share) * seen + F.avg(share) * F.avg(share) * seen * (n - seen) / n
    varies = (seen < n) | (F.min(share) < F.max(share))
    return F.when(varies, F.sum(share * move) / F.sqrt(squares * F.max(F.when(part, F.col("spread")))))


def learn_lexicon(headlines: DataFrame, market: DataFrame, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Which words of headlines (``date, title``) come before rising or falling markets?

    ``market`` has one row per day: ``date, market_return``, the return that follows it. Per
    word, ``correlation`` is that of its share of a day's headlines with the day's return over
    the first ``train_fraction`` of the days, ``test_correlation`` that over the rest; each is
    NULL where either side never varies. A word beyond two standard errors is ``positive`` or
    ``negative``, any other ``neutral``. ``headlines`` counts the learning headlines with the
    word. Case and repeats within a title don't count. Undated headlines, and those after the
    last market day, are left out.
    """
    headlines = headlines.filter("date is not null")
    days = _market_days(headlines, market, train_fraction)
    words = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("title"), F.lit(WORD), F.lit(0))))
    uses = headlines.select("date", words.alias("term")).groupBy("date", "term").agg(F.count("*").alias("uses"))
    # One row per calendar day, so this side is small whatever the number of headlines.
    uses = uses.join(F.broadcast(days), "date").groupBy(
        "term", "day", "learning", "move", "part_days", "spread", "day_headlines").agg(F.sum("uses").alias("uses"))
    learning = F.col("learning")
    found = uses.withColumn("share", F.col("uses") / F.col("day_headlines")).groupBy("term").agg(
        F.coalesce(F.sum(F.when(learning, F.col("uses"))), F.lit(0)).alias("headlines"),
        _correlation(learning).alias("correlation"),
        (2 / F.sqrt(F.max(F.when(learning, F.col("part_days"))))).alias("bound"),
        _correlation(~learning).alias("test_correlation"))
    label = (F.when(F.col("correlation") > F.col("bound"), "positive")
             .when(F.col("correlation") < -F.col("bound"), "negative").otherwise("neutral"))
    return found.filter("headlines > 0").select("term", "headlines", "correlation", label.alias("label"), "test_correlation")


def as_lexicon(words: DataFrame) -> DataFrame:
    """The telling words in the form that headline scoring takes: ``term, label, score``."""
    return words.filter("label != 'neutral'").select("term", "label", F.abs("correlation").alias("score"))
