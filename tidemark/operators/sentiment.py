"""Headlines -> finance filter -> scores -> daily market sentiment features.

Headlines carry no ticker: sentiment is one market-wide series keyed by day. The
heavy steps (filter, score, per-day aggregation) are row-parallel or partially
aggregated; only the per-day table, at most one row per calendar day, is
ordered as a whole for the trend columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import news_date, signed_sentiment

# Finance keywords the headline filter looks for (case-insensitive substrings).
FINANCE_KEYWORDS = (
    "Reliance", "TCS", "HDFC", "Infosys", "ICICI", "SBI", "Adani", "Nifty", "Sensex",
    "Bank Nifty", "Gold", "Market", "Economy", "RBI", "Inflation", "GDP", "Profit", "Loss",
)

# How many of the newest headlines the project scores.
LATEST_HEADLINES = 30000

# Label and confidence given to a headline no lexicon term matches.
NO_MATCH_LABEL, NO_MATCH_SCORE = "neutral", 0.7

# The largest lexicon whose terms are each looked for in every title.
SEARCHED_TERMS = 256
# Characters by which the terms of a larger lexicon are looked up in a title.
KEY_CHARS = 4
# The largest lexicon that is sent to all tasks whole; beyond it, both sides are shuffled.
BROADCAST_TERMS = 100_000

SENTIMENT_COLUMNS = ["date", "daily_sentiment_score", "sentiment_volatility", "news_volume",
                     "sentiment_ma_5", "sentiment_momentum", "news_volume_ma"]


def normalize_headlines(raw: DataFrame) -> DataFrame:
    """Accept either column naming of a headline file.

    ``publish_date``/``headline_text`` are kept; a file with ``Date``/``Title``
    is renamed to them. The text is read as a string; a missing title stays NULL.
    """
    if "publish_date" not in raw.columns and "Date" in raw.columns:
        raw = raw.withColumnsRenamed({"Date": "publish_date", "Title": "headline_text"})
    return raw.withColumn("headline_text", F.col("headline_text").cast("string"))


def sort_headlines(df: DataFrame) -> DataFrame:
    """Headlines by day (undated last), then headline_id."""
    return df.orderBy(F.col("date").asc_nulls_last(), F.col("headline_id").asc())


def union_batches(*frames: DataFrame) -> DataFrame:
    """Concatenate headline batches by column name, repeats kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def keyword_match(title: Column, keywords=FINANCE_KEYWORDS) -> Column:
    """True when the lower-cased title contains any lower-cased keyword."""
    keywords = dict.fromkeys(k.lower() for k in keywords)
    if not keywords:
        return F.lit(False)
    # An array of one title, so that it is lower-cased once and not for each keyword.
    found = F.exists(F.array(F.lower(title)), lambda t: reduce(Column.__or__, [t.contains(F.lit(k)) for k in keywords]))
    return F.coalesce(found, F.lit(False))


def filter_headlines(raw: DataFrame, keywords=FINANCE_KEYWORDS) -> DataFrame:
    """Finance headlines with their parsed publication day.

    A keyword may sit inside a longer word ("Turbine" matches RBI); case is
    ignored by comparing lower-cased text. NULL titles never match; repeated
    titles are all kept; text is not altered.
    """
    title = F.col("headline_text").cast("string")
    category = (F.col("headline_category") if "headline_category" in raw.columns
                else F.lit(None).cast("string"))
    return (raw.filter(keyword_match(title, keywords))
            .select("headline_id", news_date("publish_date").alias("date"),
                    title.alias("title"), category.alias("headline_category")))


def require_rows(df: DataFrame, what: str) -> DataFrame:
    if df.isEmpty():
        raise ValueError(f"no rows: {what}")
    return df


def _cut_within_day(rows: DataFrame, keep: int, buckets: int = 1024,
                    small: int = 200_000) -> DataFrame:
    """The ``keep`` rows with the largest headline_id, found by histogram descent.

    Each step counts the candidate ids in ``buckets`` equal ranges (a small
    aggregate), keeps the ranges above the cut whole and narrows to the range
    that holds it. Only bucket counts reach the driver; no task ever holds more
    than ``small`` rows for the final ordering.
    """
    lo_id, hi_id, size = rows.agg(F.min("headline_id"), F.max("headline_id"),
                                  F.count(F.lit(1))).first()
    taken = None
    while True:
        band = rows.filter(F.col("headline_id").between(lo_id, hi_id))
        if size <= small or hi_id - lo_id < buckets:
            top = band.orderBy(F.col("headline_id").desc()).limit(keep)
            return top if taken is None else taken.unionByName(top)
        width = (hi_id - lo_id) // buckets + 1
        hist = (band.groupBy(((F.col("headline_id") - lo_id) / width).cast("long").alias("b"))
                .count().orderBy(F.col("b").desc()).collect())
        above = 0
        for row in hist:
            if above + row["count"] >= keep:
                b_lo = lo_id + row["b"] * width
                b_hi = min(hi_id, b_lo + width - 1)
                whole = rows.filter(F.col("headline_id") > b_hi) \
                    .filter(F.col("headline_id") <= hi_id)
                taken = whole if taken is None else taken.unionByName(whole)
                keep -= above
                lo_id, hi_id, size = b_lo, b_hi, row["count"]
                break
            above += row["count"]


def per_day_counts(filtered: DataFrame) -> DataFrame:
    return filtered.groupBy("date").agg(F.count(F.lit(1)).alias("cnt"))


def latest_headlines(filtered: DataFrame, n: int | None = LATEST_HEADLINES) -> DataFrame:
    """The last ``n`` headlines ordered by day (undated last) then headline_id.

    Undated rows count as newest, so they are kept first, then the newest days;
    the cut may split a day. Whole days are chosen from per-day counts (at most
    one row per calendar day); only the day the cut splits is ordered by id.
    """
    if n is None:
        return filtered
    counts = per_day_counts(filtered)
    newest_first = Window.orderBy(F.col("date").desc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = (counts.withColumn("through", F.sum("cnt").over(newest_first))
            .withColumn("before", F.col("through") - F.col("cnt")).cache())
    whole_days = days.filter(F.col("through") <= n).select(F.col("date").alias("d"))
    whole = filtered.join(F.broadcast(whole_days), F.col("date").eqNullSafe(F.col("d")),
                          "left_semi")
    cut = days.filter((F.col("before") < n) & (F.col("through") > n)).collect()
    if not cut:
        return whole
    day, keep = cut[0]["date"], int(n - cut[0]["before"])
    same_day = F.col("date").isNull() if day is None else (F.col("date") == F.lit(day))
    return whole.unionByName(_cut_within_day(filtered.filter(same_day), keep))


def _parts(size: int, longest: int) -> Column:
    """The title from each position that leaves ``size`` characters, ``longest`` at most."""
    return F.transform(F.sequence(F.lit(1), F.length("title") - size + 1), lambda i: F.substring("title", i, longest))


def score_headlines_lexicon(headlines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Stand-in scorer: the best-scoring lexicon term that the lower-cased title contains.

    Ties go to the smaller term; no match is neutral with confidence 0.7. The
    signed score is +score, -score or 0 by label. Up to ``SEARCHED_TERMS`` terms are looked
    for one after another, the best first. Those of a larger lexicon are found by a join.
    """
    terms = lexicon.select("term", "label", "score").filter(F.length("term") > 0)
    best_first = terms.orderBy(-F.col("score"), "term", "label").limit(SEARCHED_TERMS + 1).collect()
    if len(best_first) > SEARCHED_TERMS:
        scored = _joined_terms(headlines, terms)
    else:
        none = F.lit(None).cast("struct<label: string, score: double>")
        scored = headlines.withColumn("_best", F.transform(F.array(F.lower("title")), lambda t: F.coalesce(
            *[F.when(t.contains(F.lit(r.term)), F.struct(F.lit(r.label).alias("label"), F.lit(r.score).cast("double").alias("score")))
              for r in best_first], none))[0])
    scored = scored.withColumns({
        "label": F.coalesce("_best.label", F.lit(NO_MATCH_LABEL)),
        "score": F.coalesce("_best.score", F.lit(NO_MATCH_SCORE))})
    return scored.select("headline_id", "date", "label", "score",
                         signed_sentiment("label", "score").alias("sentiment_score"))


def _joined_terms(headlines: DataFrame, terms: DataFrame) -> DataFrame:
    """Headlines with ``_best``, the best term found from any position of the title.

    Terms are joined on their first ``KEY_CHARS`` characters. Shorter terms are keyed by all
    of theirs, so they do not widen the search for longer ones.
    """
    terms = terms.withColumn("key", F.substring("term", 1, KEY_CHARS))
    sizes = terms.agg(F.sort_array(F.collect_set(F.length("key"))), F.max(F.length("term")), F.count("*")).first()
    # Spark would underestimate the exploded titles and might broadcast them instead.
    terms = F.broadcast(terms) if sizes[2] <= BROADCAST_TERMS else terms.hint("merge")
    # Dealt over all tasks, because every position of a title is looked at.
    titles = headlines.select("headline_id", F.lower("title").alias("title")).repartition("headline_id")
    parts = [titles.filter(F.length("title") >= size).select("headline_id", F.explode(_parts(size, sizes[1] if size == KEY_CHARS else size)).alias("part"))
             .select("headline_id", "part", F.substring("part", 1, size).alias("key")) for size in sizes[0] or [KEY_CHARS]]
    found = reduce(DataFrame.unionByName, [p.join(terms.filter(F.length("key") == size), "key").filter(F.col("part").startswith(F.col("term")))
                                           for p, size in zip(parts, sizes[0] or [KEY_CHARS])])
    best = found.groupBy("headline_id").agg(F.min(F.struct(-F.col("score"), "term", "label", "score")).alias("_best"))
    return headlines.join(best, "headline_id", "left")


def score_headlines_model(headlines: DataFrame, model: DataFrame) -> DataFrame:
    """Label by a trained linear model: the weights of a title's words and word pairs, in thousandths.

    The label with the highest sum wins and its softmax share is the confidence; neutral
    wins ties, then positive. A title without known terms is neutral.
    """
    words = F.filter(F.split(F.lower("title"), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")
    pairs = F.transform("words", lambda w, i: F.concat(w, F.lit(" "), F.get("words", i + 1)))
    terms = (headlines.select("headline_id", words.alias("words"))
             .select("headline_id", F.explode(F.concat("words", pairs)).alias("term")))
    labels = ["neutral", "positive", "negative"]
    sums = terms.join(model, "term").groupBy("headline_id").agg(*[(F.sum(c) / 1000).alias(c) for c in labels])
    scored = headlines.join(sums, "headline_id", "left").withColumns({c: F.coalesce(c, F.lit(0.0)) for c in labels})
    best = F.greatest(*labels)
    scored = scored.withColumns({
        "label": F.when(F.col("neutral") == best, "neutral").when(F.col("positive") == best, "positive").otherwise("negative"),
        "score": 1 / sum(F.exp(F.col(c) - best) for c in labels)})
    return scored.select("headline_id", "date", "label", "score", signed_sentiment("label", "score").alias("sentiment_score"))


def daily_sentiment_stats(scores: DataFrame) -> DataFrame:
    """Per publication day: mean, sample deviation and count of signed scores."""
    return (scores.filter(F.col("date").isNotNull()).groupBy("date")
            .agg(F.avg("sentiment_score").alias("daily_sentiment_score"),
                 F.stddev_samp("sentiment_score").alias("sentiment_volatility"),
                 F.count(F.lit(1)).alias("news_volume")))


def daily_sentiment(scores: DataFrame) -> DataFrame:
    """Mean signed score per publication day (neutral counts as 0)."""
    return daily_sentiment_stats(scores).select("date", "daily_sentiment_score")


def sentiment_trend(daily: DataFrame, n: int = 5) -> DataFrame:
    """5-day means and momentum over days with news, then gap filling.

    Each column is forward filled, then back filled, then 0. The window spans the
    whole per-day table, which has at most one row per calendar day.
    """
    by_day = Window.orderBy("date")
    frame = by_day.rowsBetween(-(n - 1), Window.currentRow)
    full = F.count(F.lit(1)).over(frame) == n
    df = daily.withColumns({
        "sentiment_ma_5": F.when(full, F.avg("daily_sentiment_score").over(frame)),
        "news_volume_ma": F.when(full, F.avg("news_volume").over(frame)),
    })
    df = df.withColumn("sentiment_momentum",
                       F.col("daily_sentiment_score") - F.col("sentiment_ma_5"))
    before = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    filled = {c: F.coalesce(F.col(c), F.last(c, ignorenulls=True).over(before),
                            F.first(c, ignorenulls=True).over(after), F.lit(0).cast(t))
              for c, t in [("daily_sentiment_score", "double"),
                           ("sentiment_volatility", "double"), ("news_volume", "bigint"),
                           ("sentiment_ma_5", "double"), ("sentiment_momentum", "double"),
                           ("news_volume_ma", "double")]}
    return df.withColumns(filled).select(*SENTIMENT_COLUMNS)


def sentiment_from_filtered(filtered: DataFrame, lexicon: DataFrame,
                            n: int | None = LATEST_HEADLINES) -> DataFrame:
    """Finance headlines -> daily sentiment feature table (latest n, score, trend, fill)."""
    require_rows(filtered, "no headline matches a keyword")
    latest = latest_headlines(filtered, n)
    return sentiment_trend(daily_sentiment_stats(score_headlines_lexicon(latest, lexicon)))


def build_sentiment(raw: DataFrame, lexicon: DataFrame, n: int | None = LATEST_HEADLINES,
                    keywords=FINANCE_KEYWORDS) -> DataFrame:
    """Raw headlines -> daily sentiment feature table (filter, latest n, score, trend, fill)."""
    return sentiment_from_filtered(filter_headlines(raw, keywords), lexicon, n)


def news_since_last_row(rows: DataFrame, scores: DataFrame) -> DataFrame:
    """Each row with the headlines dated after its ticker's previous row, up to its own day.

    Adds ``sentiment``, their mean score, and ``news_volume``; a ticker's first row and rows
    without headlines are left out. News of weekends and holidays so counts for the next
    trading row. Tickers share most of their calendar, so each span between two days is
    added up once for all of them. Scores are added as decimals, so that equal ones have
    equal means.
    """
    rows = rows.withColumn("after", F.lag("date").over(Window.partitionBy("ticker").orderBy("date"))).filter("after is not null")
    days = scores.filter("date is not null").groupBy(F.col("date").alias("day")).agg(
        F.sum(F.col("sentiment_score").cast("decimal(20,12)")).alias("total"), F.count("*").alias("n"))
    spans = rows.select("after", "date").distinct()
    spans = (spans.withColumn("day", F.explode(F.sequence(F.date_add("after", 1), F.col("date")))).join(days, "day")
             .groupBy("after", "date").agg((F.sum("total") / F.sum("n")).cast("double").alias("sentiment"), F.sum("n").alias("news_volume")))
    return rows.join(spans, ["after", "date"]).drop("after")


def news_return_correlation(rows: DataFrame, scores: DataFrame) -> DataFrame:
    """Per ticker: does the news since the last row foretell the next return?

    ``days`` and ``news_volume`` count what the correlation is taken over. It is NULL below two
    days, and when the news or the returns are the same throughout.
    """
    found = news_since_last_row(rows, scores).filter("target_log_returns is not null").groupBy("ticker").agg(
        F.count("*").alias("days"), F.sum("news_volume").alias("news_volume"), F.try_divide(
            F.covar_pop("sentiment", "target_log_returns"), F.stddev_pop("sentiment") * F.stddev_pop("target_log_returns")).alias("r"),
        ((F.min("sentiment") < F.max("sentiment")) & (F.min("target_log_returns") < F.max("target_log_returns"))).alias("varies"))
    return rows.select("ticker").distinct().join(found, "ticker", "left").select(
        "ticker", F.coalesce("days", F.lit(0)).alias("days"), F.coalesce("news_volume", F.lit(0)).alias("news_volume"),
        F.when(F.col("varies"), F.col("r")).alias("correlation"))
