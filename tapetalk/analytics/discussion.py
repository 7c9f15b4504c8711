"""Discussion volume and sentiment per ticker over time. ``comments`` holds rows of the comment table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapetalk.functions.time import HOUR, period_number, utc_day
from tapetalk.operators.delivery import get_latest_posts
from tapetalk.operators.posts import PostAnalyzer
from tapetalk.operators.ranking import top_per_key

TRENDING_TOP_N = 10
EXTREMES_TOP_N = 3
BASELINE_HOURS = 24
SPIKE_STDDEVS = 3
MIN_SPIKE_COMMENTS = 5
HALF_LIFE_HOURS = 2
# Weights within a decay bucket span 2**512, which fits in a double; after three buckets they underflow to zero.
DECAY_BUCKET_HOURS = 512 * HALF_LIFE_HOURS
DECAY_BUCKET_SPAN = 3
REACH_DAYS = 7
# HyperLogLog sketches with 2**14 registers have a standard error below 1%.
HLL_PRECISION = 14


def sentiment_summary(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Compute post counts and mean sentiment per ticker; ``weighted_body`` weights comments by vote score."""
    sentiment = F.col("body_sentiment_score")
    weight = F.greatest("score", F.lit(1))
    submission_stats = submissions.groupBy("ticker").agg(
        F.count("*").alias("submissions"),
        F.avg("title_sentiment_score").alias("mean_title"),
        F.avg("selftext_sentiment_score").alias("mean_selftext"),
    )
    comment_stats = comments.groupBy("ticker").agg(
        F.count("*").alias("comments"),
        F.avg(sentiment).alias("mean_body"),
        (F.sum(sentiment * weight) / F.sum(weight)).alias("weighted_body"),
        F.count_if(sentiment > 0).alias("positive_comments"),
        F.count_if(sentiment < 0).alias("negative_comments"),
    )
    count_columns = ["submissions", "comments"]
    polarity_columns = ["positive_comments", "negative_comments"]
    return (
        submission_stats.join(comment_stats, "ticker", "full")
        .fillna(0, count_columns + polarity_columns)
        .select(
            "ticker",
            *count_columns,
            "mean_title",
            "mean_selftext",
            "mean_body",
            "weighted_body",
            *polarity_columns
        )
    )


def build_forum_rollup(records: DataFrame, analyzer: PostAnalyzer) -> DataFrame:
    """Aggregate daily comments, threads and sentiment by ticker and forum, with subtotals marked ``*``.

    A plain cube would count a comment once per ticker in the subtotals. Instead, each comment is
    exploded into one row per ticker plus a single null-ticker row for the all-tickers subtotal.
    """
    level = F.expr(
        "nvl2(ticker, nvl2(forum, 'ticker_forum', 'ticker'), nvl2(forum, 'forum', 'all'))"
    )
    return (
        get_latest_posts(analyzer.comments(records))
        .filter(F.size("submission_tickers") > 0)
        .selectExpr("*", "explode(array_append(submission_tickers, NULL)) AS ticker")
        .selectExpr("*", "explode(array(lower(subreddit), NULL)) AS forum")
        .groupBy(
            utc_day(F.timestamp_seconds("created_utc")).alias("day"), "ticker", "forum"
        )
        .agg(
            F.count("*").alias("comments"),
            F.count_distinct("submissionid").alias("threads"),
            F.avg("body_sentiment_score").alias("mean_sentiment"),
        )
        .select(
            "day",
            level.alias("level"),
            "ticker",
            "forum",
            "comments",
            "threads",
            "mean_sentiment",
        )
        .fillna("*", ["ticker", "forum"])
    )


def trending(comments: DataFrame) -> DataFrame:
    """Return each day's top ten tickers by comment count, with their previous day's count and rank."""
    previous_row = F.lag(F.struct("day", "comments", "place")).over(
        Window.partitionBy("ticker").orderBy("day")
    )
    previous_day = F.when(
        F.col("earlier.day") == F.date_sub("day", 1), F.col("earlier")
    )
    return (
        comments.groupBy(utc_day("created_utc").alias("day"), "ticker")
        .agg(
            F.count("*").alias("comments"),
            F.avg("body_sentiment_score").alias("mean_sentiment"),
        )
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("day").orderBy(F.desc("comments"), "ticker")
            ),
        )
        .withColumn("earlier", previous_row)
        .filter(F.col("place") <= TRENDING_TOP_N)
        .select(
            "day",
            "ticker",
            "place",
            "comments",
            "mean_sentiment",
            F.zeroifnull(previous_day["comments"]).alias("previous_comments"),
            previous_day["place"].alias("previous_place"),
        )
    )


def mention_spikes(comments: DataFrame) -> DataFrame:
    """Find hours where a ticker's comment count is over three standard deviations above its prior 24-hour mean.

    The comparison is rearranged to use integer arithmetic, so rounding cannot affect borderline hours.
    """
    baseline_window = (
        Window.partitionBy("ticker").orderBy("clock").rangeBetween(-BASELINE_HOURS, -1)
    )
    count = F.col("comments").cast("decimal(13, 0)")
    total = F.zeroifnull("total")
    excess = BASELINE_HOURS * count - total
    scaled_variance = BASELINE_HOURS * F.zeroifnull("squares") - total * total
    return (
        comments.groupBy("ticker", period_number("created_utc", HOUR).alias("clock"))
        .agg(F.count("*").alias("comments"))
        .withColumns(
            {
                "total": F.sum(count).over(baseline_window),
                "squares": F.sum(count * count).over(baseline_window),
            }
        )
        .filter(
            (count >= MIN_SPIKE_COMMENTS)
            & (excess > 0)
            & (excess * excess > SPIKE_STDDEVS**2 * scaled_variance)
        )
        .select(
            "ticker",
            F.timestamp_seconds(F.col("clock") * HOUR).alias("hour"),
            "comments",
            (total.cast("double") / BASELINE_HOURS).alias("baseline_mean"),
            (F.sqrt(scaled_variance) / BASELINE_HOURS).alias("baseline_sd"),
        )
    )


def decayed_sentiment(comments: DataFrame) -> DataFrame:
    """Compute exponentially decayed comment volume and sentiment per ticker and hour, with a two-hour half-life.

    Weighting each hour relative to a fixed origin turns decayed sums into cumulative sums. The origin
    resets for each decay bucket (``era``) to prevent the weights from overflowing.
    """
    age_at_end_of_hour = HOUR - F.pmod(F.unix_seconds("created_utc"), HOUR)
    weight = F.pow(0.5, age_at_end_of_hour / (HALF_LIFE_HOURS * HOUR))
    scale = F.pow(
        2.0, (F.col("clock") - F.col("era") * DECAY_BUCKET_HOURS) / HALF_LIFE_HOURS
    )
    running_window = Window.partitionBy("ticker", "era").orderBy("clock")
    return (
        comments.groupBy("ticker", period_number("created_utc", HOUR).alias("clock"))
        .agg(
            F.sum(weight).alias("weight"),
            F.sum(weight * F.col("body_sentiment_score")).alias("mood"),
        )
        .withColumn(
            "eras_later", F.explode(F.sequence(F.lit(0), F.lit(DECAY_BUCKET_SPAN)))
        )
        .withColumn(
            "era", F.floor(F.col("clock") / DECAY_BUCKET_HOURS) + F.col("eras_later")
        )
        .withColumns(
            {
                name: F.sum(F.col(name) * scale).over(running_window)
                for name in ("weight", "mood")
            }
        )
        .filter("eras_later = 0")
        .select(
            "ticker",
            F.timestamp_seconds(F.col("clock") * HOUR).alias("hour"),
            (F.col("weight") / scale).alias("attention"),
            (F.col("mood") / F.col("weight")).alias("sentiment_index"),
        )
    )


def extreme_comments(comments: DataFrame) -> DataFrame:
    """Return the three most positive and three most negative comments per ticker and day."""
    sentiment = F.col("body_sentiment_score")
    non_neutral = comments.filter(sentiment != 0).withColumns(
        {
            "day": utc_day("created_utc"),
            "side": F.when(sentiment > 0, "positive").otherwise("negative"),
        }
    )
    order = [F.abs(sentiment).desc(), F.desc("score"), "created_utc", "id"]
    top_comments = top_per_key(
        non_neutral, ["ticker", "day", "side"], order, EXTREMES_TOP_N
    )
    return top_comments.select(
        "ticker", "day", "side", "place", "id", "created_utc", "body", sentiment
    )


def estimate_thread_reach(mentions: DataFrame) -> DataFrame:
    """Estimate the number of distinct threads with comments on each ticker, per day and trailing week."""
    week_window = (
        Window.partitionBy("ticker")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - REACH_DAYS, 0)
    )
    return (
        mentions.groupBy("ticker", utc_day("created_utc").alias("day"))
        .agg(
            F.hll_sketch_agg(F.xxhash64("submissionid"), HLL_PRECISION).alias("sketch")
        )
        .select(
            "ticker",
            "day",
            F.hll_sketch_estimate("sketch").alias("threads_day"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(week_window)).alias(
                "threads_week"
            ),
        )
    )
