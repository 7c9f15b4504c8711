"""Models that predict the next hour's return from the current hour's discussion. Inputs are the hourly facts."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapetalk.functions.numbers import all_non_constant
from tapetalk.functions.time import HOUR
from tapetalk.learning.holdout import with_split
from tapetalk.workspace import materialize

MIN_EXAMPLES = 10
MAX_COLLINEARITY = 0.999
WEIGHT_PENALTY = 0.005


def with_next_return(facts: DataFrame) -> DataFrame:
    """Add the ticker's return exactly one hour later as ``target``, dropping rows that have none."""
    next_hour_window = (
        Window.partitionBy("ticker")
        .orderBy(F.unix_seconds("hour"))
        .rangeBetween(HOUR, HOUR)
    )
    return facts.withColumn(
        "target", F.max("hour_return").over(next_hour_window)
    ).filter("target IS NOT NULL")


def compute_sentiment_beta(facts: DataFrame) -> DataFrame:
    """Fit a per-ticker OLS regression of the next hour's return ``y`` on this hour's sentiment ``s`` and return ``r``.

    With two predictors there is a closed-form solution in the covariances, so one aggregation fits all tickers.
    The coefficients are null where a series is constant or the predictors are nearly collinear.
    """
    is_solvable = F.col("all_vary") & (
        F.abs("sr") <= MAX_COLLINEARITY * F.expr("sqrt(ss * rr)")
    )
    return (
        with_next_return(facts)
        .selectExpr("ticker", "mean_sentiment AS s", "hour_return AS r", "target AS y")
        .dropna()
        .groupBy("ticker")
        .agg(
            F.count("*").alias("examples"),
            all_non_constant("s", "r", "y").alias("all_vary"),
            *(F.avg(name).alias(f"mean_{name}") for name in ("s", "r", "y")),
            *(
                F.covar_pop(*pair).alias(pair)
                for pair in ("ss", "rr", "yy", "sr", "sy", "ry")
            ),
        )
        .filter(F.col("examples") >= MIN_EXAMPLES)
        .withColumn("determinant", F.when(is_solvable, F.expr("ss * rr - sr * sr")))
        .withColumn("sentiment_beta", F.expr("(sy * rr - ry * sr) / determinant"))
        .withColumn("return_beta", F.expr("(ry * ss - sy * sr) / determinant"))
        .selectExpr(
            "ticker",
            "examples",
            "mean_y - sentiment_beta * mean_s - return_beta * mean_r AS intercept",
            "sentiment_beta",
            "return_beta",
            "try_divide(sentiment_beta * sy + return_beta * ry, yy) AS r_squared",
        )
    )


def predict_price_direction(facts: DataFrame) -> DataFrame:
    """Predict the probability of a positive next-hour return for each hour with comments.

    Fits a logistic regression on the train split, using the hour's sentiment, log comment count and
    return sign as features. The probability is null unless the train split contains both classes.
    """
    features = F.array(
        "mean_sentiment", F.ln("comments"), F.signum(F.zeroifnull("hour_return"))
    )
    labeled_hours = materialize(
        with_next_return(facts)
        .filter("comments > 0 AND target != 0")
        .select(
            "ticker",
            "hour",
            (F.col("target") > 0).alias("rose"),
            array_to_vector(features).alias("features"),
        )
    )
    examples = with_split(labeled_hours, F.unix_seconds("hour"))
    output_columns = ("ticker", "hour", "split", "rose")
    train = examples.filter("split = 'train'").selectExpr(
        "features", "double(rose) AS label"
    )
    if not train.select(F.min("label") < F.max("label")).first()[0]:
        return examples.selectExpr(*output_columns, "double(NULL) AS probability")
    # Double regParam because MLlib scales the L2 penalty by 1/2.
    model = LogisticRegression(
        regParam=2 * WEIGHT_PENALTY, standardization=False, tol=1e-12, maxIter=500
    ).fit(train)
    return model.transform(examples).select(
        *output_columns, vector_to_array("probability")[1].alias("probability")
    )
