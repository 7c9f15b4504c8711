"""Predict a comment's vote score from its text."""

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetalk.functions.text import extract_distinct_lowercase_words
from tapetalk.learning.holdout import with_split
from tapetalk.operators.delivery import get_latest_posts
from tapetalk.operators.sentiment import Scorer
from tapetalk.workspace import materialize

TERM_BUCKETS = 1 << 16
# Regularization strength: a word seen in about this many examples has its weight shrunk by half.
PRIOR_EXAMPLES = 300
# Document-level features are appended as synthetic tokens, repeated according to their rounded value.
TEXT_FEATURES = {
    "#positive": "8 * greatest(body_sentiment_score, 0)",
    "#negative": "8 * greatest(-body_sentiment_score, 0)",
    "#length": "4 * ln(1 + size(words))",
    "#blank": "if(size(words) = 0, 4, 0)",
}


def predict_votes(records: DataFrame, scorer: Scorer) -> DataFrame:
    """Fit a ridge regression of ``ln(1 + votes)`` on the body alone and return ``id, split, target, prediction``.

    The prediction is null if the train split is empty.
    """
    feature_tokens = ", ".join(
        f"array_repeat('{term}', int(round({expr})))"
        for term, expr in TEXT_FEATURES.items()
    )
    comments = materialize(
        scorer.with_scores(get_latest_posts(records), ["body"])
        .withColumn("words", F.expr(extract_distinct_lowercase_words("body")))
        .selectExpr(
            "id",
            "created_utc",
            "ln(1D + greatest(score, 0)) AS target",
            f"concat(words, {feature_tokens}) AS terms",
        )
    )
    hasher = HashingTF(inputCol="terms", outputCol="features", numFeatures=TERM_BUCKETS)
    examples = hasher.transform(with_split(comments, F.col("created_utc")))
    train = examples.filter("split = 'train'")
    if not (train_size := train.count()):
        return examples.selectExpr(
            "id", "split", "target", "double(NULL) AS prediction"
        )
    regression = LinearRegression(
        labelCol="target",
        regParam=PRIOR_EXAMPLES / train_size,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    return (
        regression.fit(train)
        .transform(examples)
        .select("id", "split", "target", "prediction")
    )
