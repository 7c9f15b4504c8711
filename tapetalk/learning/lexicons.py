"""Learn lexicons from comment text. The vocabulary stays in a DataFrame throughout."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetalk.learning.word_graph import propagate_through_documents, word_occurrences
from tapetalk.operators.delivery import get_latest_posts
from tapetalk.operators.distribution import broadcast_if_small
from tapetalk.workspace import materialize

PROPAGATION_PASSES = 5
MIN_COMMENTS = 5
MIN_EXAMPLES = 20
RIDGE_PENALTY = 0.1
OBJECTIVE_TOLERANCE = 5e-5


def propagate_valences(records: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Infer valences for out-of-lexicon words that appear in at least five comments.

    Runs five passes of label propagation: each comment gets the mean valence of its words, then each
    unknown word gets the mean valence of its comments.
    """
    with word_occurrences(
        get_latest_posts(records).selectExpr("seq AS document", "body")
    ) as occurrences:
        valences = materialize(
            occurrences.groupBy("word")
            .agg(F.count("*").alias("comments"))
            .join(broadcast_if_small(lexicon), "word", "left")
            .selectExpr(
                "word",
                "comments",
                "valence IS NOT NULL AS known",
                "double(zeroifnull(valence)) AS valence",
            )
        )
        for _ in range(PROPAGATION_PASSES):
            means = propagate_through_documents(
                occurrences, valences, "comments", F.avg("valence"), F.avg("held")
            )
            valences = materialize(
                means.selectExpr(
                    "word", "comments", "known", "if(known, valence, passed) AS valence"
                )
            )
    return valences.filter(~F.col("known") & (F.col("comments") >= MIN_COMMENTS)).drop(
        "known"
    )


def fit_market_lexicon(
    impact: DataFrame, records: DataFrame, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Fit a ridge regression of the 30-minute return's sign, with one weight per word in at least twenty examples.

    ``impact`` joins to the comment records on ``seq``. A comment on several tickers yields several examples
    with the same body, so it is stored as one document weighted by its example count, ``copies``.
    """
    documents = materialize(
        impact.filter("return_30m IS NOT NULL")
        .groupBy("seq")
        .agg(
            F.count("*").alias("copies"),
            F.sum(F.signum("return_30m")).alias("signs"),
            F.count_if(F.col("return_30m") != 0).alias("moves"),
        )
        .join(records.select("seq", "body"), "seq")
    )
    num_examples, sign_sum, num_nonzero = documents.select(
        F.sum("copies"), F.sum("signs"), F.sum("moves")
    ).first()
    if not num_examples:
        return impact.sparkSession.createDataFrame(
            [], "word string, examples bigint, weight double"
        )
    mean_sign = sign_sum / num_examples
    initial_residual = (
        F.sum(F.col("signs") - mean_sign * F.col("copies")) / num_examples
    )
    with word_occurrences(
        documents.selectExpr("seq AS document", "copies", "signs", "body")
    ) as occurrences:
        words = occurrences.groupBy("word").agg(
            F.sum("copies").alias("examples"), initial_residual.alias("residual")
        )
        vocabulary = words.filter(F.col("examples") >= MIN_EXAMPLES)
        return _solve_ridge(
            occurrences,
            vocabulary,
            num_examples,
            penalty,
            objective=num_nonzero / num_examples - mean_sign**2,
        )


def _solve_ridge(
    occurrences: DataFrame,
    vocabulary: DataFrame,
    num_examples: int,
    penalty: float,
    objective: float,
) -> DataFrame:
    """Solve ridge regression with the conjugate gradient method, starting from zero weights.

    ``objective`` and each word's ``residual`` are the values at that starting point. Each iteration is one
    pass over the occurrences; the word co-occurrence matrix is never built.
    """
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("image")
    state = materialize(
        vocabulary.withColumns({"direction": residual, "weight": F.lit(0.0)})
    )
    residual_sq = state.select(F.sum(residual**2)).first()[0] or 0.0
    word_agg = F.expr("sum(copies * held)") / num_examples
    # The optimality gap is at most the squared residual norm divided by the penalty.
    while residual_sq / penalty > OBJECTIVE_TOLERANCE * objective:
        propagated = propagate_through_documents(
            occurrences, state, "examples", F.sum(direction), word_agg
        )
        state = materialize(
            propagated.withColumn("image", F.col("passed") + penalty * direction).drop(
                "passed"
            )
        )
        curvature, cross_term, matvec_sq = state.select(
            *(F.sum(vec * matvec) for vec in (direction, residual, matvec))
        ).first()
        step = residual_sq / curvature
        next_residual_sq = residual_sq - 2 * step * cross_term + step**2 * matvec_sq
        updates = {
            "weight": F.col("weight") + step * direction,
            "residual": residual - step * matvec,
            "direction": residual
            - step * matvec
            + next_residual_sq / residual_sq * direction,
        }
        state = state.withColumns(updates).drop("image")
        objective = objective - step * residual_sq
        residual_sq = next_residual_sq
    return state.select("word", "examples", "weight")
