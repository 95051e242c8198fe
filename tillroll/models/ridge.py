"""Distributed ridge regression on binary bag-of-words features, for vocabularies too large to collect or broadcast."""

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    ceil,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from tillroll.sources.scratch import materialize

# Sentinel word appended to every example. Its weight is the intercept, which is not regularised.
INTERCEPT = ""

# Frequent words are salted so that their occurrences do not all land in one task.
USES_PER_SALT = 10_000
USES_PER_TASK = 200_000


def fit_word_weights(
    examples: DataFrame, l2_penalty: float, tolerance: float, max_iterations: int
) -> DataFrame:
    """Fit a ``weight`` per ``word``, minimising the squared errors plus ``l2_penalty`` times the squared weights.

    Each example has a ``label`` and an array of distinct ``words``. Uses conjugate gradients preconditioned by
    word counts, stopping when the gradient norm falls to ``tolerance`` times its initial value. All vectors
    are columns of one DataFrame with a row per word, and each iteration collects only two scalar sums.
    """
    indexed = materialize(
        examples.select(
            monotonically_increasing_id().alias("example"), "words", "label"
        )
    )
    occurrences = indexed.select(
        "example", "label", explode(array_append("words", INTERCEPT)).alias("word")
    )
    label_mean, occurrence_count = indexed.agg(
        avg("label"), F.sum(size("words") + 1)
    ).first()
    is_intercept = col("word") == INTERCEPT
    state = materialize(
        occurrences.groupBy("word").agg(
            count("*").alias("count"),
            ceil(count("*") / USES_PER_SALT).alias("salts"),
            when(is_intercept, 0.0).otherwise(l2_penalty).alias("penalty"),
            when(is_intercept, label_mean).otherwise(0.0).alias("weight"),
            F.sum(col("label") - label_mean).alias("residual"),
            lit(0.0).alias("direction"),
            lit(0.0).alias("effect"),
        )
    )
    salted = (
        occurrences.join(state.select("word", "salts").hint("shuffle_hash"), "word")
        .select("example", "word", pmod(xxhash64("example"), "salts").alias("salt"))
        .repartition(occurrence_count // USES_PER_TASK + 1, "word", "salt")
        .persist()
    )
    try:
        # Populate the cache so that Spark knows its partitioning and can join it without a shuffle.
        salted.count()
        return _run_conjugate_gradient(salted, state, tolerance, max_iterations).select(
            "word", "weight"
        )
    finally:
        salted.unpersist()


def _run_conjugate_gradient(
    occurrences: DataFrame, state: DataFrame, tolerance: float, max_iterations: int
) -> DataFrame:
    """Run the Chronopoulos-Gear variant of conjugate gradients, which needs one pass per iteration."""
    state, slope, curvature = _compute_search_step(occurrences, state)
    threshold, beta = slope * tolerance**2, 0.0
    for _ in range(max_iterations):
        if slope <= threshold:
            return state
        step_size = slope / curvature
        direction = col("step") + beta * col("direction")
        hessian_product = col("step_effect") + beta * col("effect")
        updates = {
            "direction": direction,
            "effect": hessian_product,
            "weight": col("weight") + step_size * direction,
            "residual": col("residual") - step_size * hessian_product,
        }
        state, next_slope, step_curvature = _compute_search_step(
            occurrences, state.withColumns(updates)
        )
        beta, slope = next_slope / slope, next_slope
        curvature = step_curvature - beta**2 * curvature
    raise RuntimeError(
        f"The regression did not converge in {max_iterations} iterations"
    )


def _compute_search_step(
    occurrences: DataFrame, state: DataFrame
) -> tuple[DataFrame, float, float]:
    """Add the preconditioned residual ``step`` and its Hessian product; return the state, slope and curvature."""
    state = state.withColumn("step", col("residual") / (col("count") + col("penalty")))
    salted_steps = state.select(
        "word", "step", explode(sequence(lit(0), col("salts") - 1)).alias("salt")
    )
    # Without the join hints Spark may broadcast the vocabulary, collecting it to the driver on every iteration.
    prediction_deltas = (
        occurrences.join(salted_steps.hint("shuffle_hash"), ["word", "salt"])
        .select(
            "word", F.sum("step").over(Window.partitionBy("example")).alias("shift")
        )
        .groupBy("word")
        .agg(F.sum("shift").alias("shift"))
    )
    step, observation = col("step"), Observation()
    updated_state = materialize(
        state.join(prediction_deltas.hint("shuffle_hash"), "word")
        .withColumn("step_effect", col("shift") + col("penalty") * step)
        .drop("shift")
        .observe(
            observation,
            *[
                F.sum(step * col(name)).alias(name)
                for name in ("residual", "step_effect")
            ],
        )
    )
    return updated_state, observation.get["residual"], observation.get["step_effect"]
