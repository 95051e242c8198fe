"""Impute a product's category and list price from its name, for sales where the catalog has no value.

Catalog entries whose id is divisible by five form a holdout set. Their predictions are returned alongside the
known values, so accuracy can be evaluated on every run.
"""

from collections.abc import Callable

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    col,
    collect_list,
    concat,
    count,
    exp,
    explode,
    explode_outer,
    flatten,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    ln,
    min_by,
    sort_array,
    stddev,
    struct,
    when,
)

from tillroll.functions.text import words
from tillroll.models import ridge
from tillroll.operators.feeds import stack
from tillroll.operators.lookup import lookup
from tillroll.sources.scratch import materialize

HOLDOUT_DIVISOR = 5

RIDGE_PENALTY = 0.2

# Spark's regression collects full weight vectors on every iteration. Larger vocabularies keep weights in a table.
MAX_HASHED_WORDS = 1024

# For Spark's regression, each word is hashed to two features, so words that collide on one differ on the other.
WEIGHTS_PER_WORD = 16
MAX_ITERATIONS = 1000
TOLERANCE = 1e-4

# Takes the training examples and the rows to score, and returns the latter with a prediction column.
Model = Callable[[DataFrame, DataFrame], DataFrame]


def predict_missing_category(fact: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return a ``predicted_category`` for holdout catalog entries and for sold products without a category."""
    return _fit_and_predict(
        fact, catalog.filter("category IS NOT NULL"), "category", vote_on_category
    )


def estimate_missing_price(fact: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return an ``estimated_price`` for holdout catalog entries and for sold products without a price."""
    return _fit_and_predict(fact, catalog.filter("price > 0"), "price", regress_price)


def vote_on_category(examples: DataFrame, questions: DataFrame) -> DataFrame:
    """Predict a category by weighted word vote, for distinct rows with a ``product_id`` and ``product_name``.

    Each word in the name votes for its most frequent category, weighted by the square of its smoothed share there.
    So "kettle" outweighs "deluxe", and a word seen once has little weight. Every name also gets an empty token,
    which votes for the most common category overall. Weights are integers, so results are deterministic.
    """
    word = explode(array_append(words("product_name"), "")).alias("word")
    smoothed_share = F.max("count") / (F.sum("count") + 2)
    word_votes = (
        examples.select(word, "category")
        .groupBy("word", "category")
        .count()
        .groupBy("word")
        .agg(
            _majority_vote("category", "count").alias("choice"),
            (smoothed_share**2 * 1e9).cast("bigint").alias("weight"),
        )
    )
    return (
        lookup(questions.select("*", word), word_votes, "word", spread_by="product_id")
        .groupBy(*questions.columns, "choice")
        .agg(F.sum("weight").alias("votes"))
        .groupBy(*questions.columns)
        .agg(_majority_vote("choice", "votes").alias("predicted_category"))
    )


def regress_price(examples: DataFrame, questions: DataFrame) -> DataFrame:
    """Add an ``estimated_price`` from a ridge regression of log price on the words in ``product_name``.

    Every word that occurs in at least two examples, such as a brand, grade or product type, is a price multiplier.
    Estimates are clipped to the range of known prices. Rows must be distinct and have a ``product_id``.
    """
    labelled = examples.select("product_id", "product_name", ln("price").alias("label"))
    n_rows, minimum, mean, maximum = labelled.agg(
        count("*"), F.min("label"), avg("label"), F.max("label")
    ).first()
    word_counts = (
        labelled.select(explode(words("product_name")).alias("word"))
        .groupBy("word")
        .count()
    )
    vocabulary = materialize(word_counts.filter("count > 1"))
    n_words = vocabulary.count()
    if not n_words or minimum == maximum:
        return questions.withColumn("estimated_price", exp(lit(mean).cast("double")))

    if n_words <= MAX_HASHED_WORDS:
        scored = _predict_from_vector(labelled, questions, vocabulary, n_rows, n_words)
    else:
        scored = _predict_from_table(labelled, questions, vocabulary)
    log_price = least(greatest("prediction", lit(minimum)), lit(maximum))
    return scored.select(*questions.columns, exp(log_price).alias("estimated_price"))


def _predict_from_vector(
    labelled: DataFrame,
    questions: DataFrame,
    vocabulary: DataFrame,
    n_rows: int,
    n_words: int,
) -> DataFrame:
    def add_features(df: DataFrame) -> DataFrame:
        term_pair = when(isnotnull("count"), array("word", concat("word", lit(" "))))
        terms = _aggregate_over_words(
            df, vocabulary, flatten(collect_list(term_pair)).alias("terms")
        )
        n_features = WEIGHTS_PER_WORD * n_words
        return HashingTF(
            inputCol="terms", outputCol="features", numFeatures=n_features
        ).transform(terms)

    regression = LinearRegression(
        regParam=RIDGE_PENALTY / n_rows,
        standardization=False,
        solver="l-bfgs",
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    model = regression.fit(add_features(labelled))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"The price model did not converge in {MAX_ITERATIONS} iterations"
        )
    return model.transform(add_features(questions))


def _predict_from_table(
    labelled: DataFrame, questions: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    known_words = collect_list(when(isnotnull("count"), col("word"))).alias("words")
    # Match the penalty in Spark's regression: it divides by the label standard deviation, and a word has two weights.
    penalty = RIDGE_PENALTY / labelled.agg(stddev("label")).first()[0] / 2
    weights = ridge.fit_word_weights(
        _aggregate_over_words(labelled, vocabulary, known_words),
        penalty,
        TOLERANCE,
        MAX_ITERATIONS,
    )
    intercept = weights.filter(col("word") == ridge.INTERCEPT).first().weight
    # Sum in sorted order so that identical names get identical floating-point results.
    prediction = aggregate(
        sort_array(collect_list("weight")), lit(intercept), lambda acc, x: acc + x
    )
    return _aggregate_over_words(questions, weights, prediction.alias("prediction"))


def _aggregate_over_words(
    df: DataFrame, word_lookup: DataFrame, agg_expr: Column
) -> DataFrame:
    """Join the words in each row's ``product_name`` to ``word_lookup`` and add ``agg_expr`` computed over them."""
    exploded = df.select("*", explode_outer(words("product_name")).alias("word"))
    return (
        lookup(exploded, word_lookup, "word", spread_by="product_id")
        .groupBy(*df.columns)
        .agg(agg_expr)
    )


def _fit_and_predict(
    fact: DataFrame, labelled_catalog: DataFrame, target: str, model: Model
) -> DataFrame:
    product_columns = ("product_id", "product_name")
    split = when(col("product_id") % HOLDOUT_DIVISOR == 0, "holdout").otherwise(
        "training"
    )
    examples = labelled_catalog.select(split.alias("kind"), *product_columns, target)
    unlabelled = (
        fact.filter(isnull(target))
        .select(lit("missing").alias("kind"), *product_columns)
        .distinct()
    )
    dataset = materialize(stack([examples, unlabelled])).filter(
        "product_name IS NOT NULL"
    )
    rows_to_score = dataset.filter("kind <> 'training'").withColumnRenamed(
        target, f"known_{target}"
    )
    return model(dataset.filter("kind = 'training'"), rows_to_score)


def _majority_vote(candidate: str, votes: str) -> Column:
    """Build an aggregate that returns the non-null candidate with the most votes, breaking ties by smallest value."""
    return min_by(candidate, when(isnotnull(candidate), struct(-col(votes), candidate)))
