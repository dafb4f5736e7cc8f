"""Train, save and apply classifiers over token features."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from senseweave.primitives.joins import lookup
from senseweave.sources.sinks import write_table
from senseweave.sources.storage import checkpoint

# Feature hashing keeps the regression model's size independent of the vocabulary size.
HASHED_FEATURES = 2**15
REGULARIZATION = 1e-3
MAX_ITERATIONS = 25
SMOOTHING = 0.1

_TRAINING_FILTER = "NOT held_out AND label IS NOT NULL"
_TOKENS_AND_NULL = "array_union(tokens, array(NULL))"


def learn_probability(examples: DataFrame, model_dir: str) -> DataFrame:
    """Fit and save a binary logistic regression, then predict each example's ``probability``.

    If the training set is empty, no model is saved and the probability is 0.5.
    """
    examples = checkpoint(examples)
    train_df = _hash_features(examples.filter(_TRAINING_FILTER))
    if train_df.isEmpty():
        return examples.drop("tokens").withColumn("probability", F.lit(0.5))
    estimator = LogisticRegression(
        labelCol="target",
        regParam=REGULARIZATION,
        maxIter=MAX_ITERATIONS,
        standardization=False,
    )
    estimator.fit(train_df.withColumn("target", F.col("label").cast("double"))).save(
        model_dir
    )
    return predict_probability(examples, model_dir)


def predict_probability(examples: DataFrame, model_dir: str) -> DataFrame:
    """Score examples with a saved model, replacing ``tokens`` with ``probability``."""
    scored = LogisticRegressionModel.load(model_dir).transform(_hash_features(examples))
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return scored.select(*examples.drop("tokens").columns, probability)


def learn_class(examples: DataFrame, model_dir: str) -> DataFrame:
    """Fit and save a naive Bayes model in one pass, then add each example's ``predicted`` label.

    The model is a table with one row per observed (label, token) pair, so it scales to any
    number of string labels. If the training set is empty, the prediction is null.
    """
    examples = checkpoint(examples)
    # Add a null token to every example so that its count gives the number of examples per label.
    label_tokens = examples.filter(_TRAINING_FILTER).selectExpr(
        "label", f"explode({_TOKENS_AND_NULL}) AS token"
    )
    counts = checkpoint(
        label_tokens.groupBy("label", "token").agg(F.count("*").alias("uses"))
    )
    vocab_size = counts.select("token").distinct().count()
    label_stats = counts.groupBy("label").agg(
        F.expr("ln(sum(if(token IS NULL, uses, 0))) AS prior"),
        F.expr(
            f"ln(sum(if(token IS NULL, 0, uses)) / {SMOOTHING}D + {vocab_size}) AS token_cost"
        ),
    )
    token_gains = counts.selectExpr(
        "label", "token", f"ln(1 + uses / {SMOOTHING}D) AS gain"
    )
    write_table(lookup(token_gains, label_stats, ["label"], ["token"]), model_dir)
    return predict_class(examples, model_dir)


def predict_class(examples: DataFrame, model_dir: str) -> DataFrame:
    """Classify examples with a saved model, replacing ``tokens`` with the ``predicted`` label.

    Picks the most likely label seen with any of the tokens, falling back to the majority class.
    """
    model = examples.sparkSession.read.parquet(model_dir)
    majority_label = model.agg(F.expr("min_by(label, (-prior, label))")).first()[0]
    examples = examples.withColumn("tokens", F.sort_array(F.array_distinct("tokens")))
    hashed = examples.withColumn("wording", F.sha2(F.to_json("tokens"), 256))
    token_sets = hashed.select("wording", "tokens").distinct()
    tokens = token_sets.selectExpr(
        "wording", "size(tokens) AS length", "explode(tokens) AS token"
    )
    matched = lookup(
        tokens, model.filter("token IS NOT NULL"), ["token"], ["wording"]
    ).dropna()
    # Integer sums are order-independent, which keeps tie-breaking deterministic.
    score_sql = "sum(bigint(1e9 * gain)) + max(bigint(1e9 * (prior - length * token_cost))) AS score"
    scores = matched.groupBy("wording", "label").agg(F.expr(score_sql))
    best_labels = scores.groupBy("wording").agg(
        F.expr("min_by(label, (-score, label)) AS best")
    )
    predicted = F.coalesce("best", F.lit(majority_label)).alias("predicted")
    output_cols = examples.drop("tokens").columns
    return lookup(hashed.drop("tokens"), best_labels, ["wording"], output_cols).select(
        *output_cols, predicted
    )


def _hash_features(examples: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=HASHED_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(examples)
