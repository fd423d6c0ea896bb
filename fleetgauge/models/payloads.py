"""Detect hostile payloads with a classifier trained on analyst-labelled packets."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    lower,
    regexp_extract_all,
    size,
    when,
    zip_with,
)

from fleetgauge.functions.text import decode_percent_escapes
from fleetgauge.models.fitted import FitResult, save_model
from fleetgauge.operators.skew import join_skewed
from fleetgauge.workspace import checkpoint

# Labelled packets whose id is a multiple of this value are held out for testing.
TEST_EVERY = 5

_TOKEN = r"[\p{L}_]++|[0-9]++|\S"


def classify_payloads(
    packets: DataFrame, packet_labels: DataFrame, model_path: str
) -> FitResult:
    """Assign each packet with a non-empty payload a `score` from 0 to 1, based on the payload only.

    A logistic regression on hashed token unigrams and bigrams, including punctuation, is fitted on
    the 'train' fold and saved to `model_path`. The report includes ROC AUC on the 'test' fold.
    Payloads are scored in their input partitions, without a shuffle.
    """
    payloads = packets.filter(col("payload") != "").select("packet_id", "payload")
    held_out = col("packet_id") % TEST_EVERY == 0
    labelled = join_skewed(payloads, packet_labels.filter(~held_out), "packet_id")
    examples = _with_features(labelled).select("packet_id", "hostile", "features")
    train = checkpoint(
        examples.dropDuplicates(["packet_id"]),
        train_packets=count("*"),
        train_hostile=count_if(col("hostile") == 1),
    )

    if 0 < train.figures["train_hostile"] < train.count:
        estimator = LogisticRegression(
            labelCol="hostile", regParam=1e-3, standardization=False, maxIter=25
        )
        model = save_model(estimator.fit(train.rows), model_path)
        scored = score_payloads(model, payloads)
    else:
        prior = (train.figures["train_hostile"] + 1) / (train.count + 2)
        model = None
        scored = payloads.withColumn("score", lit(prior))

    fold = (
        when(col("hostile").isNull(), "unlabelled")
        .when(held_out, "test")
        .otherwise("train")
    )
    is_test = col("fold") == "test"
    result = checkpoint(
        scored.groupBy("packet_id")
        .agg(F.max("score").alias("score"))
        .join(packet_labels, "packet_id", "left")
        .select("packet_id", "hostile", fold.alias("fold"), "score"),
        test_packets=count_if(is_test),
        test_hostile=count_if(is_test & (col("hostile") == 1)),
    )
    auc = None
    if 0 < result.figures["test_hostile"] < result.figures["test_packets"]:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", labelCol="hostile"
        )
        auc = evaluator.evaluate(result.rows.filter(is_test))
    return FitResult(
        result.rows, model, {**train.figures, **result.figures, "test_auc": auc}
    )


def score_payloads(model: LogisticRegressionModel, packets: DataFrame) -> DataFrame:
    """Add a `score` column to `packets` using a saved model. Payloads must be non-null."""
    scored = model.transform(_with_features(packets))
    return scored.select(
        *packets.columns, vector_to_array(col("probability"))[1].alias("score")
    )


def _with_features(packets: DataFrame) -> DataFrame:
    text = lower(decode_percent_escapes(col("payload")))
    tokens = col("tokens")
    next_tokens = F.slice(tokens, 2, size(tokens))
    bigrams = zip_with(
        tokens, next_tokens, lambda left, right: concat_ws(" ", left, right)
    )
    tokenised = packets.withColumn("tokens", regexp_extract_all(text, lit(_TOKEN), 0))
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=2**16, binary=True
    )
    return hashing_tf.transform(tokenised.withColumn("terms", concat(tokens, bigrams)))
