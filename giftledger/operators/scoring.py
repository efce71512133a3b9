"""Failure-risk scoring of pending online gifts with Spark MLlib.

Settled online gifts (completed or failed) are the training set; the label
is whether the gift failed.  Features use only what is known while a gift
is still pending: its amount, hour of day, the payment method and number of
payment attempts, and how many 'authorized' callbacks its orders received.
A logistic regression is fitted on a seeded 80% split, its AUC measured on
the held-out 20%, and every pending online gift scored.  The feature table
is written once to the shared scratch folder, so the optimiser's passes
read it instead of recomputing the joins behind it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftledger.operators.common import distinct_gifts
from giftledger.session import run_folder
from giftledger.sources.webhooks import parse_webhooks

FEATURES = ["log_amount", "hour", "attempts", "authorized", "self_gift"]


def gift_features(gifts: DataFrame, payments: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per online gift: label (1 failed, 0 completed, NULL pending) and features."""
    g = distinct_gifts(gifts.filter(F.col("type") == "online").select(
        "id", "amount", "status", "created_at", "sender_id", "receiver_id", "type"))
    pays = payments.groupBy(F.col("transaction_id").alias("id")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("payment_method", F.struct(F.col("created_at").isNotNull(), "created_at", "id")).alias("method"))
    hooks = parse_webhooks(deliveries).filter(F.col("parse_status") == "ok")
    orders = payments.select(F.col("gateway_payment_id").alias("order_id"), F.col("transaction_id").alias("id"))
    authorized = (hooks.filter(F.col("event") == "payment.authorized").join(orders, "order_id")
                  .groupBy("id").agg(F.count(F.lit(1)).alias("authorized")))
    r = g.join(pays, "id", "left").join(authorized, "id", "left")
    return r.select(
        F.col("id").alias("gift_id"), "status",
        F.when(F.col("status") == "failed", 1.0).when(F.col("status") == "completed", 0.0).alias("label"),
        F.log1p(F.greatest(F.col("amount").cast("double"), F.lit(0.0))).alias("log_amount"),
        F.coalesce(F.hour("created_at"), F.lit(12)).cast("double").alias("hour"),
        F.coalesce("attempts", F.lit(0)).cast("double").alias("attempts"),
        F.coalesce("authorized", F.lit(0)).cast("double").alias("authorized"),
        (F.col("sender_id") == F.col("receiver_id")).cast("double").alias("self_gift"),
        F.coalesce(F.lower("method"), F.lit("none")).alias("method"))


def fit_failure_model(features: DataFrame, seed: int = 7):
    """Fit the pipeline on 80% of the settled gifts; returns (model, held-out AUC)."""
    settled = features.filter(F.col("label").isNotNull())
    train, test = settled.randomSplit([0.8, 0.2], seed=seed)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="method", outputCol="method_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["method_ix"], outputCols=["method_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=FEATURES + ["method_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=0.01),
    ])
    model = pipeline.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test)) if test.take(1) else None
    return model, auc


def payment_failure_scores(gifts: DataFrame, payments: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Failure probability of every pending online gift, with the model's held-out AUC."""
    spark = gifts.sparkSession
    folder = run_folder(spark, "failure_features")
    gift_features(gifts, payments, deliveries).write.parquet(folder + "/features")
    features = spark.read.parquet(folder + "/features")
    model, auc = fit_failure_model(features)
    pending = features.filter(F.col("status") == "pending")
    scored = model.transform(pending)
    return scored.select("gift_id", vector_to_array("probability")[1].alias("failure_probability"),
                         F.lit(auc).cast("double").alias("model_auc"))
