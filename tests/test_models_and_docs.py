"""Risk models, embeddings and the telemetry thresholds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F


def test_abuse_model_cross_validated_auc(spark, data_root):
    from stockweave.plans import models
    cv = models.cashier_abuse_cv(spark, f"{data_root}/sf0.01")
    assert cv.auc >= 0.65 and len(cv.fold_aucs) == 5
    scored = models.cashier_abuse_model(spark, f"{data_root}/sf0.01")
    bad = scored.filter((F.col("risk_score") < 0) | (F.col("risk_score") > 1)
                        | ((F.col("risk_score") >= 0.5) != (F.col("predicted_label") == "1")))
    assert bad.count() == 0


def test_model_save_keeps_feature_list(spark, small, scratch):
    from stockweave.operators import models as M
    from stockweave.plans import models
    _, train = models.abuse_training_frame(spark, small)
    m = M.fit(train, M.ABUSE_FEATURES)
    M.save_model(m, f"{scratch}/abuse", M.ABUSE_FEATURES)
    feats = [r["feature"] for r in spark.read.parquet(f"{scratch}/abuse_features").orderBy("position").collect()]
    assert feats == M.ABUSE_FEATURES


def test_order_scorer_beats_chance_on_held_out_rows(spark, data_root):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from stockweave.operators import models as M
    from stockweave.plans import models
    _, labelled = models.order_training_frame(spark, f"{data_root}/sf0.01")
    fold = labelled.withColumn("_f", F.pmod(F.xxhash64("transaction_id"), F.lit(5)))
    model = M.fit(fold.filter("_f != 0"), M.ORDER_FEATURES)
    scored = M.score(model, fold.filter("_f = 0"), M.ORDER_FEATURES)
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk_score", labelCol="label").evaluate(scored)
    assert auc > 0.55


def test_scores_equal_the_model_after_an_observation(spark):
    from pyspark.ml.linalg import Vectors
    from pyspark.sql import Observation

    from stockweave.operators import models as M
    rows = spark.range(60).select("id", (F.col("id") % 7).cast("double").alias("a"), F.lit(3.0).alias("b"),
                                  (F.col("id") % 7 + F.col("id") % 3 > 4).cast("double").alias("label"))
    seen = Observation()
    spark.range(3).observe(seen, F.sum("id").alias("n")).collect()
    model = M.fit(rows, ["a", "b"])
    _, scaler, logistic = model.stages
    for r in M.score(model, rows, ["a", "b"]).collect():
        scaled = Vectors.dense((r["a"] - scaler.mean[0]) / scaler.std[0], 0.0)
        assert r["risk_score"] == pytest.approx(logistic.predictProbability(scaled)[1])
