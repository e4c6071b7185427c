"""Risk models on MLlib: the order-anomaly scorer and the cashier-abuse
classifier, with grouped cross-validation.

Training is distributed (MLlib's logistic regression aggregates gradients
across partitions); scoring is an expression over the feature columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER_FEATURES = ["line_count", "total_quantity", "subtotal_amount", "discount", "tax_amount", "total",
                  "discount_ratio", "tier_rank", "manual_flag", "promo_present", "total_mismatch"]
ABUSE_FEATURES = ["txn_count", "promo_count", "promo_rate", "manual_override_count", "total_discount_usd",
                  "avg_discount_pct", "manual_flag", "promo_present", "discount", "total"]

# Loyalty tiers, lowest to highest, as an ordinal feature.
TIER_ORDER = ["GUEST", "BRONZE", "SILVER", "GOLD", "PLATINUM"]


def _tier_rank(c):
    out = F.lit(0.0)
    for i, t in enumerate(TIER_ORDER):
        out = F.when(c == F.lit(t), F.lit(float(i))).otherwise(out)
    return out


def order_model_frame(features: DataFrame) -> DataFrame:
    """Model inputs from the order feature row plus the checkout's override
    flag, promo code and whether its total fails to reconcile."""
    mismatch = F.abs(F.col("total") - (F.col("subtotal_amount") - F.col("discount") + F.col("tax_amount"))) > 0.01
    return (features.withColumn("discount_ratio", F.coalesce(F.try_divide("discount", "subtotal_amount"), F.lit(0.0)))
                    .withColumn("tier_rank", _tier_rank(F.col("loyalty_tier")))
                    .withColumn("manual_flag", F.col("manual_discount_flag").cast("double"))
                    .withColumn("promo_present",
                                (F.coalesce(F.trim("promo_code_applied"), F.lit("")) != "").cast("double"))
                    .withColumn("total_mismatch", F.coalesce(mismatch, F.lit(False)).cast("double")))


def abuse_model_frame(features: DataFrame) -> DataFrame:
    return (features.withColumn("manual_flag", F.col("manual_discount_flag").cast("double"))
                    .withColumn("promo_present", (F.coalesce(F.trim("promo_code_applied"), F.lit("")) != "").cast("double")))


def _pipeline(cols: list[str]) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def _fill(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.fillna(0.0, subset=cols).select("*", *[F.col(c).cast("double").alias(f"_{c}") for c in cols]) \
             .drop(*cols).withColumnsRenamed({f"_{c}": c for c in cols})


def fit(df: DataFrame, cols: list[str]) -> PipelineModel:
    return _pipeline(cols).fit(_fill(df, cols))


def score(model: PipelineModel, df: DataFrame, cols: list[str], threshold: float = 0.5) -> DataFrame:
    """Adds ``risk_score`` (probability of class 1) and ``predicted_label``.

    The fitted weights are written out as an expression. ``model.transform``
    would send the model to the tasks with its training summary, which refers to
    the session and can't be sent once an ``Observation`` was used in it."""
    _, scaler, logistic = model.stages
    margin = F.lit(float(logistic.intercept))
    for c, weight, mean, std in zip(cols, logistic.coefficients, scaler.mean, scaler.std):
        if std:
            margin = margin + (F.col(c) - F.lit(float(mean))) * F.lit(float(1.0 / std)) * F.lit(float(weight))
    return (_fill(df, cols).withColumn("risk_score", 1.0 / (1.0 + F.exp(-margin)))
                           .withColumn("predicted_label", F.when(F.col("risk_score") >= threshold, F.lit("1")).otherwise(F.lit("0"))))


@dataclass
class CrossValidation:
    auc: float
    fold_aucs: list[float]


def grouped_cv_auc(df: DataFrame, cols: list[str], group_col: str, folds: int = 5) -> CrossValidation:
    """Area under the ROC curve by ``folds``-fold cross-validation where every
    row of a group (e.g. a cashier) falls in the same fold, so the score is
    measured on cashiers the model never saw."""
    d = df.withColumn("_fold", F.pmod(F.xxhash64(group_col), F.lit(folds)))
    ev = BinaryClassificationEvaluator(rawPredictionCol="risk_score", labelCol="label", metricName="areaUnderROC")
    aucs = []
    for k in range(folds):
        train, test = d.filter(F.col("_fold") != k), d.filter(F.col("_fold") == k)
        if test.select("label").distinct().count() < 2:
            raise ValueError(f"fold {k} has rows of one label only; use fewer folds or more data")
        m = fit(train, cols)
        aucs.append(ev.evaluate(score(m, test, cols).withColumn("label", F.col("label").cast("double"))))
    return CrossValidation(sum(aucs) / len(aucs), aucs)


def save_model(model: PipelineModel, path: str, cols: list[str]) -> None:
    """Save the fitted pipeline with the feature list it expects."""
    model.write().overwrite().save(path)
    SparkSession.getActiveSession().createDataFrame([(c, i) for i, c in enumerate(cols)], "feature string, position int") \
        .write.mode("overwrite").parquet(path.rstrip("/") + "_features")
