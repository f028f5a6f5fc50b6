"""Predictions at intake: how long a request will take to close, and whether it will miss its due date.

Both are MLlib linear models that use only features available at intake. Requests with identical features are first
aggregated into weighted examples, so the iterative fit scales with distinct feature combinations, not row count.
Feature hashing lets the models score null and unseen values without special handling.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    lower,
    percentile_approx,
    weekday,
)

from civistrata.functions.text import collapse_whitespace
from civistrata.functions.times import hours_between, timestamp_ntz_literal
from civistrata.operators.joins import broadcast_if_small
from civistrata.plans.layers.silver import compute_silver
from civistrata.plans.models.holdout import (
    HOLDOUT_YEAR,
    Evaluation,
    build_evaluation,
    is_training,
)
from civistrata.plans.service.closing_times import with_resolution_hours
from civistrata.plans.service.workload import REPORT_DATE
from civistrata.schema import KEY_COLUMN
from civistrata.session import checkpoint_to_shared_dir

log = logging.getLogger(__name__)

INTAKE_COLUMNS = (
    "complaint_type",
    "descriptor",
    "agency",
    "borough",
    "open_data_channel_type",
    "created_date",
)
HASHED_FEATURES = 2**15
MAX_ITERATIONS = 500
TOLERANCE = 1e-4
# Prevents the exponential from overflowing a double.
MAX_LOG_HOURS = 700.0


def _feature_columns() -> dict[str, Column]:
    return {
        "kind": collapse_whitespace(lower("complaint_type"), "  "),
        "detail": col("descriptor"),
        "office": col("agency"),
        "area": lower("borough"),
        "channel": col("open_data_channel_type"),
        "weekend": weekday("created_date") >= 5,
    }


def _with_features(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    return FeatureHasher(
        numFeatures=HASHED_FEATURES, inputCols=list(feature_names), outputCol="features"
    ).transform(df)


def _solver_params(examples: DataFrame) -> dict | None:
    """Return solver parameters for the weighted examples, or None if there are no examples.

    The L2 penalty has the weight of one request, so predictions for rare values rely on the other features while
    common values are barely regularized.
    """
    [(total_weight,)] = examples.agg(F.sum("weight")).collect()
    if not total_weight:
        return None
    stopping_criteria = {"maxIter": MAX_ITERATIONS, "tol": TOLERANCE}
    return {
        "weightCol": "weight",
        "regParam": 1 / total_weight,
        "standardization": False,
        **stopping_criteria,
    }


def _fit(estimator: Estimator, examples: DataFrame) -> Model:
    model = estimator.fit(examples)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        log.warning(
            "%s has not converged after %d iterations",
            type(estimator).__name__,
            MAX_ITERATIONS,
        )
    return model


def predict_closing_hours(
    silver: DataFrame, holdout_year: int = HOLDOUT_YEAR
) -> Evaluation:
    """Predict resolution hours for requests created in or after ``holdout_year``, using regression on log hours.

    Reports the mean absolute log error of the model and of a baseline that predicts each agency's median.
    """
    features = _feature_columns()
    closed = with_resolution_hours(silver).withColumns(
        {**features, "is_training": is_training(holdout_year)}
    )
    closed = checkpoint_to_shared_dir(
        closed.select(KEY_COLUMN, "hours", "is_training", *features)
    )
    training = closed.filter("is_training")
    holdout = closed.filter("NOT is_training")

    # Use each group's median as the label: it is robust to placeholder closing dates decades in the future.
    label = percentile_approx(log1p("hours"), 0.5)
    examples = checkpoint_to_shared_dir(
        training.groupBy(*features).agg(
            label.alias("label"), count("*").alias("weight")
        )
    )
    if params := _solver_params(examples):
        model = _fit(
            LinearRegression(solver="l-bfgs", **params),
            _with_features(examples, features),
        )
        scored = model.transform(_with_features(holdout, features))
    else:
        scored = holdout.withColumn("prediction", lit(0.0))
    predicted = expm1(least(greatest("prediction", lit(0.0)), lit(MAX_LOG_HOURS)))
    scored = checkpoint_to_shared_dir(
        scored.select(
            KEY_COLUMN,
            "office",
            col("hours").alias("actual_hours"),
            predicted.alias("predicted_hours"),
        )
    )

    median = percentile_approx("hours", 0.5).alias("median")
    agency_medians = broadcast_if_small(training.groupBy("office").agg(median))
    baseline = coalesce("median", training.agg(median).scalar())
    predictions = {"log_error": col("predicted_hours"), "baseline_log_error": baseline}
    errors = (
        avg(F.abs(log1p(pred) - log1p("actual_hours"))).alias(name)
        for name, pred in predictions.items()
    )
    scores = scored.join(agency_medians, "office", "left").agg(*errors).first().asDict()
    return build_evaluation("hours to close", scored.drop("office"), scores)


def predict_overdue_risk(
    silver: DataFrame, holdout_year: int = HOLDOUT_YEAR, as_of: date = REPORT_DATE
) -> Evaluation:
    """Predict the overdue ``risk`` of requests created in or after ``holdout_year``, using logistic regression.

    Only requests due before ``as_of`` have a known outcome. Reports the area under the ROC curve.
    """
    allowed_log_hours = F.round(
        log1p(greatest(hours_between("created_date", "due_date"), lit(0.0))), 1
    )
    features = {**_feature_columns(), "allowed_log_hours": allowed_log_hours}
    is_overdue = col("closed_date").isNull() | (col("closed_date") > col("due_date"))
    due_requests = checkpoint_to_shared_dir(
        silver.filter(
            col("created_date").isNotNull()
            & (col("due_date") < timestamp_ntz_literal(as_of))
        )
        .withColumns(
            {**features, "missed": is_overdue, "is_training": is_training(holdout_year)}
        )
        .select(KEY_COLUMN, "missed", "is_training", *features)
    )
    training = due_requests.filter("is_training")
    holdout = due_requests.filter("NOT is_training")

    label = col("missed").cast("double").alias("label")
    examples = checkpoint_to_shared_dir(
        training.groupBy(*features, label).agg(count("*").alias("weight"))
    )
    if params := _solver_params(examples):
        model = _fit(
            LogisticRegression(family="binomial", **params),
            _with_features(examples, features),
        )
        scored = model.transform(_with_features(holdout, features)).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    else:
        scored = holdout.withColumn("risk", lit(0.5))
    scored = checkpoint_to_shared_dir(scored.select(KEY_COLUMN, "missed", "risk"))

    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    auc = None if scored.isEmpty() else evaluator.evaluate(scored.select("risk", label))
    return build_evaluation("overdue risk", scored, {"area_under_roc": auc})


def resolution_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted resolution hours for closed requests created in or after 2024."""
    return predict_closing_hours(
        compute_silver(spark, data_dir, *INTAKE_COLUMNS, "closed_date")
    ).predictions


def overdue_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and predicted overdue risk of requests created in or after 2024 and due before 2025."""
    return predict_overdue_risk(
        compute_silver(spark, data_dir, *INTAKE_COLUMNS, "closed_date", "due_date")
    ).predictions
