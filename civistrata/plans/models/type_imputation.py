"""Complaint type imputation for requests that silver drops because their type is null."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, min_by, struct, when

from civistrata.operators.dedup import deduplicate_by_key
from civistrata.operators.joins import broadcast_if_small, join_null_safe
from civistrata.operators.ranking import most_frequent
from civistrata.plans.layers.silver import required_order_columns
from civistrata.plans.models.holdout import (
    HOLDOUT_YEAR,
    Evaluation,
    build_evaluation,
    is_training,
)
from civistrata.schema import KEY_COLUMN
from civistrata.session import checkpoint_to_shared_dir
from civistrata.sources.datasets import read_dataset

FEATURE_COLUMNS = ("agency", "descriptor", "location_type")
# Feature subsets in backoff order, from the most informative to the empty set.
BACKOFF_CONTEXTS = (
    FEATURE_COLUMNS,
    ("agency", "descriptor"),
    ("descriptor",),
    ("agency", "location_type"),
    ("agency",),
    (),
)
BASELINE_LEVEL = BACKOFF_CONTEXTS.index(("agency",))
# A context with fewer training requests than this backs off to a broader one.
MIN_SUPPORT = 3


def deduplicate_requests(bronze: DataFrame) -> DataFrame:
    """Return the latest record for each non-null key, preferring records that have a complaint type."""
    order_columns = required_order_columns(FEATURE_COLUMNS)
    requests = bronze.filter(col(KEY_COLUMN).isNotNull()).select(
        KEY_COLUMN, *order_columns, col("complaint_type").isNotNull().alias("typed")
    )
    return deduplicate_by_key(requests, [KEY_COLUMN], ["typed", *order_columns]).select(
        KEY_COLUMN, "complaint_type", "created_date", *FEATURE_COLUMNS
    )


def _explode_contexts() -> Column:
    contexts = (
        struct(
            lit(level).alias("level"),
            array(*columns).cast("array<string>").alias("inputs"),
        )
        for level, columns in enumerate(BACKOFF_CONTEXTS)
    )
    return explode(array(*contexts))


def impute_types(bronze: DataFrame, holdout_year: int = HOLDOUT_YEAR) -> Evaluation:
    """Predict the type of requests that lack a type or creation date, or were created in or after ``holdout_year``.

    The model is a backoff classifier: it predicts the most frequent type among training requests with the same
    agency, descriptor and location type, and falls back to fewer features when support is too low. Training is a
    single count aggregation. Reports the accuracy on labeled holdout requests, for the model and for a baseline that
    predicts each agency's most frequent type.
    """
    is_train = col("complaint_type").isNotNull() & is_training(holdout_year)
    requests = checkpoint_to_shared_dir(
        deduplicate_requests(bronze).withColumn("trains", is_train).drop("created_date")
    )
    counts = checkpoint_to_shared_dir(
        requests.groupBy("trains", *FEATURE_COLUMNS, "complaint_type").count()
    )
    model = (
        counts.filter("trains")
        .withColumn("context", _explode_contexts())
        .groupBy("context", "complaint_type")
        .agg(F.sum("count").alias("count"))
        .groupBy("context")
        .agg(
            most_frequent("complaint_type", "count").alias("guess"),
            (F.sum("count") < MIN_SUPPORT).alias("is_rare"),
        )
    )
    level = col("context.level")
    type_lookup = broadcast_if_small(
        counts.filter("NOT trains")
        .select(*FEATURE_COLUMNS, _explode_contexts().alias("context"))
        .join(model, "context")
        .groupBy(*FEATURE_COLUMNS)
        .agg(
            min_by("guess", struct("is_rare", level)).alias("predicted_type"),
            F.max(when(level == BASELINE_LEVEL, col("guess"))).alias("usual_type"),
        )
    )

    def accuracy(pred_column: str) -> Column:
        return F.sum(
            when(col(pred_column) == col("complaint_type"), col("count")).otherwise(0)
        ) / F.sum("count")

    labeled = join_null_safe(
        counts.filter("NOT trains AND complaint_type IS NOT NULL"),
        type_lookup,
        FEATURE_COLUMNS,
    )
    scores = labeled.agg(
        accuracy("predicted_type").alias("accuracy"),
        accuracy("usual_type").alias("baseline_accuracy"),
    )
    predictions = join_null_safe(
        requests.filter("NOT trains"), type_lookup, FEATURE_COLUMNS, "left"
    )
    return build_evaluation(
        "complaint type",
        predictions.select(KEY_COLUMN, "complaint_type", "predicted_type"),
        scores.first().asDict(),
    )


def complaint_type_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted complaint type of each bronze request outside the training set."""
    return impute_types(read_dataset(spark, data_dir, "service_requests")).predictions
