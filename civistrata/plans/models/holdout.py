"""Time-based train/holdout split used for model evaluation."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, year

log = logging.getLogger(__name__)

HOLDOUT_YEAR = 2024


@dataclass(frozen=True)
class Evaluation:
    """Holdout predictions and their evaluation metrics. A metric is None if no rows could be scored."""

    predictions: DataFrame
    scores: dict[str, float | None]


def is_training(holdout_year: int) -> Column:
    """Return a predicate for requests created before ``holdout_year``; false if ``created_date`` is null."""
    return coalesce(year("created_date") < holdout_year, lit(False))


def build_evaluation(
    model_name: str, predictions: DataFrame, scores: dict[str, float | None]
) -> Evaluation:
    """Log the holdout metrics and return them with the predictions."""
    log.info("%s, held out: %s", model_name, scores)
    return Evaluation(predictions, scores)
