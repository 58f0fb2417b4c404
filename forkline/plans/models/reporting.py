"""Log evaluation metrics whenever a model is trained."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


def log_model_metrics(model_name: str, metrics: DataFrame) -> None:
    """Write a single-row DataFrame of metrics to the job's log."""
    log.info("%s on unseen data: %s", model_name, metrics.first().asDict())
