"""Reporting of model evaluation metrics on held-out data."""

import json
import logging

from pyspark.sql import SparkSession

from tillflow.storage import Location

log = logging.getLogger(__name__)


def report_quality_metrics(spark: SparkSession, folder: str, metrics: dict) -> None:
    """Log ``figures`` and save them as ``quality.json`` in ``folder``."""
    report_file = Location(spark, folder).create_file(
        "quality.json", json.dumps(metrics, indent=2)
    )
    log.info("held-out quality %s, saved to %s", metrics, report_file.uri)
