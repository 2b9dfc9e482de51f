"""Read and write the summary metrics stored alongside a job's output."""

import json
import logging

from pyspark.sql import SparkSession

from textmatrix.cluster.filesystem import create_file, read_file

REPORT_FILE = "report.json"

logger = logging.getLogger(__name__)


def write_report(
    spark: SparkSession, output_path: str, **metrics: float | None
) -> None:
    """Log the metrics and write them to ``report.json`` under the output path."""
    logger.info("%s: %s", output_path, metrics)
    create_file(spark, f"{output_path}/{REPORT_FILE}", json.dumps(metrics))


def read_report(spark: SparkSession, output_path: str) -> dict[str, float | None]:
    """Read a job's metrics from ``report.json`` under the output path."""
    return json.loads(read_file(spark, f"{output_path}/{REPORT_FILE}"))
