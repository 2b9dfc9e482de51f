"""SparkSession setup for the CLI. Library functions accept any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column costs more than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs repeat the same stages, so cache generated code to compile it only once.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    app_name: str = "textmatrix", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and resources come from ``spark-submit``."""
    conf = {**DEFAULTS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


@contextmanager
def configured(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a Spark config value for queries executed within the context."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)
