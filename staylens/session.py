"""SparkSession setup for the CLI. The jobs themselves need no specific configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs cycle through more generated classes than the default 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. The master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_DEFAULTS, **(settings or {})}).getOrCreate()
