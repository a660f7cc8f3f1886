"""SparkSession factory with the recommended configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM won't JIT-compile larger methods. Without this limit, CSV parsing takes twice as long.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming jobs and solvers reuse more plans than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The master and resources are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("spindlecast")
    return builder.config(map={**RECOMMENDED_CONFIG, **(settings or {})}).getOrCreate()
