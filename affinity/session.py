"""SparkSession configuration for the command-line jobs."""

from pyspark.sql import SparkSession

# Jobs run many short queries, so per-query overhead adds up. These settings do not affect query plans. They let Spark
# compile generated code once and cache it, and skip detailed plan descriptions and call-site capture.
_SHORT_QUERY_CONFIG = {
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "affinity") -> SparkSession.Builder:
    """Return a builder tuned for this library's jobs, with the Spark UI disabled. Any other session also works."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config(map=_SHORT_QUERY_CONFIG)
    )
