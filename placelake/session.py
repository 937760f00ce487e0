"""Default SparkSession configuration for the jobs."""

from pyspark.sql import SparkSession


def session_builder(app_name: str = "placelake") -> SparkSession.Builder:
    """Return a builder with the settings that the jobs are tuned for. The caller sets the master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # A load runs many short queries, so planning and code generation overhead matters.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
    )
