"""SparkSession builder and default configuration for the jobs."""

from pyspark.sql import SparkSession

# No result depends on these settings; they only affect performance, display and housekeeping.
SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value set by ``spark-submit``."""
    builder = SparkSession.builder.appName("airside").config(
        map=SPARK_CONFIG | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
