"""SparkSession builder with default configuration tuned for the library's jobs."""

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile larger methods, which Spark can generate for wide, nested rows.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # With a single session, an isolated class loader only slows compilation of generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("mapstead").config(
        map=DEFAULTS | (options or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
