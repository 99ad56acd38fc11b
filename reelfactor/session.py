"""SparkSession setup."""

from __future__ import annotations

from pyspark.sql import SparkSession

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Multi-stage jobs exceed the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Avoid the overhead of recording call sites and formatted plans for every small stage.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs do not require these settings."""
    builder = SparkSession.builder.appName("reelfactor").config(
        map=_DEFAULT_CONF | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
