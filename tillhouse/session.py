"""SparkSession setup tuned for the jobs. These settings do not affect job results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Spark renders the query plan for the UI on every AQE update, even when the UI is disabled.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site costs about ten JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load generates more classes than the default codegen cache holds, and streaming runs one per micro-batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # The JVM doesn't JIT-compile larger methods, so above this size it is faster to skip whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
