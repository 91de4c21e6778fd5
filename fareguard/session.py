"""SparkSession builder with the recommended settings for this library. The jobs also run on any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Optimise skewed joins even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs checkpoint often, so let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.cleaner.periodicGC.interval": "5min",
    # Boosting repeats the same few dozen queries, so enlarge the codegen cache to avoid recompiling them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The library adds no JVM classes, so executors can skip artifact class lookups when compiling generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column operation makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a SparkSession or return the existing one. Leave ``master`` unset when using ``spark-submit``."""
    builder = SparkSession.builder.appName("fareguard").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
