"""SparkSession factory with defaults tuned for these jobs. Any other session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One job generates more classes than the default cache size of 100, causing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation, each streaming query start gets a new class loader and recompiles everything.
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_or_create_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("acctlens").config(
        map={**_SETTINGS, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
