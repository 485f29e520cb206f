"""Size thresholds read from the Spark config. They affect query plans but never results."""

from pyspark.sql import SparkSession

HEAVY_KEY_ROWS = "spark.acctlens.heavyKeyRows"
BROADCAST_BYTES = "spark.acctlens.broadcastBytes"


def heavy_key_rows(spark: SparkSession) -> int:
    """Return the per-key row count above which a key is salted across tasks."""
    return int(spark.conf.get(HEAVY_KEY_ROWS, "100000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 2**20)))
