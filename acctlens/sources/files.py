"""Shared reader utilities for detecting file formats and reporting invalid files."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from acctlens import filesystem
from acctlens.sources.bulk_csv import BulkCsv

log = logging.getLogger(__name__)

# A job input: a DataFrame, or a file path, directory path or glob pattern.
Source = DataFrame | str


class ParseResult(NamedTuple):
    """Valid rows from multiple files, plus ``(file_name, severity, reason)`` for each problem."""

    rows: DataFrame
    problems: DataFrame

    def reported(self, out_dir: str) -> DataFrame:
        """Write problems to ``<out_dir>/problems``, log counts by severity and return the rows."""
        path = f"{out_dir}/problems"
        self.problems.write.mode("overwrite").parquet(path)
        problems_df = self.rows.sparkSession.read.schema(self.problems.schema).parquet(
            path
        )
        for severity, count in sorted(
            problems_df.groupBy("severity").count().collect()
        ):
            level = logging.WARNING if severity == "warning" else logging.ERROR
            log.log(
                level, "%d %ss, listed by file and reason in %s", count, severity, path
            )
        return self.rows


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` holds Parquet data. Raises ``FileNotFoundError`` if it has no data."""
    return filesystem.find_first_data_file(spark, path).lower().endswith(".parquet")


def is_csv(spark: SparkSession, source: Source) -> bool:
    return isinstance(source, str) and not is_parquet(spark, source)


def read_table(spark: SparkSession, source: Source) -> DataFrame:
    """Read Parquet or permissively parsed CSV from a path, or return a DataFrame unchanged."""
    if is_csv(spark, source):
        return BulkCsv(spark, source).forgiving()
    return spark.read.parquet(source) if isinstance(source, str) else source
