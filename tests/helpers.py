"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from threading import Lock

import duckdb
from pyspark.sql import DataFrame, Row, SparkSession

from acctlens import settings
from acctlens.definitions import load_sql_definition
from acctlens.plans.scratch import create_small_df
from acctlens.schemas import (
    DELIVERED_TRANSFER_SCHEMA,
    RATE_SCHEMA,
    RAW_FILE_SCHEMA,
    to_ddl,
)

RATES = [("USD", "per_1", 30.0), ("JPY", "per_100", 20.0), ("XTS", "per_10", 7.0)]

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}
_STDOUT_LOCK = Lock()


def transfer(sender: str | None, receiver: str | None, **given) -> tuple:
    """Build a transfer row from default values, overriding the columns in ``given``."""
    defaults = (sender, "01", receiver, "01", "N", 100.0, 1, "12:00:00", "TWD", "03", 1)
    assert given.keys() <= DELIVERED_TRANSFER_SCHEMA.keys()
    return tuple(
        given.get(name, value)
        for name, value in zip(DELIVERED_TRANSFER_SCHEMA, defaults)
    )


def make_transfers_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, rows, to_ddl(DELIVERED_TRANSFER_SCHEMA))


def make_accounts_df(spark: SparkSession, *ids: str | None) -> DataFrame:
    return create_small_df(spark, [(acct,) for acct in ids], "acct string")


def make_rates_df(spark: SparkSession, rows: Iterable[tuple] = RATES) -> DataFrame:
    return create_small_df(spark, rows, to_ddl(RATE_SCHEMA))


def make_files_df(spark: SparkSession, file_contents: dict[str, str]) -> DataFrame:
    return create_small_df(spark, file_contents.items(), to_ddl(RAW_FILE_SCHEMA))


@contextmanager
def plans_of_huge_data(spark: SparkSession) -> Iterator[None]:
    """Force large-scale plans on small data: hot keys, salting, many partitions, no broadcasts."""
    overrides = {
        settings.HEAVY_KEY_ROWS: "30",
        settings.BROADCAST_BYTES: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "16k",
    }
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in overrides:
            spark.conf.unset(name)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate executor loss by discarding all cached blocks and shuffle output."""
    context = spark.sparkContext._jsc
    spark_env = context.sc().env()
    for rdd_id in context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def measure_shuffle_and_output_bytes(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run an action and return the shuffle bytes and file output bytes it writes."""
    metrics = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    counters = (
        metrics.METRIC_SHUFFLE_BYTES_WRITTEN(),
        metrics.METRIC_OUTPUT_BYTES_WRITTEN(),
    )
    before = [counter.getCount() for counter in counters]
    action()
    return tuple(counter.getCount() - start for counter, start in zip(counters, before))


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of rows it reads from files."""
    metrics = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    before = metrics.METRIC_INPUT_RECORDS_READ().getCount()
    action()
    return metrics.METRIC_INPUT_RECORDS_READ().getCount() - before


def run_queries_concurrently(
    request, names: Iterable[str], run_query: Callable[[str], object]
) -> dict[str, Future]:
    """Concurrently run the queries whose names appear in the module's selected test names.

    On small tables a single query leaves most cores idle. Errors surface in the query's own test.
    """
    selected_tests = " ".join(
        test.name for test in request.session.items if test.path == request.path
    )
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in names
            if name in selected_tests
        }


def collect_by_key(table: DataFrame | list[Row], key: str = "acct") -> dict:
    rows = table.collect() if isinstance(table, DataFrame) else table
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def plan_of(table: DataFrame) -> str:
    with _STDOUT_LOCK, redirect_stdout(StringIO()) as buffer:
        table.explain("formatted")
    return buffer.getvalue()


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows and their duplicate counts match, ignoring order and float rounding."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"\n{left}\n{right}"
    assert len(actual_rows) == len(expected_rows)


def run_sql_definition(
    name: str, data_dir: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a SQL definition in DuckDB and return its schema (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(load_sql_definition(name))
        dtypes = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, dtypes)), result.fetchall()


def compute_reference_rows(name: str, data_dir: str) -> list[dict]:
    columns, rows = run_sql_definition(name, data_dir)
    return [dict(zip((column for column, _ in columns), row)) for row in rows]


def pairwise_auc(predictions: Iterable[tuple[float, int]]) -> float | None:
    """Compute ROC-AUC from ``(score, label)`` rows by comparing every positive-negative pair."""
    predictions = list(predictions)
    positives = [score for score, label in predictions if label == 1]
    negatives = [score for score, label in predictions if label == 0]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return (
        u_statistic / (len(positives) * len(negatives))
        if positives and negatives
        else None
    )
