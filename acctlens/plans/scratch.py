"""Intermediate tables written to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from acctlens import filesystem

# Small row groups allow highly parallel reads even when only a few tasks wrote the table.
SPLITTABLE_OPTIONS = {"parquet.block.size": str(16 * 2**20)}
# Snappy, the default codec, only compresses repeated sequences, which are rare in time-ordered ids.
COMPRESSION_OPTIONS = {"compression": "zstd"}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_folder = f"{tempfile.gettempdir()}/acctlens-{uuid4().hex}"
        filesystem.make_temporary_folder(spark, temp_folder)
        sc.setCheckpointDir(temp_folder)
    return folder or sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared folder, deleted when its ``scratch_scope`` (or else the application) ends."""
    path = f"{shared_folder(spark)}/acctlens-{purpose}-{uuid4().hex}"
    cleanup = filesystem.make_temporary_folder(spark, path)
    if (scope := _scope.get()) is not None:
        scope.callback(cleanup)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit.

    Use for work that persists its result elsewhere, so long-running jobs do not leak scratch data.
    """
    with ExitStack() as scope:
        token = _scope.set(scope)
        try:
            yield
        finally:
            _scope.reset(token)


class ScratchChain:
    """Manages scratch tables for a sequence of steps that each read only from the previous step."""

    def __init__(self) -> None:
        self._latest = ExitStack()
        if (scope := _scope.get()) is not None:
            scope.callback(self.close)

    def close(self) -> None:
        """Delete the scratch folders of the latest step."""
        self._latest.close()

    @contextmanager
    def step(self) -> Iterator[None]:
        """Run a step and delete the previous step's scratch folders once it succeeds."""
        with scratch_scope():
            yield
            self.close()
            self._latest.push(_scope.get().pop_all())


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back to truncate the lineage.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the planner accurate
    size statistics.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "table")
    rows.write.mode("append").options(**SPLITTABLE_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_measured(rows: DataFrame, *aggregates: str) -> tuple:
    """Materialize ``rows`` and return the table, then each aggregate observed in the same pass."""
    observation = Observation()
    names = [f"value_{index}" for index in range(len(aggregates))]
    metrics = [F.expr(sql).alias(name) for sql, name in zip(aggregates, names)]
    table = materialize(rows.observe(observation, *metrics))
    values = observation.get
    return table, *(values[name] for name in names)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage like ``materialize``, but preserve partitions and their row order."""
    sc = rows.sparkSession.sparkContext
    folder = shared_folder(rows.sparkSession)
    # Spark reads spark.checkpoint.dir only at startup, but it may be set on the session later.
    if urlparse(folder).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(folder)
    return rows.checkpoint()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so no Python workers are needed."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
