"""Shared streaming infrastructure: checkpoints, landing folders and replay of historical data."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from acctlens import filesystem
from acctlens.plans.scratch import (
    COMPRESSION_OPTIONS,
    SPLITTABLE_OPTIONS,
    scratch_folder,
    scratch_scope,
)

# Process a backlog in batches of this size to limit how much is reprocessed after a failure.
BATCH_BYTES = 256 * 2**30


class StreamJob(ABC):
    """A job that keeps its output and its checkpoints in one folder on shared storage."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the stream writers keyed by output folder name. Each runs as a separate query."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, *streams: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start or resume the queries. Keyword arguments are passed to Spark's ``trigger``."""
        writers = [
            writer.option("checkpointLocation", self._checkpoint(name))
            for name, writer in self.writers(*streams).items()
        ]
        return [
            (writer.trigger(**trigger) if trigger else writer).start()
            for writer in writers
        ]

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        _await_all(self.start(*streams, availableNow=True))

    def follow(self, *streams: DataFrame, every: str) -> None:
        """Run until stopped, with a processing-time trigger such as ``"1 minute"``."""
        _await_all(self.start(*streams, processingTime=every))

    def _checkpoint(self, name: str) -> str:
        """Create the checkpoint folder if needed and return its path.

        Fails if output exists without a checkpoint, because batch ids would restart at 0 and new
        batches would be mistaken for retries.
        """
        output_path = f"{self.folder}/{name}"
        checkpoint_path = f"{self.folder}/_checkpoints/{name}"
        if filesystem.exists(self.spark, output_path) and not filesystem.exists(
            self.spark, checkpoint_path
        ):
            raise FileNotFoundError(
                f"{output_path} has no checkpoint; start over in a new folder"
            )
        filesystem.make_folder(self.spark, checkpoint_path)
        return checkpoint_path

    def _append_to(self, name: str, df: DataFrame) -> DataStreamWriter:
        """Return a Parquet file sink writer. Its metadata log guarantees exactly-once output."""
        return df.writeStream.format("parquet").option("path", f"{self.folder}/{name}")


def _await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = queries
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def foreach_batch_once(
    df: DataFrame,
    is_committed: Callable[[int], bool],
    write_batch: Callable[[int, DataFrame], None],
) -> DataStreamWriter:
    """Pass each micro-batch to ``write_batch``, skipping batches that are already committed."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_committed(batch_id):
            # Spark's state for the batch is committed only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_id, batch_df)

    return df.writeStream.foreachBatch(process_batch)


def read_landing_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from a landing folder, oldest first, in batches of bounded size."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def split_into_deliveries(
    df: DataFrame, split_expr: str, num_deliveries: int
) -> list[DataFrame]:
    """Split ``df`` into equal-width ranges of an integer expression. Nulls go into the first."""
    min_value, max_value = df.selectExpr(
        f"coalesce(min({split_expr}), 0)", f"coalesce(max({split_expr}), 0)"
    ).first()
    bounds = [
        min_value + (max_value - min_value + 1) * (index + 1) // num_deliveries
        for index in range(num_deliveries)
    ]
    range_filters = (
        f"{split_expr} >= {start} AND {split_expr} < {end}"
        for start, end in zip(bounds, bounds[1:])
    )
    return [
        df.where(predicate)
        for predicate in (
            f"{split_expr} IS NULL OR {split_expr} < {bounds[0]}",
            *range_filters,
        )
    ]


@scratch_scope()
def replay(job: StreamJob, *histories: Sequence[DataFrame]) -> DataFrame:
    """Backfill a job from historical data, given as one list of deliveries per input stream.

    Each delivery is written to a landing folder, then processed by resuming from the checkpoint.
    """
    spark = job.spark
    landing_dirs = [scratch_folder(spark, "landing") for _ in histories]
    streams = [
        read_landing_stream(spark, path, history[0].schema)
        for path, history in zip(landing_dirs, histories)
    ]
    for deliveries in zip(*histories, strict=True):
        for path, delivery in zip(landing_dirs, deliveries):
            delivery.write.mode("append").options(
                **SPLITTABLE_OPTIONS, **COMPRESSION_OPTIONS
            ).parquet(path)
        job.catch_up(*streams)
    return job.result()
