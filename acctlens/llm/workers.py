"""Helpers for running NumPy code on executors, over blocks of bounded size."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from acctlens.llm.columns import text_or_empty
from acctlens.llm.ragged import Ragged, slice_by_size
from acctlens.plans.shipping import ship_package

# A block's intermediate arrays use roughly 30 times its size in memory.
BLOCK_BYTES = 2 * 2**20

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

ComputeFn = Callable[[pa.Array], tuple]


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package and size Arrow batches to fit a block, unless a size is already configured.

    Spark's default would use 64 MB of off-heap memory per task in both the JVM and Python.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, str(BLOCK_BYTES * 7 // 8))


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model. Its size must be fixed by its parameters and not grow with the corpus."""
    prepare_workers(spark)
    pa.default_memory_pool().release_unused()
    return spark.sparkContext.broadcast(model)


def sanitize_text(name: str) -> Column:
    """Make a text column safe for Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(text_or_empty(name))


def blocks(batch: pa.Array) -> Iterator[slice]:
    """Yield slices of texts or lists up to ``BLOCK_BYTES``. An oversized row gets its own slice."""
    rows = Ragged.from_arrow(batch)
    yield from slice_by_size(rows.lengths * rows.values.itemsize, BLOCK_BYTES)
    # Arrow would otherwise retain freed memory for the lifetime of the worker.
    pa.default_memory_pool().release_unused()


def apply_block_udf(
    df: DataFrame, source: Column, compute: ComputeFn, schema: str
) -> Column:
    """Apply ``compute`` to blocks of ``source`` and return a struct column matching ``schema``.

    Requires no shuffle, and no other column of ``df`` is serialized to Python.
    """
    broadcast_fn = share(df.sparkSession, compute)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    @F.arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in blocks(batch):
                results = zip(broadcast_fn.value(batch[block]), fields, strict=True)
                arrays = [
                    pa.array(values).cast(field.type) for values, field in results
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    return process_batches(source)


def with_computed(
    df: DataFrame, source: Column, compute: ComputeFn, schema: str
) -> DataFrame:
    """Add the fields from ``apply_block_udf`` as columns, replacing any with the same name."""
    result = apply_block_udf(df, source, compute, schema)
    return df.withColumns(
        {name: result[name] for name in StructType.fromDDL(schema).names}
    )
