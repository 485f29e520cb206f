"""Encoded rows cached as blocks of bin indices, cheap enough to scan thousands of times."""

import pickle
from collections.abc import Callable, Iterator
from math import ceil, log
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.learning.encoding import VECTOR_COLUMN
from acctlens.plans.shipping import ship_package

# As in MLlib, bin edges are computed from a sample. All rows are then binned and used for training.
_BIN_EDGE_SAMPLE_SIZE = 50_000
_MAX_REDUCE_FAN_IN = 32
_UPDATES_PER_CHECKPOINT = 20


def _to_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.stack(batch["values"].to_numpy(zero_copy_only=False))


def _compute_bin_edges(values: np.ndarray, max_bin: int) -> np.ndarray:
    unique_values, counts = np.unique(values, return_counts=True)
    split_indices = np.arange(len(unique_values) - 1)
    if len(unique_values) > max_bin:
        quantiles = np.searchsorted(
            counts.cumsum(), np.arange(1, max_bin) * len(values) / max_bin
        )
        split_indices = np.unique(quantiles.clip(max=len(unique_values) - 2))
    return (unique_values[split_indices] + unique_values[split_indices + 1]) / 2


class Bins(NamedTuple):
    """Inclusive upper edges of all but the last bin, per feature. Each category has its own bin."""

    edges: list[np.ndarray]
    categorical: list[int]

    @classmethod
    def of(cls, df: DataFrame, max_bin: int, seed: int) -> "Bins":
        nominal_attrs = (
            df.schema[VECTOR_COLUMN].metadata["ml_attr"]["attrs"].get("nominal", [])
        )
        arities = {attr["idx"]: attr["num_vals"] for attr in nominal_attrs}
        sample_df = df.sample(min(1.0, _BIN_EDGE_SAMPLE_SIZE / df.count()), seed)
        columns = _to_matrix(
            sample_df.select(vector_to_array(VECTOR_COLUMN).alias("values")).toArrow()
        ).T
        edges = [
            (
                np.arange(arities[index] - 1) + 0.5
                if index in arities
                else _compute_bin_edges(values, max_bin)
            )
            for index, values in enumerate(columns)
        ]
        return cls(edges, list(arities))

    @property
    def width(self) -> int:
        return max(1, *map(len, self.edges)) + 1

    def numbers(self, matrix: np.ndarray) -> np.ndarray:
        bin_indices = list(map(np.searchsorted, self.edges, matrix.T))
        return np.array(bin_indices, np.min_scalar_type(self.width))


class Block(NamedTuple):
    """The rows of one partition. ``bins`` has shape ``(num_features, num_rows)``."""

    number: int
    bins: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    margin: np.ndarray


class BinnedRows:
    """Binned rows with ``label``, ``weight`` and ``margin``, cached on executors between passes."""

    def __init__(self, df: DataFrame, bins: Bins) -> None:
        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = []
            for batch in filter(len, batches):
                partition_id = batch["number"][0].as_py()
                other_columns = (
                    np.array(batch[name]) for name in ("label", "weight", "margin")
                )
                chunks.append((bins.numbers(_to_matrix(batch)), *other_columns))
            if chunks:
                block = Block(partition_id, *map(np.hstack, zip(*chunks)))
                yield pa.record_batch({"block": [pickle.dumps(block)]})

        ship_package(df.sparkSession)
        packed_df = df.select(
            F.spark_partition_id().alias("number"),
            vector_to_array(VECTOR_COLUMN).alias("values"),
            F.expr("tinyint(label) AS label"),
            F.expr("float(weight) AS weight"),
            "margin",
        ).mapInArrow(pack_partition, "block binary")
        packed_rdd = packed_df.rdd.coalesce(
            df.sparkSession.sparkContext.defaultParallelism
        )
        self._blocks = packed_rdd.map(lambda row: pickle.loads(row.block))
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
        self._superseded, self._updates = [], 0

    def total(self, map_func: Callable[[Block], np.ndarray]) -> np.ndarray:
        """Apply ``map_func`` to every block and sum the results."""
        depth = max(1, ceil(log(self._blocks.getNumPartitions(), _MAX_REDUCE_FAN_IN)))
        total = self._blocks.map(map_func).treeReduce(add, depth)
        while self._superseded:
            self._superseded.pop().unpersist()
        return total

    def add_to_margin(self, predict: Callable[[Block], np.ndarray]) -> None:
        """Lazily add ``predict(block)`` to each block's margin; evaluated during the next pass."""
        self._superseded.append(self._blocks)
        updated_rdd = self._blocks.map(
            lambda block: block._replace(margin=block.margin + predict(block))
        )
        self._blocks = updated_rdd.persist(StorageLevel.MEMORY_AND_DISK)
        self._updates += 1
        if self._updates % _UPDATES_PER_CHECKPOINT == 0:
            self._blocks.checkpoint()

    def close(self) -> None:
        for rdd in (*self._superseded, self._blocks):
            rdd.unpersist()
