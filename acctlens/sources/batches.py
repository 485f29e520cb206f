"""Parquet tables written in numbered batches, for restartable jobs.

Each batch is a ``batch=<number>`` directory that becomes visible once its commit marker exists
under ``_committed``. Readers never see a partial batch, and rewriting a committed batch is a no-op.
Concurrent writers are not supported. Superseded batches stay on disk for active readers.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from acctlens import filesystem
from acctlens.plans.ordering import top_n_per_group
from acctlens.sources.sinks import write_table


class BatchTable:
    """A table appended to in batches. ``writer_options`` are passed to the Parquet writer."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        writer_options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.layout = writer_options or {}

    def _markers(self) -> dict[int, str]:
        names = filesystem.list_names(self.spark, f"{self.path}/_committed")
        return dict(
            sorted((int(name.split(".")[0]), name.split(".")[1]) for name in names)
        )

    def committed(self) -> list[int]:
        """Return all committed batch IDs, including superseded ones, in ascending order."""
        return list(self._markers())

    def has(self, batch_id: int) -> bool:
        return batch_id in self._markers()

    def current(self) -> list[int]:
        """Return the committed batch IDs from the latest snapshot onwards."""
        markers = self._markers()
        snapshot_ids = [
            batch_id
            for batch_id, batch_type in markers.items()
            if batch_type == "snapshot"
        ]
        return [
            batch_id
            for batch_id in markers
            if not snapshot_ids or batch_id >= snapshot_ids[-1]
        ]

    def write(
        self,
        batch_id: int,
        df: DataFrame,
        snapshot: bool = False,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Commit ``df`` as a batch. A snapshot supersedes all earlier batches."""
        committed_ids = self.committed()
        if batch_id in committed_ids:
            return
        if committed_ids and batch_id < committed_ids[-1]:
            raise ValueError(
                f"batch {batch_id} cannot follow batch {committed_ids[-1]} in {self.path}"
            )
        write_table(
            df, self.path, f"batch={batch_id}", partition_by=partition_by, **self.layout
        )
        filesystem.write_text(self.spark, self._schema_file(batch_id), df.schema.json())
        marker = f"{batch_id}.{'snapshot' if snapshot else 'part'}"
        filesystem.write_text(self.spark, f"{self.path}/_committed/{marker}", "")

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (by default the current ones), with IDs in a ``batch`` column."""
        batch_ids = self.current() if batch_ids is None else batch_ids
        if not batch_ids:
            raise FileNotFoundError(f"no committed batch in {self.path}")
        schema_json = filesystem.read_text(self.spark, self._schema_file(batch_ids[-1]))
        schema = StructType.fromJson(json.loads(schema_json)).add("batch", "long")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        batch_paths = (f"{self.path}/batch={batch_id}" for batch_id in batch_ids)
        return reader.parquet(*batch_paths).select(*schema.names)

    def _schema_file(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}/_schema.json"


class KeyedTable:
    """A merge-on-read table. Batches store only changed rows; reads return the latest row per key.

    A full snapshot is written every ``snapshot_every`` batches to bound read cost.
    Rows matching the SQL predicate ``removed`` are tombstones that delete their key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        removed: str = "false",
        snapshot_every: int = 16,
    ) -> None:
        self.batches = BatchTable(spark, path)
        self.keys = keys
        self.removed = removed
        self.snapshot_every = snapshot_every

    def has(self, batch_id: int) -> bool:
        return self.batches.has(batch_id)

    def exists(self) -> bool:
        return bool(self.batches.committed())

    def upsert(self, batch_id: int, updates_df: DataFrame) -> None:
        """Upsert ``updates_df``, which must have one row per key."""
        if len(self.batches.current()) < self.snapshot_every:
            self.batches.write(batch_id, updates_df)
        else:
            versions_df = self.batches.read().unionByName(
                updates_df.withColumn("batch", F.lit(batch_id))
            )
            self.batches.write(
                batch_id, self._present(self._latest(versions_df)), snapshot=True
            )

    def read(self, matching: DataFrame | None = None, where: str = "true") -> DataFrame:
        """Read the table, optionally semi-joined to ``matching`` on a subset of the key columns.

        The ``where`` predicate is pushed down to the scan. Once true for a key, it must remain
        true for every later version of that key.
        """
        batch_ids = self.batches.current()
        versions_df = self.batches.read(batch_ids).where(where)
        if matching is not None:
            versions_df = versions_df.join(
                matching.distinct(), matching.columns, "left_semi"
            )
        return self._present(
            versions_df if len(batch_ids) == 1 else self._latest(versions_df)
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        return top_n_per_group(versions_df, self.keys, [F.desc("batch")], 1).drop(
            "place"
        )

    def _present(self, latest_df: DataFrame) -> DataFrame:
        return latest_df.where(f"NOT ({self.removed})").drop("batch")
