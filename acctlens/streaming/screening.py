"""Screen streaming transfers against a watchlist that stays fixed while a job runs.

Each micro-batch is screened as a static DataFrame. If the watchlist is too large to broadcast, hot
accounts are therefore detected and salted per batch, and no other ids are replicated.
"""

import logging
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from acctlens import filesystem
from acctlens.operators.screening import (
    ACCOUNT_COLUMNS,
    ROUTES,
    Watchlist,
    route_summary,
)
from acctlens.plans.scratch import scratch_scope, create_small_df
from acctlens.schemas import DELIVERED_TRANSFER_SCHEMA, TRANSFER_SCHEMA, to_ddl
from acctlens.sources.batches import BatchTable
from acctlens.sources.sinks import QUARANTINE, ROUTED
from acctlens.sources.transfers import nullify_nan_amounts
from acctlens.sources.uploads import (
    WHOLE_FILE_BYTES,
    get_accepted_transfers,
    validate_large_files,
    validate_lines,
    get_quarantined_lines,
)
from acctlens.streaming.runner import BATCH_BYTES, StreamJob, foreach_batch_once

log = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_GLOB_METACHARACTERS = re.compile(r"[\\*?\[\]{}]")


class _BaseScreening(StreamJob):
    def __init__(self, spark: SparkSession, folder: str, watchlist: Watchlist) -> None:
        super().__init__(spark, folder)
        self.watchlist = watchlist


class TransferScreening(_BaseScreening):
    """Appends each transfer, with normalized ids, to ``routes/route=<route>/batch=<batch_id>``.

    A retried batch overwrites its own partitions. Batches are visible once a commit marker exists.
    """

    columns = DELIVERED_TRANSFER_SCHEMA

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        writer = foreach_batch_once(
            stream, lambda batch_id: batch_id <= self._last(), self._append
        )
        return {ROUTED: writer}

    def _last(self) -> int:
        commit_markers = filesystem.list_names(
            self.spark, f"{self.folder}/{ROUTED}/_committed"
        )
        return max(map(int, commit_markers), default=-1)

    def _store(
        self, name: str, batch_id: int, df: DataFrame, *partition_cols: str
    ) -> None:
        writer = df.selectExpr("*", f"{batch_id}L AS batch").write.partitionBy(
            *partition_cols, "batch"
        )
        overwrite_writer = writer.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        overwrite_writer.parquet(f"{self.folder}/{name}")

    @scratch_scope()
    def _append(self, batch_id: int, batch_df: DataFrame) -> None:
        routed = self.watchlist.route(
            nullify_nan_amounts(batch_df.select(*self.columns))
        )
        self._store(ROUTED, batch_id, routed, "route")
        filesystem.write_text(
            self.spark, f"{self.folder}/{ROUTED}/_committed/{batch_id}", ""
        )

    def result(self) -> DataFrame:
        last_batch_id = self._last()
        schema = to_ddl({**self.columns, "route": "string", "batch": "bigint"})
        stored = self.spark.read.schema(schema).parquet(f"{self.folder}/{ROUTED}")
        return stored.where(f"batch <= {last_batch_id}").drop("batch")


class UploadScreening(TransferScreening):
    """Screens raw CSV uploads ``(file_name, body)`` and writes rejected lines to ``quarantine``.

    An upload with a null body is read from its path and split across tasks according to its size.
    """

    columns = {"file_name": "string", "line_no": "int", **TRANSFER_SCHEMA}

    @scratch_scope()
    def _append(self, batch_id: int, batch_df: DataFrame) -> None:
        lines = validate_lines(batch_df.where("body IS NOT NULL"))
        if large_files := batch_df.where("body IS NULL").select("file_name").collect():
            paths = [
                _GLOB_METACHARACTERS.sub(r"\\\g<0>", unquote(path))
                for [path] in large_files
            ]
            lines = lines.unionByName(
                validate_large_files(self.spark.read.text(paths, lineSep="\n"))
            )
        self._store(QUARANTINE, batch_id, get_quarantined_lines(lines))
        super()._append(batch_id, get_accepted_transfers(lines))


def read_upload_stream(
    spark: SparkSession,
    path: str,
    batch_bytes: int = BATCH_BYTES,
    whole_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Stream files at or below ``path`` as ``(file_name, body)``. Large files have a null body."""

    def create_reader() -> DataStreamReader:
        return spark.readStream.options(
            maxBytesPerTrigger=batch_bytes, recursiveFileLookup=True
        )

    name_expr = "_metadata.file_path AS file_name"
    is_small = f"_metadata.file_size <= {whole_bytes}"
    small_files = (
        create_reader()
        .text(path, wholetext=True)
        .where(is_small)
        .selectExpr(name_expr, "value AS body")
    )
    large_files = (
        create_reader()
        .load(path, "binaryFile", _BINARY_FILE_SCHEMA)
        .where(f"NOT {is_small}")
    )
    return small_files.unionByName(
        large_files.selectExpr(name_expr), allowMissingColumns=True
    )


class RouteCounters(_BaseScreening):
    """Counts transfers per route. The state is four rows, regardless of input volume."""

    def __init__(self, spark: SparkSession, folder: str, watchlist: Watchlist) -> None:
        super().__init__(spark, folder, watchlist)
        self.counts = BatchTable(spark, f"{folder}/counts")

    def writers(self, transfers: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "counts": foreach_batch_once(
                transfers.select(*ACCOUNT_COLUMNS), self.counts.has, self._record
            )
        }

    @scratch_scope()
    def _record(self, batch_id: int, transfers: DataFrame) -> None:
        [(batch_total, *route_counts)] = route_summary(
            self.watchlist.route(transfers)
        ).collect()
        previous_counts = (
            dict(self.result().drop("total_rows").collect())
            if self.counts.committed()
            else {}
        )
        rows = [
            (
                route,
                count,
                previous_counts.get(route, 0) + count,
                sum(previous_counts.values()) + batch_total,
            )
            for route, count in zip(ROUTES, route_counts)
        ]
        schema = "route string, batch_rows long, row_count long, total_rows long"
        self.counts.write(
            batch_id, create_small_df(self.spark, rows, schema).coalesce(1)
        )
        log.info("batch %d: %s", batch_id, dict(zip(ROUTES, route_counts)))

    def batch_counts(self) -> DataFrame:
        """Return the transfer count for each batch and route."""
        return self.counts.read().select("batch", "route", "batch_rows")

    def result(self) -> DataFrame:
        latest = self.counts.read(self.counts.committed()[-1:])
        return latest.select("route", "row_count", "total_rows")
