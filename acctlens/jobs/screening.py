"""Jobs that screen transfer senders and receivers against the watchlist and partition by route."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlens.operators.screening import ACCOUNT_COLUMNS, Watchlist, route_summary
from acctlens.plans.scratch import materialize_measured, scratch_scope
from acctlens.plans.skew import lookup_join
from acctlens.sources.batches import BatchTable
from acctlens.sources.files import Source
from acctlens.sources.lists import read_account_list
from acctlens.sources.sinks import (
    QUARANTINE,
    ROUTED,
    read_output_table,
    truncate_table,
    write_table,
)
from acctlens.sources.transfers import read_transfers, ingest_transfers

log = logging.getLogger(__name__)


class ScreeningSummary(NamedTuple):
    """Reconciliation counts: rows read, rows written per route and in total, and quarantined lines."""

    watchlist_size: int
    total_rows: int
    both_rows: int
    from_only_rows: int
    to_only_rows: int
    neither_rows: int
    check_sum: int
    quarantined: int


@scratch_scope()
def screen_transactions(
    spark: SparkSession,
    transfers: Source,
    alerts: Source,
    out_dir: str,
    file_format: str = "parquet",
    quarantine: bool = False,
) -> ScreeningSummary:
    """Write every transfer, with cleaned IDs, to ``<out_dir>/routes/route=<route>``.

    Empty routes have no partition directory, even if a previous run created one. Malformed CSV
    lines fail the job before any output is written unless ``quarantine`` is set. The job also
    fails if the stored row count does not match the input row count.
    """
    watchlist = Watchlist.from_alerts(read_account_list(spark, alerts))
    ingested = ingest_transfers(
        spark, transfers, quarantine_dir=out_dir if quarantine else None
    )
    routed_df = watchlist.route(ingested.rows)
    write_table(routed_df, out_dir, ROUTED, file_format, partition_by=["route"])
    if quarantine:
        quarantined_count = read_output_table(
            spark, out_dir, QUARANTINE, ingested.malformed.schema
        ).count()
    else:
        quarantined_count = 0
        truncate_table(ingested.malformed, out_dir, QUARANTINE)

    stored_df = read_output_table(spark, out_dir, ROUTED, routed_df.schema, file_format)
    (_, *route_counts), input_count = (
        route_summary(stored_df).first(),
        ingested.read.count(),
    )
    summary = ScreeningSummary(
        watchlist.size, input_count, *route_counts, sum(route_counts), quarantined_count
    )
    log.info("%s", summary)
    if summary.check_sum + quarantined_count != input_count:
        raise RuntimeError(
            f"read {input_count} rows but stored {summary.check_sum + quarantined_count}"
        )
    return summary


@scratch_scope()
def rescreen_transactions(
    spark: SparkSession, alerts: Source, out_dir: str, transfers: Source | None = None
) -> None:
    """Rescreen the ``RoutedStore`` in ``out_dir`` against the current alerts.

    If ``transfers`` is given, overwrite the store with them instead. Use this for the initial load.
    """
    store = RoutedStore(spark, out_dir)
    watchlist = Watchlist.from_alerts(read_account_list(spark, alerts))
    if transfers is None:
        store.rescreen(watchlist)
    else:
        store.replace(watchlist.route(read_transfers(spark, transfers)))


class RoutedStore:
    """Merge-on-read store of transfers partitioned by route, with atomic watchlist updates.

    A few new alerts affect a small fraction of the transfers but nearly every file, so an update
    writes only the rerouted transfers. This delta batch supersedes earlier rows for accounts added
    to or removed from the watchlist. A full snapshot is written every ``snapshot_every`` updates.
    """

    def __init__(
        self, spark: SparkSession, path: str, snapshot_every: int = 16
    ) -> None:
        self.table = BatchTable(spark, path)
        self.snapshot_every = snapshot_every

    def replace(self, routed_df: DataFrame) -> None:
        """Overwrite the store with a full snapshot of ``routed_df``."""
        self._commit(routed_df.selectExpr("*", "route AS old_route"), snapshot=True)

    def read(self) -> DataFrame:
        """Return each transfer once with its current route. Filters on ``route`` prune partitions."""
        batch_ids = self.table.current()
        df = self.table.read(batch_ids)
        delta_ids = batch_ids[1:]
        columns = df.drop("old_route", "batch").columns
        for account_col in ACCOUNT_COLUMNS if delta_ids else ():
            changes_df = _get_watchlist_changes(
                self.table.read(delta_ids)
            ).withColumnRenamed("acct", account_col)
            joined_df = lookup_join(df, changes_df, [account_col], "left")
            df = joined_df.where("last_move IS NULL OR last_move <= batch").drop(
                "last_move"
            )
        return df.select(*columns)

    def rescreen(self, watchlist: Watchlist) -> DataFrame:
        """Reroute transfers using ``watchlist`` and return those whose route changed.

        The result includes ``old_route`` and ``new_route``. Nothing is written if no route changed.
        """
        rerouted_df = watchlist.route_cleaned(
            self.read().withColumnRenamed("route", "old_route")
        )
        changed_df, count = materialize_measured(
            rerouted_df.where("route != old_route"), "count(*)"
        )
        if count and len(self.table.current()) < self.snapshot_every:
            self._commit(changed_df, snapshot=False)
        elif count:
            self.replace(rerouted_df.drop("old_route"))
        log.info("%d transfers changed their route", count)
        return changed_df.withColumnRenamed("route", "new_route")

    def _commit(self, df: DataFrame, snapshot: bool) -> None:
        batch_id = max(self.table.committed(), default=-1) + 1
        self.table.write(batch_id, df, snapshot, partition_by=["route"])


def _get_watchlist_changes(changed_df: DataFrame) -> DataFrame:
    """Return each account added to or removed from the watchlist with its ``last_move`` batch ID."""

    def build_changed_acct_expr(side: str) -> str:
        is_listed = f"IN ('both', '{side}_only')"
        return f"IF((old_route {is_listed}) != (route {is_listed}), {side}_acct, NULL)"

    accounts_df = changed_df.selectExpr(
        "batch",
        f"stack(2, {build_changed_acct_expr('from')}, {build_changed_acct_expr('to')}) AS acct",
    )
    return accounts_df.dropna().groupBy("acct").agg(F.expr("max(batch) AS last_move"))
