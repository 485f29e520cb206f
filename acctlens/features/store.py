"""Stored feature tables that are updated without a full recompute."""

import logging
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import takewhile

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from acctlens import settings
from acctlens.features.aggregation import (
    compact_hub_partials,
    compute_features_from_partials,
    build_partial_aggregates,
    merge_non_hub_partials,
    has_legacy_partner_ids,
    migrate_to_partner_keys,
)
from acctlens.features.profiles import BATCH
from acctlens.operators.cohorts import exclude_accounts
from acctlens.operators.ledger import enrich, to_legs
from acctlens.plans.scratch import COMPRESSION_OPTIONS, materialize, scratch_scope
from acctlens.plans.skew import AccountSet
from acctlens.sources.batches import BatchTable, KeyedTable

log = logging.getLogger(__name__)

_LATEST_COLUMNS = {"last_load_day": "load_day"}
# Partial aggregates are sorted by account bucket, in small Parquet pages so scans can skip most.
_NUM_BUCKETS = 16384
_BUCKET_EXPR = f"int(pmod(xxhash64(acct), {_NUM_BUCKETS}))"
_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": "256",
    "parquet.block.size": str(32 * 2**20),
}


def _with_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("bucket", F.expr(_BUCKET_EXPR))


def _prune_by_buckets(partials: DataFrame, buckets: Sequence[int]) -> DataFrame:
    """Filter to ``buckets`` to enable page skipping, unless the filter is not selective enough."""
    if len(buckets) >= _NUM_BUCKETS // 2:
        return partials
    return partials.where(f"bucket IN ({', '.join(map(str, buckets or [-1]))})")


def _merged(
    partials: DataFrame, num_batches: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return one merged partial per non-hub account, and the hub partials (``None`` if no hubs)."""
    if num_batches == 1:
        partials = partials.drop("bucket")
        hub_partials = partials.where("is_hub")
        return partials.where("NOT is_hub"), (
            None if hub_partials.isEmpty() else hub_partials
        )
    # Small partials (one per batch) total at most half the hub threshold, so skip summing them.
    half_threshold = settings.heavy_key_rows(partials.sparkSession) // 2
    large_partials = partials.where(
        f"is_hub OR txn_count > {half_threshold // num_batches}"
    )
    hub_flags = large_partials.groupBy("acct").agg(
        F.expr(f"bool_or(is_hub) OR sum(txn_count) > {half_threshold} AS big")
    )
    observation = Observation()
    buckets_expr = F.expr(f"collect_set({_BUCKET_EXPR}) AS buckets")
    hubs = AccountSet.stored(
        hub_flags.where("big").select("acct").observe(observation, buckets_expr)
    )
    latest_columns = [*_LATEST_COLUMNS, "batch"]
    if hubs.is_empty:
        return merge_non_hub_partials(partials, latest_columns), None
    flagged = hubs.flag(partials.drop("is_hub"), {"is_hub": "acct"})
    hub_partials = _prune_by_buckets(
        flagged.where("is_hub"), observation.get["buckets"]
    ).drop("bucket")
    return (
        merge_non_hub_partials(flagged.where("NOT is_hub"), latest_columns),
        hub_partials,
    )


class IncrementalFeatures:
    """A table with one row per account, updated incrementally from numbered transfer deliveries.

    Exact medians and distinct counts cannot be merged from totals, so each delivery is stored as
    per-account partial aggregates (value counts for hubs), using the rates in effect at the time.
    A merge shuffles the partials of the affected accounts once and upserts only their rows. The
    history is compacted every ``compact_every`` deliveries. ``finish`` transforms the features
    before they are written.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rates: DataFrame,
        finish: Callable[[DataFrame], DataFrame] = lambda features: features,
        compact_every: int = 16,
    ) -> None:
        # Delivery n is batch 2n of the history, and a compaction after it is batch 2n + 1.
        self.history = BatchTable(
            spark, f"{folder}/history", _PARQUET_OPTIONS | COMPRESSION_OPTIONS
        )
        self.accounts = KeyedTable(spark, f"{folder}/accounts", ["acct"])
        self.rates = rates
        self.finish = finish
        self.compact_every = compact_every

    @scratch_scope()
    def apply(
        self, delivery_id: int, delivery: DataFrame, costly: bool = False
    ) -> None:
        """Merge a delivery, skipping it if it was already merged. Delivery ids must increase.

        Set ``costly`` to read the delivery only once when it is cheaper to materialize than to
        rescan, such as a single day filtered from a large table.
        """
        if not self.history.has(2 * delivery_id):
            self._record(delivery_id, delivery, costly)
        merged_deliveries = self.accounts.batches.committed()
        pending_batches = [
            n
            for n in self.history.current()
            if not merged_deliveries or n // 2 > merged_deliveries[-1]
        ]
        if not pending_batches:
            log.info("delivery %d has been merged before", delivery_id)
            return
        partials = self._parts()
        num_batches = len(self.history.current())
        if merged_deliveries:
            partials = self._near_touched_accounts(
                partials, self.history.read(pending_batches)
            )
        non_hub_partials, hub_partials = _merged(partials, num_batches)
        all_partials = (
            non_hub_partials
            if hub_partials is None
            else non_hub_partials.unionByName(hub_partials)
        )
        features = compute_features_from_partials(
            all_partials,
            hub_partials is not None,
            BATCH,
            latest=[*_LATEST_COLUMNS, "batch"],
        )
        updates = features.where(f"batch >= {pending_batches[0]}").drop("batch")
        self.accounts.upsert(pending_batches[-1] // 2, self.finish(updates))
        if num_batches > self.compact_every:
            non_hub_partials, hub_partials = _merged(self._parts(), num_batches)
            rebalanced = _with_bucket(non_hub_partials.drop("batch")).hint(
                "rebalance", "bucket"
            )
            self._store(pending_batches[-1] + 1, rebalanced, hub_partials)

    def _parts(self) -> DataFrame:
        read = self.history.read
        batch_ids = self.history.current()
        legacy_ids = list(
            takewhile(
                lambda batch_id: has_legacy_partner_ids(read([batch_id])), batch_ids
            )
        )
        dfs = [migrate_to_partner_keys(read(legacy_ids))] if legacy_ids else []
        if remaining_ids := batch_ids[len(legacy_ids) :]:
            dfs.append(read(remaining_ids))
        return reduce(DataFrame.unionByName, dfs)

    def _record(
        self, delivery_id: int, delivery: DataFrame, costly: bool = False
    ) -> None:
        legs = _with_bucket(to_legs(enrich(delivery, self.rates)))
        keys = ["bucket", "acct"]
        partials, has_hubs = build_partial_aggregates(
            legs, BATCH, keys, _LATEST_COLUMNS, costly, dealt_by="bucket"
        )
        if has_hubs:
            partials = materialize(partials)
            self._store(
                2 * delivery_id, partials.where("NOT is_hub"), partials.where("is_hub")
            )
        else:
            self._store(2 * delivery_id, partials, None)

    def _store(
        self, batch_id: int, partials: DataFrame, hub_partials: DataFrame | None
    ) -> None:
        """Commit non-hub ``partials``, already partitioned by bucket, and any ``hub_partials``."""
        if hub_partials is not None:
            partials = partials.unionByName(
                _with_bucket(compact_hub_partials(hub_partials, _LATEST_COLUMNS))
            )
        self.history.write(
            batch_id,
            partials.sortWithinPartitions("bucket"),
            snapshot=batch_id % 2 == 1,
        )

    @staticmethod
    def _near_touched_accounts(
        partials: DataFrame, new_partials: DataFrame
    ) -> DataFrame:
        buckets = [
            row.bucket for row in new_partials.select("bucket").distinct().collect()
        ]
        return AccountSet.of(new_partials).likely_rows(
            _prune_by_buckets(partials, buckets)
        )

    def read(self) -> DataFrame:
        """Read the table as of the last completed merge."""
        return self.accounts.read()


def remove_accounts(table: BatchTable, excluded: DataFrame) -> None:
    """Commit a feature table snapshot without the excluded accounts. No-op if none are present."""
    existing = table.read().drop("batch")
    if existing.join(excluded.select("acct").distinct(), "acct", "left_semi").isEmpty():
        return
    table.write(
        table.committed()[-1] + 1, exclude_accounts(existing, excluded), snapshot=True
    )
