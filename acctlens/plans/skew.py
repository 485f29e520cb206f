"""Skew-aware joins and aggregations for tables where one account can hold a third of the rows.

Hot keys are detected from a small sample. The sample only affects the query plan: every row is
processed, and the result is the same regardless of which keys are classified as hot.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens import settings
from acctlens.functions.expressions import identifier
from acctlens.plans.bloom import MAY_MATCH, BloomFilter
from acctlens.plans.scratch import materialize, materialize_measured

SALT_COL = "_salt"
_SALT_COUNT_COL = "_salts"

# Expected number of sampled rows for a key at the skew threshold. Half this count marks a key as
# hot, so the probability of missing it is about one in a hundred million.
_SAMPLED_ROWS = 100
# Maximum number of hot keys inlined in the query plan. Above this, a lookup table is used.
_MOST_LISTED_KEYS = 5_000
_MIN_SLOTS = 2**16
_BYTES_PER_FIELD = 24
# A set more than this many times the size of its Bloom filter would saturate the filter.
_MAX_BLOOM_COMPRESSION = 100


def _key_hash_expr(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``(digest, salts)`` for keys that may exceed the per-task row threshold.

    Salt counts are proportional to load, so replicated rows stay a small fraction of the input.
    Rounding up to powers of four limits the number of tiers each row is checked against.
    """
    threshold = settings.heavy_key_rows(df.sparkSession)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, _SAMPLED_ROWS / threshold)
    return (
        df.selectExpr(f"{_key_hash_expr(keys)} AS digest")
        .sample(fraction, seed=1)
        .groupBy("digest")
        .agg(F.expr(f"count(*) / {fraction * threshold!r}D AS load"))
        .where("load >= 0.5")
        .selectExpr(
            "digest",
            f"int(least({num_partitions}, pow(4, ceil(log(4, 4 * load))))) AS salts",
        )
    )


def _key_hash_in_expr(keys: Sequence[str], digests: Iterable[int]) -> str:
    return (
        f"{_key_hash_expr(keys)} IN ({', '.join(f'{digest}L' for digest in digests)})"
    )


@dataclass(frozen=True)
class Salting:
    """Salts hot keys across tasks and replicates their matching rows for each salt value.

    ``tiers`` maps each salt count to the hashes of its hot keys. If there are too many keys to
    inline, salt counts come from ``slots``, a lookup table of at most ``slot_count`` rows.
    """

    keys: tuple[str, ...]
    tiers: Mapping[int, Sequence[int]] | None = None
    slots: DataFrame | None = None
    slot_count: int = 0

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], at_most: int | None = None
    ) -> "Salting":
        """Detect hot keys, unless the row count bound ``at_most`` is within the skew threshold."""
        spark, keys = df.sparkSession, tuple(keys)
        if at_most is not None and at_most <= settings.heavy_key_rows(spark):
            return cls(keys)
        hot_keys_df = _find_hot_keys(df, keys)
        hot_keys = hot_keys_df.orderBy("salts", "digest").take(_MOST_LISTED_KEYS + 1)
        if len(hot_keys) <= _MOST_LISTED_KEYS:
            tiers = groupby(hot_keys, itemgetter("salts"))
            return cls(
                keys,
                {
                    salt_count: [row.digest for row in tier]
                    for salt_count, tier in tiers
                },
            )
        # A fixed number of hash slots keeps the table small enough to broadcast. A collision with
        # a hot key only causes unnecessary salting.
        slot_count = max(
            settings.broadcast_bytes(spark) // (2 * _BYTES_PER_FIELD), _MIN_SLOTS
        )
        by_slot = hot_keys_df.groupBy(F.expr(f"pmod(digest, {slot_count}) AS _slot"))
        return cls(
            keys,
            None,
            materialize(by_slot.agg(F.max("salts").alias(_SALT_COUNT_COL))),
            slot_count,
        )

    @classmethod
    def of_counts(
        cls, counts_df: DataFrame, keys: Sequence[str], count_col: str
    ) -> "Salting | None":
        """Detect hot keys from a table with one row per key and its row count in ``count_col``.

        Counts may be underestimated by up to half. Returns ``None`` if there are too many hot keys
        to inline.
        """
        threshold = settings.heavy_key_rows(counts_df.sparkSession)
        num_partitions = int(
            counts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        salt_count_expr = f"int(least({num_partitions}, pow(4, ceil(log(4, 8 * {count_col} / {threshold})))))"
        hot_keys_df = counts_df.where(f"{count_col} > {threshold // 2}").selectExpr(
            _key_hash_expr(keys), salt_count_expr
        )
        hot_keys = (
            hot_keys_df.toDF("digest", "salts")
            .orderBy("salts", "digest")
            .take(_MOST_LISTED_KEYS + 1)
        )
        if len(hot_keys) > _MOST_LISTED_KEYS:
            return None
        tiers = groupby(hot_keys, itemgetter("salts"))
        return cls(
            tuple(keys),
            {salt_count: [row.digest for row in tier] for salt_count, tier in tiers},
        )

    def on(self, *keys: str) -> "Salting":
        """Return a copy that applies the same hot key values to different key columns."""
        return replace(self, keys=keys)

    @property
    def is_needed(self) -> bool:
        return bool(self.tiers or self.slot_count)

    @property
    def join_keys(self) -> list[str]:
        return [*self.keys, SALT_COL] if self.is_needed else list(self.keys)

    def _add(self, df: DataFrame, column_expr: str) -> DataFrame:
        """Add ``column_expr``, derived from the key's salt count (null unless the key is hot)."""
        if self.tiers:
            when_clauses = (
                f"WHEN {_key_hash_in_expr(self.keys, digests)} THEN {n}"
                for n, digests in self.tiers.items()
            )
            salt_counts_df = df.withColumn(
                _SALT_COUNT_COL, F.expr(f"CASE {' '.join(when_clauses)} END")
            )
        else:
            join_condition = F.expr(
                f"_slot = pmod({_key_hash_expr(self.keys)}, {self.slot_count})"
            )
            salt_counts_df = df.join(F.broadcast(self.slots), join_condition, "left")
        return salt_counts_df.selectExpr("*", column_expr).drop(
            _SALT_COUNT_COL, "_slot"
        )

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column indicating whether each row's key is hot."""
        if not self.is_needed:
            return df.withColumn(flag_col, F.lit(False))
        return self._add(df, f"{_SALT_COUNT_COL} IS NOT NULL AS {flag_col}")

    def spread(self, df: DataFrame, by: str | None = None) -> DataFrame:
        """Salt by input partition ID, which also splits duplicate rows and is stable on retry.

        If ``by`` is given, salt by that column instead, so rows with the same key and ``by`` value
        stay co-located.
        """
        salt_source = f"xxhash64({by})" if by else "spark_partition_id()"
        salt_expr = (
            f"int(pmod({salt_source}, coalesce({_SALT_COUNT_COL}, 1))) AS {SALT_COL}"
        )
        return self._add(df, salt_expr) if self.is_needed else df

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        salt_expr = (
            f"explode(sequence(0, coalesce({_SALT_COUNT_COL}, 1) - 1)) AS {SALT_COL}"
        )
        return self._add(lookup_df, salt_expr) if self.is_needed else lookup_df

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join skewed ``df`` to a table with few rows per key (inner, left, semi or anti)."""
        return (
            self.spread(df)
            .join(self.replicate(lookup_df), self.join_keys, how)
            .drop(SALT_COL)
        )


def total_bytes_expr(df: DataFrame) -> str:
    """Build a SQL aggregate that estimates the in-memory size of numeric and string columns."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    size_exprs = [
        f"coalesce(octet_length({identifier(name)}), 0)" for name in string_cols
    ]
    row_size_expr = " + ".join([f"{_BYTES_PER_FIELD * len(df.columns)}L", *size_exprs])
    return f"coalesce(sum({row_size_expr}), 0)"


def measure_bytes(df: DataFrame) -> int:
    return df.selectExpr(total_bytes_expr(df)).first()[0]


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    costly: bool = False,
) -> DataFrame:
    """Join skewed ``df`` to ``lookup_df``, broadcasting it if small enough and salting otherwise.

    Set ``costly`` to materialize the lookup table while measuring it, to avoid computing it twice.
    """
    if costly:
        lookup_df, size_bytes = materialize_measured(
            lookup_df, total_bytes_expr(lookup_df)
        )
    else:
        size_bytes = measure_bytes(lookup_df)
    if size_bytes <= settings.broadcast_bytes(lookup_df.sparkSession):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return Salting.of(df, keys).join(df, lookup_df, how)


class AccountSet:
    """Distinct, non-null IDs in the ``acct`` column, for membership tests against skewed data.

    A set within the broadcast threshold (``is_small``) is broadcast. Larger sets use a salted join,
    with rows prefiltered by a Bloom filter when an effective one is small enough to broadcast.
    """

    def __init__(self, ids_df: DataFrame, size_bytes: int) -> None:
        threshold = settings.broadcast_bytes(ids_df.sparkSession)
        self.is_empty = size_bytes == 0
        self.is_small = size_bytes <= threshold
        self._ids = F.broadcast(ids_df) if self.is_small else ids_df
        use_bloom_filter = threshold < size_bytes <= _MAX_BLOOM_COMPRESSION * threshold
        self._filter = BloomFilter.of(ids_df, threshold) if use_bloom_filter else None

    @classmethod
    def of(cls, accounts: DataFrame) -> "AccountSet":
        """Build a set from any DataFrame with an ``acct`` column and estimate its size."""
        ids_df = accounts.select("acct").where("acct IS NOT NULL")
        return cls(ids_df.distinct(), measure_bytes(ids_df))

    @classmethod
    def stored(cls, ids_df: DataFrame) -> "AccountSet":
        """Materialize distinct IDs that are expensive to compute, measuring them in the same pass."""
        return cls(*materialize_measured(ids_df, total_bytes_expr(ids_df)))

    def _salting(
        self, df: DataFrame, columns: Iterable[str], at_most: int | None
    ) -> Salting:
        """Detect hot IDs across all ``columns`` from a single sample."""
        if self.is_small:
            return Salting(("acct",))
        ids_df = df.selectExpr(f"explode(array({', '.join(columns)})) AS acct")
        return Salting.of(ids_df, ["acct"], at_most)

    def own_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``acct`` is in the set."""
        if self._filter:
            df = self._filter.mark(df, ["acct"]).where(MAY_MATCH).drop(MAY_MATCH)
        return self._salting(df, ["acct"], None).join(df, self._ids, "left_semi")

    def likely_rows(self, df: DataFrame) -> DataFrame:
        """Prefilter rows by ``acct`` membership without a shuffle; false positives may remain."""
        if self._filter:
            return self._filter.mark(df, ["acct"]).where(MAY_MATCH).drop(MAY_MATCH)
        return self.own_rows(df) if self.is_small else df

    def flag(
        self,
        df: DataFrame,
        flags: Mapping[str, str],
        skewed_like: DataFrame | None = None,
    ) -> DataFrame:
        """For each ``flag: column`` pair, add a flag for whether the column's value is in the set.

        ``df`` is scanned once if the set is small and twice otherwise. If that is too expensive,
        pass ``skewed_like``, a cheaper DataFrame with the same hot values in the same columns.
        """
        if skewed_like is not None or not self._filter:
            sample_source_df = df if skewed_like is None else skewed_like
            return self._flag_by_join(
                df, flags, self._salting(sample_source_df, flags.values(), None)
            )
        marked_df = self._filter.mark(df, flags.values())
        unmatched_df = marked_df.where(f"NOT {MAY_MATCH}").withColumns(
            dict.fromkeys(flags, F.lit(False))
        )
        candidates_df, candidate_count = materialize_measured(
            marked_df.where(MAY_MATCH), "count(*)"
        )
        salting = self._salting(candidates_df, flags.values(), candidate_count)
        return unmatched_df.unionByName(
            self._flag_by_join(candidates_df, flags, salting)
        ).drop(MAY_MATCH)

    def _flag_by_join(
        self, df: DataFrame, flags: Mapping[str, str], salting: Salting
    ) -> DataFrame:
        flagged_df = df
        for flag_col, key_col in flags.items():
            members_df = self._ids.selectExpr(
                f"acct AS {key_col}", f"true AS {flag_col}"
            )
            flagged_df = salting.on(key_col).join(flagged_df, members_df, "left")
        return flagged_df.selectExpr(
            *map(identifier, df.columns),
            *(f"{flag_col} IS NOT NULL AS {flag_col}" for flag_col in flags),
        )

    def flag_ends(self, transfers: DataFrame, name: str) -> DataFrame:
        """Add the membership flags ``from_<name>`` and ``to_<name>`` for sender and recipient."""
        return self.flag(
            transfers, {f"from_{name}": "from_acct", f"to_{name}": "to_acct"}
        )


def split_hubs(df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular accounts, which each fit in one task, and hubs (hot accounts).

    The second result is ``None`` if there are no hubs. Otherwise it is materialized, because
    aggregating a hub without moving it to one task takes several passes. ``df`` is scanned several
    times.
    """
    salting = Salting.of(df, ["acct"])
    if not salting.is_needed:
        return df, None
    flagged_df = salting.mark(df, "is_hub")
    non_hub_df = flagged_df.where("NOT is_hub").drop("is_hub")
    return non_hub_df, materialize(flagged_df.where("is_hub").drop("is_hub"))
