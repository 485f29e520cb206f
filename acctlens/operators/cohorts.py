"""Selection, exclusion, labelling and splitting by account lists. Ids are matched exactly."""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctlens.plans.scratch import materialize_measured
from acctlens.plans.skew import AccountSet

_HISTOGRAM_BITS = 12
_MOST_SORTED_DRAWS = 10_000


def get_first_roster_account(roster: DataFrame) -> str | None:
    """Return the first non-null account in a roster, or ``None`` if there is none."""
    entry = roster.where("acct IS NOT NULL").orderBy("pos").first()
    return entry.acct if entry else None


def cohort_transactions(transfers: DataFrame, cohort: DataFrame) -> DataFrame:
    """Keep transfers whose sender or receiver is in the cohort, preserving duplicates."""
    flagged = AccountSet.of(cohort).flag_ends(transfers, "member")
    return flagged.where("from_member OR to_member").drop("from_member", "to_member")


def exclude_transactions(transfers: DataFrame, excluded: DataFrame | None) -> DataFrame:
    """Drop transfers whose sender or receiver is excluded. No-op if ``excluded`` is ``None``."""
    if excluded is None:
        return transfers
    flagged = AccountSet.of(excluded).flag_ends(transfers, "member")
    return flagged.where("NOT (from_member OR to_member)").drop(
        "from_member", "to_member"
    )


def exclude_accounts(accounts: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop the excluded accounts' rows from a table with one row per account."""
    return accounts.join(excluded.select("acct").distinct(), "acct", "left_anti")


def label_accounts(accounts: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add ``label``: 1 for an account that was ever alerted, else 0.

    The alert day is ignored, so the features may leak behaviour from after the alert.
    Use ``features.snapshots`` for point-in-time labels.
    """
    alerted = alerts.select("acct").distinct().withColumn("label", F.lit(1))
    labelled = accounts.join(alerted, "acct", "left")
    return labelled.select(*accounts.columns, F.expr("coalesce(label, 0) AS label"))


def get_first_alerts(alerts: DataFrame) -> DataFrame:
    """Return the earliest ``alert_day`` for each account with a dated alert."""
    dated = alerts.where("acct IS NOT NULL AND alert_day IS NOT NULL")
    return dated.groupBy("acct").agg(F.expr("min(alert_day) AS alert_day"))


def compute_positive_class_weight(positives: int, negatives: int) -> float:
    """Return the weight that balances the positive class against the negative class."""
    return negatives / max(1, positives)


def class_weights(labelled: DataFrame) -> DataFrame:
    """Add the sizes of both classes and a ``weight`` that balances them."""
    materialized, positives, negatives = materialize_measured(
        labelled, "count_if(label = 1)", "count_if(label = 0)"
    )
    return materialized.selectExpr(
        "*",
        f"{positives}L AS positives",
        f"{negatives}L AS negatives",
        f"IF(label = 1, {compute_positive_class_weight(positives, negatives)!r}D, 1D) AS weight",
    )


def is_held_out(accounts: DataFrame, fraction: float, seed: int = 42) -> Column:
    """Build a predicate on ``acct`` matching exactly ``ceil(fraction * n)`` of n distinct accounts.

    The accounts with the lowest seeded id hashes are held out, so the split is independent of row
    order and partitioning. The cutoff hash is found without a global sort, by refining a histogram
    of the leading bits until few candidates remain.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"the share to hold out must lie between 0 and 1, not {fraction}"
        )
    hash_expr = f"xxhash64('split', {seed}L, acct)"
    candidates = accounts.selectExpr(f"{hash_expr} AS draw", "acct")
    cutoff_rank = None
    for shift in range(64 - _HISTOGRAM_BITS, -1, -_HISTOGRAM_BITS):
        prefix = f"shiftright(draw, {shift})"
        histogram = sorted(candidates.groupBy(F.expr(prefix)).count().collect())
        if cutoff_rank is None:
            # Use exact arithmetic: with the binary float 0.2, a fifth of 15 would round up to 4.
            cutoff_rank = ceil(
                Fraction(str(fraction)) * sum(size for _, size in histogram)
            )
        if cutoff_rank == 0:
            return F.lit(False)
        for bucket, size in histogram:
            if cutoff_rank <= size:
                candidates = candidates.where(f"{prefix} = {bucket}L")
                break
            cutoff_rank -= size
        if size <= _MOST_SORTED_DRAWS:
            break
    cutoff = candidates.orderBy("draw", "acct").take(cutoff_rank)[-1]
    return F.expr(f"struct({hash_expr} AS draw, acct)") <= F.struct(
        F.lit(cutoff.draw).cast("long").alias("draw"), F.lit(cutoff.acct).alias("acct")
    )


def split_accounts(
    accounts: DataFrame, valid_ratio: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add a random, unstratified ``split`` column with values ``train`` or ``valid``."""
    held_out = is_held_out(accounts, valid_ratio, seed)
    return accounts.withColumn("split", F.when(held_out, "valid").otherwise("train"))
