"""Point-in-time feature snapshots with forward-looking labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from acctlens.features.aggregation import aggregate_features
from acctlens.features.profiles import BATCH
from acctlens.operators.cohorts import get_first_alerts
from acctlens.operators.ledger import enrich, to_legs
from acctlens.schemas import FEATURE_SCHEMA


def compute_point_in_time_features(
    transfers: DataFrame,
    rates: DataFrame,
    alerts: DataFrame,
    cutoffs: Sequence[int] = (30, 60, 90),
    horizon_days: int = 30,
) -> DataFrame:
    """Compute features as of each cutoff for the accounts that had not yet been alerted.

    Filters on ``load_day`` rather than the transfer day, so late-arriving rows do not leak in.
    ``label`` indicates whether the first alert occurred within ``horizon_days`` after the cutoff.
    """
    cutoff_exprs = ", ".join(
        f"IF(load_day <= {day}, {day}, NULL)" for day in sorted(set(cutoffs))
    )
    loaded_transfers = transfers.where(f"load_day <= {max(cutoffs)}").selectExpr(
        "*", f"array_except(array({cutoff_exprs}), array(NULL)) AS cutoff_day"
    )
    legs = to_legs(enrich(loaded_transfers, rates))
    return (
        aggregate_features(legs, BATCH, ["cutoff_day", "acct"])
        .join(get_first_alerts(alerts), "acct", "left")
        .where("alert_day IS NULL OR alert_day > cutoff_day")
        .selectExpr(
            "cutoff_day",
            "acct",
            *FEATURE_SCHEMA,
            f"IF(alert_day <= cutoff_day + {horizon_days}, 1, 0) AS label",
        )
    )
