"""Feature tables for all accounts, a roster, one account, or training and prediction populations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.features.aggregation import aggregate_features
from acctlens.features.profiles import BATCH, ON_DEMAND, Profile, Profiles
from acctlens.operators.ledger import account_statement, enrich, to_legs
from acctlens.plans.scratch import create_small_df
from acctlens.plans.skew import AccountSet, Salting
from acctlens.schemas import FEATURE_SCHEMA


def account_features(
    transfers: DataFrame,
    rates: DataFrame,
    cohort: DataFrame | None = None,
    profile: Profiles = BATCH,
) -> DataFrame:
    """Compute one feature row per account with transfers, optionally restricted to a cohort.

    Multiple profiles produce one row per account and profile, with no extra scans of the transfers.
    """
    loops_once = profile.loops_once if isinstance(profile, Profile) else True
    if cohort is None:
        return aggregate_features(
            to_legs(enrich(transfers, rates), loops_once), profile
        )
    legs = AccountSet.of(cohort).own_rows(to_legs(transfers, loops_once))
    return aggregate_features(enrich(legs, rates), profile, costly=True)


def align_to_roster(features: DataFrame, roster: DataFrame) -> DataFrame:
    """Left join features onto the roster, keeping duplicates. Unknown accounts get null features."""
    valid_roster = roster.where("acct IS NOT NULL")
    joined = Salting.of(valid_roster, ["acct"]).join(valid_roster, features, "left")
    return joined.select(*roster.columns, *FEATURE_SCHEMA)


def roster_features(
    transfers: DataFrame,
    rates: DataFrame,
    roster: DataFrame,
    profile: Profile = ON_DEMAND,
) -> DataFrame:
    """Compute features for each roster row, aggregating only the legs of roster accounts."""
    return align_to_roster(account_features(transfers, rates, roster, profile), roster)


def single_account_features(
    transfers: DataFrame,
    rates: DataFrame,
    acct: str | None,
    profile: Profile = ON_DEMAND,
) -> DataFrame:
    """Return the feature row for ``acct`` (nulls if it has no transfers), or no rows for ``None``."""
    legs = to_legs(
        enrich(account_statement(transfers, acct), rates), profile.loops_once
    )
    features = aggregate_features(
        legs.where(F.col("acct") == acct), profile, costly=True
    )
    requested_account = create_small_df(
        transfers.sparkSession, [(acct,)], "acct string"
    ).dropna()
    return requested_account.join(features, "acct", "left")


def population_features(
    transfers: DataFrame,
    rates: DataFrame,
    excluded: AccountSet | None,
    cohort: AccountSet | None,
) -> DataFrame:
    """Compute training and prediction features, distinguished by the ``to_predict`` column.

    Training rows omit every transfer to or from an excluded account. Prediction rows cover the
    cohort and use all transfers. Both are computed in a single pass over the transfers.
    """
    flagged_transfers = transfers
    train_filter = "true"
    predict_filter = "false"
    if excluded is not None:
        flagged_transfers = excluded.flag_ends(flagged_transfers, "excluded")
        train_filter = "NOT (from_excluded OR to_excluded)"
    if cohort is not None and cohort is excluded:
        predict_filter = "IF(is_out, from_excluded, to_excluded)"
    elif cohort is not None:
        flagged_transfers = cohort.flag_ends(flagged_transfers, "wanted")
        predict_filter = "IF(is_out, from_wanted, to_wanted)"
    legs = (
        to_legs(enrich(flagged_transfers, rates))
        .selectExpr("*", "explode(array(false, true)) AS to_predict")
        .where(f"IF(to_predict, {predict_filter}, {train_filter})")
    )
    requires_shuffle = any(
        accounts is not None and not accounts.is_small
        for accounts in (excluded, cohort)
    )
    return aggregate_features(
        legs, BATCH, ["acct", "to_predict"], costly=requires_shuffle
    )
