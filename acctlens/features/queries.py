"""Predefined feature queries over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from acctlens.features import accounts, diagnostics, snapshots
from acctlens.features.profiles import PROFILES
from acctlens.features.projection import project_by_specs
from acctlens.features.store import IncrementalFeatures, remove_accounts
from acctlens.operators.cohorts import get_first_roster_account, label_accounts
from acctlens.operators.screening import ACCOUNT_COLUMNS, normalize_ids
from acctlens.plans.scratch import scratch_folder
from acctlens.plans.skew import AccountSet
from acctlens.sources.batches import BatchTable
from acctlens.sources.specs import parse_feature_specs
from acctlens.sources.tables import Tables

# An initial load followed by three incremental deliveries.
_DELIVERY_FILTERS = (
    "load_day <= 118",
    "load_day = 119",
    "load_day = 120",
    "load_day > 120",
)


def account_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 28 training features and the label for every account."""
    tables = Tables(spark, sf_dir)
    return label_accounts(
        accounts.account_features(tables.transfers, tables.rates), tables.alerts
    )


def roster_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute on-demand scoring features for every roster entry."""
    tables = Tables(spark, sf_dir)
    return accounts.roster_features(tables.transfers, tables.rates, tables.roster)


def single_account_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute on-demand scoring features for the first account in the roster."""
    tables = Tables(spark, sf_dir)
    acct = get_first_roster_account(tables.roster)
    return accounts.single_account_features(tables.transfers, tables.rates, acct)


def clean_id_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute labelled features after normalizing ids, so that id variants map to one account."""
    tables = Tables(spark, sf_dir)
    transfers = normalize_ids(tables.transfers, ACCOUNT_COLUMNS, blank_as_null=True)
    alerts = normalize_ids(tables.alerts, ["acct"])
    return label_accounts(accounts.account_features(transfers, tables.rates), alerts)


def point_in_time_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the features as of days 30, 60 and 90, labelled by the following month's alerts."""
    tables = Tables(spark, sf_dir)
    return snapshots.compute_point_in_time_features(
        tables.transfers, tables.rates, tables.alerts
    )


def upsert_account_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Initialize a stored feature table, upsert the incremental deliveries and read it back."""
    tables = Tables(spark, sf_dir)
    store = IncrementalFeatures(spark, scratch_folder(spark, "features"), tables.rates)
    for delivery_id, predicate in enumerate(_DELIVERY_FILTERS):
        store.apply(
            delivery_id, tables.transfers.where(predicate), costly=delivery_id > 0
        )
    return store.read()


def exclude_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the feature table, delete the roster accounts from it and read it back."""
    table = BatchTable(spark, scratch_folder(spark, "features"))
    table.write(0, account_features(spark, sf_dir))
    remove_accounts(table, Tables(spark, sf_dir).roster)
    return table.read().drop("batch")


def apply_feature_specs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the model inputs for each feature spec, one row per value."""
    specs = parse_feature_specs(Tables(spark, sf_dir).feature_specs)
    projected = project_by_specs(account_features(spark, sf_dir), specs)
    return projected.reported(scratch_folder(spark, "report"))


def feature_summary_by_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each feature's distribution for alerted and non-alerted accounts."""
    return diagnostics.summarize_by_label(account_features(spark, sf_dir))


def feature_label_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each feature's ROC-AUC as a standalone predictor of alerts."""
    return diagnostics.compute_single_feature_auc(account_features(spark, sf_dir))


def cohort_feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure feature drift between the roster and the training population."""
    tables = Tables(spark, sf_dir)
    roster = AccountSet.of(tables.roster)
    populations = accounts.population_features(
        tables.transfers, tables.rates, roster, roster
    )
    return diagnostics.compute_population_drift(populations)


def feature_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise rank correlations to identify redundant features."""
    tables = Tables(spark, sf_dir)
    return diagnostics.compute_rank_correlations(
        accounts.account_features(tables.transfers, tables.rates)
    )
