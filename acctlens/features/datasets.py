"""Training, validation and prediction datasets for a training run."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from acctlens.features.accounts import population_features
from acctlens.operators.cohorts import label_accounts, split_accounts
from acctlens.plans.scratch import materialize
from acctlens.plans.skew import AccountSet


class Datasets(NamedTuple):
    """Datasets for one run. ``predict`` is unlabelled, or ``None`` if no cohort was given."""

    train: DataFrame
    valid: DataFrame
    predict: DataFrame | None

    @property
    def labelled(self) -> DataFrame:
        """The union of the training and validation rows, distinguished by the ``split`` column."""
        train = self.train.selectExpr("*", "'train' AS split")
        return train.unionByName(self.valid.selectExpr("*", "'valid' AS split"))


def prepare_datasets(
    transfers: DataFrame,
    rates: DataFrame,
    alerts: DataFrame,
    excluded: DataFrame | None = None,
    cohort: DataFrame | None = None,
    valid_ratio: float = 0.2,
    seed: int = 42,
) -> Datasets:
    """Compute all features once, then label them and hold out ``valid_ratio`` of the accounts."""
    excluded_accounts = None if excluded is None else AccountSet.of(excluded)
    cohort_accounts = None
    if cohort is not None:
        cohort_accounts = (
            excluded_accounts if cohort is excluded else AccountSet.of(cohort)
        )
        if cohort_accounts.is_empty:
            raise ValueError("the predict list names no account")
    features = population_features(transfers, rates, excluded_accounts, cohort_accounts)
    materialized = materialize(label_accounts(features, alerts))
    labelled = split_accounts(
        materialized.where("NOT to_predict").drop("to_predict"), valid_ratio, seed
    )
    return Datasets(
        train=labelled.where("split = 'train'").drop("split"),
        valid=labelled.where("split = 'valid'").drop("split"),
        predict=(
            None
            if cohort is None
            else materialized.where("to_predict").drop("to_predict", "label")
        ),
    )
