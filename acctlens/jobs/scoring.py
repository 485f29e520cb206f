"""Batch jobs that write account predictions, decisions and score explanations."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from acctlens.evaluation.decisions import (
    DECISION_COUNTS,
    apply_threshold,
    decision_summary,
)
from acctlens.evaluation.metrics import DEFAULT_THRESHOLD
from acctlens.features.accounts import roster_features, single_account_features
from acctlens.features.profiles import ON_DEMAND, Profile
from acctlens.learning.explanation import explain_scores
from acctlens.learning.model import RiskModel
from acctlens.plans.scratch import materialize, materialize_measured
from acctlens.plans.skew import lookup_join
from acctlens.sources.files import Source
from acctlens.sources.lists import read_roster
from acctlens.sources.rates import read_rates
from acctlens.sources.sinks import (
    EXPLANATIONS,
    read_features,
    write_predictions,
    write_table,
)
from acctlens.sources.specs import FeatureSpec, read_feature_spec
from acctlens.sources.transfers import read_transfers

log = logging.getLogger(__name__)

SUMMARY = "decision_summary"


class Predictions(NamedTuple):
    """Scored rows (features, ``prob`` and ``label``) with the flagged and scored row counts."""

    rows: DataFrame
    flagged: int
    scored: int


def predict_accounts(
    spark: SparkSession,
    model_dir: str,
    out_dir: str,
    *,
    features: Source | None = None,
    acct: str | None = None,
    roster: Source | None = None,
    transfers: Source | None = None,
    rates: Source | None = None,
    spec: FeatureSpec | str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    profile: Profile = ON_DEMAND,
    file_format: str = "parquet",
    quarantine: bool = False,
) -> Predictions:
    """Score a feature table, a single account or a roster, in that order of precedence.

    Features for an account or roster are computed from ``transfers`` and ``rates`` using
    ``profile``; ``BATCH`` reproduces the training features exactly. ``spec`` defaults to the one
    saved with the model. Roster output includes ``pos`` so the input order can be restored.
    Malformed CSV lines in the transfers fail the job unless ``quarantine`` is set.
    """
    if features is None and acct is None and roster is None:
        raise ValueError("give a feature table, an account or a roster to score")
    if features is None and (transfers is None or rates is None):
        raise ValueError("scoring an account or a roster needs transfers and rates")
    model = RiskModel.load(spark, model_dir)
    spec = model.spec if spec is None else read_feature_spec(spark, spec)
    if spec.features != model.spec.features:
        raise ValueError(
            "the feature spec lists other features than the model was trained on"
        )

    order_cols = []
    if features is not None:
        features_df = read_features(spark, features, spec.numeric)
    else:
        quarantine_dir = out_dir if quarantine else None
        inputs = read_transfers(
            spark, transfers, quarantine_dir=quarantine_dir
        ), read_rates(spark, rates)
        if acct is not None:
            features_df = single_account_features(*inputs, acct, profile)
        else:
            features_df, order_cols = roster_features(
                *inputs, read_roster(spark, roster), profile
            ), ["pos"]
    spec.check(features_df)

    decisions_df = apply_threshold(model.score(features_df), threshold)
    result = Predictions(*materialize_measured(decisions_df, *DECISION_COUNTS.values()))
    id_cols = [
        name
        for name in dict.fromkeys([*order_cols, *spec.id_cols])
        if name in features_df.columns
    ]
    write_predictions(result.rows, id_cols, out_dir, file_format)
    log.info(
        "threshold %s: %d flagged of %d scored",
        threshold,
        result.flagged,
        result.scored,
    )
    return result


def explain_accounts(
    spark: SparkSession,
    model_dir: str,
    features: Source,
    out_dir: str,
    file_format: str = "parquet",
) -> None:
    """Write the top five feature contributions for each account in a feature table."""
    model = RiskModel.load(spark, model_dir)
    features_df = read_features(spark, features, model.spec.numeric)
    write_table(explain_scores(model, features_df), out_dir, EXPLANATIONS, file_format)


def publish_decisions(
    scores_df: DataFrame, out_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Threshold stored ``(model_name, acct, prob)`` scores and write them partitioned by model.

    Returns the decisions joined with each model's ``flagged`` and ``scored`` account counts.
    The counts are also logged and written to ``decision_summary``.
    """
    decisions_df = materialize(apply_threshold(scores_df, threshold))
    write_predictions(decisions_df, ["acct"], out_dir, partition_by=["model_name"])
    summary_df = materialize(decision_summary(decisions_df))
    write_table(summary_df, out_dir, SUMMARY)
    for model_name, flagged, scored in summary_df.toLocalIterator():
        log.info(
            "%s at threshold %s: %d flagged of %d scored",
            model_name,
            threshold,
            flagged,
            scored,
        )
    return lookup_join(decisions_df, summary_df, ["model_name"])
