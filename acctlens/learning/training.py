"""Gradient-boosted tree training with early stopping on a validation set."""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from acctlens.functions.expressions import identifier
from acctlens.learning.boosting import Run
from acctlens.learning.curves import (
    ValidationCurve,
    compute_metric_by_round,
    apply_early_stopping,
)
from acctlens.learning.encoding import (
    VECTOR_COLUMN,
    Encoder,
    repartition_deterministically,
)
from acctlens.learning.model import RiskModel
from acctlens.learning.params import AUC, BoostingParams
from acctlens.operators.cohorts import compute_positive_class_weight
from acctlens.plans.scratch import checkpoint
from acctlens.sources.specs import FeatureSpec

log = logging.getLogger(__name__)

_FIRST_STRETCH = 50

# Progress callback, invoked during training with the current validation curve.
Reporter = Callable[[ValidationCurve], None]


class FitResult(NamedTuple):
    """A fitted model and its validation curve, which is ``None`` without validation data."""

    model: RiskModel
    curve: ValidationCurve | None


def log_progress(curve: ValidationCurve) -> None:
    latest = (len(curve.values) - 1, curve.metric, curve.values[-1])
    best = (curve.values[curve.best_round], curve.best_round)
    log.info("round %d: %s is %.6f, the best %.6f at round %d", *latest, *best)


def count_classes(df: DataFrame, spec: FeatureSpec) -> tuple[int, int]:
    """Count positive and negative rows. Raise ``ValueError`` if any label is not 0 or 1."""
    spec.check(df, labelled=True)
    label = identifier(spec.label)
    counts_df = df.selectExpr(
        f"count_if({label} = 1)", f"count_if({label} = 0)", "count(*)"
    )
    positives, negatives, row_count = counts_df.first()
    if positives + negatives != row_count:
        raise ValueError(
            f"{row_count - positives - negatives} labels are neither 0 nor 1"
        )
    return positives, negatives


class Trainer:
    """Checks and encodes training and validation data once for reuse across multiple fits."""

    def __init__(
        self,
        train: DataFrame,
        valid: DataFrame | None = None,
        spec: FeatureSpec = FeatureSpec(),
        max_bin: int = BoostingParams.max_bin,
    ) -> None:
        if not spec.features:
            raise ValueError("the feature spec lists no feature")
        self.positives, self.negatives = count_classes(train, spec)
        row_count = self.positives + self.negatives
        if row_count == 0:
            raise ValueError("there are no rows to train on")
        valid_class_counts = (0, 0) if valid is None else count_classes(valid, spec)
        self.validates = any(valid_class_counts)
        self.can_rank = all(valid_class_counts)
        self.encoder = Encoder.fit(train, spec, max_bin, row_count)
        key_cols = [
            name for name in spec.id_cols if name in train.columns
        ] or train.columns
        # Checkpoint because MLlib serialises the input lineage with the tasks of every tree level.
        self._train = checkpoint(
            self._encoded(repartition_deterministically(train, row_count, key_cols))
        )
        self._valid = checkpoint(self._encoded(valid)) if self.validates else None

    def _encoded(self, df: DataFrame) -> DataFrame:
        label_expr = f"double({identifier(self.encoder.spec.label)}) AS label"
        return self.encoder.encode(df).selectExpr(VECTOR_COLUMN, label_expr)

    def fit(self, params: BoostingParams, report: Reporter = log_progress) -> FitResult:
        """Fit one model. Without validation data, train for the full ``max_rounds``."""
        return self.fit_for_each(params, [params.metric], report)[0]

    def fit_for_each(
        self,
        params: BoostingParams,
        metrics: Sequence[str],
        report: Reporter = log_progress,
    ) -> list[FitResult]:
        """Train one ensemble and return a model truncated at each metric's best round.

        Each curve is passed to ``report`` every ``report_every`` rounds and after its final round.
        """
        if params.pos_weight == "auto":
            pos_weight = compute_positive_class_weight(self.positives, self.negatives)
        else:
            pos_weight = float(params.pos_weight or 1)
        if self.validates and AUC in metrics and not self.can_rank:
            raise ValueError(
                "stopping on auc needs both classes among the validation rows"
            )
        # With only positives, the balanced weight is 0 and would zero out every row, so use 1.
        weight_expr = f"IF(label = 1, {pos_weight or 1.0!r}D, 1D) AS weight"
        weighted_df = self._train.selectExpr("*", weight_expr)

        def truncate_to_best_round(curve: ValidationCurve) -> FitResult:
            ensemble = run.stretch(0, curve.best_round + 1)
            fit_params = replace(params, metric=curve.metric)
            return FitResult(
                RiskModel(self.encoder, ensemble, fit_params, pos_weight), curve
            )

        with Run(
            weighted_df, params, min(params.max_rounds, _FIRST_STRETCH), self._valid
        ) as run:
            if self.validates:
                return list(
                    map(truncate_to_best_round, self._follow(run, metrics, report))
                )
            while len(run) < params.max_rounds:
                run.extend_to(min(params.max_rounds, len(run) + params.report_every))
            model = RiskModel(self.encoder, run.stretch(0), params, pos_weight)
            return [FitResult(model, None)] * len(metrics)

    def _follow(
        self, run: Run, metrics: Sequence[str], report: Reporter
    ) -> Iterable[ValidationCurve]:
        """Add trees only until every metric has stopped early or ``max_rounds`` is reached."""
        params = run.params
        curves = {
            metric: ValidationCurve(metric, [], 0, stopped_early=False)
            for metric in metrics
        }
        while True:
            for metric, history, _, stopped in list(curves.values()):
                if stopped:
                    continue
                values = [
                    *history,
                    *compute_metric_by_round(metric, run, self._valid, len(history)),
                ]
                curve = curves[metric] = apply_early_stopping(
                    metric, values, params.patience
                )
                final_round = (
                    len(curve.values) if curve.stopped_early else params.max_rounds
                )
                for num_rounds in range(len(history) + 1, len(curve.values) + 1):
                    if (
                        num_rounds % params.report_every == 0
                        or num_rounds == final_round
                    ):
                        report(
                            apply_early_stopping(
                                metric, values[:num_rounds], params.patience
                            )
                        )
            active_best_rounds = [
                curve.best_round for curve in curves.values() if not curve.stopped_early
            ]
            if not active_best_rounds or len(run) == params.max_rounds:
                return curves.values()
            next_report = (len(run) // params.report_every + 1) * params.report_every
            run.extend_to(
                min(
                    next_report,
                    max(active_best_rounds) + params.patience + 1,
                    params.max_rounds,
                )
            )
