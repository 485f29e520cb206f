"""Tests for the classifier, using synthetic data with a known signal."""

import math
from dataclasses import replace

import pytest

from acctlens.evaluation.metrics import compute_score_metrics
from acctlens.learning import curves, training
from acctlens.learning.boosting import Run
from acctlens.learning.calibration import fit_calibration
from acctlens.learning.curves import apply_early_stopping
from acctlens.learning.explanation import explain_scores, compute_feature_importance
from acctlens.learning.model import RiskModel
from acctlens.learning.params import AUC, LOG_LOSS, METRICS, BoostingParams
from acctlens.learning.training import Trainer
from acctlens.plans.scratch import create_small_df
from acctlens.sources.specs import FeatureSpec
from tests.helpers import collect_by_key, measure_shuffle_and_output_bytes

SPEC = FeatureSpec(numeric=("signal", "noise", "constant"), categorical=("channel",))
TINY_BOOSTING_PARAMS = BoostingParams(
    max_rounds=3, num_leaves=8, min_child_samples=10, feature_share=1
)


def _rows(spark, start, end):
    """Generate rows labeled positive for a high or null signal or channel 07, with 5% label noise."""
    features_df = spark.range(start, end, 1, 2).selectExpr(
        "string(id) AS acct",
        "IF(id % 17 = 0, NULL, pmod(hash(id, 1), 100) - 50.0D) AS signal",
        "pmod(hash(id, 2), 1000) AS noise",
        "1 AS constant",
        "IF(id % 19 = 0, NULL, '0' || pmod(hash(id, 3), 9)) AS channel",
    )
    risk_condition = "(signal IS NULL OR signal > 35 OR channel <=> '07')"
    return features_df.selectExpr(
        "*", f"int({risk_condition} != (pmod(hash(acct), 20) = 0)) AS label"
    )


@pytest.fixture(scope="module")
def train(spark):
    return _rows(spark, 0, 1500)


@pytest.fixture(scope="module")
def valid(spark):
    return _rows(spark, 1500, 3000)


@pytest.fixture(scope="module")
def trainer(train, valid):
    return Trainer(train, valid, SPEC)


@pytest.fixture(scope="module")
def model(trainer):
    return trainer.fit(TINY_BOOSTING_PARAMS).model


def _predict_probabilities(model, df):
    return dict(model.score(df).select("acct", "prob").collect())


@pytest.mark.parametrize(
    ("patience", "best", "last"), [(1, 1, 2), (3, 3, 6), (5, 7, 7)]
)
def test_early_stopping_respects_patience_and_treats_ties_as_no_improvement(
    patience, best, last
):
    losses = [0.9, 0.7, 0.8, 0.6, 0.6, 0.65, 0.7, 0.5]
    for metric, values in [(LOG_LOSS, losses), (AUC, [1 - loss for loss in losses])]:
        assert apply_early_stopping(metric, values, patience) == (
            metric,
            values[: last + 1],
            best,
            last < 7,
        )


def test_model_learns_signal_including_nulls_and_categories(model, valid):
    metrics = compute_score_metrics(model.score(valid)).first()
    assert metrics.roc_auc > 0.9 and metrics.f1 > 0.85


def test_model_scores_edge_case_values(spark, model):
    edge_cases_df = create_small_df(
        spark,
        [
            ("null", None, None, None, None),
            ("nan and unseen", math.nan, None, None, "never seen"),
            ("infinite", math.inf, -5, 9, ""),
            ("tiny", -math.inf, 0, 1, "01"),
        ],
        "acct string, signal double, noise int, constant int, channel string",
    )
    probs = _predict_probabilities(model, edge_cases_df)
    assert probs["null"] == probs["nan and unseen"]
    assert len(probs) == 4 and all(0 <= prob <= 1 for prob in probs.values())


def test_row_order_does_not_change_the_model(train, valid, model):
    reordered_model = (
        Trainer(train.repartition(5, "noise"), valid, SPEC)
        .fit(TINY_BOOSTING_PARAMS)
        .model
    )
    assert _predict_probabilities(reordered_model, valid) == _predict_probabilities(
        model, valid
    )


def test_training_stops_early_and_saves_best_round_per_metric(
    spark, trainer, valid, tmp_path, monkeypatch
):
    monkeypatch.setattr(training, "_FIRST_STRETCH", 1)
    monkeypatch.setattr(curves, "_TREES_PER_PASS", 3)
    overfitting_params = replace(
        TINY_BOOSTING_PARAMS,
        max_rounds=5000,
        patience=2,
        learning_rate=0.8,
        num_leaves=32,
        min_child_samples=1,
    )
    for fitted_model, curve in trainer.fit_for_each(overfitting_params, METRICS):
        assert curve.stopped_early and len(curve.values) == curve.best_round + 3
        fitted_model.save(str(tmp_path))
        loaded_model = RiskModel.load(spark, str(tmp_path))
        assert (loaded_model.best_round, loaded_model.params) == (
            curve.best_round,
            fitted_model.params,
        )
        assert _predict_probabilities(loaded_model, valid) == _predict_probabilities(
            fitted_model, valid
        )
        metrics = compute_score_metrics(loaded_model.score(valid)).first()
        metric_value = metrics.roc_auc if curve.metric == AUC else metrics.log_loss
        assert metric_value == pytest.approx(curve.values[curve.best_round])


def test_fit_reports_progress_without_retraining_trees(trainer, monkeypatch):
    monkeypatch.setattr(training, "_FIRST_STRETCH", 2)
    events, original_next_trees = [], Run._next_trees

    def record_trees(run, count):
        events.extend(["tree"] * count)
        return original_next_trees(run, count)

    monkeypatch.setattr(Run, "_next_trees", record_trees)
    params = replace(TINY_BOOSTING_PARAMS, max_rounds=7, report_every=3)
    _, curve = trainer.fit(
        params, report=lambda partial_curve: events.append(len(partial_curve.values))
    )
    assert events == ["tree", 3, "tree", "tree", "tree", 6, "tree", 7]
    assert curve.values == sorted(curve.values, reverse=True)


def test_later_rounds_avoid_shuffles_and_match_model_losses(spark, trainer):
    train_df = trainer._train.selectExpr("*", "1D AS weight")
    valid_df = trainer._valid
    with Run(train_df, TINY_BOOSTING_PARAMS, 1, valid_df) as run:
        run.extend_to(7)
        assert len(run.log_losses()) == 7
        assert measure_shuffle_and_output_bytes(spark, lambda: run.extend_to(12)) == (
            0,
            0,
        )
        expected = [loss / 2 for loss in run.stretch(0).evaluateEachIteration(valid_df)]
        assert run.log_losses() == pytest.approx(expected, rel=1e-9)
        assert expected == sorted(set(expected), reverse=True)


def test_pos_weight_upweights_positive_class(
    spark, trainer, train, valid, model, tmp_path
):
    positive_count = train.where("label = 1").count()
    for pos_weight, expected_weight in [
        ("auto", (1500 - positive_count) / positive_count),
        (9, 9.0),
    ]:
        weighted_model, curve = trainer.fit(
            replace(TINY_BOOSTING_PARAMS, pos_weight=pos_weight)
        )
        weighted_model.save(str(tmp_path))
        assert RiskModel.load(spark, str(tmp_path)).pos_weight == expected_weight
        assert sum(_predict_probabilities(weighted_model, valid).values()) > sum(
            _predict_probabilities(model, valid).values()
        )
        unweighted_loss = (
            compute_score_metrics(weighted_model.score(valid)).first().log_loss
        )
        assert curve.values[curve.best_round] == pytest.approx(unweighted_loss)


def test_calibration_recovers_known_slope_and_intercept(spark):
    log_odds_df = spark.range(40_000).selectExpr(
        "id", "(id % 100) / 25 - 2 AS log_odds"
    )
    prob_expr = "1 / (1 + exp(-(2 * log_odds - 1)))"
    scored_df = log_odds_df.selectExpr(
        "log_odds", f"int((id DIV 100 + 0.5) / 400 < {prob_expr}) AS label"
    )
    assert fit_calibration(scored_df) == pytest.approx((2, -1), abs=0.01)


def test_calibration_stays_finite_on_separated_classes_and_constant_scores(spark):
    def fit_on_rows(*rows):
        return fit_calibration(
            create_small_df(spark, rows, "log_odds double, label int")
        )

    assert fit_on_rows((-1.0, 0), (1.0, 1)) == pytest.approx((math.log(2), 0), abs=1e-3)
    slope, intercept = fit_on_rows(*[(0.5, 0)] * 3, (0.5, 1))
    assert slope == 0 and intercept < 0
    with pytest.raises(ValueError, match="both classes"):
        fit_on_rows((0.5, 0))


def test_depth_is_derived_from_num_leaves_and_capped_by_max_depth():
    assert [BoostingParams(max_depth=limit).depth for limit in (-1, 0, 4, 9)] == [
        6,
        6,
        4,
        6,
    ]


def test_training_requires_a_bin_for_every_category(train):
    train_df = train.selectExpr("*", "noise % 127 AS branch", "string(NULL) AS unknown")
    spec = FeatureSpec(numeric=(), categorical=("branch", "unknown"))
    with pytest.raises(ValueError, match="branch has more than 126 categories"):
        Trainer(train_df, spec=spec)
    params = replace(TINY_BOOSTING_PARAMS, max_rounds=2, max_bin=128)
    fitted_model, curve = Trainer(train_df, spec=spec, max_bin=128).fit(params)
    assert [
        len(categories) for categories in fitted_model.encoder.categories.values()
    ] == [127, 0]
    assert curve is None and fitted_model.best_round == 1


def test_fit_handles_single_row(train):
    single_row_df = train.where("acct = '1'")
    assert (
        len(
            _predict_probabilities(
                Trainer(single_row_df, spec=SPEC)
                .fit(replace(TINY_BOOSTING_PARAMS, max_rounds=1))
                .model,
                single_row_df,
            )
        )
        == 1
    )


def test_rejects_invalid_input(train, valid):
    for train_df, spec, message in [
        (train, replace(SPEC, drop=("noise",)), "noise"),
        (train, replace(SPEC, numeric=("channel",)), "text listed as numeric"),
        (train, replace(SPEC, label=None), "label column"),
        (train, replace(SPEC, label="noise"), "neither 0 nor 1"),
        (train.limit(0), SPEC, "no rows"),
    ]:
        with pytest.raises(ValueError, match=message):
            Trainer(train_df, spec=spec)
    with pytest.raises(ValueError, match="both classes"):
        Trainer(train, valid.where("label = 0"), SPEC).fit(
            replace(TINY_BOOSTING_PARAMS, metric=AUC)
        )
    with pytest.raises(ValueError, match="pos_weight"):
        BoostingParams(pos_weight="balanced")


def test_feature_importance_ranks_signal_highest(model, valid):
    importance = collect_by_key(compute_feature_importance(model, valid), "feature")
    base_auc = compute_score_metrics(model.score(valid)).first().roc_auc
    assert {row.base_auc for row in importance.values()} == {base_auc}
    assert sum(row.gain_share for row in importance.values()) == pytest.approx(1)
    assert (
        importance["signal"].gain_share
        > importance["channel"].gain_share
        > importance["noise"].gain_share
    )
    assert (
        importance["signal"].shuffled_auc
        < importance["channel"].shuffled_auc
        < base_auc - 0.05
    )
    assert (importance["constant"].gain_share, importance["constant"].shuffled_auc) == (
        0,
        base_auc,
    )


def test_model_without_splits_has_zero_importance_and_contributions(trainer, valid):
    constant_model = trainer.fit(
        replace(TINY_BOOSTING_PARAMS, min_child_samples=10_000)
    ).model
    importance = (
        compute_feature_importance(constant_model, valid.where("label = 0"))
        .drop("feature")
        .collect()
    )
    assert importance == [(0.0, None, None)] * 4
    explanations_df = explain_scores(constant_model, valid).select(
        "feature", "contribution", "direction"
    )
    assert explanations_df.collect() == [(None, 0.0, None)] * valid.count()


@pytest.mark.parametrize("calibrate", [False, True])
def test_explanations_sum_to_log_odds_and_identify_top_feature(model, valid, calibrate):
    scoring_model = model.calibrated_on(valid) if calibrate else model
    explanations = collect_by_key(explain_scores(scoring_model, valid, places=1))
    for acct, signal, _, _, channel, _ in valid.collect():
        row = explanations[acct]
        log_odds = row.base_log_odds + row.contribution + row.other_contribution
        assert log_odds == pytest.approx(math.log(row.prob / (1 - row.prob)))
        if channel == "07" and signal is not None and -40 < signal < 30:
            assert (row.feature, row.feature_value, row.direction) == (
                "channel",
                "07",
                "up",
            )
