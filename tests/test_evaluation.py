"""Test evaluation metrics against hand-computed examples and exact reference values."""

from collections import defaultdict

import pytest

from acctlens.evaluation import metrics, queries
from acctlens.plans.scratch import create_small_df
from tests.helpers import collect_by_key, compute_reference_rows, pairwise_auc


def _compute_metrics(spark, rows):
    return metrics.compute_score_metrics(
        create_small_df(spark, rows, "prob double, label int")
    ).first()


def test_metrics_match_hand_computed_values(spark):
    actual = _compute_metrics(
        spark, [(0.9, 1), (0.8, 0), (0.5, 1), (0.5, 0), (0.2, 1), (0.1, 0)]
    )
    assert (actual.tp, actual.fp, actual.fn) == (2, 2, 1)
    assert actual.roc_auc == pytest.approx(11 / 18)
    assert actual.average_precision == pytest.approx(0.7)
    assert actual.f1 == pytest.approx(4 / 7)


@pytest.mark.parametrize("rows", [[], [(0.1, 0)]])
def test_undefined_metrics_are_null_but_f1_is_zero(spark, rows):
    actual = _compute_metrics(spark, rows)
    assert actual.scored == len(rows)
    assert (actual.roc_auc, actual.average_precision, actual.f1) == (None, None, 0.0)


def test_approx_auc_and_percentile_are_within_tolerance(spark, tables_dir):
    scores_by_model = defaultdict(list)
    for row in compute_reference_rows("labelled_scores", tables_dir):
        scores_by_model[row["model_name"]].append((row["prob"], row["label"]))
    actual = collect_by_key(queries.approx_roc_auc(spark, tables_dir), "model_name")
    assert actual.keys() == scores_by_model.keys()
    for model, (_, positives, negatives, auc, p99) in actual.items():
        probs, labels = zip(*scores_by_model[model])
        assert (positives, negatives) == (labels.count(1), labels.count(0))
        assert auc == pytest.approx(pairwise_auc(scores_by_model[model]), abs=0.0012)
        assert p99 in probs
        assert sum(prob <= p99 for prob in probs) >= 0.989 * len(probs)
        assert sum(prob >= p99 for prob in probs) >= 0.009 * len(probs)


def test_approx_auc_is_accurate_for_tightly_clustered_scores(spark):
    scored_df = spark.range(200_000).selectExpr(
        "1 AS model", "int(id % 50 = 0) AS label", "id"
    )
    scored_df = scored_df.selectExpr(
        "*", "1e-15 * (pmod(hash(id), 10000) + 3000 * label) AS prob"
    )
    approx_auc = metrics.estimate_roc_auc(scored_df, ["model"]).first().approx_auc
    assert approx_auc == pytest.approx(
        metrics.compute_score_metrics(scored_df).first().roc_auc, abs=0.0012
    )
