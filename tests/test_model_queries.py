"""Tests for model-fitting queries: account coverage and performance on unseen data."""

import math

import numpy as np
import pytest
from acctlens.features.accounts import account_features
from acctlens.jobs import queries as jobs
from acctlens.learning import queries
from acctlens.learning.outliers import FEATURE_GROUPS, score_account_anomalies
from acctlens.learning.params import (
    QUERY_PATIENCE,
    QUERY_ROUNDS,
    BoostingParams,
    get_query_params,
)
from acctlens.learning.segments import segment_accounts
from acctlens.schemas import FEATURE_SCHEMA
from tests.helpers import (
    make_accounts_df,
    assert_rows_equal,
    collect_by_key,
    compute_reference_rows,
    pairwise_auc,
    make_rates_df,
    transfer,
    make_transfers_df,
)

MIN_AUC = 0.7


def _get_alerted_accounts(data_dir):
    return {row["acct"] for row in compute_reference_rows("alerted", data_dir)}


def _get_split_accounts(data_dir, split):
    rows = compute_reference_rows("population_features", data_dir)
    return {row["acct"] for row in rows if row["part"] == split}


def _compute_auc(rows, data_dir, score_col="prob"):
    alerted_accounts = _get_alerted_accounts(data_dir)
    return pairwise_auc((row[score_col], row.acct in alerted_accounts) for row in rows)


def test_build_datasets(spark, tables_dir):
    datasets_df = jobs.build_datasets(spark, tables_dir)
    alerted_accounts = _get_alerted_accounts(tables_dir)
    expected = (
        tuple(row.values())
        for row in compute_reference_rows("population_features", tables_dir)
    )
    assert_rows_equal(
        datasets_df.drop("split"),
        (
            (*row[1:], int(row[1] in alerted_accounts) if row[0] == "base" else None)
            for row in expected
        ),
    )
    base_count, cohort_count = (
        len(_get_split_accounts(tables_dir, split)) for split in ("base", "cohort")
    )
    valid_count = math.ceil(base_count / 5)
    assert_rows_equal(
        datasets_df.groupBy("split", datasets_df.label.isNull()).count(),
        [
            ("train", False, base_count - valid_count),
            ("valid", False, valid_count),
            ("predict", True, cohort_count),
        ],
    )


def test_query_rounds_and_patience_are_configurable(spark):
    session = spark.newSession()
    session.conf.set(QUERY_ROUNDS, "5000")
    session.conf.set(QUERY_PATIENCE, "200")
    assert get_query_params(session) == BoostingParams() != get_query_params(spark)


def test_build_train_score(spark, awkward_dir):
    base_count, cohort_count = (
        len(_get_split_accounts(awkward_dir, split)) for split in ("base", "cohort")
    )
    assert dict(jobs.build_train_score(spark, awkward_dir).collect()) == {
        "account_features_train": base_count - math.ceil(base_count / 5),
        "account_features_valid": math.ceil(base_count / 5),
        **dict.fromkeys(
            ["account_features_predict", "predict_raw", "predict"], cohort_count
        ),
    }


def test_explain_scores(spark, sample_dir):
    rows = queries.explain_scores(spark, sample_dir).collect()
    log_odds = {row.acct: row.base_log_odds + row.other_contribution for row in rows}
    for row in rows:
        log_odds[row.acct] += row.contribution
    assert log_odds.keys() == _get_split_accounts(sample_dir, "cohort")
    for row in rows:
        assert log_odds[row.acct] == pytest.approx(math.log(row.prob / (1 - row.prob)))


def test_account_segments(spark, tables_dir):
    assignments = collect_by_key(queries.account_segments(spark, tables_dir))
    accounts = compute_reference_rows("account_features", tables_dir)
    columns = {name: np.array([row[name] for row in accounts]) for name in accounts[0]}
    points = np.column_stack(
        [
            np.log1p(columns["txn_count"]),
            np.log1p(columns["unique_counterparty"]),
            columns["incoming_count"] / columns["txn_count"],
            columns["night_ratio"],
            columns["ratio_twd"],
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0, ddof=1)
    _, segments, distances, sizes, alert_rates = map(
        np.array, zip(*(assignments[row["acct"]] for row in accounts))
    )
    centroids = np.array(
        [points[segments == segment_id].mean(axis=0) for segment_id in range(8)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)

    assert len(assignments) == len(accounts)
    assert distances == pytest.approx(np.choose(segments, centroid_distances.T))
    assert (centroid_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (distances**2).sum() <= (points**2).sum() / 2
    assert list(sizes) == list(np.bincount(segments)[segments])
    assert alert_rates == pytest.approx(
        np.bincount(segments, columns["label"])[segments] / sizes
    )


def test_accounts_with_identical_features_form_one_segment(spark):
    transfers_df = make_transfers_df(spark, [transfer("a", "b"), transfer("b", "a")])
    segments_df = segment_accounts(transfers_df, make_accounts_df(spark, "a"))
    assert_rows_equal(segments_df, [("a", 0, 0.0, 2, 0.5), ("b", 0, 0.0, 2, 0.5)])


def test_fewer_distinct_feature_vectors_than_segments(spark):
    transfers_df = make_transfers_df(spark, [transfer("a", "c"), transfer("b", "c")])
    segments_df = segment_accounts(transfers_df, make_accounts_df(spark))
    assert_rows_equal(
        segments_df,
        [("a", 0, 0.0, 2, 0.0), ("b", 0, 0.0, 2, 0.0), ("c", 1, 0.0, 1, 0.0)],
    )


def test_injected_anomaly_ranks_first(spark):
    rows = [transfer(f"a{n}", None, txn_amt=100.0 + n % 7) for n in range(200)]
    rows += [
        transfer("odd", None, txn_amt=103.0, txn_time="03:00:00", channel_type="99")
    ]
    features_df = account_features(make_transfers_df(spark, rows), make_rates_df(spark))
    rows_by_rank = collect_by_key(
        score_account_anomalies(features_df, reasons=2), "place"
    )
    assert sorted(rows_by_rank) == list(range(1, 202))
    assert (rows_by_rank[1].acct, rows_by_rank[1].rarest_features) == (
        "odd",
        "channel_type_mode, night_ratio",
    )


def test_unsupervised_anomaly_scores_predict_alerts(spark, large_sample_dir):
    assert sorted(
        name for group in FEATURE_GROUPS.values() for name in group
    ) == sorted(FEATURE_SCHEMA)
    rows = queries.unusual_accounts(spark, large_sample_dir).collect()
    assert _compute_auc(rows, large_sample_dir, "anomaly_score") > MIN_AUC
