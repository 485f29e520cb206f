"""Exact per-feature and pairwise diagnostics for feature tables."""

from itertools import combinations

from pyspark.sql import DataFrame

from acctlens.evaluation.metrics import ROC_AUC, count_outcomes_by_score
from acctlens.functions.expressions import exprs
from acctlens.plans.ordering import stddev_expr, median_expr, with_running_totals
from acctlens.plans.scratch import materialize, create_small_df
from acctlens.plans.skew import lookup_join
from acctlens.schemas import FEATURE_SCHEMA, NUMERIC_FEATURES


def _unpivot_features(features: DataFrame, id_column: str) -> DataFrame:
    stack_args = ", ".join(f"'{name}', double({name})" for name in NUMERIC_FEATURES)
    return features.selectExpr(
        id_column, f"stack({len(NUMERIC_FEATURES)}, {stack_args}) AS (feature, value)"
    )


def _add_missing_features(report: DataFrame, count_columns: list[str]) -> DataFrame:
    """Add a row for each feature with no non-null values, with ``count_columns`` set to 0."""
    names = ", ".join(f"'{name}'" for name in NUMERIC_FEATURES)
    all_features = report.sparkSession.sql(f"SELECT explode(array({names})) AS feature")
    return all_features.join(report, "feature", "left").fillna(0, count_columns)


def summarize_by_label(labelled_features: DataFrame) -> DataFrame:
    """Compute summary statistics for each numeric feature, grouped by label."""
    keys = ["feature", "label"]
    value_counts = (
        _unpivot_features(labelled_features, "label")
        .groupBy(*keys, "value")
        .agg(
            *exprs(
                "count(*) AS accounts",
                "count(value) AS known",
                "value * count(*) AS mass",
            )
        )
    )
    return (
        with_running_totals(value_counts, keys, ["value"], ["known", "mass"])
        .groupBy(*keys)
        .agg(
            *exprs(
                "sum(accounts) AS accounts",
                "sum(accounts - known) AS null_count",
                "try_divide(sum(mass), sum(known)) AS mean_value",
                f"IF(sum(known) >= 2, {stddev_expr('value', 'known', 'mass')}, NULL) AS std_value",
                "min(value) AS min_value",
                f"{median_expr('value', 'known')} AS median_value",
                "max(value) AS max_value",
            )
        )
    )


def compute_single_feature_auc(labelled_features: DataFrame) -> DataFrame:
    """Compute the ROC-AUC of each numeric feature. An AUC near 0 or 1 suggests label leakage.

    Values are compared in single precision so that rounding errors in sums do not break ties.
    """
    values = _unpivot_features(labelled_features, "label").where("value IS NOT NULL")
    outcome_counts = count_outcomes_by_score(
        values.selectExpr("*", "float(value) AS score"), ["feature"], "score"
    )
    report = outcome_counts.groupBy("feature").agg(
        *exprs(
            "sum(pos) AS positives", "sum(neg) AS negatives", f"{ROC_AUC} AS roc_auc"
        )
    )
    return _add_missing_features(report, ["positives", "negatives"])


def compute_population_drift(populations: DataFrame) -> DataFrame:
    """Compare the two groups in ``population_features`` by mean and Kolmogorov-Smirnov distance.

    The distance compares values in single precision, as ``compute_single_feature_auc`` does.
    """
    value_counts = (
        _unpivot_features(populations, "to_predict")
        .where("value IS NOT NULL")
        .groupBy(*exprs("feature", "float(value) AS level"))
        .agg(
            *exprs(
                "count_if(NOT to_predict) AS base",
                "count_if(to_predict) AS cohort",
                "sum(IF(to_predict, NULL, value)) AS base_sum",
                "sum(IF(to_predict, value, NULL)) AS cohort_sum",
            )
        )
    )
    cdf_diff = "try_divide(base_through, base_total) - try_divide(cohort_through, cohort_total)"
    report = (
        with_running_totals(value_counts, ["feature"], ["level"], ["base", "cohort"])
        .groupBy("feature")
        .agg(
            *exprs(
                "sum(base) AS base_count",
                "sum(cohort) AS cohort_count",
                "try_divide(sum(base_sum), sum(base)) AS base_mean",
                "try_divide(sum(cohort_sum), sum(cohort)) AS cohort_mean",
                f"max(abs({cdf_diff})) AS ks_distance",
            )
        )
    )
    return _add_missing_features(report, ["base_count", "cohort_count"])


def count_feature_mismatches(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count null and value mismatches per feature for the accounts present in both tables."""
    count_exprs = []
    for name in FEATURE_SCHEMA:
        a, b = f"one.{name}", f"other.{name}"
        exceeds_tolerance = f"abs({a} - {b}) > 1e-9 * greatest(1, abs({a}), abs({b}))"
        is_mismatch = exceeds_tolerance if name in NUMERIC_FEATURES else f"{a} != {b}"
        count_exprs.append(f"count_if(isnull({a}) != isnull({b})) AS {name}_nulls")
        count_exprs.append(f"count_if({is_mismatch}) AS {name}_values")
    stack_args = ", ".join(
        f"'{name}', compared, {name}_nulls, {name}_values" for name in FEATURE_SCHEMA
    )
    return (
        left.alias("one")
        .join(right.alias("other"), "acct")
        .selectExpr("count(*) AS compared", *count_exprs)
        .selectExpr(
            f"stack({len(FEATURE_SCHEMA)}, {stack_args})"
            " AS (feature, accounts, null_mismatches, value_mismatches)"
        )
    )


def compute_rank_correlations(features: DataFrame) -> DataFrame:
    """Compute Spearman's correlation for each pair of numeric features where both are non-null.

    Each feature is ranked once across all accounts, in single precision, with magnitudes below
    1e-9 treated as 0. Ties get their mean rank. The correlation is null if either rank is constant.
    """
    names = sorted(NUMERIC_FEATURES)
    rounded = ", ".join(f"float(IF(abs({name}) < 1e-9, 0, {name}))" for name in names)
    vectors = features.selectExpr(
        "monotonically_increasing_id() AS row", f"array({rounded}) AS own"
    )
    values = (
        materialize(vectors)
        .selectExpr("row", "posexplode(own) AS (slot, level)")
        .dropna()
    )
    value_counts = values.groupBy("slot", "level").count()
    ranks = with_running_totals(
        value_counts, ["slot"], ["level"], ["count"]
    ).selectExpr("slot", "level", "count_through - (count - 1) / 2 AS rank")
    ranks_by_row = lookup_join(values, ranks, ["slot", "level"], costly=True).groupBy(
        "row"
    )
    correlation = """IF(min(a) < max(a) AND min(b) < max(b),
        greatest(least(covar_pop(a, b) / (stddev_pop(a) * stddev_pop(b)), 1D), -1D), NULL)"""
    report = (
        ranks_by_row.agg(*exprs("collect_list(struct(slot, rank)) AS ranks"))
        .selectExpr("ranks", "inline(ranks) AS (slot_a, a)")
        .selectExpr("slot_a", "a", "inline(ranks) AS (slot_b, b)")
        .where("slot_a < slot_b")
        .groupBy("slot_a", "slot_b")
        .agg(*exprs("count(*) AS accounts", f"{correlation} AS rank_correlation"))
    )
    feature_pairs = create_small_df(
        features.sparkSession,
        ((*left, *right) for left, right in combinations(enumerate(names), 2)),
        "slot_a int, feature_a string, slot_b int, feature_b string",
    )
    join_keys = ["slot_a", "slot_b"]
    return (
        feature_pairs.join(report, join_keys, "left")
        .drop(*join_keys)
        .fillna(0, ["accounts"])
    )
