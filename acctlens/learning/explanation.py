"""Global feature importance and per-account feature contributions."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from acctlens.evaluation.metrics import compute_score_metrics
from acctlens.functions.expressions import identifier
from acctlens.learning.model import LOG_ODDS_PER_MARGIN, MODEL, RiskModel
from acctlens.plans.scratch import scratch_folder, scratch_scope, create_small_df
from acctlens.plans.skew import lookup_join

_PERMUTATION_GROUP_SIZE = 1_000
_BASELINE_INDEX = -1


def compute_gain_importance(model: RiskModel) -> list[float]:
    """Return each feature's share of the total split gain, or all zeros if there are no splits."""
    gain_shares = model.ensemble.featureImportances.toArray().tolist()
    return gain_shares + [0.0] * (len(model.spec.features) - len(gain_shares))


def compute_feature_importance(model: RiskModel, validation_df: DataFrame) -> DataFrame:
    """Compute each feature's gain share and the ROC-AUC after permuting only that feature.

    Accounts are hashed into groups of about a thousand, and values are cyclically shifted by one
    row within each group. This gives a true permutation without a global sort.
    """
    features = model.spec.features
    gain_shares = compute_gain_importance(model)
    # Permuting a feature that no tree splits on cannot change a score.
    indices_to_evaluate = [
        _BASELINE_INDEX,
        *(index for index, share in enumerate(gain_shares) if share > 0),
    ]
    num_groups = validation_df.count() // _PERMUTATION_GROUP_SIZE + 1
    acct_hash = f"xxhash64('shuffle', {model.params.seed}L, acct)"
    window = f"OVER (PARTITION BY pmod(seat, {num_groups}) ORDER BY seat, acct)"
    columns = [identifier(name) for name in features]
    permuted_df = (
        validation_df.selectExpr(
            "*", f"{acct_hash} AS seat", f"struct({', '.join(columns)}) AS own"
        )
        .selectExpr("*", f"coalesce(lead(own) {window}, first(own) {window}) AS other")
        .selectExpr(
            "*",
            f"explode(array({', '.join(map(str, indices_to_evaluate))})) AS shuffled",
        )
        .selectExpr(
            "shuffled",
            f"{identifier(model.spec.label)} AS label",
            *(
                f"IF(shuffled = {index}, other.{name}, own.{name}) AS {name}"
                for index, name in enumerate(columns)
            ),
        )
    )
    metrics_df = compute_score_metrics(model.score(permuted_df), ["shuffled"])
    auc_by_index = dict(metrics_df.select("shuffled", "roc_auc").collect())
    base_auc = auc_by_index.get(_BASELINE_INDEX)
    rows = (
        (name, share, base_auc, auc_by_index.get(index, base_auc))
        for index, (name, share) in enumerate(zip(features, gain_shares))
    )
    schema = "feature string, gain_share double, base_auc double, shuffled_auc double"
    return create_small_df(validation_df.sparkSession, rows, schema)


def _iter_leaf_contributions(
    nodes: dict[int, Row], node_id: int, contributions: Counter
) -> Iterator[Counter]:
    """Yield the per-feature contributions along the decision path to each leaf, left to right."""
    node = nodes[node_id]
    if node.leftChild < 0:
        yield contributions
        return
    for child_id in (node.leftChild, node.rightChild):
        child_contributions = contributions.copy()
        child_contributions[node.split.featureIndex] += (
            nodes[child_id].prediction - node.prediction
        )
        yield from _iter_leaf_contributions(nodes, child_id, child_contributions)


@scratch_scope()
def _load_tree_nodes(spark: SparkSession, model: RiskModel) -> list[dict[int, Row]]:
    """Load each tree's nodes keyed by ID. MLlib only exposes them to Python via a saved model."""
    model_dir = scratch_folder(spark, "trees")
    model.save(model_dir)
    trees = [{} for _ in model.ensemble.treeWeights]
    for row in spark.read.parquet(f"{model_dir}/{MODEL}/data").collect():
        trees[row.treeID][row.nodeData.id] = row.nodeData
    return trees


def _build_contribution_table(
    spark: SparkSession, model: RiskModel
) -> tuple[float, DataFrame]:
    """Return the baseline log-odds and a lookup table of feature contributions for each leaf."""
    slope, intercept = model.calibration
    weights = [
        slope * LOG_ODDS_PER_MARGIN * weight for weight in model.ensemble.treeWeights
    ]
    trees = _load_tree_nodes(spark, model)
    base_log_odds = intercept + sum(
        weight * nodes[0].prediction for nodes, weight in zip(trees, weights)
    )
    rows = (
        (tree_index, leaf_index, feature_index, weights[tree_index] * contribution)
        for tree_index, nodes in enumerate(trees)
        for leaf_index, contributions in enumerate(
            _iter_leaf_contributions(nodes, 0, Counter())
        )
        for feature_index, contribution in contributions.items()
    )
    return base_log_odds, create_small_df(
        spark, rows, "tree int, leaf int, slot int, push double"
    )


def explain_scores(
    model: RiskModel, features_df: DataFrame, places: int = 5
) -> DataFrame:
    """Return each account's top ``places`` features by absolute contribution to its log-odds.

    At each split on an account's decision path, the change in expected output is attributed to the
    split feature. ``base_log_odds``, the listed ``contribution`` values and ``other_contribution``
    sum exactly to the log-odds of ``prob``. If the model has no splits, each account gets a single
    row with a null feature.
    """
    base_log_odds, contributions_df = _build_contribution_table(
        features_df.sparkSession, model
    )
    model = replace(model, ensemble=model.ensemble.copy().setLeafCol("_leaves"))
    feature_names = model.spec.features
    feature_values = F.array(
        *(F.expr(f"string({identifier(name)})") for name in feature_names)
    )
    # Repartition by account before exploding to one row per tree, so later steps reuse one shuffle.
    leaves_df = model.score(features_df.repartition("acct")).select(
        "acct",
        "prob",
        feature_values.alias("values"),
        F.posexplode(vector_to_array("_leaves").cast("array<int>")).alias(
            "tree", "leaf"
        ),
    )
    rank_window = (
        "OVER (PARTITION BY acct ORDER BY abs(contribution) DESC, slot NULLS LAST)"
    )
    other_contribution = (
        f"sum(IF(place > {places}, contribution, 0D)) OVER (PARTITION BY acct)"
    )
    return (
        lookup_join(leaves_df, contributions_df, ["tree", "leaf"], "left")
        .groupBy("acct", "prob", "slot", F.expr("values[slot] AS feature_value"))
        .agg(F.expr("coalesce(sum(push), 0D) AS contribution"))
        .withColumn("feature", F.lit(list(feature_names))[F.col("slot")])
        .selectExpr("*", f"row_number() {rank_window} AS place")
        .selectExpr(
            "acct",
            "prob",
            "place",
            "feature",
            "feature_value",
            "contribution",
            "CASE sign(contribution) WHEN 1 THEN 'up' WHEN -1 THEN 'down' END AS direction",
            f"{base_log_odds!r}D AS base_log_odds",
            f"{other_contribution} AS other_contribution",
        )
        .where(f"place = 1 OR place <= {places} AND feature IS NOT NULL")
    )
