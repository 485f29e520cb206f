"""Risk propagation from alerted accounts along transfers, using personalised PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.graph.edges import Adjacency, build_directed_edges
from acctlens.operators.cohorts import label_accounts
from acctlens.plans.scratch import materialize, materialize_measured, create_small_df
from acctlens.plans.skew import Salting

# Virtual node holding the restart mass, which is shared equally by all alerted accounts.
_POOL_NODE_ID = -1
_STEPS_PER_CHECKPOINT = 5


def propagate_risk(
    transfers: DataFrame, alerts: DataFrame, num_steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Propagate a total risk of 1, initially split equally among the alerted accounts.

    In each step an account sends the fraction ``damping`` of its risk to its receivers, weighted
    by transfer count. Any risk not sent is redistributed equally to the alerted accounts.
    Accounts are indexed first, so each step shuffles two numbers per message and no account ids.
    """
    edges, edge_count = materialize_measured(
        build_directed_edges(transfers), "count(*)"
    )
    out_weights = (
        edges.selectExpr("stack(2, src, weight, dst, 0L) AS (acct, sent)")
        .groupBy("acct")
        .agg(F.expr("sum(sent) AS sent"))
    )
    nodes, source_count = materialize_measured(
        label_accounts(out_weights, alerts).selectExpr(
            "acct",
            "sent",
            "label = 1 AS is_source",
            "monotonically_increasing_id() AS node",
        ),
        "count_if(is_source)",
    )
    if source_count == 0:
        return nodes.selectExpr("acct", "is_source", "0D AS risk")

    senders = nodes.withColumnRenamed("acct", "src")
    receivers = nodes.selectExpr("acct AS dst", "node AS target")
    indexed_edges = Salting.of(edges, ["src"], at_most=edge_count).join(edges, senders)
    indexed_edges = Salting.of(edges, ["dst"], at_most=edge_count).join(
        indexed_edges, receivers
    )
    transfer_edges = indexed_edges.selectExpr(
        "node", "is_source", "target", f"{damping!r}D * weight / sent AS share"
    )
    restart_edges = nodes.selectExpr(
        "node",
        "is_source",
        f"{_POOL_NODE_ID}L AS target",
        f"IF(sent > 0, 1 - {damping!r}D, 1D) AS share",
    )
    # The pool node's transitions are the average of the alerted accounts' transitions. Each step is
    # then one join and one sum, with no global aggregation to wait for in between.
    transitions = transfer_edges.unionByName(restart_edges).selectExpr(
        "*",
        f"explode(IF(is_source, array(node, {_POOL_NODE_ID}L), array(node))) AS src",
    )
    share_expr = f"IF(src = {_POOL_NODE_ID}, share / {source_count}, share) AS share"

    scores = create_small_df(
        transfers.sparkSession, [(_POOL_NODE_ID, 1.0)], "src long, risk double"
    )
    with Adjacency(transitions.selectExpr("src", "target", share_expr)) as graph:
        for step in range(1, num_steps + 1):
            messages_by_target = graph.follow(scores).groupBy(F.expr("target AS src"))
            scores = messages_by_target.agg(F.expr("sum(risk * share) AS risk"))
            if step % _STEPS_PER_CHECKPOINT == 0 or step == num_steps:
                scores = materialize(scores)

    pool_risk = (
        scores.where(f"src = {_POOL_NODE_ID}")
        .selectExpr("coalesce(sum(risk), 0D)")
        .first()[0]
    )
    risk_expr = (
        f"coalesce(risk, 0D) + IF(is_source, {pool_risk / source_count!r}D, 0D) AS risk"
    )
    scored_nodes = nodes.join(scores.withColumnRenamed("src", "node"), "node", "left")
    return scored_nodes.selectExpr("acct", "is_source", risk_expr)
