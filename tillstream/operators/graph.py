"""Algorithms on the bipartite graph of customers and merchants connected by payments.

Neighbours are always aggregated, never collected, so a merchant with a third of all edges is not a
bottleneck. Intermediate results are checkpointed to the shared scratch directory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.joins import join_aggregate
from tillstream.scratch import Steps, truncate_lineage

ITERATIONS_PER_CHECKPOINT = 5


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component, given edges in columns `a` and `b`.

    Root nodes have no row of their own. Alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), which never increase the edge count and flatten long chains quickly.
    """
    steps = Steps(pairs.sparkSession)
    edges = steps.advance(
        pairs.where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while not _has_converged(edges):
        edges = steps.advance(_small_star(_large_star(edges)))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (centre, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, if that is smaller than the node."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("smallest"))
        .withColumnRenamed("node", "root")
    )
    joined = join_aggregate(edges, min_neighbours, ["root"], "left")
    return joined.selectExpr("node", "coalesce(smallest, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    joined = join_aggregate(edges, min_neighbours, ["node"])
    return joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("smallest"))
    )
    return degrees.where("smallest < centre AND degree > 1").isEmpty()


def build_payment_edges(payments: DataFrame) -> DataFrame:
    """Build one edge per non-null customer and merchant pair, with the payment count as `weight`."""
    with_ids = payments.where("customer_id IS NOT NULL AND merchant_id IS NOT NULL")
    return with_ids.groupBy("customer_id", "merchant_id").agg(
        F.count("*").alias("weight")
    )


def find_rings(edges: DataFrame) -> DataFrame:
    """Return each customer and merchant with its ring's size and `ring_id`, the component's smallest customer id."""
    edges = truncate_lineage(edges)
    # Represent each merchant by its smallest customer id, which reduces the graph to customers only.
    merchant_nodes = edges.groupBy("merchant_id").agg(
        F.min("customer_id").alias("node"), F.sum("weight").alias("payments")
    )
    pairs = join_aggregate(edges, merchant_nodes, ["merchant_id"]).selectExpr(
        "customer_id AS a", "node AS b"
    )
    roots = connected_components(pairs)

    merchants = merchant_nodes.selectExpr(
        "'merchant' AS member_type", "merchant_id AS member_id", "node", "payments"
    )
    customers = (
        edges.select("customer_id")
        .distinct()
        .selectExpr("'customer'", "customer_id", "customer_id", "0L")
    )
    members = (
        merchants.union(customers)
        .join(roots, "node", "left")
        .withColumn("ring_id", F.coalesce("root", "node"))
    )
    rings = members.groupBy("ring_id").agg(
        F.expr("count_if(member_type = 'customer') AS ring_customers"),
        F.expr("count_if(member_type = 'merchant') AS ring_merchants"),
        F.sum("payments").alias("ring_payments"),
    )
    return join_aggregate(members, rings, ["ring_id"]).select(
        "member_type", "member_id", *rings.columns
    )


def propagate_risk(
    edges: DataFrame, flagged: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Run weighted personalised PageRank, restarting at the `flagged` customers, who must all be in the graph.

    The graph is bipartite, so each step propagates one side's scores for two consecutive iterations,
    `now` and `next`, together. This joins the edges once instead of twice.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    flagged = truncate_lineage(flagged.select("customer_id").distinct())
    base_scores = flagged.withColumn(
        "customer_base", F.lit(1 / max(flagged.count(), 1))
    )
    edges = truncate_lineage(edges)
    customers = edges.groupBy("customer_id").agg(
        F.sum("weight").alias("customer_weight")
    )
    customers = customers.join(base_scores, "customer_id", "left").fillna(
        {"customer_base": 0}
    )
    merchants = edges.groupBy("merchant_id").agg(
        F.sum("weight").alias("merchant_weight")
    )
    # Denormalise both endpoints' attributes onto each edge, so that a step is one join and one aggregation.
    edges = join_aggregate(
        join_aggregate(edges, customers, ["customer_id"]), merchants, ["merchant_id"]
    )
    edges = truncate_lineage(edges.withColumn("merchant_base", F.lit(0.0)))

    scores = {
        "customer": customers.selectExpr(
            "*", "customer_base AS now", f"{1 - damping}D * customer_base AS next"
        )
    }
    sender = "merchant"
    receiver = "customer"
    steps = Steps(edges.sparkSession)
    for remaining_steps in reversed(range(iterations)):
        sender, receiver = receiver, sender
        scores[receiver] = _propagate_scores(
            edges, scores[sender], sender, receiver, damping
        )
        # Counting down ensures a checkpoint at the second-to-last step, whose scores are used twice.
        if remaining_steps % ITERATIONS_PER_CHECKPOINT == 1:
            scores[receiver] = steps.advance(scores[receiver])

    def select_member_risk(side: str, risk_col: str) -> DataFrame:
        member_exprs = (
            f"'{side}' AS member_type",
            f"{side}_id AS member_id",
            f"{side}_base > 0 AS is_flagged",
        )
        return scores[side].selectExpr(*member_exprs, f"{risk_col} AS risk")

    return select_member_risk(receiver, "now").union(select_member_risk(sender, "next"))


def _propagate_scores(
    edges: DataFrame, scores: DataFrame, sender: str, receiver: str, damping: float
) -> DataFrame:
    rates = scores.selectExpr(
        f"{sender}_id",
        *(f"{name} / {sender}_weight AS {name}" for name in ("now", "next")),
    )
    score_exprs = (
        F.expr(
            f"{1 - damping}D * {receiver}_base + {damping}D * sum(weight * {name}) AS {name}"
        )
        for name in ("now", "next")
    )
    contributions = join_aggregate(edges, rates, [f"{sender}_id"])
    return contributions.groupBy(
        f"{receiver}_id", f"{receiver}_weight", f"{receiver}_base"
    ).agg(*score_exprs)
