"""PageRank on the reversed lineage graph: a flow scores highly if high-scoring flows depend on it.

Propagating scores directly between flows would join every reader of a table with every writer, so scores pass
through intermediate nodes called *pools*. Each table has a pool that contributes to all of its writers, and a common
pool distributes the teleport and dangling-node mass across all flows. A flow that reads its own target cancels its
self-contribution through a private pool. Each iteration is then a single pool-to-pool join and sum.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planloom.flows.tables import fed_reads
from planloom.operators.rows import skew_join
from planloom.sources.tables import create_inline_table
from planloom.storage.scratch import Scratch, saved

_ITERATIONS_PER_TABLE = 5


def _build_inflow_weights(flows: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Return ``domain, pool, weight`` rows. A flow's score is the weighted sum of its pools."""
    common_weights = flows.selectExpr(
        "domain", "'common' AS pool", f"1D / {max(flows.count(), 1)} AS weight"
    )
    table_weights = flows.filter("target IS NOT NULL").selectExpr(
        "domain", "'table:' || target", "1D"
    )
    self_loop_weights = dependencies.filter("table_name = target").selectExpr(
        "domain", "'own:' || domain", "-1D"
    )
    return common_weights.union(table_weights).union(self_loop_weights)


def _build_outflow_shares(
    flows: DataFrame, dependencies: DataFrame, damping: float
) -> DataFrame:
    """Return ``domain, receiver, share`` rows with the fraction of its score that a flow contributes to each pool."""
    dependent_flows = dependencies.selectExpr("domain", "true AS is_fed").distinct()
    common_shares = flows.join(dependent_flows, "domain", "left").selectExpr(
        "domain", "'common' AS receiver", f"IF(is_fed, 1 - {damping}D, 1) AS share"
    )
    table_shares = dependencies.selectExpr("domain", "'table:' || table_name", "share")
    self_loop_shares = dependencies.filter("table_name = target").selectExpr(
        "domain", "'own:' || domain", "share"
    )
    return common_shares.union(table_shares).union(self_loop_shares)


def _propagate_scores(transitions: DataFrame, pools: DataFrame) -> DataFrame:
    contributions = skew_join(transitions, pools, ["pool"]).groupBy(
        F.col("receiver").alias("pool")
    )
    return contributions.agg(F.expr("sum(amount * weight) AS amount"))


def compute_criticality(
    flows: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute ``domain, score`` from ``tables.extract_flow_tables`` output. Scores start equal and always sum to 1."""
    share_per_upstream = F.expr(f"{damping}D / sum(feeders) OVER (PARTITION BY domain)")
    dependencies = saved(
        fed_reads(flows).filter("feeders > 0").withColumn("share", share_per_upstream),
        "fed-reads",
    )
    inflows = _build_inflow_weights(flows, dependencies)
    transitions = inflows.join(
        _build_outflow_shares(flows, dependencies, damping), "domain"
    ).groupBy("pool", "receiver")
    transitions = saved(
        transitions.agg(F.expr("sum(weight * share) AS weight")), "transfers"
    )

    scratch = Scratch(flows.sparkSession, "pools")
    pools = create_inline_table(
        flows.sparkSession, [("common", 1.0)], "pool string, amount double"
    )
    for iteration in range(1, iterations + 1):
        pools = _propagate_scores(transitions, pools)
        if iteration % _ITERATIONS_PER_TABLE == 0:
            pools = scratch.replace(pools)
    return _propagate_scores(
        inflows.withColumnRenamed("domain", "receiver"), pools
    ).toDF("domain", "score")
