"""K-means clustering of flows by the number of plan nodes of each kind."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planloom.learning.training import deduplicate_with_weights, stable
from planloom.operators.rows import skew_join
from planloom.plans.captures import SUPPORTED_KINDS
from planloom.storage.scratch import cached, saved

_NODE_KIND_PREDICATES = [
    *(f"kind = '{kind}'" for kind in SUPPORTED_KINDS),
    f"kind NOT IN {SUPPORTED_KINDS}",
]


def cluster_flows(plans: DataFrame, num_clusters: int = 8, seed: int = 0) -> DataFrame:
    """Return ``domain, node_count, cluster`` for each current plan, with its ``distance`` from the cluster centroid.

    Counts are scaled with ``ln(1 + count)`` so that a few very large plans don't each get their own cluster.
    """
    counts_sql = ", ".join(
        f"size(filter(nodes.kind, kind -> {predicate}))"
        for predicate in _NODE_KIND_PREDICATES
    )
    flows = saved(
        plans.selectExpr(
            "domain", "size(nodes) AS node_count", f"array({counts_sql}) AS counts"
        ),
        "kind-counts",
    )
    examples = deduplicate_with_weights(flows, ["counts"])
    points = examples.selectExpr(
        "*", "transform(counts, count -> log1p(count)) AS point"
    )
    if min(examples.count(), num_clusters) < 2:
        assignments = points.withColumn("cluster", F.lit(0))
    else:
        with cached(points.withColumn("features", array_to_vector("point"))) as vectors:
            kmeans = KMeans(
                k=num_clusters,
                seed=seed,
                weightCol="weight",
                solver="row",
                maxIter=100,
                tol=1e-3,
            )
            assignments = (
                kmeans.fit(vectors)
                .transform(vectors)
                .withColumnRenamed("prediction", "cluster")
            )
    centroid_sql = ", ".join(
        f"sum(point[{dim}] * weight) / sum(weight)"
        for dim in range(len(_NODE_KIND_PREDICATES))
    )
    centroids = assignments.groupBy("cluster").agg(
        F.expr(f"array({centroid_sql}) AS mean")
    )
    distance = F.expr(
        "sqrt(aggregate(zip_with(point, mean, (p, m) -> p - m), 0D, (sum, gap) -> sum + gap * gap))"
    )
    distances = assignments.join(F.broadcast(centroids), "cluster").select(
        "counts", "cluster", stable(distance).alias("distance")
    )
    return skew_join(flows, distances, ["counts"]).drop("counts")
