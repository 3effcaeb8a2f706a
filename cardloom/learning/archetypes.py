"""K-means clustering of sets, to distinguish recurring archetypes from outliers."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, count, lit

from cardloom.analyses.set_norms import METRICS, build_z_score_vectors
from cardloom.model.catalog import Catalog
from cardloom.session import run_parallel_by_key
from cardloom.sources.sinks import save_table


def set_archetypes(
    catalog: Catalog, folder: str, num_clusters: int = 6, num_runs: int = 4
) -> DataFrame:
    """Assign each profiled set to a cluster, using the lowest-cost of several k-means runs.

    The cluster centroids (z-scores per metric) and sizes are saved under ``folder``.
    """
    assignments = _assign_clusters(
        build_z_score_vectors(catalog), num_clusters, num_runs
    )
    metric_means = (
        avg(col("point")[axis]).alias(metric) for axis, metric in enumerate(METRICS)
    )
    centroids = assignments.groupBy("archetype").agg(
        count("*").alias("archetype_sets"), *metric_means
    )
    squared_diffs = (
        f"pow(point[{axis}] - {metric}, 2)" for axis, metric in enumerate(METRICS)
    )
    # The centroid table has one row per archetype, so it is safe to broadcast.
    return assignments.join(
        broadcast(save_table(centroids, f"{folder}/means")), "archetype"
    ).selectExpr(
        "id AS set_id",
        "bigint(archetype) AS archetype",
        "archetype_sets",
        f"sqrt({' + '.join(squared_diffs)}) AS distance",
    )


def _assign_clusters(points: DataFrame, num_clusters: int, num_runs: int) -> DataFrame:
    # MLlib fails with fewer distinct points than clusters, and requires k >= 2.
    k = min(num_clusters, points.select("point").distinct().count())
    if k < 2:
        return points.withColumn("archetype", lit(0))
    vectors = points.withColumn("features", array_to_vector("point"))

    def fit(seed: int) -> KMeansModel:
        # An initialization step may find only one new center when most points are identical.
        kmeans = KMeans(k=k, seed=seed, initSteps=k - 1, maxIter=100, tol=0.01)
        return kmeans.setPredictionCol("archetype").fit(vectors)

    models = run_parallel_by_key(points.sparkSession, range(num_runs), fit).values()
    return min(models, key=lambda model: model.summary.trainingCost).transform(vectors)
