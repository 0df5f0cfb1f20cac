"""Clusters airports by their distribution of delay causes."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, isnotnull, lit

from flightlake.operators.staging import materialize_with_metrics
from flightlake.plans.delay_stats.reports import CAUSE_SHARES, compute_cause_shares
from flightlake.plans.models.training import MAX_ITERATIONS, require_convergence
from flightlake.schemas import DELAY_STATS
from flightlake.session import run_concurrently
from flightlake.sources.inputs import read_table

_RESTARTS = 4


def build_delay_profiles(delay_stats: DataFrame) -> DataFrame:
    """Compute each cause's share of delay minutes per airport, excluding airports with no delay minutes."""
    shares = compute_cause_shares(delay_stats.filter(isnotnull("airport")), "airport")
    return shares.filter(col("cause_minutes") > 0).select("airport", *CAUSE_SHARES)


def cluster_profiles(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add a ``cluster`` column from the lowest-cost of several k-means restarts, each run to full convergence."""
    profiles, metrics = materialize_with_metrics(profiles, airports=count("*"))
    if not metrics["airports"]:
        return profiles.withColumn("cluster", lit(0))
    training_data = profiles.withColumn(
        "features", array_to_vector(array(*CAUSE_SHARES))
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        # The default solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            tol=0.0,
            maxIter=MAX_ITERATIONS,
            solver="row",
            predictionCol="cluster",
        )
        model = kmeans.fit(training_data)
        require_convergence(model.summary.numIter)
        return model

    models = run_concurrently(
        profiles.sparkSession, *(partial(fit_kmeans, seed) for seed in range(_RESTARTS))
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(training_data)
        .drop("features")
    )


def cluster_airport_delay_profiles(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster airports by the distribution of their delay minutes across the five causes."""
    return cluster_profiles(
        build_delay_profiles(read_table(spark, data_dir, DELAY_STATS)), clusters
    )
