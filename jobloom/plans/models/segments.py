"""Segment jobs into role types by clustering on required skills."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, broadcast, col, count, desc

from jobloom.operators.joins import lookup_join
from jobloom.operators.ranking import add_row_number
from jobloom.operators.regression import MOST_ITERATIONS, warn_if_not_converged
from jobloom.plans.warehouse.model import SKILL, Warehouse
from jobloom.sources.scratch import Scratch

MAX_INIT_ATTEMPTS = 20

# K-means converges once no centroid moves further than this. For scale, a one-skill difference is a distance of 1.
CONVERGENCE_TOLERANCE = 0.005


def cluster_jobs_by_skills(warehouse: Warehouse, num_segments: int = 5) -> DataFrame:
    """Assign a ``segment`` to each job that has skills. Segments are numbered by descending size.

    K-means runs on the distinct skill sets, weighted by job count. This gives the same centroids as clustering
    individual jobs, uses far fewer rows, and guarantees that identical skill sets share a segment.
    """
    scratch = Scratch(warehouse.spark)
    skill_sets = warehouse.name_sets(SKILL)
    jobs = scratch.keep(skill_sets.rows.join(warehouse.jobs, "job_id", "left_semi"))
    distinct_sets = jobs.groupBy("packed").agg(
        count("*").alias("weight"), F.min("job_id").alias("first_job")
    )
    profiles = scratch.keep(distinct_sets.withColumn("skills", skill_sets.names))
    if profiles.count() <= num_segments:
        clustered = profiles.withColumn("cluster", col("first_job"))
    else:
        clustered = _run_k_means(profiles, num_segments, scratch)
    cluster_sizes = clustered.groupBy("cluster").agg(
        F.sum("weight").alias("jobs"), F.min("first_job").alias("lowest_job")
    )
    # Safe to broadcast: there is only one row per segment.
    segment_ids = broadcast(
        add_row_number(cluster_sizes, [desc("jobs"), "lowest_job"], "segment")
    )
    profile_clusters = clustered.select(
        "packed", "cluster", array_size("skills").alias("n_skills")
    )
    return (
        lookup_join(jobs, profile_clusters, "packed")
        .join(segment_ids, "cluster")
        .select("job_id", "n_skills", "segment")
    )


def _run_k_means(profiles: DataFrame, k: int, scratch: Scratch) -> DataFrame:
    """Add a ``cluster`` column using k-means, retrying with a new seed in the rare case of an empty cluster."""
    vectors = (
        CountVectorizer(inputCol="skills", outputCol="features", binary=True)
        .fit(profiles)
        .transform(profiles)
    )
    for seed in range(MAX_INIT_ATTEMPTS):
        k_means = KMeans(
            k=k,
            weightCol="weight",
            predictionCol="cluster",
            maxIter=MOST_ITERATIONS,
            tol=CONVERGENCE_TOLERANCE,
            seed=seed,
        )
        model = k_means.fit(vectors)
        warn_if_not_converged("clustering", model.summary.numIter)
        clustered = scratch.keep(
            model.transform(vectors).select(*profiles.columns, "cluster")
        )
        if clustered.select("cluster").distinct().count() == k:
            return clustered
    raise RuntimeError(f"no start out of {MAX_INIT_ATTEMPTS} filled all {k} segments")
