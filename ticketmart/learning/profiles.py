"""Cluster frequently ticketed addresses by time-of-day and weekend patterns."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, lit

from ticketmart.analysis.streets import filter_tickets_with_address
from ticketmart.functions.calendar import TIME_BUCKETS
from ticketmart.learning.results import ModelResult
from ticketmart.storage.scratch import materialize

MIN_TICKETS = 20
CLUSTERS = 4


def cluster_address_profiles(
    fact: DataFrame,
    num_clusters: int = CLUSTERS,
    min_tickets: int = MIN_TICKETS,
    seed: int = 0,
) -> ModelResult:
    """Cluster addresses with k-means on their share of tickets per time-of-day bucket and on weekends.

    The summary contains each cluster's size and centroid.
    """
    conditions = {
        f"{name.lower()}_share": col("time_of_day_bucket") == name
        for name in TIME_BUCKETS
    }
    conditions["weekend_share"] = col("is_weekend")
    profiles = materialize(
        filter_tickets_with_address(fact)
        .filter(isnotnull("infraction_hour"))
        .groupBy("street_address")
        .agg(
            count("*").alias("tickets"),
            *[
                (count_if(condition) / count("*")).alias(name)
                for name, condition in conditions.items()
            ],
        )
        .filter(col("tickets") >= min_tickets)
    )

    if profiles.isEmpty():
        clustered = profiles.withColumn("cluster_id", lit(0))
    else:
        features = VectorAssembler(
            inputCols=list(conditions), outputCol="features"
        ).transform(profiles)
        # The default solver fails when there are fewer distinct profiles than clusters.
        k_means = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-3, solver="row")
        clustered = (
            k_means.fit(features)
            .setPredictionCol("cluster_id")
            .transform(features)
            .drop("features")
        )
    summary = clustered.groupBy("cluster_id").agg(
        count("*").alias("addresses"), *[avg(name).alias(name) for name in conditions]
    )
    return ModelResult(clustered, summary)
