"""Segment the agents of all clients by calling behaviour, using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, get, lit, stddev_pop

from ringtally.operators.calls import (
    AGENT_KEYS,
    AGENT_DAY_KEYS,
    call_and_contact_aggregates,
    having,
    get_timed_calls,
)
from ringtally.scratch import materialize
from ringtally.sources.tables import read_calls

FEATURES = ("calls_per_day", "contact_share", "mean_start", "mean_span")

_AGENTS_PER_TASK = 100_000


def build_agent_features(calls: DataFrame, min_days: int = 5) -> DataFrame:
    """Compute the four features for each agent with at least `min_days` days of timed calls. Times are in seconds."""
    return (
        get_timed_calls(having(calls, "agent"))
        .groupBy(*AGENT_DAY_KEYS)
        .agg(
            *call_and_contact_aggregates(),
            F.min("call_second").alias("start"),
            F.max("call_second").alias("end"),
        )
        .groupBy(*AGENT_KEYS)
        .agg(
            count("*").alias("days"),
            avg("calls").alias("calls_per_day"),
            (F.sum("contacts") / F.sum("calls")).alias("contact_share"),
            avg("start").alias("mean_start"),
            avg(col("end") - col("start")).alias("mean_span"),
        )
        .filter(col("days") >= min_days)
        .drop("days")
    )


def segment_agents(
    calls: DataFrame, num_segments: int = 4, num_inits: int = 2
) -> DataFrame:
    """Return each agent's features and `segment`, from the best of `num_inits` k-means fits on standardised features.

    Segments are numbered by ascending call volume. Partitioning depends only on the agent keys and the
    agent count, so the seeded fits see the same partitions on any cluster and are reproducible.
    """
    agent_features = materialize(build_agent_features(calls))
    stat_exprs = (array(avg(feature), stddev_pop(feature)) for feature in FEATURES)
    num_agents, *feature_stats = agent_features.agg(count("*"), *stat_exprs).first()
    if num_agents < 2:
        return agent_features.withColumn("segment", lit(0))
    standardized = (
        (col(feature) - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(FEATURES, feature_stats)
    )
    feature_vectors = agent_features.withColumn(
        "features", array_to_vector(array(*standardized))
    )
    training_data = (
        feature_vectors.repartition(num_agents // _AGENTS_PER_TASK + 4, *AGENT_KEYS)
        .sortWithinPartitions(*AGENT_KEYS)
        .persist()
    )
    # The default block solver fails when there are fewer distinct points than segments.
    k_means = KMeans(k=num_segments, maxIter=50, tol=1e-3, solver="row")
    try:
        models = [k_means.setSeed(seed).fit(training_data) for seed in range(num_inits)]
    finally:
        training_data.unpersist()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(feature_vectors).select(
        *agent_features.columns, get(segment_ids, "prediction").alias("segment")
    )


def run_agent_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the agents of all clients into four behavioural segments."""
    return segment_agents(read_calls(spark, data_dir))
