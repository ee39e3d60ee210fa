"""User segmentation by k-means clustering on impressions, clicks, conversions and active days."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions.clock import utc_date
from adtrail.functions.measures import event_type_counts
from adtrail.operators.activity import filter_not_null
from adtrail.sources.datasets import read_table
from adtrail.sources.scratch import materialize, create_scratch_dir

NUM_SEGMENTS = 5
COUNT_COLUMNS = ["impressions", "clicks", "conversions", "active_days"]
SEEDS = range(42, 52)


def activity_counts(history: DataFrame) -> DataFrame:
    """Count each user's impressions, clicks, conversions and distinct active UTC days."""
    active_days = (
        F.count_distinct(utc_date(F.col("event_timestamp")))
        .cast("int")
        .alias("active_days")
    )
    return (
        filter_not_null(history, "user_id")
        .groupBy("user_id")
        .agg(*event_type_counts(), active_days)
    )


def _with_feature_vector(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "point", array_to_vector(F.array(*map(F.log1p, COUNT_COLUMNS)))
    )


def fit_segments(
    user_activity: DataFrame, segments: int = NUM_SEGMENTS
) -> KMeansModel | None:
    """Fit k-means on the log-transformed counts, or return None if there are no users.

    Users with identical counts are grouped into one weighted point, so each iteration processes far fewer rows than
    there are users. A fit that produces an empty cluster is retried with another seed.
    """
    points = _with_feature_vector(
        materialize(user_activity.groupBy(*COUNT_COLUMNS).count())
    )
    expected_clusters = points.limit(segments).count()
    if not expected_clusters:
        return None
    # The block solver fails when there are fewer points than clusters.
    kmeans = KMeans(
        k=segments,
        featuresCol="point",
        predictionCol="segment",
        weightCol="count",
        solver="row",
    )
    kmeans.setMaxIter(100).setTol(0.01)
    for seed in SEEDS:
        model = kmeans.setSeed(seed).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == expected_clusters:
            break
        kmeans.setInitMode("random")
    return model


def segment_users(
    history: DataFrame, model_path: str, segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each user's counts and ``segment``, and save the model (the cluster centroids) to ``model_path``."""
    user_activity = materialize(activity_counts(history))
    model = fit_segments(user_activity, segments)
    if model is None:
        return user_activity.withColumn("segment", F.lit(0))
    model.save(model_path)
    return model.transform(_with_feature_vector(user_activity)).drop("point")


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the users in the history into five segments."""
    return segment_users(
        read_table(spark, data_dir, "ad_history"),
        f"{create_scratch_dir(spark, 'segments')}/model",
    )
