"""Member segmentation for care management, using k-means on age, disease burden and hospital utilization."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, array_position, count, expr, lit

from bounceback.models.lookup import Models
from bounceback.models.marts import MEMBER_ID
from bounceback.session import run_concurrently
from bounceback.sources.scratch import stored

_FEATURES = ("age_at_2010", "chronic_condition_count", "log1p(stays)")
_POINTS_PER_TASK = 100_000


def build_member_profiles(members_df: DataFrame, stays_df: DataFrame) -> DataFrame:
    """Return members with a known age, along with their chronic condition and stay counts."""
    stay_counts_df = stays_df.groupBy(MEMBER_ID).agg(count("*").alias("stays"))
    known_age_df = members_df.where("age_at_2010 IS NOT NULL").select(
        MEMBER_ID, "age_at_2010", "chronic_condition_count"
    )
    return known_age_df.join(stay_counts_df, MEMBER_ID, "left").fillna({"stays": 0})


def standardized_features(profiles_df: DataFrame) -> list[Column]:
    """Return feature columns scaled to zero mean and unit variance. Constant features are set to 0."""
    stats = profiles_df.selectExpr(
        *(f"struct(avg({name}), stddev_pop({name}))" for name in _FEATURES)
    ).first()
    return [
        (expr(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(_FEATURES, stats, strict=True)
    ]


def fit_kmeans_centroids(
    profiles_df: DataFrame, features: Sequence[Column], segments: int, starts: int
) -> list[list[float]]:
    """Return the sorted centroids of the lowest-cost k-means run. A single run is sensitive to outliers.

    Members with identical features are aggregated into one weighted point, so iteration cost is roughly independent of
    population size. Points are partitioned and sorted by value, making seeded runs reproducible on any Spark cluster.
    """
    points_df = stored(profiles_df.groupBy(array(*features).alias("point")).count())
    point_count = points_df.count()
    if not point_count:
        return [[0.0] * len(features)]
    partitioned_df = points_df.repartition(
        point_count // _POINTS_PER_TASK + 1, "point"
    ).sortWithinPartitions("point")
    training_df = partitioned_df.select(
        array_to_vector("point").alias("features"), "count"
    )

    def fit(seed: int) -> KMeansModel:
        # Only the row solver handles having fewer distinct points than segments.
        return KMeans(
            k=segments,
            weightCol="count",
            seed=seed,
            maxIter=200,
            tol=1e-6,
            solver="row",
        ).fit(training_df)

    runs = run_concurrently(profiles_df.sparkSession, fit, range(starts))
    best_model = min(runs.values(), key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def nearest_centroid(
    features: Sequence[Column], centroids: Sequence[Sequence[float]]
) -> Column:
    """Return the zero-based index of the centroid nearest to each profile."""

    def squared_distance(centroid: Sequence[float]) -> Column:
        return sum(
            (feature - coordinate) ** 2
            for feature, coordinate in zip(features, centroid, strict=True)
        )

    distances = array(*map(squared_distance, centroids))
    return array_position(distances, array_min(distances)).cast("int") - 1


def member_segments(
    spark: SparkSession, source: str, segments: int = 6, starts: int = 4
) -> DataFrame:
    """Cluster members by age, disease burden and hospital utilization. Segments are numbered by centroid age.

    Returns one row per member with a known age. Uses k-means on standardized age, chronic condition count and log stay
    count. Results are deterministic across runs.
    """
    models = Models(spark, source)
    profiles_df = stored(build_member_profiles(models.members, models.stays))
    features = standardized_features(profiles_df)
    centroids = fit_kmeans_centroids(profiles_df, features, segments, starts)
    return profiles_df.withColumn("segment_no", nearest_centroid(features, centroids))
