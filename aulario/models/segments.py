"""K-means segmentation of students by mean score, score variability and failure rate."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulario.functions.scores import exact_average, population_variance
from aulario.records.results import filter_known_students
from aulario.settings import PASS_MARK
from aulario.storage import materialize

FEATURES = ("mean_score", "spread", "fail_share")

_STUDENTS_PER_PARTITION = 500_000
_MIN_PARTITIONS = 8


def build_student_features(
    students: DataFrame, grades: DataFrame, pass_mark: float = PASS_MARK
) -> DataFrame:
    """Compute the ``FEATURES`` for each known student with at least one score."""
    features_df = (
        grades.where(F.col("nota").isNotNull())
        .groupBy("id_alumno")
        .agg(
            exact_average().alias("mean_score"),
            F.sqrt(population_variance()).alias("spread"),
            (F.count_if(F.col("nota") < pass_mark) / F.count("*")).alias("fail_share"),
        )
    )
    return filter_known_students(features_df, students)


def segment_students(
    features_df: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add each student's ``segment``, numbered from 0 in ascending order of mean score."""
    features_df = materialize(features_df)
    if features_df.isEmpty():
        return features_df.withColumn("segment", F.lit(0))
    scaled_cols = _standardize_features(features_df)
    squared_distances = F.array(
        *(
            sum(
                (feature - coord) * (feature - coord)
                for feature, coord in zip(scaled_cols, centroid)
            )
            for centroid in _fit_centroids(features_df, scaled_cols, num_segments, seed)
        )
    )
    clustered_df = features_df.withColumn(
        "cluster", F.array_position(squared_distances, F.array_min(squared_distances))
    )
    cluster_means = (
        clustered_df.groupBy("cluster")
        .agg(F.avg("mean_score").alias("level"))
        .collect()
    )
    sorted_clusters = [
        row.cluster
        for row in sorted(cluster_means, key=lambda row: (row.level, row.cluster))
    ]
    segment = F.array_position(F.lit(sorted_clusters), F.col("cluster")) - 1
    return clustered_df.withColumn("segment", segment.cast("int")).drop("cluster")


def _standardize_features(features_df: DataFrame) -> list[Column]:
    """Scale each feature to zero mean and unit variance across students. Constant features become 0."""
    feature_stats = features_df.agg(
        *(
            F.array(F.round(F.avg(name), 9), F.round(F.stddev_pop(name), 9))
            for name in FEATURES
        )
    ).first()
    return [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    ]


def _fit_centroids(
    features_df: DataFrame, scaled_cols: Sequence[Column], k: int, seed: int
) -> list[list[float]]:
    """Fit k-means on all students and return ``k`` centroids, or fewer if there are fewer distinct points.

    MLlib samples its initial centroids per partition, so students are partitioned and sorted by ID alone
    to make the result independent of the input partitioning and row order.
    """
    vectors_df = (
        features_df.repartition(
            _MIN_PARTITIONS + features_df.count() // _STUDENTS_PER_PARTITION,
            "id_alumno",
        )
        .sortWithinPartitions("id_alumno")
        .select(array_to_vector(F.array(*scaled_cols)).alias("features"))
    )
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.005).fit(vectors_df)
    return [centroid.round(9).tolist() for centroid in model.clusterCenters()]
