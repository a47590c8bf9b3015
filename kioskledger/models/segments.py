"""Cluster machines by the time of day at which they are used."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    floor,
    hour,
    lit,
    sqrt,
    when,
)

from kioskledger.schemas import MACHINE_KEY
from kioskledger.storage.scratch import materialize

_HOURS_PER_BAND = 4
_BANDS = range(24 // _HOURS_PER_BAND)


def build_usage_profiles(prints: DataFrame, min_prints: int = 50) -> DataFrame:
    """Build a usage ``profile`` for each machine with at least ``min_prints`` prints.

    The profile holds the fraction of the machine's prints in each of six four-hour bands.
    """
    band = floor(hour("issued_at") / _HOURS_PER_BAND)
    band_shares = [count_if(col("band") == index) / count("*") for index in _BANDS]
    profiles = (
        prints.withColumn("band", band)
        .groupBy(*MACHINE_KEY)
        .agg(count("*").alias("prints"), array(*band_shares).alias("profile"))
    )
    return profiles.filter(col("prints") >= min_prints)


def segment_machines(
    profiles: DataFrame, num_segments: int = 4, num_restarts: int = 2, seed: int = 0
) -> DataFrame:
    """Add each machine's k-means ``segment`` and its ``distance`` from the segment centroid.

    A single run can converge to a poor local minimum, so k-means is fitted with several seeds and
    the model with the lowest training cost is used.
    """
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumns({"segment": lit(0), "distance": lit(0.0)})
    features = profiles.withColumn("features", array_to_vector("profile"))
    # The default solver fails when there are fewer distinct profiles than segments.
    kmeans = KMeans(k=num_segments, predictionCol="segment", solver="row")
    models = [kmeans.setSeed(seed + run).fit(features) for run in range(num_restarts)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    assignments = best_model.transform(features).drop("features")
    used_segments = {
        index for index, size in enumerate(best_model.summary.clusterSizes) if size
    }
    for empty_segment in sorted(set(range(num_segments)) - used_segments):
        assignments = _reseed_empty_segment(assignments, empty_segment)
    return _with_centroid_distance(assignments)


def describe_segments(assignments: DataFrame) -> DataFrame:
    """Return the number of ``machines`` and the unweighted ``mean_profile`` per segment."""
    centroid = array(*[avg(col("profile")[index]) for index in _BANDS])
    return assignments.groupBy("segment").agg(
        count("*").alias("machines"), centroid.alias("mean_profile")
    )


def _euclidean_distance(left: str, right: str) -> Column:
    return sqrt(sum((col(left)[index] - col(right)[index]) ** 2 for index in _BANDS))


def _with_centroid_distance(assignments: DataFrame) -> DataFrame:
    # Safe to broadcast: there is only one centroid per segment.
    joined = assignments.join(broadcast(describe_segments(assignments)), "segment")
    distance = _euclidean_distance("profile", "mean_profile")
    return joined.select(*assignments.columns, distance.alias("distance"))


def _reseed_empty_segment(assignments: DataFrame, segment_id: int) -> DataFrame:
    """Reassign the profile farthest from its centroid to an empty segment.

    Only segments with more than one distinct profile are considered as sources.
    """
    flags = assignments.groupBy("segment").agg(
        (F.min("profile") != F.max("profile")).alias("mixed")
    )
    candidates = _with_centroid_distance(assignments).join(
        flags.filter("mixed"), "segment"
    )
    farthest = candidates.orderBy(desc("distance"), "profile").first()
    if farthest is None:
        return assignments
    is_farthest = col("profile") == lit(farthest.profile)
    return assignments.withColumn(
        "segment", when(is_farthest, segment_id).otherwise(col("segment"))
    )
