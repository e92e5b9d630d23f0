"""Load profiles: withdrawal points clustered by their energy distribution across daily shifts."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, greatest, sqrt

from wattsettle.concurrency import parallel_map
from wattsettle.operators.joins import join_lookup
from wattsettle.operators.relational import extend, project, summarize
from wattsettle.plans.metering import withdrawn_per_reading
from wattsettle.storage.scratch import Scratch, materialize

SHIFTS = {"share_a": "A", "share_b": "B", "share_c": "C"}
NUM_PROFILES = 4

_NUM_INITS = 6
# A run has converged when no centroid moves by more than this fraction of the range of the shares.
_TOLERANCE = 1e-4


def shift_shares(metered: DataFrame) -> DataFrame:
    """Return the fraction of each point's withdrawn energy in each of the three shifts."""
    withdrawals = metered.where(col("shift").isin(*SHIFTS.values())).where(
        "reading < 0"
    )
    share_exprs = {
        name: f"double(sum(if(shift = '{shift}', kwh, 0))) / sum(kwh)"
        for name, shift in SHIFTS.items()
    }
    return summarize(
        withdrawn_per_reading(withdrawals, "point_lv"), "point_lv", **share_exprs
    )


def _with_features(shares: DataFrame) -> DataFrame:
    return extend(shares, features=array_to_vector(array(*SHIFTS)))


def _with_cluster(shares: DataFrame, num_clusters: int) -> DataFrame:
    """Assign clusters using the best of several k-means runs. Points with identical shares form one weighted sample."""
    with Scratch(shares.sparkSession) as scratch:
        training = _with_features(
            scratch.keep(summarize(shares, *SHIFTS, points="count(*)"))
        )
        (max_range,) = training.select(
            greatest(*[F.max(name) - F.min(name) for name in SHIFTS])
        ).first()
        if not max_range:
            return extend(shares, cluster="0")

        def fit(seed: int) -> KMeansModel:
            params = {
                "initSteps": 3,
                "tol": _TOLERANCE * max_range,
                "weightCol": "points",
                "predictionCol": "cluster",
            }
            return KMeans(k=num_clusters, seed=seed, **params).fit(training)

        models = parallel_map(shares.sparkSession, fit, range(_NUM_INITS))
    return min(models, key=lambda model: model.summary.trainingCost).transform(
        _with_features(shares)
    )


def load_profile_clusters(
    metered: DataFrame, num_clusters: int = NUM_PROFILES
) -> DataFrame:
    """Return each point's shift shares, ``cluster`` and ``distance`` from the cluster centroid."""
    clustered = _with_cluster(materialize(shift_shares(metered)), num_clusters)
    centroids = materialize(
        summarize(
            clustered, "cluster", **{f"mean_{name}": avg(name) for name in SHIFTS}
        )
    )
    distance = sqrt(sum(expr(f"power({name} - mean_{name}, 2)") for name in SHIFTS))
    return project(
        join_lookup(clustered, centroids, "cluster"),
        "point_lv",
        *SHIFTS,
        "cluster",
        distance=distance,
    )
