"""Cluster user-days into routines by their distribution over zone types."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from senseweave.functions.time import utc_date
from senseweave.session import run_concurrently
from senseweave.sources.storage import checkpoint

ZONES = ("private", "work", "public", "outdoor", "transit")
SHARE_COLUMNS = tuple(f"{zone}_share" for zone in ZONES)
NUM_ROUTINES = 4
NUM_KMEANS_RUNS = 4
MAX_ITERATIONS = 100
_PROFILES_PER_TASK = 20_000


def compute_zone_shares(fixes: DataFrame) -> DataFrame:
    """Compute the fraction of location fixes in each zone type, per user and day."""
    valid_fixes = fixes.filter(
        F.isnotnull("captured_at") & F.col("zone_type").isin(*ZONES)
    )
    fix_date = utc_date(F.unix_seconds("captured_at")).alias("fix_date")
    deduplicated = valid_fixes.select(
        "fix_id", "user_id", fix_date, "zone_type"
    ).distinct()
    return deduplicated.groupBy("user_id", "fix_date").agg(
        *(
            F.expr(f"count_if(zone_type = '{zone}') / count(*) AS {zone}_share")
            for zone in ZONES
        )
    )


def cluster_days(
    days: DataFrame, num_clusters: int = NUM_ROUTINES, num_runs: int = NUM_KMEANS_RUNS
) -> DataFrame:
    """Assign each day a ``routine`` using the best of several k-means runs over zone shares.

    Identical profiles are deduplicated and weighted by count. They are partitioned and sorted by
    value, so the seeded runs are reproducible regardless of the input partitioning.
    """
    days = checkpoint(days)
    profiles = days.groupBy(*SHARE_COLUMNS).agg(F.count("*").alias("weight"))
    num_profiles = profiles.count()
    if num_profiles <= 1:
        return days.withColumn("routine", F.lit(0))

    features = array_to_vector(F.array(*SHARE_COLUMNS))
    partitioned = profiles.repartition(
        num_profiles // _PROFILES_PER_TASK + 1, *SHARE_COLUMNS
    )
    train_df = checkpoint(partitioned.sortWithinPartitions(*SHARE_COLUMNS)).withColumn(
        "features", features
    )
    make_kmeans = partial(
        KMeans,
        k=min(num_clusters, num_profiles),
        initSteps=num_clusters,
        maxIter=MAX_ITERATIONS,
        weightCol="weight",
        predictionCol="routine",
    )
    runs = [partial(make_kmeans(seed=seed).fit, train_df) for seed in range(num_runs)]
    models = run_concurrently(days.sparkSession, *runs)
    # Round costs to ignore floating-point noise from summation order. Ties go to the lowest seed.
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    )
    return best_model.transform(days.withColumn("features", features)).drop("features")
