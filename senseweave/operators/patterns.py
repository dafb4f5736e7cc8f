"""Frequent item, frequent itemset and set similarity mining over vision and audio contexts."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from senseweave.functions.text import item_set
from senseweave.functions.time import HOUR, MINUTE, bucket_floor
from senseweave.operators.contexts import current_contexts
from senseweave.primitives.joins import checkpoint_for_lookup
from senseweave.primitives.similarity import find_similar_sets
from senseweave.schemas import AUDIO, VISION
from senseweave.sources.storage import checkpoint

MIN_SHARE = Fraction(5, 1000)
MIN_CONTEXTS = 3
MAX_SET_SIZE = 4

MOMENT_SECONDS = 5 * MINUTE
MIN_MOMENT_OBJECTS = 3
MIN_SIMILARITY = Fraction(2, 5)


def estimate_frequent_items(
    updates: DataFrame, min_share: Fraction = MIN_SHARE
) -> DataFrame:
    """Estimate the objects and keywords that make up at least ``min_share`` of their modality.

    A fixed-size, mergeable frequent-items sketch avoids shuffling the whole vocabulary. Its error
    is below ``0.1 * min_share``, so a threshold of ``0.9 * min_share`` returns every item at or
    above ``min_share`` and none below ``0.8 * min_share``.
    """
    contexts = current_contexts(updates, "vision.objects", "audio.keywords")
    items_by_modality = F.create_map(
        F.lit(VISION.name), item_set("objects"), F.lit(AUDIO.name), item_set("keywords")
    )
    items = contexts.select(
        F.explode(items_by_modality).alias("modality", "items")
    ).select("modality", F.explode("items").alias("item"))
    threshold = float(min_share) * 0.9
    top_k = int(1.25 / min_share) + 1
    max_tracked = int(40 / min_share)
    top_items = items.groupBy("modality").agg(
        F.expr(f"approx_top_k(item, {top_k}, {max_tracked}) AS top"),
        F.count("*").alias("total"),
    )
    estimates = top_items.select(
        "modality", F.inline("top").alias("item", "estimate"), "total"
    )
    return estimates.filter(F.col("estimate") >= F.col("total") * threshold)


def frequent_object_sets(
    updates: DataFrame,
    min_share: Fraction = MIN_SHARE,
    min_contexts: int = MIN_CONTEXTS,
    max_size: int = MAX_SET_SIZE,
) -> DataFrame:
    """Find frequent itemsets of two to ``max_size`` objects for each zone type.

    Uses Apriori: each pass extends only the frequent itemsets by one object. Infrequent objects
    are pruned first, and identical baskets are then merged into a single weighted row.
    """
    contexts = current_contexts(updates, "vision.objects", "location.zone_type")
    basket = F.sort_array(item_set("objects")).alias("basket")
    baskets = checkpoint(
        contexts.filter("zone_type IS NOT NULL")
        .groupBy("zone_type", basket)
        .agg(F.count("*").alias("weight"))
        .filter("size(basket) > 0")
    )
    totals = checkpoint_for_lookup(
        baskets.groupBy("zone_type").agg(F.sum("weight").alias("total"))
    )
    has_min_support = (
        f"contexts >= {min_contexts} "
        f"AND contexts * {min_share.denominator} >= total * {min_share.numerator}"
    )

    key = ["zone_type", "objects"]

    def get_frequent_itemsets(occurrences: DataFrame) -> DataFrame:
        counts = occurrences.groupBy(*key).agg(F.sum("weight").alias("contexts"))
        return checkpoint_for_lookup(
            counts.join(totals, "zone_type").filter(has_min_support)
        )

    singletons = baskets.selectExpr(
        "zone_type",
        "weight",
        "sha2(to_json(basket), 256) AS basket_id",
        "explode(transform(basket, name -> array(name))) AS objects",
    )
    occurrences = checkpoint(
        singletons.join(get_frequent_itemsets(singletons), key, "left_semi")
        .groupBy("zone_type", "weight", "basket_id")
        .agg(F.sort_array(F.flatten(F.collect_list("objects"))).alias("basket"))
        .groupBy("zone_type", "basket")
        .agg(F.sum("weight").alias("weight"))
    ).selectExpr(
        "*", "posexplode(transform(basket, name -> array(name))) AS (last, objects)"
    )
    levels = []
    for _ in range(1, max_size):
        candidates = occurrences.filter("last + 1 < size(basket)").withColumn(
            "last", F.explode(F.expr("sequence(last + 1, size(basket) - 1)"))
        )
        candidates = candidates.withColumn(
            "objects", F.expr("array_append(objects, basket[last])")
        )
        levels.append(get_frequent_itemsets(candidates))
        occurrences = candidates.join(levels[-1], key, "left_semi")
    return reduce(DataFrame.unionByName, levels).selectExpr(
        *key, "contexts", "contexts / total AS support"
    )


def similar_moments(
    updates: DataFrame,
    min_similarity: Fraction = MIN_SIMILARITY,
    min_seconds_apart: int = HOUR,
    moment_seconds: int = MOMENT_SECONDS,
    min_objects: int = MIN_MOMENT_OBJECTS,
) -> DataFrame:
    """Pair a user's time buckets with similar object sets, at least ``min_seconds_apart`` apart."""
    contexts = current_contexts(updates, "vision.objects")
    members = contexts.select(
        "user_id",
        bucket_floor("second", moment_seconds).alias("set_id"),
        F.explode(item_set("objects")).alias("member"),
    )
    pairs = find_similar_sets(
        members,
        ["user_id"],
        min_similarity,
        min_size=min_objects,
        eligible=lambda earlier, later: later - earlier >= min_seconds_apart,
    )
    return pairs.select(
        "user_id",
        F.timestamp_seconds("low_id").alias("earlier_start"),
        F.timestamp_seconds("high_id").alias("later_start"),
        "similarity",
    )
