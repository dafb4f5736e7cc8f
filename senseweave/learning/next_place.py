"""Predict a user's next place from historical transition counts.

The model grows with the number of users, so it is stored as a table rather than in memory. It
counts transitions at several levels of granularity, from global counts to counts per user, origin
and time of day. Predictions interpolate the levels, down-weighting those with few observations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from senseweave.functions.time import DAY, HOUR, seconds_between
from senseweave.learning.examples import is_held_out
from senseweave.primitives.joins import lookup, with_group_totals
from senseweave.sources.sinks import write_table
from senseweave.sources.storage import checkpoint

# Maps each level's conditioning columns to its interpolation weight.
LEVEL_WEIGHTS = {
    (): 0.01,
    ("place_label",): 1.0,
    ("place_label", "length"): 2.0,
    ("place_label", "user_id"): 2.0,
    ("place_label", "user_id", "day_part"): 3.0,
}
# Number of observed transitions at which a level reaches half its weight.
SHRINKAGE_PSEUDOCOUNT = 2
DAY_PART_SECONDS = 3 * HOUR


def fit_predict_next_place(stays: DataFrame, model_dir: str) -> DataFrame:
    """Fit and save a ``next_place`` model on the training split, then predict for all stays."""
    examples = checkpoint(
        stays.withColumnRenamed("next_place", "label").select(
            "*", is_held_out(F.unix_seconds("arrived_at"))
        )
    )
    transitions = _explode_feature_levels(
        examples.filter("NOT held_out AND label IS NOT NULL")
    )
    counts = checkpoint(
        transitions.groupBy(
            "level", "circumstance", F.col("label").alias("destination")
        ).agg(F.count("*").alias("moves"), F.max("weight").alias("weight"))
    )
    model = with_group_totals(
        counts, ["circumstance"], ["destination"], all_moves=F.sum("moves")
    )
    write_table(model, model_dir)
    predictions = predict_next_place(examples, model_dir)
    return examples.join(predictions, "first_fix_id", "left").select(
        "first_fix_id", "user_id", "place_label", "held_out", "label", "predicted"
    )


def predict_next_place(stays: DataFrame, model_dir: str) -> DataFrame:
    """Return each stay's ``predicted`` next place from a saved model, keyed by ``first_fix_id``."""
    # Integer sums are order-independent, which keeps tie-breaking deterministic.
    score_sql = (
        f"bigint(1e12 * weight * moves / (all_moves + {SHRINKAGE_PSEUDOCOUNT})) AS vote"
    )
    model = stays.sparkSession.read.parquet(model_dir).selectExpr("*", score_sql)
    global_scores = model.filter("level = 0").selectExpr(
        "circumstance", "destination", "vote AS fleet_vote"
    )

    # Global scores are the same for every stay. A destination with no other score can only win
    # if it ranks first globally, so the remaining global rows are pruned before the join.
    global_top = global_scores.orderBy(F.desc("fleet_vote"), "destination").limit(1)
    candidates = model.filter("level > 0").select("circumstance", "destination", "vote")
    candidates = candidates.union(global_top.withColumn("fleet_vote", F.lit(0)))
    stay_keys = _explode_feature_levels(stays).select("first_fix_id", "circumstance")
    scores = lookup(stay_keys, candidates, ["circumstance"], ["first_fix_id"]).dropna()
    totals = scores.groupBy("first_fix_id", "destination").agg(
        F.sum("vote").alias("votes")
    )
    combined = lookup(
        totals, global_scores.drop("circumstance"), ["destination"], ["first_fix_id"]
    )
    predicted = F.expr(
        "min_by(destination, (-votes - fleet_vote, destination)) AS predicted"
    )
    return combined.groupBy("first_fix_id").agg(predicted)


def _explode_feature_levels(stays: DataFrame) -> DataFrame:
    """Return one row per stay and level, with the level's feature hash and weight."""
    with_features = stays.withColumns(
        {
            "day_part": F.floor(
                F.pmod(F.unix_seconds("left_at"), DAY) / DAY_PART_SECONDS
            ),
            "length": F.floor(
                F.log2(1 + seconds_between("arrived_at", "left_at") / HOUR * 4)
            ),
        }
    )
    levels = (
        F.struct(
            F.lit(level).alias("level"),
            F.xxhash64(F.lit(level), *cols).alias("circumstance"),
            F.lit(weight).alias("weight"),
        )
        for level, (cols, weight) in enumerate(LEVEL_WEIGHTS.items())
    )
    return with_features.select("*", F.inline(F.array(*levels)))
