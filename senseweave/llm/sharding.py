"""Shard documents by vector bin packing to balance bytes, tokens and rows together.

Each group is greedily assigned to the shard whose remaining capacity has the highest dot product
with the group's demand. See Panigrahy et al., "Heuristics for Vector Bin Packing" (2011).

The heuristic is sequential, so it runs in two phases. A single task first assigns the few groups
that are heavy relative to a shard. The rest are hashed into lanes (buckets of groups with similar
weights), and each lane is packed into its own share of the remaining capacity.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from senseweave.llm.keys import with_prefix_sums
from senseweave.llm.texts import text_bytes, word_count
from senseweave.primitives.joins import salted_lookup
from senseweave.session import register_package_by_value
from senseweave.sources.storage import checkpoint

DIMENSIONS = ("size", "n_tokens", "n_rows")
_ROW_KEY = ("doc_id", "text_sha256")
# Groups of at least this fraction of a shard are heavy: at most 256 per shard and dimension.
_HEAVY_SHARD_FRACTION = 1 / 256
# Group weights within a lane differ by less than this factor.
_TIER_RATIO = 16.0
# Groups of at least this fraction of a shard are packed first.
_PACK_FIRST_FRACTION = 1 / 16


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    token_count: Column | None = None,
    row_overhead: int = 16,
    priorities: Sequence[float] = (4.0, 1.0, 1.0),
    lane_groups: int = 8192,
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it, in pseudorandom hash order.

    A row's demand is its text's UTF-8 size plus ``row_overhead`` bytes, its ``token_count`` (word
    count by default) and one row; ``priorities`` weights these dimensions. Identical texts form a
    group, which stays in one shard even if it exceeds the capacity. Null text is treated as empty.

    Returns ``doc_id``, ``size``, ``n_tokens``, ``text_crc32``, ``text_sha256``, ``shard`` and
    ``slot``. Duplicate rows and null ids get their own slots. Duplicates are spread across their
    shard so that a document's epochs are not read consecutively. Other columns are ignored, and
    empty input produces no rows. The result is independent of the input partitioning.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    row_stats = documents.select(
        "doc_id",
        (F.length(text_bytes()).cast("long") + row_overhead).alias("size"),
        F.zeroifnull(word_count() if token_count is None else token_count)
        .cast("long")
        .alias("n_tokens"),
        F.crc32(text_bytes()).alias("text_crc32"),
        _digest().alias("text_sha256"),
    )
    occurrence = F.row_number().over(Window.partitionBy(*_ROW_KEY).orderBy("n_tokens"))
    rows = checkpoint(row_stats.withColumn("key", F.xxhash64(*_ROW_KEY, occurrence)))
    groups = checkpoint(
        _sum_dimensions(rows.withColumn("n_rows", F.lit(1)), "text_sha256")
    )
    assignments = _assign_groups_to_shards(
        groups, num_shards, np.array(priorities), lane_groups
    )
    sharded = checkpoint(salted_lookup(rows, assignments, ["text_sha256"], ["key"]))
    numbered = with_prefix_sums(sharded, "shard", F.lit(1))
    return numbered.select(*row_stats.columns, "shard", F.col("before").alias("slot"))


def shard_documents(
    documents: DataFrame, num_shards: int, token_count: Column | None = None
) -> DataFrame:
    """Add the ``shard`` and ``slot`` columns from :func:`assign_shards` to the input rows.

    Existing columns with these names are replaced. The texts are shuffled once.
    """
    assignments = assign_shards(documents, num_shards, token_count).select(
        *_ROW_KEY, F.struct("shard", "slot").alias("place")
    )
    rows = documents.drop("shard", "slot").select(
        "doc_id", _digest().alias("text_sha256"), F.struct("*").alias("row")
    )
    # Number duplicates and their assignments alike, so each row sorts right after its assignment.
    combined = rows.unionByName(assignments, allowMissingColumns=True).repartition(
        *_ROW_KEY
    )
    is_document = F.isnull("place")
    occurrence = F.row_number().over(
        Window.partitionBy(*_ROW_KEY, is_document).orderBy("place")
    )
    assignment = F.lag("place").over(
        Window.partitionBy(*_ROW_KEY).orderBy("repeat", is_document)
    )
    paired = combined.withColumn("repeat", occurrence).withColumn("own", assignment)
    return paired.filter(is_document).select("row.*", "own.*")


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write a new Parquet table partitioned by shard and sorted by slot."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def pack_bins(
    demands: np.ndarray, capacity: np.ndarray, priorities: np.ndarray
) -> np.ndarray:
    """Greedily assign each demand vector to a bin, in input order. Ties go to the first bin."""
    residual = capacity.copy()
    bins = np.empty(len(demands), np.int32)
    for i, (demand, weighted_demand) in enumerate(zip(demands, demands * priorities)):
        best_bin = bins[i] = (residual @ weighted_demand).argmax()
        residual[best_bin] = np.maximum(residual[best_bin] - demand, 0)
    return bins


def _digest() -> Column:
    return F.unhex(F.sha2(text_bytes(), 256))


def _sum_dimensions(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in DIMENSIONS))


def _assign_groups_to_shards(
    groups: DataFrame, num_shards: int, priorities: np.ndarray, lane_groups: int
) -> DataFrame:
    """Assign each group a ``shard``, packing heavy groups before light ones."""
    totals = np.array([total or 1 for total in _sum_dimensions(groups).first()], float)
    weight = F.greatest(
        *(F.col(name) * num_shards / total for name, total in zip(DIMENSIONS, totals))
    )
    tier = F.greatest(
        F.ceil(F.log(_TIER_RATIO, _HEAVY_SHARD_FRACTION / weight)), F.lit(0)
    )
    tiered = groups.withColumns({"weight": weight, "tier": tier})
    capacity = np.tile(totals / num_shards, (num_shards, 1))

    heavy_groups = tiered.filter("tier = 0").withColumn("lane", F.lit(0))
    heavy_assignments = checkpoint(
        _pack_lanes(heavy_groups, capacity, priorities, shared=False)
    )
    for load in _sum_dimensions(heavy_assignments, "shard").collect():
        capacity[load.shard] = np.maximum(capacity[load.shard] - load[1:], 0)

    light_groups = tiered.filter("tier > 0")
    num_lanes = F.lit(1)
    for tier_id, count in light_groups.groupBy("tier").count().collect():
        num_lanes = F.when(
            F.col("tier") == tier_id, math.ceil(count / lane_groups)
        ).otherwise(num_lanes)
    bucketed = light_groups.withColumn(
        "lane", F.pmod(F.xxhash64("text_sha256"), num_lanes)
    )
    assignments = heavy_assignments.union(
        _pack_lanes(bucketed, capacity, priorities, shared=True)
    )
    return assignments.select("text_sha256", "shard")


def _pack_lanes(
    groups: DataFrame, capacity: np.ndarray, priorities: np.ndarray, shared: bool
) -> DataFrame:
    """Pack each lane into the shards' ``capacity``, or a proportional share of it if ``shared``."""
    register_package_by_value()
    total = np.maximum(capacity.sum(axis=0), 1)
    capacity_shares = capacity / total

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by("text_sha256")
        rng = np.random.default_rng([lane["tier"][0].as_py(), lane["lane"][0].as_py()])
        demands = np.column_stack([lane[name].to_numpy() for name in DIMENSIONS])
        shares = demands / np.maximum(demands.sum(axis=0), 1)
        order = _compute_packing_order(shares.max(axis=1) * len(capacity_shares), rng)
        # Break ties in a different order in each lane so that small imbalances don't accumulate.
        shards = rng.permutation(len(capacity_shares)).astype(np.int32)
        bins = pack_bins(
            (shares if shared else demands / total)[order],
            capacity_shares[shards],
            priorities,
        )
        ordered_groups = lane.select(["text_sha256", *DIMENSIONS]).take(order)
        return ordered_groups.append_column("shard", [shards[bins]])

    return groups.groupBy("tier", "lane").applyInArrow(
        pack_lane,
        "text_sha256 binary, size long, n_tokens long, n_rows long, shard int",
    )


def _compute_packing_order(weights: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return a random order that puts large groups early. ``weights`` are fractions of a shard.

    With a strict sort by size, a shard half filled by a large group would receive only the smallest
    groups afterwards, and end up with far too many rows.
    """
    bias = weights / _PACK_FIRST_FRACTION
    return np.argsort(
        -bias - np.maximum(1 - bias, 0) * rng.random(len(weights)), kind="stable"
    )
