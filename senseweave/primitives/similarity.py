"""Exact set-similarity self-join using prefix, positional and bitmap filtering.

With members sorted by ascending frequency, two sets can only reach the threshold if their prefixes
overlap. Candidate pairs therefore come from rare members rather than common ones; see Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection" (WWW 2008). Small bitmaps of the members
then prune most candidates before any pair is shuffled; see Sandes et al., "Bitmap Filter" (2017).

Identical sets are deduplicated before comparison. To limit skew, the sets containing a member are
split into blocks and each pair of blocks is joined separately, which spreads the work for a common
member over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from senseweave.functions.columns import with_columns_evaluated_once
from senseweave.primitives.joins import lookup
from senseweave.sources.storage import checkpoint

SETS_PER_BLOCK = 2000

_BITMAP_WORDS = range(4)


def find_similar_sets(
    members_df: DataFrame,
    keys: Sequence[str],
    threshold: Fraction,
    min_size: int,
    eligible: Callable[[Column, Column], Column],
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return all pairs of sets with equal ``keys`` whose Jaccard similarity reaches ``threshold``.

    ``members_df`` has the ``keys``, ``set_id`` and ``member`` columns; duplicates are ignored. The
    result has the ``keys``, ``low_id``, ``high_id`` and ``similarity`` for id pairs that satisfy
    ``eligible``. All bounds use integer arithmetic, so a pair exactly at the threshold is kept.
    """
    sets_df = members_df.groupBy(*keys, "set_id").agg(
        F.sort_array(F.collect_set("member")).alias("all")
    )
    digest = F.sha2(F.to_json(F.struct(*keys, "all")), 256).alias("digest")
    sets_df = checkpoint(sets_df.filter(F.size("all") >= min_size).select("*", digest))
    distinct_sets_df = sets_df.groupBy(*keys, "digest", "all").agg(
        F.min("set_id").alias("set_id")
    )
    ordered_sets_df = checkpoint(
        _order_members_by_frequency(distinct_sets_df, keys, block_sets)
    )

    pairs_df = _generate_candidate_pairs(ordered_sets_df, keys, threshold).distinct()
    for side in ("small", "large"):
        renames = {"set_id": f"{side}_id", "members": side, "digest": f"{side}_digest"}
        renamed_df = ordered_sets_df.select(*keys, *renames).withColumnsRenamed(renames)
        pairs_df = pairs_df.join(renamed_df, [*keys, f"{side}_id"])
    overlap_df = with_columns_evaluated_once(
        pairs_df, shared=F.size(F.array_intersect("small", "large"))
    )
    similar_df = overlap_df.filter(
        _meets_threshold_sql("shared", threshold)
    ).selectExpr(
        *keys,
        "small_digest",
        "large_digest",
        "shared / (small_size + large_size - shared) AS similarity",
    )
    # Expand digests back to set ids one side at a time, repartitioning before each join fans out.
    for side, partition_key in (("small", "large_digest"), ("large", "small_id")):
        set_ids_df = sets_df.selectExpr(
            f"digest AS {side}_digest", f"set_id AS {side}_id"
        )
        similar_df = lookup(
            similar_df.repartition(partition_key),
            set_ids_df,
            [f"{side}_digest"],
            [partition_key],
        )
    low_id = F.least("small_id", "large_id")
    high_id = F.greatest("small_id", "large_id")
    return (
        similar_df.filter("small_digest != large_digest OR small_id < large_id")
        .filter(eligible(low_id, high_id))
        .select(*keys, low_id.alias("low_id"), high_id.alias("high_id"), "similarity")
    )


def _generate_candidate_pairs(
    sets_df: DataFrame, keys: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Return (smaller, larger) candidates, including self-pairs, once per shared prefix member."""

    def build_prefix_index(
        side: str, other_side: str, min_overlap_ratio: Fraction
    ) -> DataFrame:
        """Explode each set's prefix members, replicated once per block of the other side."""
        numerator, denominator = min_overlap_ratio.as_integer_ratio()
        prefix_df = sets_df.selectExpr(
            "*", "posexplode(members) AS (position, member)"
        ).filter(
            f"(size(members) - position) * {denominator}L >= size(members) * {numerator}L"
        )
        return prefix_df.selectExpr(
            *keys,
            "member",
            f"set_id AS {side}_id",
            f"bigint(size(members)) AS {side}_size",
            f"bigint(size(members) - position) AS {side}_left",
            f"bitmap AS {side}_bitmap",
            f"pmod(hash(set_id), blocks[position]) AS {side}_block",
            f"explode(sequence(0, blocks[position] - 1)) AS {other_side}_block",
        )

    # From the first shared member on, each set must have enough members for the required overlap.
    small_df = build_prefix_index("small", "large", 2 * threshold / (1 + threshold))
    large_df = build_prefix_index("large", "small", threshold)
    # Each bit in which the bitmaps differ implies a member that only one of the sets contains.
    hamming_distance = " + ".join(
        f"bit_count(small_bitmap[{n}] ^ large_bitmap[{n}])" for n in _BITMAP_WORDS
    )
    return (
        small_df.join(large_df, [*keys, "member", "small_block", "large_block"])
        .filter(
            "small_size < large_size OR (small_size = large_size AND small_id <= large_id)"
        )
        .filter(_meets_threshold_sql("least(small_left, large_left)", threshold))
        .filter(
            _meets_threshold_sql(
                f"((small_size + large_size - ({hamming_distance})) div 2)", threshold
            )
        )
        .select(*keys, "small_id", "large_id", "small_size", "large_size")
    )


def _meets_threshold_sql(overlap: str, threshold: Fraction) -> str:
    """Build a SQL predicate for whether sets sharing ``overlap`` members reach the threshold."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    return f"{overlap} * {numerator + denominator} >= (small_size + large_size) * {numerator}"


def _order_members_by_frequency(
    distinct_sets_df: DataFrame, keys: Sequence[str], block_sets: int
) -> DataFrame:
    """Return each set's ``members`` (rarest first), ``blocks`` count per member and ``bitmap``."""
    members_df = distinct_sets_df.withColumn("member", F.explode("all")).drop("all")
    frequencies_df = members_df.groupBy(*keys, "member").agg(
        F.count("*").alias("frequency")
    )
    with_frequency_df = lookup(
        members_df, frequencies_df, [*keys, "member"], ["set_id"]
    )
    hashed_df = with_frequency_df.withColumn(
        "bit", F.pmod(F.hash("member"), 64 * len(_BITMAP_WORDS))
    )
    words = (
        F.expr(f"bit_or(if(bit div 64 = {n}, 1L << (bit & 63), 0L))")
        for n in _BITMAP_WORDS
    )
    sets_df = hashed_df.groupBy(*keys, "set_id", "digest").agg(
        F.expr("sort_array(collect_list((frequency, member))) AS rated"),
        F.array(*words).alias("bitmap"),
    )
    blocks_sql = (
        f"transform(rated.frequency, sets -> ceil(sets / {block_sets})) AS blocks"
    )
    return sets_df.selectExpr("* EXCEPT (rated)", "rated.member AS members", blocks_sql)
