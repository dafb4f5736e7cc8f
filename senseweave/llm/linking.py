"""Cluster similar texts from LSH band collisions without materializing all pairs in a bucket.

1. Keep only texts that share a band with another text, and collapse exact duplicates.
2. Use each bucket's lowest id as its *anchor*. Buckets with the same anchor form a candidate group,
   so any two colliding texts share a group. Split the groups into blocks of bounded size.
3. Compare each block and its anchor on their full shingle sets in one task, and emit a spanning
   forest. This connects a cluster of near-duplicates of any size in linear time.
4. If a multi-block group still has several components, compare the texts outside its largest
   component with all others, two blocks at a time. This ensures no candidate pair is missed.

A *tile* is a set of texts compared together: a block with its anchor, or a pair of blocks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import count, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from senseweave.llm import ragged
from senseweave.llm.keys import find_duplicate_keys
from senseweave.llm.minhash import SimilarityConfig
from senseweave.llm.texts import text_bytes
from senseweave.primitives.components import connected_components
from senseweave.primitives.joins import checkpoint_for_lookup, lookup, with_group_totals
from senseweave.session import register_package_by_value
from senseweave.sources.storage import checkpoint

BLOCK_TEXTS = 256
# Texts longer than this count proportionally more towards a block's capacity.
_TEXT_BYTES = 8192
_LINKS_PER_BATCH = 10_000


def find_similarity_components(
    items: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Map each linked item's ``id`` to its ``root``, the lowest id in its connected component.

    ``items`` has ``id`` and ``text`` columns, and ``sketches`` holds their materialized LSH bands.
    Roots themselves have no output row.
    """
    collisions = find_duplicate_keys(
        sketches, lambda df: df.selectExpr("id", "explode(bands) AS key")
    )
    candidates = checkpoint(
        collisions.groupBy("id").agg(F.collect_set("key").alias("keys"))
    )
    candidate_ids = checkpoint_for_lookup(candidates.select("id"))
    texts = checkpoint(
        items.join(candidate_ids, "id", "semi").select("id", text_bytes().alias("text"))
    )

    canonical_ids = _find_exact_duplicates(texts)
    deduplicated = candidates.join(canonical_ids.where("id = original"), "id")
    members = _build_candidate_groups(deduplicated, block_texts)
    roots = connected_components(
        _confirm(_assign_anchor_tiles(members), texts, similarity)
    )
    edges = roots.union(canonical_ids.select("id", "original"))

    multi_block_members = members.where("blocks > 1")
    if not multi_block_members.isEmpty():
        tile_assignments = _assign_cross_block_tiles(
            multi_block_members, roots, block_texts
        )
        edges = edges.union(_confirm(tile_assignments, texts, similarity))
    return connected_components(edges).withColumnRenamed("node", "id")


def merge_similar_labels(
    texts: Sequence[bytes], labels: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Merge the ``labels`` of texts whose exact Jaccard similarity meets the threshold.

    Texts that already share a label aren't compared. Shingle sets are encoded as bitmaps over the
    shingles that occur in more than one text, since only those can be in an intersection.
    """
    vocab = defaultdict(count().__next__)
    shingle_sets = [
        set(map(vocab.__getitem__, similarity.shingles(text))) for text in texts
    ]
    sizes = np.array([len(ids) for ids in shingle_sets])
    shingles = np.concatenate(
        [np.fromiter(ids, np.int64, len(ids)) for ids in shingle_sets]
    )
    is_shared = np.bincount(shingles) > 1
    text_ids = ragged.lengths_to_segment_ids(sizes)[is_shared[shingles]]
    bits = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]
    bitmaps = np.zeros((is_shared.sum() // 64 + 1, len(texts)), np.uint64)
    np.add.at(
        bitmaps.ravel(),
        bits // 64 * len(texts) + text_ids,
        1 << (bits % 64).astype(np.uint64),
    )

    numerator, denominator = (
        Fraction(similarity.threshold).limit_denominator().as_integer_ratio()
    )
    can_match = (
        np.bincount(text_ids, minlength=len(texts)) * denominator >= sizes * numerator
    )
    candidates = np.flatnonzero(can_match & (sizes > 0))
    labels = labels.copy()
    for i, text_id in enumerate(candidates[:-1]):
        others = candidates[i + 1 :]
        others = others[labels[others] != labels[text_id]]
        nonzero_rows = np.flatnonzero(bitmaps[:, text_id])[:, None]
        overlap = np.bitwise_count(
            bitmaps[nonzero_rows, others] & bitmaps[nonzero_rows, text_id]
        ).sum(0, np.int64)
        matches = others[
            overlap * denominator
            >= (sizes[text_id] + sizes[others] - overlap) * numerator
        ]
        merge_mask = np.zeros(len(texts), bool)
        merge_mask[labels[matches]] = True
        labels[merge_mask[labels]] = labels[text_id]
    return labels


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return each text's size ``weight`` and its ``original``, the lowest id with identical text."""
    weight = F.greatest(F.length("text") / _TEXT_BYTES, F.lit(1.0))
    digests = texts.select(
        "id", F.sha2("text", 256).alias("digest"), weight.alias("weight")
    )
    canonical_ids = with_group_totals(digests, ["digest"], ["id"], original=F.min("id"))
    return checkpoint(canonical_ids.drop("digest"))


def _block_count(block_texts: int) -> Column:
    return F.sum(F.least(F.col("weight") / block_texts, F.lit(1.0)))


def _build_candidate_groups(candidates: DataFrame, block_texts: int) -> DataFrame:
    """Return the member ``id``s of each ``anchor``'s group and the number of ``blocks`` it needs."""
    entries = candidates.selectExpr("id", "weight", "explode(keys) AS key")
    with_anchors = with_group_totals(entries, ["key"], ["id"], anchor=F.min("id"))
    members = checkpoint(with_anchors.where("id != anchor").drop("key").distinct())
    num_blocks = F.ceil(_block_count(block_texts))
    return checkpoint(with_group_totals(members, ["anchor"], ["id"], blocks=num_blocks))


def _assign_anchor_tiles(members: DataFrame) -> DataFrame:
    """Assign one tile per block, containing the block's members and their anchor."""
    tiled = members.selectExpr(
        "xxhash64(anchor, pmod(xxhash64(anchor, id), blocks)) AS tile", "*"
    )
    tile_assignments = tiled.selectExpr(
        "tile", "explode(array(id, anchor)) AS id"
    ).distinct()
    return tile_assignments.withColumn("label", F.col("id"))


def _assign_cross_block_tiles(
    members: DataFrame, roots: DataFrame, block_texts: int
) -> DataFrame:
    """Assign one tile per pair of blocks, skipping pairs with both in the largest component."""
    labelled = members.join(roots.withColumnRenamed("node", "id"), "id", "left")
    labelled = checkpoint(
        labelled.selectExpr("anchor", "id", "weight", "nvl(root, id) AS label")
    )
    components = labelled.groupBy("anchor", "label").agg(
        _block_count(block_texts).alias("blocks")
    )
    group_stats = components.groupBy("anchor").agg(
        F.expr("max_by(label, struct(blocks, label)) AS largest"),
        F.expr("ceil(max(blocks)) AS inside"),
        F.expr("ceil(sum(blocks) - max(blocks)) AS outside"),
    )
    # The blocks outside the largest component are numbered first.
    block_id = (
        "if(label = largest, outside + pmod(hash(id), inside), pmod(hash(id), outside))"
    )
    paired_blocks = "sequence(0, if(label = largest, outside, outside + inside) - 1)"
    return (
        lookup(labelled, group_stats, ["anchor"], ["id"])
        .where("outside > 0")
        .selectExpr(
            "anchor",
            "id",
            "label",
            f"{block_id} AS own",
            f"explode({paired_blocks}) AS other",
        )
        .where("own != other")
        .selectExpr(
            "xxhash64(anchor, sort_array(array(own, other))) AS tile", "id", "label"
        )
    )


def _confirm(
    seats: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the texts in each tile and return edges between the labels of similar texts.

    ``seats`` holds the tile assignments, with ``tile``, ``id`` and ``label`` columns.
    """
    register_package_by_value()
    schema = seats.selectExpr("label AS node", "label AS root").schema.toNullable()
    edge_type = pa.struct(to_arrow_schema(schema))

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, tile_rows in groupby(rows, itemgetter(0)):
            _, labels, tile_texts = zip(*tile_rows)
            first_index = {}
            initial = [
                first_index.setdefault(repr(label), i) for i, label in enumerate(labels)
            ]
            merged = merge_similar_labels(tile_texts, np.array(initial), similarity)
            yield from (
                (labels[i], labels[merged[i]])
                for i in first_index.values()
                if merged[i] != i
            )

    def generate_edge_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges = generate_edges(batches)
        while batch := list(islice(edges, _LINKS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch, edge_type))

    tiles = seats.join(texts, "id").select("tile", "label", "text").repartition("tile")
    return tiles.sortWithinPartitions("tile", "label").mapInArrow(
        generate_edge_batches, schema
    )
