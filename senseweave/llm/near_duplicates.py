"""Detect near-duplicate documents with min-max hashing and verify them on full shingle sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from senseweave.llm.linking import BLOCK_TEXTS, find_similarity_components
from senseweave.llm.minhash import SimilarityConfig, sketch_texts
from senseweave.primitives.joins import checkpoint_for_lookup
from senseweave.sources.storage import checkpoint


def group_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the lowest id in a connected component of similar documents, and the
    document with that id is kept. Null texts and texts without words never match. Rows with a null
    id never match either; they are kept with a null component. Rows that share an id are treated as
    one document and get the same component. Other columns are ignored. Empty input returns no rows.
    """
    texts = documents.selectExpr("doc_id AS id", "text")
    sketches = checkpoint(sketch_texts(texts, similarity))
    roots = find_similarity_components(
        texts, sketches.filter("id IS NOT NULL"), similarity, block_texts
    )
    return sketches.join(roots, "id", "left").selectExpr(
        "id AS doc_id",
        "n_shingles",
        "coalesce(root, id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`group_near_duplicates` keeps, with all their columns.

    Exact duplicates, which have the same id and text, are reduced to one row.
    """
    groups = group_near_duplicates(documents, similarity).filter("doc_id IS NOT NULL")
    id_counts = groups.groupBy(F.col("doc_id").alias("id"), "kept").count()
    duplicate_ids = checkpoint_for_lookup(
        id_counts.filter("NOT kept OR count > 1").drop("count")
    )
    join_condition = documents["doc_id"] == duplicate_ids["id"]
    kept_duplicates = documents.join(
        duplicate_ids.filter("kept"), join_condition, "semi"
    )
    return documents.join(duplicate_ids, join_condition, "anti").union(
        kept_duplicates.dropDuplicates(["doc_id", "text"])
    )
